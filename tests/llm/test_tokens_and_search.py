"""Token counts, alignment and lexical search against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from treadmark.llm import lexical_search, token_alignment, token_counts

SIGNS = ["a", "s", "the", "'", "'re", "'S", " ", "  ", "\n", "\r", "\t", "\x1c", " ", "1", "23",
         "é", "é", "!", ";\r", "\U0001f642", "　", "İ", "Σ", "中",
         "\0", "<|endoftext|>", "<s>", "ﬁ"]


def _texts(n: int, more=()) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices([*SIGNS, *more], k=rng.randint(1, 14))) for _ in range(n)]


@pytest.fixture(scope="module", autouse=True)
def tokenizers_there():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_counts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    file = token_counts.read_vocabulary()
    library = Tokenizer.from_str(file)
    counter = token_counts.TokenCounter(file)
    texts = [*_texts(4000), "a" * 5000 + "bcab" * 500, " ", "\n"]
    for text in texts:
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == want, repr(text)
    docs = spark.createDataFrame([(1, "two words", 0), (2, None, 0), (3, "", 0), (1, "two words", 0)],
                                 "doc_id long, text string, n_tokens long")
    rows = token_counts.token_counts(docs, file, limit=1).collect()
    assert sorted(map(tuple, rows)) == [(1, 9, 2, True), (1, 9, 2, True), (2, 0, 0, False),
                                        (3, 0, 0, False)]
    assert token_counts.token_counts(docs.limit(0), file).count() == 0


def _plainly_aligned(aligner, text):
    """Tokens of the whole text at once, and links by comparing all ends."""
    raw = (" " + text).encode()
    first = aligner.first.encode(" " + text, add_special_tokens=False).ids
    second = aligner.second.encode(text)
    own = [aligner.first_bytes[i] for i in first]
    other = [aligner.second_bytes[i] for i in second]
    if not text or b"".join(own) != raw or b"".join(other) != raw:
        return None
    ends_a = np.cumsum([len(t) for t in own]).tolist()
    ends_b = np.cumsum([len(t) for t in other]).tolist()
    groups, links, a, b = [], [], [], []
    j = 0
    for i, end in enumerate(ends_a):
        a.append(first[i])
        while j < len(ends_b) and ends_b[j] <= end:
            b.append(second[j])
            j += 1
        if ends_b[j - 1] == end:
            links.append((first[i], b[-1]))
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            a, b = [], []
    return len(first), len(second), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment_equals_whole_texts_aligned_plainly(spark):
    files = token_alignment.read_vocabularies()
    aligner = token_alignment.Aligner(*files)
    texts = [*_texts(1500, ["▁"]), "one and the same text", "the end ", "  x", None, ""]
    texts += ["one and the same text"] * 30
    plain = [_plainly_aligned(aligner, t) if t else None for t in texts]
    counts = Counter(link for p in plain if p for link in p[2])
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = []
    for i, p in enumerate(plain):
        if p is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, links, digest = p
        want.append((i, n_a, n_b, len(links), len(links),
                     sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                     digest))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, copies int")
    assert sorted(map(tuple, token_alignment.alignment(docs, *files).collect())) == want
    assert token_alignment.alignment(docs.limit(0), *files).count() == 0


def _plainly_ranked(docs, items, top):
    cut = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held = [(i, Counter(cut.findall((t or "").translate(lower)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in cut.findall((text or "").translate(lower)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("pass_items", [5, 1000])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, pass_items):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 100)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "UP", "up"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 60)))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "-- !")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(20)]
    items += [(50, docs[7][1]), (51, None), (52, "nowhere"), (53, "w0 w0 UP")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n long")
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.ranked_documents(frame, queries, pass_items=pass_items).collect()
    assert sorted(map(tuple, got)) == _plainly_ranked(docs, items, 10)
    assert lexical_search.ranked_documents(frame.limit(0), queries).count() == 0
    assert lexical_search.ranked_documents(frame, queries.limit(0)).count() == 0
