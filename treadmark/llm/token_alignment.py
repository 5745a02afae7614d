"""Aligning the tokens of two vocabularies over a corpus.

Both vocabularies cut a text into tokens; where a token of each ends at the same
byte, the two are linked. How often a pair of ids is linked in the whole corpus
tells how well one vocabulary's token stands for the other's, which is what a
model needs to take over another one's embeddings.

Copies of a text align alike. Texts are therefore grouped by their full content,
each distinct one is tokenised and aligned once, and its links count as often as
it occurs.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.byte_bpe import SLICE_ROWS, WHITE_SPACE
from treadmark.llm.common import BYTE_SIGNS, read_corpus, settled

FIRST_VOCABULARY = "byte_bpe_50k.json"
SECOND_VOCABULARY = "piece_bpe_32k.model"
#: Alignments of words a worker remembers before it starts afresh.
REMEMBERED = 600_000

_SPACE = "".join(map(re.escape, map(chr, WHITE_SPACE)))
# A word with the white space before it. No token of either vocabulary goes
# from a word into a space or line end after it, so words align one by one.
_WORD = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+(?:(?![ \n])[{_SPACE}]+[^{_SPACE}]*)*|[{_SPACE}]+")
_INSIDE = re.compile(rf"[^{_SPACE}][ \n]")


#: A word's number of tokens of both kinds, its groups as text, and its links as
#: 64-bit numbers: first id times 2**32 plus second id.
Aligned = tuple[int, int, str, bytes]


class Aligner(dict):
    """Aligns words by a byte-level vocabulary and a piece vocabulary; as a
    dict it holds the words it knows. A word whose tokens do not spell it maps
    to None."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        super().__init__()
        self.first = Tokenizer.from_str(first)
        # The names of special tokens are ordinary text here.
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        signs = {sign: byte for byte, sign in enumerate(BYTE_SIGNS)}
        self.first_bytes = {i: bytes(signs[c] for c in token)
                            for token, i in self.first.get_vocab(False).items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i)
                             else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any(_INSIDE.search(p.replace("▁", " ")) for p in pieces):
            raise ValueError("the second vocabulary has pieces that go on after a space")

    def learn(self, words: list[str]) -> None:
        if not words:
            return
        # The library puts a space before what it encodes. The letter takes it, and
        # is a token of its own since every word begins with a space or line end.
        pieces = self.second.encode(["a" + w for w in words], num_threads=1)
        for word, first, second in zip(
                words, self.first.encode_batch_fast(words, add_special_tokens=False), pieces):
            self[word] = self._aligned(word.encode(), first.ids, second[1:])

    def _aligned(self, raw: bytes, first: list[int], second: list[int]) -> Aligned | None:
        if (b"".join([self.first_bytes[i] for i in first]) != raw
                or b"".join([self.second_bytes[i] for i in second]) != raw):
            return None
        groups, links = [], array("q")
        ahead = j = start = other_start = 0
        for i, token in enumerate(first, 1):
            # How far the first vocabulary's tokens are ahead of the second's.
            ahead += len(self.first_bytes[token])
            while ahead > 0:
                ahead -= len(self.second_bytes[second[j]])
                j += 1
            if ahead == 0:
                groups.append(f"{','.join(map(str, first[start:i]))}|"
                              f"{','.join(map(str, second[other_start:j]))}")
                links.append(token << 32 | second[j - 1])
                start, other_start = i, j
        return len(first), len(second), ";".join(groups), links.tobytes()

    def align(self, texts: list[str]) -> Iterator[list[Aligned] | None]:
        """The aligned words of each text, or None if a token does not spell
        its part of the text."""
        cut = [_WORD.findall(" " + t) for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        self.learn([*set(chain.from_iterable(cut)).difference(self)])
        for words in cut:
            found = [self[w] for w in words]
            yield None if None in found else found


@cache
def _aligner(first: str, second: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return Aligner(first, second)


def _key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def aligned_texts(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Each distinct text once, by its digest ``key``: how many rows hold it
    (``copies``), its tokens and groups, and its distinct ``links`` (first id
    times 2**32 plus second id) with how often each occurs (``times``).

    Null and empty texts are left out, and so are those that a vocabulary
    cannot spell.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(first, second)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows, links, times = [], [], []
                for at, words in enumerate(own.align(part.column(2).to_pylist())):
                    if words is None:
                        continue
                    n_first, n_second, groups, linked = zip(*words)
                    every = np.frombuffer(b"".join(linked), np.int64)
                    link, count = np.unique(every, return_counts=True)
                    links.append(link)
                    times.append(count.astype(np.int32))
                    rows.append((at, sum(n_first), sum(n_second), len(every),
                                 hashlib.sha256(";".join(groups).encode()).hexdigest()))
                if not rows:
                    continue
                at, n_first, n_second, n_groups, digests = zip(*rows)
                held = part.take(pa.array(at))
                ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [held.column(0), held.column(1), pa.array(n_first, pa.int64()),
                     pa.array(n_second, pa.int64()), pa.array(n_groups, pa.int64()),
                     pa.array(digests), pa.ListArray.from_arrays(ends, np.concatenate(links)),
                     pa.ListArray.from_arrays(ends, np.concatenate(times))],
                    ["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links",
                     "times"])

    distinct = (docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
                .select(_key(F.col("text")).alias("key"), "copies", "text"))
    return distinct.mapInArrow(align, "key binary, copies long, n_a long, n_b long, "
                                      "n_groups long, groups_sha256 string, links array<long>, "
                                      "times array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus (``n``), and whether
    no other link of the second id is more frequent (``best``).

    Of two tokens that end together one ends with the other, so a pair is a
    token and one of its endings: there are fewer pairs than the tokens of both
    vocabularies have bytes, whatever the size of the corpus.
    """
    second = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    counts = (aligned.select("copies", F.explode(F.arrays_zip("links", "times")).alias("l"))
              .groupBy(F.col("l.links").alias("link"))
              .agg(F.sum(F.col("copies") * F.col("l.times")).alias("n"))
              .withColumn("second", second))
    highest = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(highest, "second").select("link", "n", (F.col("n") == F.col("most"))
                                                 .alias("best"))


def alignment(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """How the tokens of two vocabularies align in every row's text.

    Returns ``doc_id``, the tokens of each kind (``n_a``, ``n_b``), the groups
    between common token ends and their digest, the links, how many of them are
    their second id's most frequent (``n_best``), and the sum of the links'
    corpus-wide counts. Texts without tokens have zeros and an empty digest:
    null and empty ones, and those that a vocabulary cannot spell.
    """
    aligned = settled(aligned_texts(docs, first, second), "aligned-texts")
    counts = settled(link_counts(aligned), "link-counts")
    scored = (aligned.select("key", F.explode(F.arrays_zip("links", "times")).alias("l"))
              .select("key", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
              .join(F.broadcast(counts), "link")
              .groupBy("key").agg(
                  F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    measures = aligned.drop("links", "times", "copies").join(scored, "key")
    measures = measures.withColumn("n_links", F.col("n_groups"))
    numbers = [F.coalesce(name, F.lit(0).cast("long")).alias(name)
               for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return (docs.select("doc_id", _key(F.col("text")).alias("key")).join(measures, "key", "left")
            .select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit(""))
                    .alias("groups_sha256")))


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The two vocabulary files, read where the job is planned. ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(posixpath.join(folder, FIRST_VOCABULARY), encoding="utf-8") as file:
        first = file.read()
    with open(posixpath.join(folder, SECOND_VOCABULARY), "rb") as file:
        return first, file.read()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of both vocabularies align in every document."""
    return alignment(read_corpus(spark, root, "documents"), *read_vocabularies())
