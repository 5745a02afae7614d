"""Plain functions behind the corpus operators, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from treadmark.llm import (byte_bpe, license_scan, page_wrappers, personal_data, quality_rules,
                           shingle_join, suffix_dedup, training_order)


@pytest.fixture(scope="module")
def rank_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_rank_file()


def test_encoding_equals_the_tokenizer_library(rank_file):
    library = training_order._tokenizer(rank_file)
    own = byte_bpe.encoder(rank_file)
    rng = random.Random(3)
    signs = ["a", "s", "'", "'re", "'ll", "'l", " ", "  ", "\n", " ", "1", "é", "!",
             "\U0001f642", "　", "d", "\0"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += ["", "a" * 3000 + "bcab" * 300]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids == library.encode_ordinary(text), repr(text)
        assert own.decode(ids) == text.encode()


def test_repeated_starts_equal_counted_substrings():
    rng = random.Random(2)
    for _ in range(60):
        length = rng.choice([32, 40])
        base = bytes(rng.choices(b"abc", k=200))
        parts = []
        for _ in range(rng.randint(1, 6)):
            at = rng.randint(0, 100)
            part = bytearray(base[at:at + rng.randint(length, 100)])
            part[rng.randrange(len(part))] = rng.choice(b"abd\0")
            parts.append(bytes(part))
        parts.append(b"a" * rng.randint(length, 80))
        seen = Counter(p[i:i + length] for p in parts for i in range(len(p) - length + 1))
        want = [i + length <= len(p) and seen[p[i:i + length]] > 1
                for p in parts for i in range(len(p))]
        assert suffix_dedup.repeated_starts(parts, length).tolist() == want


def test_personal_data_patterns_equal_plain_expressions():
    # All numbers and addresses here are made up for the test.
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
             r"\+[0-9][\x20().0-9-]+[0-9]"]

    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(x) <= 255 for x in found.split("."))
        return kind == 0 or (9 <= len(digits) <= 15 if kind == 3 else
                             13 <= len(digits) <= 19 and personal_data._luhn(digits))

    rng = random.Random(1)
    parts = ["1", "25", "4111111111111111", "a", ".", "@", "-", " ", "+1", "(", "x.y", "%"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        want = [(k, *m.span()) for k, p in enumerate(plain) for m in re.finditer(p, text)
                if right(k, m.group())]
        assert sorted(personal_data.pattern_spans(text)) == want, text


def test_field_learns_marked_spans_on_held_out_texts():
    rng = random.Random(4)
    texts = [f"write to a{i}@b{rng.randint(1, 99)}.example or not at all {i}" for i in rng.sample(range(120), 120)]
    marked = [(t, personal_data.pattern_spans(t)) for t in texts]
    field = personal_data.ChainField.train(marked[:80])
    found = field.spans(texts[80:])
    assert sum(f == s for f, (_, s) in zip(found, marked[80:])) >= 38


def test_field_adds_what_the_patterns_miss_on_held_out_examples():
    # The numbers and addresses in the examples are made up.
    examples = personal_data.marked_examples()
    right = wrong = missed = 0
    for fold in range(4):
        field = personal_data.ChainField.train(
            [e for i, e in enumerate(examples) if i % 4 != fold])
        held = examples[fold::4]
        for (text, marked), (base, every) in zip(
                held, personal_data.all_spans([t for t, _ in held], field)):
            added, wanted = set(every) - set(base), set(marked) - set(base)
            right += len(added & wanted)
            wrong += len(added - wanted)
            missed += len(wanted - added)
    assert right >= 0.8 * (right + missed) and right >= 0.85 * (right + wrong)


def test_rule_counts():
    text = "a b c d e f g h\nx\na b c d e f g h\nx\n \n#1 $"
    counts, _ = quality_rules.count_text(text)
    assert counts == [20, 21, 2, 2, 18]  # the "x" after both lines repeats with them
    assert quality_rules.count_text(None)[0] == [0] * 5


def test_article_text_leaves_out_what_surrounds_it():
    page = ("<body><nav>menu</nav><div class='content'><h2>T &lt;1&gt;</h2><p>One <a>link</a>\n"
            "two<p>Three<br>four<script>'</p>'</script><div id='share-box'>Share</div></div>"
            "<div class=comments><p>long long long long long long comment</div><footer>f")
    region = page_wrappers.article_region(page_wrappers.infer_wrapper([page]))
    assert page_wrappers.region_text(page, region) == "T <1>\n\nOne link two\n\nThree four"


@pytest.mark.parametrize("rest", ["<section><p>{0}</p></section><section><p>{0}</p></section>",
                                  "<ul><li>{0}<li>{0}</ul>", "<blockquote>{0}</blockquote>"])
def test_article_keeps_title_and_introduction_beside_a_long_part(rest):
    pages = [f"<body><div>Site</div><div class=post><h1>Title {n}</h1><p>Start {n}</p>"
             + rest.format(f"long text {n} " * 30) + "</div>" for n in "ab"]
    for sources in (pages, pages[:1]):
        region = page_wrappers.article_region(page_wrappers.infer_wrapper(sources))
        assert "Title a\n\nStart a\n\nlong text a" in page_wrappers.region_text(pages[0], region)


@pytest.mark.parametrize("page", [
    "<body class='single-post has-sidebar'><h1>T</h1><p>{0}</p></body>",
    "<body><div>Site</div><div class='content-with-sidebar'><h1>T</h1><p>{0}</p></div></body>",
    "<body><form id=all><div class='post comments-open'><h1>T</h1><p>{0}</p></div></form></body>"])
def test_names_of_outer_containers_do_not_hide_the_article(page):
    parts = ("<div class=sidebar>Side</div><form>Find</form>"
             "<div id=comments><h2>Replies</h2><p>" + "long comment " * 90 + "</p></div>")
    pages = [page.format(f"Text {n} of the article").replace("</p>", "</p>" + parts, 1)
             for n in "ab"]
    for sources in (pages, pages[:1]):
        region = page_wrappers.article_region(page_wrappers.infer_wrapper(sources))
        found = page_wrappers.region_text(pages[0], region)
        assert found.removeprefix("Site\n\n") == "T\n\nText a of the article"


def test_wrapper_has_slots_options_and_repeats():
    pages = ["<article><h1>A</h1><p>x</p><p>y</p></article>",
             "<article><h1>B</h1><p>z</p><hr></article>"]
    found = page_wrappers.expression(page_wrappers.infer_wrapper(pages))
    assert found == "<article><h1>#</h1>(<p>#</p>)+(<hr>)?</article>"


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(size):
    assert sorted(training_order.slots(np.arange(size), size, 5)) == list(range(size))


def test_license_notice_takes_the_closest_template():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, 0.8)
    assert index.best("Licensed under CC BY-NC 4.0.")[0] == "CC-BY-NC-4.0"
    assert index.best("licensed under the apache license version 2 0") == ("Apache-2.0", 1.0)
    assert index.best("An ordinary sentence about a licence.") is None


@pytest.mark.parametrize("text, license, part", [
    ("Copyright 2024 Example Inc. All rights reserved.", "Proprietary", "All rights reserved"),
    ("This project is released under the MIT License.", "MIT", "released under the MIT License"),
    ("This article is licensed under CC BY 4.0.", "CC-BY-4.0", "licensed under CC BY 4.0")])
def test_license_notice_inside_a_longer_line(text, license, part):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, 0.8)
    for around in ("", "Some words of the text under the line. " * 40):
        found = license_scan.find_licenses(around + text + " " + around, index)
        assert [(n, (around + text)[a:b], d) for n, a, b, d in found] == [(license, part, 1.0)]
    assert license_scan.find_licenses("All rights reserved.\nAll rights reserved.", index) == [
        ("Proprietary", 0, 20, 1.0), ("Proprietary", 21, 41, 1.0)]


def test_whole_licenses_and_standard_headers():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, 0.8)
    prose = "A text about something else.\n\n" * 30
    for name in license_scan.WHOLE_TEXTS:
        text = license_scan.TEMPLATES[f"{name}-whole"]
        found = license_scan.find_licenses(f"{prose}Copyright 2020 A. Writer\n\n{text}\n\n{prose}",
                                           index)
        assert found[0][0] == f"{name}-whole" and found[0][3] > 0.98 and len(found) == 1
    notice = ("This program is free software: you can redistribute it and/or modify\nit under the "
              "terms of the GNU General Public License as published by\nthe Free Software "
              "Foundation, either version 3 of the License, or\n(at your option) any later version.")
    assert [f[0] for f in license_scan.find_licenses(prose + notice, index)] == ["GPL-3.0-header"]


def test_shingles_do_not_depend_on_place_or_case():
    alone = shingle_join.shingle_set("One two three four five six")
    inside = shingle_join.shingle_set("zero, ONE two; three four five six seven")
    assert len(alone) == 2 and np.isin(alone, inside).all()
    assert len(shingle_join.shingle_set("one")) == 1 and not len(shingle_join.shingle_set(None))


def test_encoded_documents_keep_ids_and_give_null_texts_no_tokens(spark, rank_file):
    rows = [(i, f"text number {i}") for i in range(600)] + [(None, "no id"), (7, None), (7, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, text string, n_tokens string")
    library = training_order._tokenizer(rank_file)
    expected = sorted((str(i), library.encode_ordinary(t or "")) for i, t in rows)
    assert sorted((str(r.doc_id), r.token_ids)
                  for r in byte_bpe.token_ids(docs, rank_file).collect()) == expected
    digests = byte_bpe.encoded_digests(docs, rank_file).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in digests) == sorted(
        (i, len(t)) for i, t in expected)
    assert byte_bpe.token_ids(docs.where("false"), rank_file).count() == 0


def test_many_spans_and_long_zero_runs_end_soon():
    # All numbers and notices here are made up for the test.
    zeros = "0" * 5000 + ".1.2.3 "
    assert personal_data.pattern_spans(zeros) == [(1, 0, 5006)]
    field = personal_data.trained_field()
    (base, every), = personal_data.all_spans(["a@b.de tel 0301 234567 " * 50_000], field)
    assert len(base) == 50_000 and set(base) <= set(every)
    apart = sorted((s, e) for _, s, e in every)
    assert all(a[1] <= b[0] for a, b in zip(apart, apart[1:]))
    notice = "This work is licensed under the Creative Commons Attribution 4.0 License.\n\n"
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, license_scan.SIMILARITY)
    one = license_scan.find_licenses(notice, index)
    found = license_scan.find_licenses(notice * 10_000, index)
    assert len(found) == 10_000 * len(one)
