"""Corpus operators as Spark jobs on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from treadmark.llm import (decontamination, license_scan, page_wrappers, quality_rules,
                           shingle_join, suffix_dedup, training_order, warc_archive)

DOCS = "doc_id long, text string, n long, anchor string"
LONG = " ".join(f"word{i} is{i % 7} here{i % 11}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (2, LONG), (3, LONG + " end"), (4, "something else altogether and no more"),
            (5, None), (6, ""), (None, LONG), (4, "short"), (4, "short")]
    # Extra columns bear names that the operators use inside.
    return spark.createDataFrame([(*r, 0, "x") for r in rows], DOCS)


def test_archive_reads_back_what_was_written(spark, tmp_path):
    page = "<p>" + "x" * 200 + "é"
    rows = [(3, "u", page), (1, None, page), (2, "v", "tiny"), (4, "v", "tiny"), (5, "w", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_archive.write_archive(pages, str(tmp_path / "a"))
    back = warc_archive.record_bytes(warc_archive.read_archive(spark, str(tmp_path / "a")))
    got = {r.page_id: r for r in back.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None),
        5: ("response", None)}
    assert all(bytes(got[i].payload) == (h or "").encode() for i, _, h in rows)
    assert got[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()
    assert bytes(got[1].record).endswith(b"\r\n\r\n" + page.encode() + b"\r\n\r\n")


def test_rebuilt_records_tell_which_pages_share_a_payload(spark, tmp_path):
    bodies = [None, "", "short", "x" * 99, "é" * 50, "y\r\n\r\nWARC-Type: revisit\r\n" * 9]
    rows = [(i * 7 % 60, f"http://a.example/{i}\r\nWARC-Type: none", bodies[i % 6])
            for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_archive.write_archive(pages, str(tmp_path / "a"))
    records = warc_archive.record_bytes(warc_archive.read_archive(spark, str(tmp_path / "a")))
    expected = set()
    for page_id, _, body in rows:
        payload = (body or "").encode()
        first = min(p for p, _, b in rows if (b or "") == (body or ""))
        again = len(payload) >= 100 and page_id != first
        expected.add((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                      "revisit" if again else "response", first if again else None))
    found = warc_archive.parse_records(records).collect()
    assert len(found) == 60 and set(map(tuple, found)) == expected


def test_near_duplicates_form_one_class(docs):
    rows = shingle_join.near_duplicates(docs).collect()
    found = sorted((r.doc_id or 0, r.class_id, r.n_links) for r in rows)
    assert found == [(0, 1, 3), (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 0), (4, 4, 1), (4, 4, 1),
                     (5, 5, 0), (6, 6, 0)]
    kept = shingle_join.one_of_each(docs, shingle_join.near_duplicates(docs)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 4, 4, 5, 6]


@pytest.mark.parametrize("sorted_fragments", [0, 4000])
def test_repeated_passages_are_removed(docs, sorted_fragments):
    rows = suffix_dedup.without_repeats(docs, 100, sorted_fragments).collect()
    found = sorted((r.doc_id or 0, r.n_bytes - r.n_removed, r.n_spans) for r in rows)
    assert found == [(0, 0, 1), (1, 0, 1), (2, 0, 1), (3, 4, 1), (4, 5, 0), (4, 5, 0), (4, 37, 0),
                     (5, 0, 0), (6, 0, 0)]


def test_leaked_benchmark_items_are_found(spark, docs):
    item = " ".join(LONG.split()[20:50])
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)],
                                      "item_id long, text string")
    found = decontamination.contaminated_passages(docs, benchmark)
    assert {(r.doc_id, r.item_id, r.start_word) for r in found.collect()} == {
        (1, 7, 20), (2, 7, 20), (3, 7, 20), (None, 7, 20)}
    rest = decontamination.without_passages(docs, found).collect()
    assert sorted(r.doc_id for r in rest) == [4, 4, 4, 5, 6]


def test_near_copies_of_items_with_shared_text_are_found(spark):
    passage = [f"w{i}" for i in range(60)]
    copy = " ".join([*passage[:30], "changed", *passage[31:]])
    asked = [f"q{i}" for i in range(30)]
    changed = " ".join([*passage[:30], *asked[:15], "changed", *asked[16:]])
    docs = spark.createDataFrame([(1, copy), (2, changed)], "doc_id long, text string")
    rows = [(i, " ".join(passage)) for i in range(5)] + [(9, " ".join(passage[:30] + asked))]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.contaminated_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 2)) for r in found} >= {
        (1, i, 0.84) for i in range(5)}
    assert (2, 9) in {(r.doc_id, r.item_id) for r in found}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(none).count() == 0
    assert suffix_dedup.without_repeats(none).count() == 0
    assert license_scan.license_findings(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.fit_forest(docs, labels) is None
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_wrappers.main_texts(pages).count() == 0


def test_each_template_of_a_host_has_its_own_article_region(spark):
    rows = [(i, f"http://a.example/{i}", f"<body><div class=story>Short {i}</div>"
             f"<div class=feature id=n{i}><p>Story {i} " + "and more " * 40 + "</div>")
            for i in range(3)]
    rows += [(i, f"http://a.example/{i}", f"<body><div class=story><p>News {i} "
              + "and so on " * 40 + "</div>") for i in range(10, 90)]
    pages = spark.createDataFrame([*rows, (99, None, None)],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_wrappers.main_texts(pages).collect()}
    assert all(texts[i].startswith(f"Short {i}\n\nStory {i} and more") for i in range(3))
    assert all(texts[i].startswith(f"News {i} and so on") for i in range(10, 90))
    assert texts[99] == "" and len(texts) == 84


def test_a_wrapper_comes_from_all_pages_of_its_template(spark):
    rows = [(i, "http://a.example/", f"<body><p>{'other' if i == 17 else 'same'}</p><hr>"
             f"<x{i}>{'<li>one' * (1 + i % 3)}</body>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    (found,) = page_wrappers.template_wrappers(pages).collect()
    assert found.wrapper.startswith("<body><p>#</p><hr>")
    assert all(f"(<x{i}>)?" in found.wrapper for i in range(40))
    assert found.wrapper.endswith("(<li>#)+</body>")


def test_training_order_reads_back_from_any_slot(spark, docs, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = str(tmp_path / "order")
    training_order.write_training_order(docs, path, training_order.read_rank_file(), length=32,
                                        per_shard=10)
    every = training_order.read_training_order(spark, path, 0, 32, 10).collect()
    assert sorted(r.slot for r in every) == list(range(len(every))) and len(every) > 20
    assert {len(r.tokens) for r in every} == {64}
    assert training_order.read_training_order(spark, path, 15, 32, 10).count() == len(every) - 15


def test_training_order_of_no_tokens_is_empty(spark, docs, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rank_file = training_order.read_rank_file()
    for name, part in [("none", docs.limit(0)), ("null", docs.where("text is null or text = ''"))]:
        path = str(tmp_path / name)
        training_order.write_training_order(part, path, rank_file)
        assert training_order.read_training_order(spark, path).count() == 0
        assert spark.read.parquet(path + "/slots").count() == 0


def test_shards_hold_the_packed_sequences_in_slot_order(spark, docs, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rank_file = training_order.read_rank_file()
    path = str(tmp_path / "order")
    one_task = docs.coalesce(1)
    training_order.write_training_order(one_task, path, rank_file, key=5, length=32, per_shard=10)
    packed = [bytes(r.tokens) for r in
              training_order.packed_sequences(one_task, rank_file, 32).collect()]
    end = training_order.END.to_bytes(2, "little")
    read = {r.slot: bytes(r.tokens)
            for r in training_order.read_training_order(spark, path, 0, 32, 10).collect()}
    assert sorted(read.values()) == sorted(p + end for p in packed)
    places = training_order.slots(np.arange(len(packed)), len(packed), 5)
    assert [read[s] for s in places.tolist()] == [p + end for p in packed]
