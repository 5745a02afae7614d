"""Streaming jobs: final tables against reference SQL, in one batch and in
several, and unchanged by a restart."""

import datetime
import os
import re
import tempfile

import duckdb
import pytest
from treadmark.sources import sinks
from treadmark.sources.sinks import read_published
from treadmark.sources.tables import Tables
from treadmark.streaming import jobs, merge
from treadmark.streaming.source import checkpoint_for, sales_stream
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def split_feed(odd_dir):
    """The odd-rows sales lines split by arrival time into four files."""
    folder = tempfile.mkdtemp(prefix="treadmark-feed-")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = os.path.join(odd_dir, "txn_lines.parquet")
    con.execute(f"CREATE VIEW t AS SELECT *, ntile(4) OVER (ORDER BY loaded_at, txn_id) AS part "
                f"FROM read_parquet('{src}')")
    for part in range(1, 5):
        out = os.path.join(folder, f"txn_lines_{part}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {part}) "
                    f"TO '{out}' (FORMAT PARQUET)")
    return folder


def test_multi_batch_ingest_and_daily_units(spark, odd_dir, split_feed):
    tables = Tables(spark, odd_dir).with_overrides()
    tables.root = odd_dir
    stream = sales_stream(spark, split_feed, files_per_batch=1)
    con = duck(odd_dir)
    isolated = Tables(spark, split_feed)
    path = jobs.ingest_lines(isolated, stream)
    assert_same(read_published(spark, path, jobs.schemas.TXN_LINES).select(*jobs.TXN_COLUMNS),
                con, jobs.INCREMENTAL_TRANSACTION_INGEST_SQL)
    daily_path, _ = jobs.daily_units(isolated, sales_stream(spark, split_feed))
    daily = read_published(spark, daily_path, jobs.DAILY_SCHEMA)
    assert_same(daily.select("org_unit_id", "date", "units_sold", "lines"), con,
                jobs.STREAMING_DAILY_STORE_UNITS_SQL)
    totals = jobs.upsert_totals(isolated, sales_stream(spark, split_feed))
    assert_same(read_published(spark, totals, jobs.TOTALS_SCHEMA), con,
                jobs.STORE_PRODUCT_SALES_UPSERT_SQL)


def test_date_scoped_lookup_matches_when_redeliveries_keep_their_date(spark, sf001):
    # In the sample tables every repeated txn_id is an exact copy, so it keeps its date.
    folder = tempfile.mkdtemp(prefix="treadmark-clean-feed-")
    con = duck(sf001)
    con.execute("CREATE VIEW t AS SELECT *, ntile(3) OVER (ORDER BY loaded_at, txn_id) AS part "
                "FROM txn_lines")
    for part in range(1, 4):
        out = os.path.join(folder, f"txn_lines_{part}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {part}) "
                    f"TO '{out}' (FORMAT PARQUET)")
    isolated = Tables(spark, folder)
    path = jobs.ingest_lines(isolated, sales_stream(spark, folder),
                             redeliveries_keep_date=True)
    assert_same(read_published(spark, path, jobs.schemas.TXN_LINES).select(*jobs.TXN_COLUMNS),
                duck(sf001), jobs.INCREMENTAL_TRANSACTION_INGEST_SQL)


def test_a_feed_folder_reads_like_a_feed_file(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "txn_lines.parquet")).limit(300)
    lines.repartition(3).write.parquet(str(tmp_path / "txn_lines.parquet"))
    tables = Tables(spark, str(tmp_path))
    back = read_published(spark, jobs.ingest_lines(tables), jobs.schemas.TXN_LINES)
    assert back.count() == lines.select("txn_id").distinct().count()
    with pytest.raises(FileNotFoundError):
        jobs.ingest_lines(Tables(spark, str(tmp_path / "missing")))


def _line(txn_id, store, day, units, loaded):
    return (txn_id, 1, store, 7, "0000001", "98101", datetime.date(2026, 9, day), units, 10.0, 5.0,
            datetime.datetime(2026, 9, loaded))


def _feed(spark, folder, *files):
    for i, lines in enumerate(files):
        path = os.path.join(folder, f"txn_lines_{i}.parquet")
        if not os.path.exists(path):
            frame = spark.createDataFrame(lines, jobs.schemas.TXN_LINES).toPandas()
            frame.to_parquet(path, coerce_timestamps="us")


@pytest.mark.parametrize("job,stopped", [("upsert_totals", "replace_table"),
                                         ("daily_units", "replace_partitions")])
def test_a_stop_between_two_writes_leaves_nothing_stale(spark, tmp_path, monkeypatch, job, stopped):
    # Line 1 moves to another store and day; line 2 of the first day stays.
    folder = str(tmp_path)
    first = [_line(1, 100, 3, 4.0, 3), _line(2, 100, 3, 1.0, 3)]
    # The daily job keeps first arrivals, so there the moved line is the earlier one.
    moved = [_line(1, 200, 4, 4.0, 5 if job == "upsert_totals" else 2)]
    _feed(spark, folder, first)
    tables = Tables(spark, folder)
    run = getattr(jobs, job)
    run(tables, sales_stream(spark, folder))
    _feed(spark, folder, first, moved)

    def stop(*_, **__):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, stopped, stop)
        with pytest.raises(Exception, match="stopped for the test"):
            run(tables, sales_stream(spark, folder))
    result = run(tables, sales_stream(spark, folder))
    if job == "upsert_totals":
        rows = read_published(spark, result, jobs.TOTALS_SCHEMA)
        assert {(r.org_unit_id, r.units_sold, r.line_count) for r in rows.collect()} == {
            (100, 1.0, 1), (200, 4.0, 1)}
    else:
        rows = read_published(spark, result[0], jobs.DAILY_SCHEMA)
        assert {(r.org_unit_id, r.date.day, r.units_sold, r.lines) for r in rows.collect()} == {
            (100, 3, 1.0, 1), (200, 4, 4.0, 1)}


def test_partitions_change_together_or_not_at_all(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    schema = jobs.DAILY_SCHEMA
    day = datetime.date
    before = spark.createDataFrame([(1, 1.0, 1, day(2026, 9, 1)), (1, 2.0, 1, day(2026, 9, 2)),
                                    (1, 3.0, 1, None)], schema)
    sinks.replace_partitions(before, path, "date", [])
    after = spark.createDataFrame([(1, 5.0, 1, day(2026, 9, 1))], schema)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sinks.replace_partitions(after, path, "date", [day(2026, 9, 1), None])
    units = lambda: sorted(r.units_sold for r in read_published(spark, path, schema).collect())
    assert units() == [1.0, 2.0, 3.0]
    sinks.replace_partitions(after, path, "date", [day(2026, 9, 1), None])
    assert units() == [2.0, 5.0]
    sinks.replace_partitions(after.limit(0), path, "date", [day(2026, 9, 1), day(2026, 9, 2)])
    assert units() == []


@pytest.mark.parametrize("name,job", [
    ("incremental_transaction_ingest", jobs.ingest_lines),
    ("store_product_sales_upsert", jobs.upsert_totals),
    ("streaming_daily_store_units", jobs.daily_units),
    ("streaming_store_zip_share", jobs.maintain_zip_share),
])
def test_a_backlog_of_files_is_merged_once(spark, odd_dir, split_feed, name, job):
    base = Tables(spark, odd_dir)
    tables = Tables(spark, split_feed, "backlog").with_overrides(
        org_units=base.org_units, market_zip_codes=base.market_zip_codes)
    job(tables)
    done = os.listdir(os.path.join(checkpoint_for(tables, name).removeprefix("file:"), "commits"))
    assert [batch for batch in done if batch.isdigit()] == ["0"]


def test_a_merge_reads_neither_its_batch_nor_its_table_again(spark, tmp_path, monkeypatch):
    written, settle = [], merge.settle

    def settled(rows):
        written.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return settle(rows)

    monkeypatch.setattr(merge, "settle", settled)
    folder = str(tmp_path)
    undated = (*_line(3, 100, 3, 2.0, 3)[:4], None, None, None, None, None, None,
               datetime.datetime(2026, 9, 3))
    first = [_line(1, 100, 3, 4.0, 3), _line(1, 100, 4, 5.0, 5), _line(2, 100, 3, 1.0, 3), undated]
    _feed(spark, folder, first)
    tables = Tables(spark, folder)

    def lines(path):
        rows = read_published(spark, path, jobs.schemas.TXN_LINES).collect()
        return sorted((r.txn_id, r.date and r.date.day, r.units_sold) for r in rows)

    assert lines(jobs.ingest_lines(tables)) == [(1, 4, 5.0), (2, 3, 1.0), (3, None, None)]
    assert not written  # the first lines go straight into the table
    _feed(spark, folder, first, [_line(2, 100, 5, 7.0, 6), _line(3, 100, 3, 2.0, 6),
                                 _line(1, 100, 4, 9.0, 4)])
    assert lines(jobs.ingest_lines(tables)) == [(1, 4, 5.0), (2, 5, 7.0), (3, 3, 2.0)]
    # Only tables with versions of their partitions have this column.
    scans = [len(re.findall(r"Relation \[[^]]*version#", plan)) for plan in written]
    assert max(scans) == 1


def test_first_totals_are_summed_without_a_join(spark, tmp_path, monkeypatch):
    plans, replace_table = [], jobs.replace_table

    def replaced(rows, path):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace_table(rows, path)

    monkeypatch.setattr(jobs, "replace_table", replaced)
    folder = str(tmp_path)
    no_product = (*_line(3, 100, 3, 2.0, 3)[:4], None, *_line(3, 100, 3, 2.0, 3)[5:])
    first = [_line(1, 100, 3, 4.0, 3), _line(1, 100, 3, 4.0, 3), _line(2, 100, 3, 1.0, 3), no_product]
    _feed(spark, folder, first)
    tables = Tables(spark, folder)

    def totals(path):
        rows = read_published(spark, path, jobs.TOTALS_SCHEMA).collect()
        return {(r.org_unit_id, r.ipm_id, r.units_sold, r.line_count) for r in rows}

    assert totals(jobs.upsert_totals(tables)) == {(100, "0000001", 5.0, 2), (100, None, 2.0, 1)}
    assert "Join" not in plans[0]
    _feed(spark, folder, first, [_line(3, 200, 3, 2.0, 6)])
    assert totals(jobs.upsert_totals(tables)) == {(100, "0000001", 5.0, 2), (200, "0000001", 2.0, 1)}


def test_first_days_are_written_without_listing_them(spark, tmp_path, monkeypatch):
    touched, replace_partitions = [], jobs.replace_partitions

    def replaced(rows, path, column, days):
        touched.append([day.day for day in days])
        if len(touched) == 2:
            raise RuntimeError("stopped for the test")
        replace_partitions(rows, path, column, days)

    monkeypatch.setattr(jobs, "replace_partitions", replaced)
    folder = str(tmp_path)
    undated = (*_line(4, 100, 3, 2.0, 3)[:6], None, *_line(4, 100, 3, 2.0, 3)[7:])
    first = [_line(1, 100, 3, 4.0, 3), _line(1, 100, 3, 4.0, 3), _line(2, 100, 3, 1.0, 20), undated]
    _feed(spark, folder, first)
    tables = Tables(spark, folder)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.daily_units(tables)
    assert touched == [[], []]
    daily, late = jobs.daily_units(tables)  # the late lines were not written yet
    assert touched[2:] == [[3], [3]]
    rows = read_published(spark, daily, jobs.DAILY_SCHEMA).collect()
    assert [(r.org_unit_id, r.date.day, r.units_sold, r.lines) for r in rows] == [(100, 3, 4.0, 1)]
    assert [r.txn_id for r in read_published(spark, late, jobs.schemas.TXN_LINES).collect()] == [2]
