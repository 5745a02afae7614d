"""Publishing sinks: whole-table replace, typed append, partition replace and
the scoped snapshot refresh, each read back from disk."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from treadmark.sources.sinks import (
    append_typed, read_published, replace_partition, replace_snapshot_slice, replace_table,
)

SCHEMA = StructType([StructField("client_id", LongType()), StructField("name", StringType())])
SLICE = StructType([StructField("snapshot_date", DateType()), StructField("client_id", LongType()),
                    StructField("name", StringType()), StructField("horizon", LongType())])


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="sinks-"), "table")


def test_replace_table_with_empty_result_clears_it(spark):
    path = _folder()
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), path)
    replace_table(spark.createDataFrame([], SCHEMA), path)
    assert read_published(spark, path, SCHEMA).count() == 0


def test_append_typed_binds_by_name_and_casts(spark):
    path = _folder()
    rows = spark.createDataFrame([("a", 1)], "name string, client_id int")
    append_typed(rows, path, SCHEMA)
    append_typed(rows, path, SCHEMA)
    back = read_published(spark, path, SCHEMA)
    assert back.schema["client_id"].dataType == LongType()
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (1, "a")]


def test_replace_partition_touches_only_its_partition(spark):
    path = _folder()
    for row, h in (((1, "a"), 3), ((2, "b"), 6)):
        replace_partition(spark.createDataFrame([row], SCHEMA), path, {"h": h})
    replace_partition(spark.createDataFrame([], SCHEMA), path, {"h": 3})
    back = read_published(spark, path, StructType([*SCHEMA.fields, StructField("h", LongType())]))
    assert [(r["client_id"], r["h"]) for r in back.collect()] == [(2, 6)]


def test_snapshot_slice_refresh_is_scoped_and_idempotent(spark):
    path = _folder()
    day = date(2026, 11, 1)
    both = spark.createDataFrame([(day, 1, "one", 3), (day, 2, "two", 3), (day, None, "none", 3)],
                                 SLICE)
    replace_snapshot_slice(both, path, SLICE, day, 3)
    other_day = spark.createDataFrame([(date(2026, 10, 1), 1, "old", 3)], SLICE)
    replace_snapshot_slice(other_day, path, SLICE, date(2026, 10, 1), 3)
    client_one = F.col("client_id") == 1
    for _ in range(2):  # a rerun changes nothing more
        replace_snapshot_slice(spark.createDataFrame([], SLICE), path, SLICE, day, 3, client_one)
    back = read_published(spark, path, SLICE)
    got = {(str(r["snapshot_date"]), r["client_id"], r["name"]) for r in back.collect()}
    # Client 1 is cleared for the day; client 2, the NULL client and the other day stay.
    assert got == {("2026-11-01", 2, "two"), ("2026-11-01", None, "none"),
                   ("2026-10-01", 1, "old")}
    assert back.count() == 3


def test_a_failed_write_and_a_new_version_leave_readers_alone(spark):
    path = _folder()
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), path)
    held = read_published(spark, path, SCHEMA)
    broken = spark.createDataFrame([(3, "c")], SCHEMA).withColumn(
        "name", F.raise_error(F.lit("stopped on purpose for this test")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(broken, path)
    assert read_published(spark, path, SCHEMA).count() == 2
    replace_table(spark.createDataFrame([(4, "d")], SCHEMA), path)
    assert held.count() == 2
    assert [r.name for r in read_published(spark, path, SCHEMA).collect()] == ["d"]
