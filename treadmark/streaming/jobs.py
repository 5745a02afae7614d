"""Streaming jobs: deduplicating ingest, running totals, ZIP shares and
daily store units."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark import schemas
from treadmark.defaults import DEFAULT_AS_OF
from treadmark.operators import demand, intake
from treadmark.sources.sinks import (
    is_published, read_or_empty, read_published, replace_partitions, replace_table,
)
from treadmark.sources.tables import Tables
from treadmark.streaming.merge import _null_safe_join, merge_into
from treadmark.streaming.source import checkpoint_for, run_available, sales_stream

TXN_KEY = ["txn_id"]
TXN_COLUMNS = [f.name for f in schemas.TXN_LINES.fields]
# A redelivered line replaces the earlier one: latest arrival first, then the
# remaining columns in table order.
LATEST_ORDER = ["loaded_at", *[c for c in TXN_COLUMNS if c not in ("txn_id", "loaded_at")]]
PRODUCT_KEY = ["client_id", "org_unit_id", "ipm_id"]

SALES_TABLE = "sales_lines_stream"
TOTALS_LINES_TABLE = "sales_totals_lines"
TOTALS_TABLE = "store_product_sales"
SHARE_TABLE = "store_zip_share_stream"
FIRST_ARRIVALS_TABLE = "first_arrivals"
DAILY_TABLE = "daily_store_units"
LATE_TABLE = "late_sales_lines"

TOTALS_SCHEMA = schemas.StructType([
    schemas.StructField("client_id", schemas.LongType()),
    schemas.StructField("org_unit_id", schemas.LongType()),
    schemas.StructField("ipm_id", schemas.StringType()),
    schemas.StructField("units_sold", schemas.DoubleType()),
    schemas.StructField("ext_retail", schemas.DoubleType()),
    schemas.StructField("ext_cost", schemas.DoubleType()),
    schemas.StructField("line_count", schemas.LongType()),
    schemas.StructField("last_loaded_at", schemas.TimestampType()),
])
SHARE_SCHEMA = schemas.StructType([
    schemas.StructField("client_id", schemas.LongType()),
    schemas.StructField("org_unit_id", schemas.LongType()),
    schemas.StructField("zip_code", schemas.StringType()),
    schemas.StructField("units_sold_pct", schemas.DoubleType()),
])
DAILY_SCHEMA = schemas.StructType([
    schemas.StructField("org_unit_id", schemas.LongType()),
    schemas.StructField("units_sold", schemas.DoubleType()),
    schemas.StructField("lines", schemas.LongType()),
    schemas.StructField("date", schemas.DateType()),
])


def arrived_lines(tables: Tables) -> DataFrame:
    """The feed with all that has arrived in one batch.

    A batch rewrites every date it touches, and a file may hold lines of any date, so
    a backlog taken file by file would rewrite the whole table for each file.
    """
    return sales_stream(tables.spark, tables.root, files_per_batch=None)


def _record(tables: Tables, job: str, batch_id: int) -> str:
    """Where a job keeps what one batch changed, beside the job's progress."""
    return posixpath.join(checkpoint_for(tables, job), "changes", f"batch-{batch_id}")


def ingest_lines(tables: Tables, stream: DataFrame | None = None,
                 redeliveries_keep_date: bool = False) -> str:
    """Merge the stream into the sales table, one row per ``txn_id``.

    With ``redeliveries_keep_date`` (a feed whose redelivered lines keep
    their sale date) each batch looks up earlier versions only in the date
    partitions it writes, instead of in the key column of the whole table.
    """
    path = tables.output_path(SALES_TABLE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, path, schemas.TXN_LINES, TXN_KEY, LATEST_ORDER, "max",
                   same_partition=redeliveries_keep_date)

    source = stream if stream is not None else arrived_lines(tables)
    run_available(source.writeStream.foreachBatch(merge),
                  checkpoint_for(tables, "incremental_transaction_ingest"))
    return path


def product_totals(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(*PRODUCT_KEY)
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("ext_retail").alias("ext_retail"),
                 F.sum("ext_cost").alias("ext_cost"), F.count(F.lit(1)).alias("line_count"),
                 F.max("loaded_at").alias("last_loaded_at")))


def upsert_totals(tables: Tables, stream: DataFrame | None = None,
                  redeliveries_keep_date: bool = False) -> str:
    """Keep per store-product totals of the deduplicated lines up to date.

    Each batch merges its lines, then recomputes the totals of only the keys
    whose lines changed and swaps them into the totals table. The changes are on
    record, so a batch stopped between the two and replayed also refreshes keys
    that lost a line. See :func:`ingest_lines` for ``redeliveries_keep_date``.
    """
    spark = tables.spark
    lines_path = tables.output_path(TOTALS_LINES_TABLE)
    totals_path = tables.output_path(TOTALS_TABLE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = merge_into(batch, lines_path, schemas.TXN_LINES, TXN_KEY, LATEST_ORDER, "max",
                             same_partition=redeliveries_keep_date,
                             record=_record(tables, "store_product_sales_upsert", batch_id))
        lines = read_or_empty(spark, lines_path, schemas.TXN_LINES)
        if not is_published(spark, totals_path):
            # Without earlier totals every key is new, so no line has to be matched.
            replace_table(product_totals(lines), totals_path)
            return
        keys = changed.select(*PRODUCT_KEY).distinct()
        fresh = product_totals(_null_safe_join(lines, keys, PRODUCT_KEY, "left_semi"))
        current = read_or_empty(spark, totals_path, TOTALS_SCHEMA)
        kept = _null_safe_join(current, keys, PRODUCT_KEY, "left_anti")
        replace_table(kept.unionByName(fresh), totals_path)

    source = stream if stream is not None else arrived_lines(tables)
    run_available(source.writeStream.foreachBatch(merge),
                  checkpoint_for(tables, "store_product_sales_upsert"))
    return totals_path


def maintain_zip_share(tables: Tables, as_of: date = DEFAULT_AS_OF, horizon: int = 3,
                       stream: DataFrame | None = None) -> str:
    """Stateful units per (store, ZIP); each batch republishes the shares.

    The state holds one row per client, store and customer ZIP, not per
    line; every batch replaces the share table from the complete aggregate.
    """
    path = tables.output_path(SHARE_TABLE)
    source = stream if stream is not None else arrived_lines(tables)
    units = demand.zip_units(demand.market_sales_lines(source, as_of, horizon))

    def publish(aggregate: DataFrame, batch_id: int) -> None:
        shares = demand.zip_share(aggregate, tables.org_units, tables.market_zip_codes)
        replace_table(shares.to(SHARE_SCHEMA), path)

    run_available(units.writeStream.outputMode("complete").foreachBatch(publish),
                  checkpoint_for(tables, "streaming_store_zip_share"))
    return path


def daily_units(tables: Tables, stream: DataFrame | None = None,
                redeliveries_keep_date: bool = False) -> tuple[str, str]:
    """Daily on-time units and lines per store; late lines go to a side table.

    Each line's first arrival is kept, and dropped when it has no date. A line is on time until eight days
    after midnight UTC of its sale date, so a day is closed a week after it
    ends and later lines never change it. Each batch recomputes only the
    days its lines touched. See :func:`ingest_lines` for
    ``redeliveries_keep_date``.
    """
    spark = tables.spark
    firsts_path = tables.output_path(FIRST_ARRIVALS_TABLE)
    daily_path = tables.output_path(DAILY_TABLE)
    late_path = tables.output_path(LATE_TABLE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = merge_into(batch, firsts_path, schemas.TXN_LINES, TXN_KEY,
                             LATEST_ORDER, "min", same_partition=redeliveries_keep_date,
                             record=_record(tables, "streaming_daily_store_units", batch_id))
        firsts = read_or_empty(spark, firsts_path, schemas.TXN_LINES).where(
            F.col("date").isNotNull())
        days = []
        if is_published(spark, daily_path) or is_published(spark, late_path):
            # The dates one batch touched: a short list, so the reread of first
            # arrivals is pruned to those partitions. The first days replace none.
            days = [row[0] for row in
                    changed.select("date").where(F.col("date").isNotNull()).distinct().collect()]
            firsts = firsts.where(F.col("date").isin(days) if days else F.lit(False))
        on_time = firsts.where(~intake.is_late())
        counts = (on_time.groupBy("org_unit_id", "date")
                  .agg(F.sum("units_sold").alias("units_sold"),
                       F.count(F.lit(1)).alias("lines")))
        replace_partitions(counts.select(*DAILY_SCHEMA.names), daily_path, "date", days)
        replace_partitions(firsts.where(intake.is_late()), late_path, "date", days)

    source = stream if stream is not None else arrived_lines(tables)
    run_available(source.writeStream.foreachBatch(merge),
                  checkpoint_for(tables, "streaming_daily_store_units"))
    return daily_path, late_path


# Queries: (spark, root) -> DataFrame.

def incremental_transaction_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the deduplicated sales table and return it."""
    tables = Tables(spark, root)
    return read_published(spark, ingest_lines(tables), schemas.TXN_LINES).select(*TXN_COLUMNS)


def store_product_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into running store-product totals and return them."""
    tables = Tables(spark, root)
    return read_published(spark, upsert_totals(tables), TOTALS_SCHEMA)


def streaming_store_zip_share(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the store ZIP-share table and return it."""
    tables = Tables(spark, root)
    return read_published(spark, maintain_zip_share(tables), SHARE_SCHEMA)


def streaming_daily_store_units(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into daily store units and return them."""
    tables = Tables(spark, root)
    daily_path, _ = daily_units(tables)
    return read_or_empty(spark, daily_path, DAILY_SCHEMA).select(
        "org_unit_id", "date", "units_sold", "lines")


# Reference SQL (DuckDB dialect) for the final tables.

INCREMENTAL_TRANSACTION_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id
    ORDER BY loaded_at DESC, client_id DESC NULLS LAST, org_unit_id DESC NULLS LAST,
             vendor_id DESC NULLS LAST, ipm_id DESC NULLS LAST,
             customer_zipcode DESC NULLS LAST, date DESC NULLS LAST,
             units_sold DESC NULLS LAST, ext_retail DESC NULLS LAST,
             ext_cost DESC NULLS LAST) AS rn
  FROM txn_lines)
WHERE rn = 1
"""

STORE_PRODUCT_SALES_UPSERT_SQL = ("WITH latest AS (" + INCREMENTAL_TRANSACTION_INGEST_SQL + """)
SELECT client_id, org_unit_id, ipm_id, SUM(units_sold) AS units_sold,
       SUM(ext_retail) AS ext_retail, SUM(ext_cost) AS ext_cost, COUNT(*) AS line_count,
       MAX(loaded_at) AS last_loaded_at
FROM latest GROUP BY client_id, org_unit_id, ipm_id
""")

STREAMING_DAILY_STORE_UNITS_SQL = """
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY txn_id
      ORDER BY loaded_at ASC, client_id ASC NULLS FIRST, org_unit_id ASC NULLS FIRST,
               vendor_id ASC NULLS FIRST, ipm_id ASC NULLS FIRST,
               customer_zipcode ASC NULLS FIRST, date ASC NULLS FIRST,
               units_sold ASC NULLS FIRST, ext_retail ASC NULLS FIRST,
               ext_cost ASC NULLS FIRST) AS rn
    FROM txn_lines)
  WHERE rn = 1 AND date IS NOT NULL)
SELECT org_unit_id, date, SUM(units_sold) AS units_sold, COUNT(*) AS lines
FROM firsts
WHERE epoch_us(loaded_at) <= ((date - DATE '1970-01-01') + 8) * 86400000000
GROUP BY org_unit_id, date
"""
