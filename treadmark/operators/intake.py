"""Sales-line intake: exact-duplicate removal, rejection reasons, lateness.

A feed redelivers some lines as identical rows; those count once. A line
that lacks its date, units or amounts cannot be used by the market and
price jobs and is quarantined with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treadmark.functions.columns import repaired_zip5

MICROS_PER_DAY = 86_400_000_000
ON_TIME_DAYS = 8


def reject_reason() -> Column:
    """First failed check of a sales line, NULL when it passes."""
    date, units = F.col("date"), F.col("units_sold")
    retail, cost = F.col("ext_retail"), F.col("ext_cost")
    return (F.when(date.isNull(), F.lit("missing_date"))
            .when(units.isNull(), F.lit("missing_units"))
            .when(retail.isNull() | cost.isNull(), F.lit("missing_amount")))


def classify(txn: DataFrame) -> DataFrame:
    """Distinct sales lines with their ``reason`` (NULL for accepted lines)."""
    return txn.distinct().withColumn("reason", reject_reason())


def with_repaired_zips(rows: DataFrame, known_zips: DataFrame) -> DataFrame:
    """``rows`` with the ``zip_code`` that their ``customer_zipcode`` stands for
    and its ``status``.

    A code counts only if ``known_zips`` has it. ``status`` is ``valid`` where it
    equals the stored text and ``repaired`` where it differs; without one it is
    ``missing`` for NULL and blank texts and ``unknown`` for others.
    """
    stored = F.col("customer_zipcode")
    known = known_zips.select(F.col("zip_code").alias("known")).distinct()
    found = F.col("known")
    return (rows.join(known, repaired_zip5(stored) == found, "left")
            .withColumn("status", F.when(F.coalesce(F.trim(stored), F.lit("")) == "", "missing")
                        .when(found.isNull(), "unknown").when(found == stored, "valid")
                        .otherwise("repaired"))
            .withColumnRenamed("known", "zip_code"))


def zip_repairs(txn: DataFrame, known_zips: DataFrame) -> DataFrame:
    """Each distinct ``customer_zipcode`` with its repair, lines and units."""
    per_zip = txn.groupBy("customer_zipcode").agg(F.count(F.lit(1)).alias("sales_lines"),
                                                  F.sum("units_sold").alias("units_sold"))
    return with_repaired_zips(per_zip, known_zips).select(
        "customer_zipcode", "zip_code", "status", "sales_lines", "units_sold")


def sale_month(date: str = "date") -> Column:
    return F.date_format(F.col(date), "yyyy-MM")


def day_start_micros(date: Column) -> Column:
    """Microseconds since the epoch at midnight UTC starting ``date``."""
    return F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)


def is_late(date: str = "date", loaded_at: str = "loaded_at",
            days: int = ON_TIME_DAYS) -> Column:
    """Loaded after midnight UTC of the sale date plus ``days`` days."""
    return (F.unix_micros(F.col(loaded_at))
            > day_start_micros(F.col(date)) + F.lit(days * MICROS_PER_DAY))


def delay_days(date: str = "date", loaded_at: str = "loaded_at") -> Column:
    """Whole days from the sale date to the UTC date of arrival."""
    micros = F.unix_micros(F.col(loaded_at))
    arrival_day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
    return arrival_day - F.unix_date(F.col(date)).cast("long")


def late_arrivals(txn: DataFrame) -> DataFrame:
    """Per store, distinct lines that arrived more than a week after the sale."""
    lines = txn.distinct().where(F.col("date").isNotNull())
    late = lines.where(is_late())
    return (late.groupBy("org_unit_id")
            .agg(F.count(F.lit(1)).alias("late_lines"), F.sum("units_sold").alias("late_units"),
                 F.max(delay_days()).alias("max_delay_days")))
