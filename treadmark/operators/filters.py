"""Row filters shared by the market, price and scorecard jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treadmark.functions.columns import (
    first_of_next_month, last_day_of_window, shift_months,
)


def exclude_vendors(txn: DataFrame, vendor_ids: Iterable[int]) -> DataFrame:
    """Drop lines of the listed vendors and lines with no vendor."""
    vendor = F.col("vendor_id")
    return txn.where(vendor.isNotNull() & ~vendor.isin(list(vendor_ids)))


def trailing_sales(txn: DataFrame, as_of: date, months: int) -> DataFrame:
    """Lines dated strictly after ``as_of`` minus ``months`` months.

    The bound is a literal date, so the filter reaches the Parquet scan.
    """
    return txn.where(F.col("date") > F.lit(shift_months(as_of, -months)))


def forward_window(demand: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Demand dated in the ``horizon`` whole months after ``as_of``.

    A twelve-month horizon keeps every row, past and undated ones included,
    as the published allocation always has.
    """
    if horizon == 12:
        return demand
    start = first_of_next_month(as_of)
    end = last_day_of_window(as_of, horizon)
    return demand.where(F.col("date").between(F.lit(start), F.lit(end)))


def latest_snapshot(df: DataFrame, as_of: date, max_age_months: int = 1,
                    column: str = "snapshot_date") -> DataFrame:
    """Rows of the newest snapshot no older than ``max_age_months`` before ``as_of``.

    With no snapshot that recent the result is empty. The newest date is a
    one-row aggregate, joined back with a left semi join.
    """
    recent = df.where(F.col(column) >= F.lit(shift_months(as_of, -max_age_months)))
    newest = recent.agg(F.max(column).alias(column))
    return recent.join(newest, on=column, how="left_semi")


def bounded_snapshot(df: DataFrame, as_of: date, max_age_months: int = 1,
                     column: str = "snapshot_date") -> DataFrame:
    """Like :func:`latest_snapshot`, ignoring snapshots dated after ``as_of``."""
    return latest_snapshot(df.where(F.col(column) <= F.lit(as_of)), as_of,
                           max_age_months, column)
