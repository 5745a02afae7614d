"""Key-conflict and anomaly checks on the input tables.

Each check is a grouped aggregate or an anti join: it finds the repeated
keys and unrecognised values that silently multiply or change rows in the
market, price and scorecard jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treadmark.operators.scorecard import PRICE_LEVELS

KNOWN_REWARD_MODES = ["dollars", "percent"]

# Key columns of each price_book level.
PRICE_LEVEL_KEYS = {
    "store": ["client_id", "org_unit_id", "ipm_id"],
    "product": ["ipm_id"],
    "style": ["style", "mfg_name"],
    "brand": ["mfg_name"],
}


def repeated_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Keys held by two or more rows, with ``row_count`` and extra aggregates."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *aggs)
            .where(F.col("row_count") >= 2))


def distinct_rows(columns: Sequence[str]) -> Column:
    """Number of distinct rows over ``columns``, NULLs equal to each other."""
    return F.count_distinct(F.struct(*columns))


def price_key_conflicts(price_book: DataFrame) -> DataFrame:
    """Price keys listed more than once within one price level."""
    level = F.col("price_level")
    key = F.lit(None).cast("array<string>")
    for name, cols in PRICE_LEVEL_KEYS.items():
        key = F.when(level == name, F.array(*[F.col(c).cast("string") for c in cols])) \
            .otherwise(key)
    keyed = (price_book.where(level.isin(list(PRICE_LEVEL_KEYS)))
             .select("price_level", key.alias("key")))
    return (repeated_keys(keyed, ["price_level", "key"])
            .select("price_level",
                    F.array_join(F.transform("key", lambda v: F.coalesce(v, F.lit(""))), "|")
                    .alias("key_text"),
                    "row_count"))


def reward_anomalies(rewards: DataFrame) -> DataFrame:
    """Reward rows with a mode the profit adjustment ignores, or no value."""
    known = F.coalesce(F.col("reward_mode").isin(KNOWN_REWARD_MODES), F.lit(False))
    issue = (F.when(~known, F.lit("unknown_mode"))
             .when(F.col("reward_value").isNull(), F.lit("missing_value")))
    return (rewards.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("client_id", "mfg_name", "reward_mode", "reward_value", "issue"))


def horizon_inconsistencies(pos_sales: DataFrame) -> DataFrame:
    """POS rows whose shorter horizon shows more units than a longer one.

    POS rows are unique per store, product and horizon, so each key pairs at
    most as many rows as there are horizons.
    """
    keys = ["client_id", "org_unit_id", "ipm_id"]
    known = pos_sales.where(F.col("store_units").isNotNull()).select(
        *keys, "horizon", "store_units")
    short = known.select(*keys, F.col("horizon").alias("short_horizon"),
                         F.col("store_units").alias("short_units"))
    long = known.select(*keys, F.col("horizon").alias("long_horizon"),
                        F.col("store_units").alias("long_units"))
    return (short.join(long, keys)
            .where((F.col("short_horizon") < F.col("long_horizon"))
                   & (F.col("short_units") > F.col("long_units")))
            .select(*keys, "short_horizon", "long_horizon", "short_units", "long_units"))


def orphan_demo_units(demo_units: DataFrame, org_units: DataFrame) -> DataFrame:
    """Demo listings whose id matches no org unit."""
    return (demo_units.join(org_units.select(F.col("org_unit_id").alias("demo_org_unit_id")),
                            "demo_org_unit_id", "left_anti")
            .groupBy("demo_org_unit_id").agg(F.count(F.lit(1)).alias("listings")))


__all__ = ["PRICE_LEVELS", "distinct_rows", "horizon_inconsistencies", "orphan_demo_units",
           "price_key_conflicts", "repeated_keys", "reward_anomalies"]
