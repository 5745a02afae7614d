"""Approximate aggregates built on mergeable sketches.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
partial sketches are built map-side and merged after the shuffle, so a hot
key costs one small sketch per task rather than a set of its values. At
``lg_k`` 12 a sketch is a few kilobytes, exact while it still holds its
values as a list of coupons (small counts), and about 1.6% relative error
beyond. Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 12
QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str, lg_k: int = LG_K) -> Column:
    return F.hll_sketch_agg(column, lg_k)


def estimate(sketch: Column) -> Column:
    """Estimated distinct count of a sketch, 0 for an empty or missing one."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str,
                    lg_k: int = LG_K) -> Column:
    """Per group, the estimated number of distinct non-NULL ``column`` values."""
    return df.groupBy(*keys).agg(estimate(distinct_sketch(column, lg_k)).alias("approx"))


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch: str) -> DataFrame:
    """Union of the sketches of each group, estimated."""
    return df.groupBy(*keys).agg(
        estimate(F.hll_union_agg(sketch, True)).alias("approx"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                     probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles of ``column`` per group."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))


def heavy_hitters(df: DataFrame, keys: Sequence[str], item: str, weight: str,
                  min_share: float) -> DataFrame:
    """Items whose summed ``weight`` exceeds ``min_share`` of their group's total.

    Weights are summed per (group, item) with map-side partial aggregation,
    so the shuffle carries one row per group and item per task; group totals
    come from the same aggregate.
    """
    per_item = df.groupBy(*keys, item).agg(F.sum(weight).alias("units"))
    totals = per_item.groupBy(*keys).agg(F.sum("units").alias("group_units"))
    return (per_item.join(totals, list(keys))
            .where(F.col("units") > F.lit(min_share) * F.col("group_units"))
            .select(*keys, item, "units"))
