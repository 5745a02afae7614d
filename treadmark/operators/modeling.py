"""Grouped statistics for the planning jobs.

Every statistic here is a closed form over sums, so it runs as one grouped
aggregation with map-side partial sums: a group's rows are never gathered
into one task, and a group holding a third of all rows costs no more than
its share of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fits with fewer observations than this are not reported.
MIN_FIT_ROWS = 3
# Relative size below which the normal equations count as singular.
SINGULAR = 1e-9


def two_signal_fit(df: DataFrame, keys: Sequence[str], y: str, x1: str, x2: str) -> DataFrame:
    """Least-squares fit ``y ~ b1 * x1 + b2 * x2`` (no intercept) per group.

    Returns, per group, ``observations``, the totals of ``y``, ``x1`` and
    ``x2``, the correlations of ``y`` with each signal, the single-signal
    slopes, the two-signal coefficients ``coef_<x1>`` and ``coef_<x2>``
    and the fit's ``r2`` (against the mean of ``y``). Coefficients are NULL
    when the group has too few rows or the signals are collinear.
    """
    a, b, t = F.col(x1), F.col(x2), F.col(y)
    rows = df.where(a.isNotNull() & b.isNotNull() & t.isNotNull())
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(t).alias("sy"), F.sum(a).alias("s1"), F.sum(b).alias("s2"),
        F.sum(a * a).alias("s11"), F.sum(b * b).alias("s22"), F.sum(a * b).alias("s12"),
        F.sum(a * t).alias("s1y"), F.sum(b * t).alias("s2y"), F.sum(t * t).alias("syy"))
    s11, s22, s12 = F.col("s11"), F.col("s22"), F.col("s12")
    s1y, s2y = F.col("s1y"), F.col("s2y")
    n, sy = F.col("observations"), F.col("sy")
    spread_y = n * F.col("syy") - sy * sy

    def corr(sx: Column, sxx: Column, sxy: Column) -> Column:
        spread = (n * sxx - sx * sx) * spread_y
        return F.when(spread > 0, (n * sxy - sx * sy) / F.sqrt(spread))

    sums = sums.withColumns({f"corr_{x1}": corr(F.col("s1"), s11, s1y),
                             f"corr_{x2}": corr(F.col("s2"), s22, s2y)})
    det = s11 * s22 - s12 * s12
    solvable = (F.col("observations") >= MIN_FIT_ROWS) & (det > F.lit(SINGULAR) * s11 * s22)
    c1 = F.when(solvable, (s22 * s1y - s12 * s2y) / det)
    c2 = F.when(solvable, (s11 * s2y - s12 * s1y) / det)
    fitted = sums.withColumns({f"coef_{x1}": c1, f"coef_{x2}": c2})
    sse = F.col("syy") - F.col(f"coef_{x1}") * s1y - F.col(f"coef_{x2}") * s2y
    sst = F.col("syy") - sy * sy / n
    return fitted.select(
        *keys, "observations",
        F.col("sy").alias(f"total_{y}"), F.col("s1").alias(f"total_{x1}"),
        F.col("s2").alias(f"total_{x2}"), f"corr_{x1}", f"corr_{x2}",
        F.try_divide(s1y, s11).alias(f"{y}_per_{x1}"),
        F.try_divide(s2y, s22).alias(f"{y}_per_{x2}"),
        f"coef_{x1}", f"coef_{x2}",
        F.when(sst > 0, F.least(F.lit(1.0), 1 - sse / sst)).alias("r2"))


def contribution_weights(coef1: Column, total1: Column, coef2: Column,
                         total2: Column) -> tuple[Column, Column]:
    """Shares of the fitted total that each signal explains, as blend weights.

    A negative coefficient explains nothing and gets weight 0; with neither
    signal explaining anything both weights are NULL.
    """
    part1 = F.greatest(coef1, F.lit(0.0)) * total1
    part2 = F.greatest(coef2, F.lit(0.0)) * total2
    whole = part1 + part2
    return (F.when(whole > 0, part1 / whole), F.when(whole > 0, part2 / whole))
