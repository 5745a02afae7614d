"""How unit sales respond to price, apart from season and store.

The fit has a constant for every store and product and one for every month.
Subtracting each store-product's own mean removes the first kind, however many there
are. What is left to solve per brand is a system as large as the number of months,
whose sums Spark gathers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treadmark.functions.columns import month_start
from treadmark.operators.scorecard import PAIR
from treadmark.session import settle

MOMENTS = ["n", "x", "y", "xx", "xy", "yy"]
#: Price variation, as a share of what there was before the months were taken out, and
#: per observation, below which it is a rounding error.
LEAST_SHARE, LEAST_VARIATION = 1e-9, 1e-24


def monthly_prices(lines: DataFrame) -> DataFrame:
    """Log price and log units per store, product and month, less their means
    over the months of the same store and product."""
    units = F.sum("units_sold")
    months = (lines.where("units_sold > 0 AND ext_retail > 0")
              .groupBy(*PAIR, month_start(F.col("date")).alias("month"))
              .agg(F.log(F.sum("ext_retail") / units).alias("x"), F.log(units).alias("y")))
    own = Window.partitionBy(*PAIR)
    return months.select(*PAIR, F.col("month").cast("date").alias("month"),
                         *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in ("x", "y")])


def solve(months: pd.DataFrame) -> tuple[float | None, float | None, int]:
    """Elasticity, its standard error and the number of observations of one brand.

    Rows without ``other`` hold the sums of one month; the others hold, for two
    months, the sum of 1 / months over the store-products seen in both.
    """
    sums = months[months.other.isna()].set_index("month")[MOMENTS].sort_index()
    shared = months[months.other.notna()].pivot(index="month", columns="other", values="n")
    shared = shared.reindex(index=sums.index, columns=sums.index).fillna(0).to_numpy(float)
    n, xx, xy, yy = (float(sums[c].sum()) for c in ("n", "xx", "xy", "yy"))
    values, vectors = np.linalg.eigh(np.diag(sums.n.to_numpy(float)) - shared)
    kept = values > 1e-10 * max(values.max(), 1)
    by_month = vectors[:, kept].T @ sums[["x", "y"]].to_numpy(float)
    x, y = (by_month / np.sqrt(values[kept])[:, None]).T
    left = xx - x @ x
    if left <= LEAST_SHARE * xx or xx <= LEAST_VARIATION * n:
        return None, None, int(n)
    slope = (xy - x @ y) / left
    # Each store-product adds 1 to the diagonal sum.
    free = round(n) - (1 + round(np.trace(shared)) + int(kept.sum()))
    rest = max(yy - y @ y - slope * slope * left, 0.0)
    return slope, float(np.sqrt(rest / free / left)) if free > 0 else None, int(n)


def price_elasticity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Elasticity of units to price for each brand, by least squares.

    ``lines`` are distinct sales lines with a product. A store-product counts once
    for each brand that ``products`` lists for it. Brands whose prices never move
    apart from the season have a NULL elasticity.
    """
    prices = settle(monthly_prices(lines))
    brands = products.select("ipm_id", "mfg_name").dropna().distinct()
    sums = prices.join(brands, "ipm_id").groupBy("mfg_name", "month").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
        *[F.sum(F.expr(f"{a} * {b}")).alias(a + b) for a, b in ("xx", "xy", "yy")])
    # Store-products seen in the same months are counted before months are paired.
    seen = (prices.groupBy(*PAIR).agg(F.sort_array(F.collect_list("month")).alias("months"))
            .join(brands, "ipm_id").groupBy("mfg_name", "months")
            .agg((F.count(F.lit(1)) / F.size("months")).alias("n")))
    shared = (seen.withColumn("month", F.explode("months"))
              .withColumn("other", F.explode("months"))
              .groupBy("mfg_name", "month", "other").agg(F.sum("n").alias("n")))

    def fit(months: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(months.mfg_name.iloc[0], *solve(months))],
                            columns=["mfg_name", "elasticity", "std_error", "observations"])

    return (sums.unionByName(shared, allowMissingColumns=True).groupBy("mfg_name")
            .applyInPandas(fit, "mfg_name string, elasticity double, std_error double, "
                                "observations long"))
