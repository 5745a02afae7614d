"""Monthly books, sales rollups, latest prices and returns, from raw sales lines."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treadmark.functions.columns import month_start, shift_months
from treadmark.operators.intake import MICROS_PER_DAY, reject_reason
from treadmark.operators.scorecard import PAIR

AMOUNTS = ["units_sold", "ext_retail", "ext_cost"]
#: Days of the next month during which a month's books stay open.
OPEN_DAYS = 7
PRICES = ["cost", "retail"]


def _exact(amount: Column) -> Column:
    """An amount whose sums do not depend on the order of the rows."""
    return amount.cast("decimal(28,8)")


def _cents(total: Column) -> Column:
    return F.round(total, 2).cast("double")


def product_lines(txn: DataFrame) -> DataFrame:
    """Usable sales lines with a product, each delivered line once.

    They are dealt by store and product, which serves the removal of repeats and
    all sums per store and product that follow, so the lines move once.
    """
    usable = txn.where(reject_reason().isNull() & F.col("ipm_id").isNotNull())
    return usable.repartition(*PAIR).distinct()


def sales_rollups(lines: DataFrame, as_of: date, horizons: Sequence[int]) -> DataFrame:
    """Sales per store and product over several trailing horizons, in months.

    All horizons are summed in one pass. Unit prices are NULL where returns
    outweigh sales.
    """
    def one(horizon: int) -> Column:
        inside = F.col("date") > F.lit(shift_months(as_of, -horizon))
        units, cost, retail = (F.round(F.sum(F.when(inside, _exact(F.col(c)))), 2)
                               for c in ("units_sold", "ext_cost", "ext_retail"))
        return F.struct(F.lit(horizon).cast("long").alias("horizon"), units.alias("units"),
                        cost.alias("cost"), retail.alias("retail"))

    rows = (lines.where(F.col("date") > F.lit(shift_months(as_of, -max(horizons))))
            .groupBy(*PAIR).agg(F.array(*map(one, horizons)).alias("sums"))
            .select(*PAIR, F.inline("sums")).where("units IS NOT NULL"))
    units, cost, retail = (F.col(c).cast("double") for c in ("units", "cost", "retail"))
    return rows.select(
        "horizon", *PAIR, units.alias("store_units"),
        (F.col("retail") - F.col("cost")).cast("double").alias("store_profit"),
        cost.alias("total_cost"), retail.alias("total_retail"),
        F.when(units > 0, cost / units).alias("cost"),
        F.when(units > 0, retail / units).alias("retail"))


def latest_store_prices(lines: DataFrame, as_of: date) -> DataFrame:
    """Unit cost and retail of each store and product on its latest day of sale."""
    days = (lines.where((F.col("units_sold") > 0) & (F.col("date") <= F.lit(as_of)))
            .groupBy(*PAIR, "date").agg(*[F.sum(_exact(F.col(c))).cast("double").alias(c)
                                          for c in AMOUNTS]))
    return (days.groupBy(*PAIR).agg(F.max(F.struct("date", *AMOUNTS)).alias("day"))
            .select(*PAIR, (F.col("day.ext_cost") / F.col("day.units_sold")).alias("cost"),
                    (F.col("day.ext_retail") / F.col("day.units_sold")).alias("retail")))


def price_sums(store_prices: DataFrame) -> DataFrame:
    """Number, sum and range of the store prices of each product, from which
    :func:`mean_prices` makes means at any level above."""
    return store_prices.groupBy("ipm_id").agg(
        F.count(F.lit(1)).alias("stores"),
        *[f(p).alias(f"{name}_{p}") for p in PRICES
          for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max))])


def mean_prices(sums: DataFrame, keys: Sequence[str],
                products: DataFrame | None = None) -> DataFrame:
    """Mean cost and retail of the store prices behind each combination of ``keys``.

    ``products`` gives the keys of each ``ipm_id``; repeated entries count once,
    and NULL keys not at all. Rounding never takes a mean out of its range.
    """
    if products is not None:
        named = products.select("ipm_id", *keys).dropna().distinct()
        sums = sums.join(named, "ipm_id")

    def mean(price: str) -> Column:
        value = F.sum(f"sum_{price}") / F.sum("stores")
        return F.least(F.greatest(value, F.min(f"min_{price}")), F.max(f"max_{price}"))

    return sums.groupBy(*keys).agg(*[mean(p).alias(p) for p in PRICES])


def first_open_month(loaded_at: Column) -> Column:
    """The earliest month whose books are open when a line arrives.

    Books stay open up to midnight UTC at the start of the eighth of the next month.
    """
    moment = F.unix_micros(loaded_at) - F.lit(OPEN_DAYS * MICROS_PER_DAY + 1)
    days = F.floor(moment / F.lit(MICROS_PER_DAY)).cast("int")
    return month_start(F.date_from_unix_date(days)).cast("date")


def book_postings(txn: DataFrame) -> DataFrame:
    """What each version of each sales line adds to and takes from the books.

    A version is a distinct row of one ``txn_id``. On arrival it adds its amounts
    and takes back those of the version before it, each in its own store and
    sale month. Both are booked in the first month, from the sale month on, that is
    still open then.
    """
    rest = [c for c in txn.columns if c not in ("txn_id", "loaded_at")]
    arrival = Window.partitionBy("txn_id").orderBy("loaded_at", *rest)
    content = F.struct("client_id", "org_unit_id", "date", *AMOUNTS)
    versions = txn.repartition("txn_id").distinct().select(
        first_open_month(F.col("loaded_at")).alias("open"), content.alias("now"),
        F.lag(content).over(arrival).alias("before"))
    signed = versions.select("open", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("line")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line")))).alias("p"))
    month = month_start(F.col("p.line.date")).cast("date")
    return signed.where("p.line.date IS NOT NULL").select(
        "p.line.client_id", "p.line.org_unit_id", month.alias("sale_month"),
        F.greatest(month, F.col("open")).alias("book_month"),
        *[(F.col("p.sign") * F.coalesce(_exact(F.col(f"p.line.{c}")), F.lit(0))).alias(c)
          for c in AMOUNTS])


def book_totals(postings: DataFrame) -> DataFrame:
    """Postings summed per store, sale month and book month."""
    return postings.groupBy("client_id", "org_unit_id", "sale_month", "book_month").agg(
        *[_cents(F.sum(c)).alias(c) for c in AMOUNTS])


def settle(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Match returns to the latest sales before them that have units left.

    Rows are ``(key, txn_id, day, units, retail, returned_later)``, sorted by key and
    time, with whole ``units``, below 0 for returns. Yields return, sale, key, units,
    days between them, refund and price paid. Only sales that later returns can
    still reach are held, so memory grows with returned units, not with sales.
    """
    current, held, open_units = None, deque(), 0
    for key, txn_id, day, units, retail, later in rows:
        if key != current:
            current, held, open_units = key, deque(), 0
        each = None if retail is None else retail / units
        if units > 0:
            held.append([txn_id, day, units, each])
            open_units += units
        else:
            due = -units
            while due and held:
                sale = held[-1]
                taken = min(due, sale[2])
                yield (txn_id, sale[0], *key, taken / 100, day - sale[1],
                       None if each is None else taken * each,
                       None if sale[3] is None else taken * sale[3])
                due -= taken
                sale[2] -= taken
                open_units -= taken
                if not sale[2]:
                    held.pop()
            if due:
                yield (txn_id, None, *key, due / 100, None,
                       None if each is None else due * each, None)
        while held and open_units - held[0][2] >= later:
            open_units -= held.popleft()[2]


def settled_returns(lines: DataFrame) -> DataFrame:
    """Every return with the sales that it takes units from.

    ``lines`` has one row per ``txn_id``. Lines without product, date or units are
    left out. Stores and products without returns are dropped before the lines
    are put in order.
    """
    units = F.round(F.col("units_sold") * 100).cast("long")
    moves = lines.where("ipm_id IS NOT NULL AND date IS NOT NULL").select(
        *PAIR, "txn_id", F.unix_date("date").alias("day"), units.alias("units"),
        F.col("ext_retail").alias("retail")).where("units <> 0")
    pair = Window.partitionBy(*PAIR)
    order = [F.col("day"), F.col("units") < 0, F.col("txn_id")]
    returned_units = F.greatest(-F.col("units"), F.lit(0))
    later = F.sum(returned_units).over(pair) - F.sum(returned_units).over(
        pair.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    returned = moves.where("units < 0").select(*PAIR).distinct()
    same = [moves[c].eqNullSafe(returned[c]) for c in PAIR]
    ordered = (moves.join(returned, same, "left_semi")
               .withColumn("later", later)
               .repartition(*PAIR).sortWithinPartitions(*PAIR, *order)
               .select(*PAIR, "txn_id", "day", "units", "retail", "later"))
    out = pa.schema([("return_txn_id", pa.int64()), ("sale_txn_id", pa.int64()),
                     ("client_id", pa.int64()), ("org_unit_id", pa.int64()),
                     ("ipm_id", pa.string()), ("units", pa.float64()), ("days", pa.int64()),
                     ("refund", pa.float64()), ("paid", pa.float64())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row[:3], *row[3:]) for batch in batches
                for row in zip(*[c.to_pylist() for c in batch.columns]))
        found = []
        for match in settle(rows):
            found.append(match)
            if len(found) == 10_000:
                yield _batch(found, out)
                found = []
        if found:
            yield _batch(found, out)

    return ordered.mapInArrow(walk, "return_txn_id long, sale_txn_id long, client_id long, "
                                    "org_unit_id long, ipm_id string, units double, days long, "
                                    "refund double, paid double")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
