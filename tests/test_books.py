"""Monthly books, rollups, latest prices and returns against SQL and plain loops."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from tests.compare import assert_same, duck
from treadmark import schemas
from treadmark.operators import books
from treadmark.plans import books as p
from treadmark.sources.sinks import read_published
from treadmark.sources.tables import Tables

CASES = [
    ("sales_month_close", p.sales_month_close, p.SALES_MONTH_CLOSE_SQL),
    ("pos_sales_rollups", p.pos_sales_rollups, p.POS_SALES_ROLLUPS_SQL),
    ("latest_prices", p.latest_prices, p.LATEST_PRICES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same(query(spark, root), duck(root), sql) > 0


def _line(txn_id, sold, loaded, units=2.0, store=7, retail=10.0):
    return (txn_id, 1, store, 7, "0000001", "98101", sold, units, retail, 5.0, loaded)


def test_closed_books_stay_and_later_changes_go_to_the_open_month(spark, tmp_path):
    day, moment = datetime.date, datetime.datetime
    folder = tmp_path / "txn_lines.parquet"

    def deliver(*lines):
        spark.createDataFrame(lines, schemas.TXN_LINES).write.mode("append").parquet(str(folder))

    def booked():
        path = p.post_books(Tables(spark, str(tmp_path)))
        return {(r.org_unit_id, r.sale_month.month, r.book_month.month): r.units_sold
                for r in read_published(spark, path, schemas.SALES_BOOKS).collect()}

    # Midnight at the start of the eighth is the last moment of the month before.
    deliver(_line(1, day(2026, 3, 5), moment(2026, 3, 6)),
            _line(2, day(2026, 3, 9), moment(2026, 4, 8)),
            _line(3, day(2026, 4, 9), moment(2026, 4, 10)))
    first = {(7, 3, 3): 4.0, (7, 4, 4): 2.0}
    assert booked() == first and booked() == first
    # Line 1 moves to another store after March is closed; line 4 comes late.
    deliver(_line(1, day(2026, 3, 5), moment(2026, 4, 20), store=8),
            _line(4, day(2026, 3, 1), moment(2026, 5, 9), units=1.0))
    assert booked() == first | {(7, 3, 4): -2.0, (8, 3, 4): 2.0, (7, 3, 5): 1.0}


def test_returns_take_from_the_latest_sales_left(spark):
    rng = random.Random(4)
    start = datetime.date(2026, 1, 1)
    rows = [_line(i, start + datetime.timedelta(rng.randrange(12)), datetime.datetime(2026, 5, 1),
                  float(rng.choice([1, 2, 3, 0, -1, -2, -4])), rng.randrange(4),
                  rng.choice([None, 30.0])) for i in range(300)]
    lines = spark.createDataFrame(rows, schemas.TXN_LINES)
    # One entry per unit sold, taken from the end.
    expected, stacks = defaultdict(int), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[6], r[7] < 0, r[0])):
        stack = stacks[row[2]]
        if row[7] > 0:
            stack += [row] * int(row[7])
        for _ in range(int(-row[7])):
            expected[row[0], stack.pop()[0] if stack else None] += 1
    found = books.settled_returns(lines).collect()
    assert {(r.return_txn_id, r.sale_txn_id): r.units for r in found} == expected
    assert len(found) == len(expected) and None in {s for _, s in expected}
    by_id = {r[0]: r for r in rows}
    for r in found:
        back, sale = by_id[r.return_txn_id], by_id.get(r.sale_txn_id)
        assert r.days == (sale and (back[6] - sale[6]).days)
        assert (r.refund is None) == (back[8] is None)
        assert r.paid == (None if sale is None or sale[8] is None
                          else pytest.approx(r.units * sale[8] / sale[7]))


def test_means_never_leave_the_range_of_their_prices(spark):
    rows = [(1, i, "a", 0.1, 0.7) for i in range(3)]
    store = spark.createDataFrame(rows, "client_id long, org_unit_id long, ipm_id string, "
                                        "cost double, retail double")
    mean = books.mean_prices(books.price_sums(store), ["ipm_id"]).first()
    assert (mean.cost, mean.retail) == (0.1, 0.7)
