"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["txn_lines", "org_units", "demo_units", "market_zip_codes", "market_demand",
          "zip_radius", "product_master", "tire_types", "inventory", "pos_sales",
          "price_book", "backend_rewards"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 6))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None) if value.tzinfo is None
                else value.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if value is None:
        return ("",)
    return ("v", value)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return _norm(a) == _norm(b)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark rows equal the SQL rows (order ignored); return the count."""
    cols = columns or spark_df.columns
    got = rows_of_spark(spark_df.select(*cols))
    rel = con.sql(sql)
    names = rel.columns
    want = [tuple(row[names.index(c)] for c in cols) for row in rel.fetchall()]
    key = lambda row: tuple(_norm(v) for v in row)
    got.sort(key=key)
    want.sort(key=key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
    return len(got)
