"""Data-quality and intake queries against their reference SQL."""

import pytest

from treadmark import schemas
from treadmark.operators import intake
from treadmark.plans import quality as q
from treadmark.sources.sinks import read_published
from treadmark.sources.tables import Tables
from tests.compare import assert_same, duck

CASES = [
    ("transaction_intake", q.transaction_intake, q.TRANSACTION_INTAKE_SQL, True),
    ("transaction_rejects", q.transaction_rejects, q.TRANSACTION_REJECTS_SQL, True),
    ("customer_zip_repair", q.customer_zip_repair, q.CUSTOMER_ZIP_REPAIR_SQL, True),
    ("late_arrivals_by_store", q.late_arrivals_by_store, q.LATE_ARRIVALS_BY_STORE_SQL, True),
    ("demo_unit_orphans", q.demo_unit_orphans, q.DEMO_UNIT_ORPHANS_SQL, True),
    ("pos_horizon_inconsistencies", q.pos_horizon_inconsistencies,
     q.POS_HORIZON_INCONSISTENCIES_SQL, True),
    ("reward_mode_anomalies", q.reward_mode_anomalies, q.REWARD_MODE_ANOMALIES_SQL, True),
    ("price_book_key_conflicts", q.price_book_key_conflicts, q.PRICE_BOOK_KEY_CONFLICTS_SQL,
     True),
    ("market_zip_prefix_conflicts", q.market_zip_prefix_conflicts,
     q.MARKET_ZIP_PREFIX_CONFLICTS_SQL, True),
    ("product_key_conflicts", q.product_key_conflicts, q.PRODUCT_KEY_CONFLICTS_SQL, True),
    ("inventory_key_conflicts", q.inventory_key_conflicts, q.INVENTORY_KEY_CONFLICTS_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,nonempty", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql, nonempty):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), duck(root), sql)
    if which == "sf001" and nonempty:
        assert n > 0


def test_intake_and_rejects_partition_the_distinct_rows(spark, sf001):
    accepted = q.transaction_intake(spark, sf001).count()
    rejected = q.transaction_rejects(spark, sf001).count()
    distinct = duck(sf001).sql("SELECT COUNT(*) FROM (SELECT DISTINCT * FROM txn_lines)")
    assert rejected > 0
    assert accepted + rejected == distinct.fetchall()[0][0]


def test_zip_forms(spark):
    known = spark.createDataFrame([("01234",), ("98101",), ("98101",)], "zip_code string")
    forms = {"98101": ("98101", "valid"), " 98101 ": ("98101", "repaired"),
             "98101-1234": ("98101", "repaired"), "1234": ("01234", "repaired"),
             "98101-": (None, "unknown"), "98101-12": (None, "unknown"),
             "98101\n": (None, "unknown"), "981011234": (None, "unknown"),
             "99999": (None, "unknown"), "": (None, "missing"), "  ": (None, "missing"),
             None: (None, "missing"), "abc": (None, "unknown")}
    rows = spark.createDataFrame([(z,) for z in forms], "customer_zipcode string")
    got = intake.with_repaired_zips(rows, known).collect()
    assert {r.customer_zipcode: (r.zip_code, r.status) for r in got} == forms
    assert len(got) == len(forms)


def test_repaired_and_quarantined_lines_are_all_lines(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    located, unlocated = q.repair_customer_zips(tables)
    good = read_published(spark, located, schemas.TXN_LINES)
    bad = read_published(spark, unlocated, schemas.StructType(
        schemas.TXN_LINES.fields + [schemas.StructField("status", schemas.StringType())]))
    assert good.count() + bad.count() == tables.txn_lines.count()
    assert {r.status for r in bad.select("status").distinct().collect()} <= {"missing", "unknown"}
    again = intake.zip_repairs(good, tables.zip_radius)
    assert again.count() > 0 and again.where("status <> 'valid'").count() == 0
