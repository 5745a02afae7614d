"""Market allocation queries against their reference SQL."""

import pytest

from treadmark.operators import demand


def test_only_sums_of_an_area_leave_the_task_that_allocates_its_demand(spark):
    shares = spark.createDataFrame(
        [(1, store, f"100{z:02}", 0.5) for store in range(3) for z in range(20)]
        + [(1, 7, "10001", None), (1, 7, None, 0.5), (1, 7, "99999", 0.5)],
        "client_id long, org_unit_id long, zip_code string, units_sold_pct double")
    groups = spark.createDataFrame(
        [(f"100{z:02}", size, "A", None, 2.0, None) for z in range(20) for size in ("s", "t")]
        + [(None, "s", "A", None, 9.0, 9.0)],
        "zip_code string, size_code string, tier string, tire_type string, atd_units double,"
        " exp_tires double")
    got = demand.allocate_demand(shares, groups, demand_rows=450_000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert got.rdd.getNumPartitions() == 9
    assert sorted(map(tuple, got.collect())) == [
        (1, store, size, "A", None, 20.0 if store < 7 else 2.0, None)
        for store in (0, 1, 2, 7) for size in ("s", "t")]
