"""Scorecard queries against their reference SQL."""

import pytest

from treadmark.plans import scorecard as sc
from tests.compare import assert_same, duck

CASES = [
    ("eligible_stores", sc.eligible_stores, sc.ELIGIBLE_STORES_SQL),
    ("reward_adjusted_profit", sc.reward_adjusted_profit, sc.REWARD_ADJUSTED_PROFIT_SQL),
    ("brand_reward_value", sc.brand_reward_value, sc.BRAND_REWARD_VALUE_SQL),
    ("resolved_prices", sc.resolved_prices, sc.RESOLVED_PRICES_SQL),
    ("price_source_mix", sc.price_source_mix, sc.PRICE_SOURCE_MIX_SQL),
    ("store_product_measures", sc.store_product_measures, sc.STORE_PRODUCT_MEASURES_SQL),
    ("store_measure_totals", sc.store_measure_totals, sc.STORE_MEASURE_TOTALS_SQL),
    ("store_summary", sc.store_summary, sc.STORE_SUMMARY_SQL),
    ("store_summary_cascade", sc.store_summary_cascade, sc.STORE_SUMMARY_CASCADE_SQL),
    ("scorecard_all_horizons", sc.scorecard_all_horizons, sc.SCORECARD_ALL_HORIZONS_SQL),
    ("brand_scorecard", sc.brand_scorecard, sc.BRAND_SCORECARD_SQL),
    ("parent_unit_rollup", sc.parent_unit_rollup, sc.PARENT_UNIT_ROLLUP_SQL),
    ("client_scorecard_totals", sc.client_scorecard_totals, sc.CLIENT_SCORECARD_TOTALS_SQL),
    ("store_profit_rank", sc.store_profit_rank, sc.STORE_PROFIT_RANK_SQL),
    ("stockout_sellers", sc.stockout_sellers, sc.STOCKOUT_SELLERS_SQL),
    ("dead_stock_value", sc.dead_stock_value, sc.DEAD_STOCK_VALUE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), duck(root), sql)
    if which == "sf001":
        assert n > 0
