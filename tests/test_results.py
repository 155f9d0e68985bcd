"""Check that every query with an exact result matches its reference SQL on both messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfold.cli import get_query_registry
from tallyfold.plans import profiling
from tallyfold.plans.dining import sql as dining
from tallyfold.plans.league import sql as league
from tallyfold.plans.retail import sql as retail
from tallyfold.plans.stock import sql as stock
from tallyfold.sources import sql as landed
from tallyfold.streaming import sql as stream
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, session_settings

QUERIES = get_query_registry()
_MODULES = {
    "retail": retail,
    "dining": dining,
    "league": league,
    "stock": stock,
    "stream": stream,
    "all": profiling,
}
_LOADS = {
    "retail.load_order_items": landed.LANDED_ORDER_ITEMS,
    "retail.load_products": landed.LANDED_PRODUCTS,
    "stock.load_quotes": landed.LANDED_QUOTES,
    "league.load_matches": landed.LANDED_MATCHES,
    "league.match_file_schemas": landed.MATCH_FILE_SCHEMAS,
}
# Iterative, approximate and ML queries are validated against brute-force results or held-out data instead of SQL.
_WITHOUT_SQL = {
    "retail": """households product_centrality category_itemsets distinct_buyers order_value_quantiles heavy_products
                 fraud_scores customer_segments demand_forecast product_recommendations""",
    "dining": "active_customers return_probability",
    "league": "elo_ratings team_strengths result_forecast season_odds",
    "stock": "range_forecast correlated_peers",
}


def get_reference_sql(name):
    group, function_name = name.split(".")
    if function_name in _WITHOUT_SQL.get(group, "").split():
        return None
    return _LOADS.get(name) or getattr(_MODULES[group], function_name.upper())


def check(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    if get_reference_sql(name):
        assert_matches_sql(result, data_dir, get_reference_sql(name))
    return result


def run_checks_concurrently(request, spark, data_dir):
    """Run the checks for all selected tests that use the calling fixture and return completed futures by query name.

    The checks run concurrently because a single small query leaves cores idle.
    """
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in query_names}


@pytest.fixture(scope="module")
def on_messy_tables(request, spark, messy_dir):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_checks_concurrently(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_checks_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_messy_tables_with_large_data_settings(on_messy_tables, name):
    plan = (
        on_messy_tables[name].result()._jdf.queryExecution().executedPlan().toString()
    )
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, name):
    result = on_empty_tables[name].result()
    assert get_reference_sql(name) or result.collect() == []
