"""Check result ordering and the physical plan properties that affect performance on large tables."""

import re

import pytest

from tallyfold.cli import get_query_registry
from tests.support import LARGE_DATA_SETTINGS, session_settings

QUERIES = get_query_registry()

SORT_KEYS = {
    "league.champions": "league season",
    "league.season_table": "league team_rank",
    "league.relegated": "league season team_rank",
    "league.title_race_gaps": "league gap_1_2 gap_1_3 gap_1_4 season",
    "league.monthly_goals": "league season month_num",
    "league.fixture_calendar": "league match_date",
    "dining.customer_spend": "-total_price",
    "dining.first_items": "customer_id",
    "retail.daily_average_revenue": "order_day",
    "retail.monthly_average_revenue": "year_num month_num",
    "retail.department_revenue": "revenue_rank",
    "retail.product_revenue": "-total_revenue",
    "retail.category_units": "-total_units",
    "retail.frequent_customers": "-purchase_count",
    "stock.yearly_max_high": "symbol year_num",
    "stock.monthly_average_close": "symbol month_num",
    "stock.symbols_by_volume": "-total_volume",
}


@pytest.fixture
def plan_of(spark, data_root):
    def get_physical_plan(query_name):
        with session_settings(
            spark, {**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            return (
                QUERIES[query_name](spark, f"{data_root}/sf0.001")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_physical_plan


@pytest.mark.parametrize(("name", "keys"), SORT_KEYS.items())
def test_results_are_sorted_with_nulls_lowest(spark, messy_dir, name, keys):
    rows = QUERIES[name](spark, messy_dir).collect()
    sort_values = [
        [(row[key] is not None, row[key]) for key in keys.lstrip("-").split()]
        for row in rows
    ]
    assert len(sort_values) > 1
    assert sort_values == sorted(sort_values, reverse=keys.startswith("-"))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("league.season_table", "EqualTo(season,2009)"),
        ("league.full_standings", "EqualTo(division,D1)"),
        ("league.month_histogram", "EqualTo(season,2013)"),
        ("league.match_file_schemas", "EqualTo(feed,matches)"),
        ("retail.large_cancelled_orders", "EqualTo(order_status,CANCELED)"),
        ("retail.frequent_customers", "StringStartsWith(order_date,2013-08-)"),
    ],
)
def test_predicate_pushdown(plan_of, name, condition):
    assert condition in plan_of(name)


def test_column_pruning(plan_of):
    scanned_cols = set(
        re.findall(
            r"(\w+):",
            " ".join(
                re.findall(
                    r"ReadSchema: struct<(.*)>", plan_of("retail.product_revenue")
                )
            ),
        )
    )
    order_item_cols = {
        "order_item_order_id",
        "order_item_product_id",
        "order_item_subtotal",
    }
    assert scanned_cols == {"order_id", "product_id", "product_name", *order_item_cols}


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("league.full_standings", 1, 2),
        ("league.title_race_gaps", 1, 3),
        ("league.unbeaten_runs", 1, 2),
        ("retail.average_order_revenue", 2, 4),
        ("retail.product_revenue", 3, 5),
        ("stock.summary", 1, 1),
        ("stock.rolling_indicators", 1, 2),
        ("stock.max_drawdown", 1, 2),
    ],
)
def test_tables_are_scanned_once_and_partitioning_is_reused(
    plan_of, name, scans, shuffles
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
