"""Tests that sketch-based estimates stay within their documented error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest

from tallyfold.plans.dining import queries as dining
from tallyfold.plans.dining import sql as dining_sql
from tallyfold.plans.retail import queries as retail
from tallyfold.plans.retail import sql as retail_sql
from tallyfold.sources.schemas import ITEMS
from tests.datasets import read_rows
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["messy", "sf0.1"])
def data_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else f"{data_root}/{request.param}"


def assert_close_counts(estimates_df, exact_rows):
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_rows(estimates_df), exact_rows)
    )
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] >= 1 and abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_distinct_buyers(spark, data_dir):
    assert_close_counts(
        retail.distinct_buyers(spark, data_dir),
        connect_duckdb(data_dir).sql(retail_sql.EXACT_BUYERS).fetchall(),
    )


def test_active_customers(spark, data_dir):
    exact_rows = (
        connect_duckdb(data_dir).sql(dining_sql.EXACT_ACTIVE_CUSTOMERS).fetchall()
    )
    assert_close_counts(dining.active_customers(spark, data_dir), exact_rows)


def test_order_value_quantiles(spark, data_dir):
    values = defaultdict(list)
    for _, month, value in (
        connect_duckdb(data_dir)
        .sql(f"FROM ({retail_sql.ORDER_VALUES}) ORDER BY order_value")
        .fetchall()
    ):
        values[month].append(value)
    result = collect_rows(retail.order_value_quantiles(spark, data_dir))
    assert {month: count for month, count, *_ in result} == {
        month: len(group) for month, group in values.items()
    }
    for month, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect.bisect_left(values[month], value)
            upper_rank = bisect.bisect_right(values[month], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count - 0.002 <= probability <= upper_rank / count + 0.002
            )


def test_heavy_products(spark, data_dir):
    line_counts = Counter(
        row[2] for row in read_rows(data_dir, ITEMS) if row[2] is not None
    )
    total = line_counts.total()
    heavy_hitters = {
        (product, count, total)
        for product, count in line_counts.items()
        if count >= 0.0025 * total
    }
    assert heavy_hitters
    assert set(collect_rows(retail.heavy_products(spark, data_dir))) == heavy_hitters
