"""Test that task sizes stay bounded on large tables. Thresholds are lowered so that small tables count as large."""

import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import joins
from tallyfold.plans.retail import model, queries, sql, warehouse
from tallyfold.sources import schemas
from tallyfold.sources.tables import read_tables, table_path
from tests.support import (
    ALL_TABLES,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    record_written_plans,
    collect_rows,
    session_settings,
)

MAX_TASK_ROWS = 500
LINE_COUNT = 12_000
ORDERS = 3000


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a synthetic retail dataset with half of all lines on product 0 and some duplicate orders and lines."""
    data_dir = str(tmp_path_factory.mktemp("shop"))
    price = Decimal("2.50")
    orders = [
        (n, f"2014-0{1 + n % 4}-09", n % 200, "COMPLETE" if n % 50 else "CANCELED")
        for n in range(ORDERS)
    ]
    lines = [(n, n // 4, n % 2 * (n % 97), 1, price, price) for n in range(LINE_COUNT)]
    tables = {
        schemas.DEPARTMENTS.name: [(n, f"d{n}") for n in range(2)],
        schemas.CATEGORIES.name: [(n, n % 2, f"c{n}") for n in range(5)],
        schemas.PRODUCTS.name: [
            (n, n % 5, f"p{n}", None, price, None) for n in range(90)
        ],
        schemas.ORDERS.name: orders + orders[:40],
        schemas.ITEMS.name: lines + lines[100:300],
    }
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, tables.get(table.name, [])),
            table_path(data_dir, table),
        )
    return data_dir


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FEW_CORE_ROWS", 0, raising=False)
    monkeypatch.setattr(joins, "_MOST_TASK_ROWS", MAX_TASK_ROWS, raising=False)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_large_fact_table_in_bounded_partitions(spark, how):
    fact_df = spark.range(LINE_COUNT)
    dimension_df = spark.range(0, LINE_COUNT, 2).withColumn("label", -F.col("id"))
    joined_df = joins.lookup(fact_df, dimension_df, "id", how)
    assert max_partition_size(joined_df) < 2 * MAX_TASK_ROWS
    assert_rows_equal(joined_df, collect_rows(fact_df.join(dimension_df, "id", how)))


def test_rollup_repartitions_by_order_with_explicit_partition_count(spark, shop_dir):
    rollup_df = queries.revenue_rollup(spark, shop_dir)
    assert set(
        re.findall(
            r"hashpartitioning\(order_id#.*?\), (\w+)", get_physical_plan(rollup_df)
        )
    ) == {"REPARTITION_BY_NUM"}
    assert_matches_sql(rollup_df, shop_dir, sql.REVENUE_ROLLUP)


def test_lookup_salts_hot_keys_by_column_without_sorting(spark, shop_dir):
    items_df, products_df = read_tables(
        spark, shop_dir, schemas.ITEMS, schemas.PRODUCTS
    )
    joined_df = joins.lookup(
        model.select_order_lines(items_df),
        products_df,
        "product_id",
        spread_by="order_item_id",
    )
    assert "Sort" not in get_physical_plan(joined_df)
    assert max_partition_size(joined_df) < LINE_COUNT / 4
    assert_rows_equal(
        joined_df,
        collect_rows(
            model.select_order_lines(items_df).join(products_df, "product_id")
        ),
    )


def test_recommendations_are_independent_of_partition_size(spark, shop_dir):
    partitioned_df = queries.product_recommendations(spark, shop_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_rows_equal(
            partitioned_df,
            collect_rows(queries.product_recommendations(spark, shop_dir)),
        )
    assert partitioned_df.count() == 150 * 10


def test_order_totals_partitions_are_sized_by_line_count(spark, shop_dir):
    totals_df = model.order_totals(
        *read_tables(spark, shop_dir, schemas.ORDERS, schemas.ITEMS)
    )
    assert totals_df.count() == ORDERS
    assert max_partition_size(totals_df) * LINE_COUNT / ORDERS < 2 * MAX_TASK_ROWS


def test_incremental_load_merges_lines_in_bounded_partitions(spark, shop_dir, tmp_path):
    assert_matches_sql(
        queries.incremental_load_job(spark, shop_dir, str(tmp_path)),
        shop_dir,
        sql.DELIVERY_JOB,
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob(f"{schemas.ITEMS.name}/*/*.parquet")
    ]
    assert sum(rows_per_file) == LINE_COUNT
    assert max(rows_per_file) < 2 * MAX_TASK_ROWS


def test_incremental_load_avoids_recomputation(spark, shop_dir, tmp_path, monkeypatch):
    plans = record_written_plans(monkeypatch)
    queries.incremental_load_job(spark, shop_dir, str(tmp_path))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    # Each feed is scanned twice, for valid and rejected lines. Order lines are merged, then aggregated three ways.
    assert sum("line_text" in columns for columns in scans) == 3 * 2
    assert sum("order_item_" in columns for columns in scans) == 1 + 3


def test_key_profile_is_reused_for_each_key_without_rescanning(spark, shop_dir):
    items_df, products_df = read_tables(
        spark, shop_dir, schemas.ITEMS, schemas.PRODUCTS
    )
    lines_df = model.select_order_lines(items_df)
    profile = joins.profile_keys(lines_df, "order_id", "product_id")
    assert profile.hot == {
        "order_id": [],
        "product_id": joins.find_hot_keys(lines_df.select("product_id")),
    }
    assert profile.row_count == pytest.approx(LINE_COUNT, rel=0.25)

    no_scan_profile = profile._replace(
        keys=profile.keys.filter(F.raise_error("read again").isNull())
    )
    joined_df = joins.lookup(
        lines_df,
        products_df,
        "product_id",
        key_source=no_scan_profile,
        spread_by="order_item_id",
    )
    assert max_partition_size(joined_df) < LINE_COUNT / 4
    assert (
        max_partition_size(
            joins.repartition_by_key(lines_df, "order_id", like=no_scan_profile)
        )
        < 2 * MAX_TASK_ROWS
    )
    assert_rows_equal(joined_df, collect_rows(lines_df.join(products_df, "product_id")))


def test_monthly_product_totals_join_products_in_bounded_partitions(spark, shop_dir):
    top_products_df = queries.top_products_by_category(spark, shop_dir)
    assert re.search(
        r"hashpartitioning\(product_id#\w+, 25\), REPARTITION_BY_NUM",
        get_physical_plan(top_products_df),
    )
    assert_matches_sql(top_products_df, shop_dir, sql.TOP_PRODUCTS_BY_CATEGORY)


def test_audit_joins_only_potentially_invalid_lines_to_products(
    spark, shop_dir, tmp_path, monkeypatch
):
    lookup_inputs = {}

    def record_lookup(facts, dimension, key, how, **options):
        lookup_inputs[key, how] = facts
        return joins.lookup(facts, dimension, key, how, **options)

    monkeypatch.setattr(warehouse, "lookup", record_lookup)
    plans = record_written_plans(monkeypatch)
    assert_matches_sql(
        queries.integrity_audit(spark, shop_dir, str(tmp_path)),
        shop_dir,
        sql.INTEGRITY_AUDIT,
    )
    assert lookup_inputs["order_item_product_id", "left"].count() < LINE_COUNT / 5
    assert not re.search(
        r"hashpartitioning\([^)]*(order_item_subtotal|order_status)", "".join(plans)
    )


def test_sales_fact_deduplicates_lines_without_extra_shuffle(spark, shop_dir):
    fact_df = warehouse.sales_fact(
        *read_tables(spark, shop_dir, *schemas.RETAIL_TABLES)
    )
    assert not re.search(
        r"hashpartitioning\([^)]*order_item_id", get_physical_plan(fact_df)
    )
    assert_matches_sql(fact_df, shop_dir, sql.BUILD_SALES_FACT)
