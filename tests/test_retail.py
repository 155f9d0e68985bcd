"""Retail tests on a small dataset with hand-computed results. The customer and malformed fields are synthetic."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from tallyfold.plans.retail import (
    customers,
    job,
    orders,
    queries,
    revenue,
    sql,
    warehouse,
)
from tallyfold.sources import storage
from tallyfold.sources.schemas import ITEMS, LANDED_LINES, ORDERS, RETAIL_TABLES
from tallyfold.sources.storage import read_published
from tallyfold.sources.tables import read_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_rows,
    session_settings,
)

EXPORTS = (
    "1,Garden",
    "10,1,Tools\n11,8,Orphans",
    '100,10,"Rake, long",,25.00,\n101,11,Hose,,25.00,\n102,10,Twine,,$2,',
    "7,Test,Person,,,,,ZZ,00001",
    """1,2013-08-05 00:00:00.0,7,COMPLETE
2,2013-08-05 00:00:00.0,7,CANCELED
3,2013-08-05,7,SUSPECTED_FRAUD
4,2013-08-06 17:45:10.0,7,
5,2013-08-06 00:00:00.0,two,COMPLETE""",
    """1,1,100,1,4.00,4.00
2,1,100,1,6.00,6.00
3,2,100,1,20.00,20.00
4,3,100,1,40.00,40.00
5,4,100,1,80.00,80.00
6,4,101,3,0.01,N/A""",
)


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("retail")
    for table, text in zip(RETAIL_TABLES, EXPORTS):
        (data_dir / f"{table.name}.csv").write_text(text)
    job.run_on_files(spark, str(data_dir), str(data_dir / "reports"))
    return str(data_dir / "reports")


@pytest.fixture(scope="module")
def shop(spark, output_dir):
    return [read_published(spark, output_dir, table.name) for table in RETAIL_TABLES]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("headline", [(5, Decimal("37.50"), 1, "Garden", 70, 25, 2, 1)]),
        (
            "daily_average_revenue",
            [
                (dt.date(2013, 8, 5), Decimal("23.33")),
                (dt.date(2013, 8, 6), Decimal("80.01")),
            ],
        ),
        ("monthly_average_revenue", [(2013, 8, 25)]),
        ("product_revenue", [(100, "Rake, long", 150), (101, "Hose", Decimal("0.01"))]),
        (
            "category_units",
            [(10, "Tools", 5, Decimal("62.5")), (11, "Orphans", 3, Decimal("37.5"))],
        ),
        ("department_revenue", [(1, "Garden", 70, 10, 1)]),
        (
            "orders_by_status",
            [
                ("COMPLETE", 2, 6),
                ("CANCELED", 1, 2),
                ("SUSPECTED_FRAUD", 1, 3),
                (None, 1, 4),
            ],
        ),
        ("frequent_customers", [(7, "Test", "Person", 6, 4)]),
        ("large_cancelled_orders", []),
    ],
)
def test_job_publishes_expected_reports(spark, output_dir, name, expected):
    assert_rows_equal(read_published(spark, output_dir, name), expected)


def test_reports_aggregate_per_order_instead_of_per_line(shop):
    assert_rows_equal(customers.frequent_customers(*shop[3:], per="order"), [])
    assert_rows_equal(
        revenue.monthly_average_revenue(revenue.daily_totals(*shop[4:]), "order"),
        [(2013, 8, Decimal("37.50"))],
    )


def test_large_orders_uses_exclusive_threshold_and_counts_duplicates(spark):
    orders_df = make_df(
        spark, ORDERS, [(order_id, None, None, "CANCELED") for order_id in (1, 2, 3, 3)]
    )
    amounts = {1: "1000.00", 2: "1000.01", 3: "500.01"}
    items_df = make_df(
        spark,
        ITEMS,
        [
            (order_id, order_id, 1, 1, Decimal(amount), None)
            for order_id, amount in amounts.items()
        ],
    )
    assert_rows_equal(
        orders.large_orders(orders_df, items_df),
        [(2, Decimal("1000.01")), (3, Decimal("1000.02"))],
    )


def test_audit_publishes_failing_rows(spark, shop, tmp_path):
    counts_df = (
        warehouse.audit(*shop, str(tmp_path))
        .filter("rows_failed > 0")
        .select("check_name", "rows_failed")
    )
    failures = {
        name: json.loads(record)
        for name, record, _ in read_published(
            spark, str(tmp_path), "failing_rows"
        ).collect()
    }
    assert_rows_equal(counts_df, [(name, 1) for name in failures])
    assert {name: next(iter(record.values())) for name, record in failures.items()} == {
        "order_without_customer": 5,
        "order_without_lines": 5,
        "line_bad_subtotal": 6,
        "category_without_department": 11,
    }


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_audit_handles_null_keys_duplicates_and_multiple_failures(
    spark, shop, tmp_path, settings
):
    price = Decimal(2)
    line_keys = [
        (1, 1, 100),
        (2, 1, 999),
        (3, None, 999),
        (4, 9, None),
        *[(5, 2, 100)] * 3,
        *[(6, 3, 999)] * 2,
    ]
    lines = [(*ids, 1, price, price) for ids in [*line_keys, (7, 4, 100)]] + [
        (None,) * 6
    ]
    with session_settings(spark, settings):
        counts_df = warehouse.audit(
            *shop[:5], make_df(spark, ITEMS, lines), str(tmp_path)
        )
    failures = (
        read_published(spark, str(tmp_path), "failing_rows")
        .filter("check_name LIKE 'line%'")
        .collect()
    )
    expected = {
        "line_repeated": {5: 2, 6: 1},
        "line_bad_subtotal": {None: 1},
        "line_without_order": {3: 1, 4: 1, None: 1},
        "line_without_product": {2: 1, 3: 1, 4: 1, 6: 2, None: 1},
    }
    assert_rows_equal(
        [
            (name, json.loads(record)["order_item_id"], row_count)
            for name, record, row_count in failures
        ],
        [
            (name, *entry)
            for name, failure_counts in expected.items()
            for entry in failure_counts.items()
        ],
    )
    assert_rows_equal(
        counts_df.filter("check_name LIKE 'line%'"),
        [
            (name, len(lines), sum(failure_counts.values()))
            for name, failure_counts in expected.items()
        ],
    )


def test_sales_fact_deduplicates_skewed_orders_without_extra_shuffle(spark, messy_dir):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        fact_df = warehouse.sales_fact(*read_tables(spark, messy_dir, *RETAIL_TABLES))
        plan = fact_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(order_id#\w+, _salt", plan)
        assert not re.search(r"hashpartitioning\([^)]*order_status", plan)
        assert_matches_sql(fact_df, messy_dir, sql.BUILD_SALES_FACT)


def test_sales_fact_joins_broadcast_dimensions_after_last_shuffle(shop):
    plan = warehouse.sales_fact(*shop)._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Exchange")].count("BroadcastHashJoin") == 2
    assert plan[plan.index("Exchange") :].startswith(
        "Exchange hashpartitioning(order_month"
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_each_sales_fact_build_writes_one_file_per_month(
    spark, messy_dir, tmp_path, threshold
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for version in ("v000001", "v000002"):
            fact_df = queries.build_sales_fact(spark, messy_dir, str(tmp_path))
            assert_matches_sql(fact_df, messy_dir, sql.BUILD_SALES_FACT)
            partition_dirs = [
                path.parent
                for path in tmp_path.glob(f"sales_fact/{version}/*/*.parquet")
            ]
            assert len(partition_dirs) == len(set(partition_dirs)) > 12
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_clustered_rerun_moves_line_with_late_arriving_order(shop, tmp_path):
    def publish(orders_df, items_df):
        return warehouse.publish_sales_fact(
            warehouse.sales_fact(*shop[:4], orders_df, items_df), str(tmp_path), True
        )

    publish(shop[4].limit(0), shop[5])
    line_dates_df = publish(shop[4], shop[5].filter("order_item_id = 1")).select(
        "order_item_id", "order_day"
    )
    assert_rows_equal(
        line_dates_df,
        [(1, dt.date(2013, 8, 5)), *((line_id, None) for line_id in range(2, 7))],
    )


def test_sales_fact_rebuild_moves_lines_between_partitions_without_duplicates(
    spark, shop, tmp_path
):
    unmatched_df = warehouse.sales_fact(*shop[:4], shop[4].limit(0), shop[5])
    assert (
        warehouse.publish_sales_fact(unmatched_df, str(tmp_path))
        .filter("order_day IS NULL")
        .count()
        == 6
    )
    warehouse.publish_sales_fact(warehouse.sales_fact(*shop), str(tmp_path))
    monthly_counts_df = (
        read_published(spark, str(tmp_path), "sales_fact")
        .groupBy("order_month")
        .count()
    )
    assert_rows_equal(monthly_counts_df, [(dt.date(2013, 8, 1), 6)])
    assert list(tmp_path.glob("sales_fact/*/order_month=2013-08-01"))


def test_rerun_overwrites_only_affected_partitions_even_after_incomplete_write(
    spark, sample_dir, tmp_path
):
    def count_lines_by_month():
        return dict(
            read_published(spark, str(tmp_path), "sales_fact")
            .groupBy("order_month")
            .count()
            .collect()
        )

    fact_df = storage.materialize(
        warehouse.sales_fact(*read_tables(spark, sample_dir, *RETAIL_TABLES))
    ).repartition(16)
    warehouse.publish_sales_fact(fact_df, str(tmp_path))
    initial_counts = count_lines_by_month()
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == len(initial_counts) > 12
        and None in initial_counts
    )

    one_day_df = fact_df.filter("order_day = '2013-08-05'")
    warehouse.publish_sales_fact(one_day_df, str(tmp_path))
    (tmp_path / "sales_fact/v000002/_SUCCESS").unlink()
    assert count_lines_by_month() == initial_counts
    result_df = warehouse.publish_sales_fact(one_day_df, str(tmp_path))
    assert count_lines_by_month() == initial_counts | {
        dt.date(2013, 8, 1): one_day_df.count()
    }
    assert (
        result_df.count()
        == result_df.select("order_item_id").distinct().count()
        == sum(count_lines_by_month().values())
    )


def test_moving_line_to_another_partition_preserves_remaining_lines(spark, tmp_path):
    def publish(*lines):
        return warehouse.publish_sales_fact(
            make_df(spark, "order_item_id bigint, order_day date", lines), str(tmp_path)
        )

    may = dt.date(2014, 5, 9)
    june = dt.date(2014, 6, 9)
    publish((1, may), (2, may))
    assert_rows_equal(publish((2, june)), [(1, may), (2, june)])


def test_audit_scans_each_fact_table_twice(spark, shop, tmp_path, monkeypatch):
    plans, write_once = [], storage.write_once

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_once(df, path)

    monkeypatch.setattr(storage, "write_once", record_plan_and_write)
    warehouse.audit(*shop, str(tmp_path))
    assert [
        "".join(plans).count(f"FileScan parquet [{column}")
        for column in ("order_item_", "order_id")
    ] == [2, 2]


def test_upsert_is_idempotent(spark, tmp_path):
    existing_df = make_df(
        spark,
        ORDERS,
        [(1, "d", 7, "PENDING"), (1, "d", 7, "PENDING"), (2, None, None, None)],
    )
    raw_lines = ["1,d,7,SHIPPED", "1,d,,COMPLETE", "2,,,", "3,d,7,PENDING", "4,d"]
    lines_df = make_df(
        spark,
        LANDED_LINES,
        [
            ("f", n, "orders", dt.datetime(2014, 7, 1), text)
            for n, text in enumerate(raw_lines, 1)
        ],
    )
    merged_rows = collect_rows(orders.upsert(existing_df, lines_df, str(tmp_path)))
    assert_rows_equal(
        merged_rows,
        [
            (1, "d", None, "COMPLETE", "updated"),
            (2, None, None, None, "unchanged"),
            (3, "d", 7, "PENDING", "inserted"),
        ],
    )
    rerun_df = orders.upsert(
        read_published(spark, str(tmp_path), "orders"), lines_df, str(tmp_path)
    )
    assert_rows_equal(rerun_df, [(*row[:4], "unchanged") for row in merged_rows])
    assert_rows_equal(
        read_published(spark, str(tmp_path), "unusable_lines"),
        [("f", 5, "4,d", "wrong number of fields")],
    )
