"""End-to-end retail job: build all reports and summary metrics from the six exported tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.joins import KeyProfile
from tallyfold.operators.ranking import rows_at_maximum
from tallyfold.plans.retail import revenue
from tallyfold.plans.retail.customers import frequent_customers
from tallyfold.plans.retail.orders import count_by_status, large_orders
from tallyfold.sources.csv_files import read_exports
from tallyfold.sources.schemas import RETAIL_TABLES
from tallyfold.sources.storage import publish_all


def run(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    output_dir: str,
    only: str | None = None,
    *,
    totals: DataFrame | None = None,
    line_keys: KeyProfile | None = None,
) -> dict[str, DataFrame]:
    """Publish all reports (or `only` one) under `output_dir` and return them by name.

    `headline` is a single row of summary metrics. Order lines are aggregated once by day and once by product, and most
    reports derive from those two small tables. To avoid recomputation, pass precomputed `order_totals` as `totals` and
    a key profile of the order lines' order_id as `line_keys`.
    """
    reports = publish_all(
        {
            "daily_totals": revenue.daily_totals(orders, items, totals=totals),
            "product_totals": revenue.product_totals(
                orders, items, totals=totals, line_keys=line_keys
            ),
            "most_expensive_products": rows_at_maximum(products, "product_price"),
            "orders_by_status": count_by_status(orders),
            "large_cancelled_orders": large_orders(orders, items, totals=totals),
            "frequent_customers": frequent_customers(
                customers, orders, items, totals=totals
            ),
        },
        output_dir,
        only,
    )
    daily_totals = reports["daily_totals"]
    product_totals = reports["product_totals"]
    reports |= publish_all(
        {
            "daily_average_revenue": revenue.daily_average_revenue(daily_totals),
            "monthly_average_revenue": revenue.monthly_average_revenue(daily_totals),
            "product_revenue": revenue.product_revenue(products, product_totals),
            "category_units": revenue.category_units(
                categories, products, product_totals
            ),
            "department_revenue": revenue.department_revenue(
                departments, categories, products, product_totals
            ),
        },
        output_dir,
        only,
    )
    return reports | publish_all(
        {"headline": _build_summary(reports)}, output_dir, only
    )


def run_on_files(
    spark: SparkSession, folder: str, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Parse the six headerless CSV exports in `folder` once, publish them as typed tables and pass them to `run`."""
    names = [table.name for table in RETAIL_TABLES]
    typed_tables = publish_all(
        dict(zip(names, read_exports(spark, folder, *RETAIL_TABLES))), output_dir
    )
    return run(*typed_tables.values(), output_dir, only)


def _build_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the summary metrics, each at most one row, and aggregate them into a single row."""
    metrics = [
        reports["orders_by_status"].agg(
            F.zeroifnull(F.sum("order_count")).alias("order_count")
        ),
        revenue.average_order_revenue(reports["daily_totals"]),
        revenue.best_department(reports["department_revenue"]).withColumnRenamed(
            "total_revenue", "department_revenue"
        ),
        reports["most_expensive_products"].agg(
            F.max("product_price").alias("max_price"),
            F.count("*").alias("max_price_products"),
        ),
        reports["frequent_customers"].agg(F.count("*").alias("frequent_customers")),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
