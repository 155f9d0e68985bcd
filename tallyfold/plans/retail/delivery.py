"""Retail ingestion job: upsert landed order, order line and product files, then refresh the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start
from tallyfold.operators.joins import (
    KeyProfile,
    deduplicate_with_counts,
    repartition_by_key,
    lookup,
    profile_keys,
)
from tallyfold.plans.retail import job
from tallyfold.plans.retail.model import (
    CANCELED,
    SUSPECTED_FRAUD,
    select_order_lines,
    select_orders,
    order_totals,
    product_categories,
    sum_money,
    with_department,
)
from tallyfold.sources import landed
from tallyfold.sources.schemas import ITEMS, ORDERS, PRODUCTS
from tallyfold.sources.storage import publish_all, scratch_tables

_FEEDS = {"products": PRODUCTS, "orders": ORDERS, "order_items": ITEMS}


def run(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    output_dir: str,
    only: str | None = None,
) -> dict[str, DataFrame]:
    """Publish the three merged tables, `unusable_lines` and all reports (or `only` one), and return them by name.

    Existing rows are deduplicated, then the latest valid record for each key is upserted as a whole row. The reports
    are those of the full retail job plus `monthly_department_revenue`. Inputs are not modified, so the job is
    idempotent.
    """
    tables, rejected_dfs = {}, []
    for (feed, table), existing in zip(_FEEDS.items(), (products, orders, items)):
        key, *value_columns = table.schema.names
        changes = landed.parse_keyed_changes(lines, feed, table.schema)
        updates = landed.newest(changes, [key], value_columns)
        tables[table.name] = _upsert(
            deduplicate_with_counts(repartition_by_key(existing, key), key),
            updates,
            key,
            value_columns,
        )
        rejected_dfs.append(landed.filter_rejected(changes))
    merged = publish_all(
        tables | {"unusable_lines": reduce(DataFrame.union, rejected_dfs)}, output_dir
    )

    products, orders, items, _ = merged.values()
    line_keys = profile_keys(select_order_lines(items), "order_id", "product_id")
    with scratch_tables(items.sparkSession) as store:
        # Four reports share the order totals. A single-report run aggregates only the data it needs.
        totals = (
            store(order_totals(orders, items, line_keys=line_keys))
            if only is None
            else None
        )
        retail_tables = departments, categories, products, customers, orders, items
        reports = job.run(
            *retail_tables, output_dir, only, totals=totals, line_keys=line_keys
        )
    monthly_revenue = monthly_department_revenue(
        departments, categories, products, orders, items, line_keys
    )
    return (
        merged
        | reports
        | publish_all({"monthly_department_revenue": monthly_revenue}, output_dir, only)
    )


def monthly_department_revenue(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    line_keys: KeyProfile | None = None,
) -> DataFrame:
    """Aggregate line count, order count and revenue by month and department.

    Inputs must already be deduplicated. Orders with a null status are excluded.
    """
    catalogue = with_department(product_categories(products), departments, categories)
    catalogue = catalogue.select("product_id", "department_id")
    order_headers = select_orders(orders).select(
        "order_id",
        month_start(F.col("order_day")).alias("order_month"),
        (~F.col("order_status").isin(CANCELED, SUSPECTED_FRAUD)).alias("is_net"),
    )
    lines = select_order_lines(items).select(
        "order_item_id", "order_id", "product_id", "subtotal"
    )
    key_source = line_keys or lines
    sales = lookup(
        lines, catalogue, "product_id", key_source=key_source, spread_by="order_item_id"
    )
    return (
        lookup(
            sales,
            order_headers.dropna(subset="is_net"),
            "order_id",
            key_source=key_source,
            spread_by="order_item_id",
        )
        .groupBy("order_month", "department_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_money("subtotal").alias("total_revenue"),
            sum_money(F.when(F.col("is_net"), F.col("subtotal"))).alias("net_revenue"),
        )
    )


def _upsert(
    existing: DataFrame, updates: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    """Upsert `updates` into `existing` by `key`, using a single join so that `updates` is computed only once."""
    joined = existing.alias("old").join(
        updates.withColumn("is_delivered", F.lit(True)).alias("new"), key, "full"
    )
    values = (
        F.when(F.col("is_delivered"), F.col(f"new.{name}")).otherwise(
            F.col(f"old.{name}")
        )
        for name in value_columns
    )
    return joined.select(key, *values).toDF(key, *value_columns)
