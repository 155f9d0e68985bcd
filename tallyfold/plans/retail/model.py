"""Shared views over the retail export.

The export contains exact duplicates of some orders and order lines. The standard reports count every duplicate, so an
order that appears twice has its lines counted twice. They do this by weighting each line by its order's `copies`,
which avoids join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.money import REVENUE_TYPE
from tallyfold.functions.parsing import parse_date_prefix
from tallyfold.operators.joins import (
    KeyProfile,
    deduplicate_with_counts,
    repartition_by_key,
    lookup,
)

# Order statuses that generate no net revenue.
CANCELED = "CANCELED"
SUSPECTED_FRAUD = "SUSPECTED_FRAUD"


def select_orders(orders: DataFrame) -> DataFrame:
    """Select (order_id, order_day, customer_id, order_status), keeping duplicates."""
    return orders.select(
        "order_id",
        parse_date_prefix(F.col("order_date")).alias("order_day"),
        F.col("order_customer_id").alias("customer_id"),
        "order_status",
    )


def select_order_lines(items: DataFrame) -> DataFrame:
    """Return (order_item_id, order_id, product_id, quantity, subtotal, unit_price), keeping duplicates."""
    return items.withColumnsRenamed(
        {
            "order_item_order_id": "order_id",
            "order_item_product_id": "product_id",
            "order_item_quantity": "quantity",
            "order_item_subtotal": "subtotal",
            "order_item_product_price": "unit_price",
        }
    )


def product_categories(products: DataFrame) -> DataFrame:
    """Select (product_id, category_id). The category may be null or missing from the categories table."""
    return products.select(
        "product_id", F.col("product_category_id").alias("category_id")
    )


def with_department(
    df: DataFrame, departments: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add category_name, department_id and department_name to a DataFrame with a category_id column."""
    with_category = lookup(
        df,
        categories.withColumnRenamed("category_department_id", "department_id"),
        "category_id",
        how,
    )
    return lookup(with_category, departments, "department_id", how)


def distinct_orders(
    orders: DataFrame,
    where: Column | None = None,
    like: DataFrame | KeyProfile | None = None,
) -> DataFrame:
    """Filter `select_orders` by `where` and deduplicate, recording each order's row count in `copies`.

    If the result will be joined to aggregates of a larger table, pass that table as `like` to size partitions for it.
    """
    df = select_orders(orders)
    filtered = df if where is None else df.filter(where)
    return deduplicate_with_counts(
        repartition_by_key(filtered, "order_id", orders if like is None else like),
        "order_id",
    )


def distinct_lines(items: DataFrame) -> DataFrame:
    """Return `select_order_lines` with duplicates removed."""
    return deduplicate_with_counts(select_order_lines(items), "order_item_id").drop(
        "copies"
    )


def join_lines_to_orders(
    orders: DataFrame,
    items: DataFrame,
    *line_columns: str,
    line_keys: KeyProfile | None = None,
) -> DataFrame:
    """Inner join the selected order line columns to `orders`, which must have one row per order."""
    return lookup(
        select_order_lines(items).select("order_id", *line_columns),
        orders,
        "order_id",
        key_source=line_keys,
    )


def order_totals(
    orders: DataFrame,
    items: DataFrame,
    where: Column | None = None,
    line_keys: KeyProfile | None = None,
) -> DataFrame:
    """Return the `distinct_orders` that have lines, with `revenue`, `lines` and `priced_lines` totals.

    Totals include duplicate orders and order lines.
    """
    per_order = (
        select_order_lines(items)
        .groupBy("order_id")
        .agg(
            F.sum("subtotal").alias("revenue"),
            F.count("*").alias("lines"),
            F.count("subtotal").alias("priced_lines"),
        )
    )
    return (
        distinct_orders(orders, where, like=line_keys or items)
        .join(per_order, "order_id")
        .withColumns(
            {
                "revenue": weight_by_copies("revenue").cast(REVENUE_TYPE),
                "lines": weight_by_copies("lines"),
                "priced_lines": weight_by_copies("priced_lines"),
            }
        )
    )


def weight_by_copies(amount: str) -> Column:
    """Multiply the `amount` column by the order's `copies` count."""
    return F.col(amount) * F.col("copies")


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if all values are null."""
    return F.sum(amount).cast(REVENUE_TYPE)
