"""Order reports and upserts into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import deduplicate_with_counts
from tallyfold.plans.retail.model import CANCELED, order_totals
from tallyfold.sources import landed
from tallyfold.sources.storage import publish_all

_ORDER_DETAIL_COLUMNS = ("order_date", "order_customer_id", "order_status")


def order_count(orders: DataFrame) -> DataFrame:
    """Return the row count of the orders table, including duplicates, as a single row."""
    return orders.agg(F.count("*").alias("order_count"))


def count_by_status(orders: DataFrame) -> DataFrame:
    """Count order rows per status, with the sum of their IDs as an overflow-safe control total."""
    return orders.groupBy("order_status").agg(
        F.count("*").alias("order_count"),
        F.sum(F.col("order_id").cast("decimal(28,0)")).alias("order_id_sum"),
    )


def large_orders(
    orders: DataFrame,
    items: DataFrame,
    status: str = CANCELED,
    threshold: int = 1000,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return orders with the given status and revenue strictly above `threshold`.

    Pass `totals` to reuse precomputed `order_totals` for all orders.
    """
    has_status = F.col("order_status") == status
    filtered_totals = (
        order_totals(orders.filter(has_status), items)
        if totals is None
        else totals.filter(has_status)
    )
    return filtered_totals.filter(F.col("revenue") > threshold).select(
        "order_id", F.col("revenue").alias("total_revenue")
    )


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each order's latest valid change and return one row per order with its `merge_action`."""
    details = F.struct(*_ORDER_DETAIL_COLUMNS)
    latest_changes = (
        landed.filter_valid(changes)
        .groupBy("order_id")
        .agg(F.max_by(details, F.struct(*landed.ARRIVAL_ORDER)).alias("delivered"))
    )
    existing = deduplicate_with_counts(
        orders.select("order_id", *_ORDER_DETAIL_COLUMNS), "order_id"
    ).select("order_id", details.alias("stored"))
    # Structs are compared field by field using null-safe equality.
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("delivered") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(latest_changes, "order_id", "full")
        .select(
            "order_id",
            F.coalesce("delivered", "stored").alias("merged"),
            action.alias("merge_action"),
        )
        .select("order_id", "merged.*", "merge_action")
    )


def upsert(orders: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Upsert landed order files into `orders`, publish `orders` and `unusable_lines`, and return the merged orders.

    The upsert is idempotent: rerunning it on the same input or on its own output publishes the same orders.
    """
    changes = landed.parse_order_changes(lines)
    tables = {
        "orders": merge_changes(orders, changes),
        "unusable_lines": landed.filter_rejected(changes),
    }
    return publish_all(tables, output_dir)["orders"]
