"""Streaming jobs that maintain daily revenue and order counts by status.

Both jobs store one row per order. Each batch upserts the affected orders, retracts their previous rows from the
aggregates and adds the updated rows, so the full history is never re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.operators.ranking import top_n_per_group
from tallyfold.plans.retail.model import select_order_lines, select_orders
from tallyfold.sources import landed
from tallyfold.streaming.runtime import StreamJob
from tallyfold.streaming.stored import KeyedStateTable, make_sum_combiner


class DailyRevenue(StreamJob):
    """Maintains daily order count, line count and revenue.

    A line item is counted only after its order has arrived, and redelivered rows are deduplicated. The two streams are
    unioned and aggregated by order, since a stream-stream join would keep all of an order's lines in one task's state.
    """

    def start(self, orders: DataFrame, items: DataFrame) -> list[StreamingQuery]:
        """Start processing the `orders` and `items` streams."""
        headers = select_orders(orders).select("order_id", "order_day")
        lines = (
            select_order_lines(items)
            .select("order_id", "order_item_id", "subtotal")
            .filter(F.col("order_id").isNotNull())
        )
        return [
            self._start(
                "days",
                headers.unionByName(lines, allowMissingColumns=True),
                self._add_rows,
            )
        ]

    def read(self) -> DataFrame:
        return self._days().read()

    def _add_rows(self, rows: DataFrame, batch_id: int) -> None:
        is_line = F.col("order_item_id").isNotNull()
        # Merging an order header is idempotent, so only line items need deduplication state. Bucketing them by order
        # lets them be aggregated locally on read, without a second shuffle.
        lines = rows.filter(is_line).select("order_item_id", "order_id", "subtotal")
        lines = self._first_arrivals(lines, batch_id, together=["order_id"])
        rows = rows.filter(~is_line).unionByName(lines, allowMissingColumns=True)
        updates = rows.withColumns(
            {
                "placed": ~is_line,
                "line_count": is_line.cast("bigint"),
                "revenue": F.zeroifnull("subtotal"),
            }
        ).drop("order_item_id", "subtotal")
        with self._orders().merging(updates, batch_id, _aggregate_by_order) as (
            before,
            after,
        ):
            deltas = (
                _union_signed_deltas(after, before)
                .filter(F.col("placed") & (F.col("line_count") > 0))
                .groupBy("order_day")
                .agg(
                    F.sum("sign").alias("order_count"),
                    *(
                        F.sum(F.col("sign") * F.col(name)).alias(name)
                        for name in ("line_count", "revenue")
                    ),
                )
            )
            self._days().merge(deltas, batch_id, make_sum_combiner("order_day"))

    def _orders(self) -> KeyedStateTable:
        schema = "order_id bigint, placed boolean, order_day date, line_count bigint, revenue decimal(28,2)"
        return self._merged_table("orders", schema, ["order_id"])

    def _days(self) -> KeyedStateTable:
        schema = "order_day date, order_count bigint, line_count bigint, revenue decimal(28,2)"
        return self._table("days", schema, ["order_day"])


class OrderStatusCounts(StreamJob):
    """Counts orders by status, using the latest valid record for each order."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start processing the stream of landed `lines`."""
        return [
            self._start(
                "statuses", landed.parse_order_changes(lines), self._apply_changes
            )
        ]

    def read(self) -> DataFrame:
        return self._statuses().read().filter(F.col("order_count") > 0)

    def unusable_lines(self) -> DataFrame:
        return self._unusable_lines().read()

    def _apply_changes(self, changes: DataFrame, batch_id: int) -> None:
        self._unusable_lines().replace(landed.filter_rejected(changes), batch_id)
        valid_changes = landed.filter_valid(changes).select(
            "order_id", "order_status", *landed.ARRIVAL_ORDER
        )
        with self._orders().merging(valid_changes, batch_id, _newest) as (
            before,
            after,
        ):
            deltas = (
                _union_signed_deltas(after, before)
                .groupBy("order_status")
                .agg(F.sum("sign").alias("order_count"))
            )
            self._statuses().merge(deltas, batch_id, make_sum_combiner("order_status"))

    def _orders(self) -> KeyedStateTable:
        schema = "order_id bigint, order_status string, landed_at timestamp_ntz, file_name string, line_no bigint"
        return self._merged_table("orders", schema, ["order_id"])

    def _statuses(self) -> KeyedStateTable:
        return self._table(
            "statuses", "order_status string, order_count bigint", ["order_status"]
        )


def _aggregate_by_order(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in ("placed", "order_day")),
        *(F.sum(name).alias(name) for name in ("line_count", "revenue")),
    )


def _newest(changes: DataFrame) -> DataFrame:
    return top_n_per_group(
        changes, "order_id", [F.desc(name) for name in landed.ARRIVAL_ORDER]
    )


def _union_signed_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("sign", F.lit(1)).unionByName(
        removed.withColumn("sign", F.lit(-1))
    )
