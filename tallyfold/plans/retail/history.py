"""Order status history (SCD Type 2), built from the existing export and the landed status files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.groups import split_by_group_size
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import running_totals
from tallyfold.sources import landed
from tallyfold.sources.storage import ScratchStore, publish_all, scratch_tables

# Adds `number` (row number), `previous_status` (lag) and `next_landed_at` (lead), partitioned by order_id.
SequenceFn = Callable[[DataFrame], DataFrame]


def publish_status_history(
    orders: DataFrame, lines: DataFrame, output_dir: str, max_task_rows: int = 10**6
) -> DataFrame:
    """Publish `order_status_history` and `unusable_lines`, and return the history. Reruns are idempotent.

    An order's versions are its existing row followed by its valid change records in arrival order. Consecutive
    versions with the same status collapse into one period, valid from its first arrival (null for the existing row)
    until the next period starts. Orders with more than `max_task_rows` versions are range-partitioned instead of being
    sorted in a single task.
    """
    changes = landed.parse_order_changes(lines)
    existing = orders.select("order_id", "order_status").distinct()
    updates = landed.filter_valid(changes).select(
        *existing.columns, *landed.ARRIVAL_ORDER
    )
    _, skewed_orders = split_by_group_size(updates, "order_id", max_task_rows)
    versions = existing.unionByName(updates, allowMissingColumns=True)

    with scratch_tables(orders.sparkSession) as store:
        if skewed_orders is None:
            history = _build_status_periods(versions, _sequence_with_window)
        else:
            skewed_orders = store(skewed_orders.select("order_id").distinct())
            regular_versions, skewed_versions = (
                lookup(versions, skewed_orders, "order_id", how)
                for how in ("left_anti", "left_semi")
            )
            history = _build_status_periods(
                regular_versions, _sequence_with_window
            ).union(
                _build_status_periods(
                    skewed_versions, lambda rows: _make_range_sequencer(rows, store)
                )
            )
        tables = {
            "order_status_history": history,
            "unusable_lines": landed.filter_rejected(changes),
        }
        return publish_all(tables, output_dir)["order_status_history"]


def _build_status_periods(versions: DataFrame, sequence_fn: SequenceFn) -> DataFrame:
    is_change = (F.col("number") == 1) | ~F.col("order_status").eqNullSafe(
        F.col("previous_status")
    )
    return sequence_fn(
        sequence_fn(versions).filter(is_change).select(versions.columns)
    ).select(
        "order_id",
        F.col("number").cast("int").alias("period_no"),
        "order_status",
        F.col("landed_at").alias("valid_from"),
        F.col("next_landed_at").alias("valid_to"),
        F.col("next_landed_at").isNull().alias("is_current"),
    )


def _sequence_with_window(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("order_id").orderBy(*landed.ARRIVAL_ORDER)
    return rows.withColumns(
        {
            "number": F.row_number().over(window),
            "previous_status": F.lag("order_status").over(window),
            "next_landed_at": F.lead("landed_at").over(window),
        }
    )


def _make_range_sequencer(rows: DataFrame, store: ScratchStore) -> DataFrame:
    numbered = store(
        running_totals(rows, ["order_id", *landed.ARRIVAL_ORDER], store, place=F.lit(1))
    )
    start_positions = numbered.groupBy("order_id").agg(F.min("place").alias("first"))
    sequenced = lookup(numbered, start_positions, "order_id").withColumn(
        "number", F.col("place") - F.col("first") + 1
    )
    for offset, source, name in (
        (1, "order_status", "previous_status"),
        (-1, "landed_at", "next_landed_at"),
    ):
        shifted = numbered.select(
            "order_id",
            (F.col("place") + offset).alias("place"),
            F.col(source).alias(name),
        )
        sequenced = sequenced.join(shifted, ["order_id", "place"], "left")
    return sequenced
