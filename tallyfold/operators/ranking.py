"""Ranking, top-N selection and running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import JoinKey, key_columns
from tallyfold.sources.storage import materialize

SortOrder = Sequence[Column | str]


def rank_within(key: JoinKey, order_by: SortOrder) -> Column:
    """Rank rows within each group, with gaps after ties. A single task sorts each group, so aggregate first."""
    return F.rank().over(Window.partitionBy(*key_columns(key)).orderBy(*order_by))


def top_ranked_per_group(df: DataFrame, key: JoinKey, order_by: SortOrder) -> DataFrame:
    """Return the top-ranked rows per group, including ties. Each task drops its other rows before the shuffle."""
    return (
        df.withColumn("_rank", rank_within(key, order_by))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def top_n_per_group(
    df: DataFrame,
    key: JoinKey,
    order_by: SortOrder,
    n: int = 1,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per group, with their row numbers in `row_number_col` if given.

    Each task emits at most `n` rows per group, regardless of group size.
    """
    col_name = row_number_col or "_position"
    numbered_df = df.withColumn(
        col_name,
        F.row_number().over(Window.partitionBy(*key_columns(key)).orderBy(*order_by)),
    )
    return numbered_df.filter(F.col(col_name) <= n).drop("_position")


def rows_at_maximum(df: DataFrame, col_name: str) -> DataFrame:
    """Return all rows where `col_name` equals its global maximum."""
    return df.filter(F.col(col_name) == df.agg(F.max(col_name)).scalar())


def ranks_from_counts(key: JoinKey, order_by: SortOrder, count_col: str) -> Column:
    """Compute row-level ranks from pre-aggregated data: one row per distinct value, with its count in `count_col`.

    Ranking the counts and joining the result back keeps a hot key's rows out of the window.
    """
    preceding_window = (
        Window.partitionBy(*key_columns(key))
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(count_col).over(preceding_window)) + 1


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **measures: Column,
) -> DataFrame:
    """Add a global running total for each measure, and its grand total as `final_<name>`.

    `order_by` must have no ties. An unpartitioned window would sort the table in a single task, so this
    range-partitions it, computes running totals per partition and offsets them by the totals of preceding partitions.
    Spark resamples the range boundaries on every evaluation, so the rows are materialized before being read twice.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), **measures}
        )
    )

    # One row per shuffle partition: small enough for a global window and a broadcast, regardless of table size.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = partitioned_df.groupBy("_range").agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(
            F.sum(F.sum(name)).over(full_window).alias(f"final_{name}")
            for name in measures
        ),
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        *(
            (F.sum(name).over(running_window) + F.zeroifnull(f"_before_{name}")).alias(
                name
            )
            for name in measures
        ),
        *(f"final_{name}" for name in measures),
    )
