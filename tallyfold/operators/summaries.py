"""Column profiles, descriptive statistics and percentages. Each summary is one aggregation, unpivoted into rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.money import rounded_ratio
from tallyfold.operators.joins import JoinKey, key_columns


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position, data type, row count and null count."""
    # Reference columns by position to support any name, including duplicates and names containing dots.
    positional_names = [f"column_{index}" for index in range(len(df.columns))]
    non_null_counts = F.array(*map(F.count, positional_names))
    counts_df = df.toDF(*positional_names).agg(
        F.count("*").alias("row_count"), non_null_counts.alias("filled")
    )
    column_name, data_type = (
        F.lit(list(values))[F.col("index")] for values in zip(*df.dtypes)
    )
    return counts_df.select(
        "row_count", F.posexplode("filled").alias("index", "values")
    ).select(
        column_name.alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        data_type.alias("data_type"),
        "row_count",
        (F.col("row_count") - F.col("values")).alias("null_count"),
    )


def describe(df: DataFrame, key: JoinKey, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of the finite values per group and column."""

    def build_stats(name: str) -> Column:
        min_value, max_value = F.min(name), F.max(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            # Clamp the mean: floating-point error can push the mean of equal doubles just outside [min, max].
            F.greatest(min_value, F.least(F.avg(name), max_value)).alias("mean_value"),
            F.stddev_samp(name).alias("stddev_value"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )

    group_cols = key_columns(key)
    numeric_cols = {name: F.col(name).cast("double") for name in columns}
    return (
        df.withColumns(
            {
                name: F.when(F.abs(value) < math.inf, value)
                for name, value in numeric_cols.items()
            }
        )
        .groupBy(group_cols)
        .agg(F.array(*map(build_stats, columns)).alias("entries"))
        .select(*group_cols, F.inline("entries"))
    )


def with_share_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add `value_col` as a percentage of its grand total, rounded to one decimal place, or null if the total is 0.

    Intended for small aggregates, such as totals by category or dish: the window moves all rows to one partition.
    """
    return df.withColumn(
        output_col,
        rounded_ratio(
            F.col(value_col) * 100, F.sum(value_col).over(Window.partitionBy()), 18, 1
        ),
    )
