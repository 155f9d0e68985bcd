"""Equal-width histograms as chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyfold.functions.money import rounded_ratio, truncated_quotient
from tallyfold.operators.joins import JoinKey, key_columns, lookup


def histogram(
    rows: DataFrame,
    key: JoinKey,
    value_col: str,
    /,
    *,
    bins: int = 10,
    unit: int = 1,
    edge_type: DecimalType = DecimalType(18, 3),
    **weights: Column,
) -> DataFrame:
    """Return `bins` rows per group with bin_no, bin_low, bin_high and the sum of each weight, including empty bins.

    `value_col` is an integer column that is divided by `unit` on the axis, e.g. 100 for prices in cents. Integer
    arithmetic assigns values on a bin edge to the correct bin without rounding error. Each bin includes its lower edge,
    and the last also includes its upper edge. The bins span the group's value range, or half a unit either side if all
    values are equal. Null values are ignored. An empty `key` gives one histogram for the whole DataFrame.
    """
    key_cols = key_columns(key)
    values = rows.filter(F.col(value_col).isNotNull()).select(
        *key_cols,
        F.col(value_col).cast("bigint").alias("_value"),
        *(weight.alias(name) for name, weight in weights.items()),
    )
    bounds = values.groupBy(key_cols).agg(
        F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )
    if key_cols:
        with_bounds = lookup(values, bounds, key_cols, null_safe=True, summary=True)
    else:
        with_bounds = values.withColumn(
            "_bounds", bounds.select(F.struct("*")).scalar()
        ).select("*", "_bounds.*")

    low = F.col("_low")
    span = F.col("_high") - F.col("_low")
    bin_no = F.col("bin_no")
    bin_index = F.coalesce(
        truncated_quotient((F.col("_value") - low) * bins, span), F.lit(bins // 2)
    )
    non_empty_bins = (
        with_bounds.groupBy(
            *key_cols,
            "_low",
            "_high",
            F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin_no"),
        )
        .agg(F.struct(*(F.sum(name).alias(name) for name in weights)).alias("_sums"))
        .groupBy(*key_cols, "_low", "_high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "_sums"))).alias(
                "_sums"
            )
        )
    )

    def get_bin_edge(index: Column) -> Column:
        numerator = (
            F.when(span > 0, 2 * span * index).otherwise(unit * (2 * index - bins))
            + 2 * bins * low
        )
        return rounded_ratio(
            numerator, F.lit(2 * bins * unit), edge_type.precision, edge_type.scale
        )

    return non_empty_bins.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *key_cols,
        "bin_no",
        get_bin_edge(bin_no - 1).alias("bin_low"),
        get_bin_edge(bin_no).alias("bin_high"),
        *(
            F.zeroifnull(F.try_element_at("_sums", bin_no)[name]).alias(name)
            for name in weights
        ),
    )
