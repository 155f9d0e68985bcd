"""Detection of oversized groups, for operations that process an entire group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.sources.storage import materialize


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows from groups of at most `max_rows` and rows from larger groups (None if there are none)."""
    large_keys = df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    if large_keys.isEmpty():
        return df, None
    large_keys = materialize(large_keys)
    return lookup(df, large_keys, key, "left_anti", null_safe=True), lookup(
        df, large_keys, key, "left_semi", null_safe=True
    )
