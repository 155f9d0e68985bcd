"""Data profiling for all loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.summaries import profile
from tallyfold.sources.schemas import LOADED_TABLES
from tallyfold.sources.tables import table_path


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded table's columns, types, and row and null counts, using its stored (not declared) schema."""
    profiles = (
        profile(spark.read.parquet(table_path(data_dir, table))).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in LOADED_TABLES
    )
    return reduce(DataFrame.union, profiles)


# DuckDB reference SQL for `table_profile`.
TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {name}) AS row_count, (SELECT count(*) FROM {name}) - filled AS null_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    JOIN information_schema.columns USING (column_name)
    WHERE table_name = '{name}'
    """ for name, _ in LOADED_TABLES)
