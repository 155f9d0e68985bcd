"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.sources.schemas import TEXT, Table, columns
from tallyfold.sources.storage import is_file


class LiteralRows(NamedTuple):
    """Inline rows and their column names."""

    rows: Sequence[Sequence]
    names: Sequence[str]


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, preserving column order even if the table is partitioned."""
    return (
        spark.read.schema(table.schema)
        .parquet(table_path(data_dir, table))
        .to(table.schema)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, max_batch_bytes: int = 32 * 2**30
) -> DataFrame:
    """Read a table as a file stream, with at most `max_batch_bytes` per micro-batch."""
    path = table_path(data_dir, table)
    if is_file(spark, path):
        # The file stream source only accepts a directory or glob, so use a glob that matches just this file.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def from_rows(
    spark: SparkSession, literal_rows: LiteralRows, schema: StructType
) -> DataFrame:
    """Create a DataFrame from inline rows. Columns are matched to `schema` by name; failed casts become null."""
    rows, column_names = literal_rows
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    df = spark.createDataFrame(
        string_rows, columns(**dict.fromkeys(column_names, TEXT))
    )
    return df.select(
        [
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
