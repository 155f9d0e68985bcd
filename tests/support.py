"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources import storage
from tallyfold.sources.schemas import LANDED_LINES, LOADED_TABLES, Table
from tallyfold.sources.tables import table_path

ALL_TABLES = (*LOADED_TABLES, LANDED_LINES)

# Disable automatic broadcast joins and shuffle partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(values_equal, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    types = [str(data_type).lower() for data_type in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPE_NAMES.get(name, name) for name in types))
    )
    assert_rows_equal(df, expected.fetchall())


def record_written_plans(monkeypatch) -> list[str]:
    """Patch `storage.write_once` and return a list that collects the physical plan of each subsequent write."""
    plans, write_once = [], storage.write_once

    def record_and_write(df: DataFrame, path: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_once(df, path)

    monkeypatch.setattr(storage, "write_once", record_and_write)
    return plans


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
