"""CSV file readers.

Declared fields are read as strings and cast by the same strict parser as landed lines, so `19,99` or `2017` becomes
null instead of being coerced to a price or a date. A malformed field never fails a read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.functions.csv_text import extract_file_prefix
from tallyfold.functions.parsing import parse
from tallyfold.operators.joins import lookup
from tallyfold.sources import landed
from tallyfold.sources.schemas import (
    LANDED_LINES,
    MATCH_FILE_HEADERS,
    QUOTE_FILE,
    TEXT,
    Table,
    columns,
)
from tallyfold.sources.storage import list_folder

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read CSV files, mapping fields to `schema` by position. If `header` is set, skip each file's first line."""
    raw_df = spark.read.csv(
        path,
        schema=columns(**dict.fromkeys(schema.names, TEXT)),
        header=header,
        **_CSV_OPTIONS,
    )
    return raw_df.withColumns(
        {field.name: parse(raw_df[field.name], field.dataType) for field in schema}
    )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header, taking column names from it and inferring types from all values."""
    return spark.read.csv(path, header=True, inferSchema=True, **_CSV_OPTIONS)


def read_exports(
    spark: SparkSession, export_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read headerless exports of the given tables from `export_dir`, each a single file or a directory of files.

    Exports are matched by table name, ignoring case, with an optional domain prefix: `retail_orders.csv`, `ORDERS.csv`.
    """
    return [
        read_with_schema(
            spark,
            find_export_path(spark, export_dir, table)
            or f"{export_dir}/{table.name}.csv",
            table.schema,
        )
        for table in tables
    ]


def find_export_path(spark: SparkSession, export_dir: str, table: Table) -> str | None:
    """Return the path of a table's export in `export_dir`, or None if there is none."""
    entries = {entry.lower(): entry for entry in list_folder(spark, export_dir)}
    file_name = f"{table.name}.csv"
    matched_entry = entries.get(file_name) or entries.get(file_name.partition("_")[2])
    return matched_entry and f"{export_dir}/{matched_entry}"


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files named `<symbol>.csv` or `<symbol>_*.csv` into the quotes schema, skipping their headers."""
    symbol = _source_code(_url_decode(F.col("_metadata.file_name")))
    return read_with_schema(spark, path, QUOTE_FILE, header=True).select(
        symbol.alias("symbol"), "*"
    )


def read_match_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `<league>.csv` or `<league>_*.csv` files into the matches schema, mapping fields by each file's header."""
    league = _source_code(F.substring_index("file_name", "/", -1))
    matches = landed.matches(read_lines(spark, path, "matches", full_paths=True))
    return matches.select(league.alias("league"), *MATCH_FILE_HEADERS.values())


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing zone with one subdirectory per feed, such as `orders/` or `prices/`, as landed lines."""
    feed_dfs = (
        read_lines(spark, f"{landing_dir}/{feed}", feed)
        for feed in list_folder(spark, landing_dir)
        if feed in landed.FEEDS
    )
    return reduce(
        DataFrame.union,
        feed_dfs,
        spark.createDataFrame([], LANDED_LINES.schema).limit(0),
    )


def read_lines(
    spark: SparkSession, path: str, feed: str, full_paths: bool = False
) -> DataFrame:
    """Read text files into the landed lines schema. `landed_at` is the file modification time in UTC.

    Large files are split into blocks and read in parallel. Lines are numbered within their block, then offset by the
    line counts of the file's preceding blocks, so no file has to pass through a single task. If `full_paths` is set,
    `file_name` holds the full path, which distinguishes files with the same name.
    """
    modified_at = F.col("_metadata.file_modification_time")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.timestamp_add(
            "microsecond",
            F.unix_micros(modified_at),
            F.lit("1970").cast("timestamp_ntz"),
        ).alias("landed_at"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    prior_blocks_window = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_line_count = F.zeroifnull(F.sum("size").over(prior_blocks_window))
    file_name = _url_decode(
        F.col("file_path") if full_paths else F.substring_index("file_path", "/", -1)
    )
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("size"), F.min("read_order").alias("first"))
        .select(
            "file_path",
            "block",
            file_name.alias("file_name"),
            (prior_line_count - F.col("first")).alias("shift"),
        )
    )
    return lookup(lines, block_offsets, ["file_path", "block"], summary=True).select(
        "file_name",
        (F.col("read_order") + F.col("shift") + 1).alias("line_no"),
        F.lit(feed).alias("feed"),
        "landed_at",
        "line_text",
    )


def _url_decode(encoded: Column) -> Column:
    """Decode a file name or path, which Spark reports URL-encoded, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _source_code(file_name: Column) -> Column:
    return extract_file_prefix(F.substring_index(file_name, ".csv", 1))
