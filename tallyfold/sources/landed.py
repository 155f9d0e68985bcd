"""Parse landed CSV lines into typed rows.

The landing zone holds one row per line of every delivered file. Lines are parsed within their existing partitions, so
a file of any size is distributed across tasks like any other table. Loaders that map fields by position also support
streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.functions.csv_text import (
    field_text,
    extract_file_prefix,
    is_non_blank,
    split_fields,
)
from tallyfold.functions.parsing import evaluate_once, parse
from tallyfold.operators.joins import lookup
from tallyfold.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    ITEMS,
    MATCH_FILE_HEADERS,
    MATCHES,
    ORDERS,
    PRODUCTS,
    QUOTE_FILE,
)

FEEDS = ("orders", "order_items", "products", "matches", "prices")

# Ordering columns for deduplication: among lines with the same key, the one that sorts last is the latest.
ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")

_TYPE_INFERENCE_ORDER = (INT, BIGINT, DOUBLE, DATE)


def filter_feed_lines(lines: DataFrame, feed: str, header: bool = False) -> DataFrame:
    """Return a feed's non-blank lines. If `header` is set, skip each file's first line."""
    feed_lines = lines.filter(
        (F.col("feed") == feed) & is_non_blank(F.col("line_text"))
    )
    return feed_lines.filter(F.col("line_no") != 1) if header else feed_lines


def parse_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields by position, adding the columns of `schema` and two data quality flags.

    `ragged`: the line has too few or too many fields. `garbled`: a non-empty field failed to parse.
    """
    raw_cols = {name: F.col(f"_text_{name}") for name in schema.names}
    parse_failures = (
        raw_col.isNotNull() & F.col(name).isNull() for name, raw_col in raw_cols.items()
    )
    return (
        _with_fields(lines)
        .withColumns(
            {
                f"_text_{name}": field_text(F.get("_fields", i))
                for i, name in enumerate(schema.names)
            }
        )
        .withColumns(
            {
                field.name: parse(raw_cols[field.name], field.dataType)
                for field in schema
            }
        )
        .select(
            *lines.columns,
            *schema.names,
            (F.size("_fields") != len(schema)).alias("ragged"),
            reduce(operator.or_, parse_failures).alias("garbled"),
        )
    )


def parse_by_header(
    lines: DataFrame, feed: str, header_mapping: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Parse a feed's data lines into typed columns, locating fields by name in each file's header.

    `header_mapping` maps header names to columns of `schema`. Columns missing from a file's header are null.
    """
    positions = _parse_headers(lines, feed).select(
        "file_name",
        *(
            (F.array_position("names", header) - 1).cast("int").alias(name)
            for header, name in header_mapping.items()
        ),
    )
    data_lines = filter_feed_lines(lines, feed, header=True).select(
        *ARRIVAL_ORDER, "line_text"
    )
    return (
        _with_fields(lookup(data_lines, positions, "file_name", "left", summary=True))
        .withColumns(
            {
                name: field_text(F.get("_fields", F.col(name)))
                for name in header_mapping.values()
            }
        )
        .withColumns(
            {
                name: parse(F.col(name), schema[name].dataType)
                for name in header_mapping.values()
            }
        )
        .select(*data_lines.columns, *header_mapping.values())
    )


def order_items(lines: DataFrame) -> DataFrame:
    """Parse landed order items, setting `malformed` for a wrong field count or an unparseable value."""
    return _parse_with_malformed_flag(lines, "order_items", ITEMS.schema)


def products(lines: DataFrame) -> DataFrame:
    """Parse landed products, setting `malformed` for a wrong field count or an unparseable value."""
    return _parse_with_malformed_flag(lines, "products", PRODUCTS.schema)


def quotes(lines: DataFrame) -> DataFrame:
    """Parse landed quotes. Header names vary between vendors, so fields are mapped by position."""
    return parse_quote_changes(lines).select(
        "file_name", "line_no", "symbol", *QUOTE_FILE.names
    )


def matches(lines: DataFrame) -> DataFrame:
    """Parse landed match results. Column order varies between leagues, so fields are mapped by header name."""
    return parse_match_changes(lines).select(
        "file_name", "line_no", *MATCHES.schema.names
    )


def parse_match_changes(lines: DataFrame) -> DataFrame:
    """Parse every data line of the matches feed, recording any rejection reason in `problem`."""
    return parse_by_header(
        lines, "matches", MATCH_FILE_HEADERS, MATCHES.schema
    ).withColumns(
        {
            "league": extract_file_prefix(F.col("file_name")),
            "problem": _missing_field_reason(
                "division", "season", "home_team", "away_team"
            ),
        }
    )


def parse_keyed_changes(lines: DataFrame, feed: str, schema: StructType) -> DataFrame:
    """Parse every line of a headerless feed keyed by its first field, recording any rejection reason in `problem`."""
    return parse_by_position(lines.filter(F.col("feed") == feed), schema).withColumn(
        "problem", _rejection_reason(schema.names[0])
    )


def parse_order_changes(lines: DataFrame) -> DataFrame:
    return parse_keyed_changes(lines, "orders", ORDERS.schema)


def parse_quote_changes(lines: DataFrame) -> DataFrame:
    """Parse every data line of the prices feed, recording any rejection reason in `problem`."""
    return parse_by_position(
        filter_feed_lines(lines, "prices", header=True), QUOTE_FILE
    ).withColumns(
        {
            "symbol": extract_file_prefix(F.col("file_name")),
            "problem": _rejection_reason("trade_date", "close_price"),
        }
    )


def filter_valid(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("problem").isNull())


def newest(
    changes: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols` from the latest valid record for each `key`."""
    latest = F.max_by(F.struct(*value_cols), F.struct(*ARRIVAL_ORDER))
    return (
        filter_valid(changes)
        .groupBy(*key)
        .agg(latest.alias("latest"))
        .select(*key, "latest.*")
    )


def filter_rejected(changes: DataFrame) -> DataFrame:
    """Return rejected lines with the source location, raw text and rejection reason needed to fix them."""
    return changes.filter(F.col("problem").isNotNull()).select(
        "file_name", "line_no", "line_text", "problem"
    )


def infer_schemas(lines: DataFrame, feed: str = "matches") -> DataFrame:
    """Infer the narrowest type (int, bigint, double, date or string) that fits all values, per file and column."""
    value = F.col("value")
    narrowest_type = F.coalesce(
        *(
            F.when(
                F.bool_and(parse(value, data_type).isNotNull()),
                data_type.simpleString(),
            )
            for data_type in _TYPE_INFERENCE_ORDER
        )
    )
    inferred_types = (
        lines.filter((F.col("feed") == feed) & (F.col("line_no") != 1))
        .select(
            "file_name",
            F.posexplode(split_fields(F.col("line_text"))).alias("position", "field"),
        )
        .withColumn("value", field_text(F.col("field")))
        .filter(value.isNotNull())
        .groupBy("file_name", "position")
        .agg(narrowest_type.alias("inferred_type"), F.count("*").alias("value_count"))
    )
    return (
        _parse_headers(lines, feed)
        .select("file_name", F.posexplode("names").alias("position", "column_name"))
        .join(inferred_types, ["file_name", "position"], "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_position"),
            "column_name",
            F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
            F.zeroifnull("value_count").alias("value_count"),
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", evaluate_once(split_fields(F.col("line_text"))))


def _parse_headers(lines: DataFrame, feed: str) -> DataFrame:
    header_names = F.transform(split_fields(F.col("line_text")), field_text)
    return (
        filter_feed_lines(lines, feed)
        .filter(F.col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
    )


def _parse_with_malformed_flag(
    lines: DataFrame, feed: str, schema: StructType
) -> DataFrame:
    return parse_by_position(filter_feed_lines(lines, feed), schema).select(
        "file_name",
        "line_no",
        *schema.names,
        (F.col("ragged") | F.col("garbled")).alias("malformed"),
    )


def _rejection_reason(*required_cols: str) -> Column:
    return F.when(F.col("ragged"), "wrong number of fields").otherwise(
        _missing_field_reason(*required_cols)
    )


def _missing_field_reason(*required_cols: str) -> Column:
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"unreadable {name}") for name in required_cols)
    )
