"""Strict parsing of strings into numbers and dates.

Spark's casts are lenient: they trim spaces and accept `2013-8` as a date and `1e3` or `NaN` as numbers. In exports such
values are data errors, so a value must match the expected format exactly to be cast. Anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    for base_type, pattern in (
        (IntegralType, _INTEGER_PATTERN),
        (FractionalType, _NUMBER_PATTERN),
        (DateType, _DATE_PATTERN),
    ):
        if isinstance(data_type, base_type):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is not a valid date in that format."""
    return parse(text, DateType())


def parse_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a timestamp string, with no time zone conversion that could shift the date."""
    return parse_date(F.substring(text.cast("string"), 1, 10))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` as a standalone column that Spark evaluates only once per row.

    Predicate pushdown inlines a column's expression into every pushed filter and join condition, so expensive parsing
    would run several times per row. Exploding an array, even a single-element one, acts as a pushdown barrier.
    """
    return F.explode_outer(F.array(expr))
