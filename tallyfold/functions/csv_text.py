"""Column expressions for parsing raw CSV lines.

`from_csv` requires the field count up front and does not report a line's actual count. Ingestion has to handle files
with different headers and flag ragged rows, so each line is split into an array instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from recursing, so long fields cannot overflow the stack.
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes. Lines without quotes use a faster plain split."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote a field from `split_fields` and unescape its doubled quotes. Empty fields become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def is_non_blank(line: Column) -> Column:
    """Return whether the line contains anything other than spaces."""
    return F.trim(line) != ""


def extract_file_prefix(file_name: Column) -> Column:
    """Return the file name up to the first underscore, which identifies the league or stock symbol."""
    return F.substring_index(file_name, "_", 1)
