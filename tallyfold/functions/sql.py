"""DuckDB SQL equivalents of the column expressions, used in the tests' reference queries."""

from __future__ import annotations

_TYPE_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": r"[+-]?[0-9]+(\.[0-9]+)?",
    "DECIMAL(18,2)": r"[+-]?[0-9]+(\.[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def strict_cast(text: str, sql_type: str) -> str:
    """Build SQL that casts `text` to `sql_type` if it matches that type's format exactly, and yields null otherwise."""
    year_check = f" AND {text} NOT LIKE '0000%'" if sql_type == "DATE" else ""
    return f"(CASE WHEN regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}'){year_check} THEN TRY_CAST({text} AS {sql_type}) END)"


def rounded_price(price: str) -> str:
    """Build SQL that rounds a double to cents via its shortest string representation."""
    return f"TRY_CAST({price}::VARCHAR AS DECIMAL(10,2))"


def rounded_ratio(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL for an exact quotient rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    numerator = f"(({dividend}) * 100)::HUGEINT * {10**scale}"
    denominator = f"(nullif({divisor}, 0) * 100)::HUGEINT"
    unscaled = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"(({unscaled})::DECIMAL(28,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"
