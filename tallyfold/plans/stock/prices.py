"""Round quote prices to cents and compute price statistics.

All analyses except `summary` use rounded prices, so a close of 59.996 is not below 60. They operate on integer cents
for exact comparisons and sums, and convert only the results to decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyfold.functions.money import (
    unscaled_to_decimal,
    from_cents,
    rounded_quotient,
    percent,
    rounded_ratio,
    to_cents,
)
from tallyfold.operators.histogram import histogram
from tallyfold.operators.summaries import describe

_CENT_COLUMNS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}


def convert_to_cents(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Select (symbol, trade_date, open, high, low, close, adjusted, volume) and `extra_columns`.

    Prices are converted to integer cents and may be null.
    """
    prices = (
        to_cents(raw).alias(name)
        for name, raw in {**_CENT_COLUMNS, "adjusted": "adj_close"}.items()
    )
    return quotes.select("symbol", "trade_date", *prices, "volume", *extra_columns)


def summary(quotes: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each raw numeric column per symbol."""
    return describe(quotes, "symbol", [*_CENT_COLUMNS.values(), "adj_close", "volume"])


def normalize(quotes: DataFrame) -> DataFrame:
    """Round each quote's prices to cents and add its high-to-volume ratio."""
    return convert_to_cents(quotes).select(
        "symbol",
        "trade_date",
        *(from_cents(F.col(name)).alias(raw) for name, raw in _CENT_COLUMNS.items()),
        "volume",
        from_cents(F.col("adjusted")).alias("adj_close"),
        unscaled_to_decimal(
            rounded_quotient(F.col("high") * 10**6, F.col("volume")), 17, 8
        ).alias("hv_ratio"),
    )


def headline(
    quotes: DataFrame, close_below: int | Decimal = 60, high_above: int | Decimal = 80
) -> DataFrame:
    """Return each symbol's row count, mean close, min and max volume, and how often it breached each threshold."""
    return (
        convert_to_cents(quotes)
        .groupBy("symbol")
        .agg(*summary_aggregates(close_below, high_above))
    )


def summary_aggregates(
    close_below: int | Decimal = 60, high_above: int | Decimal = 80
) -> list[Column]:
    """Return the `headline` aggregate expressions, for any grouping of `convert_to_cents` output."""
    high_days = F.count_if(F.col("high") > high_above * 100)
    return [
        F.count("*").alias("row_count"),
        _mean_close().alias("mean_close"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.count_if(F.col("close") < close_below * 100).alias(
            f"days_close_below_{close_below}"
        ),
        percent(high_days, F.count("*")).alias(f"percent_high_above_{high_above}"),
    ]


def yearly_max_high(quotes: DataFrame) -> DataFrame:
    """Return each symbol's maximum high per calendar year, with null dates sorted first."""
    return (
        convert_to_cents(quotes)
        .groupBy("symbol", F.year("trade_date").alias("year_num"))
        .agg(from_cents(F.max("high")).alias("max_high"))
        .orderBy("symbol", "year_num")
    )


def monthly_average_close(quotes: DataFrame) -> DataFrame:
    """Return each symbol's mean close per calendar month across all years, with null dates sorted first."""
    return (
        convert_to_cents(quotes)
        .groupBy("symbol", F.month("trade_date").alias("month_num"))
        .agg(_mean_close().alias("avg_close"))
        .orderBy("symbol", "month_num")
    )


def peak_high_day(quotes: DataFrame) -> DataFrame:
    """Return the quote with each symbol's maximum high; break ties by earliest date, then highest volume and close."""
    # Nulls sort lowest in struct comparisons, so each tiebreaker prefers non-null values.
    peak_quote = F.max(
        F.struct("high", -F.unix_date("trade_date"), "volume", "close", "trade_date")
    )
    return (
        convert_to_cents(quotes)
        .groupBy("symbol")
        .agg(peak_quote.alias("best"))
        .filter(F.col("best.high").isNotNull())
        .withColumns(
            {
                "high_price": from_cents(F.col("best.high")),
                "close_price": from_cents(F.col("best.close")),
            }
        )
        .select("symbol", "best.trade_date", "high_price", "close_price", "best.volume")
    )


def close_histogram(quotes: DataFrame, bins: int = 10) -> DataFrame:
    """Return an equal-width histogram of closing prices per symbol."""
    return histogram(
        convert_to_cents(quotes),
        "symbol",
        "close",
        bins=bins,
        unit=100,
        edge_type=DecimalType(12, 3),
        row_count=F.lit(1),
    )


def audit(quotes: DataFrame) -> DataFrame:
    """Report duplicate and restated days, incomplete, invalid and zero-volume rows, and the longest gap per symbol."""
    day = F.col("trade_date")
    low = F.col("low")
    high = F.col("high")
    has_all_prices = (
        F.col("open").isNotNull()
        & high.isNotNull()
        & low.isNotNull()
        & F.col("close").isNotNull()
    )
    out_of_range = (F.least("open", "close") < low) | (
        F.greatest("open", "close") > high
    )
    failure_conditions = {
        "incomplete_rows": ~has_all_prices | day.isNull() | F.col("volume").isNull(),
        "impossible_rows": has_all_prices & ((low <= 0) | out_of_range),
        "zero_volume_rows": F.col("volume") == 0,
    }
    return (
        convert_to_cents(quotes)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("quotes"),
            (F.min("close") < F.max("close")).alias("restated"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .withColumn(
            "gap",
            F.datediff(day, F.lag(day).over(Window.partitionBy("symbol").orderBy(day))),
        )
        .groupBy("symbol")
        .agg(
            F.sum("quotes").alias("row_count"),
            F.count(day).alias("trading_days"),
            F.count_if(day.isNotNull() & (F.col("quotes") > 1)).alias("repeated_days"),
            F.count_if(day.isNotNull() & F.col("restated")).alias("restated_days"),
            *(F.sum(name).alias(name) for name in failure_conditions),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def _mean_close() -> Column:
    return rounded_ratio(F.sum("close"), F.count("close") * 100, 14, 6)
