"""Per-symbol time series analyses.

Quotes are aggregated to one row per symbol and day before any window function runs. Window partition size is therefore
bounded by the number of calendar days, regardless of how often a symbol's files were delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start
from tallyfold.functions.money import from_cents
from tallyfold.plans.stock.prices import convert_to_cents

# Volatility persists for weeks, so the forecast averages weekly, monthly and quarterly lookbacks (in trading days).
_RANGE_HORIZONS = (5, 20, 60)


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Return (symbol, trade_date, close) with each day's maximum close in cents, keeping only positive closes."""
    grouped = (
        convert_to_cents(quotes)
        .filter(F.col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
    )
    return grouped.agg(F.max("close").alias("close")).filter(F.col("close") > 0)


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return `daily_closes` with the `daily_return` since the previous trading day, null on a symbol's first day."""
    prev_close = F.lag("close").over(_symbol_date_window())
    return daily_closes(quotes).withColumn(
        "daily_return", (F.col("close") - prev_close) / prev_close
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Build one OHLCV bar per symbol and month from the quotes that have all four prices."""
    return (
        convert_to_cents(quotes)
        .dropna(subset=["trade_date", "open", "high", "low", "close"])
        .groupBy("symbol", "trade_date")
        .agg(
            F.min("low").alias("low"),
            *(F.max(name).alias(name) for name in ("open", "high", "close", "volume")),
        )
        .groupBy("symbol", month_start(F.col("trade_date")).alias("bar_month"))
        .agg(
            from_cents(F.min_by("open", "trade_date")).alias("open_price"),
            from_cents(F.max("high")).alias("high_price"),
            from_cents(F.min("low")).alias("low_price"),
            from_cents(F.max_by("close", "trade_date")).alias("close_price"),
            F.zeroifnull(F.sum("volume")).alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )


def rolling_indicators(quotes: DataFrame) -> DataFrame:
    """Compute the daily return, 20- and 50-day moving averages and 20-day volatility per symbol and trading day.

    Each indicator is null until its lookback window is full.
    """

    # Spark recomputes a sliding frame's sum for every row. Subtracting cumulative sums costs the same for any length.
    def moving_average(days: int) -> Column:
        window_sum = F.col("cents_so_far") - F.lag("cents_so_far", days, 0).over(
            _symbol_date_window()
        )
        return F.when(F.col("day_no") >= days, window_sum / (100 * days)).alias(
            f"average_{days}"
        )

    volatility = F.stddev_samp("daily_return").over(
        _symbol_date_window().rowsBetween(-19, 0)
    )
    return (
        daily_returns(quotes)
        .withColumns(
            {
                "day_no": F.row_number().over(_symbol_date_window()),
                "cents_so_far": F.sum("close").over(_cumulative_window()),
            }
        )
        .select(
            "symbol",
            "trade_date",
            from_cents(F.col("close")).alias("close_price"),
            "daily_return",
            moving_average(20),
            moving_average(50),
            F.when(F.col("day_no") > 20, volatility).alias("volatility_20"),
        )
    )


def crossover_backtest(
    quotes: DataFrame, short_days: int = 20, long_days: int = 50
) -> DataFrame:
    """Compare the growth of a moving average crossover strategy with buy-and-hold for each symbol.

    The strategy holds only while the short moving average is above the long one. Each day's signal uses only prior
    trading days and is computed in integer cents, so it is exact. Consecutive held days count as one trade.
    """

    def trailing_sum(days: int) -> Column:
        return F.lag("cents_so_far").over(_symbol_date_window()) - F.lag(
            "cents_so_far", days + 1, 0
        ).over(_symbol_date_window())

    is_held = F.col("held")
    return (
        daily_closes(quotes)
        .withColumns(
            {
                "day_no": F.row_number().over(_symbol_date_window()),
                "cents_so_far": F.sum("close").over(_cumulative_window()),
            }
        )
        .withColumn(
            "held",
            trailing_sum(short_days) * long_days > trailing_sum(long_days) * short_days,
        )
        .withColumn(
            "log_factor",
            F.log(F.col("close") / F.lag("close").over(_symbol_date_window())),
        )
        .filter(F.col("day_no") > long_days)
        .withColumn(
            "bought", is_held & ~F.lag(is_held, 1, False).over(_symbol_date_window())
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tested_days"),
            F.count_if(is_held).alias("held_days"),
            F.count_if("bought").alias("trades"),
            F.exp(F.sum(F.when(is_held, F.col("log_factor")).otherwise(0))).alias(
                "strategy_growth"
            ),
            F.exp(F.sum("log_factor")).alias("holding_growth"),
        )
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    trade_date = F.col("trade_date")
    close = F.col("close")
    peak = F.col("peak")
    # Distinct ratios of ten-digit integers differ within 20 decimal places, so a scale of 23 orders them exactly.
    close_to_peak = close.cast("decimal(22,12)") / peak.cast("decimal(10,0)")
    trough = F.min(
        F.struct(close_to_peak.alias("remaining"), trade_date, close, peak)
    ).over(Window.partitionBy("symbol"))
    trough_date = F.col("worst.trade_date")
    prior_peak = F.col("worst.peak")
    has_drawdown = F.col("worst.close") < prior_peak
    return (
        daily_closes(quotes)
        .withColumn("peak", F.max(close).over(_cumulative_window()))
        .withColumn("worst", trough)
        .groupBy("symbol")
        .agg(
            F.max((prior_peak - F.col("worst.close")) / prior_peak).alias(
                "max_drawdown"
            ),
            F.min(F.when(has_drawdown & (close == prior_peak), trade_date)).alias(
                "peak_date"
            ),
            F.min(F.when(has_drawdown, trough_date)).alias("trough_date"),
            F.min(
                F.when(
                    has_drawdown & (trade_date > trough_date) & (close >= prior_peak),
                    trade_date,
                )
            ).alias("recovery_date"),
        )
    )


def market_beta(quotes: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted daily return of all symbols."""
    returns = daily_returns(quotes).filter(F.col("daily_return").isNotNull())
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    covariance = F.covar_pop("daily_return", "market_return")
    symbol_variance = F.var_pop("daily_return")
    market_variance = F.var_pop("market_return")
    return (
        # Market returns are safe to broadcast: one row per date, regardless of the number of symbols.
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_days"),
            F.try_divide(covariance, market_variance).alias("beta"),
            F.try_divide(covariance, F.sqrt(symbol_variance * market_variance)).alias(
                "correlation"
            ),
        )
        .filter(F.col("return_days") >= min_days)
    )


def range_forecast(
    quotes: DataFrame, forecast_from: dt.date = dt.date(2016, 1, 1)
) -> DataFrame:
    """Compute each day's relative range, (high - low) / low, and forecast it using only the symbol's prior days.

    Prior ranges are square-root transformed before averaging so that a single outlier does not dominate.
    """

    def mean_sqrt_range(days: int) -> Column:
        window_sum = F.col("roots_before") - F.lag("roots_before", days, 0.0).over(
            _symbol_date_window()
        )
        return F.try_divide(window_sum, F.least("days_before", F.lit(days)))

    prior_days_window = _symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        convert_to_cents(quotes)
        .filter(
            F.col("trade_date").isNotNull() & F.col("low").between(1, F.col("high"))
        )
        .groupBy("symbol", "trade_date")
        .agg(((F.max("high") - F.min("low")) / F.min("low")).alias("actual_range"))
        .withColumns(
            {
                "roots_before": F.zeroifnull(
                    F.sum(F.sqrt("actual_range")).over(prior_days_window)
                ),
                "days_before": F.count("*").over(prior_days_window),
            }
        )
        .withColumn(
            "forecast_range",
            F.pow(sum(map(mean_sqrt_range, _RANGE_HORIZONS)) / len(_RANGE_HORIZONS), 2),
        )
        .filter((F.col("trade_date") >= forecast_from) & (F.col("days_before") > 0))
        .select("symbol", "trade_date", "actual_range", "forecast_range")
    )


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _cumulative_window() -> WindowSpec:
    return _symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
