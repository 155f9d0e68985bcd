"""Stock analysis queries over the tables in a data directory.

Queries that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.summaries import profile
from tallyfold.plans.stock import delivery, job, peers, prices, series
from tallyfold.sources import landed
from tallyfold.sources.schemas import LANDED_LINES, QUOTES
from tallyfold.sources.storage import new_temp_path, publish
from tallyfold.sources.tables import read_table, read_tables


def analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all stock reports and return each symbol's headline metrics."""
    return job.run(
        read_table(spark, data_dir, QUOTES), output_dir or new_temp_path(spark, "stock")
    )["headline"]


def incremental_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed quotes into the price history, refresh all reports and return yearly metrics per symbol."""
    tables = read_tables(spark, data_dir, QUOTES, LANDED_LINES)
    return delivery.run(*tables, output_dir or new_temp_path(spark, "stock"))[
        "yearly_figures"
    ]


def load_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed quote files as a typed table."""
    quotes = landed.quotes(read_table(spark, data_dir, LANDED_LINES))
    return publish(quotes, output_dir or new_temp_path(spark, "load"), "landed_quotes")


def quote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the quotes table: column names, data types, row counts and null counts."""
    return profile(read_table(spark, data_dir, QUOTES))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of the raw numeric columns for each symbol."""
    return prices.summary(read_table(spark, data_dir, QUOTES))


def normalized_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each quote's prices to cents and add its high-to-volume ratio."""
    return prices.normalize(read_table(spark, data_dir, QUOTES))


def mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean closing price for each symbol."""
    return prices.headline(read_table(spark, data_dir, QUOTES)).select(
        "symbol", "mean_close"
    )


def volume_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum volume for each symbol."""
    return prices.headline(read_table(spark, data_dir, QUOTES)).select(
        "symbol", "max_volume", "min_volume"
    )


def days_close_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each symbol closed below 60."""
    return prices.headline(read_table(spark, data_dir, QUOTES)).select(
        "symbol", "days_close_below_60"
    )


def percent_high_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of days on which each symbol's high was above 80."""
    return prices.headline(read_table(spark, data_dir, QUOTES)).select(
        "symbol", "percent_high_above_80"
    )


def yearly_max_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum high price per symbol and year."""
    return prices.yearly_max_high(read_table(spark, data_dir, QUOTES))


def monthly_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean closing price per symbol and calendar month."""
    return prices.monthly_average_close(read_table(spark, data_dir, QUOTES))


def peak_high_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote with the maximum high price for each symbol."""
    return prices.peak_high_day(read_table(spark, data_dir, QUOTES))


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of closing prices for each symbol."""
    return prices.close_histogram(read_table(spark, data_dir, QUOTES))


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each symbol's quotes."""
    return prices.audit(read_table(spark, data_dir, QUOTES))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily quotes to monthly OHLCV bars."""
    return series.monthly_bars(read_table(spark, data_dir, QUOTES))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility."""
    return series.rolling_indicators(read_table(spark, data_dir, QUOTES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown for each symbol."""
    return series.max_drawdown(read_table(spark, data_dir, QUOTES))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the market."""
    return series.market_beta(read_table(spark, data_dir, QUOTES))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five peers by daily return correlation."""
    return peers.correlated_peers(read_table(spark, data_dir, QUOTES))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only 20/50-day moving average crossover against buy-and-hold for each symbol."""
    return series.crossover_backtest(read_table(spark, data_dir, QUOTES))


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual daily price range from 2016 onward."""
    return series.range_forecast(read_table(spark, data_dir, QUOTES))
