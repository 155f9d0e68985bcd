"""Common extracts from the quotes table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.money import unscaled_to_decimal, from_cents, rounded_quotient
from tallyfold.operators.ranking import top_ranked_per_group
from tallyfold.plans.stock.prices import convert_to_cents, normalize
from tallyfold.sources.schemas import QUOTES
from tallyfold.sources.tables import read_table


def closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's close and adjusted close, rounded to cents."""
    return normalize(read_table(spark, data_dir, QUOTES)).select(
        "symbol", "trade_date", "close_price", "adj_close"
    )


def high_to_volume_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's rounded high, volume and high-to-volume ratio."""
    return normalize(read_table(spark, data_dir, QUOTES)).select(
        "symbol", "trade_date", "high_price", "volume", "hv_ratio"
    )


def low_closes(spark: SparkSession, data_dir: str, below: int = 60) -> DataFrame:
    """Return the quotes whose rounded close is strictly less than `below`."""
    quotes = convert_to_cents(read_table(spark, data_dir, QUOTES)).filter(
        F.col("close") < below * 100
    )
    return quotes.select(
        "symbol", "trade_date", from_cents(F.col("close")).alias("close_price")
    )


def intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's open-to-close percentage change, rounded to two decimal places."""
    basis_points = rounded_quotient(
        (F.col("close") - F.col("open")) * 10_000, F.col("open")
    )
    quotes = convert_to_cents(read_table(spark, data_dir, QUOTES))
    return quotes.select(
        "symbol",
        "trade_date",
        unscaled_to_decimal(basis_points, 18, 2).alias("change_percent"),
    )


def highest_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's highest-volume trading day, including ties."""
    daily_volumes = (
        read_table(spark, data_dir, QUOTES)
        .groupBy("symbol", "trade_date")
        .agg(F.max("volume").alias("volume"))
    )
    return top_ranked_per_group(daily_volumes.dropna(), "symbol", [F.desc("volume")])


def symbols_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume per symbol in descending order."""
    totals = (
        read_table(spark, data_dir, QUOTES)
        .groupBy("symbol")
        .agg(F.sum("volume").alias("total_volume"))
    )
    return totals.orderBy(F.desc("total_volume"), "symbol")
