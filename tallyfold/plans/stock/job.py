"""End-to-end stock job: compute per-symbol statistics from daily quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.summaries import profile
from tallyfold.plans.stock import prices
from tallyfold.sources.csv_files import read_quote_files
from tallyfold.sources.schemas import QUOTES
from tallyfold.sources.storage import publish, publish_all


def run(
    quotes: DataFrame, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Publish all reports, or `only` one, and return them by name; `headline` holds each symbol's key metrics."""
    return publish_all(
        {
            "input_profile": profile(quotes),
            "summary": prices.summary(quotes),
            "normalized_prices": prices.normalize(quotes),
            "yearly_max_high": prices.yearly_max_high(quotes),
            "monthly_average_close": prices.monthly_average_close(quotes),
            "headline": prices.headline(quotes),
        },
        output_dir,
        only,
    )


def run_on_files(
    spark: SparkSession, path: str, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Parse CSV quote files (named by symbol) once, publish them as a typed table and call `run` on it."""
    return run(
        publish(read_quote_files(spark, path), output_dir, QUOTES.name),
        output_dir,
        only,
    )
