"""Stock delivery job: upsert overlapping quote files into the stored history and refresh the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.money import from_cents
from tallyfold.operators.joins import upsert_by_key
from tallyfold.plans.stock import job, prices
from tallyfold.sources import landed
from tallyfold.sources.schemas import QUOTES
from tallyfold.sources.storage import publish_all

_DAY = ["symbol", "trade_date"]


def run(
    quotes: DataFrame, lines: DataFrame, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Publish the merged quotes, the `unusable_lines`, and all reports or `only` one; return them by name.

    The latest valid line per symbol and date replaces all existing rows for that key and is flagged as `landed`. The
    reports are those of `job.run` plus `yearly_figures`. The inputs are not modified, so the job is idempotent.
    """
    changes = landed.parse_quote_changes(lines)
    latest_changes = landed.newest(
        changes, _DAY, [name for name in QUOTES.schema.names if name not in _DAY]
    )
    existing = quotes.withColumn("landed", F.lit(False))
    history = upsert_by_key(
        existing, latest_changes.withColumn("landed", F.lit(True)), _DAY
    )
    published = publish_all(
        {QUOTES.name: history, "unusable_lines": landed.filter_rejected(changes)},
        output_dir,
    )
    return (
        published
        | job.run(published[QUOTES.name].drop("landed"), output_dir, only)
        | publish_all(
            {"yearly_figures": yearly_figures(published[QUOTES.name])}, output_dir, only
        )
    )


def yearly_figures(history: DataFrame) -> DataFrame:
    """Return the headline metrics, maximum high and `landed` row count per symbol and calendar year."""
    row_count, mean_close, *other_aggregates = prices.summary_aggregates()
    landed_rows = F.count_if("landed").alias("landed_rows")
    max_high = from_cents(F.max("high")).alias("max_high")
    by_year = prices.convert_to_cents(history, "landed").groupBy(
        "symbol", F.year("trade_date").alias("year_num")
    )
    return by_year.agg(row_count, landed_rows, mean_close, max_high, *other_aggregates)
