"""Streaming jobs that update price ranges and merged closing prices from stock quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions.money import from_cents
from tallyfold.plans.stock.prices import convert_to_cents
from tallyfold.sources import landed
from tallyfold.streaming.runtime import StreamJob
from tallyfold.streaming.stored import KeyedStateTable


class FourWeekRanges(StreamJob):
    """Tracks each symbol's high, low and volume over 28-day sliding windows that start every Monday."""

    def start(self, quotes: DataFrame) -> list[StreamingQuery]:
        """Start processing the `quotes` stream."""
        # Windows are aligned to the epoch (1970-01-01, a Thursday), so a four-day offset makes them start on Mondays.
        window = F.window(
            F.col("trade_date").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
        )
        ranges = (
            convert_to_cents(quotes)
            .withColumn("window", window)
            .groupBy("symbol", F.col("window.start").cast("date").alias("window_start"))
            .agg(
                F.count("*").alias("row_count"),
                from_cents(F.max("high")).alias("max_high"),
                from_cents(F.min("low")).alias("min_low"),
                F.sum("volume").alias("total_volume"),
            )
        )
        return [self._start("ranges", ranges, self._ranges().replace)]

    def read(self) -> DataFrame:
        return self._ranges().read()

    def _ranges(self) -> KeyedStateTable:
        schema = (
            "symbol string, window_start date, row_count bigint, "
            "max_high decimal(10,2), min_low decimal(10,2), total_volume bigint"
        )
        return self._table("ranges", schema, ["symbol", "window_start"])


class MergedCloses(StreamJob):
    """Deduplicates overlapping quote files, keeping the latest file's closing price and volume per symbol and day."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start processing the stream of landed `lines`."""
        changes = landed.parse_quote_changes(lines)
        latest_quote = F.max(F.struct(*landed.ARRIVAL_ORDER, "close_price", "volume"))
        closes = (
            landed.filter_valid(changes)
            .groupBy("symbol", "trade_date")
            .agg(latest_quote.alias("newest"), F.count("*").alias("versions"))
            .select(
                "symbol",
                "trade_date",
                "newest.close_price",
                "newest.volume",
                "newest.file_name",
                "versions",
            )
        )
        return [
            self._start("closes", closes, self._closes().replace),
            self._start(
                "unusable_lines",
                landed.filter_rejected(changes),
                self._unusable_lines().replace,
            ),
        ]

    def read(self) -> DataFrame:
        return self._closes().read()

    def unusable_lines(self) -> DataFrame:
        return self._unusable_lines().read()

    def _closes(self) -> KeyedStateTable:
        schema = "symbol string, trade_date date, close_price double, volume bigint, file_name string, versions bigint"
        return self._table("closes", schema, ["symbol", "trade_date"])
