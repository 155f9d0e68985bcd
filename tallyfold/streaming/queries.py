"""Entry points that run the streaming jobs on a directory of input tables.

Each function processes all available files and returns the stored result. Rerunning with the same `state_dir` reads
only new files. Without a `state_dir`, the job starts with empty state under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.schemas import (
    ITEMS,
    LANDED_LINES,
    MATCHES,
    MEMBERS,
    MENU,
    ORDERS,
    QUOTES,
    SALES,
)
from tallyfold.sources.storage import new_temp_path
from tallyfold.sources.tables import read_tables, stream_table
from tallyfold.streaming.dining import LoyaltyBalances, VisitStreaks
from tallyfold.streaming.league import LiveStandings
from tallyfold.streaming.retail import DailyRevenue, OrderStatusCounts
from tallyfold.streaming.runtime import await_all
from tallyfold.streaming.stock import FourWeekRanges, MergedCloses


def daily_revenue(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute daily order count, line count and revenue from separate order and line item streams."""
    job = DailyRevenue(spark, state_dir or new_temp_path(spark, "daily-revenue"))
    await_all(
        job.start(
            stream_table(spark, data_dir, ORDERS), stream_table(spark, data_dir, ITEMS)
        )
    )
    return job.read()


def order_statuses(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count orders by current status from landed status files."""
    job = OrderStatusCounts(spark, state_dir or new_temp_path(spark, "order-statuses"))
    await_all(job.start(stream_table(spark, data_dir, LANDED_LINES)))
    return job.read()


def loyalty_balances(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute each restaurant customer's loyalty balance."""
    job = LoyaltyBalances(spark, state_dir or new_temp_path(spark, "loyalty-balances"))
    await_all(
        job.start(
            stream_table(spark, data_dir, SALES),
            *read_tables(spark, data_dir, MENU, MEMBERS),
        )
    )
    return job.read()


def visit_streaks(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Group each restaurant customer's visits into streaks with gaps of at most seven days."""
    job = VisitStreaks(spark, state_dir or new_temp_path(spark, "visit-streaks"))
    await_all(job.start(stream_table(spark, data_dir, SALES)))
    return job.read()


def live_tables(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute the standings for each football division and season."""
    job = LiveStandings(spark, state_dir or new_temp_path(spark, "live-tables"))
    await_all(job.start(stream_table(spark, data_dir, MATCHES)))
    return job.read()


def merged_closes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest closing price and volume per symbol and day from overlapping landed quote files."""
    job = MergedCloses(spark, state_dir or new_temp_path(spark, "merged-closes"))
    await_all(job.start(stream_table(spark, data_dir, LANDED_LINES)))
    return job.read()


def four_week_ranges(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's high, low and volume over sliding four-week windows."""
    job = FourWeekRanges(spark, state_dir or new_temp_path(spark, "four-week-ranges"))
    await_all(job.start(stream_table(spark, data_dir, QUOTES)))
    return job.read()
