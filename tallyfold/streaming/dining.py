"""Streaming jobs that update loyalty balances and visit streaks from point-of-sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.plans.dining.model import (
    STANDARD_SCHEME,
    PointsScheme,
    is_member_purchase,
    join_dates,
    purchases,
    visits,
)
from tallyfold.streaming.runtime import StreamJob
from tallyfold.streaming.stored import KeyedStateTable


class LoyaltyBalances(StreamJob):
    """Tracks each customer's purchase count, total points, points earned as a member, and last visit date."""

    def start(
        self,
        sales: DataFrame,
        menu: DataFrame,
        members: DataFrame,
        scheme: PointsScheme = STANDARD_SCHEME,
    ) -> list[StreamingQuery]:
        """Start processing the `sales` stream, joined to the static menu and members tables."""

        def update_balances(batch_df: DataFrame, batch_id: int) -> None:
            # Pre-aggregate so that a hot key, such as a house account, has only one row per day in the members join.
            daily_totals = (
                purchases(batch_df.filter(F.col("customer_id").isNotNull()), menu)
                .groupBy("customer_id", "order_date")
                .agg(
                    F.count("*").alias("purchases"),
                    F.zeroifnull(F.sum(scheme.points())).alias("total_points"),
                )
            )
            updates = daily_totals.join(
                join_dates(members), "customer_id", "left"
            ).withColumns(
                {
                    "member_points": F.when(
                        is_member_purchase(), F.col("total_points")
                    ).otherwise(0),
                    "last_visit": F.col("order_date"),
                }
            )
            self._balances().merge(
                _aggregate_by_customer(updates), batch_id, _aggregate_by_customer
            )

        return [self._start("balances", sales, update_balances)]

    def read(self) -> DataFrame:
        return self._balances().read()

    def _balances(self) -> KeyedStateTable:
        schema = "customer_id string, purchases bigint, total_points bigint, member_points bigint, last_visit date"
        return self._merged_table("balances", schema, ["customer_id"])


class VisitStreaks(StreamJob):
    """Sessionizes each customer's visits into streaks, with at most `max_gap_days` between consecutive visits.

    Each streak stores its visit dates, so a late-arriving visit can merge two streaks into one that replaces both.
    """

    def start(self, sales: DataFrame, max_gap_days: int = 7) -> list[StreamingQuery]:
        """Start processing the `sales` stream."""

        def update_streaks(batch_df: DataFrame, batch_id: int) -> None:
            one_day_streaks = visits(batch_df).select(
                "customer_id", F.array("order_date").alias("days"), "purchases"
            )
            self._streaks().merge(
                one_day_streaks,
                batch_id,
                lambda streaks: _merge_streaks(streaks, max_gap_days),
            )

        return [self._start("streaks", sales, update_streaks)]

    def read(self) -> DataFrame:
        return (
            self._streaks()
            .read()
            .select(
                "customer_id",
                F.array_min("days").alias("first_day"),
                F.array_max("days").alias("last_day"),
                F.size("days").cast("bigint").alias("visit_days"),
                "purchases",
            )
        )

    def _streaks(self) -> KeyedStateTable:
        schema = "customer_id string, days array<date>, purchases bigint"
        return self._merged_table("streaks", schema, ["customer_id"])


def _aggregate_by_customer(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("purchases", "total_points", "member_points")
    )
    return rows.groupBy("customer_id").agg(
        *sum_exprs, F.max("last_visit").alias("last_visit")
    )


def _merge_streaks(streaks: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's streaks that overlap or are at most `max_gap_days` apart.

    The number of streaks per customer is bounded by the number of calendar days.
    """
    window = Window.partitionBy("customer_id").orderBy("first_day")
    max_previous_day = F.max(F.array_max("days")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        streaks.withColumn("first_day", F.array_min("days"))
        .withColumn(
            "after_break", F.datediff("first_day", max_previous_day) > max_gap_days
        )
        .withColumn("breaks", F.count_if("after_break").over(window))
        .groupBy("customer_id", "breaks")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("breaks")
    )
