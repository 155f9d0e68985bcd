"""Loyalty scheme analyses: purchases around the join date, membership flags and points.

When `members` is None, `sales` must come from `build_customer_histories`, which already includes join dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start, calendar_months_between
from tallyfold.operators.asof import first_on_or_after, last_before
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import ranks_from_counts
from tallyfold.plans.dining.model import (
    STANDARD_SCHEME,
    PointsScheme,
    is_member_purchase,
    join_dates,
    member_daily_totals,
    purchases,
    purchases_with_join_date,
    parse_sales_dates,
    purchases_without_dates,
    join_menu,
)

_PURCHASE = ("customer_id", "order_date", "product_name", "price")
_DAY = ("customer_id", "order_date")


def first_after_joining(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return the menu items from each member's first visit on or after their join date."""
    visit_df = first_on_or_after(
        *_prepare_sales_and_members(sales, members),
        "customer_id",
        "order_date",
        "join_date",
    )
    return join_menu(visit_df, menu, sales).select(
        "customer_id", "order_date", "product_name"
    )


def last_before_joining(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return the menu items from each member's last visit before their join date."""
    visit_df = last_before(
        *_prepare_sales_and_members(sales, members),
        "customer_id",
        "order_date",
        "join_date",
    )
    return join_menu(visit_df, menu, sales).select(*_PURCHASE)


def totals_before_joining(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None, distinct: bool = True
) -> DataFrame:
    """Return each member's spend and distinct dish count before joining. Count all purchases if `distinct` is False."""
    return (
        purchases_with_join_date(sales, menu, members, "inner")
        .filter(~is_member_purchase())
        .groupBy("customer_id")
        .agg(
            (F.count_distinct("product_id") if distinct else F.count("*")).alias(
                "total_items"
            ),
            F.sum("price").alias("amount_spent"),
        )
    )


def member_flag(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return all purchases, flagged Y if the customer joined at any time."""
    return purchases_with_join_date(sales, menu, members).select(
        *_PURCHASE, _membership_flag(F.col("join_date").isNotNull())
    )


def member_ranking(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return all purchases, with those on or after the join date flagged Y and ranked by date per customer.

    Ranks are computed from daily counts and joined back, so a hot key's purchases are never sorted in a single task.
    For input from `build_customer_histories`, only member purchases without a precomputed rank go through the join.
    """
    if members is None:
        needs_rank = (
            F.coalesce(is_member_purchase(), F.lit(False))
            & F.col("member_rank").isNull()
        )
        unranked_df = sales.filter(needs_rank)
        ranked_df = lookup(
            parse_sales_dates(unranked_df),
            _rank_member_days(unranked_df, menu, None),
            _DAY,
            "left",
            summary=True,
        )
        ranked_df = ranked_df.unionByName(
            sales.filter(~needs_rank).select(ranked_df.columns)
        )
    else:
        ranked_df = lookup(
            parse_sales_dates(sales),
            _rank_member_days(sales, menu, members),
            _DAY,
            "left",
        )
    return join_menu(ranked_df, menu, sales).select(
        *_PURCHASE, _membership_flag(F.col("member_rank").isNotNull()), "member_rank"
    )


def membership_effect(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Compare each member's visit count, spend and spend per visit before versus on or after their join date."""
    after_joining = is_member_purchase()
    spend = F.col("spend")
    return (
        member_daily_totals(sales, menu, members)
        .groupBy("customer_id", "join_date")
        .agg(
            F.count_if(~after_joining).alias("visits_before"),
            F.count_if(after_joining).alias("visits_after"),
            F.sum(F.when(~after_joining, spend).otherwise(0)).alias("spend_before"),
            F.sum(F.when(after_joining, spend).otherwise(0)).alias("spend_after"),
        )
        .withColumn(
            "spend_per_visit_before", F.try_divide("spend_before", "visits_before")
        )
        .withColumn(
            "spend_per_visit_after", F.try_divide("spend_after", "visits_after")
        )
    )


def loyalty_points(
    sales: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return total points per customer, regardless of membership."""
    total_points = F.sum(scheme.points() * F.col("times_bought"))
    return (
        purchases_without_dates(sales, menu)
        .groupBy("customer_id")
        .agg(total_points.alias("total_points"))
    )


def points_statement(
    sales: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return points earned and the running balance for every month from a customer's first purchase to their last."""
    month_window = Window.partitionBy("customer_id").orderBy("month")
    gap_months = F.zeroifnull(
        calendar_months_between(F.col("month"), F.col("next_month")) - 1
    )
    return (
        purchases(sales, menu)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.zeroifnull(F.sum(scheme.points())).alias("points"))
        .withColumns(
            {
                "points_balance": F.sum("points").over(month_window),
                "next_month": F.lead("month").over(month_window),
            }
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), gap_months)))
        .select(
            "customer_id",
            F.add_months("month", "later").alias("statement_month"),
            F.when(F.col("later") == 0, F.col("points"))
            .otherwise(0)
            .alias("points_earned"),
            "points_balance",
        )
    )


def _rank_member_days(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    rank = ranks_from_counts("customer_id", ["order_date"], "purchases").cast("int")
    return (
        member_daily_totals(sales, menu, members)
        .filter(is_member_purchase())
        .select(*_DAY, rank.alias("member_rank"))
    )


def _prepare_sales_and_members(
    sales: DataFrame, members: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    return (
        (sales, None)
        if members is None
        else (parse_sales_dates(sales), join_dates(members))
    )


def _membership_flag(is_member: Column) -> Column:
    return F.when(is_member, "Y").otherwise("N").alias("is_member")
