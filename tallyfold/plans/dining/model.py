"""Shared transformations of the sales and members tables.

Each sales row represents one dish sold, so identical rows are separate purchases and are never deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyfold.functions.parsing import evaluate_once, parse_date
from tallyfold.operators.joins import clustered_lookup, clustered_window, lookup


@dataclass(frozen=True)
class PointsScheme:
    """Loyalty points rules: a base rate per unit of price and per-product multipliers."""

    rate: int = 10
    multipliers: Mapping[str, int] = field(default_factory=lambda: {"3": 2})

    def points(self) -> Column:
        """Compute a purchase's points from `product_id` and `price`, or null if the price is null."""
        multiplier_exprs = (
            F.when(F.col("product_id") == product_id, factor)
            for product_id, factor in self.multipliers.items()
        )
        return F.col("price") * self.rate * F.coalesce(*multiplier_exprs, F.lit(1))


STANDARD_SCHEME = PointsScheme()


def parse_sales_dates(sales: DataFrame) -> DataFrame:
    """Return sales with `order_date` parsed as a date. Unparseable values become null."""
    order_date = (
        F.col("order_date")
        if _is_date(sales, "order_date")
        else evaluate_once(parse_date(F.col("order_date")))
    )
    return sales.select("customer_id", order_date.alias("order_date"), "product_id")


def purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return sales of menu items with parsed dates, product_name and price."""
    return join_menu(parse_sales_dates(sales), menu, sales)


def purchases_without_dates(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return `purchases` without reading the date column. Each row represents `times_bought` purchases."""
    return join_menu(
        sales.select(
            "customer_id", "product_id", times_bought(sales).alias("times_bought")
        ),
        menu,
        sales,
    )


def dish_counts(sales: DataFrame) -> DataFrame:
    """Aggregate to (customer_id, product_id, times_bought). Analyses that need no dates accept this as `sales`."""
    if "times_bought" in sales.columns:
        return sales
    return sales.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("times_bought")
    )


def times_bought(sales: DataFrame) -> Column:
    """Return the purchase count per row: `times_bought` for `dish_counts` output, or 1 for unaggregated sales."""
    return F.col("times_bought") if "times_bought" in sales.columns else F.lit(1)


def join_menu(df: DataFrame, menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Add product_name and price to a DataFrame derived from `sales`, dropping rows with no match in the menu."""
    return lookup(df, menu, "product_id", key_source=sales)


def join_dates(members: DataFrame) -> DataFrame:
    """Deduplicate members to (customer_id, join_date), keeping the earliest valid join date."""
    return (
        members.groupBy("customer_id")
        .agg(F.min(_as_date(members, "join_date")).alias("join_date"))
        .dropna()
    )


def build_customer_histories(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return parsed sales with join_date, clustered by customer. `members` must be the output of `join_dates`.

    To run several analyses, materialize the result and pass it as `sales` with `members=None`. Columns that depend on
    visit order are precomputed while each customer's rows are co-located, which saves a shuffle per analysis:

    - `opens_visit` is true for one row per customer and non-null date.
    - `is_milestone` is true on a customer's first visit, last visit before the join date and first visit on or after
      it. For a hot key that is split across tasks, it is also true on other dates.
    - `member_rank` ranks a member's purchases on or after the join date. It is null for hot keys split across tasks.
    """
    menu_counts_df = menu.groupBy("product_id").agg(F.count("*").alias("listings"))
    epoch_day = F.col("day_number")
    is_member = is_member_purchase()
    # Range frames need a numeric sort key, so convert dates to epoch days and back afterwards.
    enriched_df = lookup(
        parse_sales_dates(sales), menu_counts_df, "product_id", "left", key_source=sales
    ).select(
        "customer_id",
        F.unix_date("order_date").alias("day_number"),
        "product_id",
        "listings",
    )
    clustered_df = clustered_lookup(
        enriched_df, members, "customer_id", spread_by="day_number", key_source=sales
    )

    day_window = clustered_window("customer_id", "day_number")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    milestones = [
        F.min(epoch_day),
        F.max(F.when(~is_member, epoch_day)),
        F.min(F.when(is_member, epoch_day)),
    ]
    rank = (
        F.coalesce(
            F.sum(F.when(is_member, F.col("listings"))).over(preceding_window), F.lit(0)
        )
        + 1
    )
    return clustered_df.withColumn(
        "order_date", F.date_from_unix_date(epoch_day)
    ).select(
        "customer_id",
        "order_date",
        "product_id",
        "join_date",
        (~F.lag(epoch_day).over(day_window).eqNullSafe(epoch_day)).alias("opens_visit"),
        epoch_day.isin([milestone.over(full_window) for milestone in milestones])
        .eqNullSafe(True)
        .alias("is_milestone"),
        F.when(is_member & ~F.col("is_spread"), rank.cast("int")).alias("member_rank"),
    )


def milestone_sales(histories_df: DataFrame) -> DataFrame:
    """Filter `build_customer_histories` output to the rows needed for first visits and visits around the join date."""
    return histories_df.filter("is_milestone").select(
        "customer_id", "order_date", "product_id", "join_date"
    )


def purchases_with_join_date(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None, how: str = "left"
) -> DataFrame:
    """Return `purchases` with each customer's join_date. An inner join keeps members only."""
    if members is None:
        joined_df = (
            sales.filter(F.col("join_date").isNotNull()) if how == "inner" else sales
        )
    else:
        joined_df = lookup(
            parse_sales_dates(sales),
            join_dates(members),
            "customer_id",
            how,
            key_source=sales,
        )
    return join_menu(joined_df, menu, sales)


def member_daily_totals(
    sales: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Aggregate members' dated `purchases` per day into (customer_id, order_date, purchases, spend, join_date).

    Aggregating before the join avoids skew by reducing a hot key to one row per day.
    """
    group_cols = ["customer_id", "order_date"]
    agg_exprs = [
        F.count("*").alias("purchases"),
        F.zeroifnull(F.sum("price")).alias("spend"),
    ]
    if members is None:
        purchases_df = purchases_with_join_date(sales, menu, None, "inner")
        daily_df = purchases_df.groupBy(group_cols).agg(
            *agg_exprs, F.min("join_date").alias("join_date")
        )
    else:
        daily_df = (
            purchases(sales, menu)
            .groupBy(group_cols)
            .agg(*agg_exprs)
            .join(join_dates(members), "customer_id")
        )
    return daily_df.filter(F.col("order_date").isNotNull())


def visits(sales: DataFrame) -> DataFrame:
    """Return one (customer_id, order_date, purchases) row per customer and date, excluding null keys."""
    return (
        parse_sales_dates(sales)
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("purchases"))
        .dropna()
    )


def is_member_purchase() -> Column:
    """Return whether order_date is on or after join_date, or null if either is null."""
    return F.col("order_date") >= F.col("join_date")


def _as_date(df: DataFrame, col_name: str) -> Column:
    return F.col(col_name) if _is_date(df, col_name) else parse_date(F.col(col_name))


def _is_date(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, DateType)
