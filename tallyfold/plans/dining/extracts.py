"""Common extracts and aggregates over the restaurant tables in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.operators.asof import first_on_or_after, last_before
from tallyfold.operators.ranking import rank_within
from tallyfold.operators.summaries import with_share_of_total
from tallyfold.plans.dining.model import (
    STANDARD_SCHEME,
    is_member_purchase,
    join_dates,
    purchases,
    purchases_with_join_date,
    parse_sales_dates,
    purchases_without_dates,
    visits,
)
from tallyfold.sources.schemas import MEMBERS, MENU, SALES
from tallyfold.sources.tables import read_table, read_tables


def priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales of menu items with their product name and price."""
    purchases_df = purchases(*read_tables(spark, data_dir, SALES, MENU))
    return purchases_df.select(
        "customer_id", "order_date", "product_id", "product_name", "price"
    )


def purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the loyalty points it earns."""
    purchases_df = purchases(*read_tables(spark, data_dir, SALES, MENU))
    return purchases_df.select(
        "customer_id",
        "order_date",
        "product_id",
        STANDARD_SCHEME.points().alias("points"),
    )


def member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that members made on or after their join date."""
    purchases_df = purchases_with_join_date(
        *read_tables(spark, data_dir, SALES, MENU, MEMBERS), "inner"
    )
    return purchases_df.filter(is_member_purchase()).select(
        "customer_id", "join_date", "order_date", "product_name", "price"
    )


def sales_between(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """Return sales from `start` (inclusive) to `end` (exclusive)."""
    order_date = F.col("order_date")
    return parse_sales_dates(read_table(spark, data_dir, SALES)).filter(
        (order_date >= start) & (order_date < end)
    )


def dish_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per menu item."""
    by_dish = purchases_without_dates(
        *read_tables(spark, data_dir, SALES, MENU)
    ).groupBy("product_id", "product_name")
    return by_dish.agg(F.sum("price").alias("revenue"))


def dish_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's revenue and its percentage of total revenue."""
    return with_share_of_total(
        dish_revenue(spark, data_dir), "revenue", "revenue_percent"
    )


def dish_sales_and_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and distinct customers for each product id in the sales table."""
    by_dish = read_table(spark, data_dir, SALES).groupBy("product_id")
    return by_dish.agg(
        F.count("*").alias("sales"), F.count_distinct("customer_id").alias("customers")
    )


def sales_by_dish_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per product id cast to int, so a mistyped `03` counts as `3`. Ids that fail the cast become null."""
    dish_number = F.col("product_id").try_cast("int").alias("dish_number")
    return (
        read_table(spark, data_dir, SALES)
        .groupBy(dish_number)
        .agg(F.count("*").alias("sales"))
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per calendar month across all years."""
    by_month = parse_sales_dates(read_table(spark, data_dir, SALES)).groupBy(
        F.month("order_date").alias("month_num")
    )
    return by_month.agg(F.count("*").alias("sales"))


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the most sales, breaking ties by earliest date."""
    daily_df = (
        parse_sales_dates(read_table(spark, data_dir, SALES))
        .groupBy("order_date")
        .agg(F.count("*").alias("sales"))
    )
    return daily_df.dropna().orderBy(F.desc("sales"), "order_date").limit(1)


def frequent_customers(
    spark: SparkSession, data_dir: str, min_visits: int = 10
) -> DataFrame:
    """Return customers who visited on at least `min_visits` distinct days."""
    counts_df = (
        visits(read_table(spark, data_dir, SALES))
        .groupBy("customer_id")
        .agg(F.count("*").alias("visit_days"))
    )
    return counts_df.filter(F.col("visit_days") >= min_visits)


def spend_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average spend over the days on which they bought a menu item."""
    dated_df = purchases(*read_tables(spark, data_dir, SALES, MENU)).filter(
        F.col("order_date").isNotNull()
    )
    return dated_df.groupBy("customer_id").agg(
        F.try_divide(F.sum("price"), F.count_distinct("order_date")).alias(
            "spend_per_visit"
        )
    )


def dishes_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of each dish bought per customer and visit, with visits numbered chronologically."""
    valid_df = parse_sales_dates(read_table(spark, data_dir, SALES)).dropna(
        subset=["customer_id", "order_date"]
    )
    counts_df = valid_df.groupBy("customer_id", "order_date", "product_id").agg(
        F.count("*").alias("portions")
    )
    return counts_df.withColumn(
        "visit_no",
        F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date")),
    )


def customer_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct non-null customer id in the sales table with a membership flag."""
    sales, members = read_tables(spark, data_dir, SALES, MEMBERS)
    customers_df = (
        sales.select("customer_id")
        .dropna()
        .distinct()
        .join(join_dates(members), "customer_id", "left")
    )
    return customers_df.select(
        "customer_id", F.col("join_date").isNotNull().alias("is_member")
    )


def monthly_sign_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new members per year and month."""
    period_cols = [
        F.year("join_date").alias("year_num"),
        F.month("join_date").alias("month_num"),
    ]
    return (
        join_dates(read_table(spark, data_dir, MEMBERS))
        .groupBy(period_cols)
        .agg(F.count("*").alias("new_members"))
    )


def member_visit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's visits from 1, starting at their join date. Non-member visits have a null `stamp_no`."""
    sales, members = read_tables(spark, data_dir, SALES, MEMBERS)
    visits_df = visits(sales).join(join_dates(members), "customer_id", "left")
    visit_number = F.when(
        F.col("as_member"), rank_within(["customer_id", "as_member"], ["order_date"])
    )
    return visits_df.withColumn("as_member", is_member_purchase()).select(
        "customer_id", "order_date", visit_number.alias("stamp_no")
    )


def first_member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first visit on or after their join date, with the number of dishes bought."""
    sales, members = read_tables(spark, data_dir, SALES, MEMBERS)
    visit_df = first_on_or_after(
        parse_sales_dates(sales),
        join_dates(members),
        "customer_id",
        "order_date",
        "join_date",
    )
    return visit_df.groupBy("customer_id", "order_date").agg(_dish_count())


def last_guest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's last visit before their join date, with the number of dishes bought."""
    sales, members = read_tables(spark, data_dir, SALES, MEMBERS)
    visit_df = last_before(
        parse_sales_dates(sales),
        join_dates(members),
        "customer_id",
        "order_date",
        "join_date",
    )
    return visit_df.groupBy("customer_id", "order_date").agg(_dish_count())


def _dish_count() -> Column:
    return F.count("*").alias("dishes")
