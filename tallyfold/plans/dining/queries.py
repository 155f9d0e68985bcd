"""Restaurant query entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.dining import habits, job, loyalty
from tallyfold.sources.schemas import MEMBERS, MENU, SALES
from tallyfold.sources.storage import new_temp_path
from tallyfold.sources.tables import read_table, read_tables


def insights_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all restaurant reports and return every purchase with its membership flag and rank."""
    reports = job.run(
        *read_tables(spark, data_dir, SALES, MENU, MEMBERS),
        output_dir or new_temp_path(spark, "dining"),
    )
    return reports["member_ranking"]


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer in descending order."""
    return habits.customer_spend(*read_tables(spark, data_dir, SALES, MENU))


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visit dates per customer."""
    return habits.visit_days(read_table(spark, data_dir, SALES))


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each customer purchased on their first order date."""
    return habits.first_items(*read_tables(spark, data_dir, SALES, MENU))


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently purchased item."""
    return habits.top_item(*read_tables(spark, data_dir, SALES, MENU))


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased items."""
    return habits.favourite_items(*read_tables(spark, data_dir, SALES, MENU))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's approximate distinct customer count over a rolling 28-day window."""
    return habits.active_customers(read_table(spark, data_dir, SALES))


def return_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of returning in Q2 2023."""
    return habits.return_probability(*read_tables(spark, data_dir, SALES, MEMBERS))


def first_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first purchases on or after their join date."""
    return loyalty.first_after_joining(
        *read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    )


def last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's last purchases before their join date."""
    return loyalty.last_before_joining(
        *read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    )


def totals_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distinct item count and total spend before their join date."""
    return loyalty.totals_before_joining(
        *read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    )


def member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each purchase by whether the customer ever became a member."""
    return loyalty.member_flag(*read_tables(spark, data_dir, SALES, MENU, MEMBERS))


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases, flagging and ranking those made on or after the customer's join date."""
    return loyalty.member_ranking(*read_tables(spark, data_dir, SALES, MENU, MEMBERS))


def membership_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's spend per visit before and after joining."""
    return loyalty.membership_effect(
        *read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    )


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total loyalty points per customer."""
    return loyalty.loyalty_points(*read_tables(spark, data_dir, SALES, MENU))


def points_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly points earned and running balance."""
    return loyalty.points_statement(*read_tables(spark, data_dir, SALES, MENU))
