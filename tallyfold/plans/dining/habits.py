"""Customer spend, visit frequency and product preferences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.asof import first_events
from tallyfold.operators.classifier import fit_predict_probabilities
from tallyfold.operators.ranking import top_ranked_per_group
from tallyfold.plans.dining.model import (
    dish_counts,
    join_dates,
    parse_sales_dates,
    times_bought,
    purchases_without_dates,
    visits,
    join_menu,
)
from tallyfold.sources.storage import materialize

# A HyperLogLog sketch of 2^14 registers has a standard error of about 0.8%.
_REGISTER_BITS = 14


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's total spend at menu prices, in descending order."""
    total_spend = F.sum(F.col("price") * F.col("times_bought"))
    spend_df = (
        purchases_without_dates(sales, menu)
        .groupBy("customer_id")
        .agg(total_spend.alias("total_price"))
    )
    return spend_df.orderBy(F.desc("total_price"), "customer_id")


def visit_days(sales: DataFrame) -> DataFrame:
    """Count distinct visit days per customer, using `opens_visit` from `build_customer_histories` if present."""
    if "opens_visit" in sales.columns:
        return sales.groupBy("customer_id").agg(
            F.count_if("opens_visit").alias("total_visits")
        )
    return (
        parse_sales_dates(sales)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("total_visits"))
    )


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the menu items from each customer's first visit. Off-menu sales also count when finding that visit."""
    first_visit_df = first_events(parse_sales_dates(sales), "customer_id", "order_date")
    dishes_df = join_menu(first_visit_df, menu, sales).select(
        "customer_id", "product_id", "product_name"
    )
    # The partition id salts the sort key, so identical rows can be split across tasks.
    return dishes_df.orderBy("customer_id", "product_id", F.spark_partition_id())


def top_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the most purchased dish, breaking ties by lowest product id."""
    return (
        sales.groupBy("product_id")
        .agg(F.zeroifnull(F.sum(times_bought(sales))).alias("total_orders"))
        .join(menu, "product_id")
        .select("product_id", "product_name", "total_orders")
        .orderBy(F.desc("total_orders"), "product_id")
        .limit(1)
    )


def favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most purchased dishes, including ties."""
    counts_df = dish_counts(sales).withColumnRenamed("times_bought", "total_count")
    # Sorting by hash is faster than sorting by id, and the materialized counts are already in hash order.
    dishes_df = join_menu(counts_df, menu, sales).withColumn(
        "customer_hash", F.hash("customer_id")
    )
    favourites_df = top_ranked_per_group(
        dishes_df, ["customer_hash", "customer_id"], [F.desc("total_count")]
    )
    return favourites_df.select(
        "customer_id", "product_id", "product_name", "total_count"
    )


def active_customers(sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Return each sales date's purchase count and approximate distinct customers over the trailing `window_days`.

    One HyperLogLog sketch is built per day. Only the sketches are replicated across the rolling window.
    """
    daily_df = (
        parse_sales_dates(sales)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("order_date")
        # Hash the ids first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _REGISTER_BITS).alias("seen"),
        )
    )
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("purchases"))).alias("purchases"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias(
                "approx_active_customers"
            ),
        )
        .dropna()
    )


def return_probability(
    sales: DataFrame,
    members: DataFrame,
    as_of: dt.date = dt.date(2023, 4, 1),
    horizon_days: int = 91,
) -> DataFrame:
    """Predict how likely each customer seen before `as_of` is to return within the horizon, with the actual outcome.

    The model is trained on a snapshot from one horizon earlier, so all of its labels are known by `as_of`.
    """
    order_date = F.col("order_date")
    cutoff_date = F.col("asked_on")
    days_since_visit = F.when(
        order_date < cutoff_date, F.datediff(cutoff_date, order_date)
    )
    snapshots_df = materialize(
        visits(sales)
        .withColumn(
            "asked_on", F.explode(F.lit([as_of - dt.timedelta(horizon_days), as_of]))
        )
        .groupBy("customer_id", "asked_on")
        .agg(
            F.count(days_since_visit).alias("visit_days"),
            F.count_if(days_since_visit <= horizon_days).alias("recent_visits"),
            F.min(days_since_visit).alias("days_away"),
            F.max(days_since_visit).alias("days_known"),
            F.bool_or(
                F.datediff(order_date, cutoff_date).between(0, horizon_days - 1)
            ).alias("came_back"),
        )
        .filter(F.col("visit_days") > 0)
        .join(join_dates(members), "customer_id", "left")
    )
    missed_visits = F.col("days_away") * F.col("visit_days") / F.col("days_known")
    features = [
        *map(
            F.log1p,
            ("visit_days", "recent_visits", "days_away", "days_known", missed_visits),
        ),
        F.sqrt("days_away"),
        F.col("join_date") < cutoff_date,
    ]
    train_df = snapshots_df.filter(cutoff_date < as_of)
    inference_df = snapshots_df.filter(cutoff_date == as_of)
    predictions_df = fit_predict_probabilities(
        train_df, inference_df, features, F.col("came_back")
    )
    probability = F.col("probabilities")[1]
    return predictions_df.select(
        "customer_id",
        "visit_days",
        "came_back",
        probability.alias("return_probability"),
    )
