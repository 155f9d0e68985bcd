"""Models trained on order history: fraud scoring, customer segmentation and demand forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.classifier import fit_predict_probabilities
from tallyfold.operators.joins import deduplicate_with_counts, lookup
from tallyfold.plans.retail.model import (
    SUSPECTED_FRAUD,
    distinct_lines,
    distinct_orders,
    select_order_lines,
    select_orders,
    product_categories,
    sum_money,
)
from tallyfold.sources.storage import materialize

# Wholesale buyers mean fraud risk may not be monotonic in line quantity, so each threshold gets its own coefficient.
_QUANTITY_THRESHOLDS = (2, 3, 4, 6, 12, 24)


def fraud_scores(
    orders: DataFrame, items: DataFrame, score_from: dt.date = dt.date(2014, 4, 1)
) -> DataFrame:
    """Score orders on or after `score_from` with a suspected-fraud classifier trained on earlier orders' baskets."""
    labelled = select_orders(orders).select(
        "order_id",
        "order_day",
        F.col("order_status").eqNullSafe(SUSPECTED_FRAUD).alias("is_fraud"),
    )
    baskets = materialize(
        distinct_lines(items)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("value"),
            F.max("unit_price").alias("top_price"),
            F.max("quantity").alias("top_quantity"),
        )
        .join(deduplicate_with_counts(labelled, "order_id").drop("copies"), "order_id")
    )
    features = [
        *(_log1p_clipped(name) for name in ("lines", "units", "value", "top_price")),
        *(F.col("top_quantity") >= threshold for threshold in _QUANTITY_THRESHOLDS),
    ]
    is_training = F.col("order_day") < score_from
    training_df = baskets.filter(is_training)
    scoring_df = baskets.filter(~is_training)
    predictions = fit_predict_probabilities(
        training_df, scoring_df, features, F.col("is_fraud"), resolution=1 / 4
    )
    return predictions.select(
        "order_id", "is_fraud", F.col("probabilities")[1].alias("fraud_score")
    )


def customer_segments(
    orders: DataFrame, items: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, scaled recency, frequency and monetary (RFM) features."""
    order_revenue = (
        distinct_lines(items)
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("revenue"))
    )
    customers = materialize(
        distinct_orders(orders, where=F.col("customer_id").isNotNull())
        .filter(F.col("order_day").isNotNull())
        .join(order_revenue, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_day"),
            F.count("*").alias("order_count"),
            F.zeroifnull(sum_money("revenue")).alias("revenue"),
        )
    )
    latest_day = F.lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    rfm_df = customers.select(
        "customer_id",
        F.datediff(latest_day, "last_day").alias("recency_days"),
        "order_count",
        "revenue",
    )

    log_features = [
        _log1p_clipped(name) for name in ("recency_days", "order_count", "revenue")
    ]
    stddevs = rfm_df.agg(*map(F.stddev_pop, log_features)).first()
    if not any(stddevs):
        return rfm_df.withColumn("segment", F.lit(0))
    features_df = rfm_df.withColumn(
        "features",
        array_to_vector(
            F.array(
                *(
                    feature / (stddev or 1.0)
                    for feature, stddev in zip(log_features, stddevs)
                )
            )
        ),
    )
    model = KMeans(k=num_segments, seed=1, tol=1e-2, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def demand_forecast(
    categories: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    start_date: dt.date = dt.date(2014, 6, 3),
    horizon_days: int = 28,
    half_life_days: float = 90,
    traffic_half_life_days: float = 14,
) -> DataFrame:
    """Forecast daily units per category for `horizon_days` days from `start_date`, alongside actual units sold.

    Overall order volume changes quickly but can be estimated reliably. Basket composition changes slowly but is noisy
    for small categories. The forecast is therefore the day's expected order count times the category's long-run units
    per order. Both are exponentially weighted means over the full history, each with its own half-life.
    """
    end_date = start_date + dt.timedelta(horizon_days - 1)
    raw_lines = select_order_lines(items)
    order_days = (
        distinct_orders(orders)
        .filter(F.col("order_day") <= end_date)
        .select("order_id", "order_day")
    )
    lines = distinct_lines(items).select("order_id", "product_id", "quantity")
    lines = lookup(lines, order_days, "order_id", key_source=raw_lines)
    lines = lookup(
        lines, product_categories(products), "product_id", key_source=raw_lines
    )

    age = F.datediff(F.lit(start_date), "order_day")
    # Safe to collect: there is one row per calendar day regardless of order volume.
    orders_by_age = dict(order_days.filter(age > 0).groupBy(age).count().collect())
    decay = 0.5 ** (1 / half_life_days)
    weighted_orders = sum(
        count * decay**days_ago for days_ago, count in sorted(orders_by_age.items())
    )
    sales = (
        lines.groupBy("category_id", "order_day")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("category_id")
        .agg(
            F.sum(F.when(age > 0, F.col("units") * F.pow(decay, age))).alias(
                "weighted_units"
            ),
            F.map_from_entries(
                F.collect_list(F.when(age <= 0, F.struct("order_day", "units")))
            ).alias("sold"),
        )
    )
    units_per_order = F.greatest(
        F.try_divide("weighted_units", F.lit(weighted_orders)), F.lit(0.0)
    )
    expected_orders = F.lit(
        _forecast_orders_by_weekday(orders_by_age, traffic_half_life_days)
    )[F.pmod(age, F.lit(7))]
    return (
        categories.join(sales, "category_id", "left")
        .withColumn(
            "order_day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .select(
            "category_id",
            "order_day",
            F.zeroifnull(F.try_element_at("sold", "order_day")).alias("actual_units"),
            (units_per_order * expected_orders).alias("forecast_units"),
        )
    )


def _forecast_orders_by_weekday(
    orders_by_age: dict[int, int], half_life_days: float
) -> list[float]:
    """Return the expected order count per weekday, indexed by age in days modulo 7.

    Each value is the exponentially weighted weekly order volume times that weekday's historical share.
    """
    total = sum(orders_by_age.values())
    if not total:
        return [0.0] * 7
    weekday_shares = [
        sum(count for age, count in orders_by_age.items() if age % 7 == day) / total
        for day in range(7)
    ]
    weights = {
        age: 0.5 ** (age / half_life_days) for age in range(1, max(orders_by_age) + 1)
    }
    weighted_orders = sum(
        weight * orders_by_age.get(age, 0) for age, weight in weights.items()
    )
    weighted_weeks = sum(
        weight * weekday_shares[age % 7] for age, weight in weights.items()
    )
    return [share * weighted_orders / weighted_weeks for share in weekday_shares]


def _log1p_clipped(name: str) -> Column:
    return F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
