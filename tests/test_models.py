"""Check that the trained models outperform simple baselines on held-out data, without data leakage."""

import datetime as dt
import itertools
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.operators.classifier import fit_predict_probabilities
from tallyfold.plans.dining import habits
from tallyfold.plans.dining import queries as dining
from tallyfold.plans.dining import sql as dining_sql
from tallyfold.plans.league import queries as league
from tallyfold.plans.league.forecast import form_by_season, result_forecast
from tallyfold.plans.retail import predictions
from tallyfold.plans.retail import queries as retail
from tallyfold.plans.retail import sql as retail_sql
from tallyfold.plans.retail.recommendations import recommend
from tallyfold.plans.stock import queries as stock
from tallyfold.plans.stock import series
from tallyfold.plans.stock import sql as stock_sql
from tallyfold.sources.schemas import (
    CATEGORIES,
    ITEMS,
    MATCHES,
    MEMBERS,
    ORDERS,
    PRODUCTS,
    QUOTES,
    SALES,
)
from tallyfold.sources.tables import read_table, read_tables
from tests.support import assert_rows_equal, connect_duckdb, make_df, collect_rows


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns, dtype=object)


def to_records(pandas_df, *columns):
    return list(pandas_df[list(columns)].itertuples(index=False, name=None))


def run_reference_sql(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def roc_auc(labels, scores):
    labels = labels.astype(bool)
    ranks = scores.astype(float).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_classifier_handles_single_class_and_null_features(spark):
    df = make_df(spark, "x double, y int", [(1.0, 0), (None, 0), (1e9, 0)])
    for (probabilities,) in collect_rows(
        fit_predict_probabilities(df, df, [F.col("x")], F.col("y"), classes=3).select(
            "probabilities"
        )
    ):
        assert all(0 < probability < 1 for probability in probabilities)
        assert sum(probabilities) == pytest.approx(1)


def test_fraud_scores(spark, sample_dir):
    scores = to_pandas(retail.fraud_scores(spark, sample_dir))
    assert_rows_equal(
        to_records(scores, "order_id", "is_fraud"),
        run_reference_sql(sample_dir, retail_sql.FRAUD_LABELS),
    )
    assert scores.fraud_score.between(0, 1).all()
    assert roc_auc(scores.is_fraud, scores.fraud_score) >= 0.8

    orders, items = read_tables(spark, sample_dir, ORDERS, ITEMS)
    masked_orders = orders.withColumn(
        "order_status", F.when(F.col("order_date") < "2014-04", F.col("order_status"))
    )
    scores_without_holdout = predictions.fraud_scores(masked_orders, items).drop(
        "is_fraud"
    )
    assert_rows_equal(
        scores_without_holdout,
        to_records(scores, "order_id", "fraud_score"),
        tolerance=1e-7,
    )


def test_customer_segments(spark, sample_dir):
    segments = to_pandas(retail.customer_segments(spark, sample_dir))
    feature_cols = ["recency_days", "order_count", "revenue"]
    assert_rows_equal(
        to_records(segments, "customer_id", *feature_cols),
        run_reference_sql(sample_dir, retail_sql.CUSTOMER_FIGURES),
    )
    assert set(segments.segment) == set(range(5))
    features = np.log1p(segments[feature_cols].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()


def test_fewer_customers_than_segments(spark):
    orders = make_df(
        spark,
        ORDERS,
        [
            (1, "2014-01-01", 1, None),
            (2, "2014-01-01", 2, None),
            (3, "2014-01-09", 3, None),
        ],
    )
    segment_by_customer = dict(
        collect_rows(
            predictions.customer_segments(orders, make_df(spark, ITEMS, [])).select(
                "customer_id", "segment"
            )
        )
    )
    assert segment_by_customer[1] == segment_by_customer[2] != segment_by_customer[3]


def test_demand_forecast(spark, sample_dir):
    forecast = to_pandas(retail.demand_forecast(spark, sample_dir))
    assert_rows_equal(
        to_records(forecast, "category_id", "order_day", "actual_units"),
        run_reference_sql(sample_dir, retail_sql.JUNE_UNITS),
    )
    assert (forecast.forecast_units >= 0).all()
    last_week_units = Counter()
    for _, _, category, day, quantity in run_reference_sql(
        sample_dir, retail_sql.DATED_PURCHASES
    ):
        if dt.date(2014, 5, 27) <= day <= dt.date(2014, 6, 2):
            last_week_units[category, day.weekday()] += quantity or 0
    seasonal_naive = [
        last_week_units[category, day.weekday()]
        for category, day in to_records(forecast, "category_id", "order_day")
    ]
    assert ((forecast.forecast_units - forecast.actual_units) ** 2).mean() < (
        (forecast.actual_units - seasonal_naive) ** 2
    ).mean()

    categories, products, orders, items = read_tables(
        spark, sample_dir, CATEGORIES, PRODUCTS, ORDERS, ITEMS
    )
    forecast_without_holdout = predictions.demand_forecast(
        categories, products, orders.where(F.col("order_date") < "2014-06-03"), items
    )
    assert_rows_equal(
        forecast_without_holdout.drop("actual_units"),
        to_records(forecast, "category_id", "order_day", "forecast_units"),
    )


def test_demand_forecast_scales_linearly_with_order_volume(spark, sample_dir):
    def replicate_rows(df, *id_cols):
        replicated_df = df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(19)))
        )
        return replicated_df.withColumns(
            {name: F.col(name) * 20 + F.col("copy") for name in id_cols}
        ).drop("copy")

    categories, products, orders, items = read_tables(
        spark, sample_dir, CATEGORIES, PRODUCTS, ORDERS, ITEMS
    )
    original_forecast = collect_rows(
        predictions.demand_forecast(categories, products, orders, items)
    )
    orders = replicate_rows(orders, "order_id")
    items = replicate_rows(items, "order_item_id", "order_item_order_id")
    assert_rows_equal(
        predictions.demand_forecast(categories, products, orders, items),
        [
            (category, day, 20 * actual, 20 * forecast)
            for category, day, actual, forecast in original_forecast
        ],
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, _, day, _ in run_reference_sql(
        sample_dir, retail_sql.DATED_PURCHASES
    ):
        if customer is not None:
            (train if day < dt.date(2014, 4, 1) else holdout)[customer].add(product)
    recommendations = defaultdict(dict)
    for customer, rank, product in collect_rows(
        retail.product_recommendations(spark, sample_dir)
    ):
        recommendations[customer][rank] = product
    assert recommendations.keys() == train.keys()
    assert all(
        sorted(recommendations[customer]) == list(range(1, 11))
        for customer in recommendations
    )
    assert all(
        len(set(recommendations[customer].values()) - train[customer]) == 10
        for customer in recommendations
    )

    buyer_counts = Counter(itertools.chain.from_iterable(train.values()))
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[c].intersection([p for p in best_sellers if p not in train[c]][:10])
        )
        for c in train
    )
    assert (
        sum(
            len(holdout[customer].intersection(recommendations[customer].values()))
            for customer in recommendations
        )
        >= 1.2 * baseline_hits
    )


def test_recommendations_include_unsold_products_and_ignore_holdout_orders(spark):
    products = make_df(
        spark,
        PRODUCTS,
        [(product, None, None, None, None, None) for product in range(1, 6)],
    )
    orders = make_df(
        spark,
        ORDERS,
        [
            (1, "2014-01-01", 7, None),
            (2, "2014-01-01", 8, None),
            (3, "2014-04-01", 8, None),
        ],
    )
    purchases = [(1, 1), (1, 3), (1, 99), (2, 1), (3, 5)]
    items = make_df(
        spark,
        ITEMS,
        [(item_id, *pair, 1, None, None) for item_id, pair in enumerate(purchases)],
    )
    expected = [
        (7, 1, 2),
        (7, 2, 4),
        (7, 3, 5),
        (8, 1, 3),
        (8, 2, 2),
        (8, 3, 4),
        (8, 4, 5),
    ]
    assert_rows_equal(recommend(products, orders, items), expected)


def test_recommendations_ignore_unknown_products_and_remove_intermediate_checkpoints(
    spark, data_root
):
    products, orders, items = read_tables(
        spark, f"{data_root}/sf0.001", PRODUCTS, ORDERS, ITEMS
    )
    expected = collect_rows(recommend(products, orders, items))
    new_customer_orders = make_df(
        spark, ORDERS, [(-n, "2014-01-01", -n, None) for n in range(1, 500)]
    )
    unknown_product_items = make_df(
        spark, ITEMS, [(-n, -n, -1, 1, None, None) for n in range(1, 500)]
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert_rows_equal(
        recommend(
            products,
            orders.union(new_customer_orders),
            items.union(unknown_product_items),
        ),
        expected,
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_return_probability(spark, sample_dir):
    scores = to_pandas(dining.return_probability(spark, sample_dir))
    assert_rows_equal(
        to_records(scores, "customer_id", "visit_days", "came_back"),
        run_reference_sql(sample_dir, dining_sql.RETURN_LABELS),
    )
    assert roc_auc(scores.came_back, scores.return_probability) >= 0.8
    assert abs(scores.return_probability.mean() - scores.came_back.mean()) <= 0.1

    sales, members = read_tables(spark, sample_dir, SALES, MEMBERS)
    scores_without_holdout = habits.return_probability(
        sales.where("order_date < '2023-04'"), members.where("join_date < '2023-04'")
    )
    columns = ("customer_id", "return_probability")
    assert_rows_equal(
        scores_without_holdout.select(*columns),
        to_records(scores, *columns),
        tolerance=1e-7,
    )


def test_result_forecast(spark, sample_dir):
    forecast = collect_rows(league.result_forecast(spark, sample_dir))
    probabilities = {row[:3]: dict(zip("HDA", row[3:])) for row in forecast}
    matches = run_reference_sql(
        sample_dir,
        "SELECT season, (league, home_team, away_team), result_code FROM league_matches",
    )
    holdout = [
        (matchup, code)
        for season, matchup, code in matches
        if season == 2017 and None not in matchup
    ]
    assert sorted(row[:3] for row in forecast) == sorted(
        {matchup for matchup, _ in holdout}
    )
    assert all(
        0 < min(row[3:]) and sum(row[3:]) == pytest.approx(1) for row in forecast
    )
    class_counts = Counter(
        code
        for season, _, code in matches
        if season and season < 2017 and code in ("H", "D", "A")
    )
    log_likelihood_ratios = [
        np.log(probabilities[matchup][code] * class_counts.total() / class_counts[code])
        for matchup, code in holdout
        if code in class_counts
    ]
    assert np.mean(log_likelihood_ratios) > 0.01

    masked_cols = {
        name: F.when(F.col("season") < 2017, F.col(name))
        for name in ("home_goals", "away_goals", "result_code")
    }
    assert_rows_equal(
        result_forecast(
            read_table(spark, sample_dir, MATCHES).withColumns(masked_cols)
        ),
        forecast,
        tolerance=1e-7,
    )


def test_team_form_includes_results_of_any_age(spark):
    past_matches = make_df(
        spark, MATCHES, [("L", "D2", 2010, None, "A", "B", 9, 0, "H")]
    )
    upcoming_matches = make_df(
        spark, MATCHES, [("L", "D1", 2017, None, "A", "New", None, None, None)]
    )
    assert_rows_equal(
        form_by_season(past_matches, upcoming_matches, 2017)
        .where("season = 2017")
        .select("team", "margin", "tier"),
        [("A", 4 * 0.6**6 / (0.6**6 + 8), 2.0), ("New", None, None)],
    )


def test_range_forecast(spark, sample_dir):
    forecast = to_pandas(stock.range_forecast(spark, sample_dir))
    ranges = run_reference_sql(sample_dir, stock_sql.DAILY_RANGES)
    assert_rows_equal(
        to_records(forecast, "symbol", "trade_date", "actual_range"),
        [row[:3] for row in ranges],
    )
    assert (forecast.forecast_range >= 0).all()
    naive_mae = np.mean([abs(actual - previous) for _, _, actual, previous in ranges])
    assert (
        forecast.forecast_range - forecast.actual_range
    ).abs().mean() <= 0.9 * naive_mae

    cutoff = dt.date(2016, 6, 1)
    perturbed_high = F.when(F.col("trade_date") >= cutoff, 2).otherwise(1) * F.col(
        "high_price"
    )
    quotes = read_table(spark, sample_dir, QUOTES).where(
        "low_price <= high_price + 0.01"
    )
    quotes = quotes.withColumn("high_price", perturbed_high)
    cutoff_forecast = (
        series.range_forecast(quotes)
        .where(F.col("trade_date") == cutoff)
        .select("symbol", "forecast_range")
    )
    assert_rows_equal(
        cutoff_forecast,
        to_records(forecast[forecast.trade_date == cutoff], "symbol", "forecast_range"),
    )
