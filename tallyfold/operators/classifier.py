"""Class probabilities from a Spark ML logistic regression trained on the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.sources.storage import materialize

_MIN_PROBABILITY = 1e-6


def fit_predict_probabilities(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    classes: int = 2,
    resolution: float = 1 / 16,
    reg_param: float = 1e-3,
) -> DataFrame:
    """Fit a model of `label` (0 to `classes` - 1) on `training_df`, and add a `probabilities` array to `scoring_df`.

    For training, features are rounded to multiples of `resolution` and duplicate examples are aggregated into one
    weighted row, so the optimiser iterates over a table that stops growing with the data. Null features count as 0.
    One all-zero example per class is added, so training data that is empty or lacks a class still yields a model.
    Probabilities are strictly between 0 and 1 and sum to 1.
    """
    feature_values = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    quantized = F.array(
        *(F.rint(value / resolution) * resolution for value in feature_values)
    )
    counts = materialize(
        training_df.groupBy(
            quantized.alias("point"), label.cast("double").alias("label")
        ).count()
    )
    examples = counts.select(
        array_to_vector(F.col("point")).alias("features"),
        "label",
        F.col("count").alias("weight"),
    )
    prior = training_df.sparkSession.range(0, classes, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(feature_values))),
        F.col("id").cast("double"),
        F.lit(1.0),
    )
    model = LogisticRegression(weightCol="weight", regParam=reg_param).fit(
        examples.union(prior)
    )

    # The model has few coefficients, so inline them in a column expression to score rows in Spark's generated code.
    logits = [
        sum(
            (float(coef) * value for coef, value in zip(coefficients, feature_values)),
            F.lit(float(intercept)),
        )
        for coefficients, intercept in zip(
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
    ]
    if len(logits) < classes:
        logits.insert(0, F.lit(0.0))
    exp_logits = [
        F.exp(F.col("_odds")[index] - F.array_max("_odds")) for index in range(classes)
    ]
    remaining_mass = 1 - classes * _MIN_PROBABILITY
    probabilities = F.array(
        *(
            _MIN_PROBABILITY + remaining_mass * exp_logit / sum(exp_logits)
            for exp_logit in exp_logits
        )
    )
    return (
        scoring_df.withColumn("_odds", F.array(*logits))
        .withColumn("probabilities", probabilities)
        .drop("_odds")
    )
