"""Predict home win, tie and away win probabilities with a model trained on earlier seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.classifier import fit_predict_probabilities
from tallyfold.operators.joins import lookup
from tallyfold.plans.league.model import (
    AWAY_WIN,
    HOME_WIN,
    TIE,
    filter_valid_matches,
    explode_by_team,
)
from tallyfold.sources.storage import materialize

_PROBABILITY_COLUMNS = {HOME_WIN: "p_home", TIE: "p_tie", AWAY_WIN: "p_away"}

# Team form parameters: the per-season decay factor and the number of tied matches used as a smoothing prior.
_FORM_DECAY = 0.6
_PRIOR_MATCHES = 8
_GOAL_MARGIN_CAP = 4


def result_forecast(matches: DataFrame, season: int = 2017) -> DataFrame:
    """Predict outcome probabilities for each fixture in `season` using multinomial logistic regression.

    The features are the home team's advantage in goal margin and in division tier over earlier seasons.
    A team with no history is treated as average. Results from `season` onward are excluded to avoid data
    leakage.
    """
    history = filter_valid_matches(matches).filter(F.col("season") < season)
    fixture_cols = ["league", "season", "home_team", "away_team"]
    upcoming = (
        matches.filter(F.col("season") == season)
        .select(fixture_cols)
        .dropna()
        .distinct()
    )
    team_form = materialize(form_by_season(history, upcoming, season))

    def add_form_features(fixtures: DataFrame) -> DataFrame:
        enriched = fixtures
        for side in ("home", "away"):
            join_keys = ["league", "season", f"{side}_team"]
            enriched = lookup(
                enriched,
                team_form.toDF(*join_keys, f"{side}_margin", f"{side}_tier"),
                join_keys,
                "left",
                key_source=fixtures,
            )
        return enriched

    predictions = fit_predict_probabilities(
        add_form_features(history.select(*fixture_cols, "result_code")),
        add_form_features(upcoming),
        features=[
            F.zeroifnull("home_margin") - F.zeroifnull("away_margin"),
            F.col("away_tier") - F.col("home_tier"),
        ],
        label=F.array_position(F.lit(list(_PROBABILITY_COLUMNS)), F.col("result_code"))
        - 1,
        classes=len(_PROBABILITY_COLUMNS),
    )
    probability_cols = (
        F.col("probabilities")[index].alias(name)
        for index, name in enumerate(_PROBABILITY_COLUMNS.values())
    )
    return predictions.select("league", "home_team", "away_team", *probability_cols)


def form_by_season(history: DataFrame, upcoming: DataFrame, season: int) -> DataFrame:
    """Compute each team's exponentially weighted mean goal margin and division tier over all preceding seasons.

    Returns (league, season, team, margin, tier) for each season a team played and for the `upcoming` fixtures of
    `season`. All weights are relative to `season`, so one running sum per team covers all its rows.
    """
    margin_cap = F.lit(_GOAL_MARGIN_CAP)
    key_cols = ["league", "season", "team"]
    team_matches = explode_by_team(history).select(
        *key_cols,
        F.greatest(-margin_cap, F.least("margin", margin_cap)).alias("margin"),
        F.right("division", F.lit(1)).try_cast("int").alias("tier"),
    )
    upcoming_teams = upcoming.select(
        "league", "season", F.explode(F.array("home_team", "away_team")).alias("team")
    )
    weight = F.pow(_FORM_DECAY, season - F.col("season").cast("bigint"))
    history_window = (
        Window.partitionBy("league", "team")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def weighted_running_sum(value: Column) -> Column:
        return F.sum(weight * value).over(history_window)

    smoothed_match_count = (
        weighted_running_sum(F.count("margin")) + _PRIOR_MATCHES * _FORM_DECAY * weight
    )
    return (
        team_matches.unionByName(upcoming_teams, allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(
            F.try_divide(
                weighted_running_sum(F.sum("margin")), smoothed_match_count
            ).alias("margin"),
            F.try_divide(
                weighted_running_sum(F.sum("tier")),
                weighted_running_sum(F.count("tier")),
            ).alias("tier"),
        )
    )
