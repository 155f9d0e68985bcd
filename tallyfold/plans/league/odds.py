"""Estimate each team's mid-season title and relegation probabilities by Monte Carlo simulation.

A season is aggregated to team totals and the fixtures already played. Simulations are independent, so they are
distributed across tasks in batches: the more teams a league has, the smaller its batches and the more tasks it gets.
"""

from __future__ import annotations

import datetime as dt
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.plans.league.model import POINTS_PER_WIN, has_result, explode_by_team
from tallyfold.sources.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOTAL_COLUMNS = ("won", "tied", "lost", "points")


def season_odds(
    matches: DataFrame,
    as_of: dt.date,
    relegation_places: int = 2,
    num_simulations: int = 20_000,
    games_per_task: int = 10**8,
) -> DataFrame:
    """Return each team's points before `as_of` and its title and relegation probabilities.

    `matches` must cover one division and season. A team needs a home and an away match, played or not, to appear.
    Every home/away pairing without a result is simulated. A team's win has weight 1 plus its wins plus the opponent's
    losses, and a tie has weight 1 plus both teams' ties. Teams level on points are ordered randomly, and the bottom
    `relegation_places` are relegated. The standard error is at most 0.5 / sqrt(`num_simulations`). Sampling is seeded,
    so reruns and task retries give the same results.
    """
    team_key = ["league", "team"]
    is_played = has_result() & (F.col("match_date") < as_of)
    is_home = F.col("venue") == "home"
    pairing_totals = materialize(
        explode_by_team(matches.where(F.col("home_team") != F.col("away_team")))
        .groupBy(*team_key, "opponent", "venue")
        .agg(
            *(
                F.sum(F.when(is_played, F.col(name)).otherwise(0)).alias(name)
                for name in _TOTAL_COLUMNS
            )
        )
    )
    eligible_teams = (
        pairing_totals.groupBy(team_key)
        .agg((F.bool_or(is_home) & F.bool_or(~is_home)).alias("both"))
        .where("both")
    )
    hosted_opponent = F.when(
        is_home & (F.col("won") + F.col("tied") + F.col("lost") > 0), F.col("opponent")
    )
    team_totals = (
        lookup(
            pairing_totals,
            eligible_teams.select(team_key).toDF("league", "opponent"),
            ["league", "opponent"],
            "left_semi",
        )
        .groupBy(team_key)
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            F.collect_list(hosted_opponent).alias("hosted"),
        )
    )
    teams = (
        eligible_teams.join(team_totals, team_key, "left")
        .fillna(0)
        .withColumn("hosted", F.coalesce("hosted", F.array()))
    )

    estimated_games = (
        F.pow(F.count("*").over(Window.partitionBy("league")), 2) * num_simulations
    )
    return (
        teams.withColumn(
            "batches",
            F.least(F.ceil(estimated_games / games_per_task), F.lit(num_simulations)),
        )
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
        .repartition("league", "batch")
        .groupBy("league", "batch")
        .applyInPandas(
            lambda batch: _simulate_seasons(batch, num_simulations, relegation_places),
            "league string, team string, points bigint, titles bigint, relegations bigint",
        )
        .groupBy(*team_key, "points")
        .agg(
            (F.sum("titles") / num_simulations).alias("title_chance"),
            (F.sum("relegations") / num_simulations).alias("relegation_chance"),
        )
    )


def _simulate_seasons(
    teams: pd.DataFrame, num_simulations: int, relegation_places: int
) -> pd.DataFrame:
    """Run one batch of simulations for a league and count each team's titles and relegations."""
    teams = teams.sort_values("team", ignore_index=True)
    league, batch_id, num_batches = teams.loc[0, ["league", "batch", "batches"]]
    rng = np.random.default_rng([zlib.crc32(league.encode()), batch_id])
    batch_size = len(range(batch_id, num_simulations, num_batches))
    won, tied, lost, points = (
        teams[name].to_numpy()[:, None] for name in _TOTAL_COLUMNS
    )

    # One row per team and one column per simulation. The random fraction breaks ties on points.
    final_points = points + rng.random((len(teams), batch_size))
    for home, hosted_opponents in enumerate(teams["hosted"]):
        away = np.flatnonzero(
            ~teams["team"].isin(hosted_opponents) & (teams.index != home)
        )
        win_weight = 1 + won[home] + lost[away]
        tie_weight = 1 + tied[home] + tied[away]
        loss_weight = 1 + lost[home] + won[away]
        samples = rng.random((len(away), batch_size)) * (
            win_weight + tie_weight + loss_weight
        )
        home_wins = samples < win_weight
        away_wins = samples >= win_weight + tie_weight
        ties = ~(home_wins | away_wins)
        final_points[home] += POINTS_PER_WIN * home_wins.sum(axis=0) + ties.sum(axis=0)
        final_points[away] += POINTS_PER_WIN * away_wins + ties

    last_to_first = np.argsort(final_points, axis=0)
    return teams[["league", "team", "points"]].assign(
        titles=np.bincount(last_to_first[-1], minlength=len(teams)),
        relegations=np.bincount(
            last_to_first[:relegation_places].ravel(), minlength=len(teams)
        ),
    )
