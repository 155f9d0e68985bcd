"""All-time records across seasons and divisions, and a data quality audit of the underlying results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.ranking import top_n_per_group
from tallyfold.plans.league.model import (
    filter_valid_matches,
    has_result,
    match_goals,
    result_code_from_goals,
    explode_by_team,
)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the record for every pair of teams that have met; team_a is the one whose name sorts first."""
    return (
        explode_by_team(filter_valid_matches(matches))
        .filter(F.col("team") < F.col("opponent"))
        .groupBy(
            "league", F.col("team").alias("team_a"), F.col("opponent").alias("team_b")
        )
        .agg(
            F.count("*").alias("match_count"),
            F.sum("won").alias("team_a_wins"),
            F.sum("lost").alias("team_b_wins"),
            F.sum("tied").alias("ties"),
            F.zeroifnull(F.sum("scored")).alias("team_a_goals"),
            F.zeroifnull(F.sum("conceded")).alias("team_b_goals"),
            F.max("match_date").alias("last_match_date"),
        )
    )


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Return each team's longest unbeaten run of match days, breaking ties by earliest start date.

    Uses gaps and islands: days in the same run share the same running count of days with a defeat.
    """
    team_window = Window.partitionBy("league", "team").orderBy("match_date")
    runs = (
        explode_by_team(
            filter_valid_matches(matches).filter(F.col("match_date").isNotNull())
        )
        .groupBy("league", "team", "match_date")
        .agg(F.max("lost").alias("lost"))
        .withColumn("lost_days", F.sum("lost").over(team_window))
        .filter(F.col("lost") == 0)
        .groupBy("league", "team", "lost_days")
        .agg(
            F.count("*").alias("match_days"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )
    return top_n_per_group(
        runs, ["league", "team"], [F.desc("match_days"), "first_date"]
    ).drop("lost_days")


def fixture_audit(matches: DataFrame) -> DataFrame:
    """Count missing and duplicate fixtures, incomplete rows and result codes that contradict the goals.

    Rows are aggregated per pairing, then per team, then per division and season. Each level gets its distinct counts
    from the groups of the previous one.
    """
    group_cols = ["league", "division", "season"]
    is_fixture = F.col("home_team") != F.col("away_team")
    is_complete = (
        is_fixture
        & has_result()
        & F.col("match_date").isNotNull()
        & match_goals().isNotNull()
    )
    metrics = {
        "match_rows": F.count("*"),
        "fixtures": F.when(is_fixture, 1).otherwise(0),
        "repeated_rows": F.when(is_fixture, F.count("*") - 1).otherwise(0),
        "incomplete_rows": F.count("*") - F.count_if(is_complete),
        "conflicting_rows": F.count_if(
            has_result() & (F.col("result_code") != result_code_from_goals())
        ),
    }
    team_count = F.count("team")
    return (
        matches.groupBy(*group_cols, "home_team", "away_team")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "*",
            F.posexplode(F.array("away_team", "home_team")).alias("is_host", "team"),
        )
        .groupBy(*group_cols, "team")
        .agg(*(F.sum(F.col(name) * F.col("is_host")).alias(name) for name in metrics))
        .groupBy(group_cols)
        .agg(
            F.sum("match_rows").alias("match_rows"),
            team_count.alias("teams"),
            (team_count * (team_count - 1) - F.sum("fixtures")).alias(
                "missing_fixtures"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("repeated_rows", "incomplete_rows", "conflicting_rows")
            ),
        )
    )
