"""League ingestion job: upsert landed match files into the history and finalize the affected seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import upsert_by_key
from tallyfold.plans.league import goals, standings
from tallyfold.plans.league.model import TOP_DIVISION, result_code_from_goals
from tallyfold.sources import landed
from tallyfold.sources.schemas import MATCHES
from tallyfold.sources.storage import publish_all

_FIXTURE = ["league", "division", "season", "home_team", "away_team"]


def run(
    matches: DataFrame, lines: DataFrame, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Publish the merged matches, `unusable_lines`, and all reports (or `only` one), and return them by name.

    The latest valid record for a fixture replaces all its existing rows. A missing result code is derived from the
    goals. Reports cover all seasons. The inputs are not modified, so reruns are idempotent.
    """
    changes = landed.parse_match_changes(lines)
    updates = landed.newest(
        changes, _FIXTURE, [name for name in matches.columns if name not in _FIXTURE]
    )
    updates = updates.withColumn(
        "result_code", F.coalesce("result_code", result_code_from_goals())
    )
    merged_tables = publish_all(
        {
            MATCHES.name: upsert_by_key(matches, updates, _FIXTURE),
            "unusable_lines": landed.filter_rejected(changes),
        },
        output_dir,
    )

    is_top_division = (F.col("division") == TOP_DIVISION) & F.col("season").isNotNull()
    history = merged_tables[MATCHES.name]
    standings_df = standings.standings(history.filter(is_top_division))
    reports = publish_all(
        {"standings": standings_df, "monthly_goals": goals.monthly_goals(history)},
        output_dir,
        only,
    )
    season_end_reports = {
        "title_race_gaps": standings.title_race_gaps(reports["standings"]),
        "closed_seasons": closed_seasons(
            reports["standings"], updates.filter(is_top_division)
        ),
    }
    return merged_tables | reports | publish_all(season_end_reports, output_dir, only)


def closed_seasons(
    standings_df: DataFrame, updates: DataFrame, relegation_places: int = 2
) -> DataFrame:
    """Return standings for the seasons in `updates`, with a relegation flag, previous rank and running title count."""
    rank = F.col("team_rank")
    season = F.col("season").cast("bigint")
    team_window = Window.partitionBy("league", "team").orderBy("season")
    return standings_df.select(
        "league",
        "season",
        "team",
        "total_points",
        "goal_difference",
        "team_rank",
        (
            rank
            > F.max(rank).over(Window.partitionBy("league", "season"))
            - relegation_places
        ).alias("relegated"),
        F.when(
            F.lag(season).over(team_window) == season - 1, F.lag(rank).over(team_window)
        ).alias("previous_rank"),
        F.count_if(rank == 1).over(team_window).alias("titles"),
    ).join(
        updates.select("league", "season").distinct(), ["league", "season"], "left_semi"
    )
