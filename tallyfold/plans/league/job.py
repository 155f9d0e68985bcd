"""End-to-end league job: build standings, reports and a per-league summary from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.plans.league import goals, standings
from tallyfold.plans.league.model import TITLE_SEASONS, filter_by_division_and_seasons
from tallyfold.sources.csv_files import read_lines, read_match_files
from tallyfold.sources.landed import infer_schemas
from tallyfold.sources.schemas import MATCHES
from tallyfold.sources.storage import publish, publish_all


def run(
    matches: DataFrame, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Publish all reports (or `only` one) under `output_dir` and return them by name.

    `headline` lists each league's team with the most titles, its tightest season and its best month. Standings are
    computed once, and downstream reports read the published copy.
    """
    top_division_matches = filter_by_division_and_seasons(matches)
    reports = publish_all(
        {
            "standings": standings.standings(top_division_matches),
            "monthly_goals": goals.monthly_goals(matches),
            "peak_months": goals.peak_months(top_division_matches),
        },
        output_dir,
        only,
    )
    standings_df = reports["standings"]
    title_standings = standings_df.filter(F.col("season").between(*TITLE_SEASONS))
    gaps = standings.title_race_gaps(standings_df)

    summary = top_division_matches.select("league").distinct()
    for metric_df, column_mapping in (
        (standings.most_titles(title_standings), {"team": "top_team"}),
        (
            standings.tightest_seasons(gaps),
            {"season": "tightest_season", "team": "tightest_winner"},
        ),
        (goals.best_month(reports["peak_months"]), {"month_name": "best_month"}),
    ):
        summary = summary.join(
            metric_df.select("league", *column_mapping).withColumnsRenamed(
                column_mapping
            ),
            "league",
            "left",
        )

    return reports | publish_all(
        {
            "champions": standings.champions(title_standings),
            "season_table": standings.season_table(standings_df),
            "relegated": standings.relegated(standings_df),
            "title_race_gaps": gaps,
            "month_histogram": goals.month_histogram(reports["monthly_goals"]),
            "headline": summary,
        },
        output_dir,
        only,
    )


def run_on_files(
    spark: SparkSession, path: str, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Parse CSV match files (named by league) once, publish them as a typed table, and call `run` on it.

    An additional `file_schemas` report lists each file's columns and their inferred types.
    """
    lines = read_lines(spark, path, "matches", full_paths=True)
    schemas = publish_all({"file_schemas": infer_schemas(lines)}, output_dir, only)
    return (
        run(
            publish(read_match_files(spark, path), output_dir, MATCHES.name),
            output_dir,
            only,
        )
        | schemas
    )
