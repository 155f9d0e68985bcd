"""League queries over a directory of tables. Standings and monthly statistics cover the top division unless stated.

Queries that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.plans.league import (
    delivery,
    elo,
    forecast,
    goals,
    job,
    odds,
    records,
    standings,
    strengths,
)
from tallyfold.plans.league.model import (
    TABLE_SEASONS,
    TITLE_SEASONS,
    SeasonRange,
    filter_by_division_and_seasons,
    with_outcomes,
)
from tallyfold.sources import landed
from tallyfold.sources.schemas import LANDED_LINES, MATCHES
from tallyfold.sources.storage import new_temp_path, publish
from tallyfold.sources.tables import read_table, read_tables


def analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all league reports and return each league's headline summary."""
    return job.run(
        read_table(spark, data_dir, MATCHES),
        output_dir or new_temp_path(spark, "league"),
    )["headline"]


def incremental_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed matches into the history, refresh the reports and return standings for the affected seasons."""
    tables = read_tables(spark, data_dir, MATCHES, LANDED_LINES)
    return delivery.run(*tables, output_dir or new_temp_path(spark, "league"))[
        "closed_seasons"
    ]


def load_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed match files as one typed table, regardless of their column order."""
    matches = landed.matches(read_table(spark, data_dir, LANDED_LINES))
    return publish(
        matches, output_dir or new_temp_path(spark, "load"), "landed_matches"
    )


def match_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of every landed match file."""
    return landed.infer_schemas(read_table(spark, data_dir, LANDED_LINES))


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of 2000 to 2010, flagged as home win, away win or tie."""
    return with_outcomes(_read_top_division_matches(spark, data_dir, TITLE_SEASONS))


def venue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away records per season, 2000 to 2016."""
    return standings.venue_records(_read_top_division_matches(spark, data_dir))


def home_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home record per season, 2000 to 2016."""
    return venue_records(spark, data_dir).filter(F.col("venue") == "home").drop("venue")


def away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's away record per season, 2000 to 2016."""
    return venue_records(spark, data_dir).filter(F.col("venue") == "away").drop("venue")


def full_standings(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = TABLE_SEASONS
) -> DataFrame:
    """Return the full standings for every league and season, 2000 to 2016 by default."""
    return standings.standings(_read_top_division_matches(spark, data_dir, seasons))


def champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champions of 2000 to 2010, with their records and title counts."""
    return standings.champions(full_standings(spark, data_dir, TITLE_SEASONS))


def most_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team with the most titles in each league, 2000 to 2010."""
    return standings.most_titles(full_standings(spark, data_dir, TITLE_SEASONS))


def season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's 2009 standings, ordered by rank."""
    return standings.season_table(full_standings(spark, data_dir))


def season_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rank in every season, 2000 to 2016."""
    return standings.season_sizes(full_standings(spark, data_dir))


def relegated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams in the bottom two ranks of every season, 2000 to 2016."""
    return standings.relegated(full_standings(spark, data_dir))


def title_race_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's points lead over the next three teams in every season, 2000 to 2016."""
    return standings.title_race_gaps(full_standings(spark, data_dir))


def tightest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's closest title race, 2000 to 2016."""
    return standings.tightest_seasons(title_race_gaps(spark, data_dir))


def table_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings after each match date of every season, 2000 to 2016."""
    return standings.standings_by_date(_read_top_division_matches(spark, data_dir))


def monthly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum goals per league, season and month, across all divisions."""
    return goals.monthly_goals(read_table(spark, data_dir, MATCHES))


def month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the 2013 season's match months and their goals, across all divisions."""
    return goals.month_histogram(monthly_goals(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring month of every season, 2000 to 2016."""
    return goals.peak_months(_read_top_division_matches(spark, data_dir))


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's most frequent highest-scoring month, 2000 to 2016."""
    return goals.best_month(peak_months(spark, data_dir))


def month_scoring_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by goals per match and then by tie percentage, 2000 to 2016."""
    return goals.month_scoring_rates(_read_top_division_matches(spark, data_dir))


def festival_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare goals and home wins during and outside the autumn festival."""
    return goals.festival_effect(read_table(spark, data_dir, MATCHES))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for every pair of teams that have met, across all divisions."""
    return records.head_to_head(read_table(spark, data_dir, MATCHES))


def unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest unbeaten run, across all divisions."""
    return records.unbeaten_runs(read_table(spark, data_dir, MATCHES))


def fixture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and inconsistent results in every division and season."""
    return records.fixture_audit(read_table(spark, data_dir, MATCHES))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final and peak Elo ratings, across all divisions."""
    return elo.elo_ratings(read_table(spark, data_dir, MATCHES))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's opponent-adjusted strength, across all divisions."""
    return strengths.team_strengths(read_table(spark, data_dir, MATCHES))


def result_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for the 2017 fixtures, across all divisions."""
    return forecast.result_forecast(read_table(spark, data_dir, MATCHES))


def season_odds(spark: SparkSession, data_dir: str, season: int = 2017) -> DataFrame:
    """Estimate each team's title and relegation probabilities as of 1 January during the season."""
    return odds.season_odds(
        _read_top_division_matches(spark, data_dir, (season, season)),
        as_of=dt.date(season + 1, 1, 1),
    )


def _read_top_division_matches(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = TABLE_SEASONS
) -> DataFrame:
    return filter_by_division_and_seasons(read_table(spark, data_dir, MATCHES), seasons)
