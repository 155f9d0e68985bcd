"""Common extracts and aggregations over the match results in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_name
from tallyfold.operators.ranking import rank_within
from tallyfold.plans.league import standings
from tallyfold.plans.league.model import (
    AWAY_WIN,
    HOME_WIN,
    POINTS_PER_WIN,
    TIE,
    filter_by_division_and_seasons,
    match_goals,
    result_code_from_goals,
)
from tallyfold.sources.schemas import MATCH_FILE_HEADERS, MATCHES
from tallyfold.sources.tables import read_table

_FIXTURE = ("league", "match_date", "home_team", "away_team")
_TEAM_SEASON = ["league", "season", "team"]


def top_flight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches used for the standings: top division, seasons 2000 to 2016."""
    return filter_by_division_and_seasons(read_table(spark, data_dir, MATCHES))


def matches_with_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches where at least one team has a non-null, non-zero goal count."""
    return read_table(spark, data_dir, MATCHES).filter(
        (F.col("home_goals") != 0) | (F.col("away_goals") != 0)
    )


def matches_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches with columns renamed to the match file headers."""
    return read_table(spark, data_dir, MATCHES).withColumnsRenamed(
        {col_name: header for header, col_name in MATCH_FILE_HEADERS.items()}
    )


def fixture_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per league and date, sorted by league and date with nulls first."""
    daily_counts = (
        read_table(spark, data_dir, MATCHES)
        .groupBy("league", "match_date")
        .agg(F.count("*").alias("match_count"))
    )
    return daily_counts.orderBy("league", "match_date")


def match_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its total goals and the home team's goal margin."""
    margin = F.col("home_goals").cast("bigint") - F.col("away_goals")
    return read_table(spark, data_dir, MATCHES).select(
        *_FIXTURE, match_goals().alias("goals"), margin.alias("home_margin")
    )


def results_by_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its recorded result code and the code derived from its goals."""
    return read_table(spark, data_dir, MATCHES).select(
        *_FIXTURE, "result_code", result_code_from_goals().alias("code_by_goals")
    )


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and non-null result codes per league, division and season."""
    by_season = read_table(spark, data_dir, MATCHES).groupBy(
        "league", "division", "season"
    )
    return by_season.agg(
        F.count("*").alias("match_rows"), F.count("result_code").alias("coded_rows")
    )


def result_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins, ties and away wins per league."""
    outcomes = {"home_wins": HOME_WIN, "ties": TIE, "away_wins": AWAY_WIN}
    counts = (
        F.count_if(F.col("result_code") == code).alias(name)
        for name, code in outcomes.items()
    )
    return read_table(spark, data_dir, MATCHES).groupBy("league").agg(*counts)


def max_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum goals in a single match per league and season."""
    by_season = read_table(spark, data_dir, MATCHES).groupBy("league", "season")
    return by_season.agg(F.max(match_goals()).alias("most_goals"))


def matches_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per league and calendar month name."""
    monthly_counts = (
        read_table(spark, data_dir, MATCHES)
        .groupBy("league", F.month("match_date").alias("month_num"))
        .count()
    )
    return monthly_counts.select(
        "league",
        month_name(F.col("month_num")).alias("month_name"),
        F.col("count").alias("match_count"),
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and away points per top-division team and season."""
    records = standings.venue_records(top_flight_matches(spark, data_dir))
    points = F.col("wins") * POINTS_PER_WIN + F.col("ties")
    home_points, away_points = (
        records.filter(F.col("venue") == venue).select(
            *_TEAM_SEASON, points.alias(f"{venue}_points")
        )
        for venue in ("home", "away")
    )
    return home_points.join(away_points, _TEAM_SEASON)


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places each top-division team gained relative to the previous season."""
    standings_df = _tables(spark, data_dir)
    current = standings_df.alias("now")
    previous = standings_df.withColumn("season", F.col("season") + 1).alias("before")
    places_gained = F.col("before.team_rank") - F.col("now.team_rank")
    return current.join(previous, _TEAM_SEASON).select(
        *_TEAM_SEASON, "now.team_rank", places_gained.alias("places_gained")
    )


def attack_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank top-division teams by goals scored within each league and season."""
    rank = rank_within(["league", "season"], [F.desc("total_goals_scored")])
    return _tables(spark, data_dir).select(
        *_TEAM_SEASON, "total_goals_scored", rank.alias("attack_rank")
    )


def champion_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per champion for seasons 2000 to 2016."""
    return standings.title_counts(_tables(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.standings(top_flight_matches(spark, data_dir))
