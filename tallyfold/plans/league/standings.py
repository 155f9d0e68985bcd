"""League standings and derived reports: champions, relegation and title races.

Functions that take `matches` expect one division, as selected by `model.filter_by_division_and_seasons`. Matches are
aggregated per team before ranking, so a window partition holds one season's teams rather than its match rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.money import rounded_ratio
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import top_n_per_group, rank_within
from tallyfold.plans.league.model import explode_by_team

_SEASON_KEY = ["league", "season"]
_RUNNER_UP_RANKS = (2, 3, 4)
_GAP_COLUMNS = [f"gap_1_{rank}" for rank in _RUNNER_UP_RANKS]


def venue_records(matches: DataFrame) -> DataFrame:
    """Return each team's home and away records per season."""
    return (
        explode_by_team(matches)
        .groupBy(*_SEASON_KEY, "team", "venue")
        .agg(
            F.sum("scored").alias("goals_scored"),
            F.sum("conceded").alias("goals_conceded"),
            F.sum("won").alias("wins"),
            F.sum("lost").alias("losses"),
            F.sum("tied").alias("ties"),
        )
    )


def standings(matches: DataFrame) -> DataFrame:
    """Return each season's standings, ranked by points and then goal difference; tied teams share a rank.

    A team needs a home and an away match to appear. A goal total is null if no goals are known for one of the venues.
    """
    is_home = F.col("venue") == "home"

    def sum_home_and_away(column: str) -> Column:
        return F.sum(F.when(is_home, F.col(column))) + F.sum(
            F.when(~is_home, F.col(column))
        )

    scored = sum_home_and_away("scored")
    conceded = sum_home_and_away("conceded")
    wins = F.sum("won")
    losses = F.sum("lost")
    ties = F.sum("tied")
    return (
        explode_by_team(matches)
        .filter(F.col("team").isNotNull())
        .groupBy(*_SEASON_KEY, "team")
        .agg(
            scored.alias("total_goals_scored"),
            conceded.alias("total_goals_conceded"),
            wins.alias("total_wins"),
            losses.alias("total_losses"),
            ties.alias("total_ties"),
            F.sum("points").alias("total_points"),
            (scored - conceded).alias("goal_difference"),
            rounded_ratio(wins * 100, wins + losses + ties, 5, 2).alias("win_percent"),
            (F.bool_or(is_home) & F.bool_or(~is_home)).alias("complete"),
        )
        .filter("complete")
        .drop("complete")
        .withColumn(
            "team_rank",
            rank_within(
                _SEASON_KEY, [F.desc("total_points"), F.desc("goal_difference")]
            ),
        )
    )


def season_table(standings_df: DataFrame, season: int = 2009) -> DataFrame:
    """Return the standings for one season, ordered by rank."""
    return standings_df.filter(F.col("season") == season).orderBy(
        "league", "team_rank", "team"
    )


def champions(standings_df: DataFrame) -> DataFrame:
    """Return the first-ranked rows of the standings, with each team's title count across those rows."""
    title_count = F.count("*").over(Window.partitionBy("league", "team"))
    return (
        standings_df.filter(F.col("team_rank") == 1)
        .withColumn("titles", title_count)
        .orderBy(*_SEASON_KEY, "team")
    )


def title_counts(standings_df: DataFrame) -> DataFrame:
    """Return (league, team, titles) for every team that finished first in the standings."""
    return (
        standings_df.filter(F.col("team_rank") == 1)
        .groupBy("league", "team")
        .agg(F.count("*").alias("titles"))
    )


def most_titles(standings_df: DataFrame) -> DataFrame:
    """Return the team with the most titles in each league, breaking ties by team name."""
    return top_n_per_group(
        title_counts(standings_df), "league", [F.desc("titles"), "team"]
    )


def season_sizes(standings_df: DataFrame) -> DataFrame:
    """Return the maximum rank in each season of the standings."""
    return standings_df.groupBy(_SEASON_KEY).agg(F.max("team_rank").alias("max_rank"))


def relegated(standings_df: DataFrame, relegation_places: int = 2) -> DataFrame:
    """Return the standings rows in the bottom `relegation_places` ranks of each season."""
    return (
        standings_df.withColumn(
            "max_rank", F.max("team_rank").over(Window.partitionBy(_SEASON_KEY))
        )
        .filter(F.col("team_rank") > F.col("max_rank") - relegation_places)
        .orderBy(*_SEASON_KEY, "team_rank", "team")
    )


def title_race_gaps(standings_df: DataFrame) -> DataFrame:
    """Return the champion's lead over ranks 2, 3 and 4, smallest first. Seasons missing one of them are excluded."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("team_rank") == rank, F.col(column)))

    gaps = (
        value_at_rank(1, "total_points") - value_at_rank(rank, "total_points")
        for rank in _RUNNER_UP_RANKS
    )
    return (
        standings_df.filter(F.col("team_rank") <= max(_RUNNER_UP_RANKS))
        .groupBy(_SEASON_KEY)
        .agg(
            value_at_rank(1, "team").alias("team"),
            *(gap.alias(name) for gap, name in zip(gaps, _GAP_COLUMNS)),
        )
        .dropna(subset=_GAP_COLUMNS)
        .orderBy("league", *_GAP_COLUMNS, "season")
    )


def tightest_seasons(gaps: DataFrame) -> DataFrame:
    """Return each league's closest title race from `title_race_gaps`, breaking ties by earliest season."""
    return top_n_per_group(gaps, "league", [*_GAP_COLUMNS, "season"])


def standings_by_date(matches: DataFrame) -> DataFrame:
    """Return a snapshot of the standings after each match date of every season.

    Running totals are computed for the dates on which a team played, then forward-filled over the season's dates until
    the team's next match, so the full-size result is shuffled only once, for ranking.
    """
    dated_matches = matches.filter(F.col("match_date").isNotNull())
    calendars = dated_matches.groupBy(_SEASON_KEY).agg(
        F.sort_array(F.collect_set("match_date")).alias("dates")
    )

    metrics = {
        "played": F.count("*"),
        "points": F.sum("points"),
        "goal_difference": F.sum("margin"),
    }
    team_window = Window.partitionBy(*_SEASON_KEY, "team").orderBy("match_date")
    running_totals = (
        explode_by_team(dated_matches)
        .filter(F.col("team").isNotNull())
        .groupBy(*_SEASON_KEY, "team", "match_date")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumns({name: F.sum(name).over(team_window) for name in metrics})
        .withColumns(
            {
                "is_first": F.row_number().over(team_window) == 1,
                "next_date": F.lead("match_date").over(team_window),
            }
        )
    )

    # A team's first row also covers the dates before its first match, which get zero totals.
    start = F.when(F.col("is_first"), 1).otherwise(
        F.array_position("dates", F.col("match_date"))
    )
    end = F.coalesce(F.array_position("dates", F.col("next_date")), F.size("dates") + 1)
    return (
        lookup(
            running_totals,
            calendars,
            _SEASON_KEY,
            key_source=dated_matches,
            summary=True,
        )
        .withColumn(
            "table_date",
            F.explode(F.slice("dates", start.cast("int"), (end - start).cast("int"))),
        )
        .select(
            *_SEASON_KEY,
            F.col("table_date").alias("match_date"),
            "team",
            *(
                F.when(F.col("table_date") >= F.col("match_date"), F.col(name))
                .otherwise(0)
                .alias(name)
                for name in metrics
            ),
        )
        .withColumn(
            "team_rank",
            rank_within(
                [*_SEASON_KEY, "match_date"],
                [F.desc("points"), F.desc("goal_difference")],
            ),
        )
    )
