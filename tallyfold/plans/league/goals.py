"""Goal statistics by month, by season, and during the autumn festival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyfold.functions.calendar import month_name
from tallyfold.functions.money import percent
from tallyfold.operators.histogram import histogram
from tallyfold.operators.ranking import (
    top_n_per_group,
    top_ranked_per_group,
    rank_within,
)
from tallyfold.plans.league.model import HOME_WIN, TIE, TOP_DIVISION, match_goals

MonthDay = tuple[int, int]


def monthly_goals(matches: DataFrame) -> DataFrame:
    """Return home, away and total goals, grouped and sorted by league, season and calendar month."""
    return _goals_by_month(matches).orderBy("league", "season", "month_num")


def month_histogram(
    monthly_totals: DataFrame, season: int = 2013, bins: int = 10
) -> DataFrame:
    """Bucket one season of `monthly_goals` into equal-width month bins per league, counting months and goals."""
    return histogram(
        monthly_totals.filter(F.col("season") == season),
        "league",
        "month_num",
        bins=bins,
        edge_type=DecimalType(4, 1),
        month_count=F.lit(1),
        goals=F.zeroifnull("home_goals") + F.zeroifnull("away_goals"),
    )


def peak_months(matches: DataFrame) -> DataFrame:
    """Return the highest-scoring month per league and season, including ties."""
    monthly_totals = _goals_by_month(matches).dropna(
        subset=["month_num", "total_goals_scored"]
    )
    return (
        top_ranked_per_group(
            monthly_totals, ["league", "season"], [F.desc("total_goals_scored")]
        )
        .withColumn("month_name", month_name(F.col("month_num")))
        .select(
            "league",
            "season",
            "month_num",
            "month_name",
            "home_goals",
            "away_goals",
            "total_goals_scored",
        )
    )


def best_month(peak_months_df: DataFrame) -> DataFrame:
    """Return each league's most frequent month in `peak_months`, breaking ties by earliest calendar month."""
    counts = peak_months_df.groupBy("league", "month_num", "month_name").agg(
        F.count("*").alias("peak_seasons")
    )
    return top_n_per_group(counts, "league", [F.desc("peak_seasons"), "month_num"])


def month_scoring_rates(matches: DataFrame) -> DataFrame:
    """Rank each league's calendar months by goals per match descending, then by tie rate ascending."""

    # Equal ratios yield equal decimals, and 20 decimal places distinguish all others below ten billion matches.
    def exact_rate(col_name: str) -> Column:
        return F.col(col_name).cast("decimal(18,0)") / F.col("match_count")

    return (
        _drop_incomplete_matches(matches)
        .groupBy("league", F.month("match_date").alias("month_num"))
        .agg(
            F.count("*").alias("match_count"),
            F.sum(match_goals()).alias("goals"),
            F.count_if(F.col("result_code") == TIE).alias("ties"),
        )
        .select(
            "league",
            "month_num",
            "match_count",
            (F.col("goals") / F.col("match_count")).alias("goals_per_match"),
            percent(F.col("ties"), F.col("match_count")).alias("tie_percent"),
            rank_within(
                "league", [exact_rate("goals").desc(), exact_rate("ties")]
            ).alias("watch_rank"),
        )
    )


def festival_effect(
    matches: DataFrame,
    start: MonthDay = (9, 16),
    end: MonthDay = (10, 3),
    division: str = TOP_DIVISION,
) -> DataFrame:
    """Compare each league's goals per match and home win percentage during and outside an annual festival."""
    month_day = F.month("match_date") * 100 + F.dayofmonth("match_date")
    in_festival = month_day.between(*(month * 100 + day for month, day in (start, end)))
    periods = {"festival": F.col("inside"), "other": ~F.col("inside")}.items()
    is_home_win = F.col("result_code") == HOME_WIN
    return (
        _drop_incomplete_matches(matches.filter(F.col("division") == division))
        .withColumn("inside", in_festival)
        .groupBy("league")
        .agg(
            *(
                F.count_if(in_period).alias(f"{name}_matches")
                for name, in_period in periods
            ),
            *(
                F.avg(F.when(in_period, match_goals())).alias(f"{name}_goals_per_match")
                for name, in_period in periods
            ),
            *(
                percent(
                    F.count_if(in_period & is_home_win), F.count_if(in_period)
                ).alias(f"{name}_home_win_percent")
                for name, in_period in periods
            ),
        )
    )


def _goals_by_month(matches: DataFrame) -> DataFrame:
    home_goals = F.sum("home_goals")
    away_goals = F.sum("away_goals")
    return matches.groupBy(
        "league", "season", F.month("match_date").alias("month_num")
    ).agg(
        home_goals.alias("home_goals"),
        away_goals.alias("away_goals"),
        (home_goals + away_goals).alias("total_goals_scored"),
    )


def _drop_incomplete_matches(matches: DataFrame) -> DataFrame:
    return matches.dropna(subset=["match_date", "home_goals", "away_goals"])
