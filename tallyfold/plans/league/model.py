"""Shared filters, column expressions and transformations for match results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SeasonRange = tuple[int, int]

# Result codes, the top division code, and the default season ranges (inclusive) for reports.
HOME_WIN, AWAY_WIN, TIE = "H", "A", "D"
TOP_DIVISION = "D1"
TITLE_SEASONS: SeasonRange = (2000, 2010)
TABLE_SEASONS: SeasonRange = (2000, 2016)

POINTS_PER_WIN = 3


def filter_by_division_and_seasons(
    matches: DataFrame,
    seasons: SeasonRange = TABLE_SEASONS,
    division: str = TOP_DIVISION,
) -> DataFrame:
    """Filter matches to one division and an inclusive range of seasons."""
    return matches.filter(
        (F.col("division") == division) & F.col("season").between(*seasons)
    )


def filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Keep matches with two distinct, non-null teams and a valid result code."""
    return matches.filter((F.col("home_team") != F.col("away_team")) & has_result())


def has_result() -> Column:
    return F.col("result_code").isin(HOME_WIN, AWAY_WIN, TIE)


def result_flag(code: str) -> Column:
    """Return 1 if `result_code` equals `code`, else 0. The recorded code takes precedence over the goal counts."""
    return F.when(F.col("result_code") == code, 1).otherwise(0)


def result_code_from_goals() -> Column:
    """Derive the result code from the goal counts, or return null if either count is null."""
    home_goals = F.col("home_goals")
    away_goals = F.col("away_goals")
    return (
        F.when(home_goals > away_goals, HOME_WIN)
        .when(home_goals < away_goals, AWAY_WIN)
        .when(home_goals == away_goals, TIE)
    )


def match_goals() -> Column:
    """Return the sum of home and away goals, or null if either count is null."""
    return F.col("home_goals").cast("bigint") + F.col("away_goals")


def home_score() -> Column:
    """Return 1 for a home win, 0.5 for a tie, and 0 otherwise."""
    return result_flag(HOME_WIN) + result_flag(TIE) / 2


def with_outcomes(matches: DataFrame) -> DataFrame:
    """Add the flags home_team_win, away_team_win and game_tie."""
    flags = {"home_team_win": HOME_WIN, "away_team_win": AWAY_WIN, "game_tie": TIE}
    return matches.withColumns(
        {name: result_flag(code) for name, code in flags.items()}
    )


def explode_by_team(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, so a single aggregation covers home and away games.

    Adds team, opponent, venue, scored, conceded, the flags won, lost and tied, points, and margin (null goals as 0).
    """

    def build_team_struct(
        side: str, opponent_side: str, win_code: str, loss_code: str
    ) -> Column:
        return F.struct(
            F.col(f"{side}_team").alias("team"),
            F.col(f"{opponent_side}_team").alias("opponent"),
            F.lit(side).alias("venue"),
            F.col(f"{side}_goals").cast("bigint").alias("scored"),
            F.col(f"{opponent_side}_goals").cast("bigint").alias("conceded"),
            result_flag(win_code).alias("won"),
            result_flag(loss_code).alias("lost"),
        )

    team_structs = F.array(
        build_team_struct("home", "away", HOME_WIN, AWAY_WIN),
        build_team_struct("away", "home", AWAY_WIN, HOME_WIN),
    )
    return matches.select("*", F.inline(team_structs)).withColumns(
        {
            "tied": result_flag(TIE),
            "points": F.col("won") * POINTS_PER_WIN + result_flag(TIE),
            "margin": F.zeroifnull("scored") - F.zeroifnull("conceded"),
        }
    )
