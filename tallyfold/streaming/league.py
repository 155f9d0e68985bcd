"""Streaming job that updates league standings from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.operators.ranking import rank_within
from tallyfold.plans.league.model import filter_valid_matches, explode_by_team
from tallyfold.streaming.runtime import StreamJob
from tallyfold.streaming.stored import KeyedStateTable, make_sum_combiner

_STANDINGS_KEY = ["league", "division", "season"]


class LiveStandings(StreamJob):
    """Maintains the standings for each division and season. Redelivered results are deduplicated."""

    def start(self, matches: DataFrame) -> list[StreamingQuery]:
        """Start processing the `matches` stream. Only the standings affected by a batch are re-ranked."""
        return [
            self._start(
                "tables",
                filter_valid_matches(matches).dropna(subset=_STANDINGS_KEY),
                self._add_results,
            )
        ]

    def read(self) -> DataFrame:
        return self._tables().read()

    def _add_results(self, results: DataFrame, batch_id: int) -> None:
        team_results = explode_by_team(self._first_arrivals(results, batch_id)).select(
            *_STANDINGS_KEY,
            "team",
            F.lit(1).alias("played"),
            "points",
            F.col("margin").alias("goal_difference"),
        )
        sum_by_team = make_sum_combiner(*_STANDINGS_KEY, "team")
        rank = rank_within(
            _STANDINGS_KEY, [F.desc("points"), F.desc("goal_difference")]
        )
        self._tables().merge(
            sum_by_team(team_results),
            batch_id,
            lambda df: sum_by_team(df).withColumn("team_rank", rank),
        )

    def _tables(self) -> KeyedStateTable:
        schema = (
            "league string, division string, season int, team string, "
            "played bigint, points bigint, goal_difference bigint, team_rank int"
        )
        return self._merged_table("tables", schema, _STANDINGS_KEY)
