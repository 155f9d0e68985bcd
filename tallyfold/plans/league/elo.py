"""Elo ratings that carry over across seasons and divisions.

Each date's updates depend on the previous date's ratings, so a league's dates must be processed sequentially.
Matches are pre-aggregated by date and pairing, then partitioned by league. Each task streams through its dates,
keeping only one rating per team as state. A league too large for one task is split into connected components of its
match graph (the `circuit` column), which are rated in parallel. A component that is still too large is split into date
ranges that each fit in a task, and a single oversized date is processed as a distributed aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.components import connected_components
from tallyfold.operators.groups import split_by_group_size
from tallyfold.operators.joins import lookup
from tallyfold.plans.league.model import filter_valid_matches, home_score
from tallyfold.sources.storage import materialize, scratch_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1500.0
# A rating difference of this size makes a team ten times as likely to win as its opponent.
_ELO_SCALE = 400.0

_RATINGS_SCHEMA = (
    "league string, team string, match_count bigint, rating double, peak_rating double"
)
_TEAM_KEY = ["league", "team"]
# Home and away team ratings at the start of the pairing's date range.
_START_RATING_COLUMNS = ["home_start", "away_start"]
_DATE_RANGES_PER_MERGE = 16


def elo_ratings(
    matches: DataFrame, k_factor: float = 20.0, max_task_rows: int = 2_000_000
) -> DataFrame:
    """Compute each team's match count, final rating, and peak end-of-day rating across its match dates."""
    pairings = materialize(
        filter_valid_matches(matches)
        .where(F.col("match_date").isNotNull())
        .groupBy(
            "league", F.unix_date("match_date").alias("day"), "home_team", "away_team"
        )
        .agg(F.count("*").alias("games"), F.sum(home_score()).alias("score"))
    )
    within_limit, oversized = split_by_group_size(
        pairings.withColumn("circuit", F.xxhash64("league")), "circuit", max_task_rows
    )
    if oversized is not None:
        small_components, oversized = split_by_group_size(
            assign_connected_components(oversized), "circuit", max_task_rows
        )
        within_limit = within_limit.unionByName(small_components)
    ratings = _rate_by_partition(
        within_limit.withColumns(
            dict.fromkeys(_START_RATING_COLUMNS, F.lit(START_RATING))
        ),
        k_factor,
    )
    return (
        ratings
        if oversized is None
        else ratings.union(_rate_by_stretches(oversized, k_factor, max_task_rows))
    )


def assign_connected_components(pairings: DataFrame) -> DataFrame:
    """Set `circuit` to each pairing's connected component ID in its league's match graph.

    Teams are identified by a hash. A collision merges their components, which does not affect the ratings.
    """
    home_node, away_node = (
        F.xxhash64("league", team_col) for team_col in ("home_team", "away_team")
    )
    with scratch_tables(pairings.sparkSession) as checkpoint:
        roots = connected_components(
            pairings.select(
                home_node.alias("node"), away_node.alias("other")
            ).distinct(),
            checkpoint,
        )
        with_roots = lookup(
            pairings.withColumn("node", home_node), roots, "node", "left"
        )
        return materialize(
            with_roots.withColumn("circuit", F.coalesce("root", "node")).drop(
                "root", "node"
            )
        )


def split_date_ranges(
    row_counts_by_day: Iterable[tuple[int, int]], max_rows: int
) -> list[tuple[int, int, int]]:
    """Group days into (first day, last day, row count) ranges. Only a single-day range can exceed `max_rows`."""
    ranges: list[tuple[int, int, int]] = []
    for day, row_count in sorted(row_counts_by_day):
        first_day, _, prior_count = (
            ranges.pop()
            if ranges and ranges[-1][2] + row_count <= max_rows
            else (day, day, 0)
        )
        ranges.append((first_day, day, prior_count + row_count))
    return ranges


class _EloRater:
    """Rating state for all leagues in a partition, updated together in one vectorized NumPy step per day."""

    def __init__(self, k_factor: float):
        self._k_factor = k_factor
        self._slots: dict[tuple[str, str], int] = {}
        # A day may span batches, so `rating` keeps its start-of-day value while deltas accumulate in `updated`.
        self._teams = np.empty(
            0,
            [
                ("rating", float),
                ("updated", float),
                ("peak", float),
                ("matches", np.int64),
            ],
        )
        self._today: int | None = None
        self._played_today: list[np.ndarray] = []

    def rate(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Consume batches of pairings sorted by day and yield the final ratings."""
        for batch in batches:
            home_idx, away_idx = self._slots_of(batch)
            games = batch["games"].to_numpy()
            score = batch["score"].to_numpy()
            np.add.at(
                self._teams["matches"],
                np.concatenate([home_idx, away_idx]),
                np.tile(games, 2),
            )
            days, offsets = np.unique(batch["day"], return_index=True)
            for day, day_slice in zip(days, map(slice, offsets, [*offsets[1:], None])):
                self._move_on_to(day)
                self._play(
                    home_idx[day_slice],
                    away_idx[day_slice],
                    games[day_slice],
                    score[day_slice],
                )
        self._move_on_to(None)
        if self._slots:
            teams = self._teams[: len(self._slots)]
            team_keys = pd.DataFrame(list(self._slots), columns=["league", "team"])
            yield team_keys.assign(
                match_count=teams["matches"],
                rating=teams["rating"],
                peak_rating=teams["peak"],
            )

    def _slots_of(self, batch: pd.DataFrame) -> np.ndarray:
        """Return home and away state array indices as two rows, initializing new teams with their start ratings."""
        league_codes, leagues = pd.factorize(batch["league"].to_numpy())
        name_codes, names = pd.factorize(
            np.concatenate([batch["home_team"], batch["away_team"]])
        )
        team_codes, encoded_keys = pd.factorize(
            np.tile(league_codes, 2) * len(names) + name_codes
        )
        team_keys = zip(
            leagues[encoded_keys // len(names)], names[encoded_keys % len(names)]
        )
        existing_count = len(self._slots)
        indices = np.array(
            [self._slots.setdefault(key, len(self._slots)) for key in team_keys]
        )[team_codes]
        if len(self._slots) > len(self._teams):
            initial_state = np.array((np.nan, np.nan, -np.inf, 0), self._teams.dtype)
            self._teams = np.concatenate(
                [self._teams, np.full(len(self._slots), initial_state)]
            )
        is_new = indices >= existing_count
        start_ratings = batch[_START_RATING_COLUMNS].to_numpy().T.ravel()
        self._teams["rating"][indices[is_new]] = self._teams["updated"][
            indices[is_new]
        ] = start_ratings[is_new]
        return indices.reshape(2, -1)

    def _play(
        self,
        home_idx: np.ndarray,
        away_idx: np.ndarray,
        games: np.ndarray,
        score: np.ndarray,
    ) -> None:
        scaled_diff = (
            self._teams["rating"][home_idx] - self._teams["rating"][away_idx]
        ) / _ELO_SCALE
        # 1 / (1 + 10^-scaled_diff), expressed with tanh to avoid overflow.
        expected_score = (1 + np.tanh(scaled_diff * np.log(10) / 2)) / 2
        delta = self._k_factor * (score - games * expected_score)
        team_idx = np.concatenate([home_idx, away_idx])
        np.add.at(self._teams["updated"], team_idx, np.concatenate([delta, -delta]))
        self._played_today.append(team_idx)

    def _move_on_to(self, day: int | None) -> None:
        if day == self._today:
            return
        for team_idx in self._played_today:
            self._teams["rating"][team_idx] = rating = self._teams["updated"][team_idx]
            self._teams["peak"][team_idx] = np.maximum(
                self._teams["peak"][team_idx], rating
            )
        self._today, self._played_today = day, []


def _rate_by_partition(pairings: DataFrame, k_factor: float) -> DataFrame:
    sorted_pairings = pairings.repartition("circuit").sortWithinPartitions("day")
    return sorted_pairings.mapInPandas(
        lambda batches: _EloRater(k_factor).rate(batches), _RATINGS_SCHEMA
    )


def _rate_one_day(pairings: DataFrame, k_factor: float) -> DataFrame:
    expected_score = 1 / (
        1 + F.pow(10.0, (F.col("away_start") - F.col("home_start")) / _ELO_SCALE)
    )
    delta = k_factor * (F.col("score") - F.col("games") * expected_score)
    team_rows = F.stack(
        F.lit(2), "home_team", "home_start", delta, "away_team", "away_start", -delta
    )
    rating = F.max("start") + F.sum("gain")
    return (
        pairings.select("league", team_rows.alias("team", "start", "gain"), "games")
        .groupBy(_TEAM_KEY)
        .agg(
            F.sum("games").alias("match_count"),
            rating.alias("rating"),
            rating.alias("peak_rating"),
        )
    )


def _rate_by_stretches(
    pairings: DataFrame, k_factor: float, max_rows: int
) -> DataFrame:
    """Rate each date range, storing only the teams that played in it. The range count scales with rows, not dates."""
    spark = pairings.sparkSession
    with scratch_tables(spark) as checkpoint:
        sorted_pairings = checkpoint(
            pairings.orderBy("day", "league", "home_team", "away_team")
        )
        # Safe to collect: one row per calendar day, regardless of the number of matches.
        row_counts_by_day = (
            sorted_pairings.groupBy("day", "circuit")
            .count()
            .groupBy("day")
            .max("count")
            .collect()
        )
        updates = spark.createDataFrame([], f"{_RATINGS_SCHEMA}, stretch int").limit(0)
        for range_num, (first_day, last_day, row_count) in enumerate(
            split_date_ranges(row_counts_by_day, max_rows), 1
        ):
            enriched = range_pairings = sorted_pairings.where(
                F.col("day").between(first_day, last_day)
            )
            for team_col, start_col in zip(
                ("home_team", "away_team"), _START_RATING_COLUMNS
            ):
                prior_ratings = (
                    _merge_rating_updates(updates)
                    .select(*_TEAM_KEY, "rating")
                    .toDF("league", team_col, start_col)
                )
                enriched = lookup(
                    enriched,
                    prior_ratings,
                    ["league", team_col],
                    "left",
                    key_source=range_pairings,
                ).fillna(START_RATING, start_col)
            range_ratings = (
                _rate_by_partition if row_count <= max_rows else _rate_one_day
            )(enriched, k_factor)
            updates = updates.union(
                checkpoint(range_ratings.withColumn("stretch", F.lit(range_num)))
            )
            if range_num % _DATE_RANGES_PER_MERGE == 0:
                updates = checkpoint(_merge_rating_updates(updates), slot="merged")
        return materialize(_merge_rating_updates(updates).drop("stretch"))


def _merge_rating_updates(updates: DataFrame) -> DataFrame:
    return updates.groupBy(_TEAM_KEY).agg(
        F.sum("match_count").alias("match_count"),
        F.max_by("rating", "stretch").alias("rating"),
        F.max("peak_rating").alias("peak_rating"),
        F.max("stretch").alias("stretch"),
    )
