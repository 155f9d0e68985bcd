"""Opponent-adjusted team strengths (the Bradley-Terry model).

A team of strength s is expected to score s / (s + t) against one of strength t. Strengths are fitted so that every
team's expected score equals its actual score. One extra tie against a team of strength 1 regularizes the fit, keeping
it finite for a team that always wins or loses. The problem is convex in the log-strengths (the `level` column).

Every league uses the same damped Newton method, with steps computed by conjugate gradients (CG), and the same
convergence criterion. League size only determines whether the vectors are arrays in one task or distributed DataFrames.
"""

from __future__ import annotations

import math
import sys
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.groups import split_by_group_size
from tallyfold.operators.joins import lookup, repeated_lookup
from tallyfold.plans.league.model import filter_valid_matches, home_score
from tallyfold.sources.storage import ScratchStore, materialize, scratch_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRENGTHS_SCHEMA = (
    "league string, team string, match_count bigint, score double, strength double"
)
_MAX_NEWTON_STEPS = 500


def team_strengths(
    matches: DataFrame, tolerance: float = 1e-10, max_task_rows: int = 500_000
) -> DataFrame:
    """Return each team's match count, score and strength. Raises an error if the solver does not converge.

    Matches are aggregated per pairing first. A league with at most `max_task_rows` pairings is solved in a single task.
    """
    pairings = materialize(
        filter_valid_matches(matches)
        .groupBy("league", "home_team", "away_team")
        .agg(F.count("*").alias("games"), F.sum(home_score()).alias("score"))
    )

    def solve_in_memory(league_pairings: pd.DataFrame) -> pd.DataFrame:
        league = InMemoryLeague(league_pairings)
        solve(league, tolerance)
        return league.strengths()

    small_leagues, large_leagues = split_by_group_size(
        pairings, "league", max_task_rows
    )
    strengths = small_leagues.groupBy("league").applyInPandas(
        solve_in_memory, _STRENGTHS_SCHEMA
    )
    if large_leagues is None:
        return strengths
    with scratch_tables(matches.sparkSession) as checkpoint, ExitStack() as exit_stack:
        leagues = DistributedLeagues(large_leagues, checkpoint, exit_stack)
        solve(leagues, tolerance)
        return strengths.unionByName(materialize(leagues.strengths()))


def solve(league: InMemoryLeague | DistributedLeagues, tolerance: float) -> int:
    """Fit the log-strengths to within `tolerance` and return the number of passes over the pairings.

    Far from the solution, an inexact Newton step is sufficient. Near it, convergence is quadratic, so the CG tolerance
    is tightened to match.
    """
    passes, step_bound = 0, math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        cg_tolerance = min(max(step_bound**2, math.sqrt(tolerance)), 0.1)
        residual_sq = initial_residual_sq = league.start_step()
        beta, passes, pass_limit = (
            0.0,
            passes + 1,
            passes + 100 + 10 * league.team_count,
        )
        while (
            residual_sq > cg_tolerance**2 * initial_residual_sq and passes < pass_limit
        ):
            prev_residual_sq = residual_sq
            residual_sq = league.refine_step(beta)
            beta = residual_sq / prev_residual_sq
            passes = passes + 1
        step_bound = 2 * league.longest_move()
        if passes == pass_limit or not math.isfinite(residual_sq + step_bound):
            break
        league.take_step(math.log1p(step_bound) / step_bound if step_bound else 1.0)
        if step_bound * max(step_bound, cg_tolerance) <= tolerance:
            return passes
    raise ArithmeticError(f"team strengths did not converge in {passes} passes")


class InMemoryLeague:
    """Solver state for one league in NumPy arrays. Memory use is linear in the number of pairings."""

    def __init__(self, pairings: pd.DataFrame):
        codes, self._teams = pd.factorize(
            pd.concat([pairings["home_team"], pairings["away_team"]])
        )
        self._home, self._away = np.split(codes, 2)
        self._games = pairings["games"].to_numpy(float)
        self._score = pairings["score"].to_numpy()
        self._name, self.team_count = pairings["league"].iloc[0], len(self._teams)
        self._level = np.zeros(self.team_count)

    def start_step(self) -> float:
        """Compute the gradient and Hessian, reset the step to 0 and return the squared preconditioned residual norm."""
        log_odds = self._level[self._home] - self._level[self._away]
        p_win, p_loss, prior_win, prior_loss = (
            np.exp(-np.logaddexp(0, -x))
            for x in (log_odds, -log_odds, self._level, -self._level)
        )
        score_residual = self._score * p_loss - (self._games - self._score) * p_win
        self._stiffness, self._anchor = (
            self._games * p_win * p_loss,
            prior_win * prior_loss,
        )
        self._diagonal = self._per_team(self._stiffness, self._stiffness) + self._anchor
        self._residual = (
            self._per_team(score_residual, -score_residual) + 0.5 - prior_win
        )
        self._step, self._direction = np.zeros((2, self.team_count))
        return self._size()

    def refine_step(self, beta: float) -> float:
        """Run one CG iteration, weighting the previous direction by `beta`; return the new squared residual norm."""
        self._direction = direction = (
            self._residual / self._diagonal + beta * self._direction
        )
        weighted_diff = self._stiffness * (
            direction[self._home] - direction[self._away]
        )
        hessian_product = (
            self._per_team(weighted_diff, -weighted_diff) + self._anchor * direction
        )
        alpha = self._size() / (direction @ hessian_product)
        self._step += alpha * direction
        self._residual -= alpha * hessian_product
        return self._size()

    def longest_move(self) -> float:
        return np.abs(self._step).max()

    def take_step(self, damping: float) -> None:
        self._level += damping * self._step

    def strengths(self) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "league": self._name,
                "team": self._teams,
                "match_count": self._per_team(self._games, self._games).astype("int64"),
                "score": self._per_team(self._score, self._games - self._score),
                "strength": np.exp(self._level),
            }
        )

    def _size(self) -> float:
        return self._residual @ (self._residual / self._diagonal)

    def _per_team(self, home_values: np.ndarray, away_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._home, home_values, self.team_count) + np.bincount(
            self._away, away_values, self.team_count
        )


class DistributedLeagues:
    """DataFrame version of `InMemoryLeague`. Pairings are shuffled once per Newton step, not per CG iteration."""

    def __init__(
        self, pairings: DataFrame, checkpoint: ScratchStore, placed: ExitStack
    ):
        home_key, away_key = (
            F.struct("league", F.col(name).alias("team"))
            for name in ("home_team", "away_team")
        )
        both_sides = F.stack(
            F.lit(2),
            home_key,
            away_key,
            "score",
            away_key,
            home_key,
            F.col("games") - F.col("score"),
        )
        self._games = checkpoint(
            pairings.select(both_sides.alias("side", "opponent", "score"), "games")
        )
        totals = self._games.groupBy("side").agg(
            F.sum("games").alias("match_count"), F.sum("score").alias("score")
        )
        self._teams = checkpoint(totals.withColumn("level", F.lit(0.0)), slot="teams")
        self._keep, self._placed, self.team_count = (
            checkpoint,
            placed,
            self._teams.count(),
        )

    def start_step(self) -> float:
        log_strengths = self._teams.select("side", "level")
        log_strength = F.col("level")
        rated_games = lookup(
            self._games, log_strengths.toDF("opponent", "opponent_level"), "opponent"
        )
        log_odds = log_strength - F.col("opponent_level")
        p_win, p_loss, prior_win, prior_loss = (
            1 / (1 + F.exp(-x))
            for x in (log_odds, -log_odds, log_strength, -log_strength)
        )
        edges = lookup(
            rated_games, log_strengths, "side", key_source=self._games
        ).select(
            "side",
            "opponent",
            (F.col("games") * p_win * p_loss).alias("stiffness"),
            (F.col("score") * p_loss - (F.col("games") - F.col("score")) * p_win).alias(
                "surplus"
            ),
        )
        self._placed.close()
        edges = self._keep(edges, slot="links")
        self._with_links = self._placed.enter_context(
            repeated_lookup(edges.drop("surplus"), "opponent", log_strengths)
        )

        edge_sums = edges.groupBy("side").agg(
            F.sum("stiffness").alias("diagonal"), F.sum("surplus").alias("residual")
        )
        regularized_cols = {
            "diagonal": F.col("diagonal") + prior_win * prior_loss,
            "residual": F.col("residual") + 0.5 - prior_win,
        }
        teams = self._teams.select("side", "match_count", "score", "level").join(
            edge_sums, "side"
        )
        self._teams = self._keep(
            teams.withColumns(
                {**regularized_cols, "step": F.lit(0.0), "direction": F.lit(0.0)}
            ),
            "teams",
        )
        return self._teams.agg(_scaled_product("residual", "residual")).first()[0]

    def refine_step(self, beta: float) -> float:
        direction, diagonal, hessian_product = map(
            F.col, ("direction", "diagonal", "image")
        )
        teams = self._teams.withColumn(
            "direction", F.col("residual") / diagonal + beta * direction
        )
        edges_by_team = self._with_links(
            teams.select(F.col("side").alias("opponent"), "direction")
        ).groupBy("side")
        teams = teams.join(
            edges_by_team.agg(F.sum(F.col("stiffness") * direction).alias("pull")),
            "side",
        )
        teams = self._keep(
            teams.withColumn("image", diagonal * direction - F.col("pull")).drop(
                "pull"
            ),
            "teams",
        )

        inner_products = (
            _scaled_product(*pair)
            for pair in (["residual"] * 2, ["residual", "image"], ["image"] * 2)
        )
        curvature, residual_sq, cross_term, hessian_product_sq = teams.agg(
            F.sum(direction * hessian_product), *inner_products
        ).first()
        alpha = residual_sq / curvature
        updates = {
            "step": F.col("step") + alpha * direction,
            "residual": F.col("residual") - alpha * hessian_product,
        }
        self._teams = teams.withColumns(updates)
        return residual_sq - 2 * alpha * cross_term + alpha**2 * hessian_product_sq

    def longest_move(self) -> float:
        return self._teams.agg(F.max(F.abs("step"))).first()[0]

    def take_step(self, damping: float) -> None:
        self._teams = self._teams.withColumn(
            "level", F.col("level") + damping * F.col("step")
        )

    def strengths(self) -> DataFrame:
        return self._teams.select(
            "side.*", "match_count", "score", F.exp("level").alias("strength")
        )


def _scaled_product(left_col: str, right_col: str) -> Column:
    return F.sum(F.col(left_col) * F.col(right_col) / F.col("diagonal"))
