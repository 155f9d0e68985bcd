"""Brute-force reference implementations of the iterative analyses."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def group_baskets(memberships: Iterable[tuple]) -> list[set]:
    baskets = defaultdict(set)
    for basket, item in memberships:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return list(baskets.values())


def pair_counts(baskets: list[set]) -> Counter:
    return Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )


def centrality(baskets: list[set]) -> list[tuple]:
    """Return (item, degree, PageRank) rows by solving the linear system directly."""
    pairs = pair_counts(baskets)
    index = {
        item: i for i, item in enumerate({item for pair in pairs for item in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in pairs.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(0),
        np.full(len(index), 0.15 / len(index)),
    )
    return [
        (item, int(np.count_nonzero(weights[i])), float(scores[i]))
        for item, i in index.items()
    ]


def components(groups: Iterable[set]) -> list[set]:
    """Merge overlapping groups into connected components."""
    merged = []
    for group in groups:
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def decided_games(matches: Iterable[tuple]) -> list[tuple]:
    """Return (date, home team, away team, home score) for each valid result. Teams are keyed by (league, name)."""
    scores = {"H": 1.0, "D": 0.5, "A": 0.0}
    return [
        (date, (league, home), (league, away), scores[code])
        for league, _, _, date, home, away, _, _, code in matches
        if home is not None and away is not None and home != away and code in scores
    ]


def elo(matches: Iterable[tuple]) -> list[tuple]:
    games = sorted(game for game in decided_games(matches) if game[0] is not None)
    rating = defaultdict(lambda: 1500.0)
    history = defaultdict(list)
    played = Counter()
    for _, daily_games in itertools.groupby(games, key=lambda game: game[0]):
        changes = defaultdict(float)
        for _, home, away, score in daily_games:
            gain = 20 * (score - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400)))
            changes[home] += gain
            changes[away] -= gain
            played.update([home, away])
        for team, change in changes.items():
            rating[team] += change
            history[team].append(rating[team])
    return [(*team, played[team], rating[team], max(history[team])) for team in played]


def strengths(matches: Iterable[tuple]) -> list[tuple]:
    """Return (league, team, matches, score, strength) rows, fitted by Newton's method with a dense matrix."""
    games = decided_games(matches)
    teams = sorted({team for _, home, away, _ in games for team in (home, away)})
    design = np.array(
        [
            [(team == home) - (team == away) for team in teams]
            for _, home, away, _ in games
        ],
        float,
    )
    scores = np.array([score for *_, score in games])
    augmented = np.vstack([design, np.eye(len(teams))])
    outcomes = np.append(scores, [0.5] * len(teams))
    log_strengths = np.zeros(len(teams))
    for _ in range(50):
        win_prob = 1 / (1 + np.exp(-augmented @ log_strengths))
        log_strengths += np.linalg.solve(
            augmented.T * (win_prob * (1 - win_prob)) @ augmented,
            augmented.T @ (outcomes - win_prob),
        )
    totals = (design > 0).T @ scores + (design < 0).T @ (1 - scores)
    return [
        (*team, int(count), float(total), float(strength))
        for team, count, total, strength in zip(
            teams, np.abs(design).sum(0), totals, np.exp(log_strengths)
        )
    ]
