"""Check season odds against an enumeration of all outcomes, and correlated peers against all pairwise correlations."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest

from tallyfold.plans.league import queries as league
from tallyfold.plans.league.odds import season_odds
from tallyfold.plans.stock import sql as stock_sql
from tallyfold.plans.stock.peers import correlated_peers
from tallyfold.sources.schemas import MATCHES, QUOTES
from tallyfold.sources.tables import read_table
from tests.support import assert_rows_equal, connect_duckdb, make_df, collect_rows

NEW_YEAR = dt.date(2018, 1, 1)
POINTS = {"H": (3, 0), "D": (1, 1), "A": (0, 3)}


def exact_probabilities(teams, played):
    """Return first-place and bottom-two probabilities by enumerating all remaining results and tie-break orders."""
    points_earned = [
        pair for home, away, code in played for pair in zip((home, away), POINTS[code])
    ]
    result_counts = Counter(points_earned)
    title_probs = Counter()
    relegation_probs = Counter()
    remaining = [
        pair
        for pair in itertools.permutations(teams, 2)
        if pair not in {match[:2] for match in played}
    ]
    weights = [
        {
            code: 1 + result_counts[h, home_points] + result_counts[a, away_points]
            for code, (home_points, away_points) in POINTS.items()
        }
        for h, a in remaining
    ]
    for codes in itertools.product(POINTS, repeat=len(remaining)):
        probability = math.prod(
            weight[code] / sum(weight.values()) for weight, code in zip(weights, codes)
        )
        final_points = Counter()
        for team, points in points_earned + [
            pair
            for match, code in zip(remaining, codes)
            for pair in zip(match, POINTS[code])
        ]:
            final_points[team] += points
        for tiebreak_order in itertools.permutations(teams):
            ranked = sorted(tiebreak_order, key=final_points.get)
            title_probs[ranked[-1]] += probability / math.factorial(len(teams))
            relegation_probs.update(
                dict.fromkeys(ranked[:2], probability / math.factorial(len(teams)))
            )
    return title_probs, relegation_probs


@pytest.mark.parametrize("games_per_task", [10**8, 10**4])
def test_season_odds_approximate_exact_probabilities(spark, games_per_task):
    played = [
        ("A", "B", "H"),
        ("A", "B", "H"),
        ("C", "D", "D"),
        ("B", "C", "A"),
        ("D", "A", "H"),
        ("B", "D", "H"),
    ]
    rows = [
        (dt.date(2017, 12, 31), *match)
        for match in [*played, ("Only at home", "A", "A"), ("A", "A", "H")]
    ]
    rows += [
        (NEW_YEAR, "C", "A", "H"),
        (None, "C", "B", "H"),
        (dt.date(2017, 9, 1), "D", "B", "?"),
    ]
    matches = make_df(
        spark,
        MATCHES,
        [("L", "D1", 2017, *matchup, 0, 0, code) for *matchup, code in rows],
    )
    odds = collect_rows(season_odds(matches, NEW_YEAR, games_per_task=games_per_task))

    title_probs, relegation_probs = exact_probabilities("ABCD", played)
    assert {team: points for _, team, points, _, _ in odds} == {
        "A": 6,
        "B": 3,
        "C": 4,
        "D": 4,
    }
    for _, team, _, title, relegation in odds:
        assert (title, relegation) == pytest.approx(
            (title_probs[team], relegation_probs[team]), abs=0.015
        )
    assert_rows_equal(
        season_odds(matches.repartition(3), NEW_YEAR, games_per_task=games_per_task),
        odds,
    )


def test_season_odds_sum_to_one_title_and_two_relegations_per_league(spark, sample_dir):
    totals = (
        league.season_odds(spark, sample_dir)
        .groupBy("league")
        .sum("title_chance", "relegation_chance")
    )
    assert {
        (round(title, 9), round(relegation, 9))
        for _, title, relegation in totals.collect()
    } == {(1, 2)}


@pytest.mark.parametrize("block_symbols", [1024, 3])
def test_peers_match_top_pairwise_correlations(spark, sample_dir, block_symbols):
    candidates = defaultdict(list)
    for symbol, *peer in (
        connect_duckdb(sample_dir)
        .sql(stock_sql.PAIR_CORRELATIONS)
        .order("correlation DESC")
        .fetchall()
    ):
        candidates[symbol].append(peer)
    expected = [
        (symbol, rank, *peer)
        for symbol, peers in candidates.items()
        for rank, peer in enumerate(peers[:5], 1)
    ]
    assert_rows_equal(
        correlated_peers(
            read_table(spark, sample_dir, QUOTES), block_symbols=block_symbols
        ),
        expected,
    )


def test_peers_require_min_overlapping_days_and_nonzero_return_variance(spark):
    close_prices = {
        "UP": [1, 2, 2, 4, 4],
        "DOWN": [2, 2, 4, 4, None],
        "STEADY": [1000, 1100, 1210, 1331, None],
        "SHORT": [None, None, 1, 3, 2],
    }
    rows = [
        (
            symbol,
            dt.date(2016, 1, day),
            None,
            None,
            None,
            price and float(price),
            None,
            None,
        )
        for symbol, prices in close_prices.items()
        for day, price in enumerate(prices, 1)
    ]
    peers = correlated_peers(make_df(spark, QUOTES, rows), min_days=3)
    assert_rows_equal(peers, [("UP", 1, "DOWN", 3, -1.0), ("DOWN", 1, "UP", 3, -1.0)])
