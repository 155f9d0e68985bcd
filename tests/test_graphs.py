"""Compare the market basket, graph and rating analyses with brute-force implementations."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.operators import baskets
from tallyfold.operators.components import connected_components
from tallyfold.operators.pagerank import pagerank
from tallyfold.plans.league import queries as league
from tallyfold.plans.league.elo import (
    assign_connected_components,
    elo_ratings,
    split_date_ranges,
)
from tallyfold.plans.league.strengths import InMemoryLeague, solve, team_strengths
from tallyfold.plans.retail import queries as retail
from tallyfold.sources.schemas import CUSTOMERS, ITEMS, MATCHES, PRODUCTS
from tallyfold.sources.storage import materialize
from tests import brute_force
from tests.datasets import read_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    make_df,
    session_settings,
)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(1).sample(range(1000), 120)
    edges = [
        *itertools.pairwise(chain),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    expected = [(node, min(chain)) for node in chain if node != min(chain)] + [
        (2001, 2000)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "node bigint, other bigint", edges)),
        expected,
    )


def test_households(spark, messy_dir):
    customers_by_key = defaultdict(set)
    for customer_id, _, _, email, _, street, _, _, zipcode in read_rows(
        messy_dir, CUSTOMERS
    ):
        email, street, zipcode = (
            (text or "").strip(" ").lower() for text in (email, street, zipcode)
        )
        for match_key in (
            customer_id,
            email or customer_id,
            (street, zipcode) if street and zipcode else customer_id,
        ):
            customers_by_key[match_key].add(customer_id)
    households = brute_force.components(customers_by_key.values())
    assert {-1, -2, -3} in households
    expected = [
        (member, min(household), len(household))
        for household in households
        for member in household
    ]
    assert_rows_equal(retail.households(spark, messy_dir), expected)


def test_wide_baskets_are_not_truncated(spark):
    rng = random.Random(2)
    sizes = [*rng.choices([1, 2, 3, 4], k=60), 6, 9, 14, 14, 25, 40]
    rows = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(45), size)
    ]
    rows += [
        (basket, item)
        for basket in range(800, 803)
        for item in range(44, 50 + basket % 2)
    ]
    rows += [(810, 49), (810, 50), (811, 49), (811, 50)]
    rows += [(None, 1), (1, None), *[(900, 77)] * 9, *rows[:20]]
    expected = brute_force.group_baskets(rows)

    all_baskets = baskets.build_baskets(
        make_df(spark, "basket bigint, item bigint", rows), "basket", "item", width=4
    )
    pruned_baskets = baskets.build_baskets(
        make_df(spark, "basket bigint, item bigint", rows),
        "basket",
        "item",
        width=4,
        min_rows=3,
    )
    assert all_baskets.total == pruned_baskets.total == len(expected)
    assert_rows_equal(
        baskets.frequent_pairs(pruned_baskets, 3),
        [
            (*pair, count)
            for pair, count in brute_force.pair_counts(expected).items()
            if count >= 3
        ],
    )
    assert_rows_equal(
        baskets.partner_counts(all_baskets, baskets.narrow_cooccurrences(all_baskets)),
        [(item, degree) for item, degree, _ in brute_force.centrality(expected)],
    )


def test_identical_large_baskets_are_not_expanded_into_pairs(spark):
    materialized_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    basket_items = spark.range(40_000).select(
        (F.col("id") % 2).alias("basket"), F.expr("id div 2").alias("item")
    )
    all_baskets = baskets.build_baskets(
        basket_items, "basket", "item", store=materialize_and_count
    )
    counts = baskets.partner_counts(
        all_baskets, baskets.narrow_cooccurrences(all_baskets)
    )
    assert_rows_equal(counts.groupBy("partners").count(), [(19_999, 20_000)])
    assert baskets.frequent_pairs(all_baskets, 3).isEmpty()
    assert max(materialized_counts) == 40_000


def test_pagerank_raises_instead_of_looping_on_nan_weights(spark):
    edges = make_df(
        spark,
        "node bigint, target bigint, weight double",
        [(1, 2, float("nan")), (2, 1, float("nan"))],
    )
    with pytest.raises(ArithmeticError):
        pagerank(edges)


def test_product_centrality_with_large_order(spark, messy_dir):
    orders = brute_force.group_baskets(row[1:3] for row in read_rows(messy_dir, ITEMS))
    assert_rows_equal(
        retail.product_centrality(spark, messy_dir),
        brute_force.centrality(orders),
        tolerance=1e-8,
    )


def test_pagerank_converges_on_a_slowly_mixing_graph_without_broadcasts(spark):
    pairs = [*itertools.pairwise(range(12)), (20, 21), (20, 22), (20, 23)]
    edges = make_df(
        spark,
        "node bigint, target bigint, weight bigint",
        [(*edge, 1) for pair in pairs for edge in (pair, pair[::-1])],
    )
    expected = [
        (node, score)
        for node, _, score in brute_force.centrality([set(pair) for pair in pairs])
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(pagerank(edges), expected, tolerance=1e-8)


def test_category_itemsets(spark, messy_dir):
    category_by_product = {row[0]: row[1] for row in read_rows(messy_dir, PRODUCTS)}
    orders = brute_force.group_baskets(
        (row[1], category_by_product.get(row[2])) for row in read_rows(messy_dir, ITEMS)
    )
    expected, frequent_itemsets = [], [()]
    while frequent_itemsets:
        counts = Counter(
            (*itemset, item)
            for itemset in frequent_itemsets
            for order in orders
            if order.issuperset(itemset)
            for item in order
            if not itemset or item > itemset[-1]
        )
        frequent_itemsets = [
            ids
            for ids, count in counts.items()
            if count >= 5 and count * 500 >= len(orders)
        ]
        expected += [
            (",".join(map(str, ids)), len(ids), counts[ids], counts[ids] / len(orders))
            for ids in frequent_itemsets
        ]
    assert max(size for _, size, _, _ in expected) >= 3
    assert_rows_equal(retail.category_itemsets(spark, messy_dir), expected)


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_elo_ratings_are_independent_of_arrow_batch_size(spark, messy_dir, batch_rows):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_rows_equal(
            league.elo_ratings(spark, messy_dir),
            brute_force.elo(read_rows(messy_dir, MATCHES)),
        )


def test_team_strengths(spark, messy_dir):
    assert_rows_equal(
        league.team_strengths(spark, messy_dir),
        brute_force.strengths(read_rows(messy_dir, MATCHES)),
    )


@pytest.fixture
def two_leagues():
    rng = random.Random(3)
    matchups = [("large", *pair) for pair in itertools.permutations("ABC", 2)] * 2 + [
        ("small", "A", "B")
    ]
    return [
        (
            league_name,
            "D1",
            2000,
            dt.date(2000, 8, rng.randrange(1, 4)),
            home,
            away,
            0,
            0,
            rng.choice("HHDA"),
        )
        for league_name, home, away in matchups
    ]


def test_elo_ratings_of_a_league_too_large_for_one_task(spark, two_leagues):
    assert_rows_equal(
        elo_ratings(make_df(spark, MATCHES, two_leagues), max_task_rows=2),
        brute_force.elo(two_leagues),
    )


def test_elo_ratings_partition_large_league_by_connected_component(spark, monkeypatch):
    rows = [
        (
            "large",
            "D1",
            2000,
            dt.date(2000, 8, day),
            f"{home}{group}",
            f"{away}{group}",
            0,
            0,
            "HDA"[group * day % 3],
        )
        for group in range(5)
        for day, (home, away) in enumerate(["AB", "CD", "BC"], 1)
    ]
    matches = make_df(spark, MATCHES, rows)
    assert_rows_equal(
        assign_connected_components(matches).groupBy("circuit").count().select("count"),
        [(3,)] * 5,
    )
    monkeypatch.delattr("tallyfold.plans.league.elo._rate_by_stretches")
    assert_rows_equal(elo_ratings(matches, max_task_rows=3), brute_force.elo(rows))


def test_elo_ratings_split_long_history_into_date_ranges(spark, data_root):
    rows = read_rows(f"{data_root}/sf0.001", MATCHES)
    max_league_rows = max(Counter(row[0] for row in rows).values())
    assert_rows_equal(
        elo_ratings(make_df(spark, MATCHES, rows), max_task_rows=max_league_rows // 3),
        brute_force.elo(rows),
    )
    assert split_date_ranges([(9, 1), (1, 2), (2, 2), (3, 7), (5, 1)], max_rows=4) == [
        (1, 2, 4),
        (3, 3, 7),
        (5, 9, 2),
    ]


@pytest.mark.parametrize("copies", [1, 100])
def test_strength_solver_converges_quickly_regardless_of_match_count(
    sample_dir, copies
):
    matches = pd.DataFrame(read_rows(sample_dir, MATCHES), columns=MATCHES.schema.names)
    matches = matches.assign(
        games=copies, score=matches.result_code.map({"H": 1, "D": 0.5, "A": 0}) * copies
    )
    valid_matches = matches[
        matches.score.notna() & (matches.home_team != matches.away_team)
    ]
    pairings = valid_matches.groupby(
        ["league", "home_team", "away_team"], as_index=False
    )[["games", "score"]].sum()
    for _, rows in pairings.groupby("league"):
        model = InMemoryLeague(rows)
        assert solve(model, 1e-10) < 100
        teams = model.strengths().set_index("team")
        expected = teams.strength / (teams.strength + 1)
        for team_col, opponent_col in (
            ("home_team", "away_team"),
            ("away_team", "home_team"),
        ):
            odds = rows[opponent_col].map(teams.strength) / rows[team_col].map(
                teams.strength
            )
            expected = expected.add(
                (rows.games / (1 + odds)).groupby(rows[team_col]).sum(), fill_value=0
            )
        assert (expected / (teams.score + 0.5) - 1).abs().max() < 1e-10
    with pytest.raises(ArithmeticError):
        solve(InMemoryLeague(rows.assign(score=float("nan"))), 1e-10)


def test_strengths_of_a_league_too_large_for_one_task(spark, two_leagues):
    result = team_strengths(make_df(spark, MATCHES, two_leagues), max_task_rows=2)
    assert_rows_equal(result, brute_force.strengths(two_leagues), tolerance=1e-8)
