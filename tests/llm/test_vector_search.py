import math
import random

import numpy as np
import pytest

from tallyfold.llm import queries
from tallyfold.llm.vector_search import search_tile, top_inner_products
from tests.llm.support import get_physical_plan, with_clashing_columns
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(map(int.__mul__, query, candidate)), i)
            for i, candidate in candidate_rows
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize("largest, width", [(1, 5), (1, 70), (40, 64), (2**27, 40)])
def test_pruning_preserves_top_k_and_ties(largest, width):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (3000, width))
    ids = np.random.default_rng(2).permutation(3000)
    _, neighbor_ids, scores = search_tile(vectors[:70], ids[:70], vectors, ids, 5)
    products = vectors[:70] @ vectors.T
    np.fill_diagonal(products, -(2**62))
    top_indices = np.array([np.lexsort((ids, -row))[:5] for row in products])
    assert np.array_equal(neighbor_ids, ids[top_indices].ravel())
    assert np.array_equal(scores, np.take_along_axis(products, top_indices, 1).ravel())


def test_tiled_search_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) for _ in range(20)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)] + [
        rows[10],
        rows[11],
        (-10, []),
        (-20, [9, 9]),
    ]
    invalid_rows = [
        (None, [9] * 20),
        (2000, None),
        (2010, [9, None]),
        (2020, [2**40] * 20),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, rows + invalid_rows),
        "number score rank query_block",
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, block_values=20 * 40
    )
    assert_rows_equal(
        result_df, brute_force_top_k([row for row in rows if row[0] % 10 == 0], rows, 5)
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_floors_embeddings_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (2, [-0.001, 0.0]),
        (50, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
    ]
    make_df(spark, "vec_id bigint, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows_equal(
        queries.nearest_vectors(spark, str(tmp_path)),
        [(0, 1, 1, 255 * 128), (0, 2, 2, -256)],
    )


def test_empty_queries_or_candidates(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df).collect() == []
