import random

import pytest

from tallyfold.llm import jaccard_join as joins
from tallyfold.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    make_df,
    session_settings,
)


def brute_force_clusters(rows):
    """Yield (doc_id, class_id, n_links, class_size) for each (doc_id, text) row by comparing all pairs."""
    tokenized = [(text or "").casefold().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    neighbours = [
        {i for i, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingle_sets
    ]
    for members in brute_force.components(neighbours):
        class_id = min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )
        yield from (
            (rows[i][0], class_id, len(neighbours[i]) - 1, len(members))
            for i in members
        )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.random()}"
    return " ".join(edited)


def test_link_counts_and_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base = words(rng, 150)
    passage = random_text(rng, 60)
    chain = words(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)),
        *[" ".join(base).upper()] * 100,
        *(f"{passage} {random_text(rng, 15)}" for _ in range(40)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        *["too short", "Too  short", "too short too"],
    ]
    # Sharing 32 of 40 shingles exactly meets the Jaccard threshold; 31 falls below it.
    for _ in range(20):
        tokens = words(rng, 44)
        texts += [" ".join(tokens), " ".join(tokens[:36]), " ".join(tokens[9:])]
    rows = list(enumerate(texts))
    rows += [rows[20], (None, texts[21]), (None, "alone"), (5, "an id that is taken")]

    with session_settings(spark, LARGE_DATA_SETTINGS):
        result = jaccard_join(
            make_df(spark, "doc_id bigint, text string", rows),
            LSHForestConfig(texts_per_block=16),
        )
    assert_rows_equal(result, brute_force_clusters(rows))


def test_counts_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    visit_counts, original = [], joins._visits

    def count_visits(*args):
        visit_counts.append((df := original(*args)).count())
        return df

    monkeypatch.setattr(joins, "_visits", count_visits)
    page = random_text(random.Random(3), 100)
    docs = make_corpus(spark, [f"{page} {i % 3000}" for i in range(4000)])
    assert_rows_equal(jaccard_join(docs).drop("doc_id"), [(0, 3999, 4000)] * 4000)
    assert sum(visit_counts) == 0


def test_prefix_depth_adapts_to_link_similarities():
    config = LSHForestConfig()
    assert [
        config.depth_for(links) for links in ({0.95: 1}, {0.95: 9, 0.8: 1}, {0.8: 1})
    ] == [8, 7, 6]
    with pytest.raises(ValueError, match="trees"):
        LSHForestConfig(trees=2).depth_for({0.8: 1})


@pytest.mark.parametrize("most_broadcast_keys", [0, 100])
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", most_broadcast_keys)
    rng = random.Random(2)
    first, second, third = (random_text(rng, 80) for _ in range(3))
    expected = [
        (1, first + " end", "a"),
        (3, second, "a"),
        (3, third, None),
        (None, "no id", "a"),
        (7, None, "a"),
    ]
    duplicates = [
        (2, first, "a"),
        (None, first, "a"),
        (3, second, "b"),
        (8, "", "a"),
        expected[1],
        expected[3],
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, source string", duplicates + expected
    )
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(docs, "key row digest class_id")
    )
    assert_rows_equal(deduplicated_df, [(*row, *["extra"] * 4) for row in expected])


def test_empty_table(spark):
    assert jaccard_join(make_corpus(spark, [])).collect() == []
