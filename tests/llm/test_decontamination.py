import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyfold.llm.decontamination import MatchConfig, drop_leaks, find_leaks
from tallyfold.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    random_text,
    values,
    with_clashing_columns,
    words,
)
from tests.support import make_df

ITEMS = "item_id bigint, text string"


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def brute_force_matches(text, items):
    """Return {item_id: similarity} for the benchmark items that match a window of `text`."""
    doc_freq = Counter(shingle for item in items for shingle in shingles(item))
    tokens = text.lower().replace(",", "").split()
    similarities = {}
    for item_id, item in enumerate(items):
        weights = {
            shingle: round(1000 * math.log1p(len(items) / doc_freq[shingle]))
            for shingle in shingles(item)
        }
        if weights.keys() & shingles(tokens):
            windows = (shingles(tokens[i : i + len(item)]) for i in range(len(tokens)))
            similarities[item_id] = max(
                sum(weights.get(s, 0) for s in window) for window in windows
            ) / sum(weights.values())
    return {
        item_id: similarity
        for item_id, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(100)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for _ in range(2000)
    )
    probes = [rng.choice(indexed) ^ mask for mask in flip_masks]
    assert HammingIndex(np.array(indexed, np.uint64), radius).near(
        np.array(probes, np.uint64)
    ) == {
        (i, j)
        for i, probe in enumerate(probes)
        for j, candidate in enumerate(indexed)
        if (probe ^ candidate).bit_count() <= radius
    }


@pytest.mark.parametrize("size", [7, 5000])
def test_window_fingerprint_is_weighted_majority_of_word_hashes(size):
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**64, size=8000, dtype=np.uint64)
    lengths = rng.integers(1, 12, 8000)
    fingerprints = window_fingerprints(hashes, lengths, [size, 9000])
    assert (len(fingerprints[size]), len(fingerprints[9000])) == (8001 - size, 0)
    for start in (0, 2047, 2048, 8000 - size):
        window = list(
            zip(
                hashes[start : start + size].tolist(),
                lengths[start : start + size].clip(max=8).tolist(),
            )
        )
        votes = [
            sum(
                weight if word_hash >> bit & 1 else -weight
                for word_hash, weight in window
            )
            for bit in range(64)
        ]
        assert fingerprints[size][start] == sum(
            1 << bit for bit in range(64) if votes[bit] > 0
        )


@pytest.mark.parametrize("words_per_index", [2**19, 600])
def test_finds_injected_items_with_exact_similarity(spark, words_per_index):
    rng = random.Random(1)
    prompt = words(rng, 30)
    items = [words(rng, size) for size in range(5, 120, 7)] + [
        prompt + words(rng, 6) for _ in range(12)
    ]
    passages = [" ".join(item) for item in items] + [
        ", ".join(items[4]).upper(),
        " ".join(prompt),
    ]
    passages += [" ".join([*item[:20], "changed", *item[21:]]) for item in items[7:17]]
    passages += [" ".join(item[: len(item) // 2]) for item in items[2:9]] + [
        " ".join(items[3] + items[9][::-1])
    ]
    texts = [
        f"{random_text(rng, n % 3 * 9)} {passage} {random_text(rng, n % 2 * 9)}"
        for n, passage in enumerate(passages)
    ]

    benchmark = [*enumerate(map(" ".join, items))] * 2 + [
        (90, None),
        (91, ""),
        (92, "only four words here"),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [*texts, "only four words here"]), "leaks found item"
    )
    leaks_df = find_leaks(
        docs,
        make_df(spark, ITEMS, benchmark),
        MatchConfig(words_per_index=words_per_index),
    )
    actual = [
        {leak.item_id: leak.similarity for leak in leaks}
        for leaks in values(leaks_df, "leaks")
    ]
    assert actual == [*(brute_force_matches(text, items) for text in texts), {}]
    assert leaks_df.columns == docs.columns


def test_finds_partial_copies_at_or_above_threshold(spark):
    rng = random.Random(3)
    items = [words(rng, size) for size in range(24, 100, 5)] + [words(rng, 9) * 4]
    # Generate synthetic partial copies on both sides of the similarity threshold.
    passages = []
    for item in items:
        max_missing = (len(item) - 4) // 5
        for missing in (max_missing, max_missing + 1):
            replaced = item[:9] + words(rng, missing - 4) + item[5 + missing :]
            passages += [
                item[:-missing],
                item[missing:],
                replaced,
                item[12:] + item[:12],
                item[:9] + ["added"] + item[9:],
            ]
    texts = [
        f"{random_text(rng, 30)} {' '.join(passage)} {random_text(rng, 30)}"
        for passage in passages
    ]

    leaks_df = find_leaks(
        make_corpus(spark, texts),
        make_df(spark, ITEMS, enumerate(map(" ".join, items))),
    )
    actual = [
        {leak.item_id: leak.similarity for leak in leaks}
        for leaks in values(leaks_df, "leaks")
    ]
    assert actual == [brute_force_matches(text, items) for text in texts]
    assert {0: 0.8} in actual and {} in actual


def test_matches_text_shorter_than_benchmark_item(spark):
    item = words(random.Random(4), 40)
    parts = [item[:-1], item[1:], item[:33], item[:32], item[32:], item[:4]]
    docs = make_corpus(spark, map(" ".join, parts)).coalesce(1)
    benchmark = make_df(spark, ITEMS, [(7, " ".join(item))])
    expected = [[(7, 35 / 36, 0)], [(7, 35 / 36, 0)], [(7, 29 / 36, 0)], [], [], []]
    assert values(find_leaks(docs, benchmark), "leaks") == expected
    assert values(drop_leaks(docs, benchmark), "doc_id") == [3, 4, 5]


def test_scans_full_text_without_crossing_document_boundaries(spark):
    item = words(random.Random(2), 32)
    long_text = "filler " * 100_000 + " ".join(item * 2)
    docs = make_corpus(
        spark, [" ".join(item[:16]), " ".join(item[16:]), long_text, *EDGE_CASE_TEXTS]
    ).coalesce(1)
    benchmark = make_df(spark, ITEMS, [(None, " ".join(item))])
    assert values(find_leaks(docs, benchmark), "leaks") == [
        [],
        [],
        [(None, 1.0, 100_000)],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    clean_df = drop_leaks(docs, benchmark)
    assert values(clean_df, "doc_id") == [0, 1, *range(3, 3 + len(EDGE_CASE_TEXTS))]
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )


def test_empty_tables(spark):
    assert values(
        find_leaks(make_corpus(spark, ["a b c d e"]), make_df(spark, ITEMS, [])),
        "leaks",
    ) == [[]]
    assert (
        find_leaks(
            make_corpus(spark, []), make_df(spark, ITEMS, [(1, "a b c d e")])
        ).collect()
        == []
    )
