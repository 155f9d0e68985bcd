"""Detect benchmark contamination in documents.

Each benchmark item is indexed by its anchors: enough of its rarest word shingles that the remaining weight falls below
the threshold (prefix filtering). Any window that meets the threshold must therefore contain an anchor, whichever part
of the item is missing. Every document shingle is looked up in the anchor index, and all windows around a hit are scored
exactly against the item by weighted shingle overlap. The items are broadcast to avoid shuffling the documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.parsing import evaluate_once
from tallyfold.llm.text import map_texts, hash_alphanumeric_words, hash_ngrams
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import running_totals
from tallyfold.sources.storage import ScratchStore, materialize, scratch_tables

_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"


class MatchConfig(NamedTuple):
    """Leak detection settings: shingle size, similarity threshold and the limit on benchmark words per index."""

    shingle_words: int = 5
    threshold: float = 0.8
    words_per_index: int = 2**19


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
    output_col: str = "leaks",
) -> DataFrame:
    """Add a column to `docs` listing the `benchmark` items (item_id, text) found anywhere in each document.

    Each leak has an `item_id`, the highest `similarity` of any window, and that window's zero-based `first_word`
    offset; ties go to the earliest window. Similarity is the fraction of the item's shingles present in the window,
    weighted by inverse document frequency (IDF) across items so that shared prompts contribute little. Case and
    punctuation are ignored. A window has as many words as the item, or covers the whole text if that is shorter.

    Null and empty texts have no leaks. Items shorter than a shingle never match, and duplicate items count once. All
    rows are preserved, including duplicates. Either input may be empty, and an existing `output_col` is overwritten.
    A benchmark too large for one index is sharded, which requires one pass over the documents per shard and a join of
    the matches, but gives the same result.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        items = checkpoint(
            _compute_shingle_weights(benchmark, config.shingle_words, checkpoint)
        )
        total_words = items.agg(F.sum("words")).first()[0] or 0
        if total_words <= config.words_per_index:
            return docs.withColumn(
                output_col,
                evaluate_once(_match_benchmark_items(text_col, items, config)),
            )

        items = checkpoint(
            running_totals(items, ["item"], checkpoint, words_so_far=F.col("words"))
        )
        text_hash, match_dfs = F.sha2(text_col, 256), []
        for shard_start in range(1, total_words + 1, config.words_per_index):
            shard = items.filter(
                F.col("words_so_far").between(
                    shard_start, shard_start + config.words_per_index - 1
                )
            )
            matches = docs.select(
                text_hash.alias(output_col),
                evaluate_once(_match_benchmark_items(text_col, shard, config)).alias(
                    "found"
                ),
            )
            match_dfs.append(checkpoint(matches.filter(F.size("found") > 0).distinct()))
        merged_leaks = F.array_sort(F.flatten(F.collect_list("found")))
        temp_col = _temp_column_name()
        leaks = materialize(
            reduce(DataFrame.union, match_dfs)
            .groupBy(output_col)
            .agg(merged_leaks.alias(temp_col))
        )
    keyed_df = docs.withColumn(output_col, text_hash)
    joined_df = lookup(keyed_df, leaks, output_col, "left")
    return joined_df.withColumn(
        output_col, F.coalesce(temp_col, F.array().cast(_LEAKS_SCHEMA))
    ).select(keyed_df.columns)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    leaks_col = _temp_column_name()
    return (
        find_leaks(docs, benchmark, config, text_col, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _temp_column_name() -> str:
    return f"leaks_{uuid.uuid4().hex}"


def _compute_shingle_weights(
    benchmark: DataFrame, shingle_words: int, checkpoint: ScratchStore
) -> DataFrame:
    """Return each benchmark item's word count (`words`) and the IDF weights of its shingles (`weights`)."""

    def build_sketch(text: str) -> tuple | None:
        word_hashes, _, _ = hash_alphanumeric_words([text])
        if len(word_hashes) < shingle_words:
            return None
        return len(word_hashes), np.unique(
            hash_ngrams(word_hashes, shingle_words)
        ).view(np.int64)

    sketch_schema = "struct<words: long, shingles: array<long>>"
    sketches = map_texts(
        "text",
        sketch_schema,
        lambda: lambda texts: [build_sketch(text) for text in texts],
    )
    items = checkpoint(
        benchmark.select(
            F.col("item_id").cast("long"), evaluate_once(sketches).alias("sketch")
        )
        .filter(F.col("sketch").isNotNull())
        .distinct()
        .select(F.monotonically_increasing_id().alias("item"), "item_id", "sketch.*")
    )
    item_shingles = items.select("item", F.explode("shingles").alias("shingle"))
    # Use integer weights so that sums are exact regardless of summation order.
    idf = F.round(1000 * F.log1p(items.count() / F.count("*"))).cast("long")
    weights = (
        lookup(
            item_shingles,
            item_shingles.groupBy("shingle").agg(idf.alias("weight")),
            "shingle",
        )
        .groupBy("item")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weights"
            )
        )
    )
    return items.drop("shingles").join(weights, "item")


def _match_benchmark_items(
    text_col: str, items: DataFrame, config: MatchConfig
) -> Column:
    """Return a column listing the leaks of `items` in `text_col`. The caller must ensure the items fit in one index."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    def build_matcher() -> Callable[[list[str]], list]:
        anchor_index: dict[int, list[dict]] = {}
        for item in broadcast_items.value.to_pylist(maps_as_pydicts="strict"):
            item["total"] = sum(item["weights"].values())
            for anchor in _select_anchor_shingles(item, config.threshold):
                anchor_index.setdefault(anchor, []).append(item)
        anchors = np.array(sorted(anchor_index), np.int64)
        return lambda texts: (
            _find_leaks_in_batch(texts, anchor_index, anchors, config)
            if anchor_index
            else [[]] * len(texts)
        )

    return F.array_sort(map_texts(text_col, _LEAKS_SCHEMA, build_matcher))


def _select_anchor_shingles(item: dict, threshold: float) -> Iterator[int]:
    """Yield the item's shingles by descending weight until the remaining ones alone cannot meet the threshold."""
    remaining_weight = item["total"]
    for weight, shingle in sorted(
        ((weight, shingle) for shingle, weight in item["weights"].items()), reverse=True
    ):
        if remaining_weight / item["total"] < threshold:
            return
        remaining_weight -= weight
        yield shingle


def _find_leaks_in_batch(
    texts: list[str],
    anchor_index: dict[int, list[dict]],
    anchors: np.ndarray,
    config: MatchConfig,
) -> list[list[tuple]]:
    word_hashes, _, word_counts = hash_alphanumeric_words(texts)
    shingles = hash_ngrams(word_hashes, config.shingle_words).view(np.int64)
    is_anchor = (
        anchors.take(np.searchsorted(anchors, shingles), mode="clip") == shingles
    )
    offsets = np.cumsum(word_counts) - word_counts
    text_spans = map(
        slice, offsets, offsets + np.maximum(word_counts - config.shingle_words + 1, 0)
    )
    return [
        _find_leaks_near_anchors(
            np.flatnonzero(is_anchor[span]), shingles[span], anchor_index, config
        )
        for span in text_spans
    ]


def _find_leaks_near_anchors(
    anchor_positions: np.ndarray,
    shingles: np.ndarray,
    anchor_index: dict[int, list[dict]],
    config: MatchConfig,
) -> list[tuple]:
    """Return the leaks in one text by scoring the windows of `shingles` around `anchor_positions`."""
    candidates: dict[int, tuple[dict, list[list[int]]]] = {}
    for pos, anchor in zip(
        anchor_positions.tolist(), shingles[anchor_positions].tolist()
    ):
        for item in anchor_index[anchor]:
            radius = item["words"] - config.shingle_words
            _, regions = candidates.setdefault(item["item"], (item, []))
            # Merge overlapping regions to avoid scanning any part of the text twice for the same item.
            if regions and pos - radius <= regions[-1][1]:
                regions[-1][1] = pos + radius + 1
            else:
                regions.append([max(pos - radius, 0), pos + radius + 1])

    leaks = []
    for item, regions in candidates.values():
        window_size = item["words"] - config.shingle_words + 1
        max_weight = 0
        first_word = 0
        for start, stop in regions:
            for window_end, weight in enumerate(
                _sliding_window_weights(
                    shingles[start:stop].tolist(), item["weights"], window_size
                ),
                start,
            ):
                if weight > max_weight:
                    max_weight = weight
                    first_word = max(window_end - window_size + 1, 0)
        if max_weight / item["total"] >= config.threshold:
            leaks.append((item["item_id"], max_weight / item["total"], first_word))
    return leaks


def _sliding_window_weights(
    shingles: list[int], weights: dict[int, int], window_size: int
) -> Iterator[int]:
    """Yield the total weight of the distinct shingles in the sliding window ending at each position."""
    window_weight, last_seen = 0, {}
    for pos, shingle in enumerate(shingles):
        if (
            pos >= window_size
            and last_seen.get(evicted := shingles[pos - window_size])
            == pos - window_size
        ):
            window_weight -= weights[evicted]
            del last_seen[evicted]
        if shingle in weights:
            if shingle not in last_seen:
                window_weight += weights[shingle]
            last_seen[shingle] = pos
        yield window_weight
