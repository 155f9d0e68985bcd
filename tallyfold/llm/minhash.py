"""Word shingling, MinHash signatures for an LSH forest, and exact comparison of the texts in a tile (a pair of blocks).

A path is eight one-byte MinHash values packed into a long, with the first in the most significant byte. Two texts with
Jaccard similarity s therefore share a d-byte prefix in a given tree with probability at least s**d.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.llm.text import hash_words, map_texts, hash_ngrams

FULL_DEPTH = 8
TILE_RESULT_SCHEMA = "text_id long, root long, links long, by_percent map<long, long>"


def suffix_bits(depth: int) -> int:
    """Return the number of bits in a path after a prefix of `depth` values."""
    return 8 * (FULL_DEPTH - depth)


def signature(text_col: str, width: int, n_trees: int) -> Column:
    """Return a struct of each text's shingle count (`size`) and MinHash `paths`, one per tree."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=n_trees * FULL_DEPTH, dtype=np.uint32
        )
        | 1
    )

    def compute_signatures(texts: list[str]) -> list[tuple[int, np.ndarray]]:
        shingles = _hash_shingles(texts, width)
        sizes = np.array([len(text_shingles) for text_shingles in shingles])
        starts = np.cumsum(sizes) - sizes
        hashes = (np.concatenate(shingles) >> 32).astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        paths = (
            (hash_ngrams(minhashes.ravel(), 1) >> 24)
            .astype(np.uint8)
            .view(">i8")
            .astype(np.int64)
        )
        return list(zip(sizes, paths.reshape(-1, n_trees)))

    return map_texts(
        text_col, "struct<size: long, paths: array<long>>", lambda: compute_signatures
    )


def shingle_set(text_col: str, width: int) -> Column:
    """Return the 64-bit hashes of each text's distinct shingles as a binary column."""
    return map_texts(
        text_col,
        "binary",
        lambda: lambda texts: [
            np.unique(s).tobytes() for s in _hash_shingles(texts, width)
        ],
    )


def jaccard(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two `shingle_set` columns."""

    @F.udf("double", useArrow=True)
    def similarity(left: bytes, right: bytes) -> float:
        hashes = np.frombuffer(left + right, np.uint64)
        union_size = len(np.unique(hashes))
        return (len(hashes) - union_size) / union_size

    return similarity(left_col, right_col)


def compare_tile(tile: pa.Table, depths: range, threshold: float) -> pa.Table:
    """Verify the candidate pairs in a tile whose longest shared prefix across all trees has a length in `depths`.

    Each input row is a text in `block` to compare with the texts in `other_block`. The number of links can be quadratic,
    so they are aggregated within the task. The output has one row per linked text, with its linked row count and the
    smallest text_id in its component. The first row also holds the tile's histogram of links by integer percent similarity.
    """
    ids, copies, blocks, other_blocks = (
        tile[name].to_numpy() for name in ("text_id", "copies", "block", "other_block")
    )
    paths = (
        pc.list_flatten(tile["paths"]).to_numpy().view(np.uint64).reshape(len(ids), -1)
    )
    sizes = pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64) // 8
    vocabulary, codes = np.unique(
        np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    xor_upper_bound = 1 << suffix_bits(depths.start)
    xor_lower_bound = 1 << suffix_bits(depths.stop) if depths.stop <= FULL_DEPTH else 0

    shingle_mask = np.zeros(len(vocabulary), bool)
    roots, link_counts, by_percent = (
        ids.copy(),
        np.zeros(len(ids), np.int64),
        np.zeros(101, np.int64),
    )
    for i in range(len(ids)):
        candidates = np.flatnonzero((blocks == other_blocks[i]) & (ids > ids[i]))
        min_xor = (paths[candidates] ^ paths[i]).min(axis=1)
        candidates = candidates[
            (min_xor < xor_upper_bound) & (min_xor >= xor_lower_bound)
        ]
        if not len(candidates):
            continue
        shingle_mask[codes[i]] = True
        hits = shingle_mask[np.concatenate([codes[j] for j in candidates])]
        shingle_mask[codes[i]] = False
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        similarities = intersection_sizes / (
            sizes[i] + sizes[candidates] - intersection_sizes
        )

        matches = candidates[similarities >= threshold]
        link_counts[i] += copies[matches].sum()
        link_counts[matches] += copies[i]
        by_percent += np.bincount(
            (100 * similarities[similarities >= threshold]).astype(np.intp),
            minlength=101,
        )
        if (roots[matches] != roots[i]).any():
            roots_to_merge = np.append(roots[matches], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    linked = np.flatnonzero(link_counts)
    histogram = [
        (percent, by_percent[percent]) for percent in np.flatnonzero(by_percent)
    ]
    histogram_col = pa.array(
        [None if row else histogram for row in range(len(linked))],
        pa.map_(pa.int64(), pa.int64()),
    )
    return pa.table(
        {
            "text_id": ids[linked],
            "root": roots[linked],
            "links": link_counts[linked],
            "by_percent": histogram_col,
        }
    )


def _hash_shingles(texts: list[str], width: int) -> list[np.ndarray]:
    """Hash each text's shingles of `width` words. A shorter text is padded to form a single shingle."""
    words, _, counts = hash_words(texts, lambda character: not character.isspace())
    padding = np.maximum(width - counts, 0)
    hashes = hash_ngrams(
        np.insert(words, np.repeat(np.cumsum(counts), padding), 0), width
    )
    counts = counts + padding
    return [
        hashes[end - count : end - width + 1]
        for count, end in zip(counts, np.cumsum(counts))
    ]
