"""Document quality scoring with a k-nearest neighbours (k-NN) classifier.

Features are word counts, character shape trigrams and word trigram repetition. Latent semantic analysis (LSA), fitted
on the labelled texts, reduces them to a low-dimensional vector. The labelled vectors are broadcast, each document is
compared with all of them in blocks, and its score is the similarity-weighted mean label of its nearest neighbours.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text import (
    encode_characters,
    map_texts,
    hash_alphanumeric_words,
    count_hashed_ngrams,
    hash_ngrams,
)

_WORD_BITS = _SHAPE_BITS = 9
_RECURRENCE_LEVELS = 8
_NUM_FEATURES = 2**_WORD_BITS + 2**_SHAPE_BITS + _RECURRENCE_LEVELS
_EXAMPLES_PER_BLOCK = 2048


class QualityModel(NamedTuple):
    """The LSA projection matrix, the training examples' unit vectors and labels, and the prior probability of label 1."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6000, dimensions: int = 48
) -> QualityModel:
    """Fit a quality model on `docs` (doc_id, text) and `labels` (doc_id, quality), where quality is 0 or 1.

    At most `max_examples` labelled ids are sampled by hash, which bounds both the model size and the data collected to
    the driver (about 4 kB per example). Null ids and labels are skipped. An id with multiple labels uses their mean, and
    an id with multiple texts uses the lexicographically greatest.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    encoded_features = map_texts(
        "text",
        "binary",
        lambda: lambda texts: [row.tobytes() for row in _extract_features(texts)],
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(encoded_features, "label")
        .collect()
    )
    examples.sort()
    features = np.frombuffer(b"".join(row for row, _ in examples), np.float32).reshape(
        -1, _NUM_FEATURES
    )
    targets = np.array([label for _, label in examples])

    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    _, eigenvectors = np.linalg.eigh((features.T @ features) * np.outer(idf, idf))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
    )
    return QualityModel(
        projection,
        _normalize_rows(features @ projection),
        targets,
        float(targets.mean()) if examples else 0.5,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, text_col: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and a `predicted` label that is 1 if the score is at least 0.5.

    Uses the `neighbours` nearest examples, including ties at the cutoff and excluding any without positive similarity.
    Null text is treated as empty. A text with no similar examples gets the prior, which is 0.5 if there was no labelled
    data. All rows are preserved, including duplicates, and empty input gives empty output. Existing `score` and
    `predicted` columns are replaced. Does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: list[str]) -> np.ndarray:
        projection, vectors, labels, prior = broadcast_model.value
        if not len(labels):
            return np.full(len(texts), prior)
        query_vectors = _normalize_rows(_extract_features(texts) @ projection)
        similarities = np.empty((len(texts), len(labels)))
        for start in range(0, len(labels), _EXAMPLES_PER_BLOCK):
            block = slice(start, start + _EXAMPLES_PER_BLOCK)
            similarities[:, block] = query_vectors @ vectors[block].T

        kth_idx = max(len(labels) - neighbours, 0)
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
        rows, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity - 1e-9, 1e-9)
        )
        weights = similarities[rows, neighbour_indices]
        total_weight, positive_weight = (
            np.bincount(rows, w, len(texts))
            for w in (weights, weights * labels[neighbour_indices])
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(texts), prior),
            where=total_weight > 0,
        ).round(9)

    scored = docs.withColumn(
        "score", map_texts(text_col, "double", lambda: score_batch)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _extract_features(texts: list[str]) -> np.ndarray:
    """Return square-root-scaled counts per text, with the word, shape and repetition feature groups weighted equally."""
    words, _, word_counts = hash_alphanumeric_words(texts)
    feature_groups = (
        count_hashed_ngrams(words, word_counts, [1], _WORD_BITS),
        count_hashed_ngrams(
            *encode_characters(texts, _character_shape), [3], _SHAPE_BITS
        ),
        _trigram_repetition_histogram(words, word_counts),
    )
    return np.hstack(
        [_normalize_rows(np.sqrt(counts)) for counts in feature_groups]
    ).astype(np.float32)


def _character_shape(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def _trigram_repetition_histogram(
    words: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Count each text's word trigram occurrences, bucketed by frequency within the text: 1, 2-3, 4-7 and so on."""
    text_indices = np.repeat(np.arange(len(word_counts), dtype=np.uint64), word_counts)
    trigram_keys = ((text_indices[2:] << 48) | (hash_ngrams(words, 3) >> 16))[
        text_indices[2:] == text_indices[:-2]
    ]
    unique_keys, counts = np.unique(trigram_keys, return_counts=True)
    buckets = np.minimum(np.log2(counts).astype(np.intp), _RECURRENCE_LEVELS - 1)
    flat_indices = (unique_keys >> 48).astype(np.intp) * _RECURRENCE_LEVELS + buckets
    return np.bincount(
        flat_indices, counts, len(word_counts) * _RECURRENCE_LEVELS
    ).reshape(-1, _RECURRENCE_LEVELS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
