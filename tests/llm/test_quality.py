"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.quality import _extract_features, fit_quality_model, score_quality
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

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_mixed_quality_texts(rng, count):
    """Generate alternating clean and corrupted texts."""
    corruptions = [
        " | ".join,
        lambda tokens: " ".join(tokens[:2] * 30),
        lambda tokens: "!! ".join(tokens).upper(),
    ]
    return [
        rng.choice(corruptions)(words(rng, 60)) if n % 2 else random_text(rng, 60)
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 0),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, make_mixed_quality_texts(random.Random(1), 200)),
        "label quality",
    )
    return fit_quality_model(
        docs.union(docs), make_df(spark, LABELS_SCHEMA, labels), max_examples=150
    )


def test_training_sample_respects_max_examples(model):
    assert 149 <= len(model.vectors) <= 150


def test_classifies_unseen_clean_and_corrupted_texts(spark, model):
    rng = random.Random(2)
    texts = [
        *make_mixed_quality_texts(rng, 40),
        random_text(rng, 200) + " | ".join(words(rng, 20_000)),
    ]
    scored = score_quality(
        with_clashing_columns(make_corpus(spark, texts), "score predicted"), model
    )
    assert values(scored, "predicted") == [1, 0] * 20 + [0]
    assert get_physical_plan(scored).count(
        "per_text"
    ) == 1 and "Exchange" not in get_physical_plan(scored)


def test_scores_match_weighted_knn_vote(spark, model):
    def compute_knn_score(text):
        latent = _extract_features([text or ""])[0] @ model.projection
        cosines = model.vectors @ latent / (np.linalg.norm(latent) or 1)
        nearest = [i for i in np.argsort(-cosines)[:90] if cosines[i] > 1e-9]
        return (
            np.average(model.labels[nearest], weights=cosines[nearest])
            if nearest
            else model.prior
        )

    texts = [*make_mixed_quality_texts(random.Random(3), 10), *EDGE_CASE_TEXTS]
    scores = values(
        score_quality(make_corpus(spark, texts), model, neighbours=90), "score"
    )
    assert scores[:10] == pytest.approx(
        [compute_knn_score(text) for text in texts[:10]], abs=1e-6
    )
    assert scores[10:12] == pytest.approx([model.prior] * 2) and all(
        0 <= score <= 1 for score in scores
    )


def test_vote_includes_all_tied_neighbours(spark):
    docs = make_corpus(spark, ["the same text"] * 4)
    model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert values(score_quality(docs, model, neighbours=1), "score") == [0.25] * 4


def test_held_out_accuracy(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    by_label = (
        scored.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(quality = predicted)")))
    )
    assert [recall >= 0.9 for _, recall in by_label.collect()] == [True, True]


def test_empty_tables(spark):
    model = fit_quality_model(make_corpus(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert values(score_quality(make_corpus(spark, ["a", None]), model), "score") == [
        0.5,
        0.5,
    ]
    assert score_quality(make_corpus(spark, []), model).collect() == []
