import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus,
    get_physical_plan,
    random_text,
    values,
    with_clashing_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = [(random_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(40)]
    return [*rows, (None, "it"), ("123", "pt"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, examples), examples_per_language=30
    )


def test_classifies_related_languages_within_their_family(model):
    assert [family.options for family in model.families.options] == [
        ["de", "en"],
        ["es", "fr"],
    ]
    assert len(model.weights) == 3


def test_model_is_invariant_to_row_order_and_duplicates(spark, examples, model):
    refitted = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, examples[::-1] + examples[:1] * 100),
        examples_per_language=30,
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    texts = [
        *(random_text(rng, 8, lang) for lang in SYLLABLES),
        "thing " * 1000 + random_text(rng, 50_000, "es").upper(),
    ]
    predictions = identify_languages(
        with_clashing_columns(make_corpus(spark, texts), "lang lang_pred score"), model
    )
    assert values(predictions, "lang_pred") == [*SYLLABLES, "es"]
    assert get_physical_plan(predictions).count("per_text") == 1


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    predictions = identify_languages(make_corpus(spark, EDGE_CASE_TEXTS), model)
    assert [lang == "und" for lang in values(predictions, "lang_pred")] == [
        1,
        1,
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert all(0 <= score <= 1 for score in values(predictions, "score"))
    texts = [None, "12", "совсем другое письмо", random_text(random.Random(3), 20)]
    assert (
        values(filter_by_language_score(make_corpus(spark, texts), model), "text")
        == texts[3:]
    )


def test_held_out_accuracy(spark, sample_dir):
    scored = queries.languages(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        scored.filter("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
        >= 0.98
    )


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0.0)), ([("abc", "xx")], ("xx", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, rows, guess):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    docs = make_corpus(spark, ["word"])
    assert identify_languages(docs, model).first()[2:] == guess
    assert filter_by_language_score(docs, model).count() == 1
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="machines"):
        fit_language_model(
            make_df(spark, LABELLED_SCHEMA, [("abc", f"code {n}") for n in range(100)])
        )
