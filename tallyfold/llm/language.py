"""Language identification by hierarchical classification.

One-vs-one linear support vector machines (SVMs) over hashed character n-grams first predict the language family.
SVMs trained on pairs of languages within that family then predict the language, so their weights can focus on the few
n-grams that distinguish closely related languages. Each SVM is trained in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.parsing import evaluate_once
from tallyfold.llm.text import encode_characters, map_texts, count_hashed_ngrams
from tallyfold.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

_NGRAM_WIDTHS = (1, 2, 3)
_FEATURE_BITS = 13
_MAX_SVMS = 4096  # Limits the broadcast model to 128 MiB.
_MAX_EPOCHS = 100


class OneVsOneNode(NamedTuple):
    """A one-vs-one classifier over the classes in `options`, with one SVM per pair in `combinations` order."""

    options: Sequence
    machines: slice


class LanguageModel(NamedTuple):
    """The family classifier, whose options are the per-family language classifiers, and the weights of all SVMs."""

    families: OneVsOneNode
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on (text, lang) rows, skipping those with a null language or no letters.

    At most `examples_per_language` distinct texts are sampled per language, those with the smallest hashes, so the model
    is independent of ids, row order and duplicates. A short phrase from each text serves as an additional example.
    """
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"))
    text_counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(_MAX_SVMS + 1)
    )
    root, class_pairs = _build_classifier_hierarchy(sorted(text_counts), families)
    weights = np.zeros((len(class_pairs), 2**_FEATURE_BITS), np.float32)
    if not class_pairs:
        return LanguageModel(root, weights)

    # Languages in the same class share one quota, so no task gets more than two languages' worth of examples.
    assignments = [
        {
            "lang": lang,
            "machine": svm_id,
            "sign": sign,
            "quota": max(examples_per_language // len(languages), 1),
        }
        for svm_id, class_pair in enumerate(class_pairs)
        for languages, sign in zip(class_pair, (1.0, -1.0))
        for lang in languages
    ]
    trained_svms = (
        _sample_training_examples(valid_docs, text_counts, examples_per_language)
        .join(
            F.broadcast(
                labelled.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            ),
            "lang",
        )
        .filter(F.col("place") <= F.col("quota"))
        .groupBy("machine")
        .applyInArrow(_train_svm, "machine long, weights binary")
    )
    for svm_id, weight_bytes in trained_svms.collect():
        weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(root, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 for each full text, replacing existing columns with those names.

    The score is the product of the predicted family's and language's lowest pairwise probabilities. A text that is null
    or has no letters gets `und` with score 0, as does every text if the model has no languages. Ties resolve to the
    earlier code. All rows are preserved, including duplicates, and empty input gives empty output. Does not shuffle.
    """
    prediction = _predict_language(docs, model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose language is identified with a score of at least `min_score`.

    A model with no languages cannot score texts, so in that case all texts containing a letter are kept.
    """
    if not model.families.options:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    prediction = _predict_language(docs, model, text_col)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _build_classifier_hierarchy(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> tuple[OneVsOneNode, list[tuple]]:
    """Return the root classifier and, for each SVM, the languages in its positive and negative classes."""
    family_by_language = {
        language: (family,)
        for family, members in families.items()
        for language in members
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    class_pairs: list[tuple] = []

    def build_node(options: Sequence, classes: list[list[str]]) -> OneVsOneNode:
        start = len(class_pairs)
        if start + len(classes) * (len(classes) - 1) // 2 > _MAX_SVMS:
            raise ValueError(
                f"these languages need over {_MAX_SVMS} machines; group more of them into families"
            )
        class_pairs.extend(combinations(classes, 2))
        return OneVsOneNode(options, slice(start, len(class_pairs)))

    family_nodes = [
        build_node(members, [[language] for language in members])
        for members in languages_by_family.values()
    ]
    return build_node(family_nodes, list(languages_by_family.values())), class_pairs


def _sample_training_examples(
    docs: DataFrame, text_counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample texts per language by hash and extract sparse features. Shuffles only about twice the rows needed."""
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in text_counts.items()
            for item in (lang, (2 * max_examples + 50) / count)
        )
    )
    sampled = docs.filter(F.col("draw") / 2.0**63 < fractions[F.col("lang")]).distinct()
    words = F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)
    phrase = F.array_join(
        F.slice(words, F.col("place") % F.size(words) + 1, F.col("place") % 6 + 1), " "
    )

    def extract_sparse_features(texts: list[str]) -> list[tuple[bytes, bytes]]:
        rows = _extract_ngram_features(texts).astype(np.float32)
        return [
            (np.flatnonzero(row).astype(np.int32).tobytes(), row[row != 0].tobytes())
            for row in rows
        ]

    features = map_texts(
        "example",
        "struct<indices: binary, values: binary>",
        lambda: extract_sparse_features,
    )
    return (
        top_n_per_group(sampled, "lang", ["draw"], max_examples, "place")
        .select(
            "lang",
            "place",
            F.posexplode(F.array("text", phrase)).alias("variant", "example"),
        )
        .select("lang", "place", "variant", evaluate_once(features).alias("features"))
        .select("lang", "place", "variant", "features.*")
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM with squared hinge loss and C = 1 by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("place", "lang", "variant")]
    )
    rows = [
        (
            np.frombuffer(indices, np.int32).astype(np.intp),
            np.frombuffer(values, np.float32) * sign,
        )
        for indices, values, sign in zip(
            *(examples[name].to_pylist() for name in ("indices", "values", "sign"))
        )
    ]
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = float(weights[indices] @ values) - 1 + duals[i] / 2
            # The second derivative is the example's squared norm (1) plus 0.5 from the loss term.
            if step := max(-gradient / 1.5, -duals[i]):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _extract_ngram_features(texts: list[str]) -> np.ndarray:
    """Return sublinearly scaled, L2-normalized counts of lowercase letter n-grams. Non-letters are word boundaries."""
    letters, sizes = encode_characters(
        texts, lambda character: ord(character.lower()[0]) * character.isalpha()
    )
    scaled_counts = np.sqrt(
        np.sqrt(count_hashed_ngrams(letters, sizes, _NGRAM_WIDTHS, _FEATURE_BITS))
    )
    return scaled_counts / np.linalg.norm(scaled_counts, axis=1, keepdims=True)


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    families = model.families
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def classify(
        node: OneVsOneNode, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the highest minimum pairwise margin, and the corresponding probability p.

        Under squared hinge loss, a margin estimates 2p - 1.
        """
        margins = features @ weights.value[node.machines].T
        min_margins = np.ones((len(features), len(node.options)))
        for margin, (positive, negative) in zip(
            margins.T, combinations(range(len(node.options)), 2)
        ):
            min_margins[:, positive] = np.minimum(min_margins[:, positive], margin)
            min_margins[:, negative] = np.minimum(min_margins[:, negative], -margin)
        return min_margins.argmax(axis=1), (1 + min_margins.max(axis=1).clip(-1)) / 2

    def predict_batch(texts: list[str]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        if not families.options:
            return predictions
        features = _extract_ngram_features(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predicted_families, family_probs = classify(families, features)
        for family_idx, family in enumerate(families.options):
            rows = np.flatnonzero(has_letter & (predicted_families == family_idx))
            for row, language_idx, language_prob in zip(
                rows, *classify(family, features[rows])
            ):
                predictions[row] = (
                    family.options[language_idx],
                    round(language_prob * family_probs[row], 9),
                )
        return predictions

    return map_texts(
        text_col, "struct<lang: string, score: double>", lambda: predict_batch
    )
