"""End-to-end tests for the corpus pipeline. The secret in the test data is fake."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyfold.llm.text import read_tokenizer_file
from tests.llm.support import SYLLABLES, random_text, with_clashing_columns
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_inputs(spark, data_dir, rows, benchmark_text):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, None, len(text or "") or None)
            for doc_id, text, lang in rows
        ],
    )
    docs = with_clashing_columns(
        docs, "score lang_pred key row leaks before after length draw"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input schema and rows of each stage during a pipeline run."""
    captured = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, docs, data_dir):
            captured[name] = (docs.dtypes, docs.collect())
            return stage(spark, docs, data_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return captured


def test_applies_all_stages_and_packs_clean_documents(spark, tmp_path, stage_inputs):
    rng = random.Random(1)
    clean = [
        (n, random_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    clean += [
        (40, random_text(rng, 20_000, "fr"), None),
        (None, random_text(rng, 80), "en"),
    ]
    benchmark_text = random_text(rng, 30)
    base_text = random_text(rng, 60)
    no_language = [(50, None, "en"), (51, "", None), (52, "123 456", "de")]
    duplicates = [clean[0], (60, clean[1][1], "de"), (61, clean[2][1] + " eau", "fr")]
    contaminated = [(70, f"{random_text(rng, 50)} {benchmark_text}", "en")]
    with_secret = [(80, f"{base_text} password=made-up-for-test", "en")]
    docs = write_inputs(
        spark,
        tmp_path,
        clean + no_language + duplicates + contaminated + with_secret,
        benchmark_text,
    )

    ids_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    expected = {doc_id: text for doc_id, text, _ in clean} | {
        80: f"{base_text} password=[REDACTED]"
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected

    assert [len(rows) for _, rows in stage_inputs.values()] == [50, 47, 44, 43, 43]
    assert all(dtypes == docs.dtypes for dtypes, _ in stage_inputs.values())
    assert all(
        row.n_chars == len(row.text) and row.score == "extra"
        for row in stage_inputs["packing"][1]
    )


def test_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
