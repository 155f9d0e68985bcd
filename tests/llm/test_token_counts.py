import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tallyfold.llm.text import read_tokenizer_file
from tallyfold.llm.token_counts import count_tokens, make_piece_counter, unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus,
    get_physical_plan,
    random_text,
    values,
    with_clashing_columns,
)


def unigram_tokenizer(scores, byte_fallback):
    """Build an independent reference tokenizer that materializes the full token list."""
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.mark.parametrize("byte_fallback", [True, False])
@settings(max_examples=400, deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    text=st.text("ab▁é語", max_size=14),
)
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    byte_fallback, scores, text
):
    assert make_piece_counter(scores, byte_fallback)(text) == len(
        unigram_tokenizer(scores, byte_fallback).tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert make_piece_counter(scores, byte_fallback=False)("abcd") == 3


@pytest.fixture(scope="module")
def unigram_model():
    """Return the default vocabulary as a serialized SentencePiece unigram model."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    bpe_model_bytes = read_tokenizer_file(None, "piece_bpe_32k.model")
    scores = unigram_scores(
        sentencepiece.SentencePieceProcessor(model_proto=bpe_model_bytes)
    )
    model = model_pb2.ModelProto.FromString(bpe_model_bytes)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, 0.0)
    return model.SerializeToString()


@pytest.mark.parametrize("from_unigram_file", [True, False])
def test_counts_match_unigram_encoder(
    spark, unigram_model, tmp_path, from_unigram_file
):
    (tmp_path / "unigram.model").write_bytes(unigram_model)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=unigram_model)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  spaces,   three <s> </s>\n",
        *[random_text(rng, 3000, lang) for lang in SYLLABLES] * 2,
    ]

    docs_df = with_clashing_columns(make_corpus(spark, texts), "n_tokens value")
    result_df = count_tokens(
        docs_df, str(tmp_path / "unigram.model") if from_unigram_file else None
    )
    assert values(result_df, "n_tokens") == [
        len(tokenizer.encode(text or "")) for text in texts
    ]
    assert result_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        result_df
    )


def test_empty_table(spark):
    assert count_tokens(make_corpus(spark, [])).collect() == []
