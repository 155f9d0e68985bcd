import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm import queries
from tallyfold.llm.packing import (
    assemble_sequences,
    assign_slots,
    tokenize_and_split,
    plan_best_fit,
)
from tallyfold.llm.text import read_tokenizer_file
from tallyfold.llm.token_ids import make_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, session_settings


def sequential_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(slots):
    """Assert that the (sequence_id, offset, length) slots are contiguous and return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    runs = plan_best_fit(histogram, 24)
    slots = [
        (run, *divmod(slot, run.per_sequence), run.first_rank + slot)
        for run in runs
        for slot in range(run.slots)
    ]
    assert sorted((run.length, rank) for run, _, _, rank in slots) == [
        (length, rank)
        for length in sorted(histogram)
        for rank in range(histogram[length])
    ]
    placements = [
        (
            run.first_sequence + seq_idx,
            run.first_offset + slot_idx * run.length,
            run.length,
        )
        for run, seq_idx, slot_idx, _ in slots
    ]
    assert contiguous_sequence_lengths(placements) == sequential_best_fit(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 2049)}
    runs = plan_best_fit(histogram, 2048)
    assert sum(run.slots for run in runs) == sum(histogram.values())
    assert len(runs) < 2 * 2048 * (math.log2(2048) + 2)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_unaffected_by_cache_hits_and_evictions(monkeypatch, vocabulary):
    monkeypatch.setattr("tallyfold.llm.token_ids._REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, vocabulary))
    rng = random.Random(3)
    encode = make_encoder(tokenizer)
    for length in [0, *rng.choices(range(20), k=300)]:
        texts = [
            "".join(rng.choices("   \n\u2003\xa0'sé1.", k=length)) for _ in range(3)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == expected


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(2)
    whitespace_texts = [
        "".join(rng.choices([*"  \n\t\xa0\x1c\x85'sa1.", "<|endoftext|>"], k=30))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        *(" a" * n for n in (62, 63, 64, 127)),
        *[random_text(rng, n) for n in range(40)] * 2,
    ]
    docs = with_clashing_columns(
        make_corpus(spark, texts), "piece start length ids cut offset"
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        packed = assign_slots(tokenize_and_split(docs, capacity=64), capacity=64)
        pieces = packed.collect()
        sequences = dict(
            assemble_sequences(packed).select("sequence_id", "ids").collect()
        )

    reconstructed = defaultdict(bytes)
    for row in sorted(pieces):
        assert 4 * row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert sequence_lengths == sequential_best_fit([row.length for row in pieces], 64)


def test_assigns_distinct_slots_to_duplicate_pieces_and_preserves_columns(spark):
    pieces = spark.range(0, 1000, 1, 4).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(3).alias("length")
    )
    packed = assign_slots(
        with_clashing_columns(pieces, "rank block row offset"), capacity=10
    )
    assert packed.columns == [
        "doc_id",
        "length",
        "rank",
        "block",
        "row",
        "sequence_id",
        "offset",
    ]
    assert (
        contiguous_sequence_lengths(
            packed.select("sequence_id", "offset", "length").collect()
        )
        == [3] + [9] * 333
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_slots(
            make_df(spark, "length bigint", [(None,), (0,), (11,), (10,)]), capacity=10
        )


def test_report_includes_checksum_per_piece(spark, tmp_path, ids_of):
    make_corpus(spark, [" a" * 2050]).write.parquet(f"{tmp_path}/documents.parquet")
    ids = ids_of(" a" * 2050)
    assert sorted(
        map(tuple, queries.packed_pieces(spark, str(tmp_path)).collect())
    ) == [
        (0, 0, 0, 3, zlib.crc32(ids[:12]), 1, 0),
        (0, 1, 3, 2048, zlib.crc32(ids[12:]), 0, 0),
    ]


def test_empty_table(spark):
    assert (
        assemble_sequences(
            assign_slots(tokenize_and_split(make_corpus(spark, [])))
        ).collect()
        == []
    )
