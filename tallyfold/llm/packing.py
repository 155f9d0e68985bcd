"""Pack documents into training sequences using best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most `capacity`
entries regardless of corpus size (Krell et al., 2021). Each piece is then assigned a slot by joining to the plan on its
rank among pieces of the same length. The result is equivalent to best-fit decreasing over the whole corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm.text import map_texts, read_tokenizer_file
from tallyfold.llm.token_ids import ID_TYPE, make_encoder
from tallyfold.sources.storage import materialize

# The encoder scans all its known words once per chunk, so use larger chunks than usual to amortize the cost.
_CHUNK_BYTES = 3 * 2**20


class SlotRange(NamedTuple):
    """A range of `slots` for equal-length pieces starting at `first_rank`, `per_sequence` in each consecutive sequence."""

    length: int
    first_rank: int
    slots: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize (doc_id, text) rows and split them into pieces: (doc_id, piece, start, length, ids).

    `eos_token_id` is appended to each document's token ids; `ids` holds them as little-endian unsigned 32-bit integers.
    Only documents longer than `capacity` are split, and every piece after the first has exactly `capacity` tokens. A
    null or empty text yields just the EOS token, and special token strings are encoded as ordinary text. Rows with null
    or duplicate ids are included, and other columns are ignored.
    """
    tokenizer_bytes = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path, "byte_bpe_50k.json")
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()
    max_piece_bytes = capacity * ID_TYPE.itemsize

    def split_ids(ids: bytes) -> list[tuple[int, bytes]]:
        stops = range(
            len(ids) % max_piece_bytes or max_piece_bytes, len(ids) + 1, max_piece_bytes
        )
        return [
            (start // ID_TYPE.itemsize, ids[start:stop])
            for start, stop in zip([0, *stops], stops)
        ]

    def make_batch_tokenizer() -> Callable[[list[str]], list]:
        encode = make_encoder(Tokenizer.from_buffer(tokenizer_bytes.value))
        return lambda texts: [split_ids(ids + eos_bytes) for ids in encode(texts)]

    pieces = map_texts(
        "text",
        "array<struct<start: long, ids: binary>>",
        make_batch_tokenizer,
        _CHUNK_BYTES,
    )
    length = (F.length("cut.ids") / ID_TYPE.itemsize).cast("long")
    exploded = docs.select("doc_id", F.posexplode_outer(pieces).alias("piece", "cut"))
    return exploded.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.ids"
    )


def assign_slots(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, replacing existing columns with those names.

    Sequences are numbered from 0 and filled without gaps. Duplicate rows each get a slot. Raises ValueError if any
    `length` is null or not between 1 and `capacity`.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    materialized = materialize(
        pieces.select(
            "length",
            F.spark_partition_id().alias("block"),
            F.struct(columns).alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slot_ranges = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_ranges.T), names=SlotRange._fields)
    )
    slot = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(materialized)
        .join(F.broadcast(plan), "length")
        .filter((slot >= 0) & (slot < F.col("slots")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from a histogram of piece counts by length.

    Sequences with the same layout are handled as one group. Each length adds at most two groups, and filling a group at
    least halves its free space, so a plan has fewer than 2 * capacity * (log2(capacity) + 2) slot ranges for any corpus.
    """
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), least free space first
    slot_ranges, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, first_sequence, n_available = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = n_sequences
                n_available = -((n_assigned - count) // (capacity // length))
                n_sequences += n_available

            # A sequence remains the best fit for pieces of this length until no more of them fit.
            per_sequence = min(free_space // length, count - n_assigned)
            n_used = min(n_available, (count - n_assigned) // per_sequence)
            slot_ranges.append(
                SlotRange(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_available:
                insort(
                    groups, (free_space, first_sequence + n_used, n_available - n_used)
                )
    return slot_ranges


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among pieces of the same length.

    Lengths can be heavily skewed, so rank within each block (one task's output) and offset by the counts of preceding
    blocks. Ordering by hash mixes the documents and is deterministic across retries.
    """
    preceding_blocks = (
        Window.partitionBy("length")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = pieces.groupBy("length", "block").agg(
        F.sum(F.count("*")).over(preceding_blocks).alias("before")
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("length", "block").orderBy(F.xxhash64("row"))
    )
    return pieces.join(block_offsets, ["length", "block"]).withColumn(
        "rank", F.zeroifnull("before") + rank_in_block - 1
    )
