"""Tests for chat formatting. All conversations and attachments are synthetic."""

import math
import random

from pyspark.sql import functions as F

from tallyfold.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan, with_clashing_columns
from tests.support import assert_rows_equal, make_df


def part(part_type, **fields):
    return {"type": part_type, **fields}


def make_typed_turns(spark, rows):
    return make_df(
        spark,
        f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>",
        rows,
    )


def make_text_turns(spark, rows):
    turns = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return turns.withColumn("parts", chat.text_to_parts(F.col("text")))


def test_formats_attachments_as_placeholders_with_offsets_and_token_counts(spark):
    question = [
        part("image", uri="cat.png", width=57, height=28),
        part("text", text="é <image>?"),
        part("audio", uri="purr.wav", seconds=2.01),
    ]
    answer = [part("text", text="See"), part("document", uri="cats.pdf", pages=2)]
    prompts = chat.format_conversations(
        make_typed_turns(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    )
    (row,) = prompts.collect()
    assert (
        row.formatted
        == "<s>[INST]<image>\né <\\image>?\n<audio>[/INST][REPLY]See\n<document></s>"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "cat.png", 9, 3),
        ("audio", "purr.wav", 29, 51),
        ("document", "cats.pdf", 54, 2048),
    ]
    assert row.attachment_tokens == 2102
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "See\n<document>"
    ]
    assert not [
        operator
        for operator in ("Python", "Pandas", "InArrow")
        if operator in get_physical_plan(prompts)
    ]


def test_handles_malformed_parts(spark):
    parts = [
        None,
        part("video", text="a"),
        part("image", width=-5, height=-5),
        part("audio", seconds=math.nan),
    ]
    (row,) = chat.format_conversations(
        make_typed_turns(spark, [(None, 0, "user", parts), (None, 1, None, None)])
    ).collect()
    assert row.formatted == "<s>[INST]\na\n<image>\n<audio>[/INST][ROLE][/ROLE][END]"
    assert row.attachment_tokens == 2


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"[]<>/\\\n$s",
        *"INST [/INST] [INST] </s> <\\/s> [/ROLE] [END] [REPLY] <image>".split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *("".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(600)),
    ]
    roles = ["system", "user", "assistant", "assistant", "tool", "[/ROLE]x[END]", None]
    rows = [
        (turn % 40, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    rows.append((0, len(rows), "assistant", "\ufeffstarts with a byte order mark"))

    turns = with_clashing_columns(
        make_text_turns(spark, rows[::-1]), "start segment turns formatted"
    )
    formatted = F.col("formatted")
    parsed_df = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_spans(formatted, F.col("loss_spans")),
    )
    assert parsed_df.count() == 40
    for conv_id, parsed_turns, loss_texts in parsed_df.collect():
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert list(map(tuple, parsed_turns)) == expected
        assert loss_texts == [text for role, text in expected if role == "assistant"]


def test_orders_tied_duplicate_and_unnumbered_turns_deterministically(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 0, "user", "c"),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, "system", "z"),
    ]
    assert_rows_equal(
        chat.format_conversations(make_text_turns(spark, rows)).select("formatted"),
        [("<s>[SYS]z[/SYS][INST]b[/INST][INST]b[/INST][INST]c[/INST][INST]d[/INST]",)],
    )


def test_splits_long_conversation_into_segments(spark):
    turns = make_text_turns(spark, [(1, turn, "user", "a") for turn in range(5)])
    assert_rows_equal(
        chat.format_conversations(turns, turns_per_segment=2).select(
            "segment", "formatted"
        ),
        [
            (segment, "<s>" + "[INST]a[/INST]" * count)
            for segment, count in enumerate([2, 2, 1])
        ],
    )


def test_empty_table(spark):
    assert chat.format_conversations(make_text_turns(spark, [])).collect() == []
