"""Apply a chat template to multimodal training conversations, using only built-in Spark functions.

A turn's content is a list of parts: text, image, audio or document. Each part is rendered into the prompt according to
its type. An attachment is rendered as a placeholder and recorded with its offset, its URI and the number of tokens
that the model's encoder will expand it to.

    <s>[SYS]Be brief.[/SYS][INST]<image>
    What is this?[/INST][REPLY]A cat.</s>

Control tokens in text are escaped with a backslash after their first character; already escaped ones get one more.
This prevents text from injecting a turn or an attachment, and lets `unescape` restore the original exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

# Chat template: the BOS token and each role's turn delimiters. Other roles use a generic header with the role name.
_BOS_TOKEN = "<s>"
_TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_CLOSE = "[/ROLE]"
_ROLE_END = "[END]"
_PART_SEPARATOR = "\n"

_CONTROL_TOKEN_START_PATTERN = r"(\[(?=\\*+/?(?:SYS|INST|REPLY|ROLE|END)\])|<(?=\\*+/?(?:s|image|audio|document)>))"
_TURN_PATTERN = r"(?s)(\[(?:SYS|INST|REPLY)\]|\[ROLE\].*?\[/ROLE\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>|\[END\])"


class TokenCosts(NamedTuple):
    """Attachment token costs: one token per square image patch, and fixed rates per second of audio and per page."""

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 1024


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    null_fields = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *null_fields).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format conversation turns as prompts, returning one row per conversation and `segment`.

    The input has columns (conv_id, turn, role, parts), where `parts` is an array of `PART_SCHEMA`.

    In the output, `formatted` is the prompt. `loss_spans` holds the (start, end) of each assistant turn's content,
    `attachments` the (type, uri, start, tokens) of each placeholder, and `attachment_tokens` the sum of those tokens.
    Offsets are zero-based and in code points. An attachment with a missing or non-positive size counts as 1 token.

    By default a conversation is a single segment, 0, and must fit in one string. With `turns_per_segment`, turn numbers
    are bucketed into ranges of that size and formatted separately, distributing long conversations across tasks.

    Rows are ordered by turn (nulls last), then role and content; duplicates are preserved. Rows with a null conv_id
    form one conversation. A null role, text or parts array is treated as empty, unknown part types are treated as text,
    and extra columns are ignored. Empty input returns no rows.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("long")
    )
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_SCHEMA}>"))
    rendered_df = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        role.alias("role"),
        F.transform(parts, lambda part: _render_part(part, costs)).alias("parts"),
    )

    group_keys = ["conv_id", "segment"]
    turn_window = Window.partitionBy(group_keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    opening, closing = _get_turn_delimiters(F.col("role"))
    content = F.array_join("parts.shown", _PART_SEPARATOR)
    turn_text = F.concat(opening, content, closing)
    start = (
        len(_BOS_TOKEN)
        + F.zeroifnull(F.sum(F.length(turn_text)).over(preceding_window))
        + F.length(opening)
    )
    turn_struct = F.struct(
        "start",
        (F.col("start") + F.length(content)).alias("end"),
        (F.col("role") == "assistant").alias("trained"),
        turn_text.alias("written"),
        _extract_attachments(F.col("parts"), F.col("start")).alias("attachments"),
    )

    attachments = F.flatten("turns.attachments")
    assistant_turns = F.filter("turns", lambda turn: turn.trained)
    return (
        rendered_df.withColumn("start", start)
        .groupBy(group_keys)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            *group_keys,
            F.concat(F.lit(_BOS_TOKEN), F.array_join("turns.written", "")).alias(
                "formatted"
            ),
            F.transform(
                assistant_turns,
                lambda t: F.struct(t.start.alias("start"), t.end.alias("end")),
            ).alias("loss_spans"),
            attachments.alias("attachments"),
            F.aggregate(
                attachments, F.lit(0).cast("long"), lambda acc, x: acc + x.tokens
            ).alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into unescaped (role, text) turns. Attachments remain as placeholders."""

    def parse_turn(opening: Column, content: Column) -> Column:
        custom_role = opening.substr(
            F.lit(len(_ROLE_OPEN) + 1),
            F.length(opening) - len(_ROLE_OPEN + _ROLE_CLOSE),
        )
        role = F.coalesce(
            *(
                F.when(opening == tag, role)
                for role, (tag, _) in _TURN_DELIMITERS.items()
            ),
            unescape(custom_role),
        )
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    return F.zip_with(
        *(
            F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group)
            for group in (1, 2)
        ),
        parse_turn,
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each (start, end) span in a formatted conversation.

    Indexing a string by code point requires a linear scan, so spans are sliced from a fixed-width UTF-32 copy. Each
    slice includes the preceding character; otherwise the decoder would strip a byte order mark at the start of a span.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        prefixed_span = utf32.substr(
            (4 * span.start - 3).cast("int"),
            (4 * (span.end - span.start + 1)).cast("int"),
        )
        return unescape(F.substr(F.decode(prefixed_span, "UTF-32"), F.lit(2)))

    encoded_once = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded_once,
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )[0]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_START_PATTERN + r"\\", "$1")


def _render_part(part: Column, costs: TokenCosts) -> Column:
    """Render a part as a struct of its prompt text (`shown`) and, for attachments, its type, URI and token count."""

    def count_patches(pixels: Column) -> Column:
        return F.greatest(F.ceil(pixels / costs.patch_pixels), F.lit(0))

    token_counters: dict[str, Callable[[Column], Column]] = {
        "image": lambda image: count_patches(image.width) * count_patches(image.height),
        "audio": lambda audio: F.when(
            audio.seconds < 2**31, F.ceil(audio.seconds * costs.per_second)
        ),
        "document": lambda document: document.pages.cast("long") * costs.per_page,
    }

    def build_struct(text: Column, tokens: Column) -> Column:
        return F.struct(
            text.alias("shown"),
            part.type.alias("type"),
            part.uri.alias("uri"),
            tokens.alias("tokens"),
        )

    return F.coalesce(
        *(
            F.when(
                part.type == part_type,
                build_struct(
                    F.lit(f"<{part_type}>"), F.greatest(count_tokens(part), F.lit(1))
                ),
            )
            for part_type, count_tokens in token_counters.items()
        ),
        build_struct(
            escape(F.coalesce(part.text, F.lit(""))), F.lit(None).cast("long")
        ),
    )


def _get_turn_delimiters(role: Column) -> tuple[Column, Column]:
    """Return the opening and closing turn delimiters for `role`."""
    fallback = (
        F.concat(F.lit(_ROLE_OPEN), escape(role), F.lit(_ROLE_CLOSE)),
        F.lit(_ROLE_END),
    )
    opening, closing = (
        F.coalesce(
            *(F.when(role == name, tags[i]) for name, tags in _TURN_DELIMITERS.items()),
            fallback[i],
        )
        for i in (0, 1)
    )
    return opening, closing


def _extract_attachments(rendered_parts: Column, start: Column) -> Column:
    """Extract the attachments from the rendered parts of a turn whose content begins at offset `start`."""

    def accumulate(acc: Column, part: Column) -> Column:
        attachment = F.struct(
            part.type.alias("type"),
            part.uri.alias("uri"),
            acc.at.alias("start"),
            part.tokens.alias("tokens"),
        )
        return F.struct(
            (acc.at + F.length(part.shown) + len(_PART_SEPARATOR)).alias("at"),
            F.when(part.tokens.isNull(), acc.found)
            .otherwise(F.array_append(acc.found, attachment))
            .alias("found"),
        )

    empty_array = F.array().cast(
        "array<struct<type: string, uri: string, start: long, tokens: long>>"
    )
    return F.aggregate(
        rendered_parts,
        F.struct(start.alias("at"), empty_array.alias("found")),
        accumulate,
    ).found
