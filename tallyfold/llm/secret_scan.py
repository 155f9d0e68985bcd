"""Secret detection and redaction.

Known secret formats are matched by regex. Other random strings are detected by their BPE characters-per-token ratio:
the vocabulary is trained on real words, so prose averages three or four characters per token and a random key just over
one. Names, known digests and identifiers are excluded before this check, unless the preceding text labels them as
credentials.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from operator import itemgetter

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text import map_texts, read_tokenizer_file

Span = tuple[str, int, int]

# Secret kind -> (regex, minimum secret length). The secret is the last group, or the full match if there are no groups.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
RANDOM = "random"

# Pre-tokenization regex expected by byte-level BPE rank files.
_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Random strings that are usually public. The lengths are those of hex-encoded MD5, SHA-1 and the four SHA-2 digests.
_IDENTIFIER_PATTERNS = {
    "digest": "|".join(
        f"(?:0x)?[0-9A-Fa-f]{{{length}}}" for length in (32, 40, 56, 64, 96, 128)
    ),
    "named digest": r"(?i:md5|sha-?[0-9]+|blake[0-9a-z]+)[-=].+",
    "content address": r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "object id": r"[0-9a-f]{24}",
    "UUID": r"(?:.*[/_=-])?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}/?",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
}
# Non-random strings that can still have a low characters-per-token ratio.
_NAME_PATTERNS = {
    "number": r"[0-9+/_=-]+",
    "word": r"[A-Z]?[a-z]+|[A-Z]+",
    "camel-case name": r"[a-z]*(?:[A-Z]{1,5}[a-z]{2,}[0-9]{0,4})+[A-Z]{0,5}",
    "delimited name or path": r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]*(?:[+/_=-]|\Z))+",
}
_IDENTIFIER_FORM, _NAME_FORM = (
    re.compile("|".join(patterns.values()))
    for patterns in (_IDENTIFIER_PATTERNS, _NAME_PATTERNS)
)
# A rare word can take as many tokens as random letters, but at 20 or more letters the ratio distinguishes them.
_LONG_LETTER_RUN = re.compile(r"[A-Za-z][a-z]{19}|[A-Z]{20}")
_BENIGN_PREFIX = re.compile(
    r"""(?i)(?:;base64,|\b(?:md5|sha-?[0-9]+|checksum|digest|etag|h1)["']? *[:=] *["']?)\Z"""
)
_CREDENTIAL_PREFIX = re.compile(
    r"""(?i)(?:\bbearer +|(?:passw(?:or)?d|secret|token|(?:api|access|private|secret)[ _-]?key)["']? *[:=] *["']?)\Z"""
)
_PREFIX_LENGTH = 24
# BPE merging scales poorly with word length, so longer strings are tokenized in slices.
_SLICE_LENGTH = 512


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = 1.9,
    min_length: int = 12,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) findings. Offsets are in code points and `end` is exclusive.

    The kind is a key of `PATTERNS`, or `random` for a key-like string of at least `min_length` characters that averages
    fewer than `max_chars_per_token` under the tiktoken rank file. Kinds are detected independently and may overlap; an
    assigned value that is also random is more likely a real key than a placeholder. Findings are sorted by start, then
    by kind in the order above.

    An `assign` finding covers the assigned value. With `whole_matches`, it starts at the credential keyword instead.

    A single-case run of fewer than 20 letters is treated as a word unless it follows a credential keyword.

    Texts are never truncated, and null or empty texts have no findings. All rows are preserved, including duplicates.
    Empty input gives empty output, and an existing `secrets` column is replaced. Does not shuffle.
    """
    schema = "array<struct<kind: string, start: long, end: long>>"
    secrets = _scan_secrets(
        docs,
        text_col,
        ranks_path,
        max_chars_per_token,
        min_length,
        schema,
        lambda _, spans: spans,
        whole_matches,
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = 1.9,
    min_length: int = 12,
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `marker`, merging overlapping findings.

    Null texts, texts without findings and all other columns are unchanged.
    """

    def redact(text: str, spans: list[Span]) -> str | None:
        segments, position = [], 0
        for _, start, end in spans:
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return marker.join([*segments, text[position:]]) if spans else None

    redacted = _scan_secrets(
        docs, text_col, ranks_path, max_chars_per_token, min_length, "string", redact
    )
    return docs.withColumn(text_col, F.coalesce(redacted, text_col))


def _scan_secrets(
    docs: DataFrame,
    text_col: str,
    ranks_path: str | None,
    max_chars_per_token: float,
    min_length: int,
    return_type: str,
    build_result: Callable[[str, list[Span]], object],
    whole_matches: bool = False,
) -> Column:
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(ranks_path, "byte_bpe_50k.tiktoken")
    )
    candidate_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")

    def make_mapper() -> Callable[[list[str]], list]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_broadcast.value.splitlines())
        }
        encoding = tiktoken.Encoding(
            "secrets",
            pat_str=_BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def count_bpe_tokens(candidate: str) -> int:
            starts = range(0, len(candidate), _SLICE_LENGTH)
            return sum(
                len(encoding.encode_ordinary(candidate[start : start + _SLICE_LENGTH]))
                for start in starts
            )

        def find_spans(text: str) -> list[Span]:
            random_spans = [
                (RANDOM, *match.span())
                for match in candidate_pattern.finditer(text)
                if not _is_false_positive(match)
                and len(match[0]) < max_chars_per_token * count_bpe_tokens(match[0])
            ]
            return sorted(
                [*_find_pattern_spans(text, whole_matches), *random_spans],
                key=itemgetter(1),
            )

        return lambda texts: [build_result(text, find_spans(text)) for text in texts]

    return map_texts(text_col, return_type, make_mapper)


def _find_pattern_spans(text: str, whole_matches: bool) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.re.groups)
            if end - start >= min_length:
                yield kind, match.start() if whole_matches else start, end


def _is_false_positive(match: re.Match) -> bool:
    prefix = match.string[max(match.start() - _PREFIX_LENGTH, 0) : match.start()]
    if _BENIGN_PREFIX.search(prefix):
        return True
    is_name = _NAME_FORM.fullmatch(match[0]) and not _LONG_LETTER_RUN.search(match[0])
    return bool(
        is_name or _IDENTIFIER_FORM.fullmatch(match[0])
    ) and not _CREDENTIAL_PREFIX.search(prefix)
