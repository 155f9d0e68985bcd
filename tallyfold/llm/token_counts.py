"""Token counting for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass then tracks only the best score and its
piece count at each position, so no backpointers or token lists are needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from tallyfold.llm.text import map_texts, read_tokenizer_file

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for unknown characters.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_FIRST_SPACE = re.compile(f"{_SPACE}(?<!{_SPACE}{_SPACE})")
_MAX_CACHED_CHARACTERS = 2**23


def count_tokens(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the number of pieces in the best unigram segmentation of each full text.

    Pieces, scores, normalization and byte fallback come from a SentencePiece model file; see `unigram_scores`. Control
    strings such as `<s>` are treated as plain text. Null and empty texts have 0 tokens. All rows are preserved,
    including duplicates, and an existing `n_tokens` column is replaced. Does not shuffle.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(model_path, "piece_bpe_32k.model")
    )

    def make_mapper() -> Callable[[list[str]], list[int]]:
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model_broadcast.value
        )
        byte_fallback = any(map(tokenizer.is_byte, range(tokenizer.vocab_size())))
        count_pieces = make_piece_counter(unigram_scores(tokenizer), byte_fallback)
        return lambda texts: [count_pieces(tokenizer.normalize(text)) for text in texts]

    return docs.withColumn("n_tokens", map_texts(text_col, "long", make_mapper))


def unigram_scores(tokenizer: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each piece, excluding control, unknown, unused and byte pieces.

    Unigram models store these directly. BPE models store integer merge ranks instead, which are converted to
    probabilities using Zipf's law. Token counts are then exact for the derived unigram tokenizer but only approximate
    the BPE counts. Derived scores are rounded to multiples of 1/16 so that sums, and therefore ties, are exact.
    """
    reserved_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
        tokenizer.is_byte,
    )
    normal_ids = (
        i
        for i in range(tokenizer.vocab_size())
        if not any(check(i) for check in reserved_checks)
    )
    scores = {tokenizer.id_to_piece(i): tokenizer.get_score(i) for i in normal_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -round(16 * math.log(rank * harmonic_sum)) / 16
        for rank, piece in enumerate(scores, 1)
    }


def make_piece_counter(
    scores: Mapping[str, float], byte_fallback: bool
) -> Callable[[str], int]:
    """Build a function that counts the pieces in a normalized text.

    As in SentencePiece, ties are broken in favor of the longest final piece. Out-of-vocabulary characters are penalized
    and count as one token per UTF-8 byte with `byte_fallback`, or one token per consecutive run without it. Scores are
    summed in double precision.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    alphabet = {piece for piece in scores if len(piece) == 1}
    unknown_piece = (1, min(scores.values()) - _UNKNOWN_PENALTY, 0)

    def count_with_viterbi(text: str) -> int:
        # Matches are ordered by end position, longest first, so the strict comparison keeps the longest piece on ties.
        matches = automaton.iter(text)
        if not alphabet.issuperset(text):
            unknown_matches = (
                (i, unknown_piece)
                for i, character in enumerate(text)
                if character not in alphabet
            )
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_end = -1
        for last_idx, (length, score, n_tokens) in matches:
            end = last_idx + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                if not n_tokens:
                    n_tokens = (
                        len(text[last_idx].encode())
                        if byte_fallback
                        else int(unknown_end != last_idx)
                    )
                    unknown_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + n_tokens,
                )
        return counts[-1]

    if _SPACE not in alphabet or any(
        _SPACE in piece.lstrip(_SPACE) for piece in scores
    ):
        return count_with_viterbi

    # No piece crosses a word boundary, so every segmentation splits there and words can be counted independently.
    word_cache = _TokenCountCache(lambda word: count_with_viterbi(_SPACE + word))

    def count_by_word(text: str) -> int:
        head, *words = _FIRST_SPACE.split(text)
        return count_with_viterbi(head) + sum(map(word_cache.__getitem__, words))

    return count_by_word


class _TokenCountCache(dict):
    """Cache of per-word token counts, cleared when it exceeds `_MAX_CACHED_CHARACTERS` to bound memory use."""

    def __init__(self, count_fn: Callable[[str], int]):
        self._count, self._characters = count_fn, 0

    def __missing__(self, word: str) -> int:
        self._characters += len(word)
        if self._characters > _MAX_CACHED_CHARACTERS:
            self.clear()
            self._characters = len(word)
        self[word] = count = self._count(word)
        return count
