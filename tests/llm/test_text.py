import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.text import (
    encode_characters,
    map_texts,
    hash_alphanumeric_words,
    count_hashed_ngrams,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, values

CHUNKS = st.lists(st.text("abAB1 .é🙂", max_size=12), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(CHUNKS)
def test_hashes_match_iff_words_match(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    all_words = [word for words in expected for word in words]
    hashes, lengths, counts = hash_alphanumeric_words(texts)
    assert (counts.tolist(), lengths.tolist()) == (
        list(map(len, expected)),
        list(map(len, all_words)),
    )
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(deadline=None, database=None)
@given(CHUNKS)
def test_ngram_counts_are_independent_of_chunking(texts):
    def count_ngrams(chunk):
        return count_hashed_ngrams(*encode_characters(chunk, ord), [1, 4], 6)

    assert np.array_equal(
        count_ngrams(texts), np.vstack([count_ngrams([text]) for text in texts])
    )


def test_map_texts_limits_chunk_size_without_splitting_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *["short"] * 1000]
    sizes_col = map_texts(
        "text",
        "array<long>",
        lambda: lambda chunk: [[len(text), len(chunk)] for text in chunk],
    )
    lengths, chunk_sizes = zip(
        *values(
            make_corpus(spark, texts).coalesce(1).withColumn("seen", sizes_col), "seen"
        )
    )
    assert list(lengths) == [len(text or "") for text in texts]
    assert Counter(chunk_sizes).most_common(1)[0][0] == max(chunk_sizes) == 256
