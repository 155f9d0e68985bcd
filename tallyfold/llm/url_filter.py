"""URL filtering with explicit allow/block rules and a word-based classifier as the fallback.

Hostnames often concatenate words, as in `bestcasinobonus`. A unigram Viterbi pass segments each distinct name into its
most likely words, and multinomial naive Bayes scores the words in a URL's host and path. The rules, word counts and
classifier weights are joined as tables, so none of them has a size limit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.url_rules import ALLOW, BLOCK, Rule, match_longest_rules, lower_ascii
from tallyfold.operators.joins import lookup
from tallyfold.sources.storage import ScratchStore, materialize, scratch_tables

# Keywords that indicate gambling, adult, pharmaceutical spam and advertising sites.
BLOCKED_KEYWORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
# A name is a run of letters. Runs longer than the DNS label limit are split into chunks.
_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
_MIN_KEYWORD_PROBABILITY = 1e-5


def strip_html(html: Column) -> Column:
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def count_words(df: DataFrame, text_col: Column) -> DataFrame:
    """Return (word, count) rows for a text column, where a word is a lowercased run of letters."""
    words = df.select(
        F.explode(F.regexp_extract_all(text_col, F.lit(r"\p{L}+"), 0)).alias("word")
    )
    return words.groupBy(F.lower("word").alias("word")).count()


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    examples: DataFrame | None = None,
    keywords: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Classify each page's `url`, adding or replacing the host, path, rule, verdict, words and block_chance columns.

    The host follows the first `://` and is ASCII-lowercased, and the path ends before any `?` or `#`. Both are empty
    if the URL is null or has no `://`. The longest matching rule sets the verdict; see `match_longest_rules` for ties.
    If no rule matches, `rule` is null and the URL is blocked when `block_chance` exceeds 0.5. All rows are preserved,
    including duplicates and URLs of any length. Empty input gives empty output.

    Names are segmented using `word_counts` (word, count). The classifier is trained on `examples` (url, verdict). If
    these are omitted, it is trained on the distinct URLs in `pages`, labeled as blocked when one of their words is in
    `keywords`. If either class has no examples, every `block_chance` is 0.
    """
    parsed_pages = pages.withColumns(_parse_host_and_path())
    key_cols = ["host", "path"]
    all_urls = parsed_pages.select(
        *key_cols, F.lit(None).cast("boolean").alias("blocked")
    )
    if examples is not None:
        all_urls = all_urls.union(
            examples.withColumns(_parse_host_and_path()).select(
                *key_cols, F.col("verdict") == BLOCK
            )
        )

    with scratch_tables(pages.sparkSession) as checkpoint:
        urls = all_urls.groupBy(key_cols).agg(F.bool_or("blocked").alias("blocked"))
        urls = checkpoint(urls.withColumn("address", F.monotonically_increasing_id()))
        url_words = urls.join(
            _segment_url_words(urls, checkpoint(word_counts), keywords, checkpoint),
            "address",
            "left",
        )
        url_words = checkpoint(
            url_words.withColumn(
                "words", F.coalesce("words", F.array().cast("array<string>"))
            )
        )
        if examples is None:
            url_words = url_words.withColumn(
                "blocked", F.exists("words", lambda word: word.isin(*keywords))
            )
        block_prob = F.zeroifnull("chance").alias("block_chance")
        predictions = url_words.join(
            _predict_block_probabilities(url_words, checkpoint), "address", "left"
        )
        predictions = predictions.join(
            match_longest_rules(urls, rules, checkpoint), "address", "left"
        )
        scored = materialize(
            predictions.select(
                *key_cols, "rule", F.col("ruling").alias("verdict"), "words", block_prob
            )
        )

    classifier_verdict = F.when(F.col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    added_cols = [*key_cols, "rule", "verdict", "words", "block_chance"]
    return (
        lookup(parsed_pages.drop(*scored.drop(*key_cols).columns), scored, key_cols)
        .withColumn("verdict", F.coalesce("verdict", classifier_verdict))
        .select(*pages.drop(*added_cols).columns, *added_cols)
    )


def segment(
    name: str, log_probs: Mapping[str, float], oov_log_prob: float
) -> list[str]:
    """Return the most likely word segmentation of `name`, breaking ties in favor of the longer final word.

    Words missing from `log_probs` score `oov_log_prob`, with a tenfold probability penalty for each letter.
    """
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        suffixes = (name[start:end] for start in range(end))
        scores = [
            best_scores[-len(word)]
            + log_probs.get(word, oov_log_prob - len(word) * math.log(10))
            for word in suffixes
        ]
        best_scores.append(max(scores))
        backpointers.append(scores.index(best_scores[-1]))
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _parse_host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def _segment_url_words(
    urls: DataFrame,
    word_counts: DataFrame,
    keywords: Sequence[str],
    checkpoint: ScratchStore,
) -> DataFrame:
    """Return (address, words) rows. Each distinct name is segmented once, using only the counts of its substrings."""
    names_in_url = F.regexp_extract_all(
        F.lower(F.concat("host", "path")), F.lit(_NAME_PATTERN), 0
    )
    occurrences = urls.select(
        "address", F.posexplode(names_in_url).alias("place", "name")
    )
    name, start = F.col("name"), F.col("start")
    substrings = checkpoint(
        occurrences.select("name")
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(name))))
        .withColumn(
            "size",
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.least(F.length(name) - start + 1, F.lit(_MAX_WORD_LENGTH)),
                )
            ),
        )
        .select("name", name.substr(start, F.col("size")).alias("word"))
    )
    total_count = word_counts.agg(F.sum("count")).first()[0] or 1

    @F.udf("array<string>", useArrow=True)
    def segment_name(text: str, counts: dict[str, int]) -> list[str]:
        probs = {word: count / total_count for word, count in counts.items()}
        probs |= {
            word: max(probs.get(word, 0), _MIN_KEYWORD_PROBABILITY)
            for word in keywords
            if word in text
        }
        oov_log_prob = math.log(min(1 / total_count, _MIN_KEYWORD_PROBABILITY))
        return segment(
            text, {word: math.log(prob) for word, prob in probs.items()}, oov_log_prob
        )

    count_map = F.map_from_entries(
        F.collect_set(F.when(F.col("count") > 0, F.struct("word", "count")))
    )
    names = (
        lookup(substrings, word_counts, "word", "left")
        .groupBy("name")
        .agg(count_map.alias("counts"))
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("place", "words")))
    return (
        lookup(
            occurrences,
            checkpoint(
                names.select("name", segment_name("name", "counts").alias("words"))
            ),
            "name",
        )
        .groupBy("address")
        .agg(F.flatten(sorted_segments["words"]).alias("words"))
    )


def _predict_block_probabilities(
    url_words: DataFrame, checkpoint: ScratchStore
) -> DataFrame:
    """Return (address, chance) rows from a bag-of-words naive Bayes model trained on rows with a non-null `blocked`."""
    tokens = url_words.select("address", "blocked", F.explode("words").alias("word"))
    class_count_exprs = (
        F.count_if(F.col("blocked")).alias(BLOCK),
        F.count_if(~F.col("blocked")).alias(ALLOW),
    )
    counts = checkpoint(
        tokens.filter(F.col("blocked").isNotNull())
        .groupBy("word")
        .agg(*class_count_exprs)
    )
    n_blocked_words, n_allowed_words = counts.agg(F.sum(BLOCK), F.sum(ALLOW)).first()
    if not (n_blocked_words and n_allowed_words):
        return url_words.select("address", F.lit(0.0).alias("chance"))

    # Additive smoothing: split each word's two pseudo-counts in proportion to class size. An equal split would bias
    # every rare word toward the minority class.
    blocked_fraction = n_blocked_words / (n_blocked_words + n_allowed_words)
    weight = F.log(
        (F.col(BLOCK) / blocked_fraction + 2)
        / (F.col(ALLOW) / (1 - blocked_fraction) + 2)
    ).cast("decimal(18,9)")
    n_blocked_urls, n_allowed_urls = url_words.agg(*class_count_exprs).first()
    log_odds = math.log(n_blocked_urls / n_allowed_urls) + F.sum("weight").cast(
        "double"
    )
    return (
        lookup(
            tokens.drop("blocked"),
            counts.select("word", weight.alias("weight")),
            "word",
        )
        .groupBy("address")
        .agg((1 / (1 + F.exp(-log_odds))).alias("chance"))
    )
