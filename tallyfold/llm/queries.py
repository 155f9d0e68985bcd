"""Queries that run each operator with its production parameters on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import (
    chat,
    language,
    packing,
    quality,
    secret_scan,
    url_filter,
    vector_search,
)
from tallyfold.llm.decontamination import find_leaks
from tallyfold.llm.jaccard_join import jaccard_join
from tallyfold.llm.token_counts import count_tokens
from tallyfold.llm.url_rules import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigram token count for each document."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with Jaccard similarity >= 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum instead of token ids."""
    pieces = packing.tokenize_and_split(read_table(spark, data_dir, "documents"))
    return packing.assign_slots(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as prompts, then hash the turns and loss-span text parsed from each."""
    prompts = chat.format_conversations(
        conversations.withColumn("parts", chat.text_to_parts(F.col("text")))
    )
    parsed = prompts.withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "trained": F.array_join(
                chat.extract_spans(F.col("formatted"), F.col("loss_spans")), ""
            ),
        }
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Return the top five other vectors by inner product for each embedding whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize(F.col("embedding")).alias("vector")
    )
    return vector_search.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching URL rule, falling back to the URL's words."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = url_filter.count_words(pages, url_filter.strip_html(F.col("html")))
    return url_filter.classify_urls(
        pages.select("page_id", "url"), word_counts, URL_RULES
    ).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for each document."""
    scanned = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts per kind, a digest of the full regex match spans, and all spans."""

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("secrets", lambda span: span.kind != secret_scan.RANDOM)
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERNS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
        count_findings(secret_scan.RANDOM),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of doc_id assigns the row to `fold` out of `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
