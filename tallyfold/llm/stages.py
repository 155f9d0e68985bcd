"""Corpus pipeline stages. Each takes (spark, docs, data_dir), where `docs` is the previous stage's output.

Every stage except the last preserves its input columns, including extra columns of any name. Empty input gives empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import language, packing
from tallyfold.llm.decontamination import drop_leaks
from tallyfold.llm.jaccard_join import drop_near_duplicates
from tallyfold.llm.queries import read_table
from tallyfold.llm.secret_scan import redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the labeled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped. A null `lang` alone does not drop a row, and duplicate rows are
    either all kept or all dropped.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster. Null texts count as empty."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars` for modified texts. All rows are preserved."""
    redacted = redact_secrets(docs.select("text", F.struct("*").alias("before")))
    n_chars = F.when(F.col("text") != F.col("before.text"), F.length("text")).otherwise(
        F.col("before.n_chars")
    )
    updated_row = (
        F.col("before").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted.select(updated_row.alias("after")).select("after.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and packed sequence position. Null texts count as empty."""
    packed = packing.assign_slots(packing.tokenize_and_split(docs))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
