"""Pipeline that turns raw documents into packed training sequences.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm import packing, stages
from tallyfold.llm.queries import read_table
from tallyfold.session import build_session
from tallyfold.sources.storage import materialize, publish, scratch_tables

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each),
    ("decontamination", stages.drop_contaminated),
    ("secret_scan", stages.redact),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the documents in `sf_dir` and return the packed chunks of those that remain.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage, so
    losing an executor recomputes at most one stage. Only the final table is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack documents into training sequences."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder to publish the sequences in")
    options = parser.parse_args()
    publish(
        packing.assemble_sequences(run(build_session(), options.input)),
        options.output,
        "sequences",
    )
