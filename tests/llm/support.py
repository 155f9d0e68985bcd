"""Helpers for building small synthetic test corpora from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "en": "th er an ing tion wh sh ly ed ou",
    "de": "sch ung ein keit ch pf tz ü ä ß",
    "fr": "eau eux oi é è ç que ier elle ai",
    "es": "ción ñ os as ll rr ado ez ja í",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "1234 !!",
    "\ufeff\x00 𝔘𝔫𝔦 İẞ 日本語 🙂",
    "long " * 150_000,
    "y" * 70_000,
]


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "en") -> str:
    return " ".join(words(rng, count, lang))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names.split(), F.lit("extra")))


def values(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by doc_id."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
