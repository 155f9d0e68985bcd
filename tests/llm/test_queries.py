"""Check queries that have a SQL equivalent against DuckDB on the sample tables."""

import duckdb
import pytest

from tallyfold.llm import queries, sql
from tests.support import assert_rows_equal

CASES = {
    "near_duplicates": (queries.near_duplicates, sql.LINK_COUNTS),
    "chat_digests": (
        lambda spark, data_dir: queries.chat_digests(
            queries.read_table(spark, data_dir, "conversations")
        ),
        sql.CONVERSATION_DIGESTS,
    ),
    "nearest_vectors": (queries.nearest_vectors, sql.NEAREST_VECTORS),
    "url_verdicts": (queries.url_verdicts, sql.URL_RULE_MATCHES),
    "benchmark_leaks": (queries.benchmark_leaks, sql.VERBATIM_LEAKS),
    "secret_findings": (queries.secret_findings, sql.SECRET_COUNTS),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, sample_dir, name):
    query, statement = CASES[name]
    connection = duckdb.connect()
    for table in ("documents", "conversations", "embeddings", "pages", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(statement)
    assert_rows_equal(
        query(spark, sample_dir).select(expected.columns), expected.fetchall()
    )
