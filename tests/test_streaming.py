"""Test that streams match batch results regardless of arrival order or batching, and recover from mid-batch failures.

The malformed lines are synthetic.
"""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.operators.joins import deduplicate_hot_keys
from tallyfold.sources.schemas import (
    ITEMS,
    LANDED_LINES,
    MATCHES,
    MEMBERS,
    MENU,
    ORDERS,
    QUOTES,
    SALES,
)
from tallyfold.sources.tables import read_table, stream_table, table_path
from tallyfold.streaming import queries, sql, stored
from tallyfold.streaming.dining import VisitStreaks
from tallyfold.streaming.retail import DailyRevenue, OrderStatusCounts
from tallyfold.streaming.runtime import await_all
from tallyfold.streaming.stock import MergedCloses
from tallyfold.streaming.stored import KeyedStateTable, make_sum_combiner
from tests.datasets import read_rows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
)

STREAMED_TABLES = {
    "daily_revenue": [ORDERS, ITEMS],
    "order_statuses": [LANDED_LINES],
    "loyalty_balances": [SALES],
    "visit_streaks": [SALES],
    "live_tables": [MATCHES],
    "merged_closes": [LANDED_LINES],
    "four_week_ranges": [QUOTES],
}


def write_input_batch(input_dir, table, rows):
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.schema, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def fail_after_writing(monkeypatch):
    """Inject a failure after a job writes a state table but before Spark commits the micro-batch."""
    write_once = stored.write_once

    def write_and_fail(df, path):
        write_once(df, path)
        if "unusable_lines" not in path:
            raise OSError("stopped for the test")

    monkeypatch.setattr(stored, "write_once", write_and_fail)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_out_of_order_input_and_restart(
    spark, messy_dir, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    for table in (MENU, MEMBERS):
        write_input_batch(input_dir, table, read_rows(messy_dir, table))

    def run_batch(batch_index):
        for table in STREAMED_TABLES[name]:
            write_input_batch(
                input_dir, table, read_rows(messy_dir, table)[batch_index::3]
            )
        return getattr(queries, name)(spark, str(input_dir), str(tmp_path / "state"))

    run_batch(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_after_writing(patch)
        run_batch(1)
    assert_matches_sql(run_batch(2), messy_dir, getattr(sql, name.upper()))
    assert not spark.streams.active


def test_streaming_partitioned_table_includes_partition_column(
    spark, messy_dir, tmp_path
):
    read_table(spark, messy_dir, MATCHES).write.partitionBy("division").parquet(
        table_path(str(tmp_path), MATCHES)
    )
    assert_matches_sql(
        queries.live_tables(spark, str(tmp_path)), messy_dir, sql.LIVE_TABLES
    )
    assert read_table(spark, str(tmp_path), MATCHES).columns == MATCHES.schema.names


def test_late_arriving_visit_merges_two_streaks(spark, tmp_path):
    def run_batch(*days):
        write_input_batch(
            tmp_path, SALES, [("ann", f"2022-01-{day:02d}", "1") for day in days]
        )
        streaks = queries.visit_streaks(
            spark, str(tmp_path), str(tmp_path / "state")
        ).collect()
        return sorted(
            (row.first_day.day, row.last_day.day, row.visit_days, row.purchases)
            for row in streaks
        )

    assert run_batch(1, 1, 15, 23) == [(1, 1, 1, 2), (15, 15, 1, 1), (23, 23, 1, 1)]
    assert run_batch(8, 15) == [(1, 15, 3, 5), (23, 23, 1, 1)]


def test_zero_count_status_is_dropped_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    state_dir = str(tmp_path / "state")

    def run_batch(file_name, day, *raw_lines):
        lines = [
            (file_name, n, "orders", dt.datetime(2014, 7, day), text)
            for n, text in enumerate(raw_lines, 1)
        ]
        write_input_batch(tmp_path, LANDED_LINES, lines)
        return queries.order_statuses(spark, str(tmp_path), state_dir)

    assert_rows_equal(
        run_batch("a.csv", 1, "1,d,5,PENDING", "x,d,5,PENDING"), [("PENDING", 1)]
    )
    assert_rows_equal(run_batch("b.csv", 2, "1,d,5,", "1,d"), [(None, 1)])
    assert_rows_equal(
        OrderStatusCounts(spark, state_dir).unusable_lines().drop("line_text"),
        [("a.csv", 2, "unreadable order_id"), ("b.csv", 2, "wrong number of fields")],
    )


def test_malformed_quote_lines_are_quarantined(spark, tmp_path):
    raw_lines = ["header", "2017-01-02,1,1,1,null,1,1"]
    write_input_batch(
        tmp_path,
        LANDED_LINES,
        [
            ("X_1.csv", n, "prices", dt.datetime(2017, 1, 3), text)
            for n, text in enumerate(raw_lines, 1)
        ],
    )
    assert_rows_equal(
        queries.merged_closes(spark, str(tmp_path), str(tmp_path / "state")), []
    )
    quarantined_df = MergedCloses(spark, str(tmp_path / "state")).unusable_lines()
    assert_rows_equal(
        quarantined_df, [("X_1.csv", 2, raw_lines[1], "unreadable close_price")]
    )


def test_state_table_ignores_replays_and_incomplete_writes_across_compactions(
    spark, tmp_path
):
    schema = "key string, total bigint"
    table = KeyedStateTable(spark, str(tmp_path), schema, ["key"], fan_in=2)
    assert_rows_equal(table.read(), [])
    (tmp_path / "0000000001-0000000001" / "1-unfinished").mkdir(parents=True)
    for batch_id, key in [
        (0, None),
        (1, "a"),
        (2, None),
        (2, None),
        (3, "b"),
        (3, "b"),
        (4, "a"),
    ]:
        table.merge(
            make_df(spark, schema, [(key, 1)]), batch_id, make_sum_combiner("key")
        )
    assert_rows_equal(table.read(), [(None, 2), ("a", 2), ("b", 1)])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_small_batch_reads_small_fraction_of_large_state_table(spark, tmp_path):
    schema = "key bigint, total bigint"
    table = KeyedStateTable(
        spark, str(tmp_path), schema, ["key"], bucket_rows=1000, fan_in=2
    )
    table.merge(
        spark.range(50_000).selectExpr("id AS key", "1L AS total"),
        0,
        make_sum_combiner("key"),
    )
    boundary_keys_df = make_df(
        spark, "key int, total bigint", [(0, 10), (49_999, 10), (None, 10)]
    )
    for batch_id in (1, 2):
        assert (
            spark.read.parquet(
                *table.rows_before(batch_id, boundary_keys_df).inputFiles()
            ).count()
            < 3000
        )
        table.merge(boundary_keys_df, batch_id, make_sum_combiner("key"))
    assert_rows_equal(
        table.read().groupBy("total").count(), [(1, 49_998), (21, 2), (20, 1)]
    )


def test_new_key_in_missing_bucket_returns_no_rows(spark, tmp_path):
    table = KeyedStateTable(
        spark, str(tmp_path), "key bigint, total bigint", ["key"], bucket_rows=1
    )
    table.replace(spark.range(100).selectExpr("0L AS key", "id AS total"), 0)
    assert_rows_equal(table.rows_before(1, make_df(spark, "key bigint", [(1,)])), [])


def test_stream_with_bucketed_state_matches_batch_result(spark, messy_dir, tmp_path):
    job = VisitStreaks(spark, str(tmp_path / "state"), bucket_rows=100)
    for batch_index in range(2):
        write_input_batch(tmp_path, SALES, read_rows(messy_dir, SALES)[batch_index::2])
        await_all(job.start(stream_table(spark, str(tmp_path), SALES)))
    assert list(tmp_path.rglob("bucket=*"))
    assert_matches_sql(job.read(), messy_dir, sql.VISIT_STREAKS)


def run_revenue_batch(spark, input_dir, order_ids, line_ids):
    """Run DailyRevenue on one day of synthetic orders with four lines each. Even line IDs have a null subtotal."""
    write_input_batch(
        input_dir, ORDERS, [(n, "2014-01-09", 1, "COMPLETE") for n in order_ids]
    )
    write_input_batch(
        input_dir,
        ITEMS,
        [(n, n // 4, 1, 1, Decimal("2.50") if n % 2 else None, None) for n in line_ids],
    )
    job = DailyRevenue(spark, str(input_dir / "state"), bucket_rows=500)
    streams = job.start(
        stream_table(spark, str(input_dir), ORDERS),
        stream_table(spark, str(input_dir), ITEMS),
    )
    await_all(streams)
    return job.read(), streams[0]


def test_redelivered_lines_are_deduplicated_without_state_store_rows(spark, tmp_path):
    run_revenue_batch(
        spark, tmp_path, range(100), [*range(1000), *range(200), *[7] * 5000]
    )
    result_df, query = run_revenue_batch(
        spark, tmp_path, range(500), [*range(600, 2000), *[7, 1999] * 5000]
    )
    assert_rows_equal(result_df, [(dt.date(2014, 1, 9), 500, 2000, Decimal("2500.00"))])
    assert (
        sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        == 0
    )


@pytest.mark.parametrize("table", ["arrivals", "orders", "days"])
def test_daily_revenue_recovers_from_failure_after_each_state_table_write(
    spark, tmp_path, table
):
    write_once = stored.write_once

    def write_and_fail(df, path, *partition_by):
        write_once(df, path, *partition_by)
        if f"/tables/{table}/" in path:
            raise OSError("stopped for the test")

    run_revenue_batch(spark, tmp_path, range(100), range(1000))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(stored, "write_once", write_and_fail)
        run_revenue_batch(spark, tmp_path, range(300), range(600, 1600))
    result_df, _ = run_revenue_batch(
        spark, tmp_path, range(200, 500), range(1200, 2000)
    )
    assert_rows_equal(result_df, [(dt.date(2014, 1, 9), 500, 2000, Decimal("2500.00"))])


def test_hot_keys_are_deduplicated_before_shuffle(spark):
    deduplicated_df, row_count = deduplicate_hot_keys(
        spark.range(30_000).selectExpr("IF(id % 3 = 0, NULL, id) AS id")
    )
    assert (deduplicated_df.count(), deduplicated_df.filter("id IS NULL").count()) == (
        20_001,
        1,
    )
    assert 24_000 < row_count < 36_000


def read_stored_lines(spark, input_dir):
    table_dir = input_dir / "state" / "tables" / "arrivals"
    return spark.read.parquet(str(table_dir), recursiveFileLookup=True).selectExpr(
        "*", "input_file_name() AS file"
    )


def test_stored_lines_are_colocated_by_order(spark, tmp_path):
    run_revenue_batch(spark, tmp_path, range(1000), range(4000))
    lines_df = read_stored_lines(spark, tmp_path)
    assert lines_df.select("file").distinct().count() > 4
    assert lines_df.select("order_id", "file").distinct().count() == 1000


def test_skewed_order_lines_are_split_across_tasks_and_deduplicated(spark, tmp_path):
    for line_ids in ([*range(20_000), *range(5000)], range(10_000, 30_000)):
        write_input_batch(
            tmp_path, ITEMS, [(n, 0, 1, 1, Decimal("0.10"), None) for n in line_ids]
        )
        result_df, _ = run_revenue_batch(spark, tmp_path, [0], [])
    assert_rows_equal(result_df, [(dt.date(2014, 1, 9), 1, 30_000, Decimal("3000.00"))])
    assert (
        max(
            count
            for _, count in read_stored_lines(spark, tmp_path)
            .groupBy("file")
            .count()
            .collect()
        )
        < 15_000
    )
