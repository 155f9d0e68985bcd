"""Tests for upserting delivered files into stored tables. Results are hand-computed; malformed lines are synthetic."""

import datetime as dt
import os
from decimal import Decimal

from tallyfold.cli import main
from tallyfold.plans.league import delivery as league
from tallyfold.plans.retail import delivery as retail
from tallyfold.plans.retail import job as retail_job
from tallyfold.plans.retail import sql as retail_sql
from tallyfold.plans.retail.history import publish_status_history
from tallyfold.plans.stock import delivery as stock
from tallyfold.sources.csv_files import read_landing
from tallyfold.sources.schemas import (
    CATEGORIES,
    DEPARTMENTS,
    ITEMS,
    LANDED_LINES,
    MATCHES,
    ORDERS,
    PRODUCTS,
    QUOTES,
    RETAIL_TABLES,
)
from tallyfold.sources.storage import read_published
from tallyfold.sources.tables import read_tables
from tests.datasets import write_tables
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_rows


def landing_timestamp(day):
    return dt.datetime(2018, 7, day)


def write_landing_files(landing_dir, *files):
    """Write each (feed, name, landing day, text) tuple as a file and return the equivalent LANDED_LINES rows."""
    for feed, name, day, text in files:
        path = landing_dir / feed / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(
            path,
            (0, landing_timestamp(day).replace(tzinfo=dt.timezone.utc).timestamp()),
        )
    return [
        (name, line_number, feed, landing_timestamp(day), line)
        for feed, name, day, text in files
        for line_number, line in enumerate(text.split("\n"), 1)
    ]


def test_reads_landing_directory_as_landed_lines(spark, tmp_path):
    lines = write_landing_files(
        tmp_path,
        ("orders", "a b.csv", 1, "1,d\n\n2"),
        ("prices", "X_[1].csv", 2, "header"),
    )
    assert_rows_equal(read_landing(spark, str(tmp_path)), lines)


def test_single_retail_report_from_landed_files_is_idempotent(spark, tmp_path):
    write_landing_files(
        tmp_path / "in",
        (
            "orders",
            "a.csv",
            2,
            "1,2014-07-01,7,CANCELED\n2,soon,7,COMPLETE\n3,2014-07-01,7,",
        ),
        ("orders", "b.csv", 1, "1,2014-07-01,7,COMPLETE"),
        (
            "order_items",
            "c.csv",
            1,
            '11,2,5,1,"19,99",1\n12,1,5,1,2.50,1\n13,3,5,1,9,9\n1e3,1,5,1,9,9',
        ),
        ("products", "d.csv", 1, "5,20,Rake,,1,\n5,10"),
    )
    existing_tables = {
        DEPARTMENTS.name: [(1, "old"), (2, "new")],
        CATEGORIES.name: [(10, 1, None), (20, 2, None)],
        PRODUCTS.name: [(5, 10, "Rake", None, None, None)],
        ORDERS.name: [(1, "2014-06-30", 7, "PENDING")] * 2,
        ITEMS.name: [(10, 1, 5, 1, Decimal(4), None)] * 2,
    }
    data_dir = write_tables(tmp_path, existing_tables)
    output_dir = tmp_path / "out"
    report_name = "monthly_department_revenue"
    for _ in range(2):
        main(
            [
                "job",
                "retail",
                data_dir,
                str(output_dir),
                "--landed",
                str(tmp_path / "in"),
                "--report",
                report_name,
            ]
        )
        assert_rows_equal(
            read_published(spark, str(output_dir), report_name),
            [
                (dt.date(2014, 7, 1), 2, 2, 1, Decimal("6.50"), None),
                (None, 2, 1, 1, None, None),
            ],
        )
    assert_rows_equal(
        read_published(spark, str(output_dir), "unusable_lines").drop("line_text"),
        [
            ("c.csv", 4, "unreadable order_item_id"),
            ("d.csv", 2, "wrong number of fields"),
        ],
    )
    published = {path.name for path in output_dir.iterdir()}
    assert published == {
        report_name,
        "unusable_lines",
        PRODUCTS.name,
        ORDERS.name,
        ITEMS.name,
    }


def test_order_upsert_replaces_entire_row_and_deduplicates_unmatched_rows(
    spark, tmp_path
):
    lines = write_landing_files(
        tmp_path / "in", ("orders", "a.csv", 1, "1,,,\n4,d,8,NEW\n,d,8,NEW")
    )
    existing_rows = [
        (1, "d", 7, "NEW"),
        (2, "d", 7, "DONE"),
        (3, None, None, None),
        (None, "d", 7, "LOST"),
    ]
    data_dir = write_tables(
        tmp_path, {ORDERS.name: existing_rows * 2, LANDED_LINES.name: lines}
    )
    tables = read_tables(spark, data_dir, *RETAIL_TABLES, LANDED_LINES)
    merged_df = retail.run(*tables, str(tmp_path / "out"), only="orders_by_status")[
        ORDERS.name
    ]
    assert merged_df.schema == ORDERS.schema
    assert_rows_equal(
        merged_df, [(1, None, None, None), *existing_rows[1:], (4, "d", 8, "NEW")]
    )


def test_delivery_reports_match_full_job_on_merged_tables(spark, messy_dir, tmp_path):
    *existing_tables, lines_df = read_tables(
        spark, messy_dir, *RETAIL_TABLES, LANDED_LINES
    )
    delivery_outputs = retail.run(
        *existing_tables, lines_df, str(tmp_path / "delivery")
    )
    merged_tables = [
        delivery_outputs.get(table.name, df)
        for table, df in zip(RETAIL_TABLES, existing_tables)
    ]
    for name, report_df in retail_job.run(
        *merged_tables, str(tmp_path / "job")
    ).items():
        assert not report_df.isEmpty()
        assert delivery_outputs[name].schema == report_df.schema
        assert_rows_equal(delivery_outputs[name], collect_rows(report_df))


def test_delivered_matches_close_their_season(spark, tmp_path):
    header = "Season,Div,HomeTeam,AwayTeam,FTHG,FTAG\n"
    write_landing_files(
        tmp_path / "in",
        (
            "matches",
            "L_2018.csv",
            1,
            header
            + "2018,D1,04,B,0,5\n2018,D1,B,C,1,1\n2018,D1,C,04,0,1\nx,D1,B,C,1,1",
        ),
        ("matches", "L_again.csv", 1, header + "2018,D1,04,B,2,0"),
    )
    existing_matches = [
        (2016, "C", "Z"),
        (2016, "Z", "C"),
        (2017, "04", "B"),
        (2017, "B", "04"),
        *[(2018, "C", "04")] * 2,
    ]
    existing_df = make_df(
        spark,
        MATCHES,
        [
            ("L", "D1", season, None, *teams, 1, 0, "H")
            for season, *teams in existing_matches
        ],
    )
    reports = league.run(
        existing_df, read_landing(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert_rows_equal(
        reports["closed_seasons"].drop("league", "season"),
        [
            ("04", 6, 3, 1, False, 1, 2),
            ("C", 1, -1, 2, True, None, 1),
            ("B", 1, -2, 3, True, 1, 1),
        ],
    )
    assert_rows_equal(
        reports["unusable_lines"],
        [("L_2018.csv", 5, "x,D1,B,C,1,1", "unreadable season")],
    )
    assert reports[MATCHES.name].count() == reports["standings"].count() == 7


def test_latest_valid_quote_replaces_all_rows_for_same_date(spark, tmp_path):
    lines = write_landing_files(
        tmp_path / "in",
        (
            "prices",
            "X_1.csv",
            1,
            "header\n2016-12-30,1,80.005,1,59.994,1,3\n2017-01-02,1,1,1,70,1,N/A",
        ),
        ("prices", "X_2.csv", 2, "header\n2016-12-30,1,1,1,5d,1,1\n2017,1,1,1,1,1,1"),
    )
    existing_rows = [
        ("X", dt.date(2016, 12, day), 1.0, 1.0, 1.0, 60.0, 1.0, 9)
        for day in (29, 29, 30, 30)
    ]
    reports = stock.run(
        make_df(spark, QUOTES, existing_rows),
        make_df(spark, LANDED_LINES, lines),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        reports["yearly_figures"],
        [
            ("X", 2016, 3, 1, Decimal("59.996667"), Decimal("80.01"), 9, 3, 1, 100 / 3),
            ("X", 2017, 1, 1, 70, 1, None, None, 0, 0.0),
        ],
    )
    assert (
        reports["unusable_lines"].count() == 2
        and reports["headline"].first().row_count == 4
    )


def test_status_changes_produce_validity_intervals(spark, tmp_path):
    lines = write_landing_files(
        tmp_path,
        ("orders", "a", 1, "1,d,7,NEW\n2,d,7,"),
        ("orders", "b", 2, "1,d,7,\n1,d,7,NEW\n2,d,7,"),
    )
    existing_df = make_df(
        spark, ORDERS, [(1, "d", 7, "NEW")] * 2 + [(3, "d", 7, "DONE")]
    )
    assert_rows_equal(
        publish_status_history(
            existing_df, make_df(spark, LANDED_LINES, lines), str(tmp_path / "out")
        ),
        [
            (1, 1, "NEW", None, landing_timestamp(2), False),
            (1, 2, None, landing_timestamp(2), landing_timestamp(2), False),
            (1, 3, "NEW", landing_timestamp(2), None, True),
            (2, 1, None, landing_timestamp(1), None, True),
            (3, 1, "DONE", None, None, True),
        ],
    )


def test_status_history_matches_sql_for_skewed_orders(spark, messy_dir, tmp_path):
    orders_df, lines_df = read_tables(spark, messy_dir, ORDERS, LANDED_LINES)
    history_df = publish_status_history(
        orders_df, lines_df, str(tmp_path), max_task_rows=1
    )
    assert_matches_sql(history_df, messy_dir, retail_sql.ORDER_STATUS_HISTORY)
