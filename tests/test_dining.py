"""Tests for the dining reports on a small dataset with hand-computed results."""

import datetime as dt

import pytest

from tallyfold.plans.dining import job, loyalty
from tallyfold.plans.dining.model import PointsScheme
from tallyfold.sources.schemas import DINING_TABLES
from tallyfold.sources.tables import LiteralRows
from tests.support import assert_rows_equal, make_df

SALES = [
    ("kim", "2022-03-01", "1"),
    ("kim", "2022-03-02", "1"),
    ("kim", "2022-03-05", "3"),
    ("kim", "2022-03-05", "3"),
    ("kim", "2022-05-09", "2"),
    ("lou", "2022-03-01", "03"),
    ("lou", "2022-03-02", "2"),
    ("lou", "unknown", "3"),
]
MENU = [("1", "soup", 4), ("2", "pie", 9), ("3", "tea", 2)]
MEMBERS = [("kim", "2022-04-01"), ("kim", "2022-03-05"), ("lou", "never")]
MARCH_1, MARCH_2, MARCH_5, MAY_9 = (
    dt.date(2022, *month_day) for month_day in [(3, 1), (3, 2), (3, 5), (5, 9)]
)

EXPECTED_RANKINGS = [
    ("kim", MARCH_1, "soup", 4, "N", None),
    ("kim", MARCH_2, "soup", 4, "N", None),
    ("kim", MARCH_5, "tea", 2, "Y", 1),
    ("kim", MARCH_5, "tea", 2, "Y", 1),
    ("kim", MAY_9, "pie", 9, "Y", 3),
    ("lou", MARCH_2, "pie", 9, "N", None),
    ("lou", None, "tea", 2, "N", None),
]
EXPECTED_RESULTS = {
    "customer_spend": [("kim", 21), ("lou", 11)],
    "visit_days": [("kim", 4), ("lou", 2)],
    "first_items": [("kim", "1", "soup")],
    "top_item": [("3", "tea", 3)],
    "favourite_items": [
        ("kim", "1", "soup", 2),
        ("kim", "3", "tea", 2),
        ("lou", "2", "pie", 1),
        ("lou", "3", "tea", 1),
    ],
    "first_after_joining": [("kim", MARCH_5, "tea")] * 2,
    "last_before_joining": [("kim", MARCH_2, "soup", 4)],
    "totals_before_joining": [("kim", 1, 8)],
    "loyalty_points": [("kim", 250), ("lou", 130)],
    "member_flag": [
        (*row[:4], "Y" if row[0] == "kim" else "N") for row in EXPECTED_RANKINGS
    ],
    "member_ranking": EXPECTED_RANKINGS,
}


@pytest.fixture
def tables(spark):
    return [
        make_df(spark, table, rows)
        for table, rows in zip(DINING_TABLES, (SALES, MENU, MEMBERS))
    ]


def test_job_builds_all_reports_from_literal_rows(spark, tmp_path):
    inputs = (
        LiteralRows(rows, table.schema.names)
        for table, rows in zip(DINING_TABLES, (SALES, MENU, MEMBERS))
    )
    reports = job.run_on_rows(spark, *inputs, str(tmp_path))
    assert reports.keys() == EXPECTED_RESULTS.keys()
    for name, expected in EXPECTED_RESULTS.items():
        assert_rows_equal(reports[name], expected)


def test_totals_count_all_purchases_when_distinct_is_false(tables):
    assert_rows_equal(
        loyalty.totals_before_joining(*tables, distinct=False), [("kim", 2, 8)]
    )


def test_custom_points_scheme(tables):
    assert_rows_equal(
        loyalty.loyalty_points(*tables[:2], PointsScheme(1, {"1": 3, "2": 0})),
        [("kim", 28), ("lou", 2)],
    )


def test_statement_carries_balance_forward_through_inactive_month(tables):
    statement_df = (
        loyalty.points_statement(*tables[:2])
        .filter("customer_id = 'kim'")
        .drop("customer_id")
    )
    assert_rows_equal(
        statement_df,
        [
            (MARCH_1, 160, 160),
            (dt.date(2022, 4, 1), 0, 160),
            (dt.date(2022, 5, 1), 90, 250),
        ],
    )
