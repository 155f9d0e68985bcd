"""Report tests on small inputs with ties, nulls and boundary values. All expected results are hand-computed.

The names and malformed fields are synthetic.
"""

import datetime as dt
import math
from decimal import Decimal

import pytest

from tallyfold.cli import get_query_registry
from tallyfold.sources import schemas
from tests.datasets import write_tables
from tests.support import assert_rows_equal

QUERIES = get_query_registry()
day = dt.date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on input tables keyed by their names in `schemas`."""

    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path,
            {getattr(schemas, table).name: rows for table, rows in tables.items()},
        )
        return QUERIES[name](spark, data_dir)

    return run_query


def matches(*results, season=2010, division="D1"):
    """Build match rows from (date, home team, away team, home goals, away goals, result code) tuples."""
    return [
        ("L", division, season, date and day(date), *rest) for date, *rest in results
    ]


def quotes(symbol, *rows):
    """Build quote rows from (date, open, high, low, close, volume) tuples."""
    return [
        (symbol, date and day(date), *prices, None, volume)
        for date, *prices, volume in rows
    ]


def closes(symbol, prices):
    """Build quote rows from closing prices, spaced two days apart."""
    dates = (
        str(day("2015-01-01") + dt.timedelta(2 * index)) for index in range(len(prices))
    )
    return quotes(
        symbol,
        *(
            (date, None, None, None, float(price), None)
            for date, price in zip(dates, prices)
        ),
    )


def test_table_progression_includes_idle_teams_and_tied_ranks(run):
    rows = matches(
        ("2010-08-01", "A", "B", 2, 0, "H"),
        ("2010-08-08", "C", "B", None, 1, "D"),
        (None, "A", "Z", 9, 0, "H"),
    )
    day1, day2 = day("2010-08-01"), day("2010-08-08")
    assert_rows_equal(
        run(
            "league.table_progression",
            MATCHES=rows + matches(("2010-08-08", "D", None, 2, 0, "H")),
        ).drop("league", "season"),
        [
            *[
                (day1, "A", 1, 3, 2, 1),
                (day1, "C", 0, 0, 0, 2),
                (day1, "D", 0, 0, 0, 2),
                (day1, "B", 1, 0, -2, 4),
            ],
            *[(day2, "A", 1, 3, 2, 1), (day2, "D", 1, 3, 2, 1)],
            *[(day2, "B", 2, 1, -1, 3), (day2, "C", 1, 1, -1, 3)],
        ],
    )


def test_fixture_audit(run):
    valid_rows = matches(
        ("2010-08-01", "A", "B", 1, 0, "H"), ("2010-08-08", "B", "A", 1, 1, "D")
    )
    invalid_rows = matches(
        ("2010-08-01", "A", "B", 1, 0, "H"),
        ("2010-08-02", "A", "B", 1, 0, "D"),
        ("2010-08-03", "C", "C", 0, 1, "H"),
        ("2010-08-04", "a", None, 1, 0, "h"),
        division=None,
    )
    assert_rows_equal(
        run("league.fixture_audit", MATCHES=valid_rows + invalid_rows),
        [("L", "D1", 2010, 2, 2, 0, 0, 0, 0), ("L", None, 2010, 4, 4, 11, 1, 2, 2)],
    )


def test_head_to_head_uses_result_code_and_sorts_teams_by_code_point(run):
    rows = matches(
        ("2010-08-01", "a", "Z", 3, 1, "H"),
        ("2010-09-01", "Z", "a", 5, None, "A"),
        (None, "a", "Z", 0, 0, "D"),
        ("2010-10-01", "a", "Z", 7, 0, None),
        (None, "Z", "B", 1, 0, "H"),
    )
    assert_rows_equal(
        run("league.head_to_head", MATCHES=rows),
        [
            ("L", "Z", "a", 3, 0, 2, 1, 6, 3, day("2010-09-01")),
            ("L", "B", "Z", 1, 0, 1, 0, 0, 1, None),
        ],
    )


def test_unbeaten_runs_exclude_days_with_any_loss_and_break_ties_by_earliest_date(run):
    results = [(1, "H"), (2, "D"), (2, "D"), (3, "H"), (3, "A"), (4, "H"), (5, "H")]
    rows = matches(*((f"2010-08-0{n}", "A", "B", 0, 0, code) for n, code in results))
    rows += matches(("2010-08-05", "A", "C", 1, 0, "H"))
    assert_rows_equal(
        run("league.unbeaten_runs", MATCHES=rows),
        [
            ("L", "A", 2, day("2010-08-01"), day("2010-08-02")),
            ("L", "B", 1, day("2010-08-02"), day("2010-08-02")),
        ],
    )


def test_festival_date_range_is_inclusive(run):
    rows = matches(
        ("1999-09-15", "A", "B", 1, 0, "H"),
        ("1999-09-16", "A", "B", 4, 1, "H"),
        ("1999-09-20", "A", "B", None, 1, "H"),
        ("1999-10-03", "A", "B", 1, 1, None),
        ("1999-10-04", "A", "B", 2, 0, "H"),
        season=1999,
    )
    assert_rows_equal(
        run("league.festival_effect", MATCHES=rows),
        [("L", 2, 2, 3.5, 1.5, 50.0, 100.0)],
    )


def test_months_with_equal_scoring_rates_are_ranked_by_draw_rate(run):
    games = [
        (1, 3, "H"),
        (2, 2, "H"),
        (2, 4, None),
        (3, 3, "D"),
        (3, 3, "H"),
        (4, 1, "H"),
        (5, None, "H"),
    ]
    rows = matches(
        *(
            (f"2011-0{month}-01", "A", "B", goals, 0, code)
            for month, goals, code in games
        )
    )
    assert_rows_equal(
        run("league.month_scoring_rates", MATCHES=rows).drop("league"),
        [
            (1, 1, 3.0, 0.0, 1),
            (2, 2, 3.0, 0.0, 1),
            (3, 2, 3.0, 50.0, 3),
            (4, 1, 1.0, 0.0, 4),
        ],
    )


def test_schema_inference_selects_narrowest_compatible_type(run):
    raw_lines = [
        "a,b,c,d,e,f",
        "2147483647,2147483648,1,2018-02-28,2018-02-28",
        '"-04",1,2.5,,2018-02-30,,extra',
    ]
    lines = [
        ("x.csv", number, "matches", dt.datetime(2018, 1, 1), text)
        for number, text in enumerate(raw_lines, 1)
    ]
    assert_rows_equal(
        run("league.match_file_schemas", LANDED_LINES=lines).drop(
            "file_name", "column_position"
        ),
        zip(
            "abcdef",
            ["int", "bigint", "double", "date", "string", "string"],
            [2, 2, 2, 1, 2, 0],
        ),
    )


def test_membership_period_includes_join_date(run):
    sales = [("ann", "2022-01-09", "1")] * 2 + [
        ("ann", "2022-01-10", "1"),
        ("ann", "2022-01-11", "2"),
    ]
    sales += [("ann", "2022-01-12", "9"), ("ann", "2022-02-30", "1")]
    sales += [("bo", "2022-01-01", "1"), ("cy", "2022-01-01", "1")]
    members = [
        ("ann", "2022-03-01"),
        ("ann", "2022-01-10"),
        ("bo", "2022-01-02"),
        ("cy", None),
    ]
    assert_rows_equal(
        run(
            "dining.membership_effect",
            SALES=sales,
            MENU=[("1", "soup", 5), ("2", "water", None)],
            MEMBERS=members,
        ),
        [
            ("ann", day("2022-01-10"), 1, 2, 10, 5, 10.0, 2.5),
            ("bo", day("2022-01-02"), 1, 0, 5, 0, 5.0, None),
        ],
    )


def shop(orders, lines):
    """Build retail tables for (order, product, subtotal) `lines`. Product 1xx maps to category 1x and department 1."""
    products = sorted({product for _, product, _ in lines})
    return {
        "DEPARTMENTS": [(1, "one"), (2, "two")],
        "CATEGORIES": [
            (category, category // 10, None)
            for category in {product // 10 for product in products}
        ],
        "PRODUCTS": [
            (product, product // 10, f"p{product}", None, None, None)
            for product in products
        ],
        "CUSTOMERS": [(customer, *[None] * 8) for customer in (7, 8, 9)],
        "ORDERS": [(*order, None) for order in orders],
        "ITEMS": [
            (n, *ids, 1, amount and Decimal(amount), None)
            for n, (*ids, amount) in enumerate(lines)
        ],
    }


def test_rollup_sums_revenue_and_counts_distinct_orders(run):
    orders = [
        (1, "2014-01-31", 7),
        (2, "2014-01-01", 7),
        (2, "2014-01-01", 7),
        (3, None, 7),
    ]
    lines = [(1, 100, 1), (1, 110, 2), (1, 200, None), (2, 100, 4), (3, 100, 99)]
    assert_rows_equal(
        run("retail.revenue_rollup", **shop(orders, lines)).drop("order_month"),
        [
            *[
                ("category", 1, 10, 9, 3, 2),
                ("category", 1, 11, 2, 1, 1),
                ("category", 2, 20, 0, 1, 1),
            ],
            *[
                ("department", 1, None, 11, 4, 2),
                ("department", 2, None, 0, 1, 1),
                ("all", None, None, 11, 5, 2),
            ],
        ],
    )


def test_top_products_include_ties_for_third_place(run):
    lines = [
        (1, 100, 5),
        (1, 101, 5),
        (1, 102, 3),
        (1, 103, 1),
        (1, 103, 2),
        (1, 104, 2),
        (1, 110, None),
        (2, 104, 2),
    ]
    result_df = run(
        "retail.top_products_by_category",
        **shop([(1, "2014-01-31", 7), (2, "2014-02-01", 7)], lines),
    )
    assert_rows_equal(
        result_df.selectExpr(
            "month(order_month)", "product_name", "revenue", "revenue_rank"
        ),
        [
            (1, "p100", 5, 1),
            (1, "p101", 5, 1),
            (1, "p102", 3, 3),
            (1, "p103", 3, 3),
            (2, "p104", 2, 1),
        ],
    )


def test_abc_class_upper_bounds_are_inclusive(run):
    lines = [
        (1, 101, 40),
        (1, 100, 40),
        (1, 102, 15),
        (1, 103, 5),
        (1, 104, -3),
        (1, 105, None),
        (99, 103, 50),
    ]
    assert_rows_equal(
        run("retail.abc_classes", **shop([(1, None, 7)], lines)),
        [
            (100, 40, 1, 40, "A"),
            (101, 40, 2, 80, "A"),
            (102, 15, 3, 95, "B"),
            (103, 5, 4, 100, "C"),
        ],
    )


def test_customer_value_ignores_duplicates_and_includes_all_customers(run):
    orders = [
        (1, "2014-01-05", 7),
        (1, "2014-01-05", 7),
        (2, "2014-03-01", 7),
        (3, "soon", 8),
        (4, "2014-01-01", None),
    ]
    tables = shop(orders, [(1, 110, 3), (1, 100, None), (4, 110, 50)])
    assert_rows_equal(
        run("retail.customer_value", **tables | {"ITEMS": tables["ITEMS"] * 2}),
        [
            (7, 2, day("2014-01-05"), day("2014-03-01"), 3, 10),
            (8, 1, None, None, 0, None),
            (9, 0, None, None, 0, None),
        ],
    )


def test_cohort_retention_uses_calendar_months(run):
    dates = [
        (7, "2013-12-31"),
        (7, "2014-01-01"),
        (7, "2014-01-20"),
        (8, "2013-12-01"),
        (8, "2014-03-01"),
    ]
    dates += [(9, "2013-02-30"), (9, "2014-01-09"), (None, "2013-12-01")]
    december = day("2013-12-01")
    january = day("2014-01-01")
    assert_rows_equal(
        run(
            "retail.cohort_retention",
            ORDERS=[
                (n, date, customer, None) for n, (customer, date) in enumerate(dates)
            ],
        ),
        [
            (december, 0, 2, 2, 100.0),
            (december, 1, 1, 2, 50.0),
            (december, 3, 1, 2, 50.0),
            (january, 0, 1, 1, 100.0),
        ],
    )


def test_price_audit_validates_rounded_prices(run):
    rows = quotes(
        "X",
        ("2015-01-01", 1.0, 2.0, 1.0, 2.004, 5),
        ("2015-01-01", 1.0, 2.0, 1.0, 1.995, 0),
        ("2015-01-02", 1.0, 2.0, 1.0, 2.005, 5),
        ("2015-01-02", 1.0, 2.0, 0.004, 2.0, 5),
        ("2015-01-12", math.nan, 2.0, 1.0, 9.0, 5),
        (None, 1.0, 2.0, 1.0, 2.0, 5),
    )
    assert_rows_equal(
        run(
            "stock.price_audit",
            QUOTES=rows + quotes("Y", ("2015-01-01", 1.0, 1.0, 1.0, 1.0, None)),
        ),
        [("X", 6, 3, 2, 1, 2, 2, 1, 10), ("Y", 1, 1, 0, 0, 1, 0, 0, None)],
    )


def test_monthly_bars_aggregate_quotes_by_day_first(run):
    rows = quotes(
        "X",
        ("2015-01-31", 4.0, 6.0, 3.0, 5.005, 10),
        ("2015-01-02", 2.0, 9.0, 2.0, 3.0, 7),
        ("2015-01-02", 3.0, 4.0, 1.0, 2.0, 5),
        ("2015-01-01", 1.0, 99.0, None, 1.0, 100),
        ("2015-02-01", 1.0, 1.0, 1.0, 1.0, None),
    )
    assert_rows_equal(
        run("stock.monthly_bars", QUOTES=rows),
        [
            ("X", day("2015-01-01"), 3, 9, 1, Decimal("5.01"), 17, 2),
            ("X", day("2015-02-01"), 1, 1, 1, 1, 0, 1),
        ],
    )


def test_rolling_indicators_are_null_until_window_is_full(run):
    result_df = run(
        "stock.rolling_indicators", QUOTES=closes("X", [10] * 20 + [0] + [20] * 30)
    ).orderBy("trade_date")
    indicators = [tuple(row)[3:] for row in result_df.collect()]
    assert len(indicators) == 50
    assert_rows_equal(
        [
            (row_number, *indicators[row_number - 1])
            for row_number in (1, 19, 20, 21, 49, 50)
        ],
        [
            *[
                (1, None, None, None, None),
                (19, 0.0, None, None, None),
                (20, 0.0, 10.0, None, None),
            ],
            *[
                (21, 1.0, 10.5, None, math.sqrt(0.05)),
                (49, 0.0, 20.0, None, 0.0),
                (50, 0.0, 20.0, 16.0, 0.0),
            ],
        ],
    )


def test_beta_requires_thirty_returns_and_correlation_is_null_for_constant_prices(run):
    short_history = [
        (symbol, date + dt.timedelta(365), *rest)
        for symbol, date, *rest in closes("SHORT", [1, 2] * 15)
    ]
    rows = (
        closes("SWINGS", [1, 2] * 15 + [1]) + closes("FLAT", [5] * 31) + short_history
    )
    assert_rows_equal(
        run("stock.market_beta", QUOTES=rows),
        [("SWINGS", 30, 2.0, 1.0), ("FLAT", 30, 0.0, None)],
    )


def test_peak_high_day_breaks_ties_by_earliest_date_then_volume_then_close(run):
    tied_quotes = [
        (None, 9.0, 99),
        ("2015-01-02", 9.0, 99),
        ("2015-01-01", 9.0, None),
        ("2015-01-01", 2.0, 7),
    ]
    rows = quotes(
        "X",
        *(
            (date, None, 10.004, None, close, volume)
            for date, close, volume in tied_quotes
        ),
    )
    rows += quotes("X", ("2015-01-01", None, 9.995, None, 3.0, 7)) + quotes(
        "Y", (None, 1.0, math.nan, 1.0, 1.0, 1)
    )
    assert_rows_equal(
        run("stock.peak_high_day", QUOTES=rows), [("X", day("2015-01-01"), 10, 3, 7)]
    )


def test_backtest_buys_after_upward_crossover_but_not_on_equal_moving_averages(run):
    # Equal moving averages mean no position on day 51. Long on days 52-53, flat on 54 after the drop, re-entry on 55.
    rows = closes("X", [10] * 50 + [12, 15, 3, 20, 30]) + closes("YOUNG", [10] * 50)
    assert_rows_equal(
        run("stock.crossover_backtest", QUOTES=rows),
        [("X", 5, 3, 2, 3 / 12 * 30 / 20, 3.0)],
    )
