"""Stock report tests on a few quotes with hand-computed results."""

import datetime as dt
from decimal import Decimal

from tallyfold.plans.stock import job, series
from tallyfold.sources.schemas import QUOTES
from tests.support import assert_rows_equal, make_df

QUOTE_FILE = """Date,Open,High,Low,Close,Adj Close,Volume
2015-01-02,1,80.004,1,59.994,1.005,0
2016-01-04,1,80.006,1,59.996,1,3
2016-02-01,1,null,1,null,1,7
2016-02-02,1,70,1,null,1,null
"""


def test_job_rounds_prices_before_comparing(spark, tmp_path):
    (tmp_path / "ACME.csv").write_text(QUOTE_FILE)
    reports = job.run_on_files(
        spark, str(tmp_path / "*.csv"), str(tmp_path / "reports")
    )
    assert_rows_equal(
        reports["headline"], [("ACME", 4, Decimal("59.995"), 7, 0, 1, 25.0)]
    )
    assert_rows_equal(
        reports["yearly_max_high"],
        [("ACME", 2015, Decimal("80.00")), ("ACME", 2016, Decimal("80.01"))],
    )
    assert_rows_equal(
        reports["monthly_average_close"],
        [("ACME", 1, Decimal("59.995")), ("ACME", 2, None)],
    )
    assert_rows_equal(
        reports["normalized_prices"]
        .filter("close_price > 0")
        .select("adj_close", "hv_ratio"),
        [(Decimal("1.01"), None), (Decimal("1.00"), Decimal("26.67"))],
    )
    raw_stats_df = (
        reports["summary"]
        .filter("column_name = 'close_price'")
        .select("value_count", "min_value", "max_value")
    )
    assert_rows_equal(raw_stats_df, [(2, 59.994, 59.996)])
    assert_rows_equal(
        reports["input_profile"].filter("column_position = 8"),
        [("volume", 8, "bigint", 4, 1)],
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    def make_date(day):
        return dt.date(2016, 1, day)

    closes = {"FALLS": [3.0, 3.0, 1.0, 2.0, 3.0, 6.0, 2.0], "RISES": [1.0, 1.0, 2.0]}
    quotes = [
        (symbol, make_date(day), None, None, None, close, None, None)
        for symbol, prices in closes.items()
        for day, close in enumerate(prices, 1)
    ]
    assert_rows_equal(
        series.max_drawdown(make_df(spark, QUOTES, quotes)),
        [
            ("FALLS", 2 / 3, make_date(1), make_date(3), make_date(5)),
            ("RISES", 0.0, None, None, None),
        ],
    )
