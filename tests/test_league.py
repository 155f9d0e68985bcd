"""Check the league reports against hand-calculated results for a four-team season."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyfold.plans.league import job, standings
from tallyfold.sources.schemas import MATCHES
from tests.support import assert_rows_equal, make_df, collect_rows

SEASON_FILE = """Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR
D1,2009,2009-08-12,A,B,2,0,H
D1,2009,2009-08-12,C,D,1,1,D
D1,2009,2009-09-16,C,A,0,1,A
D1,2009,2009-09-16,B,D,3,1,H
D1,2009,2009-10-14,D,A,2,2,D
D1,2009,2009-10-14,B,C,0,1,A
D2,2013,2013-10-14,E,F,4,3,H
"""


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("league")
    (tmp_dir / "north.csv").write_text(SEASON_FILE)
    return job.run_on_files(spark, str(tmp_dir / "north.csv"), str(tmp_dir / "reports"))


def games(spark, season, *results):
    return make_df(
        spark,
        MATCHES,
        [("L", "D1", season, dt.date(season, 9, 1), *result) for result in results],
    )


def test_standings(reports):
    expected = [
        ("A", 5, 2, 2, 0, 1, 7, 3, Decimal("66.67"), 1),
        ("C", 2, 2, 1, 1, 1, 4, 0, Decimal("33.33"), 2),
        ("B", 3, 4, 1, 2, 0, 3, -1, Decimal("33.33"), 3),
        ("D", 4, 6, 0, 1, 2, 2, -2, Decimal("0.00"), 4),
    ]
    for name in ("standings", "season_table"):
        assert_rows_equal(reports[name], [("north", 2009, *row) for row in expected])


def test_champions_relegation_and_title_race_gaps(reports):
    assert_rows_equal(reports["champions"].select("team", "titles"), [("A", 1)])
    assert_rows_equal(reports["relegated"].select("team"), [("B",), ("D",)])
    assert_rows_equal(reports["title_race_gaps"], [("north", 2009, "A", 3, 4, 5)])


def test_monthly_reports(reports):
    totals = reports["monthly_goals"].select(
        "season", "month_num", "total_goals_scored"
    )
    assert_rows_equal(
        totals, [(2009, 8, 4), (2009, 9, 5), (2009, 10, 5), (2013, 10, 7)]
    )
    assert_rows_equal(
        reports["peak_months"].select("month_name"), [("September",), ("October",)]
    )
    assert_rows_equal(
        reports["month_histogram"].filter("goals > 0"),
        [("north", 6, Decimal("10.0"), Decimal("10.1"), 1, 7)],
    )


def test_headline_breaks_month_ties_by_calendar_order(reports):
    assert_rows_equal(reports["headline"], [("north", "A", 2009, "A", "September")])


def test_tied_leaders_share_title_and_produce_no_title_race_gaps(spark):
    results = [
        ("A", "C", 1, 0, "H"),
        ("C", "A", 0, 1, "A"),
        ("B", "D", 1, 0, "H"),
        ("D", "B", 0, 1, "A"),
    ]
    standings_df = standings.standings(
        games(spark, 2001, *results, ("Only at home", "D", 9, 0, "H"))
    )
    assert collect_rows(standings.champions(standings_df).select("team")) == [
        ("A",),
        ("B",),
    ]
    assert_rows_equal(standings.title_race_gaps(standings_df), [])


def test_relegates_bottom_two_teams_per_season(spark):
    def make_round_robin(season, teams):
        results = [
            (a, b, int(a < b), int(a > b), "H" if a < b else "A")
            for a in teams
            for b in teams
            if a != b
        ]
        return games(spark, season, *results)

    standings_df = standings.standings(
        make_round_robin(2001, "ABCD").union(make_round_robin(2002, "ABCDEF"))
    )
    relegated = collect_rows(standings.relegated(standings_df).select("season", "team"))
    assert relegated == [(2001, "C"), (2001, "D"), (2002, "E"), (2002, "F")]
