"""Tests that computing ranks and visits while sales are partitioned by customer preserves the dining job's results."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from tallyfold.operators import asof, joins
from tallyfold.plans.dining import job, loyalty, model, sql
from tallyfold.sources.schemas import DINING_TABLES, MEMBERS, MENU, SALES
from tallyfold.sources.tables import read_tables, table_path
from tests.support import (
    ALL_TABLES,
    LARGE_DATA_SETTINGS,
    make_arrow_table,
    assert_matches_sql,
    collect_rows,
    session_settings,
)

REGULAR_CUSTOMERS = [f"guest-{i}" for i in range(60)]
SALE_COUNT = 12_000


def write_dining_tables(data_dir, customer_ids):
    """Write synthetic dining tables that include unparseable dates, unknown products and duplicate sign-ups."""
    rng = random.Random(5)
    dates = [
        *(str(dt.date(2022, 1, 1) + dt.timedelta(offset)) for offset in range(90)),
        "unknown",
        None,
    ]
    product_ids = ["1", "2", "3", "off the menu", None]
    tables = {
        SALES.name: [
            tuple(map(rng.choice, (customer_ids, dates, product_ids)))
            for _ in range(SALE_COUNT)
        ],
        MENU.name: [("1", "soup", 4), ("2", "pie", None), ("3", "tea", 2)],
        MEMBERS.name: [
            ("house", dates[40]),
            *(
                (name, rng.choice(dates))
                for name in [None, *REGULAR_CUSTOMERS[:40]] * 2
            ),
        ],
    }
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, tables.get(table.name, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def test_customer_date_lookups_process_small_fraction_of_sales(
    spark, tmp_path, monkeypatch
):
    lookup_row_counts = []

    def lookup_spy(facts, *args, **kwargs):
        lookup_row_counts.append(facts.count())
        return joins.lookup(facts, *args, **kwargs)

    for module in (asof, loyalty):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    data_dir = write_dining_tables(tmp_path, REGULAR_CUSTOMERS)
    reports = job.run(
        *read_tables(spark, data_dir, *DINING_TABLES), str(tmp_path / "out")
    )
    assert len(lookup_row_counts) == 4
    assert sum(lookup_row_counts) < SALE_COUNT / 5
    assert_matches_sql(reports["member_ranking"], data_dir, sql.MEMBER_RANKING)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_all_reports_match_sql_with_skewed_customer(spark, tmp_path, settings):
    data_dir = write_dining_tables(
        tmp_path, [*REGULAR_CUSTOMERS, *["house", None] * 60]
    )
    sales_df, menu_df, members_df = read_tables(spark, data_dir, *DINING_TABLES)
    with session_settings(spark, settings):
        histories_df = model.build_customer_histories(
            sales_df, menu_df, model.join_dates(members_df)
        )
        unranked_df = histories_df.filter(
            "order_date >= join_date AND member_rank IS NULL"
        )
        assert collect_rows(unranked_df.select("customer_id").distinct()) == [
            ("house",)
        ]
        reports = job.run(sales_df, menu_df, members_df, str(tmp_path / "out"))
    assert len(reports) == 11
    for name, report_df in reports.items():
        assert_matches_sql(report_df, data_dir, getattr(sql, name.upper()))
