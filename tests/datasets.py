"""Test dataset builders. All malformed values, names and addresses in this module are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyfold.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    LANDED_LINES,
    MATCHES,
    MEMBERS,
    ORDERS,
    PRODUCTS,
    QUOTES,
    SALES,
    Table,
)
from tallyfold.sources.tables import table_path
from tests.support import ALL_TABLES, make_arrow_table

Rows = list[tuple]

_HOT_KEY_ROWS = 3000
BAD_DATES = (
    "2022-02-30",
    "2022-2-3",
    " 2022-02-03",
    "2022-02-03 ",
    "2022-02-03\n",
    "0000-01-01",
    "٢٠٢٢-٠٢-٠٣",
    "",
)
BAD_NUMBERS = (
    "+7",
    "-0",
    " 7",
    "7 ",
    "1e3",
    "NaN",
    ".5",
    "5.",
    "2.005",
    "-2.005",
    "2147483648",
    "9223372036854775808",
    "٧",
)


def read_rows(data_dir: str, table: Table) -> Rows:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Rows]) -> str:
    """Write every table to `output_dir`. Tables missing from `rows_by_table` are written empty."""
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            table_path(str(output_dir), table),
        )
    return str(output_dir)


def build_messy_tables(data_dir: str) -> dict[str, Rows]:
    """Load the tables in `data_dir`, inject nulls, edge cases, hot keys and duplicates, and randomize row order."""
    rng = random.Random(7)
    tables = {table.name: read_rows(data_dir, table) for table in ALL_TABLES}

    def inject_nulls(table: Table, skip_columns: int) -> None:
        """Randomly null fields after the first `skip_columns` columns. Duplicate rows remain identical."""
        corrupted = {
            row: row[:skip_columns]
            + tuple(
                None if rng.random() < 0.03 else value for value in row[skip_columns:]
            )
            for row in tables[table.name]
        }
        tables[table.name] = [corrupted[row] for row in tables[table.name]]

    for table in (CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, ITEMS, MATCHES, QUOTES):
        inject_nulls(table, skip_columns=1)
    for table in (SALES, MEMBERS):
        inject_nulls(table, skip_columns=0)

    edge_cases = {
        **_retail_edge_cases(rng),
        **_dining_edge_cases(),
        MATCHES.name: _match_edge_cases(),
        QUOTES.name: _quote_edge_cases(),
    }
    for name, rows in {
        **edge_cases,
        LANDED_LINES.name: _landed_line_edge_cases(),
    }.items():
        tables[name] += rows
        rng.shuffle(tables[name])
    return tables


def _retail_edge_cases(rng: random.Random) -> dict[str, Rows]:
    def make_line_item(
        line_id: int, order_id: int | None, product_id: int | None, amount: str | None
    ) -> tuple:
        price = amount and Decimal(amount)
        return line_id, order_id, product_id, 1, price, price

    large_order_id = 900_001
    duplicate_order_id = 900_002
    max_id = 2**63 - 1
    orders = [
        (large_order_id, "2013-08-31 23:59:59.9", 3, "CANCELED"),
        *[(duplicate_order_id, "2013-08-01", 4, "COMPLETE")] * _HOT_KEY_ROWS,
        (max_id, "2013-08-32 00:00:00.0", 4, "COMPLETE"),
        (max_id - 1, "2015-01-01", 5, "COMPLETE"),
        (-5, "2014-06-30T12:00", 999_999, None),
    ]
    items = [
        *(
            make_line_item(1_000_000 + n, large_order_id, rng.randrange(1, 400), "0.35")
            for n in range(_HOT_KEY_ROWS)
        ),
        *(make_line_item(2_000_000 + n, None, 1, "1.00") for n in range(_HOT_KEY_ROWS)),
        *[make_line_item(3_000_000, max_id, 2, "-0.01")] * _HOT_KEY_ROWS,
        make_line_item(3_000_001, duplicate_order_id, 3, "10.01"),
        make_line_item(3_000_002, max_id - 1, 4, None),
        make_line_item(3_000_003, -5, -7, "99999999.99"),
    ]
    customers = [
        (-n, "Test", "Person", email, "x", street, "Nowhere", "ZZ", zipcode)
        for n, (email, street, zipcode) in enumerate(
            [
                (" ÉLAN@example.invalid ", "1 Test Way", "01"),
                ("élan@example.invalid", "2 Test Way", "02"),
                ("", " 2 TEST WAY", "02 "),
                (" ", "2 Test Way", "2"),
                (None, "22 Test Way", "0"),
                (None, "2 Test Way", None),
            ],
            start=1,
        )
    ]
    return {ORDERS.name: orders, ITEMS.name: items, CUSTOMERS.name: customers}


def _dining_edge_cases() -> dict[str, Rows]:
    sales = [
        *[("hot", "2022-05-05", "3")] * _HOT_KEY_ROWS,
        *[
            ("hot", "2022-05-04", "1"),
            ("hot", "2022-09-01", "30"),
            ("", "2022-05-05", "1"),
        ],
        *[
            ("off menu", "2022-01-01", "03"),
            ("off menu", "2022-01-02", "1"),
            ("unpriced", "2022-01-01", "30"),
        ],
        *(("undated", text, "1") for text in BAD_DATES),
    ]
    members = [
        *[("hot", "2022-05-05")] * 500,
        ("hot", "2022-08-01"),
        ("off menu", "2022-01-01"),
        ("undated", "2022-01-01"),
    ]
    return {
        SALES.name: sales,
        MEMBERS.name: [*members, ("unpriced", "soon"), (None, "2022-01-01")],
    }


def _match_edge_cases() -> Rows:
    day = dt.date(2013, 10, 3)
    draws = [
        ("level", "D1", 2009, day, home, away, 1, 1, "D")
        for home in "ABCD"
        for away in "ABCD"
        if home != away
    ]
    return [
        *draws,
        *[("hot", "D1", 2013, day, "Émile", "Zed", 2, 0, "H")] * _HOT_KEY_ROWS,
        ("hot", "D1", 2013, day + dt.timedelta(1), "Zed", "Émile", None, 3, "A"),
        ("hot", "D1", 2013, day + dt.timedelta(2), None, None, 1, 1, "D"),
        ("alone", "D1", 2000, None, "Solo", "Solo", None, None, "h"),
        ("unplayed", "D1", 2016, None, None, None, None, None, None),
        ("new", None, 2017, None, "Up", "Down", None, None, None),
    ]


def _quote_edge_cases() -> Rows:
    def make_quote(
        symbol: str, days: int | None, price: float | None, volume: int | None = 3
    ) -> tuple:
        return (
            symbol,
            None if days is None else dt.date(2016, 1, 1) + dt.timedelta(days),
            *[price] * 5,
            volume,
        )

    prices = (
        1.005,
        -1.005,
        59.995,
        59.994,
        80.005,
        0.004,
        99999999.994,
        99999999.995,
        math.nan,
        math.inf,
        None,
    )
    return [
        *(make_quote("EDGE", day, price, day - 2) for day, price in enumerate(prices)),
        *(make_quote("FLAT", day, 0.1) for day in range(60)),
        *(
            make_quote("TWICE", day, price)
            for day, price in enumerate([3.0, 3.0, 1.0, 3.0, 6.0, 2.0])
        ),
        *[make_quote("HOT", 5, 12.5)] * _HOT_KEY_ROWS,
        make_quote("OLD", -20_000, 1.0),
        make_quote("VOID", None, None, None),
    ]


def _landed_line_edge_cases() -> Rows:
    long_text = '"' + 'a ""b"", c ' * 5000 + '"'
    files = {
        ("order_items", "odd_items.csv"): [
            "",
            "  ",
            "\t",
            ",,,,,",
            '"","1"',
            *(",".join([x] * 6) for x in BAD_NUMBERS),
        ],
        ("products", "odd_products.csv"): [
            f'1,2,"""",{long_text},"3.5", x ',
            '#1,2,",",\\,4,"a\\"',
            "1,2,a,b,3,c,",
        ],
        ("orders", "odd_a.csv"): [
            "1,,x,",
            "2,d,+3,NEW",
            "7,d,3",
            "",
            *["777777,d,1,HOT"] * _HOT_KEY_ROWS,
            "777777,d,1,LAST",
        ],
        ("orders", "odd_b.csv"): [
            '"2",d,3,"NEWER, STILL"',
            "9223372036854775808,d,3,NEW",
        ],
        ("prices", "ODD.csv"): [
            "2017-01-02,1,1,1,1,1,1",
            *(f"2017-01-02,1,1,1,{x},1,{x}" for x in BAD_NUMBERS),
        ],
        ("prices", "ODD_1_2.csv"): [
            "",
            *(f"{text},1,1,1,1,1,1" for text in BAD_DATES if "\n" not in text),
        ],
        ("matches", "twice_2018.csv"): [
            'FTHG,"FTHG",,Div,div,Date,Big,Part',
            "1,x,2,D1,d,2018-01-01,2147483648,1.5,extra",
            " ",
        ],
        ("matches", "headless_2018.csv"): [" ", "D1,2018"],
        ("matches", "bare_2018.csv"): ["Div,Season"],
        ("matches", "hot_2018.csv"): ["Season,Div", *["2018,D1"] * _HOT_KEY_ROWS],
    }
    return [
        (file_name, line_number, feed, dt.datetime(2020, 9, 27, 2, 30), text)
        for (feed, file_name), lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
