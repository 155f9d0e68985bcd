import csv
import datetime as dt
import io
import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyfold.functions.calendar import month_name, calendar_months_between
from tallyfold.functions.csv_text import field_text, split_fields
from tallyfold.functions.money import from_cents, rounded_ratio, to_cents
from tallyfold.functions.parsing import parse_date_prefix, parse
from tallyfold.sources.schemas import DATE, DOUBLE, INT, MONEY
from tests.support import make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_prices_round_half_up_by_decimal_representation(spark):
    rng = random.Random(1)
    half_cents = [
        (rng.randrange(10**digits) * 2 + 1) / 200
        for digits in range(1, 11)
        for _ in range(500)
    ]
    whole_cents = [
        rng.randrange(10**digits) / 100 for digits in range(1, 11) for _ in range(100)
    ]
    prices = [
        math.nextafter(price, target)
        for price in half_cents + whole_cents
        for target in (0, price, math.inf)
    ]
    prices += [-price for price in prices] + [99999999.994]
    expected = [
        Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price in prices
    ]
    assert (
        evaluate(spark, "x double", zip(prices), from_cents(to_cents("x"))) == expected
    )


def test_invalid_prices_become_null(spark):
    prices = [None, math.nan, math.inf, -math.inf, 99999999.995, -1e300]
    assert evaluate(spark, "x double", zip(prices), to_cents("x")) == [None] * len(
        prices
    )


def test_ratios_avoid_double_rounding(spark):
    rng = random.Random(2)
    pairs = [
        (
            Decimal(rng.randrange(-(10**6), 10**6)) / 100,
            rng.choice([-8, 2, 3, 4, 8, 200]),
        )
        for _ in range(500)
    ]
    pairs.append((Decimal("5000000000000.00"), 10**15 + 1))
    with localcontext(prec=60):
        expected = [
            (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount, count in pairs
        ]
    ratio = rounded_ratio(F.col("amount"), F.col("count"), 18, 2)
    rows = [*pairs, (Decimal(1), 0), (None, 1)]
    assert evaluate(spark, "amount decimal(28,2), count bigint", rows, ratio) == [
        *expected,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            INT,
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "2.5", " 7", "7\n", "1e3", "٧", ""],
        ),
        (
            MONEY,
            {"2.005": Decimal("2.01"), "-2.005": Decimal("-2.01"), "3": 3},
            ["$1", ".5", "5.", "9" * 17],
        ),
        (DOUBLE, {"59.990002": 59.990002}, ["NaN", "Infinity", "1e3", "1d", "null"]),
        (
            DATE,
            {"2016-02-29": dt.date(2016, 2, 29)},
            ["2017-02-29", "2016-2-9", "2016", "0000-01-01", "2016-02-29 x"],
        ),
    ],
)
def test_parse_accepts_only_strict_formats(spark, data_type, accepted, refused):
    parsed = evaluate(
        spark, "x string", zip([*accepted, *refused]), parse(F.col("x"), data_type)
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_parse_rejects_unsupported_types(spark):
    with pytest.raises(TypeError):
        parse(F.col("x"), BooleanType())


def test_parse_date_prefix_ignores_trailing_text(spark):
    texts = ["2013-08-05 23:59:59.9", "2013-08-05", "2013-08-05?", "05/08/2013"]
    assert evaluate(spark, "x string", zip(texts), parse_date_prefix(F.col("x"))) == [
        dt.date(2013, 8, 5)
    ] * 3 + [None]


def test_csv_fields_round_trip(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"\\é#', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(2000)
    ]
    records.append(['say "x", ' * 50_000, "end"])
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
    fields = evaluate(
        spark,
        "x string",
        zip(buffer.getvalue().splitlines()),
        F.transform(split_fields(F.col("x")), field_text),
    )
    assert fields == [[field or None for field in record] for record in records]


def test_month_names(spark):
    names = evaluate(
        spark, "x int", zip([1, 10, 12, 0, 13, -1, None]), month_name(F.col("x"))
    )
    assert names == ["January", "October", "December", None, None, None, None]


def test_calendar_months_between_ignores_day_of_month(spark):
    rows = [
        (dt.date(2013, 12, 31), dt.date(2014, 1, 1)),
        (dt.date(2013, 1, 1), dt.date(2013, 1, 31)),
    ]
    assert evaluate(
        spark, "a date, b date", rows, calendar_months_between(F.col("a"), F.col("b"))
    ) == [1, 0]
