"""Tests for CSV readers, literal rows and published tables. The malformed lines are synthetic."""

import datetime as dt
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyfold.sources import csv_files, landed, storage
from tallyfold.sources.schemas import ITEMS, MENU, PRODUCTS, QUOTE_FILE
from tallyfold.sources.tables import LiteralRows, from_rows
from tests.datasets import BAD_DATES, BAD_NUMBERS
from tests.support import assert_rows_equal, collect_rows, session_settings


def test_read_with_schema_nulls_only_malformed_fields(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        '1,2,"Hook 12"", Grey",,9.995,a\\b\nx,2,Pan,d,$1,i,extra\n3\n'
    )
    assert_rows_equal(
        csv_files.read_with_schema(spark, str(tmp_path), PRODUCTS.schema),
        [
            (1, 2, 'Hook 12", Grey', None, Decimal("10.00"), "a\\b"),
            (None, 2, "Pan", "d", None, "i"),
            (3, *[None] * 5),
        ],
    )


@pytest.mark.parametrize("schema", [ITEMS.schema, QUOTE_FILE])
def test_files_and_landed_lines_parse_malformed_fields_identically(
    spark, tmp_path, schema
):
    fields = [
        *BAD_NUMBERS,
        *(text for text in BAD_DATES if "\n" not in text),
        '"7"',
        "2017-03-04",
    ]
    (tmp_path / "f.csv").write_text(
        "".join(",".join([field] * len(schema)) + "\n" for field in fields)
    )
    parsed_df = landed.parse_by_position(
        csv_files.read_lines(spark, str(tmp_path), "feed"), schema
    )
    assert_rows_equal(
        csv_files.read_with_schema(spark, str(tmp_path), schema),
        collect_rows(parsed_df.select(schema.names)),
    )


def test_loosely_formatted_values_are_nulled_instead_of_coerced(spark, tmp_path):
    (tmp_path / "f.csv").write_text('2017,"19,99",1e3,5d,NaN, 1,1.0\n2017-03-04 junk\n')
    assert_rows_equal(
        csv_files.read_with_schema(spark, str(tmp_path), QUOTE_FILE), [(None,) * 7] * 2
    )
    assert_rows_equal(
        csv_files.read_with_schema(spark, str(tmp_path), ITEMS.schema[3:]),
        [(2017, None, None), (None,) * 3],
    )


def test_read_match_files_preserves_numeric_names_and_uses_first_duplicate_column(
    spark, tmp_path
):
    for subdir, text in (
        ("a", "HomeTeam,FTR,FTR\n04,H,A\n"),
        ("b", "FTR,HomeTeam\nD,1860\n"),
    ):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "x_[1].csv").write_text(text)
    matches_df = csv_files.read_match_files(spark, f"{tmp_path}/*")
    assert_rows_equal(
        matches_df.select("league", "home_team", "result_code"),
        [("x", "04", "H"), ("x", "1860", "D")],
    )


def test_read_exports_accepts_short_table_names(spark, tmp_path):
    (tmp_path / "MENU.csv").write_text("1,soup,4\n")
    assert_rows_equal(
        csv_files.read_exports(spark, str(tmp_path), MENU)[0], [("1", "soup", 4)]
    )


def test_schema_inference_detects_column_names_and_types(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        "Season,Date,Team,Rating\n2018,2018-08-10,Alpha,1.5\n"
    )
    dtypes = csv_files.read_with_inferred_schema(spark, str(tmp_path)).dtypes
    assert dtypes == [
        ("Season", "int"),
        ("Date", "date"),
        ("Team", "string"),
        ("Rating", "double"),
    ]


def test_read_quote_files_skips_header_and_derives_symbol_from_file_name(
    spark, tmp_path
):
    (tmp_path / "AB.C.csv").write_text(
        "day,a,b,c,d,e,f\n2017-01-02,1,2,0.5,1.5,1.4,100\n"
    )
    (tmp_path / "X Y+_2017.csv").write_text(
        "Date,Open,High,Low,Close,Adj Close,Volume\n2017-02-30,null,2,1,1,1,7\n"
    )
    assert_rows_equal(
        csv_files.read_quote_files(spark, str(tmp_path)),
        [
            ("AB.C", dt.date(2017, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 100),
            ("X Y+", None, None, 2.0, 1.0, 1.0, 1.0, 7),
        ],
    )


def test_read_match_files_handles_different_schemas(spark, tmp_path):
    (tmp_path / "north_1.csv").write_text(
        "Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\nD1,2018,2018-08-10,A,B,2,1,H\n"
    )
    (tmp_path / "far south.csv").write_text(
        "FTAG,Crowd,AwayTeam,HomeTeam,FTHG\nN/A,9,C,D,3\n0,9,D,C,2.5\n"
    )
    assert_rows_equal(
        csv_files.read_match_files(spark, str(tmp_path)),
        [
            ("north", "D1", 2018, dt.date(2018, 8, 10), "A", "B", 2, 1, "H"),
            ("far south", None, None, None, "D", "C", 3, None, None),
            ("far south", None, None, None, "C", "D", None, 0, None),
        ],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" if n % 50 else "" for n in range(1, 402)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows_equal(
            csv_files.read_lines(spark, str(tmp_path), "notes").drop("landed_at"),
            [
                (name, number, "notes", text)
                for name, lines in files.items()
                for number, text in enumerate(lines, 1)
            ],
        )


def test_landed_order_items_parses_lines_read_from_files(spark, tmp_path):
    (tmp_path / "items.csv").write_text("1,2,3,4,5.005,6\n\n1,2,3,2.5,,6\n1,2\n")
    assert_rows_equal(
        landed.order_items(
            csv_files.read_lines(spark, str(tmp_path), "order_items")
        ).drop("file_name"),
        [
            (1, 1, 2, 3, 4, Decimal("5.01"), Decimal("6.00"), False),
            (3, 1, 2, 3, None, None, Decimal("6.00"), True),
            (4, 1, 2, None, None, None, None, True),
        ],
    )


def test_literal_rows_map_to_schema_by_column_name(spark):
    literal_rows = LiteralRows(
        [(120, 3, "soup"), ("ask", "S1", None)], ["price", "product_id", "product_name"]
    )
    assert_rows_equal(
        from_rows(spark, literal_rows, MENU.schema),
        [("3", "soup", 120), ("S1", None, None)],
    )


def test_read_published_returns_latest_complete_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        storage.read_published(spark, str(tmp_path), "numbers")
    first_df = storage.publish(spark.range(1), str(tmp_path), "numbers")
    (tmp_path / "numbers" / "v000002").mkdir()
    assert storage.read_published(spark, str(tmp_path), "numbers").count() == 1
    storage.publish(first_df.union(first_df), str(tmp_path), "numbers")
    assert storage.read_published(spark, str(tmp_path), "numbers").count() == 2
    assert first_df.count() == 1


def test_scratch_tables_use_checkpoint_dir_and_clean_up_only_their_own_files(spark):
    materialized_df = storage.materialize(spark.range(3))
    with storage.scratch_tables(spark) as write_scratch:
        scratch_file = Path(
            write_scratch(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert materialized_df.count() == 3


def test_scratch_slot_retains_only_latest_table(spark):
    with storage.scratch_tables(spark) as write_scratch:
        first_df = write_scratch(spark.range(3), slot="state")
        first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
        assert write_scratch(first_df.union(first_df), slot="state").count() == 6
        assert not first_file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=context))
