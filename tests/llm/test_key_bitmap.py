import pytest

from tallyfold.llm.key_bitmap import split_by_key_bitmap
from tests.llm.support import get_physical_plan
from tests.support import LARGE_DATA_SETTINGS, make_df, collect_rows, session_settings


@pytest.mark.parametrize(
    ("most_bytes", "stray_share"), [(2**27, 1 / 64), (2**12, 0.457)]
)
def test_has_no_false_negatives_and_expected_false_positive_rate(
    spark, most_bytes, stray_share
):
    splits = split_by_key_bitmap(
        spark.range(100_000), spark.range(0, 100_000, 5), most_bytes
    )
    candidate_ids, unmatched_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(100_000))
    assert all(key % 5 for key in unmatched_ids)
    assert (len(candidate_ids) - 20_000) / 80_000 == pytest.approx(
        stray_share, rel=0.15
    )


def test_shuffles_only_keys(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        for df in split_by_key_bitmap(spark.range(100), spark.range(10)):
            assert get_physical_plan(df).count(
                "Exchange hashpartitioning"
            ) == 1 and "BroadcastHashJoin" in get_physical_plan(df)


def test_handles_null_keys_and_empty_key_set(spark):
    input_df = make_df(spark, "key string, extra int", [(None, 1), ("a", 2), ("a", 2)])
    null_key = make_df(spark, "key string", [(None,)])
    assert [collect_rows(df) for df in split_by_key_bitmap(input_df, null_key)] == [
        [(None, 1)],
        [("a", 2)] * 2,
    ]
    assert [df.count() for df in split_by_key_bitmap(input_df, null_key.limit(0))] == [
        0,
        3,
    ]
