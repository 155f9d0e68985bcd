import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.operators.asof import first_events, first_on_or_after, last_before
from tallyfold.operators.groups import split_by_group_size
from tallyfold.operators.histogram import histogram
from tallyfold.operators.joins import deduplicate_with_counts, find_hot_keys, lookup
from tallyfold.operators.ranking import (
    top_n_per_group,
    top_ranked_per_group,
    running_totals,
)
from tallyfold.operators.summaries import describe, profile, with_share_of_total
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    make_df,
    collect_rows,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 6 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 6).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 30_000, numPartitions=1).select(key.alias("key"))


@pytest.fixture
def labels(spark):
    return spark.range(20_000).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key"), F.col("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_join(spark, skewed, labels, how):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(
            lookup(skewed, labels, "key", how),
            collect_rows(skewed.join(labels, "key", how)),
        )


def test_lookup_distributes_hot_and_null_keys_across_partitions(spark, skewed, labels):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert len(find_hot_keys(skewed)) == 2
        joined_df = lookup(skewed, labels, "key", "left").withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            row["count"] for row in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / len(partition_sizes)


def test_lookup_partitioning_is_independent_of_row_order(spark, labels):
    rows = [(6, n % 7 or None) for n in range(9000)] + [(n, n) for n in range(100)]

    def get_partition_assignments(input_rows):
        joined_df = lookup(
            make_df(spark, "key int, value int", input_rows).coalesce(1), labels, "key"
        )
        return collect_rows(joined_df.withColumn("task", F.spark_partition_id()))

    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.maxSinglePartitionBytes": "0"}
    ):
        expected = get_partition_assignments(rows)
        assert len({partition_id for key, *_, partition_id in expected if key == 6}) > 1
        assert_rows_equal(
            get_partition_assignments(random.Random(1).sample(rows, len(rows))),
            expected,
        )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
@pytest.mark.parametrize("spread_by", [None, "item"])
def test_lookup_deduplicates_rows_including_hot_and_null_keys(
    spark, labels, settings, spread_by
):
    rows = [(key, n % 2000 or None) for n in range(5000) for key in (6, None, n)]
    facts = make_df(spark, "key int, item int", rows)
    expected = collect_rows(
        facts.join(labels, "key", "left").groupBy("key", "item", "label").count()
    )
    with session_settings(spark, settings):
        assert_rows_equal(
            lookup(
                facts, labels, "key", "left", spread_by=spread_by, merge_copies=True
            ),
            expected,
        )


def test_null_safe_lookup_matches_null_keys(spark, skewed, labels):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            lookup(skewed, labels, "key", null_safe=True)
            .filter("key IS NULL AND label = 0")
            .count()
            == 10_000
        )


def test_lookup_rejects_joins_that_keep_unmatched_dimension_rows(skewed, labels):
    with pytest.raises(ValueError):
        lookup(skewed, labels, "key", "full")


def test_deduplicate_with_counts(spark):
    df = make_df(spark, "id int, note string", [(1, None), (1, None), (2, "b")])
    assert_rows_equal(deduplicate_with_counts(df, "id"), [(1, None, 2), (2, "b", 1)])


def test_split_by_group_size_preserves_all_rows(skewed):
    small_groups, large_groups = split_by_group_size(skewed, "key", 100)
    assert (small_groups.count(), large_groups.count()) == (10_000, 20_000)
    assert split_by_group_size(skewed, "key", 10_000)[1] is None


def test_top_ranked_keeps_ties_and_top_n_breaks_them(spark):
    df = make_df(
        spark,
        "key string, value int, tag string",
        [("a", 2, "x"), ("a", 2, "y"), ("a", 1, "z"), (None, None, "n")],
    )
    assert_rows_equal(
        top_ranked_per_group(df, "key", [F.desc("value")]).select("tag"),
        [("x",), ("y",), ("n",)],
    )
    assert_rows_equal(
        top_n_per_group(df, "key", [F.desc("value"), "tag"]).select("tag"),
        [("x",), ("n",)],
    )


def test_running_totals_carry_across_range_boundaries(spark):
    rng = random.Random(4)
    rows = sorted(
        ((n, rng.choice([5, rng.randrange(100)])) for n in range(2000)),
        key=lambda row: (-row[1], row[0]),
    )
    cumulative_sums = list(itertools.accumulate(value for _, value in rows))
    df = make_df(spark, "id int, value int", rng.sample(rows, len(rows)))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result = running_totals(df, [F.desc("value"), "id"], total=F.col("value"))
        assert_rows_equal(
            result,
            [
                (*row, total, cumulative_sums[-1])
                for row, total in zip(rows, cumulative_sums)
            ],
        )


def test_as_of_lookups_keep_ties_and_respect_anchor_time(spark):
    events = make_df(
        spark,
        "key string, time int",
        [
            ("a", 1),
            ("a", 3),
            ("a", 3),
            ("a", 5),
            ("a", 5),
            ("a", 9),
            ("a", None),
            ("b", 2),
            (None, 4),
            ("c", None),
        ],
    )
    anchors = make_df(spark, "key string, anchor int", [("a", 5), ("b", 2), (None, 1)])
    assert_rows_equal(
        first_on_or_after(events, anchors, "key", "time", "anchor"),
        [("a", 5), ("a", 5), ("b", 2)],
    )
    assert_rows_equal(
        last_before(events, anchors, "key", "time", "anchor"), [("a", 3), ("a", 3)]
    )
    assert_rows_equal(
        first_events(events, "key", "time"), [("a", 1), ("b", 2), (None, 4)]
    )


def test_histogram_matches_numpy(spark):
    values = [-16, 48, *random.Random(5).choices(range(-16, 20), k=300)]
    counts, edges = np.histogram(values, bins=8)
    result = histogram(
        make_df(spark, "value int", zip([*values, None])),
        [],
        "value",
        bins=8,
        rows=F.lit(1),
    )
    bins = sorted(
        (bin_num, float(low), float(high), count)
        for bin_num, low, high, count in result.collect()
    )
    assert bins == list(zip(range(1, 9), edges, edges[1:], counts))


def test_histogram_expands_range_for_constant_values(spark):
    df = make_df(spark, "key string, cents int", [(None, 250), (None, 250)])
    bins = sorted(
        collect_rows(histogram(df, "key", "cents", unit=100, rows=F.lit(1)).drop("key"))
    )
    assert (bins[0][1], bins[-1][2]) == (2, 3)
    assert [row for row in bins if row[3]] == [(6, Decimal("2.5"), Decimal("2.6"), 2)]


def test_profile_counts_only_nulls(spark):
    df = make_df(
        spark, "`Adj. Close` double, note string", [(math.nan, ""), (None, "x")]
    )
    assert_rows_equal(
        profile(df), [("Adj. Close", 1, "double", 2, 1), ("note", 2, "string", 2, 0)]
    )


def test_describe_ignores_non_finite_values_and_keeps_mean_in_range(spark):
    df = make_df(
        spark, "a double, b double", [(0.1, math.nan), (0.1, math.inf), (0.1, None)]
    )
    assert sorted(collect_rows(describe(df, [], ["a", "b"]))) == [
        ("a", 3, 0.1, 0.0, 0.1, 0.1),
        ("b", 0, *[None] * 4),
    ]


def test_shares_of_a_zero_total_are_null(spark):
    assert_rows_equal(
        with_share_of_total(make_df(spark, "v int", [(1,), (-1,)]), "v", "share"),
        [(1, None), (-1, None)],
    )
