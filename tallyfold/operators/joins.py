"""Skew-tolerant joins for data with hot keys.

A plain join is enough when both sides have one row per key. These operators are for facts that cannot be
pre-aggregated. Adaptive query execution (AQE) does not handle that skew when the other side is the result of an
aggregation, because it only splits partitions that come directly from a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfold.sources.storage import materialize

JoinKey = str | Sequence[str]

_PROBE_FRACTION = 0.01
_FEWEST_PROBED_ROWS = 20
# Partition sizing is left to Spark up to _FEW_CORE_ROWS rows per core. _MOST_TASK_ROWS is the target maximum per task.
_FEW_CORE_ROWS = 500_000
_MOST_TASK_ROWS = 1_500_000
# Deduplication holds a joined row in two hash tables (partial and final), using the memory of about this many rows.
_MERGED_ROW_WEIGHT = 6


class KeyProfile(NamedTuple):
    """A table's key columns, estimated row count and hot key hashes per column (see `find_hot_keys`)."""

    keys: DataFrame
    row_count: float
    hot: Mapping[str, list[int]]


def key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def profile_keys(rows: DataFrame, *names: str) -> KeyProfile:
    """Profile several key columns in one pass, instead of one pass per `lookup` or `repartition_by_key` call.

    Pass the result as `key_source` to a lookup on any one of those columns, or as `like` to `repartition_by_key`.
    """
    keys = rows.select(*names)
    row_count, hot_hashes = (
        (0, [[] for _ in names])
        if is_broadcastable(keys)
        else _sample_multi_key_stats(keys, names)
    )
    return KeyProfile(keys, row_count, dict(zip(names, hot_hashes)))


def repartition_by_key(
    rows: DataFrame, key: JoinKey, like: DataFrame | KeyProfile | None = None
) -> DataFrame:
    """Repartition `rows` by `key` into partitions of bounded size, ahead of a join or aggregation on that key.

    AQE coalesces partitions by compressed size, but narrow rows take many times that much memory in each sort and hash
    table of a task. Large tables are therefore partitioned by row count, and small ones are returned unchanged. If
    `rows` is expensive to count, pass a cheaper table with a similar or larger row count as `like`.
    """
    size_source = rows if like is None else like
    if isinstance(size_source, KeyProfile):
        num_partitions = _task_count(rows, size_source.row_count)
    else:
        num_partitions = (
            None
            if is_broadcastable(size_source)
            else _task_count(rows, size_source.count())
        )
    return (
        rows.repartition(num_partitions, *key_columns(key)) if num_partitions else rows
    )


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` and add a `copies` count. Rows with the same key must be identical.

    The result is partitioned by `key` alone, so a join on it needs no further shuffle, and Spark can prune unused
    columns from both the scan and the aggregation.
    """
    value_aggs = (F.max(name).alias(name) for name in rows.columns if name != key)
    return rows.groupBy(key).agg(*value_aggs, F.count("*").alias("copies"))


def deduplicate_hot_keys(
    rows: DataFrame, key: JoinKey | None = None
) -> tuple[DataFrame, int]:
    """Deduplicate only the rows with hot keys, and return the result with the estimated input row count.

    The result can be shuffled as is, and its remaining duplicates removed afterwards. To shuffle by a subset of the
    columns, pass them as `key`. If any such key is hot, a `_salt` column is added to include in the shuffle key.
    """
    keys = rows.select(key_columns(key or rows.columns))
    row_count, hot_hashes = _sample_key_stats(keys)
    if hot_hashes:
        is_hot = _is_hot_key(hot_hashes, keys)
        rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
        if len(keys.columns) < len(rows.columns):
            rows = _salt_hot_keys(
                rows.withColumn("_content", F.xxhash64(*rows.columns)),
                is_hot,
                "_content",
            ).drop("_content")
    return rows, round(row_count)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: JoinKey,
    how: str = "inner",
    *,
    null_safe: bool = False,
    key_source: DataFrame | KeyProfile | None = None,
    summary: bool = False,
    spread_by: str | None = None,
    merge_copies: bool = False,
) -> DataFrame:
    """Join `facts` to a `dimension` that has one row per key, without sending a hot key to a single task.

    A dimension within the session's broadcast threshold is broadcast. Otherwise one pass over the key column finds the
    hot keys: their facts are salted across all partitions, and their dimension rows are replicated to match. If `facts`
    is expensive to compute, pass a cheaper table with the same key frequencies as `key_source`. The same pass estimates
    the row count, and large inputs are joined in partitions of bounded size, as in `repartition_by_key`.

    If a fact column has high cardinality within each hot key, pass it as `spread_by`. The salt is then derived from its
    hash, so no task has to buffer and sort its whole input.

    Spark estimates an aggregate to be at least as large as its input. Set `summary` if the dimension is just an
    aggregate of these facts. It is then broadcast whenever the facts are small, and is otherwise materialized so that
    its actual size is used, which can avoid shuffling the facts.

    With `merge_copies`, the result is deduplicated and gets a `copies` count. A shuffle join does this within its own
    tasks, unless `spread_by` is unset and hot keys have to be salted round-robin.
    """

    def maybe_deduplicate(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
            if merge_copies
            else rows
        )

    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of the dimension's rows"
        )
    join_cols = key_columns(key)
    source = facts if key_source is None else key_source
    keys = (source.keys if isinstance(source, KeyProfile) else source).select(join_cols)
    if (summary and is_broadcastable(keys)) or is_broadcastable(dimension):
        return maybe_deduplicate(
            _join(facts, F.broadcast(dimension), join_cols, how, null_safe)
        )
    if summary:
        materialized = materialize(dimension)
        return maybe_deduplicate(
            lookup(
                facts,
                materialized,
                key,
                how,
                null_safe=null_safe,
                key_source=key_source,
                spread_by=spread_by,
            )
        )

    if isinstance(source, KeyProfile):
        row_count = source.row_count
        hot_hashes = source.hot[key]
    else:
        row_count, hot_hashes = (
            (0, []) if is_broadcastable(keys) else _sample_key_stats(keys)
        )
    if hot_hashes:
        is_hot = _is_hot_key(hot_hashes, keys)
        facts = _salt_hot_keys(facts, is_hot, spread_by)
        dimension = _replicate_hot_keys(dimension, is_hot)
        join_cols = [*join_cols, "_salt"]
    # A null-safe join partitions by its own expressions, so repartitioning first would shuffle the facts twice.
    num_partitions = (
        None
        if null_safe
        else _task_count(facts, row_count * (_MERGED_ROW_WEIGHT if merge_copies else 1))
    )
    if num_partitions:
        facts = facts.repartition(num_partitions, *join_cols)
        if num_partitions > _shuffle_partitions(facts):
            dimension = dimension.repartition(num_partitions, *join_cols)
    if (num_partitions or merge_copies) and _fits_hash_table(dimension, keys):
        dimension = dimension.hint("shuffle_hash")
    joined = _join(facts, dimension, join_cols, how, null_safe)
    if not hot_hashes:
        return maybe_deduplicate(joined)
    return (
        maybe_deduplicate(joined).drop("_salt")
        if spread_by
        else maybe_deduplicate(joined.drop("_salt"))
    )


def clustered_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a left `lookup` and cluster the result by key, for a table that is materialized and read often.

    A task that reads such a table sees few keys, in contiguous runs, so partial aggregation by key does nearly all the
    work before the shuffle. Rows with a hot key are split into several runs by the hash of `spread_by` and flagged
    `is_spread`. The other added columns are used by `clustered_window`.
    """
    keys = (facts if key_source is None else key_source).select(key)
    row_count, hot_hashes = _sample_key_stats(keys)
    is_hot = _is_hot_key(hot_hashes, keys)
    join_cols = [key, "_salt"]
    num_cores = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        1, math.ceil(row_count / _MOST_TASK_ROWS / num_cores)
    )
    partitioned = _salt_hot_keys(facts, is_hot, spread_by).repartition(
        num_partitions, *join_cols
    )
    if is_broadcastable(dimension):
        joined = partitioned.join(F.broadcast(dimension), key, "left")
    else:
        join_hint = "shuffle_hash" if _fits_hash_table(dimension, keys) else "merge"
        joined = partitioned.join(
            _replicate_hot_keys(dimension, is_hot)
            .repartition(num_partitions, *join_cols)
            .hint(join_hint),
            join_cols,
            "left",
        )
    # Sort by the hash first so that keys with a long common prefix do not slow down the sort.
    clustered = joined.withColumn("_key_hash", F.hash(key)).sortWithinPartitions(
        "_key_hash", "_salt", key, spread_by
    )
    return clustered.withColumn("is_spread", is_hot)


def clustered_window(key: str, spread_by: str) -> WindowSpec:
    """Return a window over each run of a `clustered_lookup`, ordered by `spread_by`, that needs no shuffle or sort."""
    return Window.partitionBy("_key_hash", "_salt", key).orderBy(spread_by)


def upsert_by_key(existing: DataFrame, updates: DataFrame, key: JoinKey) -> DataFrame:
    """Upsert `updates` (one row per key) into `existing`. Unmatched existing rows are kept, including duplicates."""
    return (
        lookup(existing, updates.select(key), key, "left_anti")
        .select(existing.columns)
        .unionByName(updates)
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str, like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `lookup` on materialized `facts`, for loops where each dimension is about the size of `like`.

    The facts are salted, shuffled and sorted only once, then cached. If an executor is lost, its partitions are
    recomputed from the materialized table.
    """
    if is_broadcastable(like):
        yield lambda dimension: facts.join(F.broadcast(dimension), key)
        return
    keys = facts.select(key)
    join_cols = [key, "_salt"]
    is_hot = _is_hot_key(find_hot_keys(keys), keys)
    partitioned = (
        _salt_hot_keys(facts, is_hot)
        .repartition(_shuffle_partitions(facts), *join_cols)
        .sortWithinPartitions(join_cols)
    )
    partitioned.persist()
    try:
        partitioned.count()
        yield lambda dimension: partitioned.join(
            _replicate_hot_keys(dimension, is_hot).hint("merge"), join_cols
        ).drop("_salt")
    finally:
        partitioned.unpersist()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(keys: DataFrame) -> list[int]:
    """Return the hashes of the keys frequent enough to fill half a shuffle partition on their own.

    There are at most twice as many hot keys as partitions. They are detected by sampling, which only affects how rows
    are distributed across tasks, never the result of a join.
    """
    return _sample_key_stats(keys)[1]


def _sample_key_stats(keys: DataFrame) -> tuple[float, list[int]]:
    """Return the estimated row count of `keys` and its hot key hashes (see `find_hot_keys`)."""
    row_count, (hot_hashes,) = _sample_multi_key_stats(keys, [keys.columns])
    return row_count, hot_hashes


def _sample_multi_key_stats(
    rows: DataFrame, keys: Sequence[JoinKey]
) -> tuple[float, list[list[int]]]:
    """Return the estimated row count of `rows` and the hot key hashes for each of `keys` (see `find_hot_keys`)."""
    max_hot_keys = 2 * _shuffle_partitions(rows)
    hashes = F.array(*(F.xxhash64(*key_columns(key)) for key in keys))
    counts = (
        rows.sample(_PROBE_FRACTION, seed=1)
        .select(F.posexplode(hashes).alias("position", "key_hash"))
        .groupingSets([["position", "key_hash"], ["position"]], "position", "key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(len(keys) * (max_hot_keys + 1))
    )
    sample_size = max((count for _, _, count in counts), default=0)
    hot_threshold = max(_FEWEST_PROBED_ROWS, sample_size / max_hot_keys)
    hot_hashes = [[] for _ in keys]
    for position, key_hash, count in counts:
        if key_hash is not None and count >= hot_threshold:
            hot_hashes[position].append(key_hash)
    return sample_size / _PROBE_FRACTION, hot_hashes


def _task_count(rows: DataFrame, row_count: float) -> int | None:
    """Return the number of tasks for `row_count` rows, or None if there are few enough to leave it to Spark."""
    if row_count <= _FEW_CORE_ROWS * rows.sparkSession.sparkContext.defaultParallelism:
        return None
    return max(_shuffle_partitions(rows), math.ceil(row_count / _MOST_TASK_ROWS))


def _fits_hash_table(dimension: DataFrame, keys: DataFrame) -> bool:
    """Return whether `dimension` is small enough for a shuffle hash join, which avoids sorting the facts.

    The hash table cannot spill, so the dimension must not be much larger than the fact `keys`.
    """
    return _source_bytes(dimension) <= 2 * _source_bytes(keys)


def _source_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source tables in the query plan of `rows`."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _is_hot_key(hot_hashes: list[int], keys: DataFrame) -> Column:
    """Return whether a row's key hash is in `hot_hashes`. The cast makes equal values of different types hash alike."""
    return F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
    ).isin(hot_hashes)


def _salt_hot_keys(
    facts: DataFrame, is_hot: Column, spread_by: str | None = None
) -> DataFrame:
    """Salt hot-key rows by the hash of `spread_by`, or else round-robin, which also separates exact duplicates.

    Rows can arrive in a different order when a task is retried. Round-robin salting therefore sorts them by content
    first, so that salts are deterministic and no row is lost or duplicated.
    """
    if spread_by:
        salt = F.pmod(F.xxhash64(spread_by), F.lit(_salt_count(facts))).cast("int")
        return facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    row_hash = F.xxhash64(*facts.columns, *map(F.isnull, facts.columns))
    salt = (F.monotonically_increasing_id() % _salt_count(facts)).cast("int")
    return facts.sortWithinPartitions(F.when(is_hot, row_hash)).withColumn(
        "_salt", F.when(is_hot, salt).otherwise(0)
    )


def _replicate_hot_keys(dimension: DataFrame, is_hot: Column) -> DataFrame:
    max_salt = F.when(is_hot, _salt_count(dimension) - 1).otherwise(0)
    return dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def _join(
    left: DataFrame, right: DataFrame, names: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, names, how)
    right_aliases = {name: f"_right_{name}" for name in names}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _salt_count(rows: DataFrame) -> int:
    """Return the number of salt values, which exceeds the partition count because salts hash to random partitions."""
    return 4 * _shuffle_partitions(rows)


def _shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
