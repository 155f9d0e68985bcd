"""A Parquet-backed state table with exactly-once upserts from micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.operators.joins import lookup, deduplicate_hot_keys
from tallyfold.operators.ranking import top_ranked_per_group
from tallyfold.sources.storage import is_complete, list_folder, write_once

CombineFn = Callable[[DataFrame], DataFrame]

_MOST_BUCKETS = 2**14
_TASK_BUCKETS = 4


class _BatchFolder(NamedTuple):
    path: str
    buckets: int


class KeyedStateTable:
    """A merge-on-read table: each micro-batch adds a folder of updated rows, and reads return the latest rows per key.

    A batch writes only the keys that changed. A folder becomes visible once it is complete, and writes are idempotent:
    a batch replayed after a restart finds its folder and adds nothing. Every `fan_in` folders with the same span
    (number of batches covered) are compacted into one, so the batch ID determines the few folders holding the history.

    If `bucket_rows` is set, larger folders are hash-partitioned by key into buckets of up to about that many rows. A
    merge then reads only the buckets containing its keys, regardless of history length. If `bucket_by` is set, only
    those key columns are hashed, so rows with the same values are colocated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_rows: int | None = None,
        fan_in: int = 8,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._bucket_rows = bucket_rows
        self._fan_in = fan_in
        self._bucket_by = list(bucket_by or key)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        batch_ids = (
            int(name.partition("-")[0])
            for name in reversed(list_folder(self._spark, self._path))
        )
        last_batch_id = next(
            (batch_id for batch_id in batch_ids if self._written(batch_id, span=1)), -1
        )
        return self._newest(
            [self._load(folder) for folder in self._folders(0, last_batch_id)]
        )

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with the same keys, and return them as stored."""
        folder = self._written(batch_id, span=1)
        if folder:
            # Spark commits a batch's operator state only when its rows are consumed.
            rows.write.format("noop").mode("append").save()
        else:
            folder = self._write(rows, batch_id, span=1)
        self._compact(batch_id)
        return self._load(folder)

    def insert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the distinct `rows` not seen in earlier batches. The key must include every column."""
        folder = self._written(batch_id, span=1)
        if not folder:
            typed_rows = rows.to(self._schema)
            with _cached(typed_rows) if batch_id else nullcontext():
                new_rows, row_count = deduplicate_hot_keys(typed_rows, self._bucket_by)
                if batch_id:
                    new_rows = lookup(
                        new_rows,
                        self.rows_before(batch_id, typed_rows),
                        self._key,
                        "left_anti",
                        null_safe=True,
                    )
                # Duplicates hash to the same bucket, so deduplication and the write share a single shuffle.
                buckets = self._bucket_count(row_count)
                folder = self._write_buckets(
                    self._placed(new_rows, buckets).distinct(),
                    buckets,
                    batch_id,
                    span=1,
                )
        self._compact(batch_id)
        return self._load(folder)

    def merge(self, updates: DataFrame, batch_id: int, combine: CombineFn) -> DataFrame:
        """Apply `combine` to the union of `updates` and the existing rows for their keys, and upsert the result."""
        with self.merging(updates, batch_id, combine) as (_, after):
            return after

    @contextmanager
    def merging(
        self, updates: DataFrame, batch_id: int, combine: CombineFn
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Merge `updates` and yield the affected keys' rows before and after. The history is read once for both."""
        if batch_id == 0:
            after = self.replace(combine(updates), batch_id)
            yield after.limit(0), after
            return
        with _cached(updates), _cached(self.rows_before(batch_id, updates)) as before:
            yield before, self.replace(
                combine(updates.union(before.select(updates.columns))), batch_id
            )

    def rows_before(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Return the rows for the keys in `updates` as they were before `batch_id`, even if it is already written."""
        folders = self._folders(0, batch_id - 1)
        keys = updates.select(
            [F.col(name).cast(self._schema[name].dataType) for name in self._key]
        )
        # When IDs increase over time, a range filter also enables data skipping on older folders.
        leading_key = F.col(self._key[0])
        bucket_expr = self._bucket(
            max((folder.buckets for folder in folders), default=1)
        )
        min_key, max_key, bucket_ids = keys.agg(
            F.min(leading_key), F.max(leading_key), F.collect_set(bucket_expr)
        ).first()
        range_filter = leading_key.between(min_key, max_key) | leading_key.isNull()
        return self._newest(
            [self._load(folder, bucket_ids).filter(range_filter) for folder in folders],
            lambda versions: lookup(
                versions, keys.distinct(), self._key, "left_semi", null_safe=True
            ),
        )

    def _newest(
        self,
        dfs_newest_first: list[DataFrame],
        filter_fn: CombineFn = lambda versions: versions,
    ) -> DataFrame:
        if not dfs_newest_first:
            return self._spark.createDataFrame([], self._schema).limit(0)
        dfs_with_age = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        versions = filter_fn(reduce(DataFrame.union, dfs_with_age))
        return (
            versions
            if len(dfs_newest_first) == 1
            else top_ranked_per_group(versions, self._key, ["_age"])
        ).drop("_age")

    def _spans(self, batch_id: int) -> list[int]:
        """Return the compaction spans that end at `batch_id`, longest first."""
        spans = [1]
        while (batch_id + 1) % (spans[0] * self._fan_in) == 0:
            spans.insert(0, spans[0] * self._fan_in)
        return spans

    def _folders(self, first_batch_id: int, last_batch_id: int) -> list[_BatchFolder]:
        """Return the fewest complete folders that cover the inclusive batch range, newest first."""
        folders = []
        while last_batch_id >= first_batch_id:
            for span in self._spans(last_batch_id):
                if folder := self._written(last_batch_id, span):
                    folders.append(folder)
                    break
            last_batch_id -= span
        return folders

    def _written(self, batch_id: int, span: int) -> _BatchFolder | None:
        attempts_dir = self._attempts(batch_id, span)
        for name in list_folder(self._spark, attempts_dir):
            if is_complete(self._spark, f"{attempts_dir}/{name}"):
                return _BatchFolder(
                    f"{attempts_dir}/{name}", buckets=int(name.partition("-")[0])
                )
        return None

    def _compact(self, batch_id: int) -> None:
        span = self._spans(batch_id)[0]
        if not self._written(batch_id, span):
            dfs = [
                self._load(folder)
                for folder in self._folders(batch_id - span + 1, batch_id)
            ]
            self._write(self._newest(dfs), batch_id, span)

    def _write(self, rows: DataFrame, batch_id: int, span: int) -> _BatchFolder:
        if not self._bucket_rows:
            return self._write_buckets(rows.to(self._schema), 1, batch_id, span)
        with _cached(rows.to(self._schema)) as cached_rows:
            buckets = self._bucket_count(cached_rows.count())
            coalesced = cached_rows.coalesce(buckets)
            bucketed = self._placed(coalesced, buckets) if buckets > 1 else coalesced
            return self._write_buckets(bucketed, buckets, batch_id, span)

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Add a `bucket` column and repartition by it. Each task gets a few whole buckets unless `_salt` splits them."""
        num_partitions = max(
            min(buckets, self._spark.sparkContext.defaultParallelism),
            buckets // _TASK_BUCKETS,
        )
        partition_cols = ["bucket", "_salt"] if "_salt" in rows.columns else ["bucket"]
        return rows.withColumn("bucket", self._bucket(buckets)).repartition(
            num_partitions, *partition_cols
        )

    def _write_buckets(
        self, placed: DataFrame, buckets: int, batch_id: int, span: int
    ) -> _BatchFolder:
        path = f"{self._attempts(batch_id, span)}/{buckets}-{uuid.uuid4().hex}"
        if buckets == 1:
            write_once(placed.select(self._schema.names), path)
        else:
            write_once(placed.drop("_salt"), path, ["bucket"])
        return _BatchFolder(path, buckets)

    def _bucket_count(self, row_count: int) -> int:
        """Return a power-of-two bucket count, so a key's bucket in a large folder maps to a smaller one by modulo."""
        return (
            min(2 ** (row_count // self._bucket_rows).bit_length(), _MOST_BUCKETS)
            if self._bucket_rows
            else 1
        )

    def _load(
        self, folder: _BatchFolder, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [folder.path]
        if buckets is not None and folder.buckets > 1:
            bucket_dirs = {f"bucket={bucket % folder.buckets}" for bucket in buckets}
            paths = [
                f"{folder.path}/{name}"
                for name in list_folder(self._spark, folder.path)
                if name in bucket_dirs
            ]
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(self._schema.names)
        )

    def _attempts(self, batch_id: int, span: int) -> str:
        return f"{self._path}/{batch_id:010d}-{span:010d}"

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(buckets))


def make_sum_combiner(*key: str) -> CombineFn:
    """Return a `combine` function for `KeyedStateTable.merge` that groups by `key` and sums all other columns."""
    return lambda rows: rows.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in key)
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
