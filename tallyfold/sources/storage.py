"""Utilities for writing tables to storage shared by all executors.

Writes never overwrite data. Each run publishes a new numbered version of a table, and readers use the latest complete
version (resolved per partition for partitioned tables). A failed run therefore cannot corrupt a table, and a job can
safely read the table it is about to replace.

Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_VERSION = re.compile(r"v[0-9]{6}")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = 32


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(_LOCAL_MASTER.fullmatch(spark.sparkContext.master))


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If it is unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker that `write_once` leaves on completion."""
    return is_file(spark, f"{path}/_SUCCESS")


def write_once(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a path that must not exist yet, and return the written table."""
    rows.write.options(**_MARK_SUCCESS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage. Unlike a checkpoint, the result has accurate size statistics."""
    return write_once(rows, new_temp_path(rows.sparkSession, "table"))


class ScratchStore:
    """Materializes intermediate tables. Writing to a `slot` deletes the table previously stored in that slot."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")
        self._slots: dict[str, str] = {}

    def __call__(self, rows: DataFrame, slot: str | None = None) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        materialized = write_once(rows, path)
        if slot in self._slots:
            self._remove(self._slots[slot])
        if slot:
            self._slots[slot] = path
        return materialized

    def close(self) -> None:
        self._remove(self._folder)

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, scratch_path)
        fs.delete(hadoop_path, True)


def scratch_tables(spark: SparkSession) -> closing[ScratchStore]:
    """Return a context manager for a `ScratchStore` in a new directory, which is deleted on exit."""
    return closing(ScratchStore(spark))


def publish(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `rows` as the next version of the table `output_dir/name`, and return that version."""
    return write_once(
        rows, _next_version_path(rows.sparkSession, f"{output_dir}/{name}")
    )


def publish_all(
    tables: Mapping[str, DataFrame], output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Publish independent tables concurrently, so that straggler tasks do not leave the cluster idle.

    If `only` is set, publish just that table and return the others unchanged, without computing them.
    """
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(publish),
                df,
                output_dir,
                name,
            )
            for name, df in tables.items()
            if only in (None, name)
        }
        return {**tables, **{name: future.result() for name, future in futures.items()}}


def publish_partitions(
    rows: DataFrame,
    output_dir: str,
    name: str,
    partition_col: str,
    emptied: Sequence = (),
    clustered: bool = False,
) -> DataFrame:
    """Publish a version that replaces only the partitions present in `rows`, and return the full table.

    Partitions for the values in `emptied` (dates, numbers or None) are replaced even if they have no rows.
    Unless already `clustered`, rows are first rebalanced by `partition_col`, so the file count scales with data volume
    and large partitions are still split across tasks.
    """
    spark = rows.sparkSession
    version = _next_version_path(spark, f"{output_dir}/{name}")
    for value in emptied:
        fs, hadoop_path = _resolve_hadoop_path(
            spark,
            f"{version}/{partition_col}={_NULL_PARTITION if value is None else value}",
        )
        fs.mkdirs(hadoop_path)
    rows = rows if clustered else rows.hint("rebalance", partition_col)
    with _concurrent_partition_writers(spark):
        rows.write.options(**_MARK_SUCCESS).partitionBy(partition_col).parquet(
            version, mode="append"
        )
    return _read_partitions(
        spark, _iter_complete_versions(spark, f"{output_dir}/{name}"), rows.schema
    )


def read_published(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest complete version of a published table, or of each partition if the table is partitioned."""
    table = f"{output_dir}/{name}"
    latest_version = next(_iter_complete_versions(spark, table), None)
    if latest_version is None:
        raise FileNotFoundError(f"{table} has no complete version")
    if any(entry.endswith(".parquet") for entry in list_folder(spark, latest_version)):
        return spark.read.load(latest_version, format="parquet", schema=schema)
    return _read_partitions(spark, _iter_complete_versions(spark, table), schema)


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks need not buffer and sort their rows by partition.

    Spark falls back to sorting the remaining rows once a task exceeds the writer limit. A limit already set on the
    session is preserved.
    """
    is_unset = spark.conf.get(_OPEN_FILES_SETTING, None) is None
    if is_unset:
        spark.conf.set(_OPEN_FILES_SETTING, _MOST_OPEN_FILES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_OPEN_FILES_SETTING)


def _read_partitions(
    spark: SparkSession, versions: Iterator[str], schema: StructType | None
) -> DataFrame:
    seen, dfs = set(), []
    for version in versions:
        partitions = {
            entry for entry in list_folder(spark, version) if "=" in entry
        } - seen
        seen |= partitions
        if paths := [
            f"{version}/{entry}"
            for entry in partitions
            if list_folder(spark, f"{version}/{entry}")
        ]:
            dfs.append(
                spark.read.load(
                    paths, format="parquet", schema=schema, basePath=version
                )
            )
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else spark.createDataFrame([], schema or StructType())
    )


def _next_version_path(spark: SparkSession, table: str) -> str:
    versions = _list_versions(spark, table)
    return f"{table}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"


def _iter_complete_versions(spark: SparkSession, table: str) -> Iterator[str]:
    """Iterate over the paths of the table's complete versions, newest first."""
    paths = (f"{table}/{version}" for version in reversed(_list_versions(spark, table)))
    return (path for path in paths if is_complete(spark, path))


def _list_versions(spark: SparkSession, table: str) -> list[str]:
    return [name for name in list_folder(spark, table) if _VERSION.fullmatch(name)]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, to handle HDFS, object stores and local disks uniformly."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
