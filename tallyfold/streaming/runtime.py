"""Utilities for starting, resuming and awaiting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfold.sources.storage import is_local
from tallyfold.streaming.stored import KeyedStateTable

# State is never evicted, so keep it on disk with RocksDB rather than on the executor heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Base class for streaming jobs. Checkpoints and tables go in `state_dir`, which must be shared by all executors.

    With a `trigger_interval` such as "1 minute", queries keep running. Otherwise they process available data and stop.
    State tables used to look up earlier rows are stored in buckets of up to about `bucket_rows` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        trigger_interval: str | None = None,
        bucket_rows: int = 100_000,
    ):
        self._spark = spark
        self._folder = state_dir
        self._bucket_rows = bucket_rows
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

    def _table(self, name: str, schema: str, key: Sequence[str]) -> KeyedStateTable:
        return KeyedStateTable(
            self._spark, f"{self._folder}/tables/{name}", schema, key
        )

    def _merged_table(
        self, name: str, schema: str, key: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedStateTable:
        path = f"{self._folder}/tables/{name}"
        return KeyedStateTable(
            self._spark, path, schema, key, self._bucket_rows, bucket_by=bucket_by
        )

    def _unusable_lines(self) -> KeyedStateTable:
        schema = "file_name string, line_no bigint, line_text string, problem string"
        return self._table("unusable_lines", schema, ["file_name", "line_no"])

    def _first_arrivals(
        self, batch_df: DataFrame, batch_id: int, together: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate a micro-batch against itself and all earlier batches, bucketing by the `together` columns.

        Previously seen rows are tracked in a table, which takes one bulk write per batch. Spark's state store would
        look up and insert each row individually, which is far more expensive.
        """
        dedup_table = self._merged_table(
            "arrivals", batch_df.schema.toNullable().toDDL(), batch_df.columns, together
        )
        return dedup_table.insert(batch_df, batch_id)

    def _start(
        self, name: str, stream: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to `on_batch`."""
        settings = dict(_STATE_SETTINGS)
        if is_local(self._spark):
            # Each shuffle partition opens its own state store, and Spark's default of 200 is far too many for one
            # machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self._spark.sparkContext.defaultParallelism
            )
        with _default_settings(self._spark, settings):
            return (
                stream.writeStream.outputMode("update")
                .foreachBatch(on_batch)
                .option("checkpointLocation", f"{self._folder}/checkpoints/{name}")
                .trigger(**self._trigger)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. Queries copy the config when they start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
