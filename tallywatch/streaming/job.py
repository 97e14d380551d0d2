"""Shared streaming utilities: query startup, exactly-once sinks and deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.session import cached, pickle_by_value
from tallywatch.sources.batch_tables import UpsertTable
from tallywatch.sources.folders import frees_scratch

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. ``result()`` reads the output written so far."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        with _temporary_conf_defaults(self.spark, _STATE_STORE_DEFAULTS):
            checkpoint = f"{self.folder}/checkpoint"
            return self.writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def build_append_job(stream: DataFrame, folder: str, table: str) -> StreamJob:
    """Build a job that appends to Parquet. Spark's file sink commits each batch exactly once."""
    spark = stream.sparkSession
    path = f"{folder}/{table}"
    writer = stream.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(stream.schema).parquet(path)
    )


def build_upsert_job(
    report: DataFrame, key_columns: list[str], folder: str, table: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate. Each batch writes only its changed groups."""
    target_table = UpsertTable(
        report.sparkSession, f"{folder}/{table}", report.schema, key_columns
    )
    return build_foreach_batch_job(
        report, target_table.write, folder, target_table.read
    )


def build_foreach_batch_job(
    stream: DataFrame,
    handler: Callable[[int, DataFrame], None],
    folder: str,
    read_result: Callable[[], DataFrame],
    cache: bool = True,
) -> StreamJob:
    """Build a job that passes each micro-batch to ``handler``, which must be idempotent.

    With ``cache``, the batch is first cached and fully materialized, and skipped if it is empty.
    Stateful operators then commit their state even if ``handler`` skips a replayed batch, and joins
    are planned with the batch's actual size. Enable it only for sources with a bounded batch size.
    """

    @frees_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext():
            if not cache or batch_df.count() > 0:
                handler(batch_id, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(stream.sparkSession, writer, folder, read_result)


def deduplicate_transactions(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``txn_id`` and ``columns``, keeping the first record per ``txn_id`` across batches.

    The state holds one ID per transaction. Spark's streaming deduplication has no map-side combine,
    so each Arrow batch is deduplicated first to avoid shuffling large numbers of redeliveries.
    """
    messages = feed.select("txn_id", *columns)
    return messages.mapInArrow(
        pickle_by_value(_deduplicate_arrow_batches), messages.schema
    ).dropDuplicates(["txn_id"])


def _deduplicate_arrow_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        _, first_indices = np.unique(chunk["txn_id"].to_numpy(), return_index=True)
        yield chunk.take(first_indices)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
