"""Base classes for streaming jobs, providing storage locations and exactly-once output.

A job commits each micro-batch's output under its batch id. Spark replays an unfinished batch with
the same id and the same rows, and an id that is already committed is skipped, so a job can stop at
any point without losing or duplicating rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from erario.sources.datasets import AppendLog, KeyedTable
from erario.sources.workspace import interim_copy

# There is no watermark, so state is never evicted and must be stored on disk, not on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the source."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job with a trigger interval like "5 minutes", else availableNow."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(source).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write_batch(batch_df, batch_id)

    def _log(
        self, name: str, schema: StructType, partition_key: Column | None = None
    ) -> AppendLog:
        return AppendLog(self.spark, f"{self.folder}/{name}", schema, partition_key)

    def _table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)


class StatefulJob(StreamingJob):
    """A streaming job whose ``transform`` keeps state in Spark's state store."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        with _default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return super().start(source, interval)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch before passing it to ``write_batch``.

        Materializing commits the state exactly once, even in a replay that writes no output. The
        copy also gets adaptive query execution, which Spark disables inside a stateful stream.
        """
        with interim_copy(self.spark, batch_df) as materialized_df:
            self.write_batch(materialized_df, batch_id)


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null, numeric key, keeping the first record delivered.

    Streaming deduplication does no partial aggregation before its shuffle, so a heavily duplicated
    record would skew one task. Duplicates are therefore dropped within each Arrow batch first,
    which needs neither a shuffle nor any state.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(batch.column(key), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
