"""Parquet file stream sources and helpers for writing streams to a feature store."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pergola.runtime import new_scratch_path, session_settings
from pergola.sources.tables import read_table, table_path
from pergola.store import FeatureStore, KeyedTable
from pergola.store.tables import StreamBatch

# Duplicates can arrive arbitrarily late, so seen IDs are kept without a watermark. RocksDB holds
# that state on disk, and changelog checkpointing uploads only each batch's additions.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files with a known schema.

    Without a trigger ``interval``, such as "1 minute", the stream processes the available files and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    path: str
    schema: StructType
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def replaying(
        cls, spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
    ) -> Feed:
        """Create a source that replays an entire input table in several micro-batches.

        Files are streamed in place. A table with too few files is first repartitioned into a scratch directory.
        """
        df = read_table(spark, data_dir, table_name)
        path = table_path(data_dir, table_name)
        n_files = len(df.inputFiles())
        if n_files < n_batches:
            n_files = n_batches * math.ceil(
                max(df.rdd.getNumPartitions(), 1) / n_batches
            )
            path = new_scratch_path(spark, "feed")
            df.repartition(n_files).write.parquet(path)
        files_per_batch = n_files // n_batches
        return cls(
            path,
            df.schema,
            files_per_batch,
            state_partitions=max(2 * files_per_batch, 4),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on an integer ID column.

    Streaming ``dropDuplicates`` shuffles all rows with the same ID to one task. Deduplicating
    within each Arrow batch first avoids skew when a row is redelivered millions of times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


def run_stream(
    store: FeatureStore,
    name: str,
    feed: Feed,
    stream_df: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, StreamBatch], None],
    output_mode: str = "append",
) -> None:
    """Run the streaming query until it terminates, calling ``write_batch`` once per micro-batch.

    ``write_batch`` must pass the batch identifier to ``table``, which commits it with the rows.
    This makes writes idempotent: a batch that Spark replays after a restart is not written twice.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied((name, batch_id + 1)):
            raise RuntimeError(
                f"Table {table.spec.name!r} is ahead of the checkpoint of stream {name!r}."
            )
        if table.has_applied((name, batch_id)):
            # A replayed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, (name, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_checkpoint(name))
        .trigger(
            **(
                {"processingTime": feed.interval}
                if feed.interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(write_idempotently)
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(feed.state_partitions)}
        if feed.state_partitions
        else {}
    )
    # A query copies the session config when it starts, so the overrides are only needed until then.
    with _stream_start_lock, session_settings(
        store.spark, {**_STATE_STORE_SETTINGS, **shuffle_settings}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
