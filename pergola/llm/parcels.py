"""Shuffle large numbers of small records as compressed payloads instead of one Spark row each.

Batching only helps if each payload holds many records, so the fan-out per task is capped. When there are
more logical partitions ("owners") than the cap, records are routed through an intermediate partition near
their destination: one shuffle serves about a thousand logical partitions, and two serve about a million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from pergola.llm.blocks import mix64, run_start_mask
from pergola.llm.corpus import estimate_num_partitions

RECORDS_PER_OWNER = 1_000_000
MAX_OWNERS_PER_TASK = 32
MAX_FAN_OUT = 1024

PARCELS = "holder int, kind int, parcel binary"

# Called with a logical partition id and its records, in chunks of one array per record dtype.
PartitionHandler = Callable[
    [int, Iterable[Sequence[np.ndarray]]], Iterable[pa.RecordBatch]
]


@dataclass(frozen=True)
class BatchedShuffle:
    """Hash-partitions records by ``key_of``. Records are structured arrays with one of the dtypes in ``kinds``."""

    kinds: Sequence[np.dtype]
    key_of: Callable[[np.ndarray], np.ndarray]
    n_tasks: int
    n_owners: int
    strides: Sequence[int]

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        n_records: float,
        kinds: Sequence[np.dtype],
        key_of: Callable[..., np.ndarray],
    ) -> BatchedShuffle:
        n_tasks = estimate_num_partitions(
            spark, n_records, RECORDS_PER_OWNER * MAX_OWNERS_PER_TASK
        )
        n_partitions = n_tasks * max(
            math.ceil(n_records / RECORDS_PER_OWNER / n_tasks), 1
        )
        strides = [1]
        while strides[0] * MAX_FAN_OUT < n_partitions:
            strides.insert(0, strides[0] * MAX_FAN_OUT)
        return cls(kinds, key_of, n_tasks, n_partitions, strides)

    def pack(self, records: np.ndarray, sender_id: int, hop: int = 0) -> pa.RecordBatch:
        """Compress records into :data:`PARCELS` rows. ``sender_id`` is arbitrary but must be stable across retries."""
        stride = self.strides[hop]
        targets = (mix64(self.key_of(records)) % self.n_owners // stride).astype(
            np.min_scalar_type(self.n_owners)
        )
        order = np.argsort(targets, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(targets[order]))
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, records.dtype.itemsize)
        )
        # Transpose into byte planes so that the constant parts of the records compress to almost nothing.
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise([*group_starts, len(records)])
        ]
        return pa.record_batch(
            {
                "holder": targets[order[group_starts]].astype(np.int32) * stride
                + sender_id % stride,
                "kind": np.full(
                    len(payloads), self.kinds.index(records.dtype), np.int32
                ),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def deliver(
        self, packed_df: DataFrame, handler: PartitionHandler, schema: str
    ) -> DataFrame:
        """Shuffle the packed records and call ``handler`` once for each non-empty logical partition."""
        for hop in range(1, len(self.strides)):
            packed_df = self._by_holder(packed_df, partial(self._deal_on, hop), PARCELS)
        return self._by_holder(packed_df, handler, schema)

    def _deal_on(
        self, hop: int, holder: int, chunks: Iterable[Sequence[np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self.pack(records, holder, hop) for chunk in chunks for records in chunk
        )

    def _by_holder(
        self, packed_df: DataFrame, handler: PartitionHandler, schema: str
    ) -> DataFrame:
        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for partition_id, partition_rows in groupby(
                rows, lambda row: row["holder"]
            ):
                yield from handler(partition_id, self._unpacked(partition_rows))

        return (
            packed_df.repartitionById(self.n_tasks, "holder")
            .sortWithinPartitions("holder")
            .mapInArrow(process_batches, schema)
        )

    def _unpacked(self, rows: Iterable[dict]) -> Iterator[list[np.ndarray]]:
        decompress = zstandard.ZstdDecompressor().decompress
        buffers = [bytearray() for _ in self.kinds]
        n_buffered = 0
        for row in rows:
            if n_buffered > 1.5 * RECORDS_PER_OWNER:
                yield list(map(np.frombuffer, buffers, self.kinds))
                buffers = [bytearray() for _ in self.kinds]
                n_buffered = 0
            planes = np.frombuffer(decompress(row["parcel"]), np.uint8).reshape(
                self.kinds[row["kind"]].itemsize, -1
            )
            buffers[row["kind"]] += planes.T.tobytes()
            n_buffered += planes.shape[1]
        yield list(map(np.frombuffer, buffers, self.kinds))
