"""Operators that co-locate rows with the part of a model they need.

Models in this library are tables partitioned into cells. Each row is scored against its assigned
cell, so a model never has to fit in one process.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pergola.functions.numeric import bigint_array, quoted
from pergola.runtime import checkpoint, session_settings
from pergola.sources.literal import create_literal_df

MIN_TASK_ROWS = 2_000
MAX_TASK_ROWS = 200_000

# Maximum partitions per core. Beyond this, a partition processes several tasks sequentially.
_PARTITIONS_PER_CORE = 16


@dataclass(frozen=True)
class PartitionedModel:
    """A model whose ``table`` has one partition for each of its ``cells``, so rows can be co-partitioned with it."""

    table: DataFrame
    cells: Sequence[int]

    @classmethod
    def of(cls, model: DataFrame, cells: Sequence[int]) -> PartitionedModel:
        """Partition a model by cell and checkpoint it, so later uses need not shuffle it again."""
        partitioned_df = _partition_by_cell(model, cells).sortWithinPartitions("task")
        # A checkpoint preserves partitioning and ordering only if it was planned with adaptive execution disabled.
        with session_settings(
            model.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            return cls(checkpoint(partitioned_df), cells)


def apply_by_cell(
    rows: DataFrame,
    model: DataFrame | PartitionedModel,
    cell_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    max_task_rows: int = MAX_TASK_ROWS,
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``cell_fn(task_rows, model_rows)`` to each cell's input rows, in batches, and that cell's model rows.

    Both sides have a ``cell`` column, a small zero-based id bounded by the model. To handle skew, the
    distinct ``rows`` of a hot cell are spread over several tasks, each with a replica of the cell. A cell
    of a :class:`PartitionedModel` is not reshuffled, and is replicated only for rows that overflow
    one task. The ``derived`` columns are added to the rows after the shuffle.
    """
    is_partitioned = isinstance(model, PartitionedModel)
    if not (
        assignment := _distribute_to_tasks(
            rows, model.table if is_partitioned else model, max_task_rows
        )
    ):
        return create_literal_df(rows.sparkSession, [], schema)
    salted_df, replicated_df, n_partitions = assignment
    arrow_schema = to_arrow_schema(schema)

    def partition_by_task(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_partitions, "task")

    def run_task(task_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        # Timestamps arrive in the session time zone, but Spark expects them back in UTC.
        return cell_fn(task_rows.drop_columns("task"), model_rows).cast(arrow_schema)

    def run_tasks(input_df: DataFrame, model_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", *derived)
            .groupBy("task")
            .cogroup(model_df.groupBy("task"))
            .applyInArrow(run_task, schema)
        )

    if not is_partitioned:
        return run_tasks(partition_by_task(salted_df), partition_by_task(replicated_df))

    # A cell's existing partition takes as many of its batches as fit in one task; the rest overflow to replicas.
    cell_stats = (
        salted_df.groupBy("cell")
        .agg(F.min("task"), F.max("task") + 1, F.count("*"))
        .collect()
    )
    overflow_start = _lookup_by_cell(
        {
            cell: start + (end - start) * max_task_rows // n
            for cell, start, end, n in cell_stats
        }
    )
    is_overflow = F.col("task") >= overflow_start
    colocated_df = _partition_by_cell(salted_df.where(~is_overflow), model.cells)
    result_df = run_tasks(colocated_df, model.table.where(overflow_start >= 0))
    if all(n <= max_task_rows for *_, n in cell_stats):
        return result_df
    return result_df.union(
        run_tasks(
            partition_by_task(salted_df.where(is_overflow)),
            partition_by_task(replicated_df.where(is_overflow)),
        )
    )


def stream_model_by_cell(
    rows: DataFrame,
    model: DataFrame,
    order_by: Sequence[str],
    cell_fn: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
    schema: StructType,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Streaming variant of :func:`apply_by_cell`, for cells too large to fit in memory.

    ``cell_fn`` receives a task's input rows and an iterator over batches of their cell's model rows,
    sorted by ``order_by``.
    """
    if not (assignment := _distribute_to_tasks(rows, model, max_task_rows)):
        return create_literal_df(rows.sparkSession, [], schema)
    salted_df, replicated_df, n_partitions = assignment
    arrow_schema = to_arrow_schema(schema)

    def pack_columns(df: DataFrame, name: str, sort_offset: int) -> DataFrame:
        payload = F.struct(
            *(quoted(column) for column in df.columns if column != "task")
        )
        return df.select(
            "task", (2 * F.col("task") + sort_offset).alias("turn"), payload.alias(name)
        )

    def run_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, task_batches in groupby(
            _split_batches_by_turn(batches), lambda batch: batch["task"][0].as_py()
        ):
            row_tables, model_tables = _split_rows_and_model(task_batches)
            if row_tables:
                yield from cell_fn(pa.concat_tables(row_tables), model_tables).cast(
                    arrow_schema
                ).to_batches()

    combined_df = pack_columns(salted_df, "row", 0).unionByName(
        pack_columns(replicated_df, "model", 1), allowMissingColumns=True
    )
    sort_keys = ["turn", *(F.col("model")[name] for name in order_by)]
    return (
        combined_df.repartitionById(n_partitions, "task")
        .sortWithinPartitions(sort_keys)
        .mapInArrow(run_partition, schema)
    )


def _distribute_to_tasks(
    rows: DataFrame, model: DataFrame, max_task_rows: int
) -> tuple[DataFrame, DataFrame, int] | None:
    """Salt the rows with a ``task`` id and replicate each model cell to its tasks.

    Return the salted rows, the replicated model and the partition count, or None if there are no rows.
    """
    rows = checkpoint(rows)
    cell_counts = dict(rows.groupBy("cell").count().collect())
    if not cell_counts:
        return None

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(sum(cell_counts.values()) / n_cores, MIN_TASK_ROWS), max_task_rows
    )

    def count_tasks(n_rows: int) -> int:
        # Rounding up would leave a few tasks for a second wave, with most cores idle.
        return max(round(n_rows / rows_per_task), math.ceil(n_rows / max_task_rows))

    task_offsets = list(
        accumulate(
            (
                count_tasks(cell_counts.get(cell, 0))
                for cell in range(max(cell_counts) + 1)
            ),
            initial=0,
        )
    )
    start, end = (
        F.get(bigint_array(task_offsets), F.col("cell").cast("int") + shift)
        for shift in (0, 1)
    )
    return (
        rows.withColumn(
            "task", (start + F.pmod(F.xxhash64(*rows.columns), end - start)).cast("int")
        ),
        model.where(end > start).withColumn(
            "task", F.explode(F.sequence(start, end - 1).cast("array<int>"))
        ),
        min(task_offsets[-1], _PARTITIONS_PER_CORE * n_cores),
    )


def _partition_by_cell(rows: DataFrame, cells: Sequence[int]) -> DataFrame:
    """Repartition into one partition for each of the ``cells``, storing the partition id in ``task``."""
    partition_id = _lookup_by_cell({cell: i for i, cell in enumerate(cells)}).cast(
        "int"
    )
    return rows.withColumn("task", partition_id).repartitionById(len(cells), "task")


def _lookup_by_cell(values_by_cell: Mapping[int, int]) -> Column:
    """Look up the value for each row's ``cell``; negative or null if the cell is not in the mapping."""
    lookup_array = bigint_array(
        values_by_cell.get(cell, -1) for cell in range(max(values_by_cell) + 1)
    )
    return F.get(lookup_array, F.col("cell").cast("int"))


def _split_batches_by_turn(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, lengths = np.unique(
            batch["turn"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def _split_rows_and_model(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.Table], Iterator[pa.Table]]:
    """Read one task's input rows eagerly and return them with a lazy iterator over its model rows."""
    rows = []
    for batch in batches:
        if batch["model"][0].is_valid:
            return rows, (
                pa.Table.from_struct_array(model_batch["model"])
                for model_batch in chain([batch], batches)
            )
        rows.append(pa.Table.from_struct_array(batch["row"]))
    return rows, iter(())
