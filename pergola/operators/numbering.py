"""Row numbers and running totals that avoid sorting an entire table or group in a single task.

Rows are range-partitioned. Each partition computes local results, then adds the total of the
preceding partitions as an offset. Partitions are checkpointed first because their boundaries are
sampled, and recomputation after executor loss must not move rows between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pergola.functions.numeric import bigint_array
from pergola.operators.joins import join_null_safe, join_summary
from pergola.runtime import checkpoint

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. The ordering must have no ties."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed_df = checkpoint(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_serial", _ROW_BITS).cast("int")
    partition_sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    row_number = F.get(bigint_array(offsets), partition_id) + F.col("_serial") % (
        1 << _ROW_BITS
    )
    return checkpointed_df.withColumn(output_col, row_number).drop("_serial")


def number_within_groups(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, along with the ``group_size``."""
    numbered_df = add_row_numbers(rows, [*by, *order_by], "position").withColumn(
        "_group", F.struct(*by)
    )
    group_stats_df = numbered_df.groupBy("_group").agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    return (
        join_summary(
            numbered_df,
            group_stats_df,
            on=["_group"],
            spread_by=["position"],
            how="inner",
        )
        .withColumn("position", F.expr("position - _first"))
        .drop("_group", "_first")
    )


def add_running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the group's preceding rows, and the group ``total``."""
    partitioned_df = rows.repartitionByRange(*by, *order_by)
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )

    # Only a partition's first and last groups can span multiple partitions, so this table has at
    # most two rows per partition and is safe to broadcast.
    group_window = Window.partitionBy(*by)
    offsets_df = (
        checkpointed_df.groupBy(*by, "_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn("_total", F.sum("_weight").over(group_window))
        .withColumn(
            "_offset",
            F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight"),
        )
        .filter("_weight <> _total")
        .drop("_weight")
    )
    joined_df = join_null_safe(
        checkpointed_df, F.broadcast(offsets_df), [*by, "_slice"], "left"
    )

    local_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    running_total = F.sum(weight_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum(weight_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return joined_df.select(
        *rows.columns,
        (running_total - F.col(weight_col) + F.coalesce("_offset", F.lit(0))).alias(
            "before"
        ),
        F.coalesce("_total", local_total).alias("total"),
    )
