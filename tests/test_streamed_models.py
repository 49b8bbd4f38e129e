"""Tests that a model too large to fit in memory is streamed to each task in batches."""

import pyarrow as pa
from pyspark.sql.types import StructType

from pergola.operators.cells import stream_model_by_cell
from pergola.runtime import session_settings


def test_each_task_gets_the_full_model_cell_in_ordered_batches(spark):
    df = spark.range(2500).selectExpr("id", "IF(id < 2400, 0, 2) AS cell")
    model_df = spark.range(600).selectExpr("id % 2 AS cell", "299 - id div 2 AS stage")
    schema = StructType.fromDDL(
        "cell bigint, n_rows bigint, largest_batch bigint, stages array<bigint>"
    )

    def summarise_call(rows, model_batches):
        batches = [batch["stage"].to_pylist() for batch in model_batches]
        summary = (
            rows["cell"][0].as_py(),
            len(rows),
            max(map(len, batches), default=0),
            sum(batches, []),
        )
        return pa.table([[value] for value in summary], schema.names)

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        calls = stream_model_by_cell(
            df, model_df, ["stage"], summarise_call, schema, max_task_rows=1000
        ).collect()
    assert (
        sum(call.n_rows for call in calls) == 2500
        and max(call.largest_batch for call in calls) == 70
    )
    assert sorted((call.cell, call.stages) for call in calls) == [
        (0, list(range(300)))
    ] * 3 + [(2, [])]
