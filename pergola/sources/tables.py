"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pergola.domain import flowers, wines

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WINE_MEASURE_COLUMNS = dict.fromkeys(wines.MEASURES, DOUBLE)
WINE_FEATURE_COLUMNS = dict.fromkeys(wines.FEATURE_COLUMNS, BIGINT)
FLOWER_COLUMNS = {
    **dict.fromkeys(flowers.MEASUREMENT_COLUMNS, DOUBLE),
    "variety": STRING,
}
_MODEL_COLUMNS_TYPE = ArrayType(
    build_schema({"column_name": STRING, "column_type": STRING})
)

_COLUMNS_BY_TABLE = {
    "wine_assays": {
        "row_id": BIGINT,
        "winery_id": BIGINT,
        "wine_type": STRING,
        **WINE_MEASURE_COLUMNS,
        "quality": BIGINT,
    },
    "wine_csv_lines": {"line_id": BIGINT, "file_id": BIGINT, "line_text": STRING},
    "wine_arrivals": {
        "arrival_id": BIGINT,
        "winery_id": BIGINT,
        "created_at": TIMESTAMP,
        "wine_type": STRING,
        **WINE_MEASURE_COLUMNS,
    },
    "wine_feature_writes": {
        "write_id": BIGINT,
        "wine_key": BIGINT,
        "written_at": TIMESTAMP,
        **WINE_FEATURE_COLUMNS,
        "quality": BIGINT,
        "label_source": STRING,
    },
    "wine_prediction_log": {
        "entry_id": BIGINT,
        "wine_key": BIGINT,
        "model_id": BIGINT,
        "prediction": BIGINT,
        "true_label": BIGINT,
        "logged_at": STRING,
    },
    "flower_history": {"row_id": BIGINT, **FLOWER_COLUMNS},
    "flower_arrivals": {
        "arrival_id": BIGINT,
        "batch_id": BIGINT,
        "created_at": TIMESTAMP,
        **FLOWER_COLUMNS,
    },
    "flower_prediction_log": {
        "entry_id": BIGINT,
        "prediction": STRING,
        "true_label": STRING,
        "logged_at": STRING,
    },
    "training_snapshots": {
        "snapshot_id": BIGINT,
        "view_name": STRING,
        "view_version": BIGINT,
        "created_at": TIMESTAMP,
        "n_rows": BIGINT,
        "n_bytes": BIGINT,
    },
    "model_entries": {
        "model_id": BIGINT,
        "model_name": STRING,
        "model_version": BIGINT,
        "created_at": TIMESTAMP,
        "accuracy": DOUBLE,
        "input_schema": _MODEL_COLUMNS_TYPE,
        "output_schema": _MODEL_COLUMNS_TYPE,
        "remarks": STRING,
    },
    "range_rules": {
        "rule_id": BIGINT,
        "suite_name": STRING,
        "column_name": STRING,
        "min_value": DOUBLE,
        "max_value": DOUBLE,
    },
}

SCHEMAS = {name: build_schema(columns) for name, columns in _COLUMNS_BY_TABLE.items()}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_deduplicated(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with at-least-once delivery, deduplicating on its first (ID) column."""
    return read_table(spark, data_dir, table_name).dropDuplicates(
        SCHEMAS[table_name].names[:1]
    )
