"""Read historical data from CSV files, either loading or quarantining every record."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pergola.runtime import checkpoint
from pergola.sources.csv import OK, cast_fields
from pergola.sources.csv_files import number_records, read_records
from pergola.store import FeatureStore

logger = logging.getLogger(__name__)


def load_records(store: FeatureStore, path: str, quarantine_report: str) -> DataFrame:
    """Return all data records, untyped. Malformed records are also published to ``quarantine_report``."""
    return _quarantine_malformed(
        store, number_records(read_records(store.spark, path)), quarantine_report
    )


def load_csv(
    store: FeatureStore,
    path: str,
    quarantine_report: str,
    column_mapping: Mapping[str, str],
    schema: StructType,
) -> DataFrame:
    """Return well-formed records with typed, renamed columns and a ``row_id`` in source order.

    Records with a malformed structure or an invalid number are published to ``quarantine_report`` instead.
    """
    # Without the checkpoint, each downstream filter predicate would be pushed down and re-parse the fields.
    records = checkpoint(
        cast_fields(
            number_records(read_records(store.spark, path)), column_mapping, schema
        )
    )
    valid_df = _quarantine_malformed(store, records, quarantine_report).filter(
        F.col("status") == OK
    )
    return valid_df.select(F.col("line_id").alias("row_id"), *column_mapping.values())


def _quarantine_malformed(
    store: FeatureStore, records: DataFrame, report_name: str
) -> DataFrame:
    store.publish(
        report_name,
        records.filter(F.col("status") != OK).select(
            "file_id", "record_no", "status", "line_text"
        ),
    )
    if n_malformed := store.report(report_name).count():
        logger.warning(
            "%d malformed records were not loaded; see the report %s.",
            n_malformed,
            report_name,
        )
    return records
