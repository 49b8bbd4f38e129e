"""Ingest delivered wine CSV lines into a typed table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.runtime import checkpoint, concurrently
from pergola.sources.csv import OK, parse_lines
from pergola.sources.tables import BIGINT, STRING, WINE_MEASURE_COLUMNS, build_schema
from pergola.store import FeatureStore, TableSpec

_LINE_COLUMNS = {"line_id": BIGINT, "file_id": BIGINT}

DELIVERED_WINES = TableSpec(
    name="delivered_wines",
    version=1,
    schema=build_schema(
        {
            **_LINE_COLUMNS,
            wines.TYPE_COLUMN: STRING,
            **WINE_MEASURE_COLUMNS,
            wines.LABEL: BIGINT,
        }
    ),
    primary_key=("line_id",),
    description="Well-formed lines of delivered CSV files",
)

MALFORMED_LINES = TableSpec(
    name="malformed_wine_lines",
    version=1,
    schema=build_schema({**_LINE_COLUMNS, "status": STRING, "line_text": STRING}),
    primary_key=("line_id",),
    description="Delivered lines that could not be read, and why",
)


def run(store: FeatureStore, lines_df: DataFrame) -> None:
    """Load valid lines into the wine table and quarantine the rest, skipping lines already loaded."""
    is_valid = F.col("status") == OK
    rows_df = parse_lines(lines_df, wines.CSV_HEADERS, DELIVERED_WINES.schema)
    parsed_df = checkpoint(
        rows_df.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )

    def load_table(spec: TableSpec, df: DataFrame) -> None:
        store.get_or_create_table(spec).insert_new(
            df.select(*spec.schema.names), distinct_keys=True
        )

    concurrently(
        store.spark,
        lambda: load_table(DELIVERED_WINES, parsed_df.filter(is_valid)),
        lambda: load_table(MALFORMED_LINES, parsed_df.filter(~is_valid)),
    )
