"""Shared test helpers."""

from __future__ import annotations

import math
import os
import shutil
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pergola.sources.literal import create_literal_df
from pergola.sources.tables import SCHEMAS
from pergola.store import FeatureStore

NAN, INF = math.nan, math.inf

Query = Callable[[SparkSession, str], DataFrame]


def runs(query: Query, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test's ``result`` and ``data_dir`` fixtures to run ``query`` on each named dataset."""
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, name) for name in datasets], ids=datasets
    )


def get_data_dir(scale: str) -> str:
    """Return the input data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(directory: Path, **rows_by_table: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to ``directory`` as Parquet; omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(rows_by_table.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the input tables and any ``extra_tables``.

    Inputs are loaded as tables rather than views because Parquet statistics omit NaN, which misleads
    DuckDB's optimizer.
    """
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in filter(sql.__contains__, SCHEMAS):
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments: Any, **named: Any) -> None:
    raise Stop


def copy_store(store: FeatureStore, directory: Path) -> FeatureStore:
    """Copy the feature store into ``directory`` and open the copy as a subsequent run would."""
    return FeatureStore(
        store.spark, str(shutil.copytree(store.root, directory / "copy"))
    )


def create_single_column_df(
    spark: SparkSession, values: Iterable[Any], data_type: str = "double"
) -> DataFrame:
    """Create a DataFrame with a single column named ``v``."""
    return create_literal_df(spark, [(value,) for value in values], f"v {data_type}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()),
        key=_order,
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row and column order and comparing doubles to nine digits."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in columns)), key=_order)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{columns}: {actual_row} != {expected_row}"


def _order(value: Any) -> tuple:
    if isinstance(value, tuple | list):
        return (2, tuple(map(_order, value)))
    if value is None or value != value:
        return (int(value is not None),)
    return (2, value.timestamp() if isinstance(value, datetime) else value)


def _is_close(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, tuple | list) and isinstance(theirs, tuple | list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            ours != ours and theirs != theirs
        )
    return ours == theirs


class PrefetchedResults:
    """Prefetch and cache query results using a thread pool, since Spark is mostly idle on small tables."""

    def __init__(self, spark: SparkSession, runs: Iterable[tuple[Query, str]]):
        self._spark = spark
        self._pool = ThreadPoolExecutor(os.cpu_count())
        self._running = {}
        for query, data_dir in runs:
            self._started(query, data_dir)

    def __enter__(self) -> PrefetchedResults:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def of(self, query: Query, data_dir: str) -> pa.Table:
        return self._started(query, data_dir).result()

    def _started(self, query: Query, data_dir: str) -> Future:
        if (query, data_dir) not in self._running:
            self._running[query, data_dir] = self._pool.submit(
                lambda: query(self._spark, data_dir).toArrow()
            )
        return self._running[query, data_dir]
