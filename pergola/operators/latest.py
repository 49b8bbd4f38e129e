"""Latest-record and top-N queries. DataFrames are unordered, so each function takes an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls sort first.

    Ties are broken deterministically by the non-key columns. This uses an aggregation rather than
    a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_record = F.max(F.struct(F.struct(*order_by).alias("_order"), *value_cols))
    return (
        df.groupBy(*key_cols)
        .agg(latest_record.alias("_winner"))
        .select(*key_cols, "_winner.*")
        .drop("_order")
    )


def get_top_n_values(
    df: DataFrame, column: Column, n: int, descending: bool = False
) -> list[Any]:
    """Return the ``n`` smallest distinct values, or the largest if ``descending`` is set.

    Pre-filtering on these values lets a top-N query avoid deduplicating the entire table.
    """
    distinct_df = df.select(column.alias("value")).dropna().distinct()
    return [
        row.value
        for row in distinct_df.orderBy("value", ascending=not descending).take(n)
    ]


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, descending: bool = False
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based row number in ``place``."""
    top_df = df.orderBy(*order_by, ascending=not descending).limit(n)
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    sorted_entries_df = top_df.agg(
        F.sort_array(F.collect_list(entry), asc=not descending).alias("entries")
    )
    return sorted_entries_df.select(
        F.posexplode("entries").alias("index", "entry")
    ).selectExpr("index + 1 AS place", "entry.row.*")


def get_head_and_tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows, labelled by ``side`` and numbered in ascending order within each."""
    last_n_df = df.orderBy(*order_by, ascending=False).limit(n)
    head_df = get_top_n_rows(df, order_by, n).select(F.lit("head").alias("side"), "*")
    tail_df = get_top_n_rows(last_n_df, order_by, n).select(
        F.lit("tail").alias("side"), "*"
    )
    return head_df.unionByName(tail_df)
