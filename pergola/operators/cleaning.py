"""Operators for removing incomplete rows, duplicates and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pergola.functions.numeric import double_sql, is_finite_sql, quoted
from pergola.operators.quantiles import compute_column_quantiles
from pergola.sources.literal import create_literal_df

# Tukey fences lie this many interquartile ranges (IQR) below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true where none of ``columns`` is null, NaN or infinite."""
    schema = df.schema
    conditions = [
        (
            is_finite_sql(name)
            if isinstance(schema[name].dataType, DoubleType | FloatType)
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in columns
    ]
    return F.expr(" AND ".join(conditions))


def deduplicate_complete_rows(
    df: DataFrame, columns: Sequence[str], order_by: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate complete rows on ``columns``, keeping the first by ``order_by`` and adding an ``n_copies`` count.

    The ``carry`` columns are not part of the deduplication key and are taken from that first row.
    """
    return (
        df.filter(is_complete(df, columns))
        .groupBy(*columns)
        .agg(
            F.min(order_by).alias(order_by),
            *(F.min_by(name, order_by).alias(name) for name in carry),
            F.count("*").alias("n_copies"),
        )
        .select(order_by, *carry, *columns, "n_copies")
    )


@dataclass(frozen=True)
class Fence:
    """Tukey fences (outlier bounds) for one column. A value exactly on a bound is an outlier."""

    column: str
    q1: float
    q3: float

    @property
    def lower(self) -> float:
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper(self) -> float:
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def too_low_sql(self) -> str:
        return f"{quoted(self.column)} <= {double_sql(self.lower)}"

    @property
    def too_high_sql(self) -> str:
        return f"{quoted(self.column)} >= {double_sql(self.upper)}"

    @property
    def outside_sql(self) -> str:
        return f"({self.too_low_sql} OR {self.too_high_sql})"


def fit_fences(
    df: DataFrame, columns: Sequence[str], exact: bool = True, skip_flat: bool = False
) -> list[Fence]:
    """Compute each column's fences independently, from the same unfiltered rows.

    A column with zero IQR has identical lower and upper fences, so it rejects every row.
    Set ``skip_flat`` to omit such columns instead.
    """
    quartiles = compute_column_quantiles(df, columns, (0.25, 0.75), exact)
    return [
        Fence(name, q1, q3)
        for name, (q1, q3) in quartiles.items()
        if q1 < q3 or not skip_flat
    ]


def is_outlier(fences: Sequence[Fence]) -> Column:
    """Return a predicate that is true for a complete row with any value on or beyond a fence."""
    return F.expr(" OR ".join(fence.outside_sql for fence in fences) or "false")


def outlier_columns(fences: Sequence[Fence]) -> Column:
    """Return the names of the columns in which a row is an outlier, as an array column."""
    names = [F.when(F.expr(fence.outside_sql), fence.column) for fence in fences]
    return F.array_compact(F.array(*names).cast("array<string>"))


def fence_report(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """For each fence, count the low outliers, the high outliers and the rows that only this fence rejects."""
    report_rows = []
    if fences:
        n_outside_sql = " + ".join(f"int({fence.outside_sql})" for fence in fences)
        counts_df = df.withColumn("_n_outside", F.expr(n_outside_sql)).selectExpr(
            *(
                f"array(count_if({fence.too_low_sql}), count_if({fence.too_high_sql}),"
                f" count_if(_n_outside = 1 AND {fence.outside_sql}))"
                for fence in fences
            )
        )
        report_rows = [
            (
                fence.column,
                fence.q1,
                fence.q3,
                fence.lower,
                fence.upper,
                *outlier_counts,
            )
            for fence, outlier_counts in zip(fences, counts_df.first())
        ]
    return create_literal_df(
        df.sparkSession,
        report_rows,
        "measure string, q1 double, q3 double, lower_fence double, upper_fence double,"
        " n_low bigint, n_high bigint, n_only bigint",
    )
