"""Checks for missing and non-finite numbers, which Spark otherwise treats as ordinary values.

Spark orders NaN above every number, so ``value > bound`` is true for NaN, and a single NaN makes
a mean NaN. Operators use these helpers instead of comparing raw columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Return a SQL double literal that round-trips without loss of precision."""
    return f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return a SQL array literal of doubles that round-trips without loss of precision."""
    return f"array({', '.join(map(double_sql, values))})"


def bigint_array(values: Iterable[int]) -> Column:
    """Build a non-empty constant array from one string literal, so thousands of values stay cheap to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that rejects null, NaN and infinite values and can be pushed down to Parquet scans."""
    column = quoted(name)
    return f"({column} IS NOT NULL AND {column} > double('-inf') AND {column} < double('inf'))"


def all_finite(names: Iterable[str]) -> Column:
    """Return a predicate that is true where all named columns are finite. It never evaluates to null."""
    return F.expr(" AND ".join(map(is_finite_sql, names)) or "true")


def if_finite_sql(name: str, result_sql: str) -> str:
    """Return SQL that evaluates to ``result_sql`` where the column is finite, and null otherwise.

    Uses one comparison instead of three, because the generated code for wide projections must
    stay small enough for the JVM to compile.
    """
    return f"IF(abs(double({quoted(name)})) < double('inf'), {result_sql}, NULL)"


def finite(name: str) -> Column:
    """Cast the column to double, keeping its name and replacing NaN and infinities with null."""
    return F.expr(if_finite_sql(name, f"double({quoted(name)})")).alias(name)


def step_function_sql(
    name: str, cut_points: Sequence[float], bin_values: Sequence[int]
) -> str:
    """Return binary-search SQL for ``bin_values[i]``, where i counts the ascending ``cut_points`` below the value."""
    if not cut_points:
        return f"{bin_values[0]}L"
    mid = len(cut_points) // 2
    left_sql = step_function_sql(name, cut_points[:mid], bin_values[: mid + 1])
    right_sql = step_function_sql(name, cut_points[mid + 1 :], bin_values[mid + 1 :])
    return (
        f"IF({quoted(name)} <= {double_sql(cut_points[mid])}, {left_sql}, {right_sql})"
    )


def safe_divide(
    numerator: Column | str, denominator: Column | str, if_empty: float | None = None
) -> Column:
    """Divide as doubles, returning ``if_empty`` where the denominator is zero or either operand is null."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if if_empty is None else F.coalesce(quotient, F.lit(if_empty))
