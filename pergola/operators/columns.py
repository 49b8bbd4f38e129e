"""Column selection and reshaping utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from pergola.functions.numeric import all_finite, double_array_sql, quoted


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are not available."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"Unknown columns {missing}; known are {list(available)}.")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df.columns, columns)
    return df.drop(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``. Missing columns become null; extra columns raise an error."""
    input_columns = df.columns
    require_columns(schema.names, input_columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in input_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with the ``by`` columns and ``column_no``, an index into ``columns``.

    Grouping by index is faster than grouping by name. Use :func:`measure_name` to restore names after aggregating.
    """
    values = F.array(*columns).cast("array<double>")
    return df.select(*by, F.posexplode(values).alias("column_no", "value")).filter(
        all_finite(["value"])
    )


def measure_name(columns: Sequence[str]) -> Column:
    """Return a ``measure`` column that maps ``column_no`` to its column name."""
    return F.get(F.lit(list(columns)).cast("array<string>"), "column_no").alias(
        "measure"
    )


def lookup_by_column_index(constants: Iterable[float]) -> Column:
    """Look up a per-column constant using the row's ``column_no``."""
    return F.expr(
        f"get(CAST({double_array_sql(constants)} AS array<double>), column_no)"
    )


def finite_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each finite ``value`` per group and ``measure``, returning the count as ``weight``."""
    counts = (
        unpivot_finite_values(df, columns, by)
        .groupBy(*by, "column_no", "value")
        .agg(F.count("*").alias("weight"))
    )
    return counts.select(*by, measure_name(columns), "value", "weight")


def explode_value_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per column pair, with the ``pair`` index and the values ``a`` and ``b``.

    Pairs containing a null are dropped. Using array lookups instead of one expression per pair
    keeps the generated code small enough for the JVM to compile.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    a_indices, b_indices = (
        ", ".join(str(columns.index(name)) for name in side) for side in zip(*pairs)
    )
    return (
        df.select(*by, F.array(*columns).alias("values"))
        .selectExpr("*", f"posexplode(array({a_indices})) AS (pair, first)")
        .select(
            *by,
            "pair",
            F.expr("get(values, first) AS a"),
            F.expr(f"get(values, array({b_indices})[pair]) AS b"),
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
