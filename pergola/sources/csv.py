"""Parse CSV lines using each file's own header.

Spark's CSV reader maps fields by position and uses one header for all files. Our input files
differ in column order and in which columns they contain, so each line is joined to its own file's
header. The input is a DataFrame of lines: ``line_id`` (ascending within a file, the smallest
being the header), ``file_id`` and ``line_text``. :mod:`pergola.sources.csv_files` builds this
DataFrame from files, merging each multiline record into one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pergola.functions.numeric import quoted
from pergola.operators.joins import join_summary
from pergola.runtime import checkpoint

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "NaN")

NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}

# Quantifiers are possessive, so long fields are matched in one pass and without recursion.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?!")[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed quote."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        ~has_unclosed_quote(line), F.transform(fields, _unquote)
    )


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would return, without building the array."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    match_count = F.regexp_count(
        F.concat(line, F.lit(",")), F.lit(rf"\G(?:{_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), comma_count + 1).when(
        ~has_unclosed_quote(line), match_count
    )


def has_unclosed_quote(text: Column) -> Column:
    """Return whether ``text`` ends inside a quoted field, assuming it starts at a field boundary."""
    return text.contains('"') & ~F.concat(text, F.lit(",")).rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"
    )


def _unquote(field: Column) -> Column:
    """Unquote a field only if it starts with a quote, preserving any text after the closing quote."""
    content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("file_id").agg(
        F.min_by("line_text", "line_id").alias("header")
    )
    return first_lines.withColumn("names", split_fields(F.col("header")))


def extract_numbered_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, column ``names`` and ``file_no``, a compact surrogate key for ``file_id``."""
    return checkpoint(
        _extract_headers(lines).withColumn("file_no", F.monotonically_increasing_id())
    )


def with_fields(
    lines: DataFrame, headers: DataFrame | None = None, file_key: str = "file_id"
) -> DataFrame:
    """Drop empty and header lines, and add the header's ``names`` and each line's ``field_values``.

    ``field_values`` is null for malformed lines: an unclosed quote or a field count that differs from the header's.
    """
    text = F.col("line_text")
    fields = F.col("field_values")
    headers = _extract_headers(lines) if headers is None else headers
    return (
        join_summary(lines, headers, on=[file_key], spread_by=["line_id"], how="inner")
        .filter((text != "") & (text != F.col("header")))
        .withColumn("field_values", split_fields(text))
        .withColumn(
            "field_values",
            F.when(F.array_size(fields) == F.array_size("names"), fields),
        )
        .drop("header")
    )


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*NULL_MARKERS), field)


def _header_positions(column_mapping: Mapping[str, str]) -> Column:
    """Return the 1-based position of each mapped header name in ``names``, or null where absent."""
    return F.array(
        *(
            F.nullif(F.array_position("names", name), F.lit(0))
            for name in column_mapping
        )
    ).cast("array<int>")


def parse_lines(
    lines: DataFrame, column_mapping: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Parse data lines, returning the three input columns plus ``status`` and the :func:`cast_fields` columns."""
    headers = _extract_headers(lines).withColumn(
        "places", _header_positions(column_mapping)
    )
    return cast_fields(with_fields(lines, headers), column_mapping, schema)


def cast_fields(
    records: DataFrame, column_mapping: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Replace ``names`` and ``field_values`` from :func:`with_fields` with ``status`` and typed columns.

    ``column_mapping`` maps header names to columns of ``schema``. Unmapped fields are ignored and
    missing fields are null. All typed columns are null when the status is not ``ok``.
    """
    column_types = {
        name: schema[name].dataType.simpleString() for name in column_mapping.values()
    }
    if "places" not in records.columns:
        records = records.withColumn("places", _header_positions(column_mapping))
    passthrough_columns = records.drop(
        "names", "field_values", "places", "status"
    ).columns
    fields = (
        F.expr(f"try_element_at(field_values, places[{i}])")
        for i in range(len(column_types))
    )
    raw_records = records.select(
        *passthrough_columns,
        F.isnull("field_values").alias("misshapen"),
        *(
            _null_if_missing(field).alias(name)
            for field, name in zip(fields, column_types)
        ),
    )
    invalid_number_conditions = [
        f"NOT {quoted(name)} RLIKE r'{NUMBER_PATTERNS[data_type]}'"
        for name, data_type in column_types.items()
        if data_type in NUMBER_PATTERNS
    ]
    status = (
        F.when(F.col("misshapen"), BAD_SHAPE)
        .when(F.expr(" OR ".join(invalid_number_conditions) or "false"), BAD_NUMBER)
        .otherwise(OK)
    )
    cast_exprs = [
        f"IF(status = '{OK}', try_cast({quoted(name)} AS {data_type}), NULL) AS {quoted(name)}"
        for name, data_type in column_types.items()
    ]
    return raw_records.withColumn("status", status).selectExpr(
        *passthrough_columns, "status", *cast_exprs
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-null and missing values."""
    headers = _extract_headers(lines)
    field = _null_if_missing(F.col("field"))
    type_rank = (
        F.when(field.isNull(), None)
        .when(field.rlike(NUMBER_PATTERNS["bigint"]), 0)
        .when(field.rlike(NUMBER_PATTERNS["double"]), 1)
        .otherwise(2)
    )
    column_stats = (
        with_fields(lines, headers)
        .select("file_id", F.posexplode_outer("field_values").alias("place", "field"))
        .select("file_id", "place", type_rank.alias("width"))
        .groupBy("file_id", "place")
        .agg(
            F.max("width").alias("width"),
            F.count("width").alias("filled"),
            F.count("*").alias("n"),
        )
    )
    return (
        headers.select("file_id", F.posexplode("names").alias("place", "header_name"))
        .join(column_stats, ["file_id", "place"], "left")
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "header_name",
            "get(array('bigint', 'double', 'string'), width) AS inferred_type",
            "coalesce(filled, 0) AS n_filled",
            "coalesce(n - filled, 0) AS n_missing",
        )
    )
