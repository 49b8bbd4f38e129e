"""Helpers for UTC dates and prediction log timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pergola.functions.numeric import quoted

# Log timestamps use MM/dd/yyyy, HH:mm:ss. The month comes first, so the strings do not sort chronologically.
_LOG_TIME_REGEX = r"\A\d\d/\d\d/(?!0000)\d{4}, \d\d:\d\d:[0-5]\d\z"

MICROS_PER_DAY = 86_400_000_000


def timestamp_literal(micros: int | None) -> Column:
    """Return a timestamp literal. Comparing to it, instead of converting the column, allows predicate pushdown."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _utc_day_sql(name: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({quoted(name)}) / 86400)))"


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(_utc_day_sql(name))


def parse_log_time(name: str) -> Column:
    """Parse a log timestamp string as UTC, returning null if it is malformed or not a valid date and time."""
    column = quoted(name)
    iso_sql = f"concat(substr({column}, 7, 4), '-', left({column}, 2), '-', substr({column}, 4, 2), substr({column}, 12), 'Z')"
    return F.when(
        F.col(name).rlike(_LOG_TIME_REGEX),
        F.expr(f"try_cast({iso_sql} AS timestamp_ltz)"),
    )


def format_log_time(name: str) -> Column:
    """Format a timestamp column as a UTC log timestamp string. Inverse of :func:`parse_log_time`."""
    second_of_day = f"pmod(unix_seconds({quoted(name)}), 86400)"
    time_sql = f"format_string('%02d:%02d:%02d', {second_of_day} div 3600, {second_of_day} div 60 % 60, {second_of_day} % 60)"
    return F.expr(
        f"concat(date_format({_utc_day_sql(name)}, 'MM/dd/yyyy'), ', ', {time_sql})"
    )
