import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from pergola.functions.numeric import all_finite, double_sql, finite, safe_divide
from pergola.functions.randomness import portable_uniform, uniform
from pergola.functions.times import format_log_time, parse_log_time, utc_day
from pergola.runtime import session_settings
from pergola.sources.literal import create_literal_df
from tests.support import INF, NAN, create_single_column_df, collect_sorted_rows


def test_finite_excludes_null_nan_and_infinity(spark):
    df = create_single_column_df(spark, [1.5, -0.0, None, NAN, INF, -INF])
    assert (
        df.select(finite("v"), all_finite(["v"])).collect()
        == [(1.5, True), (0.0, True)] + [(None, False)] * 4
    )


@pytest.mark.parametrize(
    "value", [6.3999999999999995, 5e-324, -1.7976931348623157e308, INF, -INF]
)
def test_double_literals_are_exact(spark, value):
    assert spark.sql(f"SELECT {double_sql(value)}").first()[0] == value


def test_safe_divide_handles_zero_denominator(spark):
    df = create_literal_df(spark, [(1, 4), (1, 0)], "a int, b int")
    assert df.select(
        safe_divide("a", "b"), safe_divide("a", "b", if_empty=0.0)
    ).collect() == [(0.25, 0.25), (None, 0.0)]


def test_portable_uniform_is_reproducible_outside_spark(spark):
    for key, sample in (
        create_single_column_df(spark, [0, -5, 2**40], "bigint")
        .select("v", portable_uniform(7, ["v"]))
        .collect()
    ):
        assert (
            sample == int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) / 2**32
        )


def test_uniform_depends_on_seed_and_key_but_not_partitioning(spark):
    def collect_samples(n_partitions, seed):
        return collect_sorted_rows(
            spark.range(0, 200, 1, n_partitions).select(
                "id", uniform(seed, "id", 1, -2, 3).alias("u")
            )
        )

    assert (
        collect_samples(1, seed=1)
        == collect_samples(7, seed=1)
        != collect_samples(7, seed=2)
    )
    assert all(-2 <= sample < 3 for _, sample in collect_samples(1, seed=1))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_log_timestamps_are_utc_regardless_of_session_time_zone(spark, zone):
    timestamp_strings = [
        "11/20/2023, 03:04:05",
        "03/09/2025, 02:30:00",
        "12/31/1969, 23:59:59",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed_df = create_single_column_df(
            spark, timestamp_strings, "string"
        ).withColumn("time", parse_log_time("v"))
        actual = parsed_df.select(
            F.unix_seconds("time"), utc_day("time"), format_log_time("time")
        ).collect()
    assert actual == [
        (1700449445, date(2023, 11, 20), timestamp_strings[0]),
        (1741487400, date(2025, 3, 9), timestamp_strings[1]),
        (-1, date(1969, 12, 31), timestamp_strings[2]),
    ]


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    timestamp_strings = [
        "02/29/2025, 00:00:00",
        "13/01/2025, 00:00:00",
        "01/01/0000, 00:00:00",
        "01/01/2025 00:00:00",
        "",
        None,
    ]
    timestamp_strings += [
        "01/00/2025, 00:00:00",
        "04/31/2025, 00:00:00",
        "01/01/2025, 24:00:00",
        "01/01/2025, 00:60:00",
    ]
    assert (
        create_single_column_df(spark, timestamp_strings, "string")
        .select(parse_log_time("v"))
        .dropna()
        .isEmpty()
    )
