"""Read CSV files with multiline quoted fields without limiting each file to a single task.

Whether a line starts inside quotes depends on all preceding lines. Each file block therefore computes its final
quote state for both possible initial states. Chaining these results then gives each block's actual initial state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pergola.operators.joins import join_summary
from pergola.operators.numbering import number_within_groups, add_running_totals
from pergola.runtime import checkpoint, session_settings
from pergola.sources.csv import (
    BAD_SHAPE,
    OK,
    count_fields,
    has_unclosed_quote,
    extract_numbered_headers,
    split_fields,
    with_fields,
)

_BLOCK = ["file_id", "block"]

# Quote state columns: whether the text ends inside quotes, given that it starts outside or inside them.
_CASES = ("open_if_outside", "open_if_inside")

# Input files are often small. By default, Spark assumes a 4 MB open cost and lists each directory in its own task.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "256k"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into one row per record, with ``line_id`` ordered by file name and line.

    ``file_id`` is the file path. A record ends at an unquoted LF or CR, or at the end of the
    file. Empty lines are skipped. An unclosed quote consumes the rest of the file.
    """
    block_window = Window.partitionBy(*_BLOCK).orderBy("serial")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_starts = (
        F.max(F.when(~F.col(f"was_{c}"), F.col("serial")))
        .over(running_window)
        .alias(f"start_{c}")
        for c in _CASES
    )
    with session_settings(spark, _small_file_settings(spark)):
        lines = _propagate_quote_state(_read_lines(spark, path), block_window)
        lines = checkpoint(
            lines.select(*_BLOCK, "serial", "text", "ending", *_CASES, *record_starts)
        )

    resolved_lines = join_summary(
        lines,
        _resolve_block_states(lines),
        on=_BLOCK,
        spread_by=["serial"],
        how="inner",
    )
    resolved_lines = resolved_lines.select(
        "file_id",
        "text",
        "ending",
        F.expr("shift + serial AS line_no"),
        F.coalesce(
            F.col("shift") + _select_by_quote_state("start_"), "earlier_start"
        ).alias("line_id"),
        _select_by_quote_state().alias("goes_on"),
    )
    is_single_line = F.expr("line_no = line_id AND NOT goes_on")
    parts = F.sort_array(
        F.collect_list(
            F.expr("struct(line_no, text || IF(goes_on, ending, '') AS part)")
        )
    )
    multiline = (
        resolved_lines.filter(~is_single_line)
        .groupBy("line_id", "file_id")
        .agg(F.array_join(parts["part"], ""))
    )
    single_line = resolved_lines.filter(is_single_line & (F.col("text") != ""))
    return single_line.selectExpr("line_id", "file_id", "text AS line_text").union(
        multiline
    )


def number_records(records: DataFrame) -> DataFrame:
    """Return data records with the :func:`with_fields` columns, ``status`` and a 1-based ``record_no`` per file.

    Records whose fields match the header are dropped, regardless of quoting. Numbering runs on the raw text;
    the file path, column names and parsed fields are added afterwards because they are many times larger.
    """
    records = checkpoint(records)
    headers = extract_numbered_headers(records)
    data = join_summary(
        records, headers, on=["file_id"], spread_by=["line_id"], how="inner"
    ).filter(_is_data_record())
    numbered = number_within_groups(
        data.drop("file_id", "header", "names"), ["file_no"], ["line_id"]
    )
    status = F.when(
        count_fields(F.col("line_text")) == F.array_size("names"), OK
    ).otherwise(BAD_SHAPE)
    return with_fields(numbered, headers, file_key="file_no").select(
        *records.columns,
        "names",
        "field_values",
        status.alias("status"),
        F.expr("position + 1 AS record_no"),
    )


def _is_data_record() -> Column:
    """Return whether a record is neither empty nor the header, splitting it only if the two differ just in quotes."""
    text = F.col("line_text")
    header = F.col("header")
    quote = F.lit('"')
    may_be_header = (text.contains(quote) | header.contains(quote)) & (
        F.replace(text, quote) == F.replace(header, quote)
    )
    matches_header = F.when(may_be_header, split_fields(text) == F.col("names"))
    return (text != "") & (text != header) & ~matches_header.eqNullSafe(True)


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for listing and reading many small files per task. Explicit session values take precedence."""
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    defaults = {
        _OPEN_COST_SETTING: _OPEN_COST,
        _LISTING_TASKS_SETTING: str(listing_tasks),
    }
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``text``, ``ending``, ``serial`` (consecutive within a block) and both quote states."""
    value, text = F.col("value"), F.col("text")
    parts = F.split(
        F.when(value.endswith("\r"), F.regexp_replace(value, r"\r\z", "")).otherwise(
            value
        ),
        "\r",
    )
    last_ending = F.when(value.endswith("\r"), "\r\n").otherwise("\n")
    # The parts array is never empty. With an inner explode, Spark would split each line again to check that.
    return (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS block",
            "value",
        )
        .select(
            *_BLOCK,
            F.size(parts).alias("n_parts"),
            last_ending.alias("ending"),
            parts.alias("parts"),
        )
        .select(
            *_BLOCK,
            "n_parts",
            "ending",
            F.posexplode_outer("parts").alias("place", "text"),
        )
        .select(
            *_BLOCK,
            F.monotonically_increasing_id().alias("serial"),
            "text",
            F.when(F.expr("place + 1 < n_parts"), "\r")
            .otherwise(F.col("ending"))
            .alias("ending"),
            has_unclosed_quote(text).alias(_CASES[0]),
            (
                ~text.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), text))
            ).alias(_CASES[1]),
        )
    )


def _propagate_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Make both quote state columns cumulative over ``window``, adding the state before each row as ``was_<column>``.

    A row preserves the state, toggles it, or resets it to a fixed value. The cumulative state therefore
    depends only on the last reset and the number of toggles since then.
    """
    outside, inside = map(F.col, _CASES)
    flipped = F.col("flipped")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    initial_states = zip(_CASES, (False, True))
    return (
        rows.withColumn(
            "flipped", F.count_if(outside & ~inside).over(preceding) % 2 == 1
        )
        .withColumn(
            "anchor",
            F.last(
                F.when(outside == inside, outside != flipped), ignorenulls=True
            ).over(preceding),
        )
        .withColumns(
            {
                f"was_{c}": F.coalesce("anchor", F.lit(state)) != flipped
                for c, state in initial_states
            }
        )
        .withColumns(
            {c: F.when(F.col(f"was_{c}"), inside).otherwise(outside) for c in _CASES}
        )
        .drop("flipped", "anchor")
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state, line number offset (``shift``) and last preceding record start."""
    block_summaries = lines.groupBy(*_BLOCK).agg(
        F.min("serial").alias("first"),
        F.count("*").alias("n"),
        *(F.max_by(c, "serial").alias(c) for c in _CASES),
        *(F.max(f"start_{c}").alias(f"start_{c}") for c in _CASES),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _propagate_quote_state(
            add_running_totals(block_summaries, [], _BLOCK, "n"), file_window
        )
        .withColumns(
            {
                "starts_inside": F.col(f"was_{_CASES[0]}"),
                "shift": F.expr("before - first"),
            }
        )
        .withColumn(
            "earlier_start",
            F.max(F.col("shift") + _select_by_quote_state("start_")).over(preceding),
        )
        .select(*_BLOCK, "starts_inside", "shift", "earlier_start")
    )


def _select_by_quote_state(prefix: str = "") -> Column:
    """Select the column of an outside/inside pair that matches the block's actual initial quote state."""
    outside, inside = (F.col(prefix + c) for c in _CASES)
    return F.when(F.col("starts_inside"), inside).otherwise(outside)
