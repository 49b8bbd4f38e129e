"""Compare Spark CSV parsing with Python's csv module, line by line."""

import csv
import io
import random
import re
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.jobs import wine_backfill
from pergola.plans import preparation
from pergola.runtime import session_settings
from pergola.sources import csv_files
from pergola.sources.csv import count_fields, split_fields
from pergola.sources.csv_files import number_records, read_records
from pergola.sources.literal import create_literal_df
from tests.support import (
    assert_same_table,
    create_single_column_df,
    collect_sorted_rows,
    run_sql,
    runs,
)

INTEGER_PATTERN = re.compile(r"[+-]?\d{1,18}", re.ASCII)
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)
NULL_MARKERS = ("", "NA", "NaN")


def parse_fields_with_python(line):
    """Return the line's fields, or None if an unclosed quote makes csv.reader consume the sentinel line."""
    fields, *remaining = csv.reader([line, "next line"])
    return (fields or [""]) if remaining else None


def files(data_dir):
    """Yield (file ID, column names, fields by line ID) for each file. Malformed lines map to None."""
    lines = run_sql(
        data_dir, "FROM wine_csv_lines ORDER BY file_id, line_id"
    ).to_pylist()
    for file_id, (header, *body) in groupby(lines, lambda line: line["file_id"]):
        names = parse_fields_with_python(header["line_text"]) or []
        data_lines = [
            line for line in body if line["line_text"] not in ("", header["line_text"])
        ]
        parsed = {
            line["line_id"]: parse_fields_with_python(line["line_text"]) or []
            for line in data_lines
        }
        yield file_id, names, {
            line_id: fields if fields and len(fields) == len(names) else None
            for line_id, fields in parsed.items()
        }


@runs(preparation.wine_csv_ingest, "medium", "odd", "empty")
def test_every_data_line_is_loaded_or_quarantined(result, data_dir):
    expected = []
    for file_id, names, records in files(data_dir):
        for line_id, fields in records.items():
            row = {"line_id": line_id, "file_id": file_id, "status": "bad_shape"}
            if fields:
                raw_values = {
                    column: fields[names.index(name)]
                    for name, column in wines.CSV_HEADERS.items()
                    if name in names
                }
                non_null_values = {
                    name: text
                    for name, text in raw_values.items()
                    if text not in NULL_MARKERS
                }
                wine_type = non_null_values.pop("wine_type", None)
                row["status"] = "bad_number"
                if all(
                    (
                        INTEGER_PATTERN if name == "quality" else DECIMAL_PATTERN
                    ).fullmatch(text)
                    for name, text in non_null_values.items()
                ):
                    values = {
                        name: (int if name == "quality" else float)(text)
                        for name, text in non_null_values.items()
                    }
                    row.update(values, status="ok", wine_type=wine_type)
            expected.append(row)
    assert_same_table(result, pa.Table.from_pylist(expected, result.schema))


@runs(preparation.csv_type_inference, "medium", "odd", "empty")
def test_infers_narrowest_type_for_each_column(result, data_dir):
    type_patterns = {
        "bigint": INTEGER_PATTERN,
        "double": DECIMAL_PATTERN,
        "string": re.compile(".*", re.DOTALL),
    }
    expected = []
    for file_id, names, records in files(data_dir):
        for index, name in enumerate(names):
            raw_values = [fields[index] for fields in records.values() if fields]
            non_null_values = [text for text in raw_values if text not in NULL_MARKERS]
            inferred_type = (
                next(
                    dtype
                    for dtype, pattern in type_patterns.items()
                    if all(map(pattern.fullmatch, non_null_values))
                )
                if non_null_values
                else None
            )
            row = (
                file_id,
                index + 1,
                name,
                inferred_type,
                len(non_null_values),
                len(raw_values) - len(non_null_values),
            )
            expected.append(dict(zip(result.column_names, row)))
    assert_same_table(result, pa.Table.from_pylist(expected, result.schema))


def test_field_splitting_matches_python_for_all_short_quote_and_comma_combinations(
    spark,
):
    lines = [
        "".join('",a'[index // 3**position % 3] for position in range(length))
        for length in range(7)
        for index in range(3**length)
    ]
    parsed_rows = (
        create_single_column_df(spark, lines, "string")
        .select("v", split_fields(F.col("v")))
        .collect()
    )
    assert dict(parsed_rows) == {line: parse_fields_with_python(line) for line in lines}
    field_counts = (
        create_single_column_df(spark, lines, "string")
        .select("v", count_fields(F.col("v")))
        .collect()
    )
    assert dict(field_counts) == {
        line: fields and len(fields) for line, fields in parsed_rows
    }


def test_reads_files_in_order_with_per_file_headers(spark, store, tmp_path):
    lines = ["type,pH,quality", *(f"red,{ph},5" for ph in range(300))]
    (tmp_path / "a.csv").write_text("\r\n".join(lines), "utf-8-sig")
    (tmp_path / "b.csv").write_text(
        'pH,remarks,type\n300,"cloudy,\nracked",white\nsour,,white\n1,white\n'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        history_df = wine_backfill.read_history_csv(store, f"{tmp_path}/*.csv")
    assert history_df.columns == ["row_id", *wines.ASSAY_VALUE_COLUMNS]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            history_df, "row_id", "wine_type", "ph", "quality"
        )
    ] == [
        *(("red", ph, 5) for ph in range(300)),
        ("white", 300, None),
    ]
    assert collect_sorted_rows(
        store.report("malformed_wine_records"), "record_no", "status", "line_text"
    ) == [
        (2, "bad_number", "sour,,white"),
        (3, "bad_shape", "1,white"),
    ]


def parse_records_with_python(text):
    """Return a file's data records, with None for malformed ones. An unclosed quote consumes the sentinel line."""
    *records, last_record = filter(
        None, csv.reader(io.StringIO(text + "\nlast line", newline=""))
    )
    header, *data_records = [*records, *[None] * (last_record != ["last line"])] or [
        None
    ]
    return [
        record if record and len(record) == len(header) else None
        for record in data_records
        if record != header
    ]


@pytest.mark.parametrize("block_bytes", [40, 10**6])
def test_multiline_records_across_blocks_match_python(spark, tmp_path, block_bytes):
    # Synthetic files with random delimiters and quotes.
    rng = random.Random(0)
    tokens = [
        "a",
        "a",
        "é",
        ",",
        ',"',
        '"',
        '""',
        "\n",
        "\n",
        "\r",
        "\r\n",
        '\n"x",y\n',
    ]
    file_contents = [
        "\nx,y\n" + "".join(rng.choices(tokens, k=rng.randint(0, 150)))
        for _ in range(14)
    ]
    file_contents += ["", 'x,"y\n1,2\n', 'x,y\n1,"' + "long\n" * 50 + '"\n3,4']
    for file_no, text in enumerate(file_contents):
        (tmp_path / f"{file_no:02}.csv").write_bytes(text.encode())
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        records_df = number_records(read_records(spark, str(tmp_path)))
    expected = [
        (file_no, *numbered_record)
        for file_no, text in enumerate(file_contents)
        for numbered_record in enumerate(parse_records_with_python(text), start=1)
    ]
    assert (
        collect_sorted_rows(
            records_df.selectExpr(
                "int(substr(file_id, -6, 2)) AS file", "record_no", "field_values"
            )
        )
        == expected
    )


def test_edge_case_records_are_numbered_or_skipped(spark):
    # Synthetic files with repeated, differently quoted, unclosed and missing headers, plus null lines and file IDs.
    lines_by_file = {
        "plain": ["x,y", "1,2", "", None, "x,y", '"x",""y', '"x,y"', 'x",y', '"x,y'],
        "quoted": ['"x","y"', "x,y", ","],
        "unclosed": ['x,"y', 'x,"y', '"x,y', "x,y"],
        "unheaded": [None, "1,2"],
        None: ["x,y", "1,2"],
    }
    rows = [
        (line_id, file_id, text)
        for file_id, lines in lines_by_file.items()
        for line_id, text in enumerate(lines)
    ]
    records_df = create_literal_df(
        spark,
        [*rows, (1, "plain", "1,2")],
        "line_id bigint, file_id string, line_text string",
    )
    assert collect_sorted_rows(
        number_records(records_df),
        "file_id",
        "record_no",
        "line_id",
        "status",
        "field_values",
    ) == [
        ("plain", 1, 1, "ok", ["1", "2"]),
        ("plain", 2, 1, "ok", ["1", "2"]),
        ("plain", 3, 6, "bad_shape", None),
        ("plain", 4, 7, "ok", ['x"', "y"]),
        ("plain", 5, 8, "bad_shape", None),
        ("quoted", 1, 2, "ok", ["", ""]),
        ("unclosed", 1, 2, "bad_shape", None),
        ("unclosed", 2, 3, "bad_shape", None),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    # Synthetic file encoded as Latin-1 instead of UTF-8.
    (tmp_path / "a.csv").write_bytes("x\nrosé\nrosé\r\n".encode("latin-1"))
    assert collect_sorted_rows(read_records(spark, str(tmp_path)), "line_text") == [
        ("ros\ufffd",),
        ("ros\ufffd",),
        ("x",),
    ]


def test_record_numbering_excludes_parsed_fields_and_path_from_sort(
    spark, tmp_path, monkeypatch
):
    number_within_groups = csv_files.number_within_groups
    captured_columns = []

    def capture_columns(df, *args):
        captured_columns.extend(df.columns)
        return number_within_groups(df, *args)

    monkeypatch.setattr(csv_files, "number_within_groups", capture_columns)
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    records_df = number_records(read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df, "names", "field_values") == [
        (["x", "y"], ["1", "2"])
    ]
    assert sorted(captured_columns) == ["file_no", "line_id", "line_text"]


def test_small_files_are_packed_into_fewer_tasks(spark, tmp_path):
    n_files = 20 * spark.sparkContext.defaultParallelism
    sc = spark.sparkContext
    for file_no in range(n_files):
        (tmp_path / f"delivery={file_no}").mkdir()
        (tmp_path / f"delivery={file_no}" / "a.csv").write_text("x,y\n1,2\n")
    settings_before = spark.conf.getAll
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            assert read_records(spark, str(tmp_path)).count() == 2 * n_files
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("small files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        <= n_files / 2
    )
    assert spark.conf.getAll == settings_before
