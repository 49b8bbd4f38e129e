"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import os
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pergola.llm import queries, queries_sql
from pergola.llm.__main__ import main
from pergola.llm.bpe import BpeModel
from pergola.llm.chunks import resolve_tokenizer_path
from pergola.llm.corpus import materialize
from tests.llm.corpora import (
    assert_rows,
    make_skewed_rows,
    create_documents_df,
    load_sample_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_exact_dedup import brute_force as exact_groups
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.llm.test_quality import measured
from tests.llm.test_simhash import simhash
from tests.llm.test_suffix_dedup import brute_force as without_repeats
from tests.support import assert_same_table


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    texts = [text for _, text in (*make_edge_case_rows(), *make_skewed_rows())]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        directory / "documents.parquet",
    )
    return str(directory)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.common_line_removal, queries.substring_dedup],
)
def test_query_matches_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_bpe_round_trip_digests_match_reference(spark, small_tables):
    rows = load_sample_rows()
    encoded = BpeModel.from_rank_file(
        resolve_tokenizer_path(queries.ENCODING_RANKS)
    ).encoder()([text for _, text in rows])
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), token_ids in zip(rows, encoded)
    ]
    assert_rows(
        queries.bpe_round_trip(spark, small_tables),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        expected,
    )


def test_packed_piece_checksums_match_reference(spark, small_tables):
    expected = [
        (*fields, zlib.crc32(token_bytes))
        for *fields, token_bytes in expected_pieces(load_sample_rows(), 2048)
    ]
    assert_rows(
        queries.packed_pieces(spark, small_tables),
        "doc_id piece start length ids_crc32",
        expected,
    )


def test_documents_failing_base_rules_are_never_kept(spark, small_tables):
    verdicts_df = queries.quality_verdicts(spark, small_tables)
    doc_metrics = [(doc_id, measured(text)) for doc_id, text in load_sample_rows()]
    assert_rows(
        verdicts_df,
        "doc_id base_failed",
        [
            (doc_id, metrics[0] < 50 or 2 * metrics[-1] > metrics[0])
            for doc_id, metrics in doc_metrics
        ],
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_fingerprints_are_16_hex_digits(spark, small_tables):
    expected = [
        (doc_id, f"{simhash(text):016x}") for doc_id, text in load_sample_rows()
    ]
    assert_rows(
        queries.simhash_components(spark, small_tables), "doc_id fingerprint", expected
    )


def test_suffix_array_dedup_digests_match_reference(spark, small_tables):
    expected = [
        (*fields, len(spans), sha256(kept_bytes))
        for *fields, spans, kept_bytes in without_repeats(load_sample_rows(), 200)
    ]
    cleaned_df = queries.suffix_array_dedup(spark, small_tables)
    assert_rows(cleaned_df, "doc_id n_bytes n_removed n_spans kept_sha256", expected)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_shards])
def test_returns_one_row_per_document(spark, small_tables, query):
    assert_rows(
        query(spark, small_tables).dropna(),
        "doc_id",
        [(doc_id,) for doc_id, _ in load_sample_rows()],
    )


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(
        [
            "exact_duplicates",
            "--data",
            small_tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(load_sample_rows())


def test_queries_run_without_package_installed_on_workers(medium_tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from pergola.llm.__main__ import QUERIES
from pergola.runtime import concurrently
from pergola.session import build_session
spark = build_session(master="local[4]", settings={{"spark.sql.shuffle.partitions": "4"}})
concurrently(spark, *(lambda query=query: query(spark, {medium_tables!r}).collect() for query in QUERIES))
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=600
    )


@pytest.mark.parametrize(
    "corpus", [[*make_edge_case_rows(), *make_skewed_rows()], []], ids=["odd", "empty"]
)
def test_each_stage_processes_previous_stage_output(spark, corpus):
    original = (1000, generate_text(50, 3000))
    near_duplicate = (1001, generate_text(50, 3000).replace("a", "A", 1))
    documents_df = create_documents_df(
        spark, [*corpus, original, near_duplicate] if corpus else []
    )
    # The column names `text` and `Text` collide when written to Parquet.
    documents_df = documents_df.toDF(*documents_df.columns[:-1], "measured")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, documents_df, ""), name)
        assert result_df.dtypes == documents_df.dtypes
        documents_df = result_df
        stage_outputs.append(
            [tuple(row) for row in documents_df.select("doc_id", "text").collect()]
        )

    quality_filtered, exact_deduped, near_deduped, suffix_deduped = stage_outputs
    assert all(measured(text)[0] >= 50 for _, text in quality_filtered)
    assert len(exact_deduped) == sum(
        is_kept for *_, is_kept, _ in exact_groups(quality_filtered)
    )
    assert set(near_deduped) <= set(exact_deduped) <= set(quality_filtered)
    assert not corpus or (
        near_duplicate in exact_deduped
        and near_duplicate not in near_deduped
        and original in suffix_deduped
    )
    expected = [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, *_, kept_bytes in without_repeats(near_deduped, 200)
    ]
    assert_rows(documents_df, "doc_id text", [row for row in expected if row[1]])

    packed_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, "")
    assert_rows(
        packed_df,
        "doc_id piece start length ids",
        expected_pieces(suffix_deduped, 2048),
    )


def test_pipeline_packs_most_input_documents(spark, small_tables):
    packed_df = corpus_pipeline.run(spark, small_tables)
    assert (
        count_sequences(
            packed_df.select("sequence_id", "offset", "length").collect(), 2048
        )
        > 0
    )
    assert (
        0.6 * len(load_sample_rows())
        < packed_df.select("doc_id").distinct().count()
        < len(load_sample_rows())
    )
