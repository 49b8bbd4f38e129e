from collections import defaultdict

import pytest

from pergola.llm import line_dedup
from pergola.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    parametrize_corpora,
    track_lookup_skew,
)


def brute_force(rows, min_documents):
    doc_lines = [(doc_id, (text or "").encode().split(b"\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for key in filter(None, (line.strip().lower() for line in lines)):
            doc_ids_by_line[key].add(doc_id)
    for doc_id, lines in doc_lines:
        dropped = [
            i
            for i, line in enumerate(lines)
            if len(doc_ids_by_line[line.strip().lower()]) >= min_documents
        ]
        cleaned_bytes = b"\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )
        yield doc_id, cleaned_bytes.decode(), len(lines), dropped


@parametrize_corpora
@pytest.mark.parametrize("min_documents", [2, 10])
def test_line_dedup_matches_brute_force(spark, rows, min_documents):
    cleaned_df = drop_common_lines(create_documents_df(spark, rows), min_documents)
    assert_rows(
        cleaned_df, "doc_id text n_lines dropped", brute_force(rows, min_documents)
    )


def test_normalizes_only_ascii_case_and_whitespace(spark, many_partitions):
    rows = [(1, "Menu\r\n\nÉté\nown\nown"), (2, "\x0b MENU\n\nété\n menu")]
    cleaned_df = drop_common_lines(create_documents_df(spark, rows), min_documents=2)
    assert_rows(cleaned_df, "text", [("\nÉté\nown\nown",), ("\nété\n menu",)])


def test_line_in_every_document_does_not_cause_skew(
    spark, many_partitions, monkeypatch
):
    skew_ratios = track_lookup_skew(monkeypatch, line_dedup)
    cleaned_df = drop_common_lines(
        create_documents_df(spark, [(n, f"menu\n{n}") for n in range(6000)])
    )
    assert_rows(cleaned_df, "doc_id text", [(n, str(n)) for n in range(6000)])
    assert max(skew_ratios) < 0.4


def test_handles_document_with_many_lines(spark):
    rows = [(1, "\n".join(f"menu\n{n}" for n in range(100_000))), (2, "menu")]
    cleaned_df = drop_common_lines(create_documents_df(spark, rows), min_documents=2)
    assert_rows(
        cleaned_df.select("text"),
        "text",
        [("\n".join(map(str, range(100_000))),), ("",)],
    )
