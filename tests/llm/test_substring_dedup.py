import random

import pytest

from pergola.llm import parcels, substring_dedup
from pergola.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_rows,
    make_skewed_rows,
    create_documents_df,
    parametrize_corpora,
    generate_text,
    split_words,
)

COLUMNS = "doc_id n_words n_removed text"


def brute_force(rows, window):
    def iter_windows(doc_id, words):
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        return ((start, " ".join(words[start : start + window])) for start in starts)

    min_id_by_passage = {}
    for doc_id, text in rows:
        for _, passage in iter_windows(doc_id, split_words(text)):
            min_id_by_passage[passage] = min(
                doc_id, min_id_by_passage.get(passage, doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, passage in iter_windows(doc_id, words)
            if min_id_by_passage[passage] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@parametrize_corpora
def test_substring_dedup_matches_brute_force(spark, rows):
    assert_rows(
        remove_repeated_passages(create_documents_df(spark, rows)),
        COLUMNS,
        brute_force(rows, 50),
    )


@pytest.mark.parametrize(("window", "first_length"), [(1, 13), (11, 1), (12, 3)])
def test_handles_multiple_doubling_rounds_with_small_vocabulary(
    spark, many_partitions, window, first_length
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "b", str(n)], [9, 9, 1], k=rng.randint(0, 90))))
        for n in range(60)
    ]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, first_length
    )
    assert_rows(cleaned_df, COLUMNS, brute_force(rows, window))


def test_removes_only_duplicate_passages_of_at_least_50_words(spark):
    rows = [
        (1, f"x {generate_text(1, 50)} y"),
        (2, f"p {generate_text(1, 49)} q"),
        (3, f"r s {generate_text(1, 50)} t"),
    ]
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert_rows(cleaned_df, "doc_id removed", [(1, []), (2, []), (3, [(2, 52)])])


def test_doubling_stops_early_when_no_candidates_remain(spark, monkeypatch):
    calls = []
    original_fn = substring_dedup.repeated_spans
    monkeypatch.setattr(
        substring_dedup,
        "repeated_spans",
        lambda *args, **kwargs: calls.append(args) or original_fn(*args, **kwargs),
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(
            spark, [(1, generate_text(1, 200)), (2, generate_text(2, 200))]
        )
    )
    assert_rows(cleaned_df, "n_removed", [(0,), (0,)])
    assert len(calls) == 1


def test_batched_multi_hop_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(parcels, "RECORDS_PER_OWNER", 200)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(substring_dedup, "_BYTES_PER_WORD", 60)
    rows = make_skewed_rows()
    assert_rows(
        remove_repeated_passages(create_documents_df(spark, rows), first_length=25),
        COLUMNS,
        brute_force(rows, 50),
    )
