import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pergola.llm import suffix_dedup
from pergola.llm.blocks import flatten_texts
from pergola.llm.prefix_free import PrefixFreeParser
from pergola.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_bytes
from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    parametrize_corpora,
    generate_text,
)

COLUMNS = "doc_id n_bytes n_removed removed kept_bytes"


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], kept_bytes


def make_two_letter_rows(seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(30)]
    return [(n, "".join(rng.choices(parts, k=rng.randint(0, 8)))) for n in range(120)]


@parametrize_corpora
def test_suffix_dedup_matches_brute_force(spark, rows):
    assert_rows(
        remove_repeated_bytes(create_documents_df(spark, rows)),
        COLUMNS,
        brute_force(rows, 200),
    )


@pytest.mark.parametrize("length", [2, 17, 32, 61])
def test_handles_repetitive_text_with_custom_min_length(spark, many_partitions, length):
    rows = make_two_letter_rows(length)
    assert_rows(
        remove_repeated_bytes(create_documents_df(spark, rows), length),
        COLUMNS,
        brute_force(rows, length),
    )


def test_sorts_oversized_trigger_groups_in_batches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_SORTED_BYTES", 150)
    rows = make_two_letter_rows(0)
    assert_rows(
        remove_repeated_bytes(create_documents_df(spark, rows), 40),
        COLUMNS,
        brute_force(rows, 40),
    )


def test_keeps_duplicates_one_byte_below_min_length(spark):
    shared_texts = [
        generate_text(n, 60).replace("é", "e")[: 199 + n % 2] for n in range(80)
    ]
    rows = [
        (n, f"{pad * n}{text}{pad * (n % 7)}")
        for pad in "#@"
        for n, text in enumerate(shared_texts)
    ]
    expected = [(n, 200 * (n % 2)) for n, _ in rows]
    assert_rows(
        remove_repeated_bytes(create_documents_df(spark, rows)),
        "doc_id n_removed",
        expected,
    )


def test_removes_long_run_of_identical_bytes(spark):
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, [(1, f"<{'a' * 300_000}>")])
    )
    assert_rows(cleaned_df, "removed text", [([(1, 300_001)], "<>")])


def test_stripped_documents_remain_valid_utf8(spark):
    shared_text = generate_text(1, 60)
    rows = [
        (1, f"a {shared_text}é one"),
        (2, f"b {shared_text}è two"),
        (3, shared_text),
        (4, None),
        (5, "untouched"),
    ]
    documents_df = create_documents_df(spark, rows)
    stripped_df = strip_repeated_bytes(documents_df)
    assert stripped_df.dtypes == documents_df.dtypes
    expected = [(1, "a one", 5), (2, "b two", 5), (4, None, None), (5, "untouched", 9)]
    assert_rows(stripped_df, "doc_id text n_chars", expected)


@settings(max_examples=200, deadline=None)
@given(st.text("ab", min_size=64, max_size=200), st.integers(2, 64))
def test_every_window_contains_complete_trigger(text, depth):
    parser = PrefixFreeParser(depth)
    _, triggers = parser.triggers(*flatten_texts(pa.array([text])))
    for start in range(len(text) - depth + 1):
        assert np.any(
            (triggers >= start) & (triggers + parser.trigger_bytes <= start + depth)
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("a\0b", min_size=12, max_size=30), min_size=1, max_size=25),
    st.integers(2, 12),
)
def test_prefix_free_parser_sorts_suffixes_and_flags_repeats(texts, depth):
    text_indices, offsets, repeats_previous = PrefixFreeParser(depth).suffix_order(
        pa.array(texts)
    )
    suffixes = [texts[i][start:] for i, start in zip(text_indices, offsets)]
    assert suffixes == sorted(suffixes)
    prefix_matches = [
        len(prev) >= depth and prev[:depth] == curr[:depth]
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    assert repeats_previous.tolist() == [False, *prefix_matches]
