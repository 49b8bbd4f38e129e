import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pergola.llm.exact_dedup import (
    MAX_TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from pergola.llm.patricia import TrieEntry, PatriciaTrie
from tests.llm.corpora import assert_rows, create_documents_df, parametrize_corpora

COLUMNS = "doc_id keep_id group_size kept text_sha256"


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@parametrize_corpora
@pytest.mark.parametrize(
    "max_trie_bytes", [MAX_TRIE_BYTES, 12_000], ids=["in memory", "spilling"]
)
def test_duplicate_groups_match_brute_force(spark, rows, max_trie_bytes):
    assert_rows(
        find_exact_duplicates(create_documents_df(spark, rows), max_trie_bytes),
        COLUMNS,
        brute_force(rows),
    )


@parametrize_corpora
def test_keeps_one_row_per_duplicate_group(spark, rows):
    documents_df = create_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert_rows(
        deduped_df,
        "doc_id",
        [(doc_id,) for doc_id, _, _, is_kept, _ in brute_force(rows) if is_kept],
    )


def test_matching_is_sensitive_to_case_and_surrounding_whitespace(spark):
    rows = list(
        enumerate(["a b", "a\n\tb", " a b", "\n\na b", "a b ", "A b", "a b", "", " "])
    )
    result_df = find_exact_duplicates(create_documents_df(spark, rows))
    assert_rows(result_df, "doc_id keep_id", enumerate([0, 0, 2, 2, 4, 5, 6, 7, 8]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("ab\0", max_size=6).map(str.encode), st.booleans())))
def test_entries_for_a_key_are_all_in_memory_or_all_spilled(steps):
    trie = PatriciaTrie()
    spilled = defaultdict(list)
    expected = defaultdict(list)
    for i, (key, should_spill) in enumerate(steps):
        entry = TrieEntry(-i, i, 1)
        expected[key].append(entry)
        if trie.insert(key, entry) is None:
            spilled[key].append(entry)
        for spilled_key, terminal in trie.spill() if should_spill else ():
            spilled[spilled_key] += terminal.entries
    in_memory = dict(trie.items())
    assert bool(in_memory) == bool(steps) and not in_memory.keys() & spilled.keys()
    assert {
        **spilled,
        **{key: terminal.entries for key, terminal in in_memory.items()},
    } == expected
    assert all(
        terminal.owner == min(expected[key]) for key, terminal in in_memory.items()
    )


def test_deep_trie_does_not_hit_recursion_limit():
    trie = PatriciaTrie()
    for length in range(1500):
        trie.insert(b"a" * length, TrieEntry(length, length, 1))
    assert sorted(len(key) for key, _ in trie.items()) == list(range(1500))
