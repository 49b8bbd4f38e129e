import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pergola.llm.chunks import resolve_tokenizer_path
from pergola.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from pergola.llm.packing_plan import plan_packing
from pergola.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    parametrize_corpora,
    make_edge_case_rows,
)

TOKENIZER = resolve_tokenizer_path(PACKING_TOKENIZER)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_sequences(placements, capacity):
    """Assert the (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths))) and all(
        total <= capacity for total in sequence_lengths.values()
    )
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, n_groups=256, small_share=0.25):
    sorted_lengths = sorted(lengths, reverse=True)
    placements = []
    for run in plan_packing(Counter(lengths), capacity, n_groups, small_share):
        assert run.first_rank == len(placements)
        for i, length in enumerate(
            sorted_lengths[run.first_rank : run.first_rank + run.n_pieces]
        ):
            sequence_index, position = divmod(i, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence_index,
                    run.first_offset + position * length,
                    length,
                )
            )
    assert len(placements) == len(lengths)
    return count_sequences(placements, capacity)


@parametrize_corpora
def test_packs_each_piece_exactly_once(spark, rows):
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), TOKENIZER)
    )
    assert_rows(packed_df, "doc_id piece start length ids", expected_pieces(rows, 2048))
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert (
        count_sequences(placements, 2048)
        <= 1.02 * math.ceil(sum(row.length for row in placements) / 2048) + 1
    )


def test_splits_documents_only_when_over_capacity(spark):
    rows = [(n, " a" * n) for n in (6, 7, 8, 15, 16)] + [(20, "x<|endoftext|> y.")]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows), TOKENIZER, capacity=8
    )
    assert_rows(pieces_df, "doc_id piece start length ids", expected_pieces(rows, 8))


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, make_edge_case_rows()[:-1]), TOKENIZER, 256
        ),
        256,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.n_tokens for row in sequences.values())
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=150),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, 0.25, 0.6, 1]),
)
def test_packing_plan_is_always_valid(lengths, n_groups, small_share):
    assert count_planned_sequences(lengths, 40, n_groups, small_share) <= len(lengths)


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_planned_sequences(lengths, 100, small_share=1) == 1100
    assert count_planned_sequences(lengths, 100, small_share=0.1) <= 905


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**9) * (2100 - length) // 1000 + 1
        for length in range(1, 2049)
    }
    runs = plan_packing(counts, 2048, 256, 0.25)
    assert len(runs) < 20_000 and sum(run.n_pieces for run in runs) == sum(
        counts.values()
    )
    n_sequences = max(
        run.first_sequence + run.n_pieces // run.per_sequence for run in runs
    )
    assert (
        n_sequences
        <= 1.003 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (9,), (3,)], "length long"),
            capacity=8,
        )
