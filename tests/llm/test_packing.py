"""Tests that packing keeps every token exactly once, fills sequences and balances their compute cost."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kickstand.llm.packing import assemble_sequences, pack_documents, place_pieces
from kickstand.llm.queries import corpus_encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    document,
    documents,
    get_physical_plan,
    prose,
    token_ids,
)
from tests.support import make_dataframe


def pack_and_get_lengths(
    lengths: list[int], capacity: int, attention_cost: float
) -> list[list[int]]:
    """Pack the documents, assert that the pieces are contiguous, and return the piece lengths per sequence."""
    pieces = sorted(place_pieces(np.array(lengths), capacity, attention_cost))
    doc_offsets = np.cumsum([0, *lengths])
    sizes = np.diff(
        [doc_offsets[doc_index] + start for doc_index, start, *_ in pieces]
        + [doc_offsets[-1]]
    )
    assert [doc_index for doc_index, start, *_ in pieces if start == 0] == list(
        range(len(lengths))
    )
    sequences = defaultdict(list)
    for sequence_id, offset, size in sorted(
        (*piece[2:], size) for piece, size in zip(pieces, sizes.tolist())
    ):
        assert offset == sum(sequences[sequence_id]) and size > 0
        sequences[sequence_id].append(size)
    return list(sequences.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=40))
def test_packing_uses_minimum_number_of_sequences(lengths):
    sequences = pack_and_get_lengths(lengths, 16, 0.1)
    assert len(sequences) == -(-sum(lengths) // 16)
    assert all(sum(piece_lengths) <= 16 for piece_lengths in sequences)


def test_lowest_cost_sequence_is_not_always_the_shortest():
    assert pack_and_get_lengths([8, 5, 4, 2], 12, attention_cost=0) == [[8, 2], [5, 4]]
    assert pack_and_get_lengths([8, 5, 4, 2], 12, attention_cost=1) == [[8], [5, 4, 2]]
    assert pack_and_get_lengths([8, 5, 4, 4], 12, attention_cost=1) == [[8, 4], [5, 4]]


def test_balances_cost_better_than_sequential_packing():
    lengths = np.random.default_rng(0).integers(1, 1500, 2000)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 4096))
    sequential_costs = np.bincount(boundaries[:-1] // 4096, np.diff(boundaries) ** 2)
    balanced_costs = [
        np.square(piece_lengths).sum()
        for piece_lengths in pack_and_get_lengths(lengths.tolist(), 4096, 1 / 4096)
    ]
    assert np.std(balanced_costs) < np.std(sequential_costs) / 2


def test_sequences_unpack_to_original_documents(spark):
    rows = EDGE_CASE_ROWS + [
        document(100 + seed, prose(seed, seed)) for seed in range(200)
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        corpus_encoder(),
        capacity=128,
        pool_bytes=20_000,
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=0, capacity=128).collect()
    }

    unpacked = defaultdict(list)
    for piece in pieces:
        tokens = unpacked[piece.row_id, piece.doc_id, piece.doc_tokens]
        sequence = sequences[piece.sequence_id]
        assert piece.start == len(tokens) and piece.offset in sequence.piece_offsets
        tokens += np.frombuffer(
            sequence.ids, "<u4", len(piece.ids) // 4, 4 * piece.offset
        ).tolist()
    expected = Counter(
        (row[0], len(token_ids(row[1])), *token_ids(row[1])) for row in rows
    )
    assert Counter((*key[1:], *ids) for key, ids in unpacked.items()) == expected
    assert sum(row.n_tokens for row in sequences.values()) > 0.99 * 128 * len(sequences)
    assert "Exchange" not in get_physical_plan(packed_df)


def test_sequence_is_padded_unless_its_length_is_a_power_of_two(spark):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    pieces = [
        (0, 2, serialize_ids(7)),
        (0, 0, serialize_ids(5, 6)),
        (1, 0, serialize_ids(1, 2, 3, 4)),
    ]
    sequences_df = assemble_sequences(
        make_dataframe(spark, pieces, "sequence_id bigint, offset bigint, ids binary"),
        300,
        6,
    )
    assert [row.ids for row in sorted(sequences_df.collect())] == [
        serialize_ids(5, 6, 7, 300, 300, 300),
        serialize_ids(1, 2, 3, 4),
    ]
