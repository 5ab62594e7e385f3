"""Tests that packing includes every token exactly once and follows the sum-of-squares heuristic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, table
from tideline.llm.packing import (
    Piece,
    choose_fill_level,
    pack,
    pack_documents,
    build_piece_manifest,
)


def test_documents_can_be_reconstructed_from_packed_sequences(spark, encode):
    texts = [
        None,
        "",
        "<|endoftext|> é",
        generate_text(0, 20_000),
        *(generate_text(seed, seed * 7 % 90) for seed in range(200)),
    ]
    sequences_df = pack_documents(documents(spark, texts), end_id=1, capacity=256)
    rows = sequences_df.collect()
    pieces_by_doc = defaultdict(dict)
    for row in rows:
        ids = np.frombuffer(row.tokens, "<u4")
        assert [piece.offset for piece in row.pieces] + [len(ids)] == [
            0,
            *np.cumsum([p.length for p in row.pieces]),
        ]
        assert row.n_tokens == len(ids) <= 256
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]

    for doc_id, text in enumerate(texts):
        assert np.concatenate(
            [ids for _, ids in sorted(pieces_by_doc[doc_id].items())]
        ).tolist() == [*encode(text), 1]
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens for row in rows) > 0.98 * 256 * len(rows)
    for piece in build_piece_manifest(sequences_df).collect():
        assert piece.ids_crc32 == zlib.crc32(pieces_by_doc[piece.doc_id][piece.start])


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, encode):
    pieces = build_piece_manifest(
        pack_documents(table(spark, [(None, "a b"), (7, "c"), (7, "c")]), end_id=1)
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 3): 1,
        (7, 2): 2,
    }
    assert pack_documents(documents(spark, []), end_id=1).collect() == []


def test_fill_level_minimizes_sum_of_squares_and_prefers_fullest_on_ties():
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 13, 300):
        level_counts = np.pad(rng.integers(0, 3, 11), 1)

        def compute_sum_of_squares(
            level: int, level_counts=level_counts, size=size
        ) -> int:
            updated_counts = level_counts.copy()
            updated_counts[level] -= 1
            updated_counts[level + size] += 1
            return (updated_counts[1:-1] ** 2).sum()

        candidate_levels = [
            level
            for level in range(12 - size, -1, -1)
            if level == 0 or level_counts[level]
        ]
        assert choose_fill_level(level_counts, size) == min(
            candidate_levels, key=compute_sum_of_squares
        )


@pytest.mark.parametrize(("max_gap", "windows"), [(100, 300), (0, 180)])
def test_pieces_are_split_only_when_gap_exceeds_max_gap(max_gap, windows):
    packed = list(
        pack(
            (Piece(doc_id, 60, 0, np.arange(60)) for doc_id in range(300)),
            100,
            50,
            max_gap,
        )
    )
    assert len(packed) == windows
    assert sum(len(piece.ids) for window in packed for piece in window) == 300 * 60
