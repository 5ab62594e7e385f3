"""Tests for token alignment against a brute-force reference that encodes each full text with both libraries."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, table
from tests.tables import assert_same_rows, read_rows, sample_dir
from tideline.llm import reports
from tideline.llm.token_alignment import count_links, score_alignments, with_alignment
from tideline.llm.token_groups import TokenizerPair, find_group_ends
from tideline.llm.tokenizer import UNICODE_TO_BYTE

PIECES = [
    *"a b the it 's 've I don't é ñ 日本 😀 \u0301 \ufffd \0 12 2024 . , ; ); ... _ -".split(),
    *("<s>", "</s>", "<0x41>", "<|endoftext|>"),
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", "\u2003", " " * 20),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "\n",
    "marked \u2581 space",
    "twice",
    "twice",
    "=" * 700,
    generate_text(1, 3000),
]
TEXTS = EDGE_CASE_TEXTS + [
    "".join(Random(seed).choices(PIECES, k=seed % 40)) for seed in range(300)
]


@pytest.fixture(scope="module")
def tokenizers(vocabulary) -> TokenizerPair:
    return TokenizerPair.read()


@pytest.fixture(scope="module")
def groups_of(tokenizers):
    byte_tokenizer = Tokenizer.from_str(tokenizers.vocabulary)
    sp_tokenizer = SentencePieceProcessor(model_proto=tokenizers.pieces)
    byte_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(piece_id)
            else piece.replace("\u2581", " ").encode()
        )

    def align_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = sp_tokenizer.encode(text)
        token_bytes = [
            bytes(map(UNICODE_TO_BYTE.get, token)) for token in a_encoding.tokens
        ], list(map(piece_to_bytes, b_ids))
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        groups = [([], [])]
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        tokens = sorted(
            (end, side, token_id)
            for side, ids in enumerate((a_encoding.ids, b_ids))
            for end, token_id in zip(end_offsets[side], ids)
        )
        for (prev_end, _, _), (end, side, token_id) in pairwise([(0, 0, 0), *tokens]):
            groups[-1][side].append(token_id)
            if end == prev_end:
                groups.append(([], []))
        return groups[:-1]

    return align_tokens


def brute_force_alignment_scores(
    rows: list[tuple], align_tokens
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected link counts and per-document scores by enumerating every linked token pair."""
    groups_by_doc = [align_tokens(text) for _, text in rows]
    links_by_doc = [
        [(a, b) for left, right in groups for a in left for b in right]
        for groups in groups_by_doc
    ]
    counts = Counter(pair for links in links_by_doc for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    scores = []
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        link_stats = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            map(counts.get, links)
        )
        digest = (
            serialized_groups and hashlib.sha256(serialized_groups.encode()).hexdigest()
        )
        scores.append(
            (doc_id, *token_counts, len(groups), len(links), *link_stats, digest)
        )
    return [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ], scores


def test_groups_end_at_shared_token_boundaries():
    assert find_group_ends([2, 1, 3, 1], [3, 1, 1, 1, 1]) == ([1, 2, 3], [0, 3, 4])


def test_groups_match_full_text_encoding(spark, tokenizers, groups_of):
    docs_df = documents(spark, TEXTS).withColumnRenamed("rest", "alignment")
    aligned_df = with_alignment(docs_df, tokenizers)
    assert aligned_df.columns == docs_df.columns and aligned_df.count() == len(TEXTS)
    for text, (a_ids, a_ends, b_ids, b_ends) in aligned_df.select(
        "text", "alignment"
    ).collect():
        group_bounds = pairwise([(0, 0), *zip(a_ends, b_ends, strict=True)])
        assert [
            (a_ids[a_start:a_end], b_ids[b_start:b_end])
            for (a_start, b_start), (a_end, b_end) in group_bounds
        ] == groups_of(text)


@pytest.mark.parametrize("max_shared_pairs", [0, 40, 10**6])
def test_scores_are_independent_of_max_shared_pairs(
    spark, tokenizers, groups_of, max_shared_pairs
):
    rows = [
        *enumerate(TEXTS),
        (None, "no id"),
        (3, "shares an id"),
        (3, "shares an id"),
    ]
    docs_df, (expected_counts, expected_scores) = table(
        spark, rows
    ), brute_force_alignment_scores(rows, groups_of)
    link_counts_df = count_links(docs_df, tokenizers)
    assert_same_rows(link_counts_df, expected_counts)
    assert_same_rows(
        score_alignments(docs_df, tokenizers, link_counts_df, max_shared_pairs),
        expected_scores,
    )


def test_counts_billions_of_links_in_one_group_without_materializing_them(
    spark, tokenizers, groups_of
):
    repetitive_texts = [
        "x" * prefix_length + unit * 2000
        for prefix_length in (0, 1)
        for unit in ("a", "o", "ab", "er", "es", "in", "an", "=-")
    ]
    largest_group_text = max(
        repetitive_texts, key=lambda text: max(len(a) for a, _ in groups_of(text))
    )
    docs_df = documents(
        spark, [long_text := largest_group_text + largest_group_text[-2000:] * 150]
    )
    expected_link_count = sum(len(a) * len(b) for a, b in groups_of(long_text))
    row = score_alignments(
        docs_df, tokenizers, count_links(docs_df, tokenizers)
    ).first()
    assert row.n_links == row.count_sum == expected_link_count > 10**9


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_tokens(spark, tokenizers, texts):
    docs_df = documents(spark, texts)
    link_counts_df = count_links(docs_df, tokenizers)
    assert link_counts_df.isEmpty()
    assert_same_rows(
        score_alignments(docs_df, tokenizers, link_counts_df),
        [(doc_id, *[0] * 6, "") for doc_id in range(len(texts))],
    )


def test_report_matches_brute_force(spark, groups_of):
    data_dir = sample_dir("sf0.001")
    report_df = reports.tokenizer_agreement(spark, data_dir)
    assert (
        report_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_same_rows(report_df, brute_force_alignment_scores(rows, groups_of)[1])
