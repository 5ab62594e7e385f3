"""Tests for the LLM corpus reports, run against the sample tables."""

import re
import zlib
from array import array
from itertools import groupby
from statistics import fmean

import duckdb
import pytest

from tests.tables import assert_same_rows, read_rows, sample_dir, sha
from tideline.llm import reports, reports_sql


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.exact_duplicates, reports_sql.EXACT_DUPLICATES),
        (reports.near_duplicates, reports_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_reports_match_reference_sql(spark, report, sql):
    data_dir = sample_dir("sf0.001")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        assert_same_rows(report(spark, data_dir), conn.execute(sql).fetchall())


def test_predicts_toxicity_of_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    predictions = reports.toxicity_scores(spark, data_dir).where("held_out").collect()
    assert (
        fmean(row.predicted for row in predictions if labels.get(row.doc_id) == 1) > 0.9
    )
    assert (
        fmean(row.predicted for row in predictions if labels.get(row.doc_id) == 0)
        < 0.02
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    predictions = reports.languages(spark, data_dir).where("held_out").collect()
    assert fmean(row.lang_pred == labels[row.doc_id] for row in predictions) > 0.98


def test_token_counts_match_tokenizer_library(spark, encode):
    data_dir = sample_dir("sf0.001")
    docs_with_counts = [
        (row["doc_id"], row["text"], len(encode(row["text"])))
        for row in read_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in docs_with_counts
    ]
    assert_same_rows(reports.token_counts(spark, data_dir), expected)


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, encode
):
    data_dir = sample_dir("sf0.001")
    token_ids_by_doc = {
        row["doc_id"]: array("I", [*encode(row["text"]), 1])
        for row in read_rows(data_dir, "documents")
    }
    pieces = reports.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )

    def sum_contiguous_lengths(key_col: str, offset_col: str) -> dict[int, int]:
        lengths = {}
        for key, group in groupby(
            sorted(pieces, key=lambda row: (row[key_col], row[offset_col])),
            lambda row: row[key_col],
        ):
            for piece in group:
                assert piece[offset_col] == lengths.get(key, 0)
                lengths[key] = piece[offset_col] + piece.length
        return lengths

    assert sum_contiguous_lengths("doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    assert max(sum_contiguous_lengths("sequence_id", "offset").values()) <= 2048


def test_secret_spans_match_regex_rules(spark):
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    data_dir = sample_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    rows = reports.secret_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        ranks = [rank for _, rank, _ in matches]
        spans = [span for *_, span in matches]
        assert row[1:5] == (*map(ranks.count, range(3)), sha(",".join(spans)))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == spans
