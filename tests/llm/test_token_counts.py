"""Tests for prefix token counts and per-word encoding, using the tokenizer library as the reference."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, table
from tideline.llm import batches
from tideline.llm.token_counts import (
    max_chars_within_budget,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from tideline.llm.tokenizer import ByteTokenizer, read_vocabulary

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "'",
    "re",
    "ve",
    "ll",
    "s",
    "the",
    "ing",
    "aaaa",
    "====",
]
FRAGMENTS += ["é", "ß", "日本", "😀", "12", "!", "<|", "<|endoftext|>"]
EDGE_CASE_TEXTS = [
    "".join(Random(seed).choices(FRAGMENTS, k=seed % 12)) for seed in range(400)
]


def test_prefix_counts_match_encoding_each_prefix_separately(spark, encode):
    for row in with_prefix_counts(documents(spark, EDGE_CASE_TEXTS)).collect():
        assert row.prefix_tokens == [
            len(encode(row.text[: end + 1])) for end in range(len(row.text))
        ], repr(row.text)
        assert row.n_tokens == len(encode(row.text))


def test_token_budget_helpers_match_tokenizer_library(spark, encode):
    counts_df = with_prefix_counts(
        documents(spark, [*EDGE_CASE_TEXTS[:40], "unbelievable internationalization"])
    )
    result_df = counts_df.select(
        "text", tokens_in_prefix(10), max_chars_within_budget(3), truncate_to_budget(3)
    )
    for text, prefix_token_count, max_chars, truncated_text in result_df.collect():
        assert prefix_token_count == len(encode(text[:10]))
        assert max_chars == max(
            end for end in range(len(text) + 1) if len(encode(text[:end])) <= 3
        )
        assert truncated_text == text[:max_chars]


def test_handles_null_empty_long_and_duplicate_documents(spark, encode):
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(1, 40_000)),
        (3, "ab" * 20_000),
        (4, "twice"),
        (4, "twice"),
    ]
    counts_df = with_prefix_counts(
        table(spark, rows).withColumnRenamed("size", "n_tokens")
    )
    assert counts_df.select("doc_id", "n_tokens").collect() == [
        (doc_id, len(encode(text))) for doc_id, text in rows
    ]
    assert with_prefix_counts(documents(spark, [])).collect() == []


def test_per_word_encoding_matches_full_text_encoding_when_cache_overflows(
    vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(batches, "MEMO_BYTES", 2000)
    encoder = ByteTokenizer(vocabulary).encoder()
    texts = pa.array(EDGE_CASE_TEXTS)
    for start in range(0, len(texts), 80):
        batch_ids, offsets = encoder(texts[start : start + 80])
        assert [ids.tolist() for ids in np.split(batch_ids, offsets[1:-1])] == list(
            map(encode, EDGE_CASE_TEXTS[start : start + 80])
        )


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
