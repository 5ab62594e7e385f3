"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of that pair's text.
Of the tokens that end at a given position, only one can therefore follow the last token of the preceding prefix, and
the count at that position is that prefix's count plus one. Once the counts are stored, truncation and token budget
checks become array lookups in SQL.
"""

import re
from array import array
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import to_list_array, map_texts, lengths_to_offsets
from tideline.llm.tokenizer import UNICODE_TO_BYTE, ByteTokenizer, read_vocabulary

# A prefix that ends after a whitespace run or inside a contraction is pre-tokenized differently from the full text.
_RESPLIT_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}|'[rvl]")
_CONTINUATION = frozenset(
    char for char, byte in UNICODE_TO_BYTE.items() if byte >> 6 == 0b10
)
_CACHED_STEPS = 2**18


def with_prefix_counts(
    docs: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Add `prefix_tokens`, whose n-th value is the token count of the first n code points of `text`, and `n_tokens`.

    Each count matches encoding that prefix on its own, so counts can decrease as a word is completed. Null or empty
    text yields no prefix counts and 0 tokens. Rows are processed independently, so duplicates are preserved, and texts
    are never truncated. Existing columns with the two output names are overwritten; all others pass through. Empty
    input yields no rows.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        tokenizer = ByteTokenizer(vocabulary)
        compute_deltas = tokenizer.per_word(
            PrefixCounter(tokenizer).packed_steps, np.dtype(np.int16)
        )

        def count_batch(texts: pa.Array) -> pa.Array:
            deltas, offsets = compute_deltas(texts)
            totals = lengths_to_offsets(deltas)
            return to_list_array(
                (totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))).astype(
                    np.int32
                ),
                offsets,
            )

        return count_batch

    counts_df = docs.withColumn(
        "prefix_tokens",
        map_texts("text", "array<int>", make_counter, slice_bytes=2**20),
    )
    return counts_df.withColumn("n_tokens", tokens_in_prefix(F.size("prefix_tokens")))


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` code points, or of the whole text if it is shorter."""
    last_index = F.least(F.lit(n_chars), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", last_index), F.lit(0)).cast("long")


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens."""
    valid_lengths = F.transform(
        "prefix_tokens", lambda n_tokens, index: F.when(n_tokens <= budget, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of `text` with at most `budget` tokens."""
    return F.left("text", max_chars_within_budget(budget))


class PrefixCounter:
    """Computes prefix token counts one word at a time. Each list of counts starts with 0 for the empty prefix."""

    def __init__(self, tokenizer: ByteTokenizer):
        model = tokenizer.library.model
        tokens = set(tokenizer.library.get_vocab(with_added_tokens=False))
        prefixes = {
            token[:length] for token in tokens for length in range(len(token) + 1)
        }

        @lru_cache(_CACHED_STEPS // 4)
        def match_suffixes(text: str) -> tuple[str, list[str]]:
            """Return the longest suffix of `text` that is a token prefix, and all suffixes that are full tokens."""
            suffixes = [text[start:] for start in range(len(text) + 1)]
            return next(s for s in suffixes if s in prefixes), [
                s for s in suffixes if s in tokens
            ]

        @lru_cache(_CACHED_STEPS)
        def is_valid_pair(left: str, right: str) -> bool:
            return [token.value for token in model.tokenize(left + right)] == (
                [left, right] if left else [right]
            )

        self._advance = match_suffixes
        self._may_follow = is_valid_pair
        self._split = tokenizer.library.pre_tokenizer.pre_tokenize_str
        self._special = re.compile(
            "|".join(map(re.escape, sorted(tokenizer.specials, reverse=True))) or "(?!)"
        )

    def packed_steps(self, words: list[str]) -> list[bytes]:
        """Return each word's token count deltas, one per code point, packed as 16-bit integers."""
        return [
            array("h", map(sub, counts[1:], counts)).tobytes()
            for counts in map(self.counts, words)
        ]

    def counts(self, text: str) -> list[int]:
        """Return the token count of every prefix. A special token is treated as ordinary text until it is complete."""
        if not self._special.search(text):
            return self._ordinary(text)
        counts = [0]
        for match in self._special.finditer(text):
            _extend_counts(
                counts, self._ordinary(text[len(counts) - 1 : match.end() - 1])
            )
            counts.append(counts[match.start()] + 1)
        _extend_counts(counts, self._ordinary(text[len(counts) - 1 :]))
        return counts

    def _ordinary(self, text: str) -> list[int]:
        pieces = self._split(text)
        counts = self._over_pieces(pieces)
        if not _RESPLIT_PATTERN.search(text):
            return counts
        starts = [start for _, (start, _) in pieces]
        corrected = list(counts)
        for match in _RESPLIT_PATTERN.finditer(text):
            start = starts[bisect_right(starts, match.start()) - 1]
            corrected[match.end()] = (
                counts[start]
                + self._over_pieces(self._split(text[start : match.end()]))[-1]
            )
        return corrected

    def _over_pieces(self, pieces: list[tuple[str, tuple[int, int]]]) -> list[int]:
        """Run the dynamic program over bytes, recording the count at the last byte of each code point."""
        match_suffixes = self._advance
        is_valid_pair = self._may_follow
        counts_by_char = [0]
        for piece, _ in pieces:
            suffix = ""
            last_tokens = [""]
            counts_by_byte = [counts_by_char[-1]]
            for byte_char in piece:
                suffix, candidates = match_suffixes(suffix + byte_char)
                for token in candidates:
                    if is_valid_pair(last_tokens[-len(token)], token):
                        break
                count = counts_by_byte[-len(token)] + 1
                last_tokens.append(token)
                counts_by_byte.append(count)
                if byte_char in _CONTINUATION:
                    counts_by_char[-1] = count
                else:
                    counts_by_char.append(count)
        return counts_by_char


def _extend_counts(counts: list[int], segment_counts: list[int]) -> None:
    base = counts[-1]
    counts.extend(base + count for count in segment_counts[1:])
