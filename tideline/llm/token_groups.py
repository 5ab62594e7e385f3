"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B) on the same texts.

Both sequences are split wherever an A token and a B token end at the same byte offset. The tokens between two such
boundaries form a group. Both tokenizers always split at word boundaries, so each distinct word is aligned only once.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tideline.llm.batches import (
    WordCache,
    from_utf8_buffers,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    to_utf8_buffers,
)
from tideline.llm.tokenizer import ByteTokenizer, read_vocabulary

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece prepends a space to its input. This character never merges, so it separates that space from the word.
_BOUNDARY_MARKER = "\n"
_WORDS_PER_CALL = 16

# Tokens are packed as `id << 2` plus two bit flags: comes from B, and is its tokenizer's last token in the group.
_OF_B, _LAST = 2, 1
# Separator written after a token when groups are serialized, indexed by those flags.
_SEPARATORS = ",|,;"


@dataclass(frozen=True)
class TokenizerPair:
    """Holds the contents of both tokenizer files, so executors do not need access to the files."""

    vocabulary: str
    pieces: bytes

    @classmethod
    def read(
        cls, vocabulary_path: str | None = None, model_path: str | None = None
    ) -> "TokenizerPair":
        """Load and validate a `tokenizers` file and a `sentencepiece` model, from TOKENIZER_DIR by default."""
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL
        )
        model_proto = Path(model_path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        probe = "  A\N{LATIN SMALL LIGATURE FI}\t "
        preserves_text = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        merges_marker = any(
            _BOUNDARY_MARKER in piece != _BOUNDARY_MARKER
            for piece in model.id_to_piece(list(range(len(model))))
        )
        if (
            not preserves_text
            or merges_marker
            or model.unk_id() in model.encode(f"{_BOUNDARY_MARKER}\U0010ffff")
        ):
            raise ValueError(
                f"{model_path} does not spell every text exactly, with a token per line break"
            )
        return cls(read_vocabulary(vocabulary_path), model_proto)


def find_group_ends(
    a_sizes: Iterable[int], b_sizes: Iterable[int]
) -> tuple[list[int], list[int]]:
    """Given two sequences of token sizes, return the indices in each of the tokens that end at a shared boundary."""
    a_index, b_index = (
        dict(zip(accumulate(sizes), count())) for sizes in (a_sizes, b_sizes)
    )
    shared_boundaries = sorted(a_index.keys() & b_index.keys())
    return list(map(a_index.get, shared_boundaries)), list(
        map(b_index.get, shared_boundaries)
    )


@dataclass(frozen=True)
class TokenPairs:
    """Aligned id pairs packed as `a_id << 32 | b_id`, with counts in `times` and `offsets` per distinct word."""

    pairs: np.ndarray
    times: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizedTexts:
    """The `tokens` of each distinct word in group order and the `words` of each text, with offsets for both."""

    tokens: np.ndarray
    token_offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    def sums(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum `values` per text, where `offsets` delimit the values of each distinct word."""
        word_sums = np.diff(lengths_to_offsets(values)[offsets])
        return np.diff(lengths_to_offsets(word_sums[self.words])[self.word_offsets])

    def spread(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each distinct word's values to all its occurrences. Return the flat values and per-text offsets."""
        expanded = to_list_array(values, offsets).take(self.words)
        return (
            expanded.values.to_numpy(),
            expanded.offsets.to_numpy()[self.word_offsets],
        )

    def sizes(self) -> list[np.ndarray]:
        """Return the number of A tokens, B tokens and groups in each text."""
        flags = self.tokens & 3
        return [
            self.sums(mask, self.token_offsets)
            for mask in (flags < _OF_B, flags >= _OF_B, flags == _LAST)
        ]

    def sides(self) -> Iterator[pa.Array]:
        """Yield the per-text token ids and exclusive group end offsets, first for A and then for B."""
        tokens, offsets = self.spread(self.tokens, self.token_offsets)
        for side in (0, _OF_B):
            indices = np.flatnonzero(tokens & _OF_B == side)
            text_offsets = np.searchsorted(indices, offsets)
            last_indices = np.flatnonzero(tokens[indices] & _LAST)
            group_offsets = np.searchsorted(last_indices, text_offsets)
            yield to_list_array(tokens[indices] >> 2, text_offsets)
            yield to_list_array(
                (last_indices + 1 - text_offsets[parent_indices(group_offsets)]).astype(
                    np.int32
                ),
                group_offsets,
            )

    def links(self) -> TokenPairs:
        """Return the Cartesian product of A and B tokens within each group.

        Duplicate tokens are aggregated into counts first. The tokenizers can stay misaligned throughout a long run of
        one character, and aggregating keeps the cost of such a group linear rather than quadratic.
        """
        is_last = self.tokens & _LAST
        keys = np.sort(
            (np.cumsum(is_last, dtype=np.int64) - is_last) << 32 | self.tokens >> 2
        )
        starts = run_starts(keys)
        (segment, ids), counts = np.divmod(keys[starts], 2**32), np.diff(
            starts, append=len(keys)
        )
        segment_offsets = np.append(run_starts(segment), len(segment))

        a_indices = np.flatnonzero(segment % 2 == 0)
        fanout = np.diff(segment_offsets)[segment[a_indices] + 1]
        a = np.repeat(a_indices, fanout)
        b = concat_ranges(segment_offsets[segment[a_indices] + 1], fanout)
        return TokenPairs(
            ids[a] << 32 | ids[b],
            counts[a] * counts[b],
            np.searchsorted(starts[a], self.token_offsets),
        )

    def written_out(self, token_strings: pa.Array) -> Iterator[memoryview]:
        """Serialize each text's groups as ASCII, e.g. `a1,a2|b1;a3|b2,b3`."""
        data, ends = to_utf8_buffers(token_strings.take(self.tokens))
        data, ends = to_utf8_buffers(
            from_utf8_buffers(data, ends[self.token_offsets]).take(self.words)
        )
        return (
            data.data[start : max(start, end - 1)]
            for start, end in pairwise(ends[self.word_offsets].tolist())
        )


class Aligner(ByteTokenizer):
    """Aligns the tokens of A and B. Use `of` to get a cached instance.

    A's input is prefixed with a space to match the one that B adds automatically.
    """

    def __init__(self, pair: TokenizerPair):
        super().__init__(pair.vocabulary)
        self.library.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=pair.pieces)
        self._fence_id = self._pieces.encode(_BOUNDARY_MARKER)[-1]
        piece_bytes = list(map(self._spell_piece, range(len(self._pieces))))
        self._both_spellings = [
            pa.array(id_to_bytes, pa.large_binary())
            for id_to_bytes in (self.spellings, piece_bytes)
        ]
        self._inside_piece = np.zeros((256, 256), bool)
        for byte_pair in {
            bigram for piece in piece_bytes for bigram in pairwise(piece)
        }:
            self._inside_piece[byte_pair] = True
        self._pair = pair

    @staticmethod
    @lru_cache(maxsize=1)
    def of(pair: TokenizerPair) -> "Aligner":
        """Return a cached aligner. Loading takes about a second, so tasks in the same process share one instance."""
        return Aligner(pair)

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table from packed token to its decimal id and trailing separator, for `TokenizedTexts.written_out`."""
        return pa.array(
            [
                f"{n}{sep}"
                for n in range(max(self.size, len(self._pieces)))
                for sep in _SEPARATORS
            ]
        )

    def align(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize and align `texts`. A text has no tokens if it is empty or either encoding fails to round-trip."""
        data, offsets = to_utf8_buffers(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
        splits = self._word_cuts(data, offsets)
        if len(data):
            splits = splits[
                np.isin(splits, offsets)
                | ~self._inside_piece[data[splits - 1], data.take(splits, mode="clip")]
            ]
        encoded = from_utf8_buffers(data, splits).dictionary_encode()
        words = encoded.indices.to_numpy()
        word_offsets = np.searchsorted(splits, offsets)

        packed = WordCache(self._pair, self._align_words, pa.large_binary())(
            encoded.dictionary
        )
        is_lossy = pc.binary_length(packed).to_numpy() == 0
        if is_lossy.any():
            is_valid = np.diff(lengths_to_offsets(is_lossy[words])[word_offsets]) == 0
            words = words[is_valid[parent_indices(word_offsets)]]
            word_offsets = lengths_to_offsets(np.diff(word_offsets) * is_valid)
        tokens, ends = to_utf8_buffers(packed)
        return TokenizedTexts(tokens.view(np.int32), ends // 4, words, word_offsets)

    def _spell_piece(self, piece_id: int) -> bytes:
        piece = self._pieces.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._pieces.is_byte(piece_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    def _encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode `words` with B and return the flat token ids and per-word offsets.

        Words are delimited by boundary markers. A word can contain the marker too, so delimiters are found by counting.
        """
        batches = [
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        encoded = self._pieces.encode(
            [_BOUNDARY_MARKER + _BOUNDARY_MARKER.join(batch) for batch in batches],
            num_threads=1,
        )
        ids = np.fromiter(
            chain.from_iterable(batch_ids[1:] for batch_ids in encoded), np.int32
        )
        marker_indices = np.append(np.flatnonzero(ids == self._fence_id), len(ids))
        delimiter_indices = marker_indices[
            lengths_to_offsets([1 + word.count(_BOUNDARY_MARKER) for word in words])
        ]
        return np.delete(ids, delimiter_indices[:-1]), delimiter_indices - np.arange(
            len(delimiter_indices)
        )

    def _align_words(self, words: list[str]) -> pa.Array:
        """Return each word's packed tokens in group order, or empty bytes if either encoding fails to round-trip."""
        if not words:
            return pa.array([], pa.large_binary())
        packed, ends = to_utf8_buffers(
            pa.array(self._encode_words(words), pa.large_binary())
        )
        encodings = [(packed.view(np.int32), ends // 4), self._encode_pieces(words)]

        is_valid, sizes, expected = (
            np.ones(len(words), bool),
            [],
            pa.array(words, pa.large_string()),
        )
        for (ids, offsets), id_to_bytes in zip(encodings, self._both_spellings):
            decoded, ends = to_utf8_buffers(id_to_bytes.take(ids))
            is_valid &= pc.equal(
                from_utf8_buffers(decoded, ends[offsets]), expected
            ).to_numpy(zero_copy_only=False)
            sizes.append(np.diff(ends))

        # Every valid word ends on a token boundary in both encodings, so they can be aligned as one concatenated text.
        valid_masks = [is_valid[parent_indices(offsets)] for _, offsets in encodings]
        group_ends = find_group_ends(
            *(
                token_sizes[mask].tolist()
                for token_sizes, mask in zip(sizes, valid_masks)
            )
        )
        tokens, group_ids = [], []
        for (ids, _), mask, last_indices, side in zip(
            encodings, valid_masks, group_ends, (0, _OF_B)
        ):
            is_last = np.bincount(
                np.array(last_indices, int), minlength=mask.sum()
            ).astype(np.int32)
            tokens.append(ids[mask] << 2 | side | is_last)
            group_ids.append(np.cumsum(is_last) - is_last)
        grouped_tokens = np.concatenate(tokens)[
            np.argsort(np.concatenate(group_ids), kind="stable")
        ]
        offsets = lengths_to_offsets(
            4 * is_valid * sum(np.diff(token_offsets) for _, token_offsets in encodings)
        )
        return from_utf8_buffers(grouped_tokens, offsets).view(pa.large_binary())
