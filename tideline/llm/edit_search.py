"""Approximate search for known passages in texts, using word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, and a random function of the step and that word decides whether to advance. Walks over similar sequences
resynchronize after an edit, so a small edit distance maps to a small Hamming distance, which is detected by repeatedly
sampling a few coordinates (Zhang and Zhang, "EmbedJoin", 2017).

Long items are indexed in pieces. If a passage is within a given edit rate of an item, at least one of the item's pieces
is also within that rate, and a match on that piece triggers verification of the whole item.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.batches import (
    Words,
    from_utf8_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices,
    to_utf8_buffers,
)

# Pieces are grouped by length. This is the maximum ratio of a piece's length to its group's window width.
_SIZE_RATIO = 1.25
_PIECE_WORDS = 80
_COORDINATES = 3
_SAMPLES_PER_WALK = 4
_TRIALS = 500
_CELLS_PER_STEP = 2**21

_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation. Each ideograph counts as one word."""
    data, offsets = to_utf8_buffers(texts)
    if data.max(initial=0) >= 0xE3:
        data, offsets = to_utf8_buffers(
            pc.replace_substring_regex(
                texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
            )
        )
    words = (
        Words.of(from_utf8_buffers(_PUNCTUATION_TO_SPACE[data], offsets))
        .folded()
        .without_blanks()
    )
    return words.hashes(), words.offsets


@dataclass(frozen=True)
class Walks:
    """CGK random walks over fixed-width windows: a multiplier per (step, walk) and the steps each sample reads."""

    multipliers: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int) -> "Walks":
        """Generate random walks. Each advances with probability 1/2, so covering a window takes `2 * width` steps."""
        walk_rng = np.random.default_rng([width, 0])
        sample_rng = np.random.default_rng([width, 1])
        steps = 2 * width
        multipliers = (
            walk_rng.integers(2**32, size=(num_walks, steps), dtype=np.uint32) | 1
        )
        # Stratify the sampled coordinates, since adjacent steps often emit the same word.
        coords = np.arange(_COORDINATES) + sample_rng.random(
            (num_walks, _SAMPLES_PER_WALK, _COORDINATES)
        )
        return cls(
            multipliers.T[:, :, None].copy(),
            (np.moveaxis(coords, 2, 0) * steps / _COORDINATES).astype(int),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of `windows`. The result is indexed by (step, walk, window); finished walks emit 0."""
        padded = np.pad(windows.astype(np.uint32), ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(windows)) * padded.shape[1], (self.multipliers.shape[1], 1)
        )
        embeddings = np.empty((len(self.multipliers), *positions.shape), np.uint32)
        for step, multiplier in enumerate(self.multipliers):
            padded.take(positions, out=embeddings[step], mode="clip")
            positions += embeddings[step] * multiplier >> 31
        return embeddings

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window indices with their LSH keys, indexed by (walk, sample, window)."""
        steps, num_walks, _ = self.multipliers.shape
        walk_ids = np.arange(num_walks)[:, None]
        batch_size = max(1, _CELLS_PER_STEP // (steps * num_walks))
        salts = mix64(
            np.arange(1, num_walks * _SAMPLES_PER_WALK + 1, dtype=np.uint64)
        ).reshape(num_walks, -1, 1)
        for batch in np.array_split(
            np.arange(len(starts)), range(batch_size, len(starts), batch_size)
        ):
            embeddings = self.embed(
                symbols.take(starts[batch, None] + np.arange(steps // 2), mode="clip")
            )
            keys = salts
            for sampled in self.sampled_steps:
                keys = (keys + embeddings[sampled, walk_ids]) * np.uint64(
                    0x9E3779B97F4A7C15
                )
            yield batch, keys


@cache
def walks_reaching(width: int, edits: int, recall: float) -> Walks:
    """Return the fewest walks that achieve the target `recall` on windows with `edits` random edits.

    The embedding's theoretical bounds are far too loose to size an index, so the count is calibrated by simulation.
    The first walks generated are the same regardless of how many are requested.
    """
    rng = np.random.default_rng(edits)
    originals = rng.integers(1, 2**32, size=(_TRIALS, width + edits), dtype=np.uint64)
    edited = []
    for words in originals.tolist():
        for pos, edit_type in zip(
            sorted(rng.integers(width, size=edits), reverse=True),
            rng.integers(3, size=edits),
        ):
            words[pos : pos + (edit_type > 0)] = [int(rng.integers(1, 2**32))] * int(
                edit_type < 2
            )
        edited += words[:width]

    num_walks = 8
    while True:
        walks = Walks.draw(width, num_walks)
        starts = np.arange(_TRIALS) * width
        pairs = zip(
            walks.keys(originals[:, :width].ravel(), starts),
            walks.keys(np.array(edited, np.uint64), starts),
        )
        matched = np.hstack(
            [(left == right).any(axis=1) for (_, left), (_, right) in pairs]
        )
        meets_recall = np.logical_or.accumulate(matched).mean(axis=1) >= recall
        if meets_recall.any():
            return Walks.draw(width, int(meets_recall.argmax()) + 1)
        num_walks *= 2


def find_closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any passage of `text`, and the first such passage's end.

    Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).
    """
    match_masks = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & mask
        horiz_pos = vert_neg | mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        horiz_pos = horiz_pos << 1 & mask
        horiz_neg = horiz_neg << 1 & mask
        vert_pos = horiz_neg | mask ^ (diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
        if distance < best[0]:
            best = distance, end
    return best


class _HashFilter:
    """An approximate membership filter for 64-bit hashes, with false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        self._shift = 64 - min(25, len(hashes).bit_length() + 6)
        self._present = np.zeros(2 ** (64 - self._shift), bool)
        self._present[hashes >> self._shift] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return self._present[(hashes >> self._shift).view(np.int64)]


class _SizeGroup:
    """An LSH index over the embeddings of pieces of similar length."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        pieces: np.ndarray,
        edit_share: float,
        recall: float,
    ):
        lengths = np.diff(offsets)[pieces]
        edits = _allowed_edits(lengths, edit_share)
        self.shortest_match = int((lengths - edits).min())
        self.max_edits = int(edits.max())
        self._walks = walks_reaching(
            int(lengths.min()),
            math.ceil((edits * lengths.min() / lengths).max()),
            recall,
        )
        keys = np.concatenate(
            [keys for _, keys in self._walks.keys(symbols, offsets[pieces])], axis=2
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = pieces.astype(np.int32)[order % len(pieces)]
        self._filter = _HashFilter(keys)

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start, piece) arrays for windows that match a piece on every coordinate of at least one sample."""
        for batch, keys in self._walks.keys(symbols, starts):
            hits = np.flatnonzero(self._filter.has(keys))
            lo, hi = (
                np.searchsorted(self._keys, keys.take(hits), side)
                for side in ("left", "right")
            )
            yield np.repeat(starts[batch[hits % len(batch)]], hi - lo), self._pieces[
                concat_ranges(lo, hi - lo)
            ]


class PassageIndex:
    """An approximate search index over items of any length. Items without words have no pieces and never match."""

    def __init__(self, items: pa.Array, edit_share: float, recall: float):
        hashed = [
            hash_normalized_words(items[rows])
            for rows in slices(to_utf8_buffers(items)[1])
        ] or [hash_normalized_words(items)]
        self._symbols = np.concatenate([symbols for symbols, _ in hashed])
        self.lengths = np.concatenate([np.diff(offsets) for _, offsets in hashed])
        self._offsets, self._edits = lengths_to_offsets(self.lengths), _allowed_edits(
            self.lengths, edit_share
        )
        self._word_pairs = _HashFilter(_word_pairs(self._symbols))

        counts = -(-self.lengths // _PIECE_WORDS)
        self._item_of = item_ids = parent_indices(lengths_to_offsets(counts))
        self._words_before = (
            concat_ranges(np.zeros_like(counts), counts)
            * self.lengths[item_ids]
            // counts[item_ids]
        )
        offsets = np.append(
            self._offsets[item_ids] + self._words_before, len(self._symbols)
        )
        size_buckets = np.floor(np.log(np.diff(offsets)) / math.log(_SIZE_RATIO))
        groups = (
            np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
        )
        self._groups = [
            _SizeGroup(self._symbols, offsets, pieces, edit_share, recall)
            for pieces in groups
        ]

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Return, for each text, an (item index, edit distance, end word offset) tuple per matching item."""
        symbols, offsets = hash_normalized_words(texts)
        # Pad each text with zeros so that a window running past its end does not read the next text.
        padding = int(self._edits.max(initial=0))
        text_starts = offsets[:-1] + padding * np.arange(len(texts))
        lengths = np.diff(offsets)
        symbols = np.insert(symbols, np.repeat(offsets[1:], padding), 0)

        best_matches = [{} for _ in range(len(texts))]
        for row, item, segment in sorted(
            self._candidates(symbols, text_starts, lengths)
        ):
            length = int(self.lengths[item])
            edits = int(self._edits[item])
            start = max(0, (segment - 1) * length)
            end = min(int(lengths[row]), (segment + 2) * length + edits)
            if best_matches[row].get(item, (1,))[0] == 0:
                continue
            words = self._symbols[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            distance, match_end = find_closest_passage(
                words,
                symbols[text_starts[row] + start : text_starts[row] + end].tolist(),
            )
            if distance < best_matches[row].get(item, (edits + 1,))[0]:
                best_matches[row][item] = distance, start + match_end
        return [
            [(item, *match) for item, match in matches.items()]
            for matches in best_matches
        ]

    def _candidates(
        self, symbols: np.ndarray, text_starts: np.ndarray, lengths: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text, item, segment) indices, where the segment is the item-length span in which a match would start.

        Each edit introduces at most two bigrams that occur in no item, so windows with more unknown bigrams than the
        edit budget allows are pruned before embedding.
        """
        unknown_counts = np.zeros(len(symbols), np.int32)
        np.cumsum(~self._word_pairs.has(_word_pairs(symbols)), out=unknown_counts[1:])
        candidates = set()
        for group in self._groups:
            end_counts = unknown_counts[group.shortest_match - 1 :]
            starts = np.flatnonzero(
                end_counts - unknown_counts[: len(end_counts)] <= 2 * group.max_edits
            )
            rows = np.searchsorted(text_starts, starts, "right") - 1
            starts = starts[
                starts + group.shortest_match <= (text_starts + lengths)[rows]
            ]
            for hit_starts, pieces in (
                group.candidates(symbols, starts) if len(starts) else ()
            ):
                rows = np.searchsorted(text_starts, hit_starts, "right") - 1
                items = self._item_of[pieces]
                segments = (
                    np.maximum(
                        hit_starts - text_starts[rows] - self._words_before[pieces], 0
                    )
                    // self.lengths[items]
                )
                candidates.update(zip(rows.tolist(), items.tolist(), segments.tolist()))
        return candidates


def _allowed_edits(lengths: np.ndarray, edit_share: float) -> np.ndarray:
    return np.floor(lengths * edit_share + 1e-9).astype(int)


def _word_pairs(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:]
