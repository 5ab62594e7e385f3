"""Word-shingle sets, with similarity sketches for generating candidate pairs and bitmap filters for pruning them."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.batches import (
    Words,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.uint64(2**64 - 1)
_MIN_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words yields one shingle, or
    none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + width * len(texts), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingle_starts = concat_ranges(starts, counts)
    offsets = lengths_to_offsets(counts)
    shingles = padded[shingle_starts]
    for step in range(1, width):
        shingles = mix64(shingles) + padded[shingle_starts + step]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()

    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def fast_sketches(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute one sketch of `size` bins per set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    Each of the first `size` rounds hashes every element to a random bin. Each of the next `size` rounds uses one fixed
    bin, so no bin stays empty. A bin keeps its minimum (round, hash). Two sketches match in a bin with probability
    equal to the sets' Jaccard similarity, with concentration at least as tight as for independent MinHash values.
    Processing of a set stops once all its bins are filled, so a set of n elements costs O(n + size log size).
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_BIN)
    active = np.flatnonzero(np.diff(offsets))
    lengths = np.diff(offsets)[active]
    first_bin = parent_indices(offsets) * size
    for round_index, seed in enumerate(
        np.arange(1, 2 * size + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
    ):
        if not len(active):
            break
        hashes = mix64(shingles + seed)
        bins = (
            ((hashes >> 32) * size >> 32).view(np.int64)
            if round_index < size
            else round_index - size
        )
        np.minimum.at(
            sketches.reshape(-1),
            first_bin + bins,
            hashes & 2**48 - 1 | round_index << 48,
        )
        has_empty_bins = sketches[active].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            keep_mask = np.repeat(has_empty_bins, lengths)
            shingles = shingles[keep_mask]
            first_bin = first_bin[keep_mask]
            active = active[has_empty_bins]
            lengths = lengths[has_empty_bins]
    return sketches


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if their sketches match in all `rows` coordinates of any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def reaching(
        cls, similarity: float, max_false_negative_rate: float, sketch_size: int
    ) -> "Banding":
        """Return the most selective banding that stays within `max_false_negative_rate` for pairs at `similarity`."""
        for rows in range(sketch_size, 0, -1):
            if (1 - similarity**rows) ** (
                sketch_size // rows
            ) <= max_false_negative_rate:
                return cls(sketch_size // rows, rows)
        raise ValueError(
            f"a sketch of {sketch_size} coordinates is too small for a similarity of {similarity}"
        )

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return LSH bucket keys, with one row per set and one column per band."""
        sketches = fast_sketches(shingles, offsets, self.bands * self.rows)
        salted_hashes = mix64(
            sketches + np.arange(sketches.shape[1], dtype=np.uint64) * _GOLDEN_RATIO_64
        )
        return (
            salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
        )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each shingle toggles one bit.

    Shared shingles toggle the same bits, so the Hamming distance between two bitmaps folded to the same length is a
    lower bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set
    Similarity Joins with Bitwise Operations", 2020).
    """
    num_bits = 2 ** max(8, math.ceil(math.log2(_MIN_BITS_PER_SHINGLE * len(shingles))))
    return np.packbits(
        np.bincount((mix64(shingles) & num_bits - 1).view(np.int64), minlength=num_bits)
        & 1
    ).tobytes()


def folded(bitmaps: list[bytes], num_bytes: int) -> np.ndarray:
    """XOR-fold bitmaps of at least `num_bytes` bytes to that length, returning one row of 64-bit words per bitmap."""
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, num_bytes // 8)
    if len(chunks) == len(bitmaps):
        return chunks
    return np.bitwise_xor.reduceat(
        chunks,
        lengths_to_offsets([len(bitmap) // num_bytes for bitmap in bitmaps])[:-1],
    )
