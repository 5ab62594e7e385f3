"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Two words are similar if they share short character subsequences. Each skipped character lowers a subsequence's weight,
so `pathxetic` stays close to `pathetic`. Simple obfuscations are normalized away: digits are removed, and runs of three
or more identical letters collapse to one. The start and end of a word count as characters.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tideline.llm.batches import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    slices,
)

_FEATURE_BITS = 22
_SKIP_BITS = 3
_CHARACTERS_PER_STEP = 2**14


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over `length`-character subsequences with up to `max_skips` skips, each scaling the weight by `decay`.

    The cosine similarity of two words' subsequence weights is raised to the power `degree`, which keeps it a valid
    kernel and makes it local. Similarities below `floor`, which unrelated words reach by chance, are treated as 0.
    """

    decay: float = 0.95
    max_skips: int = 3
    degree: int = 3
    floor: float = 0.3
    length: int = 4

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized hashed subsequence vectors as sparse (word, feature, weight) arrays, sorted by word."""
        padded = [word and f" {word} ".ljust(self.length, "\n") for word in words]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        word_ids = parent_indices(lengths_to_offsets(list(map(len, padded))))
        char_indices = np.flatnonzero(
            (code_points < ord("0")) | (code_points > ord("9"))
        )
        runs = run_starts(word_ids[char_indices] << 32 | code_points[char_indices])
        char_indices = char_indices[
            concat_ranges(runs, 1 + (np.diff(runs, append=len(char_indices)) == 2))
        ]
        word_ids = word_ids[char_indices]
        positions = np.arange(1, self.length + 1, dtype=np.uint64)
        position_hashes = mix64(positions[:, None] << 32 | code_points[char_indices])
        keys = []
        for skips in range(self.max_skips + 1):
            span = self.length - 1 + skips
            idx = np.flatnonzero(word_ids[:-span] == word_ids[span:])
            endpoint_hashes = position_hashes[0][idx] + position_hashes[-1][idx + span]
            base_keys = word_ids[idx] << _FEATURE_BITS + _SKIP_BITS | skips
            for inner_offsets in combinations(range(1, span), self.length - 2):
                hashes = sum(
                    (
                        row[idx + offset]
                        for row, offset in zip(position_hashes[1:], inner_offsets)
                    ),
                    endpoint_hashes,
                )
                keys.append(
                    base_keys
                    | (hashes >> 64 - _FEATURE_BITS).view(np.int64) << _SKIP_BITS
                )

        keys = np.sort(np.concatenate(keys))
        weights = (self.decay ** np.arange(2**_SKIP_BITS))[keys & 2**_SKIP_BITS - 1]
        keys >>= _SKIP_BITS
        starts = run_starts(keys)
        keys = keys[starts]
        weights = np.add.reduceat(weights, starts)
        word_ids = keys >> _FEATURE_BITS
        return (
            word_ids,
            keys & 2**_FEATURE_BITS - 1,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """An inverted index from subsequences to a few hundred landmark words that other words are compared against."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel, self.words = kernel, words
        landmark_ids, feature_ids, weights = kernel.features(words)
        order = np.argsort(feature_ids, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        feature_gaps = np.diff(feature_ids[order], prepend=-1, append=2**_FEATURE_BITS)
        self._offsets = np.repeat(
            np.arange(len(feature_gaps), dtype=np.int32), feature_gaps
        )

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero kernel values as sparse (word, landmark, value) arrays, sorted by word."""
        results = [
            (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))
        ]
        num_landmarks = len(self.words)
        for rows in slices(
            lengths_to_offsets([len(word) + 2 for word in words]), _CHARACTERS_PER_STEP
        ):
            word_ids, feature_ids, weights = self.kernel.features(words[rows])
            starts = self._offsets[feature_ids]
            counts = self._offsets[feature_ids + 1] - starts
            postings = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(word_ids * num_landmarks, counts) + self._landmark[postings]
            )
            cosines = np.bincount(
                flat_indices, np.repeat(weights, counts) * self._weight[postings]
            )
            matches = np.flatnonzero(cosines >= self.kernel.floor)
            row, column = np.divmod(matches.astype(np.int32), num_landmarks)
            results.append(
                (
                    rows.start + row,
                    column,
                    cosines[matches].astype(np.float32) ** self.kernel.degree,
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def matrix(self, words: list[str]) -> np.ndarray:
        """Return the dense kernel matrix, with one row per word. Intended for small inputs."""
        kernel_matrix = np.zeros((len(words), len(self.words)))
        word_ids, landmark_ids, values = self.compare(words)
        kernel_matrix[word_ids, landmark_ids] = values
        return kernel_matrix

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map: the inverse square root of the landmark kernel matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix(self.words))
        return eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
            eigenvalues[eigenvalues > 1e-3]
        )
