"""Language identification using error-correcting output codes.

Each language is assigned a codeword, and one binary n-gram classifier is trained per bit (Dietterich and Bakiri, 1995).
Decoding is loss-weighted (Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010):
the distance to a codeword sums each bit's exponential loss, weighted by that classifier's accuracy on the language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tideline.llm.batches import (
    map_texts,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    slices,
    to_string_list,
    to_utf8_buffers,
)
from tideline.llm.sampling import fit_on_sample, labelled_sample

UNDETERMINED = "und"

_FEATURE_BITS = 17
_ORDERS = (2, 3, 4)
# Preserve lowercase letters and non-ASCII bytes; map everything else to a space.
_LETTERS = np.array(
    [byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)],
    np.uint32,
)
# Text index and feature id are packed into 32 bits. Each text counts as at least 8 bytes, which bounds the index.
_BYTES_PER_STEP = 2**17
_EPOCHS = 3
_MINIBATCH = 256
_EXCERPT_WORDS = (1, 3, 8, 24)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `codewords` and `reliability` have shape (languages, bits); `weights` has a row per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str = "text", min_lead: float = 2.0) -> Column:
        """Return a struct of `lang`, `score` (0 to 1) and `ambiguous`, predicted from the n-grams of the full text.

        A text is ambiguous unless the second-nearest codeword is at least `min_lead` times as far as the nearest. Ties
        go to the first language in sort order. Texts that are null or have no letters are `und` and ambiguous with
        score 0, as are all texts if the model has no languages. Identical texts always get the same prediction.
        """
        result_type = "struct<lang: string, score: double, ambiguous: boolean>"
        return map_texts(
            text, result_type, lambda: lambda texts: self.decode(texts, min_lead)
        )

    def decode(self, texts: pa.Array, min_lead: float) -> pa.Array:
        valid = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        margins = np.clip(_compute_margins(self.weights, texts), -30, 30)
        distances = np.full((len(texts), len(self.languages) + 2), np.inf)
        for index, (codeword, reliability) in enumerate(
            zip(self.codewords, self.reliability)
        ):
            distances[:, index] = (np.exp(-margins * codeword) * reliability).sum(
                axis=1
            )

        similarities = np.sort(1 / distances, axis=1)
        score = np.divide(
            similarities[:, -1],
            similarities.sum(axis=1),
            out=np.zeros(len(texts)),
            where=valid,
        )
        lang = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(valid, distances.argmin(1), len(self.languages))
        )
        ambiguous = ~valid | (similarities[:, -1] < min_lead * similarities[:, -2])
        return pa.StructArray.from_arrays(
            [lang, pa.array(score), pa.array(ambiguous)], ["lang", "score", "ambiguous"]
        )


def train_language_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 8 * 2**20
) -> LanguageModel:
    """Train a model on a sample of `docs` capped at `max_rows` rows and `max_bytes` bytes.

    `labels` has `doc_id` and `label` columns. A document with multiple labels is a training example for each of them.
    """
    return fit_on_sample(labelled_sample(docs, labels, max_rows, max_bytes), fit)


def fit(texts: pa.Array, labels: list[str], seed: int = 0) -> LanguageModel:
    """Train on `texts`, augmented with short excerpts so that the classifiers also learn to handle short inputs."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    codewords = design_codewords(len(languages), rng)
    examples = [
        (example, languages.index(label))
        for text, label in zip(to_string_list(texts), labels)
        for example in (text, *_sample_excerpts(text, rng))
    ]
    order = rng.permutation(len(examples))
    texts = pa.array([text for text, _ in examples], pa.string()).take(order)
    classes = np.array([language for _, language in examples], int)[order]

    weights = _train_bit_classifiers(texts, codewords[classes])
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        classes,
        _compute_margins(weights, texts) * codewords[classes] > 0,
    )
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def design_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for up to five languages, otherwise the best of 200 random codes."""
    if num_languages <= 5:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1, -1], num_languages)[:, None].repeat(
        int(np.ceil(6 * np.log2(num_languages))), axis=1
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _sample_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    words = text.split()
    starts = {
        length: rng.integers(len(words) - length)
        for length in _EXCERPT_WORDS
        if length < len(words)
    }
    return [" ".join(words[start : start + length]) for length, start in starts.items()]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized square roots of hashed byte n-gram counts, in CSR form: (feature ids, values, offsets)."""
    padding = max(_ORDERS) - 1
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " " * padding, ""
        )
    )
    is_ngram_start = np.ones(len(data), bool)
    is_ngram_start[(offsets[1:, None] - np.arange(1, padding + 1)).ravel()] = False
    positions = np.flatnonzero(is_ngram_start)
    letters = _LETTERS[data]
    row_prefixes = (parent_indices(offsets)[positions] << _FEATURE_BITS).astype(
        np.uint32
    )

    keys, ngrams = [], letters[positions]
    for order in range(2, padding + 2):
        ngrams = ngrams << 8 | letters[positions + order - 1]
        if order in _ORDERS:
            keys.append(
                row_prefixes | ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
            )
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    row_offsets = np.searchsorted(
        keys[starts] >> _FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    totals = np.repeat(
        ((np.diff(offsets) - padding) * len(_ORDERS)).astype(np.float32),
        np.diff(row_offsets),
    )
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    return keys[starts] & 2**_FEATURE_BITS - 1, np.sqrt(counts / totals), row_offsets


def _apply_weights(
    weights: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    feature_ids = feature_ids.astype(np.intp)
    return np.column_stack(
        [
            np.add.reduceat(coefs.take(feature_ids) * values, offsets[:-1])
            for coefs in weights
        ]
    )


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    batches = slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 8), _BYTES_PER_STEP
    )
    return np.concatenate(
        [
            np.zeros((0, len(weights))),
            *(
                _apply_weights(weights, *_extract_features(texts[rows]))
                for rows in batches
            ),
        ]
    )


def _train_bit_classifiers(texts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Train one logistic regression classifier per codeword bit using Adagrad."""
    weights = np.zeros((targets.shape[1], 2**_FEATURE_BITS), np.float32)
    squared_grad_sums = np.full(weights.shape, 0.1, np.float32)
    batches = [
        (
            _extract_features(texts[start : start + _MINIBATCH]),
            targets[start : start + _MINIBATCH],
        )
        for start in range(0, len(texts), _MINIBATCH)
    ]
    for (feature_ids, values, offsets), y_true in batches * max(
        _EPOCHS, 30 // max(len(batches), 1)
    ):
        errors = (
            y_true
            * (
                1
                - np.tanh(
                    y_true * _apply_weights(weights, feature_ids, values, offsets) / 2
                )
            )
            / 2
        )
        active_features, inverse = np.unique(feature_ids, return_inverse=True)
        for bit, error in enumerate(errors.T):
            gradient = np.bincount(inverse, np.repeat(error, np.diff(offsets)) * values)
            squared_grad_sums[bit, active_features] += gradient**2
            weights[bit, active_features] += gradient / np.sqrt(
                squared_grad_sums[bit, active_features]
            )
    return weights
