"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their words. A Nystroem approximation maps it to a
few hundred landmark features, so the SVM is trained in the primal and scoring costs one comparison per distinct word.
A text's score is the maximum over its sentences, so an insult is not diluted by the length of the surrounding text.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tideline.llm.batches import (
    WordCache,
    Words,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_string_list,
    to_utf8_buffers,
)
from tideline.llm.sampling import fit_on_sample, labelled_sample
from tideline.llm.string_kernel import Landmarks, SubsequenceKernel

# Text without sentence-ending punctuation is split into chunks of this many words.
_MAX_SENTENCE_WORDS = 24
# A run of at least this many single letters is also scored as one spaced-out word.
_MIN_SPACED_LETTERS = 4
# Sigmoid slope that maps a margin of 1 to a score of 0.95.
_SLOPE = 3.0
_TRAINING_PASSES = 6
# Minimum log odds for a word alone to label its sentences toxic, e.g. a word in several toxic texts and no clean ones.
_INSULT_THRESHOLD = 2.3
# Insults within this gap of the maximum log odds are common enough to be worth generating obfuscations for.
_COMMON_INSULT_GAP = 1.0
# Insults of these lengths are also matched with two letters inserted. Shorter ones would match too many ordinary words.
_PADDED_LENGTHS = range(5, 33)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM that scores texts for toxicity.

    A sentence's margin is `bias` plus, for each word, the dot product of `weights` and its kernel values against the
    `landmarks`. Each word contributes its highest-scoring variant: the whole word, a punctuation-delimited part, or the
    word joined to the next one if they are a prefix and a suffix of the common `insults`. A word that matches such an
    insult with two extra letters is also scored with each inner letter deleted, unless it is in `innocent`, an
    allowlist of words seen in clean training texts.
    """

    kernel: SubsequenceKernel
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    insults: tuple[str, ...] = ()
    innocent: frozenset[str] = frozenset()

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 for each full text, where 0.5 and above means toxic.

        The score depends only on the text, so duplicate rows get the same score and other columns are ignored. A text
        that is null or has no words scores 0.
        """
        return map_texts(text, "double", self.scorer)

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        landmarks = Landmarks(self.kernel, self.landmarks)

        def score_words(words: list[str]) -> np.ndarray:
            word_ids, landmark_ids, similarities = landmarks.compare(words)
            return np.bincount(
                word_ids, similarities * self.weights[landmark_ids], len(words)
            ).astype(float)

        cache = WordCache(
            (self.kernel, self.weights.tobytes(), *self.landmarks),
            score_words,
            pa.float64(),
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = _Sentences(texts)
            positions, variants = zip(
                sentences.other_readings(self.insults),
                sentences.shortened(self.insults, self.innocent),
            )
            encoded = pa.concat_arrays(
                [sentences.vocabulary, *variants]
            ).dictionary_encode()
            all_scores = cache(encoded.dictionary).take(encoded.indices).to_numpy()
            word_scores = all_scores[sentences.ids]
            np.maximum.at(
                word_scores,
                np.concatenate(positions),
                all_scores[len(sentences.vocabulary) :],
            )
            margins = np.add.reduceat(word_scores, sentences.offsets[:-1]) + self.bias
            return pa.array(
                0.5 + 0.5 * np.tanh(_SLOPE / 2 * sentences.worst_per_text(margins))
            )

        return score_batch


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 12 * 2**20,
    **options,
) -> ToxicityModel:
    """Fit on a sample of `docs` capped at `max_rows` and `max_bytes`. `labels` has `doc_id` and a 0/1 `label`.

    A document with both labels is used as an example of each class.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    return fit_on_sample(
        sample, lambda texts, is_toxic: fit(texts, np.array(is_toxic, bool), **options)
    )


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 400,
    cost: float = 3.0,
    obfuscation_cost: float = 30.0,
    negatives_per_pass: int = 2000,
) -> ToxicityModel:
    """Train on labelled sentences, or on longer texts whose sentence labels are inferred during training.

    Every sentence of a clean text is negative, and a toxic text's label is assigned to its currently highest-scoring
    sentence (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002). Each pass mines hard
    negatives by scoring all clean sentences and adding the `negatives_per_pass` that violate the margin most.

    The data is augmented with obfuscations of common insults (one character inserted or deleted), both alone and inside
    clean sentences, excluding any that match a word in a clean text. Misclassifying one of these few examples incurs
    the higher `obfuscation_cost`. If either class is missing, the model predicts clean for every text.
    """
    sentences = _Sentences(texts)
    vocabulary = to_string_list(sentences.vocabulary)
    is_clean = ~is_toxic[sentences.text]
    if is_clean.all() or not is_clean.any():
        return ToxicityModel(kernel, [], np.zeros(0), -1.0)

    log_odds = _compute_word_log_odds(sentences, is_toxic)
    candidates = _select_covering_words(
        sentences, is_toxic, log_odds, n_landmarks * 2 // 5
    )
    is_candidate = np.isin(np.arange(len(vocabulary)), candidates)
    is_insult = is_candidate & (log_odds >= _INSULT_THRESHOLD)
    is_common = is_insult & (log_odds >= log_odds.max() - _COMMON_INSULT_GAP)
    landmarks = Landmarks(
        kernel,
        _select_landmarks(
            kernel, vocabulary, candidates, is_common[candidates], n_landmarks
        ),
    )
    featurizer = _FeatureSpace(sentences, vocabulary, landmarks)

    insult_sentences = np.flatnonzero(
        ~is_clean & (sentences.sums(is_insult.astype(int)) == 1)
    )
    insults = tuple(compress(vocabulary, is_common))
    clean_words = sentences.words_of(is_clean)
    obfuscated = featurizer.of_words(
        sorted(_generate_obfuscations(insults) - clean_words)
    )
    augmented = np.vstack(
        [
            obfuscated,
            obfuscated
            + featurizer.of_sentences(
                np.resize(np.flatnonzero(is_clean), len(obfuscated))
            ),
        ]
    )

    margins = sentences.sums(is_candidate * log_odds)
    negatives = np.zeros(0, int)
    coef = np.zeros(augmented.shape[1] + 1)
    for _ in range(_TRAINING_PASSES):
        positives = np.flatnonzero(
            ~is_clean & (margins == sentences.worst_per_text(margins)[sentences.text])
        )
        positives = positives[
            np.unique(sentences.text[positives], return_index=True)[1]
        ]
        hard_negatives = np.flatnonzero(is_clean)[
            np.argsort(-margins[is_clean], kind="stable")[:negatives_per_pass]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        train_ids = np.concatenate([np.union1d(positives, insult_sentences), negatives])
        labels = np.append(
            np.where(is_clean[train_ids], -1.0, 1.0), np.ones(len(augmented))
        )
        costs = np.repeat([cost, obfuscation_cost], [len(train_ids), len(augmented)])
        coef = _fit_linear_svm(
            np.vstack([featurizer.of_sentences(train_ids), augmented]),
            labels,
            costs,
            coef,
        )
        weights = featurizer.whitening @ coef[:-1]
        bias = float(coef[-1])
        margins = sentences.sums(featurizer.word_values(weights)) + bias
    allowlist = (
        frozenset(
            compress(vocabulary, _is_padded_insult(sentences.vocabulary, insults))
        )
        & clean_words
    )
    return ToxicityModel(kernel, landmarks.words, weights, bias, insults, allowlist)


class _Sentences:
    """A batch of texts split into sentences of normalized words.

    `ids` index into `vocabulary`, `offsets` delimit the sentences, and `text` maps each sentence to its source text.
    """

    def __init__(self, texts: pa.Array):
        self._written = words = Words.of(texts)
        data, ends = to_utf8_buffers(words.vocabulary)
        last_bytes = np.pad(data, (1, 0))[ends[1:]]
        is_start = np.append(True, np.isin(last_bytes, list(b".!?"))[words.ids])
        is_start[words.offsets] = True
        starts = np.flatnonzero(is_start)
        n_chunks = -(-np.diff(starts) // _MAX_SENTENCE_WORDS)
        starts = np.repeat(starts[:-1], n_chunks) + _MAX_SENTENCE_WORDS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )

        self.n_texts = len(texts)
        self.offsets = np.append(starts, len(words.ids))
        self.text = np.searchsorted(words.offsets, starts, "right") - 1
        self.vocabulary, self.ids = _join_spaced_letters(words.folded())

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.ids], self.offsets[:-1])

    def other_readings(self, insults: tuple[str, ...]) -> tuple[np.ndarray, pa.Array]:
        """Return word positions and variants: punctuation-delimited parts, and joined pairs that may form an insult."""
        trimmed = pc.ascii_trim(self._written.vocabulary, string.punctuation)
        is_compound = ~pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False)
        compounds = np.flatnonzero(is_compound[self._written.ids])
        parts = Words.of(
            pc.replace_substring_regex(
                trimmed.take(self._written.ids[compounds]), r"[^\pL\pN]+", " "
            )
        )

        def match_vocabulary(affixes: list[str]) -> np.ndarray:
            return pc.is_in(
                self.vocabulary, pa.array(affixes, self.vocabulary.type)
            ).to_numpy(zero_copy_only=False)

        is_prefix = match_vocabulary(
            [word[:i] for word in insults for i in range(1, len(word))]
        )[self.ids]
        is_suffix = np.append(
            match_vocabulary(
                [word[i:] for word in insults for i in range(1, len(word))]
            )[self.ids],
            False,
        )
        is_suffix[self._written.offsets] = False
        pair_starts = np.flatnonzero(is_prefix & is_suffix[1:])
        pairs = (
            self.vocabulary.take(self.ids[indices])
            for indices in (pair_starts, pair_starts + 1)
        )
        joined = pc.binary_join_element_wise(
            *pairs, pa.scalar("", self.vocabulary.type)
        )
        positions = np.append(compounds[parent_indices(parts.offsets)], pair_starts)
        return positions, pa.concat_arrays(
            [parts.folded().vocabulary.take(parts.ids), joined]
        )

    def shortened(
        self, insults: tuple[str, ...], allowlist: frozenset[str]
    ) -> tuple[np.ndarray, pa.Array]:
        """Return positions and variants of words that may be insults with two letters inserted.

        Each variant has one inner letter deleted. Words in `allowlist` are skipped.
        """
        padded = np.flatnonzero(_is_padded_insult(self.vocabulary, insults)[self.ids])
        positions, variants = [], []
        for position, word in zip(
            padded.tolist(), to_string_list(self.vocabulary.take(self.ids[padded]))
        ):
            if word not in allowlist:
                positions += [position] * (len(word) - 2)
                variants += [word[:i] + word[i + 1 :] for i in range(1, len(word) - 1)]
        return np.array(positions, int), pa.array(variants, self.vocabulary.type)

    def worst_per_text(self, margins: np.ndarray) -> np.ndarray:
        max_margins = np.full(self.n_texts, -np.inf)
        np.maximum.at(max_margins, self.text, margins)
        return max_margins

    def words_of(self, mask: np.ndarray) -> set[str]:
        return set(
            to_string_list(
                self.vocabulary.take(
                    pc.unique(self.ids[np.repeat(mask, np.diff(self.offsets))])
                )
            )
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text id, word id) pairs as two arrays."""
        pairs = np.sort(
            np.repeat(self.text, np.diff(self.offsets)) * len(self.vocabulary)
            + self.ids
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self.vocabulary))


class _FeatureSpace:
    """Nystroem features of the training sentences. Each distinct word is compared with the landmarks only once."""

    def __init__(
        self, sentences: _Sentences, vocabulary: list[str], landmarks: Landmarks
    ):
        self.whitening = landmarks.whitening()
        self._sentences = sentences
        self._landmarks = landmarks
        self._word, self._landmark, self._value = landmarks.compare(vocabulary)
        self._entries = lengths_to_offsets(
            np.bincount(self._word, minlength=len(vocabulary))
        )

    def of_words(self, words: list[str]) -> np.ndarray:
        return self._landmarks.matrix(words) @ self.whitening

    def of_sentences(self, sentence_ids: np.ndarray) -> np.ndarray:
        lengths = np.diff(self._sentences.offsets)[sentence_ids]
        word_ids = self._sentences.ids[
            concat_ranges(self._sentences.offsets[sentence_ids], lengths)
        ]
        counts = np.diff(self._entries)[word_ids]
        entries = concat_ranges(self._entries[word_ids], counts)
        sums = np.zeros((len(sentence_ids), len(self.whitening)))
        np.add.at(
            sums,
            (
                np.repeat(parent_indices(lengths_to_offsets(lengths)), counts),
                self._landmark[entries],
            ),
            self._value[entries],
        )
        return sums @ self.whitening

    def word_values(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._word, self._value * weights[self._landmark], len(self._entries) - 1
        )


def _join_spaced_letters(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter of each long run of single letters with the joined word.

    Return the deduplicated vocabulary and the word ids.
    """
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    joins_previous = np.zeros(len(is_single_char) + 1, bool)
    joins_previous[1:-1] = is_single_char[1:] & is_single_char[:-1]
    joins_previous[words.offsets] = False
    starts, last_indices = np.flatnonzero(np.diff(joins_previous)).reshape(-1, 2).T
    is_long = last_indices - starts + 1 >= _MIN_SPACED_LETTERS
    starts, lengths = starts[is_long], (last_indices - starts + 1)[is_long]

    letters = to_string_list(
        words.vocabulary.take(words.ids[concat_ranges(starts, lengths)])
    )
    ends = lengths_to_offsets(lengths)
    joined = pa.array(
        ["".join(letters[start:end]) for start, end in zip(ends, ends[1:])],
        words.vocabulary.type,
    )
    ids = words.ids.copy()
    ids[starts] = len(words.vocabulary) + np.arange(len(starts))
    encoded = pa.concat_arrays([words.vocabulary, joined]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[ids]


def _compute_word_log_odds(sentences: _Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return each word's smoothed log odds that a text containing it is toxic, relative to the average word."""
    text_ids, word_ids = sentences.occurrences()
    toxic_counts = np.bincount(
        word_ids[is_toxic[text_ids]], minlength=len(sentences.vocabulary)
    )
    clean_counts = np.bincount(
        word_ids[~is_toxic[text_ids]], minlength=len(sentences.vocabulary)
    )
    base_rate = is_toxic[text_ids].mean()
    return np.log((toxic_counts / base_rate + 2) / (clean_counts / (1 - base_rate) + 2))


def _select_covering_words(
    sentences: _Sentences, is_toxic: np.ndarray, log_odds: np.ndarray, limit: int
) -> np.ndarray:
    """Return the word with the highest log odds in each toxic text, ordered by descending number of texts covered.

    Other words with comparably high log odds fill any remaining slots up to `limit`.
    """
    text_ids = np.repeat(sentences.text, np.diff(sentences.offsets))
    scores = log_odds[sentences.ids]
    max_scores = np.full(sentences.n_texts, -np.inf)
    np.maximum.at(max_scores, text_ids, scores)
    positions = np.flatnonzero(is_toxic[text_ids] & (scores == max_scores[text_ids]))
    word_ids, counts = np.unique(
        sentences.ids[positions[np.unique(text_ids[positions], return_index=True)[1]]],
        return_counts=True,
    )
    ranked = word_ids[np.argsort(-counts, kind="stable")]
    extras = np.flatnonzero(log_odds >= np.median(log_odds[ranked]) - 0.5)
    return np.array(
        list(
            dict.fromkeys(
                [*ranked, *extras[np.argsort(-log_odds[extras], kind="stable")]]
            )
        )[:limit]
    )


def _select_landmarks(
    kernel: SubsequenceKernel,
    vocabulary: list[str],
    candidates: np.ndarray,
    is_common: np.ndarray,
    n_landmarks: int,
) -> list[str]:
    """Select the candidate toxic words and their nearest neighbours, since the decision boundary lies between them.

    Half of the neighbours come from the common candidates, whose obfuscations push the boundary closest to clean words.
    """
    word_ids, candidate_indices, similarities = Landmarks(
        kernel, [vocabulary[index] for index in candidates]
    ).compare(vocabulary)

    def find_nearest(entries: np.ndarray | slice) -> np.ndarray:
        max_similarity = np.zeros(len(vocabulary))
        np.maximum.at(max_similarity, word_ids[entries], similarities[entries])
        max_similarity[candidates] = -1
        return np.argsort(-max_similarity, kind="stable")[:n_landmarks]

    neighbours = np.column_stack(
        [find_nearest(slice(None)), find_nearest(is_common[candidate_indices])]
    ).ravel()
    return [vocabulary[index] for index in dict.fromkeys([*candidates, *neighbours])][
        :n_landmarks
    ]


def _is_padded_insult(words: pa.Array, insults: tuple[str, ...]) -> np.ndarray:
    """Return a mask of the normalized `words` that become an insult when two inner letters are deleted."""
    patterns = {
        ".*".join(insult): len(insult) + 2
        for insult in insults
        if len(insult) in _PADDED_LENGTHS
    }
    is_padded = np.zeros(len(words), bool)
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(words, f"^(?:{'|'.join(patterns)})$")
    )
    for index, word in zip(
        match_indices.tolist(), to_string_list(words.take(match_indices))
    ):
        is_padded[index] = any(
            len(word) == size and re.fullmatch(pattern, word)
            for pattern, size in patterns.items()
        )
    return is_padded


def _generate_obfuscations(words: tuple[str, ...]) -> set[str]:
    insertions = {
        f"{word[:i]}?{word[i:]}"
        for word in words
        for i in range(1, len(word), 1 + len(word) // 16)
    }
    deletions = {
        word[:i] + word[i + 1 :]
        for word in words
        for i in range(1, len(word) - 1, 1 + len(word) // 16)
    }
    return insertions | {word for word in deletions if len(word) >= 5}


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, coef: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton steps (Chapelle, "Training a Support Vector Machine in the Primal").

    `labels` are -1 or 1. The solver warm-starts from `coef`, which, like the result, holds one weight per feature
    followed by the bias.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    )

    def objective(candidate: np.ndarray) -> float:
        return candidate @ candidate + costs @ np.square(
            np.maximum(1 - signed_features @ candidate, 0)
        )

    while True:
        violates_margin = signed_features @ coef < 1
        scale = np.sqrt(costs[violates_margin])
        support_vectors = signed_features[violates_margin] * scale[:, None]
        newton_coef = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(coef)),
            scale @ support_vectors,
        )
        next_coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(10)),
            key=objective,
        )
        if objective(next_coef) > objective(coef) * (1 - 1e-4):
            return coef
        coef = next_coef
