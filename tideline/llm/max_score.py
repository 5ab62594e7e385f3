"""Top-k retrieval within one inverted index shard, using MaxScore with upper bounds on term pairs.

MaxScore (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995) processes rare terms first and stops
adding candidates once the remaining terms cannot put a new document in the top k. Its upper bound is the sum of the
remaining terms' maximum impacts. Two terms seldom reach their maximum in the same document, and rare terms seldom
co-occur, so the maximum combined impact over their intersection is a tighter bound that is still safe for pruning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_EMPTY_POSITIONS = np.zeros(0, np.int32)


class Postings(NamedTuple):
    """A term's sorted document positions in a shard (`places`), their score `impacts` and the maximum (`peak`)."""

    places: np.ndarray
    impacts: np.ndarray
    peak: int


class Intersection(NamedTuple):
    """Sorted positions of documents containing both terms (`places`) and their maximum combined impact (`peak`)."""

    places: np.ndarray = _EMPTY_POSITIONS
    peak: int = 0

    @classmethod
    def of(cls, left: Postings, right: Postings) -> "Intersection":
        shorter, longer = sorted(
            (left, right), key=lambda postings: len(postings.places)
        )
        idx, matched = _binary_search(shorter.places, longer.places)
        return cls(
            shorter.places[matched],
            int((shorter.impacts + longer.impacts[idx]).max(initial=0, where=matched)),
        )


class QueryTerm(NamedTuple):
    """A query term within one shard. `with_next` is its intersection with the next term, if that pair is indexed."""

    postings: Postings
    repeats: int
    with_next: Intersection | None = None

    @property
    def bound(self) -> int:
        return self.repeats * self.postings.peak


class TermGroup(NamedTuple):
    """One or two terms with score upper bounds: `bound` for any document, and `alone` for those not in `both`."""

    terms: Sequence[QueryTerm]
    alone: int
    bound: int
    both: np.ndarray = _EMPTY_POSITIONS

    @classmethod
    def of_pair(cls, first: QueryTerm, second: QueryTerm) -> "TermGroup":
        slack = min(first.repeats, second.repeats) * (
            first.postings.peak + second.postings.peak - first.with_next.peak
        )
        single_bound = max(first.bound, second.bound)
        joint_bound = (
            first.bound + second.bound - slack if len(first.with_next.places) else 0
        )
        return cls(
            (first, second),
            single_bound,
            max(single_bound, joint_bound),
            first.with_next.places,
        )


@dataclass(frozen=True)
class Hits:
    """Top-k candidate positions (`places`), their exact `scores` and the number of postings evaluated (`scored`)."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


def group_terms_by_min_bound(terms: Sequence[QueryTerm]) -> Iterator[TermGroup]:
    """Pair adjacent terms to minimise the sum of upper bounds, using dynamic programming."""
    min_bounds = [0] * (len(terms) + 1)
    best_groups = {}
    for i in reversed(range(len(terms))):
        term = terms[i]
        group = TermGroup((term,), term.bound, term.bound)
        if term.with_next is not None:
            pair = TermGroup.of_pair(term, terms[i + 1])
            if pair.bound + min_bounds[i + 2] <= group.bound + min_bounds[i + 1]:
                group = pair
        min_bounds[i], best_groups[i] = (
            group.bound + min_bounds[i + len(group.terms)],
            group,
        )
    i = 0
    while i < len(terms):
        yield best_groups[i]
        i += len(best_groups[i].terms)


def find_top_k_candidates(
    terms: Sequence[QueryTerm], k: int, threshold: int = 1
) -> Hits:
    """Return a superset of the top `k` documents scoring at least `threshold`, with ties. Pass `terms` rarest first."""
    groups = list(group_terms_by_min_bound(terms))
    remaining_bound = sum(group.bound for group in groups)
    positions = _EMPTY_POSITIONS
    scores = np.zeros(0, np.int64)
    n_scored = 0
    for group in groups:
        remaining_bound -= group.bound
        min_score = threshold - remaining_bound
        if group.alone >= min_score:
            positions, scores = _add_candidates(
                positions, scores, [term.postings.places for term in group.terms]
            )
        else:
            if group.bound >= min_score:
                positions, scores = _add_candidates(positions, scores, [group.both])
            max_gain = (
                np.where(
                    _binary_search(positions, group.both)[1], group.bound, group.alone
                )
                if len(group.both)
                else group.alone
            )
            is_competitive = scores + max_gain >= min_score
            positions = positions[is_competitive]
            scores = scores[is_competitive]
            if not len(positions):
                break
        for term in group.terms:
            idx, matched = _binary_search(positions, term.postings.places)
            scores += term.postings.impacts[idx] * matched * term.repeats
            n_scored += np.count_nonzero(matched)
        if len(scores) >= k:
            threshold = max(threshold, int(np.partition(scores, -k)[-k]))
    return Hits(positions[scores >= threshold], scores[scores >= threshold], n_scored)


def _add_candidates(
    positions: np.ndarray, scores: np.ndarray, posting_lists: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `posting_lists` into the candidate set, initialising new documents with a score of 0."""
    merged = np.sort(np.concatenate([positions, *posting_lists]))
    merged = merged[np.append(True, merged[1:] != merged[:-1])]
    merged_scores = np.zeros(len(merged), np.int64)
    merged_scores[merged.searchsorted(positions)] = scores
    return merged, merged_scores


def _binary_search(
    targets: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `targets` in `sorted_values` and a match mask. `sorted_values` must not be empty."""
    idx = sorted_values[:-1].searchsorted(targets)
    return idx, sorted_values[idx] == targets
