"""Test ranked search against brute-force BM25 scoring of every document for every query."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, table, words
from tests.tables import assert_matches_sql, assert_same_rows, sample_dir
from tideline.llm import lexical_search, reports, reports_sql
from tideline.llm.lexical_search import LexicalIndex
from tideline.llm.max_score import (
    Intersection,
    Postings,
    QueryTerm,
    find_top_k_candidates,
    group_terms_by_min_bound,
)

BENCHMARK_SCHEMA = "item_id long, text string"
VOCABULARY = words(0, 400)


def generate_zipf_text(seed: int, num_words: int) -> str:
    return " ".join(
        Random(seed).choices(
            VOCABULARY, [1 / rank for rank in range(1, 401)], k=num_words
        )
    )


def brute_force_top_k(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def idf(term: bytes) -> int:
        return math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
        )

    def bm25_score(query_terms: Counter, tf: Counter) -> int:
        norm = 75 + 25 * tf.total() * len(doc_term_freqs) // total_terms
        return sum(
            idf(term) * (10**9 * tf[term] // (1000 * tf[term] + 12 * norm))
            for term in query_terms.elements()
        )

    ranked = []
    for item_id, text in set(queries):
        scores = [
            (doc_id, bm25_score(count_terms(text), tf)) for doc_id, tf in doc_term_freqs
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked += [
            (item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1) if hit[1]
        ]
    return ranked


def generate_query_terms(seed: int) -> tuple[list[QueryTerm], np.ndarray]:
    """Return random query terms, rarest first with adjacent postings intersected, and scores for 3,000 documents."""
    rng = np.random.default_rng(seed)
    posting_lists = []
    scores = np.zeros(3000, np.int64)
    for doc_freq in np.sort(np.exp(rng.uniform(1, 8, 16)).astype(int)):
        impacts = int(100 * math.log(3001 / doc_freq) + 1) * rng.geometric(
            0.5, doc_freq
        )
        posting_lists.append(
            Postings(
                np.sort(rng.choice(3000, doc_freq, replace=False)),
                impacts,
                int(impacts.max()),
            )
        )
    intersections = [
        *(Intersection.of(*pair) for pair in pairwise(posting_lists)),
        None,
    ]
    terms = [
        QueryTerm(postings, int(rng.choice([1, 1, 1, 3])), intersection)
        for postings, intersection in zip(posting_lists, intersections)
    ]
    for term in terms:
        scores[term.postings.places] += term.repeats * term.postings.impacts
    return terms, scores


def test_pair_bounds_are_safe_and_prune_more_than_single_term_bounds():
    scored_counts = Counter()
    for seed in range(60):
        paired, scores = generate_query_terms(seed)
        unpaired = [term._replace(with_next=None) for term in paired]
        bounds = [
            sum(group.bound for group in group_terms_by_min_bound(terms))
            for terms in (paired, unpaired)
        ]
        assert scores.max() <= bounds[0] < bounds[1]
        top_docs = np.flatnonzero(scores >= np.sort(scores)[-5])
        for name, terms in (("paired", paired), ("single", unpaired)):
            hits = find_top_k_candidates(terms, k=5)
            assert (
                hits.places.tolist() == top_docs.tolist()
                and hits.scores.tolist() == scores[top_docs].tolist()
            )
            scored_counts[name] += hits.scored
        scored_counts["all"] += sum(len(term.postings.places) for term in paired)
    assert (
        scored_counts["paired"] < 0.9 * scored_counts["single"]
        and scored_counts["paired"] < scored_counts["all"] / 3
    )


@pytest.mark.parametrize(("shard_bytes", "block_terms"), [(2**20, 10**5), (1500, 40)])
def test_rankings_match_brute_force(spark, monkeypatch, shard_bytes, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "_HEATS", 3)
    docs = [(seed, generate_zipf_text(seed, 1 + seed % 70)) for seed in range(400)]
    docs += [(1000 - i, "a tie, between COPIES") for i in range(12)]
    docs += [
        (None, "tie É"),
        (7, "tie É"),
        (7, "tie É"),
        (-1, None),
        (-2, ""),
        (-3, "?!"),
    ]
    docs.append((-4, generate_zipf_text(1, 60_000)))
    Random(0).shuffle(docs)
    queries = [(seed, generate_zipf_text(-seed, 2 * seed)) for seed in range(1, 16)]
    queries += [
        (20, "Tie tie copies"),
        (20, "Tie tie copies"),
        (20, "É"),
        (None, "é tie"),
    ]
    queries += [(21, None), (22, ""), (23, "none")]

    index = LexicalIndex.build(
        table(spark, docs),
        table(spark, queries[::2], BENCHMARK_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert_same_rows(
        index.search(table(spark, queries, BENCHMARK_SCHEMA), k=7),
        brute_force_top_k(docs, queries, 7),
    )


def test_saved_index_serves_queries_not_in_query_log(spark, tmp_path):
    docs = [(seed, generate_zipf_text(seed, 30)) for seed in range(50)]
    queries = [(1, generate_zipf_text(99, 12))]
    LexicalIndex.build(
        table(spark, docs), documents(spark, []), str(tmp_path / "index")
    )
    results = LexicalIndex(spark, str(tmp_path / "index")).search(
        table(spark, queries, BENCHMARK_SCHEMA)
    )
    assert_same_rows(results, brute_force_top_k(docs, queries, 20))


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a b")]), ([None, "..."], [(1, "a b")]), (["a b"], [])],
)
def test_empty_tables(spark, texts, items):
    items = table(spark, items, BENCHMARK_SCHEMA)
    assert (
        LexicalIndex.build(documents(spark, texts), items).search(items).collect() == []
    )


def test_report_matches_reference_sql(spark):
    input_dir = sample_dir("sf0.01")
    assert_matches_sql(
        reports.best_matches(spark, input_dir), input_dir, reports_sql.BEST_MATCHES
    )


def test_each_tile_gets_its_own_partition_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LANE_SHARDS", 1)
    queries = table(spark, [(1, "word7 common")], "item_id long, text string")
    docs = table(spark, [(doc_id, f"word{doc_id} common") for doc_id in range(400)])
    index = LexicalIndex.build(docs, queries, shard_bytes=1000)
    num_shards = (
        spark.read.parquet(f"{index.path}/postings").select("shard").distinct().count()
    )
    results = index.search(queries, k=1)
    plan = results._jdf.queryExecution().executedPlan().toString().splitlines()
    tile_exchanges = [line for line in plan if "Exchange" in line and "tile" in line]
    assert (
        num_shards > 10
        and len(tile_exchanges) == 2
        and all(f", {num_shards})" in line for line in tile_exchanges)
    )
    assert results.first().doc_id == 7
