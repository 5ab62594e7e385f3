"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.costs import measured
from tests.llm.corpus import documents, generate_text, table, words
from tests.tables import assert_same_rows
from tideline.llm import near_duplicates
from tideline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tideline.llm.rare_shingles import rare_shingle_buckets
from tideline.llm.similarity_sketch import Banding, fast_sketches, folded, parity_bitmap


def brute_force_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    roots = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
            shingles[i] | shingles[j]
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicates(
    seed: int, num_words: int, num_variants: int, max_edits: int
) -> list[str]:
    """Generate texts by randomly editing earlier variants, so many pairs fall just above or below the threshold."""
    rng = Random(seed)
    variants = [words(seed, num_words)]
    for _ in range(num_variants):
        variant = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = words(rng.getrandbits(32), rng.randint(0, 2))
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize(
    ("width", "block_sets", "most_edits"), [(2, 6, 10), (5, 256, 4)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, block_sets, most_edits):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 20 * block_sets)
    texts = generate_near_duplicates(
        1, 130, 250, most_edits
    ) + generate_near_duplicates(2, 30, 60, 2)
    texts += [None, "", " \t", " ", "One", "oNE", "É", "é", "a b", "a\nb ", "a\xa0b"]
    Random(0).shuffle(texts)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts), width).drop("row"),
        brute_force_duplicate_groups(texts, width),
    )


def generate_templated_texts(unique_word_counts: list[int]) -> list[str]:
    template = [f"menu{i}" for i in range(160)]
    return [
        " ".join(template + [f"p{page}w{i}" for i in range(count)])
        for page, count in enumerate(unique_word_counts)
    ]


def test_skewed_buckets_do_not_lose_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 0)
    pages = generate_templated_texts([15 + page % 40 for page in range(120)])
    texts = (
        pages
        + [f"{page} and more" for page in pages[::7]]
        + generate_near_duplicates(3, 60, 150, 6)
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts), 2).drop("row"),
        brute_force_duplicate_groups(texts, 2),
    )


def test_shuffle_scales_linearly_for_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    rows_shuffled = []
    for num_pages in (300, 1200):
        with measured(spark) as metrics:
            groups = find_near_duplicate_groups(
                documents(spark, generate_templated_texts([35] * num_pages)), 2
            )
            assert groups.where("kept").count() == num_pages
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < 4.4 * rows_shuffled[0]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_a_rare_shingle_bucket(spark, threshold):
    shingle_sets = [
        set(Random(seed).sample(range(12), 1 + seed % 12)) for seed in range(300)
    ]
    df = table(
        spark,
        [(node, list(shingles)) for node, shingles in enumerate(shingle_sets)],
        "node long, shingles array<long>",
    )
    buckets = [set() for _ in shingle_sets]
    for row in rare_shingle_buckets(df, threshold).collect():
        buckets[row.node].add(row.bucket)
    for i, j in combinations(range(len(shingle_sets)), 2):
        if len(shingle_sets[i] & shingle_sets[j]) >= threshold * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            assert buckets[i] & buckets[j]


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = generate_text(0, 60_000)
    expected = [
        (1, long_text),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (2, "shares an id"),
        (8, None),
        (9, None),
    ]
    docs = table(spark, [*expected, (2, long_text + " more"), (None, "TWICE")])
    assert_same_rows(drop_near_duplicates(docs), table(spark, expected))


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [9, 90, 900])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size * 10 // 9), dtype=np.uint64
    )
    left, right = (
        fast_sketches(subset.ravel(), size * np.arange(201), 128)
        for subset in (hashes[:, :size], hashes[:, -size:])
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert left.max() < 2**64 - 1
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.1 * (0.8 * 0.2 / 128) ** 0.5


def test_lsh_banding_is_derived_from_false_negative_rate():
    assert Banding.reaching(0.8, 1e-5, 256) == Banding(bands=42, rows=6)


def test_bitmap_distance_never_exceeds_symmetric_difference():
    hashes = np.random.default_rng(0).integers(2**64, size=400, dtype=np.uint64)
    for num_added in range(0, 300, 7):
        bitmaps = [
            parity_bitmap(hashes[:100]),
            parity_bitmap(hashes[5 : 100 + num_added]),
        ]
        assert (
            np.bitwise_count(np.bitwise_xor(*folded(bitmaps, len(bitmaps[0])))).sum()
            <= 5 + num_added
        )
