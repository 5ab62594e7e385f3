"""Near-duplicate detection using fast similarity sketches, LSH banding, exact verification and connected components.

The result is equivalent to verifying every pair in every bucket, without enumerating all pairs. Only edges between
different components affect the result. These are found in four passes, each handling what is still unresolved:

1. Verify each set against its bucket leaders. This connects most of a group, regardless of its size.
2. Split buckets that still span multiple components into blocks. Compare each minor block (sets outside the largest
   component) with itself and one main block (sets in the largest component) to build a candidate spanning forest.
3. Replace buckets that still have too many minor blocks with rare-shingle buckets, which preserve every similar pair,
   and repeat the first two passes on those.
4. Compare the remaining minor blocks with every block in their buckets.

Within a block pair, parity bitmaps prune dissimilar sets with no false negatives. Every edge is verified on full sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_string_list,
)
from tideline.llm.rare_shingles import rare_shingle_buckets
from tideline.llm.rows import ROW_KEY_COLUMN, row_key, exclude_rows
from tideline.llm.similarity_sketch import Banding, folded, parity_bitmap, shingle_sets
from tideline.operators.graphs import connected_components
from tideline.operators.joins import lookup, semi_join, skew_join, bloom_prefilter
from tideline.sources.output import empty_table
from tideline.sources.staging import stage, stage_with_count, stage_with_metrics

# Target block size when splitting a bucket, in sets or shingles, whichever limit is reached first.
BLOCK_SETS = 256
BLOCK_SHINGLES = 2**22

# A bucket is oversized (`crowded`) if the sets outside its largest component need more than this many blocks.
CROWDED_BLOCKS = 4

# Approximate number of edges each task contracts locally before components are merged across tasks.
LINKS_PER_TASK = 1_000_000

_LEADERS_PER_SET = 2
_PAIRS_SCHEMA = "node long, other long"


class _MixedBuckets(NamedTuple):
    """Members of multi-component buckets, their count (`unsettled`) and the count in oversized buckets (`crowded`)."""

    members: DataFrame
    unsettled: int
    crowded: int


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    sketch_size: int = 256,
    max_miss: float = 1e-5,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the `row` key (see `rows.row_key`) for each input row.

    Documents are connected if the Jaccard similarity of their shingle sets is at least `similarity`. `max_miss` is the
    LSH false negative probability at exactly that similarity, and it is far lower for more similar pairs.
    `component_id` is the smallest `doc_id` in the connected component, and that document is marked as `kept`.

    Texts that are null or have no words match nothing, and long texts are not truncated. Duplicate rows get identical
    results. Rows with the same id but different texts are grouped separately. `component_id` is null only if all ids in
    the group are null. Columns other than `doc_id` and `text` are ignored. Empty input returns no rows.
    """
    banding = Banding.reaching(similarity, max_miss, sketch_size)
    threshold = Fraction(similarity).limit_denominator()
    texts = docs.select(row_key(), "text")
    signature = map_texts(
        "text",
        "struct<n_shingles: long, digest: binary, buckets: array<long>>",
        lambda: partial(_compute_signatures, shingle_words, banding),
        slice_bytes=2**20,
    )
    rows = stage(
        texts.select(ROW_KEY_COLUMN, signature.alias("summary")).select(
            ROW_KEY_COLUMN, "summary.*"
        )
    )

    # Deduplicate identical sets into one node, so large numbers of exact copies collapse in a map-side aggregate.
    nodes = (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(ROW_KEY_COLUMN).alias(ROW_KEY_COLUMN),
            F.min(f"{ROW_KEY_COLUMN}.doc_id").alias("smallest_id"),
            F.first("n_shingles").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    members = _find_shared_buckets(nodes)
    sets = _rebuild_shingle_sets(
        texts,
        semi_join(nodes.select("node", ROW_KEY_COLUMN), members, ["node"]),
        shingle_words,
    )
    roots = _find_connected_components(members, sets, threshold)

    nodes = _with_roots(nodes.select("node", "digest", "smallest_id"), roots)
    nodes = skew_join(
        nodes, nodes.groupBy("root").agg(F.min("smallest_id").alias("leader")), ["root"]
    )
    doc_id = F.col(ROW_KEY_COLUMN).doc_id
    component_id = F.coalesce("leader", doc_id)
    return lookup(
        rows.drop("buckets"), nodes.select("digest", "leader"), ["digest"]
    ).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        ROW_KEY_COLUMN,
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows marked as `kept` by `find_near_duplicate_groups`, preserving all columns."""
    return exclude_rows(
        docs, find_near_duplicate_groups(docs, **options).where("NOT kept")
    )


def _compute_signatures(width: int, banding: Banding, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ],
        pa.binary(),
    )
    buckets = to_list_array(
        banding.buckets(shingles, offsets).ravel(),
        banding.bands * np.arange(len(texts) + 1),
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, buckets], ["n_shingles", "digest", "buckets"]
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (`node`, `size`, `bucket`, `leader`) for buckets containing more than one node."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = stage(shared_buckets.where("members > 1").drop("members"))
    return stage(
        skew_join(
            bloom_prefilter(members, shared_buckets, ["bucket"]),
            shared_buckets,
            ["bucket"],
        )
    )


def _rebuild_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute (`node`, `shingles`, `bitmap`) from the texts of the few nodes that have candidate matches."""

    def compute_features(batch: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(batch, width)
        bitmaps = pa.array(
            map(parity_bitmap, np.split(shingles, offsets[1:-1])), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [to_list_array(shingles.view(np.int64), offsets), bitmaps],
            ["shingles", "bitmap"],
        )

    nodes = stage(nodes)
    texts = (
        bloom_prefilter(texts, nodes, [ROW_KEY_COLUMN])
        .dropDuplicates([ROW_KEY_COLUMN])
        .join(nodes, ROW_KEY_COLUMN)
    )
    features = map_texts(
        "text",
        "struct<shingles: array<long>, bitmap: binary>",
        lambda: compute_features,
        slice_bytes=2**20,
    )
    return stage(texts.select("node", features.alias("set")).select("node", "set.*"))


def _find_connected_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (`node`, `root`) for nodes connected to at least one other node."""
    roots, mixed = _run_linear_passes(
        empty_table(sets.sparkSession, "node long, root long"), members, sets, threshold
    )
    if mixed.crowded:
        sets_to_rebucket = stage(
            semi_join(
                sets.select("node", "shingles"),
                mixed.members.where("crowded"),
                ["node"],
            )
        )
        roots, rebucketed = _run_linear_passes(
            roots, rare_shingle_buckets(sets_to_rebucket, threshold), sets, threshold
        )
        mixed = _find_mixed_buckets(
            mixed.members.where("NOT crowded").unionByName(rebucketed.members), roots
        )
    if not mixed.unsettled:
        return roots
    return _merge_verified_pairs(
        roots,
        _find_cross_block_candidates(mixed.members, sets, threshold, exhaustive=True),
        sets,
        threshold,
    )


def _run_linear_passes(
    roots: DataFrame, members: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, _MixedBuckets]:
    """Run the two passes that are linear in member count, returning updated `roots` and the remaining mixed buckets."""
    roots = _merge_verified_pairs(roots, _pair_with_leaders(members), sets, threshold)
    mixed = _find_mixed_buckets(members, roots)
    if not mixed.unsettled:
        return roots, mixed
    roots = _merge_verified_pairs(
        roots,
        _find_cross_block_candidates(mixed.members, sets, threshold, exhaustive=False),
        sets,
        threshold,
    )
    return roots, _find_mixed_buckets(mixed.members, roots)


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each node with the most frequent leaders of its buckets."""
    counts = (
        members.where("node != leader")
        .repartition("node")
        .groupBy("node", "leader")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "leader")
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= _LEADERS_PER_SET)
        .selectExpr("node", "leader AS other")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(rows, roots, ["node"]).withColumn("root", F.coalesce("root", "node"))


def _find_mixed_buckets(members: DataFrame, roots: DataFrame) -> _MixedBuckets:
    """Return the members of buckets that span multiple components.

    Each row includes its `root`, the root of the bucket's largest component (`main_root`), the block counts for that
    component (`main_blocks`) and for the rest (`minor_blocks`), and whether the bucket is oversized (`crowded`).
    """
    members = _with_roots(members.select("node", "size", "bucket"), roots)
    load = F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS))).alias("load")
    buckets = members.groupBy("bucket", "root").agg(load).groupBy("bucket")
    buckets = buckets.agg(
        F.max(F.struct("load", "root")).alias("main"), F.sum("load").alias("load")
    )
    mixed = buckets.where("load > main.load").select(
        "bucket",
        F.col("main.root").alias("main_root"),
        F.ceil(F.col("main.load") / BLOCK_SHINGLES).alias("main_blocks"),
        F.ceil((F.col("load") - F.col("main.load")) / BLOCK_SHINGLES).alias(
            "minor_blocks"
        ),
    )
    members = skew_join(members, mixed, ["bucket"]).withColumn(
        "crowded", F.col("minor_blocks") > CROWDED_BLOCKS
    )
    members, counts = stage_with_metrics(members, F.count("*"), F.count_if("crowded"))
    return _MixedBuckets(members, *counts)


def _find_cross_block_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction, exhaustive: bool
) -> DataFrame:
    """Return cross-component pairs that pass the bitmap filter. Each tile has one minor block and up to two others."""
    is_main = F.col("root") == F.col("main_root")
    n_minor = F.col("minor_blocks")
    n_main = F.col("main_blocks")
    block = F.pmod(
        F.xxhash64("node", "bucket"), F.when(is_main, n_main).otherwise(n_minor)
    )
    zero = F.lit(0).cast("long")
    if exhaustive:
        # Tile (i, j) contains minor block i, main block j and, if j < i, minor block j.
        main_tiles = F.transform(
            F.sequence(zero, n_minor - 1), lambda row: F.array(row, block)
        )
        minor_tiles = F.array_union(
            F.transform(
                F.sequence(zero, F.greatest(n_main - 1, block)),
                lambda column: F.array(block, column),
            ),
            F.transform(
                F.sequence(block, n_minor - 1), lambda row: F.array(row, block)
            ),
        )
    else:
        paired_blocks = F.when(block < n_minor, F.sequence(block, n_minor - 1, n_main))
        main_tiles = F.transform(paired_blocks, lambda row: F.array(row, zero))
        minor_tiles = F.array(F.array(block, zero))

    members = skew_join(members, sets.select("node", "bitmap"), ["node"])
    tiles = members.withColumn(
        "tile", F.explode(F.when(is_main, main_tiles).otherwise(minor_tiles))
    )
    tiles = tiles.repartition("bucket", "tile").groupBy("bucket", "tile")
    tiles = tiles.agg(
        F.collect_list(F.struct("root", "node", "size", "bitmap")).alias("members")
    ).select("members")
    return tiles.mapInArrow(
        partial(_compare_tiles, threshold, exhaustive), _PAIRS_SCHEMA
    ).distinct()


def _compare_tiles(
    threshold: Fraction, exhaustive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = batch["members"].flatten(), lengths_to_offsets(
            batch["members"].value_lengths().to_numpy()
        )
        roots, nodes, sizes = (
            members.field(name).to_numpy() for name in ("root", "node", "size")
        )
        pairs = set()
        for tile in map(slice, offsets, offsets[1:]):
            candidates = _find_candidate_pairs(
                roots[tile],
                sizes[tile],
                to_string_list(members.field("bitmap")[tile]),
                threshold,
            )
            node_ids = nodes[tile].tolist()
            candidates = sorted(
                (excess, *sorted((node_ids[left], node_ids[right])))
                for excess, left, right in candidates
            )
            candidates = [pair[1:] for pair in candidates]
            pairs.update(
                candidates
                if exhaustive
                else _select_spanning_edges(
                    candidates, dict(zip(node_ids, roots[tile].tolist()))
                )
            )
            if pairs and (len(pairs) > 2**16 or tile.stop == offsets[-1]):
                yield pa.RecordBatch.from_arrays(
                    list(np.array(list(pairs), np.int64).T.copy()), ["node", "other"]
                )
                pairs.clear()


def _find_candidate_pairs(
    roots: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Yield (Hamming distance minus the allowed maximum, left, right) for a tile's cross-component candidate pairs."""
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    lengths = np.array([len(bitmap) for bitmap in bitmaps])
    # If a component has a majority of the tile, its root is the median. Its members are only needed on the right side.
    median_root = np.sort(roots)[len(roots) // 2]
    rank = np.where(roots == median_root, np.iinfo(np.int64).max, roots)
    for length in set(lengths.tolist()):
        rows = np.flatnonzero(lengths >= length)
        folded_bitmaps = folded([bitmaps[row] for row in rows], length)
        probe_indices = np.flatnonzero(roots[rows] != median_root)
        chunk_size = max(1, 2**20 // folded_bitmaps.size)
        for chunk in (
            probe_indices[start : start + chunk_size]
            for start in range(0, len(probe_indices), chunk_size)
        ):
            left = rows[chunk, None]
            excess = np.bitwise_count(folded_bitmaps[chunk, None] ^ folded_bitmaps).sum(
                axis=2, dtype=np.int64
            )
            excess -= (
                (sizes[left] + sizes[rows])
                * max_diff_ratio.numerator
                // max_diff_ratio.denominator
            )
            is_eligible = (rank[left] < rank[rows]) & (
                np.minimum(lengths[left], lengths[rows]) == length
            )
            idx = np.nonzero(is_eligible & (excess <= 0))
            yield from zip(
                excess[idx].tolist(),
                rows[chunk[idx[0]]].tolist(),
                rows[idx[1]].tolist(),
            )


def _select_spanning_edges(
    pairs: list[tuple[int, int]], parents: dict[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield the pairs that merge two components, in input order, using union-find seeded with each node's root."""

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for pair in pairs:
        left, right = map(find_root, pair)
        if left != right:
            parents[left] = right
            yield pair


def _merge_verified_pairs(
    roots: DataFrame, pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `roots` updated with the `pairs` whose exact Jaccard similarity meets `threshold`."""
    pairs, n_candidates = stage_with_count(pairs, F.lit(True))
    if not n_candidates:
        return roots
    left_sets = bloom_prefilter(sets.select("node", "shingles"), pairs, ["node"])
    right_sets = bloom_prefilter(
        sets.selectExpr("node AS other", "shingles AS other_shingles"), pairs, ["other"]
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    links = skew_join(
        skew_join(pairs, left_sets, ["node"]), right_sets, ["other"]
    ).where(is_similar)
    links, n_verified = stage_with_count(
        links.selectExpr("node", "other AS root"), F.lit(True)
    )
    if not n_verified:
        return roots
    n_tasks = 1 + (n_verified + roots.count()) // LINKS_PER_TASK
    return connected_components(
        roots.unionByName(links)
        .coalesce(n_tasks)
        .mapInArrow(_contract_edges, "node long, root long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into star graphs rooted at each component's smallest node."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(links.shape[1] for links in buffer) >= LINKS_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.RecordBatch.from_arrays(
        [nodes[is_leaf], nodes[root[is_leaf]]], ["node", "root"]
    )
