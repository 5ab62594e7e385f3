"""Exact batch BM25 search over a persisted inverted index.

The index is sharded by document, so building it shuffles no text and posting list length is bounded by the shard size.
Work is partitioned into tiles, each pairing a block of queries with a small group of shards. Only the posting lists a
block requests are shuffled. Nothing is broadcast or collected, and the index is read once for any number of queries.
Within a tile, `max_score` prunes documents that cannot reach the top k.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.text import ascii_lower
from tideline.llm.batches import (
    Words,
    wrap_arrow_task,
    from_utf8_buffers,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    slices,
    to_string_list,
    text_or_empty,
    to_utf8_buffers,
)
from tideline.llm.max_score import (
    Intersection,
    Postings,
    QueryTerm,
    find_top_k_candidates,
)
from tideline.operators.joins import lookup, skew_join, bloom_prefilter
from tideline.sources.shipping import ship_package
from tideline.sources.staging import stage, stage_with_count, temporary_path

# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)

# Target number of query terms and shards per tile.
BLOCK_TERMS = 100_000
LANE_SHARDS = 8

# Number of salt buckets for the partial top-k merge, so that no task receives all candidates for a query.
_HEATS = 256
# Run one task per tile up to this limit, regardless of the session's shuffle partitions. Above it, tiles share tasks.
_MAX_TASKS = 2**16
# Per-document overhead counted towards the shard size, in addition to the text.
_ROW_BYTES = 32
# Sentinel key for the row listing a shard's documents, with their lengths in `counts`. Terms are never empty.
_DOCUMENTS_KEY = ""
_POSTINGS_SCHEMA = "shard long, key string, size int, places array<int>, counts array<int>, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 = 1.2 and b = 0.25. Integer arithmetic makes scores and ties independent of summation order.

    `documents` is the number of documents with at least one term, and `length` is their total term count.
    """

    documents: int
    length: int

    def weight(self, doc_freq: Column) -> Column:
        return F.floor(1000 * F.ln(float(2 * self.documents + 2) / (2 * doc_freq + 1)))

    def length_norms(self, lengths: np.ndarray) -> np.ndarray:
        return np.array(
            [
                75 + 25 * doc_len * self.documents // self.length
                for doc_len in lengths.tolist()
            ],
            np.int64,
        )

    @staticmethod
    def saturated(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + 12 * norms)


class LexicalIndex:
    """An inverted index written by `build` as three Parquet tables under `path`.

    `postings` has one posting list per shard and term. `pairs` lists the indexed term pairs. `intersections` stores,
    per shard and pair, the documents with both terms and their maximum combined impact, omitting empty intersections.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        query_log: DataFrame,
        path: str | None = None,
        shard_bytes: int = 8 * 2**20,
    ) -> "LexicalIndex":
        """Index the full `text` of `docs` in a new directory, which defaults to a session-scoped temporary path.

        Terms are paired if they are adjacent in IDF order within a `text` of `query_log`. The log affects only pruning,
        never search results. Texts that are null, empty or have no terms are excluded from the index and corpus
        statistics. Duplicate rows are indexed separately, null ids are preserved, and other columns are ignored.
        """
        spark = docs.sparkSession
        index = cls(spark, path or temporary_path(spark, "lexical-index"))
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        index._save(
            "postings",
            texts.mapInArrow(
                wrap_arrow_task(spark, partial(_build_inverted_index, shard_bytes)),
                _POSTINGS_SCHEMA,
            ),
        )

        log_terms = index._query_terms(_assign_query_ids(query_log.select("text")))
        index._save(
            "pairs",
            log_terms.select("pair", "weight", "next_weight").dropna().distinct(),
        )
        pairs = _Requests.in_blocks(index._read("pairs"), "pair", F.split("pair", " "))
        schema = "shard long, key string, places array<int>, peak long"
        index._save(
            "intersections",
            index._per_tile(pairs, index._read("postings"), _intersect_tile, schema),
        )
        return index

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the top `k` documents per query (`item_id`, `text`) as `item_id`, `rank`, `doc_id` and `score`.

        Terms are weighted by their frequency in the query. Zero-score documents are omitted, so a null or empty query
        or an empty index returns no rows. Ties are broken by ascending `doc_id`, nulls last. Queries are deduplicated,
        those with the same id but different texts are ranked separately, and other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _assign_query_ids(queries.select("item_id", "text"))
        indexed_pairs = self._read("pairs").selectExpr("pair", "pair AS indexed_pair")
        terms = lookup(self._query_terms(queries), indexed_pairs, ["pair"]).drop(
            "pair", "next_weight"
        )
        terms = _Requests.in_blocks(terms, "query", F.array("key", "indexed_pair"))
        index_rows = union_by_name(self._read("postings"), self._read("intersections"))
        schema = "query long, tile long, doc_id long, score long"
        hits = self._per_tile(terms, index_rows, partial(_search_tile, k), schema)

        for salt_cols in ([F.col("tile") % _HEATS], []):
            window = Window.partitionBy("query", *salt_cols).orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
            hits = hits.withColumn("rank", F.row_number().over(window)).where(
                F.col("rank") <= k
            )
        return hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")

    def _save(self, table: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.path}/{table}")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}")

    @cached_property
    def _totals(self) -> tuple[int, Bm25]:
        """The shard count and a BM25 scorer built from corpus-wide statistics."""
        shards = self._read("postings").where(F.col("key") == _DOCUMENTS_KEY)
        sums = shards.selectExpr(
            "count(*)",
            "sum(size)",
            "sum(aggregate(counts, 0L, (all, own) -> all + own))",
        ).first()
        return sums[0], Bm25(sums[1] or 0, sums[2] or 0)

    def _query_terms(self, queries: DataFrame) -> DataFrame:
        """Return each query's positive-weight terms as `key`, `repeats`, `weight` and `turn` (rank, rarest first).

        Every term except the last forms a `pair` with the next term, whose weight is `next_weight`.
        """
        keys = F.explode(
            F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(TERM_PATTERN), 0)
        ).alias("key")
        terms = stage(
            queries.select("query", keys)
            .groupBy("query", "key")
            .agg(F.count("*").alias("repeats"))
        )
        shard_doc_freqs = bloom_prefilter(
            self._read("postings").select("key", "size"), terms, ["key"]
        )
        weights = shard_doc_freqs.groupBy("key").agg(
            self._totals[1].weight(F.sum("size")).alias("weight")
        )
        idf_window = Window.partitionBy("query").orderBy(F.desc("weight"), "key")
        return skew_join(terms, weights.where("weight > 0"), ["key"]).withColumns(
            {
                "turn": F.row_number().over(idf_window),
                "pair": F.concat("key", F.lit(" "), F.lead("key").over(idf_window)),
                "next_weight": F.lead("weight").over(idf_window),
            }
        )

    def _per_tile(
        self, requests: "_Requests", stored: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Apply `func` to each tile, passing its block of requests and its group of `_Shard`s."""
        n_shards, bm25 = self._totals
        n_groups = max(
            1,
            math.ceil(n_shards / LANE_SHARDS),
            min(n_shards, self.spark.sparkContext.defaultParallelism),
        )
        tiles = self.spark.range(requests.blocks * n_groups).selectExpr(
            "id AS tile", f"id div {n_groups} AS block"
        )
        tiled_postings = requests.picking(stored).withColumn(
            "tile", F.col("block") * n_groups + F.pmod(F.xxhash64("shard"), n_groups)
        )

        def process_tile(request_rows: pa.Table, postings: pa.Table) -> pa.Table:
            shard_ids = postings["shard"].to_numpy()
            return func(
                request_rows,
                (
                    _Shard(postings.filter(shard_ids == n), bm25)
                    for n in np.unique(shard_ids)
                ),
            )

        def group_by_tile(rows: DataFrame) -> GroupedData:
            # Use at least two partitions: a single partition would trigger an extra shuffle for the cogroup.
            n_tasks = min(max(requests.blocks * n_groups, 2), _MAX_TASKS)
            return (
                rows.withColumn("tile", F.col("tile").cast("int"))
                .repartitionById(n_tasks, "tile")
                .groupBy("tile")
            )

        ship_package(self.spark)
        tiled_requests = skew_join(tiles, requests.rows, ["block"])
        return (
            group_by_tile(tiled_requests)
            .cogroup(group_by_tile(tiled_postings))
            .applyInArrow(process_tile, schema)
        )


@dataclass(frozen=True)
class _Requests:
    """Index lookup requests grouped by `block`. Each row's `keys` array identifies the posting lists it needs."""

    rows: DataFrame
    blocks: int
    keys: Column

    @classmethod
    def in_blocks(
        cls, rows: DataFrame, partition_col: str, keys: Column
    ) -> "_Requests":
        """Hash-partition rows into blocks by `partition_col`."""
        rows, row_count = stage_with_count(rows, F.lit(True))
        n_blocks = 1 + row_count // BLOCK_TERMS
        return cls(
            rows.withColumn("block", F.pmod(F.xxhash64(partition_col), n_blocks)),
            n_blocks,
            keys,
        )

    def picking(self, stored: DataFrame) -> DataFrame:
        """Return the requested rows of `stored`, replicated for each `block` that needs them."""
        block_keys = self.rows.select(
            "block", F.explode(F.array_append(self.keys, _DOCUMENTS_KEY)).alias("key")
        ).dropna()
        return skew_join(
            bloom_prefilter(stored, block_keys, ["key"]), block_keys.distinct(), ["key"]
        )


def _assign_query_ids(queries: DataFrame) -> DataFrame:
    return stage(
        queries.distinct().withColumn("query", F.monotonically_increasing_id())
    )


def _build_inverted_index(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into shards of roughly `shard_bytes` and yield each shard's posting lists."""
    shard = TaskContext.get().partitionId() << 32
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        offsets = to_utf8_buffers(batch["text"])[1] + _ROW_BYTES * np.arange(
            len(batch) + 1
        )
        for row_slice in slices(offsets, shard_bytes // 4):
            buffer.append(batch[row_slice])
            buffered_bytes += offsets[row_slice.stop] - offsets[row_slice.start]
            if buffered_bytes >= shard_bytes:
                yield from _build_shard_postings(shard, pa.concat_batches(buffer))
                shard, buffer, buffered_bytes = shard + 1, [], 0
    if buffer:
        yield from _build_shard_postings(shard, pa.concat_batches(buffer))


def _build_shard_postings(shard: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def build_batch(
        keys: pa.Array,
        list_offsets: np.ndarray,
        positions: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ) -> pa.RecordBatch:
        positions, counts = (
            to_list_array(values.astype(np.int32), list_offsets)
            for values in (positions, counts)
        )
        columns = [
            np.full(len(keys), shard),
            keys.cast(pa.string()),
            positions.value_lengths(),
            positions,
            counts,
            ids,
        ]
        return pa.RecordBatch.from_arrays(
            columns, ["shard", "key", "size", "places", "counts", "doc_ids"]
        )

    data, offsets = to_utf8_buffers(docs["text"])
    words = Words.of(from_utf8_buffers(_TERM_BYTES[data], offsets))
    lengths = np.diff(words.offsets)
    doc_ids = docs["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return
    doc_list_offsets = np.array([0, len(lengths)])
    yield build_batch(
        pa.array([_DOCUMENTS_KEY]),
        doc_list_offsets,
        np.arange(len(lengths)),
        lengths,
        to_list_array(doc_ids, doc_list_offsets),
    )

    occurrences = np.sort(
        words.ids.astype(np.int64) << 32 | parent_indices(lengths_to_offsets(lengths))
    )
    posting_starts = run_starts(occurrences)
    term_ids, positions = np.divmod(occurrences[posting_starts], 2**32)
    term_starts = run_starts(term_ids)
    term_freqs = np.diff(posting_starts, append=len(occurrences))
    null_ids = pa.nulls(len(term_starts), pa.list_(pa.int64()))
    yield build_batch(
        words.vocabulary.take(term_ids[term_starts]),
        np.append(term_starts, len(term_ids)),
        positions,
        term_freqs,
        null_ids,
    )


class _Shard:
    """The subset of a shard's posting lists requested by a tile."""

    def __init__(self, rows: pa.Table, bm25: Bm25):
        self.number = rows["shard"][0].as_py()
        self._rows = rows
        self._row_of = {key: row for row, key in enumerate(to_string_list(rows["key"]))}
        self._places, self._counts = (
            _split(rows[name].combine_chunks()) for name in ("places", "counts")
        )
        self._norms = bm25.length_norms(self._counts[self._row_of[_DOCUMENTS_KEY]])
        self.doc_ids = rows["doc_ids"][self._row_of[_DOCUMENTS_KEY]].as_py()
        self._postings: dict[str, Postings] = {}

    def __contains__(self, key: str) -> bool:
        return key in self._row_of

    def postings(self, term: str, weight: int) -> Postings:
        if term not in self._postings:
            row = self._row_of[term]
            impacts = weight * Bm25.saturated(
                self._counts[row], self._norms[self._places[row]]
            )
            self._postings[term] = Postings(
                self._places[row], impacts, int(impacts.max())
            )
        return self._postings[term]

    def intersection(self, pair: str | None) -> Intersection | None:
        """Return an indexed pair's intersection, or None if `pair` is None or its second term is not in this shard."""
        if pair in self:
            return Intersection(
                self._places[self._row_of[pair]], self._peaks[self._row_of[pair]]
            )
        return Intersection() if pair and pair.partition(" ")[2] in self else None

    @cached_property
    def _peaks(self) -> list[int]:
        return self._rows["peak"].fill_null(0).to_numpy().tolist()


def _split(column: pa.ListArray) -> list[np.ndarray]:
    values = column.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]


def _intersect_tile(pairs: pa.Table, shards: Iterator[_Shard]) -> pa.Table:
    requests = [
        (row["pair"], row["pair"].split(" "), (row["weight"], row["next_weight"]))
        for row in pairs.to_pylist()
    ]
    results = []
    for shard in shards:
        for pair, terms, weights in requests:
            if terms[0] in shard and terms[1] in shard:
                intersection = Intersection.of(*map(shard.postings, terms, weights))
                if len(intersection.places):
                    results.append((shard.number, pair, *intersection))
    return _to_arrow_table(
        results,
        shard=pa.int64(),
        key=pa.string(),
        places=pa.list_(pa.int32()),
        peak=pa.int64(),
    )


def _search_tile(k: int, terms: pa.Table, shards: Iterator[_Shard]) -> pa.Table:
    """Return each query's top `k` documents in a tile, using hits from earlier shards to raise the score threshold."""
    rows = terms.sort_by([("query", "ascending"), ("turn", "ascending")]).to_pylist()
    get_fields = itemgetter("key", "weight", "repeats", "indexed_pair")
    queries = {
        query: list(map(get_fields, query_rows))
        for query, query_rows in groupby(rows, itemgetter("query"))
    }
    hits_by_query = {query: [] for query in queries}
    for shard in shards:
        for query, top_hits in hits_by_query.items():
            matched_terms = [
                QueryTerm(
                    shard.postings(term, weight), repeats, shard.intersection(pair)
                )
                for term, weight, repeats, pair in queries[query]
                if term in shard
            ]
            hits = find_top_k_candidates(
                matched_terms, k, top_hits[-1][1] if len(top_hits) == k else 1
            )
            top_hits += zip(
                (shard.doc_ids[position] for position in hits.places),
                hits.scores.tolist(),
            )
            top_hits.sort(
                key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0])
            )
            del top_hits[k:]
    results = [
        (query, rows[0]["tile"], *hit)
        for query, top_hits in hits_by_query.items()
        for hit in top_hits
    ]
    return _to_arrow_table(
        results, query=pa.int64(), tile=pa.int64(), doc_id=pa.int64(), score=pa.int64()
    )


def _to_arrow_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(types.items())
        }
    )
