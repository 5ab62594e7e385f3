"""Cross-tokenizer alignment: map tokens between two vocabularies, per text and corpus-wide.

Cross-tokenizer distillation needs each text's alignment groups, and embedding transfer needs the corpus-wide table of
linked token ids. Texts and tokens are never shuffled or persisted. Only counts of id pairs are, and the number of
pairs is bounded by the two vocabulary sizes.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.batches import (
    wrap_arrow_task,
    to_list_array,
    map_texts,
    parent_indices,
    run_starts,
    slices,
    text_or_empty,
    to_utf8_buffers,
)
from tideline.llm.token_groups import TokenizedTexts, Aligner, TokenizerPair
from tideline.operators.joins import skew_join
from tideline.sources.staging import stage, stage_with_count

_ALIGNMENT_FIELDS = ["a_ids", "a_ends", "b_ids", "b_ends"]
_METRIC_FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_PAIR_KEY_EXPR = "shiftleft(bigint(a_id), 32) | b_id AS pair"


def with_alignment(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add `alignment`: the token ids (`a_ids`, `b_ids`) and group end offsets (`a_ends`, `b_ends`) of the full `text`.

    Group i pairs `a_ids[a_ends[i - 1]:a_ends[i]]` with the corresponding slice of `b_ids`. Special tokens are treated
    as plain text. All four arrays are empty if the text is null, empty, or does not round-trip through a tokenizer,
    e.g. when it contains U+2581. Rows are processed independently, so duplicates are preserved and empty input yields
    no rows. Other columns pass through, but an existing `alignment` column is replaced.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        aligner = Aligner.of(tokenizers)
        return lambda texts: pa.StructArray.from_arrays(
            list(aligner.align(texts).sides()), _ALIGNMENT_FIELDS
        )

    return docs.withColumn(
        "alignment",
        map_texts(
            "text",
            ", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS),
            make_batch_fn,
        ),
    )


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the `documents` in which each (`a_id`, `b_id`) pair shares an alignment group.

    `is_best` flags the most frequent pair for each `a_id`, including ties. Every row of `docs` counts as a document,
    even a duplicate, and only `text` is read. Texts without tokens (see `with_alignment`) are ignored. The result is
    staged.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(tokenizers)
        for batch in batches:
            for rows in slices(to_utf8_buffers(batch["text"])[1]):
                yield _count_documents_per_pair(aligner.align(batch["text"][rows]))

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        wrap_arrow_task(docs.sparkSession, count_partition), "pair long, documents long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = counts.selectExpr(
        "int(shiftright(pair, 32)) AS a_id",
        "int(pair % 4294967296) AS b_id",
        "documents",
    )
    # Window partitions are bounded: each a_id has at most one row per b_id.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return stage(counts.withColumn("is_best", F.col("documents") == max_count))


def score_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    max_broadcast_pairs: int = 2**21,
) -> DataFrame:
    """Compute alignment size and link frequency metrics for each row of `docs`, using `counts` from `count_links`.

    A link pairs an A token with a B token in the same group. Columns: `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`,
    `n_best` (links whose pair `is_best`), `count_sum` (the sum of pair counts over all links, using 0 for pairs missing
    from `counts`) and `groups_sha256`, a fingerprint of the groups serialized as `a1,a2|b1;a3|b2,b3`. A text without
    tokens gets zeros and an empty fingerprint. Long texts are not truncated, duplicate rows and null ids are preserved,
    other columns are ignored, and empty input yields no rows.

    The most frequent pairs, up to `max_broadcast_pairs`, are broadcast. The rest are looked up with a join, which is
    small and has no hot keys because it only covers rare pairs.
    """
    counts = counts.selectExpr(_PAIR_KEY_EXPR, "documents", "is_best")
    broadcast_pairs = docs.sparkSession.sparkContext.broadcast(
        _collect_top_pairs(counts, max_broadcast_pairs)
    )

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        aligner = Aligner.of(tokenizers)
        return lambda texts: _compute_scores(
            aligner.align(texts), aligner.numerals, *broadcast_pairs.value
        )

    fields = [f"{name} long" for name in _METRIC_FIELDS] + [
        "groups_sha256 string, rare array<struct<pair long, times long>>"
    ]
    scored = docs.select(
        "doc_id", map_texts("text", ", ".join(fields), make_batch_fn).alias("scores")
    )
    scored = scored.select(
        "doc_id", "scores.*", F.monotonically_increasing_id().alias("row")
    )
    scored, num_rows_with_rare_links = stage_with_count(scored, F.size("rare") > 0)
    if num_rows_with_rare_links:
        rare_links = skew_join(
            scored.select("row", F.inline("rare")), counts, ["pair"]
        ).groupBy("row")
        rare_links = rare_links.agg(
            F.expr("sum(times * int(is_best)) AS more_best"),
            F.expr("sum(times * documents) AS more_sum"),
        )
        scored = (
            scored.drop("rare")
            .join(rare_links, "row", "left")
            .fillna(0, ["more_best", "more_sum"])
        )
        totals = {
            "n_best": F.expr("n_best + more_best"),
            "count_sum": F.expr("count_sum + more_sum"),
        }
        scored = scored.withColumns(totals)
    return scored.select("doc_id", *_METRIC_FIELDS, "groups_sha256")


def _count_documents_per_pair(aligned: TokenizedTexts) -> pa.RecordBatch:
    """Return the document frequency of each linked pair."""
    links = aligned.links()
    encoded_pairs = pa.array(links.pairs).dictionary_encode()
    pair_indices, offsets = aligned.spread(
        encoded_pairs.indices.to_numpy(), links.offsets
    )
    doc_pairs = np.sort(parent_indices(offsets) << 32 | pair_indices)
    doc_counts = np.bincount(
        doc_pairs[run_starts(doc_pairs)] & 2**32 - 1,
        minlength=len(encoded_pairs.dictionary),
    )
    return pa.RecordBatch.from_arrays(
        [encoded_pairs.dictionary, doc_counts], ["pair", "documents"]
    ).filter(doc_counts > 0)


def _collect_top_pairs(counts: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect up to `limit` of the most frequent pairs as column arrays, sorted by pair and ending in a sentinel."""
    bucket = F.floor(4 * F.log2("documents")).alias("level")
    histogram = np.array(
        sorted(counts.groupBy(bucket).count().collect(), reverse=True), np.int64
    ).reshape(-1, 2)
    top_buckets = histogram[np.cumsum(histogram[:, 1]) <= limit, 0].tolist()
    table = counts.where(bucket.isin(top_buckets)).toArrow().sort_by("pair")
    return [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table.columns, (2**63 - 1, 0, False))
    ]


def _compute_scores(
    aligned: TokenizedTexts,
    id_strings: pa.Array,
    pairs: np.ndarray,
    doc_counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    links = aligned.links()
    unique_pairs, inverse = np.unique(links.pairs, return_inverse=True)
    indices = np.searchsorted(pairs, unique_pairs)[inverse]
    matched_counts = np.where(pairs[indices] == links.pairs, links.times, 0)
    link_metrics = (
        links.times,
        matched_counts * is_best[indices],
        matched_counts * doc_counts[indices],
    )
    metrics = [
        *aligned.sizes(),
        *(aligned.sums(values, links.offsets) for values in link_metrics),
    ]

    unmatched = np.flatnonzero(matched_counts == 0)
    rare_links, offsets = aligned.spread(
        unmatched, np.searchsorted(unmatched, links.offsets)
    )
    rare_links = to_list_array(
        pa.StructArray.from_arrays(
            [links.pairs[rare_links], links.times[rare_links]], ["pair", "times"]
        ),
        offsets,
    )
    digests = [
        hashlib.sha256(groups).hexdigest() if len(groups) else ""
        for groups in aligned.written_out(id_strings)
    ]
    columns = [*metrics, pa.array(digests, pa.string()), rare_links]
    return pa.StructArray.from_arrays(
        columns, [*_METRIC_FIELDS, "groups_sha256", "rare"]
    )
