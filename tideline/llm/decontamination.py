"""Detect and remove documents that contain exact or near-duplicate copies of benchmark items.

The benchmark is indexed in size-limited blocks, and each index is sent to the tasks that scan the corpus, so document
text is never shuffled. Within a task, `edit_search` embeds an item-sized window at every word that could start a match.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tideline.llm.batches import map_texts, text_or_empty
from tideline.llm.edit_search import PassageIndex
from tideline.llm.rows import ROW_KEY_COLUMN, row_key, exclude_rows
from tideline.sources.staging import stage

_MATCH_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "item_words", "edits", "end_word")]
)
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, item_words: long, edits: long, end_word: long>>"
)


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 24 * 2**20,
) -> DataFrame:
    """Return one row for each document and each item of `benchmark_df` (`item_id`, `text`) that it contains.

    A passage matches if its word-level edit distance (insertions, deletions and substitutions) from the item is at most
    `edit_share` of the item's word count, ignoring case, punctuation and spacing. Every match is verified exactly.
    Exact copies are always found. Copies at the maximum distance are found with a probability of about `recall`, and
    closer copies with a higher probability. The corpus is scanned once per `block_bytes` of benchmark text, and each
    task holds an index of about ten times that size.

    Output columns: `doc_id`, `item_id`, `item_words`, `edits` (the minimum edit distance), `end_word` (the word offset
    of the end of the first passage at that distance) and the `row` key from `rows.row_key`.

    Null or empty texts and items never match, and empty input produces no rows. There is no minimum item length: an
    item too short to allow an edit matches wherever it appears verbatim, even if it is a single word. Long texts are
    searched in full. Duplicate documents each match once, duplicate items are deduplicated, null ids are preserved,
    and other columns are ignored.
    """
    if not (0 <= edit_share < 0.5 and 0 < recall < 1):
        raise ValueError(
            "edit_share must be at least 0 and below 0.5, and recall between 0 and 1"
        )
    result_df = None
    for items in _iter_benchmark_blocks(benchmark_df, block_bytes):
        index = PassageIndex(
            pa.array([item.text for item in items], pa.string()), edit_share, recall
        )
        matches_df = stage(
            _scan_documents(docs_df, index, [item.item_id for item in items])
        )
        result_df = (
            matches_df if result_df is None else result_df.unionByName(matches_df)
        )
    return result_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches`, preserving all columns."""
    return exclude_rows(
        docs_df, find_benchmark_matches(docs_df, benchmark_df, **options)
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield at least one block of items, each at most `block_bytes` in size unless it holds a single item."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items_df = items_df.withColumn("size", F.octet_length("text") + 8)
    block, size = [], 0
    for item in items_df.orderBy("size", "text", "item_id").toLocalIterator():
        if block and size + item.size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.size
    yield block


def _scan_documents(
    docs_df: DataFrame, index: PassageIndex, item_ids: list[int | None]
) -> DataFrame:
    def search(texts: pa.Array) -> pa.Array:
        matches_per_doc = [
            [
                (item_ids[item_index], int(index.lengths[item_index]), edits, end)
                for item_index, edits, end in matches
            ]
            for matches in index.search(texts)
        ]
        return pa.array(matches_per_doc, pa.list_(_MATCH_ARROW_TYPE))

    matches_df = docs_df.select(
        "doc_id",
        row_key(),
        map_texts("text", _MATCHES_SCHEMA, lambda: search).alias("matches"),
    )
    return matches_df.select("doc_id", F.inline("matches"), ROW_KEY_COLUMN)
