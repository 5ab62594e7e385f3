"""Detect data skew by finding hot keys, which have too many rows for a single task."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.sources.staging import stage_with_metrics

# Minimum row count for a key to be treated as hot and distributed across tasks.
BUSY_ROWS = 10_000

# Hot key rows are distributed across one task per core, or more tasks if each would otherwise exceed this row count.
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class HotKeys:
    """A `condition` that matches rows with hot keys, and the number of `tasks` to distribute them across."""

    condition: Column
    tasks: int


def stage_and_find_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotKeys | None]:
    """Stage `rows` and detect any hot keys in the same pass.

    Counts come from a frequent-items sketch. Its capacity bounds the number of keys returned and is enough to find
    every key with more than one core's share of the rows. Estimation errors affect only load balancing, never results.
    """
    staged, (top_keys_json,) = stage_with_metrics(rows, _approx_top_keys(rows, keys))
    return staged, _select_hot_keys(rows, keys, top_keys_json)


def count_and_find_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, HotKeys | None]:
    """Return the row count and hot keys without staging, for `rows` that are cheap to read again."""
    ((count, top_keys_json),) = rows.select(
        F.count("*"), _approx_top_keys(rows, keys)
    ).collect()
    return count, _select_hot_keys(rows, keys, top_keys_json)


def _approx_top_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    sketch_size = max(1000, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    return F.expr(
        f"to_json(approx_top_k(xxhash64({', '.join(keys)}), {sketch_size}, {sketch_size}))"
    )


def _select_hot_keys(
    rows: DataFrame, keys: Sequence[str], top_keys_json: str
) -> HotKeys | None:
    hot_key_counts = {
        str(entry["item"]): entry["count"]
        for entry in json.loads(top_keys_json)
        if entry["count"] >= BUSY_ROWS
    }
    if not hot_key_counts:
        return None
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        sum(hot_key_counts.values()) // ROWS_PER_TASK,
    )
    return HotKeys(
        F.expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(hot_key_counts)})"),
        num_tasks,
    )
