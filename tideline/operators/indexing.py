"""Build and query a temporal index of every branch's files and directories.

A row is valid for `from_seq <= seq < to_seq`, or from `from_seq` onwards if `to_seq` is null. Its `type` is one of:

    file, deleted    a change to the file `path`, with the commit that made it
    dir, emptied     the directory `path` gained its first live file, or lost its last
    count            `size` is the net number of live files added under `path` so far by the branch's own commits

Only a branch's own commits are indexed. Entries inherited through a link are looked up in its sources. A row is first
written open-ended, then written again when a later change closes it. Both copies may be present, so when several rows
appear valid at the same point, the one with the highest `from_seq` takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.digests import pack_hex_columns, unpack_hex_columns
from tideline.functions.paths import leading_segments, parent_path, segment_count
from tideline.operators.history import BRANCH_KEY, FILE_KEY, change_log
from tideline.operators.joins import lookup, semi_join, anti_join, range_join, skew_join
from tideline.operators.links import Histories
from tideline.operators.ordered import (
    Measure,
    first_after,
    last_before,
    last_per_key,
    min_after,
    scan,
    scan_in_ranges,
    sum_before,
)
from tideline.sources.staging import stage

FILE_ROW_FILTER = "type IN ('file', 'deleted')"
DIRECTORY_ROW_FILTER = "type IN ('dir', 'emptied')"
_COUNT_ROW_FILTER = "type = 'count'"

_DIGEST_COLUMNS = ["commit_id", "blob_sha"]
_INDEX_COLUMNS = [
    *FILE_KEY,
    "type",
    "from_seq",
    "to_seq",
    "commit_id",
    "blob_sha",
    "size",
]


def packed_log(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Stage the change log with file sizes, applying `pack_hex_columns` to commit ids and hashes before the join."""
    log = change_log(
        pack_hex_columns(commits, ["commit_id"]),
        pack_hex_columns(changes, _DIGEST_COLUMNS),
        "commit_id",
        "size",
    )
    return stage(log.sortWithinPartitions("repo", "path", "seq"))


def touched_paths(log: DataFrame) -> DataFrame:
    """Return the repo and path of the changed files and all their ancestor directories."""
    files = log.select("repo", "path")
    return files.union(_explode_parent_directories(files).select("repo", "path"))


def build_index_rows(
    log: DataFrame, existing: DataFrame, forks: DataFrame | None
) -> DataFrame:
    """Return the rows that a `packed_log` adds to the index, and the open rows that it closes.

    The log must continue from where the index ends on each branch. `existing` holds the index rows for the log's
    `touched_paths`, and `forks` holds `Histories.inherited` for its branches, if any. No earlier history is needed.
    The result is cheap to re-read.
    """
    existing = pack_hex_columns(existing, _DIGEST_COLUMNS)
    file_changes = log.selectExpr(
        *FILE_KEY,
        "IF(blob_sha IS NULL, 'deleted', 'file') AS type",
        "seq AS from_seq",
        "commit_id",
        "blob_sha",
        "IF(blob_sha IS NULL, NULL, size) AS size",
    )
    files = _close_superseded_rows(
        existing.where(FILE_ROW_FILTER), file_changes, before=last_before("type")
    )

    count_delta = F.expr(
        "int(type = 'file') - int(coalesce(before, inherited) <=> 'file')"
    )
    deltas = _with_inherited(
        files, existing.where(FILE_ROW_FILTER), forks, F.max_by("type", "seq")
    ).withColumn("gained", count_delta)
    deltas = _explode_parent_directories(
        deltas.where("is_new AND gained != 0")
    ).groupBy(*FILE_KEY, "from_seq", "commit_id")
    deltas = deltas.agg(
        F.sum("gained").alias("gained"), F.lit("count").alias("type")
    ).where("gained != 0")
    counts = _close_superseded_rows(
        existing.where(_COUNT_ROW_FILTER),
        _stage_sorted(deltas),
        held=last_before("size"),
        since=sum_before("gained"),
    )
    counts = counts.withColumn(
        "size",
        F.expr("IF(is_new, coalesce(held, 0) + coalesce(since, 0) + gained, size)"),
    )

    totals = _with_inherited(
        counts, existing.where(_COUNT_ROW_FILTER), forks, F.sum("size")
    )
    totals = totals.withColumn("total", F.expr("coalesce(inherited, 0) + size"))
    transitions = totals.where("is_new AND (total = 0 OR total = gained)")
    transitions = transitions.selectExpr(
        *FILE_KEY, "IF(total = 0, 'emptied', 'dir') AS type", "from_seq", "commit_id"
    )
    directories = _close_superseded_rows(
        existing.where(DIRECTORY_ROW_FILTER),
        transitions if forks is None else _stage_sorted(transitions),
    )

    index_rows = unpack_hex_columns(
        union_by_name(files, counts.drop("commit_id"), directories), _DIGEST_COLUMNS
    )
    return index_rows.select(*_INDEX_COLUMNS, parent_path("path").alias("parent_path"))


def entries_at(
    entries: DataFrame, points: DataFrame, key: str, histories: Histories
) -> DataFrame:
    """Return the version of each matching entry that is valid at each point (repo, branch, `at_seq` and `key`).

    `points` must be distinct and staged. Each row has its starting `seq` and the `change_branch` it is stored under.
    """
    source_points = histories.with_layers(points).selectExpr(
        "repo",
        key,
        "struct(branch, at_seq) AS point",
        "source AS branch",
        "least(at_seq, up_to) AS at_seq",
    )
    matched = (
        _rows_valid_at(entries, source_points, [key])
        .withColumn("is_file", F.expr(FILE_ROW_FILTER))
        .drop("at_seq")
    )
    latest = last_per_key(
        matched, list(dict.fromkeys(["repo", "point", key, "path", "is_file"])), ["seq"]
    )
    latest = latest.withColumnRenamed("branch", "change_branch").drop(
        "is_file", "next_seq"
    )
    return latest.select("*", "point.*").drop("point")


def expand_index(index_rows: DataFrame, histories: Histories) -> DataFrame:
    """Expand current index rows into every active branch's file changes and directories, including inherited ones."""
    index_rows = index_rows.where(f"NOT {_COUNT_ROW_FILTER}").select(*_INDEX_COLUMNS)
    active = (
        index_rows
        if histories.detached is None
        else semi_join(index_rows, histories.tips(), BRANCH_KEY)
    )
    if histories.links is not None:
        forks = histories.inherited().where("NOT removed")
        inherited = skew_join(
            index_rows.withColumnRenamed("branch", "source"), forks, ["repo", "source"]
        )
        linked = semi_join(active, forks, BRANCH_KEY).unionByName(
            inherited.where("from_seq <= up_to").select(*_INDEX_COLUMNS)
        )
        linked = linked.withColumn("is_file", F.expr(FILE_ROW_FILTER))
        linked = scan(
            linked, [*FILE_KEY, "is_file"], ["from_seq"], to_seq=min_after("from_seq")
        )
        active = anti_join(active, forks, BRANCH_KEY).unionByName(
            linked.drop("is_file")
        )
    return active.where(f"{FILE_ROW_FILTER} OR (type = 'dir' AND path != '')").select(
        *BRANCH_KEY,
        "type",
        "path",
        "from_seq",
        "to_seq",
        parent_path("path").alias("parent_path"),
        "commit_id",
        "blob_sha",
        "size",
    )


def _explode_parent_directories(files: DataFrame) -> DataFrame:
    """Explode each row into one row per ancestor directory, with that directory as its `path`."""
    nested = files.where(F.col("path").contains("/"))
    exploded = nested.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), segment_count("path") - 1))
    )
    return exploded.withColumn("path", leading_segments("path", "depth")).drop("depth")


def _close_superseded_rows(
    existing: DataFrame, new_rows: DataFrame, **measures: Measure
) -> DataFrame:
    """Return the staged `new_rows` and the existing rows they supersede, with `to_seq` set from the next row.

    Of a path's existing open-ended rows, all but the latest were already closed by earlier updates.
    """
    open_rows = existing.where("to_seq IS NULL").drop("to_seq", "parent_path")
    timeline = union_by_name(
        open_rows.withColumn("is_new", F.lit(False)),
        new_rows.withColumn("is_new", F.lit(True)),
    )
    measures |= {"to_seq": min_after("from_seq"), "next_is_new": first_after("is_new")}
    versions = scan_in_ranges(
        timeline, ["repo", "path", "branch"], ["from_seq"], distinct=True, **measures
    )
    return _stage_sorted(versions.where("is_new OR next_is_new").drop("next_is_new"))


def _stage_sorted(df: DataFrame) -> DataFrame:
    """Sort within partitions and stage, so branches sharing a change are adjacent and its digests compress well."""
    return stage(df.sortWithinPartitions("repo", "path", "from_seq"))


def _with_inherited(
    df: DataFrame, existing: DataFrame, forks: DataFrame | None, agg_expr: Column
) -> DataFrame:
    """Add `inherited`, an aggregate over the same path's rows in the branch's sources, as of the fork points."""
    if forks is None:
        return df.withColumn("inherited", F.lit(None))
    points = skew_join(df.select(*FILE_KEY).distinct(), forks, BRANCH_KEY)
    points = points.selectExpr(
        "repo", "path", "branch AS heir", "source AS branch", "up_to AS at_seq"
    )
    matched = _rows_valid_at(
        existing.select(*_INDEX_COLUMNS).union(df.select(*_INDEX_COLUMNS)),
        points,
        ["path"],
    )
    matched = last_per_key(matched, [*FILE_KEY, "heir"], ["seq"]).groupBy(
        "repo", "heir", "path"
    )
    return lookup(
        df,
        matched.agg(agg_expr.alias("inherited")).withColumnRenamed("heir", "branch"),
        FILE_KEY,
    )


def _rows_valid_at(
    index_rows: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return range_join(
        index_rows.withColumnsRenamed({"from_seq": "seq", "to_seq": "next_seq"}),
        points,
        [*BRANCH_KEY, *keys],
    )
