"""Query the state of the store: branch heads, live files and file versions.

`commits` has one row per commit and containing branch, numbered by `seq`, so every branch query is a join and an
aggregation. A change with a null `blob_sha` is a deletion. Ordering is always by `seq`, never by date.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.joins import (
    lookup,
    semi_join,
    range_join,
    salted_lookup,
    skew_join,
    bloom_prefilter,
)
from tideline.operators.links import BRANCH_KEY, HEAD_SEQ, Histories
from tideline.operators.ordered import (
    first_per_key,
    last_before,
    last_per_key,
    min_after,
    scan,
)
from tideline.operators.skew import stage_and_find_hot_keys

COMMIT_KEY = ["repo", "commit_id"]
FILE_KEY = ["repo", "branch", "path"]

# Returns `blob_sha` and `content` for at least the blobs referenced by a staged DataFrame.
ContentLoader = Callable[[DataFrame], DataFrame]


class StoreState(Protocol):
    """Store lookups used by writers. Each result covers at least `lookup_keys`, which is read more than once."""

    def heads(self, lookup_keys: DataFrame) -> DataFrame:
        """Return one row per active branch, with its `head_seq` and `head_id`."""

    def live_files(self, lookup_keys: DataFrame) -> DataFrame:
        """Return at most one row per branch and path. A file is live if it has a row with a non-null `live_sha`."""

    def held_hashes(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the `blob_sha` of stored blobs."""


def branch_heads(
    histories: Histories, target_branches: DataFrame | None = None
) -> DataFrame:
    """Return `head_seq` and `head_id` per branch, for all branches or at least the staged `target_branches`."""
    tips = (
        histories.tips()
        if target_branches is None
        else bloom_prefilter(histories.tips(), target_branches, BRANCH_KEY)
    )
    return last_per_key(
        tips.selectExpr(*BRANCH_KEY, "seq AS head_seq", "commit_id AS head_id"),
        BRANCH_KEY,
        ["head_seq"],
    )


def default_branches(repos: DataFrame) -> DataFrame:
    return repos.selectExpr("repo", "default_branch AS branch")


def filter_default_branch(df: DataFrame, repos: DataFrame) -> DataFrame:
    return skew_join(df, default_branches(repos), BRANCH_KEY, "left_semi")


def locate_commits(histories: Histories, target_commits: DataFrame) -> DataFrame:
    """Resolve each target commit to the first `branch` by name that contains it, and its lowest `seq` there."""
    matched = semi_join(
        histories.own_rows().select(*COMMIT_KEY, "branch", "seq"),
        target_commits,
        COMMIT_KEY,
    )
    return first_per_key(
        Histories(matched, links=histories.links).expanded(with_removed=True),
        COMMIT_KEY,
        ["branch", "seq"],
    )


def change_log(commits: DataFrame, changes: DataFrame, *columns: str) -> DataFrame:
    """Join changes to commits, returning repo, branch, path, seq, blob_sha and extra `columns` from either table."""
    return skew_join(changes, commits, COMMIT_KEY).select(
        *FILE_KEY, "seq", "blob_sha", *columns
    )


def live_files(commits: DataFrame, changes: DataFrame, *columns: str) -> DataFrame:
    """Return the files at each branch head. Deletions are filtered out only after selecting the latest change."""
    return last_per_key(
        change_log(commits, changes, *columns), FILE_KEY, ["seq"]
    ).where("blob_sha IS NOT NULL")


def prune_history_by_paths(
    target_files: DataFrame, commits: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Bloom-filter commits and changes by the staged `target_files`. Some unrelated rows may remain."""
    return bloom_prefilter(commits, target_files, BRANCH_KEY), bloom_prefilter(
        changes, target_files, ["repo", "path"]
    )


def live_shas(paths: DataFrame, histories: Histories, changes: DataFrame) -> DataFrame:
    """Compute `StoreState.live_files` from history for the staged `paths`."""
    if histories.links is None:
        latest_changes = live_files(
            *prune_history_by_paths(paths, histories.commits, changes)
        )
    else:
        latest_changes = _last_changes(
            paths.select(*FILE_KEY, F.lit(HEAD_SEQ).alias("seq")), histories, changes
        )
    return latest_changes.selectExpr(*FILE_KEY, "blob_sha AS live_sha")


def with_live_sha(
    df: DataFrame,
    histories: Histories,
    changes: DataFrame,
    paths: DataFrame | None = None,
) -> DataFrame:
    """Add `live_sha`, the hash of each row's file at the head of its branch; null if it is not live.

    Changes to other paths are filtered out first, so `df` should be staged unless `paths` provides a staged DataFrame
    with the same branches and paths.
    """
    return lookup(
        df, live_shas(df if paths is None else paths, histories, changes), FILE_KEY
    )


def with_last_change(
    points: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Add the `change_seq` and `blob_sha` of the latest change to each row's file as of the row's `seq`.

    `change_branch` is the branch under which that history row is stored. `points` should be staged.
    """
    return lookup(
        points,
        _last_changes(points.select(*FILE_KEY, "seq"), histories, changes),
        [*FILE_KEY, "seq"],
    )


def _last_changes(
    points: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Find the latest change as of each point, also querying a linked branch's sources to avoid copying history."""
    points = points.dropna()
    if histories.links is None:
        return _last_own_changes(points, histories.own_rows(), changes)
    points = points.withColumn("point", F.struct("branch", "seq"))
    inherited = skew_join(points, histories.inherited(points), BRANCH_KEY)
    query_points = points.union(
        inherited.selectExpr("repo", "source", "path", "least(seq, up_to)", "point")
    )
    matched = skew_join(
        query_points,
        _last_own_changes(query_points.drop("point"), histories.own_rows(), changes),
        [*FILE_KEY, "seq"],
    )
    matched = matched.drop("branch", "seq").select("*", "point.*").drop("point")
    return last_per_key(matched, [*FILE_KEY, "seq"], ["change_seq"])


def _last_own_changes(
    query_points: DataFrame, commits: DataFrame, changes: DataFrame
) -> DataFrame:
    """As-of join query points to their branch's own changes. Both are sorted into one timeline per file, so the cost
    is the sum of a file's reads and versions rather than their product.
    """
    log = change_log(*prune_history_by_paths(query_points, commits, changes))
    change_expr = (
        "struct(branch AS change_branch, seq AS change_seq, blob_sha) AS change"
    )
    timeline = log.selectExpr(*FILE_KEY, "seq", "false AS asked", change_expr)
    timeline = timeline.unionByName(
        query_points.withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    resolved = scan(
        timeline, FILE_KEY, ["seq", "asked"], distinct=True, found=last_before("change")
    )
    return resolved.where("asked").select(*FILE_KEY, "seq", "found.*")


def with_previous_version(
    log: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add `previous`, a struct of the given columns from the preceding change to the same file."""
    return scan(
        log, keys, ["seq"], distinct=True, previous=last_before(F.struct(*columns))
    )


def history_up_to(points: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the history rows of each repo and branch in `points`, up to its maximum `at_seq`."""
    upper_bounds = points.groupBy(*BRANCH_KEY).agg(F.max("at_seq").alias("at_seq"))
    return (
        skew_join(commits, upper_bounds, BRANCH_KEY)
        .where("seq <= at_seq")
        .drop("at_seq")
    )


def files_at(points: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each staged point (repo, branch, `at_seq`) to the `path`, `blob_sha` and `size` of every file live there."""
    log = change_log(
        history_up_to(points, commits),
        bloom_prefilter(changes, points, ["repo"]),
        "size",
    )
    versions = scan(log, FILE_KEY, ["seq"], distinct=True, next_seq=min_after("seq"))
    return range_join(versions.where("blob_sha IS NOT NULL"), points, BRANCH_KEY).drop(
        "seq", "next_seq"
    )


def with_content(df: DataFrame, load_contents: ContentLoader) -> DataFrame:
    """Add the `content` of each row's `blob_sha`; null if there is no such blob. This stages `df`."""
    df, hot_keys = stage_and_find_hot_keys(df, ["blob_sha"])
    return salted_lookup(df, load_contents(df), ["blob_sha"], hot_keys).select(
        *df.columns, "content"
    )


def classify_change() -> Column:
    """Classify a file as added, deleted or modified, assuming its `old_sha` and `new_sha` differ."""
    return F.expr(
        "CASE WHEN old_sha IS NULL THEN 'added' WHEN new_sha IS NULL THEN 'deleted' ELSE 'modified' END"
    )
