"""Serve reads from the output directory's persisted index, falling back to commit history if there is none.

The index consists of `store_index` (see `tideline.operators.indexing` for its rows) and `indexed_heads`, the high-water
mark of each branch. Rows are bucketed by repo and parent directory, so a directory's entries are co-located, and the
rows for a file list the commits that changed it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.paths import parent_path
from tideline.operators import history, indexing, reads
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import lookup, bloom_prefilter
from tideline.sources.output import Write
from tideline.sources.staging import stage, stage_with_metrics
from tideline.store import layout
from tideline.store.layout import LAYOUTS
from tideline.store.workspace import Workspace

TABLE = "store_index"
_HEADS = "indexed_heads"
_BOOKMARK = "index_bookmark"


class HistoryReader:
    """Looks up branch heads, files and directories by scanning `commits` and `file_changes`.

    If the `repos` to query are provided, all lookups share one scan of `commits`, and `histories` holds only the
    outline of those repos. `details` always holds full commit records.
    """

    def __init__(self, workspace: Workspace, repos: DataFrame | None = None):
        self.work = workspace
        self.details = workspace.histories()
        self.histories = self.details if repos is None else self.details.outline(repos)

    def heads(self) -> DataFrame:
        return history.branch_heads(self.histories)

    def with_last_change(self, requests: DataFrame) -> DataFrame:
        """Add `change_branch`, `change_seq` and `blob_sha` for the latest change to each row's file as of its `seq`."""
        requests = stage(requests)
        changes = self.work.about(requests.select("repo", "path"))["file_changes"]
        return history.with_last_change(requests, self.histories, changes)

    def listings(self, requests: DataFrame) -> DataFrame:
        """List each entry's type, path, size and hash for distinct directories (repo, branch, `prefix`, `at_seq`).

        The prefix is the path with a trailing slash, or empty for the root. Listing a file path returns that file.
        """
        return reads.listings_from_history(
            requests, self.histories, self.work["file_changes"]
        )


class StoreIndex(HistoryReader):
    """Serves the same lookups from the index alone. Results reflect the data saved as of the last `update`."""

    def heads(self) -> DataFrame:
        return history.branch_heads(self.work.histories(own_rows=self.work[_HEADS]))

    def with_last_change(self, requests: DataFrame) -> DataFrame:
        requests, seq_range = stage_with_metrics(requests, F.min("seq"), F.max("seq"))
        keys = requests.selectExpr(*FILE_KEY, "seq AS at_seq").dropna()
        entries = _filter_by_validity_range(
            self._rows_of_paths(keys), *seq_range
        ).where(indexing.FILE_ROW_FILTER)
        matches = indexing.entries_at(entries, keys.distinct(), "path", self.histories)
        matches = matches.selectExpr(
            *FILE_KEY, "at_seq AS seq", "change_branch", "seq AS change_seq", "blob_sha"
        )
        return lookup(requests, matches, [*FILE_KEY, "seq"])

    def listings(self, requests: DataFrame) -> DataFrame:
        requests, seq_range = stage_with_metrics(
            requests, F.min("at_seq"), F.max("at_seq")
        )
        paths = requests.selectExpr("repo", "left(prefix, length(prefix) - 1) AS path")
        children = self._rows(TABLE, paths.withColumnRenamed("path", "parent_path"))
        children = children.where(
            f"{indexing.FILE_ROW_FILTER} OR {indexing.DIRECTORY_ROW_FILTER}"
        )
        children = children.selectExpr(
            "*", "IF(contains(path, '/'), concat(parent_path, '/'), '') AS prefix"
        )
        files = (
            self._rows_of_paths(paths)
            .where(indexing.FILE_ROW_FILTER)
            .selectExpr("*", "concat(path, '/') AS prefix")
        )
        matches = indexing.entries_at(
            _filter_by_validity_range(children.unionByName(files), *seq_range),
            requests,
            "prefix",
            self.histories,
        )
        return matches.where("type IN ('file', 'dir')").select(
            *requests.columns, "type", "path", "size", "blob_sha"
        )

    def whole(self) -> DataFrame:
        """Return all file changes and directory validity intervals for every active branch."""
        entries = self.work[TABLE].where(
            f"{indexing.FILE_ROW_FILTER} OR {indexing.DIRECTORY_ROW_FILTER}"
        )
        rows = self.work.under_present_names(LAYOUTS[TABLE].current_in_place(entries))
        return indexing.expand_index(rows, self.histories)

    def update(self) -> "StoreIndex":
        """Index the commits saved since the last update, or all unindexed commits on the first update."""
        workspace = self.work
        indexed_version = (
            workspace.output.bookmarked(_BOOKMARK) if has_index(workspace) else None
        )
        parts = (
            None
            if indexed_version is None
            else workspace.history_since(indexed_version)
        )
        if parts != []:
            self.extend(
                workspace.under_present_names(workspace.stored_history(parts)),
                [workspace.output.bookmark(_BOOKMARK)],
            )
        return self

    def extend(self, commits: DataFrame, together_with: Sequence[Write] = ()) -> None:
        """Incrementally index branches' own (non-inherited) commits, using only their changes and the saved index.

        All earlier commits on those branches and their source branches must be indexed or included in `commits`.
        Already indexed commits are skipped. Concurrent jobs write identical rows, which are later deduplicated.
        """
        workspace = self.work
        is_initial_build = not has_index(self.work)
        commits = commits.select(*BRANCH_KEY, "seq", "commit_id")
        if not is_initial_build:
            max_seqs = (
                self._rows(_HEADS, commits.select("repo"))
                .groupBy(*BRANCH_KEY)
                .agg(F.max("seq").alias("reached"))
            )
            commits = (
                lookup(commits, max_seqs, BRANCH_KEY)
                .where("reached IS NULL OR seq > reached")
                .drop("reached")
            )
        commits = stage(commits)
        changes = workspace.about(commits.select(*COMMIT_KEY))["file_changes"]
        change_log = indexing.packed_log(
            commits, bloom_prefilter(changes, commits, COMMIT_KEY)
        )
        if is_initial_build:
            existing = workspace.rows_in(TABLE, []).drop("era")
        else:
            existing = self._rows_of_paths(indexing.touched_paths(change_log))
            existing = stage(
                existing.where("to_seq IS NULL")
                if self.histories.links is None
                else existing
            )
        forks = (
            None if self.histories.links is None else self.histories.inherited(commits)
        )

        rows = workspace.conform(
            TABLE,
            workspace.under_lasting_names(
                indexing.build_index_rows(change_log, existing, forks)
            ),
        )
        heads = LAYOUTS[_HEADS].current(workspace.under_lasting_names(commits))
        if is_initial_build:
            version = workspace.output.version
            writes = [
                layout.write_from_staged(TABLE, rows, version),
                layout.rewrite(_HEADS, heads, version),
            ]
        else:
            writes = [
                layout.write_from_staged(TABLE, rows, rival_tables=["commits"]),
                layout.append(_HEADS, heads, rival_tables=["commits"]),
            ]
        workspace.save([*writes, *together_with])

    def _rows(self, table: str, keys: DataFrame) -> DataFrame:
        view = self.work.about(keys)
        return view.under_present_names(
            bloom_prefilter(view[table], keys, keys.columns)
        )

    def _rows_of_paths(self, paths: DataFrame) -> DataFrame:
        return self._rows(
            TABLE,
            paths.select("repo", parent_path("path").alias("parent_path"), "path"),
        )


def has_index(workspace: Workspace) -> bool:
    """Return whether an index exists and has not been invalidated by a history rewrite."""
    parts = workspace.output.parts(TABLE)
    return (
        bool(parts)
        and workspace.history_since(
            max(parts[0].last, workspace.output.bookmarked(_BOOKMARK) or 0)
        )
        is not None
    )


def open_reader(workspace: Workspace, repos: DataFrame) -> HistoryReader:
    """Return a reader for the given repos, first updating the index if one exists."""
    if not has_index(workspace):
        return HistoryReader(workspace.about(repos), repos)
    # Open the reader before updating so that it cannot resolve a ref to a commit newer than the index.
    reader = StoreIndex(workspace.about(repos))
    indexed_version = workspace.output.bookmarked(_BOOKMARK)
    if indexed_version is None or workspace.history_since(indexed_version) != []:
        StoreIndex(workspace).update()
    return reader


def _filter_by_validity_range(
    rows: DataFrame, min_seq: int | None, max_seq: int | None
) -> DataFrame:
    """Keep rows whose validity interval overlaps the range. Predicate pushdown lets head reads skip old versions."""
    return rows.where(
        (F.col("from_seq") <= F.lit(max_seq))
        & (F.isnull("to_seq") | (F.col("to_seq") > F.lit(min_seq)))
    )
