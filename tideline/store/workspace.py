"""A job's workspace: a read-only folder of input tables, overlaid with the data saved to an output folder."""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.operators import history
from tideline.operators.commits import NewCommits
from tideline.operators.joins import prefilter_wide_rows, bloom_prefilter, with_places
from tideline.operators.links import (
    BRANCH_KEY,
    Histories,
    detach_removed_branches,
    under_lasting_names,
    under_present_names,
    with_era,
)
from tideline.sources.filesystem import FileSystem, new_scratch_path
from tideline.sources.output import (
    OutputFolder,
    Part,
    Write,
    WriteConflict,
    empty_table,
    read_folders,
)
from tideline.sources.schemas import OPTIONAL_TABLES, SCHEMAS, stored_schema
from tideline.store.compaction import compact
from tideline.store.layout import KeyFilter, append

# Concurrent appends to any of these tables conflict if they affect the same branch.
_BRANCH_TABLES = ("commits", "branch_links", "branch_removals")
_HISTORY_TABLES = ("commits", "detached_commits")


class Workspace:
    """Table access for a job. `data_dir` holds one `<table>.parquet` per input table and is read-only.

    Jobs that share an `out_dir` see each other's commits. Without one, a job gets its own new folder under
    `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.output = OutputFolder(spark, out_dir or new_scratch_path(spark, "output"))
        self._wanted: KeyFilter | None = None

    def reopen(self) -> "Workspace":
        """Return a workspace on the latest snapshot of the same folders."""
        work = copy(self)
        work.output = self.output.reopen()
        return work

    def about(self, keys: DataFrame) -> "Workspace":
        """Return a read view whose tables may omit rows that do not match `keys` on their shared columns.

        Rows are pruned at scan time where the table layout allows. `keys` replaces any earlier key filter.
        """
        view = copy(self)
        view._wanted = KeyFilter(keys)
        return view

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table's current rows: the input rows plus those saved since."""
        return (
            self.histories().expanded()
            if table == "commits"
            else self._own_rows(table, SCHEMAS[table])
        )

    def _own_rows(self, table: str, schema: str) -> DataFrame:
        return self._filtered(
            union_by_name(
                *self._scans(table, schema) or [empty_table(self.spark, schema)]
            )
        )

    def _scans(self, table: str, schema: str) -> list[DataFrame]:
        is_required = table not in OPTIONAL_TABLES and not self._is_saved(table)
        input_path = (
            self._input_path(table) if is_required else self.unreplaced_input(table)
        )
        input_scans = (
            [self.spark.read.schema(schema).parquet(input_path)] if input_path else []
        )
        folders = (
            self._folders(self.output.parts(table)) if self._is_saved(table) else []
        )
        return (
            [*input_scans, read_folders(self.spark, folders, schema)]
            if folders
            else input_scans
        )

    def _folders(self, parts: Sequence[Part]) -> list[str]:
        if self._wanted is None:
            return [part.path for part in parts]
        return [
            folder
            for part in parts
            for folder in self._wanted.folders(self.spark, part)
        ]

    def _filtered(self, df: DataFrame) -> DataFrame:
        return df if self._wanted is None else self._wanted.filter(df)

    def rows_in(self, table: str, parts: Sequence[Part]) -> DataFrame:
        """Read the given saved parts of a table, with all stored columns."""
        return self._filtered(
            read_folders(self.spark, self._folders(parts), stored_schema(table))
        )

    def count_files(self, table: str) -> int:
        return sum(
            len(scan.inputFiles()) for scan in self._scans(table, SCHEMAS[table])
        )

    def unreplaced_input(self, table: str) -> str | None:
        """Return a table's input path, or None if it is missing or has been replaced by a saved part."""
        is_replaced = self._is_saved(table) and self.output.was_replaced(table)
        return (
            self._input_path(table)
            if not is_replaced and self._is_given(table)
            else None
        )

    def _input_path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _is_given(self, table: str) -> bool:
        return FileSystem(self.spark, self.data_dir).exists(self._input_path(table))

    def _is_saved(self, table: str) -> bool:
        return bool(self.output.parts(table))

    def has(self, table: str) -> bool:
        return self._is_saved(table) or self._is_given(table)

    def read(self, table: str, path: str | None) -> DataFrame:
        """Read a table from `path`, or from the workspace if `path` is None."""
        return (
            self[table]
            if path is None
            else self.spark.read.schema(SCHEMAS[table]).parquet(path)
        )

    def saved(self, table: str) -> DataFrame:
        """Read a table's rows from the output folder only."""
        return self.output.read(table, SCHEMAS[table])

    def added_commits(self) -> DataFrame:
        """Return the history rows that are not in the input folder."""
        if not self.output.was_replaced("commits"):
            return self.saved("commits")
        input_commits = Workspace(self.spark, self.data_dir)["commits"]
        return self.saved("commits").join(
            input_commits, ["repo", "branch", "seq", "commit_id"], "left_anti"
        )

    def histories(
        self, also_removed: DataFrame | None = None, own_rows: DataFrame | None = None
    ) -> Histories:
        """Return the current branch histories, optionally applying the extra `removal_markers` in `also_removed`.

        `own_rows` replaces the full history with a subset of its rows, such as the heads. It must include `era`.
        """
        links = self["branch_links"] if self.has("branch_links") else None
        detached = (
            self["detached_commits"]
            if own_rows is None and self.has("detached_commits")
            else None
        )
        commits = (
            self._own_rows("commits", stored_schema("commits"))
            if own_rows is None
            else own_rows
        )
        if also_removed is None and not self.has("branch_removals"):
            return Histories(commits.drop("era"), detached, links)
        return detach_removed_branches(
            Histories(commits, detached, links), self._removals(also_removed)
        )

    def history_since(self, version: int) -> list[Part] | None:
        """Return the history parts with rows saved after `version`, or None if history was fully rewritten since."""
        parts = [
            part
            for table in _HISTORY_TABLES
            for part in self.output.parts(table)
            if part.last > version
        ]
        return None if any(part.first == 0 for part in parts) else parts

    def stored_history(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read history from `parts` (default: all) by branch and `era`. `living` marks branches live at write time."""

        def read_table(table: str) -> DataFrame:
            if parts is None:
                return self._own_rows(table, stored_schema(table))
            return self.rows_in(table, [part for part in parts if part.table == table])

        dfs = (
            read_table(table).withColumn("living", F.lit(table == "commits"))
            for table in _HISTORY_TABLES
        )
        return union_by_name(*dfs).selectExpr(
            *BRANCH_KEY, "coalesce(era, 0) AS era", "seq", "commit_id", "living"
        )

    def under_present_names(self, df: DataFrame) -> DataFrame:
        return (
            under_present_names(df, self["branch_removals"])
            if self.has("branch_removals")
            else df.drop("era")
        )

    def under_lasting_names(self, df: DataFrame) -> DataFrame:
        if self.has("branch_removals"):
            return under_lasting_names(
                df, self.about(df.select("repo"))["branch_removals"]
            )
        return df.selectExpr("*", "0L AS era")

    def heads(self, keys: DataFrame) -> DataFrame:
        """Look up branch heads. Together with `live_files` and `held_hashes`, this implements `history.StoreState`."""
        return history.branch_heads(
            self.about(keys.select(*BRANCH_KEY)).histories(), keys
        )

    def live_files(self, keys: DataFrame) -> DataFrame:
        view = self.about(keys.select("repo", "path"))
        return history.live_shas(keys, view.histories(), view["file_changes"])

    def held_hashes(self, keys: DataFrame) -> DataFrame:
        return bloom_prefilter(
            self.about(keys.select("blob_sha"))["blobs"], keys, ["blob_sha"]
        ).select("blob_sha")

    def contents(self, keys: DataFrame) -> DataFrame:
        """Load blob contents without shuffling unrequested blobs. Implements `history.ContentLoader`."""
        view = self.about(keys.select("blob_sha"))
        if not (scans := view._scans("blobs", SCHEMAS["blobs"])):
            return self.rows_in("blobs", []).drop("size")
        return prefilter_wide_rows(
            view._filtered(union_by_name(*map(with_places, scans))), keys, ["blob_sha"]
        ).drop("size")

    def readable_commits(self) -> DataFrame:
        """Return all history reachable from a tag or commit id, including that of removed branches."""
        return self.histories().expanded(with_removed=True)

    def _removals(self, markers: DataFrame | None) -> DataFrame:
        return (
            self["branch_removals"]
            if markers is None
            else self["branch_removals"].unionByName(markers)
        )

    def removal_markers(self, branches: DataFrame) -> DataFrame:
        """Build the tombstone rows that remove live branches, given as repo, branch and `request_id`."""
        return self.conform(
            "branch_removals", with_era(branches, self["branch_removals"])
        )

    def branch_writes(
        self,
        commits: DataFrame | None = None,
        links: DataFrame | None = None,
        markers: DataFrame | None = None,
    ) -> list[Write]:
        """Build the writes that apply `removal_markers`, then add links and history rows. Publish them in one batch.

        The batch fails if another writer created, updated or removed any of these branches after the workspace opened.
        """
        if commits is not None:
            commits = self.conform("commits", commits)
            if markers is not None or self.has("branch_removals"):
                commits = with_era(commits, self._removals(markers))
        if links is not None:
            removals = self._removals(markers)
            links = self.conform(
                "branch_links",
                with_era(with_era(links, removals), removals, "source", "source_era"),
            )
        table_rows = zip(_BRANCH_TABLES, (commits, links, markers))
        return [
            append(table, df, BRANCH_KEY, _BRANCH_TABLES)
            for table, df in table_rows
            if df is not None
        ]

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """Align `df` to a table's schema, dropping extra columns and filling missing ones with null."""
        empty_df = empty_table(self.spark, SCHEMAS[table])
        return empty_df.unionByName(df, allowMissingColumns=True).selectExpr(
            *empty_df.columns
        )

    def append_new(self, table: str, df: DataFrame, keys: DataFrame) -> Write:
        """Append only rows that are not already saved. `keys` holds the unique key columns and must cover `df`."""
        parts = self.output.parts(table)

        def get_new_rows() -> DataFrame:
            existing = bloom_prefilter(
                self.about(keys).rows_in(table, parts), keys, keys.columns
            )
            return df.join(existing, keys.columns, "left_anti").select(*df.columns)

        return append(table, get_new_rows if parts else df, exclusive=keys.columns)

    def upload_steps(
        self,
        blobs: Callable[[], DataFrame] | None,
        file_changes: DataFrame,
        touched: DataFrame | None = None,
    ) -> list[list[Write]]:
        """Return the batches that must precede new history rows: blobs, then file changes.

        Readers start from history, so data left by an interrupted writer is invisible, and a restart does not
        duplicate it.
        """
        keys = (file_changes if touched is None else touched).select(
            "repo", "commit_id", "path"
        )
        changes = [self.append_new("file_changes", file_changes, keys)]
        return (
            [changes]
            if blobs is None
            else [[append("blobs", blobs, exclusive=["blob_sha"])], changes]
        )

    def commit_steps(
        self, new: NewCommits, together_with: Sequence[Write] = ()
    ) -> list[list[Write]]:
        """Return the batches that save commits. The last batch updates the branch heads.

        That batch fails if another writer has updated any of those branches since this workspace was opened.
        """
        uploads = self.upload_steps(new.blobs, new.file_changes, new.touched)
        return [*uploads, [*self.branch_writes(new.commits), *together_with]]

    def save(self, *batches: Sequence[Write]) -> None:
        """Publish batches that append to the store, then compact the accumulated parts."""
        self.output.publish(*batches)
        compact(self.output)

    def save_retrying(
        self, plan: Callable[["Workspace"], list[list[Write]]], max_attempts: int = 10
    ) -> "Workspace":
        """Publish the batches returned by `plan`. On a write conflict, replan from the latest snapshot and retry.

        Returns the workspace that reflects the saved data.
        """
        work = self
        for _ in range(max_attempts - 1):
            try:
                work.save(*plan(work))
                return work
            except WriteConflict:
                work = work.reopen()
        work.save(*plan(work))
        return work
