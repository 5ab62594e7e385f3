"""State tables for the lookups that writers need: branch heads, live paths and stored hashes.

History is append-only and may be unsorted in the input folder, so checking whether one file is live takes a full
scan. The state has one row per branch and per path, bucketed by key, so a batch reads only the buckets for its keys.

The state is bootstrapped once from the whole store. After that, a writer saves the state for its commits in the same
batch that updates their branches, and merges in what other jobs have saved since the state's bookmark. When garbage
collection rewrites history, the state is invalidated and rebuilt.
"""

from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import history
from tideline.operators.commits import NewCommits
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import skew_join, bloom_prefilter
from tideline.operators.ordered import last_per_key
from tideline.sources.output import Part, Write
from tideline.sources.staging import stage, stage_with_count
from tideline.store import layout
from tideline.store.layout import LAYOUTS
from tideline.store.workspace import Workspace

_BOOKMARK_TABLE = "state_bookmark"


class TrackedWorkspace(Workspace):
    """A workspace that serves lookups from the state tables and keeps them up to date, if the output folder has them.

    With `keep_state`, the next save also builds the state if it is missing. Lookup results are the same either way.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        keep_state: bool = False,
    ):
        super().__init__(spark, data_dir, out_dir)
        self._keep_state = keep_state
        self._folded: tuple[list[Part], dict[str, DataFrame]] = [], {}
        self._folding = Lock()

    def reopen(self) -> "TrackedWorkspace":
        work = super().reopen()
        work._folded = [], {}
        return work

    def heads(self, keys: DataFrame) -> DataFrame:
        if self._since_bookmark() is None:
            return super().heads(keys)
        view = self.about(keys.select(*BRANCH_KEY))
        return history.branch_heads(
            view.histories(own_rows=self._state(view, "branch_heads")), keys
        )

    def live_files(self, keys: DataFrame) -> DataFrame:
        if self._since_bookmark() is None:
            return super().live_files(keys)
        view = self.about(keys.select("repo", "path"))
        paths = view.under_present_names(
            bloom_prefilter(self._state(view, "live_paths"), keys, ["repo", "path"])
        )
        if not self.has("branch_links"):
            return last_per_key(paths, FILE_KEY, ["seq"]).selectExpr(
                *FILE_KEY, "blob_sha AS live_sha"
            )

        layers = view.histories(own_rows=view["branch_heads"]).with_layers(
            keys.select(*FILE_KEY).distinct()
        )
        versions = skew_join(
            layers,
            paths.withColumnRenamed("branch", "source"),
            ["repo", "source", "path"],
        )
        # If the source branch changed a file after the fork, the inherited version is only available from history.
        changed_after_fork = F.col("seq") > F.col("up_to")
        nearest, changed_count = stage_with_count(
            last_per_key(versions, FILE_KEY, ["up_to", "seq"]), changed_after_fork
        )
        resolved = nearest.where(~changed_after_fork).selectExpr(
            *FILE_KEY, "blob_sha AS live_sha"
        )
        return (
            resolved.unionByName(super().live_files(nearest.where(changed_after_fork)))
            if changed_count
            else resolved
        )

    def held_hashes(self, keys: DataFrame) -> DataFrame:
        if self._since_bookmark() is None:
            return super().held_hashes(keys)
        view = self.about(keys.select("blob_sha"))
        snapshot_version = self.output.parts("stored_hashes")[0].last
        new_blobs = view.rows_in(
            "blobs",
            [
                part
                for part in self.output.parts("blobs")
                if part.last > snapshot_version
            ],
        )
        return bloom_prefilter(
            view["stored_hashes"].union(new_blobs.select("blob_sha")),
            keys,
            ["blob_sha"],
        )

    def commit_steps(
        self, new: NewCommits, together_with: Sequence[Write] = ()
    ) -> list[list[Write]]:
        """Return the commit batches, preceded by one that refreshes the state. `new` must include all its changes."""
        new_parts = self._since_bookmark()
        if new_parts is None and not self._keep_state:
            return super().commit_steps(new, together_with)
        if new_parts is None:
            versions = _build_versions(self.stored_history(), self["file_changes"])
            snapshot = {
                table: LAYOUTS[table].current(df) for table, df in versions.items()
            }
            snapshot["stored_hashes"] = self["blobs"].select("blob_sha")
            state_writes = [
                layout.rewrite(table, df, self.output.version)
                for table, df in snapshot.items()
            ]
        else:
            state_writes = _build_upserts(self._unseen_rows())
        bookmark = [] if new_parts == [] else [self.output.bookmark(_BOOKMARK_TABLE)]
        delta = _build_versions(
            self.under_lasting_names(new.commits).withColumn("living", F.lit(True)),
            new.file_changes,
        )
        return [
            [*state_writes, *bookmark],
            *super().commit_steps(new, [*together_with, *_build_upserts(delta)]),
        ]

    def _since_bookmark(self) -> list[Part] | None:
        """Return the history parts newer than the state's bookmark, or None if there is no valid state."""
        bookmark_version = self.output.bookmarked(_BOOKMARK_TABLE)
        return (
            None if bookmark_version is None else self.history_since(bookmark_version)
        )

    def _unseen_rows(self) -> dict[str, DataFrame]:
        """Return the state rows for commits that were saved without updating the state."""
        tracked = {
            part.last for part in self.output.parts("branch_heads") if not part.merged
        }
        pending = [
            part
            for part in self._since_bookmark()
            if part.merged or part.last not in tracked
        ]
        with self._folding:
            if pending and pending != self._folded[0]:
                commits = self.stored_history(pending)
                changes = bloom_prefilter(
                    self.about(commits.select(*COMMIT_KEY))["file_changes"],
                    commits,
                    COMMIT_KEY,
                )
                self._folded = pending, {
                    table: stage(df)
                    for table, df in _build_versions(commits, changes).items()
                }
            return self._folded[1] if pending else {}

    def _state(self, view: Workspace, table: str) -> DataFrame:
        pending = self._unseen_rows()
        return view[table].unionByName(pending[table]) if pending else view[table]


def _build_versions(commits: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Build every branch head and path version, including deletions, from history rows with `era` and `living`."""
    return {
        "branch_heads": commits.where("living").select(
            *BRANCH_KEY, "era", "seq", "commit_id"
        ),
        "live_paths": history.change_log(commits, changes, "era"),
    }


def _build_upserts(versions: dict[str, DataFrame]) -> list[Write]:
    """Build the state upserts. They conflict with a concurrent history rewrite, which assigns branches new eras."""
    latest = {
        table: partial(LAYOUTS[table].current, df) for table, df in versions.items()
    }
    return [
        layout.append(table, get_rows, rival_tables=["commits"])
        for table, get_rows in latest.items()
    ]
