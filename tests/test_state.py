"""Test that persisted branch heads and live paths match the commit history, and that a batch reads only its own keys."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.costs import measured
from tests.rows import dataset, make_download, make_resource, make_poll, make_request
from tests.stores import build_multi_repo_store
from tests.tables import (
    StoreBuilder,
    assert_same_rows,
    make_catalog_json,
    sha,
    write_rows,
    write_tables,
)
from tideline.operators.history import FILE_KEY
from tideline.plans import branches, maintenance, writes
from tideline.sources.output import OutputFolder
from tideline.sources.staging import stage
from tideline.store import compaction, layout
from tideline.store.state import TrackedWorkspace
from tideline.store.workspace import Workspace
from tideline.streaming import store
from tideline.streaming.inbox import Inbox

RELEASE_PATH_TEMPLATE = "set1/parks_2020_11_%02d.csv"


class PortalSimulator:
    """Simulate polls arriving one at a time for a single dataset synced to `town/0`."""

    def __init__(self, spark, base_dir: Path, **tables: list[dict]):
        downloads = [
            make_download(day, f"{day}.csv", f"day {day}") for day in range(1, 5)
        ]
        self.tables = write_tables(
            base_dir,
            **tables,
            datasets=[dataset(1, repo="town/0")],
            downloads=downloads,
        )
        self.spark = spark
        self.out = str(base_dir / "out")
        self._inbox = base_dir / "inbox"
        self._polls = 0

    def announce(self, day: int):
        self._polls += 1
        row = make_poll(
            self._polls,
            1,
            make_catalog_json(make_resource(f"{day}.csv", f"2020-11-{day:02d}")),
        )
        write_rows(
            self._inbox / "catalog_polls" / f"{self._polls}.parquet",
            "catalog_polls",
            [row],
        )
        return self.sync()

    def sync(self):
        return store.sync_stream(
            self.spark, self.tables, self.out, Inbox(str(self._inbox))
        )


def test_single_poll_batch_read_cost_does_not_scale_with_store_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 2**20)
    costs = []
    for repo_count in (1000, 10_000):
        portal = PortalSimulator(
            spark,
            tmp_path / str(repo_count),
            **build_multi_repo_store(repo_count, commits_each=8),
        )
        portal.announce(1)
        with measured(spark) as cost:
            files_df = portal.announce(2)
        assert_same_rows(
            files_df.select("path", "commit_count"),
            [(RELEASE_PATH_TEMPLATE % 1, 1), (RELEASE_PATH_TEMPLATE % 2, 1)],
        )
        costs.append(cost)
    small_store_cost, large_store_cost = costs
    assert large_store_cost.bytes_read < 1.5 * small_store_cost.bytes_read
    assert large_store_cost.rows_read < 80_000 / 10


def test_stream_sees_commits_from_other_jobs_between_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "MANY_PARTS", 3)
    monkeypatch.setattr(compaction, "TIER_RATIO", 0)
    files = [
        {"path": RELEASE_PATH_TEMPLATE % 1, "operation": "delete"},
        {"path": RELEASE_PATH_TEMPLATE % 2, "content": "day 3"},
    ]
    edit_request = make_request(1, "commit", "main", repo="town/0", files=files)
    portal = PortalSimulator(
        spark, tmp_path, **build_multi_repo_store(2), write_requests=[edit_request]
    )
    portal.announce(1)
    untracked = Workspace(spark, portal.tables, portal.out)
    writes.commit_requests(untracked, untracked["write_requests"])
    for day in (2, 1, 3):
        committed_df = portal.announce(day)

    assert_same_rows(
        committed_df.select("path", "commit_count"),
        [(RELEASE_PATH_TEMPLATE % 1, 2), (RELEASE_PATH_TEMPLATE % 3, 1)],
    )
    workspace = untracked.reopen()
    assert sorted(row.seq for row in workspace.saved("commits").collect()) == [
        21,
        22,
        23,
        24,
    ]
    assert workspace["blobs"].where(f"blob_sha = '{sha('day 3')}'").count() == 1


@pytest.mark.parametrize("batches_saved", [1, 3])
def test_crash_between_state_write_and_commit_loses_no_data(
    spark, tmp_path, monkeypatch, batches_saved
):
    portal = PortalSimulator(spark, tmp_path, **build_multi_repo_store(2))
    original_reveal = OutputFolder._reveal

    def reveal_or_crash(output, *args):
        if output.version == batches_saved:
            raise OSError("simulated crash")
        original_reveal(output, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(OutputFolder, "_reveal", reveal_or_crash)
        portal.announce(1)
    assert_same_rows(
        portal.sync(),
        [("town/0", "main", RELEASE_PATH_TEMPLATE % 1, 1, True, sha("day 1"))],
    )
    assert Workspace(spark, portal.tables, portal.out).saved("blobs").count() == 2


def test_state_matches_history_after_branch_changes_and_garbage_collection(
    spark, tables, out, small_buckets
):
    def assert_state_matches_history() -> None:
        tracked = TrackedWorkspace(spark, tables, out)
        untracked = Workspace(spark, tables, out)
        branches_df = untracked.histories().tips().select("repo", "branch").distinct()
        keys_df = stage(
            branches_df.join(
                untracked["file_changes"].select("repo", "path").distinct(), "repo"
            )
        )
        assert_same_rows(tracked.heads(keys_df), untracked.heads(keys_df))
        assert_same_rows(
            *(
                keys_df.join(workspace.live_files(keys_df), FILE_KEY).dropna()
                for workspace in (tracked, untracked)
            )
        )
        assert_same_rows(
            tracked.held_hashes(untracked["blobs"]).distinct(),
            untracked["blobs"].select("blob_sha"),
        )

    def commit_shard(shard: int) -> None:
        workspace = TrackedWorkspace(spark, tables, out, keep_state=True)
        writes.commit_requests(
            workspace,
            workspace["write_requests"].where(
                f"kind = 'commit' AND request_id % 3 = {shard}"
            ),
        )

    commit_shard(0)
    branches.create_branches(spark, tables, out)
    branches.delete_branches(spark, tables, out)
    commit_shard(1)
    branches.merge_proposals(spark, tables, out)
    assert_state_matches_history()
    maintenance.collect_garbage(spark, tables, out)
    gc_version = OutputFolder(spark, out).version
    commit_shard(2)
    assert OutputFolder(spark, out).parts("live_paths")[0].last == gc_version
    assert_state_matches_history()


def test_recreated_branch_does_not_inherit_deleted_branch_files(spark, tmp_path, out):
    builder = StoreBuilder()
    builder.commit("town/site", "main", {"kept": "1"})
    builder.branch("town/site", "draft", "main")
    tables = write_tables(
        tmp_path,
        **builder.tables(),
        branch_requests=[
            make_request(1, "delete", "draft"),
            make_request(2, "create", "draft", base_branch="main"),
        ],
        write_requests=[
            make_request(1, "commit", "draft", files=[{"path": "old", "content": "2"}]),
            make_request(2, "create", "draft", path="old", content="3"),
            make_request(3, "create", "draft", path="kept", content="3"),
        ],
    )
    store.stream_commit_files(spark, tables, out)
    branches.delete_branches(spark, tables, out)
    branches.create_branches(spark, tables, out)
    report_df = writes.create_files(spark, tables, out)
    assert_same_rows(
        report_df.select("status", "seq"), [("ok", 2), ("already_exists", None)]
    )
