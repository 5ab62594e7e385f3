"""Invariant checks for persisted stores."""

from collections import Counter

from tests.tables import read_rows, sha
from tideline.store.workspace import Workspace

STORE_TABLES = ("blobs", "file_changes", "commits", "branch_links")


def count_saved_rows(spark, input_dir: str, output_dir: str) -> dict[str, int]:
    workspace = Workspace(spark, input_dir, output_dir)
    return {table: workspace.saved(table).count() for table in STORE_TABLES}


def assert_valid_appended_commits(spark, input_dir: str, output_dir: str) -> None:
    """Assert that each new commit has the preceding commit as its parent and is fully stored without duplicates."""
    workspace = Workspace(spark, input_dir, output_dir)
    existing_ids = {row["commit_id"] for row in read_rows(input_dir, "commits")}
    commits = workspace["commits"].collect()
    commits_by_key = {(row.repo, row.branch, row.seq): row for row in commits}
    assert len(commits_by_key) == len(commits)
    new_commits = [row for row in commits if row.commit_id not in existing_ids]
    for row in new_commits:
        assert (
            row.parent_id == commits_by_key[row.repo, row.branch, row.seq - 1].commit_id
        )
        assert None not in (row.message, row.author_date)

    changes = workspace.saved("file_changes").collect()
    assert max(Counter(row[:3] for row in changes).values(), default=1) == 1
    delete_only_requests = workspace["request_outcomes"].where("upserts = 0").collect()
    assert {row.commit_id for row in new_commits} <= {
        row.commit_id for row in changes + delete_only_requests
    }
    assert all(row.mode == "100644" for row in changes)

    blob_counts = Counter(
        row.blob_sha for row in workspace["blobs"].select("blob_sha").collect()
    )
    assert all(blob_counts[row.blob_sha] == 1 for row in changes if row.blob_sha)
    assert all(
        row[:2] == (sha(row.content), len(row.content.encode()))
        for row in workspace.saved("blobs").collect()
    )
