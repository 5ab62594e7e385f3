"""Helpers to generate stores too large for `StoreBuilder` and to write flattened copies of stores modified by jobs."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.tables import at, sha
from tideline.store.workspace import Workspace


def build_multi_repo_store(
    num_repos: int, commits_each: int = 20
) -> dict[str, list[dict]]:
    """Build repos `town/0`, `town/1`, etc., whose nth commit on main writes `set1/n.csv`. Row order is randomized."""
    tables = {"repos": [], "commits": [], "file_changes": [], "blobs": []}
    for repo in (f"town/{i}" for i in range(num_repos)):
        tables["repos"].append(
            {"repo": repo, "default_branch": "main", "created_at": at(0)}
        )
        for seq in range(1, commits_each + 1):
            content = f"{repo} {seq}"
            commit = {"repo": repo, "commit_id": sha(f"commit {content}")}
            blob = {"blob_sha": sha(content), "size": 1}
            tables["commits"].append(
                {
                    **commit,
                    "branch": "main",
                    "seq": seq,
                    "message": "",
                    "author_date": at(0),
                }
            )
            tables["file_changes"].append(
                {**commit, **blob, "path": f"set1/{seq}.csv", "mode": "100644"}
            )
            tables["blobs"].append({**blob, "content": content})
    for rows in tables.values():
        Random(0).shuffle(rows)
    return tables


def write_flattened_store(workspace: Workspace, target_dir: Path) -> str:
    """Copy the store and requests to a new input directory, materializing full branch histories for SQL queries."""
    shutil.copytree(workspace.data_dir, target_dir, copy_function=shutil.copyfile)
    for table in ("commits", "file_changes", "blobs"):
        pq.write_table(workspace[table].toArrow(), target_dir / f"{table}.parquet")
    return str(target_dir)
