"""Helpers for writing small input tables and comparing results."""

import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.sources.schemas import SCHEMAS

INPUT_TABLES = (
    "datasets",
    "catalog_polls",
    "downloads",
    "repos",
    "commits",
    "file_changes",
    "blobs",
    "repo_tags",
    "read_requests",
    "write_requests",
    "branch_requests",
    "content_responses",
)


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def at(minutes: float) -> datetime:
    return datetime(2025, 4, 1) + timedelta(minutes=minutes)


def make_catalog_json(*resources: dict | None) -> str:
    return json.dumps(
        {"success": True, "result": {"title": "Parks", "resources": resources}}
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write a table's rows to one Parquet file. Missing columns are null. Requires an active Spark session."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_query(data_dir, sql)[1]


def run_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 9 decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr)[:5] for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"\nunexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_query(data_dir, sql)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


class StoreBuilder:
    """Builds the rows of a valid store, one commit at a time."""

    def __init__(self) -> None:
        self.repos: list[dict] = []
        self.commits: list[dict] = []
        self.file_changes: list[dict] = []
        self.repo_tags: list[dict] = []
        self.contents: set[str] = set()

    def repo(self, name: str, default_branch: str = "main") -> None:
        self.repos.append(
            {"repo": name, "default_branch": default_branch, "created_at": at(0)}
        )

    def history(self, repo: str, branch: str) -> list[dict]:
        return [
            row
            for row in self.commits
            if (row["repo"], row["branch"]) == (repo, branch)
        ]

    def commit(
        self, repo: str, branch: str, files: dict[str, str | None], **overrides
    ) -> str:
        """Append a commit and return its id. `files` maps each path to its content, or to None to delete it."""
        head = (self.history(repo, branch) or [{"seq": 0, "commit_id": None}])[-1]
        commit_id = f"c{len(self.commits)}"
        commit_key = {
            "repo": repo,
            "branch": branch,
            "seq": head["seq"] + 1,
            "commit_id": commit_id,
        }
        self.commits.append(
            {
                **commit_key,
                "parent_id": head["commit_id"],
                "message": "edit",
                "author_date": at(0),
                **overrides,
            }
        )
        for path, content in files.items():
            change = {
                "repo": repo,
                "commit_id": commit_id,
                "path": path,
                "mode": "100644",
            }
            if content is not None:
                change.update(blob_sha=sha(content), size=len(content.encode()))
                self.contents.add(content)
            self.file_changes.append(change)
        return commit_id

    def branch(
        self, repo: str, branch: str, base_branch: str, base_repo: str | None = None
    ) -> None:
        """Create a branch by copying the history of `base_branch`. Pass `base_repo` to fork from another repo."""
        base_commits = self.history(base_repo or repo, base_branch)
        self.commits += [
            {**row, "repo": repo, "branch": branch} for row in base_commits
        ]
        copied_keys = {(base_repo, row["commit_id"]) for row in base_commits}
        self.file_changes += [
            {**row, "repo": repo}
            for row in self.file_changes
            if (row["repo"], row["commit_id"]) in copied_keys
        ]

    def tag(self, repo: str, tag: str, commit_id: str) -> None:
        self.repo_tags.append({"repo": repo, "tag": tag, "commit_id": commit_id})

    def tables(self) -> dict[str, list[dict]]:
        blobs = [
            {"blob_sha": sha(text), "size": len(text.encode()), "content": text}
            for text in sorted(self.contents)
        ]
        return {
            "repos": self.repos,
            "commits": self.commits,
            "file_changes": self.file_changes,
            "repo_tags": self.repo_tags,
            "blobs": blobs,
        }
