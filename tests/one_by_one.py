"""Naive Python reference implementations, used to verify job logic that cannot be expressed in SQL."""

import base64
import binascii
import json
from collections import defaultdict

from tests.tables import read_rows, sha


class SerialStore:
    """In-memory store that applies requests sequentially. New commits use the request id as their commit id."""

    def __init__(self, data_dir: str):
        self.defaults = {
            row["repo"]: row["default_branch"] for row in read_rows(data_dir, "repos")
        }
        self.changes = defaultdict(dict)
        for row in read_rows(data_dir, "file_changes"):
            self.changes[row["repo"], row["commit_id"]][row["path"]] = row["blob_sha"]
        self.branches = {}
        for row in sorted(read_rows(data_dir, "commits"), key=lambda row: row["seq"]):
            self.branches.setdefault((row["repo"], row["branch"]), []).append(
                (row["seq"], row["commit_id"])
            )
        self.stored = {
            key: [commit_id for _, commit_id in rows]
            for key, rows in self.branches.items()
        }

    def files(self, repo: str, branch: str) -> dict[str, str]:
        sha_by_path = {}
        for _, commit_id in self.branches[repo, branch]:
            sha_by_path.update(self.changes[repo, commit_id])
        return {
            path: blob_sha
            for path, blob_sha in sha_by_path.items()
            if blob_sha is not None
        }

    def all_files(self) -> list[tuple]:
        return [
            (*key, *file) for key in self.branches for file in self.files(*key).items()
        ]

    def write(self, request: dict) -> tuple[str, int | None]:
        kind = request["kind"]
        branch_key = (request["repo"], request["branch"])
        entries = (
            request["files"] if kind == "commit" else [{**request, "operation": kind}]
        )
        if not entries or any(
            not e
            or not e["path"]
            or (e["content"] is None and e["operation"] != "delete")
            for e in entries
        ):
            return "invalid", None
        if branch_key not in self.branches:
            return "not_found", None
        current_sha = self.files(*branch_key).get(request["path"])
        if kind == "create" and current_sha is not None:
            return "already_exists", None
        if kind in ("update", "delete") and (
            current_sha is None or current_sha != request["sha"]
        ):
            return "not_found" if current_sha is None else "conflict", None
        file_changes = {
            e["path"]: None if e["operation"] == "delete" else sha(e["content"])
            for e in entries
        }
        self.changes[request["repo"], request["request_id"]] = file_changes
        self.branches[branch_key].append(
            (self.branches[branch_key][-1][0] + 1, request["request_id"])
        )
        return "ok", self.branches[branch_key][-1][0]

    def create(self, request: dict) -> tuple[str, int | None]:
        branch_key = (request["repo"], request["branch"])
        base_key = (request["repo"], request["base_branch"])
        if not request["branch"]:
            return "invalid", None
        if base_key not in self.branches:
            return "not_found", None
        if branch_key in self.branches:
            return "already_exists", None
        self.branches[branch_key] = list(self.branches[base_key])
        return "ok", self.branches[branch_key][-1][0]

    def delete(self, request: dict) -> str:
        if (request["repo"], request["branch"]) not in self.branches:
            return "not_found"
        if request["branch"] == self.defaults.get(request["repo"]):
            return "invalid"
        del self.branches[request["repo"], request["branch"]]
        return "ok"

    def pull(self, request: dict) -> tuple[str, int | None]:
        head_repo = _get_head_repo(request)
        head = self.branches.get((head_repo, request["branch"]))
        base = self.branches.get((request["repo"], "main"))
        if head is None or base is None:
            return "not_found", None
        commits_ahead = len(
            {commit_id for _, commit_id in head} - {commit_id for _, commit_id in base}
        )
        return "ok" if commits_ahead else "no_changes", commits_ahead

    def merge(self, request: dict) -> tuple:
        """Try to fast-forward main. Return (status, commits merged, paths touched, commits behind, head id, seq)."""
        head_repo = _get_head_repo(request)
        head = self.branches.get((head_repo, request["branch"]))
        main = self.branches.get((request["repo"], "main"))
        if head is None or main is None:
            return "not_found", *[None] * 5
        proposed_ids = self.stored[head_repo, request["branch"]]
        main_ids = {commit_id for _, commit_id in main}
        merged_ids, commits_behind = [], None
        if proposed_ids[-1] in main_ids:
            status = "no_changes"
        elif main_ids.isdisjoint(proposed_ids):
            status = "unrelated"
        elif main[-1][1] not in proposed_ids:
            status = "behind"
            commits_behind = len(main_ids - set(proposed_ids))
        else:
            status, merged_ids = (
                "merged",
                proposed_ids[
                    len(proposed_ids) - proposed_ids[::-1].index(main[-1][1]) :
                ],
            )
        for commit_id in merged_ids:
            main.append((main[-1][0] + 1, commit_id))
        paths = {
            path
            for commit_id in merged_ids
            for path in self.changes[head_repo, commit_id]
        }
        return status, len(merged_ids), len(paths), commits_behind, *main[-1][::-1]

    def replay(self, requests: list[dict]) -> list[tuple]:
        """Apply requests in time order. Return (source, request id, kind, status, head seq, commits ahead) rows."""
        rows = []
        for request in sorted(
            requests, key=lambda r: (r["requested_at"], r["source"], r["request_id"])
        ):
            seq = commits_ahead = None
            match request["source"], request["kind"]:
                case "write", "create" | "update" | "delete" | "commit":
                    status, seq = self.write(request)
                case "branch", "create":
                    status, seq = self.create(request)
                case "branch", "delete":
                    status = self.delete(request)
                case "branch", "pull":
                    status, commits_ahead = self.pull(request)
                case _:
                    continue
            rows.append(
                (
                    request["source"],
                    request["request_id"],
                    request["kind"],
                    status,
                    seq,
                    commits_ahead,
                )
            )
        return rows


def _get_head_repo(request: dict) -> str | None:
    _, slash, name = request["repo"].partition("/")
    return (
        f"{request['issuer']}/{name}"
        if slash and request["issuer"] is not None
        else None
    )


def read_distinct_requests(data_dir: str, source: str) -> list[dict]:
    return list(
        {
            row["request_id"]: {**row, "source": source}
            for row in read_rows(data_dir, f"{source}_requests")
        }.values()
    )


def decode_response(response: dict) -> tuple[str, str | None, str | None]:
    """Return the status, SHA and decoded text of a logged file content response."""
    try:
        body = json.loads(response["body"])
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict) or response["http_status"] is None:
        return "error", None, None
    if not 200 <= response["http_status"] <= 299:
        return "absent" if body.get("message") == "Not Found" else "error", None, None
    if not isinstance(body.get("content"), str):
        return "error", None, None
    try:
        text = base64.b64decode(
            body["content"].replace("\r", "").replace("\n", ""), validate=True
        ).decode(errors="replace")
    except binascii.Error:
        text = None
    return "exists", body.get("sha"), text
