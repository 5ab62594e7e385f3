"""Table schemas. Timestamps are stored in UTC without a time zone."""

_COMMITS_SCHEMA = """
    repo string, branch string, seq bigint, commit_id string, parent_id string, message string,
    author_name string, author_email string, author_date timestamp_ntz,
    committer struct<name string, email string, date timestamp_ntz>, comment_count bigint,
    verification struct<verified boolean, reason string, signature string>"""

_HEADS_SCHEMA = "repo string, branch string, era bigint, seq bigint, commit_id string"

_REQUEST_FIELDS = (
    "request_id bigint, requested_at timestamp_ntz, kind string, repo string"
)

SCHEMAS = {
    "datasets": """
        dataset_id bigint, source_url string, repo string, branch string, data_dir string, file_prefix string,
        pointer_template string""",
    "catalog_polls": """
        poll_id bigint, dataset_id bigint, polled_at timestamp_ntz, landed_at timestamp_ntz, http_status int,
        body string, error string""",
    "downloads": """
        download_id bigint, url string, fetched_at timestamp_ntz, http_status int, content_type string,
        content string, error string""",
    "repos": "repo string, default_branch string, description string, created_at timestamp_ntz",
    "commits": _COMMITS_SCHEMA,
    "file_changes": "repo string, commit_id string, path string, mode string, blob_sha string, size bigint",
    "blobs": "blob_sha string, size bigint, content string",
    "repo_tags": "repo string, tag string, commit_id string",
    "read_requests": f"{_REQUEST_FIELDS}, ref string, path string",
    "write_requests": f"""
        {_REQUEST_FIELDS}, branch string, message string, author_name string, path string, content string, sha string,
        files array<struct<path string, content string, operation string>>""",
    "branch_requests": f"{_REQUEST_FIELDS}, branch string, base_branch string, issuer string, title string",
    "content_responses": """
        response_id bigint, fetched_at timestamp_ntz, repo string, ref string, path string, http_status int,
        body string""",
    "portal_answers": "url string, http_status int, location string, content_length bigint, body string",
    # These three tables supplement `commits` once jobs create or delete branches; see `tideline.operators.links`.
    "detached_commits": _COMMITS_SCHEMA,
    "branch_links": """
        repo string, branch string, era bigint, source string, source_era bigint, up_to bigint, commit_id string,
        removed boolean""",
    "branch_removals": "repo string, branch string, era bigint, request_id bigint",
    "proposals": """
        request_id bigint, requested_at timestamp_ntz, repo string, base_branch string, head_repo string,
        head_ref string, title string, commits_ahead bigint, paths_touched bigint""",
    # The outcome of each write or branch request; `source` identifies the request log, or is `merge`.
    "request_outcomes": """
        source string, request_id bigint, kind string, repo string, branch string, status string, seq bigint,
        commit_id string, parent_request_id bigint, upserts bigint, deletes bigint, path string, blob_sha string,
        size bigint, commits_ahead bigint, commits_behind bigint, paths_touched bigint""",
    "failed_polls": "dataset_id bigint, poll_id bigint, step string, status string, message string, detail string",
    "record_history": """
        dataset_id bigint, record_key string, column_name string, from_version bigint, value string, valid_from date,
        to_version bigint, valid_to date, ending string""",
    # Writer state; see `tideline.store.state`.
    "branch_heads": _HEADS_SCHEMA,
    "live_paths": "repo string, path string, branch string, era bigint, seq bigint, blob_sha string",
    "stored_hashes": "blob_sha string",
    # Read index; see `tideline.store.index`.
    "indexed_heads": _HEADS_SCHEMA,
    "store_index": """
        repo string, parent_path string, path string, branch string, era bigint, type string, from_seq bigint,
        to_seq bigint, commit_id string, blob_sha string, size bigint""",
}

# These tables are read as empty when missing from the input directory.
OPTIONAL_TABLES = frozenset(
    """repo_tags detached_commits branch_links branch_removals request_outcomes failed_polls branch_heads live_paths
    stored_hashes indexed_heads store_index""".split()
)

# The column used as the arrival timestamp for each log table.
ARRIVAL_COLUMNS = {
    "catalog_polls": "landed_at",
    "downloads": "fetched_at",
    "commits": "author_date",
    "write_requests": "requested_at",
    "content_responses": "fetched_at",
}


def stored_schema(table: str) -> str:
    """Return a table's full on-disk schema. Rows in `commits` also carry an `era` once a branch name is reused."""
    return SCHEMAS[table] + (", era bigint" if table == "commits" else "")
