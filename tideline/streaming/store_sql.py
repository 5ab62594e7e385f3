"""DuckDB reference queries for the final results of the store streams."""

from tideline.plans.reads_sql import LIVE_FILES
from tideline.plans.writes_sql import COMMIT_FILES

BRANCH_FILES = f"""
SELECT repo, path, blob_sha, size, seq, commit_id FROM ({LIVE_FILES}) JOIN repos USING (repo) WHERE branch = default_branch"""

# `seq` matches the streaming result only when requests arrive in submission order, as they do in a replay.
COMMITTED_REQUESTS = f"""
SELECT request_id, status, upserts, deletes, CAST(status = 'ok' AS BIGINT) AS commit_count, seq FROM ({COMMIT_FILES})"""
