"""DuckDB SQL reference queries for the expected results of the write jobs."""

from tideline.plans.reads_sql import HEADS, LIVE_FILES

_RANK = (
    "row_number() OVER (PARTITION BY repo, branch ORDER BY requested_at, request_id)"
)

_COMMIT_REQUESTS = f"""
SELECT *, CASE WHEN coalesce(len(files), 0) = 0 THEN 'invalid'
               WHEN len([f FOR f IN files IF coalesce(f.path, '') = ''
                         OR (f.content IS NULL AND f.operation IS DISTINCT FROM 'delete')]) > 0 THEN 'invalid'
               WHEN head_seq IS NULL THEN 'not_found'
               ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM write_requests WHERE kind = 'commit') LEFT JOIN ({HEADS}) USING (repo, branch)"""

EDITS = f"""
SELECT request_id, requested_at, repo, branch, entry.path AS path,
       CASE WHEN entry.operation IS DISTINCT FROM 'delete' THEN entry.content END AS content
FROM (SELECT *, unnest(files) AS entry, generate_subscripts(files, 1) AS place
       FROM ({_COMMIT_REQUESTS}) WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY request_id, entry.path ORDER BY place DESC) = 1"""

COMMIT_FILES = f"""
WITH requests AS ({_COMMIT_REQUESTS}),
counted AS (
    SELECT request_id, count(content) AS upserts, count(*) - count(content) AS deletes
    FROM ({EDITS}) GROUP BY request_id
), made AS (
    SELECT request_id, head_seq + {_RANK} AS seq,
           lag(request_id) OVER (PARTITION BY repo, branch ORDER BY requested_at, request_id) AS parent_request_id,
           sha256('request' || json_object('repo', repo, 'request_id', request_id)) AS commit_id
    FROM requests WHERE status = 'ok'
)
SELECT request_id, status, seq, parent_request_id, upserts, deletes, commit_id
FROM requests LEFT JOIN made USING (request_id) LEFT JOIN counted USING (request_id)"""

APPLY_CHANGES = f"""
WITH edits AS (
    SELECT * FROM ({EDITS})
    QUALIFY row_number() OVER (PARTITION BY repo, branch, path ORDER BY requested_at DESC, request_id DESC) = 1
), files AS (
    SELECT repo, branch, path, blob_sha AS old_sha,
           CASE WHEN request_id IS NULL THEN blob_sha ELSE sha256(content) END AS new_sha,
           CASE WHEN request_id IS NULL THEN size ELSE strlen(content) END AS new_size
    FROM (SELECT * FROM ({LIVE_FILES}) SEMI JOIN edits USING (repo, branch)) FULL JOIN edits USING (repo, branch, path)
)
SELECT repo, branch, path, new_sha AS blob_sha, new_size AS size,
       CASE WHEN old_sha IS NULL THEN 'added' WHEN old_sha = new_sha THEN 'kept' ELSE 'replaced' END AS effect
FROM files WHERE new_sha IS NOT NULL"""

WRITE_COMMITS = f"""
WITH moved AS (
    SELECT repo, branch, head_seq AS old_seq, count(*) AS new_commits
    FROM ({_COMMIT_REQUESTS}) WHERE status = 'ok' GROUP BY ALL
)
SELECT repo, branch, new_commits, old_seq + new_commits AS head_seq, count(path) AS live_files,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS live_bytes, CAST(0 AS BIGINT) AS missing_contents
FROM moved LEFT JOIN ({APPLY_CHANGES}) USING (repo, branch) GROUP BY repo, branch, new_commits, old_seq"""

BUILD_BLOBS = """
WITH uploads AS (
    SELECT sha256(entry.content) AS blob_sha, strlen(entry.content) AS size, count(*) AS uses
    FROM (SELECT unnest(files) AS entry FROM (SELECT DISTINCT * FROM write_requests WHERE kind = 'commit'))
    WHERE entry.content IS NOT NULL AND entry.operation IS DISTINCT FROM 'delete' GROUP BY ALL
)
SELECT *, blob_sha IN (SELECT blob_sha FROM blobs) AS already_stored FROM uploads"""


def _build_single_file_results_sql(kind: str) -> str:
    return f"""
    WITH alone AS (
        SELECT r.*, head_seq,
               CASE WHEN coalesce(path, '') = '' OR (kind <> 'delete' AND content IS NULL) THEN 'invalid'
                    WHEN head_seq IS NULL THEN 'not_found'
                    WHEN kind = 'create' THEN CASE WHEN blob_sha IS NULL THEN 'ok' ELSE 'already_exists' END
                    WHEN blob_sha IS NULL THEN 'not_found'
                    WHEN sha = blob_sha THEN 'ok'
                    ELSE 'conflict' END AS verdict
        FROM (SELECT DISTINCT * FROM write_requests WHERE kind = '{kind}') r
        LEFT JOIN ({HEADS}) USING (repo, branch) LEFT JOIN ({LIVE_FILES}) USING (repo, branch, path)
    ), winners AS (
        SELECT * FROM alone WHERE verdict = 'ok'
        QUALIFY row_number() OVER (PARTITION BY repo, branch, path ORDER BY requested_at, request_id) = 1
    ), made AS (
        SELECT request_id, sha256(content) AS blob_sha, strlen(content) AS size, head_seq + {_RANK} AS seq,
               path || ' has been {kind}d successfully.' AS result
        FROM winners
    )
    SELECT request_id, CASE WHEN verdict = 'ok' AND seq IS NULL THEN 'conflict' ELSE verdict END AS status,
           blob_sha, size, seq, result
    FROM alone LEFT JOIN made USING (request_id)"""


CREATE_FILES = _build_single_file_results_sql("create")
UPDATE_FILES = _build_single_file_results_sql("update")
DELETE_FILES = f"SELECT request_id, status, seq, result FROM ({_build_single_file_results_sql('delete')})"
