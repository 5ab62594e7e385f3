"""DuckDB SQL reference queries for the expected results of the sync jobs."""

from tideline.plans.catalogs_sql import SOURCE_DOWNLOADS
from tideline.plans.reads_sql import HEADS, LIVE_FILES


def render_pointer_sql(file_name: str) -> str:
    position = "strpos(pointer_template, '$filename')"
    return f"""CASE WHEN {position} = 0 THEN pointer_template
        ELSE substr(pointer_template, 1, {position} - 1) || {file_name} || substr(pointer_template, {position} + 9) END"""


TARGETS = f"""
WITH named AS (
    SELECT *, file_prefix || replace(published_date, '-', '_') || '.csv' AS file_name,
           data_dir || '/' || file_name AS path
    FROM datasets LEFT JOIN ({SOURCE_DOWNLOADS}) USING (dataset_id)
)
SELECT named.*, live.blob_sha AS live_sha, head_seq
FROM named LEFT JOIN ({LIVE_FILES}) live USING (repo, branch, path) LEFT JOIN ({HEADS}) USING (repo, branch)"""

_LATEST_TARGETS = f"""
SELECT * FROM ({TARGETS}) QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY polled_at DESC,
       poll_id DESC) = 1"""


def _build_sync_sql(targets_sql: str) -> str:
    return f"""
    WITH judged AS (
        SELECT *, CASE WHEN status IS DISTINCT FROM 'ok' THEN coalesce(status, 'no_poll')
                       WHEN live_sha IS NOT NULL THEN 'up_to_date'
                       WHEN head_seq IS NOT NULL AND count(download_id) OVER earlier > 0 THEN 'up_to_date'
                       WHEN download_id IS NULL THEN 'download_error'
                       WHEN head_seq IS NULL THEN 'commit_error'
                       ELSE 'committed' END AS outcome
        FROM ({targets_sql})
        WINDOW earlier AS (PARTITION BY repo, branch, path ORDER BY polled_at, poll_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), made AS (
        SELECT poll_id, payload_sha AS blob_sha, {render_pointer_sql("file_name")} AS pointer,
               'feat: commit a new data file published at ' || source_url AS commit_message,
               head_seq + row_number() OVER (PARTITION BY repo, branch ORDER BY polled_at, poll_id) AS seq
        FROM judged WHERE outcome = 'committed'
    )
    SELECT * FROM judged LEFT JOIN made USING (poll_id)"""


_COMMITTED_FILES = f"""
SELECT dataset_id, repo, branch, seq, unnest([0, 1]) AS pos, unnest([path, data_dir || '/latest.json']) AS path,
       unnest([content, pointer]) AS content
FROM ({_build_sync_sql(_LATEST_TARGETS)}) WHERE outcome = 'committed'"""

SYNC_DATASETS = f"""
SELECT dataset_id, outcome AS status, path, blob_sha, pointer, commit_message AS message
FROM ({_build_sync_sql(_LATEST_TARGETS)})"""

SYNC_BACKFILL = f"""
SELECT poll_id, dataset_id, outcome AS status, path, blob_sha, seq
FROM ({_build_sync_sql(TARGETS)}) WHERE poll_id IS NOT NULL"""

SYNC_RESUME = f"""
SELECT repo, branch, seq, path, sha256(content) AS blob_sha, strlen(content) AS size FROM ({_COMMITTED_FILES})"""

RENDER_POINTER = (
    f"SELECT dataset_id, pos, repo, branch, path, content FROM ({_COMMITTED_FILES})"
)

NEW_RELEASES = f"""
SELECT dataset_id, poll_id,
       CASE WHEN status IS DISTINCT FROM 'ok' THEN coalesce(status, 'no_poll')
            WHEN live_sha IS NULL THEN 'new' ELSE 'up_to_date' END AS status,
       path, download_url
FROM ({_LATEST_TARGETS})"""

# Expected output of `route_errors`, excluding `detail` because its wording may change.
ERROR_MESSAGES = f"""
SELECT dataset_id,
       CASE outcome WHEN 'download_error' THEN 'download' WHEN 'commit_error' THEN 'commit' ELSE 'source' END AS step,
       outcome AS status,
       CASE outcome
           WHEN 'invalid_date' THEN 'The published date (' || coalesce(fault.date, 'null')
                                    || ') is invalid. Check if it is in the format or "yyyy-mm-dd"'
           WHEN 'no_csv' THEN 'CSV download link is not found on the data source (' || source_url || ')'
           WHEN 'multiple_csv' THEN 'More than one CSV download link are found on the data source (' || source_url
                                    || '): ' || to_json(links)
       END AS message
FROM ({_build_sync_sql(_LATEST_TARGETS)}) WHERE outcome NOT IN ('no_poll', 'up_to_date', 'committed')"""

VALIDATE_CONFIGS = """
WITH neighbours AS (
    SELECT a.dataset_id, b.dataset_id AS other, a.file_prefix = b.file_prefix AS same_prefix
    FROM datasets a JOIN datasets b USING (repo, branch, data_dir) WHERE a.dataset_id <> b.dataset_id
)
SELECT dataset_id, 'shared_pointer' AS problem, min(other) AS other_dataset_id FROM neighbours GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'shared_files', min(other) FROM neighbours WHERE same_prefix GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'unknown_repo', NULL FROM datasets ANTI JOIN repos USING (repo)
UNION ALL SELECT dataset_id, 'unknown_branch', NULL
          FROM datasets SEMI JOIN repos USING (repo) ANTI JOIN commits USING (repo, branch)
UNION ALL SELECT dataset_id, 'no_placeholder', NULL FROM datasets WHERE NOT contains(pointer_template, '$filename')
UNION ALL SELECT dataset_id, 'extra_placeholder', NULL
          FROM datasets WHERE pointer_template LIKE '%$filename%$filename%'"""
