"""DuckDB reference queries for the release reports."""

from tideline.plans.catalogs_sql import (
    CSV_RESOURCES,
    HOST,
    SOURCE_DOWNLOADS,
    calendar_day,
)
from tideline.plans.reads_sql import LIVE_FILES, LOG
from tideline.plans.sync_sql import TARGETS, render_pointer_sql

_ANNOUNCED_RELEASES = f"""
SELECT dataset_id, published_date, source_url, repo, branch, file_name, path, live_sha IS NOT NULL AS is_stored,
       min(polled_at) AS first_seen
FROM ({TARGETS}) WHERE status = 'ok' GROUP BY ALL"""

TARGET_PATHS = f"""
SELECT dataset_id, published_date, file_name, path, is_stored AS stored,
       count(DISTINCT dataset_id) OVER (PARTITION BY repo, branch, path) AS claimed_by
FROM ({_ANNOUNCED_RELEASES})"""

SYNC_LAG = f"""
WITH written AS (
    SELECT repo, branch, path, arg_min(author_date, seq) AS written_at
    FROM ({LOG}) WHERE blob_sha IS NOT NULL GROUP BY ALL
), hosts AS (
    SELECT {HOST} AS host, count(*) AS announced, count(*) FILTER (is_stored) AS n,
           list_sort(list((epoch_us(written_at) - epoch_us(first_seen)) / 1e6) FILTER (is_stored)) AS lags
    FROM ({_ANNOUNCED_RELEASES}) LEFT JOIN written USING (repo, branch, path) GROUP BY ALL
)
SELECT host, announced, n AS stored, lags[(n + 1) // 2] AS median_lag, lags[(19 * n + 19) // 20] AS p95_lag,
       lags[n] AS max_lag
FROM hosts"""

SILENT_REVISIONS = f"""
SELECT dataset_id, path, payload_sha AS served_sha, live_sha AS stored_sha, payload_size AS served_size,
       count(*) AS poll_count, min(polled_at) AS first_seen
FROM ({TARGETS}) WHERE payload_sha <> live_sha GROUP BY ALL"""

READ_LATEST_RELEASES = f"""
WITH files AS (SELECT repo, branch, path, blob_sha, content FROM ({LIVE_FILES}) LEFT JOIN blobs USING (blob_sha)),
pointers AS (
    SELECT d.*, blob_sha IS NOT NULL AS has_pointer, CASE WHEN json_valid(content) THEN content END AS doc,
           CASE WHEN json_type(doc, '$.fileName') = 'VARCHAR' THEN doc ->> '$.fileName' END AS file_name
    FROM datasets d LEFT JOIN files f ON (f.repo, f.branch) = (d.repo, d.branch) AND path = data_dir || '/latest.json'
)
SELECT dataset_id,
       CASE WHEN NOT has_pointer THEN 'no_pointer' WHEN file_name IS NULL THEN 'bad_pointer'
            WHEN blob_sha IS NULL THEN 'missing_file' ELSE 'ok' END AS status,
       file_name, blob_sha, content
FROM pointers p LEFT JOIN files f ON (f.repo, f.branch) = (p.repo, p.branch) AND path = data_dir || '/' || file_name"""

_STORED_RELEASES = f"""
WITH candidates AS (
    SELECT *, length(data_dir || '/' || file_prefix) AS skipped, path[skipped + 1 : length(path) - 4] AS middle
    FROM datasets JOIN ({LIVE_FILES}) USING (repo, branch)
    WHERE starts_with(path, data_dir || '/' || file_prefix) AND suffix(path, '.csv')
), dated AS (
    SELECT *, {calendar_day("replace(middle, '_', '-')")} AS release_date
    FROM candidates WHERE NOT contains(middle, '-')
)
SELECT *, row_number() OVER by_date AS version, lag(path) OVER by_date AS previous_path,
       lag(blob_sha) OVER by_date AS previous_sha
FROM dated WHERE release_date IS NOT NULL WINDOW by_date AS (PARTITION BY dataset_id ORDER BY release_date, path)"""

RELEASE_HISTORY = f"""
WITH held AS ({_STORED_RELEASES})
SELECT dataset_id, path, version, release_date, blob_sha, seq, author_date AS stored_at,
       blob_sha IS NOT DISTINCT FROM previous_sha AS same_as_previous,
       EXISTS (FROM held o WHERE o.dataset_id = r.dataset_id AND o.release_date > r.release_date AND o.seq < r.seq)
           AS out_of_order
FROM held r"""

RELEASE_LINE_DIFF = rf"""
WITH texts AS (
    SELECT blob_sha, string_split(regexp_replace(content, '\A\x{{FEFF}}', ''), chr(10)) AS pieces,
           [regexp_replace(piece, '\r\z', '') FOR piece IN pieces IF piece NOT IN ('', chr(13))] AS lines
    FROM blobs
), steps AS (
    SELECT dataset_id, path, previous_path, a.lines AS old_lines, b.lines AS new_lines
    FROM ({_STORED_RELEASES}) r LEFT JOIN texts a ON a.blob_sha = previous_sha LEFT JOIN texts b ON b.blob_sha = r.blob_sha
    WHERE version > 1
), surplus AS (
    SELECT dataset_id, path, line, sum(n) AS n
    FROM (SELECT dataset_id, path, unnest(new_lines) AS line, 1 AS n FROM steps
          UNION ALL SELECT dataset_id, path, unnest(old_lines), -1 FROM steps)
    GROUP BY ALL
), diffs AS (
    SELECT dataset_id, path, CAST(sum(greatest(n, 0)) AS BIGINT) AS lines_added,
           CAST(sum(greatest(-n, 0)) AS BIGINT) AS lines_removed, old_lines[1] IS DISTINCT
           FROM new_lines[1] AS header_changed
    FROM steps LEFT JOIN surplus USING (dataset_id, path) WHERE old_lines IS NOT NULL AND new_lines IS NOT NULL
    GROUP BY ALL
)
SELECT dataset_id, path, previous_path, lines_added, lines_removed, header_changed
FROM steps LEFT JOIN diffs USING (dataset_id, path)"""

REPAIR_POINTERS = f"""
WITH newest AS (
    SELECT repo, branch, data_dir, dataset_id, path AS release_path,
           sha256({render_pointer_sql("substr(path, length(data_dir) + 2)")}) AS new_sha
    FROM ({_STORED_RELEASES})
    QUALIFY row_number() OVER (PARTITION BY repo, branch, data_dir ORDER BY release_date DESC, path DESC,
           dataset_id) = 1
)
SELECT n.repo, n.branch, data_dir, dataset_id, release_path, blob_sha AS old_sha, new_sha,
       CASE WHEN blob_sha IS NULL THEN 'create' WHEN blob_sha = new_sha THEN 'none' ELSE 'update' END AS action
FROM newest n LEFT JOIN ({LIVE_FILES}) l ON (l.repo, l.branch) = (n.repo, n.branch) AND path = data_dir || '/latest.json'"""

MIRROR_GROUPS = f"""
WITH RECURSIVE traits AS MATERIALIZED (
    SELECT * FROM (
        SELECT dataset_id, 'catalog' AS kind, source_url AS trait FROM datasets
        UNION SELECT dataset_id, 'link', download_url FROM ({CSV_RESOURCES})
        UNION SELECT dataset_id, 'payload', payload_sha FROM ({SOURCE_DOWNLOADS})
              WHERE payload_size > 0 AND NOT coalesce(content_type ILIKE 'text/html%', false)
    ) SEMI JOIN datasets USING (dataset_id)
), reach(dataset_id, other) AS (
    SELECT dataset_id, dataset_id FROM datasets
    UNION
    SELECT r.dataset_id, b.dataset_id
    FROM reach r JOIN traits a ON a.dataset_id = r.other JOIN traits b USING (kind, trait)
)
SELECT dataset_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY dataset_id"""
