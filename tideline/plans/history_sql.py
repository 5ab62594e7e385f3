"""DuckDB reference queries for the history reports."""

from tideline.plans.reads_sql import HEADS, LOG

_DEFAULT_BRANCHES = "SELECT repo, default_branch AS branch FROM repos"
_DEFAULT_BRANCH_COMMITS = (
    f"SELECT * FROM commits SEMI JOIN ({_DEFAULT_BRANCHES}) USING (repo, branch)"
)
_DEFAULT_BRANCH_LOG = (
    f"SELECT * FROM ({LOG}) SEMI JOIN ({_DEFAULT_BRANCHES}) USING (repo, branch)"
)
_CHANGE_TYPE = "CASE WHEN old_sha IS NULL THEN 'added' WHEN new_sha IS NULL THEN 'deleted' ELSE 'modified' END"

FILE_HISTORY = f"""
SELECT repo, path, seq, commit_id, author_date, {_CHANGE_TYPE} AS action, old_sha, new_sha,
       lead(seq) OVER (PARTITION BY repo, path ORDER BY seq) AS next_seq
FROM (SELECT *, lag(blob_sha) OVER (PARTITION BY repo, path ORDER BY seq) AS old_sha, blob_sha AS new_sha
      FROM ({_DEFAULT_BRANCH_LOG}))
WHERE old_sha IS DISTINCT FROM new_sha"""

FOLLOW_RENAMES = f"""
WITH RECURSIVE moves AS MATERIALIZED (SELECT * FROM ({FILE_HISTORY}) WHERE action <> 'modified'),
renamed AS (
    SELECT repo, seq, min(path) FILTER (action = 'added') AS path, min(path) FILTER (action = 'deleted') AS old_path
    FROM moves GROUP BY repo, seq, coalesce(old_sha, new_sha) HAVING count(old_sha) = 1 AND count(new_sha) = 1
), steps AS MATERIALIZED (
    SELECT r.*, max(a.seq) AS old_seq, arg_max(a.commit_id, a.seq) AS old_commit_id
    FROM renamed r JOIN moves a ON a.repo = r.repo AND a.path = old_path AND a.seq < r.seq AND a.action = 'added'
    GROUP BY ALL
), trail(repo, path, origin_path, origin_seq, origin_commit_id, renames) AS (
    (SELECT repo, path, path, seq, commit_id, CAST(0 AS BIGINT) FROM moves
     QUALIFY row_number() OVER (PARTITION BY repo, path ORDER BY seq DESC) = 1 AND action = 'added')
    UNION ALL
    SELECT t.repo, t.path, old_path, old_seq, old_commit_id, renames + 1
    FROM trail t JOIN steps s ON s.repo = t.repo AND s.path = origin_path AND s.seq = origin_seq
)
SELECT * FROM trail QUALIFY renames = max(renames) OVER (PARTITION BY repo, path)"""

TAG_DIFF = f"""
WITH placed AS (
    SELECT repo, tag, min(seq) AS tag_seq FROM repo_tags JOIN ({_DEFAULT_BRANCH_COMMITS}) USING (repo, commit_id) GROUP BY ALL
), steps AS (
    SELECT *, lag(tag) OVER tags AS previous_tag, lag(tag_seq) OVER tags AS previous_seq
    FROM placed WINDOW tags AS (PARTITION BY repo ORDER BY tag_seq, tag)
), ends AS (
    SELECT repo, tag, path, previous_tag, last(blob_sha ORDER BY seq) FILTER (seq <= previous_seq) AS old_sha,
           last(blob_sha ORDER BY seq) FILTER (seq <= tag_seq) AS new_sha
    FROM steps JOIN ({_DEFAULT_BRANCH_LOG}) USING (repo) WHERE previous_tag IS NOT NULL GROUP BY ALL
)
SELECT repo, tag, path, previous_tag, {_CHANGE_TYPE} AS change, old_sha, new_sha
FROM ends WHERE old_sha IS DISTINCT FROM new_sha"""

DIRECTORY_SUMMARY = f"""
WITH latest AS (
    SELECT *, [''] || [path[:i - 1] FOR i IN range(2, length(path) + 1) IF path[i] = '/'] AS above
    FROM ({LOG}) QUALIFY row_number() OVER (PARTITION BY repo, branch, path ORDER BY seq DESC) = 1
)
SELECT repo, branch, dir_path, count(blob_sha) AS file_count,
       count(blob_sha) FILTER (dir_path = above[-1]) AS direct_files,
       CAST(coalesce(sum(size) FILTER (blob_sha IS NOT NULL), 0) AS BIGINT) AS total_bytes,
       arg_max(commit_id, seq) AS last_commit_id
FROM (SELECT *, unnest(above) AS dir_path FROM latest) GROUP BY repo, branch, dir_path HAVING file_count > 0"""

REPO_GROWTH = f"""
WITH dated AS (SELECT *, CAST(date_trunc('month', author_date) AS DATE) AS month_start FROM ({_DEFAULT_BRANCH_COMMITS})),
months AS (
    SELECT *, (SELECT max(seq) FROM dated d WHERE d.repo = m.repo AND d.month_start <= m.month_start) AS month_seq
    FROM (SELECT repo, month_start, count(*) AS commit_count FROM dated GROUP BY ALL) m
), files AS (
    SELECT repo, month_start, path, size FROM months JOIN ({_DEFAULT_BRANCH_LOG}) USING (repo) WHERE seq <= month_seq
    QUALIFY row_number() OVER (PARTITION BY repo, month_start, path ORDER BY seq DESC) = 1 AND blob_sha IS NOT NULL
)
SELECT repo, month_start, commit_count, month_seq AS seq, count(path) AS live_files,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS live_bytes
FROM months LEFT JOIN files USING (repo, month_start) GROUP BY ALL"""

WALK_ANCESTRY = f"""
WITH RECURSIVE known AS (SELECT repo, commit_id, min(parent_id) AS parent_id FROM commits GROUP BY ALL),
starts AS (
    SELECT repo, 'branch' AS ref_type, branch AS name, head_id FROM ({HEADS})
    UNION ALL SELECT repo, 'tag', tag, commit_id FROM repo_tags
), walk(repo, ref_type, name, next_id, visited) AS (
    SELECT *, CAST([] AS VARCHAR[]) FROM starts
    UNION ALL
    SELECT w.repo, ref_type, name, parent_id, list_append(visited, commit_id)
    FROM walk w JOIN known k ON k.repo = w.repo AND k.commit_id = next_id WHERE NOT list_contains(visited, next_id)
)
SELECT repo, ref_type, name, len(visited) AS commits_reached, visited[-1] AS last_commit_id,
       CASE WHEN next_id IS NULL THEN 'root' WHEN list_contains(visited, next_id) THEN 'cycle'
            ELSE 'broken' END AS ending
FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY repo, ref_type, name)"""
