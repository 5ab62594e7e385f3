"""DuckDB reference queries for the maintenance jobs."""

from tideline.plans.branches_sql import DELETE_BRANCHES
from tideline.plans.reads_sql import LOG
from tideline.plans.writes_sql import EDITS

CHECK_STORE = """
(SELECT 'broken_link' AS problem, repo, commit_id AS item FROM commits
 QUALIFY parent_id IS DISTINCT FROM lag(commit_id) OVER (PARTITION BY repo, branch ORDER BY seq))
UNION SELECT 'orphan_commit', repo, commit_id FROM file_changes ANTI JOIN commits USING (repo, commit_id)
UNION SELECT 'missing_blob', repo, blob_sha
      FROM file_changes ANTI JOIN blobs USING (blob_sha) WHERE blob_sha IS NOT NULL
UNION SELECT 'damaged_blob', NULL, blob_sha FROM blobs WHERE sha256(content) <> blob_sha OR strlen(content) <> size
UNION SELECT 'dangling_tag', repo, tag FROM repo_tags ANTI JOIN commits USING (repo, commit_id)
UNION SELECT 'no_default_branch', repo, default_branch FROM repos JOIN commits USING (repo)
      GROUP BY repo, default_branch HAVING NOT bool_or(branch = default_branch)"""

COLLECT_GARBAGE = f"""
WITH removed AS (
    SELECT repo, branch FROM branch_requests JOIN ({DELETE_BRANCHES}) USING (request_id) WHERE status = 'ok'
), kept AS (
    SELECT repo, commit_id FROM commits ANTI JOIN removed USING (repo, branch)
    UNION SELECT repo, commit_id FROM repo_tags
    UNION SELECT repo, c.commit_id
          FROM repo_tags JOIN commits t USING (repo, commit_id) JOIN commits c USING (repo, branch) WHERE c.seq < t.seq
)
SELECT 'commit' AS kind, repo, commit_id AS item, CAST(NULL AS BIGINT) AS size
FROM (SELECT repo, commit_id FROM commits UNION SELECT repo, commit_id FROM file_changes)
ANTI JOIN kept USING (repo, commit_id)
UNION ALL
SELECT 'blob', NULL, blob_sha, size
FROM blobs ANTI JOIN (SELECT blob_sha FROM file_changes SEMI JOIN kept USING (repo, commit_id)) USING (blob_sha)"""

COMPACT_HISTORY = f"""
WITH cuts AS (SELECT repo, branch, max(seq) AS cut
       FROM commits WHERE author_date < TIMESTAMP '2025-01-01' GROUP BY ALL),
marked AS (SELECT * FROM ({LOG}) LEFT JOIN cuts USING (repo, branch))
SELECT repo, branch, seq, path, blob_sha, false AS is_base FROM marked WHERE cut IS NULL OR seq > cut
UNION ALL
SELECT repo, branch, cut, path, blob_sha, true FROM marked WHERE seq <= cut
QUALIFY row_number() OVER (PARTITION BY repo, branch, path ORDER BY seq DESC) = 1 AND blob_sha IS NOT NULL"""

STORAGE_USAGE = """
WITH used AS (
    SELECT repo, blob_sha, coalesce(b.size, 0) AS bytes, count(*) AS uses,
           count(*) OVER (PARTITION BY blob_sha) AS users
    FROM (SELECT DISTINCT * FROM file_changes WHERE blob_sha IS NOT NULL) LEFT JOIN blobs b USING (blob_sha)
    GROUP BY repo, blob_sha, b.size
)
SELECT repo, CAST(sum(uses) AS BIGINT) AS versions, CAST(sum(uses * bytes) AS BIGINT) AS logical_bytes,
       count(*) AS distinct_blobs, CAST(sum(bytes) AS BIGINT) AS stored_bytes,
       CAST(coalesce(sum(bytes) FILTER (users = 1), 0) AS BIGINT) AS exclusive_bytes
FROM used GROUP BY repo"""

HOT_READS = """
SELECT repo, path, count(*) AS read_count
FROM (SELECT DISTINCT * FROM read_requests WHERE kind IN ('file', 'last_commit') AND path IS NOT NULL)
GROUP BY repo, path QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()"""

# Exact baselines for `approx_repo_activity` and `approx_size_quantiles`.
EXACT_REPO_ACTIVITY = f"""
SELECT owner, month_start, count(DISTINCT (repo, path)) AS files, count(DISTINCT blob_sha) AS contents
FROM (SELECT *, split_part(repo, '/', 1) AS owner, CAST(date_trunc('month', author_date) AS DATE) AS month_start
      FROM ({LOG}))
GROUP BY GROUPING SETS ((owner, month_start), (owner))"""

SORTED_SIZES = r"""
SELECT translate(regexp_extract(path, '\.([^./]*)\z', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS extension,
       list(size ORDER BY size) AS sizes
FROM (SELECT DISTINCT * FROM file_changes WHERE blob_sha IS NOT NULL AND size IS NOT NULL) GROUP BY ALL"""

REPO_INVENTORY = f"""
WITH edits AS ({EDITS}), versions AS (
    SELECT repo, content FROM (SELECT DISTINCT * FROM file_changes) LEFT JOIN blobs USING (blob_sha)
    WHERE blob_sha IS NOT NULL
    UNION ALL SELECT repo, content FROM edits WHERE content IS NOT NULL
), named AS (
    SELECT repo FROM repos UNION SELECT repo FROM repo_tags UNION SELECT repo FROM commits
    UNION SELECT repo FROM file_changes
)
SELECT repo, default_branch,
       (SELECT count(DISTINCT branch) FROM commits WHERE repo = n.repo) AS branches,
       (SELECT count(*) FROM commits WHERE repo = n.repo)
           + (SELECT count(DISTINCT request_id) FROM edits WHERE repo = n.repo) AS history_rows,
       (SELECT count(*) FROM repo_tags WHERE repo = n.repo) AS tags,
       (SELECT count(*) FROM versions WHERE repo = n.repo) AS versions,
       (SELECT coalesce(sum(strlen(content)), 0) FROM versions WHERE repo = n.repo)::BIGINT AS content_bytes
FROM named n LEFT JOIN repos USING (repo)"""
