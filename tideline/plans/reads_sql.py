"""DuckDB reference queries for the read jobs."""

HEADS = """
SELECT repo, branch, max(seq) AS head_seq, arg_max(commit_id, seq) AS head_id FROM commits GROUP BY repo, branch"""

LOG = "SELECT * FROM commits JOIN (SELECT DISTINCT * FROM file_changes) USING (repo, commit_id)"

LIVE_FILES = f"""
SELECT * FROM ({LOG})
QUALIFY row_number() OVER (PARTITION BY repo, branch, path ORDER BY seq DESC) = 1 AND blob_sha IS NOT NULL"""

_COMMIT_POSITIONS = """
SELECT repo, commit_id, branch, seq FROM commits
QUALIFY row_number() OVER (PARTITION BY repo, commit_id ORDER BY branch, seq) = 1"""

_RESOLVED_REQUESTS = f"""
WITH named AS (
    SELECT r.*, h.branch AS head_branch, head_seq, head_id,
           CASE WHEN ref IS NULL THEN 'default' WHEN head_id IS NOT NULL THEN 'branch'
                WHEN t.tag IS NOT NULL THEN 'tag' ELSE 'commit' END AS named_as,
           CASE named_as WHEN 'tag' THEN t.commit_id WHEN 'commit' THEN ref END AS wanted_id
    FROM (SELECT DISTINCT * FROM read_requests WHERE kind IN ('file', 'dir', 'last_commit')) r
    LEFT JOIN repos o ON o.repo = r.repo
    LEFT JOIN ({HEADS}) h ON h.repo = r.repo AND h.branch = coalesce(ref, default_branch)
    LEFT JOIN repo_tags t ON t.repo = r.repo AND t.tag = ref
)
SELECT request_id, kind, n.repo, path, coalesce(head_branch, p.branch) AS branch, coalesce(head_seq, p.seq) AS seq,
       coalesce(head_id, p.commit_id) AS commit_id,
       CASE WHEN coalesce(head_id, p.commit_id) IS NULL THEN 'not_found' ELSE named_as END AS resolved_as
FROM named n LEFT JOIN ({_COMMIT_POSITIONS}) p ON p.repo = n.repo AND p.commit_id = wanted_id"""

_LAST_CHANGES = f"""
SELECT request_id, kind, l.*
FROM ({_RESOLVED_REQUESTS}) r LEFT JOIN ({LOG}) l
  ON l.repo = r.repo AND l.branch = r.branch AND l.path = r.path AND l.seq <= r.seq
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY l.seq DESC) = 1"""

SNAPSHOT = f"SELECT repo, branch, path, blob_sha, size, mode, seq, commit_id FROM ({LIVE_FILES})"

LIST_BRANCHES = f"""
SELECT DISTINCT request_id, CASE WHEN coalesce(branch, default_branch) IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       branch, head_id AS commit_id
FROM read_requests LEFT JOIN repos USING (repo) LEFT JOIN ({HEADS}) USING (repo) WHERE kind = 'branches'"""

BRANCH_REF = f"""
SELECT DISTINCT request_id, CASE WHEN branch IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       'refs/heads/' || branch AS full_ref, head_id AS commit_id
FROM read_requests r LEFT JOIN ({HEADS}) h ON h.repo = r.repo AND h.branch = r.ref WHERE kind = 'branch_ref'"""

RESOLVE_REFS = f"SELECT request_id, resolved_as, branch, seq, commit_id FROM ({_RESOLVED_REQUESTS})"

READ_FILES = f"""
SELECT request_id, blob_sha IS NOT NULL AS file_exists, blob_sha, content
FROM ({_LAST_CHANGES}) LEFT JOIN blobs USING (blob_sha) WHERE kind = 'file'"""

LAST_COMMIT = f"""
SELECT request_id, CASE WHEN commit_id IS NULL THEN 'not_found' ELSE 'ok' END AS status, commit_id, message,
       author_name, author_email, author_date, committer.name AS committer_name, committer.email AS committer_email,
       committer.date AS committer_date, comment_count, verification.verified AS verified
FROM ({_LAST_CHANGES}) WHERE kind = 'last_commit'"""

LIST_DIR = f"""
WITH asked AS (SELECT *, CASE WHEN path <> '' THEN path || '/' ELSE '' END AS start
       FROM ({_RESOLVED_REQUESTS}) WHERE kind = 'dir'),
files AS (
    SELECT request_id, start, l.path, size, blob_sha, l.path || '/' = start AS itself
    FROM asked r JOIN ({LOG}) l ON l.repo = r.repo AND l.branch = r.branch AND l.seq <= r.seq
    QUALIFY row_number() OVER (PARTITION BY request_id, l.path ORDER BY l.seq DESC) = 1 AND blob_sha IS NOT NULL
), below AS (
    SELECT *, start || split_part(substr(path, length(start) + 1), '/', 1) AS child FROM files
    WHERE starts_with(path, start) AND request_id NOT IN (SELECT request_id FROM files WHERE itself)
), entries AS (
    SELECT request_id, 'file' AS type, path, size, blob_sha FROM files WHERE itself
    UNION SELECT request_id, 'file', path, size, blob_sha FROM below WHERE child = path
    UNION SELECT request_id, 'dir', child, 0, NULL FROM below WHERE child <> path
)
SELECT request_id, CASE WHEN type IS NULL THEN 'not_found' ELSE 'ok' END AS status, type,
       string_split(e.path, '/')[-1] AS name, e.path, size, blob_sha
FROM asked LEFT JOIN entries e USING (request_id)"""

EXPORT_TAG_SNAPSHOTS = f"""
WITH files AS (
    SELECT repo, tag, path, blob_sha, size
    FROM repo_tags JOIN ({_COMMIT_POSITIONS}) p USING (repo, commit_id) JOIN ({LOG}) l USING (repo, branch) WHERE l.seq <= p.seq
    QUALIFY row_number() OVER (PARTITION BY repo, tag, path ORDER BY l.seq DESC) = 1 AND blob_sha IS NOT NULL
)
SELECT files.*, content FROM files LEFT JOIN blobs USING (blob_sha)"""

STORE_INDEX = f"""
WITH files AS (
    SELECT repo, branch, IF(blob_sha IS NULL, 'deleted', 'file') AS type, path, seq AS from_seq,
           lead(seq) OVER (PARTITION BY repo, branch, path ORDER BY seq) AS to_seq, commit_id, blob_sha,
           IF(blob_sha IS NULL, NULL, size) AS size
    FROM ({LOG})
), below AS (
    SELECT repo, branch, from_seq, to_seq,
           unnest([path[:n] FOR n IN range(1, length(path)) IF path[n + 1] = '/']) AS dir
    FROM files WHERE type = 'file'
), places AS (
    SELECT repo, branch, seq, commit_id, row_number() OVER history AS place, lead(seq) OVER history AS next_seq
    FROM commits WINDOW history AS (PARTITION BY repo, branch ORDER BY seq)
), held AS (
    SELECT DISTINCT places.*, dir FROM below JOIN places USING (repo, branch)
    WHERE from_seq <= seq AND (to_seq IS NULL OR seq < to_seq)
), directories AS (
    SELECT repo, branch, 'dir', dir, min(seq), last(next_seq ORDER BY seq), arg_min(commit_id, seq), NULL, NULL
    FROM (SELECT *, place - row_number() OVER (PARTITION BY repo, branch, dir ORDER BY seq) AS run FROM held)
    GROUP BY repo, branch, dir, run
)
SELECT repo, branch, type, path, from_seq, to_seq, regexp_extract(path, '(?s)(.*)/', 1) AS parent_path, commit_id,
       blob_sha, size
FROM (FROM files UNION ALL FROM directories)"""
