"""DuckDB reference queries for the branch and pull request jobs."""

from tideline.plans.reads_sql import HEADS, LIVE_FILES, LOG

_FIRST_OK = """
SELECT * FROM alone WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY repo, branch ORDER BY requested_at, request_id) = 1"""

CREATE_BRANCHES = f"""
WITH heads AS ({HEADS}), alone AS (
    SELECT r.*, base.head_seq, base.head_id,
           CASE WHEN coalesce(r.branch, '') = '' THEN 'invalid' WHEN base.head_id IS NULL THEN 'not_found'
                WHEN taken.head_id IS NOT NULL THEN 'already_exists' ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT * FROM branch_requests WHERE kind = 'create') r
    LEFT JOIN heads base ON base.repo = r.repo AND base.branch = r.base_branch
    LEFT JOIN heads taken ON taken.repo = r.repo AND taken.branch = r.branch
)
SELECT request_id, CASE WHEN a.verdict = 'ok' THEN coalesce(w.verdict, 'conflict') ELSE a.verdict END AS status,
       'refs/heads/' || w.branch AS ref, w.head_id AS commit_id, w.head_seq AS seq
FROM alone a LEFT JOIN ({_FIRST_OK}) w USING (request_id)"""

DELETE_BRANCHES = f"""
WITH alone AS (
    SELECT *, CASE WHEN head_id IS NULL THEN 'not_found' WHEN branch = default_branch THEN 'invalid'
                   ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT * FROM branch_requests WHERE kind = 'delete')
    LEFT JOIN ({HEADS}) USING (repo, branch) LEFT JOIN repos USING (repo)
)
SELECT request_id, CASE WHEN a.verdict = 'ok' THEN coalesce(w.verdict, 'conflict') ELSE a.verdict END AS status,
       w.head_id AS commit_id, w.branch || ' has been deleted successfully.' AS result
FROM alone a LEFT JOIN ({_FIRST_OK}) w USING (request_id)"""

_PULLS = """
SELECT DISTINCT *, CASE WHEN contains(repo, '/') THEN issuer || substr(repo, strpos(repo, '/')) END AS head_repo
FROM branch_requests WHERE kind = 'pull'"""

_PROPOSED = f"""
SELECT request_id, head_repo, seq, commit_id,
       NOT EXISTS (FROM commits m WHERE m.repo = p.repo AND m.branch = 'main' AND m.commit_id = c.commit_id) AS ahead
FROM ({_PULLS}) p JOIN commits c ON c.repo = head_repo AND c.branch = p.branch
WHERE p.repo IN (SELECT repo FROM commits WHERE branch = 'main')"""

PROPOSE_CHANGES = f"""
WITH counted AS (
    SELECT request_id, count(DISTINCT p.commit_id) FILTER (ahead) AS commits_ahead,
           count(DISTINCT path) FILTER (ahead) AS paths_touched
    FROM ({_PROPOSED}) p LEFT JOIN file_changes f ON f.repo = head_repo AND f.commit_id = p.commit_id
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN commits_ahead IS NULL THEN 'not_found' WHEN commits_ahead = 0 THEN 'no_changes'
            ELSE 'ok' END AS status,
       head_repo, issuer || ':' || branch AS head_ref, title, commits_ahead, paths_touched
FROM ({_PULLS}) LEFT JOIN counted USING (request_id)"""

PROPOSAL_DIFF = f"""
WITH forks AS (
    SELECT request_id, max(seq) FILTER (NOT ahead) AS fork_seq
    FROM ({_PROPOSED}) GROUP BY request_id HAVING bool_or(ahead)
), ends AS (
    SELECT request_id, p.repo, path, last(blob_sha ORDER BY seq) FILTER (seq <= fork_seq) AS old_sha,
           last(blob_sha ORDER BY seq) AS new_sha
    FROM ({_PULLS}) p JOIN forks USING (request_id) JOIN ({LOG}) l ON l.repo = head_repo AND l.branch = p.branch
    GROUP BY ALL
)
SELECT request_id, path,
       CASE WHEN old_sha IS NULL THEN 'added' WHEN new_sha IS NULL THEN 'deleted' ELSE 'modified' END AS change,
       old_sha, new_sha, blob_sha AS main_sha,
       (blob_sha IS DISTINCT FROM old_sha) AND (blob_sha IS DISTINCT FROM new_sha) AS conflict
FROM ends LEFT JOIN (SELECT * FROM ({LIVE_FILES}) WHERE branch = 'main') USING (repo, path)
WHERE old_sha IS DISTINCT FROM new_sha"""

COMPETING_PROPOSALS = f"""
SELECT repo, path, count(DISTINCT (issuer, branch)) AS proposers, count(DISTINCT [new_sha]) AS versions,
       first(request_id ORDER BY requested_at, request_id) AS first_request_id
FROM ({PROPOSAL_DIFF}) JOIN ({_PULLS}) USING (request_id) GROUP BY repo, path HAVING proposers >= 2"""

BRANCH_DIVERGENCE = """
WITH held AS (
    SELECT repo, branch, list(commit_id ORDER BY seq) AS ids, arg_max(author_date, seq) AS head_date
    FROM commits GROUP BY repo, branch
)
SELECT b.repo, b.branch, len(list_distinct([id FOR id IN b.ids IF NOT list_contains(d.ids, id)])) AS ahead,
       len(list_distinct([id FOR id IN d.ids IF NOT list_contains(b.ids, id)])) AS behind,
       list_last([id FOR id IN b.ids IF list_contains(d.ids, id)]) AS fork_commit_id, b.head_date,
       CASE WHEN fork_commit_id IS NULL THEN 'unrelated' WHEN ahead = 0 THEN 'merged'
            WHEN behind = 0 THEN 'ahead' ELSE 'diverged' END AS state
FROM repos r
JOIN held d ON d.repo = r.repo AND d.branch = default_branch
JOIN held b ON b.repo = r.repo AND b.branch <> default_branch"""

RESTORE_BRANCHES = f"""
WITH targets AS (
    SELECT repo, branch, tag, min(seq) AS tag_seq
    FROM repos JOIN commits USING (repo) JOIN repo_tags USING (repo, commit_id) WHERE branch = default_branch
    GROUP BY repo, branch, tag QUALIFY row_number() OVER (PARTITION BY repo ORDER BY min(seq) DESC, tag DESC) = 1
), tagged AS (
    SELECT * FROM targets JOIN ({LOG}) USING (repo, branch) WHERE seq <= tag_seq
    QUALIFY row_number() OVER (PARTITION BY repo, path ORDER BY seq DESC) = 1 AND blob_sha IS NOT NULL
), files AS (
    SELECT repo, branch, path, live.blob_sha AS old_sha, tagged.blob_sha AS new_sha, tagged.size
    FROM ({LIVE_FILES}) live FULL JOIN tagged USING (repo, branch, path)
)
SELECT repo, path, branch, tag, head_seq + 1 AS seq,
       CASE WHEN old_sha IS NULL THEN 'added' WHEN new_sha IS NULL THEN 'deleted' ELSE 'modified' END AS change,
       old_sha, new_sha, size
FROM files JOIN targets USING (repo, branch) JOIN ({HEADS}) USING (repo, branch)
WHERE old_sha IS DISTINCT FROM new_sha"""
