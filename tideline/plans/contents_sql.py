"""DuckDB reference query for the upload records."""

ENCODE_CONTENTS = """
SELECT DISTINCT request_id, repo, path, message, to_base64(encode(content)) AS content, branch,
       CASE WHEN kind = 'update' THEN sha END AS sha
FROM write_requests WHERE kind IN ('create', 'update') AND path <> '' AND content IS NOT NULL"""
