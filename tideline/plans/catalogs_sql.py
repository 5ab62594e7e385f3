"""DuckDB reference queries for the catalog poll reports."""

from tideline.functions.dates import DATE_PATTERN

HOST = "CASE WHEN contains(source_url, '://') THEN regexp_extract(source_url, '://([^/]*)', 1) END"


def calendar_day(text_expr: str) -> str:
    extracted_date = f"regexp_extract({text_expr}, '{DATE_PATTERN}', 1)"
    return f"CASE WHEN {extracted_date} NOT LIKE '0000%' THEN try_cast({extracted_date} AS DATE) END"


POLLS = """
WITH parsed AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS fetched,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM (SELECT DISTINCT * FROM catalog_polls)
), listed AS (
    SELECT *, json_extract(doc, '$.result.resources[*]') AS entries FROM parsed
)
SELECT *, coalesce(fetched AND json_type(doc, '$.result.resources') = 'ARRAY'
                   AND len([e FOR e IN entries IF json_type(e) NOT IN ('OBJECT', 'NULL')]) = 0, false) AS readable
FROM listed"""

ENTRIES = f"""
SELECT poll_id, dataset_id, polled_at, pos, entry, coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
       entry ->> 'id' AS resource_id, entry ->> 'url' AS url, entry ->> 'format' AS format,
       entry ->> 'mimetype' AS mimetype, entry ->> 'data_last_updated' AS data_last_updated,
       CASE WHEN regexp_full_match(entry ->> 'size', '[0-9]{{1,18}}') THEN CAST(entry ->> 'size' AS BIGINT) END AS size
FROM (SELECT *, unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS pos
      FROM ({POLLS}) WHERE readable)"""

SOURCES = f"""
WITH marked AS (
    SELECT *, suffix(url, '.csv') AS is_csv,
           url IS NULL OR (is_csv AND NOT coalesce(regexp_matches(data_last_updated, '{DATE_PATTERN}'),
           false)) AS faulty
    FROM ({ENTRIES})
), counted AS (
    SELECT poll_id,
           first({{'url': url, 'date': data_last_updated}} ORDER BY pos) FILTER (faulty) AS fault,
           list({{'downloadUrl': url, 'publishedDate': data_last_updated}} ORDER BY pos) FILTER (is_csv) AS links,
           min(size) FILTER (is_csv) AS declared_size
    FROM marked GROUP BY poll_id
)
SELECT poll_id, dataset_id, polled_at, fault, links, declared_size,
       CASE WHEN NOT readable OR (fault IS NOT NULL AND fault.url IS NULL) THEN 'source_error'
            WHEN fault IS NOT NULL THEN 'invalid_date'
            WHEN links IS NULL THEN 'no_csv'
            WHEN len(links) > 1 THEN 'multiple_csv'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN links[1].downloadUrl END AS download_url,
       CASE WHEN status = 'ok' THEN links[1].publishedDate END AS published_date
FROM ({POLLS}) LEFT JOIN counted USING (poll_id)"""

SOURCE_DOWNLOADS = f"""
SELECT s.*, d.download_id, d.fetched_at, d.content, d.content_type, sha256(d.content) AS payload_sha,
       strlen(d.content) AS payload_size
FROM ({SOURCES}) s
LEFT JOIN (SELECT * FROM downloads WHERE http_status BETWEEN 200 AND 299 AND content IS NOT NULL) d
  ON d.url = s.download_url AND d.fetched_at BETWEEN s.polled_at AND s.polled_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY d.fetched_at, d.download_id) = 1"""

CATALOG_SCAN = f"""
SELECT poll_id, dataset_id, polled_at, CASE WHEN readable THEN 'ok' ELSE 'source_error' END AS status,
       CASE WHEN NOT fetched THEN 'fetch_failed' WHEN doc IS NULL THEN 'not_json'
            WHEN NOT readable THEN 'no_resources' END AS reason,
       CASE WHEN readable THEN CAST(len(entries) AS INT) END AS resource_count
FROM ({POLLS})"""

SELECT_SOURCE = (
    f"SELECT poll_id, dataset_id, status, download_url, published_date FROM ({SOURCES})"
)

EXPLODE_RESOURCES = f"""
SELECT poll_id, pos, dataset_id, resource_id, url, format, mimetype, data_last_updated, size FROM ({ENTRIES})"""

CSV_RESOURCES = f"""
SELECT dataset_id, url AS download_url, data_last_updated AS published_date, count(DISTINCT poll_id) AS poll_count,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM ({ENTRIES}) WHERE suffix(url, '.csv') GROUP BY ALL"""

VALIDATE_DATES = f"""
SELECT data_last_updated, coalesce(regexp_matches(data_last_updated, '{DATE_PATTERN}'), false) AS well_shaped,
       {calendar_day("data_last_updated")} AS calendar_date, count(*) AS resource_count
FROM ({ENTRIES}) WHERE is_object GROUP BY data_last_updated"""

_DEDUPLICATED_RESOURCES = f"""
SELECT * FROM ({ENTRIES}) WHERE resource_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, resource_id ORDER BY pos) = 1"""

RESOURCE_CHANGES = f"""
WITH steps AS (
    SELECT poll_id, dataset_id, lag(poll_id) OVER (PARTITION BY dataset_id ORDER BY polled_at, poll_id) AS previous_id
    FROM ({POLLS}) WHERE readable QUALIFY previous_id IS NOT NULL
), listed AS ({_DEDUPLICATED_RESOURCES}),
earlier AS (
    SELECT s.poll_id, s.dataset_id, resource_id, url AS old_url, data_last_updated AS old_date, true AS was
    FROM steps s JOIN listed l ON l.poll_id = s.previous_id
), later AS (
    SELECT poll_id, dataset_id, resource_id, url AS new_url, data_last_updated AS new_date, true AS stays
    FROM steps JOIN listed USING (poll_id, dataset_id)
)
SELECT poll_id, resource_id, dataset_id,
       CASE WHEN was IS NULL THEN 'added' WHEN stays IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_url, new_url, old_date, new_date
FROM earlier FULL JOIN later USING (poll_id, dataset_id, resource_id)
WHERE was IS NULL OR stays IS NULL OR old_url IS DISTINCT FROM new_url OR old_date IS DISTINCT FROM new_date"""

MERGE_RESOURCES = f"""
WITH newest AS (
    SELECT dataset_id, last(poll_id ORDER BY polled_at, poll_id) AS newest_id FROM ({POLLS}) WHERE readable GROUP BY ALL
)
SELECT dataset_id, resource_id, url, format, data_last_updated, min(polled_at) OVER listings AS first_seen,
       polled_at AS last_seen, poll_id = newest_id AS active
FROM ({_DEDUPLICATED_RESOURCES}) JOIN newest USING (dataset_id)
WINDOW listings AS (PARTITION BY dataset_id, resource_id)
QUALIFY row_number() OVER (listings ORDER BY polled_at DESC, poll_id DESC) = 1"""

CATALOG_FIELD_PROFILE = f"""
WITH fields AS (
    SELECT poll_id, pos, dataset_id, polled_at, unnest(json_keys(entry)) AS field,
           unnest(json_type(entry, '$.*')) AS written_as, generate_subscripts(json_keys(entry), 1) AS place
    FROM ({ENTRIES}) WHERE is_object
), counting AS (
    SELECT * FROM fields QUALIFY row_number() OVER (PARTITION BY poll_id, pos, field ORDER BY place DESC) = 1
)
SELECT {HOST} AS host, field,
       CASE WHEN written_as = 'VARCHAR' THEN 'string'
            WHEN written_as IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(written_as)
            ELSE 'number' END AS json_type,
       count(*) AS resource_count, count(DISTINCT dataset_id) AS dataset_count,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM counting JOIN datasets USING (dataset_id) GROUP BY ALL"""

FETCH_PAYLOADS = f"""
SELECT poll_id, download_url AS url, CASE WHEN download_id IS NULL THEN 'download_error' ELSE 'ok' END AS status,
       download_id, payload_size AS size, payload_sha AS blob_sha
FROM ({SOURCE_DOWNLOADS}) s WHERE s.status = 'ok'"""

VERIFY_DOWNLOADS = f"""
SELECT poll_id, download_id, declared_size, payload_size AS actual_size,
       CASE WHEN payload_size = 0 THEN 'empty' WHEN content_type ILIKE 'text/html%' THEN 'html'
            WHEN declared_size IS NULL THEN 'unchecked' WHEN declared_size <> payload_size THEN 'size_mismatch'
            ELSE 'ok' END AS verdict
FROM ({SOURCE_DOWNLOADS}) WHERE download_id IS NOT NULL"""

SOURCE_OUTAGES = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER polls AS run, lead(polled_at) OVER polls AS next_at
    FROM ({SOURCES}) WINDOW polls AS (PARTITION BY dataset_id ORDER BY polled_at, poll_id)
)
SELECT dataset_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, min(polled_at) AS started_at,
       first(status ORDER BY polled_at, poll_id) AS first_status, max(polled_at) AS last_failed_at,
       count(*) AS failed_polls, last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM runs WHERE status <> 'ok' GROUP BY dataset_id, run"""

SOURCE_HEALTH = f"""
SELECT CASE grouping(host, week) WHEN 0 THEN 'week' WHEN 1 THEN 'host' ELSE 'all' END AS level, host, week,
       count(*) AS polls, count(DISTINCT dataset_id) AS dataset_count, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'source_error') AS source_error,
       count(*) FILTER (status = 'invalid_date') AS invalid_date, count(*) FILTER (status = 'no_csv') AS no_csv,
       count(*) FILTER (status = 'multiple_csv') AS multiple_csv, ok / polls AS ok_share
FROM (SELECT *, {HOST} AS host, CAST(date_trunc('week', polled_at) AS DATE) AS week
      FROM ({SOURCES}) JOIN datasets USING (dataset_id))
GROUP BY ROLLUP (host, week) HAVING count(*) > 0"""

RELEASE_CADENCE = f"""
WITH sources AS ({SOURCES}),
days AS (SELECT DISTINCT dataset_id, {calendar_day("published_date")} AS day FROM sources),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY dataset_id ORDER BY day) AS gap FROM days WHERE day IS NOT NULL),
polled AS (SELECT dataset_id, CAST(max(polled_at) AS DATE) AS last_day FROM sources GROUP BY ALL)
SELECT dataset_id, count(*) AS releases, max(day) AS latest_release, avg(gap) AS mean_gap_days,
       CAST(max(gap) AS INT) AS max_gap_days, CAST(last_day - max(day) AS INT) AS age_days,
       age_days > max_gap_days AS overdue
FROM gaps JOIN polled USING (dataset_id) GROUP BY dataset_id, last_day"""
