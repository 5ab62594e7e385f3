"""DuckDB reference queries for the final results of the portal monitoring streams."""

from tideline.plans.catalogs_sql import HOST, POLLS, SOURCE_DOWNLOADS, SOURCES

HOST_FAILURES = f"""
SELECT {HOST} AS host, time_bucket(INTERVAL 6 HOURS, polled_at) - to_hours(6 * back) AS window_start,
       count(*) AS polls, count(*) FILTER (NOT readable) AS failed, failed / polls AS failure_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ({POLLS})) JOIN datasets USING (dataset_id)
GROUP BY host, window_start"""

FAILING_SOURCES = f"""
WITH streaks AS (
    SELECT *, max(polled_at) FILTER (status = 'ok') OVER (PARTITION BY dataset_id) AS last_ok_at FROM ({SOURCES})
    QUALIFY count(*) FILTER (status = 'ok') OVER (PARTITION BY dataset_id ORDER BY polled_at DESC, poll_id DESC) = 0
)
SELECT dataset_id, count(*) AS failed_polls, min(polled_at) AS failing_since,
       last(status ORDER BY polled_at, poll_id) AS last_status, last_ok_at
FROM streaks GROUP BY dataset_id, last_ok_at"""

MATCHED_DOWNLOADS = f"""
SELECT poll_id, download_url AS url,
       (SELECT count(DISTINCT d.download_id) FROM downloads d
        WHERE d.url = download_url AND d.fetched_at BETWEEN polled_at AND polled_at + INTERVAL 1 HOUR) AS attempts,
       download_id, (epoch_us(fetched_at) - epoch_us(polled_at)) / 1e6 AS wait_seconds
FROM ({SOURCE_DOWNLOADS}) WHERE status = 'ok'"""
