"""Match announced releases to the recorded downloads of their URLs."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import is_success, union_by_name
from tideline.functions.dates import epoch_minutes
from tideline.functions.text import ascii_lower, byte_size, content_hash
from tideline.operators.joins import bloom_prefilter
from tideline.operators.ordered import first_after, scan, sum_before

# A download matches a poll if it was fetched at most this long after the poll.
WAIT_MINUTES = 60
WAIT_INTERVAL = f"INTERVAL {WAIT_MINUTES} MINUTES"

# `_turn` breaks timestamp ties so that both bounds of the wait window are inclusive.
_TIMELINE_ORDER = ["_at", "_turn", "_id"]


def download_attempts(downloads: DataFrame) -> DataFrame:
    """Return downloads with content metadata in place of the content, which is too large to shuffle."""
    return downloads.select(
        "download_id",
        F.col("url").alias("download_url"),
        "fetched_at",
        (is_success("http_status") & F.isnotnull("content")).alias("good"),
        content_hash("content").alias("blob_sha"),
        byte_size("content").alias("size"),
        F.coalesce(
            ascii_lower("content_type").startswith("text/html"), F.lit(False)
        ).alias("is_html"),
    )


def with_payloads(
    polls: DataFrame,
    downloads: DataFrame,
    metadata_columns: Sequence[str] = (),
    wait: str | None = WAIT_INTERVAL,
) -> DataFrame:
    """Add the `download_id` and `metadata_columns` of each poll's payload: the next successful download of its URL.

    A hot `download_url` has too many polls and downloads for a pairwise join, so both are sorted into one timeline per
    URL. Polls are deduplicated. If `wait` is None, there is no limit on how much later the download may be.
    """
    timeline = _build_timeline(
        polls, download_attempts(downloads).where("good"), metadata_columns
    )
    matched = scan(
        timeline,
        ["download_url"],
        _TIMELINE_ORDER,
        distinct=True,
        _payload=first_after("_payload"),
    )
    return _extract_poll_payloads(matched, polls.columns, wait)


def match_attempts(polls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Match payloads as in `with_payloads`, and count the `attempts` in each poll's wait window, including failures.

    The count is a running sum: each attempt adds 1 one wait interval before its fetch time and subtracts 1 at it.
    """
    entry_events = attempts.selectExpr(
        "download_url",
        f"fetched_at - {WAIT_INTERVAL} AS _at",
        "-1 AS _turn",
        "download_id AS _id",
    )
    matched = scan(
        union_by_name(_build_timeline(polls, attempts, ()), entry_events),
        ["download_url"],
        _TIMELINE_ORDER,
        distinct=True,
        _payload=first_after("_payload"),
        attempts=sum_before(-F.col("_turn")),
    )
    return _extract_poll_payloads(
        matched, [*polls.columns, "attempts"], WAIT_INTERVAL
    ).fillna({"attempts": 0})


def _build_timeline(
    polls: DataFrame, attempts: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    payload = F.when(
        F.col("good"), F.struct("fetched_at", "download_id", *metadata_columns)
    )
    return union_by_name(
        polls.selectExpr("*", "polled_at AS _at", "0 AS _turn", "poll_id AS _id"),
        attempts.withColumn("_payload", payload).selectExpr(
            "download_url",
            "fetched_at AS _at",
            "1 AS _turn",
            "download_id AS _id",
            "_payload",
        ),
    )


def _extract_poll_payloads(
    found: DataFrame, columns: Sequence[str], wait: str | None
) -> DataFrame:
    if wait:
        found = found.withColumn(
            "_payload",
            F.expr(f"IF(_payload.fetched_at <= polled_at + {wait}, _payload, NULL)"),
        )
    return found.where("_turn = 0").select(*columns, "_payload.*")


def payload_status() -> Column:
    """Return a payload's pre-commit validation status, based on `size`, `is_html` and the catalog's `declared_size`."""
    return F.expr("""
        CASE WHEN size = 0 THEN 'empty'
             WHEN is_html THEN 'html'
             WHEN declared_size IS NULL THEN 'unchecked'
             WHEN declared_size != size THEN 'size_mismatch'
             ELSE 'ok' END""")


def payload_downloads(matched_polls: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the downloads referenced by the staged `matched_polls`, deduplicated by `download_id`."""
    download_ids = matched_polls.select("download_id").dropna()
    candidates = bloom_prefilter(downloads, download_ids, ["download_id"])
    return candidates.dropDuplicates(["download_id"]).join(
        download_ids.distinct(), "download_id"
    )


def suspect_payloads(verdicts: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return one row per download and failing verdict, with the count and first ID of the affected polls."""
    invalid = verdicts.where("verdict IN ('empty', 'html', 'size_mismatch')")
    affected_polls = invalid.groupBy("download_id", "verdict").agg(
        F.count("*").alias("poll_count"), F.min("poll_id").alias("first_poll_id")
    )
    return payload_downloads(invalid, downloads).join(affected_polls, "download_id")


def with_period(rows: DataFrame, timestamp_column: str, *offsets: int) -> DataFrame:
    """Add `period`, the index of the row's `WAIT_MINUTES` time bucket. With `offsets`, emit one shifted row for each."""
    period = F.floor(epoch_minutes(timestamp_column) / WAIT_MINUTES)
    periods = [period + offset for offset in offsets]
    return rows.withColumn(
        "period", F.explode(F.array(*periods)) if offsets else period
    )


def days_around(ts_column: str) -> Column:
    """Aggregate the distinct dates within one wait interval of any row. The date range bounds the result's size."""
    return F.expr(
        f"array_union(collect_set(date({ts_column} - {WAIT_INTERVAL})), collect_set(date({ts_column} + {WAIT_INTERVAL})))"
    )


def date_range_predicate(ts_column: str, days: Collection[date]) -> Column:
    """Build a predicate for `days` that can be pushed down to the scan.

    Consecutive days are merged into ranges, so a late-arriving row adds only its own days.
    """
    days, one_day = set(days), timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    stops = sorted(day + one_day for day in days if day + one_day not in days)
    range_template = (
        f"{ts_column} >= TIMESTAMP_NTZ'{{}}' AND {ts_column} < TIMESTAMP_NTZ'{{}}'"
    )
    return F.expr(" OR ".join(map(range_template.format, starts, stops)) or "false")


def prefilter_downloads(polls: DataFrame, downloads: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most downloads whose URL or fetch time cannot match the staged `polls`."""
    poll_keys = with_period(
        polls.selectExpr("download_url AS url", "polled_at"), "polled_at", 0, 1
    )
    return bloom_prefilter(
        with_period(downloads, "fetched_at"), poll_keys, ["url", "period"]
    ).drop("period")
