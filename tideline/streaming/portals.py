"""Streaming jobs that monitor portals for new releases, failures and missing downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.dates import seconds_between
from tideline.operators import catalogs, monitoring, payloads
from tideline.operators.catalogs import POLL_COLUMNS
from tideline.operators.joins import semi_join, skew_join, bloom_prefilter
from tideline.sources.output import append, replace
from tideline.sources.staging import stage
from tideline.store.keyed import KeyedTable
from tideline.store.workspace import Workspace
from tideline.streaming.inbox import Inbox, iter_inbox_updates, foreach_batch_sink

FEED_SCHEMA = (
    "dataset_id bigint, published_date string, poll_id bigint, download_url string"
)

# Counts only increase, so the row with the highest count is the latest version.
HOST_WINDOWS = KeyedTable(
    "host_windows",
    "host string, window_start timestamp_ntz, polls bigint, failed bigint, last_added bigint",
    keys=("host", "window_start"),
    order=("polls",),
)
# A recovered dataset keeps a row with zero failed polls, which supersedes its alert.
FAILURE_STREAKS = KeyedTable(
    "failure_streaks",
    "dataset_id bigint, failed_polls bigint, failing_since timestamp_ntz, last_status string, "
    "last_ok_at timestamp_ntz, version bigint",
    keys=("dataset_id",),
    order=("version",),
)
DOWNLOAD_MATCHES = KeyedTable(
    "download_matches",
    "poll_id bigint, download_url string, polled_at timestamp_ntz, attempts bigint, download_id bigint, "
    "fetched_at timestamp_ntz",
    keys=("poll_id",),
    order=("attempts",),
)
DOWNLOAD_ATTEMPTS = KeyedTable(
    "download_attempts",
    "download_id bigint, download_url string, fetched_at timestamp_ntz, good boolean",
    keys=("download_id",),
    order=("fetched_at",),
)


def stream_release_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Append one notification per release to `release_feed`, which subscribers can read as a Parquet stream."""
    work = Workspace(spark, data_dir, out_dir)
    feed_path = f"{work.output.root}/release_feed"
    release_key = ["dataset_id", "published_date"]
    # Stateful queries run without adaptive query execution, so salt the key to spread skewed releases over all cores.
    salt = F.pmod(F.hash("poll_id"), spark.sparkContext.defaultParallelism)
    for source in iter_inbox_updates(work, inbox, "catalog_polls"):
        notifications = (
            catalogs.select_source(source.read(spark, "catalog_polls"))
            .where("status = 'ok'")
            .select(*release_key, "poll_id", "download_url", salt.alias("salt"))
            .dropDuplicates([*release_key, "salt"])
            .drop("salt")
            .dropDuplicates(release_key)
        )
        source.run(
            work,
            "release_feed",
            notifications.writeStream.format("parquet").option("path", feed_path),
        )
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path)


def _update_host_windows(work: Workspace, new_polls: DataFrame) -> None:
    """Add a batch's poll counts to the host totals, pre-aggregating by dataset and window to reduce join skew.

    For idempotency, each total stores the minimum poll id of its last batch in `last_added` and skips a replay of it.
    """
    window_start = F.window("polled_at", "24 hours", "6 hours")["start"].alias(
        "window_start"
    )
    counts = new_polls.groupBy("dataset_id", window_start).agg(
        F.count("*").alias("polls"),
        F.count_if("unreadable").alias("failed"),
        F.min("poll_id").alias("lowest"),
    )
    hosts = catalogs.dataset_hosts(
        bloom_prefilter(work["datasets"], new_polls, ["dataset_id"])
    )
    delta = skew_join(counts, hosts, ["dataset_id"]).groupBy(*HOST_WINDOWS.keys)
    delta = stage(
        delta.agg(
            *map(
                F.expr,
                (
                    "sum(polls) AS polls",
                    "sum(failed) AS failed",
                    "min(lowest) AS lowest",
                ),
            )
        )
    )
    totals = (
        union_by_name(HOST_WINDOWS.read_keys(work.output, delta), delta)
        .groupBy(*HOST_WINDOWS.keys)
        .sum()
    )
    totals = totals.toDF(
        *HOST_WINDOWS.keys, "polls", "failed", "added_before", "last_added"
    )
    changed = totals.where(
        "last_added IS NOT NULL AND NOT last_added <=> added_before"
    ).drop("added_before")
    work.output.publish([HOST_WINDOWS.upsert(work.output, changed)])


def stream_host_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Track each portal's unreadable poll rate over 24-hour windows sliding by 6 hours, including late polls."""
    work = Workspace(spark, data_dir, out_dir)
    for source in iter_inbox_updates(work, inbox, "catalog_polls"):
        polls = catalogs.with_resources(source.read(spark, "catalog_polls"), "id")
        new_polls = polls.select(
            *POLL_COLUMNS, F.isnull("resources").alias("unreadable")
        ).dropDuplicates(["poll_id"])
        source.run(
            work,
            "host_failures",
            foreach_batch_sink(work, new_polls, _update_host_windows),
        )
    windows = HOST_WINDOWS.read(work.reopen().output).drop("last_added")
    return windows.withColumn("failure_share", F.expr("failed / polls"))


def _update_alerts(work: Workspace, statuses: DataFrame) -> None:
    """Recompute failure streaks for only the datasets in this batch, and periodically prune obsolete polls."""
    output = work.output
    saved = work.output.read("open_polls", statuses.schema)
    previous_polls = semi_join(
        bloom_prefilter(saved, statuses, ["dataset_id"]), statuses, ["dataset_id"]
    )
    open_polls = stage(
        monitoring.polls_since_last_success(previous_polls.unionByName(statuses))
    )
    if len(output.paths("open_polls")) < FAILURE_STREAKS.max_parts:
        polls_write = append("open_polls", semi_join(open_polls, statuses, ["poll_id"]))
    else:
        polls_write = replace(
            "open_polls",
            monitoring.polls_since_last_success(saved.unionByName(open_polls)),
        )
    streaks = monitoring.failure_streaks(open_polls).withColumn(
        "version", F.lit(output.version).cast("bigint")
    )
    output.publish([polls_write, FAILURE_STREAKS.upsert(output, streaks)])


def stream_failing_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Maintain alerts in `failure_streaks` for datasets whose latest polls returned no usable release."""
    work = Workspace(spark, data_dir, out_dir)
    for source in iter_inbox_updates(work, inbox, "catalog_polls"):
        statuses = catalogs.select_source(source.read(spark, "catalog_polls")).select(
            *POLL_COLUMNS, "status"
        )
        source.run(
            work, "failing_sources", foreach_batch_sink(work, statuses, _update_alerts)
        )
    return (
        FAILURE_STREAKS.read(work.reopen().output)
        .where("failed_polls > 0")
        .drop("version")
    )


def _update_download_matches(work: Workspace, arrivals: DataFrame) -> None:
    """Match new polls to download attempts, and rematch saved polls that share a new attempt's URL and time window."""
    output = work.output
    join_keys = ["download_url", "period"]
    poll_cols = ["poll_id", "download_url", "polled_at"]
    new_attempts = arrivals.where("poll_id IS NULL").drop("poll_id", "polled_at")

    def read_candidates(
        table: KeyedTable, time_col: str, df: DataFrame, df_time_col: str, *offsets: int
    ) -> DataFrame:
        """Read the saved rows that match the staged `df` on URL and period, pruning other days from the scan."""
        (days,) = df.select(payloads.days_around(df_time_col)).first()
        saved = table.versions(output).where(
            payloads.date_range_predicate(time_col, days)
        )
        keys = payloads.with_period(df, df_time_col, *offsets)
        return semi_join(
            bloom_prefilter(payloads.with_period(saved, time_col), keys, join_keys),
            keys,
            join_keys,
        ).drop("period")

    affected = read_candidates(
        DOWNLOAD_MATCHES, "polled_at", new_attempts, "fetched_at", -1, 0
    )
    polls = stage(
        arrivals.where("poll_id IS NOT NULL")
        .select(*poll_cols)
        .union(affected.select(*poll_cols))
        .distinct()
    )
    attempts = read_candidates(
        DOWNLOAD_ATTEMPTS, "fetched_at", polls, "polled_at", 0, 1
    ).unionByName(new_attempts)
    matches = payloads.match_attempts(polls, attempts)
    output.publish(
        [
            DOWNLOAD_MATCHES.upsert(output, matches),
            DOWNLOAD_ATTEMPTS.upsert(output, new_attempts),
        ]
    )


def stream_match_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Match announced releases to download attempts as both arrive, keeping releases with no successful download.

    Either side may arrive first, with unbounded delay. A stream-stream join would have to keep both logs in state and
    would fan out on skewed URLs, so both sides are stored in tables instead.
    """
    work = Workspace(spark, data_dir, out_dir)
    for source in iter_inbox_updates(work, inbox, "catalog_polls", "downloads"):
        polls = catalogs.select_source(source.read(spark, "catalog_polls")).where(
            "status = 'ok'"
        )
        attempts = payloads.download_attempts(source.read(spark, "downloads"))
        arrivals = union_by_name(
            polls.select("poll_id", "download_url", "polled_at"),
            attempts.select("download_id", "download_url", "fetched_at", "good"),
        )
        source.run(
            work,
            "match_downloads",
            foreach_batch_sink(work, arrivals, _update_download_matches),
        )
    return DOWNLOAD_MATCHES.read(work.reopen().output).select(
        "poll_id",
        F.col("download_url").alias("url"),
        "attempts",
        "download_id",
        seconds_between("polled_at", "fetched_at").alias("wait_seconds"),
    )
