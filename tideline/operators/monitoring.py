"""Portal availability and freshness metrics. `statuses` is the output of `catalogs.poll_statuses`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.dates import parse_date, seconds_between
from tideline.functions.paths import url_host
from tideline.operators import catalogs, history
from tideline.operators.catalogs import POLL_ORDER
from tideline.operators.history import FILE_KEY
from tideline.operators.joins import lookup, skew_join
from tideline.operators.ordered import first_after, scan, sum_after, sum_before


def source_outages(statuses: DataFrame) -> DataFrame:
    """Return one row per outage: consecutive failed polls, grouped by the next successful poll."""
    ok_poll = F.when(F.col("status") == "ok", F.struct(*POLL_ORDER))
    polls = scan(statuses, ["dataset_id"], POLL_ORDER, recovery=first_after(ok_poll))
    outages = (
        polls.where("status != 'ok'")
        .groupBy("dataset_id", "recovery")
        .agg(
            F.min(F.struct(*POLL_ORDER, "status")).alias("first"),
            F.max("polled_at").alias("last_failed_at"),
            F.count("*").alias("failed_polls"),
        )
    )
    return outages.selectExpr(
        "dataset_id",
        "first.poll_id AS first_poll_id",
        "first.polled_at AS started_at",
        "first.status AS first_status",
        "last_failed_at",
        "failed_polls",
        "recovery.polled_at AS recovered_at",
    )


def source_health(statuses: DataFrame, datasets: DataFrame) -> DataFrame:
    """Roll up poll outcomes by host and week, by host, and overall."""
    outcomes = ("ok", *catalogs.SOURCE_FAILURES)
    weekly = statuses.groupBy(
        "dataset_id", F.expr("trunc(date(polled_at), 'week') AS week")
    ).agg(
        F.count("*").alias("polls"),
        *(
            F.count_if(F.col("status") == outcome).alias(outcome)
            for outcome in outcomes
        ),
    )
    totals = (
        skew_join(weekly, catalogs.dataset_hosts(datasets), ["dataset_id"])
        .rollup("host", "week")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'host' ELSE 'all' END AS level"
            ),
            F.count_distinct("dataset_id").alias("dataset_count"),
            *(F.sum(name).alias(name) for name in ("polls", *outcomes)),
        )
    )
    return totals.selectExpr(
        "level",
        "host",
        "week",
        "polls",
        "dataset_count",
        *outcomes,
        "ok / polls AS ok_share",
    )


def release_cadence(polls: DataFrame) -> DataFrame:
    """Compute each dataset's release frequency, and flag it overdue if the current gap exceeds all previous gaps."""
    sources = catalogs.select_source(polls)
    release_days = sources.groupBy(
        "dataset_id", parse_date("published_date").alias("day")
    ).agg(F.max("polled_at").alias("polled_at"))
    # A plain window is safe from skew here: each partition has at most one row per calendar day.
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("dataset_id").orderBy("day"))
    )
    cadence = (
        release_days.withColumn("gap", gap_days)
        .groupBy("dataset_id")
        .agg(
            F.count("day").alias("releases"),
            F.max("day").alias("latest_release"),
            F.avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.datediff(F.max("polled_at").cast("date"), F.max("day")).alias("age_days"),
        )
    )
    return cadence.where("releases > 0").withColumn(
        "overdue", F.expr("age_days > max_gap_days")
    )


def sync_lag(announced: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Count announced and stored releases per host, and compute exact quantiles of the sync lag in seconds."""
    files = (
        history.change_log(
            *history.prune_history_by_paths(announced, commits, changes), "author_date"
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("max_by(blob_sha IS NOT NULL, seq) AS live"),
            F.expr(
                "min_by(author_date, seq) FILTER (WHERE blob_sha IS NOT NULL) AS first_written"
            ),
        )
    )
    lags = lookup(announced, files.where("live"), FILE_KEY).select(
        url_host("source_url").alias("host"),
        seconds_between("first_seen", "first_written").alias("lag"),
    )
    histogram = lags.groupBy("host", "lag").agg(
        F.count("*").alias("announced"), F.count("lag").alias("stored")
    )
    ranked = scan(
        histogram,
        ["host"],
        ["lag"],
        below=sum_before("stored"),
        above=sum_after("stored"),
    )
    cumulative_count = F.expr("coalesce(below, 0) + stored")
    total_count = cumulative_count + F.expr("coalesce(above, 0)")

    def quantile(numerator: int, denominator: int) -> Column:
        return F.min(
            F.when(
                cumulative_count * denominator >= total_count * numerator, F.col("lag")
            )
        )

    return ranked.groupBy("host").agg(
        F.sum("announced").alias("announced"),
        F.sum("stored").alias("stored"),
        quantile(1, 2).alias("median_lag"),
        quantile(19, 20).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def polls_since_last_success(statuses: DataFrame) -> DataFrame:
    """Drop polls before each dataset's last successful poll. Late-arriving data cannot make them relevant again."""
    last_ok = (
        statuses.where("status = 'ok'")
        .groupBy("dataset_id")
        .agg(F.max(F.struct(*POLL_ORDER)).alias("last_ok"))
    )
    joined = lookup(statuses, last_ok, ["dataset_id"])
    return (
        joined.where(F.isnull("last_ok") | (F.struct(*POLL_ORDER) >= F.col("last_ok")))
        .drop("last_ok")
        .distinct()
    )


def failure_streaks(recent_statuses: DataFrame) -> DataFrame:
    """Compute the length and start time of each dataset's current failure streak from `polls_since_last_success`."""
    return recent_statuses.groupBy("dataset_id").agg(
        F.expr("count_if(status != 'ok') AS failed_polls"),
        F.expr("min(polled_at) FILTER (WHERE status != 'ok') AS failing_since"),
        F.max_by("status", F.struct(*POLL_ORDER)).alias("last_status"),
        F.expr("max(polled_at) FILTER (WHERE status = 'ok') AS last_ok_at"),
    )
