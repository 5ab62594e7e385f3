"""Storage and usage metrics for the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.paths import extension, repo_owner
from tideline.functions.text import byte_size
from tideline.operators import forks, history
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY
from tideline.operators.joins import lookup
from tideline.operators.links import Histories
from tideline.sources.staging import stage

# 2^14 registers give a standard error of about 0.8%, and the sketches of small groups stay small and nearly exact.
SKETCH_BITS = 14

# The rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 10_000


def _written_versions(changes: DataFrame, *columns: str) -> DataFrame:
    return (
        changes.where("blob_sha IS NOT NULL")
        .select(*COMMIT_KEY, "path", *columns)
        .distinct()
    )


def storage_usage(changes: DataFrame, blobs: DataFrame) -> DataFrame:
    """Compute each repo's logical (all file versions), stored (distinct blobs) and exclusive (unshared blobs) bytes."""
    ref_counts = (
        _written_versions(changes, "blob_sha")
        .groupBy("repo", "blob_sha")
        .agg(F.count("*").alias("uses"))
    )
    total_ref_counts = ref_counts.groupBy("blob_sha").agg(
        F.sum("uses").alias("all_uses")
    )
    blob_stats = total_ref_counts.join(
        blobs.select("blob_sha", "size"), "blob_sha", "left"
    ).fillna({"size": 0})
    return (
        lookup(ref_counts, blob_stats, ["blob_sha"])
        .groupBy("repo")
        .agg(
            F.expr("sum(uses) AS versions"),
            F.expr("sum(uses * size) AS logical_bytes"),
            F.expr("count(*) AS distinct_blobs"),
            F.expr("sum(size) AS stored_bytes"),
            F.expr("sum(IF(uses = all_uses, size, 0)) AS exclusive_bytes"),
        )
    )


def repo_inventory(
    repos: DataFrame,
    tags: DataFrame,
    histories: Histories,
    changes: DataFrame,
    blobs: DataFrame,
) -> DataFrame:
    """Count each repo's branches, history rows, tags, file versions and content bytes. Assumes no duplicate rows."""
    ref_counts = changes.groupBy("repo", "blob_sha").agg(
        F.count("blob_sha").alias("versions")
    )
    blob_stats = lookup(
        ref_counts,
        blobs.select("blob_sha", byte_size("content").alias("size")),
        ["blob_sha"],
    )
    metrics = union_by_name(
        repos.select("repo", "default_branch"),
        _branch_lengths(histories).withColumn("branches", F.lit(1)),
        tags.selectExpr("repo", "1 AS tags"),
        blob_stats.selectExpr("repo", "versions", "versions * size AS content_bytes"),
    )
    metric_names = "branches", "history_rows", "tags", "versions", "content_bytes"
    totals = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names)
    return metrics.groupBy("repo").agg(
        F.max("default_branch").alias("default_branch"), *totals
    )


def _branch_lengths(histories: Histories) -> DataFrame:
    if histories.links is None:
        return histories.commits.groupBy(*BRANCH_KEY).agg(
            F.count("*").alias("history_rows")
        )
    rows = histories.marked_rows().selectExpr(
        *BRANCH_KEY, "seq", "living", "1L AS history_rows"
    )
    return forks.totals_at_heads(histories, rows, [], ["history_rows"], [])


def activity_sketches(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the `files` and `contents` written per owner and month."""
    log = history.change_log(commits, changes, "author_date")
    month = F.expr("trunc(date(author_date), 'month') AS month_start")
    return log.groupBy(repo_owner("repo").alias("owner"), month).agg(
        F.hll_sketch_agg(F.xxhash64("repo", "path"), SKETCH_BITS).alias("files"),
        F.hll_sketch_agg(
            F.when(F.isnotnull("blob_sha"), F.xxhash64("blob_sha")), SKETCH_BITS
        ).alias("contents"),
    )


def activity_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per owner and month, plus an all-time rollup row per owner with a null month."""
    sketch_columns = ("files", "contents")
    owner_rollup = sketches.groupBy("owner").agg(
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns)
    )
    return sketches.unionByName(owner_rollup, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def size_quantiles(changes: DataFrame) -> DataFrame:
    """Compute the version count, maximum size and approximate size quantiles per file extension."""
    sizes = _written_versions(changes, "size").where("size IS NOT NULL")
    size_stats = sizes.groupBy(extension("path").alias("extension")).agg(
        F.count("*").alias("versions"),
        F.max("size").alias("max_size"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return size_stats.selectExpr(
        "extension",
        "versions",
        "max_size",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )


def hot_reads(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the files that account for at least `min_share` of all file reads.

    Deduplicating requests already requires a full shuffle, so exact counts cost little more than a sketch.
    """
    reads = requests.where(
        "kind IN ('file', 'last_commit') AND path IS NOT NULL"
    ).select("request_id", "repo", "path")
    counts = stage(
        reads.distinct().groupBy("repo", "path").agg(F.count("*").alias("read_count"))
    )
    return counts.where(
        F.col("read_count") >= counts.select(F.sum("read_count") * min_share).scalar()
    )
