"""Store maintenance jobs: integrity checks, garbage collection, compaction and usage reports."""

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.columns import union_by_name
from tideline.operators import branches, maintenance, usage, versions
from tideline.operators.history import COMMIT_KEY
from tideline.operators.joins import anti_join_wide_rows
from tideline.operators.links import Histories
from tideline.plans.branches import branch_requests
from tideline.plans.writes import commit_requests
from tideline.sources.landing import split_by_arrival_time
from tideline.sources.output import replace
from tideline.sources.staging import stage
from tideline.store import compaction, outcomes
from tideline.store.state import TrackedWorkspace
from tideline.store.workspace import Workspace

_REPACKED_TABLES = """
    repos repo_tags commits detached_commits branch_links branch_removals file_changes blobs request_outcomes""".split()


def check_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the store for missing commits, orphans from interrupted writes, missing or corrupt blobs and dangling refs."""
    workspace = Workspace(spark, data_dir, out_dir)
    return maintenance.check_store(
        workspace["repos"],
        workspace["repo_tags"],
        workspace.histories(),
        workspace["file_changes"],
        workspace["blobs"],
    )


def collect_garbage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Apply pending branch deletions, then drop commits and blobs that are unreachable from any branch or tag.

    The tables are replaced in one atomic batch, which is rejected if there was a concurrent write.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    requests = outcomes.get_pending_requests(
        workspace, "branch", branch_requests(workspace, requests_path, "delete")
    )
    validated = branches.validate_deletions(
        requests, workspace["repos"], workspace.histories()
    )
    histories = workspace.histories(
        also_removed=workspace.removal_markers(validated.where("status = 'ok'"))
    )
    histories = Histories(histories.commits, stage(histories.detached), histories.links)

    reachable = maintenance.reachable_history(histories, workspace["repo_tags"])
    unreachable_commits = stage(
        maintenance.unreachable_commits(
            reachable.own_rows(),
            histories.detached,
            workspace["repo_tags"],
            workspace["file_changes"],
        )
    )
    changes = anti_join_wide_rows(
        workspace["file_changes"], unreachable_commits, COMMIT_KEY
    )
    unused_blobs = stage(maintenance.unused_blobs(workspace["blobs"], changes))
    tables = {
        "commits": reachable.commits,
        "detached_commits": reachable.detached,
        "branch_links": (
            workspace["branch_links"] if reachable.links is None else reachable.links
        ),
        "branch_removals": workspace["branch_removals"].limit(0),
        "file_changes": changes,
        "blobs": anti_join_wide_rows(workspace["blobs"], unused_blobs, ["blob_sha"]),
    }
    workspace.output.publish(
        [
            *map(replace, tables, tables.values()),
            outcomes.record(workspace, validated, "branch"),
        ]
    )
    return union_by_name(
        unreachable_commits.selectExpr("'commit' AS kind", "repo", "commit_id AS item"),
        unused_blobs.selectExpr("'blob' AS kind", "blob_sha AS item", "size"),
    )


def repack_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the store into sorted, bucketed files and save each table's before and after counts to `file_counts`.

    The first run also includes the store in the input directory. Later runs merge only newly written data.
    Readers switch to the new files atomically, once these are verified to contain the same rows. Writers are not blocked.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    counts_before = {
        table: workspace.count_files(table)
        for table in _REPACKED_TABLES
        if workspace.has(table)
    }
    compaction.repack(
        workspace.output,
        {table: workspace.unreplaced_input(table) for table in counts_before},
    )
    counts = [
        (table, files_before, workspace.count_files(table))
        for table, files_before in counts_before.items()
    ]
    schema = "table_name string, files_before bigint, files_after bigint"
    return workspace.output.save(
        "file_counts", spark.createDataFrame(counts, schema).coalesce(1)
    )


def repack_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Commit pending multi-file requests in batches, repack the store and return an inventory of each repo."""
    workspace = TrackedWorkspace(spark, data_dir, out_dir)
    requests = workspace.read("write_requests", requests_path).where("kind = 'commit'")
    for batch_filter in split_by_arrival_time(requests, "requested_at", batches):
        workspace = commit_requests(workspace, requests.where(batch_filter))
    repack_tables(spark, data_dir, workspace.output.root)
    workspace = workspace.reopen()
    histories = workspace.histories()
    return usage.repo_inventory(
        workspace["repos"],
        workspace["repo_tags"],
        histories,
        workspace["file_changes"],
        workspace["blobs"],
    )


def compact_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Write `compacted_log`, squashing all history before the cutoff into one base snapshot per branch."""
    workspace = Workspace(spark, data_dir, out_dir)
    compacted = versions.compact_history(
        workspace.histories(), workspace["file_changes"], cutoff
    )
    return workspace.output.save("compacted_log", compacted)


def storage_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each repo's logical size, deduplicated size and the size of blobs that no other repo references."""
    workspace = Workspace(spark, data_dir, out_dir)
    return usage.storage_usage(workspace["file_changes"], workspace["blobs"])


def approx_repo_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save `activity_sketches` and use them to estimate distinct files and blobs written per owner and month."""
    workspace = Workspace(spark, data_dir, out_dir)
    sketches = usage.activity_sketches(
        workspace.histories().living_rows(), workspace["file_changes"]
    )
    return usage.activity_estimates(
        workspace.output.save("activity_sketches", sketches)
    )


def approx_size_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate quantiles of file version size per file type, to plan storage and upload limits."""
    return usage.size_quantiles(Workspace(spark, data_dir, out_dir)["file_changes"])


def approx_hot_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find files that account for a large share of all reads, as candidates for caching."""
    return usage.hot_reads(
        Workspace(spark, data_dir, out_dir)["read_requests"], min_share
    )
