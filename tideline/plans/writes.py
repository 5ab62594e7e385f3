"""Jobs that apply write requests to the store. Set `requests_path` to read the requests from a separate location."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import history, writes
from tideline.operators.commits import NewCommits, history_rows
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import lookup, semi_join, skew_join
from tideline.session import run_concurrently
from tideline.sources.output import Write
from tideline.sources.staging import stage
from tideline.store import outcomes
from tideline.store.layout import append
from tideline.store.state import TrackedWorkspace
from tideline.store.workspace import Workspace

# Success message templates for single-file requests, keyed by request kind.
RESULT_MESSAGES = {
    "create": "%s has been created successfully.",
    "update": "%s has been updated successfully.",
    "delete": "%s has been deleted successfully.",
}


def _requests(work: Workspace, path: str | None, *kinds: str) -> DataFrame:
    return work.read("write_requests", path).where(F.col("kind").isin(*kinds))


def _build_write_batches(
    work: Workspace,
    sequenced_calls: DataFrame,
    changes: DataFrame,
    uploads: DataFrame | None,
) -> list[list[Write]]:
    """Build the batches that save sequenced write calls. `uploads` holds the requests with their content, if any."""
    edits = writes.accepted_edits(sequenced_calls)
    blobs = None if uploads is None else partial(writes.new_blobs, uploads, edits, work)
    new_commits = NewCommits(
        blobs, changes, history_rows(sequenced_calls, "requested_at"), touched=edits
    )
    return work.commit_steps(
        new_commits, together_with=[outcomes.record(work, sequenced_calls, "write")]
    )


def multi_file_steps(work: Workspace, requests: DataFrame) -> list[list[Write]]:
    """Build the write batches for pending multi-file requests: blobs, file changes, then commits."""
    pending = outcomes.get_pending_requests(work, "write", requests)
    return _build_write_batches(
        work, *writes.multi_file_commits(pending, work), pending
    )


def in_order_steps(work: Workspace, requests: DataFrame) -> list[list[Write]]:
    """Build the write batches for pending requests of any kind, applied in order so each sees earlier writes."""
    pending = outcomes.get_pending_requests(work, "write", requests)
    sequenced_calls = writes.number_commits(writes.validate_in_order(pending, work))
    return _build_write_batches(
        work, sequenced_calls, writes.accepted_changes(sequenced_calls), pending
    )


def _build_single_file_batches(
    work: Workspace, requests: DataFrame, has_contents: bool
) -> list[list[Write]]:
    pending = outcomes.get_pending_requests(work, "write", requests)
    sequenced_calls = writes.number_commits(
        writes.validate_against_store(writes.build_write_calls(pending), work)
    )
    return _build_write_batches(
        work,
        sequenced_calls,
        writes.accepted_changes(sequenced_calls),
        pending if has_contents else None,
    )


def commit_requests(
    work: Workspace,
    requests: DataFrame,
    attempts: int = 10,
    steps: Callable[..., list[list[Write]]] = multi_file_steps,
) -> Workspace:
    """Commit requests on top of the latest branch heads, retrying on conflict, and return the updated workspace."""
    if outcomes.all_processed(work, "write", requests):
        return work
    return work.save_retrying(partial(steps, requests=requests), attempts)


def commit_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Apply each multi-file request as a single commit of upserts and deletes on its branch head."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    requests = _requests(work, requests_path, "commit")
    results = outcomes.answers(commit_requests(work, requests), "write", requests)
    return results.select(
        "request_id",
        "status",
        "seq",
        "parent_request_id",
        "upserts",
        "deletes",
        "commit_id",
    )


def _write_single_files(
    work: Workspace, requests_path: str | None, kind: str
) -> DataFrame:
    requests = _requests(work, requests_path, kind)
    work = commit_requests(
        work,
        requests,
        steps=partial(_build_single_file_batches, has_contents=kind != "delete"),
    )
    success_message = F.when(
        F.col("status") == "ok", F.format_string(RESULT_MESSAGES[kind], "path")
    )
    return outcomes.answers(work, "write", requests).select(
        "request_id",
        "status",
        "blob_sha",
        "size",
        "seq",
        success_message.alias("result"),
    )


def create_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Create files that do not already exist, with one commit per file."""
    return _write_single_files(
        TrackedWorkspace(spark, data_dir, out_dir), requests_path, "create"
    )


def update_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Update files whose current hash matches the request's expected hash, with one commit per file."""
    return _write_single_files(
        TrackedWorkspace(spark, data_dir, out_dir), requests_path, "update"
    )


def delete_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Delete files whose current hash matches the request's expected hash, with one commit per file."""
    report = _write_single_files(
        TrackedWorkspace(spark, data_dir, out_dir), requests_path, "delete"
    )
    return report.drop("blob_sha", "size")


def apply_writes_in_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Apply a mixed queue of creates, updates, deletes and multi-file commits in order, so each sees earlier writes."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    requests = _requests(work, requests_path, *writes.WRITE_KINDS)
    results = outcomes.answers(
        commit_requests(work, requests, steps=in_order_steps), "write", requests
    )
    return results.select("request_id", "kind", "status", "seq", "blob_sha")


def edit_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Read each file's hash, use it for a conditional update or delete, then read the file back from the store.

    Callers do not need to supply a hash. The initial reads are saved in `edit_reads`, so a rerun uses the same hashes.
    If several edits read the same version of a file, each is applied only if that version is still current.
    """
    work = TrackedWorkspace(spark, data_dir, out_dir)
    requests = _requests(work, requests_path, "update", "delete").drop("sha")
    requested_files = stage(requests.select("request_id", *FILE_KEY).distinct())
    initial_reads = lookup(requested_files, work.live_files(requested_files), FILE_KEY)
    initial_reads = initial_reads.selectExpr("request_id", "live_sha AS sha")
    work.output.publish(
        [work.output.append_new("edit_reads", initial_reads, ["request_id"])]
    )
    initial_reads = work.output.read("edit_reads")

    work = commit_requests(
        work, skew_join(requests, initial_reads, ["request_id"]), steps=in_order_steps
    )
    final_reads = lookup(requested_files, work.live_files(requested_files), FILE_KEY)
    final_reads = final_reads.selectExpr(
        "request_id", "live_sha IS NOT NULL AS file_exists", "live_sha AS blob_sha"
    )
    report = (
        outcomes.read_outcomes(work, "write")
        .select("request_id", "kind", "status")
        .join(initial_reads, "request_id")
    )
    report = report.selectExpr("request_id", "kind", "sha AS read_sha", "status").join(
        final_reads, "request_id"
    )
    return history.with_content(report, work.contents)


def write_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: interrupt a write before it commits, restart it, resubmit it, and report per branch."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    requests = _requests(work, requests_path, "commit")
    *pre_commit_batches, _ = multi_file_steps(work, requests)
    work.output.publish(*pre_commit_batches)
    recovered_work = commit_requests(work.reopen(), requests)
    work = commit_requests(recovered_work.reopen(), requests)

    accepted = outcomes.answers(work, "write", requests).where("status = 'ok'")
    new_commits = stage(
        semi_join(work.saved("commits"), accepted, [*BRANCH_KEY, "commit_id"]).select(
            *COMMIT_KEY, "branch", "seq"
        )
    )
    return writes.branch_report(
        new_commits,
        work.histories().expanded(new_commits),
        work["file_changes"],
        work["blobs"],
    )


def concurrent_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
    writers: int = 2,
) -> DataFrame:
    """Commit multi-file requests using concurrent writers, with the requests hash-partitioned by author.

    If a writer's branch heads have advanced since it read them, its write is rejected and it retries. The report is
    read from the store and shows each request's commit count and whether its commit's parent is the preceding row.
    """
    work = TrackedWorkspace(spark, data_dir, out_dir).reopen()
    requests = _requests(work, requests_path, "commit").withColumn(
        "writer", F.pmod(F.hash("author_name"), writers)
    )

    def run_writer(writer_id: int) -> None:
        commit_requests(
            work.reopen(),
            requests.where(F.col("writer") == writer_id),
            attempts=10 * writers,
        )

    run_concurrently(
        spark, [partial(run_writer, writer_id) for writer_id in range(writers)]
    )
    work = work.reopen()
    results = skew_join(
        outcomes.read_outcomes(work, "write"),
        requests.select("request_id", "writer").distinct(),
        ["request_id"],
    )
    report = writes.with_commit_checks(results, work.histories())
    return report.select(
        "request_id", "writer", "status", "commit_id", "commit_count", "follows_parent"
    )


def build_blobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Hash the file contents in the pending multi-file requests and write the blobs that are not yet stored."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    requests = _requests(work, requests_path, "commit")
    blob_usage = stage(writes.count_blob_uses(requests, work["blobs"]))
    work.save(
        [
            append(
                "blobs",
                writes.new_blobs(requests, blob_usage, work),
                exclusive=["blob_sha"],
            )
        ]
    )
    return blob_usage


def apply_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Preview each branch's files with the pending multi-file requests applied, without writing to the store."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    pending = outcomes.get_pending_requests(
        work, "write", _requests(work, requests_path, "commit")
    )
    accepted = writes.validate_commits(
        writes.build_write_calls(pending), work.heads(pending)
    ).where("status = 'ok'")
    return writes.apply_changes(accepted, work.histories(), work["file_changes"])
