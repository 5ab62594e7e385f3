"""Streaming jobs that write to the store or maintain an up-to-date copy of its files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import contents, history, payloads, sync, writes
from tideline.operators.history import COMMIT_KEY, FILE_KEY
from tideline.operators.joins import lookup, bloom_prefilter
from tideline.operators.links import Histories
from tideline.plans.writes import commit_requests
from tideline.sources.output import Write
from tideline.sources.staging import stage_with_metrics
from tideline.store import outcomes
from tideline.store.keyed import KeyedTable
from tideline.store.state import TrackedWorkspace
from tideline.store.workspace import Workspace
from tideline.streaming.inbox import Inbox, iter_inbox_updates, foreach_batch_sink

# Both tables keep a tombstone for each deleted file, so a late-arriving older version cannot restore it.
BRANCH_FILES = KeyedTable(
    "branch_files",
    "repo string, path string, blob_sha string, size bigint, seq bigint, commit_id string",
    keys=("repo", "path"),
    order=("seq",),
)
FILE_MIRROR = KeyedTable(
    "file_mirror",
    "repo string, ref string, path string, response_id bigint, fetched_at timestamp_ntz, sha string, content string, "
    "status string",
    keys=("repo", "ref", "path"),
    order=("fetched_at", "response_id"),
)


def _sync_batch(work: Workspace, sources: DataFrame) -> None:
    datasets = bloom_prefilter(
        work.about(sources.select("dataset_id"))["datasets"], sources, ["dataset_id"]
    )
    releases, (days,) = stage_with_metrics(
        sync.releases_per_poll(datasets, sources), payloads.days_around("polled_at")
    )
    downloads = work["downloads"].where(
        payloads.date_range_predicate("fetched_at", days)
    )

    def plan_writes(current: Workspace) -> list[list[Write]]:
        validated = sync.validate_releases(releases, downloads, current)
        failed = current.append_new(
            "failed_polls",
            sync.get_failed_releases(validated),
            releases.select("poll_id"),
        )
        _, new_commits = sync.build_release_commits(validated, downloads, current)
        return current.commit_steps(new_commits, together_with=[failed])

    work.save_retrying(plan_writes)


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Commit each new release as its poll arrives and return the committed data files. Failures go to `failed_polls`.

    Releases whose file is already live are skipped, so a replayed batch commits nothing. The first batch saves the
    store's branch heads and live paths, and later batches look up their keys there instead of scanning history.
    """
    work = TrackedWorkspace(spark, data_dir, out_dir, keep_state=True)
    for source in iter_inbox_updates(work, inbox, "catalog_polls"):
        source.run(
            work,
            "sync",
            foreach_batch_sink(
                work,
                sync.poll_sources(source.read(spark, "catalog_polls")),
                _sync_batch,
            ),
        )

    work = work.reopen()
    is_pointer = F.col("path").endswith(f"/{sync.POINTER_NAME}")
    changes = work.saved("file_changes")
    sync_commits = work.added_commits().where(F.col("author_name") == sync.AUTHOR)
    data_files = history.change_log(
        sync_commits, changes.where(~is_pointer), "commit_id"
    )
    with_pointers = lookup(
        data_files,
        changes.where(is_pointer).selectExpr(*COMMIT_KEY, "path AS pointer"),
        COMMIT_KEY,
    )
    return with_pointers.groupBy(*FILE_KEY).agg(
        F.count("*").alias("commit_count"),
        F.bool_and(F.isnotnull("pointer")).alias("with_pointer"),
        F.max_by("blob_sha", "seq").alias("blob_sha"),
    )


def stream_commit_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Commit each multi-file request exactly once as it arrives, keeping every branch's history linear."""
    work = TrackedWorkspace(spark, data_dir, out_dir, keep_state=True)
    for source in iter_inbox_updates(work, inbox, "write_requests"):
        requests = source.read(spark, "write_requests").where("kind = 'commit'")
        source.run(
            work, "commit_files", foreach_batch_sink(work, requests, commit_requests)
        )

    work = work.reopen()
    commit_outcomes = outcomes.read_outcomes(work, "write").where("kind = 'commit'")
    checked = writes.with_commit_checks(
        commit_outcomes, Histories(work.saved("commits"))
    )
    return checked.select(
        "request_id", "status", "upserts", "deletes", "commit_count", "seq"
    )


def _merge_commits(work: Workspace, commits: DataFrame) -> None:
    changes = bloom_prefilter(
        work.about(commits.select(*COMMIT_KEY))["file_changes"], commits, COMMIT_KEY
    )
    log = history.change_log(
        history.filter_default_branch(commits, work["repos"]),
        changes,
        "size",
        "commit_id",
    )
    work.output.publish([BRANCH_FILES.upsert(work.output, log.drop("branch"))])


def stream_branch_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Maintain a table of each default branch's current files from commits that may arrive out of order."""
    work = Workspace(spark, data_dir, out_dir)
    for source in iter_inbox_updates(work, inbox, "commits"):
        commits = source.read(spark, "commits").select(*COMMIT_KEY, "branch", "seq")
        source.run(
            work, "branch_files", foreach_batch_sink(work, commits, _merge_commits)
        )
    return BRANCH_FILES.read(work.reopen().output).where("blob_sha IS NOT NULL")


def _merge_responses(work: Workspace, decoded: DataFrame) -> None:
    output = work.output
    files = decoded.where("status != 'error'").drop("http_status", "body")
    failed = contents.failed_answers(decoded).distinct()
    output.publish(
        [
            FILE_MIRROR.upsert(output, files),
            output.append_new("failed_answers", failed, ["response_id"]),
        ]
    )


def stream_file_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Mirror remote files from read responses: upsert found files, delete missing ones, and quarantine failures."""
    work = Workspace(spark, data_dir, out_dir)
    for source in iter_inbox_updates(work, inbox, "content_responses"):
        decoded = contents.decode_responses(source.read(spark, "content_responses"))
        source.run(
            work, "file_mirror", foreach_batch_sink(work, decoded, _merge_responses)
        )
    return (
        FILE_MIRROR.read(work.reopen().output).where("status = 'exists'").drop("status")
    )
