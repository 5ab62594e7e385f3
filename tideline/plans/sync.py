"""Sync jobs that commit each newly published release to the store, along with a pointer file that references it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import history, sync
from tideline.operators.history import COMMIT_KEY
from tideline.operators.joins import lookup, skew_join
from tideline.sources.output import append, replace
from tideline.sources.staging import stage
from tideline.sources.web import FetchOptions, fetch_urls, replay_urls
from tideline.store.state import TrackedWorkspace
from tideline.store.workspace import Workspace

_REPORT_COLUMNS = ["dataset_id", "status", "path", "blob_sha", "pointer", "message"]


def _get_latest_releases(work: Workspace) -> DataFrame:
    return stage(
        sync.releases_per_dataset(
            work["datasets"], sync.latest_sources(work["catalog_polls"])
        )
    )


def _classify_releases(work: Workspace, releases: DataFrame) -> DataFrame:
    return sync.validate_releases(releases, work["downloads"], work)


def _commit_releases(
    work: Workspace, classified: DataFrame, downloads: DataFrame, **options
) -> DataFrame:
    report, new_commits = sync.build_release_commits(
        classified, downloads, work, **options
    )
    work.save(
        *work.commit_steps(
            new_commits,
            together_with=[
                replace("sync_errors", sync.get_failed_releases(classified))
            ],
        )
    )
    return report


def sync_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Commit the release from each dataset's latest poll unless already stored. Write failures to `sync_errors`."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    return _commit_releases(
        work, _classify_releases(work, _get_latest_releases(work)), work["downloads"]
    ).select(*_REPORT_COLUMNS)


def sync_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill every release in the poll history, as if the sync had run after each poll."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    releases = stage(
        sync.releases_per_poll(
            work["datasets"], sync.poll_sources(work["catalog_polls"])
        )
    )
    report = _commit_releases(
        work, _classify_releases(work, releases), work["downloads"]
    )
    report_with_seq = lookup(
        report, work.saved("commits").select(*COMMIT_KEY, "seq"), COMMIT_KEY
    )
    return report_with_seq.select(
        "poll_id", "dataset_id", "status", "path", "blob_sha", "seq"
    )


def upload_releases(work: Workspace) -> None:
    """Run only the first step of a sync: write the new blobs without advancing any branch head."""
    _, new_commits = sync.build_release_commits(
        _classify_releases(work, _get_latest_releases(work)), work["downloads"], work
    )
    work.output.publish(
        work.upload_steps(new_commits.blobs, new_commits.file_changes)[0]
    )


def sync_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a sync that is interrupted after writing its blobs, resume it, and return the committed files."""
    interrupted_work = TrackedWorkspace(spark, data_dir, out_dir)
    upload_releases(interrupted_work)
    sync_datasets(spark, data_dir, interrupted_work.output.root)
    work = interrupted_work.reopen()
    files = history.change_log(work.added_commits(), work.saved("file_changes"), "size")
    return files.select("repo", "branch", "seq", "path", "blob_sha", "size")


def sync_live_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schemes: str = "http,https",
    private_hosts: bool = False,
    timeout_seconds: float = 30.0,
    requests_per_host: int = 4,
    retries: int = 2,
    answers_path: str | None = None,
) -> DataFrame:
    """Fetch every catalog and each new release from the portals, log the responses, and sync the releases.

    Datasets are processed in ID order. Each URL is fetched once, and already stored releases are not downloaded.
    Responses are appended to the `catalog_polls` and `downloads` tables. If `answers_path` points to a
    `portal_answers` table, its recorded responses are replayed and no network requests are made.
    """
    work = TrackedWorkspace(spark, data_dir, out_dir)
    options = FetchOptions(
        tuple(schemes.split(",")),
        private_hosts,
        timeout_seconds,
        requests_per_host,
        retries,
    )
    datasets = work["datasets"]
    order_cols = ["dataset_id"]
    fetch = (
        partial(replay_urls, recorded=work.read("portal_answers", answers_path))
        if answers_path
        else fetch_urls
    )

    sources = datasets.selectExpr("dataset_id", "source_url AS url")
    polls = skew_join(sources, stage(fetch(sources, options)), ["url"]).selectExpr(
        "*",
        "xxhash64(dataset_id, fetched_at) AS poll_id",
        "fetched_at AS polled_at",
        "fetched_at AS landed_at",
        "content AS body",
    )
    releases = stage(sync.releases_per_dataset(datasets, sync.poll_sources(polls)))
    download_urls = (
        sync.check_stored(releases, work)
        .where("status = 'new'")
        .selectExpr("download_url AS url")
    )
    downloads = stage(
        fetch(download_urls, options).withColumn(
            "download_id", F.xxhash64("url", "fetched_at")
        )
    )
    work.output.publish(
        [
            append(table, work.conform(table, df))
            for table, df in (("catalog_polls", polls), ("downloads", downloads))
        ]
    )

    # Disable the wait limit so each download matches the polls that triggered it, however long this run took.
    classified = sync.validate_releases(
        releases, downloads, work, wait=None, order=order_cols
    )
    return _commit_releases(work, classified, downloads, order=order_cols).select(
        *_REPORT_COLUMNS
    )


def sync_recorded_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `sync_live_sources` offline, replaying the responses in the input directory's `portal_answers` table."""
    return sync_live_sources(
        spark, data_dir, out_dir, answers_path=f"{data_dir}/portal_answers.parquet"
    )


def new_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which datasets have a new release and why the others were skipped, without downloading or writing."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    release_statuses = sync.check_stored(_get_latest_releases(work), work)
    return release_statuses.select(
        "dataset_id", "poll_id", "status", "path", "download_url"
    )


def render_pointer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the sync and return the exact data file and pointer file that each new release would commit."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    return sync.render_files(
        _classify_releases(work, _get_latest_releases(work)), work["downloads"]
    )


def route_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each dataset in a sync run to `sync_errors` or `sync_passed` and return the errors. Creates no commits."""
    work = TrackedWorkspace(spark, data_dir, out_dir)
    classified = _classify_releases(work, _get_latest_releases(work))
    passed = classified.where(~sync.has_failed()).select(
        "dataset_id", "poll_id", "status", "path", "download_url"
    )
    work.output.publish(
        [
            replace("sync_errors", sync.get_failed_releases(classified)),
            replace("sync_passed", passed),
        ]
    )
    return work.output.read("sync_errors").drop("poll_id")


def validate_configs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find dataset settings that would make a sync fail or overwrite another dataset's files."""
    work = Workspace(spark, data_dir, out_dir)
    return sync.find_config_problems(work["datasets"], work["repos"], work.histories())
