"""Jobs that process the catalog poll log and the associated downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import catalogs, monitoring, payloads
from tideline.operators.joins import semi_join
from tideline.sources import landing
from tideline.sources.output import OutputFolder, replace
from tideline.sources.staging import stage, temporary_path
from tideline.store.keyed import KeyedTable
from tideline.store.workspace import Workspace

RESOURCES = KeyedTable(
    "resources",
    """dataset_id bigint, resource_id string, url string, format string, data_last_updated string,
    first_seen timestamp_ntz, last_seen timestamp_ntz, active boolean, last_poll_id bigint, revision int""",
    keys=("dataset_id", "resource_id"),
    order=("revision",),
)
LAST_READABLE_POLLS = KeyedTable(
    "last_readable_polls",
    "dataset_id bigint, poll_id bigint, polled_at timestamp_ntz",
    keys=("dataset_id",),
    order=("polled_at", "poll_id"),
)


def catalog_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landed_dir: str | None = None,
) -> DataFrame:
    """Parse raw catalog responses into `parsed_catalogs` and quarantine failures in `unreadable_catalogs`.

    `landed_dir` holds the responses as JSON Lines. If omitted, the recorded polls are first written to a temporary
    landing directory.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if landed_dir is None:
        landed_dir = temporary_path(spark, "landing")
        landing.land_polls(workspace["catalog_polls"], landed_dir)
    parsed_polls = stage(
        catalogs.parse_catalogs(landing.read_landed_polls(spark, landed_dir))
    )
    workspace.output.publish(
        [
            replace(
                "parsed_catalogs",
                parsed_polls.where("reason IS NULL").select(
                    *catalogs.POLL_COLUMNS, "resources"
                ),
            ),
            replace(
                "unreadable_catalogs",
                parsed_polls.where("reason IS NOT NULL").drop("resources"),
            ),
        ]
    )
    saved_polls = workspace.output.read("parsed_catalogs").unionByName(
        workspace.output.read("unreadable_catalogs"), allowMissingColumns=True
    )
    return saved_polls.selectExpr(
        *catalogs.POLL_COLUMNS,
        "IF(reason IS NULL, 'ok', 'source_error') AS status",
        "reason",
        "array_size(resources) AS resource_count",
    )


def select_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the single CSV release from each polled catalog, or report why none could be selected."""
    polls = Workspace(spark, data_dir, out_dir)["catalog_polls"]
    return catalogs.poll_statuses(polls, "download_url", "published_date").drop(
        "polled_at"
    )


def explode_resources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode catalogs into one row per listed resource, including its array position."""
    return catalogs.explode_resources(
        Workspace(spark, data_dir, out_dir)["catalog_polls"]
    )


def csv_resources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each dataset's distinct CSV URL and published date pairs, with first and last seen timestamps."""
    return catalogs.csv_resources(Workspace(spark, data_dir, out_dir)["catalog_polls"])


def validate_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the format of published dates and identify well-formed values that are not valid calendar dates."""
    return catalogs.validate_dates(Workspace(spark, data_dir, out_dir)["catalog_polls"])


def resource_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report resource additions, removals and URL or date changes between consecutive polls."""
    return catalogs.resource_changes(
        Workspace(spark, data_dir, out_dir)["catalog_polls"]
    )


def merge_poll_load(output: OutputFolder, polls: DataFrame) -> None:
    """Upsert a batch of polls into `resources`. The upsert is idempotent, and batches may arrive out of order."""
    listings = stage(
        catalogs.parse_valid_listings(polls, "id", "url", "format", "data_last_updated")
    )
    incoming_polls = listings.select(*catalogs.POLL_COLUMNS)
    existing_polls, existing_resources = (
        semi_join(table.versions(output), incoming_polls, ["dataset_id"])
        for table in (LAST_READABLE_POLLS, RESOURCES)
    )
    latest_polls = LAST_READABLE_POLLS.current(
        existing_polls.unionByName(incoming_polls)
    )
    changed_resources = catalogs.merge_listings(
        existing_resources, listings, latest_polls
    ).withColumn("revision", F.lit(output.version))
    output.publish(
        [
            RESOURCES.upsert(output, changed_resources),
            LAST_READABLE_POLLS.upsert(output, incoming_polls),
        ]
    )


def merge_resources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update the catalog resources table without letting late-arriving polls overwrite newer ones."""
    workspace = Workspace(spark, data_dir, out_dir)
    polls = workspace["catalog_polls"]
    for batch_filter in landing.split_by_arrival_time(polls, "landed_at", loads):
        merge_poll_load(workspace.output, polls.where(batch_filter))
    return RESOURCES.read(workspace.output).drop("last_poll_id", "revision")


def catalog_field_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile resource fields and JSON types per portal to detect schema drift before it breaks the sync."""
    workspace = Workspace(spark, data_dir, out_dir)
    return catalogs.profile_fields(workspace["catalog_polls"], workspace["datasets"])


def fetch_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each published release to its download and save the raw contents to `payloads`."""
    workspace = Workspace(spark, data_dir, out_dir)
    release_polls = catalogs.get_release_polls(
        workspace["catalog_polls"], "download_url"
    )
    polls_with_payloads = stage(
        payloads.with_payloads(
            release_polls, workspace["downloads"], ["size", "blob_sha"]
        )
    )
    workspace.output.save(
        "payloads",
        payloads.payload_downloads(polls_with_payloads, workspace["downloads"]),
    )
    return polls_with_payloads.selectExpr(
        "poll_id",
        "download_url AS url",
        "IF(download_id IS NULL, 'download_error', 'ok') AS status",
        "download_id",
        "size",
        "blob_sha",
    )


def verify_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect empty payloads, error pages and mismatches with the declared size, and save them to `suspect_payloads`."""
    workspace = Workspace(spark, data_dir, out_dir)
    release_polls = catalogs.get_release_polls(
        workspace["catalog_polls"], "download_url", "declared_size"
    )
    polls_with_payloads = payloads.with_payloads(
        release_polls, workspace["downloads"], ["size", "is_html"]
    ).where("download_id IS NOT NULL")
    validation_results = stage(
        polls_with_payloads.select(
            "poll_id",
            "download_id",
            "declared_size",
            F.col("size").alias("actual_size"),
            payloads.payload_status().alias("verdict"),
        )
    )
    workspace.output.save(
        "suspect_payloads",
        payloads.suspect_payloads(validation_results, workspace["downloads"]),
    )
    return validation_results


def source_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each interval in which a dataset's catalog returned no usable release, with its recovery time."""
    return monitoring.source_outages(
        catalogs.poll_statuses(Workspace(spark, data_dir, out_dir)["catalog_polls"])
    )


def source_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count poll outcomes per portal and week, with portal totals and a grand total."""
    workspace = Workspace(spark, data_dir, out_dir)
    return monitoring.source_health(
        catalogs.poll_statuses(workspace["catalog_polls"]), workspace["datasets"]
    )


def release_cadence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure release frequency and flag datasets whose time since the last release exceeds their longest gap."""
    return monitoring.release_cadence(
        Workspace(spark, data_dir, out_dir)["catalog_polls"]
    )
