"""Jobs that process announced and stored dataset releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import history, monitoring, records, releases, tabular
from tideline.sources.output import replace
from tideline.sources.staging import stage
from tideline.store import layout
from tideline.store.workspace import Workspace


def _get_dataset_history(workspace: Workspace) -> DataFrame:
    return workspace.histories().expanded(workspace["datasets"])


def _get_stored_releases(workspace: Workspace) -> DataFrame:
    return releases.stored_releases(
        workspace["datasets"],
        _get_dataset_history(workspace),
        workspace["file_changes"],
    )


def _get_announced_releases(workspace: Workspace) -> DataFrame:
    return releases.announced_releases(
        workspace["datasets"], workspace["catalog_polls"]
    )


def target_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the target path of every announced release and whether it exists in the store."""
    workspace = Workspace(spark, data_dir, out_dir)
    return releases.target_paths(
        _get_announced_releases(workspace),
        workspace.histories(),
        workspace["file_changes"],
    )


def sync_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per portal how many announced releases were stored, and the lag from first seen to stored."""
    workspace = Workspace(spark, data_dir, out_dir)
    return monitoring.sync_lag(
        _get_announced_releases(workspace),
        _get_dataset_history(workspace),
        workspace["file_changes"],
    )


def read_latest_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the data file referenced by each dataset's latest.json, as a downstream consumer would."""
    workspace = Workspace(spark, data_dir, out_dir)
    return releases.read_latest(
        workspace["datasets"],
        workspace.histories(),
        workspace["file_changes"],
        workspace.contents,
    )


def release_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each dataset's stored releases by date, flagging republished content and out-of-order commits."""
    return releases.release_history(
        _get_stored_releases(Workspace(spark, data_dir, out_dir))
    ).drop("previous_path", "previous_sha")


def release_line_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff each stored release against the previous one, counting added and removed lines and flagging header changes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return releases.line_diffs(
        releases.release_history(_get_stored_releases(workspace)), workspace.contents
    )


def load_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every stored CSV release into `release_values` in long format: one row per field, with its column name.

    Unavailable or malformed files, and records with the wrong field count, go to `rejected_records` with the reason.
    Each Parquet file is sorted by dataset and release, so reading one release skips most of the other data.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    files = history.with_content(
        _get_stored_releases(workspace).select(*tabular.RELEASE_COLUMNS, "blob_sha"),
        workspace.contents,
    ).drop("blob_sha")
    files = stage(
        files.hint("rebalance", "dataset_id").sortWithinPartitions(
            *tabular.RELEASE_COLUMNS
        )
    )
    values, rejected = tabular.csv_values(files)
    workspace.output.publish(
        [replace("release_values", values), replace("rejected_records", rejected)]
    )
    return workspace.output.read("release_values")


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build `record_history` from each dataset's CSV releases, with a validity range per record value (SCD Type 2).

    Releases with no valid records, and records superseded by a later one with the same key, go to
    `passed_over_records` with the reason. Read one dataset with `dataset_as_of`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    versions = releases.release_history(_get_stored_releases(workspace)).select(
        *tabular.RELEASE_COLUMNS, "version", "blob_sha"
    )
    files = stage(
        history.with_content(versions, workspace.contents)
        .drop("blob_sha")
        .hint("rebalance")
    )
    value_intervals, skipped_records = records.record_history(files)
    history_write = layout.rewrite(
        "record_history", value_intervals, workspace.output.version
    )
    workspace.output.publish(
        [history_write, replace("passed_over_records", skipped_records)]
    )
    return workspace["record_history"]


def dataset_as_of(workspace: Workspace, dataset_id: int, version: int) -> DataFrame:
    """Read a dataset's values as of `version` from the saved `record_history`, scanning only that dataset's bucket."""
    dataset_key = workspace.spark.range(1, numPartitions=1).select(
        F.lit(dataset_id).cast("bigint").alias("dataset_id")
    )
    valid_at_version = (F.col("from_version") <= version) & (
        F.isnull("to_version") | (F.col("to_version") > version)
    )
    values = workspace.about(dataset_key)["record_history"].where(
        (F.col("dataset_id") == dataset_id) & valid_at_version
    )
    return values.select("record_key", "column_name", "value")


def repair_pointers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each latest.json that is missing, corrupt or not pointing to the latest stored release.

    A pointer changes only through a commit to its branch. A concurrent commit between reading the pointer and saving
    its repair makes the save raise `WriteConflict`, so an update applies only if `old_sha` is still current.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    repairs = releases.plan_pointer_repairs(
        workspace["datasets"], workspace.histories(), workspace["file_changes"]
    )
    workspace.save(
        *workspace.commit_steps(releases.build_repair_commits(repairs, workspace))
    )
    return repairs.select(
        "repo",
        "branch",
        "data_dir",
        "dataset_id",
        "release_path",
        "old_sha",
        "new_sha",
        "action",
    )


def silent_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find releases whose content changed without a new release date, which the sync skips as already stored."""
    workspace = Workspace(spark, data_dir, out_dir)
    return releases.silent_revisions(
        workspace["datasets"],
        workspace["catalog_polls"],
        workspace["downloads"],
        workspace.histories(),
        workspace["file_changes"],
    )


def mirror_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the datasets that sync the same upstream data, so that it can be fetched once."""
    workspace = Workspace(spark, data_dir, out_dir)
    return releases.mirror_groups(
        workspace["datasets"], workspace["catalog_polls"], workspace["downloads"]
    )
