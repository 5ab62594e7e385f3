"""Reports on file, directory and branch history."""

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import ancestry, versions
from tideline.operators.history import default_branches
from tideline.store.workspace import Workspace


def _get_default_branch_history(workspace: Workspace) -> DataFrame:
    histories = workspace.histories()
    return (
        histories.commits
        if histories.links is None
        else histories.rows_of(default_branches(workspace["repos"]))
    )


def file_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every file version on default branches, with the commit range in which it was valid."""
    workspace = Workspace(spark, data_dir, out_dir)
    return versions.file_history(
        workspace["repos"],
        _get_default_branch_history(workspace),
        workspace["file_changes"],
    )


def follow_renames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace each current file through its renames to its original path and commit."""
    workspace = Workspace(spark, data_dir, out_dir)
    return versions.follow_renames(
        workspace["repos"],
        _get_default_branch_history(workspace),
        workspace["file_changes"],
    )


def tag_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the files added, modified and deleted between consecutive tagged versions."""
    workspace = Workspace(spark, data_dir, out_dir)
    return versions.tag_diff(
        workspace["repos"],
        workspace["repo_tags"],
        _get_default_branch_history(workspace),
        workspace["file_changes"],
    )


def directory_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the file count, total size and last commit for each directory on each branch."""
    workspace = Workspace(spark, data_dir, out_dir)
    return versions.directory_summary(workspace.histories(), workspace["file_changes"])


def repo_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the month-end file count and total bytes for each default branch."""
    workspace = Workspace(spark, data_dir, out_dir)
    return versions.repo_growth(
        workspace["repos"],
        _get_default_branch_history(workspace),
        workspace["file_changes"],
    )


def walk_ancestry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Traverse parent links from every branch head and tag to verify that each history is complete."""
    workspace = Workspace(spark, data_dir, out_dir)
    return ancestry.walk_ancestry(workspace.histories(), workspace["repo_tags"])
