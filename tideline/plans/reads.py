"""Jobs that serve read requests and build snapshots and exports from the store.

`requests_path` overrides the default request location. File, directory and last-commit requests are
served from the index once `index_store` has built it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import forks, history, reads
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import lookup, anti_join, skew_join
from tideline.sources.output import OutputFolder, replace
from tideline.sources.staging import stage
from tideline.store.index import HistoryReader, StoreIndex, has_index, open_reader
from tideline.store.workspace import Workspace


def _requests(workspace: Workspace, path: str | None, *kinds: str) -> DataFrame:
    requests = workspace.read("read_requests", path).where(F.col("kind").isin(*kinds))
    return requests.select("request_id", "repo", "ref", "path")


def _resolve_read_requests(
    workspace: Workspace, path: str | None, *kinds: str
) -> tuple[HistoryReader, DataFrame]:
    """Return a reader for the requested repos, and the requests with their refs resolved."""
    requests = _requests(workspace, path, *kinds)
    reader = open_reader(workspace, requests.select("repo"))
    repos = reader.work["repos"]
    tags = reader.work["repo_tags"]
    return reader, reads.resolve_refs(
        requests.distinct(), repos, tags, reader.heads(), reader.histories
    )


def list_branches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """List all branches of each requested repo with their head commits."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests = _requests(workspace, requests_path, "branches")
    scoped_workspace = workspace.about(requests.select("repo"))
    return reads.list_branches(
        requests.distinct(), scoped_workspace["repos"], scoped_workspace.histories()
    )


def branch_ref(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Look up the full ref name and head commit of each requested branch."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests = _requests(workspace, requests_path, "branch_ref")
    return reads.branch_ref(
        requests.distinct(), workspace.about(requests.select("repo")).histories()
    )


def resolve_refs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Resolve each branch name, tag, commit id or omitted ref to a position in a branch's history."""
    _, resolved = _resolve_read_requests(
        Workspace(spark, data_dir, out_dir), requests_path, "file", "dir", "last_commit"
    )
    return resolved.select("request_id", "resolved_as", "branch", "seq", "commit_id")


def read_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Read each requested file at the ref given in its request."""
    workspace = Workspace(spark, data_dir, out_dir)
    reader, resolved = _resolve_read_requests(workspace, requests_path, "file")
    return reads.read_files(
        reader.with_last_change(resolved.select("request_id", *FILE_KEY, "seq")),
        workspace.contents,
    )


def list_dir(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """List each requested directory, non-recursively, at the ref given in its request."""
    reader, resolved = _resolve_read_requests(
        Workspace(spark, data_dir, out_dir), requests_path, "dir"
    )
    return reads.list_dir(resolved, reader.histories, reader.listings)


def last_commit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Find the latest commit that changed each requested file, with its author, committer and verification status."""
    reader, resolved = _resolve_read_requests(
        Workspace(spark, data_dir, out_dir), requests_path, "last_commit"
    )
    return reads.last_commit(
        reader.with_last_change(resolved.select("request_id", *FILE_KEY, "seq")),
        reader.details,
    )


def index_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the file and directory versions of every branch so that reads avoid scanning history.

    The first run checkpoints after the first half of each history, so an interruption loses at most half of the work.
    Later runs and read jobs process only new commits. Rerun this job after `collect_garbage`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    index = StoreIndex(workspace)
    if not has_index(workspace):
        commits = index.histories.own_rows()
        links = index.histories.links
        commits = commits if links is None else anti_join(commits, links, BRANCH_KEY)
        midpoints = commits.groupBy(*BRANCH_KEY).agg(F.avg("seq").alias("middle"))
        index.extend(skew_join(commits, midpoints, BRANCH_KEY).where("seq <= middle"))
    return StoreIndex(workspace).update().whole()


def snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the live files at each branch head."""
    workspace = Workspace(spark, data_dir, out_dir)
    files = forks.files_at_heads(
        workspace.histories(), workspace["file_changes"], "size", "mode", "commit_id"
    )
    return files.select(
        "repo", "branch", "path", "blob_sha", "size", "mode", "seq", "commit_id"
    )


def _export_bucket(repo: Column, tag: Column, shelves: int) -> Column:
    return F.pmod(F.xxhash64(repo, tag), shelves).cast("int")


def export_tag_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shelves: int = 32
) -> DataFrame:
    """Export the files and contents of every tagged version to `tag_snapshots`, for use without the history.

    Snapshots are hash-partitioned into `shelves` buckets; a partition per tag would create millions of small files. Tags
    whose commit is not in any history are written to `unresolved_tags`. Read one snapshot with `read_exported_tag`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    commit_positions = history.locate_commits(
        workspace.histories(), workspace["repo_tags"]
    ).withColumnRenamed("seq", "at_seq")
    tags = stage(lookup(workspace["repo_tags"], commit_positions, COMMIT_KEY))
    commits = workspace.histories().expanded(tags, with_removed=True)
    files = history.files_at(
        tags.where("at_seq IS NOT NULL"), commits, workspace["file_changes"]
    )
    export = history.with_content(
        files.select("repo", "tag", "path", "blob_sha", "size"), workspace.contents
    )
    bucketed = export.withColumn(
        "shelf", _export_bucket(F.col("repo"), F.col("tag"), shelves)
    ).hint("rebalance", "shelf")
    workspace.output.publish(
        [
            replace(
                "tag_snapshots",
                bucketed.sortWithinPartitions("shelf", "repo", "tag", "path"),
                ["shelf"],
            ),
            replace(
                "tag_snapshot_layout",
                spark.range(1, numPartitions=1).select(F.lit(shelves).alias("shelves")),
            ),
            replace(
                "unresolved_tags",
                tags.where("at_seq IS NULL").select("repo", "tag", "commit_id"),
            ),
        ]
    )
    return workspace.output.read("tag_snapshots").drop("shelf")


def read_exported_tag(
    spark: SparkSession, out_dir: str, repo: str, tag: str
) -> DataFrame:
    """Read one exported snapshot. Only its partition is scanned, and the sort order enables Parquet data skipping."""
    output = OutputFolder(spark, out_dir)
    bucket = _export_bucket(
        F.lit(repo), F.lit(tag), output.read("tag_snapshot_layout").first().shelves
    )
    tag_filter = (
        (F.col("shelf") == bucket) & (F.col("repo") == repo) & (F.col("tag") == tag)
    )
    return output.read("tag_snapshots").where(tag_filter).drop("shelf")
