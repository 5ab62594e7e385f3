"""Branch and pull request jobs. `requests_path` overrides the location that requests are read from."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.paths import full_ref
from tideline.operators import (
    branches,
    flows,
    history,
    merges,
    proposals,
    restores,
    writes,
)
from tideline.operators.commits import NewCommits
from tideline.operators.history import COMMIT_KEY
from tideline.operators.joins import skew_join, bloom_prefilter
from tideline.sources.output import Write, append
from tideline.sources.staging import stage
from tideline.store import outcomes
from tideline.store.state import TrackedWorkspace
from tideline.store.workspace import Workspace

# Response message for a successful branch deletion.
DELETED_RESULT = "%s has been deleted successfully."


def branch_requests(workspace: Workspace, path: str | None, *kinds: str) -> DataFrame:
    return (
        workspace.read("branch_requests", path)
        .where(F.col("kind").isin(*kinds))
        .distinct()
    )


def _open_proposals(workspace: Workspace, pull_requests: DataFrame) -> Write:
    return workspace.output.append_new(
        "proposals",
        workspace.conform("proposals", pull_requests.where("status = 'ok'")),
        ["request_id"],
    )


def create_branches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Create branches at the heads of their base branches. Each is stored as a link, without copying history."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests = branch_requests(workspace, requests_path, "create")
    validated_requests = branches.validate_creations(
        outcomes.get_pending_requests(workspace, "branch", requests),
        workspace.histories(),
    )
    links = workspace.histories().links_from(validated_requests.where("status = 'ok'"))
    workspace.save(
        [
            *workspace.branch_writes(links=links),
            outcomes.record(workspace, validated_requests, "branch"),
        ]
    )
    ref = F.when(F.col("status") == "ok", full_ref("branch"))
    return outcomes.answers(workspace, "branch", requests).select(
        "request_id", "status", ref.alias("ref"), "commit_id", "seq"
    )


def delete_branches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Delete branches by writing a tombstone for each. History is retained for tags until garbage collection."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests = branch_requests(workspace, requests_path, "delete")
    validated_requests = branches.validate_deletions(
        outcomes.get_pending_requests(workspace, "branch", requests),
        workspace["repos"],
        workspace.histories(),
    )
    tombstones = workspace.removal_markers(validated_requests.where("status = 'ok'"))
    workspace.save(
        [
            *workspace.branch_writes(markers=tombstones),
            outcomes.record(workspace, validated_requests, "branch"),
        ]
    )
    result = F.when(F.col("status") == "ok", F.format_string(DELETED_RESULT, "branch"))
    return outcomes.answers(workspace, "branch", requests).select(
        "request_id", "status", "commit_id", result.alias("result")
    )


def restore_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revert bad writes by restoring each default branch to its latest tagged version in one new commit.

    History is preserved, so reverted versions can still be read at their commits. The report lists the files changed
    by this run. If a branch is updated concurrently, the save raises `WriteConflict` to avoid reverting that update.
    """
    workspace = TrackedWorkspace(spark, data_dir, out_dir)
    default_branch_commits = history.filter_default_branch(
        workspace.histories().expanded(history.default_branches(workspace["repos"])),
        workspace["repos"],
    )
    restore_plan = restores.plan_restores(
        default_branch_commits, workspace["repo_tags"], workspace["file_changes"]
    )
    workspace.save(
        *workspace.commit_steps(restores.build_restore_commits(restore_plan))
    )

    commits, changes = (
        bloom_prefilter(workspace.saved(table), restore_plan, COMMIT_KEY)
        for table in ("commits", "file_changes")
    )
    saved_changes = history.change_log(
        commits, changes, "commit_id", "size"
    ).withColumnRenamed("blob_sha", "new_sha")
    return skew_join(
        saved_changes,
        restore_plan.select(*COMMIT_KEY, "path", "tag", "old_sha"),
        [*COMMIT_KEY, "path"],
    ).select(
        "repo",
        "path",
        "branch",
        "tag",
        "seq",
        history.classify_change().alias("change"),
        "old_sha",
        "new_sha",
        "size",
    )


def propose_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Open pull requests against main, count commits ahead and paths touched, and save accepted ones to `proposals`."""
    workspace = Workspace(spark, data_dir, out_dir)
    pull_requests = stage(
        proposals.propose_changes(
            branch_requests(workspace, requests_path, "pull"),
            workspace.histories(),
            workspace["file_changes"],
        )
    )
    workspace.output.publish([_open_proposals(workspace, pull_requests)])
    return pull_requests.select(
        "request_id",
        "status",
        "head_repo",
        "head_ref",
        "title",
        "commits_ahead",
        "paths_touched",
    )


def merge_proposals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Fast-forward main to each pull request that is not behind it, in request order.

    A fork's changes are copied to the target repo before main advances; blobs are already shared. Requests that
    cannot be merged are appended to `unmerged_proposals`, with the reason as their status.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pull_requests = branch_requests(workspace, requests_path, "pull")
    merge_result = merges.fast_forward(
        outcomes.get_pending_requests(workspace, "merge", pull_requests),
        workspace.histories(),
        workspace["file_changes"],
    )
    table_writes = [
        outcomes.record(workspace, merge_result.outcomes, "merge"),
        append("unmerged_proposals", merge_result.outcomes.where("status != 'merged'")),
    ]
    workspace.save(
        *workspace.commit_steps(
            NewCommits(None, merge_result.file_changes, merge_result.commits),
            table_writes,
        )
    )
    return outcomes.answers(workspace, "merge", pull_requests).selectExpr(
        "request_id",
        "status",
        "commits_ahead AS commits_merged",
        "paths_touched",
        "commits_behind",
        "commit_id AS head_commit_id",
        "seq AS head_seq",
    )


def replay_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    branch_requests_path: str | None = None,
    write_requests_path: str | None = None,
) -> DataFrame:
    """Replay branch creations, file writes, pull requests and branch deletions in chronological order."""
    workspace = Workspace(spark, data_dir, out_dir)
    all_branch_requests = branch_requests(
        workspace, branch_requests_path, *flows.BRANCH_KINDS
    )
    all_write_requests = workspace.read("write_requests", write_requests_path).where(
        F.col("kind").isin(*writes.WRITE_KINDS)
    )
    pending_branch_requests = outcomes.get_pending_requests(
        workspace, "branch", all_branch_requests
    )
    pending_write_requests = outcomes.get_pending_requests(
        workspace, "write", all_write_requests
    )
    replay = flows.replay(
        pending_branch_requests,
        pending_write_requests,
        workspace["repos"],
        workspace.histories(),
        workspace["file_changes"],
    )

    tombstones = workspace.removal_markers(replay.removed)
    table_writes = [
        *workspace.branch_writes(
            replay.new_rows.where("NOT removed"), replay.new_links, tombstones
        ),
        append(
            "detached_commits",
            workspace.conform("detached_commits", replay.new_rows.where("removed")),
        ),
        outcomes.record(workspace, replay.outcomes),
        _open_proposals(
            workspace,
            proposals.with_base_and_head(replay.outcomes.where("kind = 'pull'")),
        ),
    ]
    build_blobs = partial(
        writes.new_blobs, pending_write_requests, replay.file_changes, workspace
    )
    workspace.save(
        *workspace.upload_steps(build_blobs, replay.file_changes), table_writes
    )
    request_outcomes = outcomes.answers(workspace, "branch", all_branch_requests).union(
        outcomes.answers(workspace, "write", all_write_requests)
    )
    return request_outcomes.selectExpr(
        "source", "request_id", "kind", "status", "seq AS head_seq", "commits_ahead"
    )


def proposal_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """List the files changed by each pull request and flag conflicts with changes on main."""
    workspace = Workspace(spark, data_dir, out_dir)
    pull_requests = branch_requests(workspace, requests_path, "pull")
    return proposals.proposal_diff(
        pull_requests, workspace.histories(), workspace["file_changes"]
    )


def competing_proposals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Find files changed by multiple pull requests against the same repo."""
    workspace = Workspace(spark, data_dir, out_dir)
    return proposals.competing_proposals(
        branch_requests(workspace, requests_path, "pull"),
        workspace.histories(),
        workspace["file_changes"],
    )


def branch_divergence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how far each branch is ahead of and behind its default branch, and whether it is safe to delete."""
    workspace = Workspace(spark, data_dir, out_dir)
    return branches.branch_divergence(workspace["repos"], workspace.histories())
