"""Create, delete and compare branches. Requests must already be deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import null_unless
from tideline.operators import forks, history
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY
from tideline.operators.joins import lookup, anti_join, skew_join
from tideline.operators.links import Histories
from tideline.operators.writes import REQUEST_ORDER
from tideline.sources.staging import stage


def creation_status(base_exists: Column, branch_exists: Column) -> Column:
    return (
        F.when(F.expr("branch IS NULL OR branch = ''"), "invalid")
        .when(~base_exists, "not_found")
        .when(branch_exists, "already_exists")
        .otherwise("ok")
    )


def deletion_status(branch_exists: Column) -> Column:
    """Return the status of a request to delete `branch` from a repo with the given `default_branch`."""
    return (
        F.when(~branch_exists, "not_found")
        .when(F.expr("branch = default_branch"), "invalid")
        .otherwise("ok")
    )


def validate_creations(requests: DataFrame, histories: Histories) -> DataFrame:
    """Add `status`, and for accepted requests the `seq` and `commit_id` at which the new branch starts."""
    heads = history.branch_heads(histories)
    base_heads = heads.selectExpr(
        "repo", "branch AS base_branch", "head_seq AS seq", "head_id AS commit_id"
    )
    enriched = lookup(
        lookup(requests, base_heads, ["repo", "base_branch"]), heads, BRANCH_KEY
    )
    return _mark_branch_conflicts(
        enriched.withColumn(
            "status", creation_status(F.isnotnull("seq"), F.isnotnull("head_seq"))
        )
    )


def validate_deletions(
    requests: DataFrame, repos: DataFrame, histories: Histories
) -> DataFrame:
    """Add `status`, and for accepted requests the `seq` and `commit_id` of the deleted branch's head."""
    heads = history.branch_heads(histories).selectExpr(
        *BRANCH_KEY, "head_seq AS seq", "head_id AS commit_id"
    )
    enriched = lookup(
        lookup(requests, heads, BRANCH_KEY),
        repos.select("repo", "default_branch"),
        ["repo"],
    )
    return _mark_branch_conflicts(
        enriched.withColumn("status", deletion_status(F.isnotnull("seq")))
    )


def _mark_branch_conflicts(validated: DataFrame) -> DataFrame:
    """Accept the first valid request for each branch and mark the other valid requests as conflicts."""
    validated = stage(validated)
    first_request_id = F.min_by("request_id", F.struct(*REQUEST_ORDER))
    first_requests = (
        validated.where("status = 'ok'")
        .groupBy(*BRANCH_KEY)
        .agg(first_request_id.alias("winner"))
    )
    resolved = lookup(validated, first_requests, BRANCH_KEY).withColumn(
        "status",
        F.expr("IF(status = 'ok' AND request_id != winner, 'conflict', status)"),
    )
    head_columns = null_unless(F.col("status") == "ok", "seq", "commit_id")
    return stage(
        resolved.select(
            "request_id", "kind", *BRANCH_KEY, "base_branch", "status", *head_columns
        )
    )


def branch_divergence(repos: DataFrame, histories: Histories) -> DataFrame:
    """Count how many commits each branch is ahead of and behind its repo's default branch.

    `behind` is the default branch's commit count minus the shared commits, which avoids replicating its history for
    every branch.
    """
    default_branches = history.default_branches(repos)
    trunk = (
        histories.rows_of(default_branches)
        .selectExpr(*COMMIT_KEY, "true AS shared")
        .distinct()
    )
    if histories.links is None:
        per_branch = _compare_own_rows(
            skew_join(histories.commits, default_branches, BRANCH_KEY, "left_anti"),
            trunk,
        )
    else:
        trunk = stage(trunk)
        per_branch = skew_join(
            _compare_segments(histories, trunk),
            default_branches,
            BRANCH_KEY,
            "left_anti",
        )
    return skew_join(per_branch, trunk.groupBy("repo").count(), ["repo"]).selectExpr(
        *BRANCH_KEY,
        "ahead",
        "count - in_common AS behind",
        "fork_commit_id",
        "head_date",
        """CASE WHEN in_common = 0 THEN 'unrelated'
                WHEN ahead = 0 THEN 'merged'
                WHEN behind = 0 THEN 'ahead'
                ELSE 'diverged' END AS state""",
    )


def _compare_own_rows(commits: DataFrame, trunk: DataFrame) -> DataFrame:
    """Count each branch's distinct commits `ahead` of the trunk and `in_common` with it.

    Also returns the branch's `fork_commit_id` and `head_date`.
    """
    per_commit = commits.groupBy(*BRANCH_KEY, "commit_id").agg(
        F.max("seq").alias("seq"), F.max_by("author_date", "seq").alias("author_date")
    )
    return (
        lookup(per_commit, trunk, COMMIT_KEY)
        .groupBy(*BRANCH_KEY)
        .agg(
            F.expr("count_if(shared IS NULL) AS ahead"),
            F.expr("count(shared) AS in_common"),
            F.expr("max_by(commit_id, seq) FILTER (WHERE shared) AS fork_commit_id"),
            F.expr("max_by(author_date, seq) AS head_date"),
        )
    )


def _compare_segments(histories: Histories, trunk: DataFrame) -> DataFrame:
    """Like `_compare_own_rows`, but supports linked branches. Each stored row is compared with the trunk once."""
    commits = lookup(
        histories.marked_rows(),
        _first_occurrences(histories),
        [*BRANCH_KEY, "commit_id"],
    )
    events = lookup(commits, trunk, COMMIT_KEY).selectExpr(
        *BRANCH_KEY,
        "seq",
        "living",
        "bigint(seq <=> first_seq AND shared IS NULL) AS ahead",
        "bigint(seq <=> first_seq AND shared IS NOT NULL) AS in_common",
        "IF(shared, commit_id, NULL) AS fork_commit_id",
        "author_date AS head_date",
    )
    return forks.totals_at_heads(
        histories, events, [], ["ahead", "in_common"], ["fork_commit_id", "head_date"]
    )


def _first_occurrences(histories: Histories) -> DataFrame:
    """Return the `first_seq` of each commit in a branch's own rows, excluding commits the branch also inherits."""
    branch_commit_key = [*BRANCH_KEY, "commit_id"]
    first_seqs = stage(
        histories.own_rows()
        .groupBy(*branch_commit_key)
        .agg(F.min("seq").alias("first_seq"))
    )
    candidates = skew_join(
        first_seqs.select(*branch_commit_key), histories.inherited(), BRANCH_KEY
    )
    source_matches = skew_join(
        candidates,
        first_seqs.withColumnRenamed("branch", "source"),
        [*COMMIT_KEY, "source"],
    )
    return anti_join(
        first_seqs, source_matches.where("first_seq <= up_to"), branch_commit_key
    )
