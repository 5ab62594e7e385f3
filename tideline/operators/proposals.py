"""Evaluate pull requests by comparing a branch in the issuer's fork with the upstream repo's `main`.

Each head/base pair is computed once, however many requests reference it. Requests must be distinct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.paths import fork_repo_name
from tideline.operators import history
from tideline.operators.joins import (
    lookup,
    semi_join,
    salted_lookup,
    skew_join,
    bloom_prefilter,
)
from tideline.operators.links import Histories
from tideline.operators.ordered import aggregate
from tideline.operators.skew import stage_and_find_hot_keys
from tideline.operators.writes import REQUEST_ORDER
from tideline.sources.staging import stage

# Pull requests always target this branch, regardless of the repo's default branch.
BASE_BRANCH = "main"

# Identifies a comparison of `branch` in `head_repo` with `base_branch` in `repo`.
PAIR_KEY = ["repo", "base_branch", "head_repo", "branch"]

_PROPOSED_COMMIT_KEY = ["head_repo", "commit_id"]


def with_base_and_head(requests: DataFrame) -> DataFrame:
    """Add `base_branch`, `head_repo` and `head_ref` to pull requests."""
    return requests.withColumns(
        {
            "base_branch": F.lit(BASE_BRANCH),
            "head_repo": fork_repo_name("repo", "issuer"),
            "head_ref": F.concat("issuer", F.lit(":"), "branch"),
        }
    )


def proposal_status() -> Column:
    return F.expr(
        "CASE WHEN commits_ahead IS NULL THEN 'not_found' WHEN commits_ahead = 0 THEN 'no_changes' ELSE 'ok' END"
    )


def get_base_and_head_history(pairs: DataFrame, histories: Histories) -> DataFrame:
    """Return the history rows of the base and head branches in `pairs`. Other branches may be included."""
    return histories.expanded(
        pairs.selectExpr(
            "stack(2, repo, base_branch, head_repo, branch) AS (repo, branch)"
        )
    )


def compare_histories(pairs: DataFrame, histories: Histories) -> DataFrame:
    """Return `seq`, `commit_id` and an `ahead` flag for each head branch row, for pairs where both branches exist."""
    pairs = pairs.select(*PAIR_KEY).distinct()
    commits = get_base_and_head_history(pairs, histories)
    base_key = ["repo", "base_branch"]
    base_commits = semi_join(
        commits.selectExpr("repo", "branch AS base_branch", "commit_id"),
        pairs,
        base_key,
    ).distinct()
    head_commits = skew_join(
        commits.selectExpr("repo AS head_repo", "branch", "seq", "commit_id"),
        semi_join(pairs, base_commits, base_key),
        ["head_repo", "branch"],
    )
    return lookup(
        head_commits,
        base_commits.withColumn("ahead", F.lit(False)),
        [*base_key, "commit_id"],
    ).fillna({"ahead": True})


def commits_ahead(pairs: DataFrame, histories: Histories) -> DataFrame:
    """Return the `ahead` rows of `compare_histories`, plus enough shared rows to determine the highest shared `seq`.

    Every pair where both branches exist has a row that is not ahead; its `seq` is null if they share no commit.

    A branch consists of layers, each a range of a source branch's own rows. When both sides have a layer from the same
    source, the shorter one ends at their merge base, and rows up to that point are skipped. Main may still contain a
    later commit under another source, after a merge or as a fork's copy, so the remaining commits are looked up by ID.
    """
    head_key = ["head_repo", "branch"]
    base_key = ["repo", "base_branch"]
    head_source_key = ["head_repo", "source"]
    pairs = stage(pairs.select(*PAIR_KEY).distinct())
    branches = pairs.selectExpr(
        "stack(2, repo, base_branch, head_repo, branch) AS (repo, branch)"
    )
    live_branches = semi_join(
        branches,
        bloom_prefilter(histories.tips(), branches, history.BRANCH_KEY),
        history.BRANCH_KEY,
    ).distinct()
    layers = stage(
        histories.with_layers(stage(live_branches)).select(
            *history.BRANCH_KEY, "source", "up_to"
        )
    )
    base_layers = layers.toDF(*base_key, "source", "held_up_to")
    head_layers = layers.toDF(*head_key, "source", "up_to")
    pair_layers = skew_join(
        semi_join(pairs, base_layers, base_key), head_layers, head_key
    )
    pair_layers = stage(
        lookup(
            pair_layers,
            base_layers.withColumn("head_repo", F.col("repo")),
            [*base_key, *head_source_key],
        )
    )

    commits = histories.own_rows().selectExpr(
        "repo", "branch AS source", "seq", "commit_id"
    )
    diverged_layers = pair_layers.where("held_up_to IS NULL OR held_up_to < up_to")
    candidates = bloom_prefilter(
        commits.withColumnRenamed("repo", "head_repo"), diverged_layers, head_source_key
    )
    candidates = skew_join(candidates, diverged_layers, head_source_key).where(
        "seq <= up_to AND coalesce(seq > held_up_to, true)"
    )
    candidates = stage(candidates.select(*PAIR_KEY, "seq", "commit_id"))

    base_commits = skew_join(
        bloom_prefilter(commits, candidates, history.COMMIT_KEY),
        semi_join(base_layers, pairs, base_key),
        ["repo", "source"],
    )
    base_commits = (
        base_commits.where("seq <= held_up_to")
        .selectExpr(*base_key, "commit_id", "false AS ahead")
        .distinct()
    )
    merge_bases = pair_layers.selectExpr(
        *PAIR_KEY, "IF(held_up_to > up_to, up_to, held_up_to) AS seq", "false AS ahead"
    )
    return union_by_name(
        lookup(candidates, base_commits, [*base_key, "commit_id"]).fillna(
            {"ahead": True}
        ),
        merge_bases,
    )


def _proposed_changes(comparison: DataFrame, changes: DataFrame) -> DataFrame:
    """Prefilter `changes` to those that may match staged `compare_histories` rows, renaming `repo` to `head_repo`."""
    return bloom_prefilter(
        changes.withColumnRenamed("repo", "head_repo"), comparison, _PROPOSED_COMMIT_KEY
    )


def count_ahead(comparison: DataFrame) -> DataFrame:
    """Compute `commits_ahead` for each pair in the result of `compare_histories`."""
    return comparison.groupBy(*PAIR_KEY).agg(
        F.expr("count(DISTINCT IF(ahead, commit_id, NULL)) AS commits_ahead")
    )


def propose_changes(
    requests: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Add `status`, `head_repo`, `head_ref`, `commits_ahead` and `paths_touched` to pull requests."""
    requests = with_base_and_head(requests)
    comparison = stage(
        (compare_histories if histories.links is None else commits_ahead)(
            requests, histories
        )
    )
    ahead_commits = comparison.where("ahead")
    ahead_changes = skew_join(
        _proposed_changes(ahead_commits, changes), ahead_commits, _PROPOSED_COMMIT_KEY
    )
    path_counts = ahead_changes.groupBy(*PAIR_KEY).agg(
        F.count_distinct("path").alias("paths_touched")
    )
    counts = (
        count_ahead(comparison)
        .join(path_counts, PAIR_KEY, "left")
        .fillna({"paths_touched": 0})
    )
    return lookup(requests, counts, PAIR_KEY).withColumn("status", proposal_status())


def _pair_diffs(
    pairs: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """For pairs with commits ahead, return paths whose fork point `old_sha` differs from their head `new_sha`."""
    get_diff_shas = (
        _diff_shas_from_full_history
        if histories.links is None
        else _diff_shas_from_merge_base
    )
    return get_diff_shas(pairs, histories, changes).where("NOT old_sha <=> new_sha")


def _diff_shas_from_full_history(
    pairs: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Compute both hashes of each path in one pass, since without links every branch stores its full history."""
    comparison = stage(compare_histories(pairs, histories))
    fork_points = comparison.groupBy(*PAIR_KEY).agg(
        F.expr("max(seq) FILTER (WHERE NOT ahead) AS fork_seq"),
        F.expr("bool_or(ahead) AS has_news"),
    )
    head_commits = skew_join(comparison, fork_points.where("has_news"), PAIR_KEY)
    return aggregate(
        skew_join(
            _proposed_changes(comparison, changes), head_commits, _PROPOSED_COMMIT_KEY
        ),
        [*PAIR_KEY, "path"],
        F.expr("max_by(blob_sha, seq) FILTER (WHERE seq <= fork_seq) AS old_sha"),
        F.expr("max_by(blob_sha, seq) AS new_sha"),
    )


def _diff_shas_from_merge_base(
    pairs: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Look up old hashes in shared history only for paths changed since the fork point, as no others can differ."""
    comparison = stage(commits_ahead(pairs, histories))
    fork_points = comparison.groupBy(*PAIR_KEY).agg(
        F.expr("max(seq) FILTER (WHERE NOT ahead) AS fork_seq")
    )
    commits_since_fork = skew_join(
        comparison.where("ahead"), fork_points, PAIR_KEY
    ).where("coalesce(seq > fork_seq, true)")
    changed_paths = aggregate(
        skew_join(
            _proposed_changes(comparison, changes),
            commits_since_fork,
            _PROPOSED_COMMIT_KEY,
        ),
        [*PAIR_KEY, "path"],
        F.max("fork_seq").alias("fork_seq"),
        F.max_by("blob_sha", "seq").alias("new_sha"),
    )
    paths_at_fork = changed_paths.selectExpr(
        "struct(*) AS changed", "head_repo AS repo", "branch", "path", "fork_seq AS seq"
    )
    last_changes = history.with_last_change(stage(paths_at_fork), histories, changes)
    return last_changes.selectExpr("changed.*", "blob_sha AS old_sha").drop("fork_seq")


def proposal_diff(
    requests: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Return the files changed by each pull request, flagging conflicts with changes to `main` since the fork."""
    requests, hot_keys = stage_and_find_hot_keys(
        with_base_and_head(requests).select("request_id", *PAIR_KEY), PAIR_KEY
    )
    diffs = stage(_pair_diffs(requests, histories, changes))
    base_paths = diffs.withColumnRenamed("branch", "head_branch").withColumn(
        "branch", F.lit(BASE_BRANCH)
    )
    three_way_diffs = history.with_live_sha(base_paths, histories, changes).selectExpr(
        "repo",
        "base_branch",
        "head_repo",
        "head_branch AS branch",
        "path",
        "old_sha",
        "new_sha",
        "live_sha AS main_sha",
    )
    request_diffs = salted_lookup(requests, three_way_diffs, PAIR_KEY, hot_keys).where(
        "path IS NOT NULL"
    )
    return request_diffs.select(
        "request_id",
        "path",
        history.classify_change().alias("change"),
        "old_sha",
        "new_sha",
        "main_sha",
        F.expr("NOT (main_sha <=> old_sha OR main_sha <=> new_sha) AS conflict"),
    )


def competing_proposals(
    requests: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Return each repo's files that are changed by at least two head branches, with their distinct version counts."""
    pairs = (
        with_base_and_head(requests)
        .groupBy(*PAIR_KEY)
        .agg(F.min(F.struct(*REQUEST_ORDER)).alias("first"))
    )
    diffs = skew_join(_pair_diffs(pairs, histories, changes), pairs, PAIR_KEY)
    versions = diffs.groupBy("repo", "path", "new_sha").agg(
        F.count("*").alias("count"), F.min("first").alias("first")
    )
    path_stats = versions.groupBy("repo", "path").agg(
        F.sum("count").alias("proposers"),
        F.count("*").alias("versions"),
        F.min("first")["request_id"].alias("first_request_id"),
    )
    return path_stats.where("proposers >= 2")
