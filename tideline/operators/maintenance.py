"""Integrity checks and reachability analysis for garbage collecting the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.text import byte_size, content_hash
from tideline.operators import history
from tideline.operators.graphs import mark_reached
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY
from tideline.operators.joins import lookup, semi_join, anti_join, skew_join
from tideline.operators.links import Histories
from tideline.operators.ordered import last_before, scan
from tideline.sources.staging import stage


def check_store(
    repos: DataFrame,
    tags: DataFrame,
    histories: Histories,
    changes: DataFrame,
    blobs: DataFrame,
) -> DataFrame:
    """Return one row per integrity violation (`problem`, `repo`, `item`). Each stored history row is checked once."""
    stored_rows = histories.own_rows()
    tips = histories.tips()
    rows = stored_rows.selectExpr(
        *BRANCH_KEY, "seq", "commit_id", "parent_id", "true AS is_own"
    )
    if histories.links is not None:
        rows = union_by_name(
            rows, histories.links.selectExpr(*BRANCH_KEY, "up_to AS seq", "commit_id")
        )
    parent_links = scan(
        rows, BRANCH_KEY, ["seq"], previous=last_before("commit_id")
    ).where("is_own")
    is_intact = (byte_size("content") == F.col("size")) & (
        content_hash("content") == F.col("blob_sha")
    )
    referenced_blobs = changes.select("blob_sha").dropna().distinct()
    missing_blobs = stage(referenced_blobs.join(blobs, "blob_sha", "left_anti"))
    commits = stored_rows.select(*COMMIT_KEY).distinct()
    default_branches = semi_join(history.default_branches(repos), tips, ["repo"])
    checks = [
        (
            "broken_link",
            parent_links.where("NOT parent_id <=> previous"),
            "repo",
            "commit_id",
        ),
        (
            "orphan_commit",
            changes.select(*COMMIT_KEY)
            .distinct()
            .join(commits, COMMIT_KEY, "left_anti"),
            "repo",
            "commit_id",
        ),
        (
            "missing_blob",
            skew_join(changes, missing_blobs, ["blob_sha"], "left_semi"),
            "repo",
            "blob_sha",
        ),
        ("damaged_blob", blobs.where(~is_intact), "string(NULL)", "blob_sha"),
        (
            "dangling_tag",
            skew_join(tags, commits, COMMIT_KEY, "left_anti"),
            "repo",
            "tag",
        ),
        (
            "no_default_branch",
            anti_join(default_branches, tips, BRANCH_KEY),
            "repo",
            "branch",
        ),
    ]
    reports = (
        violations.selectExpr(
            f"'{problem}' AS problem", f"{repo_expr} AS repo", f"{item_expr} AS item"
        )
        for problem, violations, repo_expr, item_expr in checks
    )
    return union_by_name(*reports).distinct()


def reachable_history(histories: Histories, tags: DataFrame) -> Histories:
    """Return history reachable from active branches and tags. Links are preserved, so a removed base is stored once."""
    cutoffs = semi_join(histories.detached, tags, COMMIT_KEY).selectExpr(
        *BRANCH_KEY, "seq AS at_seq"
    )
    links = histories.links
    if links is not None:
        links = stage(
            lookup(
                links,
                cutoffs.selectExpr(*BRANCH_KEY, "true AS tagged").distinct(),
                BRANCH_KEY,
            )
        )
        links = links.withColumns(
            {
                "node": F.struct(*BRANCH_KEY),
                "next": F.expr("struct(repo, source AS branch)"),
            }
        )
        reachability = mark_reached(
            links.withColumn("reached", F.expr("NOT removed OR tagged IS NOT NULL"))
        )
        links = semi_join(links, reachability.where("reached"), ["node"]).select(
            *histories.links.columns
        )
        cutoffs = cutoffs.union(links.select("repo", "source", "up_to"))
    return Histories(
        histories.commits,
        stage(history.history_up_to(cutoffs, histories.detached)),
        links,
    )


def unreachable_commits(
    retained_history: DataFrame,
    removed_history: DataFrame,
    tags: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return commits from removed branches and interrupted writes that are neither in retained history nor tagged."""
    retained = retained_history.select(*COMMIT_KEY).union(tags.select(*COMMIT_KEY))
    candidates = removed_history.select(*COMMIT_KEY).union(changes.select(*COMMIT_KEY))
    flagged = retained.withColumn("kept", F.lit(True)).union(
        candidates.withColumn("kept", F.lit(False))
    )
    return (
        flagged.groupBy(*COMMIT_KEY)
        .agg(F.bool_or("kept").alias("kept"))
        .where("NOT kept")
        .select(*COMMIT_KEY)
    )


def unused_blobs(blobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the hash and size of each blob that no change references."""
    return blobs.select("blob_sha", "size").join(
        changes.select("blob_sha").distinct(), "blob_sha", "left_anti"
    )
