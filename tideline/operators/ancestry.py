"""Traverse commit ancestry from every branch head and tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators import history
from tideline.operators.graphs import follow_links
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY
from tideline.operators.joins import lookup
from tideline.operators.links import Histories
from tideline.operators.ordered import aggregate, last_before, scan
from tideline.sources.staging import stage


def walk_ancestry(histories: Histories, tags: DataFrame) -> DataFrame:
    """Return the reachable commit count, last commit reached and traversal outcome for each branch and tag.

    A traversal ends at a root, a missing commit or a cycle. Parents are looked up in all stored history, including
    that of deleted branches. A linked branch contributes only a head.
    """
    heads = history.branch_heads(histories).selectExpr(
        "repo", "'branch' AS ref_type", "branch AS name", "head_id AS commit_id"
    )
    refs = stage(heads.union(tags.selectExpr("repo", "'tag'", "tag", "commit_id")))
    traversals = follow_links(
        _collapse_linear_segments(_build_parent_links(histories.own_rows()), refs)
    )
    return lookup(
        refs.withColumn("node", F.struct(*COMMIT_KEY)), traversals, ["node"]
    ).selectExpr(
        "repo",
        "ref_type",
        "name",
        "coalesce(weight, 0) AS commits_reached",
        "label.commit_id AS last_commit_id",
        "CASE WHEN looped THEN 'cycle' WHEN label.is_root THEN 'root' ELSE 'broken' END AS ending",
    )


def _build_parent_links(commits: DataFrame) -> DataFrame:
    """Deduplicate commits to one (`branch`, `seq`) position each and look up their parents.

    Adds `parent_known`, and `just_below`, which is true if the parent is at the previous `seq` of the same branch.
    """
    parent_id = F.min("parent_id").alias("parent_id")
    position = F.min(F.struct("branch", "seq")).alias("place")
    unique_commits = stage(aggregate(commits, COMMIT_KEY, parent_id, position))
    parents = unique_commits.selectExpr(
        "repo", "commit_id AS parent_id", "place AS parent_place"
    )
    parent_links = lookup(unique_commits, parents, ["repo", "parent_id"]).selectExpr(
        *COMMIT_KEY,
        "place.*",
        "parent_id",
        "parent_place IS NOT NULL AS parent_known",
        "parent_place.branch <=> place.branch AND parent_place.seq <=> place.seq - 1 AS just_below",
    )
    return stage(parent_links)


def _collapse_linear_segments(parent_links: DataFrame, refs: DataFrame) -> DataFrame:
    """Collapse each linear segment of commits into a single node for `follow_links`.

    A traversal can enter a segment only at its head. Nearly every parent is the preceding row on the same branch, so a
    history of any length reduces to a few nodes.
    """
    nonadjacent_parents = parent_links.where("parent_known AND NOT just_below").select(
        "repo", "parent_id"
    )
    segment_heads = refs.select(*COMMIT_KEY).union(nonadjacent_parents).distinct()
    flagged = lookup(
        parent_links, segment_heads.withColumn("is_top", F.lit(True)), COMMIT_KEY
    )
    flagged = lookup(
        flagged,
        segment_heads.selectExpr("repo", "commit_id AS parent_id", "true AS on_a_top"),
        ["repo", "parent_id"],
    )
    segment_base = F.expr(
        "IF(on_a_top OR NOT just_below, struct(seq, commit_id, parent_id, parent_known), NULL)"
    )
    boundaries = flagged.withColumn("bottom", segment_base).where(
        "is_top OR bottom IS NOT NULL"
    )

    segments = scan(boundaries, BRANCH_KEY, ["seq"], lower=last_before("bottom")).where(
        "is_top"
    )
    return segments.withColumn("bottom", F.coalesce("bottom", "lower")).selectExpr(
        "struct(repo, commit_id) AS node",
        "IF(bottom.parent_known, struct(repo, bottom.parent_id AS commit_id), NULL) AS next",
        "seq - bottom.seq + 1 AS weight",
        "struct(bottom.commit_id, bottom.parent_id IS NULL AS is_root) AS label",
    )
