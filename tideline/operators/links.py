"""Zero-copy storage of branch history, and its expansion into the flat `commits` table used by reports.

Copying the base's rows to create a branch would cost the full length of its history, and active repos have many
branches. Instead, a new branch stores one link plus rows for its own commits. Removing a branch adds one tombstone.
Branch names can be reused, so rows and links carry an `era`: the number of times the name was previously removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.operators.graphs import find_ancestors
from tideline.operators.joins import (
    lookup,
    prefilter_and_stage,
    skew_join,
    bloom_prefilter,
)

BRANCH_KEY = ["repo", "branch"]

# Sentinel seq that is greater than or equal to the head seq of every branch.
HEAD_SEQ = 2**63 - 1


def detached_name(branch_col: str, request_id_col: str) -> Column:
    """Build the name that identifies a removed branch's history.

    The NUL separator frees the old name for reuse and preserves sort order, so tags still resolve to the same history.
    """
    return F.concat(branch_col, F.lit("\0"), request_id_col)


@dataclass(frozen=True)
class Histories:
    """Branch histories: `commits` has the active branches' own rows, and `detached` those of any removed branches.

    Each row of `links` records that `branch` was created from the history of `source` through seq `up_to`, whose head
    was `commit_id`. `removed` indicates whether `branch` has since been removed.
    """

    commits: DataFrame
    detached: DataFrame | None = None
    links: DataFrame | None = None

    def own_rows(self) -> DataFrame:
        """Return every stored history row once, without expanding links."""
        return (
            self.commits
            if self.detached is None
            else self.commits.unionByName(self.detached)
        )

    def outline(self, repos: DataFrame) -> "Histories":
        """Select branch key, seq and commit id for `repos` in a single scan. The result may include other repos."""

        def prune(rows: DataFrame) -> DataFrame:
            return prefilter_and_stage(
                rows.select(*BRANCH_KEY, "seq", "commit_id"), repos, ["repo"]
            )

        return Histories(
            prune(self.commits),
            None if self.detached is None else prune(self.detached),
            self.links,
        )

    def marked_rows(self) -> DataFrame:
        """Return every stored history row once, with a `living` flag that is true for active branches."""
        rows = self.commits.withColumn("living", F.lit(True))
        return (
            rows
            if self.detached is None
            else rows.unionByName(self.detached.withColumn("living", F.lit(False)))
        )

    def tips(self) -> DataFrame:
        """Return candidate heads (repo, branch, seq, commit_id), including the head of every active branch."""
        rows = self.commits.select(*BRANCH_KEY, "seq", "commit_id")
        if self.links is None:
            return rows
        return rows.union(
            self.links.where("NOT removed").select(*BRANCH_KEY, "up_to", "commit_id")
        )

    def inherited(self, branches: DataFrame | None = None) -> DataFrame:
        """Return each ancestor `source` of `branches` (default: all) and the last seq inherited from it, `up_to`."""
        edges = self.links.selectExpr(
            "struct(repo, branch) AS node",
            "struct(repo, source AS branch) AS next",
            "up_to AS label",
            "removed",
        )
        seeds = edges
        if branches is not None:
            seeds = bloom_prefilter(
                edges, branches.selectExpr("struct(repo, branch) AS node"), ["node"]
            )
        return find_ancestors(edges, seeds).selectExpr(
            "node.*", "next.branch AS source", "label AS up_to", "removed"
        )

    def with_layers(self, rows: DataFrame) -> DataFrame:
        """Repeat staged `rows` once per `source` (the branch itself and each ancestor), with its `up_to` seq."""
        direct = rows.withColumns({"source": F.col("branch"), "up_to": F.lit(HEAD_SEQ)})
        if self.links is None:
            return direct
        return direct.unionByName(
            skew_join(rows, self.inherited(rows).drop("removed"), BRANCH_KEY)
        )

    def living_rows(self) -> DataFrame:
        """Return the stored history rows reachable from any active branch. Shared rows appear only once."""
        if self.links is None or self.detached is None:
            return self.commits
        sources = (
            self.inherited()
            .where("NOT removed")
            .groupBy("repo", F.col("source").alias("branch"))
        )
        referenced = skew_join(
            self.detached, sources.agg(F.max("up_to").alias("up_to")), BRANCH_KEY
        )
        return self.commits.unionByName(referenced.where("seq <= up_to").drop("up_to"))

    def rows_of(self, branches: DataFrame) -> DataFrame:
        """Return full histories for exactly these distinct branches. Intended for a few per repo, such as defaults."""
        rows = self.own_rows()
        joined = skew_join(
            rows.withColumnRenamed("branch", "source"),
            self.with_layers(branches),
            ["repo", "source"],
        )
        return joined.where("seq <= up_to").select(*rows.columns)

    def expanded(
        self, branches: DataFrame | None = None, with_removed: bool = False
    ) -> DataFrame:
        """Expand links into one row per branch and commit, covering at least the staged `branches` (default: all)."""
        rows = self.own_rows() if with_removed else self.commits
        if self.links is None:
            return rows
        links = self.inherited(branches).where(F.lit(with_removed) | ~F.col("removed"))
        linked = skew_join(
            self.own_rows().withColumnRenamed("branch", "source"),
            links,
            ["repo", "source"],
        )
        return rows.unionByName(linked.where("seq <= up_to").select(*rows.columns))

    def links_from(self, bases: DataFrame) -> DataFrame:
        """Build links for new branches from `branch`, `base_branch` and the base's head `seq` and `commit_id`.

        If the base has no commits of its own, link directly to its source to avoid an extra hop on later reads.
        """
        source = F.col("base_branch")
        if self.links is not None:
            base_links = self.links.selectExpr(
                "repo", "branch AS base_branch", "up_to AS seq", "source"
            )
            bases = lookup(bases, base_links, ["repo", "base_branch", "seq"])
            source = F.coalesce("source", source)
        return bases.select(
            *BRANCH_KEY,
            source.alias("source"),
            F.col("seq").alias("up_to"),
            "commit_id",
        ).withColumn("removed", F.lit(False))


def detach_removed_branches(histories: Histories, removals: DataFrame) -> Histories:
    """Move the rows and links of the branches in `removals` (repo, branch, era, request_id) to detached names."""
    rows = _with_new_name(histories.commits, removals)
    detached = (
        rows.where("new_branch IS NOT NULL")
        .withColumn("branch", F.col("new_branch"))
        .drop("new_branch")
    )
    links = histories.links
    if links is not None:
        links = _with_new_name(
            _with_new_name(links, removals, "source", "source_era"), removals
        ).selectExpr(
            "repo",
            "coalesce(new_branch, branch) AS branch",
            "coalesce(new_source, source) AS source",
            "up_to",
            "commit_id",
            "removed OR new_branch IS NOT NULL AS removed",
        )
    return Histories(
        rows.where("new_branch IS NULL").drop("new_branch"),
        (
            detached
            if histories.detached is None
            else union_by_name(histories.detached, detached)
        ),
        links,
    )


def _with_new_name(
    rows: DataFrame,
    removals: DataFrame,
    branch_col: str = "branch",
    era_col: str = "era",
) -> DataFrame:
    new_name = detached_name("branch", "request_id").alias(f"new_{branch_col}")
    renames = removals.select(
        "repo", F.col("branch").alias(branch_col), F.col("era").alias(era_col), new_name
    )
    return lookup(
        rows.fillna({era_col: 0}), renames, ["repo", branch_col, era_col]
    ).drop(era_col)


def under_present_names(rows: DataFrame, removals: DataFrame) -> DataFrame:
    """Map rows keyed by branch and `era` to the current branch names used by `Histories`."""
    return (
        _with_new_name(rows, removals)
        .withColumn("branch", F.coalesce("new_branch", "branch"))
        .drop("new_branch")
    )


def under_lasting_names(rows: DataFrame, removals: DataFrame) -> DataFrame:
    """Invert `under_present_names`. The resulting (branch, era) key is stable across later removals."""
    mapping = removals.select(
        "repo",
        F.struct("branch", "era").alias("filed"),
        detached_name("branch", "request_id"),
    )
    rows = lookup(
        with_era(rows, removals), mapping.toDF("repo", "filed", "branch"), BRANCH_KEY
    )
    return rows.withColumns(
        {name: F.coalesce(f"filed.{name}", name) for name in ("branch", "era")}
    ).drop("filed")


def with_era(
    rows: DataFrame,
    removals: DataFrame,
    branch_col: str = "branch",
    era_col: str = "era",
) -> DataFrame:
    """Add the current era of each row's branch name."""
    eras = removals.groupBy("repo", F.col("branch").alias(branch_col)).agg(
        F.count("*").alias(era_col)
    )
    return lookup(rows, eras, ["repo", branch_col]).fillna({era_col: 0})
