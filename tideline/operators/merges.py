"""Fast-forward `main` to a batch of pull requests, with the same result as merging them sequentially.

After a merge, main's head is the proposed head, and the next merge is the first later request whose history contains
that commit. This link is independent of earlier merges, so the merged requests are those reachable from the stored
head, found by pointer jumping. All other results are derived from when each commit first reaches main.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.operators import history, proposals
from tideline.operators.graphs import mark_reached
from tideline.operators.history import COMMIT_KEY
from tideline.operators.joins import (
    lookup,
    semi_join,
    anti_join,
    skew_join,
    bloom_prefilter,
)
from tideline.operators.links import Histories
from tideline.operators.ordered import (
    first_after,
    first_per_key,
    last_before,
    scan,
    sum_before,
)
from tideline.operators.proposals import BASE_BRANCH
from tideline.operators.writes import REQUEST_ORDER
from tideline.sources.staging import stage, stage_with_count

_PAIR_KEY = ["repo", "head_repo", "branch"]
_PROPOSED_COMMIT_KEY = ["head_repo", "commit_id"]


@dataclass(frozen=True)
class MergeResult:
    """One row of `outcomes` per request, and the rows that the merges add to the store."""

    outcomes: DataFrame
    file_changes: DataFrame
    commits: DataFrame


def fast_forward(
    requests: DataFrame, histories: Histories, changes: DataFrame
) -> MergeResult:
    """Evaluate deduplicated pull requests in request order. Histories are compared by commit id only."""
    requests = stage(
        proposals.with_base_and_head(requests).withColumn(
            "at", F.struct(*REQUEST_ORDER)
        )
    )
    commits = proposals.get_base_and_head_history(requests, histories)
    heads = history.branch_heads(histories)
    is_main = F.col("branch") == BASE_BRANCH
    base_commits = stage(
        semi_join(commits.where(is_main), requests, ["repo"])
        .select(*COMMIT_KEY)
        .distinct()
    )

    proposed_heads = heads.selectExpr(
        "repo AS head_repo", "branch", "head_id AS commit_id"
    )
    pulls = skew_join(
        requests.select("at", *_PAIR_KEY), proposed_heads, ["head_repo", "branch"]
    )
    pulls = stage(skew_join(pulls, heads.where(is_main).drop("branch"), ["repo"]))
    pairs = pulls.select(*_PAIR_KEY).distinct()
    proposed = stage(
        skew_join(
            commits.withColumnRenamed("repo", "head_repo"),
            pairs,
            ["head_repo", "branch"],
        )
    )

    appended, first_merged = _merged_rows(
        anti_join(pulls, base_commits, COMMIT_KEY), proposed
    )
    first_merged = stage(anti_join(first_merged, base_commits, COMMIT_KEY))
    merged_changes = bloom_prefilter(
        changes.withColumnRenamed("repo", "head_repo"), appended, _PROPOSED_COMMIT_KEY
    )
    merged_changes = skew_join(
        merged_changes,
        appended.select("at", "repo", *_PROPOSED_COMMIT_KEY),
        _PROPOSED_COMMIT_KEY,
    )
    merged_changes = stage(merged_changes.drop("head_repo"))

    keys = [*COMMIT_KEY, "path"]
    new_changes = anti_join(
        first_per_key(merged_changes, keys, ["at"]),
        bloom_prefilter(changes, appended, COMMIT_KEY),
        keys,
    )
    numbered = scan(appended, ["repo"], ["at", "seq"], earlier=sum_before(F.lit(1)))
    new_seq = F.expr("head_seq + coalesce(earlier, 0) + 1")
    outcomes = _build_outcomes(
        pulls,
        proposed,
        union_by_name(first_merged, base_commits),
        appended,
        merged_changes,
    )
    return MergeResult(
        outcomes=lookup(requests, outcomes, ["at"])
        .fillna({"status": "not_found"})
        .drop("at"),
        file_changes=new_changes.select(*changes.columns),
        commits=numbered.withColumns({"branch": F.lit(BASE_BRANCH), "seq": new_seq}),
    )


def _merged_rows(
    eligible: DataFrame, proposed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the proposed rows appended by each merge, and the first merge (`at`) that appends each commit.

    The merge chain can reach an already merged head only if corrupt histories order the same commits differently.
    In that case, the first such request in each repo is excluded and the chain is recomputed.
    """
    while True:
        eligible = stage(eligible)
        merges = _chain_merges(eligible, proposed)
        bases = skew_join(
            proposed.selectExpr(*_PAIR_KEY, "commit_id AS onto", "seq"),
            merges,
            [*_PAIR_KEY, "onto"],
        )
        bases = bases.groupBy(*_PAIR_KEY, "at", "head_seq").agg(
            F.max("seq").alias("fork_seq")
        )
        appended = stage(skew_join(proposed, bases, _PAIR_KEY).where("seq > fork_seq"))
        first_merged = appended.groupBy(*COMMIT_KEY).agg(F.min("at").alias("at"))

        redundant = skew_join(
            merges, first_merged.withColumnRenamed("at", "since"), COMMIT_KEY
        ).where("since < at")
        excluded, count = stage_with_count(
            redundant.groupBy("repo").agg(F.min("at").alias("at")), F.lit(True)
        )
        if not count:
            return appended, first_merged
        eligible = anti_join(eligible, excluded, ["at"])


def _chain_merges(eligible: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return the merged requests, each with the head it is merged `onto`."""
    initial_heads = eligible.selectExpr("repo", "head_id AS commit_id").distinct()
    heads = union_by_name(eligible.select(*COMMIT_KEY, "at"), initial_heads)
    contained_heads = semi_join(
        proposed.select(*_PAIR_KEY, "commit_id"), heads, COMMIT_KEY
    ).distinct()
    successors = skew_join(
        eligible.withColumnRenamed("commit_id", "own_head"), contained_heads, _PAIR_KEY
    )
    candidates = union_by_name(
        heads.withColumn("gives", F.lit(True)),
        successors.where("commit_id != own_head").select(*COMMIT_KEY, "at"),
    ).withColumn("node", F.struct("repo", "at"))
    links = scan(
        candidates,
        COMMIT_KEY,
        ["at"],
        next=first_after(F.when(F.isnull("gives"), F.col("node"))),
    )
    reachable = mark_reached(
        links.where("gives").withColumn("reached", F.isnull("at"))
    ).where("reached")
    merges = semi_join(eligible, reachable.select("node.at"), ["at"])
    merges = scan(merges, ["repo"], ["at"], onto=last_before("commit_id"))
    return merges.withColumn("onto", F.coalesce("onto", "head_id"))


def _build_outcomes(
    pulls: DataFrame,
    proposed: DataFrame,
    main: DataFrame,
    appended: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Compute each request's status and metrics. `main` maps commits to their merge (`at`), null if already stored."""
    merge_stats = (
        union_by_name(
            appended.select("at", "seq"), changes.select("at", "path").distinct()
        )
        .groupBy("at")
        .agg(
            F.count("seq").alias("commits_ahead"),
            F.count("path").alias("paths_touched"),
        )
    )
    pulls = lookup(
        lookup(pulls, merge_stats, ["at"]),
        main.selectExpr(*COMMIT_KEY, "struct(at) AS since"),
        COMMIT_KEY,
    )
    pulls = pulls.fillna({"commits_ahead": 0, "paths_touched": 0})

    shared = (
        skew_join(proposed.select(*_PAIR_KEY, "commit_id").distinct(), main, COMMIT_KEY)
        .groupBy(*_PAIR_KEY, "at")
        .count()
    )
    pulls = scan(
        union_by_name(pulls, shared),
        _PAIR_KEY,
        ["at", "count"],
        shared=sum_before("count"),
    ).where("count IS NULL")
    is_merged = F.col("commits_ahead") > 0
    pulls = scan(
        union_by_name(pulls, main.groupBy("repo", "at").count()),
        ["repo"],
        ["at", "count"],
        on_main=sum_before("count"),
        grown=sum_before("commits_ahead"),
        last_merged=last_before(F.when(is_merged, F.col("commit_id"))),
    )
    return pulls.where("count IS NULL").selectExpr(
        "at",
        """CASE WHEN commits_ahead > 0 THEN 'merged'
                WHEN since < struct(at) THEN 'no_changes'
                WHEN shared IS NULL THEN 'unrelated'
                ELSE 'behind' END AS status""",
        "commits_ahead",
        "paths_touched",
        "IF(status = 'behind', on_main - shared, NULL) AS commits_behind",
        "IF(commits_ahead > 0, commit_id, coalesce(last_merged, head_id)) AS commit_id",
        "head_seq + coalesce(grown, 0) + commits_ahead AS seq",
    )
