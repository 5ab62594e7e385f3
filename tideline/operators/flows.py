"""End-to-end contribution flows: validate branch and write requests as if they ran serially, in time order.

Requests are processed in parallel, in steps that each depend only on earlier steps:

1. Delete requests split the timeline of a branch name into *generations*, identified by the `life` column.
2. A generation exists if it is already stored, or from the first create request whose base exists at that time.
3. Each file in a generation has a write queue, whose initial state is inherited from ancestors at the fork points.
4. Counting accepted writes along a generation's ancestry gives sequence numbers and how far a proposal is ahead.

Steps 2 and 3 halve chains of derived branches on each pass, so the number of passes is logarithmic in chain depth.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.paths import fork_repo_name
from tideline.operators import branches, history, proposals, swaps, writes
from tideline.operators.commits import history_rows
from tideline.operators.graphs import find_ancestors, find_nodes_reaching_terminals
from tideline.operators.history import BRANCH_KEY
from tideline.operators.joins import lookup, semi_join, skew_join
from tideline.operators.links import Histories, detached_name
from tideline.operators.ordered import first_per_key, last_before, scan, sum_before
from tideline.sources.staging import stage, stage_with_metrics

BRANCH_KINDS = ("create", "delete", "pull")

# A pending queue copies the steps of its upstream queue, unless that queue has more than this many.
_MAX_COPIED_STEPS = 512
# Most batches have branch chains no deeper than this and finish without copying steps.
_PASSES_BEFORE_COPY = 2

_ORDER_KEY = "struct(requested_at, source, request_id)"
_IS_WRITE = "source = 'write'"
_IS_CREATE = "source = 'branch' AND kind = 'create'"
_IS_DELETE = "source = 'branch' AND kind = 'delete'"
_IS_PULL = "source = 'branch' AND kind = 'pull'"


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying a batch of requests.

    `outcomes` has one row per request. `removed` lists the stored branches that were deleted, with the `request_id` of
    the deletion. `new_rows` and `new_links` hold the history of new commits and branches, with a `removed` flag.
    """

    outcomes: DataFrame
    file_changes: DataFrame
    removed: DataFrame
    new_rows: DataFrame
    new_links: DataFrame


def replay(
    branch_requests: DataFrame,
    write_requests: DataFrame,
    repos: DataFrame,
    histories: Histories,
    changes: DataFrame,
) -> ReplayResult:
    """Replay requests of known kinds, ordered by time, then source (branch requests before writes), then id."""
    requests = stage(_union_requests(branch_requests, write_requests, repos))
    references = stage(_referenced_generations(requests))
    generations, ancestry = _resolve_generations(references, histories)
    requests = stage(_with_active_branches(requests, references, generations))

    write_results = stage(
        writes.with_commit_ids(
            _validate_writes(requests.where(_IS_WRITE), ancestry, histories, changes)
        )
    )
    own_exists = F.isnotnull("own")
    base_exists = F.isnotnull("base")
    creations = requests.where(_IS_CREATE).withColumn(
        "status", branches.creation_status(base_exists, own_exists)
    )
    deletions = requests.where(_IS_DELETE).withColumn(
        "status", branches.deletion_status(own_exists)
    )
    pulls = requests.where(_IS_PULL)

    pull_cutoffs = _get_pull_cutoffs(pulls, ancestry)
    commit_counts = stage(
        _count_prior_commits(
            write_results,
            ancestry.select("life", "at").union(pull_cutoffs.select("life", "at")),
        )
    )
    initial_heads = stage(_with_initial_head(generations, ancestry, commit_counts))
    heads = skew_join(commit_counts, initial_heads, ["life"]).selectExpr(
        "life",
        "at",
        "start_seq + made AS head_seq",
        "coalesce(last_id, start_id) AS parent_id",
    )
    write_results = lookup(
        write_results.withColumn("life", F.col("own.life")), heads, ["life", "at"]
    )
    write_results = stage(write_results.withColumn("seq", F.col("head_seq") + 1))

    creations = lookup(
        creations,
        initial_heads.selectExpr(
            "born AS at", "start_seq AS seq", "start_id AS commit_id"
        ),
        ["at"],
    )
    outcomes = union_by_name(
        write_results,
        creations,
        deletions,
        _validate_pulls(pulls, pull_cutoffs, commit_counts, histories),
    )
    deleted = deletions.where("status = 'ok'").select(
        "request_id", *BRANCH_KEY, "own.life", "own.born"
    )
    return ReplayResult(
        outcomes=stage(outcomes.drop("own", "base", "edits", "absent", "message")),
        file_changes=writes.accepted_changes(write_results),
        removed=deleted.where("born IS NULL"),
        new_rows=history_rows(
            _with_final_name(write_results, deleted), "requested_at", "removed"
        ),
        new_links=_build_branch_links(generations, heads, deleted),
    )


def _union_requests(
    branch_requests: DataFrame, write_requests: DataFrame, repos: DataFrame
) -> DataFrame:
    branch_calls = lookup(
        branch_requests.distinct(), repos.select("repo", "default_branch"), ["repo"]
    )
    write_calls = writes.build_write_calls(write_requests)
    return (
        branch_calls.withColumn("source", F.lit("branch"))
        .unionByName(
            write_calls.withColumn("source", F.lit("write")), allowMissingColumns=True
        )
        .withColumn("at", F.expr(_ORDER_KEY))
    )


def _referenced_generations(requests: DataFrame) -> DataFrame:
    """Return the generation (`life`) that each request references as its own branch and as its base."""
    is_pull = F.expr(_IS_PULL)
    references = requests.select(
        "at",
        F.expr(_IS_CREATE).alias("creates"),
        F.expr(f"IF({_IS_DELETE} AND NOT branch <=> default_branch, 1, NULL)").alias(
            "ends_era"
        ),
        F.stack(
            F.lit(2),
            F.lit("own"),
            F.when(is_pull, fork_repo_name("repo", "issuer")).otherwise(F.col("repo")),
            "branch",
            F.lit("base"),
            "repo",
            F.when(is_pull, proposals.BASE_BRANCH).when(
                F.expr(_IS_CREATE), F.col("base_branch")
            ),
        ).alias("role", "repo", "branch"),
    )
    numbered = scan(
        references.dropna(subset=BRANCH_KEY),
        BRANCH_KEY,
        ["at"],
        era=sum_before("ends_era"),
    )
    return numbered.selectExpr(
        "at", "creates", "role", "struct(repo, branch, coalesce(era, 0) AS era) AS life"
    )


def _pivot_by_role(references: DataFrame, value: Column) -> DataFrame:
    """Pivot to one row per request, with a value for its `own` branch and for its `base`."""
    aggregations = (
        F.any_value(F.when(F.col("role") == role, value), True).alias(role)
        for role in ("own", "base")
    )
    return references.groupBy("at").agg(*aggregations)


def _resolve_generations(
    references: DataFrame, histories: Histories
) -> tuple[DataFrame, DataFrame]:
    """Return the referenced generations that exist, and their ancestry.

    Each generation has its stored `root`, creation time (`born`) and `parent`. The ancestry has one row per descendant
    (`heir`) and ancestor (`life`), with the time (`at`) when the lineage forked from that ancestor.
    """
    stored = history.branch_heads(histories, references.select("life.*")).selectExpr(
        "struct(repo, branch, 0L AS era) AS life",
        "branch AS root",
        "head_seq AS root_seq",
        "head_id AS root_id",
    )
    stored = stage(stored)
    attempts = _pivot_by_role(references.where("creates"), F.col("life")).where(
        "own.branch != '' AND base IS NOT NULL"
    )
    attempts = stage(
        skew_join(attempts, stored.selectExpr("life AS own"), ["own"], "left_anti")
    )

    # A generation exists after a create attempt if its base is stored, or if either the generation or its base
    # existed after its own previous attempt.
    sides = attempts.selectExpr(
        "at", "stack(2, own, at, base, NULL) AS (life, attempt)"
    )
    sides = scan(sides, ["life"], ["at", "attempt"], previous=last_before("attempt"))
    edges = lookup(sides, stored, ["life"]).where(
        "previous IS NOT NULL OR root IS NOT NULL"
    )
    viable_attempts = find_nodes_reaching_terminals(
        edges.selectExpr("at AS node", "previous AS next")
    ).withColumnRenamed("node", "at")
    creations = first_per_key(
        semi_join(attempts, viable_attempts, ["at"]), ["own"], ["at"]
    )
    creations = stage(
        creations.selectExpr(
            "own AS node", "base AS next", "at AS label", "base AS parent", "at AS born"
        )
    )

    ancestry = find_ancestors(creations, creations).selectExpr(
        "node AS heir", "next AS life", "label AS at", "parent", "born"
    )
    new_generations = (
        skew_join(ancestry, stored, ["life"])
        .drop("life", "at")
        .withColumnRenamed("heir", "life")
    )
    return stage(union_by_name(new_generations, stored)), ancestry.drop(
        "parent", "born"
    )


def _with_active_branches(
    requests: DataFrame, references: DataFrame, generations: DataFrame
) -> DataFrame:
    """Add the generation of each request's `own` branch and `base`; null if it does not exist at request time."""
    active = skew_join(references, generations, ["life"]).where(
        "born IS NULL OR born < at"
    )
    return lookup(
        requests, _pivot_by_role(active, F.struct("life", "born", "root")), ["at"]
    )


def _validate_writes(
    requests: DataFrame, ancestry: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    branch_writes = requests.where("own IS NOT NULL").selectExpr(
        "at", "repo", "own.life", "own.root AS branch", "path", "expected", "edits"
    )
    own_steps = stage(writes.build_swap_steps(branch_writes, ["life"]))
    queues = own_steps.select("queue", *history.FILE_KEY).distinct()
    predecessors = _find_predecessor_steps(queues, ancestry, own_steps)
    queues = lookup(
        history.with_live_sha(queues, histories, changes, paths=own_steps),
        predecessors,
        ["queue"],
    ).select(
        "queue",
        "follows",
        F.when(F.isnull("follows"), writes.file_state("live_sha")).alias("initial"),
    )
    steps = skew_join(
        own_steps.select("queue", "at", "expected", "desired", "is_long"),
        queues,
        ["queue"],
    )

    is_ready = F.isnotnull("initial")
    pass_results = []
    while True:
        steps, (pending_count, long_step_count) = stage_with_metrics(
            steps, F.count_if(~is_ready), F.count_if(is_ready & F.col("is_long"))
        )
        replayed = swaps.play_steps(steps.where(is_ready), long_step_count > 0)
        if not pending_count:
            replayed = skew_join(
                union_by_name(*pass_results, replayed),
                own_steps,
                ["queue", "at"],
                "left_semi",
            )
            return writes.with_call_status(requests, replayed, F.isnotnull("own"))
        pass_results.append(stage(replayed))
        resolved_states = pass_results[-1].selectExpr(
            "struct(at, queue) AS follows", "after AS initial"
        )
        steps = lookup(
            steps.where(~is_ready).drop("initial"), resolved_states, ["follows"]
        )
        if len(pass_results) > _PASSES_BEFORE_COPY:
            steps = _copy_upstream_steps(stage(steps))


def _copy_upstream_steps(steps: DataFrame) -> DataFrame:
    """Give each pending queue the starting point of its upstream queue, and copy the intervening steps into it."""
    copyable_queues = (
        steps.groupBy("queue", "follows", "initial")
        .count()
        .where(F.col("count") <= _MAX_COPIED_STEPS)
    )
    pending = steps.where("initial IS NULL").selectExpr(
        "queue AS heir", "follows.queue", "follows.at AS cut"
    )
    dependencies = skew_join(
        pending.distinct(),
        copyable_queues.selectExpr("queue", "struct(follows, initial) AS start"),
        ["queue"],
    )
    copies = (
        skew_join(steps, dependencies, ["queue"])
        .where("at <= cut")
        .withColumn("queue", F.col("heir"))
    )
    rebased = lookup(
        steps.union(copies.select(*steps.columns)),
        dependencies.selectExpr("heir AS queue", "start"),
        ["queue"],
    )
    start = F.coalesce("start", F.struct("follows", "initial")).alias("start")
    rebased = (
        rebased.select("queue", "at", "expected", "desired", start)
        .select("*", "start.*")
        .drop("start")
    )
    return swaps.flag_long_queues(stage(rebased))


def _find_predecessor_steps(
    queues: DataFrame, ancestry: DataFrame, steps: DataFrame
) -> DataFrame:
    """Find the step that each queue `follows`: the latest on the same path in any ancestor, before the fork point."""
    point_key = ["life", "path", "at"]
    cutoffs = skew_join(
        queues.selectExpr("queue", "path", "queue.life AS heir"), ancestry, ["heir"]
    )
    timeline = union_by_name(
        steps.selectExpr(*point_key, "struct(at, queue) AS step"),
        cutoffs.select(*point_key).distinct(),
    )
    predecessors = scan(timeline, ["life", "path"], ["at"], follows=last_before("step"))
    return (
        skew_join(cutoffs, predecessors.where("step IS NULL"), point_key)
        .groupBy("queue")
        .agg(F.max("follows").alias("follows"))
    )


def _get_pull_cutoffs(pulls: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Return every generation that contributes commits to either side of a pull, with its cutoff time (`at`)."""
    sides = pulls.where("own IS NOT NULL AND base IS NOT NULL").selectExpr(
        "request_id", "at", "stack(2, 1, own.life, -1, base.life) AS (sign, life)"
    )
    inherited = skew_join(
        sides.drop("at").withColumnRenamed("life", "heir"), ancestry, ["heir"]
    )
    return sides.unionByName(inherited.drop("heir"))


def _count_prior_commits(write_results: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Count the generation's commits before each accepted write and cutoff as `made`, with the latest as `last_id`."""
    accepted = write_results.where("status = 'ok'").selectExpr(
        "own.life", "at", "commit_id", "1 AS one"
    )
    timeline = accepted.unionByName(cutoffs.distinct(), allowMissingColumns=True)
    running_counts = scan(
        timeline,
        ["life"],
        ["at"],
        made=sum_before("one"),
        last_id=last_before("commit_id"),
    )
    return running_counts.selectExpr(
        "life", "at", "coalesce(made, 0) AS made", "last_id"
    )


def _with_initial_head(
    generations: DataFrame, ancestry: DataFrame, commit_counts: DataFrame
) -> DataFrame:
    """Return the initial head of each generation as `start_seq` and `start_id`."""
    inherited = (
        skew_join(ancestry, commit_counts, ["life", "at"])
        .where("made > 0")
        .groupBy(F.col("heir").alias("life"))
        .agg(F.sum("made").alias("made"), F.max_by("last_id", "at").alias("last_id"))
    )
    return lookup(generations, inherited, ["life"]).selectExpr(
        "life",
        "born",
        "root_seq + coalesce(made, 0) AS start_seq",
        "coalesce(last_id, root_id) AS start_id",
    )


def _validate_pulls(
    pulls: DataFrame, cutoffs: DataFrame, commit_counts: DataFrame, histories: Histories
) -> DataFrame:
    """Add `commits_ahead` and `status` to each pull request.

    The count is how far the branch's stored root is ahead, plus the new commits it has from each generation beyond
    those in the base.
    """
    roots = pulls.selectExpr(
        "request_id",
        "repo",
        "base.root AS base_branch",
        "own.life.repo AS head_repo",
        "own.root AS branch",
    )
    stored_ahead = proposals.count_ahead(proposals.compare_histories(roots, histories))
    new_ahead = (
        skew_join(cutoffs, commit_counts, ["life", "at"])
        .groupBy("request_id", "life")
        .agg(F.expr("greatest(sum(sign * made), 0) AS commits_ahead"))
    )
    ahead_counts = skew_join(roots, stored_ahead, proposals.PAIR_KEY).unionByName(
        new_ahead, allowMissingColumns=True
    )
    total_ahead = ahead_counts.groupBy("request_id").agg(
        F.sum("commits_ahead").alias("commits_ahead")
    )
    return lookup(pulls, total_ahead, ["request_id"]).withColumn(
        "status", proposals.proposal_status()
    )


def _with_final_name(df: DataFrame, deleted: DataFrame) -> DataFrame:
    """Set `branch` to the final stored name of each row's generation, and flag whether it was `removed`."""
    joined = lookup(
        df,
        deleted.select("life", detached_name("branch", "request_id").alias("filed_as")),
        ["life"],
    )
    renamed = joined.withColumns(
        {
            "branch": F.coalesce("filed_as", "life.branch"),
            "removed": F.isnotnull("filed_as"),
        }
    )
    return renamed.drop("filed_as")


def _build_branch_links(
    generations: DataFrame, heads: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Build one link from each new branch to its parent's head at creation time."""
    fork_points = _with_final_name(generations, deleted).selectExpr(
        "struct(life.repo, branch, removed) AS heir", "parent AS life", "born AS at"
    )
    sources = _with_final_name(skew_join(fork_points, heads, ["life", "at"]), deleted)
    return sources.selectExpr(
        "heir.*", "branch AS source", "head_seq AS up_to", "parent_id AS commit_id"
    )
