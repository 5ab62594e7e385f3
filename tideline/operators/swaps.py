"""Evaluate queues of compare-and-swap steps, which model conditional writes that depend on earlier writes.

Each step has a `queue`, a position `at` in that queue, an `expected` value (null for an unconditional write), and a
`desired` value. Each step also carries its queue's `initial` value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.graphs import mark_reached
from tideline.operators.joins import lookup, skew_join
from tideline.operators.ordered import first_after, last_before, scan, sum_before
from tideline.sources.staging import stage

# Queues up to this length are collected into one row and evaluated there. Longer ones use distributed evaluation.
SHORT_QUEUE = 2048


def flag_long_queues(steps: DataFrame) -> DataFrame:
    """Add `is_long`, which is true for queues longer than `SHORT_QUEUE`. Reads `steps` twice."""
    long_queues = (
        steps.groupBy("queue")
        .agg((F.count("*") > SHORT_QUEUE).alias("is_long"))
        .where("is_long")
    )
    return lookup(steps, long_queues, ["queue"]).fillna({"is_long": False})


def play_steps(steps: DataFrame, any_long: bool) -> DataFrame:
    """Return the value `before` and `after` each step, keyed by `queue` and `at`.

    `steps` must be the output of `flag_long_queues`, and `any_long` indicates whether any queue was flagged.
    """
    columns = ["queue", "at", "expected", "desired", "initial"]
    evaluated = _fold_queues(steps.where("NOT is_long"))
    if any_long:
        evaluated = evaluated.unionByName(
            _replay_long_queues(steps.where("is_long").select(*columns))
        )
    return evaluated.selectExpr(
        "queue", "at", "before", "IF(expected != before, before, desired) AS after"
    )


def _fold_queues(steps: DataFrame) -> DataFrame:
    queues = steps.groupBy("queue", "initial").agg(
        F.sort_array(F.collect_list(F.struct("at", "expected", "desired"))).alias(
            "step"
        )
    )
    running_values_sql = """
        aggregate(step, array(initial), (seen, next) ->
            array_append(seen, IF(next.expected != element_at(seen, -1), element_at(seen, -1), next.desired)))"""
    return (
        queues.withColumn(
            "before", F.expr(f"slice({running_values_sql}, 1, size(step))")
        )
        .select("queue", F.inline(F.arrays_zip("step", "before")))
        .select("queue", "step.*", "before")
    )


def _replay_long_queues(steps: DataFrame) -> DataFrame:
    """Evaluate queues of any length without loading a whole queue into a single task.

    After a successful step, the next to succeed is the first that expects its value, unless an unconditional step
    comes first. This edge is independent of the rest of the queue, so the successful steps are those reachable from an
    unconditional step or from the synthetic first step that sets the initial value.
    """
    initial_steps = steps.selectExpr("queue", "initial AS desired").distinct()
    all_steps = steps.drop("initial").unionByName(
        initial_steps, allowMissingColumns=True
    )
    all_steps = all_steps.withColumns(
        {"node": F.struct("queue", "at"), "resets": F.isnull("expected").cast("int")}
    )
    all_steps = scan(all_steps, ["queue"], ["at"], stretch=sum_before("resets"))
    all_steps = stage(
        all_steps.withColumn("stretch", F.expr("coalesce(stretch, 0) + resets"))
    )

    unpivoted = all_steps.selectExpr(
        "*", "stack(2, false, expected, true, desired) AS (gives, value)"
    )
    edges = scan(
        unpivoted.where("value IS NOT NULL"),
        ["queue", "stretch", "value"],
        ["at", "gives"],
        next=first_after(F.when(~F.col("gives"), F.col("node"))),
    )
    reachability = mark_reached(
        edges.where("gives").withColumn("reached", F.isnull("expected"))
    )
    flagged = skew_join(all_steps, reachability, ["node"])
    evaluated = scan(
        flagged,
        ["queue"],
        ["at"],
        before=last_before(F.when(F.col("reached"), F.col("desired"))),
    )
    return evaluated.where("at IS NOT NULL").select(
        "queue", "at", "expected", "desired", "before"
    )
