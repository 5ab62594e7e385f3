"""Tests that compare the skew-resistant operators with naive reference implementations."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import assert_same_rows, at
from tideline.operators import graphs, skew, swaps
from tideline.operators.joins import lookup, range_join
from tideline.operators.ordered import (
    first_after,
    last_before,
    min_after,
    scan,
    sum_after,
    sum_before,
)


def test_scan_matches_window_functions(spark, low_limits):
    rng = Random(1)
    keys = ["busy"] * 20 + [None] * 5 + list("abcdefghijklmnopqrstuvwxyz")
    rows = [
        (rng.choice(keys), seq, rng.choice([None, None, rng.randrange(99)]))
        for seq in rng.sample(range(-50, 200), 150)
    ]
    df = spark.createDataFrame(rows + rows[:40], "key string, seq long, value long")

    aggregations = {
        "a": sum_before,
        "b": last_before,
        "c": sum_after,
        "d": first_after,
        "e": min_after,
    }
    actual_df = scan(
        df,
        ["key"],
        ["seq"],
        distinct=True,
        **{name: agg_fn("value") for name, agg_fn in aggregations.items()},
    )
    preceding = (
        Window.partitionBy("key")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following = preceding.rowsBetween(1, Window.unboundedFollowing)
    exprs = [F.sum("value").over(preceding), F.last("value", True).over(preceding)]
    exprs += [
        F.sum("value").over(following),
        F.first("value", True).over(following),
        F.min("value").over(following),
    ]
    assert_same_rows(actual_df, df.distinct().select("*", *exprs))


def test_scan_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id AS seq")
    ranked_df = scan(df, ["key"], ["seq"], rank=sum_before(F.lit(1))).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        ranked_df.where("key = -1 AND coalesce(rank, 0) * 3 = seq")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 100_000
    assert max(row["count"] for row in partition_counts) < 30_000


def test_lookup_against_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    spark_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    for name, value in spark_conf.items():
        session.conf.set(name, value)
    df = session.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id % 1000) AS key", "id"
    )
    joined_df = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_range_join_matches_nested_loop_join(spark):
    rng = Random(2)

    def random_int() -> int:
        return rng.randrange(-3, 2 ** rng.randrange(1, 34))

    ranges = [
        ("k", lo, rng.choice([None, lo + abs(random_int()) + 1]))
        for lo in (random_int() for _ in range(300))
    ]
    points = [
        ("k", value)
        for value in {random_int() for _ in range(60)} | {row[1] for row in ranges[:20]}
    ]
    joined_df = range_join(
        spark.createDataFrame(ranges, "key string, seq long, next_seq long"),
        spark.createDataFrame(points, "key string, at_seq long"),
        ["key"],
    )
    expected = [
        (*row, point)
        for row in ranges
        for _, point in points
        if row[1] <= point and (row[2] is None or point < row[2])
    ]
    assert_same_rows(joined_df, expected)


def test_follow_links_handles_chains_and_cycles(spark):
    rng = Random(3)
    edges = {node: rng.choice([None, *range(60)]) for node in range(60)} | {
        node: node + 1 for node in range(60, 130)
    }
    edges |= {130: None, 131: 131}
    expected = []
    for start in edges:
        visited = [start]
        while (
            next_node := edges[visited[-1]]
        ) is not None and next_node not in visited:
            visited.append(next_node)
        expected.append((start, sum(visited), visited[-1], next_node is not None))
    nodes_df = spark.createDataFrame(edges.items(), "node long, next long").selectExpr(
        "*", "node AS weight", "node AS label"
    )
    assert_same_rows(graphs.follow_links(nodes_df), expected)


def test_connected_components_of_long_chains_with_random_node_ids(spark):
    nodes = Random(4).sample(range(1000), 150)
    chains = [nodes[:100], nodes[100:148], nodes[148:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


@pytest.mark.parametrize("short_queue", [0, 1000])
def test_compare_and_swap_matches_serial_execution(
    spark, low_limits, monkeypatch, short_queue
):
    monkeypatch.setattr(swaps, "SHORT_QUEUE", short_queue)
    rng = Random(5)
    state = {"p": "a", "q": "b", "r": "z"}
    steps = []
    expected = []
    initial_state = dict(state)
    for i in range(400):
        queue = rng.choice("pppqr")
        sort_key = (at(i // 3), i)
        expected_value = rng.choice([*"abc" * 20, None])
        desired_value = rng.choice("abc")
        previous_value = state[queue]
        state[queue] = (
            desired_value
            if expected_value in (None, previous_value)
            else previous_value
        )
        steps.append(
            (queue, sort_key, expected_value, desired_value, initial_state[queue])
        )
        expected.append((queue, sort_key, previous_value, state[queue]))
    sort_key_type = "struct<requested_at timestamp_ntz, id long>"
    schema = f"queue string, at {sort_key_type}, expected string, desired string, initial string"
    flagged_df = swaps.flag_long_queues(spark.createDataFrame(steps, schema))
    assert_same_rows(swaps.play_steps(flagged_df, any_long=short_queue == 0), expected)
