"""Graph traversal and connected components, using a number of self-joins that is logarithmic in path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.joins import lookup, semi_join, anti_join, skew_join
from tideline.sources.staging import stage, stage_with_count

_MAX_EDGES = 16


def follow_links(nodes: DataFrame) -> DataFrame:
    """Traverse from every `node` along `next`, until a node has no `next` or its `next` was already visited.

    Every `next` must be a node. Returns `node`, the total `weight` of the visited nodes, the `label` of the last
    visited node, and a `looped` flag for paths that enter a cycle.
    """
    nodes, active_count = stage_with_count(
        nodes.select("node", "next", "weight", "label"), F.isnotnull("next")
    )
    paths, cyclic_count = _jump_to_ends(nodes, active_count)
    terminated = paths.where("next IS NULL").selectExpr(
        "node", "weight", "label", "false AS looped"
    )
    if not cyclic_count:
        return terminated
    return terminated.unionByName(
        _walk_cycles(
            semi_join(nodes, paths.where("next IS NOT NULL"), ["node"]), cyclic_count
        )
    )


def chain_ends(nodes: DataFrame) -> DataFrame:
    """Return each `node` with the `label` of its terminal node along `next`; null if the path enters a cycle."""
    paths = nodes.selectExpr("node", "next", "0 AS weight", "label")
    paths, _ = _jump_to_ends(*stage_with_count(paths, F.isnotnull("next")))
    return paths.selectExpr("node", "IF(next IS NULL, label, NULL) AS label")


def _with_successor_row(nodes: DataFrame) -> DataFrame:
    """Add a `successor` struct holding the full row of each node's `next`."""
    return lookup(
        nodes,
        nodes.select(F.col("node").alias("next"), F.struct("*").alias("successor")),
        ["next"],
    )


def _jump_to_ends(paths: DataFrame, active_count: int) -> tuple[DataFrame, int]:
    """Apply pointer jumping until no more paths terminate. Return the paths and the number that never terminate."""
    while active_count:
        doubled = _with_successor_row(paths).selectExpr(
            "node",
            "successor.next AS next",
            "weight + coalesce(successor.weight, 0) AS weight",
            "IF(successor IS NULL, label, successor.label) AS label",
        )
        paths, remaining_count = stage_with_count(doubled, F.isnotnull("next"))
        if remaining_count == active_count:
            break
        active_count = remaining_count
    return paths, active_count


def _walk_cycles(nodes: DataFrame, node_count: int) -> DataFrame:
    """Compute `follow_links` for nodes that all lead into cycles: the path to the cycle, then one traversal of it."""
    nodes = stage(nodes)
    jumps = nodes.selectExpr("node", "next", "node AS loop")
    for _ in range(node_count.bit_length()):
        jumps = stage(
            _with_successor_row(jumps).selectExpr(
                "node", "successor.next", "least(loop, successor.loop) AS loop"
            )
        )

    # A jump longer than any path ends on a cycle, and one that starts on a cycle passes its smallest node.
    cycle_nodes = semi_join(jumps, jumps.selectExpr("next AS node"), ["node"]).select(
        "node", "loop"
    )
    cycle_nodes = stage(skew_join(nodes, cycle_nodes, ["node"]))
    cycle_weights = cycle_nodes.groupBy("loop").agg(F.sum("weight").alias("weight"))
    cycle_results = skew_join(
        cycle_nodes.selectExpr("next AS node", "label", "loop"), cycle_weights, ["loop"]
    )

    acyclic = lookup(
        nodes,
        cycle_results.selectExpr("node", "struct(weight, label) AS lap"),
        ["node"],
    ).selectExpr(
        "node",
        "IF(lap IS NULL, next, NULL) AS next",
        "coalesce(lap.weight, weight) AS weight",
        "IF(lap IS NULL, label, lap.label) AS label",
    )
    paths, _ = _jump_to_ends(*stage_with_count(acyclic, F.isnotnull("next")))
    return paths.selectExpr("node", "weight", "label", "true AS looped")


def mark_reached(nodes: DataFrame) -> DataFrame:
    """Propagate the `reached` flag from each `node` along `next`. The graph must be acyclic."""
    is_pending = F.col("reached") & F.isnotnull("next")
    nodes, pending_count = stage_with_count(
        nodes.select("node", "next", "reached"), is_pending
    )
    while pending_count:
        targets = (
            nodes.where(is_pending)
            .selectExpr("next AS node", "true AS landed")
            .distinct()
        )
        doubled = lookup(_with_successor_row(nodes), targets, ["node"]).selectExpr(
            "node", "successor.next AS next", "reached OR landed IS NOT NULL AS reached"
        )
        nodes, pending_count = stage_with_count(doubled, is_pending)
    return nodes.select("node", "reached")


def find_ancestors(edges: DataFrame, start_edges: DataFrame) -> DataFrame:
    """Find all ancestors reachable from `start_edges`, given labelled edges from each `node` to a single `next`.

    Each row of `start_edges` is returned once per ancestor, with that ancestor as `next` and the `label` of the edge
    into it. The graph must be acyclic.
    """
    ancestors = stage(start_edges)
    jumps = edges.select("node", "next", "label")
    while True:
        new_ancestors, new_count = stage_with_count(
            _advance_one_jump(ancestors, jumps), F.lit(True)
        )
        if not new_count:
            return ancestors
        ancestors = ancestors.unionByName(new_ancestors)
        jumps = stage(_advance_one_jump(jumps, jumps))


def _advance_one_jump(edges: DataFrame, jumps: DataFrame) -> DataFrame:
    next_hops = jumps.withColumnRenamed("node", "via")
    return skew_join(
        edges.drop("label").withColumnRenamed("next", "via"), next_hops, ["via"]
    ).drop("via")


def find_nodes_reaching_terminals(edges: DataFrame) -> DataFrame:
    """Return each `node` that can reach a terminal, an edge whose `next` is null. The graph must be acyclic.

    Each pass resolves the nodes adjacent to a terminal, drops dead-end edges, and replaces each node's edges with
    those of its successors, halving path lengths. A node that would exceed `_MAX_EDGES` keeps its edges for that pass.
    """
    edges, pending_count = stage_with_count(
        edges.select("node", "next"), F.isnotnull("next")
    )
    while pending_count:
        terminals = edges.where("next IS NULL")
        unresolved = anti_join(edges, terminals, ["node"]).withColumnRenamed(
            "next", "via"
        )
        paths = skew_join(unresolved, edges.withColumnRenamed("node", "via"), ["via"])
        targets = f"""CASE WHEN bool_or(next IS NULL) THEN NULL
                           WHEN size(collect_set(next)) <= {_MAX_EDGES} THEN collect_set(next)
                           ELSE collect_set(via) END AS targets"""
        shortcuts = (
            paths.groupBy("node")
            .agg(F.expr(targets))
            .select("node", F.explode_outer("targets"))
        )
        edges, pending_count = stage_with_count(
            terminals.union(shortcuts), F.isnotnull("next")
        )
    return edges.select("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    The smallest node of each component gets no row of its own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each step is a min aggregation and a join, so no node's neighbours are ever collected in one place.
    """
    edges = stage(edges.select("node", "root").distinct())
    while True:
        endpoints = edges.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, root)))"
        )
        root_bounds = endpoints.groupBy("node").agg(
            F.min("root").alias("smallest"), F.max("root").alias("largest")
        )
        root_bounds, unconverged_count = stage_with_count(
            root_bounds, F.col("smallest") != F.col("largest")
        )
        if not unconverged_count:
            return edges

        large_star = skew_join(
            edges, root_bounds.selectExpr("node AS root", "smallest"), ["root"]
        )
        large_star = large_star.selectExpr("node", "smallest AS root").distinct()
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("smallest"))
        small_star = skew_join(large_star, min_roots, ["node"]).selectExpr(
            "IF(root = smallest, node, root) AS node", "smallest AS root"
        )
        edges = stage(small_star.distinct())
