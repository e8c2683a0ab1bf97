"""Graph algorithms as iterative joins. Edges are (source, target) rows; nodes are (node) rows.

Intermediate results are checkpointed to shared storage every few steps, which truncates lineage
and limits recomputation after executor loss. High-degree nodes are reduced by partial aggregation,
so their edges are never collected in a single task.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join
from placemill.sources.scratch import stage

_LEVELS_PER_STAGE = 4
_LEVELS_PER_MERGE = 8 * _LEVELS_PER_STAGE
_WALK_STEPS_PER_STAGE = 7


def resolve_path_ends(successors: DataFrame) -> DataFrame:
    """Resolve each source to its terminal node, returning (source, target, hops, ends).

    Each source must have a single successor. `ends` is false if the path enters a cycle. Uses
    pointer jumping, which doubles the distance covered in every iteration.
    """
    paths = stage(
        successors.selectExpr("source", "target", "1L AS hops", "false AS ends")
    )
    prev_unresolved = None
    num_unresolved = paths.count()
    # If an iteration resolves no paths, no longer finite path exists and the rest lead to cycles.
    while num_unresolved not in (0, prev_unresolved):
        next_hops = paths.selectExpr(
            "source AS target", "struct(target, hops, ends) AS onward"
        )
        extended = skew_join(paths.where("NOT ends"), next_hops, ["target"]).selectExpr(
            "source",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ends, true) AS ends",
        )
        paths = stage(paths.where("ends").union(extended))
        prev_unresolved = num_unresolved
        num_unresolved = paths.where("NOT ends").count()
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component), labelling each component by its smallest node, which is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so long chains converge in few iterations.
    """
    oriented_edges = edges.where("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS neighbour"
    )
    links = stage(oriented_edges.distinct())
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        links.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "least")
    )
    joined = skew_join(links, min_neighbours, ["neighbour"])
    return joined.selectExpr(
        "node", "coalesce(least, neighbour) AS neighbour"
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("neighbour").alias("least"))
    joined = skew_join(links, min_neighbours, ["node"])
    node_expr = "if(neighbour = least, node, neighbour) AS node"
    return joined.selectExpr(node_expr, "least AS neighbour").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, neighbour, false) AS (member, is_leaf)"
    )
    flagged = endpoints.groupBy("member").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS spoilt")
    )
    return flagged.where("spoilt").isEmpty()


def bfs_depths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, depth) for all nodes reachable from `seeds`, which must be distinct."""
    # Self-loops carry visited nodes forward, so several BFS levels fit into one query plan.
    links = stage(edges.union(edges.select("target", "target").distinct()))
    depth = 0
    visited = frontier = stage(seeds.selectExpr("node", "0 AS depth"))
    while not frontier.isEmpty():
        reached = frontier
        for _ in range(_LEVELS_PER_STAGE):
            out_edges = skew_join(
                links, reached.toDF("source", "depth"), ["source"], "inner"
            )
            by_target = out_edges.where(f"source = target OR depth = {depth}").groupBy(
                "target"
            )
            reached = by_target.agg(F.expr("min(depth + int(source != target))")).toDF(
                "node", "depth"
            )
            depth += 1
        new_nodes = stage(reached.join(visited, "node", "left_anti"))
        visited = visited.union(new_nodes)
        frontier = new_nodes.where(f"depth = {depth}")
        if depth % _LEVELS_PER_MERGE == 0:
            visited = stage(visited.hint("rebalance"))
            visited_targets = visited.selectExpr("node AS target")
            links = stage(skew_join(links, visited_targets, ["target"], "left_anti"))
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return (node, score).

    `edges` must be distinct, connect only `nodes` and contain no self-loops.

    Dangling nodes redistribute their score to all nodes. Each iteration therefore adds the same
    mass to every node, which then propagates along the edges, so a score is a weighted sum of the
    mass arriving by walks of each length. This avoids a global aggregation between steps: the
    weights are derived afterwards from one total per walk length.
    """
    weighted_edges = skew_join(
        edges, edges.groupBy("source").count(), ["source"]
    ).selectExpr("source AS node", "target", f"{damping}D / count AS share")
    # Zero-weight self-loops carry each node's earlier results through the next step.
    transitions = stage(weighted_edges.union(nodes.selectExpr("node", "node", "0D")))

    walks = nodes.selectExpr("node", "1D AS walk_0")
    masses = [walks.selectExpr("node", "0 AS length", "walk_0 AS mass")]
    for lengths in batched(range(1, iterations + 1), _WALK_STEPS_PER_STAGE):
        for length in lengths:
            prev_cols = (f"walk_{n}" for n in range(lengths[0], length))
            agg_exprs = [
                f"sum(if(node = target, {name}, 0)) AS {name}" for name in prev_cols
            ]
            agg_exprs.append(f"sum(walk_{length - 1} * share) AS walk_{length}")
            by_target = skew_join(transitions, walks, ["node"], "inner").groupBy(
                "target"
            )
            walks = by_target.agg(*map(F.expr, agg_exprs)).withColumnRenamed(
                "target", "node"
            )
        walks = stage(walks)
        stack_args = ", ".join(f"{length}, walk_{length}" for length in lengths)
        masses.append(walks.selectExpr("node", f"stack({len(lengths)}, {stack_args})"))

    all_masses = reduce(DataFrame.union, masses)
    totals = dict(all_masses.groupBy("length").sum("mass").take(iterations + 1))
    weights = ", ".join(f"{weight!r}D" for weight in _walk_weights(totals, iterations))
    return all_masses.groupBy("node").agg(
        F.expr(f"sum(mass * array({weights})[length]) AS score")
    )


def _walk_weights(mass_by_length: dict[int, float], iterations: int) -> list[float]:
    """Return the per-node mass each iteration adds so that scores sum to 1, last iteration first."""
    node_count = mass_by_length.get(0, 1.0)
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            w * mass_by_length.get(length, 0) for length, w in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated) / node_count)
    return weights
