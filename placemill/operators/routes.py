"""Generalise URL paths into patterns using an implicit, distributed trie of path segments.

A trie node is a host and a generalised prefix, and its fan-out is a distinct count. Merging the
children of a high-fan-out node combines their subtrees, which may push a deeper node over the
limit. Each pass therefore counts all unresolved nodes and merges only at each host's shallowest
depth over the limit. A host takes one pass per depth with wildcards, regardless of path length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.operators.joins import skew_join
from placemill.sources.scratch import stage

NUMBER, WILDCARD = "{id}", "*"

_ROUTE_KEY = ["host", "route"]
_NODE_KEY = ["host", "depth", "prefix"]
_IS_NUMBER = r"segment RLIKE '\\A[0-9]+\\z'"


def route_patterns(routes_df: DataFrame, max_fan_out: int) -> DataFrame:
    """Add `pattern` to distinct rows of (host, route); a route is an array of path segments.

    From left to right, numeric segments become '{id}'. The other segments under a generalised
    prefix all become '*' if they have more than `max_fan_out` distinct values.
    """
    mask_ids_sql = f"transform(route, segment -> if({_IS_NUMBER}, '{NUMBER}', segment))"
    pending_df = routes_df.selectExpr(
        *_ROUTE_KEY, f"{mask_ids_sql} AS shape", "-1 AS merged_at"
    )
    finished_dfs = [pending_df.limit(0)]
    while not pending_df.isEmpty():
        merged_df = stage(_merge_leftmost(pending_df, max_fan_out))
        finished_dfs.append(merged_df.where("merged_at IS NULL"))
        pending_df = merged_df.where("merged_at IS NOT NULL")
    generalised_df = reduce(DataFrame.union, finished_dfs)
    return generalised_df.selectExpr(
        *_ROUTE_KEY, "concat('/', array_join(shape, '/')) AS pattern"
    )


def _merge_leftmost(routes_df: DataFrame, max_fan_out: int) -> DataFrame:
    """Run one merge pass. Set `merged_at` to the resolved depth, or null for a finished route."""
    prefix_sql = "xxhash64(slice(shape, 1, depth)) AS prefix"
    edges_df = routes_df.selectExpr("*", "posexplode(route) AS (depth, segment)")
    non_numeric_df = edges_df.where(
        f"depth > merged_at AND NOT {_IS_NUMBER}"
    ).selectExpr("*", prefix_sql)
    fan_out_df = non_numeric_df.groupBy(_NODE_KEY).agg(
        F.count_distinct("segment").alias("children")
    )
    high_fan_out_df = stage(fan_out_df.where(fan_out_df.children > max_fan_out))

    min_depth_df = high_fan_out_df.groupBy("host").agg(F.min("depth").alias("depth"))
    at_depth_df = skew_join(routes_df, min_depth_df, ["host"]).selectExpr(
        "*", prefix_sql, "get(route, depth) segment"
    )
    merge_condition = f"n = depth AND children IS NOT NULL AND NOT {_IS_NUMBER}"
    return skew_join(at_depth_df, high_fan_out_df, _NODE_KEY).selectExpr(
        *_ROUTE_KEY,
        f"transform(shape, (step, n) -> if({merge_condition}, '{WILDCARD}', step)) AS shape",
        "if(size(route) > depth + 1, depth, NULL) AS merged_at",
    )
