"""Test the generic operators against window and plain Python results on small, skewed inputs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from placemill.operators import graph, joins, ordered, similarity
from placemill.sources.scratch import stage
from tests.brute_force.places import page_rank
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    group_by,
    rows_of,
    session_settings,
)

EDGE_SCHEMA = "source BIGINT, target BIGINT"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("slice_rows", [1, 4, ordered.SLICE_ROWS])
def test_window_measures_span_slice_boundaries(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(ordered, "SLICE_ROWS", slice_rows)
    rng = Random(slice_rows)
    rows = [
        (rng.choice([1, 1, 1, 2, n + 10]), n, rng.choice([None, None, n]))
        for n in range(200)
    ]
    window = ordered.OrderedWindow(["key"], ["n"])
    with session_settings(spark, NO_COALESCE_SETTINGS):
        sliced_df = window.slice(create_df(spark, rows, "key INT, n INT, value INT"))
    scanned_df = window.scan(
        sliced_df,
        total=ordered.running_total("n"),
        size=ordered.group_size(),
        before=ordered.lag_values("value", 3),
        after=ordered.lead_value("value"),
        present=ordered.next_non_null("value"),
    )

    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        values = [row[2] for row in group]
        for index, row in enumerate(group):
            following = values[index + 1 :]
            total = sum(preceding[1] for preceding in group[: index + 1])
            leads = next(iter(following), None), next(
                (v for v in following if v is not None), None
            )
            expected.append((*row, total, len(group), values[:index][::-1][:3], *leads))
    assert_same_rows(rows_of(scanned_df.drop("_slice")), expected)
    assert (
        max(count for _, count in rows_of(sliced_df.groupBy("_slice").count()))
        <= slice_rows
    )


def test_rows_are_numbered_across_partitions(spark):
    values = [None, *range(0, 900, 3)]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = ordered.number_rows(
            create_df(spark, zip(values[::-1]), "x INT"), ["x"], "number"
        )
    assert_same_rows(rows_of(numbered_df), [(x, n) for n, x in enumerate(values, 1)])


def test_sort_evenly_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 4001, id) AS key"
    )
    actual = rows_of(
        ordered.sort_evenly(df, ["key"], 8).select("key", F.spark_partition_id())
    )
    assert [key for key, _ in actual] == sorted([*range(1, 8000, 2), *[4001] * 4000])
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 2000


def test_skew_join_splits_hot_key_between_aggregations(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        baseline_plan = get_final_plan(
            df.join(counts_df, "key").groupBy("key").sum("id", "count")
        )
        skew_plan = get_final_plan(
            joins.skew_join(df, counts_df, ["key"]).groupBy("key").sum("id", "count")
        )
    assert "skew=true" in skew_plan and "skew=true" not in baseline_plan


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        joins.skew_join(
            create_df(spark, [], "key INT"), create_df(spark, [], "key BIGINT"), ["key"]
        )


def test_salted_join_spreads_hot_key_and_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 4)
    rows = [(1, 40, n) for n in range(40)] + [(2, 1, 40)]
    left_df, right_df = (
        create_df(spark, rows, f"key INT, size INT, {name} INT") for name in "ab"
    )
    joined_df = joins.salted_join(left_df, right_df, "key", "size", "b")
    actual = rows_of(joined_df.select("a", "b", F.spark_partition_id()))
    expected = [(a[2], b[2]) for a in rows for b in rows if a[0] == b[0]]
    assert_same_rows([row[:2] for row in actual], expected)
    assert len({row[2] for row in actual}) > 3


def test_long_paths_resolve_and_cycles_stay_unresolved(spark):
    chain = list(pairwise(range(38)))
    cycle = list(pairwise([*range(100, 112), 105]))
    paths = rows_of(
        graph.resolve_path_ends(create_df(spark, chain + cycle, EDGE_SCHEMA))
    )
    assert_same_rows(
        [p[:3] for p in paths if p[3]], [(n, 37, 37 - n) for n in range(37)]
    )
    assert sorted(p[0] for p in paths if not p[3]) == list(range(100, 112))


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((500, n) for n in range(300, 400)),
        (300, 500),
        (900, 900),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]
    assert_same_rows(
        rows_of(graph.connected_components(create_df(spark, edges, EDGE_SCHEMA))),
        expected,
    )


def test_bfs_finds_shortest_paths_without_depth_limit(spark):
    edges = [*pairwise(range(40)), (1, 3), (20, 2), (7, 7), (50, 0)]
    depths_df = graph.bfs_depths(
        create_df(spark, [(0,), (77,)], "node BIGINT"),
        create_df(spark, edges, EDGE_SCHEMA),
    )
    expected = [(77, 0), *((n, n if n < 3 else n - 1) for n in range(40))]
    assert_same_rows(rows_of(depths_df), expected)


@pytest.mark.parametrize("iterations", [0, 9])
def test_page_rank_matches_reference_implementation(spark, iterations):
    rng = Random(2)
    links = {n: set(rng.sample(range(20), rng.randrange(4))) - {n} for n in range(30)}
    edges_df = create_df(spark, [(a, b) for a in links for b in links[a]], EDGE_SCHEMA)
    scores_df = graph.page_rank(
        create_df(spark, zip(links), "node BIGINT"), edges_df, iterations, 0.7
    )
    assert_same_rows(rows_of(scores_df), page_rank(links, iterations, 0.7).items())


def brute_force_similar_pairs(sets, threshold):
    for a, b in combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if Fraction(intersection_size, union_size) >= threshold:
            yield a, b, intersection_size, intersection_size / union_size


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_overlapping_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 16)
    rng = Random(3)
    sets = {n: {0, *rng.sample(range(1, 15), rng.randrange(10))} for n in range(120)}
    members_df = create_df(
        spark, [(n, token) for n in sets for token in sets[n]], "set_id INT, token INT"
    )
    pairs_df = similarity.overlapping_sets(stage(members_df), threshold)
    assert_same_rows(rows_of(pairs_df), brute_force_similar_pairs(sets, threshold))


def test_near_duplicates_handles_exact_duplicates_and_skewed_bucket(spark):
    rng = Random(4)
    common_tokens = {f"c{n}" for n in range(30)}
    sets = {
        n: common_tokens | {f"r{rng.randrange(60)}" for _ in range(4)}
        for n in range(150)
    }
    sets |= {n: {"x", "y"} for n in range(200, 230)} | {300: sets[0]}
    rows = [(n, 1, sorted(tokens)) for n, tokens in sets.items()] + [
        (400, 2, sorted(sets[0]))
    ]
    items_df = create_df(spark, rows, "item_id INT, block INT, tokens ARRAY<STRING>")
    expected = [
        (a, b, 1, jaccard)
        for a, b, _, jaccard in brute_force_similar_pairs(sets, Fraction(4, 5))
    ]
    assert_same_rows(
        rows_of(similarity.near_duplicates(items_df, Fraction(4, 5))), expected
    )


def test_bloom_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 7) AS key", "'mine' AS _word")
    keys_df = df.where("key % 10 = 0 OR key IS NULL")
    candidates_df, unmatched_df = joins.bloom_split(df, keys_df, ["key"])
    assert keys_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 5100
    assert_same_rows(rows_of(candidates_df.union(unmatched_df)), rows_of(df))
