import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from placemill.llm import queries
from placemill.llm.cube import (
    run_flight_phase,
    draw_balanced_sample,
    fractional_indices,
)
from placemill.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.support import DOCUMENT_SCHEMA, read_parquet_rows, split_words

SOURCE_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source STRING"


def expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan, rows, tolerance):
    source_sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in plan:
        plan_by_source[row.source].append(row)
    assert Counter(row[:2] for row in plan) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    for source, target in expected_targets(source_sizes).items():
        source_rows = plan_by_source[source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.source_size == source_sizes[source] and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, rel=tolerance
        )
        sampling_rate = target / (source_sizes[source] or 1)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=8
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([*rng.integers(0, 500, 9), 7, 7, 7])
    probabilities = rng.random(12)
    results = np.array(
        [run_flight_phase(sizes, probabilities, rng) for _ in range(4000)]
    )
    assert max(len(fractional_indices(result)) for result in results) <= 2
    assert np.allclose(results @ sizes, probabilities @ sizes)
    assert np.allclose(results.sum(1), probabilities.sum())
    assert np.allclose(results.mean(0), probabilities, atol=0.03)


def test_landing_phase_compensates_for_oversized_document():
    rng = np.random.default_rng(1)
    sizes = np.array([3000, *rng.integers(20, 200, 80)])
    probabilities = np.full(81, 0.5)
    for _ in range(50):
        sample = draw_balanced_sample(sizes, probabilities, rng, tolerance=20)
        assert set(sample) == {0, 1} and abs(sizes @ (sample - probabilities)) <= 20


def test_balances_skewed_source_across_blocks_regardless_of_row_order(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["a", "B", "é", "\uffff", "😀", None]
    rows = [(n, "w " * rng.randrange(200), rng.choice(sources)) for n in range(3000)]
    docs_df = spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df)
    config = MixConfig(block_rows=32)
    plan = plan_mix(docs_df, weights_df, config).collect()
    assert_meets_targets(plan, rows, tolerance=0.01)
    reordered_df = spark.createDataFrame(
        rows[::-1], SOURCE_DOCUMENT_SCHEMA
    ).repartition(3)
    assert sorted(plan_mix(reordered_df, weights_df, config).collect()) == sorted(plan)


def test_handles_nulls_duplicates_ties_and_column_name_collisions(spark):
    rows = [(n, "one two", "even") for n in range(100)] + [(None, "a b c", None)] * 60
    rows += [(200, None, "blank"), (201, "", "blank"), (202, None, "even")]
    docs_df = spark.createDataFrame(rows, SOURCE_DOCUMENT_SCHEMA).selectExpr(
        "*", "'mine' AS size", "-1 AS copy_no"
    )
    weights_df = assign_cyclic_weights(docs_df)
    plan = plan_mix(docs_df, weights_df).collect()
    assert_meets_targets(plan, rows, tolerance=0.01)
    mixed_rows = mix_documents(docs_df, weights_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert all(row["size"] == "mine" and row.copy_no >= 1 for row in mixed_rows)


def test_custom_weights_exclude_unlisted_sources_without_truncating_long_texts(spark):
    docs_df = spark.createDataFrame(
        [(1, "w " * 300_000, "long"), (2, "w w", "unwanted")], SOURCE_DOCUMENT_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("long", 1), ("absent", 3)], "source STRING, weight INT"
    )
    plan_df = plan_mix(docs_df, weights_df, MixConfig(volume=5, max_copies=3))
    assert sorted(plan_df.select("doc_id", "target", "taken").collect()) == [
        (1, 9e5, 9e5),
        (2, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = spark.createDataFrame([], SOURCE_DOCUMENT_SCHEMA)
    assert mix_documents(docs_df, assign_cyclic_weights(docs_df)).collect() == []


def test_corpus_mix_meets_source_targets(spark, corpus):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(corpus, "documents")
    ]
    assert_meets_targets(
        queries.source_mix(spark, corpus).collect(), rows, tolerance=0.005
    )
