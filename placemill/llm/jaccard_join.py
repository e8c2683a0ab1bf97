"""An exact Jaccard self-join of documents on word shingles, using k-wise prefix filtering.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered
from rare to frequent and split into frequency classes. A set is indexed by single shingles from the
rare class, but by pairs or triples from the frequent classes, which are far more selective; its
prefix is extended to compensate. Sets that share a signature are then verified exactly.

1. Deduplicate documents with identical shingle sets.
2. Prune sets whose prefix contains only shingles unique to that set. This removes most sets.
3. Compute shingle frequencies for the remaining sets and derive their signatures.
4. Compare each signature's sets with a pivot set, which connects a cluster of near-duplicates in
   linear time. Then pair only sets that are still in different components, using a tiled join and
   a bitmap filter to discard dissimilar pairs (Sandes et al., 2020).

Shingles are compared by 64-bit hashes. There are no size caps, forced broadcasts or collects.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import (
    document_key,
    row_wise_arrow_udf,
    materialize,
    unique_column_name,
)
from placemill.llm.shingles import (
    SET_SUMMARY_SCHEMA,
    count_private_shingles,
    shingle_set,
    summarise_set,
)
from placemill.operators.graph import connected_components
from placemill.operators.joins import skew_join, bloom_prune, bloom_split
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LINKS_PER_TASK = 500_000
_BITMAP_WORDS = 8

# SQL for each join side's salt bucket count per signature. Bucket pairs are compared independently.
_SALT_BUCKETS = {
    "stray_lane": "ceil((members - largest.count) / 256)",
    "member_lane": "ceil(members / least(16 * (members - largest.count), 256))",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their `width`-word shingles have at least `percent`% Jaccard similarity.

    Shingles found in at least `class_limits[0]` sets are indexed in pairs, those reaching the next
    limit in triples, and so on. The limits affect performance only, never the result.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per (doc_id, text) row, ignoring other columns.

    `component_id` is the minimum doc_id in the row's connected component. A text that is null or
    has no words has no shingles and no matches; a text shorter than the shingle width has one
    shingle. Duplicate rows are preserved. Rows with a null id are matched too, but `component_id`
    is null only if the component has no other id. Empty input returns no rows. Long texts are not
    truncated.
    """
    return _assign_components(docs, likeness).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each `find_near_duplicate_groups` component."""
    key_col = unique_column_name()
    key_counts = (
        _assign_components(docs, likeness)
        .groupBy(F.col("key").alias(key_col), "first_key")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(f"{key_col} != first_key OR count > 1")
    )
    candidates, unique_docs = bloom_split(
        docs.withColumn(key_col, document_key()), duplicate_keys, [key_col]
    )
    representatives = candidates.join(
        duplicate_keys.where(f"{key_col} != first_key"), key_col, "left_anti"
    )
    return unique_docs.unionByName(representatives.dropDuplicates([key_col])).drop(
        key_col
    )


def find_similar_pairs(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    The results are (left_id, right_id, jaccard), where each set is identified by its minimum
    doc_id, and (doc_id, representative_id). The number of pairs is quadratic in the size of a
    near-duplicate cluster; `find_near_duplicate_groups` avoids that cost. Edge cases are handled
    the same way in both functions.
    """
    members, distinct_sets = _deduplicate_shingle_sets(docs, likeness)
    sets = _sets_with_shared_prefix(docs, distinct_sets, likeness)
    postings = _build_postings(sets, likeness)
    non_pivot_pairs = _cross_component_pairs(
        postings.withColumn("component", F.col("set_id")), sets, likeness
    )
    links = _verified(
        _pivot_candidate_pairs(postings).union(non_pivot_pairs), sets, likeness
    )
    for endpoint in ("source", "target"):
        representative_ids = distinct_sets.selectExpr(
            f"set_id AS {endpoint}", f"first.key.doc_id AS {endpoint}_id"
        )
        links = skew_join(links, representative_ids, [endpoint], "inner")
    id_cols = "source_id, target_id"
    pairs = links.selectExpr(
        f"least({id_cols}) left_id", f"greatest({id_cols}) right_id", "jaccard"
    )
    membership = skew_join(
        members, distinct_sets.select("digest", "first"), ["digest"]
    ).selectExpr("key.doc_id", "coalesce(first.key, key).doc_id AS representative_id")
    return pairs, membership


def prefix_signatures(
    likeness: SimilarityConfig,
    size: int,
    shingles: Sequence[int],
    frequencies: Sequence[int],
) -> list[tuple[int, int]]:
    """Return (signature, reach) pairs for a set's prefix, given its `size` and shared shingles.

    Shingles are combined only within one hash range of their frequency class. The number of ranges
    depends on the size band of a pair's smaller set: few enough that matching sets must share a
    combination, but enough that the signature count grows only linearly with set size.

    If a signature is the first that two sets share, every earlier shingle that completed a
    combination implies one mismatch, which bounds their overlap. `reach` is the largest size the
    other set can have and still match under that bound. The prefix ends once no size can match.
    """
    hashes = np.array(shingles, np.int64)
    counts = np.array(frequencies, np.int64)
    order = np.lexsort((hashes, np.frexp(counts)[1]))
    frequency_classes = np.searchsorted(
        likeness.class_limits, counts[order], side="right"
    )
    sorted_shingles = list(zip(hashes[order].tolist(), frequency_classes.tolist()))
    unmatched_per_range = max(1, sum(range(len(likeness.class_limits) + 1)))
    min_overlap = likeness.least_overlap(size)

    signatures = []
    for band in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_ranges = (likeness.least_overlap(1 << band) - 1) // unmatched_per_range
        seen: dict[tuple[int, int], list[int]] = defaultdict(list)
        max_overlap = len(sorted_shingles)
        for shingle, num_others in sorted_shingles:
            if max_overlap < min_overlap:
                break
            num_others = num_others if num_ranges else 0
            preceding = seen[num_others, (shingle + (1 << 63)) * num_ranges >> 64]
            if len(preceding) >= num_others:
                reach = (
                    max_overlap * (100 + likeness.percent) // likeness.percent - size
                )
                for others in combinations(preceding, num_others):
                    signatures.append((reduce(xor, others, shingle ^ band), reach))
                max_overlap -= 1
            preceding.append(shingle)
    return signatures


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    members, distinct_sets = _deduplicate_shingle_sets(docs, likeness)
    sets = _sets_with_shared_prefix(docs, distinct_sets, likeness)
    postings = _build_postings(sets, likeness)

    pivot_components = _find_components(
        _verified(_pivot_candidate_pairs(postings), sets, likeness)
    )
    labelled_postings = skew_join(postings, pivot_components, ["set_id"]).withColumn(
        "component", F.coalesce("component", "set_id")
    )
    cross_links = _verified(
        _cross_component_pairs(labelled_postings, sets, likeness), sets, likeness
    )
    components = _find_components(
        cross_links.select("source", "target").union(pivot_components)
    )

    labelled_sets = skew_join(distinct_sets, components, ["set_id"]).selectExpr(
        "digest", "first", "coalesce(component, set_id) AS component"
    )
    representatives = labelled_sets.groupBy("component").agg(
        F.min("first")["key"].alias("first_key")
    )
    by_digest = skew_join(
        labelled_sets, representatives, ["component"], "inner"
    ).select("digest", "first_key")
    first_key = F.coalesce("first_key", "key")
    return skew_join(members, by_digest, ["digest"]).withColumns(
        {"first_key": first_key, "component_id": first_key["doc_id"]}
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row set summaries, and each distinct non-empty set with its lowest-id document."""
    summary_udf = row_wise_arrow_udf(
        lambda text: summarise_set(shingle_set(text, likeness.width)),
        SET_SUMMARY_SCHEMA,
    )
    summaries = docs.select(
        document_key().alias("key"), summary_udf("text").alias("set")
    )
    members = materialize(summaries.select("key", "set.*"))
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("nameless"), "key")).alias(
        "first"
    )
    distinct_sets = (
        members.where("n_shingles > 0")
        .groupBy("digest", "owner", "n_shingles")
        .agg(first_doc)
    )
    return members, materialize(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def _sets_with_shared_prefix(
    docs: DataFrame, distinct_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (set_id, shingles, bitmap) for sets with enough shared shingles to possibly match."""
    total_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    with_counts = distinct_sets.join(
        count_private_shingles(docs, likeness.width, total_shingles), "owner", "left"
    )
    has_enough_shared = f"100 * (n_shingles - coalesce(n_private, 0)) >= {likeness.percent} * n_shingles"
    candidate_keys = materialize(
        with_counts.where(has_enough_shared).select("first.key", "set_id")
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    texts = (
        bloom_prune(keyed_docs, candidate_keys, ["key"])
        .join(candidate_keys, "key")
        .dropDuplicates(["key"])
    )
    schema = "shingles ARRAY<BIGINT>, bitmap ARRAY<BIGINT>"
    set_struct = row_wise_arrow_udf(
        partial(_compute_shingles_and_bitmap, likeness.width), schema
    )("text").alias("set")
    return materialize(texts.select("set_id", set_struct)).select("set_id", "set.*")


def _compute_shingles_and_bitmap(
    width: int, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles and their XOR bitmap. Bitmap Hamming distance never exceeds that of sets."""
    shingles = shingle_set(text, width)
    num_bits = 64 * _BITMAP_WORDS
    counts_per_bit = np.bincount(shingles % num_bits, minlength=num_bits)
    return shingles, np.packbits(counts_per_bit % 2).view(np.int64)


def _build_postings(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the (signature, set_id, size, reach, pivot) postings that could produce a match."""
    exploded = sets.selectExpr(
        "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    frequencies = exploded.groupBy("shingle").count().where("count > 1")
    with_frequencies = skew_join(
        exploded, materialize(frequencies), ["shingle"], "inner"
    ).repartition("set_id")
    shared_shingles = with_frequencies.groupBy("set_id", "size").agg(
        F.collect_list(F.struct("shingle", "count")).alias("shared")
    )
    signatures_udf = row_wise_arrow_udf(
        partial(prefix_signatures, likeness),
        "ARRAY<STRUCT<signature: BIGINT, reach: BIGINT>>",
    )
    signatures = F.inline(signatures_udf("size", "shared.shingle", "shared.count"))
    postings = materialize(shared_shingles.select("set_id", "size", signatures))

    buckets = postings.groupBy("signature").agg(
        F.max(F.struct("reach", "set_id", "size")).alias("pivot"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
    )
    shared_postings = skew_join(
        postings, buckets.where("members > 1"), ["signature"], "inner"
    )
    size_filtered = shared_postings.where("reach >= smallest AND pivot.reach >= size")
    return materialize(size_filtered.drop("smallest", "members"))


def _pivot_candidate_pairs(postings: DataFrame) -> DataFrame:
    candidates = postings.where("set_id != pivot.set_id AND reach >= pivot.size")
    return candidates.selectExpr("set_id", "pivot.set_id AS other_id")


def _cross_component_pairs(
    postings: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of non-pivot sets that are in different components.

    One side of the join excludes each signature's largest component, so pairs within that
    component are never generated.
    """
    non_pivots = postings.where("set_id != pivot.set_id").drop("pivot")
    component_sizes = non_pivots.groupBy("signature", "component").count()
    buckets = component_sizes.groupBy("signature").agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("members"),
    )
    candidates = skew_join(
        non_pivots, buckets.where("members > largest.count"), ["signature"], "inner"
    )
    candidates = materialize(
        skew_join(candidates, sets.select("set_id", "bitmap"), ["set_id"], "inner")
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64(set_id), {_SALT_BUCKETS[salt_col]}) AS {salt_col}"
        replicate_expr = f"explode(sequence(0, {_SALT_BUCKETS[other_salt_col]} - 1)) AS {other_salt_col}"
        # Input size doesn't reflect the join's cost, so prevent coalescing and broadcasting.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            df.selectExpr("*", salt_expr, replicate_expr)
            .repartition(num_partitions, *join_keys)
            .hint("merge")
        )

    join_keys = ["signature", *_SALT_BUCKETS]
    outside_largest = salt_and_replicate(
        candidates.where("component != largest.component"), "stray_lane", "member_lane"
    )
    other_struct = F.struct("set_id", "size", "reach", "component", "bitmap").alias(
        "other"
    )
    all_members = salt_and_replicate(candidates, "member_lane", "stray_lane").select(
        *join_keys, other_struct
    )
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{n}] ^ other.bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    pairs = outside_largest.join(all_members, join_keys).where(
        f"""reach >= other.size AND other.reach >= size
            AND (other.component = largest.component OR other.component < component)
            AND {100 + likeness.percent} * ({hamming_distance})
                <= {100 - likeness.percent}L * (size + other.size)"""
    )
    return pairs.selectExpr("set_id", "other.set_id AS other_id")


def _verified(
    candidates: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (source, target, jaccard) for candidate pairs that meet the similarity threshold."""
    id_cols = "set_id, other_id"
    pairs = candidates.selectExpr(
        f"least({id_cols}) AS source", f"greatest({id_cols}) AS target"
    )
    pairs = materialize(pairs.distinct())
    for endpoint in ("source", "target"):
        pairs = skew_join(
            pairs,
            sets.drop("bitmap").toDF(endpoint, f"{endpoint}_set"),
            [endpoint],
            "inner",
        )
    overlaps = pairs.selectExpr(
        "source",
        "target",
        "bigint(size(source_set)) + size(target_set) AS sizes",
        "explode(array(bigint(size(array_intersect(source_set, target_set))))) AS common",
    )
    matches = overlaps.where(f"100 * common >= {likeness.percent} * (sizes - common)")
    return matches.selectExpr(
        "source", "target", "common / (sizes - common) AS jaccard"
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Return (set_id, component), first contracting size-bounded edge partitions to star graphs."""
    edges = materialize(links.select("source", "target"))
    partitioned_edges = edges.repartition(
        max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    )
    star_edges = partitioned_edges.mapInArrow(
        _contract_to_stars, "source BIGINT, target BIGINT"
    )
    return connected_components(star_edges).toDF("set_id", "component")


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(batch["source"].to_pylist(), batch["target"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    columns = list(parents), [find_root(node) for node in parents]
    yield pa.record_batch(
        [pa.array(ids, pa.int64()) for ids in columns], ["source", "target"]
    )
