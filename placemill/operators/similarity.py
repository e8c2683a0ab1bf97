"""Find pairs of sets with a high Jaccard similarity without comparing all pairs."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.operators.joins import salted_join, skew_join
from placemill.operators.ordered import OrderedWindow, group_size, running_total
from placemill.session import register_pickle_by_value
from placemill.sources.scratch import stage

register_pickle_by_value(__name__)

# Use the longest MinHash bands that a pair at the threshold matches with this probability, and
# enough bands to stay within this false negative rate. A 0.8 threshold gives 32 bands of 8 hashes.
BAND_MATCH_PROBABILITY = 0.15
FALSE_NEGATIVE_RATE = 0.003
HOT_BUCKET_SIZE = 32


def overlapping_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return exactly the pairs of sets at or above `threshold`: (set_a, set_b, shared, similarity).

    `members_df` is a staged table of distinct (set_id, token) rows. Uses prefix filtering: with
    tokens ranked rarest first, two similar sets must share a token in their prefixes (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Tokens found in nearly every
    set therefore generate no candidates. No set is ever collected into a single row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    frequencies_df = members_df.groupBy("token").agg(F.count("*").alias("frequency"))
    frequency_window = OrderedWindow(["set_id"], ["frequency", "token"])
    sliced_df = frequency_window.slice(skew_join(members_df, frequencies_df, ["token"]))
    ranked_df = frequency_window.scan(
        sliced_df, rank=running_total(), size=group_size()
    )

    def filter_to_prefix(tokens_df: DataFrame, min_overlap: Fraction) -> DataFrame:
        return tokens_df.where(
            _meets_threshold_sql("size - rank + 1", min_overlap, "size")
        )

    def select_join_side(tokens_df: DataFrame, alias: str) -> DataFrame:
        return tokens_df.selectExpr(
            "token",
            "frequency",
            f"set_id AS {alias}",
            f"size AS {alias}_size",
            f"size - rank AS {alias}_rest",
        )

    # The smaller set of a pair must share more of its tokens, so a shorter prefix is sufficient.
    prefixes_df = stage(filter_to_prefix(ranked_df, threshold))
    small_df = select_join_side(
        filter_to_prefix(prefixes_df, 2 * threshold / (1 + threshold)), "small"
    )
    matches_df = salted_join(
        select_join_side(prefixes_df, "large"), small_df, "token", "frequency", "small"
    )

    # Positional filter: a pair's overlap is bounded by its matched prefix tokens plus those ranked
    # after them. Count the exact overlap only if that upper bound meets the threshold.
    pair_cols = ["small", "large", "small_size", "large_size"]
    meets_threshold = _meets_threshold_sql(
        "shared", threshold / (1 + threshold), "small_size + large_size"
    )
    candidates_df = (
        matches_df.where(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .where(_meets_threshold_sql("small_size", threshold, "large_size"))
        .groupBy(*pair_cols)
        .agg(F.expr("count(*) + min(least(small_rest, large_rest)) AS shared"))
        .where(meets_threshold)
        .drop("shared")
    )
    small_tokens_df = skew_join(
        members_df.toDF("small", "token"), candidates_df, ["small"], "inner"
    )
    shared_tokens_df = skew_join(
        small_tokens_df, members_df.toDF("large", "token"), ["large", "token"], "inner"
    )
    return (
        shared_tokens_df.groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .where(meets_threshold)
        .selectExpr(
            "least(small, large) AS set_a",
            "greatest(small, large) AS set_b",
            "shared",
            "shared / (small_size + large_size - shared) AS similarity",
        )
    )


def near_duplicates(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of items with similar token sets: (item_a, item_b, block, similarity).

    `items_df` has (item_id, block, tokens), where `tokens` is a non-empty array of distinct strings
    and `block` is the blocking key. Every pair is verified. Pairs with identical sets are always
    found; other candidates come from MinHash LSH bands tuned to the threshold.
    """
    members_df, sets_df, similar_df = _similar_sets(items_df, threshold)
    identical_df = sets_df.where("copies > 1").selectExpr(
        "set_id", "set_id", "copies", "block", "1D"
    )
    set_pairs_df = similar_df.union(identical_df).toDF(
        "set_a", "set_b", "copies", "block", "similarity"
    )

    left_items_df = members_df.selectExpr("set_id AS set_a", "item_id AS a")
    right_items_df = members_df.selectExpr("set_id AS set_b", "copies", "item_id AS b")
    left_pairs_df = skew_join(left_items_df, set_pairs_df, ["set_a"], "inner")
    return (
        salted_join(left_pairs_df, right_items_df, "set_b", "copies", "b")
        .where("set_a != set_b OR a < b")
        .selectExpr(
            "least(a, b) AS item_a", "greatest(a, b) AS item_b", "block", "similarity"
        )
    )


def near_duplicate_links(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (source, target) edges with the same connected components as `near_duplicates`.

    Exact duplicates link to one representative instead of being expanded into all pairs.
    """
    members_df, _, similar_df = _similar_sets(items_df, threshold)
    duplicates_df = members_df.where("item_id != set_id").select("item_id", "set_id")
    return (
        similar_df.select("set_a", "set_b")
        .union(duplicates_df)
        .toDF("source", "target")
    )


def _similar_sets(
    items_df: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the items with their set IDs, the distinct sets, and the verified pairs of sets."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed_df = stage(
        items_df.selectExpr(
            "item_id",
            "block",
            "sha2(to_json(struct(block, sort_array(tokens) AS tokens)), 256) AS digest",
            "transform(tokens, token -> xxhash64(block, token)) AS tokens",
        )
    )
    # Deduplicate identical sets before comparing; they are expanded back to items in the result.
    agg_exprs = [
        "min(item_id) AS set_id",
        "count(*) AS copies",
        "first(tokens) AS tokens",
    ]
    sets_df = stage(hashed_df.groupBy("digest", "block").agg(*map(F.expr, agg_exprs)))
    members_df = skew_join(
        hashed_df, sets_df.select("digest", "set_id", "copies"), ["digest"]
    )

    candidates_df = _candidate_pairs(sets_df, threshold)
    for alias in "ab":
        side_df = sets_df.selectExpr(
            f"set_id AS set_{alias}", f"struct(block, copies, tokens) AS {alias}"
        )
        candidates_df = skew_join(candidates_df, side_df, [f"set_{alias}"], "inner")
    similar_df = (
        candidates_df.withColumn(
            "shared", F.expr("size(array_intersect(a.tokens, b.tokens))")
        )
        .withColumn("sizes", F.expr("size(a.tokens) + size(b.tokens)"))
        .where(_meets_threshold_sql("shared", threshold / (1 + threshold), "sizes"))
        .selectExpr(
            "set_a", "set_b", "b.copies", "a.block", "shared / (sizes - shared)"
        )
    )
    return members_df, sets_df, similar_df


def _candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a MinHash band and pass two lossless filters.

    Prefix filter: a band made up only of common tokens produces a hot bucket, which is split by its
    sets' rarest tokens. Bitmap filter: each token flips one of the 64 bits of its set's `parity`,
    so the Hamming distance between parities is a lower bound on the number of differing tokens.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def hash_bands(token_hashes: pa.Array) -> pa.Array:
        return _band_hashes(token_hashes, *_band_shape(threshold))

    entries_df = sets_df.select(
        "set_id", F.explode(hash_bands("tokens")).alias("bucket")
    )

    tokens_df = sets_df.select("set_id", F.explode("tokens").alias("token"))
    max_unshared = f"count(*) * {threshold.denominator - threshold.numerator} DIV {threshold.denominator}"
    agg_exprs = [
        f"slice(sort_array(collect_list(struct(count, token))).token, 1, int({max_unshared}) + 1) AS rare",
        "struct(count(*) AS size, bit_xor(shiftleft(1L, int(token & 63))) AS parity) AS outline",
    ]
    token_counts_df = skew_join(
        tokens_df, tokens_df.groupBy("token").count(), ["token"]
    )
    rebucketed_df = (
        _drop_singleton_buckets(entries_df)
        .join(token_counts_df.groupBy("set_id").agg(*map(F.expr, agg_exprs)), "set_id")
        .selectExpr(
            "*", f"explode(if(count > {HOT_BUCKET_SIZE}, rare, array(0L))) AS token"
        )
        .selectExpr("set_id", "outline", "xxhash64(bucket, token) AS bucket")
    )
    buckets_df = _drop_singleton_buckets(rebucketed_df)

    def select_join_side(alias: str) -> DataFrame:
        return buckets_df.selectExpr(
            "bucket", "count", f"set_id AS set_{alias}", f"outline AS {alias}"
        )

    max_overlap = "(a.size + b.size - bit_count(a.parity ^ b.parity)) DIV 2"
    return (
        salted_join(
            select_join_side("a"), select_join_side("b"), "bucket", "count", "set_b"
        )
        .where("set_a < set_b")
        .where(
            _meets_threshold_sql(
                max_overlap, threshold / (1 + threshold), "a.size + b.size"
            )
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _drop_singleton_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep entries in buckets with more than one entry, adding the bucket size as `count`."""
    entries_df = stage(entries_df)
    bucket_sizes_df = entries_df.groupBy("bucket").count().where("count > 1")
    return skew_join(entries_df, bucket_sizes_df, ["bucket"], "inner")


def _band_shape(threshold: Fraction) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band."""
    similarity = min(float(threshold), 0.95)
    band_size = max(1, int(math.log(BAND_MATCH_PROBABILITY, similarity)))
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - similarity**band_size)),
        band_size,
    )


def _band_hashes(token_hashes: pa.Array, num_bands: int, band_size: int) -> pa.Array:
    """Compute one hash per MinHash signature band for each non-empty list of token hashes."""
    tokens = token_hashes.flatten().to_numpy().view(np.uint64)
    sizes = token_hashes.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    hash_seeds = np.random.RandomState(1).randint(
        0, 1 << 63, (num_bands, band_size), np.uint64
    )
    bands = np.zeros((len(sizes), num_bands), np.uint64)
    for band, multipliers in enumerate(hash_seeds * 2 + 1):
        for multiplier in multipliers:
            bands[:, band] ^= (
                np.minimum.reduceat(tokens * multiplier, starts) * multiplier
            )
    offsets = np.arange(0, bands.size + 1, num_bands, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())


def _meets_threshold_sql(value: str, ratio: Fraction, total: str) -> str:
    """Build integer SQL for `value >= ratio * total`, so pairs at the threshold are never lost."""
    return f"({value}) * {ratio.denominator}L >= ({total}) * {ratio.numerator}L"
