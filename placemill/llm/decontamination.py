"""Detect benchmark items in documents using SimHash over item-sized windows, in native Spark.

Items and windows are represented as sets of weighted word shingles. Shingles shared by many items,
such as task instructions, are down-weighted. The 64-bit SimHash fingerprints (Charikar, 2002) are
paired using multi-index hashing (Norouzi et al., 2012): fingerprints within the Hamming radius
differ by at most `radius // blocks` bits in some block, so an equi-join on blocks finds every pair.
Candidates are then verified with the exact weighted cosine similarity, which SimHash approximates.

A window can start at any word and have the length of any item. Windows are fingerprinted only if
they contain enough benchmark shingles to reach the threshold, and are compared only with items
whose rarest shingles occur nearby. Neither filter introduces false negatives, and the cost does not
grow with the number of unrelated benchmark items. Windows are never materialized: each shingle is
added to running sums when it enters the sliding window and subtracted when it leaves, so the cost
per leak is linear rather than quadratic in the item length.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import (
    document_key,
    materialize,
    unique_column_name,
    with_struct_fields,
    word_ngram_arrays,
)
from placemill.operators.joins import skew_join, bloom_prune, bloom_split

_SIMHASH_BITS = 64
_MAX_SHINGLE_WEIGHT = 16
_WHOLE_ITEM = 1 << 30

# Maximum probability that a window exactly at the threshold falls outside the default radius.
_MISS_PROBABILITY = 1e-3

# Per-shingle terms to sum: the weight, the squared weight, and the weighted value of each hash bit.
_SIMHASH_TERMS = {"total": "weight", "mass": "weight * weight"}
_SIMHASH_TERMS |= {
    f"bit_{bit}": f"weight * getbit(shingle, {bit})" for bit in range(_SIMHASH_BITS)
}

# Maximum rows to broadcast (three numeric columns each); larger benchmarks use a shuffle join.
BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: a maximum Hamming `radius` and a minimum cosine, `least_similarity`.

    Verbatim copies are always found. By default the radius is derived from the similarity threshold
    (24 bits at 0.8), so that fewer than 0.1% of windows exactly at the threshold are missed. A
    smaller `radius` trades recall for speed. `blocks` affects performance but never the result.
    """

    shingle_words: int = 5
    least_similarity: float = 0.8
    radius: int | None = None
    blocks: int = 8

    def __post_init__(self) -> None:
        radius = self.radius or 0
        if not (
            0 < self.least_similarity <= 1
            and 2 <= self.blocks <= _SIMHASH_BITS
            and radius >= 0
        ):
            raise ValueError(
                "need a similarity in (0, 1], 2 to 64 blocks and a radius from 0"
            )

    @property
    def search_radius(self) -> int:
        """Return `radius` if set, else the smallest radius that satisfies `_MISS_PROBABILITY`."""
        if self.radius is not None:
            return self.radius
        # Each bit differs with probability theta / pi, where theta is the angle between the vectors.
        flip_prob = math.acos(self.least_similarity) / math.pi
        distance_pmf = [
            math.comb(_SIMHASH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (_SIMHASH_BITS - bits)
            for bits in range(_SIMHASH_BITS + 1)
        ]
        return next(
            bits
            for bits in range(_SIMHASH_BITS + 1)
            if sum(distance_pmf[bits + 1 :]) <= _MISS_PROBABILITY
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window per document (doc_id, text) and item (item_id, text).

    Output columns are doc_id, item_id, first_word (zero-based; ties go to the earliest window),
    n_words, distance (in bits) and similarity. Words are case-insensitive runs of letters and
    digits, and documents or items without words never match. An item shorter than a shingle becomes
    a single shingle of its own width, so exclude short items that are common phrases. A document
    shorter than an item is treated as one window, and long documents and items are not truncated.
    Duplicate rows count once, null ids are preserved, other columns are ignored, and the result is
    empty if either input is empty.
    """
    return (
        _find_best_matches(docs, benchmark, config)
        .select("key.doc_id", "*")
        .drop("key")
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, sorted `leaked_items` and the maximum `similarity` (0 if no match).

    All rows are kept, and existing columns with these names are overwritten. See `find_leaks`.
    """
    key_col = unique_column_name()
    summary_col = unique_column_name()
    item_ids = F.sort_array(F.collect_set("item_id")).alias("items")
    leaks_by_doc = _find_best_matches(docs, benchmark, config).groupBy(
        F.col("key").alias(key_col)
    )
    summary = leaks_by_doc.agg(
        F.struct(item_ids, F.max("similarity").alias("best")).alias(summary_col)
    )
    contamination_fields = F.struct(
        F.col(summary_col).isNotNull().alias("contaminated"),
        F.coalesce(F.col(summary_col)["items"], F.array()).alias("leaked_items"),
        F.coalesce(F.col(summary_col)["best"], F.lit(0.0)).alias("similarity"),
    )
    joined = docs.withColumn(key_col, document_key()).join(
        materialize(summary), key_col, "left"
    )
    return with_struct_fields(joined, contamination_fields).drop(key_col, summary_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` matches and return the rest unchanged."""
    key_col = unique_column_name()
    contaminated_keys = materialize(
        _find_best_matches(docs, benchmark, config).select(F.col("key").alias(key_col))
    )
    candidates, clean_docs = bloom_split(
        docs.withColumn(key_col, document_key()), contaminated_keys, [key_col]
    )
    return clean_docs.unionByName(
        candidates.join(contaminated_keys, key_col, "left_anti")
    ).drop(key_col)


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, radius: int, blocks: int, key: str = "length"
) -> DataFrame:
    """Join rows on `key` where the Hamming distance between `fingerprint`s is at most `radius`.

    Each pair is returned once, with its `distance` and all other columns from both sides. The names
    of those columns must not overlap.
    """
    block_bounds = list(
        pairwise(_SIMHASH_BITS * block // blocks for block in range(blocks + 1))
    )
    block_radius = radius // blocks

    def split_blocks(fingerprint: Column) -> Column:
        masked = (
            F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
            for low, high in block_bounds
        )
        return F.array(*masked)

    def build_flip_masks(width: int) -> str:
        bit_combinations = (
            bits
            for count in range(block_radius + 1)
            for bits in combinations(range(width), count)
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_combinations)})"

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "bits")
        )

    flip_masks = f"array({', '.join(build_flip_masks(high - low) for low, high in block_bounds)})[block]"
    index = explode_blocks(indexed).withColumnRenamed("fingerprint", "indexed")
    index = index.withColumn(
        "bits", F.expr(f"explode(transform({flip_masks}, flip -> flip ^ bits))")
    )
    block_matches = skew_join(
        explode_blocks(probes), index, [key, "block", "bits"], "inner"
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    within_block_radius = F.transform(
        split_blocks(diff_bits), lambda bits: F.bit_count(bits) <= block_radius
    )
    unique_pairs = block_matches.where(
        F.array_position(within_block_radius, True) == F.col("block") + 1
    )
    with_distance = unique_pairs.withColumn("distance", F.bit_count(diff_bits))
    return with_distance.where(f"distance <= {radius}").drop(
        "block", "bits", "fingerprint", "indexed"
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Search the documents once per shingle width required by the items and union the matches."""
    width = F.least(F.size("words"), F.lit(config.shingle_words))
    tokenized = benchmark.select("item_id", _words()).where("size(words) > 0")
    widths = [
        row[0] for row in tokenized.select(width).distinct().take(config.shingle_words)
    ]
    matches_per_width = (
        _find_matches_for_width(
            docs,
            _shingle_items(tokenized.where(width == n), n),
            replace(config, shingle_words=n),
        )
        for n in widths or [config.shingle_words]
    )
    return reduce(DataFrame.union, matches_per_width)


def _find_matches_for_width(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    distinct_items = items.dropDuplicates(["item"])
    exploded = distinct_items.select(
        "item", "length", F.explode("shingles").alias("shingle")
    )
    weight = F.ceil(_MAX_SHINGLE_WEIGHT / (1 + F.log2(F.count("*")))).alias("weight")
    weights = materialize(exploded.groupBy("shingle").agg(weight))
    item_shingles = materialize(skew_join(exploded, weights, ["shingle"], "inner"))

    segments = _build_candidate_segments(
        docs, _find_candidate_starts(docs, item_shingles, config), config
    )
    spans = _build_shingle_spans(segments, weights)
    window_sums = _sliding_sums(spans, ["stretch", "length"], _SIMHASH_TERMS).where(
        "total > 0"
    )
    item_sums = item_shingles.groupBy("item", "length").agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in _SIMHASH_TERMS.items())
    )
    segment_items = skew_join(
        spans,
        _select_rarest_shingles(item_shingles, config),
        ["shingle", "length"],
        "inner",
    )
    segment_items = segment_items.select("stretch", "item").distinct()
    probes = skew_join(
        _compute_simhashes(window_sums, "window"), segment_items, ["stretch"], "inner"
    )
    indexed = _compute_simhashes(item_sums, "item").drop("length")
    radius = config.search_radius
    candidates = materialize(
        join_within_hamming_radius(probes, indexed, radius, config.blocks, key="item")
    )

    scored = _with_similarity(candidates, spans, item_shingles)
    verified = scored.where(F.col("similarity") >= config.least_similarity)
    with_offsets = skew_join(
        verified, segments.drop("length", "shingles"), ["stretch"], "inner"
    )
    matches = with_offsets.withColumn("first_word", F.expr("first_start + start"))

    details = F.struct("first_word", "n_words", "distance", "similarity")
    sort_key = F.struct("similarity", -F.col("first_word"))
    best_matches = matches.groupBy("key", "item").agg(
        F.max_by(details, sort_key).alias("best")
    )
    with_item_ids = skew_join(
        best_matches, items.select("item", "item_id").distinct(), ["item"], "inner"
    )
    return with_item_ids.select("key", "item_id", "best.*")


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0).alias(
        "words"
    )


def _word_ngrams(width: int) -> Column:
    return F.arrays_zip(*word_ngram_arrays(F.col("words"), width))


def _hashed_ngrams(width: int) -> Column:
    return F.transform(_word_ngrams(width), lambda ngram: F.xxhash64(ngram)).alias(
        "runs"
    )


def _shingle_items(tokenized: DataFrame, width: int) -> DataFrame:
    """Return (item_id, item, length, shingles), where `item` is a hash of the word sequence."""
    hashed = tokenized.select("item_id", _hashed_ngrams(width))
    shingled = hashed.selectExpr(
        "item_id",
        "xxhash64(runs) AS item",
        "size(runs) AS length",
        "array_distinct(runs) shingles",
    )
    return materialize(shingled)


def _select_rarest_shingles(item_shingles: DataFrame, config: MatchConfig) -> DataFrame:
    """Prefix-filter each item to its rarest shingles; the rest cannot reach the threshold alone."""
    item_sum_sql = "sum(weight * weight) OVER (PARTITION BY item"
    cumulative_share = (
        f"{item_sum_sql} ORDER BY weight, shingle) / {item_sum_sql}) AS share_so_far"
    )
    ranked = item_shingles.selectExpr("item", "length", "shingle", cumulative_share)
    return ranked.where(
        ranked.share_so_far >= config.least_similarity**2 - 1 / _WHOLE_ITEM
    )


def _find_candidate_starts(
    docs: DataFrame, item_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return (key, length, start) for every window that could reach the similarity threshold.

    A cosine similarity of s requires sharing at least s^2 of the item's squared weight. As an upper
    bound, each benchmark shingle in a window contributes its maximum share of any item of that
    window's length.
    """
    width = config.shingle_words
    squared_norms = item_shingles.groupBy("item").agg(
        F.expr("sum(weight * weight) AS mass")
    )
    with_norms = skew_join(item_shingles, squared_norms, ["item"], "inner")
    max_share = F.expr(f"max(ceil({_WHOLE_ITEM} * weight * weight / mass)) AS share")
    shares = materialize(with_norms.groupBy("shingle", "length").agg(max_share))

    # Pass the key through a generator so each document is hashed once rather than once per hit.
    keyed = docs.select(F.explode(F.array(document_key())).alias("key"), "text")
    ngrams = keyed.select("key", _words()).select(
        "key",
        (F.size("words") - width + 1).alias("runs"),
        F.posexplode(_word_ngrams(width)),
    )
    shingles = ngrams.select("key", "runs", "pos", F.xxhash64("col").alias("shingle"))
    hits = _join_benchmark(shingles, shares, "inner").drop("shingle").distinct()
    spans = hits.selectExpr(
        "key",
        "length",
        "share",
        "greatest(pos - length + 1, 0) AS enters",
        "least(pos, greatest(runs - length, 0)) + 1 AS leaves",
    )
    upper_bounds = _sliding_sums(spans, ["key", "length"], {"credit": "share"})
    candidates = upper_bounds.where(
        F.col("credit") >= int(config.least_similarity**2 * _WHOLE_ITEM)
    )
    return candidates.selectExpr(
        "key", "length", "explode(sequence(start, next_start - 1)) start"
    )


def _build_candidate_segments(
    docs: DataFrame, starts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Group candidate window `starts` into document segments, each identified by `stretch`.

    Returns (stretch, key, length, n_words, first_start, n_starts, shingles). Starts are grouped into
    buckets one window long, so a shingle falls in at most two segments per window length.
    """
    width = config.shingle_words
    buckets = starts.groupBy("key", "length", F.expr("start DIV length")).agg(
        F.expr("min(start) AS first_start"),
        F.expr("max(start) - min(start) + 1 AS n_starts"),
    )
    range_list = F.collect_list(F.struct("length", "first_start", "n_starts")).alias(
        "places"
    )
    ranges_by_doc = materialize(buckets.groupBy("key").agg(range_list))

    keyed = docs.select(document_key().alias("key"), "text")
    candidate_docs = (
        bloom_prune(keyed, ranges_by_doc, ["key"])
        .dropDuplicates(["key"])
        .join(ranges_by_doc, "key")
    )
    hashed = candidate_docs.select("key", "places", _words()).select(
        "key", "places", _hashed_ngrams(width)
    )
    segments = hashed.selectExpr(
        "key",
        f"""inline(transform(places, place -> struct(
            place.length AS length,
            least(place.length, size(runs)) + {width - 1} AS n_words,
            place.first_start AS first_start,
            place.n_starts AS n_starts,
            slice(runs, place.first_start + 1, place.n_starts + place.length - 1) AS shingles)))""",
    )
    return materialize(segments.withColumn("stretch", F.monotonically_increasing_id()))


def _build_shingle_spans(segments: DataFrame, weights: DataFrame) -> DataFrame:
    """Return (stretch, length, shingle, weight, enters, leaves), deduplicated within each window."""
    exploded = segments.select("*", F.posexplode("shingles").alias("pos", "shingle"))
    prev_pos = "lag(pos) OVER (PARTITION BY stretch, shingle ORDER BY pos)"
    spans = exploded.selectExpr(
        "stretch",
        "length",
        "shingle",
        f"greatest(pos - length + 1, {prev_pos} + 1, 0) AS enters",
        "least(pos + 1, n_starts) AS leaves",
    )
    weighted = _join_benchmark(spans.where("enters < leaves"), weights, "left")
    return materialize(weighted.fillna(_MAX_SHINGLE_WEIGHT, "weight"))


def _sliding_sums(
    spans: DataFrame, keys: Sequence[str], terms: Mapping[str, str]
) -> DataFrame:
    """Sum each of `terms` per key for the sliding windows starting in [`start`, `next_start`).

    A row of `spans` contributes to windows starting in [`enters`, `leaves`). Each value of the first
    key must belong to a single document, which bounds the data a task has to sort.
    """
    boundary_events = "stack(2, enters, 1, leaves, -1) AS (start, sign)"
    events = spans.repartition(keys[0]).selectExpr("*", boundary_events)
    deltas = events.groupBy(*keys, "start").agg(
        *(F.expr(f"sum(sign * {term}) AS {name}") for name, term in terms.items())
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start"
    sums = (
        f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name in terms
    )
    return deltas.selectExpr(
        *keys, "start", f"lead(start) OVER ({window_spec}) AS next_start", *sums
    )


def _with_similarity(
    candidates: DataFrame, spans: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add the exact weighted cosine similarity between each candidate's window and item."""
    pair_keys = ["stretch", "item"]
    candidate_spans = skew_join(
        spans, candidates.select(pair_keys).distinct(), ["stretch"], "inner"
    )
    squared_weights = item_shingles.selectExpr(
        "item", "shingle", "weight * weight AS shared"
    )
    overlap_terms = skew_join(
        candidate_spans, squared_weights, ["item", "shingle"]
    ).fillna(0, "shared")
    overlaps = _sliding_sums(overlap_terms, pair_keys, {"common": "shared"})
    cosine = F.expr("common / sqrt(double(window_mass) * item_mass)")
    return candidates.join(overlaps, [*pair_keys, "start"]).withColumn(
        "similarity", cosine
    )


def _join_benchmark(shingles: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    if lookup.count() <= BROADCAST_ROWS:
        return shingles.join(F.broadcast(lookup), "shingle", how)
    return skew_join(shingles, lookup, ["shingle"], how)


def _compute_simhashes(term_sums: DataFrame, prefix: str) -> DataFrame:
    """Reduce summed `_SIMHASH_TERMS` to a squared norm and a SimHash (weighted majority per bit)."""
    bits = (
        F.expr(f"shiftleft(bigint(2 * bit_{bit} > total), {bit})")
        for bit in range(_SIMHASH_BITS)
    )
    fingerprint = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    fingerprinted = term_sums.withColumns(
        {f"{prefix}_mass": F.col("mass"), "fingerprint": fingerprint}
    )
    return materialize(fingerprinted.drop(*_SIMHASH_TERMS, "next_start"))
