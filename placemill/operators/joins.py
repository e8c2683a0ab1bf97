"""Skew-resistant joins, and Bloom filter pruning to avoid shuffling unmatched wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_LANE = 256
MAX_SALT_BUCKETS = 1024

# The Bloom filter has at most 2^20 64-bit words: a 5% false positive rate at ten million keys.
_FILTER_WORD_BITS = 20
_FILTER_BITS_PER_KEY = 4


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if the join has its own shuffles and no downstream
    operator relies on their partitioning. That rules out joins before or after an aggregation on
    the same key. An extra hash join key makes the partitioning differ from adjacent operators.
    """
    _check_key_types(rows, other, keys)
    key_hash = {"_key_hash": F.xxhash64(*keys)}
    joined = rows.withColumns(key_hash).join(
        other.withColumns(key_hash), [*key_hash, *keys], how
    )
    return joined.drop(*key_hash)


def bloom_prune(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are in `build_side`, plus false positives, without shuffling `rows`.

    Use it before an exact join that needs only a small part of a table of pages or texts. The keys
    are broadcast as a Bloom filter of bounded size; more keys only raise the false positive rate.
    """
    return _apply_bloom_filter(rows, build_side, keys, "left_semi")


def bloom_split(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches, as kept by `bloom_prune`, and definite non-matches."""
    return bloom_prune(rows, build_side, keys), _apply_bloom_filter(
        rows, build_side, keys, "left_anti"
    )


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, size: str, salt_by: str
) -> DataFrame:
    """Inner join with salting, for many-to-many keys whose output would overload a single task.

    Both sides must have the columns `key` and `size`, an upper bound on the key's row count in
    `other`. For a hot key, `other` is hashed into salt buckets by its `salt_by` column, and `rows`
    is replicated to every bucket.
    """
    num_buckets = f"least(ceil({size} / {ROWS_PER_LANE}), {MAX_SALT_BUCKETS})"
    salted = other.withColumn(
        "_lane", F.expr(f"pmod(xxhash64({salt_by}), {num_buckets})")
    ).drop(size)
    replicated = rows.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {num_buckets} - 1))")
    )
    # Input sizes don't predict the output size, so prevent partition coalescing and broadcasting.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, key, "_lane") for df in (replicated, salted)
    )
    return left.join(right.hint("merge"), [key, "_lane"]).drop("_lane")


def _apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    _check_key_types(rows, build_side, keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_idx = f"shiftrightunsigned({key_hash}, {64 - _FILTER_WORD_BITS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_FILTER_BITS_PER_KEY)
    )
    bloom = build_side.groupBy(F.expr(f"{word_idx} AS _word")).agg(
        F.expr(f"~bit_or({mask}) AS _unset")
    )
    might_contain = (F.expr(word_idx) == bloom["_word"]) & (
        F.expr(mask).bitwiseAND(bloom["_unset"]) == 0
    )
    return rows.join(F.broadcast(bloom), might_contain, how)


def _check_key_types(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> None:
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != other.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} must have one type on both sides, or its hashes would differ"
            )
