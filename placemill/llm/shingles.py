"""Hash word shingles to 64 bits and count the shingles unique to each text across a corpus.

Counting processes every shingle in the corpus, so the shuffles use packed arrays with a few bytes
per shingle instead of one row per shingle.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

SET_SUMMARY_SCHEMA = "n_shingles BIGINT, digest BINARY, owner BIGINT"

# Target number of shingles per bucket, and per in-memory sort within a task.
SHINGLES_PER_BUCKET = 2_000_000
SHINGLES_AT_ONCE = 250_000

_PACKED_BUCKET_SCHEMA = "bucket INT, owners BINARY, numbers BINARY"
_MULTIPLE_OWNERS = 0
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's `width`-word shingles.

    A text with fewer words produces a single shingle. Words are split on ASCII whitespace, and only
    A-Z is lowercased.
    """
    words = (text or "").encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = max(1, min(width, len(words)))
    shingles = word_hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        shingles ^= shingles >> np.uint64(29)
        shingles *= _ODD_MULTIPLIER
        shingles += word_hashes[offset : offset + len(shingles)]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[_run_starts(sorted_shingles)]


def summarise_set(shingles: np.ndarray) -> tuple[int, bytes, int]:
    """Return the `SET_SUMMARY_SCHEMA` fields: set size, 128-bit digest and owner ID.

    The owner ID is the first half of the digest, used as a compact identifier in shuffles.
    """
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return len(shingles), digest, int.from_bytes(digest[:8], signed=True)


def count_private_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return (owner, n_private), a lower bound on the shingles unique to each distinct set.

    Shingles are truncated to 32 bits within their bucket for the shuffle. A hash collision can only
    lower a count. Each task emits a frequent shingle only once, so duplicates and boilerplate don't
    skew the buckets.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(num_partitions, math.ceil(total_shingles / SHINGLES_PER_BUCKET))

    def count_bucket(parcels: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_count_private_by_owner(parcels, buckets)])

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(
            min(buckets, 4 * num_partitions), "bucket"
        ).groupBy("bucket")

    shingle_owners = docs.select("text").mapInArrow(
        partial(_emit_shingle_owners, width, buckets), _PACKED_BUCKET_SCHEMA
    )
    partial_counts = group_by_bucket(shingle_owners).applyInArrow(
        count_bucket, _PACKED_BUCKET_SCHEMA
    )
    return group_by_bucket(partial_counts).applyInArrow(
        _merge_counts, "owner BIGINT, n_private BIGINT"
    )


def _emit_shingle_owners(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    emitted_as_shared = np.empty(0, np.int64)
    for sets_by_owner in _distinct_sets(width, batches):
        owners = np.repeat(
            np.array(list(sets_by_owner), np.int64),
            [len(hashes) for hashes in sets_by_owner.values()],
        )
        shingles = np.concatenate(list(sets_by_owner.values()))
        distinct_idx, sole_owner = _sole_owners(shingles, owners)
        owners[distinct_idx], distinct = sole_owner, shingles[distinct_idx]
        low, high = (
            emitted_as_shared.searchsorted(distinct, side) for side in ("left", "right")
        )
        emitted_as_shared = distinct[(low < high) | (sole_owner == _MULTIPLE_OWNERS)]
        # Restore the input order so each owner's shingles are contiguous, which compresses well.
        emit_idx = np.sort(distinct_idx[low == high])
        yield _pack(shingles[emit_idx], owners[emit_idx], shingles[emit_idx], buckets)


def _distinct_sets(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's distinct, non-empty shingle sets in dicts keyed by owner.

    Each dict holds about `SHINGLES_AT_ONCE` shingles.
    """
    sets_by_owner = {}
    num_buffered = 0
    seen_owners = set()
    for text in (text for batch in batches for text in batch["text"]):
        shingles = shingle_set(text.as_py(), width)
        size, _, owner = summarise_set(shingles)
        if size and owner not in seen_owners:
            seen_owners.add(owner)
            sets_by_owner[owner], num_buffered = shingles, num_buffered + size
        if num_buffered >= SHINGLES_AT_ONCE:
            yield sets_by_owner
            sets_by_owner, num_buffered = {}, 0
    if sets_by_owner:
        yield sets_by_owner


def _count_private_by_owner(parcels: pa.Table, buckets: int) -> pa.RecordBatch:
    owners, shingles = _unpack(parcels)
    num_chunks = math.ceil(len(shingles) / SHINGLES_AT_ONCE)
    counted_owners = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in range(num_chunks):
        indices = np.flatnonzero(shingles % num_chunks == chunk)
        _, sole_owner = _sole_owners(shingles[indices], owners[indices])
        private_owners = sole_owner[sole_owner != _MULTIPLE_OWNERS]
        counted_owners, counts = _sum_by_owner(
            np.append(counted_owners, private_owners),
            np.append(counts, np.ones_like(private_owners)),
        )
    return _pack(counted_owners, counted_owners, counts, buckets)


def _merge_counts(parcels: pa.Table) -> pa.Table:
    return pa.table(
        list(_sum_by_owner(*_unpack(parcels))), names=["owner", "n_private"]
    )


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_owners, inverse = np.unique(owners, return_inverse=True)
    return distinct_owners, np.bincount(inverse, counts).astype(np.int64)


def _sole_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, and its owner or `_MULTIPLE_OWNERS` if shared."""
    order = np.argsort(shingles)
    starts = _run_starts(shingles[order])
    ordered_owners = owners[order]
    min_owner = np.minimum.reduceat(ordered_owners, starts)
    max_owner = np.maximum.reduceat(ordered_owners, starts)
    return order[starts], np.where(min_owner == max_owner, min_owner, _MULTIPLE_OWNERS)


def _pack(
    keys: np.ndarray, owners: np.ndarray, numbers: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack `owners` and the low 32 bits of `numbers` into one row per bucket.

    The high 32 bits of each key determine its bucket.
    """
    bucket_ids = ((keys >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = _run_starts(bucket_ids[order])

    def serialize(values: np.ndarray) -> pa.Array:
        parts = np.split(values[order], starts)[1:]
        return pa.array([part.tobytes() for part in parts], pa.binary())

    columns = (
        bucket_ids[order[starts]].astype(np.int32),
        serialize(owners),
        serialize(np.uint32(numbers)),
    )
    return pa.record_batch(list(columns), names=["bucket", "owners", "numbers"])


def _unpack(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, numbers = (
        b"".join(parcels[name].to_pylist()) for name in ("owners", "numbers")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(numbers, np.uint32)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
