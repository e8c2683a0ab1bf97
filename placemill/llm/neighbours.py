"""Approximate maximum inner product search using multi-probe p-stable LSH.

Vectors are grouped into bands of similar norm. An extra coordinate maps each band onto the unit
sphere, where a larger inner product is a smaller distance (Yan et al., "Norm-ranging LSH", 2018).

The search runs in rounds, each with a few new hash tables. Vectors and queries are joined by
bucket, and the candidates are scored exactly and merged across tables. A query's current k-th best
score bounds the distance to its true neighbours, so the next round probes just enough buckets to
find each of them with probability `recall`. The number of probes needs no tuning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.llm.multiprobe import HashTable, split_keys
from placemill.llm.rows import materialize
from placemill.llm.tiles import JoinSide, apply_to_tiles
from placemill.operators.picks import top_n_per_key
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Skewed cells are split into tiles of about this many rows and queries. A task holds one tile.
TILE_ROWS = 16_384
TILE_QUERIES = 4096
_SCORES_PER_BATCH = 1 << 20

_BUCKET_ROWS = 64
_WIDTH_PER_DISTANCE = 1.5
_MIN_DISTANCE = 1e-4

# Maximum probes per query and table in each round. Remaining queries fall back to an exact scan.
_PROBES_BY_ROUND = (8, 256, 8192, 65536)
_PROBES_PER_BATCH = 1 << 18

# Cosine similarity assumed for ordering a query's probes until it has k candidates.
_ASSUMED_COSINE = 0.8

_CELL_KEY = ["band", "table", "cell"]
_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class _RoundConfig:
    """Parameters a task needs to build one round's hash tables.

    `band_rows` maps each norm band (one per power of two) to its row count.
    """

    dimensions: int
    longest: float
    band_rows: dict[int, int]
    width: float
    tables: int
    seed: int
    number: int = 0

    def radius(self, band: int) -> float:
        return math.ldexp(self.longest, -band)

    def hash_tables(self, band: int) -> list[HashTable]:
        num_hashes = ((self.band_rows[band] - 1) // _BUCKET_ROWS).bit_length()
        seeds = (
            [self.seed, self.number, band, table_idx]
            for table_idx in range(self.tables)
        )
        return [
            HashTable(seed, self.dimensions + 1, num_hashes, self.width)
            for seed in seeds
        ]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    num_tables: int = 3,
    sample_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` by inner product as (query_id, rank, vec_id, score).

    Both inputs need vec_id and embedding columns; other columns are ignored. `vectors` must be
    deterministic. Every row is indexed in `num_tables` hash tables per round; only the slot width
    is estimated from a sample of `sample_rows` rows. Scores are exact, ties go to the smaller
    vec_id, and matches with the query's own id are excluded. Queries that hashing cannot resolve,
    such as those with fewer than `k` candidates, fall back to an exact scan.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or contain a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate ids count once, with their
    highest score. Empty input returns no rows.
    """
    if k < 1 or num_tables < 1 or not 0 < recall < 1:
        raise ValueError("k and tables must be at least 1, and recall between 0 and 1")
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    top_k = vectors.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, rank INT"
    ).limit(0)
    dimensions, max_norm = valid_vectors.selectExpr(
        "max(size(vector))", "max(norm)"
    ).first()
    if max_norm is not None:
        valid_vectors = valid_vectors.withColumn(
            "band", F.expr(f"int(log2({max_norm!r}D) - log2(norm))")
        )
        band_rows = dict(valid_vectors.groupBy("band").count().collect())
        width = _estimate_slot_width(valid_vectors, dimensions, sample_rows)
        base_config = _RoundConfig(
            dimensions, max_norm, band_rows, width, num_tables, seed
        )
        top_k = _search(
            valid_vectors,
            _filter_valid_vectors(queries, "query_id"),
            top_k,
            base_config,
            k,
            1 - recall,
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    norm_expr = "aggregate(embedding, 0D, (norm, component) -> hypot(norm, component))"
    vectors = df.selectExpr(
        f"bigint(vec_id) AS {id_col}", "embedding AS vector", f"{norm_expr} norm"
    )
    return vectors.where(f"{id_col} IS NOT NULL AND norm > 0 AND norm < double('inf')")


def _estimate_slot_width(
    vectors: DataFrame, dimensions: int, sample_rows: int
) -> float:
    """Estimate the width at which one hash separates about half the pairs at the median distance."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_rows).toArrow()
    )
    unit_vectors = (
        _to_matrix(sample["vector"], dimensions) / sample["norm"].to_numpy()[:, None]
    )
    distances = np.linalg.norm(unit_vectors - np.roll(unit_vectors, 1, axis=0), axis=1)
    nonzero_distances = distances[distances > _MIN_DISTANCE]
    return _WIDTH_PER_DISTANCE * (
        float(np.median(nonzero_distances)) if len(nonzero_distances) else 1
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    top_k: DataFrame,
    base_config: _RoundConfig,
    k: int,
    risk: float,
) -> DataFrame:
    """Run the LSH rounds, then fall back to an exact scan for any queries still pending.

    The `miss` column is the probability that a given true neighbour has not been found yet. A query
    stays pending while that exceeds `risk`.
    """

    def merge_top_k(matches: DataFrame) -> DataFrame:
        pairs = top_k.drop("rank").union(matches).groupBy("query_id", "vec_id")
        scored = pairs.agg(F.max("score").alias("score"))
        return materialize(
            top_n_per_key(scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
        )

    def build_output_schema(df: DataFrame, extra_fields: str) -> str:
        return f"{df.schema.toDDL()}, {extra_fields}, table INT, cell INT"

    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending = queries.selectExpr("*", "double('-inf') AS bound", "1D AS miss")
    for round_idx in range(len(_PROBES_BY_ROUND)):
        round_config = replace(base_config, number=round_idx)
        indexed = vectors.mapInArrow(
            partial(_index_vectors, round_config),
            build_output_schema(vectors, "key INT"),
        )
        probe_plan = pending.repartition(num_partitions, "query_id").mapInArrow(
            partial(_plan_probes, round_config, risk),
            build_output_schema(pending, "keys ARRAY<INT>, band INT"),
        )
        probes = materialize(probe_plan)
        top_k = merge_top_k(
            _match_within_cells(indexed, probes, base_config.dimensions, k)
        )

        miss_probs = probes.groupBy("query_id").agg(F.max("miss").alias("miss"))
        bounds = top_k.where(top_k["rank"] == k).selectExpr(
            "query_id", "score AS bound"
        )
        pending_state = materialize(
            miss_probs.where(miss_probs.miss > risk).join(bounds, "query_id", "left")
        )
        if pending_state.isEmpty():
            return top_k
        pending = queries.join(pending_state, "query_id").selectExpr(
            *queries.columns, "coalesce(bound, double('-inf')) AS bound", "miss"
        )

    # Exact scan: use a single bucket, so its tiles compare the pending queries with every vector.
    single_cell_cols = dict.fromkeys([*_CELL_KEY, "key"], F.lit(0))
    probes = pending.withColumns(single_cell_cols).withColumn("keys", F.array("key"))
    return merge_top_k(
        _match_within_cells(
            vectors.withColumns(single_cell_cols), probes, base_config.dimensions, k
        )
    )


def _match_within_cells(
    members: DataFrame, visits: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Return each query's top matches in every cell that it probes."""
    vector_side = JoinSide(
        members.select(*_CELL_KEY, "vec_id", "vector", "key"), TILE_ROWS
    )
    query_side = JoinSide(
        visits.select(*_CELL_KEY, "query_id", "vector", "keys", "bound"), TILE_QUERIES
    )
    score_tile = partial(_score, dimensions=dimensions, k=k)
    return apply_to_tiles(
        score_tile, _MATCHES_SCHEMA, vector_side, query_side, _CELL_KEY
    )


def _index_vectors(
    this: _RoundConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for band in pc.unique(batch["band"]).to_pylist():
            band_batch = batch.filter(pc.equal(batch["band"], band))
            scaled = _to_matrix(band_batch["vector"], this.dimensions) / this.radius(
                band
            )
            extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
            augmented = np.column_stack([scaled, extra_coord])
            for table_idx, table in enumerate(this.hash_tables(band)):
                cells, keys = split_keys(table.keys(augmented))
                yield _append_columns(band_batch, key=keys, table=table_idx, cell=cells)


def _plan_probes(
    this: _RoundConfig, risk: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per query and probed cell, with its bucket keys and the band's updated `miss`."""
    max_probes = _PROBES_BY_ROUND[this.number]
    chunk_size = _PROBES_PER_BATCH // max_probes
    chunks = (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    )
    for chunk in chunks:
        for band in this.band_rows:
            min_cosines = (
                chunk["bound"].to_numpy() / chunk["norm"].to_numpy() / this.radius(band)
            )
            # Skip a band for any query whose score bound its norms are too small to reach.
            should_probe = min_cosines <= 1 + _MIN_DISTANCE
            if should_probe.any():
                yield from _plan_band_probes(
                    this,
                    band,
                    chunk.filter(should_probe),
                    min_cosines[should_probe],
                    risk,
                )


def _plan_band_probes(
    this: _RoundConfig,
    band: int,
    queries: pa.RecordBatch,
    min_cosines: np.ndarray,
    risk: float,
) -> Iterator[pa.RecordBatch]:
    has_bound = np.isfinite(min_cosines)
    miss_probs = queries["miss"].to_numpy()
    cosines = np.where(has_bound, min_cosines.clip(-1, 1), _ASSUMED_COSINE)
    radii = np.maximum(np.sqrt(2 - 2 * cosines), _MIN_DISTANCE)
    unit_vectors = (
        _to_matrix(queries["vector"], this.dimensions)
        / queries["norm"].to_numpy()[:, None]
    )
    augmented = np.pad(unit_vectors, ((0, 0), (0, 1)))

    probes_by_table = []
    for table_idx, table in enumerate(this.hash_tables(band)):
        miss_budget = (risk / np.maximum(miss_probs, risk)) ** (
            1 / (this.tables - table_idx)
        )
        target_probs = np.where(has_bound, 1 - miss_budget, 1)
        buckets, success_probs = table.probes(
            augmented, radii, target_probs, _PROBES_BY_ROUND[this.number]
        )
        probes_by_table.append([np.sort(keys) for keys in buckets])
        miss_probs = miss_probs * (1 - success_probs * has_bound)

    queries = queries.drop_columns("miss").append_column("miss", pa.array(miss_probs))
    for table_idx, buckets in enumerate(probes_by_table):
        cells, keys = split_keys(np.concatenate(buckets))
        query_indices = np.arange(len(queries)).repeat(list(map(len, buckets)))
        starts = np.flatnonzero(np.diff([query_indices, cells], prepend=-1).any(axis=0))
        key_lists = pa.ListArray.from_arrays(np.append(starts, len(keys)), keys)
        query_rows = queries.take(query_indices[starts])
        yield _append_columns(
            query_rows, keys=key_lists, band=band, table=table_idx, cell=cells[starts]
        )


def _score(members: pa.Table, visits: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Score each bucket in a tile against the queries that probe it, keeping the top `k` per query."""
    members = members.sort_by([("key", "ascending"), ("vec_id", "ascending")])
    vector_matrix, query_matrix = (
        _to_matrix(side["vector"], dimensions) for side in (members, visits)
    )
    vec_ids = members["vec_id"].to_numpy()
    query_ids = visits["query_id"].to_numpy()
    bounds, probe_keys = (
        visits["bound"].to_numpy(),
        pc.list_flatten(visits["keys"]).to_numpy(),
    )
    order = np.argsort(probe_keys)
    probe_keys, query_indices = (
        probe_keys[order],
        pc.list_parent_indices(visits["keys"]).to_numpy()[order],
    )

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    bucket_keys, bucket_starts, bucket_sizes = np.unique(
        members["key"], return_index=True, return_counts=True
    )
    probe_starts, probe_ends = (
        np.searchsorted(probe_keys, bucket_keys, side) for side in ("left", "right")
    )
    for bucket in np.flatnonzero(probe_starts < probe_ends):
        bucket_slice = slice(
            bucket_starts[bucket], bucket_starts[bucket] + bucket_sizes[bucket]
        )
        unique_ids, id_starts = np.unique(vec_ids[bucket_slice], return_index=True)
        chunk_size = _SCORES_PER_BATCH // bucket_sizes[bucket] + 1
        for offset in range(probe_starts[bucket], probe_ends[bucket], chunk_size):
            chunk_indices = query_indices[
                offset : min(offset + chunk_size, probe_ends[bucket])
            ]
            # Unlike matmul, einsum sums every pair in the same order, so duplicates tie exactly.
            scores = np.einsum(
                "qd,rd->qr", query_matrix[chunk_indices], vector_matrix[bucket_slice]
            )
            if len(unique_ids) < bucket_sizes[bucket]:
                scores = np.maximum.reduceat(scores, id_starts, axis=1)
            is_candidate = (scores >= bounds[chunk_indices, None]) & (
                query_ids[chunk_indices, None] != unique_ids
            )
            row_idx, col_idx = np.nonzero(is_candidate & _top_k_mask(scores, k + 1))
            matches.append(
                (
                    query_ids[chunk_indices[row_idx]],
                    unique_ids[col_idx],
                    scores[row_idx, col_idx],
                )
            )

    query_id, vec_id, score = map(np.concatenate, zip(*matches))
    pairs = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    pairs = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    pairs = pairs.rename_columns({"score_max": "score"}).sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_id = pairs["query_id"].to_numpy()
    return pairs.filter(np.arange(len(pairs)) - np.searchsorted(query_id, query_id) < k)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` largest scores in each row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -k)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    max_ties = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def _append_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    for name, values in columns.items():
        is_constant = isinstance(values, int)
        column = np.full(len(batch), values, np.int32) if is_constant else values
        batch = batch.append_column(name, pa.array(column))
    return batch
