"""Cogroup two DataFrames by key, using salting to bound group sizes even for skewed keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import materialize
from placemill.operators.joins import skew_join


class JoinSide(NamedTuple):
    """A deterministic DataFrame and its approximate row limit per tile."""

    rows: DataFrame
    per_tile: int


def apply_to_tiles(
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
) -> DataFrame:
    """Apply `func` per tile, so each left/right row pair with equal keys is in exactly one call.

    On each side, a key's rows are hashed into as many salt buckets (lanes) as their count requires.
    Each pair of left and right buckets is a tile. Rows with no matching key on the other side are
    dropped.
    """

    def count_salts(side: JoinSide, salt_col: str) -> DataFrame:
        return side.rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / side.per_tile).alias(f"{salt_col}s")
        )

    def partition_by_tile(
        side: JoinSide, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = skew_join(side.rows, salt_counts, keys, "inner").select(
            # Both sides may come from the same table, so alias the columns to avoid ambiguity.
            *(F.col(name).alias(name) for name in side.rows.columns),
            F.pmod(F.xxhash64(*side.rows.columns), F.col(f"{salt_col}s")).alias(
                salt_col
            ),
            F.expr(f"explode(sequence(0, {other_salt_col}s - 1)) AS {other_salt_col}"),
        )
        # This stage is compute-heavy for its data size, so its partitions must not be coalesced.
        num_partitions = int(
            side.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return salted.repartition(num_partitions, *tile_keys)

    tile_keys = [*keys, "left_lane", "right_lane"]
    salt_counts = materialize(
        count_salts(left, "left_lane").join(
            count_salts(right, "right_lane"), list(keys)
        )
    )
    left_tiled = partition_by_tile(left, "left_lane", "right_lane")
    right_tiled = partition_by_tile(right, "right_lane", "left_lane")
    tiles = left_tiled.groupBy(tile_keys).cogroup(right_tiled.groupBy(tile_keys))
    return tiles.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )
