"""A Merkle manifest of a dataset: a root digest and an inclusion proof for each document.

Each group's documents, in ascending id order, form the leaves of a binary tree, and the groups'
subroots form the leaves of the top-level tree. A node is the SHA-256 of its children's hex digests;
the last node of a level may have only one child.

The documents are never sorted. A leaf's position is the rank of its id in the group's bitmap. The
rank assigns it a slot in a 256-leaf tile, and each tile computes eight tree levels independently.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.llm.id_bitmaps import build_bitmaps, find_missing_ids, with_ranks
from placemill.llm.rows import materialize
from placemill.operators.joins import skew_join
from placemill.operators.ordered import number_rows
from placemill.sources.filesystem import Location

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

TILE_LEVELS = 8

_MANIFEST_FILE = "manifest.json"
_EMPTY_PROOF_SQL = "CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)"


class Manifest(NamedTuple):
    """A persisted manifest. `root` is None for an empty dataset."""

    root: str | None
    fields: Sequence[str]
    group_by: str
    bitmaps: DataFrame
    tiles: DataFrame


def write_manifest(
    docs: DataFrame, folder: str, fields: Sequence[str] = FIELDS, group_by: str = "lang"
) -> Manifest:
    """Write the manifest of `docs` to a new folder. The texts are read once and never shuffled.

    Each leaf hashes the untruncated values of `fields` and distinguishes null from empty; other
    columns are ignored. Groups are sorted in byte order, nulls first. A group has one leaf per
    doc_id: duplicate rows share it, and if different rows have the same id the minimum digest is
    kept. Rows with a null doc_id are excluded. An empty table has no root.
    """
    spark = docs.sparkSession
    leaves = materialize(_hash_leaves(docs, fields, group_by).where("id IS NOT NULL"))
    build_bitmaps(leaves.select("group", "id")).write.parquet(
        f"{folder}/bitmaps.parquet"
    )
    bitmaps = spark.read.parquet(f"{folder}/bitmaps.parquet")
    max_group_size, num_groups = bitmaps.selectExpr(
        "coalesce(max(size), 0)", "count(DISTINCT group)"
    ).first()

    ranked = with_ranks(leaves, bitmaps).groupBy("group", "size", "rank")
    group_tiers = _build_merkle_tiers(
        ranked.agg(F.min("leaf").alias("node")), max_group_size
    )
    subroots = group_tiers[-1].selectExpr("group", "element_at(levels, -1)[0] AS node")
    subroots = number_rows(subroots, ["group"], "number").withColumn(
        "rank", F.expr("number - 1")
    )
    root_tiers = _build_merkle_tiers(
        subroots.selectExpr("0 AS group", f"{num_groups}L size", "rank", "node"),
        num_groups,
    )
    root = root_tiers[-1].selectExpr("max(element_at(levels, -1)[0])").first()[0]

    subroot_tiles = _with_tile_proofs(
        root_tiers, root_tiers[-1].withColumn("above", F.expr(_EMPTY_PROOF_SQL))
    )
    ranked_subroots = subroots.selectExpr(
        "0 AS group", "rank", "group AS own_group", "node AS subroot"
    )
    subroot_proofs = _with_proofs(ranked_subroots, subroot_tiles).selectExpr(
        "own_group group", "subroot", "proof above"
    )
    tiles = _with_tile_proofs(
        group_tiers, group_tiers[-1].join(subroot_proofs, "group")
    )
    tiles.drop("size").write.parquet(f"{folder}/tiles.parquet")

    metadata = {"root": root, "fields": list(fields), "group_by": group_by}
    (Location(spark, folder) / _MANIFEST_FILE).create_text(json.dumps(metadata))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the manifest from a completed `write_manifest` run."""
    metadata = json.loads((Location(spark, folder) / _MANIFEST_FILE).read_text())
    tables = {
        name: spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("bitmaps", "tiles")
    }
    return Manifest(**metadata, **tables)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify rows against a manifest, returning one row per input row. Extra columns are ignored.

    `leaf` is the row's computed digest. `rank`, `listed_leaf`, `proof`, `subroot` and `root` are
    the manifest's values for its group and doc_id. `folded_root` is the root recomputed from `leaf`
    and `proof`, and `verified` is true if it equals `root`. A row that isn't in the manifest, such
    as one with a null doc_id, has no proof and fails verification.
    """
    ranked = with_ranks(
        _hash_leaves(docs, manifest.fields, manifest.group_by), manifest.bitmaps
    )
    proofs = _with_proofs(ranked.drop("size"), manifest.tiles).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "rank",
        F.col("listed").alias("listed_leaf"),
        "proof",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        compute_root_from_proof(F.col("leaf"), F.col("proof")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.expr("(folded_root = root) IS true"))


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return manifest entries missing from `docs`, which per-row verification cannot detect.

    Each row has doc_id, group, rank, `listed_leaf` and its inclusion `proof`. Only ids and groups
    are read, not text, so a modified row counts as present; a row that changed group is missing
    from its original group. Duplicates, rows not in the manifest and rows with a null doc_id have
    no effect. If `docs` is empty, every document is reported missing.
    """
    present_ids = (
        _hash_leaves(docs, manifest.fields, manifest.group_by)
        .drop("leaf")
        .dropna(subset="id")
    )
    proofs = _with_proofs(
        find_missing_ids(manifest.bitmaps, present_ids), manifest.tiles
    )
    return proofs.selectExpr(
        "id AS doc_id", "group.name AS group", "rank", "listed AS listed_leaf", "proof"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof; each step holds a `left` or `right` sibling."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_with_sibling)


def _hash_leaves(docs: DataFrame, fields: Sequence[str], group_by: str) -> DataFrame:
    def encode_field(name: str) -> Column:
        value = docs[name].cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return docs.select(
        # Wrap the group in a struct to make the join key null-safe.
        F.struct(docs[group_by].cast("string").alias("name")).alias("group"),
        docs["doc_id"].cast("long").alias("id"),
        F.sha2(F.concat(*map(encode_field, fields)), 256).alias("leaf"),
    )


def _build_merkle_tiers(nodes: DataFrame, max_group_size: int) -> list[DataFrame]:
    """Build tiers of tiles from (group, size, rank, node) rows until each group has a single tile.

    A tile's `levels` start with its slot array and end early once the group is reduced to a single
    node. `size` is the group's node count at the bottom level of the tier.
    """
    tile_size = 1 << TILE_LEVELS
    last_level_sql = "element_at(levels, -1)"
    parents_sql = f"""transform(
        sequence(0, size({last_level_sql}) - 1, 2),
        n -> sha2(concat_ws('', {last_level_sql}[n], get({last_level_sql}, n + 1)), 256))"""
    levels_sql = f"""aggregate(
        filter(sequence(0, {TILE_LEVELS - 1}), level -> shiftright(size - 1, level) > 0),
        array(transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot])),
        (levels, level) -> concat(levels, array({parents_sql})))"""
    tiles = materialize(
        nodes.groupBy("group", "size", F.shiftright("rank", TILE_LEVELS).alias("tile"))
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(int(rank % {tile_size}), node))) by_slot"
            )
        )
        .selectExpr("group", "size", "tile", f"{levels_sql} AS levels")
    )
    if max_group_size <= tile_size:
        return [tiles]
    tile_roots = tiles.selectExpr(
        "group",
        f"(size - 1) DIV {tile_size} + 1 AS size",
        "tile AS rank",
        f"{last_level_sql}[0] AS node",
    )
    return [
        tiles,
        *_build_merkle_tiers(tile_roots, (max_group_size - 1) // tile_size + 1),
    ]


def _with_tile_proofs(tiers: Sequence[DataFrame], parent_tier: DataFrame) -> DataFrame:
    """Propagate tile-root proofs (`above`) down from the top tier and return the lowest tier."""
    for tier in reversed(tiers[:-1]):
        proofs = _with_proofs(
            tier.withColumn("rank", tier.tile), parent_tier.drop("size")
        )
        parent_tier = proofs.drop("rank", "listed").withColumnRenamed("proof", "above")
    return parent_tier


def _with_proofs(rows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add the stored node (`listed`) and its inclusion `proof` to each (group, rank) row."""
    slot_sql = f"int(rank % {1 << TILE_LEVELS})"

    def build_step_sql(level: int) -> str:
        sibling = f"get(get(held, {level}), shiftright({slot_sql}, {level}) ^ 1)"
        is_odd = f"getbit(rank, {level}) = 1"
        return f"struct(if({is_odd}, {sibling}, NULL) left, if({is_odd}, NULL, {sibling}) right)"

    # Unroll the levels so codegen fuses them with the join, which avoids copying the tile per row.
    steps_sql = f"slice(array({', '.join(map(build_step_sql, range(TILE_LEVELS)))}), 1, size(held) - 1)"
    tile_lookup = tiles.withColumnsRenamed({"tile": "holder", "levels": "held"})
    keyed_rows = rows.withColumn("holder", F.shiftright("rank", TILE_LEVELS))
    joined = skew_join(keyed_rows, tile_lookup, ["group", "holder"])
    proofs = joined.selectExpr(
        "*", f"held[0][{slot_sql}] listed", f"concat({steps_sql}, above) proof"
    )
    return proofs.drop("holder", "held", "above")
