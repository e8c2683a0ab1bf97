"""Test the Merkle manifest against a reference tree built from sorted lists."""

import hashlib
import random

import pytest

from placemill.llm import manifest as manifests
from placemill.llm import queries
from placemill.llm.id_bitmaps import build_bitmaps, with_ranks
from placemill.llm.manifest import (
    FIELDS,
    find_missing_documents,
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    get_executed_plan,
    read_parquet_rows,
)
from tests.support import assert_same_rows, create_df, group_by, rows_of

CORPUS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof as a list of (left, right) sibling hashes."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            i, padded = leaf_index >> level, [*nodes, None]
            proof.append((padded[i - 1], None) if i % 2 else (None, padded[i + 1]))
        nodes, level = [
            sha256_hex(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(rows) -> dict[int, tuple]:
    """Return the expected (leaf, subroot, root, proof) for each doc_id."""
    by_lang = group_by(
        sorted(rows), lambda row: (row[2] is not None, (row[2] or "").encode())
    )
    groups = [by_lang[lang] for lang in sorted(by_lang)]
    subtrees = [
        reference_merkle_tree([plain_leaf(row) for row in group]) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    return {
        row[0]: (plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    }


def assert_matches_reference(verification_df, rows):
    actual = collect_by_id(verification_df)
    assert all(row.verified and row.leaf == row.listed_leaf for row in actual.values())
    summary = {
        n: (r.leaf, r.subroot, r.root, list(map(tuple, r.proof)))
        for n, r in actual.items()
    }
    assert summary == reference_manifest(rows)


def test_ranks_dense_sparse_and_extreme_ids(spark):
    rng = random.Random(0)
    sparse_ids = {
        rng.randrange(-(1 << bits), 1 << bits) for bits in range(64) for _ in range(20)
    }
    groups = {
        "dense": range(-5000, 9000),
        "sparse": sorted({*sparse_ids, -(2**63), 2**63 - 1} - {77}),
    }
    expected = [
        (g, n, rank, len(ids))
        for g, ids in groups.items()
        for rank, n in enumerate(ids)
    ]
    ids_df = create_df(
        spark, rng.sample(expected, len(expected)), "group STRING, id BIGINT"
    )
    absent_df = create_df(
        spark, [("sparse", 77), ("dense", 9100)], "group STRING, id BIGINT"
    )
    expected += [
        (group, n, None, len(groups[group])) for group, n in rows_of(absent_df)
    ]
    ranked_df = with_ranks(ids_df.union(absent_df), build_bitmaps(ids_df.union(ids_df)))
    assert_same_rows(rows_of(ranked_df), expected)


def test_corpus_proofs_match_reference_tree(spark, corpus, staged_plans):
    verification_df = queries.document_proofs(spark, corpus)
    rows = [
        tuple(row[name] for name in FIELDS)
        for row in read_parquet_rows(corpus, "documents")
    ]
    assert_matches_reference(verification_df, rows)
    for plan in [*staged_plans, get_executed_plan(verification_df)]:
        assert_no_python_udfs(plan)
        assert "rangepartitioning" not in plan


def test_multi_tier_tree_matches_reference_across_small_group_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifests, "TILE_LEVELS", 2)
    langs = [None, "", "Ａ", "🍵", *(f"l{n}" for n in range(15))]
    doc_langs = [lang for size, lang in enumerate(langs, 1) for _ in range(size)]
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(doc_langs))
    texts = [None, "", "-", "é" * 300_000, *map(str, ids)]
    rows = [
        (n, None, lang, n % 3 or None, text)
        for n, lang, text in zip(ids, doc_langs, texts)
    ]
    docs_df = create_df(spark, rows, CORPUS_SCHEMA).selectExpr(
        "*", "1 AS leaf", "2 AS group", "3 AS id"
    )
    assert_matches_reference(
        verify_documents(docs_df, write_manifest(docs_df, str(tmp_path))), rows
    )


def test_verification_handles_modified_unknown_duplicate_and_null_id_rows(
    spark, tmp_path
):
    first, *same_id_rows = [
        (1, "a", "en", 1, "x"),
        (2, "a", "en", 1, "y"),
        (2, "a", "en", 1, "z"),
    ]
    included, excluded = sorted(same_id_rows, key=plain_leaf)
    null_id_row = (None, "a", "en", 1, "x")
    write_manifest(
        create_df(spark, [first, first, *same_id_rows, null_id_row], CORPUS_SCHEMA),
        str(tmp_path),
    )
    manifest = read_manifest(spark, str(tmp_path))
    assert manifest.root == sha256_hex(plain_leaf(first), plain_leaf(included))

    text_changed = (1, "a", "en", 1, "X")
    lang_changed = (1, "a", "de", 1, "x")
    unknown = (3, "a", "en", 1, "x")
    rows = [
        first,
        first,
        included,
        excluded,
        text_changed,
        null_id_row,
        lang_changed,
        unknown,
    ]
    verification_df = verify_documents(create_df(spark, rows, CORPUS_SCHEMA), manifest)
    assert_same_rows(
        rows_of(verification_df.selectExpr("leaf", "verified", "proof IS NOT NULL")),
        [(plain_leaf(row), i < 3, i < 5) for i, row in enumerate(rows)],
    )


def test_reports_deleted_and_lang_changed_documents_as_missing_with_proofs(
    spark, tmp_path
):
    ids = [-(1 << 63), *range(-70, 70), 4095, 4096, (1 << 63) - 1]
    rows = [(n, "a", "en" if n % 3 else None, 1, str(n)) for n in ids]
    manifest = write_manifest(create_df(spark, rows, CORPUS_SCHEMA), str(tmp_path))
    missing_ids = {ids[0], -65, -1, 0, 1, 63, 4096, ids[-1]}
    text_changed = (2, "a", "en", 1, "X")
    lang_changed = (1, "a", "de", 1, "1")
    null_id_row = (None, *rows[0][1:])
    current_rows = [row for row in rows if row[0] not in {*missing_ids, 2}] + [
        text_changed,
        text_changed,
        lang_changed,
        null_id_row,
    ]
    docs_df = create_df(spark, current_rows, CORPUS_SCHEMA).selectExpr(
        "*", "1 AS group", "2 AS id"
    )

    groups = group_by(rows, lambda row: row[2])
    expected = [
        (row[0], row[2], groups[row[2]].index(row), plain_leaf(row), manifest.root)
        for row in rows
        if row[0] in missing_ids
    ]
    missing_df = find_missing_documents(docs_df, manifest)
    roots_df = missing_df.withColumn(
        "proof",
        manifests.compute_root_from_proof(missing_df.listed_leaf, missing_df.proof),
    )
    assert_same_rows(rows_of(roots_df), expected)
    assert find_missing_documents(docs_df.limit(0), manifest).count() == len(rows)


@pytest.mark.parametrize("count", [0, 1])
def test_root_is_none_when_empty_and_leaf_hash_for_single_document(
    spark, tmp_path, count
):
    docs_df = create_df(spark, [row := (5, None, None, None, None)], CORPUS_SCHEMA)
    manifest = write_manifest(docs_df.limit(count), str(tmp_path))
    assert manifest.root == (plain_leaf(row) if count else None)
    assert rows_of(verify_documents(docs_df, manifest).select("verified")) == [
        (count == 1,)
    ]
