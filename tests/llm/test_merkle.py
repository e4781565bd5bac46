"""Tests for Merkle manifests against a pure-Python reference tree."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from metricrank.llm.merkle import MerkleLayout, build_manifest, load_manifest
from metricrank.runtime import create_small_df
from tests.helpers import sorted_rows
from tests.llm.corpus import get_executed_plan, random_text

SCHEMA = "doc_id BIGINT, lang STRING, text STRING"
LAYOUT = MerkleLayout(("doc_id", "lang", "text"), "lang")
GROUP_SIZES = {
    None: 9,
    "": 1,
    "B": 8,
    "a": 65,
    "é": 64,
    "😀": 2,
    "￿": 3,
    "x": 1,
    "y": 1,
    "z": 1,
}
ROWS = [(lang, n) for lang, size in GROUP_SIZES.items() for n in range(size)]
ROWS = [
    (i * 37 % 1009 - 500, lang, random_text(n, n % 4))
    for i, (lang, n) in enumerate(ROWS)
]
EDGE_CASE_ROWS = [
    (None, "a", "no id"),
    (None, None, None),
    (2**63 - 1, "a", "É😀\0"),
    (900, "B", "x" * 10**6),
]
EDGE_CASE_ROWS += [(901, "a", "copy")] * 150 + [(901, "a", "other"), (901, "B", "copy")]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def reference_tree(nodes, arity):
    """Return the Merkle root of ``nodes`` and the proof path for each node."""
    positions, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        chunks = [nodes[n : n + arity] for n in range(0, len(nodes), arity)]
        for pos, path in zip(positions, paths):
            siblings = chunks[pos // arity]
            offset = pos % arity
            path.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*chunk) for chunk in chunks], [
            pos // arity for pos in positions
        ]
    return nodes[0], paths


def reference_proofs(leaves, arity=8):
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each ``(group, doc_id, leaf)``."""
    groups = defaultdict(list)
    for group, doc_id, leaf in leaves:
        groups[group is not None, (group or "").encode()].append(
            (doc_id is not None, doc_id, leaf)
        )
    sorted_groups = [sorted(groups[group]) for group in sorted(groups)]
    subtrees = [
        reference_tree([leaf for *_, leaf in members], arity)
        for members in sorted_groups
    ]
    root, subroot_paths = reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, (*path, *subroot_path))
        for members, (subroot, paths), subroot_path in zip(
            sorted_groups, subtrees, subroot_paths
        )
        for (_, doc_id, leaf), path in zip(members, paths)
    ]


def assert_matches_reference(manifest, rows, grouped=True):
    leaves = [
        (row[1] if grouped else None, row[0], reference_leaf_hash(row)) for row in rows
    ]
    expected = reference_proofs(leaves, manifest.layout.arity)
    actual = [
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert manifest.root() == expected[0][3]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    build_manifest(
        create_small_df(spark, ROWS, SCHEMA), replace(LAYOUT, block_levels=1), path
    )
    return load_manifest(spark, path)


def test_proofs_match_reference_tree(manifest):
    assert_matches_reference(manifest, ROWS)
    assert {
        row.group: row.n_rows for row in manifest.subroots().collect()
    } == GROUP_SIZES


def test_handles_edge_cases_skewed_duplicates_and_column_name_collisions(
    cramped, folder
):
    df = create_small_df(cramped, ROWS + EDGE_CASE_ROWS, SCHEMA)
    df = df.withColumns(
        dict.fromkeys(("leaf", "key", "tree", "serial", "copy"), lit(1))
    )
    manifest = build_manifest(df, replace(LAYOUT, arity=3, block_levels=2), folder)
    assert_matches_reference(manifest, ROWS + EDGE_CASE_ROWS)
    status_counts_df = manifest.verify(df.repartition(3)).groupBy("status").count()
    assert sorted_rows(status_counts_df) == [("intact", len(ROWS + EDGE_CASE_ROWS))]


def test_single_row_root_equals_leaf_hash(spark, folder):
    layout = replace(LAYOUT, group_col=None)
    manifest = build_manifest(create_small_df(spark, ROWS[-1:], SCHEMA), layout, folder)
    assert_matches_reference(manifest, ROWS[-1:], grouped=False)
    assert manifest.root() == reference_leaf_hash(ROWS[-1])


def test_empty_manifest_has_no_root_and_reports_rows_as_unlisted(spark, folder):
    manifest = build_manifest(create_small_df(spark, [], SCHEMA), LAYOUT, folder)
    audit_df = manifest.verify(create_small_df(spark, ROWS[:1], SCHEMA))
    assert manifest.root() is None
    assert sorted_rows(audit_df.select("verified", "status")) == [(False, "unlisted")]


def test_verify_reports_changed_missing_and_added_rows(spark, manifest):
    nulled, moved, deleted, duplicated, *unchanged = ROWS
    tampered = [
        (*nulled[:2], None),
        (moved[0], "a", moved[2]),
        duplicated,
        duplicated,
        (7777, "a", ""),
    ]
    audit_df = manifest.verify(create_small_df(spark, tampered + unchanged, SCHEMA))
    rows = audit_df.collect()
    assert {row.doc_id: row.status for row in rows if not row.verified} == {
        nulled[0]: "changed",
        moved[0]: "changed",
        deleted[0]: "missing",
        duplicated[0]: "unlisted",
        7777: "unlisted",
    }
    assert (
        sum(row.folded_root == row.root for row in rows if row.verified)
        == len(unchanged) + 1
    )
    assert "Python" not in get_executed_plan(
        audit_df
    ) and "Arrow" not in get_executed_plan(audit_df)


def test_verify_fails_all_rows_on_trusted_root_mismatch(spark, manifest):
    audit_df = manifest.verify(
        create_small_df(spark, ROWS, SCHEMA), trusted_root=digest("another")
    )
    assert sorted_rows(audit_df.select("status").distinct()) == [("changed",)]
