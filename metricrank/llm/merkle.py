"""Build and verify a Merkle manifest of a dataset using only Spark SQL functions.

Every row is a leaf. The leaves of a group are sorted by id and hashed in chunks of ``arity`` until
one node remains, the group's *subroot*. The subroots are combined into the *root* in the same
way. Digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hex.

Nodes are not stored as individual rows. An aligned *block* of leaves stores each of its levels as
one string of digests, so a parent hashes a fixed-width substring and a node's siblings are the
substrings on either side of it. The block roots are the leaves of the next tier of blocks. Each
tier therefore costs one shuffle regardless of its level count, and no task holds a whole group.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from metricrank.operators.numbering import add_global_index, add_group_index
from metricrank.operators.skew import lookup_join, estimate_row_bytes
from metricrank.runtime import scratch_table
from metricrank.sources.versions import Version, VersionedFolder

_DIGEST_HEX_LENGTH = 64
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


@dataclass(frozen=True)
class MerkleLayout:
    """The columns a manifest hashes and the shape of its tree.

    Each leaf hashes ``fields``. Rows are grouped by ``group_col``, if set. A block has
    ``block_levels`` levels above its leaves, which affects the stored row size but not the digests.
    """

    fields: tuple[str, ...]
    group_col: str | None = None
    id_col: str = "doc_id"
    arity: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if not self.fields or self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a layout needs a field, an arity of 2 or more, and a block level"
            )

    @property
    def block_size(self) -> int:
        """The number of leaves in a full block."""
        return self.arity**self.block_levels


def leaf_digest(fields: tuple[str, ...]) -> Column:
    """Hash the fields as strings, encoding each as ``byte_length:value``, or ``-`` if null.

    The length prefix distinguishes ``("ab", "c")`` from ``("a", "bc")``, and null from ``""``.
    """
    values = (col(name).cast("string") for name in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without the rest of the tree."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


def build_manifest(df: DataFrame, layout: MerkleLayout, path: str) -> Manifest:
    """Hash all rows and publish their manifest at ``path``, replacing any existing one.

    Groups are sorted by their UTF-8 bytes and leaves by id, both with nulls first. Rows with the
    same id are sorted by digest, and each duplicate gets its own leaf. Text is hashed in full by
    the task that reads it and is never shuffled. Columns outside the layout are ignored. The
    manifest of an empty table has no entries and no root.
    """
    indexed_leaves, n_rows = add_global_index(
        _hash_leaves(df, layout), "overall", ["group_key", "key", "leaf", "serial"]
    )
    group_ranges = indexed_leaves.groupBy("group_key").agg(
        expr("min(overall) AS first"), expr("count(*) AS width")
    )
    groups, n_groups = add_global_index(group_ranges, "tree", ["first"])
    leaves = lookup_join(indexed_leaves, groups, ["group_key"]).selectExpr(
        "key", "leaf", "tree", "overall - first AS position", "width"
    )
    metadata = {"layout": asdict(layout), "n_rows": n_rows, "n_groups": n_groups}
    with VersionedFolder(df.sparkSession, path).replace(metadata) as version:
        entries = version.write(
            "entries",
            add_group_index(leaves, "copy", ["key"], ["leaf", "tree", "position"]),
        )
        blocks = version.write("blocks", _build_tree_blocks(entries, n_rows, layout))
        subroots = blocks.filter("block = 0").selectExpr(
            "0L AS tree", "tree AS position", f"{n_groups}L AS width", "top AS leaf"
        )
        subroot_proofs = _build_proof_paths(
            _build_tree_blocks(subroots, n_groups, layout), layout
        ).selectExpr(
            "position AS tree", "leaf AS subroot", "top AS root", "path AS to_root"
        )
        group_names = groups.selectExpr(
            "tree", "substring(nullif(group_key, ''), 2) AS group", "width AS n_rows"
        )
        version.write("groups", group_names.join(subroot_proofs.hint("merge"), "tree"))
    return Manifest(version)


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the latest manifest published at ``path``."""
    return Manifest(VersionedFolder(spark, path).current())


class Manifest:
    """A persisted Merkle tree that stores two digests per row and builds proofs on demand.

    A *proof* lists, for each level from leaf to root, the concatenated sibling digests ``before``
    and ``after`` the node on the path. Both are empty when the node has no siblings.
    """

    def __init__(self, version: Version):
        self._version = version
        stored_layout = version.facts["layout"]
        self.layout = MerkleLayout(
            **stored_layout | {"fields": tuple(stored_layout["fields"])}
        )

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if it is empty."""
        row = self._version.read("groups").select("root").first()
        return row and row.root

    def subroots(self) -> DataFrame:
        """Return ``(group, n_rows, subroot)``. Compare subroots to find which groups changed."""
        return self._version.read("groups").select("group", "n_rows", "subroot")

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, leaf, subroot, root, proof)`` for every entry."""
        entries = self._version.read("entries")
        return self._prove(entries.select("tree", "position", "key.doc_id", "leaf"))

    def verify(self, df: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Verify a copy of the dataset, returning the columns of ``proofs`` plus three more.

        ``folded_root`` is the root recomputed from a row's digest and its entry's proof.
        ``verified`` is true if it equals ``trusted_root``, which defaults to the manifest's root.
        ``status`` is 'intact' if verified and 'changed' if not, or 'missing' for an entry without
        a row and 'unlisted' for a row without an entry. Rows with the same id, including null, are
        matched to entries in digest order, so changing one of them can fail the others too.
        """
        actual = add_group_index(
            _hash_leaves(df, self.layout), "copy", ["key"], ["leaf", "serial"]
        )
        actual = actual.selectExpr("key", "copy", "leaf AS shown").hint("merge")
        joined = scratch_table(
            self._version.read("entries")
            .join(actual, ["key", "copy"], "full")
            .select("tree", "position", "key.doc_id", "leaf", "shown")
        )
        unlisted = joined.filter("tree IS NULL").select("doc_id", "shown")
        expected_root = col("root") if trusted_root is None else lit(trusted_root)
        status = """CASE WHEN leaf IS NULL THEN 'unlisted' WHEN shown IS NULL THEN 'missing'
                    WHEN verified THEN 'intact' ELSE 'changed' END"""
        return (
            self._prove(joined.filter("tree IS NOT NULL"))
            .unionByName(unlisted, allowMissingColumns=True)
            .withColumn(
                "folded_root", compute_root_from_proof(col("shown"), col("proof"))
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == expected_root, lit(False))
            )
            .withColumn("status", expr(status))
            .drop("shown")
        )

    def _prove(self, entries: DataFrame) -> DataFrame:
        """Replace ``tree`` and ``position`` with ``subroot``, ``root`` and ``proof``.

        Expects at most one row per leaf. Rows are joined to their blocks before the proofs are
        built, so the much larger proofs are never shuffled.
        """
        layout = self.layout
        n_groups = self._version.facts["n_groups"]
        passthrough_cols = [
            name for name in entries.columns if name not in ("tree", "position")
        ]
        entries_by_block = entries.groupBy(
            "tree", expr(f"position DIV {layout.block_size} AS block")
        ).agg(collect_list(struct("position", *passthrough_cols)).alias("members"))
        groups = self._version.read("groups").select(
            "tree", "subroot", "root", "to_root"
        )
        max_steps = math.log(max(n_groups, 1), layout.arity) + 2
        group_bytes = math.ceil(
            max_steps * (estimate_row_bytes(2) + layout.arity * _DIGEST_HEX_LENGTH)
        )
        blocks = entries_by_block.join(
            self._version.read("blocks").hint("merge"), ["tree", "block"]
        )
        proof = f"concat({_steps('member.position', layout)}, above, to_root) AS proof"
        return (
            lookup_join(blocks, groups, ["tree"], table_bytes=n_groups * group_bytes)
            .selectExpr(
                "subroot",
                "root",
                f"inline(transform(members, member -> struct(member, {proof})))",
            )
            .select(
                *(f"member.{name}" for name in passthrough_cols),
                "subroot",
                "root",
                "proof",
            )
        )


def _hash_leaves(df: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Compute each row's ``leaf`` digest, with null-safe ``key`` and ``group_key`` columns."""
    group = col(layout.group_col) if layout.group_col else lit(None)
    return scratch_table(
        df.select(
            coalesce(concat(lit("="), group.cast("string")), lit("")).alias(
                "group_key"
            ),
            struct(col(layout.id_col).cast("long").alias("doc_id")).alias("key"),
            leaf_digest(layout.fields).alias("leaf"),
            monotonically_increasing_id().alias("serial"),
        )
    )


def _build_tree_blocks(
    leaves: DataFrame, max_width: int, layout: MerkleLayout
) -> DataFrame:
    """Build blocks from ``(tree, position, width, leaf)`` for trees of up to ``max_width`` leaves.

    Each block gets ``top``, its tree's root, and ``above``, the proof from its own root to ``top``.
    """
    blocks = _blocks(leaves, layout)
    block_size = layout.block_size
    block_root = f"string(level{layout.block_levels})"
    if max_width <= block_size:
        return blocks.selectExpr(
            "*", f"{block_root} AS top", f"{_EMPTY_PROOF} AS above"
        )
    blocks = scratch_table(blocks)
    roots = blocks.selectExpr(
        "tree",
        "block AS position",
        f"(width - 1) DIV {block_size} + 1 AS width",
        f"{block_root} AS leaf",
    )
    upper_paths = _build_proof_paths(
        _build_tree_blocks(roots, math.ceil(max_width / block_size), layout), layout
    )
    upper_paths = upper_paths.selectExpr(
        "tree", "position AS block", "top", "path AS above"
    )
    return blocks.join(upper_paths.hint("merge"), ["tree", "block"])


def _blocks(leaves: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Aggregate leaves into ``(tree, width, block, level0, level1, ..., height)``.

    A level is hashed if it has multiple nodes across the whole tree, not just the block. ``height``
    counts those levels, and the rest repeat the root. Hex digests are stored as binary because
    Spark slices binary by offset, whereas a string has to be scanned from the start.
    """
    chunk_length = layout.arity * _DIGEST_HEX_LENGTH
    sorted_leaves = "sort_array(collect_list(struct(position, leaf))).leaf"
    block = expr(f"position DIV {layout.block_size} AS block")
    blocks = leaves.groupBy("tree", "width", block).agg(
        expr(f"binary(array_join({sorted_leaves}, '')) AS level0")
    )
    hash_conditions = [f"width > {layout.arity**n}" for n in range(layout.block_levels)]
    for n, condition in enumerate(hash_conditions):
        parent = f"start -> sha2(substring(level{n}, start, {chunk_length}), 256)"
        parents = f"array_join(transform(sequence(1, length(level{n}), {chunk_length}), {parent}), '')"
        blocks = blocks.selectExpr(
            "*", f"IF({condition}, binary({parents}), level{n}) AS level{n + 1}"
        )
    return blocks.selectExpr(
        "*", f"{' + '.join(f'int({cond})' for cond in hash_conditions)} AS height"
    )


def _steps(position: str, layout: MerkleLayout) -> str:
    """Return the SQL for the proof steps from the leaf at ``position`` to its block's root."""
    arity, steps = layout.arity, []
    for n in range(layout.block_levels):
        node = f"int({position} % {layout.block_size} DIV {arity**n})"
        child_index = f"({node} % {arity})"
        before = f"substring(level{n}, ({node} - {child_index}) * {_DIGEST_HEX_LENGTH} + 1, {child_index} * {_DIGEST_HEX_LENGTH})"
        after = f"substring(level{n}, ({node} + 1) * {_DIGEST_HEX_LENGTH} + 1, ({arity - 1} - {child_index}) * {_DIGEST_HEX_LENGTH})"
        steps.append(f"struct(string({before}) AS before, string({after}) AS after)")
    return f"slice(array({', '.join(steps)}), 1, height)"


def _build_proof_paths(blocks: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Explode ``_build_tree_blocks`` output into ``(tree, top, position, leaf, path)`` per leaf."""
    leaf_struct = f"""struct(
        block * {layout.block_size} + n AS position,
        string(substring(level0, n * {_DIGEST_HEX_LENGTH} + 1, {_DIGEST_HEX_LENGTH})) AS leaf,
        concat({_steps("n", layout)}, above) AS path)"""
    leaf_indices = f"sequence(0, int(length(level0) DIV {_DIGEST_HEX_LENGTH}) - 1)"
    return blocks.selectExpr(
        "tree", "top", f"inline(transform({leaf_indices}, n -> {leaf_struct}))"
    )
