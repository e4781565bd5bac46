"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

Documents with identical shingle sets are linked up front and reduced to one representative. The
rest share a bucket when a band of their signatures matches. Buckets are never expanded into pairs:

1. Every member is compared with its bucket's leader (the smallest id). This takes linear time and
   merges near-duplicate clusters of any size.
2. In buckets that still span multiple components, members outside the largest component are
   compared with all other members, so no link is missed. Skewed buckets caused by shared
   boilerplate or templates are first split with an exact prefix filter.

Both steps run in tiles of bounded size, which emit only the links that merge two components.
Signatures, links and components stay in tables. Only ids are broadcast, and only when their
measured size fits, to avoid shuffling the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from metricrank.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_rows,
    concat_ranges,
    offsets_to_row_indices,
    slice_batches,
)
from metricrank.llm.components import LINKS_SCHEMA, LINKS_PER_TASK, connected_components
from metricrank.llm.frames import select_id_and_text, wrap_rows
from metricrank.llm.superminhash import band_keys, shingle_sets, compute_signatures
from metricrank.operators.skew import lookup_join, salted_join
from metricrank.runtime import scratch_table

# Fixed overhead added to each document's shingle count, to bound the number of documents per tile.
_DOCUMENT_WEIGHT = 800
_MEMBER_COLUMNS = ("grp", "doc_id", "weight", "component")


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH settings for near-duplicate detection.

    A pair with Jaccard similarity ``s`` shares no bucket with a probability of about
    ``(1 - s ** band_rows) ** bands``. With the defaults, that is 3e-6 at 0.8 and below 1e-8 at
    0.85. ``block_shingles`` and ``links_per_task`` bound memory use and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    block_shingles: int = 400_000
    links_per_task: int = LINKS_PER_TASK

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_rows, self.block_shingles) < 1:
            raise ValueError("shingle, band and block sizes must be positive")

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so rounding cannot exclude a pair exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per row.

    Text is split on ASCII whitespace, with A to Z lowercased. Documents are linked if their
    similarity is at least the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is ``kept``. Text with no words is never linked. Rows with the
    same id count as one document with the links of all its texts. Rows with a null id are never
    linked and always kept.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    signatures = _compute_signatures(texts, similarity)
    components = _find_components(texts, signatures, similarity).withColumnRenamed(
        "node", "doc_id"
    )
    return salted_join(signatures, components, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns."""
    texts = select_id_and_text(docs, id_col, text_col)
    duplicate_ids = _find_components(
        texts, _compute_signatures(texts, similarity), similarity
    ).select("node")
    wrapped = wrap_rows(docs, node=col(id_col).cast("long"))
    return lookup_join(wrapped, duplicate_ids, ["node"], "anti").select("row.*")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each text's shingle count, shingle set digest and LSH buckets."""
    bands = similarity.bands
    signature_size = similarity.bands * similarity.band_rows

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            keys = band_keys(
                compute_signatures(shingles, offsets, signature_size, similarity.seed),
                bands,
            )
            sets = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": to_list_array(
                        keys.ravel(), bands * np.arange(len(batch) + 1)
                    ),
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return scratch_table(texts.mapInArrow(hash_batches, schema))


def _find_components(
    texts: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for each document connected to one with a smaller id."""
    linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = scratch_table(
        linkable.groupBy("digest").agg(
            F.min("doc_id").alias("root"),
            *(any_value(name).alias(name) for name in ("n_shingles", "buckets")),
        )
    )
    with_roots = salted_join(
        linkable, representatives.select("digest", "root"), ["digest"]
    )
    exact_links = scratch_table(
        with_roots.filter("doc_id != root").selectExpr("doc_id AS node", "root")
    )
    entries = representatives.selectExpr(
        "root AS doc_id",
        f"least(n_shingles + {_DOCUMENT_WEIGHT}, {similarity.block_shingles}) AS weight",
        "explode(buckets) AS bucket",
    )
    members = scratch_table(
        salted_join(entries, _find_bucket_leaders(entries), ["bucket"])
    )
    sets = _build_shingle_sets(
        texts, members.select("doc_id").distinct(), similarity.shingle_words
    )

    def merge_components(known_links: DataFrame, groups: DataFrame) -> DataFrame:
        verified_links = _confirm(
            _tiles(groups, similarity.block_shingles), sets, similarity.fraction
        )
        return connected_components(
            known_links.union(verified_links), similarity.links_per_task
        )

    leader_components = merge_components(
        exact_links, scratch_table(_group_by_leader(members))
    )
    unresolved = scratch_table(_find_unresolved_buckets(members, leader_components))
    return merge_components(
        leader_components, _split_skewed_buckets(unresolved, sets, similarity)
    )


def _find_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Return the smallest id of each bucket that contains multiple ids."""
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    return scratch_table(
        entries.groupBy("bucket").agg(*id_bounds).filter("leader < last").drop("last")
    )


def _build_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = to_binary_array(*shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    candidates = lookup_join(texts, candidate_ids, ["doc_id"], "semi")
    sets = candidates.mapInArrow(shingle_batches, "doc_id BIGINT, shingles BINARY")
    return scratch_table(sets.distinct())


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one group per leader, in which the leader probes the members of all its buckets."""
    return members.selectExpr(
        "leader AS grp",
        "doc_id",
        "weight",
        "doc_id AS component",
        "doc_id = leader AS probes",
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return one group per bucket whose non-leader members span multiple components."""
    non_leaders = members.filter("doc_id != leader")
    with_components = scratch_table(
        salted_join(
            non_leaders, components.toDF("doc_id", "root"), ["doc_id"], "left"
        ).selectExpr(
            "bucket AS grp", "doc_id", "weight", "coalesce(root, doc_id) AS component"
        )
    )
    return _filter_unresolved_groups(with_components)


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep groups that span multiple components, marking members outside the largest as probes.

    ``members`` should already be materialized.
    """
    component_stats = members.groupBy("grp", "component").agg(
        expr("sum(weight) AS weight"),
        expr("sum(CAST(xxhash64(doc_id) AS DECIMAL(19))) AS ids"),
    )
    group_stats = component_stats.groupBy("grp").agg(
        expr("count(*) AS n_components"),
        expr("max(struct(weight, component)).component AS largest"),
        expr("sum(ids) AS ids"),
    )
    # Many groups contain the same documents. Deduplicate them to avoid repeating comparisons.
    distinct_groups = group_stats.filter("n_components > 1").dropDuplicates(
        ["ids", "largest"]
    )
    distinct_groups = scratch_table(distinct_groups.select("grp", "largest"))
    return salted_join(members, distinct_groups, ["grp"]).selectExpr(
        "grp", "doc_id", "weight", "component", "component != largest AS probes"
    )


def _split_skewed_buckets(
    groups: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace skewed buckets with groups that cover the same links in fewer tiles.

    A common passage or template puts many unrelated documents in one bucket, and the tile count
    grows quadratically with bucket size. Two documents can only be linked if they share a group
    from ``_build_prefix_filter_groups``, so those groups replace the buckets. If that would cost
    more, as with long texts that also share rare shingles, they are only used to prune the buckets.
    """
    probe_weights = (
        groups.filter("probes").groupBy("grp").agg(F.sum("weight").alias("weight"))
    )
    skewed_keys = probe_weights.filter(f"weight > {similarity.block_shingles}")
    if skewed_keys.isEmpty():
        return groups
    flagged = lookup_join(
        groups,
        scratch_table(skewed_keys.selectExpr("grp", "true crowd")),
        ["grp"],
        "left",
    )
    unskewed, skewed = (
        flagged.filter(condition).drop("crowd")
        for condition in ("crowd IS NULL", "crowd")
    )
    members = scratch_table(
        skewed.groupBy("doc_id", "component").agg(F.max("weight").alias("weight"))
    )
    member_sets = sets.join(members.hint("merge"), "doc_id")
    by_prefix = scratch_table(
        _filter_unresolved_groups(
            _build_prefix_filter_groups(member_sets, similarity.fraction)
        )
    )
    candidate_ids = by_prefix.select("doc_id").distinct().hint("merge")
    by_bucket = scratch_table(skewed.join(candidate_ids, "doc_id", "semi"))
    if _estimate_shuffle_weight(by_bucket, similarity) < _estimate_shuffle_weight(
        by_prefix, similarity
    ):
        return scratch_table(unskewed.unionByName(by_bucket))
    # The prefix groups cover all links among these members, including those in unskewed buckets.
    uncovered_keys = (
        unskewed.join(members.hint("merge"), "doc_id", "anti").select("grp").distinct()
    )
    unskewed = salted_join(unskewed, uncovered_keys, ["grp"], "semi")
    return scratch_table(unskewed.unionByName(by_prefix))


def _build_prefix_filter_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize a group for each shingle that could be the rarest one two linked sets share.

    With each set sorted by ascending frequency, the pair shares no shingle before that one. The
    threshold therefore bounds its position in both sets, and more tightly in the smaller one.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            data, offsets = flatten_bytes(batch["shingles"])
            set_ids = batch["set_id"].take(offsets_to_row_indices(offsets // 8))
            yield pa.record_batch({"set_id": set_ids, "grp": data.view(np.int64)})

    sets = scratch_table(members.withColumn("set_id", monotonically_increasing_id()))
    entries = sets.select("set_id", "shingles").mapInArrow(
        explode_shingles, "set_id BIGINT, grp BIGINT"
    )
    shared_shingles = scratch_table(entries.groupBy("grp").count().filter("count > 1"))
    rarest_first = expr("sort_array(collect_list(struct(count, grp))).grp AS shared")
    numerator, denominator = threshold.as_integer_ratio()
    # Shingles unique to a set come first, so ``n_remaining`` shingles are left from ``place`` on.
    n_remaining = "(n_shared - place)"
    size = "length(shingles) DIV 8"
    prefixes = scratch_table(
        salted_join(entries, shared_shingles, ["grp"])
        .groupBy("set_id")
        .agg(rarest_first, count("*").alias("n_shared"))
        .join(
            sets.selectExpr("* EXCEPT (shingles)", f"{size} AS size").hint("merge"),
            "set_id",
        )
        .selectExpr("* EXCEPT (shared)", "posexplode(shared) AS (place, grp)")
        .filter(f"{n_remaining} * {denominator} >= size * {numerator}")
        .selectExpr(
            *_MEMBER_COLUMNS,
            f"{n_remaining} * {numerator + denominator} >= size * {2 * numerator} AS as_smaller",
        )
    )
    candidate_keys = prefixes.filter("as_smaller").select("grp").distinct()
    grouped = salted_join(prefixes, candidate_keys, ["grp"], "semi")
    return scratch_table(grouped.select(*_MEMBER_COLUMNS).distinct())


def _estimate_shuffle_weight(groups: DataFrame, similarity: SimilarityConfig) -> int:
    """Estimate the total weight that ``_tiles`` would shuffle for these groups."""
    n_probe_blocks = f"ceil(sum(IF(probes, weight, 0)) / {similarity.block_shingles})"
    per_group = groups.groupBy("grp").agg(
        expr(f"sum(weight) * {n_probe_blocks} AS weight")
    )
    return per_group.selectExpr("coalesce(sum(weight), 0)").first()[0]


def _tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition groups into blocks and pair each probe block with every other block."""
    block_counts = groups.groupBy("grp").agg(
        expr(f"ceil(sum(IF(probes, weight, 0)) / {block_shingles}) AS n_probing"),
        expr(f"ceil(sum(IF(probes, 0, weight)) / {block_shingles}) AS n_passive"),
    )
    block_offset = "pmod(xxhash64(doc_id), IF(probes, n_probing, n_passive))"
    return (
        salted_join(
            groups, scratch_table(block_counts.filter("n_probing > 0")), ["grp"]
        )
        .selectExpr(
            "*",
            f"IF(probes, 0, n_probing) + {block_offset} AS block",
            "explode(sequence(0L, n_probing + IF(probes, n_passive, 0) - 1)) AS other",
        )
        .filter("block != other OR n_probing + n_passive = 1")
        .selectExpr(
            "xxhash64(grp, least(block, other), greatest(block, other)) AS tile",
            "doc_id",
            "component",
            "probes",
        )
    )


def _confirm(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare full shingle sets in each tile and materialize the links between components."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, rows in groupby(iter_rows(batches, "shingles"), key=lambda row: row[0]):
            _, components, is_probe, shingles = zip(*rows)
            links += _find_spanning_links(
                np.array(components), np.array(is_probe), shingles, threshold
            )
        node, root = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": node, "root": root})

    return scratch_table(
        tiles.hint("shuffle_hash")
        .join(sets, "doc_id")
        .select("tile", "component", "probes", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, LINKS_SCHEMA)
    )


def _find_spanning_links(
    components: np.ndarray,
    is_probe: np.ndarray,
    sets: Sequence[bytes],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Compare each probe set with all others and yield a link whenever two components merge."""
    sizes = np.array([len(shingles) // 8 for shingles in sets])
    _, shingle_ids, shingle_counts = np.unique(
        np.frombuffer(b"".join(sets), np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = shingle_counts[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    n_shared = np.diff(offsets)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    in_probe_set = np.zeros(len(shingle_counts), bool)
    is_pending = meets_threshold(n_shared, sizes + n_shared)
    for probe in np.flatnonzero(is_probe & is_pending):
        is_pending[probe] = False
        can_match = meets_threshold(
            np.minimum(n_shared, n_shared[probe]), sizes + sizes[probe]
        )
        candidates = np.flatnonzero(
            is_pending & can_match & (components != components[probe])
        )
        if not len(candidates):
            continue
        probe_shingles = shared_ids[offsets[probe] : offsets[probe + 1]]
        in_probe_set[probe_shingles] = True
        hits = in_probe_set[
            shared_ids[concat_ranges(offsets[candidates], n_shared[candidates])]
        ]
        in_probe_set[probe_shingles] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
        )
        merged = np.unique(
            components[
                candidates[meets_threshold(overlaps, sizes[candidates] + sizes[probe])]
            ]
        )
        yield from ((component, components[probe]) for component in merged)
        components[np.isin(components, merged)] = components[probe]
