"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target word count. Its documents are repeated once for every full pass over the
source that fits in the target. To fill the remainder, documents are ranked by the odds of a random
draw divided by their inclusion odds, and the lowest-ranked get one extra copy until the target is
reached. Independent Bernoulli sampling would miss the target by a random amount; this method is
off by at most half a document.

Sources are never fully sorted. A histogram of the ranks locates the bin where the sample ends, and
only that bin is sorted. The result is one cutoff per source, so the text is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    log,
    regexp_count,
    sqrt,
    when,
    xxhash64,
)

from metricrank.llm.frames import hash_to_uniform, text_or_empty, wrap_rows
from metricrank.operators.numbering import add_global_index
from metricrank.operators.skew import lookup_join
from metricrank.runtime import scratch_table, create_small_df

# Null-safe join keys: source names get a prefix, and null maps to a sentinel that sorts last.
_NAMED, _UNNAMED = "=", "~"
_RANK = "draw_log_odds - source_log_odds"
_BIN = f"floor(({_RANK}) * bins_per_unit)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps source names, or None, to weights; unlisted sources get 0. A sequence is
    instead cycled over the sources in code point order, nulls last. The total target is ``budget``
    times the corpus word count, split by weight. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget)
        ):
            raise ValueError(
                "weights and budget must be given, finite and not negative"
            )
        if self.max_copies < 1:
            raise ValueError("max_copies must be at least 1")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(
    docs: DataFrame,
    mix: MixConfig,
    *,
    priority: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies)`` per row, with sizes in words.

    A document's inclusion odds are its source's odds times ``priority``. If the priority is null,
    infinite or not positive, it gets only the guaranteed full-pass copies. The random draw is a
    hash of the seed, id and text, so reruns are deterministic, null ids are sampled like any
    other, and rows with the same id and text are selected or skipped together. A source with no
    words has a target of 0 and none of its rows are selected.
    """
    columns = _working_columns(mix, priority, id_col, text_col, source_col)
    doc_stats = scratch_table(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )
    return _add_copy_counts(doc_stats, _compute_cutoffs(doc_stats, mix)).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def mix_sources(
    docs: DataFrame,
    mix: MixConfig,
    *,
    priority: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row, with all its columns, by the number of copies ``plan_mix`` assigns it."""
    wrapped = wrap_rows(
        docs, **_working_columns(mix, priority, id_col, text_col, source_col)
    )
    planned = _add_copy_counts(
        wrapped, _compute_cutoffs(scratch_table(wrapped.drop("row")), mix)
    )
    return planned.selectExpr("inline(array_repeat(row, copies))")


def _working_columns(
    mix: MixConfig, priority: Column | None, id_col: str, text_col: str, source_col: str
) -> dict[str, Column]:
    doc_id = col(id_col).cast("long")
    text = text_or_empty(text_col)
    draw = hash_to_uniform(xxhash64(lit(mix.seed).cast("long"), doc_id, text))
    odds = lit(1.0) if priority is None else priority.cast("double")
    source_key = concat(lit(_NAMED), col(source_col).cast("string"))
    return {
        "doc_id": doc_id,
        "source": coalesce(source_key, lit(_UNNAMED)),
        "size": word_count(text),
        "draw_log_odds": log(draw / (1 - draw)) - log(when(odds < math.inf, odds)),
    }


def _add_copy_counts(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    is_sampled = f"{_BIN} < last_bin OR {_RANK} <= last_rank"
    return lookup_join(df, cutoffs, ["source"]).selectExpr(
        "*", f"int(certain) + IF({is_sampled}, 1, 0) AS copies"
    )


def _compute_cutoffs(doc_stats: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each source's targets, its cutoff bin and the highest rank sampled in that bin."""
    targets = _compute_source_targets(doc_stats, mix)
    ranked = (
        lookup_join(doc_stats, targets.filter("missing > 0"), ["source"])
        .selectExpr(
            "source", "missing", "size", f"{_RANK} AS rank", f"{_BIN} AS last_bin"
        )
        .filter("rank IS NOT NULL")
    )
    preceding_size = "sum(size) OVER (PARTITION BY source ORDER BY {}) - size"
    cutoff_bins = scratch_table(
        ranked.groupBy("source", "missing", "last_bin")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "source",
            "last_bin",
            f"missing - ({preceding_size.format('last_bin')}) AS room",
        )
        .filter("room > 0")
        .groupBy("source")
        .agg(F.max("last_bin").alias("last_bin"), F.min("room").alias("room"))
    )
    cutoff_ranks = (
        lookup_join(ranked, cutoff_bins, ["source", "last_bin"])
        .groupBy("source", "last_bin", "room", "rank")
        .agg(F.sum("size").alias("size"))
        .selectExpr("*", f"{preceding_size.format('rank')} + size / 2 < room AS fits")
        .groupBy("source", "last_bin")
        .agg(expr("max(IF(fits, rank, NULL)) AS last_rank"))
    )
    return scratch_table(targets.join(cutoff_ranks, "source", "left"))


def _compute_source_targets(doc_stats: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copies and remaining words to sample.

    The bin count is about the square root of the source's document count, which keeps both the
    histogram and each bin small: around 400,000 rows for ten billion documents.
    """
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        (sqrt(count("*")) / 12).alias("bins_per_unit"),
    )
    sources = _assign_source_weights(scratch_table(source_sizes), mix.weights)
    sources = sources.selectExpr("*", f"source_size * {mix.max_copies} AS cap")
    words_per_weight = _solve_words_per_weight(sources, mix.budget)
    return scratch_table(
        sources.selectExpr(
            "*", f"least(double(cap), weight * {words_per_weight!r}D) AS target"
        )
        .selectExpr("*", "floor(target / greatest(source_size, 1)) AS certain")
        .selectExpr("*", "target - certain * source_size AS missing")
        .selectExpr(
            "*", "ln(try_divide(missing, source_size - missing)) AS source_log_odds"
        )
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            (_UNNAMED if s is None else _NAMED + s, float(w))
            for s, w in weights.items()
        ]
        weights_df = create_small_df(
            sources.sparkSession, rows, "source STRING, weight DOUBLE"
        )
        return sources.join(broadcast(weights_df), "source", "left").fillna(
            {"weight": 0.0}
        )
    indexed, _ = add_global_index(sources, "position", ["source"])
    weight_array = lit([float(weight) for weight in weights])
    return indexed.withColumn(
        "weight", weight_array[col("position") % len(weights)]
    ).drop("position")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight by water-filling until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = f"cap <= weight * {words_per_weight!r}D"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, cap, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or (budget * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
