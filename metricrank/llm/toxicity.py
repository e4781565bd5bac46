"""Toxicity detection with multiple-instance learning: document labels, sentence-level scores.

Labels indicate whether a document is toxic, but not which sentences are. A logistic model scores
each sentence from its words and their byte prefixes, which approximate stems in inflected
languages. Noisy-OR pooling aggregates the sentence scores into a document score, and the model is
trained end to end through that pooling. High-scoring sentences are reported as offending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from metricrank.llm.arrays import (
    find,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    is_run_start,
)
from metricrank.llm.frames import select_id_and_text, hash_to_uniform, text_or_empty
from metricrank.llm.noisy_or import (
    Bags,
    fit_noisy_or,
    logits_to_hazards,
    hazards_to_probabilities,
    sentence_hazards,
)
from metricrank.llm.words import NON_ALPHANUMERIC, split_words
from metricrank.runtime import scratch_table

_PREFIX_LENGTHS = range(3, 9)
_SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)
# Critical value of the G-test at the 5% significance level.
_MIN_CHI_SQUARED = 3.84
# Minimum effect size: in a large sample, even common words are significant but too weak to use.
_MIN_ODDS_RATIO = 3
_SCORES_SCHEMA = (
    "doc_id BIGINT, score DOUBLE, n_sentences BIGINT, "
    "offending ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


class _Sentences:
    """A text column split into sentences, with hashed features for each distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts, NON_ALPHANUMERIC)
        hashes, occurrences, self.word_numbers = words.vocabulary()
        starts = words.starts[occurrences]
        lengths = (words.ends - words.starts)[occurrences]
        prefixes = [
            np.where(lengths >= n, words.chunk_hashes(starts, n), 0)
            for n in _PREFIX_LENGTHS
        ]
        # One row per distinct word, with 0 for prefixes longer than the word.
        self.features = np.column_stack([hashes, *prefixes]).view(np.int64)
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[words.offsets] = True
        terminators = np.flatnonzero(np.isin(words.raw, _SENTENCE_ENDS, kind="sort"))
        is_boundary[np.searchsorted(words.starts, terminators)] = True
        self.word_offsets = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self.word_offsets, words.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted feature hashes, their weights, and the bias and leak logits."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def score(
        self, texts: pa.Array, sentence_threshold: float = 0.5
    ) -> dict[str, pa.Array]:
        """Compute the output columns of ``score_toxicity`` for an array of texts."""
        parsed = _Sentences(texts)
        word_weights = np.append(self.weights, 0)[
            find(self.features, parsed.features.ravel())
        ]
        word_weights = word_weights.reshape(parsed.features.shape).sum(axis=1)
        weight_sums = np.add.reduceat(
            word_weights[parsed.word_numbers], parsed.word_offsets[:-1]
        )
        hazards = sentence_hazards(weight_sums, self.bias)
        doc_idx = offsets_to_row_indices(parsed.offsets)
        doc_hazards = np.bincount(doc_idx, hazards, len(texts)) + logits_to_hazards(
            self.leak
        )
        flagged = np.flatnonzero(
            hazards_to_probabilities(hazards) >= sentence_threshold
        )
        words, bounds = parsed.words, parsed.word_offsets
        spans = {
            "start": words.code_points(doc_idx[flagged], words.starts[bounds[flagged]]),
            "end": words.code_points(
                doc_idx[flagged], words.ends[bounds[flagged + 1] - 1]
            ),
            "score": hazards_to_probabilities(hazards[flagged]),
        }
        offending = pa.StructArray.from_arrays(list(spans.values()), list(spans))
        return {
            "score": pa.array(hazards_to_probabilities(doc_hazards)),
            "n_sentences": pa.array(np.diff(parsed.offsets)),
            "offending": to_list_array(
                offending, np.searchsorted(flagged, parsed.offsets)
            ),
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_entries: int = 1_000_000,
    penalty: float = 0.2,
    steps: int = 600,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Training uses the full text of the ``max_examples`` labelled ids with the lowest hashes. Spark
    selects the features significantly associated with toxic documents and extracts their
    occurrences. If there are more than ``max_entries`` occurrences, whole documents are randomly
    dropped. The model is then fitted on the driver, where regularisation prunes the features.

    Labels with a null id or value are ignored. Duplicate ids and texts are deduplicated and treated
    as toxic if any of their labels is. If either class is missing, the model flags nothing.
    """
    sampled_labels = (
        labels.select(
            col(id_col).cast("long").alias("doc_id"), col(label_col).alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(expr("max(boolean(label)) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = scratch_table(
        select_id_and_text(docs, id_col, text_col)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    features = _select_features(examples)
    bags = _build_bags(examples, features, max_entries)
    weights, bias, leak = fit_noisy_or(bags, len(features), penalty, steps)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    sentence_threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row's full text independently: ``(doc_id, score, n_sentences, offending)``.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, as end-exclusive code
    point spans from the first word to the last. A text with no words gets the minimum score.
    Ids are passed through, so they may be null or duplicated.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = model.score(batch["text"], sentence_threshold)
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [model.score(batch["text"])["score"] for batch in batches]
        )

    return docs.where(score(text_or_empty(text_col)) < threshold)


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted feature hashes that pass the odds ratio and G-test thresholds."""
    base_rate = examples.selectExpr("avg(int(label))").first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            parsed = _Sentences(batch["text"])
            codes, features = pd.factorize(parsed.features.ravel())
            word_features = codes.reshape(parsed.features.shape)[parsed.word_numbers]
            pairs = np.sort(
                offsets_to_row_indices(parsed.words.offsets)[:, None] << 32
                | word_features,
                axis=None,
            )
            pairs = pairs[is_run_start(pairs)]
            feature_idx = pairs & 0xFFFFFFFF
            is_toxic = np.asarray(batch["label"])[pairs >> 32]
            n = np.bincount(feature_idx)
            n_toxic = np.bincount(feature_idx[is_toxic], minlength=len(features))
            yield pa.record_batch({"feature": features, "n": n, "n_toxic": n_toxic})

    def g_test_term(observed: str, expected_rate: float) -> str:
        return f"coalesce(2 * ({observed}) * ln(({observed}) / (n * {expected_rate!r}D)), 0)"

    min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    selected = (
        examples.mapInArrow(
            count_doc_frequencies, "feature BIGINT, n BIGINT, n_toxic BIGINT"
        )
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where(f"feature != 0 AND n_toxic >= (n - n_toxic) * {min_odds!r}D")
        .selectExpr(
            "feature",
            f"{g_test_term('n_toxic', base_rate)} + {g_test_term('n - n_toxic', 1 - base_rate)} AS g",
        )
        .where(f"g >= {_MIN_CHI_SQUARED}")
        .select("feature")
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _build_bags(examples: DataFrame, features: np.ndarray, max_entries: int) -> Bags:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            parsed = _Sentences(batch["text"])
            vocab_features = find(features, parsed.features.ravel()).reshape(
                parsed.features.shape
            )
            word_idx, column_idx = np.nonzero(
                (vocab_features >= 0)[parsed.word_numbers]
            )
            offsets = np.searchsorted(word_idx, parsed.words.offsets)
            is_sentence_start = is_run_start(
                offsets_to_row_indices(parsed.word_offsets)[word_idx]
            )
            feature_idx = vocab_features[
                parsed.word_numbers[word_idx], column_idx
            ].astype(np.int32)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "opens_sentence": to_list_array(is_sentence_start, offsets),
                    "features": to_list_array(feature_idx, offsets),
                }
            )

    featurized = scratch_table(
        examples.withColumn("draw", hash_to_uniform(xxhash64("text"))).mapInArrow(
            extract_features,
            "draw DOUBLE, label BOOLEAN, opens_sentence ARRAY<BOOLEAN>, features ARRAY<INT>",
        )
    )
    n_entries = featurized.selectExpr("sum(size(features))").first()[0] or 1
    table = (
        featurized.where(col("draw") < max_entries / n_entries)
        .toArrow()
        .sort_by("draw")
    )
    start_flags, entries = (
        table[name].combine_chunks() for name in ("opens_sentence", "features")
    )
    bag_idx = offsets_to_row_indices(
        lengths_to_offsets(np.asarray(entries.value_lengths()))
    )
    is_sentence_start = np.asarray(start_flags.flatten())
    return Bags(
        labels=np.asarray(table["label"], float),
        bag_of_sentence=bag_idx[is_sentence_start],
        sentence_of_entry=np.cumsum(is_sentence_start) - 1,
        feature_of_entry=np.asarray(entries.flatten()),
    )
