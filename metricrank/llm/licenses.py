"""License detection: match full texts against templates with optional and variable regions.

A match requires the template's mandatory text word for word. Changing a "shall" or adding a "not"
produces a different license, which similarity-based matching would wrongly accept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from metricrank.llm.arrays import (
    find,
    to_list_array,
    offsets_to_row_indices,
    slice_batches,
)
from metricrank.llm.automata import Automaton, Template
from metricrank.llm.frames import select_id_and_text
from metricrank.llm.license_templates import (
    LICENSE_NAME_TEMPLATES,
    LICENSE_NOTICE_TEMPLATES,
)
from metricrank.llm.words import NON_ALPHANUMERIC, Words, split_words

# Number of mandatory words at which a match scores 0.5.
_HALF_CONFIDENCE_WORDS = 4
_MATCH_TYPE = pa.struct(
    dict.fromkeys(("template", "label"), pa.string())
    | dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_RESULT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        n_words=pa.int64(),
        score=pa.float64(),
        matches=pa.list_(_MATCH_TYPE),
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (
        *LICENSE_NAME_TEMPLATES,
        *LICENSE_NOTICE_TEMPLATES,
    ),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_words, score, matches)`` for every input row, without a shuffle.

    Each match has a ``template``, a ``label`` and its span in words (``first_word``, ``end_word``)
    and code points (``start``, ``end``). Spans are zero-based and end-exclusive. Matches are sorted
    by position, then by template order, and matches from different templates may overlap. ``score``
    is 0 if nothing matches, and approaches 1 as the mandatory word count of the longest matched
    template grows. Ids are only passed through, so they may be null or duplicated.
    """
    scanner = _Scanner(templates)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *scanner.scan(batch["text"])], _RESULT_SCHEMA
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


class _Scanner:
    """Matches texts using one automaton per template over a shared vocabulary."""

    def __init__(self, templates: Sequence[Template]):
        vocabulary = list({word for template in templates for word in template.words()})
        hashes = split_words(
            pa.array(vocabulary, pa.binary()), NON_ALPHANUMERIC
        ).hashes()
        self._hashes = np.sort(hashes)
        symbols = dict(zip(vocabulary, find(self._hashes, hashes).tolist()))
        self._automata = [Automaton(template, symbols) for template in templates]
        # Indexed by symbol. The last entry is for out-of-vocabulary words (symbol -1).
        self._openers = [
            np.array(
                [automaton.can_open(symbol) for symbol in (*range(len(vocabulary)), -1)]
            )
            for automaton in self._automata
        ]
        self._names = pa.array([template.name for template in templates], pa.string())
        self._labels = pa.array([template.label for template in templates], pa.string())
        n_mandatory = np.array(
            [len(automaton.mandatory) for automaton in self._automata]
        )
        self._scores = n_mandatory / (n_mandatory + _HALF_CONFIDENCE_WORDS)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the word count, score and matches for each text."""
        words = split_words(texts, NON_ALPHANUMERIC)
        match_rows = np.array(sorted(self._matches(words)), np.int64).reshape(-1, 4)
        text_idx, first_word, template_idx, end_word = match_rows.T
        word_offsets = words.offsets[text_idx]
        fields = [
            self._names.take(template_idx),
            self._labels.take(template_idx),
            first_word,
            end_word,
            words.code_points(text_idx, words.starts[word_offsets + first_word]),
            words.code_points(text_idx, words.ends[word_offsets + end_word - 1]),
        ]
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_idx, self._scores[template_idx])
        matches = pa.StructArray.from_arrays(fields, fields=list(_MATCH_TYPE))
        return (
            words.counts,
            scores,
            to_list_array(matches, text_idx.searchsorted(range(len(texts) + 1))),
        )

    def _matches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Run each automaton only on the texts that contain all of its mandatory words."""
        hashes, _, word_ids = words.vocabulary()
        symbols = find(self._hashes, hashes)[word_ids]
        is_present = np.zeros((len(self._hashes) + 1, len(words.counts)), bool)
        is_present[symbols, offsets_to_row_indices(words.offsets)] = True
        for template_idx, automaton in enumerate(self._automata):
            for text_idx in np.flatnonzero(is_present[automaton.mandatory].all(axis=0)):
                text_symbols = symbols[
                    words.offsets[text_idx] : words.offsets[text_idx + 1]
                ]
                starts = np.flatnonzero(self._openers[template_idx][text_symbols])
                for first_word, end_word in automaton.matches(
                    text_symbols.tolist(), starts.tolist()
                ):
                    yield text_idx, first_word, template_idx, end_word
