"""A BM25 inverted index shard, with exact scoring against a block of seed documents.

Each seed is a query made of all its distinct terms. A term's weight in a document, its *impact*, is
rounded up to units of 1/64, so scores are integers and do not depend on how documents are sharded.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from metricrank.llm import varints
from metricrank.llm.arrays import (
    to_binary_array,
    find,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    is_run_start,
)
from metricrank.llm.words import hash_words

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_IMPACT_UNITS = 64
_CHANCE_DEVIATIONS, _CHANCE_RARE_TERMS = 4, 2
# A term in at least 1/N of seeds and documents is cheaper as a dense row than as a posting list.
_DENSE_TERM_DIVISOR = 16
_MAX_DENSE_TERMS = 1024
_SEEDS_AT_ONCE, _PAIRS_AT_ONCE = 256, 2**15
_CHUNK_BYTES = 2**18
_PAIR_BYTES, _SLOT_BITS = 4, 16
_SLOT_MASK = 2**_SLOT_BITS - 1


class CorpusStats(NamedTuple):
    """Corpus-wide document and word counts."""

    n_docs: int
    n_words: int

    def idf(self, doc_freqs: np.ndarray | int) -> np.ndarray:
        """Return the inverse document frequency for ``doc_freqs``. It is always positive."""
        return np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class TermCounts(NamedTuple):
    """Each document's ``n_terms`` distinct term hashes and frequencies, in document order."""

    n_words: np.ndarray
    n_terms: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count the alphanumeric words in each document, with ASCII letters lowercased."""
        words, offsets = hash_words(texts)
        pairs, hashes = pd.factorize(words.view(np.int64))
        pairs |= offsets_to_row_indices(offsets) << 32
        pairs.sort()
        run_starts = np.flatnonzero(is_run_start(pairs))
        frequencies = np.diff(run_starts, append=len(pairs)).astype(np.int32)
        pairs = pairs[run_starts]
        n_terms = np.bincount(pairs >> 32, minlength=len(texts))
        return cls(
            np.diff(offsets), n_terms, hashes[pairs.astype(np.int32)], frequencies
        )


class ImpactLists(NamedTuple):
    """Posting lists for sorted ``terms``. Each 32-bit pair packs an impact (high) and slot (low)."""

    n_texts: int
    highest_score: int
    terms: np.ndarray
    pairs: pa.Array

    @classmethod
    def joined(cls, parts: Sequence[ImpactLists]) -> ImpactLists:
        """Merge into one list per term, numbering slots in part order (at most 65,536 documents)."""
        slot_offsets = lengths_to_offsets([part.n_texts for part in parts]).tolist()
        lists = []
        for part, slot_offset in zip(parts, slot_offsets):
            lists.append(
                to_binary_array(
                    _flatten_pairs(part.pairs) + slot_offset,
                    lengths_to_offsets(part.sizes),
                )
            )
        terms = np.concatenate([part.terms for part in parts])
        order = np.argsort(terms, kind="stable")
        data, offsets = flatten_bytes(pa.concat_arrays(lists).take(order))
        term_starts = np.flatnonzero(is_run_start(terms[order]))
        pairs = to_binary_array(data, offsets[np.append(term_starts, len(order))])
        max_score = max(part.highest_score for part in parts)
        return cls(slot_offsets[-1], max_score, terms[order[term_starts]], pairs)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each posting list."""
        return pc.binary_length(self.pairs).to_numpy() // _PAIR_BYTES

    def split(self, labels: np.ndarray) -> Iterator[tuple[np.ndarray, ImpactLists]]:
        """Split by document label, yielding each label's original slots and reindexed lists."""
        pairs = _flatten_pairs(self.pairs)
        offsets = lengths_to_offsets(self.sizes)
        pair_labels = labels.take(pairs & _SLOT_MASK)
        slot_shifts = np.zeros(self.n_texts, np.int32)
        for label in np.unique(labels):
            slots = np.flatnonzero(labels == label)
            pair_indices = np.flatnonzero(pair_labels == label)
            slot_shifts[slots] = slots - np.arange(len(slots))
            selected_pairs = pairs[pair_indices]
            sizes = np.diff(np.searchsorted(pair_indices, offsets))
            selected_pairs -= slot_shifts.take(selected_pairs & _SLOT_MASK)
            lists = to_binary_array(
                selected_pairs, lengths_to_offsets(sizes[sizes > 0])
            )
            yield slots, ImpactLists(
                len(slots), self.highest_score, self.terms[sizes > 0], lists
            )

    def longest(self, count: int) -> np.ndarray:
        """Return the indices of up to ``count`` longest posting lists, longest first."""
        negated_sizes = -self.sizes
        list_indices = np.argpartition(
            negated_sizes, min(count, len(negated_sizes)) - 1
        )[:count]
        return list_indices[np.argsort(negated_sizes[list_indices])]

    def matrix(self, list_indices: np.ndarray) -> np.ndarray:
        """Build a dense impact row per list (zeros for index -1), in a dtype that sums exactly."""
        exact_dtype = np.float32 if self.highest_score < 2**24 else np.float64
        zeros = np.zeros((len(list_indices), self.n_texts), exact_dtype)
        return self.add_to(
            zeros,
            list_indices[list_indices >= 0],
            lengths_to_offsets(list_indices >= 0),
        )

    def add_to(
        self, matrix: np.ndarray, list_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Add the impacts of the lists ``list_indices[offsets[i]:offsets[i + 1]]`` to each row ``i``."""
        byte_offsets = np.frombuffer(self.pairs.buffers()[1], np.int32)
        bounds = (
            lengths_to_offsets(
                byte_offsets.take(list_indices + 1) - byte_offsets.take(list_indices)
            )[offsets]
            // _PAIR_BYTES
        )
        batch_starts = np.flatnonzero(
            is_run_start(bounds[:-1] // _PAIRS_AT_ONCE)
        ).tolist()
        take_indices = pa.array(list_indices)
        n_pairs = np.diff(bounds)
        cells = matrix.reshape(-1)
        row_starts = np.arange(len(matrix)) * self.n_texts
        for start, end in pairwise([*batch_starts, len(matrix)]):
            batch_pairs = _flatten_pairs(
                pc.array_take(self.pairs, take_indices[offsets[start] : offsets[end]])
            )
            cell_indices = np.repeat(row_starts[start:end], n_pairs[start:end])
            cell_indices += batch_pairs & _SLOT_MASK
            np.add.at(
                cells, cell_indices, (batch_pairs >> _SLOT_BITS).astype(cells.dtype)
            )
        return cells.reshape(matrix.shape)


def _flatten_pairs(pairs: pa.Array) -> np.ndarray:
    """Return the pairs of all posting lists as a flat array. The input must not be sliced."""
    _, offsets, data = pairs.buffers()
    n_bytes = np.frombuffer(offsets, np.int32)[len(pairs)]
    return np.frombuffer(data, np.int32, n_bytes // _PAIR_BYTES)


class Postings(NamedTuple):
    """Posting lists for sorted ``terms``, each with ``sizes`` document ``slots`` and frequencies."""

    n_words: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, term_counts: Sequence[TermCounts]) -> Postings:
        """Build an inverted index from the term counts of at most 65,536 documents."""
        n_words, n_terms, terms, frequencies = map(np.concatenate, zip(*term_counts))
        term_order = np.argsort(terms)
        terms = terms[term_order]
        term_starts = np.flatnonzero(is_run_start(terms))
        slots = np.repeat(np.arange(len(n_terms), dtype=np.uint16), n_terms)
        sizes = np.diff(term_starts, append=len(terms))
        return cls(
            n_words,
            terms[term_starts],
            sizes,
            slots[term_order],
            frequencies[term_order],
        )

    def only(self, slots: np.ndarray) -> Postings:
        """Filter to the given document slots, reindexed in that order. All terms are retained."""
        slot_mapping = np.full(len(self.n_words), -1, np.int32)
        slot_mapping[slots] = np.arange(len(slots))
        new_slots = slot_mapping.take(self.slots)
        selected = np.flatnonzero(new_slots >= 0)
        sizes = np.diff(np.searchsorted(selected, lengths_to_offsets(self.sizes)))
        return Postings(
            self.n_words[slots],
            self.terms,
            sizes,
            new_slots[selected],
            self.frequencies[selected],
        )

    def impacts(self, doc_freqs: np.ndarray, corpus: CorpusStats) -> ImpactLists:
        """Compute BM25 impact lists for terms whose corpus-wide document frequency is above 1."""
        relative_length = self.n_words * (corpus.n_docs / max(corpus.n_words, 1))
        weights = np.repeat(
            _IMPACT_UNITS * (_K1 + 1) * corpus.idf(doc_freqs), self.sizes
        )
        weights *= self.frequencies
        weights /= (_K1 * (1 - _B + _B * relative_length)).take(
            self.slots
        ) + self.frequencies
        max_score = np.bincount(self.slots, np.ceil(weights, out=weights)).max(
            initial=0
        )
        pairs = weights.astype(np.int32) << _SLOT_BITS | self.slots
        is_shared = (self.sizes > 0) & (doc_freqs > 1)
        lists = to_binary_array(pairs, lengths_to_offsets(self.sizes)).filter(is_shared)
        return ImpactLists(
            len(self.n_words), int(max_score), self.terms[is_shared], lists
        )

    def questions(
        self, doc_freqs: np.ndarray, corpus: CorpusStats
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each document's query terms (those also found elsewhere) and its *chance score*.

        The chance score is an approximate upper bound on an unrelated document's score: four
        standard deviations above the mean, assuming independent terms, plus twice the maximum IDF.
        """
        term_indices = offsets_to_row_indices(lengths_to_offsets(self.sizes))
        is_shared = doc_freqs[term_indices] > 1
        term_indices = term_indices[is_shared]
        slots = self.slots[is_shared]
        n_texts = len(self.n_words)
        idf = corpus.idf(doc_freqs[term_indices])
        term_prob = doc_freqs[term_indices] / corpus.n_docs
        mean = np.bincount(slots, idf * term_prob, n_texts)
        stddev = np.sqrt(
            np.bincount(slots, idf**2 * term_prob * (1 - term_prob), n_texts)
        )
        chance_scores = (
            mean + _CHANCE_DEVIATIONS * stddev + _CHANCE_RARE_TERMS * corpus.idf(1)
        )
        terms_by_doc = self.terms[term_indices[np.argsort(slots, kind="stable")]]
        terms = to_binary_array(
            terms_by_doc, lengths_to_offsets(np.bincount(slots, minlength=n_texts))
        )
        return terms, np.ceil(_IMPACT_UNITS * chance_scores).astype(np.int64)


class SeedQueries(NamedTuple):
    """A block of seed queries, each with ``sizes`` indices (``numbers``) into sorted ``terms``."""

    keys: np.ndarray
    chance_scores: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, terms: pa.Array, chance_scores: np.ndarray
    ) -> SeedQueries:
        """Dictionary-encode the output of ``Postings.questions`` with a shared vocabulary."""
        data, offsets = flatten_bytes(terms)
        term_indices, hashes = pd.factorize(data.view(np.int64), sort=True)
        return cls(
            keys,
            chance_scores,
            hashes,
            np.diff(offsets) // hashes.itemsize,
            term_indices,
        )

    def by_overlap(self, terms: np.ndarray) -> SeedQueries:
        """Sort the seeds by how many of ``terms`` they contain, in descending order."""
        term_mask = np.zeros(len(self.terms) + 1, bool)
        term_mask[find(self.terms, terms)] = True
        offsets = lengths_to_offsets(self.sizes)
        overlaps = np.diff(
            np.searchsorted(np.flatnonzero(term_mask.take(self.numbers)), offsets)
        )
        order = np.argsort(-overlaps)
        index_bytes = flatten_bytes(to_binary_array(self.numbers, offsets).take(order))[
            0
        ]
        return self._replace(
            keys=self.keys[order],
            chance_scores=self.chance_scores[order],
            sizes=self.sizes[order],
            numbers=index_bytes.view(self.numbers.dtype),
        )

    def packed(self) -> SeedQueries:
        """Delta-encode ``terms`` and ``numbers`` as varints for transfer, with ``sizes`` in bytes."""
        terms, _ = flatten_bytes(
            varints.pack_sorted(self.terms, lengths_to_offsets([len(self.terms)]))
        )
        index_bytes, offsets = flatten_bytes(
            varints.pack_sorted(self.numbers, lengths_to_offsets(self.sizes))
        )
        return self._replace(terms=terms, sizes=np.diff(offsets), numbers=index_bytes)

    def unpacked(self) -> SeedQueries:
        """Decode the output of ``packed``. Terms must be non-negative."""
        terms, _ = varints.unpack_sorted(
            to_binary_array(self.terms, lengths_to_offsets([len(self.terms)]))
        )
        term_indices, offsets = varints.unpack_sorted(
            to_binary_array(self.numbers, lengths_to_offsets(self.sizes))
        )
        return self._replace(terms=terms, sizes=np.diff(offsets), numbers=term_indices)


def serialize_arrays(arrays: Postings | SeedQueries) -> pa.Array:
    """Serialize to one row of byte chunks, downcasting all but ``terms`` to the smallest dtype."""
    stream = io.BytesIO()
    for name, values in arrays._asdict().items():
        dtype = (
            values.dtype
            if name == "terms"
            else np.min_scalar_type(values.max(initial=0))
        )
        np.save(stream, values.astype(dtype, copy=False))
    stream.seek(0)
    return pa.array([list(iter(lambda: stream.read(_CHUNK_BYTES), b""))])


def deserialize_arrays(
    tuple_type: type[Postings | SeedQueries], stream: io.BytesIO
) -> Postings | SeedQueries:
    """Deserialize the arrays from ``stream``, then close it to free its buffer."""
    with stream:
        return tuple_type(*(np.load(stream) for _ in tuple_type._fields))


def iter_scores(shard: ImpactLists, seeds: SeedQueries) -> Iterator[np.ndarray]:
    """Yield a score matrix for each batch of seeds, with a row per seed and a column per document.

    Each batch scores the most frequent terms by dense matrix multiplication where that is cheaper,
    and the rest from posting lists. This is fastest when similar seeds are adjacent.
    """
    frequent_lists = shard.longest(_MAX_DENSE_TERMS)
    dense = shard.matrix(frequent_lists)
    doc_freqs = shard.sizes[frequent_lists]
    list_to_rank = np.full(len(shard.terms) + 1, len(dense), np.int16)
    list_to_rank[frequent_lists] = np.arange(len(dense))
    term_to_list = find(shard.terms, seeds.terms)
    term_to_rank = list_to_rank[term_to_list]
    offsets = lengths_to_offsets(seeds.sizes)
    for start in range(0, len(seeds.keys), _SEEDS_AT_ONCE):
        bounds = offsets[start : start + _SEEDS_AT_ONCE + 1]
        term_indices = seeds.numbers[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        list_indices = term_to_list.take(term_indices)
        ranks = term_to_rank.take(term_indices)
        n_seeds = len(bounds) - 1
        query_freqs = np.bincount(ranks, minlength=len(dense) + 1)[:-1]
        savings = (
            _DENSE_TERM_DIVISOR**2 * query_freqs * doc_freqs - n_seeds * shard.n_texts
        )
        n_dense = int(lengths_to_offsets(savings).argmax())
        is_dense = ranks < n_dense
        dense_entries = np.flatnonzero(is_dense)
        sparse_entries = np.flatnonzero((list_indices >= 0) & ~is_dense)
        query_matrix = np.zeros((n_seeds, n_dense), dense.dtype)
        query_matrix[
            offsets_to_row_indices(np.searchsorted(dense_entries, bounds)),
            ranks[dense_entries],
        ] = 1
        yield shard.add_to(
            query_matrix @ dense[:n_dense],
            list_indices[sparse_entries],
            np.searchsorted(sparse_entries, bounds),
        )


class BestSeedTracker:
    """Track the best-matching seed for each document in a shard across blocks of seeds.

    Match strength is the score divided by the seed's chance score. This preserves each seed's own
    ranking and stops long seeds from winning every document. Ties go to the smallest XOR of the
    seed and document keys, which spreads documents across identical seeds. The result does not
    depend on block order.
    """

    def __init__(self, shard: ImpactLists, keys: np.ndarray):
        self._shard, self._keys = shard, keys
        self._common_terms = shard.terms[shard.longest(_MAX_DENSE_TERMS)]
        self._strength = np.full(len(keys), -1, np.float32)
        self._tie, self._score = np.zeros((2, len(keys)), np.int64)

    def hear(self, seeds: SeedQueries) -> None:
        """Score a block of seeds against every document and update the best matches."""
        start = 0
        seeds = seeds.by_overlap(self._common_terms)
        for scores in iter_scores(self._shard, seeds):
            batch_slice = slice(start, start + len(scores))
            start = start + len(scores)
            chance_scores = seeds.chance_scores[batch_slice, None].astype(np.float32)
            upper_bounds = (scores.max(axis=0) / chance_scores.min()).astype(np.float32)
            slots = np.flatnonzero(upper_bounds >= self._strength)
            strengths = (scores.take(slots, axis=1) / chance_scores).astype(
                np.float32, copy=False
            )
            max_strength = strengths.max(axis=0)
            is_candidate = max_strength >= self._strength[slots]
            slots = slots[is_candidate]
            strengths = strengths[:, is_candidate]
            max_strength = max_strength[is_candidate]
            tiebreakers = (
                seeds.keys[batch_slice, None].astype(np.int64) ^ self._keys[slots]
            )
            tiebreakers[strengths < max_strength] = np.iinfo(np.int64).max
            best_rows = tiebreakers.argmin(axis=0)
            min_tiebreaker = tiebreakers.min(axis=0)
            is_better = (max_strength > self._strength[slots]) | (
                min_tiebreaker < self._tie[slots]
            )
            slots = slots[is_better]
            self._strength[slots], self._tie[slots] = (
                max_strength[is_better],
                min_tiebreaker[is_better],
            )
            self._score[slots] = scores[best_rows[is_better], slots]

    def winners(self) -> dict[str, np.ndarray]:
        """Return each matched document's ``key``, best ``seed``, ``score`` and ``strength``."""
        has_match = self._strength >= 0
        return {
            "key": self._keys[has_match],
            "seed": (self._tie ^ self._keys)[has_match],
            "score": self._score[has_match],
            "strength": self._strength[has_match],
        }
