"""Encode a column of texts as token IDs using a ``tokenizers`` file."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from metricrank.llm.arrays import find, lengths_to_offsets, concat_ranges, slice_batches
from metricrank.llm.words import WHITE_SPACE, Words, split_words

# Pipeline config, as stored in a tokenizer file, for a tokenizer that lowercases, drops whitespace
# and encodes runs of letters, single digits and runs of other symbols independently of each other.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_BRACKETED_TOKEN_PATTERN = re.compile(r"<\S*>")
_WORD_DELIMITER = "\N{BROKEN BAR}"
_WORDS_PER_CALL = 128
_CACHED_WORDS = 1_500_000
# The lowercase letters of ASCII and Latin-1.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD_PATTERN = re.compile(f"[{_PLAIN_LETTERS}]+")


class TextEncoder:
    """Encodes texts without special tokens, exactly matching the tokenizer's per-text output.

    If the tokenizer's pipeline is known to process words independently, each distinct word is
    encoded once and cached, which is many times faster. That pipeline is also case-insensitive and
    splits letters from punctuation, so "Word," is cached as "word" and ",", which cuts the words to
    encode by a third. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = _ids(self._tokenizer, _WORD_DELIMITER)
        self._forget()
        self._plain = PlainWordEncoder.of(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token IDs of all texts, and each text's offset."""
        encode_fn = self._encode_by_word if self._plain else self._encode_whole
        encoded_batches = [
            encode_fn(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        ids, lengths = (np.concatenate(arrays) for arrays in zip(*encoded_batches))
        return ids, lengths_to_offsets(lengths)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return _encode_each(
            self._tokenizer, (text.decode(errors="replace") for text in raw_texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > _CACHED_WORDS:
            self._forget()
        words = _split_case_and_punctuation(
            split_words(texts, WHITE_SPACE, fold_case=False)
        )
        hashes, word_indices, vocab_indices = words.vocabulary()
        order = np.argsort(hashes)
        entries = np.empty_like(order)
        entries[order] = self._entries[find(self._hashes, hashes[order])]
        cache_misses = order[entries[order] < 0]
        entries[cache_misses] = self._remember(
            words, hashes[cache_misses], word_indices[cache_misses]
        )
        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts)[vocab_indices]
        ids = self._cached_ids[concat_ranges(starts[vocab_indices], lengths)]
        return ids, np.diff(lengths_to_offsets(lengths)[words.offsets])

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        # Cache entry index for each sorted hash, plus a trailing -1 sentinel for cache misses.
        self._entries = np.array([-1], np.int32)
        self._offsets = np.zeros(1, np.int64)
        self._cached_ids = np.zeros(0, np.uint32)

    def _remember(
        self, words: Words, hashes: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        sizes = words.ends[word_indices] - words.starts[word_indices] + 1
        word_bytes = words.data[concat_ranges(words.starts[word_indices], sizes)]
        word_bytes[np.cumsum(sizes) - 1] = ord(" ")
        ids, lengths = self._encode_words(
            word_bytes.tobytes().decode(errors="replace").split(" ")[:-1]
        )
        entries = len(self._hashes) + np.arange(len(hashes))
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._entries = np.insert(self._entries, insert_positions, entries)
        self._offsets = np.append(self._offsets, self._offsets[-1] + np.cumsum(lengths))
        self._cached_ids = np.append(self._cached_ids, ids)
        return entries

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD_PATTERN.fullmatch, words)), bool, len(words)
        )
        encoded_other = self._encode_marked(list(compress(words, ~is_plain)))
        encoded_plain = self._plain.encode(list(compress(words, is_plain)))
        ids, lengths = (
            np.concatenate(arrays) for arrays in zip(encoded_other, encoded_plain)
        )
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[inverse_order], lengths[inverse_order]
                )
            ],
            lengths[inverse_order],
        )

    def _encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, appending a delimiter to each to recover word boundaries."""
        ids, _ = _encode_each(
            self._tokenizer, _batch_words(words, f" {_WORD_DELIMITER} ")
        )
        ends = np.flatnonzero(ids == self._mark[-1]) + 1
        if len(ends) != len(words):
            return _encode_each(self._tokenizer, words)
        lengths = np.diff(ends, prepend=0) - len(self._mark)
        return ids[concat_ranges(ends - len(self._mark) - lengths, lengths)], lengths


class PlainWordEncoder:
    """Fast path that encodes words of lowercase letters using only the tokenizer's model.

    For these words, normalization and pre-tokenization amount to a per-character mapping, yet take
    longer than the model itself. Word boundaries are recovered from the model's end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        self._spellings = {ord(" "): " "}
        for letter in _PLAIN_LETTERS:
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(letter)
            self._spellings[ord(letter)] = "".join(piece for piece, _ in pieces)
        vocabulary = self._model.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PlainWordEncoder | None:
        """Return an encoder, or None if the tokenizer config could merge words or drop a letter."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        suffix = config["model"].get("end_of_word_suffix")
        is_wordwise = (
            all(config[step] == expected for step, expected in _WORDWISE_STEPS.items())
            and all(map(_is_standalone_token, config["added_tokens"]))
            and suffix
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(
                {char, char + suffix} <= model["vocab"].keys()
                for char in ByteLevel.alphabet()
            )
        )
        return cls(tokenizer) if is_wordwise else None

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words, and each word's token count."""
        byte_level_texts = (
            batch.translate(self._spellings) for batch in _batch_words(words, " ")
        )
        ids, _ = _encode_each(self._model, byte_level_texts)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _is_standalone_token(added: dict) -> bool:
    """Return whether an added token is matched literally and cannot span multiple words."""
    is_literal = not (added["normalized"] or added["single_word"])
    return is_literal and bool(_BRACKETED_TOKEN_PATTERN.fullmatch(added["content"]))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_each(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [_ids(tokenizer, text) for text in texts]
    lengths = np.fromiter(map(len, ids), np.int64)
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths


def _batch_words(words: list[str], delimiter: str) -> Iterator[str]:
    """Yield strings of up to ``_WORDS_PER_CALL`` words, with ``delimiter`` after each word."""
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield delimiter.join(words[start : start + _WORDS_PER_CALL]) + delimiter


def _split_case_and_punctuation(words: Words) -> Words:
    """Lowercase a leading capital and split off a trailing period or comma, if adjacent to a-z."""

    def in_char_range(positions: np.ndarray, low: str, high: str) -> np.ndarray:
        return words.data[positions] - ord(low) <= ord(high) - ord(low)

    capital_positions = words.starts[in_char_range(words.starts, "A", "Z")]
    data = words.data.copy()
    data[capital_positions[in_char_range(capital_positions + 1, "a", "z")]] += ord(
        "a"
    ) - ord("A")
    last_bytes = data[words.ends - 1]
    punctuated_indices = np.flatnonzero(
        (last_bytes == ord(".")) | (last_bytes == ord(","))
    )
    punctuated_indices = punctuated_indices[
        in_char_range(words.ends[punctuated_indices] - 2, "a", "z")
    ]
    split_positions = words.ends[punctuated_indices] - 1
    return replace(
        words,
        data=data,
        starts=np.insert(words.starts, punctuated_indices + 1, split_positions),
        ends=np.insert(words.ends, punctuated_indices, split_positions),
        offsets=words.offsets + np.searchsorted(punctuated_indices, words.offsets),
    )
