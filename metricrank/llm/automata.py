"""Compile template markup into word-level finite automata."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

_DEFAULT_VARIABLE_WORDS = 10
_TEMPLATE_TOKEN_PATTERN = re.compile(
    r"<<(?P<tag>.*?)>>|(?P<word>[0-9A-Za-z\x80-\U0010ffff]+)", re.DOTALL
)


@dataclass(frozen=True)
class Template:
    """A text pattern and the ``label`` assigned to documents that match it.

    Matching ignores ASCII case, ASCII punctuation and whitespace. All words are mandatory, except
    between ``<<beginOptional>>`` and ``<<endOptional>>``. Optional regions may be nested and match
    either in full or not at all. ``<<var;name="holder";words=20>>`` matches up to 20 arbitrary words.
    """

    name: str
    label: str
    markup: str

    def words(self) -> set[bytes]:
        """Return the template's literal words, with ASCII letters lowercased."""
        return {
            word.encode().lower()
            for _, word in _TEMPLATE_TOKEN_PATTERN.findall(self.markup)
            if word
        }


class Automaton:
    """A bit-parallel NFA for a template, with the active states stored as an integer bitmask.

    State ``n`` advances on the template's ``n``-th word, or on any word in a variable region.
    Epsilon transitions (skips) lead from the start of an optional region, and from any state in a
    variable region, to the region's end. ``symbols`` maps known words to ids; any other id is
    treated as an unknown word.
    """

    def __init__(self, template: Template, symbols: Mapping[bytes, int]):
        self.template = template
        self.mandatory: list[int] = []
        self._reads: dict[int, int] = {}
        self._reads_anything = 0
        skips: list[tuple[int, int]] = []
        open_regions: list[int] = []
        state = 0
        for tag, word in _TEMPLATE_TOKEN_PATTERN.findall(template.markup):
            if word:
                symbol = symbols[word.encode().lower()]
                self._reads[symbol] = self._reads.get(symbol, 0) | 1 << state
                self.mandatory += [] if open_regions else [symbol]
                state += 1
            elif tag == "beginOptional":
                open_regions.append(state)
            elif tag == "endOptional" and open_regions:
                skips.append((1 << open_regions.pop(), 1 << state))
            elif tag.split(";")[0] == "var":
                limit_match = re.search(r";words=(\d+)", tag)
                end = state + (
                    int(limit_match[1]) if limit_match else _DEFAULT_VARIABLE_WORDS
                )
                region_mask = (1 << end) - (1 << state)
                self._reads_anything |= region_mask
                skips.append((region_mask, 1 << end))
                state = end
            else:
                raise ValueError(f"template {template.name!r}: unexpected <<{tag}>>")
        if open_regions or not self.mandatory:
            raise ValueError(
                f"template {template.name!r} needs closed regions and mandatory words"
            )
        # Skips are ordered by target state, so a single pass computes the epsilon closure.
        self._skips = skips
        self._start = self._follow_skips(1)
        self._accept = 1 << state

    def can_open(self, symbol: int) -> bool:
        """Return whether a match can start with this symbol."""
        return bool(self._read(self._start, symbol))

    def matches(
        self, symbols: Sequence[int], starts: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the leftmost-longest, non-overlapping matches that begin at any of ``starts``."""
        end = 0
        for start in starts:
            if start < end:
                continue
            states, position = self._start, start
            while states and position < len(symbols):
                states = self._read(states, symbols[position])
                position = position + 1
                if states & self._accept:
                    end = position
            if end > start:
                yield start, end

    def _read(self, states: int, symbol: int) -> int:
        next_states = (
            states & (self._reads.get(symbol, 0) | self._reads_anything)
        ) << 1
        return next_states and self._follow_skips(next_states)

    def _follow_skips(self, states: int) -> int:
        for sources, target in self._skips:
            if states & sources:
                states |= target
        return states
