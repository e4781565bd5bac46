"""A compressed radix (Patricia) trie of byte strings that can spill whole subtrees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np

_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "owner", "count")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.count = 0


class RadixTrie:
    """Maps non-empty byte strings to an occurrence count and an owner id.

    ``choose_owner`` selects the owner from two ids. Any id takes precedence over None.
    """

    def __init__(self, choose_owner: Callable[[int, int], int] = min):
        self._prefer = choose_owner
        self._root = _Node(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.held_bytes = 0

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        """Add ``count`` occurrences of ``key``, with ``owner`` as their preferred owner id."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self._subtree_bytes[key[0]] += len(child.label) + _NODE_BYTES
                self.held_bytes += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                child = _split_node(
                    child, _common_prefix_length(child.label, memoryview(key)[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.count += count
        if owner is not None:
            node.owner = (
                owner if node.owner is None else self._prefer(node.owner, owner)
            )

    def spill(self, keep_bytes: int = 0) -> Iterator[tuple[bytes, int | None, int]]:
        """Evict the largest subtrees until at most ``keep_bytes`` remain.

        Yields each evicted entry as ``(key, owner, count)``.
        """
        for first_byte, size in self._subtree_bytes.most_common():
            if self.held_bytes <= keep_bytes:
                return
            self.held_bytes -= size
            del self._subtree_bytes[first_byte]
            stack = [(b"", self._root.children.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.count:
                    yield key, node.owner, node.count
                stack.extend((key, child) for child in node.children.values())


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    n = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, n) != np.frombuffer(right, np.uint8, n)
    return int(mismatches.argmax()) if mismatches.any() else n


def _split_node(node: _Node, prefix_length: int) -> _Node:
    """Move the first ``prefix_length`` bytes of the node's label to a new parent and return it."""
    parent = _Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent
