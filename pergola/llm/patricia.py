"""A compressed radix trie over byte strings that can spill whole subtrees to its caller."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Approximate memory overhead of a node and its entry, excluding the label bytes.
_NODE_BYTES = 500


class TrieEntry(NamedTuple):
    """A group of ``n_rows`` equal strings, with their ``smallest_id`` and a reference (``ticket``) to that id's row."""

    smallest_id: int | float
    ticket: int
    n_rows: int


class Terminal:
    """All entries inserted for one key. ``owner`` is the entry with the smallest id."""

    def __init__(self, entry: TrieEntry):
        self.owner = entry
        self.entries = [entry]
        self.n_rows = entry.n_rows

    def add(self, entry: TrieEntry) -> None:
        self.owner = min(self.owner, entry)
        self.entries.append(entry)
        self.n_rows += entry.n_rows


class _Node:
    """A trie node. ``children`` is keyed by the first byte of each child's label; None marks a spilled subtree."""

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node | None] = {}
        self.terminal: Terminal | None = None
        self.n_bytes = self.n_strings = 0


class PatriciaTrie:
    """Groups equal keys in one terminal node. Keys are compared byte for byte, never by hash."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def n_bytes(self) -> int:
        return self._root.n_bytes

    def insert(self, key: bytes, entry: TrieEntry) -> Terminal | None:
        """Add an entry and return its terminal, or None if the key belongs to a spilled subtree."""
        node = self._root
        depth = 0
        path = [self._root]
        new_bytes = _NODE_BYTES
        while depth < len(key):
            if key[depth] not in node.children:
                node.children[key[depth]] = _Node(key[depth:])
                new_bytes += len(key) - depth
            child = node.children[key[depth]]
            if child is None:
                return None
            if not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split_node(
                    child, _common_prefix_length(child.label, key, depth)
                )
            node, depth = child, depth + len(child.label)
            path.append(node)

        is_new = node.terminal is None
        if is_new:
            node.terminal = Terminal(entry)
        else:
            node.terminal.add(entry)
        for ancestor in path:
            ancestor.n_bytes += new_bytes
            ancestor.n_strings += is_new
        return node.terminal

    def items(self) -> Iterator[tuple[bytes, Terminal]]:
        return _iter_terminals(self._root, b"")

    def spill(self) -> Iterator[tuple[bytes, Terminal]]:
        """Evict a large subtree with at most half the keys and return its items. The last key is never evicted."""
        path = [self._root]
        while 2 * path[-1].n_strings > self._root.n_strings:
            candidates = [
                child
                for child in path[-1].children.values()
                if child and child.n_strings
            ]
            if not candidates:
                return iter(())
            path.append(max(candidates, key=lambda child: child.n_bytes))
        if len(path) == 1:
            return iter(())
        subtree = path.pop()
        path[-1].children[subtree.label[0]] = None
        for ancestor in path:
            ancestor.n_bytes -= subtree.n_bytes
            ancestor.n_strings -= subtree.n_strings
        return _iter_terminals(subtree, b"".join(ancestor.label for ancestor in path))


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    length = min(len(label), len(key) - depth)
    diff_bits = int.from_bytes(label[:length]) ^ int.from_bytes(
        key[depth : depth + length]
    )
    return length - (diff_bits.bit_length() + 7) // 8


def _split_node(node: _Node, length: int) -> _Node:
    """Move the first ``length`` bytes of the node's label into a new parent, and return that parent."""
    parent = _Node(node.label[:length])
    parent.n_bytes, parent.n_strings = node.n_bytes, node.n_strings
    node.label, node.n_bytes = node.label[length:], node.n_bytes - length
    parent.children[node.label[0]] = node
    return parent


def _iter_terminals(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.terminal:
            yield key, node.terminal
        stack.extend((child, key) for child in node.children.values() if child)
