"""Adaptive radix trees over byte strings.

A node holds the bytes that all of its keys share after its parent (path compression), and
finds a child by its first byte in the smallest layout that has room: up to 16 children in
a sorted list, up to 48 behind a table of 256 slots, more in a row of 256 places.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator


class Few:
    """Up to 16 children, sorted by byte.  Like the wider layouts, refuses a child that it has no room for."""

    __slots__ = ("keys", "nodes")

    def __init__(self) -> None:
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> bool:
        at = self.keys.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.keys) == 16:
            return False
        else:
            at = bisect(self.keys, byte)
            self.keys.insert(at, byte)
            self.nodes.insert(at, node)
        return True

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)

    def __len__(self) -> int:
        return len(self.nodes)


class Some:
    """Up to 48 children in the order they came, and for every byte the place of its child, or 0."""

    __slots__ = ("slots", "nodes")

    def __init__(self) -> None:
        self.slots, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.slots[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: Node) -> bool:
        at = self.slots[byte]
        if at:
            self.nodes[at - 1] = node
        elif len(self.nodes) == 48:
            return False
        else:
            self.nodes.append(node)
            self.slots[byte] = len(self.nodes)
        return True

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[at - 1] for at in self.slots if at)

    def __len__(self) -> int:
        return len(self.nodes)


class Every:
    """A place for the child of every byte."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> bool:
        self.nodes[byte] = node
        return True

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)

    def __len__(self) -> int:
        return 256 - self.nodes.count(None)


WIDER = {Few: Some, Some: Every}


class Node:
    """``label`` leads here from the parent; ``value`` belongs to the key that ends here, if one does."""

    __slots__ = ("label", "value", "children")

    def __init__(self, label: bytes = b"", value: object = None) -> None:
        self.label, self.value = label, value
        self.children: Few | Some | Every | tuple = ()

    def put(self, child: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        if self.children == ():
            self.children = Few()
        if not self.children.put(child.label[0], child):
            wider = WIDER[type(self.children)]()
            for node in [*self.children, child]:
                wider.put(node.label[0], node)
            self.children = wider

    def insert(self, key: bytes, value: object) -> None:
        """Give ``key`` a value; called on the root."""
        node, at = self, 0
        while at < len(key):
            child = node.children.get(key[at]) if node.children != () else None
            if child is None:
                node.put(Node(key[at:], value))
                return
            if not key.startswith(child.label, at):
                same = shared_length(child.label, key[at : at + len(child.label)])
                stem = Node(child.label[:same])
                child.label = child.label[same:]
                stem.put(child)
                node.put(stem)
                child = stem
            node, at = child, at + len(child.label)
        node.value = value


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
