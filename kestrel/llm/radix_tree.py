"""An adaptive radix tree over byte keys, for use inside one task.

A node holds the bytes that all keys below it share (path compression) and
its children by their next byte.  The layout of the children grows with their
number: up to 16 are searched by their labels, up to 48 are found through an
index of 256 bytes, and more have one place for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator

ABSENT = 255


class Node:
    __slots__ = ("path", "labels", "children", "entry", "data")

    def __init__(self, path: bytes, entry: int = -1):
        self.path = path
        self.entry = entry
        self.labels = bytearray()
        self.children: list[Node | None] = []
        self.data = None

    def child(self, label: int) -> Node | None:
        if len(self.labels) <= 16:
            at = self.labels.find(label)
            return self.children[at] if at >= 0 else None
        if len(self.children) < 256:
            at = self.labels[label]
            return self.children[at] if at != ABSENT else None
        return self.children[label]

    def put(self, label: int, node: Node) -> None:
        """Add a child, or replace the one with this label."""
        if len(self.labels) <= 16:
            at = self.labels.find(label)
            if at >= 0:
                self.children[at] = node
                return
            if len(self.labels) < 16:
                self.labels.append(label)
                self.children.append(node)
                return
            index = bytearray([ABSENT]) * 256
            for place, known in enumerate(self.labels):
                index[known] = place
            self.labels = index
        if len(self.children) < 256:
            at = self.labels[label]
            if at != ABSENT:
                self.children[at] = node
                return
            if len(self.children) < 48:
                self.labels[label] = len(self.children)
                self.children.append(node)
                return
            self.children = [self.children[at] if at != ABSENT else None for at in self.labels]
        self.children[label] = node

    def below(self) -> Iterator[Node]:
        return (c for c in self.children if c is not None)


def shared_length(a: bytes, b: bytes) -> int:
    """The number of bytes that ``a`` and ``b`` have in common at the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class RadixTree:
    """Keys of any length, also the empty one; a key may be the start of others."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, entry: int) -> None:
        """Store ``entry`` (0 or more) under ``key``."""
        node, at = self.root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                node.put(key[at], Node(key[at:], entry))
                return
            path = below.path
            if not key.startswith(path, at):
                same = shared_length(path, key[at:at + len(path)])
                middle = Node(path[:same])
                below.path = path[same:]
                middle.put(below.path[0], below)
                node.put(key[at], middle)
                below = middle
            node, at = below, at + len(below.path)
        node.entry = entry

    def from_the_top(self) -> list[tuple[Node, Node | None, int]]:
        """Every node after its parent: (node, parent, key length at its end)."""
        out = [(self.root, None, 0)]
        for node, _, end in out:
            out.extend((c, node, end + len(c.path)) for c in node.below())
        return out
