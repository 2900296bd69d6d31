"""An adaptive radix tree over byte strings.

Each node holds the bytes that all keys below it share, so a chain without
branches is one node.  Its children are kept in one of three layouts that grow
with their number: up to 16 next to each other, up to 48 behind an index of 256
bytes, and above that 256 slots, one for each next byte.
"""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """``prefix`` starts with the byte that leads here; ``end`` is the value of the key that ends here, ``some`` that of any key below."""

    __slots__ = ("prefix", "end", "some", "index", "slots")

    def __init__(self, prefix: bytes, some: int):
        self.prefix, self.some, self.end = prefix, some, None
        self.index, self.slots = bytearray(), []

    def place(self, byte: int) -> int:
        """The slot of the child for ``byte``, or -1."""
        if len(self.index) < 17:  # next to each other: the index lists their bytes
            return self.index.find(byte)
        if len(self.slots) < 49:  # an index of all bytes; 255 for none
            at = self.index[byte]
            return -1 if at == 255 else at
        return byte if self.slots[byte] else -1

    def add(self, byte: int, child: Node) -> None:
        if len(self.slots) < 16:
            self.index.append(byte)
            self.slots.append(child)
        elif len(self.slots) < 48:
            if len(self.slots) == 16:
                index = bytearray(b"\xff") * 256
                for at, known in enumerate(self.index):
                    index[known] = at
                self.index = index
            self.index[byte] = len(self.slots)
            self.slots.append(child)
        else:
            if len(self.slots) == 48:
                slots = [None] * 256
                for known, at in enumerate(self.index):
                    if at != 255:
                        slots[known] = self.slots[at]
                self.slots = slots
            self.slots[byte] = child

    def children(self) -> Iterator[Node]:
        return filter(None, self.slots)


def insert(root: Node, key: bytes, value: int) -> None:
    """Add ``key``; a key that is there already takes the new value."""
    node, at = root, 0
    while at < len(key):
        place = node.place(key[at])
        if place < 0:
            leaf = Node(key[at:], value)
            leaf.end = value
            node.add(key[at], leaf)
            return
        child = node.slots[place]
        prefix = child.prefix
        if not key.startswith(prefix, at):
            shared = 1
            while at + shared < len(key) and key[at + shared] == prefix[shared]:
                shared += 1
            above = Node(prefix[:shared], child.some)
            child.prefix = prefix[shared:]
            above.add(child.prefix[0], child)
            node.slots[place] = child = above
        node, at = child, at + len(child.prefix)
    node.end = value
