"""Finding sets of a group whose Jaccard similarity can reach a limit, with a signature tree.

A leaf holds one set's token bitmap and size, an inner node the union of its
children's bitmaps and their range of sizes. Two nodes are compared only where
the overlap that bitmaps and sizes still allow could reach the limit, and not
where everything below both is already connected. What remains is counted
exactly, so the groups are those of a comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FAN_OUT = 4


def bitmap(values: np.ndarray) -> bytes:
    """Which remainders occur among the values, modulo a power of two of at least their number."""
    width = max(64, 1 << (len(values) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[values & np.uint64(width - 1)] = True
    return np.packbits(bits).tobytes()


def _folded(data: bytes, width: int) -> int:
    """The bitmap as a number, reduced to a smaller width in bytes."""
    parts = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return int.from_bytes(np.bitwise_or.reduce(parts, axis=0).tobytes())


@dataclass
class _Node:
    """``fewest`` is the smallest number of bits that any set below has; ``joined`` a leaf if all below are connected."""

    bits: int
    fewest: int
    smallest: int
    largest: int
    below: list[_Node]
    leaf: int
    joined: bool


class SignatureTree:
    """Tree over sets given by size and bitmap; ``similar`` decides on pairs that these do not rule out."""

    def __init__(self, sizes: list[int], bitmaps: list[bytes], percent: int,
                 similar: Callable[[int, int], bool] = lambda a, b: True) -> None:
        self.percent, self.similar = percent, similar
        self.parent = list(range(len(sizes)))
        width = min(map(len, bitmaps))
        nodes = []
        # Sets with the same first bits are probably alike; side by side they keep unions small.
        for i in sorted(range(len(sizes)), key=bitmaps.__getitem__):
            bits = _folded(bitmaps[i], width)
            nodes.append(_Node(bits, bits.bit_count(), sizes[i], sizes[i], [], i, True))
        while len(nodes) > 1:
            nodes = [self._above(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        self.root = nodes[0]

    @staticmethod
    def _above(nodes: list[_Node]) -> _Node:
        bits = 0
        for node in nodes:
            bits |= node.bits
        return _Node(bits, min(n.fewest for n in nodes), min(n.smallest for n in nodes),
                     max(n.largest for n in nodes), nodes, nodes[0].leaf, False)

    def _find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _hopeless(self, a: _Node, b: _Node) -> bool:
        """Whether no set below ``a`` can be similar to one below ``b``."""
        if 100 * a.largest < self.percent * b.smallest or 100 * b.largest < self.percent * a.smallest:
            return True
        common = (a.bits & b.bits).bit_count()
        most = min(n.largest - max(0, n.fewest - common) for n in (a, b))
        return (100 + self.percent) * most < self.percent * (a.smallest + b.smallest)

    def _cross(self, a: _Node, b: _Node) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if a.joined and b.joined and self._find(a.leaf) == self._find(b.leaf) or self._hopeless(a, b):
                continue
            if not a.below and not b.below:
                if self.similar(a.leaf, b.leaf):
                    first, second = sorted((self._find(a.leaf), self._find(b.leaf)))
                    self.parent[second] = first
            elif len(a.below) >= len(b.below):
                todo += [(child, b) for child in a.below]
            else:
                todo += [(a, child) for child in b.below]

    def _within(self, node: _Node) -> None:
        for i, child in enumerate(node.below):
            if child.below:
                self._within(child)
            for other in node.below[:i]:
                self._cross(other, child)
        node.joined = all(c.joined and self._find(c.leaf) == self._find(node.leaf) for c in node.below)

    def groups(self) -> list[int]:
        """For each set, the first set that it is connected to, itself included."""
        if self.root.below:
            self._within(self.root)
        return [self._find(i) for i in range(len(self.parent))]
