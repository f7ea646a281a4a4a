"""Canonical length-limited Huffman codes for token ids, packed and unpacked with numpy.

Bits are packed from the lowest bit of each byte up. Every ``CHECKPOINT``
symbols the bit offset is noted, so that decoding runs on all stretches between
checkpoints at once, one table look-up per symbol.
"""

from __future__ import annotations

import numpy as np

LONGEST_CODE = 16
CHECKPOINT = 512


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per symbol minimising the total for these counts (0 for absent symbols), by package-merge.

    Codes have at most ``LONGEST_CODE`` bits, or one more than the number of symbols needs.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    limit = max(LONGEST_CODE, int(len(used) - 1).bit_length() + 1)
    levels = []
    packages = np.empty(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        leaves = int(single[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class HuffmanCode:
    """Packs and unpacks symbols with the canonical code of the given code lengths."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.bits = int(lengths.max(initial=1))
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.symbols = np.zeros(1 << self.bits, dtype=np.uint32)
        self.steps = np.ones(1 << self.bits, dtype=np.int64)
        # Canonical codes count upwards; each one's lowest-first form is its reversal.
        spans = np.int64(1) << (self.bits - self.lengths[order])
        firsts = np.cumsum(spans) - spans
        reverse = self._reversed(np.arange(1 << self.bits))
        self.codes[order] = reverse[firsts].astype(np.uint64)
        owner = np.repeat(order, spans)
        self.symbols[reverse[: len(owner)]] = owner
        self.steps[reverse[: len(owner)]] = self.lengths[owner]

    def _reversed(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros_like(values)
        for _ in range(self.bits):
            out = (out << 1) | (values & 1)
            values = values >> 1
        return out

    def pack(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed bits and the bit offset of every ``CHECKPOINT``-th symbol."""
        if not len(symbols):
            return b"", np.empty(0, dtype=np.int64)
        ends = np.cumsum(self.lengths[symbols])
        starts = ends - self.lengths[symbols]
        codes = self.codes[symbols]
        word, shift = starts >> 6, (starts & 63).astype(np.uint64)
        out = np.zeros(int(ends[-1] >> 6) + 2, dtype=np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(codes << shift, first)
        over = np.flatnonzero(((ends - 1) >> 6) > word)
        out[word[over] + 1] |= codes[over] >> (np.uint64(64) - shift[over])
        return out.tobytes()[: int(ends[-1] + 7) >> 3], starts[::CHECKPOINT]

    def unpack(self, packed: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` symbols that were packed."""
        out = np.zeros((CHECKPOINT, len(checkpoints)), dtype=np.uint32)
        if not count:
            return out.ravel()
        windows = np.ndarray(len(packed) + 1, dtype="<u8", buffer=packed + bytes(8), strides=(1,))
        at, last = checkpoints.astype(np.int64), len(packed)
        mask = np.uint64((1 << self.bits) - 1)
        for i in range(min(CHECKPOINT, count)):
            window = (windows[np.minimum(at >> 3, last)] >> (at & 7).astype(np.uint64)) & mask
            out[i] = self.symbols[window]
            at = at + self.steps[window]
        return out.T.ravel()[:count]
