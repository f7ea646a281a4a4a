"""Words, shingles and their 64-bit hashes, computed with numpy one text at a time.

Words are maximal runs of bytes other than ASCII white space (space and
0x09-0x0D), so they are found in the UTF-8 bytes without decoding. Hashes
depend on the bytes alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

# Segments longer than this are hashed one by one.
LONG_SEGMENT = 128
# Texts are worked on in groups of about this many bytes, which keeps scratch arrays in the CPU's cache.
CHUNK_BYTES = 1 << 18

_FACTORS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def segment_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each non-empty byte range [start, end) of ``text``; equal bytes give equal hashes."""
    eights = np.ndarray(len(text) + 1, dtype="<u8", buffer=text + bytes(8), strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) ^ (eights[starts] & _KEEP_BYTES[np.minimum(left, 8)]))
    more = np.flatnonzero(left > 8)
    at, left = starts[more], left[more]
    for i in more[left > LONG_SEGMENT]:
        out[i] = xxhash.xxh3_64_intdigest(text[starts[i] : ends[i]])
    keep = left <= LONG_SEGMENT
    while len(more := more[keep]):
        at, left = at[keep] + 8, left[keep] - 8
        out[more] = mix(out[more] * _FACTORS[0] + (eights[at] & _KEEP_BYTES[np.minimum(left, 8)]))
        keep = left > 8
    return out


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_and(data != 32, (data - np.uint8(9)) > 4, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Texts in order, in lists of about ``CHUNK_BYTES`` (one longer text alone); null counts as empty."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin (with the end as last entry).

    ``lower`` folds A-Z first.
    """
    joined = b"\n".join(texts)
    if lower:
        joined = joined.lower()
    starts, ends = word_bounds(joined)
    firsts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=firsts[1:])
    return segment_hashes(joined, starts, ends), np.searchsorted(starts, firsts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, repeats included.

    A shorter, non-empty sequence counts as a single shingle; no words give none.
    """
    count = min(size, len(words))
    if not count:
        return words
    out = words[: len(words) - count + 1] * _FACTORS[0]
    for i in range(1, count):
        out += words[i : len(words) - count + 1 + i] * _FACTORS[i]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.flatnonzero(np.diff(values, prepend=~values[:1]))] if len(values) else values


def shingle_lists(texts: list[bytes], size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Per text, the hashes of its shingles in text order, repeats included."""
    words, firsts = word_hashes(texts, lower)
    hashes = shingle_hashes(words, size)
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        yield hashes[start : end - size + 1] if end - start >= size else shingle_hashes(words[start:end], size)


def shingle_sets(texts: Iterable[bytes | None], size: int) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingle hashes with A-Z folded; null and blank texts have none."""
    for chunk in chunks(texts):
        for hashes in shingle_lists(chunk, size):
            yield distinct(hashes)
