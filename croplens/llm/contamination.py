"""Finding test items inside a corpus.

A test item is short and may stand anywhere in a long document, so whole-text
similarity says nothing. Items are therefore grouped by size, and for each size
group documents are cut into overlapping windows of matching length. Item and
window share a MinHash value with a probability that depends on their overlap
alone, which finds candidates; each is then checked by counting the item's
shingles in the whole document.

An item is found where at least ``MIN_CONTAINED`` of its distinct five-word
shingles occur in one document, in any order and whatever their case. With ``FUNCTIONS`` hash functions
fewer than one in ten thousand such passages is missed. Items of fewer than five
words are too short to tell from chance and are never found; null and blank
texts contain nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.llm.words import chunks, distinct, shingle_hashes, shingle_lists, word_hashes

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
FUNCTIONS = 48
# Items are searched for in blocks of about this many bytes of text, each in its own column.
BLOCK_BYTES = 16 << 20

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)
_FOUND = "array<struct<item_id: long, shingles: long, shared: long, contained: double>>"


def _halved(values: np.ndarray) -> np.ndarray:
    """Minimum of each pair of neighbours; the last stands alone when the count is odd."""
    pairs = np.minimum(values[: len(values) // 2 * 2 : 2], values[1::2])
    return np.append(pairs, values[-1]) if len(values) % 2 else pairs


@dataclass(frozen=True)
class ItemIndex:
    """MinHash values of items by size class, and the items' shingles to check candidates.

    ``classes`` maps the largest size of a class to, for each hash function, the
    sorted minima of its items and the items' places in the same order.
    """

    ids: tuple[int | None, ...]
    shingles: tuple[np.ndarray, ...]
    classes: dict[int, tuple[tuple[np.ndarray, np.ndarray], ...]]

    @staticmethod
    def build(ids: list[int | None], texts: list[bytes | None]) -> ItemIndex:
        sets = []
        for chunk in chunks(texts):
            words = np.diff(word_hashes(chunk)[1])
            sets += [distinct(s) if n >= SHINGLE_WORDS else s[:0]
                     for s, n in zip(shingle_lists(chunk, SHINGLE_WORDS), words, strict=True)]
        members = defaultdict(list)
        for i, shingles in enumerate(sets):
            if len(shingles):
                members[1 << (len(shingles) - 1).bit_length()].append(i)
        classes = {}
        for size, items in members.items():
            tables = []
            for factor in _MULTIPLIERS:
                minima = np.array([(sets[i] * factor).min() for i in items], dtype=np.uint64)
                order = np.argsort(minima, kind="stable")
                tables.append((minima[order], np.array(items)[order]))
            classes[size] = tuple(tables)
        return ItemIndex(tuple(ids), tuple(sets), classes)

    def _candidates(self, texts: list[bytes]) -> set[tuple[int, int]]:
        """Pairs (text, item) that share a minimum in some window."""
        words, firsts = word_hashes(texts, lower=True)
        values = shingle_hashes(words, SHINGLE_WORDS)
        found: set[tuple[int, int]] = set()
        if not len(values):
            return found
        for j, factor in enumerate(_MULTIPLIERS):
            minima, width = values * factor, 1
            for size in sorted(self.classes):
                while width < size:
                    minima, width = _halved(minima), 2 * width
                # An item of this class lies within two neighbouring stretches.
                windows = np.minimum(minima, np.append(minima[1:], minima[-1:]))
                known, items = self.classes[size][j]
                at = np.searchsorted(known, windows)
                for w in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == windows).tolist():
                    low, high = np.searchsorted(firsts, (w * size, (w + 2) * size), side="right")
                    same = np.searchsorted(known, windows[w], side="right")
                    found.update((t, i) for t in range(low - 1, min(high, len(texts)))
                                 for i in items[at[w] : same].tolist())
        return found

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """Per text, the items it contains."""
        out: list[list[dict]] = [[] for _ in texts]
        by_text = defaultdict(list)
        for text, item in sorted(self._candidates(texts)):
            by_text[text].append(item)
        for text, items in by_text.items():
            own = distinct(next(shingle_lists([texts[text]], SHINGLE_WORDS)))
            for item in items:
                wanted = self.shingles[item]
                at = np.minimum(np.searchsorted(own, wanted), max(len(own) - 1, 0))
                shared = int((own[at] == wanted).sum()) if len(own) else 0
                if shared >= MIN_CONTAINED * len(wanted):
                    out[text].append({"item_id": self.ids[item], "shingles": len(wanted), "shared": shared,
                                      "contained": shared / len(wanted)})
        return out


def _search_column(text: Column, index: ItemIndex) -> Column:
    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([found for chunk in chunks(texts) for found in index.search(chunk)], dtype=object)

    return search(F.lower(text).cast("binary"))


def contained_items(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text") -> Column:
    """Array of (item_id, shingles, shared, contained) for the items found in a text column.

    The items' shingles are held by the driver and by every Python worker, so all
    items together must fit there; the documents may be of any number. Rows of ``items`` that repeat are found once per row.
    """
    named = items.select(F.col(item_id).cast("long").alias("item_id"), F.lower(F.col(item_text)).cast("binary").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = []
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = ItemIndex.build([row["item_id"] for row in rows], [row["text"] for row in rows])
        if index.classes:
            parts.append(_search_column(text, index))
    return F.concat(F.array().cast(_FOUND), *parts)


def without_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain none of the items, with their own columns."""
    found = docs.select(F.struct("*").alias("row"), contained_items(F.col(text), items).alias("found"))
    return found.where(F.size("found") == 0).select("row.*")
