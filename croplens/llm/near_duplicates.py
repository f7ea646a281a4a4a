"""Documents whose sets of word shingles are nearly equal.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a percentage. No link is missed:

1. Sets that similar share one of their first few shingles in any common order.
   Documents meet in a group for each such shingle. Shingles that occur in many
   texts come last in the order, so groups stay small. The place of a shingle in
   the order of both sets bounds what they can share from there on, and documents
   for which no partner in a group is left by that bound leave it.
2. Each group is searched with a signature tree
   (:mod:`croplens.llm.signature_tree`) over small bitmaps of the sets, which
   rules out nearly all pairs that are not similar. What it cannot rule out is
   connected; every document then belongs to one component at most.
3. Each component is searched again, now with the sets themselves, and yields its
   connected documents rather than all its pairs.

Equal sets are one entry throughout, however many copies there are. Groups above
``GROUP_ROWS`` entries are searched in blocks, every two of which meet in one task.

A text with fewer words than a shingle has all its words as its only shingle.
Texts without words, and null ones, have no shingles and are linked with nothing.
Rows that share an id are equal to the operator; rows without id get no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.llm.components import connected
from croplens.llm.signature_tree import SignatureTree, bitmap
from croplens.llm.storage import written
from croplens.llm.words import distinct, mix, shingle_sets

GROUP_ROWS = 10_000
# Shingles are counted in stretches of this many; those met this often in one are taken for common.
COUNTED_AT_ONCE = 4_000_000
COMMON_COUNT = 4
# The most frequent ones are put last in the order; how many does not affect the result.
COMMON_SHINGLES = 1 << 19

_SET_SCHEMA = "doc_id long, n_shingles long, entry long, bitmap binary"


def _entry(shingles: np.ndarray) -> int:
    """Number that stands for a set of shingles."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe_sets(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _entry(s), bitmap(s)) if len(s) else (0, None, None)
                    for s in shingle_sets((t.as_py() for t in batch[1]), size)]
            counts, entries, bitmaps = zip(*sets, strict=True) if sets else ((), (), ())
            yield pa.record_batch([batch[0], pa.array(counts, pa.int64()), pa.array(entries, pa.int64()),
                                   pa.array(bitmaps, pa.binary())], ["doc_id", "n_shingles", "entry", "bitmap"])

    return describe


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles that occur in many different texts, sorted."""

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
        counts = np.diff(first, append=len(values))
        often = counts >= COMMON_COUNT
        return pa.record_batch([_signed(values[first][often]), pa.array(counts[often])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, seen = [], 0, set()
        for batch in batches:
            for shingles in shingle_sets((t.as_py() for t in batch[0]), size):
                entry = _entry(shingles)
                if len(shingles) and entry not in seen:
                    seen.add(entry)
                    held.append(shingles)
                    total += len(shingles)
                if total >= COUNTED_AT_ONCE:
                    yield repeated(held)
                    held, total, seen = [], 0, set()
        if held:
            yield repeated(held)

    counts = written(texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")), "shingle-counts")
    most = _most_frequent(counts, COMMON_SHINGLES).toPandas()
    return np.sort(most["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _most_frequent(counts: DataFrame, about: int) -> DataFrame:
    """About as many shingles with the highest counts, found without sorting them in one place."""
    total, least, share = 0, 0, 1.0
    for n, shingles in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        if total + shingles > about:
            least, share = n, (about - total) / shingles
            break
        total += shingles
    chosen = F.pmod(F.xxhash64("shingle"), F.lit(1 << 30)) < int(share * (1 << 30))
    return counts.where((F.col("n") > least) | (F.col("n") == least) & chosen).select("shingle")


def _contained(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in the sorted table, in time that hardly depends on its length."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _first_shingles(size: int, percent: int, common: np.ndarray):
    """Rows (shingle, entry, n, at) for the shingles one of which any similar set shares, with their place in the order."""
    marks = np.zeros(1 << 22, dtype=bool)
    marks[common >> np.uint64(42)] = True

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, entries, sizes, seen = [], [], [], set()
            for shingles in shingle_sets((t.as_py() for t in batch[0]), size):
                entry = _entry(shingles)
                if not len(shingles) or entry in seen:
                    continue
                seen.add(entry)
                count = len(shingles) - -(-percent * len(shingles) // 100) + 1
                often = marks[shingles >> np.uint64(42)]
                often[often] = _contained(shingles[often], common)
                keys.append(np.concatenate([shingles[~often], shingles[often]])[:count] if often.any() else shingles[:count])
                entries.append(entry)
                sizes.append(len(shingles))
            counts = [len(k) for k in keys]
            if keys:
                yield pa.record_batch([
                    _signed(np.concatenate(keys)), pa.array(np.repeat(np.array(entries, dtype=np.int64), counts)),
                    pa.array(np.repeat(np.array(sizes, dtype=np.int32), counts)),
                    pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts]))], ["shingle", "entry", "n", "at"])

    return first


def _has_partner(percent: int, group: np.ndarray, n: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether another member of the group may be similar, if this is the first shingle both have.

    Members are sorted by group number and size. Sets of sizes n and m share at most
    what follows in either, so n may reach ``most`` of the other and m that of the first.
    """
    apart = np.int64(1) << 40
    most = (100 + percent) * (n - at) // percent - n
    lift = (group + 1) * apart
    sizes, reach = n + lift, most + lift
    best = np.maximum.accumulate(reach)
    second = np.maximum.accumulate(np.minimum(reach, np.append(0, best[:-1])))
    last = np.searchsorted(sizes, reach, side="right") - 1
    found = np.where((n <= most) & (best[last] == reach), second[last], best[last])
    return (last >= 0) & (found >= sizes)


def _meetings(percent: int):
    """Groups of entries of similar size that share a shingle, from rows sorted by shingle, n and entry."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)
        known: set[int] = set()
        for last, batch in _with_last(batches):
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            end = rows.shape[1] if last else int(np.searchsorted(rows[0], rows[0, -1]))
            held, rows = rows[:, end:], rows[:, :end]
            if not end:
                continue
            shingle, entry = rows[:2]
            rows = rows[:, np.append(True, (shingle[1:] != shingle[:-1]) | (entry[1:] != entry[:-1]))]
            rows = rows[:, _has_partner(percent, np.cumsum(np.diff(rows[0], prepend=rows[0, 0]) != 0), rows[2], rows[3])]
            if not rows.shape[1]:
                continue
            shingle, entry, n = rows[:3]
            # A gap in sizes that no similar pair can bridge divides a group.
            begins = np.append(True, (shingle[1:] != shingle[:-1]) | (percent * n[1:] > 100 * n[:-1]))
            first = np.flatnonzero(begins)
            counts = np.diff(first, append=len(entry))
            group = np.add.reduceat(mix(entry.view(np.uint64)), first).view(np.int64)
            keep = (counts > 1) & np.array([g not in known for g in group.tolist()])
            fresh_groups = np.zeros(len(group), dtype=bool)
            fresh_groups[np.unique(group, return_index=True)[1]] = True
            keep &= fresh_groups
            known.update(group[keep].tolist())
            if len(known) > 1_000_000:
                known.clear()
            rows_kept = np.repeat(keep, counts)
            yield pa.record_batch([pa.array(np.repeat(group[keep], counts[keep])), pa.array(entry[rows_kept])],
                                  ["group", "entry"])

    return meet


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Non-empty batches, each with whether it is the last."""
    held = None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield False, held
            held = batch
    if held is not None:
        yield True, held


def _with_sets(size: int):
    """Rows (group, block, other, member, shingles) from rows that have the text instead."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets((t.as_py() for t in batch["text"]), size)]
            yield pa.record_batch([*batch.columns[:4], pa.array(sets, pa.binary())],
                                  ["group", "block", "other", "member", "shingles"])

    return replace


def _possible(percent: int, members: list[tuple[int, bytes]]) -> list[int]:
    """Groups of members (size, bitmap) that may be similar."""
    return SignatureTree([n for n, _ in members], [bits for _, bits in members], percent).groups()


def _similar(percent: int, members: list[tuple[bytes]]) -> list[int]:
    """Groups of members (shingles) that are similar."""
    sets = [np.frombuffer(data, dtype=np.uint64) for data, in members]

    def similar(a: int, b: int) -> bool:
        union = len(distinct(np.concatenate([sets[a], sets[b]])))
        return 100 * (len(sets[a]) + len(sets[b]) - union) >= percent * union

    return SignatureTree([len(s) for s in sets], [bitmap(s) for s in sets], percent, similar).groups()


def _links(percent: int, connect: Callable[[int, list], list[int]]):
    """Links (high, low) between connected members, from rows sorted by group and blocks."""

    def link(held: dict[int, tuple]) -> Iterator[tuple[int, int]]:
        members = sorted(held)
        if len(members) > 1:
            for member, first in zip(members, connect(percent, [held[m] for m in members]), strict=True):
                if member != members[first]:
                    yield member, members[first]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, {}
        for batch in batches:
            found = []
            columns = [column.to_pylist() for column in batch.columns]
            for here, member, about in zip(zip(*columns[:3], strict=True), columns[3], zip(*columns[4:], strict=True),
                                           strict=True):
                if here != place:
                    found += link(held)
                    place, held = here, {}
                held[member] = about
            yield _link_batch(found)
        yield _link_batch(list(link(held)))

    return search


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["high", "low"])


def _in_blocks(groups: DataFrame) -> DataFrame:
    """Rows (group, member) with the two blocks of the group that meet; a small group has one, which meets itself."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    return groups.join(blocks, "group").select("group", "member", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")).select(
        "group", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"), "member")


def _connect(rows: DataFrame, percent: int, connect: Callable[[int, list], list[int]]) -> DataFrame:
    """Components over the links that ``connect`` finds in each group and pair of blocks."""
    place = ["group", "block", "other"]
    return connected(rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        _links(percent, connect), "high long, low long"))


def find_near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` similarity, the document's own included.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sets = written(texts.mapInArrow(_describe_sets(shingle_words), _SET_SCHEMA), "shingle-sets")
    entries = sets.where("entry is not null and doc_id is not null").groupBy("entry").agg(
        F.min("doc_id").alias("member"))

    common = _common_shingles(texts, shingle_words)
    firsts = texts.select("text").mapInArrow(
        _first_shingles(shingle_words, percent, common), "shingle long, entry long, n int, at int")
    groups = firsts.repartition("shingle").sortWithinPartitions("shingle", "n", "entry").mapInArrow(
        _meetings(percent), "group long, entry long").distinct()
    meetings = written(groups.join(entries, "entry").select("group", "member"), "groups")

    about = sets.select(F.col("doc_id").alias("member"), "n_shingles", "bitmap")
    possible = _connect(_in_blocks(meetings).join(about, "member").select(
        "group", "block", "other", "member", "n_shingles", "bitmap"), percent, _possible)
    candidates = possible.select(F.col("low").alias("group"), F.col("high").alias("member")).union(
        possible.select("low", "low").distinct())
    links = _connect(texts.join(_in_blocks(candidates).withColumnRenamed("member", "doc_id"), "doc_id").select(
        "group", "block", "other", "doc_id", "text").mapInArrow(
        _with_sets(shingle_words), "group long, block int, other int, member long, shingles binary"), percent, _similar)

    smallest = entries.join(links.withColumnRenamed("high", "member"), "member", "left").select(
        "entry", F.coalesce("low", "member").alias("component_id"))
    return sets.join(smallest, "entry", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each component; rows without id stay."""
    found = find_near_duplicates(docs, shingle_words=shingle_words, percent=percent, doc_id=doc_id, text=text)
    extra = found.where("component_id < doc_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(extra, doc_id, "left_anti").select(docs.columns)
