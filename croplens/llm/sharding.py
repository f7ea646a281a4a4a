"""Spreading documents over shards of nearly equal size by a histogram sort.

Documents are ordered by a key made of their text's checksum and their id, so
equal texts lie together and yet can be divided. The boundaries between shards
are found without sorting: every round counts the exact bytes between probes of
the key range in one small aggregation and places the next probes around each
boundary, until it is within ``TOLERANCE`` of its target or cannot be refined.
Only then are rows exchanged, once.

Null texts have no bytes; every row counts one byte more than its text. Rows
that share id and text stay separate rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplens.llm.storage import written

# Allowed distance of a boundary from its target, as a share of a shard's bytes.
TOLERANCE = 0.001
# Parts into which each round divides a stretch of keys that holds a boundary.
PROBES = 1024
KEY_BITS = 63
# Rows of a shard are numbered in cells of about this many, so that no task sorts a whole shard.
CELL_ROWS = 250_000


@dataclass(frozen=True)
class _Stretch:
    """Keys from ``low`` up to ``high``, with the bytes of all smaller keys."""

    low: int
    high: int
    below: int

    @property
    def step(self) -> int:
        return max(1, -(-(self.high - self.low) // PROBES))


def _counted(keys: DataFrame, stretches: list[_Stretch]) -> list[_Stretch]:
    """The occupied parts of the given stretches of keys, with exact byte counts below each."""
    place = F.lit(None).cast("long")
    for i, s in enumerate(stretches):
        inside = (F.col("key") >= s.low) & (F.col("key") <= s.high - 1)
        part = F.expr(f"(key - {s.low}L) div {s.step}L")
        place = F.when(inside, part + i * 2 * PROBES).otherwise(place)
    rows = keys.groupBy(place.alias("place")).agg(F.sum("size").alias("size")).where("place is not null").collect()
    sizes = {row["place"]: row["size"] for row in rows}
    out = []
    for i, s in enumerate(stretches):
        parts = range(-(-(s.high - s.low) // s.step))
        below = accumulate((sizes.get(i * 2 * PROBES + p, 0) for p in parts), initial=s.below)
        out += [_Stretch(s.low + p * s.step, min(s.low + (p + 1) * s.step, s.high), b)
                for p, b in zip(parts, below, strict=False)]
    return out


def find_boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Smallest key of every shard but the first, for rows of (key, size)."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * k // shards for k in range(1, shards)]
    found: dict[int, int] = {}
    stretches = [_Stretch(0, 1 << KEY_BITS, 0)]
    while len(found) < len(set(targets)):
        parts = _counted(keys, stretches)
        ends = [*(p.below for p in parts[1:]), total]
        open_parts = {}
        for target in (t for t in targets if t not in found):
            at = max(i for i, p in enumerate(parts) if p.below <= target)
            part, end = parts[at], ends[at]
            nearest, miss = min(((part.low, target - part.below), (part.high, end - target)), key=lambda x: x[1])
            if miss <= tolerance * total / shards or part.high - part.low <= 1:
                found[target] = nearest
            else:
                open_parts[part.low] = part
        stretches = [open_parts[low] for low in sorted(open_parts)]
    return [found[target] for target in targets]


def _shard_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at or below the key."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    return F.when(key >= bounds[middle], _shard_of(key, bounds[middle + 1 :]) + (middle + 1)).otherwise(
        _shard_of(key, bounds[:middle]))


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a ``placed`` struct: size, text_crc32, shard and slot.

    ``slot`` numbers the rows of a shard from 0 without gaps. An input column
    named ``placed`` is replaced.
    """
    docs = docs.drop("placed")
    data = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    crc, spread = F.crc32(data), F.xxhash64(F.col(doc_id))
    placed = docs.withColumn("placed", F.struct(
        (F.octet_length(data) + 1).cast("long").alias("size"), crc.alias("text_crc32"),
        (crc * (1 << 31) + F.pmod(spread, F.lit(1 << 31))).alias("key"), spread.alias("spread")))
    keys = written(placed.select("placed.key", "placed.size", "placed.spread"), "shard-keys")
    shard = _shard_of(F.col("key"), find_boundaries(keys, shards))
    cell = F.pmod(F.col("spread"), F.lit(1 + keys.count() // shards // CELL_ROWS)).cast("int")

    cells = keys.groupBy(shard.alias("shard"), cell.alias("cell")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    own = docs.columns
    in_cell = Window.partitionBy("shard", "cell").orderBy("key", "spread")
    rows = placed.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"), "placed.*") \
        .withColumns({"shard": shard, "cell": cell}).withColumn("number", F.row_number().over(in_cell) - 1)
    return rows.join(starts, ["shard", "cell"]).select("row.*", F.struct(
        "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot")).alias("placed"))
