"""Token ids of a corpus in compact binary files, and back.

``write_token_files`` orders documents by id, encodes each text, appends an end
id and packs the ids of consecutive documents into blocks, each readable on its
own, with one Huffman code built from the counts of all ids. The folder holds

* ``blocks/part=<n>``: Parquet files whose rows are blocks, in document order;
  ``part`` and ``block`` number them, ``payload`` holds the packed ids and
  ``checkpoints`` the bit offsets where decoding can begin;
* ``code``: the code length of every id that occurs.

Parquet is only the container; it lets Spark commit, retry and read the blocks
on any file system. Null texts count as empty and consist of the end id. Rows
that share an id or have none are all kept (null ids first).
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from croplens.llm.huffman import HuffmanCode, code_lengths
from croplens.llm.storage import written

# Ids per block, except where one document has more.
BLOCK_IDS = 1 << 19
# Words remembered per Python worker with their ids.
REMEMBERED_WORDS = 800_000
# ASCII marks but the apostrophe, which may belong to a word's ending.
_MARKS = string.punctuation.replace("'", "")
# A word of small Latin letters, which normalisation leaves alone, and the marks after it.
_PLAIN_WORD = re.compile(f"([a-zß-öø-ÿ]+)([{re.escape(_MARKS)}]*)")

_IDS_SCHEMA = "part int, block int, part_start long, doc_ids array<long>, counts array<int>, ids binary"
_BLOCK_SCHEMA = ("part int, block int, part_start long, doc_ids array<long>, counts array<int>, "
                 "checkpoints array<long>, payload binary")


class WordTokenizer(dict):
    """Ids (as little-endian 32-bit bytes) of white-space separated words, each encoded once.

    Only for tokenizers that drop white space and never join text across it.
    Words are looked up with A-Z folded when the tokenizer folds case itself.
    Where the tokenizer treats them so, marks are encoded apart from the word
    before them, and plain words go straight to the byte-level model.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.folds_case = self._ids("A b") == self._ids("a\t B")
        if self._ids("x \n y") != self._ids("x") + self._ids("y"):
            raise ValueError("the tokenizer does not drop white space between words")
        self.splits_marks = all(self._ids(f"word{m}") == self._ids("word") + self._ids(m) for m in (*_MARKS, "?!"))
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.takes_bytes = all(self._model_ids(w) == self._ids(w) for w in ("word", "straße", "déjà", "zzxqy"))

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _model_ids(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.translate(self.byte_letters))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN_WORD.fullmatch(text)
        if plain and plain[2] and self.splits_marks:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain and not plain[2] and self.takes_bytes:
            ids = self._model_ids(text)
        else:
            ids = self._ids(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text.lower() if self.folds_case else text).split()))


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> WordTokenizer:
    return WordTokenizer(model)


@lru_cache(maxsize=1)
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, dtype=np.uint8))


def _group_ids(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """Rows of consecutive documents' ids, about ``BLOCK_IDS`` each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(model), np.array([end_id], dtype="<u4").tobytes()
        part, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, counts, held = [], [], []

        def group() -> pa.RecordBatch:
            return pa.record_batch([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int32())),
                pa.array([b"".join(held)], pa.binary())], ["part", "block", "part_start", "doc_ids", "counts", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                held.append(tokenizer.encode(text.as_py() or b"") + end)
                doc_ids.append(doc_id)
                counts.append(len(held[-1]) // 4)
                size += counts[-1]
                if size >= BLOCK_IDS:
                    yield group()
                    block, start, size = block + 1, start + size, 0
                    doc_ids, counts, held = [], [], []
        if held:
            yield group()

    return docs.mapInArrow(encode, _IDS_SCHEMA)


def _id_counts(grouped: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch[0]:
                seen = np.bincount(np.frombuffer(ids.as_py(), dtype="<u4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = grouped.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row["id"] for row in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int, *,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to ``folder``, in ascending order of ``doc_id``.

    ``model`` is the content of a tokenizer file of the ``tokenizers`` library.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    grouped = written(_group_ids(ordered, model, end_id), "token-ids")
    lengths = code_lengths(_id_counts(grouped))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "bits": lengths[used].astype("int32")}), "id long, bits int") \
        .coalesce(1).write.parquet(f"{folder}/code")
    table = lengths.tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(table)
        for batch in batches:
            for i, ids in enumerate(batch["ids"]):
                payload, checkpoints = code.pack(np.frombuffer(ids.as_py(), dtype="<u4"))
                row = batch.slice(i, 1)
                yield pa.record_batch([
                    row["part"], row["block"], row["part_start"], row["doc_ids"], row["counts"],
                    pa.array([checkpoints], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                    ["part", "block", "part_start", "doc_ids", "counts", "checkpoints", "payload"])

    grouped.mapInArrow(pack, _BLOCK_SCHEMA).write.partitionBy("part").parquet(f"{folder}/blocks", compression="none")


def _read_code(spark: SparkSession, folder: str) -> bytes:
    rows = spark.read.schema("id long, bits int").parquet(f"{folder}/code").collect()
    lengths = np.zeros(max((row["id"] for row in rows), default=0) + 1, dtype=np.uint8)
    for row in rows:
        lengths[row["id"]] = row["bits"]
    return lengths.tobytes()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    table = _read_code(spark, folder)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(table)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.unpack(row["payload"], np.array(row["checkpoints"], dtype=np.int64), sum(row["counts"]))
                ends = np.cumsum(row["counts"])
                data = ids.astype("<u4").tobytes()
                yield pa.record_batch([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["part_start"] + ends - row["counts"]), pa.array(row["counts"], pa.int64()),
                    pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["counts"], strict=True)],
                             pa.binary())], ["part", "doc_id", "start", "n_tokens", "ids"])

    # One row per part, which is one per task that wrote; their running sum places every part.
    sizes = blocks.groupBy("part").agg(F.max(F.col("part_start") + _total(F.col("counts"))).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    docs = blocks.mapInArrow(unpack, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)
