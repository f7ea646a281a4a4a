"""Word sequences that occur together more often than their parts suggest, per language.

Frequent phrases are mined with relations of occurrences. An occurrence is a phrase
and its place; the relation of one length, sorted by place, is joined with itself at
neighbouring places, which gives the occurrences of the next length. Counting these
by phrase finds the frequent ones, and only their occurrences are written and
extended further. A place never neighbours one in another piece of text.

Occurrences stay with the texts they came from: each row of a relation holds a
stretch of them in sorted order, so joins need no shuffle. Counts are added up within
a stretch before they are shuffled. Which phrases are frequent reaches the tasks as a
bitmap of fixed size; a phrase let through by chance costs some work and is dropped
when the next length is counted, so results are exact however many phrases there are.
A phrase is counted as its last word after the phrase before it, whose words are known
by then, so words are put together once per frequent phrase.

Words and phrases are told apart by 64-bit hashes. With a million frequent phrases
among ten billion, the chance that any of them shares one is about 1 in 2,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplens.llm.storage import LARGE_ROWS, written
from croplens.llm.words import mix, segment_hashes

LONGEST = 4
NO_LANGUAGE = "und"
# Bytes of text whose occurrences form one row; a longer text has a row of its own.
STRETCH_BYTES = 1 << 21
# Occurrences counted together before their counts are shuffled.
COUNTED_AT_ONCE = 1 << 20
# Bits that tell which phrases are frequent.
FILTER_BITS = 1 << 26

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND_OF_BYTE = np.zeros(256, dtype=np.uint8)
_KIND_OF_BYTE[list(b" \t")] = _SPACE
_KIND_OF_BYTE[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
# Places as steps from one to the next; words as numbers within the distinct ones.
_OCCURRENCES = "lang string, steps binary, codes binary, distinct array<long>"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by line ends, with A-Z folded."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1], strict=True):
            text = text.as_py() or b""
            if sizes.get(lang, 0) + len(text) > STRETCH_BYTES and held.get(lang):
                yield lang, b"\n".join(held.pop(lang)).lower()
                sizes[lang] = 0
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
    for lang, texts in held.items():
        yield lang, b"\n".join(texts).lower()


def words_in_pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and place of every word; places of neighbours in a piece differ by one, others by more."""
    kinds = _KIND_OF_BYTE[np.frombuffer(text, dtype=np.uint8)]
    inside = np.zeros(len(kinds) + 2, dtype=bool)
    inside[1:-1] = kinds == _WORD
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(kinds == _BREAK), starts)
    return starts, ends, np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=0) > 0)


def _record(lang: str, places: np.ndarray, codes: np.ndarray, distinct: np.ndarray) -> pa.RecordBatch:
    steps = np.diff(places, prepend=0).astype(np.int32)
    return pa.record_batch(
        [pa.array([lang]), pa.array([steps.tobytes()], pa.binary()), pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
         pa.array([distinct.view(np.int64)])], ["lang", "steps", "codes", "distinct"])


def _single_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of single words, with the counts and spelling of the distinct ones."""
    for lang, text in _stretches(batches):
        starts, ends, places = words_in_pieces(text)
        if not len(starts):
            continue
        distinct, first, codes, counts = np.unique(segment_hashes(text, starts, ends), return_index=True,
                                                   return_inverse=True, return_counts=True)
        spelt = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        record = _record(lang, places, codes, distinct)
        yield pa.record_batch([*record.columns, pa.array([counts]), pa.array([spelt], pa.list_(pa.binary()))],
                              [*record.schema.names, "counts", "spelt"])


def _numbers(lang: str, words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of words, for its language."""
    out = np.full(len(words), xxhash.xxh3_64_intdigest(lang.encode()), dtype=np.uint64)
    for column in words.T:
        out = _extended(out, column)
    return out


def _extended(heads: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Numbers of phrases from those without the last word, and that word."""
    return mix(heads * np.uint64(0x9E3779B97F4A7C15) + last)


def _occurrences(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Language, places and words of each stretch."""
    for batch in batches:
        for lang, steps, codes, distinct in zip(batch[0].to_pylist(), *batch.columns[1:], strict=True):
            words = distinct.values.to_numpy().view(np.uint64)[np.frombuffer(codes.as_buffer(), dtype=np.int32)]
            yield lang, np.cumsum(np.frombuffer(steps.as_buffer(), dtype=np.int32)), words.reshape(-1, length)


def _passes(numbers: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    slots = numbers & np.uint64(8 * len(frequent) - 1)
    return (frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _longer(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Occurrences of ``length + 1`` words: each joined with the one at the next place."""
    for lang, places, words in _occurrences(batches, length):
        joined = np.flatnonzero(np.diff(places) == 1)
        yield lang, places[joined], np.column_stack([words[joined], words[joined + 1, -1]])


def _frequent_words(frequent: np.ndarray):
    """The occurrences of frequent words."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, words in _occurrences(batches, 1):
            yield from _selected(lang, places, words, frequent)

    return select


def _frequent_longer(length: int, frequent: np.ndarray):
    """The occurrences of frequent phrases of ``length + 1`` words."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, words in _longer(batches, length):
            yield from _selected(lang, places, words, frequent)

    return select


def _selected(lang: str, places: np.ndarray, words: np.ndarray, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    keep = _passes(_numbers(lang, words), frequent)
    if keep.any():
        distinct, codes = np.unique(words[keep], return_inverse=True)
        yield _record(lang, places[keep], codes.ravel(), distinct)


def _counted(length: int):
    """Phrases of ``length + 1`` words, as head and last word, and their counts within a few stretches."""

    def counts(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        heads, last = map(np.concatenate, zip(*held, strict=True))
        _, first, n = np.unique(_extended(heads, last), return_index=True, return_counts=True)
        return pa.record_batch([pa.array(heads[first].view(np.int64)), pa.array(last[first].view(np.int64)), pa.array(n)],
                               ["head", "last", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for lang, _, words in _longer(batches, length):
            held.append((_numbers(lang, words[:, :-1]), words[:, -1]))
            if sum(len(last) for _, last in held) >= COUNTED_AT_ONCE:
                yield counts(held)
                held = []
        if held:
            yield counts(held)

    return count


def _phrase_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (head, last, n) with the number of the phrase."""
    for batch in batches:
        heads, last = (column.to_numpy().view(np.uint64) for column in batch.columns[:2])
        yield pa.record_batch([pa.array(_extended(heads, last).view(np.int64)), *batch.columns], ["number", "head", "last", "n"])


def _word_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, word, n) with the number of the single word."""
    for batch in batches:
        langs, words = np.array(batch[0].to_pylist(), dtype=object), batch[1].to_numpy().view(np.uint64)
        numbers = np.empty(len(words), dtype=np.uint64)
        for lang in set(langs):
            numbers[langs == lang] = _numbers(lang, words[langs == lang][:, None])
        yield pa.record_batch([pa.array(numbers.view(np.int64)), *batch.columns], ["number", "lang", "word", "n"])


def _filter(numbers: DataFrame) -> np.ndarray:
    """Bitmap of phrases' numbers; the driver gets at most ``FILTER_BITS`` bits, 64 in a row."""
    slot = F.col("number").bitwiseAND(FILTER_BITS - 1)
    bits = numbers.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, dtype="<i8")
    out[bits["place"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64)
    return out.view(np.uint8)


def frequent_phrases(texts: DataFrame, at_least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From rows (lang, text): phrases (lang, words, n), spelling (lang, word, spelt) of their words, words per language."""
    single = written(texts.select("lang", F.col("text").cast("binary")).mapInArrow(
        _single_words, f"{_OCCURRENCES}, counts array<long>, spelt array<binary>"), "words", options=LARGE_ROWS)
    totals = single.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy(
        "lang").agg(F.sum("n").alias("n"))
    words = written(single.select("lang", F.explode(F.arrays_zip("distinct", "counts", "spelt")).alias("w")).groupBy(
        "lang", F.col("w.distinct").alias("word"), F.col("w.spelt").alias("spelt")).agg(F.sum("w.counts").alias("n")).where(
        F.col("n") >= at_least), "frequent-words")

    named = words.select("lang", "word", "n").mapInArrow(_word_numbers, "number long, lang string, word long, n long").select(
        "number", "lang", F.array("word").alias("words"), "n")
    frequent = _filter(named)
    occurrences = written(single.drop("counts", "spelt").mapInArrow(_frequent_words(frequent), _OCCURRENCES),
                          "occurrences", options=LARGE_ROWS)
    phrases = named.drop("number")
    for length in range(1, LONGEST):
        counts = written(occurrences.mapInArrow(_counted(length), "head long, last long, n long").groupBy("head", "last").agg(
            F.sum("n").alias("n")).where(F.col("n") >= at_least).mapInArrow(
            _phrase_numbers, "number long, head long, last long, n long"), "phrase-counts")
        heads = named.select(F.col("number").alias("head"), "lang", "words")
        named = written(counts.join(heads, "head").select(
            "number", "lang", F.concat("words", F.array("last")).alias("words"), "n"), "frequent-phrases")
        phrases = phrases.union(named.drop("number"))
        if length + 1 < LONGEST:
            occurrences = written(occurrences.mapInArrow(_frequent_longer(length, _filter(counts)), _OCCURRENCES),
                                  "occurrences", options=LARGE_ROWS)
    return phrases, words.select("lang", "word", "spelt"), totals


def _parts(words: Column, shortest: int, longest: Column) -> Column:
    """All runs of ``shortest`` to ``longest`` of the words."""
    return F.flatten(F.transform(F.sequence(F.lit(shortest), longest), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.slice(words, start, size))))


def collocations(docs: DataFrame, *, at_least: int = 30, absorbed_percent: int = 80, best: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of 2 to ``LONGEST`` words per language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n``
    all words of the language. The score is 2,000,000 * a / (l + r) without remainder.
    Phrases that mostly occur within one longer phrase, in ``absorbed_percent`` of all
    cases or more, give way to it. Null languages count as ``und``, null texts as empty.
    """
    phrases, spelling, totals = frequent_phrases(
        docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text")), at_least)
    longer = phrases.where(F.size("words") > 2).select("lang", "n", F.explode(_parts(
        F.col("words"), 2, F.size("words") - 1)).alias("words")).groupBy("lang", "words").agg(F.max("n").alias("longer"))
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a").join(longer, ["lang", "words"], "left").where(
        f"longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {absorbed_percent}").drop("longer")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    for part, start, size in (("l", F.lit(1), F.col("cut")), ("r", F.col("cut") + 1, F.size("words") - F.col("cut"))):
        counts = phrases.select("lang", F.col("words").alias("part"), F.col("n").alias(part))
        cuts = cuts.withColumn("part", F.slice("words", start, size)).join(counts, ["lang", "part"]).drop("part")
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "words", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    words = weakest.select("lang", "words", "a", "weakest", F.posexplode("words").alias("at", "word")).join(
        spelling, ["lang", "word"]).groupBy("lang", "words", "a", "weakest").agg(
        F.sort_array(F.collect_list(F.struct("at", F.col("spelt").cast("string").alias("spelt")))).alias("spelt"))
    found = words.select("lang", F.array_join("spelt.spelt", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", order).where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
