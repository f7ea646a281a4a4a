"""Quality filtering by rules whose reliability is learnt from their agreement.

Every text is measured once (words, symbols, repeated lines and passages,
capitals). Simple rules on these measures vote "bad" or abstain;
:mod:`croplens.llm.votes` estimates how reliable each rule is, and a text stays
when its probability of being good is at least one half. Two base limits always
reject: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT``
percent of words in passages that the text repeats.

Null and blank texts have no words and are rejected by the base limit. Rows are
never merged: repeated ids are judged row by row. All input columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from croplens.llm.votes import VoteModel, fit_votes
from croplens.llm.words import chunks, mix, segment_hashes, shingle_hashes, word_bounds

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts")

# Name, value measured per text, and the value from which the rule votes "bad"; below it the rule abstains.
RULES = (
    ("symbols", lambda m: m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)), 0.08),
    ("repeated passages", lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)), 0.3),
    ("repeated lines", lambda m: m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.4),
    ("capitals", lambda m: m["n_upper"] / F.greatest(m["word_chars"], F.lit(1)), 0.3),
    ("exclamations", lambda m: m["n_shouts"] / F.greatest(m["n_words"], F.lit(1)), 0.2),
    ("word length", lambda m: F.abs(m["word_chars"] / F.greatest(m["n_words"], F.lit(1)) - 7), 5.0),
)
# Shares of abstentions, "bad" and "good" votes expected among bad and among good texts.
EXPECTED_VOTES = ((0.7, 0.299, 0.001), (0.997, 0.002, 0.001))


def _class_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_IS_SYMBOL = _class_table(SYMBOLS)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Positions of values that occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    return order[np.append(same, False) | np.append(False, same)]


def _counts(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the sorted positions ``marks`` fall between successive ``bounds``."""
    return np.diff(np.searchsorted(marks, bounds))


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """The ``MEASURES`` of each text, one row per text."""
    joined = b"\n".join(texts)
    data = np.frombuffer(joined + b"\n", dtype=np.uint8)
    firsts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=firsts[1:])
    starts, ends = word_bounds(joined)
    word_first = np.searchsorted(starts, firsts)
    out = np.zeros((len(texts), len(MEASURES)), dtype=np.int64)
    out[:, 0] = np.diff(word_first)

    # Code points are bytes that do not continue a character; white space here is ASCII only.
    points = np.flatnonzero(((data & 0xC0) != 0x80) & (data != 32) & ((data - np.uint8(9)) > 4))
    out[:, 1] = _counts(points, firsts)
    out[:, 2] = _counts(np.flatnonzero(_IS_SYMBOL[data]), firsts)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.append(0, breaks[:-1] + 1)
    with_word = np.searchsorted(starts, breaks) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], breaks[with_word]
    line_owner = np.searchsorted(firsts, line_starts, side="right") - 1
    out[:, 5] = np.bincount(line_owner, minlength=len(texts))
    if len(line_starts):
        lines = mix(segment_hashes(joined, line_starts, line_ends) + line_owner.astype(np.uint64))
        fresh = np.unique(lines, return_index=True)[1]
        out[:, 3] = out[:, 5] - np.bincount(line_owner[fresh], minlength=len(texts))

    if len(starts) >= REPEAT_WINDOW:
        hashes = segment_hashes(joined, starts, ends)
        owner = np.repeat(np.arange(len(texts)), out[:, 0])
        windows = shingle_hashes(hashes, REPEAT_WINDOW)
        whole = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :])
        twice = whole[_repeated(mix(windows[whole] + owner[whole].astype(np.uint64)))]
        cover = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + REPEAT_WINDOW, -1)
        out[:, 4] = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=len(texts))

    out[:, 6] = _counts(np.flatnonzero((data - np.uint8(65)) < 26), firsts)
    out[:, 7] = _counts(np.flatnonzero((data[:-1] == 33) & (data[1:] == 33)), firsts)
    return out


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = [measure_texts(chunk) for chunk in chunks(texts)]
        yield pd.DataFrame(np.concatenate(rows) if rows else np.empty((0, len(MEASURES)), "int64"), columns=MEASURES)


def quality_measures(text: Column) -> Column:
    """Struct of the :data:`MEASURES` of a text column."""
    return _measures(text.cast("binary"))


def _votes(measures: Column) -> Column:
    return F.array(*(F.when(value(measures) >= bad, 0).otherwise(-1) for _, value, bad in RULES))


def fit_quality(measured: DataFrame, measures: str = "quality") -> VoteModel:
    """Reliability of every rule, from the votes on all rows."""
    seen = measured.groupBy(_votes(F.col(measures)).alias("votes")).count().collect()
    patterns = [row["votes"] for row in seen] or [[-1] * len(RULES)]
    return fit_votes(patterns, [row["count"] for row in seen] or [0], 0.85, EXPECTED_VOTES)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``quality`` struct: measures, base_failed, probability good, kept.

    An input column of that name is replaced.
    """
    measured = docs.withColumn("quality", quality_measures(F.col(text)))
    model = fit_quality(measured)
    quality = F.col("quality")
    base_failed = (quality["n_words"] < MIN_WORDS) | (
        100 * quality["n_repeat_words"] > MAX_REPEATED_PERCENT * quality["n_words"])
    judged = measured.withColumn("quality", quality.withField("base_failed", base_failed).withField(
        "probability", model.posterior_column(_votes(quality))))
    return judged.withColumn("quality", quality.withField(
        "kept", ~quality["base_failed"] & (quality["probability"] >= 0.5)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their own columns."""
    judged = judge_quality(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    return judged.where("quality.kept").select("row.*")
