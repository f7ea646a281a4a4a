"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only some toxic texts are known; all others may or may not be toxic. The
classifier minimises the non-negative positive-unlabelled risk: the loss on
unlabelled texts taken as harmless, less the share that the class prior says is
due to toxic texts among them, never counted below zero.

A text is described by which words, beginnings of words (four to eight bytes)
and ends of words (eight bytes) occur in it, with A-Z folded, so inflected forms
and compounds of a word count alike. Null and blank
texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from croplens.llm.words import chunks, mix, segment_hashes, word_bounds

# At most this many rows of each kind are gathered to fit the classifier.
SAMPLE_ROWS = 4000
FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 8)
# Shorter ends are mostly grammar.
SUFFIX_BYTES = (8,)
# A feature is used when it occurs in this many confirmed texts, is so many times as frequent there as in
# others, and lies so many standard deviations above what chance would give.
MIN_TEXTS = 3
MIN_RATIO = 3.0
MIN_DEVIATIONS = 4.0


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, one row per kind of feature, and the text that each word belongs to.

    A word that an end would hold whole has its beginning there instead, so that it does not count twice.
    """
    joined = b"\n".join(texts).lower()
    starts, ends = word_bounds(joined)
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    owner = np.searchsorted(firsts, starts, side="right") - 1
    eights = np.ndarray(len(joined) + 9, dtype="<u8", buffer=bytes(8) + joined + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = {}
    for size in PREFIX_BYTES:
        keep = np.array([(1 << 8 * min(n, size)) - 1 for n in range(9)], dtype=np.uint64)[np.minimum(lengths, 8)]
        hashes[size] = mix((eights[starts + 8] & keep) + np.uint64(size))
    rows = list(hashes.values())
    for size in SUFFIX_BYTES:
        end = mix((eights[ends] >> np.uint64(64 - 8 * size)) + np.uint64(64 + size))
        rows.append(np.where(lengths > size, end, hashes[size]))
    rows.append(np.where(lengths > 8, mix(segment_hashes(joined, starts, ends)), hashes[8]))
    return (np.stack(rows) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), owner


@F.pandas_udf(ArrayType(IntegerType()))
def _feature_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        out = []
        for chunk in chunks(texts):
            features, owner = _features(chunk)
            out += [np.unique(features[:, slice(*np.searchsorted(owner, (i, i + 1)))]) for i in range(len(chunk))]
        yield pd.Series(out, dtype=object)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a text: ``bias`` plus the weight of each feature that occurs in it."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        out[self.features] = self.weights
        return out


def _flat(sets: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each used feature."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    columns = place[np.concatenate(sets)] if len(sets) else np.empty(0, dtype=np.int64)
    return rows[columns >= 0], columns[columns >= 0]


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit weights to feature sets of confirmed toxic and of unlabelled texts; ``prior`` is the toxic share."""
    nothing = ToxicityModel(float(np.log(prior / (1 - prior))), np.empty(0, np.int64), np.empty(0))
    if not positive or not unlabelled:
        return nothing
    counts = [np.bincount(np.concatenate(sets).astype(np.int64), minlength=1 << FEATURE_BITS)
              for sets in (positive, unlabelled)]
    by_chance = (counts[1] + 0.5) * len(positive) / len(unlabelled)
    used = np.flatnonzero((counts[0] >= np.maximum(MIN_TEXTS, MIN_RATIO * by_chance))
                          & (counts[0] >= by_chance + MIN_DEVIATIONS * np.sqrt(by_chance)))
    place = np.full(1 << FEATURE_BITS, -1)
    place[used] = np.arange(len(used))
    data = [_flat(positive, place), _flat(unlabelled, place)]
    sizes = (len(positive), len(unlabelled))
    weights = np.zeros(len(used) + 1)
    weights[-1] = nothing.bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(side: int, per_text: np.ndarray) -> np.ndarray:
        rows, columns = data[side]
        out = np.bincount(columns, per_text[rows], minlength=len(weights)) / sizes[side]
        out[-1] = per_text.mean()
        return out

    for step in range(1, steps + 1):
        score_p, score_u = (
            weights[-1] + np.bincount(rows, weights[columns], minlength=size)
            for (rows, columns), size in zip(data, sizes, strict=True))
        toxic_p, toxic_u = 1 / (1 + np.exp(-score_p)), 1 / (1 + np.exp(-score_u))
        # The loss is the probability given to the wrong side: bounded, so that no text can outweigh the rest.
        steep_p, steep_u = toxic_p * (1 - toxic_p), toxic_u * (1 - toxic_u)
        slope = gradient(1, steep_u) - prior * gradient(0, steep_p)
        harmless_risk = toxic_u.mean() - prior * toxic_p.mean()
        slope = slope - prior * gradient(0, steep_p) if harmless_risk >= 0 else -slope
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(float(weights[-1]), used, weights[:-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on a bounded sample: confirmed toxic rows, and other rows of ``docs`` whatever their label.

    ``labels`` holds 1 for toxic and 0 for harmless texts; it gives the toxic
    texts and, by the share of ones, the class prior.
    """
    known = labels.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(float(share or 0.0), 0.001), 0.5)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))

    def sample(frame: DataFrame) -> list[np.ndarray]:
        few = frame.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        texts = rows.join(F.broadcast(few), "id", "left_semi")
        return [np.array(row[0], dtype=np.int32) for row in texts.select(_feature_sets("text")).collect()]

    return fit_positive_unlabelled(sample(known.where("toxic = 1")), sample(rows), prior)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            out = []
            for chunk in chunks(texts):
                features, owner = _features(chunk)
                kind, word = np.nonzero(table[features])
                seen = np.unique(owner[word] * np.int64(1 << FEATURE_BITS) + features[kind, word])
                total = np.bincount(seen >> FEATURE_BITS, table[seen & ((1 << FEATURE_BITS) - 1)], len(chunk))
                out.append(1 / (1 + np.exp(-np.clip(model.bias + total, -50, 50))))
            yield pd.Series(np.concatenate(out) if out else np.empty(0))

    return score(text.cast("binary"))
