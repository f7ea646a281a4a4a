"""Licence statements in texts, paragraph by paragraph.

Lines that were wrapped are joined first: a line break is a wrap if the line
ends no sentence and the next word would not have fitted the widest line between
the blank lines around it. Other line breaks end a paragraph, so that notices
listed one below the other are told apart.

A logistic regression over word pairs and triples assigns each paragraph to
a licence family or to none. It is trained on variations of the templates
below, with their words shuffled and with look-alikes as examples of none, and
its probabilities are calibrated on variations kept aside. A prediction counts
as confirmed when the paragraph also shares most of its words' order with a
template of the family, and at least half of what only that family's templates
say. If it is not confirmed but speaks of a licence, the family is "unknown".

Null and blank texts have no paragraphs. Case and punctuation do not matter.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from croplens.llm.words import chunks, mix, segment_hashes, word_bounds

# Statements by which texts name their licence.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "This project is released under the Apache 2.0 license."),
    "BSD": (
        "Released under the BSD license.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"),
    "CC BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work has been dedicated to the public domain under CC0 1.0."),
    "EPL": (
        "Released under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Released under the GPL version 2."),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL version 2.1."),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "This project is available under the terms of the MIT license."),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0."),
}
# Sentences that use the same words without stating a licence.
LOOK_ALIKES = (
    "All rights reserved.", "You need a driving license to rent a car.", "The license was revoked by the council.",
    "Permission was granted by the committee.", "This work is under way.", "Released under pressure from the public.",
    "The general public is free to attend.", "Version 3 of the plan was released under the terms of the treaty.",
    "The software is subject to change.", "Copyright belongs to the author.", "It was published by the foundation.",
)
UNKNOWN = "unknown"
NONE = "none"
FAMILIES = (*TEMPLATES, NONE)

VARIATIONS = 24
MIN_SIMILARITY = 0.6
MIN_OWN_SHARE = 0.5
_TABLE_BITS = 18
_FOUND = "array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"
_FOLD = bytes(32 if i < 48 and i != 10 or 57 < i < 65 or 90 < i < 97 or 122 < i < 128 else i + 32 * (64 < i < 91)
              for i in range(256))


_LICENCE_WORDS = segment_hashes(b"license licence licensed licenced", np.array([0, 8, 16, 25]), np.array([7, 15, 24, 33]))


def _paragraphs(text: bytes, breaks: np.ndarray, first_lines: np.ndarray, starts: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """For each line that holds a word, the first line of its paragraph; ``lines`` tells each word's line.

    Widths are counted in bytes. ``first_lines`` are those that begin a text.
    """
    used, first_words = np.unique(lines, return_index=True)
    begins = np.append(0, breaks + 1)[used]
    widths = np.append(breaks, len(text))[used] - begins
    # A blank line or the start of a text ends a block.
    new_block = np.diff(used, prepend=-2) > 1
    new_block |= np.isin(used, first_lines)
    blocks = np.cumsum(new_block) - 1
    widest = np.maximum.reduceat(widths, np.flatnonzero(new_block))[blocks]
    # Words as they stand in the text, with their punctuation.
    all_starts, all_ends = word_bounds(text)
    at = np.searchsorted(all_ends, starts[first_words], side="right")
    next_word = all_ends[at] - all_starts[at]
    data = np.frombuffer(text, dtype=np.uint8)
    last = data[np.maximum(begins + widths - 1, 0)]
    wrapped = (widths[:-1] + 1 + next_word[1:] > widest[:-1]) & ~np.isin(last[:-1], np.frombuffer(b".:;!?", dtype=np.uint8))
    new = new_block.copy()
    new[1:] |= ~wrapped
    return np.repeat(used[new], np.diff(np.append(np.flatnonzero(new), len(used))))


def _grams(text: bytes, first_lines: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word pairs and triples within paragraphs, the first line of each one's paragraph, and paragraphs that name a licence."""
    folded = text.translate(_FOLD)
    starts, ends = word_bounds(folded)
    words = segment_hashes(folded, starts, ends)
    if len(words) < 2:
        return words[:0], starts[:0], starts[:0]
    breaks = np.flatnonzero(np.frombuffer(folded, dtype=np.uint8) == 10)
    lines = np.searchsorted(breaks, starts)
    used, places = np.unique(lines, return_inverse=True)
    lines = _paragraphs(text, breaks, used[:1] if first_lines is None else first_lines, starts, lines)[places]
    naming = np.unique(lines[np.isin(words, _LICENCE_WORDS)])
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    triples = mix(pairs[:-1] * np.uint64(5) + words[2:])
    same_two, same_three = lines[:-1] == lines[1:], lines[:-2] == lines[2:]
    return np.concatenate([pairs[same_two], triples[same_three]]), np.concatenate(
        [lines[:-1][same_two], lines[:-2][same_three]]), naming


@dataclass(frozen=True)
class LicenceModel:
    """Weights of known word pairs and triples per family, the bias, and which template holds which of them."""

    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: tuple[tuple[int, np.ndarray], ...]

    def _similarity(self, own: np.ndarray, family: int) -> tuple[float, bool]:
        """Largest share of word pairs and triples in common with a template, and whether that confirms the family."""
        best = (0.0, False)
        others = np.concatenate([t for label, t in self.templates if label != family])
        for label, template in self.templates:
            if label == family:
                share = len(np.intersect1d(own, template)) / min(len(own), len(template))
                only = np.setdiff1d(template, others)
                sure = share >= MIN_SIMILARITY and len(np.intersect1d(own, only)) >= MIN_OWN_SHARE * min(len(only), len(own))
                best = max(best, (share, sure), key=lambda found: (found[1], found[0]))
        return best

    def scan(self, texts: list[bytes]) -> list[list[dict]]:
        """Per text, its paragraphs that state a licence."""
        firsts = np.cumsum([0] + [t.count(b"\n") + 1 for t in texts])
        out: list[list[dict]] = [[] for _ in texts]
        grams, lines, naming = _grams(b"\n".join(texts), firsts[:-1])
        if not len(grams):
            return out
        near = np.flatnonzero(self._marks[grams >> np.uint64(64 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.grams, grams[near]), len(self.grams) - 1)
        known = self.grams[at] == grams[near]
        # Other paragraphs have the score of the bias, which says "none".
        for line in np.unique(lines[near[known]]).tolist():
            here = at[known & (lines[near] == line)]
            score = self.bias + self.weights[np.unique(here)].sum(axis=0)
            chance = np.exp(score - score.max())
            chance /= chance.sum()
            best = int(chance.argmax())
            if FAMILIES[best] != NONE:
                similarity, confirmed = self._similarity(np.unique(grams[lines == line]), best)
                if not confirmed and line not in naming:
                    continue
                text = int(np.searchsorted(firsts, line, side="right")) - 1
                out[text].append({
                    "paragraph": line - int(firsts[text]), "family": FAMILIES[best] if confirmed else UNKNOWN,
                    "probability": float(chance[best]), "similarity": similarity, "confirmed": confirmed})
        return out

    @property
    def _marks(self) -> np.ndarray:
        return _marks(self.grams.tobytes())


@lru_cache(maxsize=1)
def _marks(grams: bytes) -> np.ndarray:
    """Which leading bits occur among the known grams."""
    marks = np.zeros(1 << _TABLE_BITS, dtype=bool)
    marks[np.frombuffer(grams, dtype=np.uint64) >> np.uint64(64 - _TABLE_BITS)] = True
    return marks


def _variations(chooser: random.Random) -> Iterator[tuple[str, int]]:
    """Templates with words lost at the ends or inside and with other words around, and their shuffled words."""
    around = [w for text in LOOK_ALIKES for w in text.split()]
    for label, family in enumerate(TEMPLATES):
        for template in TEMPLATES[family]:
            yield template, label
            for _ in range(VARIATIONS):
                words = [w for w in template.split() if chooser.random() > 0.06]
                before, after = (chooser.choices(around, k=chooser.randrange(0, 9)) for _ in range(2))
                yield " ".join([*before, *words, *after]), label
                chooser.shuffle(words)
                yield " ".join(words), len(TEMPLATES)
    for text in LOOK_ALIKES:
        for _ in range(VARIATIONS // 2):
            yield text, len(TEMPLATES)
            yield " ".join(chooser.choices(around, k=12)), len(TEMPLATES)


def fit_licences(seed: int = 11, steps: int = 150) -> LicenceModel:
    """Train and calibrate the classifier on variations of the templates."""
    chooser = random.Random(seed)
    examples = [(np.unique(_grams(text.encode())[0]), label) for text, label in _variations(chooser)]
    templates = tuple((label, np.unique(_grams(text.encode())[0]))
                      for label, family in enumerate(TEMPLATES) for text in TEMPLATES[family])
    grams = np.unique(np.concatenate([g for _, g in templates]))
    seen = np.zeros((len(examples), len(grams) + 1), dtype=np.float32)
    seen[:, -1] = 1
    for row, (own, _) in zip(seen, examples, strict=True):
        row[np.flatnonzero(np.isin(grams, own))] = 1
    wanted = np.eye(len(FAMILIES), dtype=np.float32)[[label for _, label in examples]]
    kept_aside = np.arange(len(examples)) % 5 == 0
    train, truth = seen[~kept_aside], wanted[~kept_aside]
    weights = np.zeros((len(grams) + 1, len(FAMILIES)), dtype=np.float32)
    weights[-1, -1] = 2
    for _ in range(steps):
        score = train @ weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights -= 4 * (train.T @ (chance - truth) / len(train) + 1e-5 * weights)
    score = seen[kept_aside] @ weights

    def loss(scale: float) -> float:
        scaled = score * scale
        return float((np.logaddexp.reduce(scaled, axis=1) - (scaled * wanted[kept_aside]).sum(axis=1)).mean())

    weights *= min(np.arange(0.25, 4, 0.25), key=loss)
    return LicenceModel(grams, weights[:-1].astype(np.float64), weights[-1].astype(np.float64), templates)


def licence_statements(text: Column, model: LicenceModel) -> Column:
    """Array of licence statements in a text column; ``paragraph`` is the line, from 0, where it begins."""

    @F.pandas_udf(_FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([found for chunk in chunks(texts) for found in model.scan(chunk)], dtype=object)

    return scan(text.cast("binary"))
