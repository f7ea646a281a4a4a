"""Phrase mining against a count of all phrases in plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from croplens.llm import phrases
from croplens.llm.storage import LARGE_ROWS, written

SCHEMA = "doc_id long, lang string, text string, n long, words string, score int"


def _brute_force(rows, at_least, percent, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        rated = []
        for phrase, a in found.items():
            if a < at_least or len(phrase) < 2:
                continue
            around = [n for other, n in found.items() if n >= at_least and len(other) > len(phrase) and any(
                other[i : i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * n >= percent * a for n in around):
                continue
            score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                        for k in range(1, len(phrase)))
            rated.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("stretch", "bits"), [(1 << 23, 1 << 26), (500, 64)])
def test_collocations_equal_all_counts(spark, monkeypatch, stretch, bits):
    monkeypatch.setattr(phrases, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    chooser = random.Random(7)
    vocabulary = ["New", "york", "city", "the", "of", "a", "é", "ÉT", "x.y", " ", "\U0001f389", "ﬁ"]
    rows = []
    for i in range(300):
        text = "".join(chooser.choice(vocabulary) + chooser.choice([" "] * 12 + ["\t", ", ", "\n", "  "]) for _ in range(40))
        rows.append((chooser.choice(["en", "de", None]), text.replace("york a", "New York City") * (1 + i % 2)))
    rows += [("en", None), ("en", ""), ("fr", " . "), ("xx", "one two"), *rows[:20]]
    table = spark.createDataFrame([(i, lang, text, 1, "w", 2) for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(4)
    got = sorted(map(tuple, phrases.collocations(table, at_least=5, best=60).collect()))
    assert got == _brute_force(rows, 5, 80, 60)


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_of_a_frequent_phrase_are_put_together_once(spark, monkeypatch):
    """However many stretches of text hold a phrase, it is one row."""
    monkeypatch.setattr(phrases, "STRETCH_BYTES", 50)
    texts = spark.createDataFrame([("en", "we met again at noon")] * 400, "lang string, text string").repartition(4)
    found, _, _ = phrases.frequent_phrases(texts, 30)
    rows = [(len(r.words), r.n) for r in found.collect()]
    assert sorted(rows) == sorted((size, 400) for size in range(1, 5) for _ in range(6 - size))


def test_large_rows_are_written_in_small_groups(spark):
    """A task's memory must not grow with the rows that it writes."""
    rows = spark.range(0, 60, 1, 1).selectExpr(
        "id", "array_join(transform(sequence(1, 30000), x -> sha2(string(id * 100000 + x), 256)), '') as data")
    table = written(rows, "large-rows", options=LARGE_ROWS)
    groups = pq.ParquetFile(table.inputFiles()[0].removeprefix("file://")).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) < 30
    assert table.count() == 60
