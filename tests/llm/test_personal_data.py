"""Personal data against plain Python on random texts, and in texts with very many matches. All data are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from croplens.llm import personal_data


def _luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) <= 255 for n in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)}


def _exact(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, valid)) in enumerate(RULES.items())
             for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(name for _, _, name in sorted(found))


def _found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    exact = F.filter("spans", lambda s: s["kind"] < len(RULES))
    return dict(map(tuple, personal_data.find_personal_data(rows).select("doc_id", personal_data.span_list(exact)).collect()))


def test_exact_kinds_equal_plain_patterns(spark):
    chooser = random.Random(11)
    parts = [*"0123456789", *".-+ @()", "a", "é", "🎉", "4111 1111 1111 1111", "+1 (988) 555-2485", "10.0.0.1", "a@b.cd", "\n", "12"]
    texts = ["".join(chooser.choices(parts, k=chooser.randint(1, 60))) for _ in range(2000)]
    assert _found(spark, texts) == dict(enumerate(map(_exact, texts)))


def test_texts_with_very_many_matches(spark):
    texts = [("12 " * 100_000, "card", 0), ("7" * 300_000, "ip", 0), ("Phone: " + "12-" * 50_000, "number", 0),
             ("anna.b@example.org " * 30_000, "email", 30_000), ("a@b" + ".c" * 50_000, "email", 1),
             ("1.2.3.4." * 20_000, "ip", 20_000), ("+1 (" * 50_000, "phone", 0), ("Maria Schmidt, " * 3_000, "name", 3_000),
             ("A1" * 100_000, "secret", 1)]
    table = spark.createDataFrame(texts, "text string, kind string, n int").repartition(9)
    masked = personal_data.masked(table).select("kind", "n", F.regexp_count("text", F.concat(F.lit("<"), F.upper("kind"), F.lit(">"))))
    assert all(n == found for _, n, found in masked.collect())
