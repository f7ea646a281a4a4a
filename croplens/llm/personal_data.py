"""Personal data and secrets in texts, with Spark SQL expressions only.

Addresses, IP numbers, card numbers and phone numbers have exact formats and are
found by pattern and checksum. Secrets, names, postal addresses and other personal
numbers have none: any long run of letters and digits is a candidate, and so is
what ``personal_clues`` describes. Three labelers vote on each candidate: known
formats, a gazetteer of cue words before it, and its make-up.
Expectation-maximisation weighs the labelers of each kind by their agreement over
the whole corpus, and the resulting probabilities train a logistic classifier on
the candidate's own features, which makes the decision. Vote and feature
combinations are counted by Spark; only that small table reaches the driver.

Positions count code points, the end exclusive. Null and empty texts hold
nothing. All rows and columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.llm.personal_clues import CLUES
from croplens.llm.votes import fit_votes

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Kinds in their fixed order. An address starts where its local part starts or the last address ended,
# which finds the same matches as trying every position. Repeated groups never give back what they took, as
# Java would otherwise go one call deeper for every repetition.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = "secret"
# Candidates by their column, in the order in which they win over later ones that overlap them.
GUESSES = (SECRET, *CLUES)
KINDS = (*PATTERNS, SECRET, *(clues.kind for clues in CLUES.values()))

_SECRET_CHARS = "[A-Za-z0-9_/+-]"
CANDIDATE = (rf"(?<!{_SECRET_CHARS})(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z]){_SECRET_CHARS}{{16,}}+")
# What stands before a secret, and before other long codes.
SECRET_CUES = "password|passwd|pwd|passphrase|token|secret|credential|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth"
OTHER_CUES = "commit|sha1|sha256|md5|checksum|version|order|invoice|isbn|doi|ref|id"
# Shares of abstentions, 0 and 1 votes expected on other codes and on secrets.
EXPECTED_VOTES = ((0.6, 0.38, 0.02), (0.4, 0.02, 0.58))

_SPAN = "struct<start: int, kind: int, end: int, value: string, before: string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(values: Column) -> Column:
    """A non-empty array in about as many parts as each of them has elements."""
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(values), size), lambda at: F.slice(values, at, size))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Totals of whole numbers up to every element, block by block, as appending copies what is there already."""

    def totals(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, v: F.array_append(
            done, combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), v)))

    def joined(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), totals(F.transform(parts, lambda p: F.try_element_at(p, F.lit(-1)))))
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, total: F.transform(
            part, lambda v: combine(total, v))))

    return _bound(values, lambda v: F.when(F.size(v) > 100, _bound(F.transform(_blocks(v), totals), joined)).otherwise(totals(v)))


def _located(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches, from the lengths of the matches and of the text between them."""
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, v: F.struct(
        (F.length(b) + F.length(v)).alias("step"), v.alias("value"), F.lower(F.right(b, F.lit(40))).alias("before")))

    def spans(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: p["step"]), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["value"], p["before"]))

    return F.when(F.size(found) > 0, _bound(pairs, spans)).otherwise(F.array()).cast(f"array<{_SPAN}>")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid_spans(spans: Column, kind: str) -> Column:
    """The spans that pass the checks a pattern cannot state."""

    def valid(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            return span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if kind == "card":
            return F.length(digits).between(14, 19) & _luhn(digits)
        return F.length(digits).between(10, 15)

    if kind in CLUES:
        return F.filter(spans, CLUES[kind].in_question)
    return F.filter(spans, valid) if kind in ("ip", "card", "phone") else spans


def _votes(span: Column, guess: str) -> Column:
    """Votes on a candidate: 1 for a secret, 0 for another code, -1 to abstain."""
    if guess in CLUES:
        return CLUES[guess].votes(span)
    value, before = span["value"], span["before"]
    known = F.when(value.rlike("^(?:AKIA|ASIA)[0-9A-Z]{16}$|^(?:ghp|xox[bp]|sk|pk)[_-]|^[0-9a-f]{16,}$"), 1).when(
        value.rlike("^[A-Za-z]+[_/+-]*[0-9]+$|^[0-9]+[_/+-]*[A-Za-z]+$|^[a-z0-9]+(?:[-/][a-z]+){2,}"), 0)
    cue = F.when(before.rlike(rf"(?:{SECRET_CUES})[^a-z0-9]{{0,6}}$"), 1).when(
        before.rlike(rf"(?:^|[^a-z])(?:{OTHER_CUES})[^a-z0-9]{{0,4}}$"), 0)
    switches = F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) - 1
    make_up = F.when(switches >= 5, 1).when(switches <= 1, 0)
    return F.array(*(F.coalesce(vote, F.lit(-1)) for vote in (known, cue, make_up)))


def _features(span: Column, guess: str) -> Column:
    """Yes-or-no features of a candidate for the final classifier."""
    if guess in CLUES:
        return CLUES[guess].features(span)
    value, before = span["value"], span["before"]
    return F.array(
        F.length(value) >= 32, value.rlike("^[0-9a-f]+$"), value.rlike("^[0-9A-Z]+$"), value.rlike("[_/+-]"),
        value.rlike("(?:[0-9]+[A-Za-z]+){3}"), before.rlike("[=:\"'] ?$"),
        before.rlike(rf"(?:{SECRET_CUES})[^a-z0-9]{{0,6}}$"))


def _fit_logistic(features: np.ndarray, belief: np.ndarray, weight: np.ndarray) -> list[float]:
    """Weights, the last for the constant, that reproduce the given probabilities best."""
    seen = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    out = np.zeros(seen.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-seen @ out))
        slope = seen.T @ (weight * (belief - chance)) - 0.1 * out
        bend = (seen * (weight * chance * (1 - chance))[:, None]).T @ seen + 0.1 * np.eye(len(out))
        out += np.linalg.solve(bend, slope)
    return out.tolist()


def fit_guesses(spotted: DataFrame) -> dict[str, list[float]]:
    """Weights of each kind's classifier, from all candidates in the columns ``GUESSES``."""
    span = F.col("span")

    def by_guess(made: Callable[[Column, str], Column]) -> Column:
        return F.coalesce(*(F.when(span["kind"] == len(PATTERNS) + i, made(span, g)) for i, g in enumerate(GUESSES)))

    rows = spotted.select(F.explode(F.concat(*GUESSES)).alias("span")).groupBy(
        span["kind"].alias("kind"), by_guess(_votes).alias("votes"), by_guess(_features).alias("features")).count().collect()
    weights = {}
    for i, guess in enumerate(GUESSES):
        if own := [row for row in rows if row["kind"] == len(PATTERNS) + i]:
            counts = np.array([row["count"] for row in own], dtype=np.float64)
            votes = np.array([row["votes"] for row in own])
            model = fit_votes(votes, counts, 0.5, EXPECTED_VOTES, most_wrong=0.05)
            weights[guess] = _fit_logistic(np.array([row["features"] for row in own]), model.posterior(votes), counts)
    return weights


def _likely(guess: str, weights: list[float]) -> Column:
    """The candidates of a column that its classifier accepts."""

    def accepted(span: Column) -> Column:
        features = _features(span, guess)
        return sum((F.when(features[i], w).otherwise(0.0) for i, w in enumerate(weights[:-1])), F.lit(weights[-1])) >= 0

    return F.filter(guess, accepted)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``spans`` array of (start, kind, end), by start; ``kind`` is an index into ``KINDS``.

    An input column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(own.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = {**PATTERNS, SECRET: CANDIDATE, **{guess: clues.pattern for guess, clues in CLUES.items()}}
    matched = rows.withColumns({
        kind: F.when(F.col("text").contains("@"), F.regexp_extract_all("text", F.lit(p), 0)).otherwise(
            F.array().cast("array<string>")) if kind == "email" else F.regexp_extract_all("text", F.lit(p), 0)
        for kind, p in patterns.items()})
    spotted = matched.select("row", *(
        _valid_spans(_located(F.col("text"), F.col(kind), p, i), kind).alias(kind)
        for i, (kind, p) in enumerate(patterns.items())))
    weights = fit_guesses(spotted)
    none = F.array().cast(f"array<{_SPAN}>")

    def add_apart(done: Column, more: Column) -> Column:
        """Spans of one kind, which never overlap each other, where nothing is found yet."""
        return _bound(done, lambda d: F.concat(d, F.filter(more, lambda s: ~F.exists(
            d, lambda other: (other["start"] < s["end"]) & (s["start"] < other["end"])))))

    spans = F.concat(none, *PATTERNS)
    for guess, w in weights.items():
        spans = add_apart(spans, _likely(guess, w))
    return spotted.select("row.*", F.array_sort(F.transform(
        spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the first one's."""
    kinds = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))

    def covered(ends: Column) -> Column:
        places = F.zip_with(spans, F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(ends)), lambda s, at: F.struct(
            s["start"], s["kind"], at.alias("at"), F.greatest(at, s["end"]).alias("end")))
        return F.concat(F.array_join(_bound(places, lambda p: F.transform(_blocks(p), block)), ""),
                        F.substr(text, F.try_element_at(ends, F.lit(-1)) + 1))

    def block(places: Column) -> Column:
        # Finding a place in a text takes as long as what is before it, so each block of spans has its own part.
        first = F.get(places, F.lit(0))["at"]
        part = F.substr(text, first + 1, F.try_element_at(places, F.lit(-1))["end"] - first)
        return _bound(part, lambda own: F.array_join(F.transform(places, lambda p: F.when(p["start"] >= p["at"], F.concat(
            F.substr(own, p["at"] - first + 1, p["start"] - p["at"]), F.get(kinds, p["kind"]))).otherwise("")), ""))

    ends = F.transform(spans, lambda s: s["end"])
    return F.when(F.size(spans) > 0, _bound(_running(ends, F.greatest), covered)).otherwise(text)


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and secrets in the text replaced by their kind."""
    found = find_personal_data(docs.select(F.struct("*").alias("own"), F.col(text).alias("text")))
    return found.select("own", mask(F.col("text"), F.col("spans")).alias("masked")).select(*(
        F.col("masked").alias(c) if c == text else F.col(f"own.`{c}`") for c in docs.columns))
