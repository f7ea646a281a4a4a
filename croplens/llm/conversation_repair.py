"""Repair of conversations whose turns are missing, repeated, blank or out of order.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn. The cheapest edits that make one are found as the
lightest derivation of a goal: an item states that the first rows of a conversation
are repaired and which turn has to follow; a deduction takes such an item together
with the next row, and keeps it, changes its role or deletes it, or inserts an empty
turn. Each deduction adds to the cost and to the end of the audit, the edits'
initials, so what it yields always comes after what it was made from. Items are
therefore final when the agenda gives them out in the order of (cost, audit), and
the first complete one is the answer.

Rows are taken by turn number, those without number first, then by role and text.
Null texts count as blank; a role counts by its first letter, a null one has none.
One conversation has to fit in one row; only two letters per turn are handed to
Python, and equal patterns are solved once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What the initial of the next turn makes of the state: nothing yet, after a system, a user's, an assistant's turn.
NEXT_STATE = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
COMPLETE_STATES = ("", "a")
_MUST_GO, _TRUNCATED, _SOUND = "x", "t", "-"
_BLANKS = " \t\n\x0b\x0c\r"


def _deductions(done: int, state: str, rows: str) -> Iterator[tuple[int, str, int, str]]:
    """What follows from ``done`` repaired rows in a state: (rows done, state, added cost, edit's initial)."""
    role, fault = rows[2 * done : 2 * done + 2] or ("", "")
    if role:
        yield done + 1, state, DELETE_COST, "D"
    for initial in "sua":
        if (after := NEXT_STATE.get((state, initial))) is None:
            continue
        if role and fault != _MUST_GO:
            kept = TRUNCATED_COST if fault == _TRUNCATED else 0
            if role == initial:
                yield done + 1, after, kept, "K"
            elif initial != "s":
                yield done + 1, after, REROLE_COST + kept, "R"
        if initial != "s":
            yield done, after, INSERT_COST, "I"


@lru_cache(maxsize=50_000)
def lightest_repair(rows: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, the first in ASCII order among equals.

    ``rows`` has two characters per row: its role's initial, and ``x`` for a row
    that has to go, ``t`` for a truncated one or ``-``.
    """
    agenda, final = [(0, "", 0, "")], set()
    while True:
        cost, audit, done, state = heapq.heappop(agenda)
        if 2 * done == len(rows) and state in COMPLETE_STATES:
            return cost, audit
        if (done, state) in final:
            continue
        final.add((done, state))
        for after, to, added, edit in _deductions(done, state, rows):
            if (after, to) not in final:
                heapq.heappush(agenda, (cost + added, audit + edit, after, to))


def _repairs(rows: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([lightest_repair(r) for r in rows], columns=["cost", "audit"])


def _count(values: Column, wanted: str) -> Column:
    return F.size(F.filter(values, lambda v: v == wanted)).cast("long")


def _apply(turns: Column, audit: Column) -> Column:
    """The turns (role, text) that the edits leave."""
    system_turns = F.length(F.replace(audit, F.lit("D"), F.lit(""))) % 2

    def edited(edit: Column, i: Column) -> Column:
        so_far = F.substr(audit, F.lit(1), i + 1)
        row = F.get(turns, F.length(F.replace(so_far, F.lit("I"), F.lit(""))) - 1)
        place = F.length(F.replace(so_far, F.lit("D"), F.lit(""))) - system_turns
        role = F.when(edit == "K", row["role"]).when(place % 2 == 1, "user").otherwise("assistant")
        return F.when(edit != "D", F.struct(role.alias("role"), F.when(edit == "I", "").otherwise(row["text"]).alias("text")))

    edits = F.filter(F.split(audit, ""), lambda e: e != "")
    return F.filter(F.transform(edits, edited), lambda t: t.isNotNull())


def repair_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation with its faults, its cheapest repair and the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (same role and text
    as an earlier row) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count
    rows by their first fault in this order; ``illegal`` counts neighbours whose roles
    may not follow each other. ``cost`` and ``audit`` describe the repair, ``repaired``
    is its array of (role, text). Other columns of ``turns`` are ignored.
    """
    row = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    whole = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    said = whole.withColumn("said", F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))))
    fault = F.transform("said", lambda t, i: F.when(F.rtrim(t["text"], F.lit(_BLANKS)) == "", "blank").when(
        F.array_position("said", t) <= i, "duplicate").when(
        ~F.right(F.rtrim(t["text"], F.lit(_BLANKS)), F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    initials = F.transform("said", lambda t: F.when(t["role"] == "", " ").otherwise(F.left(t["role"], F.lit(1))))
    judged = said.withColumns({"faults": fault, "initials": initials})

    code = F.transform("faults", lambda f: F.when(f.isin("blank", "duplicate"), _MUST_GO).when(
        f == "truncated", _TRUNCATED).otherwise(_SOUND))
    rows = F.array_join(F.zip_with("initials", code, lambda a, b: F.concat(a, b)), "")
    numbers = F.filter(F.transform("turns", lambda t: t["turn"]), lambda n: n.isNotNull())
    follows = F.zip_with("initials", F.slice("initials", F.lit(2), F.size("initials")), lambda a, b: F.concat(a, b))
    solved = judged.withColumn("repair", F.pandas_udf(_repairs, "cost long, audit string")(rows))
    return solved.select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)),
                   F.lit(0)).cast("long").alias("gaps"),
        *(_count(F.col("faults"), name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.size(F.filter(follows, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "repair.cost", "repair.audit", _apply(F.col("said"), F.col("repair.audit")).alias("repaired"))
