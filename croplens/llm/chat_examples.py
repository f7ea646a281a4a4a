"""Conversations as training examples, one for every reply.

An example holds a whole conversation up to one reply in a chat template, and
marks that reply's text as the only part to learn from. A conversation that does
not end with a reply adds an example of all its turns with nothing to learn, so
no turn is lost.

A turn reads ``<turn ROLE>``, a line end, its text, ``</turn>`` and a line end.
Inside texts ``<turn`` and ``</turn`` get a backslash after ``<``, and those that
have backslashes there get one more, so both marks only ever stand for
themselves and every text comes back exactly.

Turns are taken by number, those without number first, and then by role and text.
Null texts count as empty, null roles as a turn without role. Repeated rows are
turns of their own. Examples of n turns hold about n * n / 2 turns altogether,
and one conversation has to fit in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSING = "</turn>\n"
_ROLE_CODES = (("%", "%25"), ("<", "%3C"), (">", "%3E"))


def escaped(text: Column) -> Column:
    """The text without template marks."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _opening(role: Column) -> Column:
    for char, code in _ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return F.concat(F.lit("<turn"), F.coalesce(F.concat(F.lit(" "), role), F.lit("")), F.lit(">\n"))


def turns_of(example: Column) -> Column:
    """The turns (role, text) that an example's text holds, in order."""

    def turn(part: Column) -> Column:
        opening = F.substring_index(part, ">\n", 1)
        role = F.when(F.length(opening) > len("<turn"), F.substr(opening, F.lit(len("<turn ") + 1)))
        for char, code in reversed(_ROLE_CODES):
            role = F.replace(role, F.lit(code), F.lit(char))
        return F.struct(role.alias("role"), unescaped(F.substr(part, F.length(opening) + 3)).alias("text"))

    parts = F.split(example, CLOSING, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learnt_text(example: Column, learnt: Column) -> Column:
    """The text of the reply that an example teaches; null where it teaches none."""
    return unescaped(F.substr(example, learnt["start"] + 1, learnt["end"] - learnt["start"]))


def reply_examples(turns: DataFrame, *, reply_role: str = "assistant", conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: conv_id, n_turns, text, learnt, complete.

    ``learnt`` is the part (start, end) of ``text`` to learn from, in code points
    with the end exclusive, or null. ``complete`` tells that ``text`` has all turns
    of the conversation, which is so for one example of each. Other columns of
    ``turns`` are ignored.
    """
    said = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"),
                    escaped(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    whole = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.coalesce(
        F.get("turns", i - 1)["role"] == reply_role, F.lit(False)) | (i == F.size("turns")))
    formatted = F.transform("turns", lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSING)))
    examples = whole.select("conv_id", "turns", formatted.alias("formatted"), F.explode(ends).alias("n_turns")).select(
        "conv_id", "n_turns", F.array_join(F.slice("formatted", F.lit(1), F.col("n_turns")), "").alias("text"),
        F.get("turns", F.col("n_turns") - 1).alias("last"), (F.col("n_turns") == F.size("turns")).alias("complete"))
    end = F.length("text") - len(CLOSING)
    return examples.select("conv_id", "n_turns", "text", F.when(F.col("last.role") == reply_role, F.struct(
        (end - F.length("last.text")).alias("start"), end.alias("end"))).alias("learnt"), "complete")
