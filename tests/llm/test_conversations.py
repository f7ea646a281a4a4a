"""Chat examples and conversation repair on small made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from croplens.llm.chat_examples import learnt_text, reply_examples, turns_of
from croplens.llm.conversation_repair import lightest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, learnt int, turns string"


def _table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)


def test_every_reply_has_its_own_example(spark):
    chooser = random.Random(3)
    parts = ["<turn user>\n", "</turn>\n", "\\", "<", "turn", "/turn", "<\\turn", "<\\\\/turn", ">\n", " a", "é🎉", "$1"]
    texts = ["".join(chooser.choices(parts, k=8)) for _ in range(60)] + [None, ""]
    roles = ["user", "assistant", "system", None, "a>\nb%3E</turn", ""]
    rows = [(i // 6, i % 6, chooser.choice(roles), text) for i, text in enumerate(texts)]
    rows += [(50, 0, "user", "Hi"), (50, None, "system", "Be nice."), (50, 1, "assistant", "Yes?"), (50, 2, "user", "No."),
             (51, 0, "assistant", "Hello"), (51, 0, "assistant", "Hello"), (None, 0, "user", "Lost")]
    examples = reply_examples(_table(spark, rows)).select(
        "*", turns_of(F.col("text")).alias("said"), learnt_text(F.col("text"), F.col("learnt")).alias("reply")).collect()
    for conv in {row[0] for row in rows}:
        own = [(role, text or "") for _, turn, role, text in sorted(
            (r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))]
        found = sorted((e for e in examples if e.conv_id == conv), key=lambda e: e.n_turns)
        assert [e.n_turns for e in found] == [i for i, (role, _) in enumerate(own, 1) if role == "assistant" or i == len(own)]
        for e in found:
            assert list(map(tuple, e.said)) == own[: e.n_turns]
            role, text = own[e.n_turns - 1]
            assert e.reply == (text if role == "assistant" else None)
            assert e.complete == (e.n_turns == len(own))
    text = next(e.text for e in examples if e.conv_id == 50 and not e.complete)
    assert text == "<turn system>\nBe nice.</turn>\n<turn user>\nHi</turn>\n<turn assistant>\nYes?</turn>\n"


def test_no_conversations(spark):
    assert reply_examples(_table(spark, [])).collect() == []
    assert repair_conversations(_table(spark, [])).collect() == []


def _all_repairs(rows):
    """Cost and audit of every way to edit the rows with at most three inserted turns between them."""
    inserts = [list(p) for n in range(4) for p in itertools.product("ua", repeat=n)]
    edits = []
    for role, fault in rows:
        late = fault == "t"
        kept = [] if fault == "x" else [(late, "K", role), (2 + late, "R", "u"), (2 + late, "R", "a")]
        edits.append([(3, "D", ""), *kept])
    for gaps in itertools.product(inserts, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 3:
            continue
        for chosen in itertools.product(*edits):
            roles, audit, cost = "".join(gaps[0]), "I" * len(gaps[0]), 2 * len(gaps[0])
            for (added, edit, role), gap in zip(chosen, gaps[1:], strict=True):
                roles += role + "".join(gap)
                audit += edit + "I" * len(gap)
                cost += added + 2 * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


def test_repairs_are_the_cheapest_of_all():
    kinds = [(role, fault) for role in "sua?" for fault in "xt-"]
    patterns = [(), *((k,) for k in kinds), *itertools.product(kinds, repeat=2)]
    patterns += random.Random(4).sample(list(itertools.product(kinds, repeat=3)), 60)
    for rows in patterns:
        assert lightest_repair("".join(map("".join, rows))) == min(_all_repairs(rows))


@pytest.mark.parametrize(("rows", "expected"), [
    ([(0, "system", "Be nice."), (1, "user", "Hi."), (3, "assistant", "Yes")],
     (1, 0, 0, 1, 0, 1, "KKK", [("system", "Be nice."), ("user", "Hi."), ("assistant", "Yes")])),
    ([(0, "user", "Hi."), (0, "user", "Hi."), (1, "user", "Well!")],
     (0, 0, 1, 0, 2, 5, "KDR", [("user", "Hi."), ("assistant", "Well!")])),
    ([(None, None, None), (1, "assistant", "Yes? \n")], (0, 1, 0, 0, 1, 5, "DIK", [("user", ""), ("assistant", "Yes? \n")])),
    ([(1, "user", " \t")], (0, 1, 0, 0, 0, 3, "D", []))])
def test_repaired_turns(spark, rows, expected):
    found = repair_conversations(_table(spark, [(9, *row) for row in rows])).first()
    assert (*found[1:-1], list(map(tuple, found.repaired))) == expected


def test_long_conversations_are_repaired():
    cost, audit = lightest_repair("u-a-u-" * 400)
    assert cost > 0 and len(audit.replace("I", "")) == 1200
