"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import textwrap
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from croplens.llm import byte_pairs, contamination, licences, main_text, near_duplicates, personal_data, quality
from croplens.llm import sharding, token_files, toxicity
from croplens.llm.components import connected
from croplens.llm.queries import BYTE_RANKS, WORD_MODEL, tokenizer_file
from croplens.llm.votes import fit_votes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, placed int, row int"


def _words(chooser, n):
    return " ".join("".join(chooser.choices("abcdefgh", k=chooser.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with near copies, a long one, odd characters and blanks."""
    chooser = random.Random(5)
    out = [None, "", "  \n ", "one", "One two  three", "é ñ 🎉 x\ty\n\n", "word " * 9000]
    for _ in range(12):
        base = _words(chooser, chooser.randint(30, 200)).split()
        out.append(" ".join(base))
        for _ in range(chooser.randint(0, 4)):
            base[chooser.randrange(len(base))] = _words(chooser, 1)
            out.append(" ".join(base))
    return out + out[7:10]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, None, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def _components(texts, size, percent):
    sets = []
    for t in texts:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent", "group_rows"), [(4, 85, 10_000), (5, 80, 3)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, percent, group_rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", group_rows)
    found = near_duplicates.find_near_duplicates(docs, shingle_words=size, percent=percent)
    assert set(map(tuple, found.collect())) == _components(texts, size, percent)


def test_components_of_a_chain(spark):
    chain = list(range(40))
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame([(max(p), min(p)) for p in zip(chain, chain[1:], strict=False)], "high long, low long")
    assert sorted(map(tuple, connected(links).collect())) == [(i, 0) for i in range(1, 40)]


def test_quality_measures_and_verdicts(spark, docs):
    line = "The cat sat on the mat while rain fell on the roof all day long.\n"
    measured = quality.measure_texts([(line * 2).encode(), b"a #b$ c\n \n", b""])
    assert measured[:, :5].tolist() == [[30, 100, 0, 1, 30], [3, 5, 2, 0, 0], [0, 0, 0, 0, 0]]
    chooser = random.Random(1)
    good, bad = [_words(chooser, 60) for _ in range(80)], [_words(chooser, 60).upper() for _ in range(12)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    kept = {r.doc_id for r in quality.keep_good(rows).collect()}
    assert kept == set(range(80))
    assert quality.judge_quality(docs).count() == docs.count()


def test_votes_weigh_rules_by_agreement():
    model = fit_votes([[1, 1, 0], [0, 0, 1], [1, 1, 1], [0, 0, 0]], [40, 40, 40, 40], 0.5,
                      ((0.2, 0.6, 0.2), (0.2, 0.2, 0.6)), most_wrong=0.5)
    assert (model.posterior(np.array([[1, 1, 0], [0, 0, 1]])) > 0.5).tolist() == [True, False]


def test_personal_data(spark, docs):
    # Made-up addresses and numbers.
    text = "🎉 a@b.c_d@e.fr 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111-1111 1111 00 +1 (988) 555-2485"
    secret = 'token = "0641917ea4e9feb9cda83477b57ac2654884f485"'
    rows = spark.createDataFrame([(1, text), (2, secret), (3, "4111-1111-1111-1111, x"), (4, None)],
                                 "doc_id long, text string")
    found = personal_data.find_personal_data(rows).select("doc_id", personal_data.span_list(F.col("spans")))
    assert dict(map(tuple, found.collect())) == {
        1: "email:2:7,email:7:14,ip:15:22,ip:23:30,phone:64:81", 2: "secret:9:49", 3: "card:0:19", 4: ""}
    masked = {r.doc_id: r.text for r in personal_data.masked(rows).collect()}
    assert masked[2] == 'token = "<SECRET>"' and masked[3] == "<CARD>, x" and masked[4] is None
    assert personal_data.masked(docs).columns == docs.columns


def test_personal_data_without_exact_formats(spark):
    # Made-up people, numbers, addresses and passwords.
    texts = {
        "Call me at 030 1234567 tonight.": "Call me at <NUMBER> tonight.",
        "My phone number is 555-0134, thanks.": "My phone number is <NUMBER>, thanks.",
        "Her SSN is 078-05-1120.": "Her SSN is <NUMBER>.",
        "Account no. 12 34 56 78 90 was closed.": "Account no. <NUMBER> was closed.",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to <NUMBER> now",
        "Yesterday Maria Schmidt went home.": "Yesterday <NAME> went home.",
        "Dear Ms. Okonkwo, my name is Tariq Haddad.": "Dear Ms. <NAME>, my name is <NAME>.",
        "She lives at 42 Elm Street, Springfield, IL 62704.": "She lives at <ADDRESS>.",
        "Er wohnt in der Lindenstraße 12, 10969 Berlin.": "Er wohnt in der <ADDRESS>.",
        "J'habite 12 rue de la Paix, 75002 Paris.": "J'habite <ADDRESS>.",
        "Vive en Calle de Alcalá 45.": "Vive en <ADDRESS>.",
        "password: hunter2 or 'pin = 4711'": "password: <SECRET> or 'pin = <SECRET>'",
        "my password is Tr0ub4dor.": "my password is <SECRET>."}
    plain = ["The password is required. Password: must be long", "Dear Sir or Madam, Dear Customer,",
             "On 2020-01-02 we sold 1 234 567 units for $ 123 456 789.", "ISBN 978-3-16-148410-0, 1999-2004, 9807915762804490",
             "In 1999 Abbey Road was loud. Thomas Street is long. Ring 3 times."]
    texts |= {text: text for text in plain}
    rows = spark.createDataFrame([(text, text) for text in texts], "own string, text string")
    assert {r.own: r.text for r in personal_data.masked(rows).collect()} == texts


def test_byte_pairs_equal_the_library():
    encoder = byte_pairs.PrefixEncoder(tokenizer_file(BYTE_RANKS).read_bytes())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    chooser = random.Random(2)
    parts = [" ", "  ", "\n", "a", "It's", "Th", "é", "12", "!", "\t", "don't", "🎉", "word,", "=" * 80]
    for _ in range(200):
        text = "".join(chooser.choices(parts, k=12))
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
        edited = byte_pairs.EncodedText(encoder, text)
        edited.append(chooser.choice(parts))
        start = chooser.randint(0, len(edited.text))
        edited.replace(start, chooser.randint(start, len(edited.text)), chooser.choice(parts))
        assert edited.ids == library.encode_ordinary(edited.text)


def test_token_files_round_trip(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    model = tokenizer_file(WORD_MODEL).read_text()
    for table in (docs, docs.limit(0)):
        folder = str(tmp_path / str(table.count()))
        token_files.write_token_files(table, folder, model, 1)
        got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids))
                     for r in token_files.read_token_files(spark, folder).collect())
        tokenizer, at, want = Tokenizer.from_str(model), 0, []
        for doc_id, text in sorted(map(tuple, table.select("doc_id", F.coalesce("text", F.lit(""))).collect())):
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            want.append((doc_id, at, len(ids), np.array(ids, "<u4").tobytes()))
            at += len(ids)
        assert got == want


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs):
    # A third of the rows are one text.
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(
        F.concat(F.lit("t"), "id")).alias("text"))
    placed = [r.placed for r in sharding.shard_by_bytes(rows, 8).collect()]
    for shard in range(8):
        own = [p for p in placed if p.shard == shard]
        assert sorted(p.slot for p in own) == list(range(len(own)))
        assert abs(sum(p.size for p in own) - sum(p.size for p in placed) / 8) <= 12
    everything = sharding.shard_by_bytes(docs, 4).collect()
    assert len(everything) == docs.count()
    assert {r.placed.text_crc32 for r in everything} == {zlib.crc32((r.text or "").encode()) for r in everything}
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_items_are_found_inside_long_texts(spark, docs):
    chooser = random.Random(8)
    items = [_words(chooser, n) for n in (12, 20, 33, 60)] + ["too short", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    around = [_words(chooser, 3000) for _ in range(9)]
    changed = items[3].split()
    changed[30] = "changed"
    rows = [(i, f"{around[i]} {item.upper()}\n{around[i + 1]}") for i, item in enumerate([*items[:4], " ".join(changed)])]
    rows += [(8, around[8]), (9, items[2][: len(items[2]) // 2]), (10, None)]
    found = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", F.explode(contamination.contained_items(F.col("text"), table)).alias("x"))
    assert set(map(tuple, found.select("doc_id", "x.item_id").collect())) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)}
    assert contamination.without_items(docs, table).columns == docs.columns


def test_main_text_of_unseen_pages():
    labeller = main_text.fit_labeller()
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/a">A</a></nav>
    <article><h1>Storm &amp; sea</h1><p>The <b>wind</b>\n rose<br>at noon.<p>It fell at night.</article>
    <div class="comments"><p>Nice.</p></div><footer>&copy; Page</footer>"""
    assert labeller.main_text(page) == "Storm & sea\n\nThe wind rose at noon.\n\nIt fell at night."
    assert [labeller.main_text(p) for p in (None, "", "<p>x", "<!-- open")] == ["", "", "x", ""]


@pytest.mark.parametrize("head", [
    "<head><meta charset=utf-8><title>The <p> tag</title><link rel=icon>", "<head><title>Fog", "<title>Fog",
    "<head><noscript><img src=a><p>No scripts?</p></noscript><title>Fog</title>", "<head><noscript><p>No scripts?",
    "<head><template><body><p>Later</template>"])
def test_main_text_below_an_open_head(head):
    labeller = main_text.fit_labeller()
    text = "<article><h1>Storm</h1><p>The wind rose at noon.</article>"
    assert labeller.main_text(f"<html>{head}<body>{text}") == "Storm\n\nThe wind rose at noon."
    if not head.endswith("scripts?"):
        assert labeller.main_text(f"<html>{head}{text}") == "Storm\n\nThe wind rose at noon."


def test_main_text_right_after_the_title():
    assert main_text.fit_labeller().main_text("<head><title>Fog</title>\nThe wind rose at noon.") == "The wind rose at noon."


def test_licences(spark, docs):
    model = licences.fit_licences()
    texts = [b"Some text.\nThe code is released under the MIT License.\nMore.", b"I lost my driving license.", b""]
    found = model.scan(texts)
    assert [(f["paragraph"], f["family"], f["confirmed"]) for f in found[0]] == [(1, "MIT", True)]
    assert found[1:] == [[], []]
    assert docs.select(licences.licence_statements(F.col("text"), model)).count() == docs.count()


def test_the_shortest_items_are_all_found(spark):
    chooser = random.Random(8)
    items = [(i, _words(chooser, 5 + i % 4)) for i in range(400)]
    rows = [(i, f"{_words(chooser, chooser.randrange(60))} {text.upper()} {_words(chooser, chooser.randrange(60))}") for i, text in items]
    table = spark.createDataFrame([*items, (-1, "too few words"), (-2, ""), (-3, None)], "item_id long, text string")
    docs = spark.createDataFrame([*rows, (-1, "too few words"), (-2, ""), (-3, None)], "doc_id long, text string")
    found = docs.select("doc_id", F.explode(contamination.contained_items(F.col("text"), table)).alias("x")).select("doc_id", "x.item_id")
    assert sorted(map(tuple, found.collect())) == [(i, i) for i in range(400)]
    nothing = docs.select(F.size(contamination.contained_items(F.col("text"), table.where("false"))).alias("n"))
    assert nothing.where("n = 0").count() == len(rows) + 3


NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:",
    "LGPL": "This library is licensed under the GNU Lesser General Public License, version 3.",
}


@pytest.mark.parametrize("family", NOTICES)
def test_wrapped_notices_are_found_at_every_width(family):
    model = licences.fit_licences()
    for width in range(40, 90):
        for mark in ("", "# "):
            lines = [mark + line for line in textwrap.wrap(NOTICES[family], width)]
            text = "\n".join(["Some words before.", "", *lines, "", "And some after."]).encode()
            found = model.scan([b"Other text", text])
            assert found[0] == [] and [(f["paragraph"], f["family"]) for f in found[1] if f["confirmed"]] == [(2, family)], (width, found)


def test_listed_and_unlisted_licences():
    model = licences.fit_licences()
    listed = b"- Released under the MIT License\n- Licensed under CC BY-SA 4.0\n- Licensed under the Apache License, Version 2.0"
    unlisted = b"Released under the Artistic Public License 2.0."
    found = model.scan([listed, unlisted, b"Released under the Eclipse Public License 2.0.", b"", b"\n\n", b"word"])
    assert [[f["family"] for f in text] for text in found] == [["MIT", "CC BY-SA", "Apache"], ["unknown"], ["EPL"], [], [], []]


def test_words_that_differ_at_the_end_only(spark):
    chooser = random.Random(6)
    # Made-up compounds: one ending stands for an insult.
    rows = [(i, f"{_words(chooser, 30)} undercarriage{'zorgumhead' if i % 4 == 0 else 'assembling'} {_words(chooser, 9)}", int(i % 4 == 0))
            for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 400"), table.where("doc_id < 400"))
    scored = table.where("doc_id >= 400").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)


def test_toxicity_on_held_out_texts(spark):
    chooser = random.Random(4)
    # Made-up words stand for insults.
    rows = []
    for i in range(600):
        words = _words(chooser, 40).split()
        if i % 6 == 0:
            words[3::12] = [chooser.choice(["zorgum", "zorgish", "krubble"]) for _ in words[3::12]]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = table.where("doc_id < 400")
    model = toxicity.fit_toxicity(train, train.where("doc_id % 2 = 0"))
    scored = table.where("doc_id >= 400").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    right = [(r.score >= 0.5) == bool(r.toxic) for r in scored.collect()]
    assert sum(right) >= 0.95 * len(right)
    blank = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r[0] <= 1 for r in blank.select(toxicity.toxicity_score(F.col("text"), model)).collect())


def test_partners_by_size_and_place():
    chooser = random.Random(6)
    for _ in range(300):
        rows = sorted((chooser.randint(0, 3), n := chooser.randint(1, 12), chooser.randint(0, n - 1)) for _ in range(9))
        group, n, at = np.array(rows, dtype=np.int64).T

        def fits(a, b, rows=rows):
            (g, n, i), (h, m, j) = rows[a], rows[b]
            return a != b and g == h and 180 * min(n - i, m - j) >= 80 * (n + m)

        assert near_duplicates._has_partner(80, group, n, at).tolist() == [
            any(fits(a, b) for b in range(9)) for a in range(9)]
