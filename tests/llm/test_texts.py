"""Operators on texts against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from prodlens.llm import decontaminate, language, licences, mixing, neardup, repeats
from prodlens.llm.jobs import mixed

DOCS = "doc_id long, text string, found string, n_words string"


def words(n: int, salt: str) -> list[str]:
    return [hashlib.md5(f"{salt}{i}".encode()).hexdigest()[:5] for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, blank, copies, shared passages, one long text, clashing column names."""
    a, b, c = words(60, "a"), words(80, "b"), words(50, "c")
    texts = [None, "", " \n\t ", "one", " ".join(a), " ".join(a), " ".join(b[:40] + a[5:50] + b[40:]), "\n".join(c) + "  ",
             " ".join(c[:20] + ["Ünï"] + c[20:]), " ".join(c + c), " ".join(words(30_000, "long") + a[:36]), "x " * 100, "x " * 100]
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


def test_repeated_windows_go_to_the_word(docs):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    seen = Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    for r in repeats.remove_repeats(docs).collect():
        w = texts[r.doc_id]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = [x for i, x in enumerate(w) if i not in gone]
        assert (r.found.n_words, r.found.n_removed) == (len(w), len(gone))
        assert r.found.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert (r.found.kept_text or "").split() == kept and (gone or r.found.kept_text == r.text)
        assert r.n_words == "kept"


@pytest.mark.parametrize("at_once", [decontaminate.MAX_BENCHMARK_BYTES, 150])
def test_benchmark_words_match_a_plain_search(spark, docs, at_once, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_BENCHMARK_BYTES", at_once)  # 150 bytes: the benchmark is searched for in parts
    a, c = words(60, "a"), words(50, "c")
    items = [(1, " ".join(a[10:30]).upper()), (2, " ".join(c[18:22])), (3, None), (4, "..."), (10, " ".join(c[18:22])), (None, "one"), (5, "one!")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[i:i + 13]): set() for k, t in items if k and (w := split(t)) for i in range(max(1, len(w) - 12))}
    for k, t in items:
        for i in range(max(1, len(split(t)) - 12)):
            if k and split(t):
                windows[tuple(split(t)[i:i + 13])].add(str(k))
    found = {r.doc_id: r.overlap for r in decontaminate.benchmark_overlap(docs, bench, ["doc_id"], name="overlap").collect()}
    for r in docs.collect():
        w, hit, names = split(r.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        got = found[r.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(w), len(hit), sorted(names)), r.doc_id
    assert found[4].longest == 20
    kept = decontaminate.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.where("doc_id in (3, 4, 5)").count() == 0
    assert decontaminate.remove_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_near_duplicates_share_a_class(spark):
    base = words(300, "n")
    edited = [" ".join(base[:i * 9] + ["new" + str(i)] + base[i * 9 + 1:]) for i in range(25)]
    texts = [None, "", None, "two words", "TWO words!", " ".join(base), *edited, " ".join(words(300, "m")), " ".join(base[:150] + words(150, "k"))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in neardup.group_near_duplicates(table).collect()}
    assert len(got) == len(texts)
    assert [got[i] for i in range(5)] == [0, 1, 2, 3, 3]
    assert {got[i] for i in range(5, 31)} == {5} and got[31] == 31 and got[32] == 32
    assert neardup.group_near_duplicates(table.limit(0)).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark):
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "жзийк"}
    rows = []
    for i in range(240):
        lang = [*alphabets][i % 3]
        letters = alphabets[lang]
        text = " ".join("".join(letters[int(c, 16) % 5] for c in w) for w in words(12, f"{lang}{i}"))
        rows.append((i, text, None if i % 17 == 0 else lang, lang))
    rows += [(900, None, "aa", "und"), (901, "12 34 !", "bb", "und"), (902, "", None, "und")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    model = language.train(table, ~language.held_out())
    got = language.identify(table, model).where(language.held_out() | (F.col("truth") == "und"))
    assert got.where("truth = found.lang").count() >= 0.95 * got.count()
    assert got.where("truth = 'und' and (found.lang <> 'und' or found.score <> 0)").count() == 0
    assert got.where("found.score not between 0 and 1").count() == 0
    nothing = language.train(table.limit(0), F.lit(True))
    assert {r.lang for r in language.identify(table, nothing, ["doc_id"]).select("found.lang").collect()} == {"und"}


def test_licence_notices_are_found_and_prose_is_not(spark):
    prose = "\n".join(" ".join(words(12, f"p{i}")) for i in range(40))
    texts = [prose, prose + "\nReleased under the MIT License.\nend", "Licensed under CC BY-NC 4.0.", None, "", "the License of the work"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.family, x.paragraph) for x in r.licences] for r in licences.find_licences(table, licences.train_licences(table)).collect()}
    assert got == {0: [], 1: [("MIT", 40)], 2: [("CC-BY-NC", 0)], 3: [], 4: [], 5: []}


def test_the_mix_counts_words_whatever_separates_them(spark):
    texts = {" \n\t ": 0, "": 0, None: 0, "\nSphinx\n  of": 2, "black\u00a0quartz judge": 2, "my\r\nvow ": 2}
    table = spark.createDataFrame([(i, t, "en", "src0") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.text: r.mix.tokens for r in mixed(table, ["text"]).collect()} == texts


def test_the_mix_has_the_target_shares(spark):
    rows = [(i, "ab"[i % 7 > 4], [None, "x", "y"][i % 3], 10 + i % 5) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, mix int")
    targets = {"source": {"a": 1.0, "b": 1.0}, "lang": {"x": 3.0, "y": 1.0, "absent": 5.0}}
    got = mixing.mix(table, {"source": F.col("source"), "lang": F.col("lang")}, targets, F.col("mix"), name="m")
    total = got.agg(F.sum(F.expr("m.tokens * m.chance"))).first()[0]
    share = lambda d: {r[0]: r[1] / total for r in got.groupBy(f"m.{d}").agg(F.sum(F.expr("m.tokens * m.chance"))).collect()}
    assert share("source") == pytest.approx({"a": 0.5, "b": 0.5}, abs=1e-4)
    found = share("lang")
    assert found["x"] / found["y"] == pytest.approx(3, abs=1e-3) and found["(other)"] == pytest.approx(1 / 3, abs=0.01)
    assert got.where("m.chance > 0").count() == 3000 and 0 < got.where("m.drawn").count() < 3000
    assert mixing.mix(table.limit(0), {"source": F.col("source")}, {"source": {"a": 1.0}}, F.col("mix")).count() == 0


def test_a_chain_of_small_edits_is_one_class(spark):
    # Neighbours are alike, the ends aren't: only comparing all texts left in a bucket joins them.
    words = [f"w{i}" for i in range(400)]
    rows = [(100, "something else altogether that nobody copied")]
    for step in range(14):
        rows.append((step, " ".join(words)))
        words[10 + 13 * step] = f"new{step}"
        words[205 + 13 * step] = f"other{step}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in neardup.group_near_duplicates(docs).collect()}
    assert found == {100: 100} | dict.fromkeys(range(14), 0)


def test_edited_copies_in_a_very_large_group_share_a_class(spark):
    # Every third text is a copy of text 0 with 1% of its words changed.
    base = words(300, "large")
    rows = [(0, " ".join(base))]
    for i in range(1, 3000):
        own = words(300, f"own{i}-")
        if i % 3 == 0:
            own = [own[j] if j % 100 == i % 89 else w for j, w in enumerate(base)]
        rows.append((i, " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.class_id for r in neardup.group_near_duplicates(table).collect()}
    assert found == {i: i if i % 3 else 0 for i in range(3000)}


def test_repeated_rows_are_classed_once_each_and_kept_once(spark):
    a, b, c = (" ".join(words(60, x)) for x in ("ra", "rb", "rc"))
    # Document 3 occurs with two texts: one is a copy, the other occurs nowhere else.
    rows = [(1, a), (1, a), (1, a), (2, b), (3, a), (3, c), (4, None), (4, None), (5, b), (5, b)]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = sorted((r.doc_id, r.class_id) for r in neardup.group_near_duplicates(table).collect())
    assert found == [(1, 1), (1, 1), (1, 1), (2, 2), (3, 1), (3, 3), (4, 4), (4, 4), (5, 2), (5, 2)]
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    whole = corpus_pipeline.cut_repeated_passages(spark, kept, "").where("text is not null")
    assert sorted((r.doc_id, r.text) for r in whole.collect()) == [(1, a), (2, b), (3, c)]


def test_wrapped_full_length_and_inline_notices_are_found(spark):
    header = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
              "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    wrapped = lambda *names: "\n".join("# " + line for line in textwrap.wrap(header.format(*names), 70))
    permission = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                  "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
                  "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.")
    inline = " ".join(words(15, "inline")) + " Released under the MIT License."
    texts = ["Title\n\n" + wrapped("program", ""), wrapped("library", "Lesser "), wrapped("program", "Affero "), permission, inline,
             " ".join(words(15, "other")) + " was released under the terms of the agreement by the author of the work"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.family, x.paragraph) for x in r.licences] for r in licences.find_licences(table, licences.train_licences(table.limit(0))).collect()}
    assert got == {0: [("GPL", 2)], 1: [("LGPL", 0)], 2: [("AGPL", 0)], 3: [("MIT", 0)], 4: [("MIT", 0)], 5: []}
