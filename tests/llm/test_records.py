"""Vectors, web addresses, archives and conversations. All input here is made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodlens.llm import chat, urls, vectors, warc


@pytest.mark.parametrize("size", [1.0, 1e6, 1e10])  # the last makes scores beyond 64 bits
def test_nearest_vectors_equal_a_full_scan(spark, size):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(0, 0.3 * size, 12)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 360)]  # ties: many copies of one vector
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 12), (403, [float("inf")] * 12), (404, []), (405, [0.5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in vectors.top_matches(table, F.col("vec_id") % 10 == 0).collect())
    known = {i: np.floor(256 * np.array(v + [0.0] * (12 - len(v)))).astype(int).astype(object) for i, v in [*rows, odd[4], odd[5]]}
    want = []
    for q in (i for i in known if i % 10 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        want += [(q, k, i, max(min(-s, 2 ** 63 - 1), -2 ** 63)) for k, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert vectors.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_url_rules_fit_subdomains_and_the_longest_wins(spark):
    pages = [("http://A.Good.ORG/x", "allow", "good.org/"), ("https://good.org/bad/1?q#f", "block", "good.org/bad"), ("http://notgood.org/", "allow", None),
             ("good.org/bad", "allow", None), (None, "allow", None), ("", "allow", None), ("ftp://good.org", "allow", None), ("x://a.b.evil.com/?", "block", "evil.com/")]
    table = spark.createDataFrame([(u, v, r, "kept") for u, v, r in pages], "url string, want string, want_rule string, host string")
    rules = spark.createDataFrame([("good.org", "/", "allow"), ("good.org", "/bad", "block"), ("evil.com", "/", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    got = urls.judge_urls(table, rules.where("host is not null")).collect()
    assert [(r.verdict, r.rule) for r in got] == [(r.want, r.want_rule) for r in got] and len(got) == len(pages)
    assert urls.judge_urls(table, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(pages)


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 97 = 0")
    cascade = urls.build_cascade(listed, universe)
    assert universe.where(urls.is_listed(F.col("key"), cascade) != (F.col("key") % 97 == 0)).count() == 0


def test_archives_give_back_every_payload(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    pages = [(5, "http://a/", long), (2, "http://b/ x\n", long), (7, None, None), (8, "http://c/", ""), (9, "http://d/", "short"), (10, "http://e/", "short")]
    table = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(table, f"{scratch_dir}/warc")
    captures = warc.assemble(warc.read_records(spark, f"{scratch_dir}/warc")).collect()
    got = {int(bytes(c.metadata[0].payload).split()[1]): c for c in captures}
    assert len(captures) == len(pages) and all(len(c.requests) == 1 for c in captures)
    for page, _, html in pages:
        answer, payload = got[page].response, (html or "").encode()
        assert (answer.payload_bytes, answer.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert answer.type == ("revisit" if page == 5 else "response")
        assert page == 5 or bytes(answer.payload) == payload
    assert got[5].response.refers_to == got[2].response.record_id


def test_preferences_share_their_prompt(spark):
    kind = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?")]
    good = spark.createDataFrame([*start, start[0], (1, 3, "assistant", "because"), (1, 4, None, "x"), (2, 0, "user", "only here"), (3, 0, "user", "same"), (4, 0, "user", "go")], kind)
    bad = spark.createDataFrame([*start, (1, 3, "assistant", "no"), (1, 4, "user", "oh"), (3, 0, "user", "same"), (3, 1, "assistant", None), (4, 0, "user", "go"), (4, 1, "assistant", "on")], kind)
    got = {r.conv_id: r for r in chat.format_preferences(good, bad).collect()}
    assert set(got) == {1, 4} and got[1].shared_turns == 3
    assert got[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nwhy?<|end|>\n"
    assert [tuple(p) for p in got[1].chosen] == [("<|assistant|>\n", False), ("because<|end|>\n", True)]
    assert [p.learn for p in got[1].rejected] == [False, True, False, False]
    assert got[4].chosen == [] and [p.text for p in got[4].rejected] == ["<|assistant|>\n", "on<|end|>\n"]
