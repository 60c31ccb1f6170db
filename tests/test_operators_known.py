"""Known answers for funnels, retention, bands and costs on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from prodlens.operators import funnels as fn
from prodlens.operators import marketing as mk
from prodlens.operators import product as pm

T0 = dt.datetime(2026, 3, 2, 10, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_ordered_funnel_counts(spark):
    rows = [("A", "view", _t(0)), ("A", "click", _t(1)), ("A", "purchase", _t(2)),
            ("B", "click", _t(0)), ("B", "view", _t(1)),
            ("C", "view", _t(0)), ("C", "purchase", _t(1))]
    ev = spark.createDataFrame(rows, "u string, event string, ts timestamp_ntz")
    steps = ["view", "click", "purchase"]
    out = fn.funnel_counts(fn.step_times(ev, ["u"], steps), steps).orderBy("step_no").collect()
    assert [r["devices"] for r in out] == [3, 1, 1]
    assert out[1]["conv_prev"] == pytest.approx(1 / 3)


def test_funnel_step_must_follow_strictly_and_within_limit(spark):
    rows = [("A", "view", _t(0)), ("A", "click", _t(0)), ("A", "click", _t(2000)),
            ("B", "view", _t(5)), ("B", "click", _t(6))]
    ev = spark.createDataFrame(rows, "u string, event string, ts timestamp_ntz")
    t = fn.step_times(ev, ["u"], ["view", "click"], within_seconds=86400).orderBy("u").collect()
    assert t[0]["t2"] is None
    assert t[1]["t2"] == _t(6)


def test_cohort_retention_weeks(spark):
    mon = dt.datetime(2026, 2, 2)
    rows = [(1, mon), (1, mon + dt.timedelta(days=7)), (1, mon + dt.timedelta(days=21)),
            (2, mon + dt.timedelta(days=1)), (2, mon + dt.timedelta(days=22))]
    feed = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz")
    out = pm.cohort_retention(feed, 8).orderBy("age").collect()
    assert [r["retention"] for r in out] == pytest.approx([1.0, 0.5, 0.0, 1.0])
    assert len(out) == 4


def test_payback(spark):
    d0 = dt.date(2026, 3, 1)
    prof = spark.createDataFrame([(1, d0, "paid"), (2, d0, "paid")],
                                 "user_id long, first_dt date, channel string")
    orders = spark.createDataFrame(
        [(10 + a * 2 + u, u, dt.datetime(2026, 3, 1 + a, 12), 20.0) for a in range(3) for u in (1, 2)],
        "order_id long, user_id long, ts timestamp_ntz, revenue double")
    costs = spark.createDataFrame([(d0, "paid", 100.0), (d0, "paid", 100.0)],
                                  "dt date, channel string, costs double")
    out = mk.payback_report(prof, orders, costs, "2026-03-31", 3).orderBy("age").collect()
    assert out[0]["cac"] == pytest.approx(50.0)
    assert [r["roi"] for r in out] == pytest.approx([0.4, 0.8, 1.2])
    assert out[0]["payback_age"] == 2


def test_utm_fields_never_fail(spark):
    rows = [("/a?utm_source=x&utm_medium=&utm_campaign=c%20d",), ("/b",), ("?",),
            ("/c?xutm_source=no&utm_source=yes",), (None,), ("/%%?utm_source",)]
    df = spark.createDataFrame(rows, "landing_url string")
    out = mk.utm_fields(df).collect()
    assert (out[0]["path"], out[0]["utm_source"], out[0]["utm_medium"], out[0]["utm_campaign"]) == \
        ("/a", "x", None, "c%20d")
    assert out[1]["path"] == "/b" and out[1]["utm_source"] is None
    assert out[3]["utm_source"] == "yes"
    assert out[5]["utm_source"] is None


def test_clean_columns_and_extract_pattern(spark):
    from prodlens.operators.cleaning import clean_columns, extract_pattern
    df = spark.createDataFrame([(" Alpha ", "7.5", "x"), ("tbd", " TBD ", None), ("b", "oops", "n/a")],
                               "`Game Name` string, userScore string, Rating string")
    out = clean_columns(df, {"user_score": "double"}).collect()
    assert [r["game_name"] for r in out] == ["Alpha", None, "b"]
    assert [r["user_score"] for r in out] == [7.5, None, None]
    assert out[2]["rating"] is None
    urls = spark.createDataFrame([("/p?id=12&x=1",), ("/q",)], "u string")
    got = extract_pattern(urls, "u", {"pid": (r"[?&]id=(\d+)", 1)}).collect()
    assert [r["pid"] for r in got] == ["12", None]
