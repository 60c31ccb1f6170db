"""Skew-safe ranks, quantiles, sessions and top-k against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prodlens.functions.ordered import sessionize, top_k


def _skewed(spark, n=3000, seed=5):
    rng = np.random.default_rng(seed)
    # one hot group holds about a third of the rows
    g = np.where(rng.random(n) < 0.35, "hot", rng.choice(["a", "b", "c", None], n))
    v = rng.integers(0, 50, n).astype(float)
    v[rng.random(n) < 0.02] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                                      "g string, v double")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=60))
def test_sessionize_matches_pandas(spark, rows):
    base = dt.datetime(2026, 2, 1)
    recs = [(u, base + dt.timedelta(minutes=m)) for u, m in rows]
    df = spark.createDataFrame(recs, "user_id long, ts timestamp_ntz")
    got = (sessionize(df, "user_id", "ts", 30 * 60, partitions=3)
           .groupBy("user_id", "session_seq").agg(F.min("ts").alias("s"), F.count(F.lit(1)).alias("n"))
           .toPandas())
    pdf = pd.DataFrame(recs, columns=["user_id", "ts"]).sort_values(["user_id", "ts"])
    gap = pdf.groupby("user_id")["ts"].diff()
    pdf["seq"] = (gap.isna() | (gap >= pd.Timedelta(minutes=30))).astype(int).groupby(pdf["user_id"]).cumsum()
    exp = pdf.groupby(["user_id", "seq"]).agg(s=("ts", "min"), n=("ts", "size")).reset_index()
    a = sorted(zip(got["user_id"], got["s"], got["n"]))
    b = sorted(zip(exp["user_id"], exp["s"], exp["n"]))
    assert [(u, pd.Timestamp(s), n) for u, s, n in a] == [(u, pd.Timestamp(s), n) for u, s, n in b]


def test_top_k_with_spread_equals_plain_ranking(spark):
    rng = np.random.default_rng(1)
    rows = [(int(d), int(p), int(v)) for d, p, v in
            zip(rng.integers(0, 3, 2000), rng.integers(0, 500, 2000), rng.integers(0, 30, 2000))]
    df = spark.createDataFrame(rows, "d int, p int, v int").groupBy("d", "p").agg(F.sum("v").alias("v"))
    order = [F.col("v").desc(), F.col("p").asc()]
    a = top_k(df, ["d"], order, 7, spread=16, spread_key="p").select("d", "rank", "p").collect()
    b = top_k(df, ["d"], order, 7).select("d", "rank", "p").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
