"""Churn risk learns from the past only and ranks well; touches are credited without pairing rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prodlens.functions.ordered import running_sums
from prodlens.operators import churn
from prodlens.operators.marketing import channel_attribution
from prodlens.plans import product
from prodlens.sources.tables import SCHEMAS, load_table

DAY = "2026-03-18"


def rank_share(scores, churned) -> float:
    """Share of (churned, returning) pairs in which the churned user scores higher; ties count half."""
    ranks = scores.rank()[churned]
    n, m = int(churned.sum()), int((~churned).sum())
    return (ranks.sum() - n * (n + 1) / 2) / (n * m)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_ranks_users_and_is_calibrated(spark, data_root, folder):
    feed = load_table(spark, f"{data_root}/{folder}", "feed_actions").distinct()
    found = product.churn_risk(spark, f"{data_root}/{folder}").toPandas().set_index("user_id")
    before = feed.where((F.col("ts") < DAY) & (F.col("ts") >= "2026-02-18")).groupBy("user_id").count().toPandas().set_index("user_id")
    later = {r.user_id for r in feed.where((F.col("ts") >= DAY) & (F.col("ts") < "2026-04-01")).select("user_id").distinct().collect()}
    assert len(found) == len(before) and set(found.index) == set(before.index)
    assert all(churned == (user not in later) for user, churned in found.churned.items())
    rows = before["count"].reindex(found.index)
    assert rank_share(found.risk, found.churned) >= rank_share(-rows, found.churned) - 0.02
    assert abs(found.risk.mean() - found.churned.mean()) <= 0.05


def test_later_rows_do_not_change_the_risk(spark, sf001):
    feed = load_table(spark, sf001, "feed_actions")
    known = {r.user_id: r.risk for r in churn.churn_risk(feed.where(F.col("ts") < DAY), DAY).collect()}
    assert {r.user_id: r.risk for r in churn.churn_risk(feed, DAY).collect()} == pytest.approx(known)


def test_risk_without_earlier_outcomes(spark):
    feed = spark.createDataFrame([(1, 1, "view", dt.datetime(2026, 3, 17), *[None] * 6)], SCHEMAS["feed_actions"])
    assert [tuple(r) for r in churn.churn_risk(feed, DAY).collect()] == [(1, 0.5, True)]
    assert churn.churn_risk(feed.limit(0), DAY).collect() == []


def test_running_sums_cross_ranges(spark):
    rows = [(i % 2, i // 6, i) for i in range(300)]
    found = running_sums(spark.createDataFrame(rows, "k long, at long, v long").withColumn("own", F.col("v")), "k", ["at"], ["v"], partitions=7)
    for r in found.collect():
        assert r.v == sum(v for k, at, v in rows if k == r.k and at <= r["at"])


def test_a_busy_buyer_is_credited_without_pairs(spark):
    """3000 visits and 3000 orders of one user: nine million pairs that are never made."""
    start = dt.datetime(2026, 2, 1)
    minute = lambda i: start + dt.timedelta(minutes=i)
    visits = spark.createDataFrame([(1, None, None, "ab"[i % 2], minute(i), None, "/") for i in range(3000)], SCHEMAS["app_sessions"])
    orders = spark.createDataFrame([(i, 1, minute(i), 2.0) for i in range(3000)], SCHEMAS["purchases"])
    costs = spark.createDataFrame([(None, "c", 5.0), (None, "b", None)], SCHEMAS["ad_costs"])
    found = {(r.model, r.channel): r for r in channel_attribution(visits, orders, costs, 1).collect()}
    b = sum(sum(j % 2 for j in range(max(i - 1440, 0), i + 1)) / (min(i, 1440) + 1) for i in range(3000))
    assert found["linear", "b"].orders == pytest.approx(b) and found["linear", "b"].revenue == pytest.approx(2 * b)
    assert found["last", "a"].orders == 1500 and found["first", "a"].orders == 1441 + 779
    assert (found["first", "c"].orders, found["first", "c"].spend, found["first", "b"].spend) == (0, 5.0, None)
