"""Experiment monitor and scorecard, survival curves and audience ranges against plain recomputation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from prodlens.functions.distributions import chi2_sf, t_two_sided_p
from prodlens.plans import experiments, marketing, product
from tests.oracle import duckdb_frame

FOLDERS = ["sf0.01", "odd"]


def same(found, expected) -> bool:
    if expected is None or pd.isna(expected):
        return found is None or pd.isna(found)
    return found is not None and math.isclose(found, expected, rel_tol=1e-6, abs_tol=1e-9)


def test_daily_runs_equal_one_run_and_aa_splits_rarely_alarm(spark, sf001, scratch_dir):
    whole = experiments.experiment_monitor(spark, sf001, out_dir=f"{scratch_dir}/whole").toPandas()
    day = dt.date(2026, 3, 10)
    until = experiments.experiment_monitor(spark, sf001, end=str(day), splits=2, out_dir=f"{scratch_dir}/day").toPandas()
    order = ["experiment", "day"]
    pd.testing.assert_frame_equal(until.sort_values(order, ignore_index=True),
                                  whole[whole.day <= day].sort_values(order, ignore_index=True))
    alarms = spark.read.parquet(f"{scratch_dir}/whole/false_alarms").first()
    assert alarms.splits == 200 and alarms.share <= 0.05


AMOUNTS = """
WITH units AS (
  SELECT lower(trim(a.experiment)) AS experiment, user_id, min(exp_group) AS g, min(enrolled_at) AS e FROM exp_assignments a
  GROUP BY ALL HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) BETWEEN TIMESTAMP '2026-02-08' AND TIMESTAMP '2026-03-18'
), facts AS (
  SELECT user_id, ts, CASE lower(trim(action)) WHEN 'view' THEN 'views' WHEN 'like' THEN 'likes' END AS metric, 1.0::DOUBLE AS amount
  FROM (SELECT DISTINCT * FROM feed_actions)
  UNION ALL SELECT user_id, ts, 'messages', 1 FROM (SELECT DISTINCT * FROM chat_messages)
  UNION ALL SELECT user_id, ts, unnest(['orders', 'revenue']), unnest([1, coalesce(revenue, 0)]) FROM (SELECT DISTINCT * FROM purchases)
)
SELECT experiment, m.metric, u.user_id, g, coalesce(sum(amount) FILTER (ts < e), 0) AS x, coalesce(sum(amount) FILTER (ts >= e), 0) AS y
FROM units u CROSS JOIN (SELECT unnest(['views', 'likes', 'messages', 'orders', 'revenue']) AS metric) m
LEFT JOIN facts f ON f.user_id = u.user_id AND f.metric = m.metric AND ts >= e - INTERVAL 7 DAY AND ts < e + INTERVAL 14 DAY
GROUP BY ALL
"""


def welch(a, b):
    diff = b.mean() - a.mean() if len(a) and len(b) else None
    if len(a) < 2 or len(b) < 2:
        return diff, None, None
    u, v = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    if u + v == 0:
        return diff, 0.0, None
    dof = (u + v) ** 2 / (u ** 2 / (len(a) - 1) + v ** 2 / (len(b) - 1))
    return diff, math.sqrt(u + v), t_two_sided_p(diff / math.sqrt(u + v), dof)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scorecard(spark, data_root, folder):
    users = duckdb_frame(AMOUNTS, f"{data_root}/{folder}")
    found = experiments.experiment_scorecard(spark, f"{data_root}/{folder}").toPandas().set_index(["experiment", "metric"])
    cells = dict(list(users.groupby(["experiment", "metric"])))
    assert set(found.index) == set(cells) and len(found) == len(cells)
    for key, rows in cells.items():
        x, y, g = (rows[c].to_numpy(float) for c in "xyg")
        spread = x.var(ddof=1) if len(x) > 1 else 0
        theta = np.cov(x, y)[0, 1] / spread if spread else 0.0
        rest = y - theta * x
        expected = [*welch(y[g == 0], y[g == 1]), theta, *welch(rest[g == 0], rest[g == 1])]
        got = found.loc[key]
        assert (got.n0, got.n1) == ((g == 0).sum(), (g == 1).sum())
        for name, value in zip(["diff", "se", "p", "theta", "adj_diff", "adj_se", "adj_p"], expected):
            assert same(got[name], value), (key, name, got[name], value)
    if folder == "sf0.01":  # what users did before tells much of what they do later
        assert (found.adj_se < found.se).mean() > 0.8


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_purchase_survival(spark, data_root, folder):
    people = duckdb_frame("""
        WITH v AS (SELECT user_id, min(session_start)::DATE AS day, arg_min(channel, (session_start, channel)) AS channel
                   FROM app_sessions WHERE session_start < DATE '2026-04-01' GROUP BY user_id)
        SELECT channel, coalesce(min(ts)::DATE, DATE '2026-03-31') - any_value(day) AS age, count(ts) > 0 AS bought
        FROM v LEFT JOIN purchases p ON p.user_id = v.user_id AND ts >= day AND ts < DATE '2026-04-01' GROUP BY v.user_id, channel""",
                           f"{data_root}/{folder}")
    found = marketing.first_purchase_survival(spark, f"{data_root}/{folder}").toPandas().set_index(["channel", "age"])
    assert len(found) == people.groupby("channel").age.max().add(1).sum()
    for channel in people.channel.unique():
        own, waiting, extra, variance = people.channel == channel, 1.0, 0.0, 0.0
        for age in range(people.age[own].max() + 1):
            risk, event = people.age >= age, (people.age == age) & people.bought
            n, r, d, b = int(risk.sum()), int((risk & own).sum()), int(event.sum()), int((event & own).sum())
            waiting *= 1 - b / r
            extra += b - d * r / n
            variance += d * r / n * (1 - r / n) * (n - d) / (n - 1) if n > 1 else 0
            row = found.loc[(channel, age)]
            assert (row.at_risk, row.buyers) == (r, b) and same(row.waiting, waiting)
        chi2 = extra ** 2 / variance if variance else None
        assert same(row.chi2, chi2) and same(row.p, None if chi2 is None else chi2_sf(chi2, 1))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_audience_of_every_range(spark, data_root, scratch_dir, folder):
    data_dir, target = f"{data_root}/{folder}", f"{scratch_dir}/audience"
    product.store_daily_audience(spark, data_dir, target)
    product.store_daily_audience(spark, data_dir, target, "2026-03-01", "2026-03-02")  # a day again changes nothing
    found = product.audience_ranges(spark, "no events are read", target=target).toPandas()
    rows = duckdb_frame("""SELECT DISTINCT ts::DATE - DATE '2026-02-01' AS day, user_id, 'f' AS service FROM feed_actions
                           UNION SELECT ts::DATE - DATE '2026-02-01', user_id, 'm' FROM chat_messages""", data_dir)
    ids, size = pd.factorize(rows.user_id)[0], rows.user_id.nunique()
    active = {s: np.zeros((59, size), bool) for s in "fm"}
    for s in "fm":
        own = ((rows.service == s) & rows.day.between(0, 58)).to_numpy()
        active[s][rows.day[own].astype(int), ids[own]] = True
    assert len(found) == 1770 == len(found.drop_duplicates(["start_day", "end_day"]))
    for r in found.itertuples():
        a, b = ((pd.Timestamp(d) - pd.Timestamp("2026-02-01")).days for d in (r.start_day, r.end_day))
        f, m = (active[s][a:b + 1].any(axis=0) for s in "fm")
        either = (f | m).sum()
        for got, exact, allowed in ((r.feed_users, f.sum(), f.sum()), (r.messenger_users, m.sum(), m.sum()),
                                    (r.users, either, either), (r.both_users, (f & m).sum(), either)):
            assert abs(got - exact) <= 0.05 * allowed
