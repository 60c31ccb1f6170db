"""Statistical readouts on the 0.01 tables against a plain NumPy recomputation.

The per-unit inputs come from DuckDB SQL written independently of the Spark
jobs; statistics are recomputed row by row in NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from prodlens.functions import distributions as d
from prodlens.plans import app_study, experiments, marketing, product
from tests.oracle import duckdb_frame

UNITS_SQL = """
WITH a AS (SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at FROM exp_assignments),
u AS (SELECT user_id, min(exp_group) AS g, min(enrolled_at) AS enr FROM a WHERE experiment = '{exp}'
      GROUP BY user_id HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL),
f AS (SELECT DISTINCT * FROM feed_actions)
SELECT u.user_id, u.g,
  (SELECT count(*) FROM f WHERE f.user_id = u.user_id AND f.ts >= u.enr AND lower(trim(action)) = 'like') AS likes,
  (SELECT count(*) FROM f WHERE f.user_id = u.user_id AND f.ts >= u.enr AND lower(trim(action)) = 'view') AS views
FROM u
"""


def welch(a, b):
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    se = math.sqrt(va + vb)
    t = (np.mean(b) - np.mean(a)) / se
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    return np.mean(b) - np.mean(a), se, t, df, d.t_two_sided_p(t, df)


@pytest.fixture(scope="module")
def feed_units(sf001):
    return duckdb_frame(UNITS_SQL.format(exp="ab_feed_ctr"), sf001)


def test_ctr_ratio_experiment(spark, sf001, feed_units, scratch_dir):
    u = feed_units
    c, t = u[u.g == 0], u[u.g == 1]
    k = c.likes.sum() / c.views.sum()
    lin = u.likes - k * u.views
    diff, se, tt, df, p = welch(lin[u.g == 0].to_numpy(float), lin[u.g == 1].to_numpy(float))
    r = experiments.ctr_ratio_experiment(spark, sf001, out_dir=scratch_dir).first()
    assert (r["n_control"], r["n_treatment"]) == (len(c), len(t))
    assert r["k"] == pytest.approx(k) and r["ratio_treatment"] == pytest.approx(t.likes.sum() / t.views.sum())
    assert (r["diff"], r["se"], r["t"], r["df"], r["p"]) == pytest.approx((diff, se, tt, df, p), rel=1e-6)
    q = d.t_quantile(0.975, df)
    assert (r["ci_low"], r["ci_high"]) == pytest.approx((diff - q * se, diff + q * se), rel=1e-6)
    srm = spark.read.parquet(f"{scratch_dir}/sample_ratio").first()
    assert srm["experiment"] == "ab_feed_ctr"


def test_t_test_and_detectable_effect(spark, sf001, feed_units):
    u = feed_units
    a, b = u[u.g == 0].views.to_numpy(float), u[u.g == 1].views.to_numpy(float)
    rows = {r["variant"]: r for r in experiments.t_test(spark, sf001).collect()}
    diff, se, t, df, p = welch(a, b)
    assert (rows["welch"]["t"], rows["welch"]["df"], rows["welch"]["p"]) == pytest.approx((t, df, p), rel=1e-6)
    n0, n1 = len(a), len(b)
    sp = ((n0 - 1) * np.var(a, ddof=1) + (n1 - 1) * np.var(b, ddof=1)) / (n0 + n1 - 2)
    ts = (b.mean() - a.mean()) / math.sqrt(sp * (1 / n0 + 1 / n1))
    assert rows["student"]["t"] == pytest.approx(ts, rel=1e-6)
    assert rows["student"]["p"] == pytest.approx(d.t_two_sided_p(ts, n0 + n1 - 2), rel=1e-6)
    m = experiments.detectable_effect(spark, sf001).first()
    assert m["mde"] == pytest.approx((d.Z_975 + d.Z_80) * se, rel=1e-9)
    assert m["relative_mde"] == pytest.approx(m["mde"] / a.mean())


def test_mann_whitney(spark, sf001, feed_units):
    u = feed_units
    ranks = u.views.rank(method="average")
    n0, n1 = int((u.g == 0).sum()), int((u.g == 1).sum())
    uu = ranks[u.g == 1].sum() - n1 * (n1 + 1) / 2
    n = n0 + n1
    ties = sum(c ** 3 - c for c in u.views.value_counts())
    sigma = math.sqrt(n0 * n1 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (uu - n0 * n1 / 2 - 0.5 * np.sign(uu - n0 * n1 / 2)) / sigma
    r = experiments.mann_whitney(spark, sf001).first()
    assert (r["u"], r["z"], r["p"]) == pytest.approx((uu, z, d.normal_two_sided_p(z)), rel=1e-9)


def test_proportion_and_buckets(spark, sf001, feed_units):
    u = feed_units
    x0, n0 = int((u[u.g == 0].likes > 0).sum()), int((u.g == 0).sum())
    x1, n1 = int((u[u.g == 1].likes > 0).sum()), int((u.g == 1).sum())
    pool = (x0 + x1) / (n0 + n1)
    z = (x1 / n1 - x0 / n0) / math.sqrt(pool * (1 - pool) * (1 / n0 + 1 / n1))
    r = experiments.proportion_test(spark, sf001).first()
    assert (r["x_control"], r["x_treatment"], r["z"]) == (x0, x1, pytest.approx(z))
    h = duckdb_frame("SELECT user_id, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':bucket'), 1, 8))::UBIGINT % 50 AS INTEGER) AS b "
                     "FROM (SELECT DISTINCT user_id FROM exp_assignments)", sf001)
    ub = u.merge(h, on="user_id")
    agg = ub.groupby(["g", "b"]).agg(likes=("likes", "sum"), views=("views", "sum")).reset_index()
    agg = agg[agg.views > 0]
    agg["ctr"] = agg.likes / agg.views
    diff, se, t, df, p = welch(agg[agg.g == 0].ctr.to_numpy(), agg[agg.g == 1].ctr.to_numpy())
    r = experiments.bucket_test(spark, sf001).first()
    assert (r["buckets_control"], r["t"], r["p"]) == (int((agg.g == 0).sum()), pytest.approx(t), pytest.approx(p))


def test_aa_simulation_first_reps(spark, sf001):
    sql = """
    WITH a AS (SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group FROM exp_assignments),
    u AS (SELECT user_id FROM a WHERE experiment = 'aa_feed' GROUP BY user_id HAVING min(exp_group) = max(exp_group)),
    f AS (SELECT DISTINCT * FROM feed_actions)
    SELECT f.user_id, count(*) FILTER (WHERE lower(trim(action)) = 'like') / count(*) FILTER (WHERE lower(trim(action)) = 'view') AS ctr
    FROM f JOIN u USING (user_id) GROUP BY f.user_id HAVING count(*) FILTER (WHERE lower(trim(action)) = 'view') > 0
    """
    u = duckdb_frame(sql, sf001)
    got = {r["rep"]: r for r in experiments.aa_simulation(spark, sf001, reps=5).collect()}
    import hashlib
    for rep in range(5):
        arm = np.array([int(hashlib.md5(f"{x}:aa{rep}".encode()).hexdigest()[:8], 16) % 2 for x in u.user_id])
        _, _, t, df, p = welch(u.ctr[arm == 0].to_numpy(), u.ctr[arm == 1].to_numpy())
        assert (got[rep]["n0"], got[rep]["t"], got[rep]["p"]) == (int((arm == 0).sum()), pytest.approx(t), pytest.approx(p))


def test_bootstrap_interval_brackets_effect(spark, sf001):
    r = experiments.bootstrap_effect(spark, sf001, reps=200).first()
    assert r["ci_low"] < r["diff"] < r["ci_high"]
    assert r["boot_se"] > 0


def test_font_change_study_brute_force(spark, sf001):
    ev = duckdb_frame("SELECT device_id, exp_id, event_name FROM app_events WHERE ts >= TIMESTAMP '2026-03-01'", sf001)
    groups = ev.groupby("device_id").exp_id.nunique()
    ev = ev[ev.device_id.isin(groups[groups == 1].index)]
    dev = ev.groupby("device_id").exp_id.first()
    got = {(r["event_name"], r["comparison"]): r for r in app_study.font_change_study(spark, sf001).collect()}
    assert len(got) == 16
    for name, a, b in app_study.FONT_COMPARISONS:
        for e in app_study.APP_FUNNEL:
            hits = set(ev[ev.event_name == e].device_id)
            da, db = dev[dev.isin(a)].index, dev[dev.isin(b)].index
            ha, hb = len(hits & set(da)), len(hits & set(db))
            pool = (ha + hb) / (len(da) + len(db))
            z = (hb / len(db) - ha / len(da)) / math.sqrt(pool * (1 - pool) * (1 / len(da) + 1 / len(db)))
            r = got[(e, name)]
            assert (r["devices_a"], r["hits_b"], r["z"]) == (len(da), hb, pytest.approx(z))
            assert r["p_adjusted"] == pytest.approx(min(1.0, 16 * d.normal_two_sided_p(z)))


def test_approximate_answers_within_promised_error(spark, sf001):
    exact = duckdb_frame("SELECT CAST(ts AS DATE) AS day, country, count(DISTINCT user_id) AS n FROM feed_actions GROUP BY ALL "
                         "UNION ALL SELECT CAST(ts AS DATE), 'all', count(DISTINCT user_id) FROM feed_actions GROUP BY 1", sf001)
    got = product.approx_active_users(spark, sf001).toPandas()
    m = exact.merge(got, on=["day", "country"], how="outer")
    assert m.n.notna().all() and m.dau.notna().all()
    small = m[m.n < 100]
    assert (small.n == small.dau).all()
    assert ((m.dau - m.n).abs() <= 0.05 * m.n).all()
    s = duckdb_frame("SELECT device, channel, epoch_us(session_end - session_start) / 1e6 AS len FROM app_sessions "
                     "WHERE session_end IS NOT NULL AND session_end >= session_start", sf001)
    q = marketing.approx_session_quantiles(spark, sf001).collect()
    for r in q:
        vals = np.sort(s[(s.device == r["device"]) & (s.channel == r["channel"])].len.to_numpy())
        assert r["visits"] == len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(vals, r[name], side="left")
            hi = np.searchsorted(vals, r[name], side="right")
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def _holm(ps):
    order = np.argsort(ps)
    m, out, run = len(ps), np.empty(len(ps)), 0.0
    for i, idx in enumerate(order):
        run = max(run, (m - i) * ps[idx])
        out[idx] = min(1.0, run)
    return out


def test_payment_funnel_brute_force(spark, sf001, scratch_dir):
    sql = """
    WITH a AS (SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at FROM exp_assignments),
    u AS (SELECT user_id, min(exp_group) AS g, min(enrolled_at) AS enr FROM a WHERE experiment = 'pay_funnel'
          GROUP BY user_id HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL)
    SELECT u.user_id, u.g, e.event_name, e.ts FROM u LEFT JOIN app_events e ON e.user_id = u.user_id AND e.ts >= u.enr
    """
    rows = duckdb_frame(sql, sf001)
    steps = ["main_screen", "catalog_screen", "cart_screen", "payment_success"]
    reached = {}
    for uid, grp in rows.groupby("user_id"):
        g = int(grp.g.iloc[0])
        t, k = None, 0
        ev = grp.dropna(subset=["event_name"]).sort_values("ts")
        for step in steps:
            cand = ev[(ev.event_name == step) & ((ev.ts > t) if t is not None else True)]
            if cand.empty:
                break
            t = cand.ts.min()
            k += 1
        reached[uid] = (g, k)
    n = {g: sum(1 for v in reached.values() if v[0] == g) for g in (0, 1)}
    got = {r["step_no"]: r for r in experiments.payment_funnel_experiment(spark, sf001, out_dir=scratch_dir).collect()}
    ps = []
    for k in range(1, 5):
        x = {g: sum(1 for v in reached.values() if v[0] == g and v[1] >= k) for g in (0, 1)}
        pool = (x[0] + x[1]) / (n[0] + n[1])
        z = (x[1] / n[1] - x[0] / n[0]) / math.sqrt(pool * (1 - pool) * (1 / n[0] + 1 / n[1]))
        r = got[k]
        assert (r["units_control"], r["reached_control"], r["reached_treatment"]) == (n[0], x[0], x[1])
        assert r["z"] == pytest.approx(z)
        ps.append(d.normal_two_sided_p(z))
    assert [got[k]["p_holm"] for k in range(1, 5)] == pytest.approx(list(_holm(np.array(ps))))


def test_store_readout_brute_force(spark, sf001, scratch_dir):
    sql = """
    WITH a AS (SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at FROM exp_assignments),
    u AS (SELECT user_id, min(exp_group) AS g, min(enrolled_at) AS enr FROM a WHERE experiment = 'store_checkout'
          GROUP BY user_id HAVING min(exp_group) = max(exp_group) AND min(enrolled_at) IS NOT NULL),
    o AS (SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS ts, coalesce(max(revenue), 0) AS revenue
          FROM purchases GROUP BY order_id)
    SELECT u.user_id, u.g, count(o.order_id) AS orders, coalesce(sum(o.revenue), 0.0) AS revenue
    FROM u LEFT JOIN o ON o.user_id = u.user_id AND o.ts >= u.enr GROUP BY u.user_id, u.g
    """
    u = duckdb_frame(sql, sf001)
    co, cr = np.quantile(u.orders, 0.99), np.quantile(u.revenue, 0.99)
    data = {"raw": u, "trimmed": u[(u.orders <= co) & (u.revenue <= cr)]}
    got = {(r["data"], r["metric"]): r for r in
           experiments.store_experiment_readout(spark, sf001, out_dir=scratch_dir).collect()}
    for label, df in data.items():
        conv = df.orders > 0
        n0, n1 = int((df.g == 0).sum()), int((df.g == 1).sum())
        x0, x1 = int(conv[df.g == 0].sum()), int(conv[df.g == 1].sum())
        pool = (x0 + x1) / (n0 + n1)
        z = (x1 / n1 - x0 / n0) / math.sqrt(pool * (1 - pool) * (1 / n0 + 1 / n1))
        assert got[(label, "conversion")]["statistic"] == pytest.approx(z)
        for metric, values in (("revenue_per_user", df.revenue),
                               ("order_value", (df.revenue / df.orders).where(df.orders > 0))):
            ok = values.notna()
            v, g = values[ok], df.g[ok]
            r = got[(label, metric)]
            assert r["value_control"] == pytest.approx(v[g == 0].mean())
            ranks = v.rank()
            a, b = int((g == 0).sum()), int((g == 1).sum())
            uu = ranks[g == 1].sum() - b * (b + 1) / 2
            ties = sum(c ** 3 - c for c in v.value_counts())
            nn = a + b
            sigma = math.sqrt(a * b / 12 * ((nn + 1) - ties / (nn * (nn - 1))))
            zz = (uu - a * b / 2 - 0.5 * np.sign(uu - a * b / 2)) / sigma
            assert r["statistic"] == pytest.approx(zz)


def test_experiment_by_segment_brute_force(spark, sf001, feed_units):
    prof = duckdb_frame("SELECT user_id, arg_max_null(country, updated_at) AS country, "
                        "coalesce(lower(trim(arg_max_null(os, updated_at))), 'unknown') AS os "
                        "FROM app_users GROUP BY user_id", sf001)
    u = feed_units.merge(prof, on="user_id", how="left")
    got = {(r["dimension"], r["value"]): r for r in experiments.experiment_by_segment(spark, sf001).collect()}
    keys, ps = [], []
    for dim in ("country", "os"):
        for value, seg in u.groupby(dim):
            c, t = seg[seg.g == 0], seg[seg.g == 1]
            r = got[(dim, value)]
            assert (r["n_control"], r["n_treatment"]) == (len(c), len(t))
            if len(c) < 2 or len(t) < 2 or c.views.sum() == 0:
                continue
            k = c.likes.sum() / c.views.sum()
            la, lb = (c.likes - k * c.views).to_numpy(float), (t.likes - k * t.views).to_numpy(float)
            if np.var(la) == 0 and np.var(lb) == 0:
                continue
            _, _, tt, df, p = welch(la, lb)
            assert (r["t"], r["p"]) == pytest.approx((tt, p), rel=1e-6)
            keys.append((dim, value))
            ps.append(p)
    ps = np.array(ps)
    order = np.argsort(ps)
    bh = np.empty(len(ps))
    run = 1.0
    for i in range(len(ps) - 1, -1, -1):
        run = min(run, ps[order[i]] * len(ps) / (i + 1))
        bh[order[i]] = run
    for key, val in zip(keys, bh):
        assert got[key]["p_bh"] == pytest.approx(val)


def test_validity_checks_brute_force(spark, sf001):
    a = duckdb_frame("SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group FROM exp_assignments", sf001)
    got = {r["experiment"]: r for r in experiments.sample_ratio_check(spark, sf001).collect()}
    for exp, grp in a.groupby("experiment"):
        n0, n1 = int((grp.exp_group == 0).sum()), int((grp.exp_group == 1).sum())
        e = (n0 + n1) / 2
        chi2 = ((n0 - e) ** 2 + (n1 - e) ** 2) / e
        r = got[exp]
        assert (r["n0"], r["n1"], r["chi2"]) == (n0, n1, pytest.approx(chi2))
        assert r["p"] == pytest.approx(d.chi2_sf(chi2, 1))


def test_experiment_health_brute_force(spark, sf001):
    a = duckdb_frame("SELECT DISTINCT lower(trim(experiment)) AS experiment, user_id, exp_group, enrolled_at "
                     "FROM exp_assignments", sf001)
    got = {r["experiment"]: r for r in experiments.experiment_health(spark, sf001).collect()}
    exps_of_user = a.groupby("user_id").experiment.nunique()
    for exp, grp in a.groupby("experiment"):
        per = grp.groupby("user_id").agg(g0=("exp_group", "min"), g1=("exp_group", "max"),
                                         enr=("enrolled_at", "min"))
        r = got[exp]
        assert r["users"] == len(per)
        assert r["both_groups"] == int((per.g0 != per.g1).sum())
        assert r["overlapping"] == int((exps_of_user.loc[per.index] > 1).sum())
        assert r["no_enrolment"] == int(per.enr.isna().sum())
        assert r["clean_units"] == int(((per.g0 == per.g1) & per.enr.notna()).sum())
        n0 = grp[grp.exp_group == 0].user_id.nunique()
        assert r["n0"] == n0
