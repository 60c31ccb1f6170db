"""Spark test operators on small hand-made samples with worked answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.operators import experiments as ex
from prodlens.operators import validity as va


def _units(spark, control, treatment, col="x"):
    rows = [(i, 0, float(v)) for i, v in enumerate(control)]
    rows += [(100 + i, 1, float(v)) for i, v in enumerate(treatment)]
    return spark.createDataFrame(rows, f"user_id long, exp_group int, {col} double")


def test_welch_and_student(spark):
    u = _units(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    w = ex.t_test(u, "x").first()
    assert w["t"] == pytest.approx(1.897367, abs=1e-6)
    assert w["df"] == pytest.approx(5.882353, abs=1e-6)
    assert w["p"] == pytest.approx(0.107531, abs=1e-6)
    s = ex.t_test(u, "x", pooled=True).first()
    assert s["df"] == pytest.approx(8.0)
    assert s["p"] == pytest.approx(0.094350, abs=1e-6)
    assert s["ci_low"] < s["diff"] < s["ci_high"]


def test_swapping_arms_flips_t_and_keeps_p(spark):
    u = _units(spark, [1, 2, 3, 4, 5, 9], [2, 4, 6, 8, 10])
    a = ex.t_test(u, "x").first()
    b = ex.t_test(u, "x", control=1, treatment=0).first()
    assert a["t"] == pytest.approx(-b["t"])
    assert a["p"] == pytest.approx(b["p"])


def test_degenerate_samples_give_null(spark):
    u = _units(spark, [3, 3, 3], [3, 3])
    assert ex.t_test(u, "x").first()["t"] is None
    u1 = _units(spark, [1], [2, 3])
    assert ex.t_test(u1, "x").first()["p"] is None


def test_proportion_test(spark):
    rows = [(i, 0, i < 100) for i in range(1000)] + [(5000 + i, 1, i < 150) for i in range(1000)]
    u = spark.createDataFrame(rows, "user_id long, exp_group int, ok boolean")
    r = ex.proportion_test(u, "ok").first()
    assert r["z"] == pytest.approx(3.380617, abs=1e-6)
    assert r["p"] == pytest.approx(0.000723, abs=1e-6)
    assert r["lift"] == pytest.approx(0.5)


def test_mann_whitney_known_answer_and_u_sum(spark):
    u = _units(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    r = ex.rank_sum_test(u, "x", "exp_group", 1, 0).first()
    assert r["u"] == pytest.approx(5.0)
    r = ex.rank_sum_test(u, "x", "exp_group", 0, 1).first()
    assert r["u"] == pytest.approx(20.0)
    assert r["z"] == pytest.approx(1.471196, abs=1e-6)
    assert r["p"] == pytest.approx(0.141238, abs=1e-6)


def test_mann_whitney_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 6, 60).astype(float)
    b = rng.integers(0, 8, 45).astype(float)
    r = ex.rank_sum_test(_units(spark, a, b), "x", "exp_group", 0, 1).first()
    pooled = np.concatenate([a, b])
    order = np.argsort(pooled, kind="mergesort")
    ranks = np.empty(len(pooled))
    ranks[order] = np.arange(1, len(pooled) + 1)
    for v in np.unique(pooled):
        ranks[pooled == v] = ranks[pooled == v].mean()
    u1 = ranks[len(a):].sum() - len(b) * (len(b) + 1) / 2
    u0 = ranks[:len(a)].sum() - len(a) * (len(a) + 1) / 2
    assert r["u"] == pytest.approx(u1)
    assert u0 + u1 == pytest.approx(len(a) * len(b))


def test_linearization(spark):
    rows = [(1, 0, 1, 10), (2, 0, 3, 10), (3, 1, 4, 10), (4, 1, 2, 5)]
    u = spark.createDataFrame(rows, "user_id long, exp_group int, likes long, views long")
    lin = ex.linearize(u, "likes", "views").orderBy("user_id").collect()
    assert lin[0]["k"] == pytest.approx(0.2)
    assert [r["l"] for r in lin] == pytest.approx([-1.0, 1.0, 2.0, 1.0])


def test_adjustments(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0.01, 0.02, 0.03, 0.04])], "i int, p double")
    for method, expected in (("bonferroni", [0.04, 0.08, 0.12, 0.16]),
                             ("holm", [0.04, 0.06, 0.06, 0.06]),
                             ("bh", [0.04, 0.04, 0.04, 0.04])):
        got = [r["p_adjusted"] for r in stats.adjust_pvalues(df, "p", method).orderBy("i").collect()]
        assert got == pytest.approx(expected)


def test_adjustment_skips_null_and_caps(spark):
    df = spark.createDataFrame([(0, 0.5), (1, None), (2, 0.9)], "i int, p double")
    got = {r["i"]: r["p_adjusted"] for r in stats.adjust_pvalues(df, "p", "holm").collect()}
    assert got[1] is None
    assert got[0] == pytest.approx(1.0) and got[2] == pytest.approx(1.0)


def test_sample_ratio(spark):
    rows = [("e", i, 0, None) for i in range(530)] + [("e", 1000 + i, 1, None) for i in range(470)]
    a = spark.createDataFrame(rows, "experiment string, user_id long, exp_group int, enrolled_at timestamp_ntz")
    r = va.sample_ratio_check(a).first()
    assert r["chi2"] == pytest.approx(3.6)
    assert r["p"] == pytest.approx(0.057780, abs=1e-6)
    assert r["mismatch"] is False


def test_segment_balance_matches_full_table_formula(spark):
    rng = np.random.default_rng(3)
    g = rng.integers(0, 2, 300)
    v = rng.choice(["a", "b", "c", "d"], 300, p=[0.5, 0.3, 0.19, 0.01])
    units = spark.createDataFrame([(int(i), "e", int(x)) for i, x in enumerate(g)],
                                  "user_id long, experiment string, exp_group int")
    attrs = spark.createDataFrame([(int(i), str(x)) for i, x in enumerate(v)], "user_id long, os string")
    r = va.segment_balance(units, attrs, ["os"]).first()
    table = np.array([[np.sum((g == gi) & (v == vi)) for vi in sorted(set(v))] for gi in (0, 1)], float)
    exp = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert r["chi2"] == pytest.approx(((table - exp) ** 2 / exp).sum())
    assert r["df"] == len(set(v)) - 1


def test_aa_resplit_false_positive_rate(spark):
    rng = np.random.default_rng(11)
    rows = [(i, float(x)) for i, x in enumerate(rng.normal(0, 1, 400))]
    units = spark.createDataFrame(rows, "user_id long, ctr double")
    r = ex.resplit_aa(units, "ctr", 400).agg(F.avg((F.col("p") < 0.05).cast("double"))).first()[0]
    assert 0.02 <= r <= 0.09
