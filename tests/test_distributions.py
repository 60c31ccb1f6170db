"""Tail probabilities and quantiles against published worked values."""

from __future__ import annotations

import math

import pytest

from prodlens.functions import distributions as d


@pytest.mark.parametrize("t,df,p", [
    (1.897367, 5.882353, 0.107531),   # Welch, samples 1..5 against 2..10
    (1.897367, 8.0, 0.094350),        # Student, same samples
    (-1.520542, 145.990753, 0.130538),
    (0.0, 10.0, 1.0),
])
def test_t_two_sided(t, df, p):
    assert d.t_two_sided_p(t, df) == pytest.approx(p, abs=1e-6)


def test_normal_and_chi_square():
    assert d.normal_two_sided_p(3.380617) == pytest.approx(0.000723, abs=1e-6)
    assert d.normal_two_sided_p(1.471196) == pytest.approx(0.141238, abs=1e-6)
    assert d.chi2_sf(3.6, 1) == pytest.approx(0.057780, abs=1e-6)
    # chi-square with 1 df is the square of a standard normal
    for x in (0.1, 1.0, 5.0, 20.0):
        assert d.chi2_sf(x, 1) == pytest.approx(d.normal_two_sided_p(math.sqrt(x)), rel=1e-9)
    # chi-square with 2 df has the closed form exp(-x / 2)
    for x in (0.5, 3.0, 40.0):
        assert d.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)


def test_quantiles_invert_cdfs():
    assert d.normal_quantile(0.975) == pytest.approx(d.Z_975, abs=1e-9)
    assert d.normal_quantile(0.8) == pytest.approx(d.Z_80, abs=1e-9)
    assert d.t_quantile(0.975, 8) == pytest.approx(2.306004, abs=1e-6)
    for df in (1.5, 3.0, 30.0, 500.0):
        q = d.t_quantile(0.9, df)
        assert d.t_cdf(q, df) == pytest.approx(0.9, abs=1e-9)


def test_undefined_inputs_give_none():
    assert d.t_two_sided_p(None, 3) is None
    assert d.t_two_sided_p(1.0, float("nan")) is None
    assert d.chi2_sf(1.0, 0) is None
    assert d.normal_two_sided_p(float("inf")) is None
