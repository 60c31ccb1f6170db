"""Scalar distribution functions (normal, Student t, chi-square).

Spark SQL has no error function or incomplete beta/gamma, so tail
probabilities are computed here in plain Python and applied through
vectorised pandas UDFs in :mod:`prodlens.functions.stats`. They only ever
run on aggregated rows (one row per test), never on fact rows.
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300

# Standard normal quantiles used for intervals and power: z(0.975) and z(0.8).
Z_975 = 1.959963984540054
Z_80 = 0.8416212335729143


def _finite(*xs) -> bool:
    return all(x is not None and isinstance(x, (int, float)) and math.isfinite(x) for x in xs)


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_two_sided_p(z):
    """P(|Z| >= |z|) for a standard normal Z."""
    if not _finite(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_quantile(p: float) -> float | None:
    """Inverse standard normal CDF by bisection on erfc (accurate to ~1e-12)."""
    if not _finite(p) or p <= 0.0 or p >= 1.0:
        return None
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if normal_cdf(mid) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta (modified Lentz method)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t, df):
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if not _finite(t, df) or df <= 0:
        return None
    x = df / (df + t * t)
    return min(1.0, max(0.0, regularized_beta(df / 2.0, 0.5, x)))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * regularized_beta(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p, df):
    """Inverse CDF of Student's t, by bisection."""
    if not _finite(p, df) or df <= 0 or p <= 0.0 or p >= 1.0:
        return None
    lo, hi = -1e6, 1e6
    for _ in range(300):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def _gamma_series(s: float, x: float) -> float:
    """Lower regularized gamma P(s, x) by its power series."""
    term = 1.0 / s
    total = term
    n = s
    for _ in range(100000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + s * math.log(x) - math.lgamma(s))


def _gamma_continued_fraction(s: float, x: float) -> float:
    """Upper regularized gamma Q(s, x) by its continued fraction (Lentz)."""
    b = x + 1.0 - s
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + s * math.log(x) - math.lgamma(s)) * h


def chi2_sf(x, df):
    """Upper tail P(X >= x) of the chi-square distribution."""
    if not _finite(x, df) or df <= 0:
        return None
    if x <= 0:
        return 1.0
    s, half = df / 2.0, x / 2.0
    if half < s + 1.0:
        return min(1.0, max(0.0, 1.0 - _gamma_series(s, half)))
    return min(1.0, max(0.0, _gamma_continued_fraction(s, half)))
