"""Statistical tests as Spark column expressions.

Moments (counts, means, sample variances) are computed by ordinary Spark
aggregation; the test statistics are plain column arithmetic; only the tail
probabilities and quantiles cross into Python, through Arrow-batched pandas
UDFs applied to the already-aggregated result rows.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from prodlens.functions import distributions as _dist

# Ship these modules to executors by value, so workers need no installed copy.
cloudpickle.register_pickle_by_value(_dist)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHA = 0.05


def _map2(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    out = [fn(float(x), float(y)) if pd.notna(x) and pd.notna(y) else None
           for x, y in zip(a, b)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(_dist.t_two_sided_p, t, df)


@pandas_udf(DoubleType())
def _t_q_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(_dist.t_quantile, p, df)


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(_dist.chi2_sf, x, df)


@pandas_udf(DoubleType())
def _norm_p_udf(z: pd.Series) -> pd.Series:
    out = [_dist.normal_two_sided_p(float(x)) if pd.notna(x) else None for x in z]
    return pd.Series(out, dtype="float64")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def t_pvalue(t, df) -> Column:
    """Two-sided p-value of Student's t."""
    return _t_p_udf(_col(t).cast("double"), _col(df).cast("double"))


def t_quantile(p: float, df) -> Column:
    """Quantile ``p`` of Student's t with ``df`` degrees of freedom."""
    return _t_q_udf(F.lit(float(p)), _col(df).cast("double"))


def chi2_pvalue(x, df) -> Column:
    """Upper tail of the chi-square distribution."""
    return _chi2_sf_udf(_col(x).cast("double"), _col(df).cast("double"))


def normal_pvalue(z) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return _norm_p_udf(_col(z).cast("double"))


def _nz(c: Column) -> Column:
    """NULL for a zero or null denominator."""
    return F.when(c != 0, c)


def welch_columns(n0, m0, v0, n1, m1, v1) -> dict[str, Column]:
    """Welch's test of arm 1 minus arm 0 from per-arm count, mean, variance.

    Statistics are NULL when an arm has fewer than two units or the standard
    error is zero.
    """
    n0, m0, v0, n1, m1, v1 = map(_col, (n0, m0, v0, n1, m1, v1))
    ok = (n0 >= 2) & (n1 >= 2)
    a, b = v0 / n0, v1 / n1
    se = F.when(ok, F.sqrt(a + b))
    se = F.when(se > 0, se)
    diff = m1 - m0
    dof = F.when(se.isNotNull(),
                 F.pow(a + b, 2) / (F.pow(a, 2) / (n0 - 1) + F.pow(b, 2) / (n1 - 1)))
    return {"diff": diff, "se": se, "t": diff / se, "df": dof}


def student_columns(n0, m0, v0, n1, m1, v1) -> dict[str, Column]:
    """Student's test with pooled variance, df = n0 + n1 - 2."""
    n0, m0, v0, n1, m1, v1 = map(_col, (n0, m0, v0, n1, m1, v1))
    ok = (n0 >= 2) & (n1 >= 2)
    dof = n0 + n1 - 2
    pooled = ((n0 - 1) * v0 + (n1 - 1) * v1) / dof
    se = F.when(ok, F.sqrt(pooled * (F.lit(1.0) / n0 + F.lit(1.0) / n1)))
    se = F.when(se > 0, se)
    diff = m1 - m0
    return {"diff": diff, "se": se, "t": diff / se,
            "df": F.when(se.isNotNull(), dof.cast("double"))}


def with_t_test(df: DataFrame, n0, m0, v0, n1, m1, v1, *, pooled: bool = False,
                interval: bool = True, prefix: str = "") -> DataFrame:
    """Append diff, se, t, df, p (and a 95% interval) columns to ``df``."""
    build = student_columns if pooled else welch_columns
    cols = build(n0, m0, v0, n1, m1, v1)
    out = df
    for name in ("diff", "se", "t", "df"):
        out = out.withColumn(prefix + name, cols[name].cast("double"))
    out = out.withColumn(prefix + "p", t_pvalue(prefix + "t", prefix + "df"))
    if interval:
        q = t_quantile(1 - ALPHA / 2, F.col(prefix + "df"))
        half = q * F.col(prefix + "se")
        out = (out.withColumn(prefix + "ci_low", F.col(prefix + "diff") - half)
               .withColumn(prefix + "ci_high", F.col(prefix + "diff") + half))
    return out


def pooled_z_columns(n0, x0, n1, x1) -> dict[str, Column]:
    """Pooled two-proportion z-test of arm 1 minus arm 0."""
    n0, x0, n1, x1 = (_col(c).cast("double") for c in (n0, x0, n1, x1))
    p0, p1 = x0 / _nz(n0), x1 / _nz(n1)
    pool = (x0 + x1) / _nz(n0 + n1)
    se = F.sqrt(pool * (1 - pool) * (F.lit(1.0) / _nz(n0) + F.lit(1.0) / _nz(n1)))
    z = (p1 - p0) / _nz(se)
    return {"share0": p0, "share1": p1, "z": z, "p": normal_pvalue(z)}


def adjust_pvalues(df: DataFrame, p: str, method: str, family: list[str] | None = None,
                   out: str = "p_adjusted") -> DataFrame:
    """Multiple-testing adjustment of column ``p`` within each ``family``.

    ``method`` is 'bonferroni', 'holm' (step-down) or 'bh'
    (Benjamini-Hochberg step-up, made monotone). Adjusted values are capped
    at 1; rows with NULL p stay NULL and do not count in the family size. The
    window runs over a family of test results, which is small by design.
    """
    family = family or []
    pc = F.col(p)
    fam = Window.partitionBy(*family) if family else Window.partitionBy(F.lit(1))
    m = F.count(pc).over(fam)
    if method == "bonferroni":
        adj = F.least(pc * m, F.lit(1.0))
        return df.withColumn(out, F.when(pc.isNotNull(), adj))
    rank = F.row_number().over(fam.orderBy(pc.asc_nulls_last()))
    if method == "holm":
        # (m - i + 1) p_(i), then a running maximum; tied p-values share a value.
        w = fam.orderBy(pc.asc_nulls_last()).rangeBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
        tmp = df.withColumn("__raw", pc * (m - rank + 1))
        tmp = tmp.withColumn("__adj", F.max("__raw").over(w))
    elif method == "bh":
        # m p_(i) / i, then a running minimum from the largest p downwards.
        w = fam.orderBy(pc.desc_nulls_last()).rangeBetween(Window.unboundedPreceding,
                                                           Window.currentRow)
        tmp = df.withColumn("__raw", pc * m / rank)
        tmp = tmp.withColumn("__adj", F.min("__raw").over(w))
    else:
        raise ValueError(f"unknown adjustment method {method!r}")
    return (tmp.withColumn(out, F.when(pc.isNotNull(), F.least(F.col("__adj"), F.lit(1.0))))
            .drop("__raw", "__adj"))
