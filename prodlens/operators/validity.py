"""Experiment validity checks: sample ratio, contamination, enrolment, balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.functions.text import norm
from prodlens.operators.cleaning import clean_assignments


def sample_ratio_check(assignments: DataFrame, groups: tuple[int, ...] = (0, 1),
                       shares: tuple[float, ...] | None = None) -> DataFrame:
    """Chi-square goodness of fit of group sizes to the design, per experiment.

    A unit counts once in each group it appears in; a missing group counts 0.
    """
    shares = shares or tuple(1.0 / len(groups) for _ in groups)
    a = clean_assignments(assignments)
    per = a.select("experiment", "user_id", "exp_group").distinct()
    counts = per.groupBy("experiment").agg(
        *[F.count_if(F.col("exp_group") == g).alias(f"n{g}") for g in groups])
    total = sum((F.col(f"n{g}") for g in groups), F.lit(0))
    chi2 = None
    for g, s in zip(groups, shares):
        exp = total * F.lit(s)
        term = F.pow(F.col(f"n{g}") - exp, 2) / F.when(exp > 0, exp)
        chi2 = term if chi2 is None else chi2 + term
    out = counts.withColumn("chi2", chi2.cast("double"))
    out = out.withColumn("p", stats.chi2_pvalue("chi2", F.lit(len(groups) - 1)))
    return out.withColumn("mismatch", F.col("p") < stats.ALPHA)


def contaminated_units(assignments: DataFrame) -> DataFrame:
    """Users in both groups of one experiment, and users in several experiments.

    The overlap pairs come from a self-join on user_id of the per-experiment
    membership table (one row per experiment and user), so the pairs emitted
    are those a user actually has; users are in a handful of experiments.
    """
    a = clean_assignments(assignments)
    per = a.groupBy("experiment", "user_id").agg(
        F.min("exp_group").alias("g_min"), F.max("exp_group").alias("g_max"))
    both = (per.where(F.col("g_min") != F.col("g_max"))
            .select("experiment", "user_id", F.lit("both_groups").alias("issue"),
                    F.lit(None).cast("string").alias("other")))
    left = per.select("experiment", "user_id")
    right = per.select(F.col("experiment").alias("other"), "user_id")
    overlap = (left.join(right, "user_id").where(F.col("experiment") != F.col("other"))
               .select("experiment", "user_id", F.lit("overlap").alias("issue"), "other"))
    return both.unionByName(overlap)


def enrolment_audit(assignments: DataFrame, feed: DataFrame, plans: DataFrame,
                    follow_days: int = 7, data_end: str = "2026-04-01") -> DataFrame:
    """Per experiment and group: units, and units with enrolment problems.

    A unit is a user in a group; its enrolment is the earliest one there.
    no_enrolment: no enrolled_at at all; outside: enrolment in none of the
    experiment's planned windows [starts_at, ends_at) (NULL without a plan);
    inactive: no feed row at or after enrolment; short_followup: enrolled
    later than ``data_end`` minus ``follow_days``.
    """
    units = clean_assignments(assignments).groupBy("experiment", "exp_group", "user_id").agg(
        F.min("enrolled_at").alias("enrolled_at"))
    # A unit is active after enrolment exactly when its latest feed row is at
    # or after it, so the feed is reduced to one row per user before the join.
    last_seen = feed.groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    windows = plans.groupBy(norm("experiment").alias("experiment")).agg(
        F.collect_set(F.struct("starts_at", "ends_at")).alias("windows"))
    units = units.join(last_seen, "user_id", "left").join(windows, "experiment", "left")
    enrolled = F.col("enrolled_at")
    planned = F.exists("windows", lambda w: (w.starts_at <= enrolled) & (enrolled < w.ends_at))
    cutoff = F.to_timestamp_ntz(F.lit(data_end)) - F.expr(f"INTERVAL {int(follow_days)} DAYS")
    res = units.groupBy("experiment", "exp_group").agg(
        F.count("*").alias("units"),
        F.count_if(enrolled.isNull()).alias("no_enrolment"),
        F.count_if(enrolled.isNotNull() & ~planned).alias("__outside"),
        F.count("windows").alias("__planned"),
        F.count_if(~F.coalesce(F.col("last_ts") >= enrolled, F.lit(False))).alias("inactive"),
        F.count_if(enrolled > cutoff).alias("short_followup"))
    return res.select("experiment", "exp_group", "units", "no_enrolment",
                      F.when(F.col("__planned") > 0, F.col("__outside")).alias("outside"),
                      "inactive", "short_followup")


def segment_balance(units: DataFrame, attributes: DataFrame, dims: list[str],
                    group: str = "exp_group", by: list[str] | None = None) -> DataFrame:
    """Chi-square test of independence of group and each attribute.

    Uses chi2 = sum over non-empty cells of O^2 / E - N, which equals the
    Pearson statistic over the full table with empty cells, so the group x
    value grid is never materialised. df = (groups - 1) x (values - 1).
    """
    by = by or ["experiment"]
    joined = units.join(attributes, "user_id", "left")
    stack = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in dims)
    long = joined.selectExpr(*by, group, f"stack({len(dims)}, {stack}) as (dimension, value)")
    long = long.withColumn("value", F.coalesce("value", F.lit("unknown")))
    keys = by + ["dimension"]
    cells = long.groupBy(*keys, group, "value").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(*keys, group).agg(F.sum("o").alias("r"))
    cols = cells.groupBy(*keys, "value").agg(F.sum("o").alias("c"))
    tot = cells.groupBy(*keys).agg(F.sum("o").alias("n"),
                                   F.countDistinct(group).alias("g"),
                                   F.countDistinct("value").alias("v"))
    full = cells.join(rows, keys + [group]).join(cols, keys + ["value"]).join(tot, keys)
    e = F.col("r") * F.col("c") / F.col("n")
    res = full.groupBy(*keys).agg(
        (F.sum(F.pow(F.col("o").cast("double"), 2) / e) - F.first("n")).alias("chi2"),
        ((F.first("g") - 1) * (F.first("v") - 1)).cast("int").alias("df"))
    res = res.withColumn("chi2", F.greatest(F.col("chi2"), F.lit(0.0)))
    return res.withColumn("p", F.when(F.col("df") > 0, stats.chi2_pvalue("chi2", "df")))
