"""Experiments watched from day to day, and judged against what users did before.

Facts are reduced to one row per experiment and user, and users to counts and moments
per group, so that windows only ever run over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.functions.hashing import hash_arm
from prodlens.functions.text import norm
from prodlens.operators.cleaning import distinct_rows
from prodlens.operators.experiments import experiment_units

KEYS = ["experiment", "user_id"]


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def two_group_units(assignments: DataFrame) -> DataFrame:
    """Users in only one of the groups 0 and 1 of an experiment, with their earliest enrolment."""
    return experiment_units(assignments.where(F.col("exp_group").isin(0, 1)))


def rows_around_enrolment(units: DataFrame, facts: DataFrame, before: int, after: int) -> DataFrame:
    """Distinct fact rows from ``before`` days ahead of each unit's enrolment to ``after`` days behind it.

    ``early`` tells those ahead of it.
    """
    near = facts.join(units.select(*KEYS, "enrolled_at"), "user_id").where(
        (F.col("ts") >= F.col("enrolled_at") - _days(before)) & (F.col("ts") < F.col("enrolled_at") + _days(after)))
    return distinct_rows(near).withColumn("early", F.col("ts") < F.col("enrolled_at"))


def likes_after_enrolment(assignments: DataFrame, feed: DataFrame, days: int = 7) -> DataFrame:
    """Each unit's likes in its first ``days`` days, and the day on which these are complete."""
    units = two_group_units(assignments)
    likes = rows_around_enrolment(units, feed.where(norm("action") == "like"), 0, days).groupBy(*KEYS).agg(F.count("*").alias("y"))
    return units.join(likes, KEYS, "left").select(
        *KEYS, "exp_group", F.to_date(F.col("enrolled_at") + _days(days)).alias("day"), F.coalesce("y", F.lit(0)).alias("y"))


def running_pvalues(units: DataFrame, end: str, by: str = "experiment", tau: float = 0.05) -> DataFrame:
    """A p-value per day that stays valid however often one looks (mixture sequential test).

    ``units`` have ``exp_group`` 0 or 1, a whole number ``y`` and the ``day`` they join. The
    true difference of means is taken to spread around 0 with deviation ``tau`` if there is
    one. Only units that joined by a day count on it, so later data never changes it.
    """
    last = F.to_date(F.lit(end))
    y = F.col("y").cast("long")
    sums = [agg.alias(f"{name}{g}") for g in (0, 1) for name, agg in (
        ("n", F.count_if(F.col("exp_group") == g)), ("s", F.sum(F.when(F.col("exp_group") == g, y))),
        ("q", F.sum(F.when(F.col("exp_group") == g, y * y))))]
    joined = units.where(F.col("day") <= last).groupBy(by, "day").agg(*sums)
    days = joined.groupBy(by).agg(F.explode(F.sequence(F.min("day"), last)).alias("day"))
    so_far = Window.partitionBy(by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"{name}{g}" for g in (0, 1) for name in "nsq"]
    out = days.join(joined, [by, "day"], "left").select(by, "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])

    def mean(g: int) -> Column:
        return F.col(f"s{g}") / F.when(F.col(f"n{g}") > 0, F.col(f"n{g}"))

    def squared_error(g: int) -> Column:  # variance of the mean; whole numbers keep equal values at exactly 0
        n, s, q = (F.col(f"{c}{g}").cast("decimal(19,0)") for c in "nsq")
        n_float = F.when(F.col(f"n{g}") > 1, F.col(f"n{g}").cast("double"))
        return (n * q - s * s).cast("double") / (n_float * n_float * (n_float - 1))

    out = out.withColumns({"diff": mean(1) - mean(0), "se": F.sqrt(squared_error(0) + squared_error(1))})
    v, t = F.when(F.col("se") > 0, F.col("se") * F.col("se")), tau * tau
    ratio = F.sqrt(v / (v + t)) * F.exp(t * F.col("diff") * F.col("diff") / (2 * v * (v + t)))
    p = F.coalesce(F.least(F.lit(1.0), 1 / F.max("ratio").over(so_far)), F.lit(1.0))
    return out.withColumn("ratio", ratio).select(by, "day", "n0", "n1", "diff", "se", p.alias("p"))


def false_alarms(units: DataFrame, end: str, splits: int = 200, level: float = stats.ALPHA) -> DataFrame:
    """Split the same users at random ``splits`` times: how often does p ever fall below ``level``?"""
    spread = units.repartition(units.sparkSession.sparkContext.defaultParallelism)
    again = spread.withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(splits))))
    again = again.withColumn("exp_group", hash_arm("user_id", F.concat(F.lit("monitor"), F.col("split").cast("string"))))
    lowest = running_pvalues(again, end, "split").groupBy("split").agg(F.min("p").alias("p"))
    return lowest.agg(F.count("*").alias("splits"), F.count_if(F.col("p") < level).alias("alarms"),
                      F.avg((F.col("p") < level).cast("double")).alias("share"))


METRICS = ["views", "likes", "messages", "orders", "revenue"]


def scorecard(assignments: DataFrame, feed: DataFrame, chat: DataFrame, orders: DataFrame, first: str, last: str,
              before: int = 7, after: int = 14) -> DataFrame:
    """Each experiment's effect per metric, plain and adjusted for what users did before enrolment.

    Units enrolled from ``first`` to ``last``. The adjustment takes off the part of a user's
    amount that their earlier amount foretells; it needs moments only, so users are read once.
    """
    units = two_group_units(assignments).where(F.col("enrolled_at").between(
        F.to_timestamp_ntz(F.lit(first)), F.to_timestamp_ntz(F.lit(last))))
    action = norm("action")
    amounts = {"views": (action == "view").cast("double"), "likes": (action == "like").cast("double"), "messages": F.lit(1.0),
               "orders": F.lit(1.0), "revenue": F.coalesce("revenue", F.lit(0.0))}
    table = units.select(*KEYS, "exp_group")
    for facts, metrics in ((feed, ["views", "likes"]), (chat, ["messages"]), (orders, ["orders", "revenue"])):
        sums = [F.sum(F.when(when, amounts[m])).alias(f"{side}_{m}") for m in metrics
                for side, when in (("x", F.col("early")), ("y", ~F.col("early")))]
        table = table.join(rows_around_enrolment(units, facts, before, after).groupBy(*KEYS).agg(*sums), KEYS, "left")
    amount = lambda name: F.coalesce(name, F.lit(0.0))
    long = table.select("experiment", "exp_group", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), amount(f"x_{m}").alias("x"), amount(f"y_{m}").alias("y")) for m in METRICS])))
    moments = [F.covar_samp("x", "y").alias("c"), F.var_samp("x").alias("v")]
    for g in (0, 1):
        x, y = (F.when(F.col("exp_group") == g, F.col(c)) for c in "xy")
        moments += [F.count(y).alias(f"n{g}"), F.avg(y).alias(f"mean{g}"), F.avg(x).alias(f"x{g}"), F.var_samp(y).alias(f"vy{g}"),
                    F.var_samp(x).alias(f"vx{g}"), F.covar_samp(x, y).alias(f"c{g}")]
    out = long.groupBy("experiment", "metric").agg(*moments)
    theta = F.col("theta")
    out = out.withColumn("theta", F.coalesce(F.col("c") / F.when(F.col("v") > 0, F.col("v")), F.lit(0.0)))
    out = out.withColumns({f"m{g}": F.col(f"mean{g}") - theta * F.col(f"x{g}") for g in (0, 1)})
    out = out.withColumns({f"va{g}": F.greatest(F.col(f"vy{g}") + theta * theta * F.col(f"vx{g}") - 2 * theta * F.col(f"c{g}"), F.lit(0.0))
                           for g in (0, 1)})
    out = stats.with_t_test(out, "n0", "mean0", "vy0", "n1", "mean1", "vy1", interval=False)
    out = stats.with_t_test(out, "n0", "m0", "va0", "n1", "m1", "va1", interval=False, prefix="adj_")
    equal = F.when((F.col("n0") > 1) & (F.col("n1") > 1), F.lit(0.0))  # the tests leave out an error of 0
    out = out.withColumns({se: F.coalesce(se, equal) for se in ("se", "adj_se")})
    return out.select("experiment", "metric", "n0", "n1", "mean0", "mean1", "diff", "se", "p", "theta", "adj_diff", "adj_se", "adj_p")
