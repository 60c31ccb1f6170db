"""How long people take to act, counting those who may still do so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.operators.marketing import first_visits


def first_purchase_ages(sessions: DataFrame, purchases: DataFrame, obs_date: str) -> DataFrame:
    """Per visitor: channel, and the age in days at which they bought or were last watched."""
    last = F.to_date(F.lit(obs_date))
    visitors = first_visits(sessions.where(F.to_date("session_start") <= last)).select("user_id", "channel", "first_dt")
    days = purchases.select("user_id", F.to_date("ts").alias("day")).where(F.col("day") <= last).distinct()
    bought = days.join(visitors, "user_id").where(F.col("day") >= F.col("first_dt")).groupBy("user_id").agg(F.min("day").alias("day"))
    return visitors.join(bought, "user_id", "left").select(
        "user_id", "channel", F.datediff(F.coalesce("day", last), "first_dt").alias("age"), F.col("day").isNotNull().alias("event"))


def survival_curves(watched: DataFrame, by: str) -> DataFrame:
    """Share without an event by age (Kaplan-Meier) per group, and each group's log-rank test against the rest.

    ``watched`` has one row per person: ``age`` at the event or when last watched, and
    ``event``. After one aggregation, everything runs over groups and ages.
    """
    ends = watched.groupBy(by, "age").agg(F.count("*").alias("ended"), F.count_if("event").alias("events"))
    ages = ends.groupBy(by).agg(F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age"))
    group = Window.partitionBy(by)
    up_to = group.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = group.orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = ages.join(ends, [by, "age"], "left").fillna(0, ["ended", "events"])
    curve = curve.withColumn("at_risk", F.sum("ended").over(from_here))
    curve = curve.withColumn("waiting", F.product(1 - F.col("events") / F.col("at_risk")).over(up_to))
    same_age = Window.partitionBy("age")
    curve = curve.withColumns({"n": F.sum("at_risk").over(same_age), "d": F.sum("events").over(same_age)})
    share = F.col("at_risk") / F.col("n")
    spread = F.when(F.col("n") > 1, F.col("d") * share * (1 - share) * (F.col("n") - F.col("d")) / (F.col("n") - 1))
    tests = curve.groupBy(by).agg(F.sum(F.col("events") - F.col("d") * share).alias("extra"), F.sum(spread).alias("variance"))
    tests = tests.select(by, (F.col("extra") * F.col("extra") / F.when(F.col("variance") > 0, F.col("variance"))).alias("chi2"))
    tests = tests.withColumn("p", stats.chi2_pvalue("chi2", F.lit(1)))
    return curve.join(tests, by).select(by, "age", "at_risk", "events", "waiting", "chi2", "p")
