"""Which active users are about to leave: a model learned from earlier days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions.text import norm
from prodlens.session import materialize

FEATURES = ["log_rows", "log_recent", "log_last_days", "active_days", "days_since", "span", "like_share"]


def activity_before(feed: DataFrame, days: list[str], history: int = 28, ahead: int = 14) -> DataFrame:
    """What each user did in the ``history`` days before each of ``days``, and whether they stayed away after.

    One row per day and user active in that history. ``churned`` means no row in the
    ``ahead`` days from the day on; all other columns look back only. The feed is read once
    and reduced to user and calendar day first, so a very active user is a few dozen rows.
    """
    daily = feed.groupBy("user_id", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("rows"), F.count_if(norm("action") == "like").alias("likes"))
    daily = daily.withColumn("day", F.explode(F.array(*[F.lit(d).cast("date") for d in days])))
    daily = daily.withColumn("ago", F.date_diff("day", "date")).where(f"ago between {1 - ahead} and {history}")
    past, recent = F.col("ago") > 0, lambda n: F.sum(F.when(F.col("ago").between(1, n), F.col("rows")).otherwise(0))
    users = daily.groupBy("day", "user_id").agg(
        recent(history).alias("rows"), recent(7).alias("recent"), recent(3).alias("last_days"),
        F.count_if(past).cast("double").alias("active_days"), F.min(F.when(past, F.col("ago"))).cast("double").alias("days_since"),
        F.max("ago").cast("double").alias("span"), F.sum(F.when(past, F.col("likes"))).alias("likes"), (~F.bool_or(~past)).alias("churned"))
    return users.where("rows > 0").select(
        "day", "user_id", "churned", F.log1p("rows").alias("log_rows"), F.log1p("recent").alias("log_recent"),
        F.log1p("last_days").alias("log_last_days"), "active_days", "days_since", "span", (F.col("likes") / F.col("rows")).alias("like_share"))


def churn_risk(feed: DataFrame, day: str, history: int = 28, ahead: int = 14) -> DataFrame:
    """Each recently active user's estimated chance of staying away for ``ahead`` days from ``day`` on.

    A logistic regression is trained on the latest earlier day whose outcome is known by
    ``day``, so nothing from ``day`` on can affect ``risk``. If all users did the same
    then, that share is everyone's risk; without any earlier users it is one half.
    """
    learned = feed.sparkSession.range(1).select(F.date_sub(F.lit(day).cast("date"), ahead).cast("string")).first()[0]
    users = materialize(activity_before(feed, [learned, day], history, ahead), "churn")
    earlier, now = users.where(F.col("day") == F.lit(learned)), users.where(F.col("day") == F.lit(day))
    share = earlier.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("user_id", F.lit(0.5 if share is None else share).alias("risk"), "churned")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", maxIter=50, regParam=1e-4).fit(
        vectors.transform(earlier.withColumn("label", F.col("churned").cast("double"))))
    scored = model.transform(vectors.transform(now))
    return scored.select("user_id", vector_to_array("probability")[1].alias("risk"), "churned")
