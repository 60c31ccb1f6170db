"""Which early behaviour goes with new users staying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.text import norm
from prodlens.operators.cleaning import distinct_rows

BEHAVIOURS = ["views", "likes", "posts", "messages", "receivers", "active_days"]


def first_week(users: DataFrame, feed: DataFrame, chat: DataFrame, first: str, last: str) -> DataFrame:
    """Each user registered from ``first`` to ``last``: first-week behaviour, and any action in weeks three and four."""
    new = users.groupBy("user_id").agg(F.min("registered_at").alias("since")).where(
        F.col("since").between(F.to_timestamp_ntz(F.lit(first)), F.to_timestamp_ntz(F.lit(last))))
    after = lambda days: F.col("since") + F.make_dt_interval(F.lit(days))
    near = lambda facts: distinct_rows(facts.join(new, "user_id").where((F.col("ts") >= F.col("since")) & (F.col("ts") < after(28))))
    rows = near(feed).select("user_id", "since", "ts", norm("action").alias("action"), "post_id").unionByName(
        near(chat).select("user_id", "since", "ts", F.lit("message").alias("action"), "receiver_id"), allowMissingColumns=True)
    early = F.col("ts") < after(7)
    did = lambda action: F.count_if(early & (F.col("action") == action))
    distinct = lambda value: F.count_distinct(F.when(early, value))
    sent = F.col("receiver_id").isNotNull()  # feed rows have none, whatever their action is called
    found = rows.groupBy("user_id").agg(
        did("view").alias("views"), did("like").alias("likes"), distinct(F.col("post_id")).alias("posts"),
        F.count_if(early & sent).alias("messages"), distinct(F.col("receiver_id")).alias("receivers"),
        distinct(F.to_date("ts")).alias("active_days"), F.max(F.col("ts") >= after(14)).alias("stayed"))
    return new.select("user_id").join(found, "user_id", "left").fillna(0, BEHAVIOURS).fillna(False, ["stayed"])


def retention_drivers(users: DataFrame) -> DataFrame:
    """Retention above and below every threshold of every behaviour.

    Users are first counted per amount, so the windows run over the amounts that occur.
    """
    long = users.select("stayed", F.inline(F.array(*[
        F.struct(F.lit(b).alias("behaviour"), F.col(b).alias("threshold")) for b in BEHAVIOURS])))
    amounts = long.groupBy("behaviour", "threshold").agg(F.count("*").alias("n"), F.count_if("stayed").alias("s"))
    everyone = Window.partitionBy("behaviour")
    at_least = everyone.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = amounts.select("behaviour", "threshold", F.sum("n").over(everyone).alias("users"), F.sum("s").over(everyone).alias("stayed"),
                         F.sum("n").over(at_least).alias("reached"), F.sum("s").over(at_least).alias("both"))
    n, s, r, b = (F.col(c).cast("double") for c in ("users", "stayed", "reached", "both"))
    rest, spread = F.when(n > r, n - r), r * (n - r) * s * (n - s)
    return out.where("threshold > 0").select(
        "behaviour", "threshold", "users", "reached", (b / r).alias("stayed_reached"), ((s - b) / rest).alias("stayed_other"),
        ((n * b - r * s) / F.sqrt(F.when(spread > 0, spread))).alias("phi"))
