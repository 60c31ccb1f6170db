"""Daily feed and messenger loads, raw ingest and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions.text import norm
from prodlens.operators.cleaning import age_group, latest_profiles
from prodlens.operators.product import user_day_rollup

SLICE_DIMS = ("os", "gender", "age")
COUNTS = ("views", "likes", "messages_sent", "messages_received", "users_sent", "users_received")


def day_range(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Rows with ``ts`` in [start, end) (dates); a range filter the scan can prune on."""
    return df.where((F.col(ts) >= F.to_timestamp_ntz(F.lit(start)))
                    & (F.col(ts) < F.to_timestamp_ntz(F.lit(end))))


def slice_attributes(users: DataFrame) -> DataFrame:
    """Current os, gender and age group per user; NULLs and odd ages as 'unknown'."""
    prof = latest_profiles(users)
    return prof.select(
        "user_id",
        F.coalesce(norm("os"), F.lit("unknown")).alias("os"),
        F.coalesce(F.col("gender").cast("string"), F.lit("unknown")).alias("gender"),
        age_group("age").alias("age"))


def dimension_slices(rollup: DataFrame, attrs: DataFrame, dims=SLICE_DIMS) -> DataFrame:
    """Long table (event_date, dimension, dimension_value) with summed counts."""
    j = rollup.join(attrs, "user_id", "left")
    for d in dims:
        j = j.withColumn(d, F.coalesce(F.col(d), F.lit("unknown")))
    stack = ", ".join(f"'{d}', {d}" for d in dims)
    long = j.selectExpr("day AS event_date", *COUNTS,
                        f"stack({len(dims)}, {stack}) as (dimension, dimension_value)")
    return long.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def feed_messenger_slices(feed: DataFrame, chat: DataFrame, users: DataFrame,
                          start: str, end: str) -> DataFrame:
    """Sliced daily feed and messenger activity for the days in [start, end)."""
    f = day_range(feed, "ts", start, end).distinct().withColumn("action", norm("action"))
    c = day_range(chat, "ts", start, end).distinct()
    rollup = user_day_rollup(f, c)
    return dimension_slices(rollup, slice_attributes(users))


def quarantine_rules(df: DataFrame, start: str, end: str) -> F.Column:
    """Reason a normalised feed row is invalid, or NULL for a valid row."""
    ts = F.col("ts")
    return (F.when(F.col("user_id").isNull(), F.lit("null user_id"))
            .when(F.col("post_id").isNull(), F.lit("null post_id"))
            .when(ts.isNull(), F.lit("null ts"))
            .when(~F.col("action").isin("view", "like") | F.col("action").isNull(),
                  F.lit("unknown action"))
            .when((ts < F.to_timestamp_ntz(F.lit(start))) | (ts >= F.to_timestamp_ntz(F.lit(end))),
                  F.lit("ts out of range")))


def normalise_feed(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Normalised feed rows with a ``reason`` column (NULL when valid)."""
    n = (raw.withColumn("action", norm("action")).withColumn("os", norm("os"))
         .withColumn("source", norm("source"))
         .withColumn("age", F.when(F.col("age").between(10, 100), F.col("age"))))
    return n.withColumn("reason", quarantine_rules(n, start, end))


def merge_profiles(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert profile rows into a user dimension: newest updated_at wins.

    The result is the same whatever the order or repetition of merges: an
    older row never replaces a newer one, and registered_at keeps the
    earliest value seen.
    """
    cols = ["user_id", "registered_at", "updated_at", "source", "country", "city", "os", "age", "gender"]
    rows = updates.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    merged = latest_profiles(rows)
    return merged.select(
        "user_id", "registered_at", "updated_at", norm("source").alias("source"), "country",
        "city", norm("os").alias("os"),
        F.when(F.col("age").between(10, 100), F.col("age")).alias("age"), "gender")
