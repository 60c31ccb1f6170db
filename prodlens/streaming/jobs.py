"""Continuous feed counts, active users, user-day rollup and metric alerts.

Every job keeps its state in a checkpoint folder, so a stopped job resumes
where it left off without losing or double-counting rows, and writes through
idempotent sinks (batch-id folders or id-keyed outboxes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.text import norm, norm_or_unknown
from prodlens.plans.common import resolve_out_dir
from prodlens.streaming.common import RowLog, UpsertTable, activity_rows, instant_to_ntz, read_stream

LATENESS = "72 hours"


def feed_counts_stream(feed: DataFrame, minutes: int = 15, lateness: str = LATENESS) -> DataFrame:
    """Views and likes per event-time window and os; repeats are counted."""
    f = (feed.withColumn("action", norm("action")).withColumn("os", norm_or_unknown("os"))
         .where(F.col("action").isin("view", "like")))
    agg = (f.withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", f"{minutes} minutes"), "os", "action")
           .agg(F.count(F.lit(1)).alias("count")))
    return agg.select(instant_to_ntz(F.col("window.start")).alias("window_start"), "os", "action",
                      "count")


def streaming_feed_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Count feed views and likes per 15-minute window and os from the action stream.

    Runs until the available input is consumed, upserting changed windows
    into a keyed table under ``out_dir``; restarting with the same folder
    continues from the checkpoint. Returns the current table.
    """
    out = resolve_out_dir(spark, out_dir, "streaming_feed_counts")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger, source_path)
    table = UpsertTable(f"{out}/table", ["window_start", "os", "action"])
    q = (feed_counts_stream(feed).writeStream.outputMode("update")
         .foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read(spark).select("window_start", "os", "action", "count")


def active_users_stream(feed: DataFrame, chat: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per hour and user: whether they used the feed and sent a message."""
    # A watermark on each stream: the union then waits for the slower one, so a stream
    # that lags behind the other loses no rows.
    f = feed.withWatermark("event_time", lateness).select(
        "user_id", "event_time", F.lit(1).alias("f"), F.lit(0).alias("m"))
    m = chat.withWatermark("event_time", lateness).select(
        "user_id", "event_time", F.lit(0).alias("f"), F.lit(1).alias("m"))
    u = f.unionByName(m)
    agg = u.groupBy(F.window("event_time", "1 hour"), "user_id").agg(
        F.max("f").alias("f"), F.max("m").alias("m"))
    return agg.select(instant_to_ntz(F.col("window.start")).alias("hour"), "user_id", "f", "m")


def streaming_active_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           feed_path: str | None = None, chat_path: str | None = None) -> DataFrame:
    """Hourly distinct feed, messenger and overall active users from both streams.

    The stream maintains one row per (hour, user) with product flags in an
    upsert table; the hourly counts are an aggregate over that table.
    """
    out = resolve_out_dir(spark, out_dir, "streaming_active_users")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger, feed_path)
    chat = read_stream(spark, data_dir, "chat_messages", max_files_per_trigger, chat_path)
    table = UpsertTable(f"{out}/table", ["hour", "user_id"])
    q = (active_users_stream(feed, chat).writeStream.outputMode("update")
         .foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    t = table.read(spark)
    return t.groupBy("hour").agg(F.sum("f").cast("bigint").alias("feed_users"),
                                 F.sum("m").cast("bigint").alias("messenger_users"),
                                 F.count(F.lit(1)).alias("users"))


def user_days(rows: DataFrame) -> DataFrame:
    """Per user and day: views, likes, messages sent and received, from different ``activity_rows``."""
    feed, action = F.col("src") == "feed", norm("action")
    one = lambda condition: condition.cast("int")
    side = lambda user, sent, received: F.struct(
        F.col(user).alias("user_id"), one(feed & (action == "view")).alias("views"), one(feed & (action == "like")).alias("likes"),
        sent.alias("messages_sent"), received.alias("messages_received"))
    sides = F.when(feed, F.array(side("user_id", F.lit(0), F.lit(0)))).otherwise(
        F.array(side("user_id", F.lit(1), F.lit(0)), side("receiver_id", F.lit(0), F.lit(1))))
    return rows.select("day", F.inline(sides)).groupBy("user_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("views", "likes", "messages_sent", "messages_received")])


def streaming_user_day_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              feed_path: str | None = None, chat_path: str | None = None) -> DataFrame:
    """Keep the per user and day activity table current from both streams (upserts).

    A batch works out the days that it has rows of anew from all their rows, so late rows
    count too. Restarting with the same ``out_dir`` continues.
    """
    out = resolve_out_dir(spark, out_dir, "streaming_user_day_rollup")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger, feed_path)
    chat = read_stream(spark, data_dir, "chat_messages", max_files_per_trigger, chat_path)
    log, table = RowLog(f"{out}/rows"), UpsertTable(f"{out}/table", ["user_id", "day"])

    def update(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.where("ts is not null"), batch_id)
        table.write_batch(user_days(log.same_days(spark, batch_id)), batch_id)

    q = (activity_rows(feed, chat).writeStream.foreachBatch(update)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read(spark).select("user_id", "day", "views", "likes", "messages_sent",
                                    "messages_received")
