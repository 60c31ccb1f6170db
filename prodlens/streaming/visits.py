"""Live sessions of the app and live store conversion, right however late rows arrive.

Both jobs keep whole values in keyed tables, never increments, so a batch that is
repeated after a stop writes the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.functions.text import norm
from prodlens.operators.marketing import visit_conversion
from prodlens.plans.common import resolve_out_dir
from prodlens.streaming.common import RowLog, UpsertTable, activity_rows, read_stream

COUNTS = ["views", "likes", "messages"]


def activity_cells(rows: DataFrame, gap_minutes: int) -> DataFrame:
    """Each user's actions per cell of ``gap_minutes``, with the first and last time in it.

    Cells start anew each day. Actions in one cell are less than the gap apart, so no cell
    is part of two sessions. A busy user's rows are added up before the shuffle.
    """
    feed, action = F.col("src") == "feed", norm("action")
    minute = F.hour("ts") * 60 + F.minute("ts")
    cell = F.unix_date("day").cast("long") * 1440 + F.floor(minute / gap_minutes)
    count = lambda condition: F.sum(condition.cast("int"))
    return rows.groupBy("user_id", cell.alias("cell")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), count(feed & (action == "view")).alias("views"),
        count(feed & (action == "like")).alias("likes"), count(~feed).alias("messages"))


def join_cells(cells: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions made of neighbouring cells; a user has few cells a day, however busy they are."""
    order = Window.partitionBy("user_id").orderBy("cell")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.coalesce(F.col("first_ts") >= F.lag("last_ts").over(order) + gap, F.lit(True))
    numbered = cells.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        *[F.sum(c).alias(c) for c in COUNTS]).drop("session")


def streaming_app_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None, gap_minutes: int = 30,
                           max_files_per_trigger: int | None = None,
                           feed_path: str | None = None, chat_path: str | None = None) -> DataFrame:
    """Each user's sessions across feed and messenger, kept current from both streams.

    A batch replaces all sessions of the users it has rows of, so sessions that a late
    row joins give way to the joined one. Restarting with the same ``out_dir`` continues.
    """
    out = resolve_out_dir(spark, out_dir, "streaming_app_sessions")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger, feed_path)
    chat = read_stream(spark, data_dir, "chat_messages", max_files_per_trigger, chat_path)
    log = RowLog(f"{out}/rows")
    cells, sessions = UpsertTable(f"{out}/cells", ["user_id", "cell"]), UpsertTable(f"{out}/sessions", ["user_id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        log.add(batch, batch_id)
        cells.write_batch(activity_cells(log.same_days(spark, batch_id), gap_minutes), batch_id)
        users = log.added(spark, batch_id).select("user_id").distinct()
        known = cells.read(spark, "user_id").join(users, "user_id", "left_semi")
        found = join_cells(known, gap_minutes).groupBy("user_id").agg(
            F.collect_list(F.struct("session_start", "session_end", *COUNTS)).alias("sessions"))
        sessions.write_batch(found, batch_id)

    query = (activity_rows(feed, chat).writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sessions.read(spark).select("user_id", F.inline("sessions"))


def streaming_visit_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               visits_path: str | None = None, orders_path: str | None = None) -> DataFrame:
    """Store visits per hour and channel, and those followed by an order within a day.

    Visits and orders are kept by day. A batch reads only the days next to those of its
    own rows and replaces the hours that these can change, so either stream may lag.
    Restarting with the same ``out_dir`` continues.
    """
    out = resolve_out_dir(spark, out_dir, "streaming_visit_conversion")
    visits = read_stream(spark, data_dir, "app_sessions", max_files_per_trigger, visits_path, "session_start")
    orders = read_stream(spark, data_dir, "purchases", max_files_per_trigger, orders_path)
    rows = visits.select(F.to_date("session_start").alias("day"), "user_id", F.col("session_start").alias("ts"), "channel",
                         F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("double").alias("revenue"))
    rows = rows.unionByName(orders.select(F.to_date("ts").alias("day"), "user_id", "ts", F.lit(None).cast("string").alias("channel"),
                                          "order_id", "revenue"))
    facts = UpsertTable(f"{out}/facts", ["day", "user_id", "ts", "channel", "order_id"])
    hours = UpsertTable(f"{out}/hours", ["hour", "channel"])

    def update(batch: DataFrame, batch_id: int) -> None:
        facts.write_batch(batch.sortWithinPartitions("day"), batch_id)
        days = {r.day for r in facts.written(batch.sparkSession, batch_id).select("day").distinct().collect()}
        near = lambda *offsets: F.col("day").isin([day + dt.timedelta(offset) for day in days for offset in offsets])
        known = facts.read(batch.sparkSession).where(near(-1, 0, 1))
        found = visit_conversion(known.where("order_id is null").withColumnRenamed("ts", "session_start"),
                                 known.where("order_id is not null"))
        hours.write_batch(found.withColumn("day", F.to_date("hour")).where(near(-1, 0)).drop("day"), batch_id)

    query = (rows.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return hours.read(spark).select("hour", "channel", "visits", "converted", "conversion", "orders", "revenue")
