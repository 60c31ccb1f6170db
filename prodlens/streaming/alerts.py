"""Continuous 15-minute metric alerts over the feed and messenger streams.

A bucket is closed, and rated once, when the greatest event time seen in either stream
has passed its end by the allowed lateness. Until then its rows wait in a log on disk,
kept by batch like the series of closed buckets; together with the stream's checkpoint
they are the job's state. Each micro-batch adds the buckets that it closes to the series,
rates them against those just before them, and writes their alerts and messages
idempotently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.text import norm, safe_div
from prodlens.operators import alerts as al
from prodlens.operators import reporting as rp
from prodlens.plans.common import resolve_out_dir
from prodlens.session import path_exists
from prodlens.streaming.common import RowLog, activity_rows, read_stream

LATENESS = dt.timedelta(hours=72)
ALERT_METRICS = ["users", "views", "likes", "ctr", "messages"]
COUNTS = ["users", "views", "likes", "messages"]


def bucket_counts(rows: DataFrame, minutes: int) -> DataFrame:
    """Users, views, likes and messages per bucket, from different ``activity_rows``."""
    feed, action = F.col("src") == "feed", norm("action")
    count = lambda condition: F.sum(condition.cast("int"))
    users = rows.groupBy(al.bucket_start("ts", minutes).alias("bucket"), "user_id").agg(
        F.max(feed.cast("int")).alias("users"), count(feed & (action == "view")).alias("views"),
        count(feed & (action == "like")).alias("likes"), count(~feed).alias("messages"))
    return users.groupBy("bucket").agg(*[F.sum(c).cast("double").alias(c) for c in COUNTS])


class AlertBatchWriter:
    """foreachBatch handler: extend the series by the buckets now closed, rate them, write alerts and messages."""

    def __init__(self, spark: SparkSession, out: str, start: str, minutes: int, dashboard_url: str,
                 lookback: int = 24, k: float = 1.5):
        self.spark, self.out, self.log = spark, out, RowLog(f"{out}/rows")
        self.start, self.step = dt.datetime.fromisoformat(start), dt.timedelta(minutes=minutes)
        self.dashboard_url, self.lookback, self.k = dashboard_url, lookback, k

    def series(self) -> DataFrame:
        """Every closed bucket since ``start``, with zeros where nothing happened."""
        kind = ", ".join(f"{c} double" for c in COUNTS)
        return self.spark.read.schema(f"bucket timestamp_ntz, {kind}, batch_id int").parquet(f"{self.out}/series")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log.add(batch.where("ts is not null"), batch_id)
        newest = self.log.added(self.spark, batch_id).agg(F.max("ts")).first()[0]
        rated = None
        if path_exists(self.spark, f"{self.out}/series"):
            rated = self.series().where(F.col("batch_id") < int(batch_id)).agg(F.max("bucket")).first()[0]
        first, epoch = self.start if rated is None else rated + self.step, dt.datetime(1970, 1, 1)
        if newest is None or first + self.step + LATENESS > newest:
            return
        end = epoch + (newest - LATENESS - epoch) // self.step * self.step
        self.close(first, end, batch_id)
        self.rate(first, batch_id)

    def close(self, first: dt.datetime, end: dt.datetime, batch_id: int) -> None:
        """Add the buckets from ``first`` up to ``end`` to the series."""
        minutes = self.step // dt.timedelta(minutes=1)
        open_rows = (F.col("day") >= F.lit(first.date())) & (F.col("ts") >= F.lit(first).cast("timestamp_ntz")) & (
            F.col("ts") < F.lit(end).cast("timestamp_ntz"))
        counts = bucket_counts(self.log.rows(self.spark, open_rows), minutes)
        span = F.sequence(F.to_timestamp_ntz(F.lit(str(first))), F.to_timestamp_ntz(F.lit(str(end - self.step))),
                          F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))
        buckets = self.spark.range(1).select(F.explode(span).alias("bucket")).join(counts, "bucket", "left")
        buckets.select("bucket", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in COUNTS]).coalesce(1).write.mode("overwrite").parquet(
            f"{self.out}/series/batch_id={int(batch_id)}")

    def rate(self, first: dt.datetime, batch_id: int) -> None:
        """Rate the buckets from ``first`` on; only these and the ``lookback`` before them are read."""
        since = lambda moment: F.col("bucket") >= F.to_timestamp_ntz(F.lit(str(moment)))
        known = self.series().where(since(first - self.lookback * self.step)).withColumn("ctr", safe_div("likes", "views"))
        stack = ", ".join(f"'{m}', {m}" for m in ALERT_METRICS)
        series = known.selectExpr("bucket", f"stack({len(ALERT_METRICS)}, {stack}) as (metric, value)")
        flagged = al.iqr_band(series, self.lookback, self.k, key=["metric"]).where(F.col("anomaly") & since(first))
        flagged.select("metric", "bucket", "value", "lower", "upper").write.mode("overwrite").parquet(
            f"{self.out}/alerts/batch_id={int(batch_id)}")
        messages = al.alert_messages(alerts_so_far(self.spark, self.out), self.dashboard_url, self.step // dt.timedelta(minutes=1))
        rp.write_outbox(self.spark, messages, f"{self.out}/outbox")


def alerts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Alerts of all batches."""
    path = f"{out}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "metric string, bucket timestamp_ntz, value double, lower double, upper double")
    return spark.read.parquet(path).drop("batch_id")


def streaming_metric_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            start: str = "2026-02-01 00:00:00", minutes: int = 15,
                            dashboard_url: str = "https://dashboards.example.com/feed-messenger",
                            max_files_per_trigger: int | None = None,
                            feed_path: str | None = None, chat_path: str | None = None) -> DataFrame:
    """Run the 15-minute metric alerts over both streams and return the alerts so far.

    Only closed buckets are rated; the checkpoint under ``out_dir`` lets a
    stopped run resume, and alert messages go to an id-keyed outbox.
    """
    out = resolve_out_dir(spark, out_dir, "streaming_metric_alerts")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger, feed_path)
    chat = read_stream(spark, data_dir, "chat_messages", max_files_per_trigger, chat_path)
    q = (activity_rows(feed, chat).writeStream.foreachBatch(AlertBatchWriter(spark, out, start, minutes, dashboard_url))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return alerts_so_far(spark, out).select("metric", "bucket", "value", "lower", "upper")
