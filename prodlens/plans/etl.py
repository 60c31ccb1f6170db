"""Scheduled loads: daily feed and messenger slices, raw ingest, user dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.operators import etl
from prodlens.plans.common import resolve_out_dir
from prodlens.session import materialize, versions
from prodlens.sources.files import read_files, with_day_markers, write_partitions
from prodlens.sources.tables import SCHEMAS, load_table, table_path

EVENT_START = "2026-02-01"
EVENT_END = "2026-04-01"
SLICE_COLUMNS = ["event_date", "dimension", "dimension_value", *etl.COUNTS]


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def load_slices(spark: SparkSession, data_dir: str, start: str, end: str, target: str) -> DataFrame:
    """Load sliced activity of days [start, end) into ``target``; return those days.

    The scan reads only the loaded days; the table is partitioned by
    event_date and written with dynamic partition overwrite, so loading a
    day again replaces exactly that day and nothing else.
    """
    feed = load_table(spark, data_dir, "feed_actions")
    chat = load_table(spark, data_dir, "chat_messages")
    users = load_table(spark, data_dir, "app_users")
    slices = materialize(etl.feed_messenger_slices(feed, chat, users, start, end), "slices")
    # One day's slices are a few rows per dimension value, so one file per day.
    write_partitions(with_day_markers(slices, start, end), target, ["event_date"], one_file_per_partition=True)
    back = spark.read.parquet(target).where(F.col("dimension").isNotNull()).where(
        (F.col("event_date") >= F.to_date(F.lit(start))) & (F.col("event_date") < F.to_date(F.lit(end))))
    return back.select(*SLICE_COLUMNS)


def feed_messenger_daily_etl(spark: SparkSession, data_dir: str, run_date: str = EVENT_END,
                             target: str | None = None) -> DataFrame:
    """Load the day before ``run_date`` into the day-partitioned slice table."""
    target = resolve_out_dir(spark, target, "feed_messenger_daily")
    return load_slices(spark, data_dir, _shift(run_date, -1), run_date, target)


def feed_messenger_backfill(spark: SparkSession, data_dir: str, start: str = EVENT_START,
                            end: str = EVENT_END, target: str | None = None) -> DataFrame:
    """Load every day of [start, end) in one job; equal to the separate daily runs."""
    target = resolve_out_dir(spark, target, "feed_messenger_backfill")
    return load_slices(spark, data_dir, start, end, target)


FEED_COLUMNS = ["user_id", "post_id", "action", "ts", "os", "source", "country", "city", "age",
                "gender", "event_date"]


def raw_feed_ingest(spark: SparkSession, data_dir: str, start: str = EVENT_START,
                    end: str = EVENT_END, fmt: str = "parquet",
                    out_dir: str | None = None) -> DataFrame:
    """Read raw feed files under the declared schema, validate, quarantine, dedupe, load.

    Invalid rows go to ``quarantine`` with a reason; valid rows, equal rows
    once, go to ``clean`` partitioned by event_date (a rerun of a day
    replaces it). Returns the clean rows.
    """
    out = resolve_out_dir(spark, out_dir, "raw_feed_ingest")
    raw = read_files(spark, table_path(data_dir, "feed_actions"), fmt, SCHEMAS["feed_actions"])
    rows = etl.normalise_feed(raw, start, end)
    # Quarantined rows are partitioned by their (possibly NULL) date like the
    # clean rows, so a rerun of a day replaces that day's quarantine too.
    bad = rows.where(F.col("reason").isNotNull()).withColumn("event_date", F.to_date("ts"))
    write_partitions(with_day_markers(bad, start, end).hint("rebalance", "event_date"), f"{out}/quarantine", ["event_date"])
    clean = (rows.where(F.col("reason").isNull()).drop("reason")
             .select(*FEED_COLUMNS[:-1]).distinct()
             .withColumn("event_date", F.to_date("ts")))
    # Rebalancing splits large days over several files and gathers small ones into one.
    write_partitions(with_day_markers(clean, start, end).hint("rebalance", "event_date"), f"{out}/clean", ["event_date"])
    return spark.read.parquet(f"{out}/clean").where(F.col("user_id").isNotNull()).select(*FEED_COLUMNS)


def latest_user_profiles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge profile history into the user dimension at ``target`` and return it.

    Each merge writes a new version folder; the newest completed one is the
    current dimension, so a merge that stops half-way changes nothing. Newer
    rows win and re-merging the same rows yields the same dimension.
    """
    target = resolve_out_dir(spark, target, "user_dimension")
    done, begun = versions(spark, target, "v"), versions(spark, target, "v", complete=False)
    current = spark.read.parquet(f"{target}/v{done[-1]}") if done else None
    merged = etl.merge_profiles(current, load_table(spark, data_dir, "app_users"))
    path = f"{target}/v{max(begun, default=0) + 1}"
    merged.write.parquet(path)
    return spark.read.parquet(path)
