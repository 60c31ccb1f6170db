"""Feed and messenger product metrics and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.operators import audience, churn, drivers
from prodlens.operators import product as pm
from prodlens.operators.cleaning import clean_chat, clean_feed, latest_profiles, profile_quality as _pq
from prodlens.plans.common import resolve_out_dir
from prodlens.session import materialize
from prodlens.sources.files import write_partitions
from prodlens.sources.tables import load_table

EVENT_START = "2026-02-01"
EVENT_END = "2026-04-01"


def _feed(spark, data_dir, dedupe=True):
    return clean_feed(load_table(spark, data_dir, "feed_actions"), dedupe=dedupe)


def active_users(spark: SparkSession, data_dir: str, grains=pm.GRAINS) -> DataFrame:
    """Daily, weekly and monthly active feed users, per country and in total."""
    feed = load_table(spark, data_dir, "feed_actions")
    return pm.active_users(feed, grains)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active feed users per country (exact for small groups)."""
    return pm.approx_active_users(load_table(spark, data_dir, "feed_actions"))


def rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, trailing 7-day and 30-day audiences with stickiness."""
    return pm.rolling_audience(load_table(spark, data_dir, "feed_actions"))


def feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed users, views, likes, posts and CTR per os and source."""
    return pm.feed_metrics(_feed(spark, data_dir)).select(
        "day", "os", "source", "users", "views", "likes", "posts", "ctr")


def messenger_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messages, senders, receivers and messages per sender, per os."""
    return pm.messenger_metrics(clean_chat(load_table(spark, data_dir, "chat_messages")))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: feed-only, messenger-only and both-product users."""
    return pm.audience_overlap(load_table(spark, data_dir, "feed_actions"),
                               load_table(spark, data_dir, "chat_messages"))


def cohort_retention(spark: SparkSession, data_dir: str, horizon: int = 8) -> DataFrame:
    """Weekly first-activity cohorts and their retention by week of life."""
    return pm.cohort_retention(load_table(spark, data_dir, "feed_actions"), horizon)


def audience_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new, retained, returned and churned feed users."""
    return pm.audience_lifecycle(load_table(spark, data_dir, "feed_actions"))


def audience_drop(spark: SparkSession, data_dir: str, day: str = "2026-03-18") -> DataFrame:
    """Which segments explain the change of daily feed users on ``day``."""
    return pm.audience_drop(load_table(spark, data_dir, "feed_actions"), day)


def top_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts of each day."""
    return pm.top_posts(_feed(spark, data_dir), k)


def sessionize(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Feed sessions per user, split by ``gap_minutes`` of inactivity."""
    return pm.sessions(load_table(spark, data_dir, "feed_actions").distinct(), gap_minutes)


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """New feed users per start day and traffic source, with running totals."""
    profiles = latest_profiles(load_table(spark, data_dir, "app_users"))
    return pm.new_users_by_source(load_table(spark, data_dir, "feed_actions"), profiles)


def traffic_quality(spark: SparkSession, data_dir: str, campaign_start: str = "2026-03-01",
                    campaign_end: str = "2026-03-08", ages=(1, 7, 14)) -> DataFrame:
    """Campaign-window users against the rest per source: size, retention, activity."""
    profiles = latest_profiles(load_table(spark, data_dir, "app_users"))
    r = pm.traffic_quality(_feed(spark, data_dir), profiles, campaign_start, campaign_end, ages)
    return r.select("source", "grp", "users",
                    *[f"retention_{a}" for a in ages], "actions_per_user")


def profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of the raw feed table."""
    return _pq(load_table(spark, data_dir, "feed_actions"))


def user_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day feed and messenger activity, receive-only users kept."""
    return pm.user_day_rollup(_feed(spark, data_dir),
                              clean_chat(load_table(spark, data_dir, "chat_messages")))


def dashboard_mart_refresh(spark: SparkSession, data_dir: str, start: str = EVENT_START,
                           end: str = EVENT_END, target: str | None = None) -> DataFrame:
    """Refresh the daily feed dashboard table for days in [start, end).

    Writes a table partitioned by event_date with dynamic partition
    overwrite, so a rerun replaces only the refreshed days, and returns
    those days read back from the table.
    """
    feed = load_table(spark, data_dir, "feed_actions").where(
        (F.col("ts") >= F.to_timestamp_ntz(F.lit(start)))
        & (F.col("ts") < F.to_timestamp_ntz(F.lit(end))))
    mart = materialize(pm.dashboard_slices(clean_feed(feed)), "mart")
    path = resolve_out_dir(spark, target, "dashboard_mart")
    from prodlens.sources.files import with_day_markers, write_partitions
    # A day of the mart has one row per slice value, so one file per day.
    write_partitions(with_day_markers(mart, start, end), path, ["event_date"], one_file_per_partition=True)
    back = spark.read.parquet(path).where(F.col("slice_type").isNotNull()).where(
        (F.col("event_date") >= F.to_date(F.lit(start))) & (F.col("event_date") < F.to_date(F.lit(end))))
    return back.select("event_date", "slice_type", "slice_value", "users", "views", "likes", "ctr")


def churn_risk(spark: SparkSession, data_dir: str, day: str = "2026-03-18") -> DataFrame:
    """Each active feed user's chance of staying away for two weeks, and what they did."""
    return churn.churn_risk(load_table(spark, data_dir, "feed_actions"), day)


def store_daily_audience(spark: SparkSession, data_dir: str, target: str, start: str = EVENT_START, end: str = EVENT_END) -> None:
    """Summarise the users of each day in [start, end) in ``target``; other days' summaries stay as they are."""
    lo, hi = F.to_timestamp_ntz(F.lit(start)), F.to_timestamp_ntz(F.lit(end))
    feed, chat = (load_table(spark, data_dir, t).where((F.col("ts") >= lo) & (F.col("ts") < hi)) for t in ("feed_actions", "chat_messages"))
    write_partitions(audience.daily_audience(feed, chat), target, ["day", "service"])


def audience_ranges(spark: SparkSession, data_dir: str, start: str = EVENT_START, end: str = "2026-03-31",
                    target: str | None = None) -> DataFrame:
    """Users of the feed, the messenger, either and both between any two dates, from stored daily summaries.

    ``target`` holds the summaries; where it is given, ``store_daily_audience`` has filled it
    and no event is read.
    """
    if target is None:
        target = resolve_out_dir(spark, None, "audience_ranges")
        store_daily_audience(spark, data_dir, target)
    stored = spark.read.schema("users binary, day date, service string").parquet(target)
    return audience.audience_ranges(stored, start, end)


def retention_drivers(spark: SparkSession, data_dir: str, first: str = "2026-02-01", last: str = "2026-03-04") -> DataFrame:
    """Which first-week behaviour, and how much of it, goes with new users staying."""
    tables = (load_table(spark, data_dir, t) for t in ("app_users", "feed_actions", "chat_messages"))
    return drivers.retention_drivers(drivers.first_week(*tables, first, last))
