"""The morning metrics digest of the feed and messenger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from prodlens.operators import reporting as rp
from prodlens.operators.cleaning import clean_chat, clean_feed
from prodlens.operators.etl import day_range
from prodlens.plans.common import resolve_out_dir
from prodlens.session import materialize
from prodlens.sources.tables import load_table


def daily_metrics_digest(spark: SparkSession, data_dir: str, run_date: str = "2026-04-01",
                         out_dir: str | None = None) -> DataFrame:
    """Yesterday's key metrics with day-over-day and week-over-week change.

    Reads only the eight days it needs, renders one message for the report
    day and appends it to the outbox under ``out_dir`` unless its id is
    already there. Returns the digest rows.
    """
    d = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    lo, hi = (d - dt.timedelta(days=7)).isoformat(), run_date
    feed = clean_feed(day_range(load_table(spark, data_dir, "feed_actions"), "ts", lo, hi))
    chat = clean_chat(day_range(load_table(spark, data_dir, "chat_messages"), "ts", lo, hi))
    daily = rp.daily_feed_messenger_metrics(feed, chat)
    digest = materialize(rp.daily_digest(daily, d.isoformat()), "digest")
    out = resolve_out_dir(spark, out_dir, "daily_metrics_digest")
    rp.write_outbox(spark, rp.render_digest(digest), f"{out}/outbox")
    return digest.select("report_date", "metric", "value", "value_1d", "value_7d",
                         "change_1d", "change_7d", "mean_7d")
