"""Reruns over changed sources, lagging streams, and ranks over many distinct values."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodlens.operators.experiments import rank_sum_test
from prodlens.operators.funnels import step_times
from prodlens.plans import etl, product
from prodlens.streaming.jobs import streaming_active_users
from prodlens.sources.tables import SCHEMAS


def test_rank_sums_over_many_distinct_values_equal_numpy(spark):
    n = 300_000
    df = spark.range(n, numPartitions=8).select(
        (F.xxhash64("id") % 10**12).alias("v"), (F.xxhash64("id", F.lit(1)) % 2 == 0).cast("int").alias("g"))
    rows = df.toPandas()
    order = np.argsort(np.argsort(rows.v.to_numpy(), kind="stable"), kind="stable") + 1
    treated = rows.g.to_numpy() == 1
    want = order[treated].sum() - treated.sum() * (treated.sum() + 1) / 2
    assert rows.v.is_unique
    for _ in range(3):
        assert rank_sum_test(df, "v", "g", 0, 1).first().u == want


def test_days_without_rows_load_and_empty_on_rerun(spark, sf001, scratch_dir):
    new = etl.feed_messenger_daily_etl(spark, sf001, "2027-01-02", f"{scratch_dir}/new")
    assert new.count() == 0
    # A source whose rows of one day were withdrawn after the first load.
    cut = f"{scratch_dir}/source"
    for name in ("feed_actions", "chat_messages", "app_users"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name != "app_users":
            table = table.where(F.to_date("ts") != "2026-03-10")
        table.write.parquet(f"{cut}/{name}.parquet")
    for job in (lambda d: etl.load_slices(spark, d, "2026-03-09", "2026-03-11", f"{scratch_dir}/slices"),
                lambda d: product.dashboard_mart_refresh(spark, d, "2026-03-09", "2026-03-11", f"{scratch_dir}/mart")):
        assert job(sf001).where("event_date = '2026-03-10'").count() > 0
        again = job(cut)
        assert again.where("event_date = '2026-03-10'").count() == 0
        assert again.where("event_date = '2026-03-09'").count() > 0


def test_a_lagging_stream_loses_no_rows(spark, sf001, scratch_dir):
    # The feed comes in one file, the chat in many: the feed is far ahead after one batch.
    paths = {}
    for name, files in (("feed_actions", 1), ("chat_messages", 12)):
        path = paths[name] = f"{scratch_dir}/{name}"
        table = spark.read.schema(SCHEMAS[name]).parquet(f"{sf001}/{name}.parquet").limit(4000)
        table.repartitionByRange(files, "ts").sortWithinPartitions("ts").write.parquet(path)
        for age, file in enumerate(sorted(Path(path).glob("*.parquet"))):  # streams read files by time
            os.utime(file, (1_700_000_000 + age, 1_700_000_000 + age))
    slow = streaming_active_users(spark, sf001, f"{scratch_dir}/slow", 1, paths["feed_actions"], paths["chat_messages"])
    whole = streaming_active_users(spark, sf001, f"{scratch_dir}/whole", None, paths["feed_actions"], paths["chat_messages"])
    assert sorted(slow.collect()) == sorted(whole.collect())


def test_each_funnel_step_adds_one_scan(spark, sf001):
    events = spark.read.parquet(f"{sf001}/app_events.parquet")
    names = ["main_screen", "catalog_screen", "cart_screen", "payment_success"]
    scans = [step_times(events, ["device_id"], names[:k], "event_name")._jdf.queryExecution().optimizedPlan().toString().count("Relation")
             for k in (1, 2, 3, 4)]
    assert scans == [1, 2, 3, 4]
