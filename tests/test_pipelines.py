"""Reruns, backfills, restarts and outboxes behave as scheduled jobs must."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from prodlens.plans import etl, product
from prodlens.streaming import alerts as stream_alerts
from prodlens.streaming import jobs as streams


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_load_rerun_and_backfill(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/slices"
    days = ["2026-03-28", "2026-03-29", "2026-03-30"]
    runs = [_rows(etl.feed_messenger_daily_etl(spark, sf001, run_date=d, target=target)) for d in days]
    again = _rows(etl.feed_messenger_daily_etl(spark, sf001, run_date="2026-03-29", target=target))
    assert again == runs[1]
    table = spark.read.parquet(target)
    assert table.select("event_date").distinct().count() == 3
    back = _rows(etl.feed_messenger_backfill(spark, sf001, start="2026-03-27", end="2026-03-30",
                                             target=f"{scratch_dir}/backfill"))
    assert back == sorted(runs[0] + runs[1] + runs[2])


def test_daily_load_reads_only_its_day(spark, sf001):
    from prodlens.operators.etl import day_range
    from prodlens.sources.tables import load_table
    plan = day_range(load_table(spark, sf001, "feed_actions"), "ts", "2026-03-30", "2026-03-31")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(ts" in text and "LessThan(ts" in text


def test_user_dimension_merge_is_idempotent(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/dim"
    first = _rows(etl.latest_user_profiles(spark, sf001, target=target))
    second = _rows(etl.latest_user_profiles(spark, sf001, target=target))
    assert first == second


def test_dashboard_refresh_replaces_only_its_days(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/mart"
    product.dashboard_mart_refresh(spark, sf001, "2026-03-01", "2026-03-04", target=target)
    before = _rows(spark.read.parquet(target).where("event_date < '2026-03-03'"))
    product.dashboard_mart_refresh(spark, sf001, "2026-03-03", "2026-03-05", target=target)
    after = spark.read.parquet(target)
    assert _rows(after.where("event_date < '2026-03-03'")) == before
    assert after.select("event_date").distinct().count() == 4


@pytest.fixture(scope="module")
def split_tables(data_root, tmp_path_factory):
    """The 0.01 feed and chat tables split into four files at the same time cuts.

    Both streams then advance together, so no row falls behind the shared
    watermark only because of how the files were cut.
    """
    import pyarrow.compute as pc
    out = tmp_path_factory.mktemp("split")
    tables = {n: pq.read_table(f"{data_root}/sf0.01/{n}.parquet") for n in ("feed_actions", "chat_messages")}
    ts = pc.cast(tables["feed_actions"]["ts"], "int64").to_numpy()
    cuts = [ts.min() - 1] + [int(v) for v in np.quantile(ts, [0.25, 0.5, 0.75])] + [None]
    paths = {}
    for name, t in tables.items():
        folder = out / name
        folder.mkdir()
        col = pc.cast(t["ts"], "int64")
        for i in range(4):
            mask = pc.greater(col, cuts[i])
            if cuts[i + 1] is not None:
                mask = pc.and_(mask, pc.less_equal(col, cuts[i + 1]))
            pq.write_table(t.filter(mask), folder / f"part-{i}.parquet")
        paths[name] = str(folder)
    return paths


def _stage(src, dst, parts):
    """Copy parts into the stream folder with increasing modification times."""
    import os
    import shutil
    import time
    from pathlib import Path
    Path(dst).mkdir(exist_ok=True)
    for i in parts:
        target = f"{dst}/part-{i}.parquet"
        shutil.copy(f"{src}/part-{i}.parquet", target)
        stamp = time.time() - 1000 + i * 10
        os.utime(target, (stamp, stamp))


def test_stream_restart_equals_batch(spark, sf001, split_tables, scratch_dir):
    feed_in, chat_in = f"{scratch_dir}/feed_in", f"{scratch_dir}/chat_in"
    out = f"{scratch_dir}/rollup"
    _stage(split_tables["feed_actions"], feed_in, [0, 1])
    _stage(split_tables["chat_messages"], chat_in, [0, 1])
    streams.streaming_user_day_rollup(spark, sf001, out_dir=out, max_files_per_trigger=1,
                                      feed_path=feed_in, chat_path=chat_in)
    _stage(split_tables["feed_actions"], feed_in, [2, 3])
    _stage(split_tables["chat_messages"], chat_in, [2, 3])
    got = streams.streaming_user_day_rollup(spark, sf001, out_dir=out, max_files_per_trigger=1,
                                            feed_path=feed_in, chat_path=chat_in)
    from prodlens.plans.product import user_day_rollup
    batch = user_day_rollup(spark, sf001).select("user_id", "day", "views", "likes", "messages_sent",
                                                 "messages_received")
    assert _rows(got) == _rows(batch)


def test_stream_alerts_restart_matches_single_run(spark, sf001, split_tables, scratch_dir):
    feed_in, chat_in = f"{scratch_dir}/feed_in", f"{scratch_dir}/chat_in"
    _stage(split_tables["feed_actions"], feed_in, [0, 1, 2])
    _stage(split_tables["chat_messages"], chat_in, [0, 1, 2])
    out = f"{scratch_dir}/alerts"
    stream_alerts.streaming_metric_alerts(spark, sf001, out_dir=out, feed_path=feed_in, chat_path=chat_in,
                                          max_files_per_trigger=1)
    _stage(split_tables["feed_actions"], feed_in, [3])
    _stage(split_tables["chat_messages"], chat_in, [3])
    resumed = _rows(stream_alerts.streaming_metric_alerts(spark, sf001, out_dir=out, feed_path=feed_in,
                                                          chat_path=chat_in, max_files_per_trigger=1))
    single = _rows(stream_alerts.streaming_metric_alerts(spark, sf001))
    assert resumed == single
    box = spark.read.parquet(f"{out}/outbox")
    assert box.count() == box.select("message_id").distinct().count()


def test_stream_alerts_rate_trailing_empty_buckets(spark, scratch_dir):
    """An outage right before the watermark is still rated (made-up rows)."""
    import datetime as dt

    from prodlens.sources.tables import SCHEMAS
    start = dt.datetime(2026, 2, 1)
    feed_rows = []
    for b in range(192):
        t = start + dt.timedelta(minutes=15 * b)
        for u in range(3):
            feed_rows.append((u, 1, "view", t, "ios", "ads", "X", None, None, None))
    gap_start = start + dt.timedelta(minutes=15 * 192)
    feed_rows.append((9, 1, "view", gap_start + dt.timedelta(hours=80), "ios", "ads", "X", None, None, None))
    chat_rows = [(1, 2, start, "ios", "ads", "X", None, None, None)]
    feed_dir, chat_dir = f"{scratch_dir}/feed", f"{scratch_dir}/chat"
    spark.createDataFrame(feed_rows, SCHEMAS["feed_actions"]).coalesce(1).write.parquet(feed_dir)
    spark.createDataFrame(chat_rows, SCHEMAS["chat_messages"]).coalesce(1).write.parquet(chat_dir)
    got = stream_alerts.streaming_metric_alerts(spark, "unused", out_dir=f"{scratch_dir}/alerts",
                                                feed_path=feed_dir, chat_path=chat_dir)
    views = {r["bucket"]: r for r in got.where("metric = 'views'").collect()}
    assert gap_start in views
    assert views[gap_start]["value"] == 0.0
