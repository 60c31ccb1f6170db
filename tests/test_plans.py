"""Physical plans: filters reach the scan, columns are pruned, skewed keys are spread."""

from __future__ import annotations

import re

from prodlens.functions import ranges
from prodlens.operators.funnels import step_times
from prodlens.plans import app_study, experiments, product, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_date_filters_reach_the_scan(spark, sf001):
    for df in (product.audience_drop(spark, sf001), app_study.event_reach(spark, sf001)):
        text = _plan(df)
        assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in text


def test_columns_are_pruned(spark, sf001):
    text = _plan(product.active_users(spark, sf001))
    for schema in _read_schemas(text):
        assert set(f.split(":")[0] for f in schema.split(",")) <= {"user_id", "ts", "country"}


def test_sessions_and_ranks_are_range_partitioned(spark, sf001, monkeypatch):
    # Ranges are written before they are used, so their plan is taken where they are written.
    written, write = [], ranges.materialize
    monkeypatch.setattr(ranges, "materialize", lambda df, name: written.append(_plan(df)) or write(df, name))
    product.sessionize(spark, sf001)
    assert len(written) == 1 and "rangepartitioning(user_id" in written.pop()
    experiments.mann_whitney(spark, sf001)
    assert len(written) == 1 and "rangepartitioning(" in written.pop()


def test_daily_top_posts_spread_each_day_over_hash_slices(spark, sf001):
    text = _plan(product.top_posts(spark, sf001))
    assert re.search(r"pmod\(hash\(post_id", text)


def test_digest_reads_only_eight_days(spark, sf001, scratch_dir, monkeypatch):
    # The digest is written before it is used, so its plan is taken where it is written.
    written, write = [], reports.materialize
    monkeypatch.setattr(reports, "materialize", lambda df, name: written.append(_plan(df)) or write(df, name))
    reports.daily_metrics_digest(spark, sf001, out_dir=scratch_dir)
    text, = written
    assert re.search(r"GreaterThanOrEqual\(ts,2026-03-24", text)
    assert re.search(r"LessThan\(ts,2026-04-01", text)


def test_a_hot_users_rows_are_spread_before_they_are_counted(spark, sf001):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (experiments.t_test, experiments.unit_metrics, experiments.aa_simulation):
            assert re.search(r"Exchange hashpartitioning\((experiment#\d+, )?user_id#\w+, post_id#\w+, action", _plan(job(spark, sf001))), job
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_a_hot_devices_events_are_spread_before_the_next_step_is_found(spark, sf001):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.read.parquet(f"{sf001}/app_events.parquet")
        times = step_times(events, ["device_id"], ["main_screen", "catalog_screen"], "event_name")
        assert re.search(r"Exchange hashpartitioning\(device_id#\w+, t1#\w+, __ts#\w+", _plan(times))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_active_users_are_not_multiplied_by_grouping_sets(spark, sf001):
    """Memory of a task then goes with its users' days, not with twelve copies of them."""
    text = _plan(product.active_users(spark, sf001))
    assert "Expand" not in text and re.search(r"hashpartitioning\(user_id#\d+L, \d+\)", text)
