"""Live sessions and conversion are right when rows come in any order, over several runs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from prodlens.plans import reference_sql
from prodlens.plans.product import user_day_rollup
from prodlens.streaming import alerts, jobs, visits
from tests.oracle import compare


@pytest.mark.parametrize("name, tables, paths", [
    ("streaming_app_sessions", ["feed_actions", "chat_messages"], ["feed_path", "chat_path"]),
    ("streaming_visit_conversion", ["app_sessions", "purchases"], ["visits_path", "orders_path"]),
])
def test_rows_in_any_order_over_several_runs(spark, data_root, scratch_dir, name, tables, paths):
    """Rows are shuffled over four runs, one table lags, and one file comes twice."""
    data_dir = f"{data_root}/odd"
    folders = [f"{scratch_dir}/{table}" for table in tables]
    parts = []
    for seed, (table, folder) in enumerate(zip(tables, folders)):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        os.makedirs(folder)
        pq.write_table(rows.slice(0, 0), f"{folder}/empty.parquet")
        order = np.random.default_rng(seed).permutation(len(rows))
        parts.append([rows.take(piece) for piece in np.array_split(order, 3)])
    first, second = parts
    arrivals = [(first[0], None), (first[1], second[2]), (first[2], second[0]), (first[0], second[1])]
    job = getattr(visits, name)
    for run, arrived in enumerate(arrivals):
        for folder, rows in zip(folders, arrived):
            if rows is not None:
                pq.write_table(rows, f"{folder}/run{run}.parquet")
        found = job(spark, data_dir, out_dir=f"{scratch_dir}/out", **dict(zip(paths, folders)))
    compare(found, reference_sql(name), data_dir)


@pytest.mark.parametrize("job", [jobs.streaming_user_day_rollup, alerts.streaming_metric_alerts, visits.streaming_app_sessions])
def test_rows_are_not_held_in_the_memory_of_the_stream(spark, data_root, scratch_dir, job):
    job(spark, f"{data_root}/sf0.001", out_dir=scratch_dir)
    assert os.path.exists(f"{scratch_dir}/checkpoint/offsets") and not os.path.exists(f"{scratch_dir}/checkpoint/state")


def test_user_days_count_rows_that_come_weeks_late(spark, data_root, scratch_dir):
    """The last rows come first, and one file comes twice."""
    data_dir = f"{data_root}/sf0.001"
    paths = {"feed_path": f"{scratch_dir}/feed_actions", "chat_path": f"{scratch_dir}/chat_messages"}
    for run in range(3):
        for path in paths.values():
            rows = pq.read_table(f"{data_dir}/{os.path.basename(path)}.parquet").sort_by([("ts", "descending")])
            os.makedirs(path, exist_ok=True)
            half = len(rows) // 2
            pq.write_table(rows.slice(half) if run else rows.slice(0, half), f"{path}/run{run}.parquet")
        found = jobs.streaming_user_day_rollup(spark, data_dir, out_dir=f"{scratch_dir}/out", **paths)
    whole = user_day_rollup(spark, data_dir).select(found.columns)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
