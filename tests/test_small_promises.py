"""Promises of single jobs that the shared tables don't put to the test."""

from __future__ import annotations

import numpy as np
import pytest
from prodlens.plans import etl
from prodlens.streaming import common


def test_an_unfinished_merge_leaves_the_last_dimension(spark, sf001, tmp_path):
    target = str(tmp_path / "users")
    first = etl.latest_user_profiles(spark, sf001, target)
    (tmp_path / "users" / "v2").mkdir()  # a merge that stopped before its first file
    again = etl.latest_user_profiles(spark, sf001, target)
    assert (tmp_path / "users" / "v3" / "_SUCCESS").exists()
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_compacted_upserts_read_like_all_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    table = common.UpsertTable(str(tmp_path / "t"), ["k"])
    for batch in range(5):
        table.write_batch(spark.createDataFrame([(batch % 3, batch), (9, batch)], "k int, v int"), batch)
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 3), (1, 4), (2, 2), (9, 4)]
    assert len(list((tmp_path / "t_compacted").iterdir())) == 2
