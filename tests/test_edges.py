"""Edge cases: empty inputs, a missing arm, a single unit, constant values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from prodlens.operators import experiments as ex
from prodlens.operators import product as pm
from prodlens.sources.tables import SCHEMAS

UNITS = "user_id long, exp_group int, x double"


def test_empty_feed_gives_empty_metrics(spark):
    feed = spark.createDataFrame([], SCHEMAS["feed_actions"])
    assert pm.feed_metrics(feed).count() == 0
    assert pm.rolling_audience(feed).count() == 0
    assert pm.cohort_retention(feed).count() == 0
    assert pm.audience_lifecycle(feed).count() == 0
    assert pm.top_posts(feed).count() == 0
    assert pm.sessions(feed).count() == 0


def test_tests_on_empty_or_one_sided_samples_return_nulls(spark):
    empty = spark.createDataFrame([], UNITS)
    r = ex.t_test(empty, "x").first()
    assert r["n0"] == 0 and r["t"] is None and r["p"] is None
    one_arm = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 0, 4.0)], UNITS)
    assert ex.t_test(one_arm, "x").first()["p"] is None
    r = ex.rank_sum_test(one_arm, "x", "exp_group", 0, 1).first()
    assert r["n1"] == 0 and r["z"] is None
    single = spark.createDataFrame([(1, 0, 1.0), (2, 1, 3.0)], UNITS)
    assert ex.t_test(single, "x").first()["se"] is None


def test_rolling_audience_single_user_single_day(spark):
    feed = spark.createDataFrame([(1, 1, "view", dt.datetime(2026, 2, 1, 9), None, "ads", "X", None, None, None)],
                                 SCHEMAS["feed_actions"])
    r = pm.rolling_audience(feed).first()
    assert (r["dau"], r["wau"], r["mau"], r["sticky_7"], r["partial_7"]) == (1, 1, 1, 1.0, True)


def test_proportion_test_with_no_successes(spark):
    u = spark.createDataFrame([(i, i % 2, False) for i in range(10)], "user_id long, exp_group int, ok boolean")
    r = ex.proportion_test(u, "ok").first()
    assert r["x0"] == 0 and r["z"] is None and r["lift"] is None
    assert u.agg(F.count("*")).first()[0] == 10


def test_permissive_text_read_keeps_malformed_rows(spark, scratch_dir):
    from prodlens.sources.files import CORRUPT_COLUMN, read_files
    from pyspark.sql import types as T
    path = f"{scratch_dir}/calls.csv"
    # made-up rows for the test; the third line is deliberately malformed
    with open(path, "w") as fh:
        fh.write("1,in,30\n2,out,45\nthree,in,not-a-number\n")
    schema = T.StructType([T.StructField("operator_id", T.LongType()),
                           T.StructField("direction", T.StringType()),
                           T.StructField("seconds", T.IntegerType())])
    rows = read_files(spark, path, "csv", schema).orderBy("operator_id").collect()
    assert len(rows) == 3
    bad = [r for r in rows if r[CORRUPT_COLUMN] is not None]
    assert len(bad) == 1 and bad[0]["operator_id"] is None


def test_refreshed_days_are_read_back_with_partition_pruning(spark, sf001, scratch_dir):
    df = pm.dashboard_slices(spark.read.parquet(f"{sf001}/feed_actions.parquet").where(
        F.col("ts") < F.lit("2026-02-03").cast("timestamp_ntz")))
    from prodlens.sources.files import write_partitions
    write_partitions(df, f"{scratch_dir}/mart", ["event_date"], one_file_per_partition=True)
    back = spark.read.parquet(f"{scratch_dir}/mart").where(F.col("event_date") == F.lit("2026-02-02").cast("date"))
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert back.select("event_date").distinct().count() == 1
