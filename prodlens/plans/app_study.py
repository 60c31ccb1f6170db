"""Mobile app log studies: screen reach, the purchase funnel and the font test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.operators import funnels as fn
from prodlens.sources.tables import load_table

TEST_START = "2026-03-01"
APP_FUNNEL = ["main_screen", "catalog_screen", "cart_screen", "payment_success"]
FONT_COMPARISONS = [("101_vs_102", [101], [102]), ("101_vs_103", [101], [103]),
                    ("102_vs_103", [102], [103]), ("control_vs_103", [101, 102], [103])]


def _events(spark, data_dir, test_start):
    ev = load_table(spark, data_dir, "app_events")
    return ev.where(F.col("ts") >= F.to_timestamp_ntz(F.lit(test_start)))


def event_reach(spark: SparkSession, data_dir: str, test_start: str = TEST_START) -> DataFrame:
    """Per screen and font group (and all groups): events, devices and their share."""
    ev = _events(spark, data_dir, test_start).distinct()
    return fn.event_reach(ev)


def ordered_funnel(spark: SparkSession, data_dir: str, test_start: str = TEST_START,
                   within_days: float = 1.0) -> DataFrame:
    """Devices passing main, catalog, cart and payment screens in order, per group."""
    ev = _events(spark, data_dir, test_start).select("device_id", "exp_id", "event_name", "ts")
    times = fn.step_times(ev, ["device_id", "exp_id"], APP_FUNNEL, step_col="event_name",
                          within_seconds=within_days * 86400)
    return fn.funnel_counts(times, APP_FUNNEL, by=["exp_id"])


def font_change_study(spark: SparkSession, data_dir: str, test_start: str = TEST_START) -> DataFrame:
    """Share of devices reaching each screen, compared between font groups.

    Devices logged under more than one group are dropped. Pooled z-tests of
    side b minus side a, Bonferroni-adjusted over all 16 tests.
    """
    ev = _events(spark, data_dir, test_start).select("device_id", "exp_id", "event_name")
    per_dev = ev.groupBy("device_id").agg(
        F.min("exp_id").alias("g"), F.max("exp_id").alias("g_max"),
        *[F.max((F.col("event_name") == e).cast("int")).alias(e) for e in APP_FUNNEL])
    per_dev = per_dev.where(F.col("g") == F.col("g_max"))
    per_group = per_dev.groupBy("g").agg(F.count(F.lit(1)).alias("devices"),
                                         *[F.sum(e).alias(e) for e in APP_FUNNEL])
    stack = ", ".join(f"'{e}', {e}" for e in APP_FUNNEL)
    long = per_group.selectExpr("g", "devices", f"stack({len(APP_FUNNEL)}, {stack}) as (event_name, hits)")
    sides = []
    for name, a, b in FONT_COMPARISONS:
        for side, groups in (("a", a), ("b", b)):
            sides.append((name, side, groups))
    side_rows = [(name, side, g) for name, side, groups in sides for g in groups]
    side_df = long.sparkSession.createDataFrame(side_rows, "comparison string, side string, g int")
    j = long.join(F.broadcast(side_df), "g")
    agg = j.groupBy("event_name", "comparison").agg(
        F.sum(F.when(F.col("side") == "a", F.col("devices"))).alias("devices_a"),
        F.sum(F.when(F.col("side") == "a", F.col("hits"))).alias("hits_a"),
        F.sum(F.when(F.col("side") == "b", F.col("devices"))).alias("devices_b"),
        F.sum(F.when(F.col("side") == "b", F.col("hits"))).alias("hits_b"))
    z = stats.pooled_z_columns("devices_a", "hits_a", "devices_b", "hits_b")
    res = (agg.withColumn("share_a", z["share0"]).withColumn("share_b", z["share1"])
           .withColumn("z", z["z"]).withColumn("p", stats.normal_pvalue("z")))
    tests = len(APP_FUNNEL) * len(FONT_COMPARISONS)
    res = res.withColumn("p_adjusted", F.when(F.col("p").isNotNull(), F.least(F.col("p") * tests, F.lit(1.0))))
    return res.select("event_name", "comparison",
                      *[F.col(c).cast("bigint").alias(c) for c in ("devices_a", "hits_a", "devices_b", "hits_b")],
                      "share_a", "share_b", "z", "p", "p_adjusted")
