"""Finding ineffective call-centre operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.operators import callcentre as cc
from prodlens.plans.common import resolve_out_dir, write_side_table
from prodlens.session import materialize
from prodlens.sources.tables import load_table

MIN_CALLS = 10
PLAN_PAIRS = [("A", "B"), ("A", "C"), ("B", "C")]


def _kpis(spark, data_dir):
    return cc.operator_kpis(load_table(spark, data_dir, "phone_calls"))


def operator_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operator: calls, missed share, mean wait, outbound calls per active day."""
    return _kpis(spark, data_dir)


def _rated(spark, data_dir, min_calls):
    return _kpis(spark, data_dir).where(F.col("calls") >= min_calls)


def kpi_thresholds(spark: SparkSession, data_dir: str, min_calls: int = MIN_CALLS) -> DataFrame:
    """Cut-off per KPI over rated operators (75th where high is bad, 25th where low is)."""
    return cc.kpi_thresholds(_rated(spark, data_dir, min_calls))


def ineffective_operators(spark: SparkSession, data_dir: str, min_calls: int = MIN_CALLS,
                          out_dir: str | None = None) -> DataFrame:
    """Rated operators with their KPI breaches; ineffective when two or more.

    Writes the cut-offs used and the flagged operators under ``out_dir``.
    """
    out = resolve_out_dir(spark, out_dir, "ineffective_operators")
    rated = materialize(_rated(spark, data_dir, min_calls), "operators")
    cut_path = write_side_table(cc.kpi_thresholds(rated), out, "cutoffs")
    flagged = cc.flag_operators(rated, spark.read.parquet(cut_path))
    res = flagged.select("operator_id", "calls", "missed_share", "avg_wait",
                         "outbound_per_day", "breaches", "ineffective")
    path = write_side_table(res, out, "operators")
    write_side_table(spark.read.parquet(path).where("ineffective"), out, "flagged")
    return spark.read.parquet(path)


def compare_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney tests of operator KPIs between tariff plans, Holm-adjusted."""
    centres = load_table(spark, data_dir, "call_centres").select("centre_id", "tariff_plan")
    k = _kpis(spark, data_dir).join(centres, "centre_id", "left")
    return cc.compare_groups(k, "tariff_plan", [r[0] for r in cc.KPI_RULES], PLAN_PAIRS)
