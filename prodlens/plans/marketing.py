"""Store marketing reports: acquisition, cost, lifetime value and payback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.operators import marketing as mk
from prodlens.operators import survival
from prodlens.operators.cleaning import clean_orders
from prodlens.plans.common import resolve_out_dir, write_side_table
from prodlens.sources.tables import load_table

OBS_DATE = "2026-03-31"
HORIZON = 14


def _profiles(spark, data_dir):
    return mk.acquisition_profiles(load_table(spark, data_dir, "app_sessions"),
                                   load_table(spark, data_dir, "purchases"))


def _orders(spark, data_dir):
    return clean_orders(load_table(spark, data_dir, "purchases"))


def acquisition_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per store user: first visit, its channel, region, device; payer flag."""
    return _profiles(spark, data_dir)


def acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost of acquiring a new user per channel."""
    return mk.acquisition_cost(mk.first_visits(load_table(spark, data_dir, "app_sessions")),
                               load_table(spark, data_dir, "ad_costs"))


def cohort_ltv(spark: SparkSession, data_dir: str, obs_date: str = OBS_DATE,
               horizon: int = HORIZON) -> DataFrame:
    """Cumulative revenue per user by day of life, per channel and first-visit week."""
    prof = mk.first_visits(load_table(spark, data_dir, "app_sessions")).withColumn(
        "cohort_week", F.to_date(F.date_trunc("week", "first_dt")))
    return mk.cohort_ltv(prof, _orders(spark, data_dir), obs_date, horizon,
                         ["channel", "cohort_week"])


def conversion_curve(spark: SparkSession, data_dir: str, obs_date: str = OBS_DATE,
                     horizon: int = HORIZON) -> DataFrame:
    """Share of each channel's new users with a first purchase by each day of life."""
    prof = mk.first_visits(load_table(spark, data_dir, "app_sessions"))
    return mk.conversion_curve(prof, load_table(spark, data_dir, "purchases"), obs_date,
                               horizon, ["channel"])


def loss_breakdown(spark: SparkSession, data_dir: str, obs_date: str = OBS_DATE,
                   horizon: int = HORIZON) -> DataFrame:
    """Revenue minus acquisition cost per channel, region and device."""
    prof = mk.first_visits(load_table(spark, data_dir, "app_sessions"))
    return mk.loss_breakdown(prof, _orders(spark, data_dir),
                             load_table(spark, data_dir, "ad_costs"), obs_date, horizon)


def retention_by_payer(spark: SparkSession, data_dir: str, obs_date: str = OBS_DATE,
                       horizon: int = HORIZON) -> DataFrame:
    """Store retention by day of life for payers and non-payers per channel."""
    sessions = load_table(spark, data_dir, "app_sessions")
    return mk.retention_by_payer(_profiles(spark, data_dir), sessions, obs_date, horizon)


def marketing_payback_report(spark: SparkSession, data_dir: str, obs_date: str = OBS_DATE,
                             horizon: int = HORIZON, out_dir: str | None = None) -> DataFrame:
    """Per channel and day of life: LTV, CAC, ROI and payback age.

    Writes the user profiles and the report as tables under ``out_dir`` and
    returns the report read back.
    """
    out = resolve_out_dir(spark, out_dir, "marketing_payback_report")
    prof_path = write_side_table(_profiles(spark, data_dir), out, "user_profiles")
    profiles = spark.read.parquet(prof_path)
    report = mk.payback_report(profiles, _orders(spark, data_dir),
                               load_table(spark, data_dir, "ad_costs"), obs_date, horizon)
    path = write_side_table(report, out, "payback_report")
    return spark.read.parquet(path)


def extract_utm_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and utm tags of every visit's landing URL."""
    s = load_table(spark, data_dir, "app_sessions")
    return mk.utm_fields(s).select("user_id", "session_start", "landing_url", "path",
                                   "utm_source", "utm_medium", "utm_campaign")


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of visit length per device and channel."""
    return mk.visit_length_quantiles(load_table(spark, data_dir, "app_sessions"))


def channel_attribution(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """Orders and revenue credited to channels by first, last and equal touch, against ad spend."""
    return mk.channel_attribution(load_table(spark, data_dir, "app_sessions"), _orders(spark, data_dir),
                                  load_table(spark, data_dir, "ad_costs"), lookback_days)


def first_purchase_survival(spark: SparkSession, data_dir: str, obs_date: str = OBS_DATE) -> DataFrame:
    """How long new store visitors take to buy, per channel, with a log-rank test against the other channels."""
    watched = survival.first_purchase_ages(load_table(spark, data_dir, "app_sessions"), load_table(spark, data_dir, "purchases"), obs_date)
    return survival.survival_curves(watched, "channel").withColumnRenamed("events", "buyers")
