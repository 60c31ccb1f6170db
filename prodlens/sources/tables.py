"""Declared schemas of the app's tables and a typed loader.

Every job reads its inputs through :func:`load_table`, so the scan uses the
declared schema (no inference) and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "feed_actions": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("ts", _TS),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]),
    "chat_messages": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]),
    "app_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("registered_at", _TS),
        T.StructField("updated_at", _TS),
        T.StructField("source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]),
    "exp_assignments": T.StructType([
        T.StructField("experiment", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("enrolled_at", _TS),
    ]),
    "app_events": T.StructType([
        T.StructField("event_name", T.StringType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("exp_id", T.IntegerType()),
    ]),
    "app_sessions": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("session_start", _TS),
        T.StructField("session_end", _TS),
        T.StructField("landing_url", T.StringType()),
    ]),
    "purchases": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("revenue", T.DoubleType()),
    ]),
    "ad_costs": T.StructType([
        T.StructField("dt", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("costs", T.DoubleType()),
    ]),
    "game_titles": T.StructType([
        T.StructField("title_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("year_of_release", T.IntegerType()),
        T.StructField("genre", T.StringType()),
        T.StructField("na_sales", T.DoubleType()),
        T.StructField("eu_sales", T.DoubleType()),
        T.StructField("jp_sales", T.DoubleType()),
        T.StructField("other_sales", T.DoubleType()),
        T.StructField("critic_score", T.DoubleType()),
        T.StructField("user_score", T.StringType()),
        T.StructField("rating", T.StringType()),
    ]),
    "call_centres": T.StructType([
        T.StructField("centre_id", T.LongType()),
        T.StructField("tariff_plan", T.StringType()),
        T.StructField("date_start", T.DateType()),
    ]),
    "phone_calls": T.StructType([
        T.StructField("centre_id", T.LongType()),
        T.StructField("call_date", _TS),
        T.StructField("direction", T.StringType()),
        T.StructField("internal", T.BooleanType()),
        T.StructField("operator_id", T.LongType()),
        T.StructField("is_missed_call", T.BooleanType()),
        T.StructField("calls_count", T.IntegerType()),
        T.StructField("call_duration", T.IntegerType()),
        T.StructField("total_call_duration", T.IntegerType()),
    ]),
    "experiment_plans": T.StructType([
        T.StructField("plan_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("starts_at", _TS),
        T.StructField("ends_at", _TS),
        T.StructField("metric", T.StringType()),
        T.StructField("treatment_share", T.DoubleType()),
        T.StructField("target_effect", T.DoubleType()),
    ]),
    "incidents": T.StructType([
        T.StructField("incident_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("started_at", _TS),
        T.StructField("ended_at", _TS),
        T.StructField("note", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Scan several tables; convenience for jobs with many inputs."""
    return [load_table(spark, data_dir, n) for n in names]
