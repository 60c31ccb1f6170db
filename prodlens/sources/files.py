"""Raw files in and partitioned tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
               options: dict | None = None) -> DataFrame:
    """Typed scan of CSV, JSON or Parquet files under a declared schema.

    Text formats run in PERMISSIVE mode: a malformed row is kept, with its
    raw text in ``_corrupt_record``, instead of failing the job.
    """
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.schema(schema).load(path)


def with_day_markers(df: DataFrame, start: str, end: str, day: str = "event_date") -> DataFrame:
    """Add a row, null but for ``day``, for each day of [start, end) without rows.

    Dynamic overwrite replaces only partitions that get rows. The marker makes a rerun
    also replace a day whose rows are gone. Readers leave markers out by a column that is
    never null in real rows. The days are found in a pass of their own over ``df``.
    """
    days = df.sparkSession.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias(day)).where(
        F.lit(start) < F.lit(end))
    empty = days.join(df.select(day).distinct(), day, "left_anti")
    return df.unionByName(empty, allowMissingColumns=True)


def write_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                     one_file_per_partition: bool = False) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present.

    Dynamic partition overwrite makes a rerun of the same days idempotent and
    leaves all other partitions untouched. ``one_file_per_partition`` first
    gathers each partition's rows into one task: use it only for outputs
    whose rows per partition are bounded (aggregated slices), never for
    fact-sized partitions.
    """
    if one_file_per_partition:
        df = df.repartition(*by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).format(fmt).save(path))
