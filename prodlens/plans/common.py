"""Shared plumbing for jobs: side-output folders and common table bindings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from prodlens.session import new_output_dir

log = logging.getLogger("prodlens")


def resolve_out_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` or a fresh folder for this run under the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, name)


def write_side_table(df: DataFrame, out_dir: str, name: str, mode: str = "overwrite",
                     partition_by: list[str] | None = None) -> str:
    """Write a side output of a job as Parquet and return its path."""
    path = f"{out_dir}/{name}"
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
