"""Warehouse tables over JDBC: parallel reads and batched writes.

The JDBC driver for the warehouse must be on the cluster's class path; the
functions only build Spark's own JDBC reader and writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int = 8, properties: dict | None = None,
                  fetch_size: int = 10000) -> DataFrame:
    """Read a table, or a subquery given as ``(SELECT ...) AS t``, in parallel.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries on that numeric column, one per task; rows outside the
    bounds still land in the first or last range. Filters and column
    selections on the result are pushed into the queries.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_database(df: DataFrame, url: str, table: str, mode: str = "append",
                   batch_size: int = 10000, num_partitions: int | None = None,
                   properties: dict | None = None) -> None:
    """Load ``df`` into a warehouse table in batches, appending or replacing.

    ``num_partitions`` caps the number of parallel connections. Append is
    not idempotent: a rerun appends again, so reruns of a day should write
    with ``mode='overwrite'`` to a per-day table or delete that day first.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
