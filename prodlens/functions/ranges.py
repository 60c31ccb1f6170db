"""Fixed ranges of rows for ordered work that several branches of a plan share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.session import materialize


def fixed_ranges(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``__pid``, the number of the range that each row lies in.

    Rows are range-partitioned by ``order``, so one key's rows spread over many ranges.
    The boundaries are sampled, and two branches of a plan could each get their own;
    the result is therefore written once, which fixes every row's range.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in order])
    return materialize(ranged.withColumn("__pid", F.spark_partition_id()), "ranges")


def part_count(df: DataFrame) -> int:
    """Partitions to shuffle ``df`` into: their number, not their size, grows with the files it is read from."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * df.rdd.getNumPartitions())
