"""Per-key ordered scans and top-k that stay parallel under key skew.

A window partitioned by a key runs each key in one task; when one key holds
a large share of the rows, that task holds it all. These helpers range-
partition on (key, order) so that a large key is spread over many tasks,
run the window inside each range, and carry state across range boundaries
through a small (key, range) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.ranges import fixed_ranges


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: float,
               partitions: int | None = None) -> DataFrame:
    """Add ``session_seq``: a per-key session number, new on a gap >= ``gap_seconds``.

    A row starts a session when it is the key's first row or comes at least
    ``gap_seconds`` after the key's previous row (rows with equal timestamps
    stay together). Returns the input columns plus ``session_seq``.
    """
    r = fixed_ranges(df, [key, ts], partitions)
    w = Window.partitionBy(key, "__pid").orderBy(ts)
    r = r.withColumn("__prev", F.lag(ts).over(w))
    bounds = r.groupBy(key, "__pid").agg(F.max(ts).alias("__last"))
    wb = Window.partitionBy(key).orderBy("__pid")
    bounds = bounds.withColumn("__carry", F.lag("__last").over(wb)).drop("__last")
    r = r.join(bounds, [key, "__pid"])
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    gap_us = F.timestamp_diff("MICROSECOND", prev, F.col(ts))
    r = r.withColumn("__start", F.when(prev.isNull() | (gap_us >= int(gap_seconds * 1e6)), 1)
                     .otherwise(0))
    # A range frame, as rows with equal timestamps may be sorted differently this time.
    r = r.withColumn("__local", F.sum("__start").over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = r.groupBy(key, "__pid").agg(F.sum("__start").alias("__s"))
    starts = starts.withColumn("__off", F.coalesce(F.sum("__s").over(
        wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__s")
    r = r.join(starts, [key, "__pid"])
    return (r.withColumn("session_seq", (F.col("__off") + F.col("__local")).cast("bigint"))
            .drop("__pid", "__prev", "__carry", "__start", "__local", "__off"))


def running_sums(df: DataFrame, key: str, order: list[str], values: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to this one.

    Rows that are equal in ``order`` count as one step: each gets the sum that
    includes all of them.
    """
    r = fixed_ranges(df, [key, *order], partitions)
    inside = Window.partitionBy(key, "__pid").orderBy(*order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    before = r.groupBy(key, "__pid").agg(*[F.sum(v).alias(f"__{v}") for v in values])
    before = before.select(key, "__pid", *[F.coalesce(F.sum(f"__{v}").over(earlier), F.lit(0)).alias(f"__{v}")
                                           for v in values])
    r = r.withColumns({v: F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values}).join(before, [key, "__pid"])
    return r.withColumns({v: F.col(v) + F.col(f"__{v}") for v in values}).drop("__pid", *[f"__{v}" for v in values])


def top_k(df: DataFrame, group: list[str], order: list, k: int,
          spread: int = 64, spread_key: str | None = None) -> DataFrame:
    """Rows ranked 1..k per group under a total ``order``, with ``rank`` added.

    First keeps the top k inside each of ``spread`` hash slices of a group
    (so a huge group is ranked in parallel), then ranks the at most
    spread x k survivors per group.
    """
    if spread_key is not None:
        slice_col = F.pmod(F.hash(F.col(spread_key)), F.lit(spread))
        w1 = Window.partitionBy(*group, slice_col).orderBy(*order)
        df = df.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
