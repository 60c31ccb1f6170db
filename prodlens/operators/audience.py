"""Audience of any date range from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_audience(feed: DataFrame, chat: DataFrame, lg_entries: int = 14) -> DataFrame:
    """One summary (theta sketch) of the users per day and service.

    A summary keeps up to 2^``lg_entries`` hashed ids: exact until full, then within about 1%.
    """
    rows = feed.select(F.to_date("ts").alias("day"), F.lit("feed").alias("service"), "user_id").unionByName(
        chat.select(F.to_date("ts").alias("day"), F.lit("messenger").alias("service"), "user_id"))
    return rows.groupBy("day", "service").agg(F.theta_sketch_agg("user_id", lg_entries).alias("users"))


def audience_ranges(summaries: DataFrame, start: str, end: str, lg_entries: int = 14) -> DataFrame:
    """Users of the feed, the messenger, either and both for every pair of dates from ``start`` to ``end``.

    Summaries are united over spans of 1, 2, 4 ... days once. Two overlapping spans then cover
    any range, as a user counts once in a union however often they are in it.
    """
    spark = summaries.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    size = calendar.count()

    def united(a, b):  # a day without anyone has no summary
        return F.coalesce(F.theta_union(a, b, lg_entries), a, b)

    services = spark.createDataFrame([("feed",), ("messenger",)], "service string")
    spans = calendar.crossJoin(services).join(summaries, ["day", "service"], "left").withColumnRenamed("users", "span0")
    order, levels = Window.partitionBy("service").orderBy("day"), size.bit_length()
    for level in range(1, levels):
        half = F.col(f"span{level - 1}")
        spans = spans.withColumn("next", F.lead(half, 2 ** (level - 1)).over(order)).withColumn(f"span{level}", united(half, F.col("next")))
    spans = spans.select("service", "day", F.posexplode(F.array(*[f"span{level}" for level in range(levels)])).alias("level", "users"))

    ranges = calendar.select(F.col("day").alias("start_day"), F.explode(F.sequence("day", F.to_date(F.lit(end)))).alias("end_day"))
    length = F.datediff("end_day", "start_day") + 1
    level = F.length(F.bin(length)) - 1  # the longest span that fits has 2^level days
    ranges = ranges.withColumn("level", level).withColumn("second", F.date_sub(F.date_add("end_day", 1), F.pow(F.lit(2), F.col("level")).cast("int")))
    first = spans.withColumnsRenamed({"day": "start_day", "users": "a"})
    second = spans.withColumnsRenamed({"day": "second", "users": "b"})
    found = ranges.join(first, ["start_day", "level"]).join(second, ["second", "level", "service"])
    found = found.withColumn("users", united(F.col("a"), F.col("b"))).groupBy("start_day", "end_day").agg(
        *[F.max(F.when(F.col("service") == s, F.col("users"))).alias(s) for s in ("feed", "messenger")])
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return found.select("start_day", "end_day", count("feed").alias("feed_users"), count("messenger").alias("messenger_users"),
                        count(united(F.col("feed"), F.col("messenger"))).alias("users"),
                        count(F.theta_intersection("feed", "messenger")).alias("both_users"))
