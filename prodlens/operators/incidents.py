"""What incidents cost, and how well metric alerts find them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.text import norm
from prodlens.operators.alerts import iqr_band
from prodlens.operators.cleaning import distinct_rows

LOSS_METRICS = ["users", "views", "likes", "messages", "orders", "revenue"]
#: Which alerts an incident of each service should raise.
SERVICE_METRICS = {"feed": ["users", "views", "likes", "ctr"], "messenger": ["messages"]}


def compared_intervals(incidents: DataFrame, start: str, end: str, weeks: int = 4) -> DataFrame:
    """Each whole incident within [start, end) and the same interval up to ``weeks`` weeks earlier.

    ``week`` is 0 for the incident itself; earlier intervals must begin at or after ``start``.
    """
    lo, hi = F.to_timestamp_ntz(F.lit(start)), F.to_timestamp_ntz(F.lit(end))
    whole = incidents.where((F.col("started_at") >= lo) & (F.col("ended_at") > F.col("started_at")) & (F.col("ended_at") <= hi))
    back = F.make_dt_interval(F.col("week") * 7)
    moved = whole.select("incident_id", norm("service").alias("service"), "started_at", "ended_at",
                         F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    return moved.select("incident_id", "service", "week", (F.col("started_at") - back).alias("lo"),
                        (F.col("ended_at") - back).alias("hi")).where(F.col("lo") >= lo)


def rows_within(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """``rows``, exact repeats once, with every (incident_id, week) whose interval holds their ``ts``.

    Intervals are cut at full hours, so rows meet only the intervals of their own hour.
    """
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    cut = intervals.select("incident_id", "week", "lo", "hi", F.explode(F.sequence(
        F.date_trunc("hour", "lo").cast("timestamp_ntz"), F.col("hi"), hour)).alias("__hour"))
    near = rows.withColumn("__hour", F.date_trunc("hour", "ts").cast("timestamp_ntz")).join(cut, "__hour")
    return distinct_rows(near.where("ts >= lo and ts < hi").drop("__hour", "lo", "hi"))


def incident_losses(incidents: DataFrame, feed: DataFrame, chat: DataFrame, orders: DataFrame,
                    start: str = "2026-02-01", end: str = "2026-04-01", weeks: int = 4) -> DataFrame:
    """Activity, orders and revenue during each incident against the same hours of earlier weeks.

    ``expected`` is the mean of up to ``weeks`` earlier intervals, empty ones as 0, and NULL
    if none lies in the data. Each fact table is read once for all incidents.
    """
    intervals = compared_intervals(incidents, start, end, weeks)
    keys = ["incident_id", "week"]
    action = norm("action")
    users = rows_within(feed.select("user_id", "post_id", "action", "ts", "os", "source", "country", "city", "age", "gender"), intervals)
    users = users.groupBy(*keys, "user_id").agg(F.count_if(action == "view").alias("views"), F.count_if(action == "like").alias("likes"))
    facts = [users.groupBy(*keys).agg(F.count("*").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes")),
             rows_within(chat, intervals).groupBy(*keys).agg(F.count("*").alias("messages")),
             rows_within(orders, intervals).groupBy(*keys).agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))]
    table = intervals.select(*keys, "service")
    for fact in facts:
        table = table.join(fact, keys, "left")
    long = table.select(*keys, "service", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value")) for m in LOSS_METRICS])).alias("m"))
    now = F.col("week") == 0
    out = long.groupBy("incident_id", "service", "m.metric").agg(
        F.sum(F.when(now, F.col("m.value"))).alias("actual"), F.count_if(~now).cast("int").alias("weeks"),
        F.avg(F.when(~now, F.col("m.value"))).alias("expected"))
    lost = F.col("expected") - F.col("actual")
    return out.withColumns({"lost": lost, "lost_share": lost / F.when(F.col("expected") != 0, F.col("expected"))})


def alert_precision(series: DataFrame, incidents: DataFrame, widths: tuple[float, ...] = (1.0, 1.5, 2.0, 2.5, 3.0),
                    minutes: int = 15, lookback: int = 24) -> DataFrame:
    """Per band width and metric: alerts that coincide with incidents, and incidents found by alerts.

    An alert is a run of adjacent intervals outside the band; an incident without a usable end
    is an instant. Each alert and each incident counts once, however many it coincides with.
    """
    spark = series.sparkSession
    keys, step = ["width", "metric"], F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    rated = iqr_band(series.withColumn("width", F.explode(F.array(*map(F.lit, widths)))), lookback, F.col("width"), keys)
    order = Window.partitionBy(*keys).orderBy("bucket")
    flagged = rated.where("anomaly").withColumn("__new", F.coalesce(
        F.lag("bucket").over(order) != F.col("bucket") - step, F.lit(True)).cast("int"))
    flagged = flagged.withColumn("run", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    alerts = flagged.groupBy(*keys, "run").agg(F.min("bucket").alias("lo"), (F.max("bucket") + step).alias("hi"))
    fits = spark.createDataFrame([(s, m) for s, metrics in SERVICE_METRICS.items() for m in metrics], "service string, metric string")
    known = incidents.select("incident_id", norm("service").alias("service"), F.col("started_at").alias("from"),
                             F.greatest("started_at", "ended_at").alias("to")).join(fits, "service")
    # One row for each alert and incident that share an instant.
    both = alerts.join(known, "metric").where((F.col("from") < F.col("hi")) & (F.col("to") >= F.col("lo")))
    hits = both.groupBy(*keys).agg(F.countDistinct("run").alias("matched"), F.countDistinct("incident_id").alias("found"))
    grid = series.select("metric").distinct().withColumn("width", F.explode(F.array(*map(F.lit, widths))))
    out = (grid.join(alerts.groupBy(*keys).agg(F.count("*").alias("alerts")), keys, "left").join(hits, keys, "left")
           .join(known.groupBy("metric").agg(F.count("*").alias("incidents")), "metric", "left").fillna(0))
    return out.select("width", "metric", "alerts", "matched", (F.col("matched") / F.when(F.col("alerts") > 0, F.col("alerts"))).alias("precision"),
                      "incidents", "found")
