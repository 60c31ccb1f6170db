"""Product metrics: audience, engagement, retention, lifecycle and content.

Every metric first reduces fact rows to distinct (user, period) pairs or to
partial counts, so the expensive distinct counts shuffle compact rows, and
calendar grids are as long as the observed period, never as the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.ranges import part_count
from prodlens.functions.text import norm, norm_or_unknown, safe_div

GRAINS = ("day", "week", "month")


def period_start(ts_col, grain: str) -> F.Column:
    """Calendar period start (weeks start on Monday) as a date."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    if grain == "day":
        return F.to_date(c)
    return F.to_date(F.date_trunc(grain, c))


def active_users(feed: DataFrame, grains=GRAINS, by: str = "country") -> DataFrame:
    """Distinct active users per grain, period and ``by`` value, plus 'all'.

    A user counts in a period on their first day in it, which the day before it in their
    sorted days tells. So no task holds the users of a period.
    """
    parts, known = part_count(feed), F.col("user_id").isNotNull()
    days = feed.select("user_id", by, F.to_date("ts").alias("d")).repartition(parts, "user_id", by, "d").distinct()
    before = lambda w: F.lag(F.struct("d")).over(w)
    days = days.repartition(parts, "user_id").withColumns({
        "__before": before(Window.partitionBy("user_id", by).orderBy("d")),
        "__before_any": before(Window.partitionBy("user_id").orderBy("d"))})

    def counted(grain: str, previous: str, value, total: bool):
        """One row of the result with 1 if this day is the user's first in its period."""
        period = period_start("d", grain)
        same = F.col(previous).isNotNull() & period_start(f"{previous}.d", grain).eqNullSafe(period)
        return F.struct(F.lit(grain).alias("grain"), period.alias("period_start"), value.cast("string").alias(by),
                        F.lit(total).alias("total"), (known & ~same).cast("int").alias("users"))

    rows = [row for g in grains for row in (counted(g, "__before", F.col(by), False), counted(g, "__before_any", F.lit("all"), True))]
    return days.select(F.inline(F.array(*rows))).groupBy("grain", "period_start", by, "total").agg(
        F.sum("users").alias("active_users")).drop("total")


def approx_active_users(feed: DataFrame, by: str = "country", lg_entries: int = 14) -> DataFrame:
    """Approximate daily active users per ``by`` value and 'all' (theta sketches).

    A sketch keeps up to 2^``lg_entries`` hashed ids: it counts exactly until it is
    full and then within about 1%, under one rule for groups of every size.
    """
    rows = feed.select(F.to_date("ts").alias("day"), by, "user_id")
    sketches = (rows.rollup("day", by)
                .agg(F.theta_sketch_agg("user_id", lg_entries).alias("users"),
                     F.grouping_id("day", by).alias("gid"))
                .where(F.col("gid").isin(0, 1)))
    return sketches.select(
        "day", F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col(by)).alias(by),
        F.theta_sketch_estimate("users").cast("bigint").alias("dau"))


def rolling_audience(feed: DataFrame, windows=(7, 30)) -> DataFrame:
    """Trailing-window audiences and stickiness per day, every day included.

    Each user's distinct active days become covered intervals [d, d + n),
    cut at the user's next active day so that they never overlap; +1/-1
    deltas per day then give the trailing audience as a running sum over
    the calendar.
    """
    ud = feed.select("user_id", F.to_date("ts").alias("day")).distinct()
    bounds = ud.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"), "lo")
    w_user = Window.partitionBy("user_id").orderBy("day")
    nxt = ud.withColumn("next", F.lead("day").over(w_user))
    dau = ud.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    out = cal.join(dau, "day", "left").withColumn("dau", F.coalesce("dau", F.lit(0)))
    w_cal = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for n in windows:
        end = F.least(F.col("next"), F.date_add("day", n))
        end = F.coalesce(end, F.date_add("day", n))
        deltas = (nxt.select(F.col("day").alias("d"), F.lit(1).alias("x"))
                  .unionByName(nxt.select(end.alias("d"), F.lit(-1).alias("x")))
                  .groupBy("d").agg(F.sum("x").alias(f"delta{n}")))
        out = out.join(deltas.withColumnRenamed("d", "day"), "day", "left")
        out = out.withColumn(f"aud{n}", F.sum(F.coalesce(f"delta{n}", F.lit(0))).over(w_cal))
    name = {7: "wau", 30: "mau"}
    cols = ["day", F.col("dau").cast("bigint").alias("dau")]
    for n in windows:
        cols.append(F.col(f"aud{n}").cast("bigint").alias(name.get(n, f"au{n}")))
    for n in windows:
        cols.append(safe_div("dau", f"aud{n}").alias(f"sticky_{n}"))
    for n in windows:
        cols.append((F.date_sub("day", n - 1) < F.col("lo")).alias(f"partial_{n}"))
    return out.select(*cols)


def feed_metrics(feed: DataFrame, by=("os", "source")) -> DataFrame:
    """Daily users, views, likes, distinct posts and CTR per os and source."""
    f = feed.withColumn("os", norm_or_unknown("os"))
    return (f.groupBy(F.to_date("ts").alias("day"), *by).agg(
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.countDistinct("post_id").alias("posts"))
        .withColumn("ctr", safe_div("likes", "views")))


def messenger_metrics(chat: DataFrame) -> DataFrame:
    """Daily messages, senders, receivers and messages per sender, per sender os."""
    c = chat.withColumn("os", norm_or_unknown("os"))
    return (c.groupBy(F.to_date("ts").alias("day"), "os").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("user_id").alias("senders"),
        F.countDistinct("receiver_id").alias("receivers"))
        .withColumn("per_sender", safe_div("messages", "senders")))


def audience_overlap(feed: DataFrame, chat: DataFrame) -> DataFrame:
    """Per day: users of the feed only, the messenger only (as sender), or both."""
    f = feed.select("user_id", F.to_date("ts").alias("day"), F.lit(1).alias("f"), F.lit(0).alias("m"))
    m = chat.select("user_id", F.to_date("ts").alias("day"), F.lit(0).alias("f"), F.lit(1).alias("m"))
    per = f.unionByName(m).groupBy("day", "user_id").agg(F.max("f").alias("f"), F.max("m").alias("m"))
    out = per.groupBy("day").agg(
        F.count_if((F.col("f") == 1) & (F.col("m") == 0)).alias("feed_only"),
        F.count_if((F.col("f") == 0) & (F.col("m") == 1)).alias("messenger_only"),
        F.count_if((F.col("f") == 1) & (F.col("m") == 1)).alias("both"))
    return out.withColumn("total", F.col("feed_only") + F.col("messenger_only") + F.col("both"))


def user_weeks(feed: DataFrame) -> DataFrame:
    return feed.select("user_id", period_start("ts", "week").alias("week")).distinct()


def cohort_retention(feed: DataFrame, horizon: int = 8) -> DataFrame:
    """Weekly cohorts of first activity: share active exactly n weeks later."""
    uw = user_weeks(feed)
    first = uw.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    last_week = uw.agg(F.max("week").alias("last_week"))
    act = (uw.join(first, "user_id")
           .withColumn("age", (F.datediff("week", "cohort_week") / 7).cast("int"))
           .where(F.col("age") < horizon)
           .groupBy("cohort_week", "age").agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (sizes.crossJoin(last_week)
            .select("cohort_week", "cohort_size", "last_week",
                    F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("age"))
            .where(F.date_add("cohort_week", F.col("age") * 7) <= F.col("last_week")))
    out = grid.join(act, ["cohort_week", "age"], "left")
    return out.select("cohort_week", F.col("age").cast("int"), F.col("cohort_size").cast("bigint"),
                      F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                      safe_div(F.coalesce("active", F.lit(0)), "cohort_size").alias("retention"))


def audience_lifecycle(feed: DataFrame) -> DataFrame:
    """Weekly new, retained, returned and churned users; active = new + retained + returned."""
    uw = user_weeks(feed)
    w = Window.partitionBy("user_id").orderBy("week")
    tagged = uw.withColumn("prev", F.lag("week").over(w)).withColumn("next", F.lead("week").over(w))
    status = tagged.select(
        "week",
        F.when(F.col("prev").isNull(), "new")
        .when(F.datediff("week", "prev") == 7, "retained").otherwise("returned").alias("s"))
    churn = (tagged.where(F.col("next").isNull() | (F.datediff("next", "week") > 7))
             .select(F.date_add("week", 7).alias("week"), F.lit("churned").alias("s")))
    bounds = uw.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    cal = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    counts = status.unionByName(churn).groupBy("week").agg(
        *[F.count_if(F.col("s") == s).alias(s) for s in ("new", "retained", "returned", "churned")])
    out = cal.join(counts, "week", "left")
    cols = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("new", "retained", "returned", "churned")]
    out = out.select("week", *cols)
    return out.withColumn("active", F.col("new") + F.col("retained") + F.col("returned"))


def audience_drop(feed: DataFrame, day: str, baseline_days: int = 7,
                  dims=("source", "country", "os")) -> DataFrame:
    """Per segment: DAU on ``day`` against its mean over the preceding days.

    Absent baseline days count 0; share is the segment's delta over the
    total delta of all users; rank 1 is the most negative delta per dimension.
    """
    d = F.to_date(F.lit(day))
    lo = F.date_sub(d, baseline_days)
    f = (feed.where((F.col("ts") >= F.to_timestamp_ntz(F.lit(day)) - F.make_dt_interval(F.lit(baseline_days)))
                    & (F.col("ts") < F.to_timestamp_ntz(F.lit(day)) + F.make_dt_interval(F.lit(1))))
         .withColumn("os", norm_or_unknown("os"))
         .withColumn("day", F.to_date("ts")))
    f = f.where((F.col("day") >= lo) & (F.col("day") <= d))
    stack = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in dims)
    seg = f.selectExpr("day", "user_id", f"stack({len(dims)}, {stack}) as (dimension, value)")
    seg = seg.unionByName(f.select("day", "user_id", F.lit("__total").alias("dimension"),
                                   F.lit("all").alias("value")))
    daily = seg.groupBy("dimension", "value", "day").agg(F.countDistinct("user_id").alias("u"))
    per = daily.groupBy("dimension", "value").agg(
        F.sum(F.when(F.col("day") == d, F.col("u")).otherwise(0)).alias("dau_day"),
        (F.sum(F.when(F.col("day") < d, F.col("u")).otherwise(0)) / baseline_days).alias("baseline_mean"))
    per = per.withColumn("delta", F.col("dau_day") - F.col("baseline_mean"))
    total = per.where(F.col("dimension") == "__total").select(F.col("delta").alias("__tot"))
    res = per.where(F.col("dimension") != "__total").crossJoin(F.broadcast(total))
    w = Window.partitionBy("dimension").orderBy(F.col("delta").asc())
    return res.select("dimension", "value", F.col("dau_day").cast("bigint"),
                      F.col("baseline_mean").cast("double"), F.col("delta").cast("double"),
                      safe_div("delta", "__tot").alias("share"),
                      F.rank().over(w).cast("int").alias("rank"))


def top_posts(feed: DataFrame, k: int = 10) -> DataFrame:
    """Most viewed posts per day with likes, reach and CTR (ties: likes, post_id)."""
    from prodlens.functions.ordered import top_k
    per = feed.groupBy(F.to_date("ts").alias("day"), "post_id").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.countDistinct("user_id").alias("reach"))
    per = per.withColumn("ctr", safe_div("likes", "views"))
    ranked = top_k(per, ["day"], [F.col("views").desc(), F.col("likes").desc(),
                                  F.col("post_id").asc()], k, spread_key="post_id")
    return ranked.select("day", F.col("rank").cast("int"), "post_id", "views", "likes", "reach", "ctr")


def sessions(feed: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sessions per user: a gap of at least ``gap_minutes`` starts a new one."""
    from prodlens.functions.ordered import sessionize
    s = sessionize(feed.select("user_id", "ts"), "user_id", "ts", gap_minutes * 60)
    agg = s.groupBy("user_id", "session_seq").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("actions"))
    dur = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1e6
    return agg.select("user_id", "session_start", "session_end",
                      dur.cast("double").alias("duration_s"), "actions")


def first_days(feed: DataFrame) -> DataFrame:
    """Each user's start day: the date of their earliest feed row."""
    return feed.groupBy("user_id").agg(F.to_date(F.min("ts")).alias("start_day"))


def new_users_by_source(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """New feed users per start day and source, with a running total per source."""
    src = profiles.select("user_id", norm("source").alias("source"))
    per = (first_days(feed).join(src, "user_id", "left")
           .groupBy(F.col("start_day").alias("day"), "source")
           .agg(F.count(F.lit(1)).alias("new_users")))
    w = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_users", F.sum("new_users").over(w))


def traffic_quality(feed: DataFrame, profiles: DataFrame, campaign_start: str,
                    campaign_end: str, ages=(1, 7, 14)) -> DataFrame:
    """Campaign-window users versus the rest, per source: size, retention, activity."""
    ud = feed.select("user_id", F.to_date("ts").alias("day")).distinct()
    starts = ud.groupBy("user_id").agg(F.min("day").alias("start_day"))
    last = ud.agg(F.max("day").alias("last_day"))
    src = profiles.select("user_id", norm("source").alias("source"))
    users = (starts.join(src, "user_id", "left").crossJoin(F.broadcast(last))
             .withColumn("grp", F.when((F.col("start_day") >= F.to_date(F.lit(campaign_start)))
                                       & (F.col("start_day") < F.to_date(F.lit(campaign_end))),
                                       "campaign").otherwise("rest")))
    back = (ud.join(starts, "user_id")
            .withColumn("age", F.datediff("day", "start_day"))
            .where(F.col("age").isin(*ages))
            .groupBy("user_id").agg(*[F.max((F.col("age") == a).cast("int")).alias(f"r{a}")
                                      for a in ages]))
    actions = feed.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    u = users.join(back, "user_id", "left").join(actions, "user_id", "left")
    aggs = [F.count(F.lit(1)).alias("users")]
    for a in ages:
        observable = F.date_add("start_day", a) <= F.col("last_day")
        aggs.append(safe_div(F.sum(F.when(observable, F.coalesce(f"r{a}", F.lit(0)))),
                             F.count(F.when(observable, F.lit(1)))).alias(f"retention_{a}"))
    aggs.append(safe_div(F.sum(F.coalesce("actions", F.lit(0))), F.count(F.lit(1)))
                .alias("actions_per_user"))
    return u.groupBy("source", "grp").agg(*aggs)


def dashboard_slices(feed: DataFrame, dims=("os", "source", "country")) -> DataFrame:
    """Daily users, views, likes and CTR in total and per value of each dimension."""
    f = feed.withColumn("os", norm("os")).withColumn("event_date", F.to_date("ts"))
    stack = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in dims)
    long = f.selectExpr("event_date", "user_id", "action",
                        f"stack({len(dims) + 1}, 'total', 'all', {stack}) as (slice_type, slice_value)")
    long = long.withColumn("slice_value", F.coalesce("slice_value", F.lit("unknown")))
    return (long.groupBy("event_date", "slice_type", "slice_value").agg(
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
        .withColumn("ctr", safe_div("likes", "views")))


def user_day_rollup(feed: DataFrame, chat: DataFrame) -> DataFrame:
    """Per user and day: views, likes, messages sent/received and distinct partners."""
    f = feed.select("user_id", F.to_date("ts").alias("day"),
                    (F.col("action") == "view").cast("int").alias("v"),
                    (F.col("action") == "like").cast("int").alias("l"),
                    F.lit(0).alias("s"), F.lit(0).alias("r"),
                    F.lit(None).cast("bigint").alias("to"), F.lit(None).cast("bigint").alias("frm"))
    # Each message yields a sender row and a receiver row from one scan.
    sides = F.array(
        F.struct(F.col("user_id").alias("uid"), F.lit(1).alias("s"), F.lit(0).alias("r"),
                 F.col("receiver_id").alias("to"), F.lit(None).cast("bigint").alias("frm")),
        F.struct(F.col("receiver_id").alias("uid"), F.lit(0).alias("s"), F.lit(1).alias("r"),
                 F.lit(None).cast("bigint").alias("to"), F.col("user_id").alias("frm")))
    msgs = chat.select(F.to_date("ts").alias("day"), F.explode(sides).alias("m")).select(
        F.col("m.uid").alias("user_id"), "day", F.lit(0).alias("v"), F.lit(0).alias("l"),
        "m.s", "m.r", "m.to", "m.frm")
    u = f.unionByName(msgs)
    return u.groupBy("user_id", "day").agg(
        F.sum("v").cast("bigint").alias("views"), F.sum("l").cast("bigint").alias("likes"),
        F.sum("s").cast("bigint").alias("messages_sent"),
        F.sum("r").cast("bigint").alias("messages_received"),
        F.countDistinct("to").alias("users_sent"), F.countDistinct("frm").alias("users_received"))
