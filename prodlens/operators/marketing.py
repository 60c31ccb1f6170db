"""Marketing effectiveness: acquisition profiles, CAC, LTV, ROI and payback.

Users are reduced to one profile row each (first visit by a lexicographic
``min`` over a struct, which aggregates partially), and revenue to
(channel, cohort, age) cells before any grid or running sum; grids are
channel x cohort x horizon, which does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.ordered import running_sums
from prodlens.functions.text import safe_div
from prodlens.operators.cleaning import clean_orders
from prodlens.session import materialize


def first_visits(sessions: DataFrame) -> DataFrame:
    """Per user: earliest session with its channel, device and region.

    Ties on session_start break on channel, then device, ascending.
    """
    first = sessions.groupBy("user_id").agg(
        F.min(F.struct("session_start", "channel", "device", "region")).alias("f"))
    return first.select("user_id", F.col("f.session_start").alias("first_ts"),
                        F.to_date("f.session_start").alias("first_dt"),
                        F.col("f.channel").alias("channel"), F.col("f.region").alias("region"),
                        F.col("f.device").alias("device"))


def acquisition_profiles(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """One profile per store user with a payer flag (any purchase row)."""
    payers = purchases.select("user_id").distinct().withColumn("payer", F.lit(True))
    prof = first_visits(sessions).join(payers, "user_id", "left")
    return prof.select("user_id", "first_ts", "first_dt", "channel", "region", "device",
                       F.coalesce("payer", F.lit(False)).alias("payer"))


def daily_spend(costs: DataFrame) -> DataFrame:
    """Spend per (dt, channel): repeated rows once, NULL costs ignored."""
    once = costs.groupBy("dt", "channel").agg(F.max("costs").alias("spend"))
    return once


def acquisition_cost(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """CAC per day and channel; spend without users keeps NULL CAC and 0 users."""
    new = profiles.groupBy(F.col("first_dt").alias("dt"), "channel").agg(
        F.count(F.lit(1)).alias("new_users"))
    out = new.join(daily_spend(costs), ["dt", "channel"], "full_outer")
    return out.select("dt", "channel",
                      F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
                      F.col("spend").cast("double"),
                      safe_div("spend", "new_users").alias("cac"))


def counted(profiles: DataFrame, obs_date: str, horizon: int) -> DataFrame:
    """Users whose whole horizon is observed: first_dt + horizon - 1 <= obs_date."""
    return profiles.where(F.date_add("first_dt", horizon - 1) <= F.to_date(F.lit(obs_date)))


def order_ages(profiles: DataFrame, orders: DataFrame, horizon: int) -> DataFrame:
    """Orders of profiled users with their age in days, 0 to horizon - 1."""
    return (orders.join(profiles.select("user_id", "first_dt"), "user_id")
            .withColumn("age", F.datediff(F.to_date("ts"), F.col("first_dt")))
            .where((F.col("age") >= 0) & (F.col("age") < horizon)))


def _age_grid(cells: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    return cells.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("age"))


def cohort_ltv(profiles: DataFrame, orders: DataFrame, obs_date: str, horizon: int,
               by: list[str]) -> DataFrame:
    """Cumulative revenue per user by age for each ``by`` cohort."""
    users = counted(profiles, obs_date, horizon)
    sizes = users.groupBy(*by).agg(F.count(F.lit(1)).alias("users"))
    rev = (order_ages(users, orders, horizon).join(users.select("user_id", *by), "user_id")
           .groupBy(*by, "age").agg(F.sum("revenue").alias("rev")))
    grid = _age_grid(sizes, by + ["users"], horizon)
    w = Window.partitionBy(*by).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(rev, by + ["age"], "left").withColumn(
        "revenue", F.sum(F.coalesce("rev", F.lit(0.0))).over(w))
    return out.select(*by, F.col("age").cast("int"), F.col("users").cast("bigint"),
                      F.col("revenue").cast("double"), safe_div("revenue", "users").alias("ltv"))


def conversion_curve(profiles: DataFrame, orders: DataFrame, obs_date: str, horizon: int,
                     by: list[str]) -> DataFrame:
    """Cumulative share of users with a first purchase by each age."""
    users = counted(profiles, obs_date, horizon)
    sizes = users.groupBy(*by).agg(F.count(F.lit(1)).alias("users"))
    first = orders.groupBy("user_id").agg(F.to_date(F.min("ts")).alias("first_order"))
    conv = (users.join(first, "user_id")
            .withColumn("age", F.datediff("first_order", "first_dt"))
            .where((F.col("age") >= 0) & (F.col("age") < horizon))
            .groupBy(*by, "age").agg(F.count(F.lit(1)).alias("c")))
    grid = _age_grid(sizes, by + ["users"], horizon)
    w = Window.partitionBy(*by).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(conv, by + ["age"], "left").withColumn(
        "converted", F.sum(F.coalesce("c", F.lit(0))).over(w))
    return out.select(*by, F.col("age").cast("int"), F.col("users").cast("bigint"),
                      F.col("converted").cast("bigint"),
                      safe_div("converted", "users").alias("conversion"))


def user_costs(profiles: DataFrame, costs: DataFrame) -> DataFrame:
    """Each user's acquisition cost: the day's channel spend over its new users."""
    new = profiles.groupBy("first_dt", "channel").agg(F.count(F.lit(1)).alias("n_new"))
    spend = daily_spend(costs).withColumnRenamed("dt", "first_dt")
    per = new.join(spend, ["first_dt", "channel"], "left").withColumn(
        "cost", F.coalesce(safe_div("spend", "n_new"), F.lit(0.0)))
    return profiles.join(per.select("first_dt", "channel", "cost"), ["first_dt", "channel"], "left")


def loss_breakdown(profiles: DataFrame, orders: DataFrame, costs: DataFrame, obs_date: str,
                   horizon: int, dims=("channel", "region", "device")) -> DataFrame:
    """Revenue minus acquisition cost per dimension value, rank 1 = largest loss."""
    with_cost = user_costs(profiles, costs)
    users = counted(with_cost, obs_date, horizon)
    rev = (order_ages(users, orders, horizon).groupBy("user_id")
           .agg(F.sum("revenue").alias("revenue")))
    u = users.join(rev, "user_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    u = u.withColumn("region", F.coalesce("region", F.lit("unknown")))
    stack = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in dims)
    long = u.selectExpr("revenue", "cost", f"stack({len(dims)}, {stack}) as (dimension, value)")
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"), F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"))
    agg = agg.withColumn("profit", F.col("revenue") - F.col("cost"))
    w = Window.partitionBy("dimension").orderBy(F.col("profit").asc())
    return agg.select("dimension", "value", F.col("users").cast("bigint"),
                      F.col("revenue").cast("double"), F.col("cost").cast("double"),
                      F.col("profit").cast("double"), F.rank().over(w).cast("int").alias("rank"))


def retention_by_payer(profiles: DataFrame, sessions: DataFrame, obs_date: str,
                       horizon: int) -> DataFrame:
    """Share of users with a session exactly n days after their first day."""
    users = counted(profiles, obs_date, horizon)
    sizes = users.groupBy("channel", "payer").agg(F.count(F.lit(1)).alias("users"))
    days = sessions.select("user_id", F.to_date("session_start").alias("d")).distinct()
    ret = (days.join(users.select("user_id", "first_dt", "channel", "payer"), "user_id")
           .withColumn("age", F.datediff("d", "first_dt"))
           .where((F.col("age") >= 0) & (F.col("age") < horizon))
           .groupBy("channel", "payer", "age").agg(F.count(F.lit(1)).alias("retained")))
    grid = _age_grid(sizes, ["channel", "payer", "users"], horizon)
    out = grid.join(ret, ["channel", "payer", "age"], "left")
    return out.select("channel", "payer", F.col("age").cast("int"), F.col("users").cast("bigint"),
                      F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
                      safe_div(F.coalesce("retained", F.lit(0)), "users").alias("retention"))


def payback_report(profiles: DataFrame, orders: DataFrame, costs: DataFrame, obs_date: str,
                   horizon: int) -> DataFrame:
    """Per channel and age: LTV, CAC, ROI and the first age with ROI >= 1."""
    users = counted(profiles, obs_date, horizon)
    ltv = cohort_ltv(profiles, orders, obs_date, horizon, ["channel"])
    days = users.select("first_dt", "channel").distinct()
    spend = (days.join(daily_spend(costs).withColumnRenamed("dt", "first_dt"),
                       ["first_dt", "channel"])
             .groupBy("channel").agg(F.sum("spend").alias("spend")))
    out = ltv.join(spend, "channel", "left").withColumn("cac", safe_div("spend", "users"))
    out = out.withColumn("roi", safe_div("ltv", "cac"))
    w = Window.partitionBy("channel")
    out = out.withColumn("payback_age", F.min(F.when(F.col("roi") >= 1, F.col("age"))).over(w))
    return out.select("channel", "age", "users", "ltv", "cac", "roi",
                      F.col("payback_age").cast("int"))


def utm_fields(sessions: DataFrame, url: str = "landing_url",
               params=("utm_source", "utm_medium", "utm_campaign")) -> DataFrame:
    """Path and campaign tags of each landing URL; no decoding or case change.

    A tag is the text after the first query parameter named exactly like it,
    up to the next '&'; absent or empty gives NULL. Pure regular-expression
    columns, so malformed URLs yield NULLs rather than errors.
    """
    u = F.col(url)
    has_q = F.instr(u, "?") > 0
    path = F.when(has_q, F.substring_index(u, "?", 1)).otherwise(u)
    query = F.when(has_q, F.expr(f"substring({url}, instr({url}, '?') + 1)"))
    out = sessions.withColumn("path", path).withColumn("__q", query)
    for p in params:
        val = F.regexp_extract(F.col("__q"), f"(?:^|&){p}=([^&]*)", 1)
        out = out.withColumn(p, F.when(F.col("__q").isNotNull() & (val != ""), val))
    return out.drop("__q")


def visit_length_quantiles(sessions: DataFrame, by=("device", "channel"),
                           qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of visit length (seconds) per group, exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most 1 / accuracy of the group size), so groups of any size stay cheap.
    """
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1e6
    s = sessions.withColumn("len", length.cast("double")).where(
        F.col("session_end").isNotNull() & (F.col("len") >= 0))
    agg = s.groupBy(*by).agg(F.count(F.lit(1)).alias("visits"),
                             F.percentile_approx("len", list(qs), accuracy).alias("q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return agg.select(*by, "visits", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def channel_attribution(sessions: DataFrame, orders: DataFrame, costs: DataFrame,
                        lookback_days: int = 30) -> DataFrame:
    """Orders and revenue credited to the channels of the visits before them, against spend.

    A touch is a visit of the buyer that began at most ``lookback_days`` before the
    order. Models: ``first`` and ``last`` credit one touch (at equal times the first
    channel by name), ``linear`` all equally. Orders without a touch go to ``none``.

    Orders and visits are never paired. A buyer's visit times are numbered, running
    counts tell which numbers an order spans, and its share is switched on at the first
    and off after the last of them; running sums of the switches are the credit of every
    visit. So a buyer with very many visits and orders costs no more than others' rows.
    """
    visits = sessions.select("user_id", "channel", "session_start", "region", "device", "session_end", "landing_url").distinct()
    touches = visits.groupBy("user_id", F.col("session_start").alias("at"), "channel").agg(F.count("*").alias("visits"))
    times = touches.groupBy("user_id", "at").agg(F.min("channel").alias("channel"), F.sum("visits").alias("visits"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    no_text, no_order = F.lit(None).cast("string"), F.lit(None).cast("long")
    # At equal times a span begins before the visits and ends after them.
    begins = orders.select("user_id", (F.col("ts") - F.expr(f"INTERVAL {int(lookback_days)} DAYS")).alias("at"), F.lit(0).alias("side"),
                           no_text.alias("channel"), "order_id", none.alias("number"), none.alias("visits"))
    ends = orders.select("user_id", F.col("ts").alias("at"), F.lit(2).alias("side"), no_text.alias("channel"), "order_id",
                         none.alias("number"), none.alias("visits"))
    steps = times.select("user_id", "at", F.lit(1).alias("side"), "channel", no_order.alias("order_id"), one.alias("number"), "visits")
    counted = materialize(running_sums(begins.unionAll(steps).unionAll(ends), "user_id", ["at", "side"], ["number", "visits"]), "touches")
    limit = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    spans = counted.where("side != 1").groupBy("order_id").agg(
        (limit(0, "number") + 1).alias("first"), limit(2, "number").alias("last"), (limit(2, "visits") - limit(0, "visits")).alias("touches"))
    spans = materialize(orders.select("order_id", "user_id", "revenue").join(spans, "order_id"), "spans")
    numbered = counted.where("side = 1").select("user_id", "at", "number", "channel")
    single = spans.select("user_id", "revenue", "touches", F.explode(F.create_map(
        F.lit("first"), F.col("first"), F.lit("last"), F.col("last"))).alias("model", "number"))
    single = single.where("touches > 0").join(numbered.drop("at"), ["user_id", "number"]).groupBy("model", "channel").agg(
        F.count("*").cast("double").alias("orders"), F.sum("revenue").alias("revenue"))
    share, nothing = 1 / F.col("touches"), F.lit(0.0)
    on = spans.where("touches > 0").select("user_id", F.explode(F.array(
        F.struct(F.col("first").alias("number"), one.alias("open"), share.alias("orders"), (F.col("revenue") * share).alias("revenue")),
        F.struct((F.col("last") + 1).alias("number"), (-one).alias("open"), (-share).alias("orders"), (-F.col("revenue") * share).alias("revenue"))
    )).alias("s"))
    switches = on.select("user_id", "s.number", no_text.alias("channel"), none.alias("visits"), "s.open", "s.orders", "s.revenue")
    credited = touches.join(numbered.drop("channel"), ["user_id", "at"]).select(
        "user_id", "number", "channel", "visits", none.alias("open"), nothing.alias("orders"), nothing.alias("revenue"))
    # Shares cancel only up to rounding, so whole numbers tell which visits an order spans.
    linear = running_sums(switches.unionAll(credited), "user_id", ["number"], ["open", "orders", "revenue"]).where("visits > 0 and open > 0").groupBy(
        F.lit("linear").alias("model"), "channel").agg(*[F.sum(F.col("visits") * F.col(c)).alias(c) for c in ("orders", "revenue")])
    models = F.explode(F.array(*map(F.lit, ("first", "last", "linear")))).alias("model")
    lost = spans.where("touches = 0").agg(F.count("*").cast("double").alias("orders"), F.sum("revenue").alias("revenue")).where("orders > 0")
    lost = lost.select(models, F.lit("none").alias("channel"), "orders", "revenue")
    credit = single.unionByName(linear).unionByName(lost).groupBy("model", "channel").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    spend = costs.distinct().groupBy("channel").agg(F.sum("costs").alias("spend")).select(models, "channel", "spend")
    out = credit.join(spend, ["model", "channel"], "full")
    return out.select("model", "channel", F.coalesce("orders", nothing).alias("orders"), F.coalesce("revenue", nothing).alias("revenue"),
                      "spend", (F.coalesce("revenue", nothing) / F.when(F.col("spend") != 0, F.col("spend"))).alias("roas"))


def visit_conversion(visits: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """Visits per hour and channel, and the orders that follow them.

    An order belongs to its buyer's latest visit less than ``hours`` before it, and counts in
    the visit's hour; of visits that start together, the first channel takes it. Orders find
    their visit within the hour, or else in the last earlier hour with one, so a busy buyer's
    rows spread over tasks.
    """
    visits = visits.select("user_id", "session_start", "channel").distinct()
    orders = clean_orders(orders)
    taking = visits.groupBy("user_id", "session_start").agg(F.min("channel").alias("channel"))
    visit = F.struct("session_start", "channel")
    rows = taking.select("user_id", F.col("session_start").alias("ts"), visit.alias("visit")).unionByName(
        orders.select("user_id", "ts", "order_id", "revenue"), allowMissingColumns=True)
    rows = rows.withColumn("hour", F.date_trunc("hour", "ts"))
    keys = ["user_id", "hour"]
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys).agg(F.max("visit").alias("visit")).select(*keys, F.max("visit").over(earlier).alias("before"))
    so_far = Window.partitionBy(*keys).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("visit", F.max("visit").over(so_far)).where("order_id is not null").join(before, keys)
    found = found.withColumn("visit", F.coalesce("visit", "before")).where(
        F.col("visit.session_start") > F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(hours)))
    hour = F.date_trunc("hour", "session_start").cast("timestamp_ntz").alias("hour")
    sold = found.groupBy("user_id", "visit.session_start", "visit.channel").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    sold = sold.groupBy(hour, "channel").agg(F.count("*").alias("converted"), F.sum("orders").alias("orders"),
                                             F.sum("revenue").alias("revenue"))
    out = visits.groupBy(hour, "channel").agg(F.count("*").alias("visits")).join(sold, ["hour", "channel"], "left").fillna(0)
    return out.select("hour", "channel", "visits", "converted", (F.col("converted") / F.col("visits")).alias("conversion"),
                      "orders", "revenue")
