"""Experiment readouts on the app's tables (feed ranking, payment flow, store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.operators import experiments as ex
from prodlens.operators import monitoring
from prodlens.operators import validity as va
from prodlens.functions.text import norm
from prodlens.operators.cleaning import clean_feed, distinct_rows
from prodlens.plans.common import log, resolve_out_dir, write_side_table
from prodlens.session import shared_dir
from prodlens.sources.tables import load_table

FEED_EXPERIMENT = "ab_feed_ctr"


def feed_experiment_units(spark: SparkSession, data_dir: str,
                          experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Clean units of a feed experiment with likes and views after enrolment."""
    assignments = load_table(spark, data_dir, "exp_assignments")
    units = ex.experiment_units(assignments, experiment)
    return ex.activity_after_enrolment(units, load_table(spark, data_dir, "feed_actions"))


def ctr_ratio_experiment(spark: SparkSession, data_dir: str,
                         experiment: str = FEED_EXPERIMENT,
                         out_dir: str | None = None) -> DataFrame:
    """Did the new feed ranking change likes per view?

    Validates the split first (sample-ratio check and the list of users found
    in both groups, written under ``out_dir``), then reports the arm CTRs and
    Welch's test of the linearized likes metric L = likes - K x views, where K
    is the control CTR. One row.
    """
    assignments = load_table(spark, data_dir, "exp_assignments")
    exp_rows = assignments.where(F.lower(F.trim("experiment")) == experiment)
    out = resolve_out_dir(spark, out_dir, "ctr_ratio_experiment")
    srm = va.sample_ratio_check(exp_rows)
    write_side_table(srm, out, "sample_ratio")
    for row in spark.read.parquet(f"{out}/sample_ratio").collect():
        if row["mismatch"]:
            log.warning("sample ratio mismatch in %s: n0=%s n1=%s p=%s",
                        row["experiment"], row["n0"], row["n1"], row["p"])
    contaminated = va.contaminated_units(exp_rows).where(F.col("issue") == "both_groups")
    write_side_table(contaminated, out, "contaminated_users")

    units = feed_experiment_units(spark, data_dir, experiment)
    res = ex.ratio_readout(units, "likes", "views")
    return res.select(
        F.col("n_control").cast("bigint"), F.col("n_treatment").cast("bigint"),
        "ratio_control", "ratio_treatment", "k", "diff", "se", "t", "df", "p",
        "ci_low", "ci_high")


def linearize(spark: SparkSession, data_dir: str, experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Each feed-ranking user's linearized CTR: l = likes - K x views."""
    units = feed_experiment_units(spark, data_dir, experiment)
    lin = ex.linearize(units, "likes", "views")
    return lin.select("user_id", "exp_group", "likes", "views", "k", "l")


def t_test(spark: SparkSession, data_dir: str, experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Welch's and Student's t-tests of views per user, treatment minus control."""
    from prodlens.functions import stats
    units = feed_experiment_units(spark, data_dir, experiment)
    # Both variants come from the same per-arm moments (one row).
    mom = ex.arm_moments(units, "views")
    cols = ["mean_control", "mean_treatment", "diff", "se", "t", "df", "p", "ci_low", "ci_high"]
    parts = []
    for variant, pooled in (("welch", False), ("student", True)):
        r = stats.with_t_test(mom, "n0", "m0", "v0", "n1", "m1", "v1", pooled=pooled)
        r = r.withColumnRenamed("m0", "mean_control").withColumnRenamed("m1", "mean_treatment")
        parts.append(r.select(F.lit(variant).alias("variant"), *cols))
    return parts[0].unionByName(parts[1])


def proportion_test(spark: SparkSession, data_dir: str,
                    experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Share of users with at least one like after enrolment, pooled z-test."""
    units = feed_experiment_units(spark, data_dir, experiment)
    units = units.withColumn("liked", F.col("likes") > 0)
    r = ex.proportion_test(units, "liked")
    return r.select(F.col("n0").alias("n_control"), F.col("x0").alias("x_control"),
                    F.col("n1").alias("n_treatment"), F.col("x1").alias("x_treatment"),
                    F.col("share0").alias("share_control"),
                    F.col("share1").alias("share_treatment"),
                    "lift", "z", "p", "ci_low", "ci_high")


def mann_whitney(spark: SparkSession, data_dir: str, experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Mann-Whitney test of views per user (treatment's U, mid-ranks)."""
    units = feed_experiment_units(spark, data_dir, experiment)
    r = ex.rank_sum_test(units, "views", "exp_group", 0, 1)
    return r.select(F.col("n0").cast("bigint").alias("n_control"),
                    F.col("n1").cast("bigint").alias("n_treatment"),
                    F.col("u").cast("double"), "z", "p")


def bucket_test(spark: SparkSession, data_dir: str, experiment: str = FEED_EXPERIMENT,
                buckets: int = 50) -> DataFrame:
    """Welch's test of CTR over hashed buckets of users in each group."""
    units = feed_experiment_units(spark, data_dir, experiment)
    b = ex.bucketize(units, "likes", "views", buckets)
    r = ex.t_test(b, "ctr")
    return r.select(F.col("n0").alias("buckets_control"), F.col("n1").alias("buckets_treatment"),
                    F.col("m0").alias("mean_control"), F.col("m1").alias("mean_treatment"),
                    "diff", "t", "df", "p")


def detectable_effect(spark: SparkSession, data_dir: str,
                      experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Minimum detectable difference in views per user at 80% power."""
    units = feed_experiment_units(spark, data_dir, experiment)
    r = ex.detectable_effect(units, "views")
    return r.select(F.col("n0").alias("n_control"), F.col("n1").alias("n_treatment"),
                    F.col("m0").alias("mean_control"), "se", "mde", "relative_mde")


def aa_simulation(spark: SparkSession, data_dir: str, experiment: str = "aa_feed",
                  reps: int = 1000) -> DataFrame:
    """A/A check: re-split real A/A users ``reps`` times; Welch's test of CTR each time."""
    assignments = load_table(spark, data_dir, "exp_assignments")
    units = ex.experiment_units(assignments, experiment, require_enrolment=False)
    feed = load_table(spark, data_dir, "feed_actions")
    rows = clean_feed(distinct_rows(feed.join(units.select("user_id"), "user_id", "left_semi")), dedupe=False)
    per_user = (rows.groupBy("user_id")
                .agg(F.count_if(F.col("action") == "like").alias("likes"),
                     F.count_if(F.col("action") == "view").alias("views"))
                .where(F.col("views") > 0)
                .withColumn("ctr", F.col("likes") / F.col("views")))
    r = ex.resplit_aa(per_user, "ctr", reps)
    return r.select("rep", "n0", "n1", F.col("m0").alias("mean0"), F.col("m1").alias("mean1"),
                    "t", "df", "p", (F.col("p") < 0.05).alias("rejected"))


def bootstrap_effect(spark: SparkSession, data_dir: str, experiment: str = FEED_EXPERIMENT,
                     reps: int = 1000, salt: str = "boot") -> DataFrame:
    """Poisson bootstrap over users of the CTR difference (treatment minus control).

    Each user gets a Poisson(1) weight per replicate from a hash of
    '<user_id>:<salt><rep>', so replicates are reproducible and independent
    of partitioning. Returns the observed CTRs and difference, the bootstrap
    mean and standard error, and the 95% percentile interval.
    """
    units = feed_experiment_units(spark, data_dir, experiment)
    return ex.bootstrap_ratio_difference(units, "likes", "views", reps, salt)


def experiment_by_segment(spark: SparkSession, data_dir: str,
                          experiment: str = FEED_EXPERIMENT) -> DataFrame:
    """Feed-ranking readout per country and os with Benjamini-Hochberg p-values."""
    from prodlens.functions import stats
    from prodlens.operators.cleaning import user_dimensions
    units = feed_experiment_units(spark, data_dir, experiment)
    dims = user_dimensions(load_table(spark, data_dir, "app_users")).select(
        "user_id", F.coalesce("country", F.lit("unknown")).alias("country"),
        F.coalesce("os", F.lit("unknown")).alias("os"))
    seg = (units.join(dims, "user_id", "left")
           .selectExpr("user_id", "exp_group", "likes", "views",
                       "stack(2, 'country', country, 'os', os) as (dimension, value)"))
    keys = ["dimension", "value"]
    lin = ex.linearize(seg, "likes", "views", by=keys)
    # Users per group count even where L is undefined (no control views).
    sizes = seg.groupBy(*keys).agg(F.count_if(F.col("exp_group") == 0).alias("n_control"),
                                   F.count_if(F.col("exp_group") == 1).alias("n_treatment"))
    r = ex.t_test(lin, "l", by=keys).join(sizes, keys)
    r = stats.adjust_pvalues(r, "p", "bh", out="p_bh")
    r = r.withColumn("diff", F.when((F.col("n_control") >= 2) & (F.col("n_treatment") >= 2), F.col("diff")))
    return r.select("dimension", "value", "n_control", "n_treatment", "diff", "t", "df", "p", "p_bh")


def unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean experiment user: activity after enrolment, zeros if none.

    The units' feed, chat and order rows are unioned into one narrow activity
    stream and aggregated once per (experiment, user).
    """
    from prodlens.operators.cleaning import clean_orders
    units = ex.experiment_units(load_table(spark, data_dir, "exp_assignments"))
    feed = ex.rows_after_enrolment(units, load_table(spark, data_dir, "feed_actions")).withColumn("action", norm("action")).select(
        "experiment", "user_id", (F.col("action") == "view").cast("int").alias("v"),
        (F.col("action") == "like").cast("int").alias("lk"), F.lit(0).alias("m"),
        F.lit(None).cast("bigint").alias("order_id"), F.lit(0.0).alias("rev"))
    chat = ex.rows_after_enrolment(units, load_table(spark, data_dir, "chat_messages")).select(
        "experiment", "user_id", F.lit(0).alias("v"), F.lit(0).alias("lk"), F.lit(1).alias("m"),
        F.lit(None).cast("bigint").alias("order_id"), F.lit(0.0).alias("rev"))
    orders = ex.rows_after_enrolment(units, clean_orders(load_table(spark, data_dir, "purchases"))).select(
        "experiment", "user_id", F.lit(0).alias("v"), F.lit(0).alias("lk"), F.lit(0).alias("m"),
        "order_id", F.col("revenue").alias("rev"))
    activity = feed.unionByName(chat).unionByName(orders)
    per = activity.groupBy("experiment", "user_id").agg(
        F.sum("v").alias("views"), F.sum("lk").alias("likes"), F.sum("m").alias("messages_sent"),
        F.count("order_id").alias("orders"), F.sum("rev").alias("revenue"))
    out = units.join(per, ["experiment", "user_id"], "left")
    return out.select(
        "experiment", "user_id", "exp_group",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("views", "likes", "messages_sent", "orders")],
        F.coalesce("revenue", F.lit(0.0)).cast("double").alias("revenue"))


def assign_arms(spark: SparkSession, data_dir: str, salt: str = "exp1", arms: int = 2) -> DataFrame:
    """Deterministic salted arm for every user of app_users."""
    users = load_table(spark, data_dir, "app_users")
    return ex.assign_arms(users, "user_id", salt, arms)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: chi-square test of the group sizes against an equal split."""
    r = va.sample_ratio_check(load_table(spark, data_dir, "exp_assignments"))
    return r.select("experiment", "n0", "n1", "chi2", "p", "mismatch")


def contaminated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in both groups of an experiment, or enrolled in several experiments."""
    return va.contaminated_units(load_table(spark, data_dir, "exp_assignments"))


def enrolment_audit(spark: SparkSession, data_dir: str,
                    follow_days: int = 7, data_end: str = "2026-04-01") -> DataFrame:
    """Per experiment and group: enrolment problems (outside window, missing, inactive)."""
    assignments = load_table(spark, data_dir, "exp_assignments")
    feed = load_table(spark, data_dir, "feed_actions")
    plans = load_table(spark, data_dir, "experiment_plans")
    return va.enrolment_audit(assignments, feed, plans, follow_days, data_end)


def segment_balance(spark: SparkSession, data_dir: str,
                    dims: tuple[str, ...] = ("os", "source", "country", "gender")) -> DataFrame:
    """Per experiment and attribute: chi-square independence of group and value."""
    from prodlens.operators.cleaning import user_dimensions
    units = ex.experiment_units(load_table(spark, data_dir, "exp_assignments"),
                                require_enrolment=False)
    attrs = user_dimensions(load_table(spark, data_dir, "app_users"))
    r = va.segment_balance(units, attrs, list(dims))
    return r.select("experiment", "dimension", "chi2", "df", "p")


STORE_EXPERIMENT = "store_checkout"


def store_units(spark: SparkSession, data_dir: str,
                experiment: str = STORE_EXPERIMENT) -> DataFrame:
    """Clean store-experiment users with orders and revenue after enrolment."""
    from prodlens.operators.cleaning import clean_orders
    units = ex.experiment_units(load_table(spark, data_dir, "exp_assignments"), experiment)
    orders = clean_orders(load_table(spark, data_dir, "purchases"))
    per = (orders.join(units.select("user_id", "enrolled_at"), "user_id")
           .where(F.col("ts") >= F.col("enrolled_at"))
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                   F.sum("revenue").alias("revenue")))
    return (units.join(per, "user_id", "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
            .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)).cast("double")))


def _outliers(units: DataFrame, q: float) -> DataFrame:
    """Users above the pooled ``q`` quantile of orders or of revenue (one rank pass)."""
    from prodlens.functions.ranks import exact_quantiles
    long = units.selectExpr("stack(2, 'orders', CAST(orders AS DOUBLE), 'revenue', revenue) as (metric, v)")
    cuts = exact_quantiles(long, "v", {"cut": q}, ["metric"]).groupBy().pivot(
        "metric", ["orders", "revenue"]).agg(F.first("cut"))
    cuts = cuts.select(F.col("orders").alias("cut_orders"), F.col("revenue").alias("cut_revenue"))
    flagged = units.crossJoin(F.broadcast(cuts)).withColumn(
        "reason",
        F.when((F.col("orders") > F.col("cut_orders")) & (F.col("revenue") > F.col("cut_revenue")),
               F.lit("both"))
        .when(F.col("orders") > F.col("cut_orders"), F.lit("orders"))
        .when(F.col("revenue") > F.col("cut_revenue"), F.lit("revenue")))
    return flagged.where(F.col("reason").isNotNull())


def trim_outliers(spark: SparkSession, data_dir: str, q: float = 0.99,
                  experiment: str = STORE_EXPERIMENT) -> DataFrame:
    """Store-experiment users above the pooled ``q`` quantile of orders or revenue."""
    units = store_units(spark, data_dir, experiment)
    return _outliers(units, q).select("user_id", "exp_group", "orders", "revenue", "reason")


def cumulative_metrics(spark: SparkSession, data_dir: str,
                       experiment: str = STORE_EXPERIMENT) -> DataFrame:
    """Daily cumulative store results per checkout group.

    Joins, first orders, orders and revenue become one stream of daily
    increments aggregated per (day, group); the increments are laid on a
    dense calendar of the experiment's days and accumulated with a running
    sum per group. The calendar is as long as the experiment, not the data.
    """
    from pyspark.sql import Window
    from prodlens.functions.text import safe_div
    from prodlens.operators.cleaning import clean_orders
    units = ex.experiment_units(load_table(spark, data_dir, "exp_assignments"), experiment)
    orders = clean_orders(load_table(spark, data_dir, "purchases"))
    counted = (orders.join(units.select("user_id", "exp_group", "enrolled_at"), "user_id")
               .where(F.col("ts") >= F.col("enrolled_at"))
               .withColumn("day", F.to_date("ts")))
    zero, zero_d = F.lit(0), F.lit(0.0)
    joins = units.select(F.to_date("enrolled_at").alias("day"), "exp_group", F.lit(1).alias("u"),
                         zero.alias("b"), zero.alias("o"), zero_d.alias("r"))
    firsts = (counted.groupBy("user_id", "exp_group").agg(F.min("day").alias("day"))
              .select("day", "exp_group", zero.alias("u"), F.lit(1).alias("b"), zero.alias("o"),
                      zero_d.alias("r")))
    sales = counted.select("day", "exp_group", zero.alias("u"), zero.alias("b"), F.lit(1).alias("o"),
                           F.col("revenue").alias("r"))
    daily = (joins.unionByName(firsts).unionByName(sales).groupBy("day", "exp_group")
             .agg(F.sum("u").alias("d_users"), F.sum("b").alias("d_buyers"),
                  F.sum("o").alias("d_orders"), F.sum("r").alias("d_revenue")))
    span = daily.agg(F.min(F.when(F.col("d_users") > 0, F.col("day"))).alias("lo"),
                     F.max(F.when(F.col("d_orders") > 0, F.col("day"))).alias("hi"),
                     F.array_sort(F.collect_set(F.when(F.col("d_users") > 0, F.col("exp_group"))))
                     .alias("groups"))
    grid = (span.select(F.explode(F.sequence("lo", "hi")).alias("day"), "groups")
            .select("day", F.explode("groups").alias("exp_group")))
    g = grid.join(daily, ["day", "exp_group"], "left")
    w = Window.partitionBy("exp_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    g = g.select(
        "day", "exp_group",
        F.sum(F.coalesce("d_users", F.lit(0))).over(w).cast("bigint").alias("users"),
        F.sum(F.coalesce("d_buyers", F.lit(0))).over(w).cast("bigint").alias("buyers"),
        F.sum(F.coalesce("d_orders", F.lit(0))).over(w).cast("bigint").alias("orders"),
        F.sum(F.coalesce("d_revenue", F.lit(0.0))).over(w).cast("double").alias("revenue"))
    g = (g.withColumn("conversion", safe_div("buyers", "users"))
         .withColumn("order_value", safe_div("revenue", "orders")))
    ctrl = F.max(F.when(F.col("exp_group") == 0, F.col("order_value"))).over(Window.partitionBy("day"))
    out = g.withColumn("rel_order_value",
                       F.when(F.col("exp_group") == 1, safe_div("order_value", ctrl) - 1))
    return out.select("day", "exp_group", "users", "buyers", "orders", "revenue",
                      "conversion", "order_value", "rel_order_value")


def store_experiment_readout(spark: SparkSession, data_dir: str, q: float = 0.99,
                             experiment: str = STORE_EXPERIMENT,
                             out_dir: str | None = None) -> DataFrame:
    """New checkout readout on raw data and with outlying users removed.

    Conversion is tested with a pooled z-test; revenue per user and order
    value with Mann-Whitney. Side outputs: daily cumulative metrics and the
    removed outlying users.
    """
    out = resolve_out_dir(spark, out_dir, "store_experiment_readout")
    write_side_table(cumulative_metrics(spark, data_dir, experiment), out, "cumulative_metrics")
    # The per-user table feeds the cut-offs, both data sets and every test:
    # materialise it once in the shared checkpoint folder.
    shared_dir(spark)
    units = store_units(spark, data_dir, experiment).checkpoint(eager=True)
    removed = write_side_table(
        _outliers(units, q).select("user_id", "exp_group", "orders", "revenue", "reason"),
        out, "removed_users")
    outl = spark.read.parquet(removed).select("user_id")
    flagged = units.join(outl.withColumn("__out", F.lit(True)), "user_id", "left")
    both = (flagged.withColumn("data", F.lit("raw")).unionByName(
        flagged.where(F.col("__out").isNull()).withColumn("data", F.lit("trimmed"))))
    both = (both.withColumn("converted", F.col("orders") > 0)
            .withColumn("order_value", F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders"))))
    conv = ex.proportion_test(both, "converted", by=["data"]).select(
        "data", F.lit("conversion").alias("metric"),
        F.col("share0").alias("value_control"), F.col("share1").alias("value_treatment"),
        F.col("z").alias("statistic"), "p")
    long = both.selectExpr("data", "exp_group",
                           "stack(2, 'revenue_per_user', revenue, 'order_value', order_value) as (metric, v)")
    keys = ["data", "metric"]
    means = long.groupBy(*keys).agg(
        F.avg(F.when(F.col("exp_group") == 0, F.col("v"))).alias("value_control"),
        F.avg(F.when(F.col("exp_group") == 1, F.col("v"))).alias("value_treatment"))
    mw = ex.rank_sum_test(long, "v", "exp_group", 0, 1, by=keys).select(
        *keys, F.col("z").alias("statistic"), "p")
    res = conv.unionByName(means.join(mw, keys, "left").select(
        *keys, "value_control", "value_treatment", "statistic", "p"))
    from prodlens.functions.text import safe_div
    return res.select("data", "metric", "value_control", "value_treatment",
                      (safe_div("value_treatment", "value_control") - 1).alias("lift"),
                      "statistic", "p")


PAY_EXPERIMENT = "pay_funnel"
APP_FUNNEL = ["main_screen", "catalog_screen", "cart_screen", "payment_success"]


def payment_funnel_experiment(spark: SparkSession, data_dir: str,
                              experiment: str = PAY_EXPERIMENT,
                              out_dir: str | None = None) -> DataFrame:
    """Did the new payment flow raise conversion at each funnel step?

    Validates the split (sample ratio, users in both groups, segment
    balance; written under ``out_dir``), then compares the share of units
    reaching each ordered step with pooled z-tests and Holm-adjusted p-values.
    """
    from prodlens.operators.cleaning import user_dimensions
    from prodlens.operators.funnels import compare_funnels
    assignments = load_table(spark, data_dir, "exp_assignments")
    exp_rows = assignments.where(F.lower(F.trim("experiment")) == experiment)
    out = resolve_out_dir(spark, out_dir, "payment_funnel_experiment")
    write_side_table(va.sample_ratio_check(exp_rows), out, "sample_ratio")
    write_side_table(va.contaminated_units(exp_rows).where(F.col("issue") == "both_groups"),
                     out, "both_groups")
    bal_units = ex.experiment_units(exp_rows, require_enrolment=False)
    attrs = user_dimensions(load_table(spark, data_dir, "app_users"))
    write_side_table(va.segment_balance(bal_units, attrs, ["os", "source", "country", "gender"]),
                     out, "segment_balance")

    units = ex.experiment_units(exp_rows, experiment)
    events = load_table(spark, data_dir, "app_events").where(F.col("user_id").isNotNull())
    res = compare_funnels(units, events, APP_FUNNEL, adjust="holm")
    return res.withColumnRenamed("p_adjusted", "p_holm")


def experiment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validity row per experiment: sizes, sample ratio and unclean users.

    Combines the sample-ratio test with counts of users in both groups, users
    also enrolled in another experiment, users without an enrolment time and
    the clean units left for readouts, so a team can see at a glance which
    experiments can be read.
    """
    assignments = load_table(spark, data_dir, "exp_assignments")
    srm = va.sample_ratio_check(assignments)
    issues = va.contaminated_units(assignments).groupBy("experiment").agg(
        F.countDistinct(F.when(F.col("issue") == "both_groups", F.col("user_id"))).alias("both_groups"),
        F.countDistinct(F.when(F.col("issue") == "overlap", F.col("user_id"))).alias("overlapping"))
    summary = ex.assignment_summary(assignments).groupBy("experiment").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("enrolled_at").isNull()).alias("no_enrolment"),
        F.count_if((F.col("g_min") == F.col("g_max")) & F.col("enrolled_at").isNotNull())
        .alias("clean_units"))
    out = summary.join(srm, "experiment", "left").join(issues, "experiment", "left")
    return out.select("experiment", "users", "n0", "n1", "chi2", F.col("p").alias("srm_p"), "mismatch",
                      F.coalesce("both_groups", F.lit(0)).alias("both_groups"),
                      F.coalesce("overlapping", F.lit(0)).alias("overlapping"),
                      "no_enrolment", "clean_units")


#: Users in both groups together for which planned experiments are sized.
SAMPLE_SIZES = (1_000, 2_000, 5_000, 10_000, 20_000, 50_000, 100_000, 200_000, 500_000, 1_000_000)


def experiment_power_curve(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01",
                           sizes: tuple[int, ...] = SAMPLE_SIZES) -> DataFrame:
    """For each planned experiment: detectable effect per sample size, and users its target needs."""
    return ex.power_curve(load_table(spark, data_dir, "experiment_plans"), load_table(spark, data_dir, "feed_actions"),
                          load_table(spark, data_dir, "chat_messages"), as_of, sizes)


def experiment_monitor(spark: SparkSession, data_dir: str, end: str = "2026-03-31", aa_experiment: str = "aa_feed",
                       splits: int = 200, out_dir: str | None = None) -> DataFrame:
    """May a running experiment be stopped? Daily p-values that stay valid however often one looks.

    Also splits the users of ``aa_experiment`` at random again and again, and writes how often
    such a test without any difference ever gives an alarm to ``false_alarms`` under ``out_dir``.
    """
    out = resolve_out_dir(spark, out_dir, "experiment_monitor")
    units = spark.read.parquet(write_side_table(monitoring.likes_after_enrolment(
        load_table(spark, data_dir, "exp_assignments"), load_table(spark, data_dir, "feed_actions")), out, "units"))
    write_side_table(monitoring.false_alarms(units.where(F.col("experiment") == aa_experiment), end, splits), out, "false_alarms")
    return monitoring.running_pvalues(units, end)


def experiment_scorecard(spark: SparkSession, data_dir: str, first: str = "2026-02-08", last: str = "2026-03-18") -> DataFrame:
    """What each experiment changed per user, tested plainly and adjusted for the week before enrolment."""
    return monitoring.scorecard(*[load_table(spark, data_dir, t) for t in ("exp_assignments", "feed_actions", "chat_messages", "purchases")],
                                first, last)
