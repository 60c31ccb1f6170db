"""Experiment units, per-unit metrics and the standard readouts.

The unit of analysis is the randomised user. Fact rows (feed, chat, orders)
are joined to the units on user_id and reduced to one row per unit before any
test; tests then reduce units to per-arm moments with partial aggregation, so
nothing fact-sized ever reaches one task or the driver.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.functions.hashing import hash_arm
from prodlens.functions.text import norm, safe_div
from prodlens.operators.cleaning import clean_assignments, distinct_rows


def assignment_summary(assignments: DataFrame) -> DataFrame:
    """Per experiment and user: lowest and highest group and earliest enrolment."""
    return (clean_assignments(assignments)
            .groupBy("experiment", "user_id")
            .agg(F.min("exp_group").alias("g_min"), F.max("exp_group").alias("g_max"),
                 F.min("enrolled_at").alias("enrolled_at")))


def experiment_units(assignments: DataFrame, experiment: str | None = None,
                     require_enrolment: bool = True) -> DataFrame:
    """Clean units: (experiment, user_id, exp_group, enrolled_at).

    Users seen in both groups are dropped; enrolment is the earliest non-null
    enrolled_at, and users without one are dropped when ``require_enrolment``.
    """
    a = assignments
    if experiment is not None:
        a = a.where(F.lower(F.trim("experiment")) == experiment)
    s = assignment_summary(a).where(F.col("g_min") == F.col("g_max"))
    if require_enrolment:
        s = s.where(F.col("enrolled_at").isNotNull())
    return s.select("experiment", "user_id", F.col("g_min").alias("exp_group"), "enrolled_at")


def assign_arms(units: DataFrame, unit: str = "user_id", salt: str = "exp1",
                arms: int = 2) -> DataFrame:
    """Deterministic salted split: h = md5-prefix hash, arm = h mod arms."""
    from prodlens.functions.hashing import unit_hash
    return (units.select(unit).distinct()
            .withColumn("h", unit_hash(unit, salt))
            .withColumn("arm", F.pmod(F.col("h"), F.lit(arms)).cast("int")))


def rows_after_enrolment(units: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct fact rows of every unit at or after its enrolment, with the unit's experiment.

    The raw facts are joined to the units first, so only their rows are
    de-duplicated. Adaptive execution splits a hot user's partition in the join,
    and the rows then spread over all tasks before they are counted per user.
    """
    joined = facts.join(units.select("experiment", "user_id", "enrolled_at"), "user_id")
    return distinct_rows(joined.where(F.col("ts") >= F.col("enrolled_at")).select("experiment", *facts.columns))


def activity_after_enrolment(units: DataFrame, feed: DataFrame) -> DataFrame:
    """Per unit: likes and views from feed rows at or after enrolment, 0 if none."""
    rows = rows_after_enrolment(units, feed).withColumn("action", norm("action"))
    per_user = rows.groupBy("experiment", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"))
    return (units.join(per_user, ["experiment", "user_id"], "left")
            .withColumn("likes", F.coalesce("likes", F.lit(0)).cast("bigint"))
            .withColumn("views", F.coalesce("views", F.lit(0)).cast("bigint")))


def linearize(units: DataFrame, num: str, den: str, group: str = "exp_group",
              control: int = 0, by: list[str] | None = None, out: str = "l") -> DataFrame:
    """L = num - K x den, with K = sum(num) / sum(den) over the control group.

    K is one number per ``by`` segment (one row per segment, joined back).
    """
    by = by or []
    k = (units.where(F.col(group) == control).groupBy(*by)
         .agg(safe_div(F.sum(num), F.sum(den)).alias("k")))
    joined = units.join(k, by, "left") if by else units.crossJoin(F.broadcast(k))
    return joined.withColumn(out, F.col(num) - F.col("k") * F.col(den))


def arm_moments(units: DataFrame, metric: str, group: str = "exp_group",
                control: int = 0, treatment: int = 1, by: list[str] | None = None) -> DataFrame:
    """Per segment: n, mean and sample variance of ``metric`` in each arm."""
    by = by or []
    m = F.col(metric).cast("double")
    aggs = []
    for tag, g in (("0", control), ("1", treatment)):
        v = F.when(F.col(group) == g, m)
        aggs += [F.count(v).alias("n" + tag), F.avg(v).alias("m" + tag),
                 F.var_samp(v).alias("v" + tag)]
    return units.groupBy(*by).agg(*aggs)


def t_test(units: DataFrame, metric: str, group: str = "exp_group", control: int = 0,
           treatment: int = 1, by: list[str] | None = None, pooled: bool = False) -> DataFrame:
    """Welch's (default) or Student's t-test of treatment minus control."""
    mom = arm_moments(units, metric, group, control, treatment, by)
    return stats.with_t_test(mom, "n0", "m0", "v0", "n1", "m1", "v1", pooled=pooled)


def proportion_test(units: DataFrame, flag: str, group: str = "exp_group", control: int = 0,
                    treatment: int = 1, by: list[str] | None = None) -> DataFrame:
    """Pooled two-proportion z-test with lift and an unpooled 95% interval."""
    by = by or []
    f = F.col(flag).cast("boolean")
    agg = units.groupBy(*by).agg(
        F.count_if(F.col(group) == control).alias("n0"),
        F.count_if((F.col(group) == control) & f).alias("x0"),
        F.count_if(F.col(group) == treatment).alias("n1"),
        F.count_if((F.col(group) == treatment) & f).alias("x1"))
    z = stats.pooled_z_columns("n0", "x0", "n1", "x1")
    out = agg.withColumn("share0", z["share0"]).withColumn("share1", z["share1"])
    out = out.withColumn("lift", safe_div("share1", "share0") - 1)
    out = out.withColumn("z", z["z"]).withColumn("p", stats.normal_pvalue("z"))
    se = F.sqrt(F.col("share0") * (1 - F.col("share0")) / F.col("n0")
                + F.col("share1") * (1 - F.col("share1")) / F.col("n1"))
    d = F.col("share1") - F.col("share0")
    return (out.withColumn("ci_low", d - F.lit(stats._dist.Z_975) * se)
            .withColumn("ci_high", d + F.lit(stats._dist.Z_975) * se))


def ratio_readout(units: DataFrame, num: str, den: str, group: str = "exp_group",
                  control: int = 0, treatment: int = 1,
                  by: list[str] | None = None) -> DataFrame:
    """Arm ratios and Welch's test on the linearized metric."""
    by = by or []
    lin = linearize(units, num, den, group, control, by)
    ratios = lin.groupBy(*by).agg(
        F.count_if(F.col(group) == control).alias("n_control"),
        F.count_if(F.col(group) == treatment).alias("n_treatment"),
        safe_div(F.sum(F.when(F.col(group) == control, F.col(num))),
                 F.sum(F.when(F.col(group) == control, F.col(den)))).alias("ratio_control"),
        safe_div(F.sum(F.when(F.col(group) == treatment, F.col(num))),
                 F.sum(F.when(F.col(group) == treatment, F.col(den)))).alias("ratio_treatment"),
        F.first("k").alias("k"),
        *[F.count(F.when(F.col(group) == g, F.col("l"))).alias("n" + t) for t, g in
          (("0", control), ("1", treatment))],
        *[F.avg(F.when(F.col(group) == g, F.col("l"))).alias("m" + t) for t, g in
          (("0", control), ("1", treatment))],
        *[F.var_samp(F.when(F.col(group) == g, F.col("l"))).alias("v" + t) for t, g in
          (("0", control), ("1", treatment))])
    return stats.with_t_test(ratios, "n0", "m0", "v0", "n1", "m1", "v1")


def detectable_effect(units: DataFrame, metric: str, group: str = "exp_group",
                      control: int = 0, treatment: int = 1, power_z: float | None = None,
                      by: list[str] | None = None) -> DataFrame:
    """Minimum detectable effect = (z(1 - alpha/2) + z(power)) x standard error."""
    zp = stats._dist.Z_80 if power_z is None else power_z
    mom = arm_moments(units, metric, group, control, treatment, by)
    se = F.sqrt(F.col("v0") / F.col("n0") + F.col("v1") / F.col("n1"))
    mde = (F.lit(stats._dist.Z_975) + F.lit(zp)) * se
    return (mom.withColumn("se", se).withColumn("mde", mde)
            .withColumn("relative_mde", safe_div(F.col("mde"), F.col("m0"))))


def resplit_aa(units: DataFrame, metric: str, reps: int, salt_prefix: str = "aa",
               unit: str = "user_id") -> DataFrame:
    """A/A simulation: re-split real units ``reps`` times and run Welch each time.

    The repetition is a column: every unit is exploded into ``reps`` rows,
    hashed into an arm per repetition, and reduced to per-(rep, arm) moments
    with partial aggregation, so the reps x units rows never all shuffle.
    """
    m = F.col(metric).cast("double")
    # Spread the (small) unit table over all task slots before it is multiplied
    # by the replicates; adaptive execution would otherwise pack it into one task.
    spread = units.repartition(units.sparkSession.sparkContext.defaultParallelism)
    exploded = (spread.select(unit, m.alias("__m"),
                             F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("rep"))
                .withColumn("arm", hash_arm(F.col(unit),
                                            F.concat(F.lit(salt_prefix), F.col("rep").cast("string")))))
    mom = exploded.groupBy("rep").agg(
        *[F.count(F.when(F.col("arm") == a, F.col("__m"))).alias("n" + str(a)) for a in (0, 1)],
        *[F.avg(F.when(F.col("arm") == a, F.col("__m"))).alias("m" + str(a)) for a in (0, 1)],
        *[F.var_samp(F.when(F.col("arm") == a, F.col("__m"))).alias("v" + str(a)) for a in (0, 1)])
    return stats.with_t_test(mom, "n0", "m0", "v0", "n1", "m1", "v1", interval=False)


def bucketize(units: DataFrame, num: str, den: str, buckets: int = 50,
              salt: str = "bucket", group: str = "exp_group") -> DataFrame:
    """Per group and hashed bucket: summed num, den and their ratio."""
    return (units.withColumn("bucket", hash_arm("user_id", salt, buckets))
            .groupBy(group, "bucket")
            .agg(F.sum(num).alias(num), F.sum(den).alias(den))
            .withColumn("ctr", safe_div(num, den))
            .where(F.col("ctr").isNotNull()))


def rank_sum_test(df: DataFrame, value: str, group: str, control, treatment,
                  by: list[str] | None = None) -> DataFrame:
    """Mann-Whitney U of the treatment with mid-ranks and a normal approximation.

    Ranks come from :func:`prodlens.functions.ranks.value_ranks` (counts per
    distinct value and a two-level prefix sum), so the pooled sample is never
    sorted in one task.
    """
    from prodlens.functions.ranks import value_ranks
    by = by or []
    d = df.where(F.col(group).isin(control, treatment) & F.col(value).isNotNull())
    d = d.withColumn("__is_t", (F.col(group) == treatment).cast("int"))
    counts = d.groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("__is_t").alias("cnt_t"))
    ranked = value_ranks(counts, value, "cnt", by)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("cnt_t") * F.col("mid_rank")).alias("r1"),
        F.sum("cnt_t").alias("n1"),
        (F.sum("cnt") - F.sum("cnt_t")).alias("n0"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("ties"))
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n0 * n1 / 2
    sigma = F.sqrt(n0 * n1 / 12 * ((n + 1) - F.col("ties") / (n * (n - 1))))
    z = (F.col("u") - mu - 0.5 * F.signum(F.col("u") - mu)) / F.when(sigma > 0, sigma)
    return (agg.withColumn("u", u).withColumn("z", F.when((n0 > 0) & (n1 > 0), z))
            .withColumn("p", stats.normal_pvalue("z")))


def bootstrap_ratio_difference(units: DataFrame, num: str, den: str, reps: int = 1000,
                               salt: str = "boot", group: str = "exp_group",
                               unit: str = "user_id") -> DataFrame:
    """Poisson bootstrap over units of the difference of ratios (arm 1 minus arm 0).

    Each unit gets a Poisson(1) weight per replicate from a hash of
    '<unit>:<salt><rep>', so replicates are reproducible and independent
    of partitioning. Returns the observed ratios and difference, the
    bootstrap mean and standard error, and the 95% percentile interval.
    """
    from prodlens.functions.resampling import poisson_from_uniform, uniform_from_hash
    # Replicate -1 carries weight 1 for every user: the observed sample.
    spread = units.repartition(units.sparkSession.sparkContext.defaultParallelism)
    replicated = spread.withColumn("rep", F.explode(F.sequence(F.lit(-1), F.lit(reps - 1))))
    replicated = replicated.withColumn(
        "__u", uniform_from_hash(F.col(unit), F.concat(F.lit(salt), F.col("rep").cast("string"))))
    w = F.when(F.col("rep") < 0, F.lit(1)).otherwise(poisson_from_uniform("__u"))
    boot = (replicated.withColumn("w", w)
            .groupBy("rep").agg(
                *[F.sum(F.when(F.col(group) == g, F.col("w") * F.col(c))).alias(f"{tag}{g}")
                  for g in (0, 1) for c, tag in ((num, "num"), (den, "den"))],
                *[F.sum(F.when(F.col(group) == g, F.col("w"))).alias(f"n{g}") for g in (0, 1)]))
    boot = (boot.withColumn("ctr0", F.col("num0") / F.col("den0"))
            .withColumn("ctr1", F.col("num1") / F.col("den1"))
            .withColumn("d", F.col("ctr1") - F.col("ctr0")))
    # The replicate table has reps + 1 rows whatever the data size, so exact
    # percentiles over it are cheap.
    rep_d = F.when(F.col("rep") >= 0, F.col("d"))
    res = boot.agg(
        F.max(F.when(F.col("rep") < 0, F.col("n0"))).cast("bigint").alias("n_control"),
        F.max(F.when(F.col("rep") < 0, F.col("n1"))).cast("bigint").alias("n_treatment"),
        F.max(F.when(F.col("rep") < 0, F.col("ctr0"))).alias("ctr_control"),
        F.max(F.when(F.col("rep") < 0, F.col("ctr1"))).alias("ctr_treatment"),
        F.avg(rep_d).alias("boot_mean"), F.stddev_samp(rep_d).alias("boot_se"),
        F.percentile(rep_d, [0.025, 0.975]).alias("ci"))
    return res.select("n_control", "n_treatment", "ctr_control", "ctr_treatment",
                      (F.col("ctr_treatment") - F.col("ctr_control")).alias("diff"),
                      F.lit(reps).alias("reps"), "boot_mean", "boot_se",
                      F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high"))


def power_curve(plans: DataFrame, feed: DataFrame, chat: DataFrame, as_of: str,
                sizes: tuple[int, ...], power: float = 0.8) -> DataFrame:
    """The smallest effect each coming experiment can detect at each sample size.

    ``n`` is the users of both groups together. Mean and deviation of the planned metric come
    from the feed's users in a period before ``as_of`` as long as the experiment, zeros
    included. ``users_needed`` is the sample that its target effect takes. Without a share
    between 0 and 1 there is no result, nor where a divisor is 0 or missing.

    Periods all end at ``as_of``, so each row is counted in the shortest one that holds it,
    and users' counts are then added up from shorter to longer periods.
    """
    end = F.to_timestamp_ntz(F.lit(as_of))
    coming = plans.where(F.col("starts_at") >= end).select(
        "plan_id", norm("experiment").alias("experiment"), norm("metric").alias("metric"), "treatment_share", "target_effect",
        (end - (F.col("ends_at") - F.col("starts_at"))).alias("since")).where(F.col("metric").isin("views", "likes", "messages"))
    starts = F.broadcast(coming.agg(F.array_sort(F.collect_set("since")).alias("starts")))  # one row, one entry a plan at most

    def in_period(rows: DataFrame) -> DataFrame:
        held = rows.where(F.col("ts") < end).join(starts, F.col("ts") >= F.col("starts")[0])
        return distinct_rows(held.drop("starts")).join(starts).withColumn("since", F.array_max(F.filter("starts", lambda s: s <= F.col("ts"))))

    action, zero = norm("action"), F.lit(0).cast("long")
    seen = in_period(feed).groupBy("user_id", "since").agg(
        F.count("*").alias("rows"), F.count_if(action == "view").alias("views"), F.count_if(action == "like").alias("likes"), zero.alias("messages"))
    sent = in_period(chat).groupBy("user_id", "since").agg(
        zero.alias("rows"), zero.alias("views"), zero.alias("likes"), F.count("*").alias("messages"))
    longer = F.explode(F.filter("starts", lambda s: s <= F.col("since")))
    users = seen.unionAll(sent).join(starts).withColumn("since", longer).groupBy("since", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "views", "likes", "messages")]).where("rows > 0")
    long = users.select("since", F.explode(F.create_map(*[x for m in ("views", "likes", "messages") for x in (F.lit(m), F.col(m))])).alias("metric", "value"))
    observed = long.groupBy("since", "metric").agg(F.count("*").alias("audience"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    z = round(NormalDist().inv_cdf(1 - stats.ALPHA / 2) + NormalDist().inv_cdf(power), 6)
    share, mean = F.col("treatment_share"), F.when(F.col("mean") != 0, F.col("mean"))
    per_user = F.when((share > 0) & (share < 1), 1 / share + 1 / (1 - share))
    out = coming.join(observed, ["since", "metric"], "left").withColumn("n", F.explode(F.array(*[F.lit(n).cast("long") for n in sizes])))
    out = out.withColumn("mde", z * F.col("sd") * F.sqrt(per_user / F.col("n")))
    effect = mean * F.when(F.col("target_effect") != 0, F.col("target_effect"))
    return out.select("plan_id", "experiment", "metric", "n", F.coalesce("audience", zero).alias("audience"), "mean", "sd", "mde",
                      (F.col("mde") / mean).alias("relative_mde"), (F.pow(z * F.col("sd") / effect, 2) * per_user).alias("users_needed"))
