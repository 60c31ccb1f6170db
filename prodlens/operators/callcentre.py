"""Call-centre operator effectiveness: KPIs, cut-offs, flags and group tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions import stats
from prodlens.functions.ranks import exact_quantiles
from prodlens.functions.text import safe_div

# KPI name, direction ('high' = high is bad) and the percentile used as cut-off.
KPI_RULES = [("missed_share", "high", 0.75), ("avg_wait", "high", 0.75),
             ("outbound_per_day", "low", 0.25)]


def operator_kpis(calls: DataFrame) -> DataFrame:
    """Per operator: calls, missed share of inbound, mean wait, outbound per active day.

    Exact repeated rows count once; rows without operator are ignored.
    """
    c = calls.distinct().where(F.col("operator_id").isNotNull())
    inbound = F.col("direction") == "in"
    answered_in = inbound & ~F.col("is_missed_call")
    wait = F.col("total_call_duration") - F.col("call_duration")
    agg = c.groupBy("operator_id").agg(
        F.min("centre_id").alias("centre_id"),
        F.sum("calls_count").alias("calls"),
        F.sum(F.when(inbound, F.col("calls_count")).otherwise(0)).alias("inbound"),
        F.sum(F.when(inbound & F.col("is_missed_call"), F.col("calls_count")).otherwise(0)).alias("missed"),
        F.sum(F.when(answered_in, wait)).alias("wait_sum"),
        F.sum(F.when(answered_in, F.col("calls_count"))).alias("answered"),
        F.sum(F.when(F.col("direction") == "out", F.col("calls_count")).otherwise(0)).alias("outbound"),
        F.countDistinct("call_date").alias("active_days"))
    return agg.select(
        "operator_id", "centre_id", F.col("calls").cast("bigint"), F.col("inbound").cast("bigint"),
        safe_div("missed", "inbound").alias("missed_share"),
        safe_div("wait_sum", "answered").alias("avg_wait"),
        safe_div("outbound", "active_days").alias("outbound_per_day"),
        F.col("active_days").cast("bigint"))


def kpi_thresholds(kpis: DataFrame, rules=KPI_RULES) -> DataFrame:
    """One cut-off per KPI: the rule's percentile over operators with a value.

    The KPIs are stacked into one long column so that all cut-offs come from
    a single distributed rank pass.
    """
    stack = ", ".join(f"'{k}', CAST({k} AS DOUBLE)" for k, _, _ in rules)
    long = kpis.selectExpr(f"stack({len(rules)}, {stack}) as (kpi, value)")
    levels = sorted({q for _, _, q in rules})
    names = {q: f"q{i}" for i, q in enumerate(levels)}
    qs = exact_quantiles(long, "value", {names[q]: q for q in levels}, ["kpi"])
    spark = kpis.sparkSession
    rule_df = spark.createDataFrame([(k, d, float(q), names[q]) for k, d, q in rules],
                                    "kpi string, direction string, percentile double, __col string")
    picked = F.lit(None).cast("double")
    for q, name in names.items():
        picked = F.when(F.col("__col") == name, F.col(name)).otherwise(picked)
    return (F.broadcast(rule_df).join(qs, "kpi", "left")
            .select("kpi", "direction", "percentile", picked.alias("cutoff"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("operators")))


def flag_operators(kpis: DataFrame, thresholds: DataFrame, min_breaches: int = 2,
                   rules=KPI_RULES) -> DataFrame:
    """Strict breaches per KPI and the ineffective flag (breaches >= min_breaches)."""
    cut = thresholds.groupBy().pivot("kpi", [r[0] for r in rules]).agg(F.first("cutoff"))
    cut = cut.select(*[F.col(r[0]).alias("__cut_" + r[0]) for r in rules])
    j = kpis.crossJoin(F.broadcast(cut))
    breaches = F.lit(0)
    for kpi, direction, _ in rules:
        if direction == "high":
            b = F.col(kpi) > F.col("__cut_" + kpi)
        else:
            b = F.col(kpi) < F.col("__cut_" + kpi)
        breaches = breaches + F.coalesce(b.cast("int"), F.lit(0))
    j = j.withColumn("breaches", breaches.cast("int"))
    j = j.withColumn("ineffective", F.col("breaches") >= min_breaches)
    return j.drop(*["__cut_" + r[0] for r in rules])


def compare_groups(kpis: DataFrame, group: str, metrics: list[str],
                   pairs: list[tuple[str, str]]) -> DataFrame:
    """Mann-Whitney tests of each metric between group pairs, Holm-adjusted.

    Each row is copied once per pair that contains its group (a fixed small
    number), so every pair's pooled ranks come from one distributed rank pass.
    """
    from prodlens.operators.experiments import rank_sum_test
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    long = (kpis.selectExpr(f"CAST({group} AS STRING) AS grp",
                            f"stack({len(metrics)}, {stack}) as (kpi, value)")
            .where(F.col("value").isNotNull()))
    spark = kpis.sparkSession
    pair_rows = [(a, b, a, 0) for a, b in pairs] + [(a, b, b, 1) for a, b in pairs]
    pair_df = spark.createDataFrame(pair_rows, "plan_a string, plan_b string, grp string, side int")
    j = long.join(F.broadcast(pair_df), "grp")
    keys = ["kpi", "plan_a", "plan_b"]
    mw = rank_sum_test(j, "value", "side", 0, 1, by=keys)
    med = exact_quantiles(j, "value", {"median": 0.5}, keys + ["side"])
    meds = med.groupBy(*keys).agg(
        F.first(F.when(F.col("side") == 0, F.col("median")), ignorenulls=True).alias("median_a"),
        F.first(F.when(F.col("side") == 1, F.col("median")), ignorenulls=True).alias("median_b"))
    out = mw.join(meds, keys, "left")
    out = stats.adjust_pvalues(out, "p", "holm", out="p_holm")
    return out.select(*keys, F.col("n0").cast("bigint").alias("n_a"),
                      F.col("n1").cast("bigint").alias("n_b"), "median_a", "median_b",
                      F.col("u").cast("double"), "z", "p", "p_holm")
