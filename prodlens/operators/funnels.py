"""Funnels: reach per event and strictly ordered step funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions.text import safe_div


def step_times(events: DataFrame, entity: list[str], steps: list[str], step_col: str = "event",
               ts: str = "ts", within_seconds: float | None = None,
               start_col: str | None = None) -> DataFrame:
    """Per entity, the time each ordered step is reached (NULL if never).

    Step 1 is the earliest event of step 1 (at or after ``start_col`` when
    given); step k is the earliest event of step k strictly after step k - 1,
    and no later than step 1 + ``within_seconds`` when given. Each step joins
    its events to the times reached so far and takes a partially aggregated
    ``min``: one more scan per step, and no entity's history is ever sorted in
    one task.
    """
    ev = events.select(*entity, F.col(step_col).alias("__step"), F.col(ts).alias("__ts"),
                       *([F.col(start_col).alias("__start")] if start_col else []))
    first = ev.where(F.col("__step") == steps[0])
    if start_col:
        first = first.where(F.col("__ts") >= F.col("__start"))
    reached = first.groupBy(*entity).agg(F.min("__ts").alias("t1"))
    for k, step in enumerate(steps[1:], start=2):
        prev = F.col(f"t{k - 1}")
        cur = ev.where(F.col("__step") == step).select(*entity, "__ts")
        counts = F.col("__ts") > prev
        if within_seconds is not None:
            counts &= F.col("__ts") <= F.col("t1") + F.make_dt_interval(secs=F.lit(float(within_seconds)))
        joined = reached.join(cur, entity, "left")
        # Spread by time too, so that an entity with very many events is reduced in many tasks first.
        reached = joined.repartition(*joined.columns).groupBy(*entity, *[f"t{i}" for i in range(1, k)]).agg(
            F.min(F.when(counts, F.col("__ts"))).alias(f"t{k}"))
    return reached


def funnel_counts(times: DataFrame, steps: list[str], by: list[str] | None = None) -> DataFrame:
    """Entities reaching each step with conversion from the previous and first step."""
    by = by or []
    aggs = [F.count(F.col(f"t{k}")).alias(f"c{k}") for k in range(1, len(steps) + 1)]
    wide = times.groupBy(*by).agg(*aggs)
    stack = ", ".join(f"{k}, '{s}', c{k}, c{max(k - 1, 1)}, c1"
                      for k, s in enumerate(steps, start=1))
    long = wide.selectExpr(*by, f"stack({len(steps)}, {stack}) as (step_no, step, devices, prev, first)")
    return long.select(
        *by, F.col("step_no").cast("int"), "step", F.col("devices").cast("bigint"),
        F.when(F.col("step_no") == 1, F.lit(1.0)).otherwise(safe_div("devices", "prev"))
        .alias("conv_prev"),
        safe_div("devices", "first").alias("conv_first"))


def event_reach(events: DataFrame, entity: str = "device_id", event: str = "event_name",
                group: str = "exp_id") -> DataFrame:
    """Per event and group (and all groups together): events, entities and share.

    One ``cube`` pass yields the per-event counts and the per-group
    denominators together; NULL group marks the all-groups rows.
    """
    cube = events.cube(event, group).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(entity).alias("devices"),
        F.grouping_id(event, group).alias("gid"))
    res = cube.where(F.col("gid").isin(0, 1))
    den = cube.where(F.col("gid").isin(2, 3)).select(
        F.col(group).alias("__g"), F.col("devices").alias("__den"), (F.col("gid") == 3).alias("__all"))
    joined = res.join(den, (F.col(group).eqNullSafe(F.col("__g"))) & ((F.col("gid") == 1) == F.col("__all")))
    return joined.select(event, group, "events", "devices",
                         safe_div("devices", "__den").alias("share"))


def compare_funnels(units: DataFrame, events: DataFrame, steps: list[str], unit: str = "user_id",
                    group: str = "exp_group", control: int = 0, treatment: int = 1,
                    step_col: str = "event_name", start_col: str = "enrolled_at",
                    adjust: str = "holm") -> DataFrame:
    """Share of all assigned units reaching each ordered step, compared between arms.

    Events count from the unit's ``start_col`` on; per step: units and
    reached per arm, conversions, lift, pooled z-test and p-values adjusted
    over the steps.
    """
    from prodlens.functions import stats
    ev = (events.select(unit, step_col, "ts").join(units.select(unit, start_col), unit)
          .where(F.col("ts") >= F.col(start_col)))
    times = step_times(ev, [unit], steps, step_col=step_col)
    u = units.join(times, unit, "left")
    aggs = []
    for k in range(1, len(steps) + 1):
        for tag, g in (("control", control), ("treatment", treatment)):
            aggs.append(F.count(F.when((F.col(group) == g) & F.col(f"t{k}").isNotNull(),
                                       F.lit(1))).alias(f"r{k}_{tag}"))
    aggs += [F.count_if(F.col(group) == control).alias("units_control"),
             F.count_if(F.col(group) == treatment).alias("units_treatment")]
    wide = u.agg(*aggs)
    stack = ", ".join(f"{k}, '{s}', r{k}_control, r{k}_treatment" for k, s in enumerate(steps, start=1))
    long = wide.selectExpr("units_control", "units_treatment",
                           f"stack({len(steps)}, {stack}) as (step_no, step, reached_control, reached_treatment)")
    z = stats.pooled_z_columns("units_control", "reached_control", "units_treatment", "reached_treatment")
    long = (long.withColumn("conv_control", z["share0"]).withColumn("conv_treatment", z["share1"])
            .withColumn("lift", safe_div("conv_treatment", "conv_control") - 1)
            .withColumn("z", z["z"]).withColumn("p", stats.normal_pvalue("z")))
    long = stats.adjust_pvalues(long, "p", adjust, out="p_adjusted")
    return long.select(F.col("step_no").cast("int"), "step", "units_control", "reached_control",
                       "units_treatment", "reached_treatment", "conv_control", "conv_treatment",
                       "lift", "z", "p", "p_adjusted")

