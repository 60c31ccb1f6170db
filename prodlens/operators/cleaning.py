"""Normalisation, de-duplication and profiling of the raw app tables.

All steps are projections, filters and aggregations that Catalyst pushes
into the scan where it can. De-duplication of exact repeats is a
``distinct`` on the whole row: it hashes every column, so no single user,
post or key can pile its rows into one task, and partial aggregation drops
most repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions.text import norm


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once, with the rows dealt out by all their columns.

    After a join, a plain ``distinct`` would keep the join's partitions, and with
    them all rows of a hot user in one task.
    """
    return df.repartition(*[F.col(c) for c in df.columns]).distinct()


def clean_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Feed rows with exact repeats once and ``action`` trimmed and lower-cased."""
    out = feed.distinct() if dedupe else feed
    return out.withColumn("action", norm("action"))


def clean_chat(chat: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messenger rows with exact repeats once."""
    return chat.distinct() if dedupe else chat


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Experiment names trimmed and lower-cased, exact repeats once."""
    return assignments.distinct().withColumn("experiment", norm("experiment"))


def clean_orders(purchases: DataFrame) -> DataFrame:
    """One row per order_id (repeats are copies); NULL revenue counts 0."""
    return (purchases.groupBy("order_id")
            .agg(F.first("user_id", ignorenulls=True).alias("user_id"),
                 F.first("ts", ignorenulls=True).alias("ts"),
                 F.coalesce(F.first("revenue", ignorenulls=True), F.lit(0.0)).alias("revenue")))


def latest_profiles(users: DataFrame) -> DataFrame:
    """Each user's current profile: the row with the greatest ``updated_at``.

    Rows equal in (user_id, updated_at) are copies, so ``max_by`` over the
    user's rows picks one deterministically enough; it aggregates partially,
    so a user with many history rows never needs a window over one task.
    registered_at is the user's earliest registration.
    """
    cols = ["updated_at", "source", "country", "city", "os", "age", "gender"]
    agg = (users.groupBy("user_id")
           .agg(F.max_by(F.struct(*cols), "updated_at").alias("p"),
                F.min("registered_at").alias("registered_at")))
    return agg.select("user_id", "registered_at", *[F.col("p." + c).alias(c) for c in cols])


def user_dimensions(users: DataFrame) -> DataFrame:
    """Current os, source, country, age and gender with the usual cleaning.

    os and source trimmed and lower-cased; ages outside 10 to 100 are NULL.
    """
    prof = latest_profiles(users)
    return prof.select(
        "user_id",
        norm("os").alias("os"),
        norm("source").alias("source"),
        "country",
        F.when(F.col("age").between(10, 100), F.col("age")).alias("age"),
        "gender",
    )


def age_group(age_col) -> F.Column:
    """Age bands '0-17' ... '45+'; NULL or ages outside 10 to 100 give 'unknown'."""
    a = F.col(age_col) if isinstance(age_col, str) else age_col
    return (F.when(a.isNull() | (a < 10) | (a > 100), F.lit("unknown"))
            .when(a < 18, F.lit("0-17"))
            .when(a < 25, F.lit("18-24"))
            .when(a < 35, F.lit("25-34"))
            .when(a < 45, F.lit("35-44"))
            .otherwise(F.lit("45+")))


def deduplicate(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """First row per key under a total order (``order`` are sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def profile_quality(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, null share and distinct non-null values.

    One extra row with column '*' counts distinct whole rows. Values are
    unpivoted to (column, text) pairs in a single scan, so every column's
    distinct count comes from one shuffle of partially de-duplicated pairs.
    """
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', nn{i}" for i, c in enumerate(cols))
    per_col = (totals.selectExpr("rows", f"stack({len(cols)}, {stack}) as (column, nn)")
               .select("column", "rows", (F.col("rows") - F.col("nn")).alias("nulls")))
    star = totals.select(F.lit("*").alias("column"), "rows",
                         F.lit(0).cast("bigint").alias("nulls"))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("kv.column", "kv.value")
    distinct_vals = (pairs.where(F.col("value").isNotNull()).distinct()
                     .groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values")))
    whole = df.distinct().agg(F.count(F.lit(1)).alias("distinct_values")) \
        .withColumn("column", F.lit("*"))
    out = per_col.unionByName(star).join(
        distinct_vals.unionByName(whole), "column", "left")
    return out.select(
        "column", "rows", "nulls",
        F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("rows")),
                   F.lit(0.0)).alias("null_share"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def snake_case(name: str) -> str:
    """'User Score' / 'userScore' / ' NA_Sales ' -> 'user_score' / 'user_score' / 'na_sales'."""
    import re
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s)
    return s.strip("_").lower()


def clean_columns(df: DataFrame, types: dict[str, str] | None = None,
                  null_tokens: tuple[str, ...] = ("", "tbd", "n/a", "na", "null", "none")) -> DataFrame:
    """Snake-case column names, trim text, turn placeholder tokens into NULL, cast safely.

    ``types`` maps cleaned column names to Spark SQL types; values that do
    not parse become NULL (``try_cast``) instead of failing the job. Token
    matching ignores case and surrounding spaces.
    """
    types = types or {}
    tokens = [t.lower() for t in null_tokens]
    cols = []
    for field in df.schema.fields:
        name = snake_case(field.name)
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "string":
            t = F.trim(c)
            c = F.when(F.lower(t).isin(*tokens), F.lit(None)).otherwise(t)
        if name in types:
            c = c.try_cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def extract_pattern(df: DataFrame, col: str, patterns: dict[str, tuple[str, int]]) -> DataFrame:
    """Named fields from text by regular expression; NULL when there is no match.

    ``patterns`` maps an output column to (Java regex, group index).
    """
    out = df
    for name, (pattern, group) in patterns.items():
        v = F.regexp_extract(F.col(col), pattern, group)
        matched = F.col(col).rlike(pattern)
        out = out.withColumn(name, F.when(matched & (v != ""), v))
    return out
