"""Format pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversations(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row a conversation: its turns in order, as an array of (role, text)."""
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    return turns.where(F.col(key).isNotNull() & F.col("role").isNotNull() & F.col("text").isNotNull()).groupBy(key).agg(
        F.transform(F.sort_array(F.collect_set(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(name))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns both conversations start with."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.transform(F.slice(F.arrays_zip(a.alias("a"), b.alias("b")), 1, shorter), lambda t: t["a"].eqNullSafe(t["b"]))
    broken = F.array_position(same, F.lit(False))
    return F.when(broken == 0, shorter).otherwise(broken - 1).cast("int")


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"))


def body(turn: Column) -> Column:
    return F.concat(turn.text, F.lit("<|end|>\n"))


def completion(turns: Column, shared: Column, learn: str) -> Column:
    """The turns after the shared ones in pieces; only what role ``learn`` says is to be learned."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(header(t).alias("text"), F.lit(False).alias("learn")), F.struct(body(t).alias("text"), (t.role == learn).alias("learn")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, *, key: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """One row for each pair: the prompt, and both completions with their training mask.

    Both tables have a row per turn (``key``, ``turn``, ``role``, ``text``) and are paired
    by ``key``. The longest run of turns that both start with is rendered once, as
    ``prompt``. ``chosen`` and ``rejected`` hold the rest as pieces of text, in order, each
    marked with whether it is to be learned. Turns without role or text are left out and
    repeated ones count once; keys on one side only make no pair. Where one conversation
    continues the other, the shorter has an empty completion. Equal conversations prefer
    nothing and make no pair.
    """
    pairs = conversations(chosen, key, "a").join(conversations(rejected, key, "b"), key)
    pairs = pairs.where(F.col("a") != F.col("b")).withColumn("shared_turns", common_turns(F.col("a"), F.col("b")))
    shared = F.col("shared_turns")
    return pairs.select(
        key, "shared_turns",
        F.array_join(F.transform(F.slice("a", 1, shared), lambda t: F.concat(header(t), body(t))), "").alias("prompt"),
        completion(F.col("a"), shared, learn).alias("chosen"), completion(F.col("b"), shared, learn).alias("rejected"))
