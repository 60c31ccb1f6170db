"""Allow and block lists for web addresses as cascades of Bloom filters.

A Bloom filter never misses a listed key but lets some others through. A cascade
adds a second filter that holds just those false positives, a third that holds the
listed keys which the second lets through by mistake, and so on until no mistake is
left. Built over every key that occurs in the corpus, it answers exactly for that
corpus, and takes bits in proportion to the list, not to the corpus. The filters are
constants in the plan, so pages are judged in the scan, without a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Filter(NamedTuple):
    """One Bloom filter: ``bits`` are 64-bit words, probed ``probes`` times."""

    bits: list[int]
    probes: int
    seed: int

    def holds(self, key: Column) -> Column:
        """Whether the filter lets the key through."""
        words = F.split(F.lit(",".join(map(str, self.bits))), ",").cast("array<bigint>")
        at = positions(key, 64 * len(self.bits), self.probes, self.seed)
        return F.forall(at, lambda p: F.get(words, (p / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (p % 64).cast("int"))) != 0)


def positions(key: Column, size: int, probes: int, seed: int) -> Column:
    """The bits that stand for a key, as an array."""
    first, step = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(size)), F.pmod(F.xxhash64(F.lit(seed), key), F.lit(size - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(probes - 1)), lambda i: (first + i * (step + 1)) % size)


def build_filter(keys: DataFrame, n: int, chance: float, seed: int) -> Filter:
    """A filter of the ``n`` rows of column ``key`` that lets others through with ``chance``."""
    words = max(1, math.ceil(n * math.log(1 / chance) / math.log(2) ** 2 / 64))
    probes = max(1, round(math.log2(1 / chance)))
    at = keys.select(F.explode(positions(F.col("key"), 64 * words, probes, seed)).alias("p"))
    bits = at.groupBy((F.col("p") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))).alias("bits"))
    found = {r.word: r.bits for r in bits.collect()}  # as many rows as the filter has words
    return Filter([found.get(i, 0) for i in range(words)], probes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that together tell listed keys from all others in ``universe`` (columns ``key``).

    The first filter is tight enough to let about as many others through as there are
    listed keys; each later one halves what is left. An empty list gives no filter.
    """
    listed = listed.where("key is not null").distinct()
    n = listed.count()
    if not n:
        return []
    total = max(universe.count(), 2 * n)
    cascade = [build_filter(listed, n, min(0.5, n / (math.sqrt(2) * total)), 1)]
    # Only keys that the first filter lets through go on: about as many as are listed.
    others = universe.where(cascade[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti")
    mine, theirs = listed, materialize(others)
    while left := theirs.count():
        cascade.append(build_filter(theirs, left, 0.5, len(cascade) + 1))
        mine, theirs = theirs, materialize(mine.where(cascade[-1].holds(F.col("key"))))
    return cascade


def is_listed(key: Column, cascade: list[Filter]) -> Column:
    """Exact membership of a key of the universe: the first filter that stops it decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in range(len(cascade) - 1, -1, -1):
        answer = F.when(cascade[level].holds(key), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", keep: list[str] | None = None,
               default: str = "allow") -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the page's path starts with the rule's. A page that
    no rule fits, null addresses included, gets ``default`` and a null rule. A rule listed
    with both verdicts blocks. Columns of ``pages`` named like a result are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    keep = [F.col(f"`{c}`") for c in (pages.columns if keep is None else keep) if c not in added]
    host, path = split_url(F.col(f"`{url}`"))
    split = pages.select(*keep, host.alias("host"), path.alias("path"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    if not shapes:
        return split.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    # Every key under which a page could be listed, longest first.
    keys = F.array_distinct(F.array_compact(F.array(*(
        F.when(F.length("path") >= s.chars, F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in shapes))))
    keys = F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key"))))).getField("key")
    universe = split.select(F.explode(keys).alias("key"))
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    known = build_cascade(listed.select("key"), universe)
    blocked = build_cascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    rule = F.get(F.filter(keys, lambda k: is_listed(k, known)), F.lit(0))
    return split.withColumn("rule", rule).withColumn("verdict", F.when(F.col("rule").isNull(), default).when(
        is_listed(F.col("rule"), blocked), "block").otherwise("allow"))
