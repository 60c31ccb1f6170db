"""Exact nearest vectors by inner product, found through a vector-approximation file.

Every vector is also kept as one byte per component, the number of the cell that the
component lies in. A scan of these approximations bounds each score from both sides
and leaves few candidates. Their exact vectors are then read, best bound first, until
no unread candidate can reach the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.session import materialize

#: Larger components, after scaling, count as this: a score that one makes has no room in 64 bits.
LARGEST = 10 ** 17
#: Cells of each component.
CELLS = 64
#: Vectors and queries that meet in one task.
SLAB, BLOCK = 1 << 14, 1 << 13
#: Scores held at once.
TILE = 1 << 21


def scaled(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that takes no part."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    bound = lambda x: F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(bound(x.cast("double") * scale)).cast("long")))


def component_ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of every component over all vectors; absent ones count as 0."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = {}, {}
        for batch in batches:
            x = matrix(batch.column(0))
            for d, (a, b) in enumerate(zip(x.min(0), x.max(0)) if len(x) else ()):
                low[d], high[d] = min(low.get(d, 0), int(a)), max(high.get(d, 0), int(b))
        yield pa.RecordBatch.from_arrays([pa.array([*v], pa.int64()) for v in (low, low.values(), high.values())], ["d", "low", "high"])

    rows = vectors.select("vector").mapInArrow(extremes, "d long, low long, high long").groupBy("d").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("d").collect()  # one row a component
    return np.array([r.low for r in rows], np.int64), np.array([r.high for r in rows], np.int64)


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists as the rows of a matrix, filled up with zeros."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(column.flatten())
    return out


def approximate(vectors: DataFrame, low: np.ndarray, width: np.ndarray) -> DataFrame:
    """``key`` and ``cells``, the approximation of ``vector`` as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((matrix(batch.column(1), len(low)) - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in cells], pa.binary())], ["key", "cells"])

    return vectors.select("key", "vector").mapInArrow(encode, "key long, cells binary")


def candidates(vectors: DataFrame, queries: DataFrame, wanted: int, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """Pairs (query, key) that may be among the ``wanted`` best, with bounds of their scores.

    Vectors and queries meet in a grid of slabs and blocks, each small enough for one task.
    """
    width = np.maximum(-(-(high - low + 1) // CELLS), 1)
    slabs, blocks = -(-vectors.count() // SLAB), -(-queries.count() // BLOCK)
    left = approximate(vectors, low, width).select(
        "*", F.pmod(F.xxhash64("key"), F.lit(max(slabs, 1))).cast("int").alias("slab"), F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))
    right = queries.select("query", "vector", F.explode(F.sequence(F.lit(0), F.lit(max(slabs, 1) - 1))).alias("slab"),
                           F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1))).cast("int").alias("block"))

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "low": pa.array([], pa.float64()), "high": pa.array([], pa.float64())})]
        keys, names = np.asarray(left["key"]), np.asarray(right["query"])
        if len(keys) and len(names):
            cells = np.frombuffer(b"".join(left["cells"].to_pylist()), np.uint8).reshape(len(keys), -1)
            floor = low + cells * width
            box = np.hstack([floor, np.minimum(floor + width - 1, high)]).astype(float)
            asked = matrix(right["vector"].combine_chunks(), len(low)).astype(float)
            # Sums below 2 ** 52 are exact; the bounds of larger ones leave room for rounding.
            size = np.abs(asked) @ np.maximum(np.abs(low), np.abs(high)).astype(float)
            room = np.where(size < 1 << 52, 0, size * 1e-12)[:, None]
            step = max(1, TILE // len(keys))
            for at in range(0, len(names), step):
                up, down = np.maximum(asked[at:at + step], 0), np.minimum(asked[at:at + step], 0)
                least = np.hstack([up, down]) @ box.T - room[at:at + step]
                most = np.hstack([down, up]) @ box.T + room[at:at + step]
                kth = np.partition(least, -wanted, 1)[:, -wanted] if len(keys) > wanted else np.full(len(least), -np.inf)
                q, k = np.nonzero(most >= kth[:, None])
                out.append(pa.table({"query": names[at + q], "key": keys[k], "low": least[q, k], "high": most[q, k]}))
        return pa.concat_tables(out)

    # Written once, since both the limit of each query and the pairs above it are read from the scan.
    found = materialize(left.groupBy("slab", "block").cogroup(right.groupBy("slab", "block")).applyInArrow(
        scan, "query long, key long, low double, high double"))
    kth = best(found, "low", wanted).groupBy("query").agg(F.min("low").alias("kth"), F.count("*").alias("n"))
    return found.join(kth, "query").where((F.col("high") >= F.col("kth")) | (F.col("n") < wanted)).drop("kth", "n")


def best(rows: DataFrame, score: str, n: int, *then: str) -> DataFrame:
    """The ``n`` rows of each query with the highest score; Spark cuts each task's rows first."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(score), *(then or ("key",))))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, *, key: str = "vec_id", embedding: str = "embedding",
                scale: int = 256) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row where ``is_query`` holds.

    Components become ``floor(scale * x)``; scores are exact. Returns ``query_id``,
    ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key, and a query with
    fewer others gets them all. Rows without key and vectors that are null or hold a null,
    non-finite component take no part; a shorter vector counts as filled up with
    zeros. Scores beyond 64 bits count as the largest number. Equal vectors are searched once and for once, however many rows share them.
    """
    rows = materialize(vectors.select(F.col(f"`{key}`").cast("long").alias("key"), scaled(F.col(f"`{embedding}`"), scale).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where("key is not null and vector is not null"))
    # Of equal vectors, only the first k + 1 can be among the results of any query.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    shared = materialize(rows.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("key")).alias("keys")).withColumn("key", F.get("keys", F.lit(0))))
    asked = materialize(rows.where("asks").groupBy("vector").agg(F.min("key").alias("query")))
    low, high = component_ranges(shared)
    open_pairs = materialize(candidates(shared, asked, k + 1, low, high))
    # Decimals are exact for any size but slow, so they are kept for vectors that need them.
    wide = sum(max(abs(a), abs(b)) ** 2 for a, b in zip(low.tolist(), high.tolist())) >= 1 << 63
    factor, total = ("decimal(18,0)", "decimal(38,0)") if wide else ("long", "long")

    def read_exact(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("vector", "other", lambda a, b: F.coalesce(a.cast(factor) * b.cast(factor), F.lit(0)).cast(total)),
                              F.lit(0).cast(total), lambda done, x: (done + x).cast(total))
        return pairs.join(shared, "key").join(asked.select("query", F.col("vector").alias("other")), "query").select(
            "query", "key", "keys", product.alias("score"))

    ahead = best(open_pairs, "high", k + 1)
    sure = materialize(read_exact(ahead))
    kth = sure.groupBy("query").agg(F.min("score").alias("kth"))
    rest = open_pairs.join(ahead.select("query", "key"), ["query", "key"], "left_anti").join(kth, "query").where("high >= kth")
    found = sure.unionByName(read_exact(rest.select("query", "key"))).select("query", F.explode("keys").alias("key"), "score")
    results = rows.where("asks").select(F.col("key").alias("query_id"), "vector").join(asked, "vector").join(
        best(found, "score", k + 1).select("query", F.col("key").alias("match"), "score"), "query").where("match <> query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "match"))
    return results.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("match").alias(key), F.least(F.greatest("score", F.lit(-1 << 63)), F.lit((1 << 63) - 1)).cast("long").alias("score"))
