"""Group near-duplicate texts by weighted and plain MinHash.

Texts are bags of shingles (runs of five words) weighted by TF-IDF. Improved consistent
weighted sampling draws shingles so that two texts draw the same one with a chance equal
to their weighted Jaccard similarity. In a large group of copies the shingles that all
share weigh little and every edit much, so shingles are also drawn with equal weights, and
either similarity is enough. Texts that agree in all draws of a band share a bucket, and
candidates from buckets are verified on their full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.llm.graph import components
from prodlens.llm.words import LETTERS, Words, join_hashes, mix, split_words, text_parts, whole_windows, window_hashes
from prodlens.session import materialize

SHINGLE = 5
SIMILAR = 0.8
#: Texts with similarity 0.8 share at least one of the buckets with a chance of 0.9994.
#: There are so many bands for the weighted and as many for the plain similarity.
BANDS, DRAWS = 14, 4
#: Factors and offsets of the plain draws' hash functions.
FACTORS, OFFSETS = np.random.default_rng(11).integers(0, 1 << 32, (2, BANDS * DRAWS), np.uint32) | np.array([[1], [0]], np.uint32)
#: Characters of a bucket's texts that are compared with another such block at once, and what a text counts at least.
BLOCK, LEAST_LOAD = 1 << 20, 2000
#: Document frequencies are counted by hash in so many counters, in segments.
COUNTERS, SEGMENT = 1 << 20, 1 << 14
#: Bytes of text whose draws are made together; their arrays stay in the processor's cache.
PART = 1 << 18


def gamma_quantiles(n: int) -> np.ndarray:
    """``n`` equally likely values of the gamma distribution with shape 2."""
    x = np.geomspace(1e-4, 40, 200_000)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


GAMMA = gamma_quantiles(1 << 16)
LOG_GAMMA = np.log(GAMMA)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, how often each occurs, and where each text's start.

    A text of fewer than five words is one shingle.
    """
    size = np.diff(words.bounds)
    runs, whole = window_hashes(words.hashes, SHINGLE), whole_windows(words.bounds, SHINGLE)
    short = {int(i): window_hashes(words.hashes[words.bounds[i]:words.bounds[i + 1]], int(size[i])) for i in np.flatnonzero((size > 0) & (size < SHINGLE))}
    found, counts = [], []
    for i, n in enumerate(size.tolist()):
        at = words.bounds[i]
        own = runs[at:at + n - SHINGLE + 1] if n >= SHINGLE else short.get(i, runs[:0])
        values, times = np.unique(own, return_counts=True)
        found.append(values)
        counts.append(times)
    assert whole.sum() == np.maximum(size - SHINGLE + 1, 0).sum()
    return np.concatenate(found), np.concatenate(counts), np.cumsum([0, *map(len, found)])


def weigh(values: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts * idf[values >> np.uint64(44)]


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of shingles by hash, over all texts.

    Shingles that share a counter share its count. That lowers all weights by about the
    same, and passages found in more than one text in a few thousand still stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(COUNTERS, np.uint32), 0
        for batch in batches:
            for _, _, data, offsets in text_parts(batch.column(0)):
                values, _, bounds = shingles(split_words(data, offsets, LETTERS))
                seen += np.bincount(values >> np.uint64(44), minlength=COUNTERS).astype(np.uint32)
                texts += int((np.diff(bounds) > 0).sum())
        if texts:
            n = COUNTERS // SEGMENT
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array([s.tobytes() for s in np.split(seen, n)], pa.binary()),
                                              pa.array(np.full(n, texts))], ["segment", "counts", "texts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for segment, counts, texts in zip(*batch.columns):
                total = totals.setdefault(segment.as_py(), [np.zeros(SEGMENT, np.int64), 0])
                total[0] += np.frombuffer(counts.as_buffer(), np.uint32)
                total[1] += texts.as_py()
        yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int64()), pa.array([t[0].tobytes() for t in totals.values()], pa.binary()),
                                          pa.array([t[1] for t in totals.values()], pa.int64())], ["segment", "counts", "texts"])

    kind = "segment long, counts binary, texts long"
    rows = texts.select("text").mapInArrow(count, kind).repartition("segment").mapInArrow(add, kind).collect()  # a fixed number of segments
    table, total = np.zeros((COUNTERS // SEGMENT, SEGMENT)), 0
    for row in rows:
        table[row.segment], total = np.frombuffer(row.counts, np.int64), row.texts
    return (1 + np.log((1 + total) / (1 + np.minimum(table.ravel(), total)))).astype(np.float32)


def sample(values: np.ndarray, weights: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per band and one byte per draw for every text; ``first`` is where each text's shingles start.

    The weighted bands and draws come first, then the plain ones.
    """
    log_weight, out = np.log(weights).astype(np.float32), np.zeros((len(first), 2 * BANDS), np.uint64)
    draws = np.empty((len(first), 2 * BANDS * DRAWS), np.uint8)
    for k in range(BANDS * DRAWS):
        x = (values + np.uint64(2 * k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        bits = x.view(np.uint16).reshape(-1, 4)
        r, shift = GAMMA[bits[:, 0]], bits[:, 2] * np.float32(1 / 65536)
        level = np.floor(log_weight / r + shift)
        order = LOG_GAMMA[bits[:, 1]] - r * (level - shift + 1) + np.float32(64)
        # The smallest value wins; its shingle and level, hashed, are the draw.
        draw = (order.view(np.uint32).astype(np.uint64) << np.uint64(32)) | ((x >> np.uint64(32)) ^ level.astype(np.int32).view(np.uint32))
        band, drawn = k // DRAWS, np.minimum.reduceat(draw, first)
        out[:, band] = join_hashes(out[:, band] + np.uint64(band + 1), drawn)
        draws[:, k] = drawn & np.uint64(255)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for k in range(BANDS * DRAWS):
        band, drawn = BANDS + k // DRAWS, np.minimum.reduceat(short * FACTORS[k] + OFFSETS[k], first)
        out[:, band] = join_hashes(out[:, band] + np.uint64(band + 1), drawn.astype(np.uint64))
        draws[:, BANDS * DRAWS + k] = drawn & np.uint32(255)
    return out.view(np.int64), draws


def sketch(texts: DataFrame, idf) -> DataFrame:
    """``id``, ``content`` (equal for equal word sequences), ``buckets`` and ``draws`` of every text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_parts(batch.column(1), PART):
                words = split_words(data, offsets, LETTERS)
                some = np.flatnonzero(np.diff(words.bounds))
                if not len(some):
                    continue
                values, counts, bounds = shingles(words)
                bands, draws = sample(values, weigh(values, counts, idf.value), bounds[:-1][some])
                place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
                content = [np.add.reduceat(mix(words.hashes + salt * place.astype(np.uint64)), words.bounds[:-1][some]).view(np.int64)
                           for salt in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32)), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + some)), pa.StructArray.from_arrays([pa.array(c) for c in content], ["x", "y"]), lists,
                                                  pa.array([d.tobytes() for d in draws], pa.binary())], ["id", "content", "buckets", "draws"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, content struct<x: long, y: long>, buckets array<long>, draws binary")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the weighted and the plain Jaccard similarity of two sets of sorted shingles with weights."""
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    common = a[0][at] == b[0]
    shared = np.minimum(a[1][at[common]], b[1][common]).sum()
    same = np.count_nonzero(common)
    return max(float(shared / (a[1].sum() + b[1].sum() - shared)), same / (len(a[0]) + len(b[0]) - same))


def weighed(column: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted shingles and weights of every text."""
    for _, _, data, offsets in text_parts(column):
        values, counts, bounds = shingles(split_words(data, offsets, LETTERS))
        weights = weigh(values, counts, idf)
        yield from ((values[i:j], weights[i:j]) for i, j in zip(bounds[:-1], bounds[1:]))


def verified(pairs: DataFrame, texts: DataFrame, idf, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([similarity(x, y) for x, y in zip(weighed(batch.column(2), idf.value), weighed(batch.column(3), idf.value))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(score >= least))

    kind = texts.schema["id"].dataType.simpleString()
    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def split_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several labels, with the bucket's commonest label as ``main``."""
    rows = members.join(labels, "id")
    main = rows.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("load").alias("load")).groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("load").alias("whole"), F.count("*").alias("labels"))
    return rows.join(main.where("labels > 1").drop("labels"), "bucket")


def lead_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of each bucket's best connected text with all others that have another label."""
    leads = rows.groupBy("bucket").agg(F.min_by(F.struct("id", "label"), F.struct(-F.col("links"), "id")).alias("lead"))
    pairs = rows.join(leads, "bucket").where("label <> lead.label")
    return pairs.select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()


def remaining_links(rows: DataFrame, texts: DataFrame, idf, least: float) -> DataFrame:
    """Links (``a``, ``b``) between texts that share a bucket and have different labels.

    One of the two never has the bucket's main label, so such texts are compared with the
    whole bucket, block by block: a large bucket is many small tasks, and only links become
    rows. Of a text's links to one label in a block, one is returned. Full texts are compared
    unless both their weighted and their plain draws agree five standard deviations less often
    than similarity ``least`` makes likely.
    """
    n = BANDS * DRAWS
    enough = n * least - 5 * (n * least * (1 - least)) ** 0.5

    def links(a: pa.StructArray, b: pa.StructArray) -> Iterator[tuple[int, int]]:
        signs = [np.frombuffer(b"".join(x.field("draws").to_pylist()), np.uint8).reshape(-1, 2 * n) for x in (a, b)]
        labels = b.field("label").to_numpy()
        close = np.zeros((len(a), len(b)), bool)
        for kind in (range(n), range(n, 2 * n)):
            agree = np.zeros(close.shape, np.uint8)
            for k in kind:
                agree += signs[0][:, k, None] == signs[1][None, :, k]
            close |= agree >= enough
        close &= a.field("label").to_numpy()[:, None] != labels
        some, others = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        known = dict(zip(others.tolist(), weighed(b.field("text").take(pa.array(others)), idf.value)))
        for i, own in zip(some.tolist(), weighed(a.field("text").take(pa.array(some)), idf.value)):
            linked = set()
            for j in np.flatnonzero(close[i]).tolist():
                if labels[j] not in linked and similarity(own, known[j]) >= least:
                    linked.add(labels[j])
                    yield i, j

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b = batch.column(0)[row].values, batch.column(1)[row].values
                found = np.array([*links(a, b)], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([a.field("id").take(pa.array(found[:, 0])), b.field("id").take(pa.array(found[:, 1]))], ["a", "b"])

    kind = rows.schema["id"].dataType.simpleString()
    blocks = lambda load: F.ceil(F.col(load) / BLOCK)
    place = lambda load: F.pmod(F.xxhash64("id"), blocks(load))
    held = rows.join(texts.select("id", "draws", "text"), "id").withColumn("member", F.struct("id", F.xxhash64("label").alias("label"), "draws", "text"))
    every = held.groupBy("bucket", place("whole").alias("block")).agg(F.collect_list("member").alias("members"))
    strange = held.where("label <> main").groupBy("bucket", blocks("whole").alias("blocks"), place("whole").alias("own")).agg(F.collect_list("member").alias("strangers"))
    met = strange.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(every, ["bucket", "block"])
    return met.select("strangers", "members").mapInArrow(run, f"a {kind}, b {kind}")


def row_number(key: str, text: str) -> Column:
    """A number for every pair of key and text; only rows equal in both share it."""
    return F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))


def find_classes(docs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``id``, the row number, and ``head``, the smallest ``key`` of its class with that row's ``id``.

    There is one row for every row number whose text has words.
    """
    texts = docs.select(row_number(key, text).alias("id"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where("text is not null")
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(texts))
    sketches = materialize(sketch(texts.select(F.struct("key", "id").alias("id"), "text"), idf))
    first = materialize(sketches.groupBy("content").agg(
        F.min("id").alias("first"), F.min_by(F.struct("buckets", "draws"), "id").alias("sketch")).select("content", "first", "sketch.*"))
    placed = first.select("first.id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(placed.join(shared, "bucket"))
    # The text that others were copied from shares more buckets than each copy does.
    central = members.groupBy("id").agg(F.sum("size").alias("links"))
    texts = materialize(texts.select("id", "text").dropDuplicates(["id"]).join(central, "id").join(first.select("first.id", "draws"), "id"))
    members = materialize(members.select("id", "bucket").join(texts.select("id", "links", (F.length("text") + LEAST_LOAD).alias("load")), "id"))
    labels = materialize(texts.select("id", F.col("id").alias("label")))
    for turn in ("best connected", "best connected of the rest", "all"):
        rows = split_buckets(members, labels)
        if turn == "all":
            links = remaining_links(rows, texts, idf, least)
        else:
            links = verified(lead_pairs(rows if turn == "best connected" else rows.where("label <> main")), texts, idf, least)
        named = links.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        labels = materialize(labels.join(components(named).toDF("label", "root"), "label", "left").select("id", F.coalesce("root", "label").alias("label")))
    labelled = first.select("content", "first", "first.id").join(labels, "id", "left").select("content", "first", F.coalesce("label", "id").alias("label"))
    heads = labelled.groupBy("label").agg(F.min("first").alias("head"))
    classes = labelled.join(heads, "label").select("content", "head")
    return sketches.select("id.id", "content").distinct().join(classes, "content").select("id", "head")


def group_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: float = SIMILAR) -> DataFrame:
    """``key`` and ``class_id``, the smallest key of the document's class, for every document.

    Documents are in one class if a chain of texts with a weighted or plain Jaccard similarity
    of at least ``least`` connects them. Equal word sequences are compared once. Texts that share a
    bucket are first compared with its best connected text, then those left over with the best
    connected of them. That joins most copies with few comparisons. Last, all pairs that share
    a bucket and still have different labels are compared, so no link in a bucket is missed.
    Null texts and texts without words are alike to nothing; rows without key are left out.
    Keys may repeat: every row is classed by its own text.
    """
    docs = docs.where(F.col(f"`{key}`").isNotNull())
    rows = docs.select(row_number(key, text).alias("id"), F.col(f"`{key}`").alias("key"))
    return rows.join(find_classes(docs, key, text, least), "id", "left").select(
        F.col("key").alias(key), F.coalesce("head.key", "key").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: float = SIMILAR) -> DataFrame:
    """One row of every class of near-duplicates, that with the smallest key.

    Of rows with the same key and text one is kept, also if the text is null or has no words.
    """
    name = "_row"
    copies = find_classes(docs, key, text, least).where("id <> head.id").select(F.col("id").alias(name))
    return docs.withColumn(name, row_number(key, text)).dropDuplicates([name]).join(copies, name, "left_anti").drop(name)
