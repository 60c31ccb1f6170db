"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents becomes one shard: an array of its suffixes, sorted by
their first words. Every benchmark window is binary-searched in it, which gives
all places where the window occurs, and each match is then followed to its full
length. Suffixes that break off within the shortest window, because a word is
unknown to the benchmark or the text ends, cannot match and are left out before
the sort.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.llm.annotate import annotate
from prodlens.llm.words import LETTERS, split_words, text_parts
from prodlens.session import materialize

#: Words of a benchmark window; a shorter item is one window as a whole.
WINDOW = 13
#: Benchmark text that is sent to every task at once; a larger benchmark is searched for in parts.
MAX_BENCHMARK_BYTES = 64 << 20
#: Words of a shard, at least (a longer text is one shard).
SHARD = 1 << 20

OVERLAP = "n_words long, n_hit long, longest long, items array<string>"
SPANS = "spans array<struct<start: long, end: long>>"


class Benchmark(NamedTuple):
    """Distinct benchmark windows in sorted order, and the items that hold them."""

    vocabulary: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    item_of: np.ndarray
    first_place: np.ndarray
    place: np.ndarray
    items: list[str]


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    total = int(counts.sum())
    skip = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts)
    return skip + np.arange(total)


def word_keys(ids: np.ndarray, at: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """The ``window`` word numbers from each position, as strings that sort like them.

    Everything from the first unknown word or text end (number 0) on reads as ``fill``.
    """
    key = np.lib.stride_tricks.sliding_window_view(np.r_[ids, np.zeros(window, ids.dtype)], window)[at]
    key = np.where(np.logical_and.accumulate(key > 0, axis=1), key, np.uint32(fill))
    return np.ascontiguousarray(key.astype(">u4")).view(f"S{4 * window}")[:, 0]


def numbered(hashes: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Words as their numbers in the vocabulary (from 1; unknown is 0), with a 0 after each text."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.where(vocabulary[at] == hashes, at + 1, 0)
    out = np.zeros(len(hashes) + len(bounds) - 1, np.uint32)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = known
    return out


def index_benchmark(items: list[str], texts: list[str | None], window: int) -> Benchmark | None:
    """Index every window of the benchmark; None if no item has a word."""
    parts = [split_words(data, offsets, LETTERS) for _, _, data, offsets in
             text_parts(pa.array(texts, pa.large_string()), 1 << 40)]
    if not parts or not len(parts[0].hashes):
        return None
    words = parts[0]
    vocabulary = np.unique(words.hashes)
    ids = numbered(words.hashes, words.bounds, vocabulary)
    size = np.diff(words.bounds)
    windows = np.where(size > 0, np.maximum(size - window, 0) + 1, 0)
    place = runs(words.bounds[:-1] + np.arange(len(size)), windows)
    item = np.repeat(np.arange(len(size)), windows)
    keys, inverse = np.unique(word_keys(ids, place, window), return_inverse=True)
    owner = np.unique(np.stack([inverse, item], 1), axis=0)
    order = np.argsort(inverse, kind="stable")
    first = order[np.searchsorted(inverse[order], np.arange(len(keys)))]
    return Benchmark(vocabulary, ids, keys, word_keys(ids, place[first], window, 0xFFFFFFFF),
                     np.minimum(size[item[first]], window),
                     np.searchsorted(owner[:, 0], np.arange(len(keys) + 1)), owner[:, 1],
                     np.searchsorted(inverse[order], np.arange(len(keys) + 1)), place[order], items)


def longest_matches(ids: np.ndarray, at: np.ndarray, found: np.ndarray, bench: Benchmark) -> np.ndarray:
    """Follow each match, from every benchmark place of its window, to the last equal word."""
    places = np.diff(bench.first_place)[found]
    match = np.repeat(np.arange(len(at)), places)
    to = bench.place[runs(bench.first_place[found], places)]
    # A match that also holds one word earlier is part of a longer one.
    fresh = (at[match] == 0) | (to == 0) | (ids[at[match] - 1] != bench.ids[to - 1]) | (ids[at[match] - 1] == 0)
    match, to = match[fresh], to[fresh]
    length, best = bench.lengths[found][match], np.zeros(len(at), np.int64)
    while len(match):
        np.maximum.at(best, match, length)
        a, b = at[match] + length, to + length
        on = (ids[np.minimum(a, len(ids) - 1)] == bench.ids[np.minimum(b, len(bench.ids) - 1)])
        on &= (ids[np.minimum(a, len(ids) - 1)] > 0) & (a < len(ids)) & (b < len(bench.ids))
        match, to, length = match[on], to[on], length[on] + 1
    return best


def search_shard(hashes: np.ndarray, bounds: np.ndarray, bench: Benchmark, window: int
                 ) -> tuple[np.ndarray, np.ndarray, list[list[str]], list[list[dict]]]:
    """Per text: words inside benchmark windows, longest match, the items found, and the runs of words hit."""
    n = len(bounds) - 1
    ids = numbered(hashes, bounds, bench.vocabulary)
    breaks = np.r_[-1, np.flatnonzero(ids == 0)]
    shortest = int(bench.lengths.min())
    room = np.maximum(np.diff(breaks) - shortest, 0)
    suffixes = runs(breaks[:-1] + 1, room)
    if not len(suffixes):
        return np.zeros(n, np.int64), np.zeros(n, np.int64), [[]] * n, [[]] * n
    keys = word_keys(ids, suffixes, window)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low = np.searchsorted(keys, bench.low, "left")
    counts = np.searchsorted(keys, bench.high, "right") - low
    at, found = suffixes[runs(low, counts)], np.repeat(np.arange(len(low)), counts)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + bench.lengths[found], -1)
    inside = np.cumsum(change[:-1]) > 0
    hit = np.r_[0, np.cumsum(inside)]
    first = bounds + np.arange(n + 1)
    spans: list[list[dict]] = [[] for _ in range(n)]
    starts, ends = np.flatnonzero(inside & ~np.r_[False, inside[:-1]]), np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    of = np.searchsorted(first, starts, "right") - 1
    for i, start, end in zip(of.tolist(), (starts - first[of]).tolist(), (ends - first[of]).tolist()):
        spans[i].append({"start": start, "end": end})
    text = np.searchsorted(first, at, "right") - 1
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text, longest_matches(ids, at, found, bench))
    pairs = np.unique(text * len(low) + found)
    text, found = pairs // len(low), pairs % len(low)
    owners = np.diff(bench.first_item)[found]
    pairs = np.unique(np.repeat(text, owners) * len(bench.items) + bench.item_of[runs(bench.first_item[found], owners)])
    items: list[list[str]] = [[] for _ in range(n)]
    for pair in pairs.tolist():
        items[pair // len(bench.items)].append(bench.items[pair % len(bench.items)])
    return hit[first[1:]] - hit[first[:-1]], longest, [sorted(set(x)) for x in items], spans


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, *,
                      text: str = "text", item: str = "item_id", item_text: str = "text",
                      window: int = WINDOW, name: str = "found") -> DataFrame:
    """What each document shares with the benchmark, as a struct beside the ``keep`` columns.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z equal
    a-z. Fields: ``n_words``; ``n_hit``, the words inside any occurrence of a
    benchmark window; ``longest``, the words of the longest verbatim match;
    ``items``, the ids of all items with an occurring window, sorted as strings.
    Null and empty texts have no words; items without words or id are not searched
    for; an empty benchmark hits nothing. A benchmark of more than
    ``MAX_BENCHMARK_BYTES`` is searched for in parts, one pass over the texts for each,
    and the words hit by any part are counted together.
    """
    tests = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"),
                             F.col(f"`{item_text}`").cast("string").alias("text")).where("item is not null and text is not null")
    size = tests.select(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    if size <= MAX_BENCHMARK_BYTES:
        return search(docs, tests, keep, text, window, name)
    keep = [c for c in (docs.columns if keep is None else keep) if c != name]
    parts, found = -(-2 * size // MAX_BENCHMARK_BYTES), None
    texts = docs.select(F.sha2(F.col(f"`{text}`").cast("string").cast("binary"), 256).alias("key"), F.col(f"`{text}`").alias("text"))
    for i in range(parts):
        some = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == i)
        # Equal texts have equal hits, so one row for each text with any is kept.
        hits = search(texts, some, ["key"], "text", window, "found", with_spans=True).where("found.n_hit > 0").dropDuplicates(["key"])
        hits = materialize(hits.select("key", "found.spans", "found.longest", "found.items"), "benchmark")
        found = hits if found is None else found.unionAll(hits)
    zero = F.lit(0).cast("long")
    covered = F.aggregate(F.array_sort("spans"), F.struct(zero.alias("end"), zero.alias("n")), lambda done, s: F.struct(
        F.greatest(done.end, s.end).alias("end"), (done.n + F.greatest(zero, s.end - F.greatest(done.end, s.start))).alias("n")), lambda done: done.n)
    found = found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"), F.max("longest").alias("longest"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    found = found.select("key", covered.alias("n_hit"), "longest", "items")
    counted = search(docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text")),
                     tests.limit(0), None, "text", window, "found")
    joined = counted.withColumn("key", F.sha2(F.col("text").cast("string").cast("binary"), 256)).join(found, "key", "left")
    none = F.array().cast("array<string>")
    return joined.select("row.*", F.struct("found.n_words", F.coalesce("n_hit", zero).alias("n_hit"), F.coalesce("longest", zero).alias("longest"),
                                           F.coalesce("items", none).alias("items")).alias(name))


def search(docs: DataFrame, tests: DataFrame, keep: list[str] | None, text: str, window: int, name: str, with_spans: bool = False) -> DataFrame:
    """What each document shares with ``tests`` (item, text), which go to every task."""
    rows = tests.collect()
    bench = index_benchmark([r.item for r in rows], [r.text for r in rows], window)
    shared = docs.sparkSession.sparkContext.broadcast(bench)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()), ("items", pa.list_(pa.string())), ("spans", span)]
    fields = fields if with_spans else fields[:-1]

    def compute(column: pa.Array) -> pa.Array:
        bench, out = shared.value, [pa.array([], pa.struct(fields))]

        def finish(held: list[tuple[np.ndarray, np.ndarray]]) -> None:
            sizes = np.concatenate([s for _, s in held])
            n, bounds = len(sizes), np.r_[0, np.cumsum(sizes)]
            hit, longest, items, spans = (np.zeros(n, np.int64), np.zeros(n, np.int64), [[]] * n, [[]] * n) if bench is None \
                else search_shard(np.concatenate([h for h, _ in held]), bounds, bench, window)
            columns = [pa.array(x, kind) for x, (_, kind) in zip((sizes, hit, longest, items, spans), fields)]
            out.append(pa.StructArray.from_arrays(columns, fields=list(pa.struct(fields))))

        # Each shard is searched for every window, so it isn't made much smaller than the benchmark.
        held, size, enough = [], 0, max(SHARD, 0 if bench is None else len(bench.low))
        for _, _, data, offsets in text_parts(column):
            words = split_words(data, offsets, LETTERS)
            held.append((words.hashes, np.diff(words.bounds)))
            size += len(words.hashes)
            if size >= enough:
                finish(held)
                held, size = [], 0
        if held:
            finish(held)
        return pa.concat_arrays(out)

    return annotate(docs, text, OVERLAP + (f", {SPANS}" if with_spans else ""), compute, keep, name)


def is_contaminated(found: str = "found"):
    """Whether at least a twentieth of the document's words are benchmark words."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents, with their columns, that are not contaminated by the benchmark."""
    name = "_benchmark_overlap"
    return benchmark_overlap(docs, benchmark, text=text, name=name).where(~is_contaminated(name)).drop(name)
