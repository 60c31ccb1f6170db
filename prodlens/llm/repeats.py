"""Remove passages that occur more than once in the corpus, to the word.

A window is a run of ``WINDOW`` words. Comparing all windows of the corpus would move
one hash per word, so it goes level by level. At the first level each window is
represented by one run of half its length, chosen by content, so that equal windows
choose equal runs. Only windows whose run is repeated go on to the next level, at twice
the length, where they are compared as a whole. Longer repeats need no further level:
all their windows are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.llm.annotate import annotate
from prodlens.llm.words import SPACED, Words, covered, sliding, split_words, text_parts, whole_windows, window_hashes

WINDOW = 35
#: Hashes that a task compares on its own before it sends them on.
HELD = 1 << 21
NOWHERE = np.uint32(0xFFFFFFFF)

REMOVED = "n_words long, n_removed long, kept_sha256 string, kept_text string"


def runs_of(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every half-length run, and for every window the smallest of those in it.

    The second is 0 for windows that reach into the next text.
    """
    half = (window + 1) // 2
    run = window_hashes(words.hashes, half) | np.uint64(1)
    whole = whole_windows(words.bounds, window)
    return run, np.where(whole, sliding(np.minimum, run, window - half + 1), 0) if len(whole) else run[:0]


def chosen_runs(words: Words, marks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that represent at least one window."""
    run, smallest = runs_of(words, window)
    if not len(smallest):
        return np.zeros(0, np.int64), run[:0]
    reach = len(run) - len(smallest)
    pad = np.zeros(reach, np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.r_[pad, smallest, pad], reach + 1) == run)
    return at, run[at]


def open_windows(words: Words, marks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows whose representing run is among the marked ones."""
    run, smallest = runs_of(words, window)
    if not len(smallest):
        return np.zeros(0, np.int64), run[:0]
    marked = np.full(len(run), ~np.uint64(0))
    marked[marks] = run[marks]
    at = np.flatnonzero((smallest > 0) & (sliding(np.minimum, marked, len(run) - len(smallest) + 1) == smallest))
    return at, window_hashes(words.hashes, window)[at]


def placed(column: pa.Array | None, row: int, end: int, bounds: np.ndarray) -> np.ndarray:
    """Word places listed for each text, counted from the first word of the first text."""
    if column is None:
        return np.zeros(0, np.int64)
    lists = column.slice(row, end - row)
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    return np.asarray(lists.flatten(), np.int64) + np.repeat(bounds[:-1], sizes)


def repeated(texts: DataFrame, select: Callable[[Words, np.ndarray, int], tuple[np.ndarray, np.ndarray]], window: int) -> DataFrame:
    """``key`` and ``at``: the places in each text that ``select`` picks and whose hash occurs elsewhere.

    ``texts`` has ``key``, ``text`` and, where places were marked before, ``at``. Hashes are
    packed into binary rows by hash range. What a task holds twice is settled there, and
    one copy goes on as witness, so a passage in a third of all documents costs its
    receiving task one hash for each sending task. What is found goes back by text.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "keys", "places", "hashes"]

    def pack(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys, at, hashes = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        again, twin = np.r_[False, same], np.r_[same, False]
        sure, witness = order[again | twin], order[twin & ~again]
        alone = np.sort(order[~(again | twin)])
        send = (np.r_[keys[alone], keys[witness]], np.r_[at[alone], np.full(len(witness), NOWHERE)], np.r_[hashes[alone], hashes[witness]])
        bucket = (send[2] >> np.uint64(32)) % np.uint64(buckets)
        by = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[by], np.arange(buckets + 1))
        sure = np.sort(sure)
        share = np.linspace(0, len(sure), buckets + 1).astype(int)
        for b in range(buckets):
            some, mine = by[edges[b]:edges[b + 1]], sure[share[b]:share[b + 1]]
            if len(some) or len(mine):
                packed = [np.r_[send[0][some], keys[mine]], np.r_[send[1][some], at[mine]], send[2][some]]
                yield pa.RecordBatch.from_arrays([pa.array([b]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, marks = np.asarray(batch.column(0)), batch.column(2) if batch.num_columns > 2 else None
            for row, end, data, offsets in text_parts(batch.column(1)):
                words = split_words(data, offsets, SPACED)
                at, hashes = select(words, placed(marks, row, end, words.bounds), window)
                text = np.searchsorted(words.bounds, at, "right") - 1
                held.append((keys[row + text], (at - words.bounds[text]).astype(np.uint32), hashes))
                size += len(at)
                if size >= HELD:
                    yield from pack(held)
                    held, size = [], 0
        if size:
            yield from pack(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, hashes, sure = [], [], [], []
        for batch in batches:
            for k, p, h in zip(*(batch.column(i) for i in (1, 2, 3))):
                k, p, h = np.frombuffer(k.as_buffer(), np.int64), np.frombuffer(p.as_buffer(), np.uint32), np.frombuffer(h.as_buffer(), np.uint64)
                keys.append(k[:len(h)])
                places.append(p[:len(h)])
                hashes.append(h)
                sure.append((k[len(h):], p[len(h):]))
        if not keys:
            return
        key, place, value = np.concatenate(keys), np.concatenate(places), np.concatenate(hashes)
        order = np.argsort(value)
        same = value[order[1:]] == value[order[:-1]]
        found = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
        found = found[place[found] != NOWHERE]
        key = np.concatenate([key[found], *(k for k, _ in sure)])
        place = np.concatenate([place[found], *(p for _, p in sure)])
        owner = key.view(np.uint64) % np.uint64(buckets)
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(buckets + 1))
        parts = [(b, order[i:j]) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if i < j]
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in parts], pa.int64()), *(
            pa.array([x[some].tobytes() for _, some in parts], pa.binary()) for x in (key, place))], names[:3])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [(np.frombuffer(k.as_buffer(), np.int64), np.frombuffer(p.as_buffer(), np.uint32))
                  for batch in batches for k, p in zip(batch.column(1), batch.column(2))]
        if not packed:
            return
        key, place = (np.concatenate(x) for x in zip(*packed))
        order = np.argsort(key, kind="stable")
        key, place = key[order], place[order].astype(np.int32)
        first = np.r_[np.flatnonzero(np.r_[True, key[1:] != key[:-1]]), len(key)]
        for lo in range(0, len(first) - 1, 10_000):
            part = first[lo:lo + 10_001]
            lists = pa.ListArray.from_arrays(pa.array((part - part[0]).astype(np.int32)), pa.array(place[part[0]:part[-1]]))
            yield pa.RecordBatch.from_arrays([pa.array(key[part[:-1]]), lists], ["key", "at"])

    sent = texts.mapInArrow(read, "bucket long, keys binary, places binary, hashes binary").repartition("bucket")
    found = sent.mapInArrow(compare, "bucket long, keys binary, places binary").repartition("bucket")
    return found.mapInArrow(collect, "key long, at array<int>")


def cut(data: np.ndarray, offsets: np.ndarray, words: Words, kept: np.ndarray, whole_gaps: bool) -> list[bytes]:
    """The kept words of every text: with all that followed each, or joined by single spaces."""
    n = len(offsets) - 1
    text = words.texts[kept]
    limit = offsets[1:][text]
    to = np.minimum(np.r_[words.starts[1:], len(data)][kept], limit) if whole_gaps else np.minimum(words.ends[kept] + 1, limit)
    change = np.zeros(len(data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[to] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    if not whole_gaps:
        data = np.where(SPACED.inside[data], data, np.uint8(32))
    out, edges = data[inside].tobytes(), np.r_[0, np.cumsum(inside)][offsets]
    pieces = [out[edges[i]:edges[i + 1]] for i in range(n)]
    return pieces if whole_gaps else [p[:-1] if p.endswith(b" ") else p for p in pieces]


def remove_repeats(docs: DataFrame, keep: list[str] | None = None, *, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, with_text: bool = True, name: str = "found") -> DataFrame:
    """What is left of every text without its repeated passages, beside the ``keep`` columns.

    Words are what lies between ASCII white space, unchanged. A word goes if any window of
    ``window`` words that covers it also starts anywhere else in the corpus, the same text
    included. Fields: ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined by
    one space, and ``kept_text`` with the original gaps (null unless ``with_text``). Null and
    empty texts have no words; a null text stays null. Rows that are equal in key and text
    are copies of each other.
    """
    wanted = [c for c in (docs.columns if keep is None else keep) if c != name]
    own = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    texts = docs.select(own.alias("key"), F.col(f"`{text}`").alias("text"))
    marked = repeated(texts, chosen_runs, window)
    found = repeated(texts.join(marked, "key"), open_windows, window)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in wanted)).alias("row"), own.alias("key"), F.col(f"`{text}`").alias("text")).join(found, "key", "left")

    def compute(column: pa.Array, at: pa.Array) -> pa.Array:
        n_words, n_removed, digests, kept_texts = [], [], [], []
        for row, end, data, offsets in text_parts(column):
            words = split_words(data, offsets, SPACED)
            gone = covered(placed(at, row, end, words.bounds), window, len(words.starts))
            total = np.r_[0, np.cumsum(gone)]
            kept = np.flatnonzero(~gone)
            n_words.append(np.diff(words.bounds))
            n_removed.append(total[words.bounds[1:]] - total[words.bounds[:-1]])
            digests += [hashlib.sha256(p).hexdigest() for p in cut(data, offsets, words, kept, False)]
            if with_text:
                some = n_removed[-1] > 0
                kept_texts += [p.decode() if s else column[row + i].as_py() for i, (p, s) in enumerate(zip(cut(data, offsets, words, kept, True), some))]
        count = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64())
        return pa.StructArray.from_arrays([count(n_words), count(n_removed), pa.array(digests, pa.string()),
                                           pa.array(kept_texts if with_text else [None] * len(column), pa.string())],
                                          ["n_words", "n_removed", "kept_sha256", "kept_text"])

    return annotate(rows, ["text", "at"], REMOVED, compute, ["row"], name).select("row.*", name)
