"""Find the phrases of each language: words that stand together more often than apart.

A phrase can only be frequent if both phrases inside it, one word shorter, are. So phrases
are counted length by length, with one pass over the texts for each:

* Words are counted as they are written.
* A longer phrase is counted by a 64-bit key, made of the key of its words but the last
  and that of its last word. Only places where both shorter phrases may be frequent count;
  a table of bits, of the same size for every corpus, tells which may. It can let a rare
  phrase pass but never stops a frequent one.
* Keys of frequent phrases are taken apart again to find the words: joins of small tables
  in place of another pass over the texts.

What a task holds depends neither on the size of the corpus nor on how many phrases it has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.functions.ordered import top_k
from prodlens.llm.decontaminate import runs
from prodlens.llm.sizes import parts_for
from prodlens.llm.words import WordRule, Words, mix, split_words, text_parts
from prodlens.session import materialize

#: Bits of a key that give its place in the table of phrases that may be frequent (16 MB).
BITS = 27
#: The table is put together from so many slices (as a power of two).
SLICES = 6
#: Phrases a task holds before it sends them on.
PHRASES = 1 << 21
#: How far the key of a phrase is turned when a word is added.
TURN = 23

#: Words between white space and punctuation marks; A-Z equal a-z.
PARTED = WordRule(b" \t\n\x0b\x0c\r.,;:!?", fold_case=True)
#: What no phrase reaches across.
STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Part(NamedTuple):
    """Some texts of one task: their bytes and words, each word's language and key, and whether the next word may follow in a phrase."""

    data: np.ndarray
    words: Words
    language: np.ndarray
    names: list[str]
    keys: np.ndarray
    follows: np.ndarray


def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """The texts (second column) and languages (first column) of a task, a few megabytes at a time."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        names, number = languages.dictionary.to_pylist(), np.asarray(languages.indices, np.int64)
        salt = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
        for row, end, data, offsets in text_parts(batch.column(1)):
            words = split_words(data, offsets, PARTED)
            if len(words.starts):
                piece, text = np.cumsum(STOPS[data])[words.starts], words.texts
                follows = np.r_[(piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False]
                language = number[row:end][text]
                yield Part(data, words, language, names, mix(words.hashes ^ salt[language]), follows)


def turned(keys: np.ndarray) -> np.ndarray:
    """Keys with their bits turned, so that the order of words matters. With the next word's key added by XOR, it can be undone."""
    return (keys << np.uint64(TURN)) | (keys >> np.uint64(64 - TURN))


def turned_back(key: Column) -> Column:
    return F.shiftrightunsigned(key, TURN).bitwiseOR(F.shiftleft(key, 64 - TURN))


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where in it each different key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``key`` and ``f`` of every word; an empty one counts all words of its language."""

    def write(held: list[tuple]) -> pa.RecordBatch:
        names, words, keys, counts = zip(*held)
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order, first = equal_runs(keys)
        at = order[first]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(names).take(pa.array(at)), pa.concat_arrays(words).take(pa.array(at)),
             pa.array(keys[at].view(np.int64)), pa.array(np.add.reduceat(counts[order], first))], ["lang", "phrase", "key", "f"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in read_parts(batches):
            order, first = equal_runs(part.keys)
            at = order[first]
            lengths = part.words.ends[at] - part.words.starts[at]
            spelled = LOWER[part.data[runs(part.words.starts[at], lengths)]]
            words = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.py_buffer(spelled))
            names = pa.array(part.names, pa.string())
            held.append((names.take(pa.array(part.language[at])), words, part.keys[at], np.diff(np.r_[first, len(order)])))
            spoken = np.bincount(part.language, minlength=len(names))
            yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names)), pa.array([0] * len(names), pa.int64()), pa.array(spoken)],
                                             ["lang", "phrase", "key", "f"])
            size += len(part.data)
            if size >= 8 * PHRASES:
                yield write(held)
                held, size = [], 0
        if held:
            yield write(held)

    counted = texts.mapInArrow(send, "lang string, phrase string, key long, f long")
    return counted.groupBy("lang", "phrase", "key").agg(F.sum("f").alias("f"))


def mark(phrases: DataFrame) -> np.ndarray:
    """The table of bits in which the places of these phrases' keys are set."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, at = np.zeros(1 << (BITS - SLICES), bool), None
        for batch in batches:
            if len(batch):
                places = np.asarray(batch.column(0)).view(np.uint64) >> np.uint64(64 - BITS)
                at = int(places[0]) >> (BITS - SLICES)
                bits[places & np.uint64(len(bits) - 1)] = True
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)], pa.binary())], ["slice", "bits"])

    slices = phrases.select("key").repartitionById(1 << SLICES, F.shiftrightunsigned("key", 64 - SLICES).cast("int"))
    table = np.zeros((1 << SLICES, 1 << (BITS - SLICES - 3)), np.uint8)
    for row in slices.mapInArrow(set_bits, "slice int, bits binary").collect():
        table[row.slice] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return table.reshape(-1)


def marked(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the place of each key is set in the table."""
    places = keys >> np.uint64(64 - BITS)
    return (table[places >> np.uint64(3)] << (places & np.uint64(7)).astype(np.uint8)) & 128 > 0


def open_phrases(part: Part, length: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the phrases of this length whose shorter phrases may both be frequent, and of their last words."""
    shorter, whole = part.keys, np.ones(len(part.keys), bool)
    for ahead in range(1, length - 1):
        whole &= np.r_[part.follows[ahead - 1:], np.zeros(ahead - 1, bool)]
        shorter = turned(shorter) ^ np.r_[part.keys[ahead:], np.zeros(ahead, np.uint64)]
    may = whole & marked(shorter, table)
    at = np.flatnonzero(may[:-1] & may[1:] & part.follows[:-1])
    last = part.keys[at + length - 1]
    return turned(shorter[at]) ^ last, last


def count_longer(texts: DataFrame, length: int, minimum: int, table: np.ndarray, parts: int) -> DataFrame:
    """``key``, ``last`` (32 bits of the last word's key) and ``f`` of the phrases that occur ``minimum`` times."""
    share = max(parts - 1, 1).bit_length()
    shared = texts.sparkSession.sparkContext.broadcast(table)
    kinds = (np.uint64, np.uint32, np.uint32)

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, last = (np.concatenate(x) for x in zip(*held))
        order, first = equal_runs(keys)
        at = order[first]
        columns = keys[at], last[at], np.diff(np.r_[first, len(order)]).astype(np.uint32)
        edges = np.r_[np.searchsorted(columns[0], np.arange(1 << share, dtype=np.uint64) << np.uint64(64 - share)), len(at)]
        some = np.flatnonzero(np.diff(edges))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array([x[edges[i]:edges[i + 1]].tobytes() for i in some], pa.binary()) for x in columns)],
                                         ["part", "keys", "last", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in read_parts(batches):
            keys, last = open_phrases(part, length, shared.value)
            held.append((keys, last.astype(np.uint32)))
            size += len(keys)
            if size >= PHRASES:
                yield from pack(held)
                held, size = [], 0
        if size:
            yield from pack(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [[np.frombuffer(x.as_buffer(), kind) for x in batch.column(i + 1)] for batch in batches for i, kind in enumerate(kinds)]
        if received:
            keys, last, counts = (np.concatenate([x for column in received[i::3] for x in column]) for i in range(3))
            order, first = equal_runs(keys)
            total = np.add.reduceat(counts[order], first, dtype=np.int64)
            at = order[first[total >= minimum]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(last[at].astype(np.int64)), pa.array(total[total >= minimum])],
                                             ["key", "last", "f"])

    sent = texts.mapInArrow(send, "part int, keys binary, last binary, counts binary").repartitionById(1 << share, F.col("part"))
    return sent.mapInArrow(add, "key long, last long, f long")


def spell(counted: DataFrame, words: DataFrame, shorter: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``key`` and ``f`` of counted phrases, put together from a shorter phrase and a word.

    Several words may share the 32 bits that are known of the last one; only with the right
    one does the rest of the key belong to a shorter phrase.
    """
    last = words.select(F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("last"), F.col("key").alias("word_key"), F.col("phrase").alias("word"))
    before = shorter.select("lang", F.col("phrase").alias("before"), F.col("key").alias("before_key"))
    found = counted.join(last, "last").withColumn("before_key", turned_back(F.col("key").bitwiseXOR(F.col("word_key"))))
    return found.join(before, "before_key").select("lang", F.concat_ws(" ", "before", "word").alias("phrase"), "key", "f")


def count_phrases(docs: DataFrame, *, text: str = "text", language: str = "lang", longest: int = 3, minimum: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``f`` of every phrase that occurs ``minimum`` times.

    The row with an empty phrase and size 0 counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    parts = parts_for(texts)
    counted = materialize(count_words(texts).where((F.col("phrase") == "") | (F.col("f") >= minimum)), "phrases")
    found = [counted.where("phrase != ''")]
    for length in range(2, longest + 1):
        longer = count_longer(texts, length, minimum, mark(found[-1]), parts)
        found.append(materialize(spell(longer, found[0], found[-1]), "phrases"))
    sized = [part.select("lang", "phrase", F.lit(size).alias("size"), "f") for size, part in enumerate([counted.where("phrase = ''"), *found])]
    return reduce(DataFrame.unionAll, sized)


def collocations(docs: DataFrame, *, text: str = "text", language: str = "lang", longest: int = 3, minimum: int = 10,
                 inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts end at ASCII punctuation and line breaks as far as phrases are concerned; words lie
    between white space, A-Z in lower case. A phrase of at least two words that occurs ``a``
    times, cut into a first part that occurs ``l`` times and a rest that occurs ``r`` times,
    scores a * a / (l * r) in millionths; its worst cut counts. Phrases that occur inside one
    longer phrase in at least ``inside`` percent of cases are left out. Null texts are empty, a null language is
    ``und``, and repeated rows count each time.

    Result: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    counted = count_phrases(docs, text=text, language=language, longest=longest, minimum=minimum)
    words, exact = F.split("phrase", " "), lambda c: F.col(c).cast("decimal(18,0)")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counted.where("size > 1")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": part(F.lit(1), F.col("cut")), "rest": part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumns({"above": exact("f") * exact("f") * F.lit(1_000_000).cast("decimal(7,0)"), "below": exact("l") * exact("r")})
    worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r", F.col("f").alias("a"))).alias("worst"))
    within = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    within = within.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    within = within.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer"))
    kept = worst.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("worst.a"))).select("lang", "phrase", "worst.*")
    ranked = top_k(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, spread_key="phrase")
    totals = counted.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
