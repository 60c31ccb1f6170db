"""Pack tokenised examples into training sequences of limited size.

A sequence has three limits at once: its tokens, its segments (pieces of examples)
and the tokens that bear loss. Each task packs the examples it reads, from a pool of a
few hundred. The next piece of a sequence is the one that points most in the
direction of the room that is left: the largest dot product of what it needs and what
is free, both as shares of the limits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from prodlens.llm.decontaminate import runs
from prodlens.llm.words import SPACED, WordRule, split_words, text_parts

#: Examples that a task chooses from.
POOL = 512
#: Different words whose tokens a task remembers.
KNOWN = 1 << 20
#: Tokens sent back at once.
SENT = 1 << 20

#: Words between white space, A-Z equal to a-z.
FOLDED = WordRule(b" \t\n\x0b\x0c\r", fold_case=True)
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Marks that never share a token with a letter before them; special tokens have bars inside.
MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) != "|" for b in range(256)])

PIECES = "start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long, ids binary"


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 128
    loss: int = 4096


class Piece(NamedTuple):
    """Tokens of one example from ``start`` on; the example's first ``masked`` ones bear no loss."""

    key: object
    start: int
    ids: np.ndarray
    masked: int
    total: int

    @property
    def loss(self) -> int:
        return len(self.ids) - min(max(self.masked - self.start, 0), len(self.ids))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """Its first ``n`` tokens and the rest."""
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into that room."""
        return min(len(self.ids), tokens, min(max(self.masked - self.start, 0), len(self.ids)) + loss)


class WordTokens:
    """Token ids of texts, each different word being tokenised once.

    For tokenizers that ignore case and white space and whose tokens never reach from a
    word into the next one or into the mark that follows.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("So, it\n is.") != [i for word in ("so", ",", "it", "is", ".") for i in ids(word)]:
            raise ValueError("the tokenizer's tokens depend on more than single words")
        self.forget()

    def forget(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Add new words, given by hash."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.size = (np.insert(old, at, new) for old, new in
                                              ((self.hashes, hashes), (self.first, first), (self.size, size)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts, and where each text's begin."""
        raw = data.tobytes()
        inner = 1 + np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]])
        # The names of special tokens are only known in their own case.
        words = split_words(data, np.union1d(offsets, inner), SPACED if b"<|" in raw else FOLDED)
        if not len(words.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.hashes) > KNOWN:
            self.forget()
        different, at = np.unique(words.hashes, return_index=True)
        known = np.isin(different, self.hashes, assume_unique=True)
        new = at[~known]
        if len(new):
            self.learn(different[~known], [raw[i:j].decode() for i, j in zip(words.starts[new].tolist(), words.ends[new].tolist())])
        at = np.searchsorted(self.hashes, words.hashes)
        size = self.size[at]
        return self.ids[runs(self.first[at], size)], np.r_[0, np.cumsum(size)][np.searchsorted(words.starts, offsets)]


@lru_cache(maxsize=1)
def word_tokens(model: str) -> WordTokens:
    """The tokenizer, with the words that earlier tasks of this process have met."""
    return WordTokens(model)


class Pool:
    """Pieces that wait for a sequence, with their needs as shares of the limits."""

    def __init__(self, limits: Limits):
        self.limits, self.pieces = limits, []
        self.needs = np.zeros((2 * POOL, 3))

    def add(self, piece: Piece) -> None:
        if len(self.pieces) == len(self.needs):
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.pieces)] = (len(piece.ids), 1, piece.loss)
        self.pieces.append(piece)

    def take(self, i: int) -> Piece:
        piece, last = self.pieces[i], self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i], self.needs[i] = last, self.needs[len(self.pieces)]
        return piece

    def best(self, room: np.ndarray) -> int | None:
        """The piece that fits and points most towards the free room."""
        needs = self.needs[:len(self.pieces)]
        fits = (needs <= room).all(axis=1)
        if not fits.any():
            return None
        score = needs @ (room / np.square(np.array(self.limits, float)))
        return int(np.where(fits, score, -1).argmax())

    def sequence(self, cut: bool) -> list[Piece]:
        """Take the pieces of the next sequence."""
        room, chosen = np.array(self.limits, float), []
        while self.pieces and room[0] and room[1]:
            i = self.best(room)
            if i is None:
                piece = self.take(int(self.needs[:len(self.pieces), 0].argmax()))
                n = piece.fitting(int(room[0]), int(room[2])) if cut else 0
                if n:
                    piece, rest = piece.cut(n)
                    self.add(rest)
                    chosen.append(piece)
                else:
                    self.add(piece)
                break
            piece = self.take(i)
            chosen.append(piece)
            room -= (len(piece.ids), 1, piece.loss)
        if cut:  # a sequence that can't be filled ends at a power of two, which needs no padding
            length = sum(len(p.ids) for p in chosen)
            over = 0 if length == self.limits.tokens else length - (1 << (length.bit_length() - 1))
            while over:
                piece = chosen.pop()
                if len(piece.ids) > over:
                    head, piece = piece.cut(len(piece.ids) - over)
                    chosen.append(head)
                over -= len(piece.ids)
                self.add(piece)
        return chosen


def sequences(examples: Iterator[Piece], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """Pack a stream of examples, holding no more than a pool of them."""
    pool = Pool(limits)
    for piece in examples:
        while (n := piece.fitting(limits.tokens, limits.loss)) < len(piece.ids):
            head, piece = piece.cut(n)
            if n == limits.tokens:
                yield [head]
            else:
                pool.add(head)
        pool.add(piece)
        while len(pool.pieces) >= POOL:
            yield pool.sequence(cut)
    while pool.pieces:
        yield pool.sequence(cut)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack(examples: DataFrame, *, key: str = "doc_id", text: str = "text", prompt: str | None = None, tokenizer: str | None = None,
         end_id: int = 2, limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """The pieces of all examples with the sequence that each lies in.

    An example is its prompt, which bears no loss, its text and ``end_id``. Null texts and
    prompts are empty, so every row has at least one token; repeated rows are examples of
    their own. Examples longer than a sequence are cut. With ``cut`` others may be, too,
    to fill sequences; every sequence then is full or has a power of two as length.
    Otherwise sequences end where nothing fits any more.

    Result: ``key``, ``start`` (the example's tokens before the piece), ``length``,
    ``doc_tokens`` (of the whole example), ``loss_tokens`` (of the piece), ``sequence_id``,
    ``offset`` in the sequence, and ``ids``, the tokens as little-endian unsigned 32-bit
    numbers. Sequence ids are unique in one evaluation of the result.
    """
    if min(limits) < 1:
        raise ValueError("every limit of a sequence must be at least 1")
    with open(tokenizer or tokenizer_file(), encoding="utf-8") as file:
        model = examples.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([T.StructField("key", examples.schema[key].dataType), *T._parse_datatype_string(PIECES).fields])
    rows = examples.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"),
                           *([F.col(f"`{prompt}`").cast("string").alias("prompt")] if prompt else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, first_id, key_type = word_tokens(model.value), TaskContext.get().partitionId() << 40, None

        def read() -> Iterator[Piece]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.column(0).type
                for row, end, data, offsets in text_parts(batch.column(1)):
                    ids, bounds = words.encode(data, offsets)
                    keys = batch.column(0).slice(row, end - row).to_pylist()
                    before, lows = np.zeros(0, np.uint32), np.zeros(len(keys) + 1, np.int64)
                    if prompt:
                        (_, _, data, offsets), = text_parts(batch.column(2).slice(row, end - row), 1 << 40)
                        before, lows = words.encode(data, offsets)
                    for i, name in enumerate(keys):
                        masked = before[lows[i]:lows[i + 1]]
                        whole = np.concatenate([masked, ids[bounds[i]:bounds[i + 1]], np.array([end_id], np.uint32)]).astype("<u4")
                        yield Piece(name, 0, whole, len(masked), len(whole))

        def sent(held: list[tuple[int, int, Piece]]) -> pa.RecordBatch:
            pieces = [p for _, _, p in held]
            numbers = [[p.start for p in pieces], [len(p.ids) for p in pieces], [p.total for p in pieces], [p.loss for p in pieces],
                       [s for s, _, _ in held], [o for _, o, _ in held]]
            return pa.RecordBatch.from_arrays([pa.array([p.key for p in pieces], key_type), *(pa.array(x, pa.int64()) for x in numbers),
                                               pa.array([p.ids.tobytes() for p in pieces], pa.binary())], schema.names)

        held, size = [], 0
        for number, pieces in enumerate(sequences(read(), limits, cut)):
            offset = 0
            for piece in pieces:
                held.append((first_id + number, offset, piece))
                offset += len(piece.ids)
            size += offset
            if size >= SENT:
                yield sent(held)
                held, size = [], 0
        if held:
            yield sent(held)

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
