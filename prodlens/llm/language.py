"""Language identification learned from labelled documents.

A multinomial logistic regression over TF-IDF weights of character n-grams
(one to three letters, hashed into a fixed number of features), trained online
with the follow-the-regularised-leader rule. Its elastic-net penalty keeps only
telling n-grams. A temperature fitted on documents left out of the training
turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.llm.annotate import annotate

#: Hashed n-grams.
FEATURES = 1 << 16
#: Labelled documents of each language that the weights are fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
#: Characters read at once, so that a long text needs little memory.
CHUNK = 1 << 20
UNDETERMINED = "und"

PREDICTION = "lang string, score double"


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of letters occurs in the text; None without a letter.

    N-grams of two and three may span one break between words, which tells how words
    begin and end; any run of other characters counts as one break.
    """
    total = None
    for start in range(0, len(text or ""), CHUNK):
        piece = text[max(start - 2, 0):start + CHUNK].encode("utf-32-le", "surrogatepass")
        code = letters()[np.frombuffer(piece, np.uint32)]
        code = code[(code > 0) | (np.r_[np.uint32(1), code[:-1]] > 0)]
        if not code.any():
            continue
        one, two, three = code * np.uint32(0x9E3779B1), code * np.uint32(0x85EBCA6B), code * np.uint32(0xC2B2AE35)
        pair = one[:-1] + two[1:] + np.uint32(0x27D4EB2F)
        grams = np.concatenate([one[code > 0], pair, pair[:-1] + three[2:]]) >> np.uint32(16)
        counts = np.bincount(grams, minlength=FEATURES)
        total = counts if total is None else total + counts
    return total


def features(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Indices and TF-IDF weights of the text's n-grams, scaled to length one."""
    counts = gram_counts(text)
    if counts is None:
        return None
    at = np.flatnonzero(counts)
    weight = counts[at] * idf[at]
    return at, weight / max(np.sqrt(weight @ weight), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of every hashed n-gram over all rows of column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    seen += counts > 0
                    docs += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[at, FEATURES]), pa.array(np.r_[seen[at], docs])], ["gram", "docs"])

    found = texts.select("text").mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs"))
    table = np.zeros(FEATURES + 1, np.int64)
    for row in found.collect():  # one row for each of the FEATURES at most
        table[row.gram] = row.docs
    return np.log((1 + table[-1]) / (1 + table[:-1])) + 1


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int = FEATURES, *,
                epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05) -> np.ndarray:
    """Follow the regularised leader over the rows, one at a time, with per-weight rates."""
    lead, squares = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for (at, value), label in zip(rows, labels):
            z, n = lead[at], squares[at]
            w = weights(z, n)
            error = softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            more = n + gradient ** 2
            lead[at] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / alpha * w
            squares[at] = more
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are most likely.

    Each label counts as very slightly uncertain, so that a few hundred documents
    without a mistake don't claim certainty.
    """
    grid = np.geomspace(0.02, 20, 121)
    doubt = 1 / (len(labels) + 2)
    truth = np.full(scores.shape, doubt / max(scores.shape[1] - 1, 1))
    truth[np.arange(len(labels)), labels] = 1 - doubt
    loss = [-(truth * np.log(softmax(scores / t) + 1e-300)).sum(1).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, learn_from: Column, *, text: str = "text", lang: str = "lang", order: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the rows where ``learn_from`` holds and text and language are given.

    Document frequencies cover all those rows. The weights are fitted, in one task, on
    about ``per_language`` of each language, drawn by a hash of column ``order``; every
    fifth of these only sets the temperature. Without any such row the model knows no
    language.
    """
    known = docs.where(learn_from).select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"),
                                          F.xxhash64(F.col(f"`{order}`"), F.lit(5)).alias("draw")
                                          ).where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    idf = inverse_document_frequencies(known)
    shares = F.create_map(*(x for k, v in sizes.items() for x in (F.lit(k), F.lit(min(1.0, per_language / v)))))
    sample = known.where(F.pmod("draw", F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang, draw in zip(*(batch.column(i) for i in range(3))):
                found = features(text.as_py(), idf)
                if found is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([languages.index(lang.as_py())]), pa.array([draw.as_py()]),
                         pa.array([found[0].astype(np.uint16).tobytes()]), pa.array([found[1].astype(np.float32).tobytes()])],
                        ["label", "draw", "at", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda r: (r["draw"], r["label"], r["at"]))
        label = np.array([r["label"] for r in rows], np.int64)
        x = [(np.frombuffer(r["at"], np.uint16), np.frombuffer(r["value"], np.float32)) for r in rows]
        held = np.arange(len(rows)) % 5 == 4
        weights = fit_weights([v for v, h in zip(x, held) if not h], label[~held], len(languages))
        scores = np.array([value @ weights[at] for (at, value), h in zip(x, held) if h])
        temperature = fit_temperature(scores, label[held]) if held.any() else 1.0
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()]), pa.array([temperature])],
                                         ["weights", "temperature"])

    row = sample.mapInArrow(represent, "label long, draw long, at binary, value binary").repartition(1).mapInArrow(
        fit, "weights binary, temperature double").first()
    return LanguageModel(languages, idf, np.frombuffer(row.weights, np.float32).reshape(FEATURES, -1), row.temperature)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, *,
             text: str = "text", name: str = "found") -> DataFrame:
    """The likeliest language of every whole text and its probability, beside the ``keep`` columns.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> pa.Array:
        model = shared.value
        lang, score = [], []
        for text in column:
            found = features(text.as_py(), model.idf) if model.languages else None
            if found is None:
                lang.append(UNDETERMINED)
                score.append(0.0)
                continue
            chance = softmax(found[1] @ model.weights[found[0]] / model.temperature)
            lang.append(model.languages[int(chance.argmax())])
            score.append(float(min(chance.max(), 1.0)))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return annotate(docs, text, PREDICTION, compute, keep, name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from the training: a fifth, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
