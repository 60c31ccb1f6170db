"""Words of whole Arrow text columns as NumPy arrays of 64-bit hashes.

Texts stay UTF-8 bytes from the scan to the hash: no Python string is built
per word. A column is read in parts of a few megabytes, so a batch that holds
very long texts needs no more memory than its texts and their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; the arrays of one step stay in the processor's cache.
STEP = 1 << 16
#: Bytes of text handed on at once (a single longer text comes alone).
PART_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(STEP, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(STEP, pow(_BASE, -1, 1 << 64), np.uint64)])


class WordRule:
    """Which bytes form words and which bytes count as equal."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.value = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        if fold_case:
            self.value[ord("A"):ord("Z") + 1] = self.value[ord("a"):ord("z") + 1]


#: Words between ASCII white space, compared as they are.
SPACED = WordRule(b" \t\n\x0b\x0c\r", fold_case=False)
#: Runs of ASCII letters, digits and all other characters beyond ASCII; A-Z equal a-z.
LETTERS = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


class Words(NamedTuple):
    """The words of consecutive texts; ``bounds[i]`` is the first word of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_parts(column: pa.Array, part_bytes: int = PART_BYTES
               ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of consecutive texts; null reads as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + part_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Find and hash the words of consecutive texts.

    The hash of a word is a polynomial in its bytes, read off running sums, so
    every step is one vector operation over all bytes whatever the words' lengths.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, ends, left, right, unscale = [], [], [], [], []
    before, total, scale, inverse = False, np.uint64(0), 1, 1
    for lo in range(0, len(data), STEP):
        piece = data[lo:lo + STEP]
        n = len(piece)
        inside = rule.inside[piece]
        previous = np.r_[before, inside[:-1]]
        edge = cut[lo:lo + n]
        at = np.flatnonzero(inside & (edge | ~previous))
        to = np.flatnonzero(previous & (edge | ~inside))
        sums = np.empty(n + 1, np.uint64)
        sums[0] = 0
        np.cumsum(rule.value[piece] * _POWERS[:n], out=sums[1:])
        sums = sums * np.uint64(scale) + total
        starts.append(at + lo)
        ends.append(to + lo)
        left.append(sums[at])
        right.append(sums[to])
        unscale.append(_INVERSES[at] * np.uint64(inverse))
        before, total = bool(inside[-1]), sums[-1]
        scale = scale * int(_POWERS[n]) % (1 << 64)
        inverse = inverse * int(_INVERSES[n]) % (1 << 64)
    if before:
        ends.append(np.array([len(data)]))
        right.append(np.array([total], np.uint64))
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    first = np.concatenate(starts)
    hashes = mix((np.concatenate(right) - np.concatenate(left)) * np.concatenate(unscale))
    return Words(first, np.concatenate(ends), hashes, np.searchsorted(first, offsets))


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of one word sequence followed by another."""
    x = a * np.uint64(0xD6E8FEB86659FD93) + b
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, built by doubling.

    Runs may cross from one text into the next; ``whole_windows`` tells which don't.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    done, power, size, out = 0, hashes, 1, None
    while True:
        if length & size:
            out = power if out is None else join_hashes(out[:len(power) - done], power[done:])
            done += size
        if done == length:
            return out[:n]
        power = join_hashes(power[:-size], power[size:])
        size *= 2


def whole_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """For every run of ``length`` words, whether it lies in one text."""
    n = int(bounds[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    return text[:n] == text[length - 1:]


def sliding(fold: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``fold`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = fold(values[:-size], values[size:])
        size *= 2
    return fold(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mark the positions below ``n`` that lie in a run of ``length`` from one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:n]) > 0
