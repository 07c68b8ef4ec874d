"""Vectorised helpers that the text operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def hash_words(words: list[str]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    codes = np.frombuffer("\0".join(words).encode("utf-32-le", "surrogatepass") + b"\0\0\0\0", np.uint32)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    terms = (codes.astype(np.uint64) + np.uint64(1)) * powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(terms, starts))


def windows(values: np.ndarray, size: int = 5) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` neighbours in an array of hashes.

    A shorter, non-empty array counts as one run.
    """
    n = len(values)
    if n == 0:
        return np.empty(0, np.uint64)
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for k, p in enumerate(powers(size + 1)[1:]):
        out += values[k : n - size + 1 + k] * p
    return mix(out)


class WordTable:
    """Looks up an array of values for the words of many texts.

    ``compute`` values each distinct word once; the table forgets everything
    when it outgrows ``limit`` words, which costs time and never changes results.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self._compute, self._limit = compute, limit
        self._index: dict[str, int] = {}
        self._values: np.ndarray | None = None

    def __call__(self, texts: list[list[str]]) -> list[np.ndarray]:
        new = list(set(chain.from_iterable(texts)).difference(self._index))
        if len(self._index) + len(new) > self._limit:
            self._index, self._values = {}, None
            new = list(set(chain.from_iterable(texts)))
        if new or self._values is None:
            values = self._compute(new)
            self._index.update(zip(new, range(len(self._index), len(self._index) + len(new))))
            self._values = values if self._values is None else np.concatenate([self._values, values])
        at = self._index.__getitem__
        return [self._values[np.fromiter(map(at, words), np.int64, len(words))] for words in texts]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that a slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[[32, *range(9, 14)]] = 0
_inverse_powers = np.ones(1, np.uint64)


def hash_texts(texts: list[bytes]) -> list[np.ndarray]:
    """One 64-bit hash per word of each text in UTF-8, in order; words end at ASCII white space."""
    global _inverse_powers
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    p = powers(len(data))
    if len(_inverse_powers) < len(p):
        steps = np.full(len(_powers), np.uint64(pow(int(_BASE), -1, 1 << 64)))
        steps[0] = 1
        _inverse_powers = np.multiply.accumulate(steps)
    values = _BYTE_VALUES[data]
    word = values != 0
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    hashes = mix(np.add.reduceat(values * p, starts) * _inverse_powers[starts]) if len(starts) else np.empty(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return np.split(hashes, np.searchsorted(starts, ends))[: len(texts)]
