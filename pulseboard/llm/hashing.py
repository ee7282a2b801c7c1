"""64-bit hashes of the words and shingles of many texts at once, with numpy.

A word's hash is a polynomial over its bytes modulo 2**64, taken from running
sums over the whole buffer, so no Python object is made for a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORDS = (~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])).astype(np.uint8)
"""Byte classes of words that only ASCII white space separates."""
GROUP_BYTES = 1 << 21


@lru_cache(1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


STEP = 1 << 12


def power_table(base: int, count: int) -> np.ndarray:
    """``base**0`` to ``base**(count - 1)``."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]))


@lru_cache(2)
def small_powers(base: int) -> np.ndarray:
    return power_table(base, STEP)


def large_powers(base: int, length: int) -> np.ndarray:
    """Every ``STEP``-th power that positions below ``length`` need beside the small ones."""
    return power_table(pow(base, STEP, 1 << 64), length // STEP + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits over the whole 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[bytes], classes: np.ndarray = WORDS,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more at the end).

    A word is a run of bytes of one class; bytes of class 0 separate words.
    """
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    sums = np.multiply.outer(large_powers(BASE, len(data)), small_powers(BASE)).ravel()[:len(data)]
    sums *= byte_values()[data]
    np.cumsum(sums, out=sums)
    kind = classes[data]
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    edge = np.concatenate([[0], edge, [len(data)]])
    inside = kind[edge[:-1]] > 0
    starts, ends = edge[:-1][inside], edge[1:][inside]
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    down = large_powers(INVERSE, len(data))[starts // STEP] * small_powers(INVERSE)[starts % STEP]
    hashes = mix((sums[ends - 1] - before) * down)
    offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return mix(out)


def text_groups(batches: Iterator[pa.RecordBatch], column: int = 0,
                most: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of a few megabytes at a time with their texts in UTF-8; null texts are empty."""
    for batch in batches:
        values = batch.column(column).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(values), 0).to_pylist()
        begin, total = 0, 0
        for i, size in enumerate(sizes):
            total += size + 1
            if total >= most or i == len(sizes) - 1:
                some = slice(begin, i + 1)
                yield batch[some], [x or b"" for x in values[some].to_pylist()]
                begin, total = i + 1, 0
