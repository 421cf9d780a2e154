"""Vectorised word splitting and hashing of whole Arrow text columns.

Words are maximal runs of characters other than space and the five ASCII
control characters tab to carriage return. All of those are single bytes in
UTF-8, so splitting works on the raw bytes without decoding. Every word gets a
64-bit hash that depends on its bytes only, never on its place, so hashes can
be compared across tasks and runs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64

_rng = np.random.Generator(np.random.PCG64(20240917))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits of the result."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorts, which is many times faster than NumPy's own hash table."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


@dataclass
class Words:
    """The words of some consecutive texts.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``; ``starts``
    and ``ends`` are their byte positions in ``data``, which holds all texts
    one after another, text ``i`` from ``offsets[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of the bytes of each span; spans are ascending and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    table = _BYTE_LOWER if lower else _BYTE
    long = np.flatnonzero(ends - starts > _BLOCK // 2)
    k = 0
    while k < len(starts):
        base = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        if ends[k] - base > _BLOCK // 2:
            k += 1
            continue
        s, e = starts[k:stop] - base, ends[k:stop] - base
        sums = np.zeros(e[-1] + 1, dtype=np.uint64)
        np.cumsum(table[data[base : base + e[-1]]] * _POWER[: e[-1]], out=sums[1:])
        out[k:stop] = mix((sums[e] - sums[s]) * _INVERSE[s] + (e - s).astype(np.uint64))
        k = stop
    for k in long:
        span = data[starts[k] : ends[k]].tobytes()
        out[k] = int.from_bytes(blake2b(span.lower() if lower else span, digest_size=8).digest(), "little")
    return out


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split and hash the words of every text; ``lower`` ignores the case of A to Z."""
    data, offsets = raw_text(texts)
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=word[1:-1])
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(word[1:] & (first | ~word[:-1]))
    ends = np.flatnonzero(word[:-1] & (first | ~word[1:]))
    bounds = np.searchsorted(starts, offsets)
    return Words(span_hashes(data, starts, ends, lower), bounds, starts, ends, data, offsets)


def _give_back_memory() -> None:
    """Return freed memory to the system: a Python worker lives on after its stage and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows with about ``max_bytes`` of text, so temporary arrays stay small."""
    _, offsets = raw_text(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1)
        yield lo, min(hi, len(texts))
        lo = hi
    _give_back_memory()


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words; entry ``i`` covers words ``i`` to ``i + n - 1``."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(words) - n + 1
    out = words[:size].copy()
    for k in range(1, n):
        out *= _U(_BASE)
        out += words[k : k + size]
    return mix(out)


def within(bounds: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` runs of ``n`` words lie inside one text."""
    ok = np.ones(max(0, size), dtype=bool)
    for k in range(1, n):
        cut = bounds[1:-1] - k
        ok[cut[(cut >= 0) & (cut < size)]] = False
    return ok
