"""Words and word sequences of many texts at once, as 64-bit hashes in numpy.

A text's words are the stretches between separators. The hash of a word or of
any byte range comes from running sums of ``value[byte] * P**i`` modulo
2**64: the difference of two sums, divided by the power at its start,
depends on the bytes only. ``P`` is odd, so that division is exact. Sums cover
at most ``PART`` bytes at a time, so a very long text takes little more memory
than its words do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

P = 0x9E3779B97F4A7C15
P_INVERSE = pow(P, -1, 1 << 64)
#: Bytes whose running sums are held at once.
PART = 1 << 19


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a one-to-one function)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offset of each text (one more than texts). Nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def running_sums(raw: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Sums whose differences ``range_hash`` turns into hashes; one more than bytes."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((byte_values() if values is None else values)[raw] * powers(P, len(raw)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every range."""
    inverse = powers(P_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def parts(start: np.ndarray, end: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches (first, last + 1) of ordered ranges that span at most ``size`` bytes; a longer range comes alone."""
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, int(start[i]) + size, side="right")))
        yield i, j
        i = j


def range_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray | None = None,
                 size: int | None = None) -> np.ndarray:
    """``range_hash`` of ordered ranges of ``raw`` that don't overlap, with sums of ``size`` bytes (``PART``) at a time."""
    size = size or PART
    out = np.zeros(len(start), dtype=np.uint64)
    for i, j in parts(start, end, size):
        lo, hi = int(start[i]), int(end[j - 1])
        if hi - lo <= size:
            out[i:j] = range_hash(running_sums(raw[lo:hi], values), start[i:j] - lo, end[i:j] - lo)
            continue
        total = sum(int(running_sums(raw[at : min(at + size, hi)], values)[-1]) * pow(P, at - lo, 1 << 64) for at in range(lo, hi, size))
        out[i] = mix(np.array([(total + hi - lo) % (1 << 64)], dtype=np.uint64))[0]
    return out


def range_counts(raw: np.ndarray, counted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many bytes of every ordered range are among ``counted`` (a flag for each byte value)."""
    out = np.zeros(len(start), dtype=np.int64)
    for i, j in parts(start, end, PART):
        lo, hi = int(start[i]), int(end[j - 1])
        if j == i + 1:
            out[i] = sum(int(np.count_nonzero(counted[raw[at : min(at + PART, hi)]])) for at in range(lo, hi, PART))
            continue
        before = np.concatenate([[0], np.cumsum(counted[raw[lo:hi]])])
        out[i:j] = before[end[i:j] - lo] - before[start[i:j] - lo]
    return out


@dataclass
class Words:
    """The words of a batch of texts in order."""

    start: np.ndarray  # byte where each word starts
    end: np.ndarray
    first: np.ndarray  # index of each text's first word; one more than texts
    hash: np.ndarray
    raw: np.ndarray
    bounds: np.ndarray


def separators(alphanumeric: bool) -> np.ndarray:
    """Which bytes part words: ASCII white space, or all of ASCII but digits and letters."""
    found = np.zeros(256, dtype=bool)
    found[:128] = [not chr(i).isalnum() if alphanumeric else chr(i) in " \t\n\v\f\r" for i in range(128)]
    return found


def split_words(column: pa.Array, lower: bool = True, alphanumeric: bool = False, size: int | None = None) -> Words:
    """The words of every text, hashed with A-Z in lower case if ``lower``; see ``separators``."""
    size = size or PART
    raw, bounds = text_bytes(column)
    values = byte_values()
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    inside = ~separators(alphanumeric)
    # A word also ends where its text does, and never goes on into the next one.
    edges = np.zeros(0, np.int64) if len(bounds) < 3 else np.unique(bounds[1:-1])
    starts, ends = [], []
    for lo in range(0, len(raw), size):
        hi = min(lo + size, len(raw))
        word = np.zeros(hi - lo + 2, dtype=bool)  # with the byte before and the byte after
        a, b = max(lo - 1, 0), min(hi + 1, len(raw))
        word[a - lo + 1 : b - lo + 1] = inside[raw[a:b]]
        own = word[1:-1]
        begins, stops = own & ~word[:-2], own & ~word[2:]
        cut = edges[np.searchsorted(edges, lo) : np.searchsorted(edges, hi)] - lo
        begins[cut] = own[cut]
        cut = edges[np.searchsorted(edges, lo, side="right") : np.searchsorted(edges, hi, side="right")] - lo - 1
        stops[cut] = own[cut]
        starts.append((np.flatnonzero(begins) + lo).astype(np.int32))  # a text has less than 2 GB
        ends.append((np.flatnonzero(stops) + lo + 1).astype(np.int32))
    start, end = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (starts, ends))
    return Words(start, end, np.searchsorted(start, bounds), range_hashes(raw, start, end, values, size), raw, bounds)


def sequence_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring words (``len(hashes) - n + 1`` of them)."""
    out = np.zeros(max(len(hashes) - n + 1, 0), dtype=np.uint64)
    for lo in range(0, len(out), PART):
        hi = min(lo + PART, len(out))
        total = hashes[lo:hi] + np.uint64(n)
        for k in range(1, n):
            total = total * np.uint64(P) + hashes[lo + k : hi + k]
        out[lo:hi] = mix(total)
    return out
