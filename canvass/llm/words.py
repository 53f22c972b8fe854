"""Words and word windows of whole Arrow batches as 64-bit hashes.

Texts are split and hashed with numpy over the UTF-8 buffer of an Arrow string
column, so no Python object is made per word. Two words get the same hash when
they are equal after lower-casing A-Z; that two different ones do has a chance
of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that separate words. Every byte of a multi-byte character is a word byte.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array(
    [b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or 0x41 <= b <= 0x5A)
     for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words in text order: row of the batch, byte span in the row's text, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so different values stay different)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's bounds in them. Null rows are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split every text at ``separators`` and hash its words."""
    data, bounds = buffers(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    start = np.flatnonzero(starts)
    # A word ends before a separator, or where the next text's first word starts.
    end = np.flatnonzero(inside[:-1] & (starts[1:] | ~inside[1:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=total[1:])
    value = (total[end] - total[start]) * _power(_INVERSE, len(data))[start]
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, bounds)))
    return Words(row, start - bounds[row], end - bounds[row], mix(value + (end - start).astype(np.uint64)))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; entry i starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    return mix(total)


def row_bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin in arrays sorted by row, with the end appended."""
    return np.searchsorted(row, np.arange(rows + 1))


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one longer row each."""
    _, bounds = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
