"""Texts of an Arrow batch as one byte array, and hashes of their words and pieces by numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is taken whole.
SPAN = 1 << 20
#: White space that separates words: space and \x09-\x0D.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SPAN)
        with np.errstate(over="ignore"):
            _powers, _inverses = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, nulls as empty texts, and the offsets of its rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def spans(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``SPAN`` bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SPAN, "right")) - 1)
        yield first, last
        first = last


def piece_hashes(data: np.ndarray, starts: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
    """A hash of each piece of ``data`` from one start to the next; only bytes ``inside`` count."""
    powers, inverses = _power_tables(len(data))
    with np.errstate(over="ignore"):
        values = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
        if inside is not None:
            values *= inside
        return mix(np.add.reduceat(values, starts) * inverses[starts]) if len(starts) else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z lower-cased, and for each row the index of its first word."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    return piece_hashes(LOWER[data], starts, inside), np.searchsorted(starts, offsets)
