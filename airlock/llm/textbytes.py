"""Vectorised helpers over the UTF-8 bytes of a column of texts.

They run inside tasks, on one Arrow batch at a time, and never see more than
the batch they are given.  A null text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least n of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16) + (n >> 2), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits don't mean equal inputs."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, the same wherever the values stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    back = _power(pow(_BASE, -1, 2**64), len(values) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, as ``span_hashes`` wants them."""
    return _BYTE_VALUES[data]


def blocks(
    column: pa.Array, limit: int = 1 << 21
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``limit`` bytes.

    Yields the first row, the row after the last, their bytes without gaps,
    and where each text begins among these bytes, with the end as last entry.
    A text longer than ``limit`` comes whole, in a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (
            first,
            last,
            data[bounds[first] : bounds[last]],
            (bounds[first : last + 1] - bounds[first]).astype(np.int64),
        )
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that are no white space."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(WHITE_SPACE[data], out=inside[1:-1])
    filled = bounds[:-1] < bounds[1:]
    begins = inside[1:-1] & ~inside[:-2]
    at = bounds[:-1][filled]
    begins[at] = inside[at + 1]
    closes = inside[1:-1] & ~inside[2:]
    at = bounds[1:][filled] - 1
    closes[at] = inside[at + 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(bounds, starts, "right") - 1


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive hashes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes
