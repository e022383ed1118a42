"""Ragged rows in flat numpy arrays: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of every row and the end of the last one."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take_rows(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The chosen rows one after another: ``values[starts[i]:starts[i] + lengths[i]]`` for each i."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(total)]


def slices_by_bytes(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) of a text column holding about ``limit`` bytes each, one row at least."""
    return slices_by_size(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), limit)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) whose sizes add up to about ``limit``, one row at least."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop
