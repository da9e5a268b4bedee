"""Columns of texts inside a task, taken in steps of bounded size.

Functions that give a result for every step, not for the whole batch, keep a
task's memory small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, unless one text is longer.
STEP = 1_000_000


def text_steps(texts: pa.Array, most: int = STEP) -> Iterator[slice]:
    """Neighbouring rows of a text column whose texts hold up to ``most`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield slice(start, stop)
        start, done = stop, int(ends[stop - 1])


def list_steps(rows: pa.ListArray, most: int = STEP) -> Iterator[pa.ListArray]:
    """Neighbouring rows whose lists hold up to ``most`` values."""
    ends = rows.offsets.to_numpy()
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield rows.slice(start, stop - start)
        start = stop


def laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts end to end, and where each begins and ends.

    Nulls are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if bounds else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lists_of(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values)
