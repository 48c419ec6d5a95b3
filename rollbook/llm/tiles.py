"""Helpers for tasks that compare the rows of many small groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key`` values in a sorted partition, one table at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            held.append(batch.slice(lo, hi - lo))
            if hi < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    """A binary column as arrays of 64-bit hashes."""
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
