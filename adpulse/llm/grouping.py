"""Reading groups of rows back whole within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "task") -> Iterator[pa.Table]:
    """The groups of a stream in which the rows of each key are neighbours."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        start = 0
        for edge in edges.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, edge - start)]).combine_chunks()
            held, start = [], edge
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
