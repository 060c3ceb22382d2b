"""Numeric columns as blocks of rows that Spark tasks work on with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

BLOCK_ROWS = 200_000


def columns_of(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[np.ndarray]:
    """The batches' values as matrices of one row per column, each for about ``most`` table rows."""
    held, n = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]))
        n += batch.num_rows
        if n >= most:
            yield np.concatenate(held, axis=1)
            held, n = [], 0
    if n:
        yield np.concatenate(held, axis=1)


def blocks(data: DataFrame, convert: Callable[[np.ndarray], np.ndarray], rows: int = BLOCK_ROWS) -> RDD:
    """Arrays that ``convert`` makes of ``data``'s columns, for blocks of rows in their order."""

    def pack(batches):
        for x in columns_of(batches, rows):
            made = np.ascontiguousarray(convert(x))
            yield pa.RecordBatch.from_pydict({"kind": [made.dtype.str], "width": [made.shape[1]], "values": [made.tobytes()]})

    packed = data.mapInArrow(pack, "kind string, width long, values binary")
    return packed.rdd.map(lambda r: np.frombuffer(r["values"], r["kind"]).reshape(-1, r["width"]))
