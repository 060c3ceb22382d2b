"""Bounded samples of labelled rows, and models trained on them in one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_bucket(id_col: str, buckets: int):
    """Fixed bucket of an id, from the CRC-32 of its decimal text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(buckets))


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, always the same for the same ids, spread over all of them."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(limit)


def train(features: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Run ``fit`` on a bounded table of features in one task and return the model's bytes."""

    def run(part: pa.Table) -> pa.Table:
        return pa.table({"model": pa.array([fit(part)], pa.binary())})

    rows = features.groupBy(F.lit(0).alias("all")).applyInArrow(run, "model binary").collect()
    return bytes(rows[0]["model"]) if rows else b""
