"""Small steps that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of keys that may be sent to every task; beyond it joins shuffle.
BROADCAST_ROWS = 2_000_000


def sent(keys: DataFrame) -> DataFrame:
    """Send a stored table of keys to all tasks if it is small enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores before it as long as the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
