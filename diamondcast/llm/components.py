"""Connected components of a table of links, by alternating star contraction.

Each round moves every link towards the smallest key around it. The number of
rounds grows with the logarithm of the longest chain, each round pre-aggregates
before it shuffles, and links never leave the cluster's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.session import new_work_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a key to the smallest key around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a key and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest key reachable from every key that has a link: (key, root).

    ``links`` has two long columns ``a`` and ``b``. Links of a key with itself
    and repeated links change nothing; an empty table gives an empty table. A
    root has no row of its own.
    """
    spark = links.sparkSession
    path = new_work_dir(spark, "components")
    now = _stored(links.select("a", "b").where("a != b").distinct(), f"{path}/0")
    before, step = None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("key"), F.col("b").alias("root"))
        before, step = mark, step + 1
        now = _stored(_small_star(_large_star(now)), f"{path}/{step}")
