"""Newest version of every game side, kept as an upserted table.

Merging is a grouped ``max`` over an ordering struct, which is commutative,
associative and idempotent: applying deliveries in any order, in any batches,
or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondcast.functions import columns as C
from diamondcast.session import names_in, path_exists

LATEST_COLUMNS = ["gid", "team", "opp", "date", "vishome", "win", "b_r", "b_h", "p_r", "p_er", "d_e",
                  "source_file", "loaded_at"]


def latest_rows(teamstats: DataFrame) -> DataFrame:
    """One row per (trimmed gid, team): the latest loaded_at wins.

    Among different rows loaded at the same instant, the row that sorts last
    column by column in table order (NULLs first) wins; identical repeats
    collapse. Each task pre-reduces its rows before the shuffle.
    """
    rest = [c for c in teamstats.columns if c not in ("gid", "team", "loaded_at")]
    rows = teamstats.withColumn("gid", C.game_id("gid"))
    best = rows.groupBy("gid", "team").agg(F.max(F.struct("loaded_at", *rest)).alias("_r"))
    return best.select("gid", "team", *[F.col(f"_r.{c}").alias(c) for c in rest], F.col("_r.loaded_at").alias("loaded_at"))


class LatestRowStore:
    """A stored table of the newest row per game side, upserted delivery by delivery.

    Each merge writes a new numbered version beside the old ones and the
    highest complete version is the table, so a merge that stops part way
    leaves the previous version in place.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _versions(self, spark: SparkSession) -> list[int]:
        return [int(n[1:]) for n in names_in(spark, self.path)
                if n.startswith("v") and path_exists(spark, f"{self.path}/{n}/_SUCCESS")]

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or SparkSession.active()
        v = self._versions(spark)
        if not v:
            raise FileNotFoundError(f"no stored version under {self.path}")
        return spark.read.parquet(f"{self.path}/v{v[-1]:06d}")

    def apply(self, delivery: DataFrame) -> DataFrame:
        spark = delivery.sparkSession
        v = self._versions(spark)
        if v:
            stored = self.read(spark)
            delivery = stored.unionByName(delivery.select(*stored.columns))
        latest_rows(delivery).write.mode("overwrite").parquet(f"{self.path}/v{(v[-1] + 1) if v else 1:06d}")
        return self.read(spark)


def _sql():
    from diamondcast.functions import sql as Q

    rest = [c for c in Q.TEAMSTATS_COLUMNS if c not in ("gid", "team", "loaded_at")]
    order = ", ".join(["loaded_at ASC NULLS FIRST", *[f"{c} ASC NULLS FIRST" for c in rest]])
    out = ", ".join(LATEST_COLUMNS)
    return f"""
SELECT {out} FROM (
  SELECT *, row_number() OVER (PARTITION BY gid, team ORDER BY {order.replace('ASC', 'DESC').replace('NULLS FIRST', 'NULLS LAST')}) AS r
  FROM (SELECT * REPLACE ({Q.strip('gid')} AS gid) FROM teamstats)
) WHERE r = 1
"""


# Plain SQL restating newest row of every game side.
LATEST_TEAM_ROWS_SQL = _sql()
