"""Approximate summaries that stay cheap at any size.

Quantiles use Spark's mergeable quantile summaries and distinct counts use
HyperLogLog++, both reduced map-side, so each group costs a sketch of fixed
size rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def era_quantiles(starts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of starters' pre-game ERA per season.

    ``starts`` has season and sp_era. With ``accuracy`` 10,000 the rank error
    is at most 0.01% of a season's rows.
    """
    q = F.percentile_approx("sp_era", list(QUANTILES), accuracy)
    out = starts.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("season", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def distinct_pitchers(pitching: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pitcher ids per circuit and season."""
    return pitching.groupBy(
        C.circuit_of_file("source_file").alias("circuit_code"), C.season_of_file("source_file").alias("season")
    ).agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).cast("long").alias("pitchers"))


def popular_pairs(requests: DataFrame, min_share: float = 0.005, k: int = 50) -> DataFrame:
    """The most requested (home, visitor) pairs, at most ``k``.

    Requested pairs come from the teams of the circuits, a domain that does
    not grow with the number of requests, so a map-side combined count per
    pair is as cheap as a sketch and exact. The ranking window runs over the
    pairs that pass the share cut, at most 1/min_share rows.
    """
    counts = requests.groupBy("home_team", "vis_team").agg(F.count(F.lit(1)).alias("requests"))
    total = requests.agg(F.count(F.lit(1))).scalar()
    kept = counts.where(F.col("requests") >= F.lit(min_share) * total)
    w = Window.orderBy(F.desc("requests"), "home_team", "vis_team")
    return (
        kept.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "home_team", "vis_team", "requests")
    )
