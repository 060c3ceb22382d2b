"""Pitcher tables: season totals with career rates, and the busiest starters.

Both aggregate before any window: the career window runs over one row per
pitcher and season, so even the unidentified-pitcher placeholder, which
holds a large share of all starts, contributes only a dozen rows to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C


def pitcher_season_totals(pitching: DataFrame) -> DataFrame:
    """Season totals of each pitcher's starts and career ERA/WHIP at season end."""
    starts = pitching.where(F.col("p_seq") == 1)
    season = starts.groupBy("id", C.season_of_file("source_file").alias("season")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.sum("p_ipouts").alias("outs"), F.sum("p_er").alias("er"),
        F.sum("p_h").alias("hits"), F.sum("p_w").alias("walks"),
    )
    career = Window.partitionBy("id").orderBy("season").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    er, outs, h, w = (F.sum(c).over(career) for c in ("er", "outs", "hits", "walks"))
    return season.select(
        "id", "season", "starts", "outs", "er", "hits", "walks",
        C.starter_era(er, outs, F.lit(True)).alias("career_era"),
        C.starter_whip(h, w, outs, F.lit(True)).alias("career_whip"),
    )


def top_starters(pitching: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pitchers with most starts per circuit and season."""
    starts = pitching.where((F.col("p_seq") == 1) & (F.col("id") != C.UNKNOWN_PITCHER))
    counts = starts.groupBy(
        C.circuit_of_file("source_file").alias("circuit_code"), C.season_of_file("source_file").alias("season"), "id"
    ).agg(F.count(F.lit(1)).alias("starts"), F.sum("p_ipouts").alias("outs"))
    w = Window.partitionBy("circuit_code", "season").orderBy(F.desc("starts"), F.desc_nulls_last("outs"), "id")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("circuit_code", "season", "rank", "id", "starts", "outs")
    )


def _sql():
    from diamondcast.functions import sql as Q

    totals = f"""
WITH s AS (
  SELECT id, {Q.season()} AS season, count(*) AS starts, CAST(sum(p_ipouts) AS BIGINT) AS outs,
         CAST(sum(p_er) AS BIGINT) AS er, CAST(sum(p_h) AS BIGINT) AS hits, CAST(sum(p_w) AS BIGINT) AS walks
  FROM pitching WHERE p_seq = 1 GROUP BY ALL
), c AS (
  SELECT *, sum(er) OVER w AS ce, sum(outs) OVER w AS co, sum(hits) OVER w AS ch, sum(walks) OVER w AS cw
  FROM s WINDOW w AS (PARTITION BY id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, season, starts, outs, er, hits, walks, {Q.era('ce', 'co', 'true')} AS career_era,
       {Q.whip('ch', 'cw', 'co', 'true')} AS career_whip FROM c
"""
    top = f"""
SELECT circuit_code, season, rank, id, starts, outs FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY circuit_code, season
                 ORDER BY starts DESC, outs DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM (SELECT {Q.circuit()} AS circuit_code, {Q.season()} AS season, id, count(*) AS starts,
               CAST(sum(p_ipouts) AS BIGINT) AS outs
        FROM pitching WHERE p_seq = 1 AND id <> 'zzunk000' GROUP BY ALL)
) WHERE rank <= 10
"""
    return totals, top


# Plain SQL restating pitcher season totals with career rates; busiest starters.
PITCHER_SEASON_TOTALS_SQL, TOP_STARTERS_SQL = _sql()
