"""A team's pitching staff in a game: all of its pitcher rows, relief included.

Files are delivered again at times, so rows that are alike in everything but
their load time count once. One shuffle on the game brings a staff together,
and repeats collapse before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C
from diamondcast.operators import upsert as UP

# Figures that a team row and its pitchers' rows both give.
SHARED_FIGURES = ("p_ipouts", "p_h", "p_hr", "p_r", "p_er", "p_w", "p_k")

REST_DAYS = 3


def staffs(pitching: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per trimmed gid, team and further ``keys``, with its distinct pitcher rows as ``staff``."""
    rows = pitching.withColumn("gid", C.game_id("gid"))
    keys = ["gid", "team", *keys]
    rest = [c for c in pitching.columns if c not in (*keys, "loaded_at")]
    return rows.groupBy(*keys).agg(F.collect_set(F.struct(*rest)).alias("staff"))


def _total(rows: Column, figure: str) -> Column:
    return F.aggregate(rows, F.lit(0).cast("long"), lambda total, r: total + F.coalesce(r[figure], F.lit(0)))


def bullpen_form(pitching: DataFrame) -> DataFrame:
    """How tired and how good each team's relief pitching was before every game.

    ``outs_last_3_days`` are the outs that relievers got in the three days before
    the game's; ``relief_era`` and ``relief_whip`` cover the season's earlier days,
    with the default starter values where relievers had no outs. Games of one
    day don't count for each other. A game without a date gets the defaults and
    counts for no other.
    """
    games = staffs(pitching.withColumn("season", C.season_of_file("source_file")), ["season"])
    relief = F.filter("staff", lambda r: r["p_seq"] > 1)
    games = games.select(
        "gid", "team", "season",
        F.array_min(F.transform("staff", lambda r: C.game_date(r["date"]))).alias("date"),
        *[_total(relief, m).alias(f"_{m}") for m in ("p_ipouts", "p_er", "p_h", "p_w")],
    ).withColumn("_day", F.unix_date("date"))

    # Both windows run on rows shuffled by team, which plays a bounded number of games a year.
    recent = Window.partitionBy("team").orderBy("_day").rangeBetween(-REST_DAYS, -1)
    earlier = Window.partitionBy("team", "season").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)

    def before(figure: str, window) -> Column:
        dated = F.col("date").isNotNull()
        return F.when(dated, F.coalesce(F.sum(F.when(dated, F.col(f"_{figure}"))).over(window), F.lit(0))).otherwise(0)

    sums = games.withColumn("outs_last_3_days", before("p_ipouts", recent)).withColumns(
        {m: before(m, earlier) for m in ("p_ipouts", "p_er", "p_h", "p_w")})
    outs = F.col("p_ipouts")
    return sums.select(
        "gid", "team", "season", "date", F.col("outs_last_3_days").cast("long").alias("outs_last_3_days"),
        F.when(outs == 0, F.lit(C.DEFAULT_ERA)).otherwise(F.lit(27.0) * F.col("p_er") / outs).alias("relief_era"),
        F.when(outs == 0, F.lit(C.DEFAULT_WHIP)).otherwise(
            F.lit(3.0) * (F.col("p_h") + F.col("p_w")) / outs).alias("relief_whip"),
    )


def compared_figures(teamstats: DataFrame, pitching: DataFrame) -> DataFrame:
    """The newest row of each game side beside the sums of its pitchers, one row per side and figure.

    ``team_value`` and ``pitcher_value`` are NULL unless the team and all of its
    pitchers give the figure. ``has_pitchers`` tells whether the side has any.
    """
    sides = UP.latest_rows(teamstats).select("gid", "team", "source_file", *SHARED_FIGURES)
    sums = staffs(pitching, []).select("gid", "team", *[
        F.when(F.forall(F.col(f"staff.{m}"), F.isnotnull), _total(F.col("staff"), m)).alias(f"_{m}")
        for m in SHARED_FIGURES], F.lit(True).alias("_found"))
    both = sides.join(sums, ["gid", "team"], "left")

    def figure(m: str) -> Column:
        known = F.col(m).isNotNull() & F.col(f"_{m}").isNotNull()
        return F.struct(F.lit(m).alias("measure"), F.when(known, F.col(m)).alias("team_value"),
                        F.when(known, F.col(f"_{m}")).alias("pitcher_value"))

    return both.select("source_file", "gid", "team", F.col("_found").isNotNull().alias("has_pitchers"),
                       F.inline(F.array(*map(figure, SHARED_FIGURES))))


def differing_sides(compared: DataFrame) -> DataFrame:
    """The sides whose pitchers don't add up to the team, with both figures."""
    return compared.where(F.col("team_value") != F.col("pitcher_value")).drop("has_pitchers")


def reconciliation(compared: DataFrame) -> DataFrame:
    """Per delivered team file and figure: how many sides could be compared, and how many differ."""
    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    return compared.groupBy("source_file", "measure").agg(
        F.count(F.lit(1)).alias("sides"),
        count(~F.col("has_pitchers")).alias("without_pitchers"),
        F.count("team_value").alias("compared"),
        count(F.col("team_value") != F.col("pitcher_value")).alias("differing"),
        F.coalesce(F.sum("team_value"), F.lit(0)).alias("team_total"),
        F.coalesce(F.sum("pitcher_value"), F.lit(0)).alias("pitcher_total"),
    )


def _sql():
    from diamondcast.functions import sql as Q

    bullpen = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (gid, loaded_at), {Q.strip('gid')} AS gid FROM pitching),
g AS (
  SELECT gid, team, {Q.season()} AS season, min({Q.game_date('date')}) AS date,
         coalesce(sum(p_ipouts) FILTER (p_seq > 1), 0) AS outs, coalesce(sum(p_er) FILTER (p_seq > 1), 0) AS er,
         coalesce(sum(p_h) FILTER (p_seq > 1), 0) + coalesce(sum(p_w) FILTER (p_seq > 1), 0) AS runners
  FROM r GROUP BY ALL
), b AS (
  SELECT g.gid, g.team, g.season, g.date,
         coalesce(sum(o.outs) FILTER (o.date >= g.date - 3), 0) AS recent,
         coalesce(sum(o.outs) FILTER (o.season = g.season), 0) AS outs,
         sum(o.er) FILTER (o.season = g.season) AS er, sum(o.runners) FILTER (o.season = g.season) AS runners
  FROM g LEFT JOIN g o ON o.team = g.team AND o.date < g.date GROUP BY ALL
)
SELECT gid, team, season, date, CAST(recent AS BIGINT) AS outs_last_3_days,
       CASE WHEN outs = 0 THEN 4.5e0 ELSE 27e0 * er / outs END AS relief_era,
       CASE WHEN outs = 0 THEN 1.35e0 ELSE 3e0 * runners / outs END AS relief_whip
FROM b
"""
    latest = UP.LATEST_TEAM_ROWS_SQL.replace(f"SELECT {', '.join(UP.LATEST_COLUMNS)} FROM", "SELECT * FROM", 1)
    figures = " UNION ALL ".join(f"""
SELECT source_file, '{m}' AS measure, n, CASE WHEN n = c_{m} THEN {m} END AS t, CASE WHEN n = c_{m} AND {m} IS NOT NULL THEN s_{m} END AS p
FROM j""" for m in SHARED_FIGURES)
    sums = ", ".join(f"sum({m}) AS s_{m}, count({m}) AS c_{m}" for m in SHARED_FIGURES)
    box = f"""
WITH s AS ({latest}),
r AS (SELECT DISTINCT * EXCLUDE (gid, loaded_at), {Q.strip('gid')} AS gid FROM pitching),
q AS (SELECT gid, team, count(*) AS n, {sums} FROM r GROUP BY gid, team),
j AS (SELECT s.*, q.* EXCLUDE (gid, team) FROM s LEFT JOIN q ON s.gid = q.gid AND s.team = q.team),
f AS ({figures})
SELECT source_file, measure, count(*) AS sides, count(*) - count(n) AS without_pitchers, count(t) AS compared,
       count(*) FILTER (t <> p) AS differing, CAST(coalesce(sum(t), 0) AS BIGINT) AS team_total,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS pitcher_total
FROM f GROUP BY source_file, measure
"""
    return bullpen, box


# Plain SQL restating relief pitching before every game; pitchers' sums against team figures.
BULLPEN_FORM_SQL, BOX_SCORE_RECONCILIATION_SQL = _sql()
