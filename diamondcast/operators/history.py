"""Point-in-time history: what a pitcher or a team had done before each game.

Every feature here looks only at rows that come strictly earlier in a total
order, so changing a game's box score never changes that game's or an earlier
game's features.

Pitcher history runs across seasons and teams, and one id, the placeholder for
an unidentified pitcher, holds about a tenth of all starts. A single window
partitioned by pitcher would put all of those rows into one task, so career
totals are computed as a two-level prefix sum (:func:`prior_totals`): running
sums inside (pitcher, day) chunks, plus an offset from the totals of the
pitcher's earlier chunks. The chunk table has one row per pitcher and day,
so even the placeholder's offsets come from a few thousand rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C

# Stands in for a missing date inside chunk keys; sorts after every real date.
_LAST_DAY = _dt.date(9999, 12, 31)

ROLLING_STATS = ("b_r", "b_h", "b_hr", "p_r", "p_h", "d_e")
ROLLING_GAMES = 10


def prior_totals(
    df: DataFrame,
    entity: Sequence[str],
    chunk: Sequence[str],
    order: Sequence[Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``prior_<m>`` and ``prior_rows`` over each row's earlier rows.

    Rows of one ``entity`` are ordered by ``chunk`` (non-NULL columns whose
    order is a prefix of the full order) and then by ``order`` inside a chunk.
    ``prior_<m>`` is the sum of the non-NULL values of ``m`` on earlier rows,
    NULL when there is none; ``prior_rows`` counts the earlier rows.

    The only wide windows are per (entity, chunk); the per-entity window runs
    over chunk totals, so a hot entity is split across as many tasks as it has
    chunks.
    """
    keys = [*entity, *chunk]
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.select(
        "*",
        *[F.sum(m).over(earlier).alias(f"_loc_{m}") for m in measures],
        F.count(F.lit(1)).over(earlier).alias("_loc_n"),
    )
    totals = df.groupBy(*keys).agg(
        *[F.sum(m).alias(f"_tot_{m}") for m in measures], F.count(F.lit(1)).alias("_tot_n")
    )
    before = Window.partitionBy(*entity).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *[F.sum(f"_tot_{m}").over(before).alias(f"_off_{m}") for m in measures],
        F.coalesce(F.sum("_tot_n").over(before), F.lit(0)).alias("_off_n"),
    )
    out = local.join(offsets, keys, "inner")
    sums = []
    for m in measures:
        o, lo = F.col(f"_off_{m}"), F.col(f"_loc_{m}")
        sums.append(
            F.when(o.isNull() & lo.isNull(), F.lit(None))
            .otherwise(F.coalesce(o, F.lit(0)) + F.coalesce(lo, F.lit(0)))
            .alias(f"prior_{m}")
        )
    helper = [c for c in out.columns if c.startswith(("_loc_", "_off_"))]
    return out.select(
        *[c for c in out.columns if c not in helper], *sums, (F.col("_off_n") + F.col("_loc_n")).alias("prior_rows")
    )


def starts_of(pitching: DataFrame) -> DataFrame:
    """Starting-pitcher rows (p_seq = 1) with trimmed gid and parsed date."""
    return (
        pitching.where(F.col("p_seq") == 1)
        .withColumn("_gid", C.game_id("gid"))
        .withColumn("_date", C.game_date("date"))
    )


def _start_order(columns: Sequence[str]) -> list[Column]:
    rest = [c for c in columns if c not in ("id", "gid", "team", "loaded_at", "_gid", "_date", "_day")]
    return [F.col("_gid"), F.col("team"), F.col("loaded_at"), *[F.col(c).asc_nulls_first() for c in rest],
            F.col("gid")]


def starter_history(pitching: DataFrame) -> DataFrame:
    """Per start: the pitcher's career sums of er, outs, hits and walks before it."""
    starts = starts_of(pitching)
    starts = starts.withColumn("_day", F.coalesce(F.col("_date"), F.lit(_LAST_DAY)))
    return prior_totals(
        starts,
        entity=["id"],
        chunk=["_day"],
        order=_start_order(pitching.columns),
        measures=["p_er", "p_ipouts", "p_h", "p_w"],
    )


def starter_form(pitching: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pre-game career ERA and WHIP of every start, from earlier starts only.

    Earlier means before in (date, nulls last; trimmed gid; team; loaded_at;
    remaining columns), across every season and team of the pitcher. A
    repeated row's first copy counts as earlier than its twin. ``keep`` names
    pitching columns to carry through.
    """
    h = starter_history(pitching)
    has = F.col("prior_rows") > 0
    return h.select(
        F.col("_gid").alias("gid"),
        "team",
        F.col("id").alias("starter_id"),
        F.col("_date").alias("date"),
        C.starter_era(F.col("prior_p_er"), F.col("prior_p_ipouts"), has).alias("sp_era"),
        C.starter_whip(F.col("prior_p_h"), F.col("prior_p_w"), F.col("prior_p_ipouts"), has).alias("sp_whip"),
        *keep,
    )


def team_rows(teamstats: DataFrame) -> DataFrame:
    """Team rows with normalized keys: gid, date, season, side and target."""
    return teamstats.select(
        "*",
        C.game_id("gid").alias("_gid"),
        C.game_date("date").alias("_date"),
        C.season_of_file("source_file").alias("_season"),
        C.side_flag("vishome").alias("_side"),
        C.win_target("win").alias("_target"),
    )


def team_game_features(teamstats: DataFrame, pitching: DataFrame | None, keep: Sequence[str] = (),
                       starts: DataFrame | None = None) -> DataFrame:
    """Pre-game form of every team row.

    Each team row is joined to its starts on (trimmed gid, team); a row with no
    start keeps the default starter values, and several starts multiply it.
    Within a team and season, ordered by (date, nulls last; gid; loaded_at;
    starter; remaining columns), each row gets the mean of each box-score count
    over its ten previous rows (0 when none), its earlier games, earlier wins
    and the win rate so far (0.5 before the opener).

    ``keep`` names other teamstats columns to carry through unchanged.
    ``starts`` may give an already computed :func:`starter_form` table in
    place of ``pitching``.
    A team-season holds one schedule's games, so this window is bounded no
    matter how many circuits the tables hold.
    """
    rows = team_rows(teamstats)
    starts = (starter_form(pitching) if starts is None else starts).select(
        F.col("gid").alias("_sgid"), F.col("team").alias("_steam"), "starter_id", "sp_era", "sp_whip"
    )
    joined = rows.join(
        starts, (rows["_gid"] == starts["_sgid"]) & (rows["team"] == starts["_steam"]), "left"
    ).select(
        rows["*"],
        "starter_id",
        F.coalesce("sp_era", F.lit(C.DEFAULT_ERA)).alias("sp_era"),
        F.coalesce("sp_whip", F.lit(C.DEFAULT_WHIP)).alias("sp_whip"),
    )
    rest = [c for c in teamstats.columns if c not in ("team", "gid", "loaded_at")]
    order = [
        F.col("_date").asc_nulls_last(), F.col("_gid"), F.col("loaded_at").asc_nulls_first(),
        F.col("starter_id").asc_nulls_first(), F.col("sp_era"), F.col("sp_whip"),
        *[F.col(c).asc_nulls_first() for c in rest], F.col("gid"),
    ]
    by_team = Window.partitionBy("team", "_season").orderBy(*order)
    last10 = by_team.rowsBetween(-ROLLING_GAMES, -1)
    earlier = by_team.rowsBetween(Window.unboundedPreceding, -1)
    cum_games = (F.row_number().over(by_team) - 1).cast("bigint")
    cum_wins = F.coalesce(F.sum("_target").over(earlier), F.lit(0)).cast("bigint")
    feats = joined.select(
        F.col("_gid").alias("gid"),
        "team",
        F.col("_date").alias("date"),
        F.col("_season").alias("season"),
        F.col("_side").alias("side"),
        F.col("_target").alias("target"),
        "starter_id",
        "sp_era",
        "sp_whip",
        *[F.coalesce(F.avg(s).over(last10), F.lit(0.0)).alias(f"roll_{s}") for s in ROLLING_STATS],
        cum_wins.alias("cum_wins"),
        cum_games.alias("cum_games"),
        *[F.col(k) for k in keep],
    )
    return feats.withColumn("pre_win_rate", C.win_rate(F.col("cum_wins"), F.col("cum_games"))).select(
        *TEAM_FEATURE_COLUMNS, *keep
    )


TEAM_FEATURE_COLUMNS = [
    "gid", "team", "date", "season", "side", "target", "starter_id", "sp_era", "sp_whip",
    *[f"roll_{s}" for s in ROLLING_STATS], "cum_wins", "cum_games", "pre_win_rate",
]


def _sql_order(cols, first):
    rest = [f"{c} ASC NULLS FIRST" for c in cols]
    return ", ".join([*first, *rest])


def _starter_form_sql() -> str:
    from diamondcast.functions import sql as Q

    rest = [c for c in Q.PITCHING_COLUMNS if c not in ("id", "gid", "team", "loaded_at")] + ["gid"]
    order = _sql_order(rest, ["_d ASC NULLS LAST", "_g", "team", "loaded_at"])
    frame = f"(PARTITION BY id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"""
SELECT _g AS gid, team, id AS starter_id, _d AS date,
       {Q.era('er', 'outs', 'n > 0')} AS sp_era,
       {Q.whip('hh', 'ww', 'outs', 'n > 0')} AS sp_whip
FROM (
  SELECT *, sum(p_er) OVER {frame} AS er, sum(p_ipouts) OVER {frame} AS outs,
         sum(p_h) OVER {frame} AS hh, sum(p_w) OVER {frame} AS ww, count(*) OVER {frame} AS n
  FROM (SELECT *, {Q.strip('gid')} AS _g, {Q.game_date('date')} AS _d FROM pitching WHERE p_seq = 1)
)
"""


def _team_game_features_sql() -> str:
    from diamondcast.functions import sql as Q

    rest = [c for c in Q.TEAMSTATS_COLUMNS if c not in ("team", "gid", "loaded_at")] + ["gid"]
    order = _sql_order(rest, ["_d ASC NULLS LAST", "_g", "loaded_at ASC NULLS FIRST", "starter_id ASC NULLS FIRST",
                              "sp_era", "sp_whip"])
    w = f"PARTITION BY team, _season ORDER BY {order}"
    rolls = ",\n       ".join(
        f"coalesce(avg({s}) OVER ({w} ROWS BETWEEN {ROLLING_GAMES} PRECEDING AND 1 PRECEDING), 0e0) AS roll_{s}"
        for s in ROLLING_STATS
    )
    wins = f"coalesce(sum(_target) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    games = f"(row_number() OVER ({w}) - 1)"
    return f"""
WITH sf AS ({STARTER_FORM_SQL}),
t AS (
  SELECT *, {Q.strip('gid')} AS _g, {Q.game_date('date')} AS _d, {Q.season()} AS _season,
         {Q.side()} AS _side, {Q.target()} AS _target
  FROM teamstats
),
j AS (
  SELECT t.*, sf.starter_id, coalesce(sf.sp_era, 4.5e0) AS sp_era, coalesce(sf.sp_whip, 1.35e0) AS sp_whip
  FROM t LEFT JOIN sf ON t._g = sf.gid AND t.team = sf.team
)
SELECT _g AS gid, team, _d AS date, _season AS season, _side AS side, _target AS target,
       starter_id, sp_era, sp_whip,
       {rolls},
       CAST({wins} AS BIGINT) AS cum_wins,
       CAST({games} AS BIGINT) AS cum_games,
       CASE WHEN {games} > 0 THEN {wins} / {games} ELSE 0.5e0 END AS pre_win_rate
FROM j
"""


# Plain SQL restating pre-game career ERA and WHIP of every start.
STARTER_FORM_SQL = _starter_form_sql()
# Plain SQL restating pre-game form of every team row.
TEAM_GAME_FEATURES_SQL = _team_game_features_sql()
