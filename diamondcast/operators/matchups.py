"""Pair each game's home and visitor rows.

A game is the set of team rows sharing a trimmed gid. Its home rows ('h') and
visitor rows ('v') are paired, each with each, so repeated or corrected
rows multiply, and a game missing a side gives no row. A gid holds a handful
of rows, so the groups are small however many games there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.functions import columns as C
from diamondcast.operators import history as H


def pair_sides(rows: DataFrame, key: str = "gid", side_col: str = "side") -> DataFrame:
    """Pair each game's home rows with its visitor rows.

    One shuffle brings a game's few rows together; its home rows and its visitor
    rows become two lists, and every pair of them a row. So whatever computes
    the rows runs once. Rows without a key or on neither side pair with nothing.
    """
    row = F.struct(*rows.columns)
    games = rows.where(F.col(key).isNotNull() & F.col(side_col).isin("h", "v")).groupBy(F.col(key).alias("_game")).agg(
        *[F.collect_list(F.when(F.col(side_col) == side, row)).alias(side) for side in ("h", "v")])
    paired = games.select(F.explode("h").alias("h"), "v").select("h", F.explode("v").alias("v"))
    return paired.select(
        *[F.col(f"h.{c}").alias(f"home_{c}") for c in rows.columns],
        *[F.col(f"v.{c}").alias(f"vis_{c}") for c in rows.columns],
    )


def matchup_pairs(teamstats: DataFrame) -> DataFrame:
    """One result row per home/visitor row pair of a game."""
    rows = H.team_rows(teamstats).select(
        F.col("_gid").alias("gid"), "team", F.col("_date").alias("date"),
        F.col("_season").alias("season"), F.col("_side").alias("side"),
        F.col("_target").alias("target"), F.col("b_r").alias("runs"),
    )
    return pair_sides(rows).select(
        F.col("home_gid").alias("gid"),
        "home_team", "vis_team", "home_date", "home_season",
        "home_target", "vis_target", "home_runs", "vis_runs",
    )


_SIDE_FEATURES = [
    "target", "starter_id", "sp_era", "sp_whip",
    *[f"roll_{s}" for s in H.ROLLING_STATS], "cum_wins", "cum_games", "pre_win_rate",
]

MATCHUP_COLUMNS = [
    "home_gid", "vis_gid", "home_team", "vis_team", "home_date", "vis_date", "home_season", "vis_season",
    *[f"home_{c}" for c in _SIDE_FEATURES], *[f"vis_{c}" for c in _SIDE_FEATURES],
]


def build_matchups(teamstats: DataFrame, pitching: DataFrame, passthrough: bool = False) -> DataFrame:
    """One pre-game feature row per home/visitor pair of every game.

    With ``passthrough``, every other teamstats column is carried under both
    prefixes after the feature columns.
    """
    used = {"gid", "team", "date"}
    extra: Sequence[str] = [c for c in teamstats.columns if c not in used] if passthrough else []
    paired = pair_sides(H.team_game_features(teamstats, pitching, keep=extra))
    tail = [f"home_{c}" for c in extra] + [f"vis_{c}" for c in extra]
    return paired.select(*MATCHUP_COLUMNS, *tail)


# What stored matchups of older layouts lack: the day and starter values that stand in.
UNDATED = dt.date(2024, 1, 1)
STARTER_DEFAULTS = {f"{side}_{name}": value for side in ("home", "vis")
                    for name, value in (("sp_era", C.DEFAULT_ERA), ("sp_whip", C.DEFAULT_WHIP))}


def upgrade_matchups(stored: DataFrame) -> DataFrame:
    """Add the date, season and starter columns that a stored matchups table of an older layout lacks.

    An absent date is the table's ``date``, or else 1 January 2024. An absent
    season is the year of the game's date, 0 where that is NULL. Absent ERA and WHIP
    columns take the default starter values. Present columns keep their values,
    so a table in the current layout comes back unchanged.
    """
    def absent(columns: dict) -> dict:
        return {name: value for name, value in columns.items() if name not in stored.columns}

    day = F.col("date").cast("date") if "date" in stored.columns else F.lit(UNDATED)
    dated = stored.withColumns(absent({"home_date": day, "vis_date": day}))
    seasons = {f"{side}_season": F.coalesce(F.year(f"{side}_date"), F.lit(0)) for side in ("home", "vis")}
    return dated.withColumns(absent(seasons)).withColumns(
        absent({name: F.lit(value) for name, value in STARTER_DEFAULTS.items()}))


def team_game_log(matchups: DataFrame) -> DataFrame:
    """Long form of the matchups: one row per game and side, that side's state.

    Built with one ``inline`` over a two-element array, so both sides come from
    a single pass over the matchups without a union or a second scan.
    """
    stats = ["target", "pre_win_rate", "roll_b_r", "roll_p_r", "roll_b_h", "roll_d_e", "sp_era", "sp_whip"]

    def side(prefix: str, name: str):
        return F.struct(
            F.col(f"{prefix}_team").alias("team"), F.lit(name).alias("side"),
            *[F.col(f"{prefix}_{s}").alias(s) for s in stats],
        )

    return matchups.select(
        F.col("home_gid").alias("gid"), F.col("home_date").alias("date"), F.col("home_season").alias("season"),
        F.inline(F.array(side("home", "home"), side("vis", "vis"))),
    ).select("gid", "team", "side", "date", "season", *stats)


def one_sided_games(teamstats: DataFrame) -> DataFrame:
    """Games with rows that lack a home row or a visitor row."""
    rows = H.team_rows(teamstats)
    return (
        rows.groupBy(F.col("_gid").alias("gid"))
        .agg(
            F.min("_season").alias("season"),
            F.max((F.col("_side") == "h").cast("int")).alias("_h"),
            F.max((F.col("_side") == "v").cast("int")).alias("_v"),
            F.sort_array(F.collect_set("team")).alias("teams"),
        )
        .where((F.coalesce("_h", F.lit(0)) == 0) | (F.coalesce("_v", F.lit(0)) == 0))
        .select("gid", "season", (F.coalesce("_h", F.lit(0)) == 1).alias("has_home"),
                (F.coalesce("_v", F.lit(0)) == 1).alias("has_vis"), "teams")
    )


def _sql():
    from diamondcast.functions import sql as Q

    rows = (f"SELECT {Q.strip('gid')} AS gid, team, {Q.game_date('date')} AS date, {Q.season()} AS season, "
            f"{Q.side()} AS side, {Q.target()} AS target, b_r AS runs FROM teamstats")
    pairs = f"""
WITH r AS ({rows})
SELECT h.gid, h.team AS home_team, v.team AS vis_team, h.date AS home_date, h.season AS home_season,
       h.target AS home_target, v.target AS vis_target, h.runs AS home_runs, v.runs AS vis_runs
FROM r h JOIN r v ON h.gid = v.gid AND h.side = 'h' AND v.side = 'v'
"""
    sel = ", ".join(
        ["h.gid AS home_gid", "v.gid AS vis_gid", "h.team AS home_team", "v.team AS vis_team",
           "h.date AS home_date", "v.date AS vis_date", "h.season AS home_season", "v.season AS vis_season"]
        + [f"h.{c} AS home_{c}" for c in _SIDE_FEATURES] + [f"v.{c} AS vis_{c}" for c in _SIDE_FEATURES]
    )
    build = f"""
WITH f AS ({H.TEAM_GAME_FEATURES_SQL})
SELECT {sel}
FROM f h JOIN f v ON h.gid = v.gid AND h.side = 'h' AND v.side = 'v'
"""
    stats = ["target", "pre_win_rate", "roll_b_r", "roll_p_r", "roll_b_h", "roll_d_e", "sp_era", "sp_whip"]
    log = f"""
WITH m AS ({build})
SELECT home_gid AS gid, home_team AS team, 'home' AS side, home_date AS date, home_season AS season,
       {', '.join(f'home_{s} AS {s}' for s in stats)} FROM m
UNION ALL
SELECT home_gid AS gid, vis_team AS team, 'vis' AS side, home_date AS date, home_season AS season,
       {', '.join(f'vis_{s} AS {s}' for s in stats)} FROM m
"""
    one_sided = f"""
WITH r AS (SELECT {Q.strip('gid')} AS gid, team, {Q.side()} AS side, {Q.season()} AS season FROM teamstats)
SELECT gid, min(season) AS season, bool_or(coalesce(side = 'h', false)) AS has_home,
       bool_or(coalesce(side = 'v', false)) AS has_vis, list_sort(list_distinct(list(team))) AS teams
FROM r GROUP BY gid
HAVING NOT bool_or(coalesce(side = 'h', false)) OR NOT bool_or(coalesce(side = 'v', false))
"""
    return pairs, build, log, one_sided


# Plain SQL restating home/visitor row pairs of every game; the stored matchups
# table; its long form; games missing a side.
MATCHUP_PAIRS_SQL, MATCHUP_FEATURE_BUILD_SQL, TEAM_GAME_LOG_SQL, ONE_SIDED_GAMES_SQL = _sql()
