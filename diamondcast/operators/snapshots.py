"""Current state of each team, taken from its latest appearances in a season.

An appearance is one side of a matchup row. The latest one is found with a
``max_by`` aggregation over an ordering struct, so each task pre-reduces its
rows before the shuffle and no window over game rows is needed; the five
latest use a ranking window that Spark plans as a group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C
from diamondcast.operators import matchups as M
from diamondcast.operators.features import DEFAULT_STATE

STATE_STATS = ["pre_win_rate", "roll_b_r", "roll_p_r", "roll_b_h", "roll_d_e"]
DEFAULT_SEASON = 2024


def appearances(matchups: DataFrame, season: int) -> DataFrame:
    """Both sides of the season's matchups (season matched to home_season)."""
    return M.team_game_log(matchups.where(F.col("home_season") == season))


def _latest_key(*tail: str):
    # Ascending (date nulls last, gid, tail...): a NULL date sorts as latest.
    return F.struct(F.col("date").isNull().alias("_nd"), "date", "gid", *tail)


def latest_state(apps: DataFrame) -> DataFrame:
    """Per team: the five state stats of its latest appearance."""
    best = apps.groupBy("team").agg(
        F.max_by(F.struct(*STATE_STATS), _latest_key(*STATE_STATS)).alias("s")
    )
    return best.select("team", *[F.col(f"s.{c}").alias(c) for c in STATE_STATS])


def latest_team_state(matchups: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Each team's latest pre-game state in ``season`` plus the guarded ratio."""
    return latest_state(appearances(matchups, season)).withColumn(
        "pyth", C.pythagorean_guarded("roll_b_r", "roll_p_r")
    )


def closing_states(matchups: DataFrame) -> DataFrame:
    """Each team's latest pre-game state of every season, with the guarded ratio, in one pass."""
    best = M.team_game_log(matchups).groupBy("season", "team").agg(
        F.max_by(F.struct(*STATE_STATS), _latest_key(*STATE_STATS)).alias("s"))
    return best.select("season", "team", "s.*").withColumn("pyth", C.pythagorean_guarded("roll_b_r", "roll_p_r"))


def last_n(apps: DataFrame, n: int = 5, tail: tuple[str, ...] = ("sp_era", "sp_whip")) -> DataFrame:
    """Each team's ``n`` latest appearances, ranked from 1 (latest)."""
    # The reverse of ascending (date nulls last, gid, tail...).
    order = [F.col("date").desc_nulls_first(), F.col("gid").desc(), *[F.col(t).desc() for t in tail]]
    w = Window.partitionBy("team").orderBy(*order)
    return apps.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def last_five_games(matchups: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    return last_n(appearances(matchups, season)).select("team", "rank", "gid", "date", "sp_era", "sp_whip")


def recent_starter_form(matchups: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean starter ERA and WHIP over each team's five latest appearances."""
    return (
        last_n(appearances(matchups, season))
        .groupBy("team")
        .agg(F.count(F.lit(1)).cast("int").alias("games"), F.avg("sp_era").alias("sp_era"),
             F.avg("sp_whip").alias("sp_whip"))
    )


def team_snapshot(matchups: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """State of every team that ever hosted a game, for match prediction.

    Form comes from the latest appearance of ``season``, starter quality from
    the mean over the five latest; a team idle that season gets the defaults.
    """
    apps = appearances(matchups, season)
    teams = matchups.select(F.col("home_team").alias("team")).distinct()
    state = latest_state(apps)
    form = (
        last_n(apps, tail=(*STATE_STATS, "sp_era", "sp_whip"))
        .groupBy("team").agg(F.avg("sp_era").alias("sp_era"), F.avg("sp_whip").alias("sp_whip"))
    )
    out = teams.join(state, "team", "left").join(form, "team", "left")
    cols = [*STATE_STATS, "sp_era", "sp_whip"]
    return out.select("team", *[F.coalesce(F.col(c), F.lit(DEFAULT_STATE[c])).alias(c) for c in cols])


def _sql():
    from diamondcast.functions import sql as Q
    from diamondcast.operators.matchups import TEAM_GAME_LOG_SQL

    apps = f"a AS (SELECT * FROM ({TEAM_GAME_LOG_SQL}) WHERE season = {DEFAULT_SEASON})"
    stats = ", ".join(STATE_STATS)
    latest_order = f"date IS NULL, date, gid, {stats}"
    latest = f"""WITH {apps},
l AS (SELECT team, {', '.join(f'arg_max({s}, ({latest_order})) AS {s}' for s in STATE_STATS)} FROM a GROUP BY team)"""
    state = f"{latest} SELECT *, {Q.pyth_guarded('roll_b_r', 'roll_p_r')} AS pyth FROM l"
    five = f"""WITH {apps}
SELECT team, rank, gid, date, sp_era, sp_whip FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY team ORDER BY date DESC NULLS FIRST, gid DESC, sp_era DESC,
                                    sp_whip DESC) AS INTEGER) AS rank FROM a) WHERE rank <= 5"""
    recent = f"""WITH f AS ({five})
SELECT team, CAST(count(*) AS INTEGER) AS games, avg(sp_era) AS sp_era, avg(sp_whip) AS sp_whip FROM f GROUP BY team"""
    snap = f"""{latest},
f AS (SELECT team, avg(sp_era) AS sp_era, avg(sp_whip) AS sp_whip FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY date DESC NULLS FIRST, gid DESC,
         {', '.join(f'{s} DESC' for s in STATE_STATS)}, sp_era DESC, sp_whip DESC) AS r FROM a) WHERE r <= 5 GROUP BY team),
t AS (SELECT DISTINCT team FROM ({TEAM_GAME_LOG_SQL}) WHERE side = 'home')
SELECT t.team, coalesce(l.pre_win_rate, 0.5e0) AS pre_win_rate, coalesce(l.roll_b_r, 4e0) AS roll_b_r,
       coalesce(l.roll_p_r, 4e0) AS roll_p_r, coalesce(l.roll_b_h, 8e0) AS roll_b_h,
       coalesce(l.roll_d_e, 0.5e0) AS roll_d_e, coalesce(f.sp_era, 4.5e0) AS sp_era,
       coalesce(f.sp_whip, 1.35e0) AS sp_whip
FROM t LEFT JOIN l ON t.team = l.team LEFT JOIN f ON t.team = f.team"""
    return state, five, recent, snap


# Plain SQL restating latest team state, five latest appearances, recent starter
# form and the team snapshot of the default season.
LATEST_TEAM_STATE_SQL, LAST_FIVE_GAMES_SQL, RECENT_STARTER_FORM_SQL, TEAM_SNAPSHOT_SQL = _sql()
