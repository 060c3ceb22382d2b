"""Season tables: summaries, standings, division ranks, seeds and leaderboards.

All of these aggregate first and rank afterwards, so every window runs over
a circuit's teams (30 rows per circuit, season and scenario), never over game
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C
from diamondcast.operators import history as H

# Length of the season that projected wins are scaled to.
SEASON_GAMES = 162


def team_season_summary(teamstats: DataFrame) -> DataFrame:
    """Games, home games, wins and runs per team and season (usable sides only)."""
    rows = H.team_rows(teamstats).where(F.col("_side").isin("h", "v"))
    return (
        rows.groupBy("team", F.col("_season").alias("season"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum((F.col("_side") == "h").cast("long")).alias("home_games"),
            F.sum(F.col("_target").cast("long")).alias("wins"),
            F.coalesce(F.sum("b_r"), F.lit(0)).cast("long").alias("runs_for"),
            F.coalesce(F.sum("p_r"), F.lit(0)).cast("long").alias("runs_against"),
        )
        .withColumn("win_pct", F.col("wins") / F.col("games"))
    )


def pythagorean_vs_actual(summary: DataFrame) -> DataFrame:
    """Actual wins against the wins that runs scored and allowed predict."""
    pyth = C.pythagorean_guarded(F.col("runs_for").cast("double"), F.col("runs_against").cast("double"))
    return summary.select(
        "team", "season", "games", "wins", pyth.alias("pyth_pct"),
    ).withColumn("expected_wins", F.col("pyth_pct") * F.col("games")).withColumn(
        "luck", F.col("wins") - F.col("expected_wins")
    )


def home_win_rate(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Share of paired games won by the home side, per circuit and season."""
    listed = teams.select("circuit_id", F.col("team").alias("home_team"))
    return (
        pairs.join(listed, "home_team", "inner")
        .groupBy("circuit_id", F.col("home_season").alias("season"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(F.col("home_target").cast("long")).alias("home_wins"),
            F.sum(F.col("vis_target").cast("long")).alias("vis_wins"),
        )
        .withColumn("home_share", F.col("home_wins") / F.col("games"))
    )


def side_results(games: DataFrame, keys: Sequence[str], winner_flags: tuple[str, str]) -> DataFrame:
    """(keys, team, won) for both sides of each game, from one pass."""
    hw, vw = winner_flags
    return games.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), (F.col(hw) == 1).alias("won")),
            F.struct(F.col("vis_team").alias("team"), (F.col(vw) == 1).alias("won")),
        )),
    )


def standings(results: DataFrame, teams: DataFrame, keys: Sequence[str], circuit_keys: DataFrame) -> DataFrame:
    """Wins and games of every listed team for each key combination.

    ``results`` has (keys, team, won); ``circuit_keys`` has (circuit_id,
    keys) naming which key combinations each circuit gets rows for. Winless
    and idle listed teams get zeros; unlisted teams get no row.
    """
    counts = results.groupBy(*keys, "team").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("won").cast("long")).alias("wins")
    )
    grid = circuit_keys.join(teams.select("circuit_id", "team"), "circuit_id", "inner")
    return grid.join(counts, [*keys, "team"], "left").select(
        "circuit_id", *keys, "team",
        F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
    )


def season_standings(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season wins and games of every circuit team in every season."""
    seasons = (
        pairs.select(F.col("home_team").alias("team"), F.col("home_season").alias("season"))
        .distinct()
        .join(teams.select("circuit_id", "team"), "team", "inner")
        .select("circuit_id", "season")
        .distinct()
    )
    results = side_results(pairs.withColumnRenamed("home_season", "season"), ["season"],
                           ("home_target", "vis_target"))
    return standings(results, teams, ["season"], seasons)


def division_ranks(table: DataFrame, teams: DataFrame, keys: Sequence[str] = ("season",)) -> DataFrame:
    """Rank within each division by wins (ties by hierarchy order)."""
    dims = teams.select("circuit_id", "team", "league", "division", "team_ord")
    ranked = table.join(dims, ["circuit_id", "team"], "inner")
    w = Window.partitionBy("circuit_id", *keys, "league", "division").orderBy(F.desc("wins"), "team_ord")
    return ranked.withColumn("div_rank", F.row_number().over(w).cast("int")).select(
        "circuit_id", *keys, "league", "division", "team", "team_ord", "wins", "div_rank",
        (F.col("div_rank") == 1).alias("is_winner"),
    )


def playoff_seeds(ranks: DataFrame, keys: Sequence[str] = ("season",), wild_cards: int = 3) -> DataFrame:
    """Division winners first, then the best ``wild_cards`` other teams.

    A league with fewer than ``wild_cards`` non-winners gets no seeds.
    """
    grp = ["circuit_id", *keys, "league"]
    w = Window.partitionBy(*grp, "is_winner").orderBy(F.desc("wins"), "team_ord")
    per_league = Window.partitionBy(*grp)
    x = ranks.withColumn("_r", F.row_number().over(w)).withColumn(
        "_winners", F.sum(F.col("is_winner").cast("int")).over(per_league)
    ).withColumn("_pool", F.sum((~F.col("is_winner")).cast("int")).over(per_league))
    seed = F.when(F.col("is_winner"), F.col("_r")).otherwise(F.col("_winners") + F.col("_r"))
    return (
        x.where((F.col("_pool") >= wild_cards) & (F.col("is_winner") | (F.col("_r") <= wild_cards)))
        .select(*grp, seed.cast("int").alias("seed"), "team", "wins")
    )


def top_teams(table: DataFrame, keys: Sequence[str] = ("season",), k: int = 5) -> DataFrame:
    """The ``k`` teams with most wins per circuit and key (ties by code)."""
    w = Window.partitionBy("circuit_id", *keys).orderBy(F.desc("wins"), "team")
    return (
        table.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("circuit_id", *keys, "rank", "team", "wins")
    )


def team_picker_list(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team that hosted a paired game, labelled, numbered by code.

    Teams are numbered within the first two characters of their code, and the
    teams before those are added, so no task has to see all of them.
    """
    hosts = pairs.select(F.col("home_team").alias("team")).distinct()
    labels = teams.select("team", F.concat_ws(" ", "league", "division").alias("label"))
    out = hosts.join(labels, "team", "left").withColumn("label", F.coalesce("label", F.lit("Unknown")))
    out = out.withColumn("_start", F.substring("team", 1, 2))
    before = Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = out.groupBy("_start").agg(F.count(F.lit(1)).alias("_n")).select(
        "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_start").orderBy("team"))
    return out.withColumn("_place", within).join(offsets, "_start").select(
        (F.col("_before") + F.col("_place")).cast("int").alias("position"),
        "team", "label", F.concat(F.col("team"), F.lit(" ("), F.col("label"), F.lit(")")).alias("display"),
    )


def expected_points(scored: DataFrame, keys: Sequence[str] = ("circuit_id",)) -> DataFrame:
    """Credit p to the home team and 1 − p to the visitor; sum per team."""
    return (
        scored.select(*keys, F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("p_home").alias("pts")),
            F.struct(F.col("vis_team").alias("team"), (F.lit(1.0) - F.col("p_home")).alias("pts")),
        )))
        .groupBy(*keys, "team")
        .agg(F.sum("pts").alias("score"))
    )


def leaderboard(points: DataFrame, keys: Sequence[str] = ("circuit_id",)) -> DataFrame:
    """Rank by score and scale it to projected wins over a 162-game season."""
    per = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("score"), "team")
    n = F.count(F.lit(1)).over(per)
    return points.select(
        *keys, F.row_number().over(w).cast("int").alias("rank"), "team", "score",
        F.try_divide(F.col("score") * F.lit(float(SEASON_GAMES)), F.lit(2.0) * (n - 1)).alias("proj_wins"),
    )


def final_wins(table: DataFrame, to_come: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's wins so far plus those expected from the games to come, ranked within its division.

    ``table`` has (circuit_id, team, games, wins); ``to_come`` has one row per pair
    of teams that still meets: (home_team, vis_team, meetings, p_home).
    """
    expected = F.col("meetings") * F.col("p_home")
    left = to_come.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), "meetings", expected.alias("more")),
        F.struct(F.col("vis_team").alias("team"), "meetings", (F.col("meetings") - expected).alias("more")),
    ))).groupBy("team").agg(F.sum("meetings").alias("games_left"), F.sum("more").alias("more"))
    dims = teams.select("circuit_id", "team", "league", "division", "team_ord")
    rows = table.join(left, "team", "left").join(dims, ["circuit_id", "team"]).withColumn(
        "expected_wins", F.col("wins") + F.coalesce("more", F.lit(0.0)))
    w = Window.partitionBy("circuit_id", "league", "division").orderBy(F.desc("expected_wins"), "team_ord")
    return rows.select("circuit_id", "team", "games", "wins",
                       F.coalesce("games_left", F.lit(0)).cast("long").alias("games_left"), "expected_wins",
                       F.row_number().over(w).cast("int").alias("div_rank"))


def projected_and_actual(projected: DataFrame, table: DataFrame) -> DataFrame:
    """Projected wins and rank per (circuit_id, season, team) beside the team's games, wins and rank in the standings."""
    w = Window.partitionBy("circuit_id", "season").orderBy(F.desc("wins"), "team")
    return projected.join(table, ["circuit_id", "season", "team"]).select(
        "circuit_id", "season", "team", "proj_wins", "proj_rank", "games", "wins",
        F.row_number().over(w).cast("int").alias("actual_rank"))


def _sql():
    from diamondcast.functions import sql as Q
    from diamondcast.operators.matchups import MATCHUP_PAIRS_SQL

    summary = f"""
SELECT team, {Q.season()} AS season, count(*) AS games,
       CAST(sum(CASE WHEN {Q.side()} = 'h' THEN 1 ELSE 0 END) AS BIGINT) AS home_games,
       CAST(sum({Q.target()}) AS BIGINT) AS wins,
       CAST(coalesce(sum(b_r), 0) AS BIGINT) AS runs_for,
       CAST(coalesce(sum(p_r), 0) AS BIGINT) AS runs_against,
       sum({Q.target()}) / count(*) AS win_pct
FROM teamstats WHERE {Q.side()} IN ('h', 'v')
GROUP BY team, {Q.season()}
"""
    pyth = f"""
WITH s AS ({summary}), p AS (
  SELECT *, {Q.pyth_guarded('CAST(runs_for AS DOUBLE)', 'CAST(runs_against AS DOUBLE)')} AS pyth_pct FROM s
)
SELECT team, season, games, wins, pyth_pct, pyth_pct * games AS expected_wins, wins - pyth_pct * games AS luck FROM p
"""
    ct = f"ct AS ({Q.CIRCUIT_TEAMS})"
    pairs = f"pr AS ({MATCHUP_PAIRS_SQL})"
    home = f"""
WITH {ct}, {pairs}
SELECT ct.circuit_id, pr.home_season AS season, count(*) AS games,
       CAST(sum(home_target) AS BIGINT) AS home_wins, CAST(sum(vis_target) AS BIGINT) AS vis_wins,
       sum(home_target) / count(*) AS home_share
FROM pr JOIN ct ON pr.home_team = ct.team
GROUP BY ct.circuit_id, pr.home_season
"""
    standings = f"""
{ct}, {pairs},
cs AS (SELECT DISTINCT ct.circuit_id, pr.home_season AS season FROM pr JOIN ct ON pr.home_team = ct.team),
res AS (
  SELECT home_season AS season, home_team AS team, home_target = 1 AS won FROM pr
  UNION ALL SELECT home_season, vis_team, vis_target = 1 FROM pr
),
cnt AS (SELECT season, team, count(*) AS games, sum(CASE WHEN won THEN 1 ELSE 0 END) AS wins FROM res GROUP BY ALL),
st AS (
  SELECT cs.circuit_id, cs.season, ct.team, CAST(coalesce(cnt.games, 0) AS BIGINT) AS games,
         CAST(coalesce(cnt.wins, 0) AS BIGINT) AS wins
  FROM cs JOIN ct ON cs.circuit_id = ct.circuit_id
  LEFT JOIN cnt ON cnt.season = cs.season AND cnt.team = ct.team
)"""
    season_standings = f"WITH {standings} SELECT * FROM st"
    ranks_cte = f"""{standings},
rk AS (
  SELECT st.circuit_id, st.season, ct.league, ct.division, st.team, ct.team_ord, st.wins,
         CAST(row_number() OVER (PARTITION BY st.circuit_id, st.season, ct.league, ct.division
                                 ORDER BY st.wins DESC, ct.team_ord) AS INTEGER) AS div_rank
  FROM st JOIN ct ON st.circuit_id = ct.circuit_id AND st.team = ct.team
)"""
    ranks = f"WITH {ranks_cte} SELECT *, div_rank = 1 AS is_winner FROM rk"
    seeds = f"""WITH {ranks_cte},
x AS (
  SELECT *, div_rank = 1 AS w,
         row_number() OVER (PARTITION BY circuit_id, season, league, div_rank = 1 ORDER BY wins DESC, team_ord) AS r,
         sum(CASE WHEN div_rank = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY circuit_id, season, league) AS nw,
         sum(CASE WHEN div_rank = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY circuit_id, season, league) AS np
  FROM rk
)
SELECT circuit_id, season, league, CAST(CASE WHEN w THEN r ELSE nw + r END AS INTEGER) AS seed, team, wins
FROM x WHERE np >= 3 AND (w OR r <= 3)
"""
    top = f"""WITH {standings}
SELECT circuit_id, season, rank, team, wins FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY circuit_id, season ORDER BY wins DESC, team) AS INTEGER) AS rank
  FROM st) WHERE rank <= 5
"""
    picker = f"""
WITH {ct}, {pairs},
h AS (SELECT DISTINCT home_team AS team FROM pr),
l AS (SELECT h.team, coalesce(ct.league || ' ' || ct.division, 'Unknown') AS label FROM h LEFT JOIN ct ON h.team = ct.team)
SELECT CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS position, team, label,
       team || ' (' || label || ')' AS display FROM l
"""
    return summary, pyth, home, season_standings, ranks, seeds, top, picker


# Plain SQL restating season summary, Pythagorean comparison, home advantage,
# standings, division ranks, seeds, top five, team picker list.
(TEAM_SEASON_SUMMARY_SQL, PYTHAGOREAN_VS_ACTUAL_SQL, HOME_WIN_RATE_SQL, SEASON_STANDINGS_SQL, DIVISION_RANKS_SQL,
 PLAYOFF_SEEDS_SQL, TOP_TEAMS_SQL, TEAM_PICKER_LIST_SQL) = _sql()
