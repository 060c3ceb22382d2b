"""The team dimension: each circuit's league and division hierarchy as rows.

The circuits table is one row per circuit with a nested ``leagues`` list, so
the dimension holds 30 rows per circuit: it grows with the number of circuits,
never with the game logs. Joins to it are on team code; Spark broadcasts it
only when its statistics show it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from diamondcast.functions import columns as C


def circuit_teams(circuits: DataFrame) -> DataFrame:
    """(circuit_id, circuit_code, team, league, division, team_ord) per listed team.

    team_ord is the 0-based position of the team when the circuit's leagues,
    their divisions and their teams are read in list order.
    """
    leagues = circuits.select(
        "circuit_id", "circuit_code", F.posexplode("leagues").alias("l_pos", "l")
    )
    divisions = leagues.select(
        "circuit_id", "circuit_code", "l_pos", F.col("l.league").alias("league"),
        F.posexplode("l.divisions").alias("d_pos", "d"),
    )
    teams = divisions.select(
        "circuit_id", "circuit_code", "l_pos", "d_pos", "league",
        F.col("d.division").alias("division"),
        F.posexplode("d.teams").alias("t_pos", "team"),
    )
    # The position is a running count inside one circuit's hierarchy: a
    # window over at most a few dozen rows per circuit.
    order = Window.partitionBy("circuit_id").orderBy("l_pos", "d_pos", "t_pos")
    return teams.select(
        "circuit_id", "circuit_code", "team", "league", "division",
        (F.row_number().over(order) - 1).cast("int").alias("team_ord"),
    )


def division_label(league: str = "league", division: str = "division"):
    return F.concat_ws(" ", F.col(league), F.col(division))


def team_dimension(circuits: DataFrame, team_names: DataFrame) -> DataFrame:
    """One row per listed team with its order, division label and English name."""
    english = (
        team_names.where(F.col("lang") == "en")
        .select("team", C.strip_space("name").alias("name"))
        .dropDuplicates(["team"])
    )
    dim = circuit_teams(circuits).withColumn("label", division_label())
    return (
        dim.join(english, "team", "left")
        .select(
            "circuit_id", "team", "league", "division", "team_ord", "label", "name",
            F.concat(F.col("team"), F.lit(" ("), F.col("label"), F.lit(")")).alias("display"),
        )
    )


TEAM_DIMENSION_SQL = """
WITH l AS (
  SELECT circuit_id, unnest(range(len(leagues))) AS li, unnest(leagues) AS lg FROM circuits
), d AS (
  SELECT circuit_id, li, lg.league AS league, unnest(range(len(lg.divisions))) AS di,
         unnest(lg.divisions) AS dv FROM l
), t AS (
  SELECT circuit_id, li, di, league, dv.division AS division,
         unnest(range(len(dv.teams))) AS ti, unnest(dv.teams) AS team FROM d
), dim AS (
  SELECT circuit_id, team, league, division,
         CAST(row_number() OVER (PARTITION BY circuit_id ORDER BY li, di, ti) - 1 AS INTEGER) AS team_ord,
         league || ' ' || division AS label
  FROM t
), en AS (
  SELECT team, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name
  FROM team_names WHERE lang = 'en'
)
SELECT dim.circuit_id, dim.team, league, division, team_ord, label, en.name,
       dim.team || ' (' || label || ')' AS display
FROM dim LEFT JOIN en ON en.team = dim.team
"""
