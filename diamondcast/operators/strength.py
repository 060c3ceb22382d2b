"""Strength of teams from their results and the opponents they met.

A team of strength s beats one of strength t with chance s / (s + t). Strengths are
those under which every team wins as often as it did. Each team also has one drawn
game against an opponent of strength 1, which keeps strengths finite and makes
them comparable between teams that never met.

Spark reduces the games to one row per pair of teams. A circuit's season then is a
small system of equations, one for each of its teams, and all seasons of all
circuits are solved side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest relative change of a strength in the last step, and steps before giving up.
PRECISION = 1e-10
STEPS = 200


def solve_strengths(games: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Strengths that explain the wins, for a symmetric matrix of games between teams.

    Newton's method on the logarithms. A step changes no strength by more than a
    factor of e, so it doesn't overshoot where a team won or lost everything.
    """
    x = np.zeros(len(wins))
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(x[None, :] - x[:, None]))
        draw = 1 / (1 + np.exp(-x))
        missing = wins + 0.5 - (games * chance).sum(1) - draw
        slope = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(slope.sum(1) + draw * (1 - draw)) - slope, missing)
        x += step / max(1, np.abs(step).max())
        if np.abs(step).max() < PRECISION:
            return np.exp(x)
    raise ArithmeticError(f"strengths of {len(wins)} teams did not settle")


def _season(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, at = np.unique(pairs[["first", "second"]].to_numpy().astype(str), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    games, wins = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    np.add.at(games, (a, b), pairs["games"])
    np.add.at(wins, a, pairs["first_wins"])
    np.add.at(wins, b, pairs["games"] - pairs["first_wins"])
    games += games.T
    return pd.DataFrame({
        "circuit_id": pairs["circuit_id"].iloc[0], "season": pairs["season"].iloc[0], "team": teams,
        "games": games.sum(1).astype("int64"), "wins": wins.astype("int64"), "strength": solve_strengths(games, wins),
    })


def schedule_strength(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """(circuit_id, season, team, games, wins, strength) from paired games within circuits.

    Games count between two different teams of one circuit, when exactly one side
    carries a win. Repeated rows count each. Teams without such a game have no row.
    """
    home = teams.select("circuit_id", F.col("team").alias("home_team"))
    vis = teams.select("circuit_id", F.col("team").alias("vis_team"))
    decided = pairs.where((F.col("home_target") + F.col("vis_target") == 1) & (F.col("home_team") != F.col("vis_team")))
    inside = decided.join(home, "home_team").join(vis, ["circuit_id", "vis_team"])
    winner = F.when(F.col("home_target") == 1, F.col("home_team")).otherwise(F.col("vis_team"))
    met = inside.select("circuit_id", F.col("home_season").alias("season"), F.least("home_team", "vis_team").alias("first"),
                        F.greatest("home_team", "vis_team").alias("second"), winner.alias("winner"))
    table = met.groupBy("circuit_id", "season", "first", "second").agg(
        F.count(F.lit(1)).alias("games"), F.sum((F.col("winner") == F.col("first")).cast("long")).alias("first_wins"))
    return table.groupBy("circuit_id", "season").applyInPandas(
        _season, "circuit_id long, season int, team string, games long, wins long, strength double")
