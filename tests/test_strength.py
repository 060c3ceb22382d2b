"""Schedule-adjusted strength on small seasons that the tests make up."""

import datetime as dt

import numpy as np
import pytest

from diamondcast.operators import strength as SR

PAIRS = ("gid string, home_team string, vis_team string, home_date date, home_season int, home_target int, "
         "vis_target int, home_runs long, vis_runs long")


def season(spark, games):
    rows = [(f"g{i}", h, v, dt.date(2024, 5, 1), 2024, a, b, 1, 1) for i, (h, v, a, b) in enumerate(games)]
    teams = spark.createDataFrame([(1, t) for t in "ABCD"] + [(2, t) for t in "XY"], "circuit_id long, team string")
    return {r["team"]: r for r in SR.schedule_strength(spark.createDataFrame(rows, PAIRS), teams).collect()}


def test_two_teams_by_hand(spark):
    # Strengths a and 1/a; a solves w + 1/2 = 6 a/(a + 1/a) + a/(a + 1). With 3 wins of 6 that is a = 1.
    even = season(spark, [("A", "B", 1, 0), ("B", "A", 1, 0)] * 3)
    assert [(even[t]["games"], even[t]["wins"], round(even[t]["strength"], 9)) for t in "AB"] == [(6, 3, 1.0)] * 2
    one = season(spark, [("A", "B", 1, 0)])
    a, b = one["A"]["strength"], one["B"]["strength"]
    assert a * b == pytest.approx(1) and 1.5 == pytest.approx(a / (a + b) + a / (a + 1), rel=1e-9)


def test_strengths_solve_their_equations(spark):
    games = [("A", "B", 1, 0)] * 40 + [("B", "C", 0, 1), ("C", "D", 1, 0), ("D", "A", 0, 1), ("X", "Y", 1, 0)]
    ignored = [("A", "A", 1, 0), ("A", "X", 1, 0), ("B", "C", 0, 0), ("A", "guest", 1, 0), ("C", "D", 1, 1)]
    found = season(spark, games + ignored)
    s = {t: r["strength"] for t, r in found.items()}
    for team, row in found.items():
        met = [(v if h == team else h) for h, v, *_ in games if team in (h, v)]
        assert row["games"] == len(met)
        expected = sum(s[team] / (s[team] + s[o]) for o in met) + s[team] / (s[team] + 1)
        assert expected == pytest.approx(row["wins"] + 0.5, abs=1e-8)
    assert np.mean([s[t] / (s[t] + 1) for t in "ABCD"]) == pytest.approx(0.5)
    turned = season(spark, [(v, h, b, a) for h, v, a, b in games])
    assert {t: r["strength"] for t, r in turned.items()} == pytest.approx(s)


def test_many_lopsided_games_settle():
    games = np.array([[0, 5000, 0], [5000, 0, 1], [0, 1, 0]], float)
    s = SR.solve_strengths(games, np.array([5000.0, 1, 0]))
    assert s[0] > s[1] > s[2] > 0
