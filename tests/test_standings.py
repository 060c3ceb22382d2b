from diamondcast.operators import standings as ST


def teams_table(spark):
    # Made-up hierarchy: T00-T14 in league AL (East, Central, West), T15-T29 in NL.
    rows = []
    for t in range(30):
        rows.append((1, f"T{t:02d}", "AL" if t < 15 else "NL",
                     ["East", "Central", "West"][(t % 15) // 5], t))
    return spark.createDataFrame(rows, "circuit_id long, team string, league string, division string, team_ord int")


def test_seeds_winners_first_then_wild_cards(spark):
    wins = [95, 95, 90, 70, 60, 80, 79, 70, 65, 60, 95, 90, 90, 70, 60] + [50] * 15
    table = spark.createDataFrame([(1, 2024, f"T{t:02d}", 162, w) for t, w in enumerate(wins)],
                                  "circuit_id long, season int, team string, games long, wins long")
    teams = teams_table(spark)
    seeds = ST.playoff_seeds(ST.division_ranks(table, teams))
    al = [r["team"] for r in seeds.where("league = 'AL'").orderBy("seed").collect()]
    assert al == ["T00", "T10", "T05", "T01", "T02", "T11"]
    nl = [r["team"] for r in seeds.where("league = 'NL'").orderBy("seed").collect()]
    assert nl == ["T15", "T20", "T25", "T16", "T17", "T18"]


def test_league_with_too_few_other_teams_gets_no_seeds(spark):
    table = spark.createDataFrame([(1, 2024, "A", 10, 5), (1, 2024, "B", 10, 4), (1, 2024, "C", 10, 3),
                                   (1, 2024, "D", 10, 2)], "circuit_id long, season int, team string, games long, wins long")
    teams = spark.createDataFrame([(1, "A", "L", "X", 0), (1, "B", "L", "Y", 1), (1, "C", "L", "Z", 2),
                                   (1, "D", "L", "Z", 3)],
                                  "circuit_id long, team string, league string, division string, team_ord int")
    assert ST.playoff_seeds(ST.division_ranks(table, teams)).count() == 0


def test_expected_points_and_projected_wins(spark):
    scored = spark.createDataFrame(
        [(1, "A", "B", 0.6), (1, "A", "C", 0.7), (1, "B", "A", 0.5), (1, "B", "C", 0.6), (1, "C", "A", 0.4),
         (1, "C", "B", 0.5)], "circuit_id long, home_team string, vis_team string, p_home double")
    board = {r["team"]: (r["rank"], round(r["score"], 6), round(r["proj_wins"], 6))
             for r in ST.leaderboard(ST.expected_points(scored)).collect()}
    assert board == {"A": (1, 2.4, 97.2), "B": (2, 2.0, 81.0), "C": (3, 1.6, 64.8)}


def test_standings_keep_winless_and_idle_teams(spark):
    results = spark.createDataFrame([(2024, "T00", True), (2024, "T01", False), (2024, "XGUEST", True)],
                                    "season int, team string, won boolean")
    teams = teams_table(spark)
    keys = spark.createDataFrame([(1, 2024)], "circuit_id long, season int")
    table = {r["team"]: (r["games"], r["wins"]) for r in ST.standings(results, teams, ["season"], keys).collect()}
    assert len(table) == 30 and table["T00"] == (1, 1) and table["T01"] == (1, 0) and table["T29"] == (0, 0)
    assert "XGUEST" not in table
