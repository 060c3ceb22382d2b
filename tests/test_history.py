import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import pitching, teamstats
from diamondcast.operators import history as H
from diamondcast.operators import matchups as M


def test_starter_history_worked_cases(spark):
    # id, date, p_seq, outs, er, h, w  ->  expected ERA, WHIP
    cases = [
        ("A", "20230901", 1, 0, 0, 1, 1, 4.5, 1.35),
        ("A", "20230906", 1, 0, 3, 2, 0, 4.5, 4.5),
        ("A", "20230911", 1, 18, 1, 4, 1, 4.5, 4.5),
        ("A", "20230913", 2, 3, 9, 9, 9, None, None),
        ("A", "2024-04-01", 1, 9, 0, None, 3, 6.0, 1.5),
        ("A", "20240406", 1, 15, 2, 5, 0, 4.0, 1.333333),
        ("B", "20240402", 1, 0, 0, 0, 0, 4.5, 1.35),
        ("B", "2024-04-07", 1, 12, 1, 3, 1, 4.5, 1.35),
    ]
    rows = [dict(id=c[0], date=c[1], p_seq=c[2], p_ipouts=c[3], p_er=c[4], p_h=c[5], p_w=c[6],
                 gid=f" G{i} ", team="T0" + str(i % 2)) for i, c in enumerate(cases)]
    got = {(r["starter_id"], r["date"].isoformat()): (r["sp_era"], round(r["sp_whip"], 6))
           for r in H.starter_form(pitching(spark, rows)).collect()}
    assert len(got) == 7
    for c in cases:
        if c[2] != 1:
            continue
        d = c[1] if "-" in c[1] else f"{c[1][:4]}-{c[1][4:6]}-{c[1][6:]}"
        assert got[(c[0], d)] == (c[7], c[8]), c


def test_starter_gid_is_trimmed_and_relief_rows_dropped(spark):
    rows = [dict(id="A", date="20240401", gid=" G1\t", p_ipouts=3), dict(id="A", date="20240402", p_seq=2)]
    out = H.starter_form(pitching(spark, rows)).collect()
    assert [r["gid"] for r in out] == ["G1"]


def test_team_history_worked_cases(spark):
    rows = []
    for i in range(1, 14):
        season = 2023 if i <= 12 else 2024
        rows.append(dict(gid=f"T00{season}{i:04d}", team="T00", date=f"{season}-05-{i:02d}",
                         win="Y" if i % 2 else "N", b_r=i, source_file=f"AAA/{season}teamstats.csv"))
    feats = {r["gid"]: r for r in H.team_game_features(teamstats(spark, rows), None,
             starts=spark.createDataFrame([], "gid string, team string, starter_id string, date date, "
                                              "sp_era double, sp_whip double")).collect()}
    by_game = {i: feats[f"T00{2023 if i <= 12 else 2024}{i:04d}"] for i in range(1, 14)}
    want = {1: (0.0, 0, 0, 0.5), 2: (1.0, 1, 1, 1.0), 3: (1.5, 1, 2, 0.5), 11: (5.5, 5, 10, 0.5),
            12: (6.5, 6, 11, 0.545455), 13: (0.0, 0, 0, 0.5)}
    for g, (roll, wins, games, rate) in want.items():
        r = by_game[g]
        assert (r["roll_b_r"], r["cum_wins"], r["cum_games"], round(r["pre_win_rate"], 6)) == (roll, wins, games, rate)
    assert by_game[1]["sp_era"] == 4.5 and by_game[1]["sp_whip"] == 1.35 and by_game[1]["starter_id"] is None


def test_no_leakage_changing_a_game_leaves_it_and_earlier_games_alone(spark):
    rows = [dict(gid=f"G{i:03d}", team="T00", date=f"2024-05-{i:02d}", win="Y" if i % 3 else "N", b_r=i,
                 b_h=i + 1, p_r=2, p_h=3, d_e=i % 2) for i in range(1, 21)]
    changed = [dict(r) for r in rows]
    changed[9].update(b_r=99, b_h=99, p_r=99, win="Y")
    empty = spark.createDataFrame([], "gid string, team string, starter_id string, date date, sp_era double, "
                                      "sp_whip double")

    def feats(rs):
        df = H.team_game_features(teamstats(spark, rs), None, starts=empty)
        return {r["gid"]: tuple(r) for r in df.collect()}

    a, b = feats(rows), feats(changed)
    for i in range(1, 11):
        assert a[f"G{i:03d}"] == b[f"G{i:03d}"]
    assert any(a[f"G{i:03d}"] != b[f"G{i:03d}"] for i in range(11, 21))


def test_chunked_prefix_sums_equal_one_window(spark):
    # One hot pitcher with many starts on many days, several per day.
    rows = []
    for i in range(400):
        rows.append(dict(id="zzunk000" if i % 3 else f"p{i % 7}", date=f"2024-{4 + i % 5:02d}-{1 + i % 27:02d}",
                         gid=f"G{i:04d}", team=f"T{i % 4}", p_ipouts=i % 19, p_er=i % 5,
                         p_h=None if i % 11 == 0 else i % 6, p_w=i % 3))
    df = pitching(spark, rows)
    got = H.starter_history(df).select("_gid", "team", "id", "prior_p_er", "prior_p_h", "prior_rows")
    starts = H.starts_of(df)
    w = Window.partitionBy("id").orderBy(F.col("_date").asc_nulls_last(), "_gid", "team", "loaded_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    want = starts.select("_gid", "team", "id", F.sum("p_er").over(w).alias("prior_p_er"),
                         F.sum("p_h").over(w).alias("prior_p_h"), F.count(F.lit(1)).over(w).alias("prior_rows"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_pairing_drops_one_sided_games_and_multiplies_repeats(spark):
    rows = [
        dict(gid="G1", team="T00", vishome="h", date="20240401"),
        dict(gid="G1 ", team="T01", vishome="V ", date="20240401"),
        dict(gid="G2", team="T00", vishome="h", date="20240402"),
        dict(gid="G3", team="T00", vishome="h", date="20240403"),
        dict(gid="G3", team="T00", vishome="h", date="20240403"),
        dict(gid="G3", team="T02", vishome="v", date="20240403"),
        dict(gid="G4", team="T00", vishome="n", date="20240404"),
        dict(gid="G4", team="T03", vishome="v", date="20240404"),
    ]
    pairs = M.matchup_pairs(teamstats(spark, rows)).collect()
    assert sorted(r["gid"] for r in pairs) == ["G1", "G3", "G3"]
    one_sided = {r["gid"]: (r["has_home"], r["has_vis"]) for r in M.one_sided_games(teamstats(spark, rows)).collect()}
    assert one_sided == {"G2": (True, False), "G4": (False, True)}


def test_default_starter_values_for_games_without_a_start(spark):
    ts = teamstats(spark, [dict(gid="G1", team="T00", date="20240401")])
    pi = pitching(spark, [dict(gid="G9", team="T00", id="A", date="20240401")])
    r = H.team_game_features(ts, pi).first()
    assert (r["starter_id"], r["sp_era"], r["sp_whip"]) == (None, 4.5, 1.35)
    assert r["date"] == dt.date(2024, 4, 1)


@pytest.mark.parametrize("dup", [1, 2])
def test_several_starts_multiply_team_rows(spark, dup):
    ts = teamstats(spark, [dict(gid="G1", team="T00", date="20240401")])
    pi = pitching(spark, [dict(gid="G1", team="T00", id=f"P{k}", date="20240401") for k in range(dup)])
    assert H.team_game_features(ts, pi).count() == dup
