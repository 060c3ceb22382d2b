import os

import pytest
from pyspark.sql import functions as F

from diamondcast import jobs
from diamondcast.operators import matchups as M
from diamondcast.sources import logs as L


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_yearly_files_bind_by_name_and_take_season_from_file(spark, tmp_path):
    # Made-up deliveries: two years with columns in different orders, one lacking d_e.
    root = str(tmp_path / "logs")
    write_csv(f"{root}/AAA/2023teamstats.csv", ["gid", "team", "opp", "date", "vishome", "win", "b_r", "p_r", "d_e"],
              [["G1", "T00", "T01", "20240401", "h", "Y", 5, 3, 1], ["G1", "T01", "T00", "20240401", "v", "N", 3, 5, 0]])
    write_csv(f"{root}/AAA/2024teamstats.csv", ["win", "p_r", "b_r", "vishome", "date", "opp", "team", "gid"],
              [["N", 2, 1, "h", "2024-05-01", "T01", "T00", "G2"], ["Y", 1, 2, "V", "2024-05-01", "T00", "T01", "G2"]])
    ts = L.read_yearly_csv(spark, root, "teamstats")
    got = {(r["gid"], r["team"]): (r["b_r"], r["p_r"], r["win"], r["d_e"], r["source_file"]) for r in ts.collect()}
    assert got[("G2", "T00")] == (1, 2, "N", None, "AAA/2024teamstats.csv")
    assert got[("G1", "T00")] == (5, 3, "Y", 1, "AAA/2023teamstats.csv")
    typed = L.ingest_teamstats(ts)
    seasons = {r["gid"]: r["season"] for r in typed.collect()}
    assert seasons == {"G1": 2023, "G2": 2024}
    pairs = M.matchup_pairs(ts).collect()
    assert sorted(r["gid"] for r in pairs) == ["G1", "G2"]


def test_missing_team_files_fail_and_missing_pitching_is_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        L.read_yearly_csv(spark, str(tmp_path), "teamstats")
    empty = L.read_yearly_csv(spark, str(tmp_path), "pitching")
    assert empty.count() == 0 and empty.schema == L.PITCHING_SCHEMA


def test_csv_texts_survive_and_layouts_are_read_together(spark, tmp_path):
    # Made-up deliveries: texts with quotes, line breaks and blanks, empty texts and empty fields.
    root = tmp_path / "logs"
    texts = ['"say ""hi"", ok"', '"two\nlines\r\nand "', '""', "", '" x "']
    for year in range(2013, 2018):
        (root / "AAA").mkdir(parents=True, exist_ok=True)
        lines = [f"G{i},T00,{year}0401,{i}.0,{text}" for i, text in enumerate(texts)]
        (root / "AAA" / f"{year}teamstats.csv").write_text("gid,team,date,b_r,comment\n" + "\n".join(lines) + "\n", newline="")
    (root / "AAA" / "2018teamstats.csv").write_text("")
    paths = L.yearly_files(spark, str(root), "teamstats")
    assert len(paths) == 6 and [len(x) for x in L.file_layouts(spark, paths).values()] == [5]
    assert len(L.yearly_files(spark, str(root), "teamstats", [2014, 2019])) == 1
    ts = L.read_yearly_csv(spark, str(root), "teamstats")
    got = {(r["source_file"], r["gid"]): (r["comment"], r["b_r"]) for r in ts.collect()}
    want = ['say "hi", ok', "two\nlines\r\nand ", "", None, " x "]
    assert got == {(f"AAA/{y}teamstats.csv", f"G{i}"): (t, i) for y in range(2013, 2018) for i, t in enumerate(want)}


def test_missing_columns_and_pitching_files_take_defaults(spark, tmp_path):
    # Made-up delivery without errors, and later one in which no game pairs up.
    root = str(tmp_path / "logs")
    header = ["gid", "team", "opp", "date", "vishome", "win", "b_r"]
    rows = [[f"G{i}", t, o, f"2024040{i}", side, "Y", 5] for i in (1, 2) for t, o, side in (("T0", "T1", "h"), ("T1", "T0", "v"))]
    write_csv(f"{root}/AAA/2024teamstats.csv", header, rows)
    got = jobs.matchups_from_yearly_files(spark, root).collect()
    assert len(got) == 2 and {r["home_roll_d_e"] for r in got} == {0.0} and {r["home_roll_b_r"] for r in got} == {0.0, 5.0}
    assert {(r["vis_sp_era"], r["vis_sp_whip"], r["vis_starter_id"]) for r in got} == {(4.5, 1.35, None)}
    write_csv(f"{root}/AAA/2024teamstats.csv", header, rows[:1])
    assert jobs.matchups_from_yearly_files(spark, root).count() == 2
    with pytest.raises(FileNotFoundError):
        jobs.matchups_from_yearly_files(spark, str(tmp_path / "nothing"))


def test_older_matchups_get_what_they_lack(spark, small_dir):
    now = jobs.stored_matchups(spark, small_dir)
    assert M.upgrade_matchups(now).schema == now.schema
    old = now.drop("home_date", "vis_date", "home_season", "vis_season", "home_sp_era").limit(5)
    row = M.upgrade_matchups(old).first()
    assert (str(row["vis_date"]), row["home_season"], row["home_sp_era"]) == ("2024-01-01", 2024, 4.5)
    dated = M.upgrade_matchups(old.withColumn("date", F.lit("2015-06-01"))).first()
    assert (str(dated["home_date"]), dated["vis_season"]) == ("2015-06-01", 2015)


def test_ingest_fails_on_an_unreadable_date(spark, tmp_path):
    root = str(tmp_path / "bad")
    write_csv(f"{root}/AAA/2024teamstats.csv", ["gid", "team", "date", "vishome", "win"],
              [["G1", "T00", "04/01/2024", "h", "Y"]])
    with pytest.raises(Exception):
        L.ingest_teamstats(L.read_yearly_csv(spark, root, "teamstats")).collect()


def test_stored_table_is_partitioned_by_season(spark, tmp_path, small_dir):
    typed = L.ingest_teamstats(L.load_table(spark, small_dir, "teamstats"))
    out = str(tmp_path / "typed")
    L.write_by_season(typed, out)
    assert any(n.startswith("season=") for n in os.listdir(out))
    back = spark.read.parquet(out)
    assert back.count() == typed.count()
    assert back.where(F.col("season") == 2024).count() == typed.where(F.col("season") == 2024).count()
