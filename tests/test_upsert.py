import datetime as dt

from builders import rows_of, teamstats
from diamondcast.operators import upsert as UP


def versions(spark):
    t0 = dt.datetime(2024, 4, 2, 10)
    t1 = dt.datetime(2024, 6, 1, 10)
    return teamstats(spark, [
        dict(gid="G1", team="T00", date="20240401", b_r=3, loaded_at=t0),
        dict(gid="G1 ", team="T00", date="20240401", b_r=3, loaded_at=t0),
        dict(gid="G1", team="T00", date="20240401", b_r=4, loaded_at=t1),
        dict(gid="G2", team="T00", date="20240402", b_r=1, loaded_at=t0),
        dict(gid="G2", team="T00", date="20240402", b_r=2, loaded_at=t0),
        dict(gid="G3", team="T01", date="20240403", b_r=None, loaded_at=t0),
        dict(gid="G3", team="T01", date="20240403", b_r=0, loaded_at=t0),
    ])


def test_newest_version_wins_and_ties_break_by_columns(spark):
    out = {(r["gid"], r["team"]): r["b_r"] for r in UP.latest_rows(versions(spark)).collect()}
    assert out == {("G1", "T00"): 4, ("G2", "T00"): 2, ("G3", "T01"): 0}


def test_any_batches_any_order_or_twice_give_the_same_table(spark, tmp_path):
    rows = versions(spark)
    want = rows_of(UP.latest_rows(rows).collect())
    parts = rows.randomSplit([0.5, 0.5], seed=3)
    store = UP.LatestRowStore(str(tmp_path / "a"))
    for p in [parts[1], parts[0], parts[1]]:
        store.apply(p)
    assert rows_of(store.read(spark).collect()) == want
