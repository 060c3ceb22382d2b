import math

from pyspark.sql import functions as F

from diamondcast import jobs
from diamondcast.functions import columns as C
from diamondcast.operators import history as H


def test_era_quantiles_are_input_values_near_the_exact_rank(spark, small_dir):
    got = {r["season"]: r for r in jobs.approx_era_quantiles(spark, small_dir).collect()}
    form = H.starter_form(spark.read.parquet(f"{small_dir}/pitching.parquet"), keep=("source_file",))
    vals = {}
    for r in form.select(C.season_of_file("source_file").alias("s"), "sp_era").collect():
        vals.setdefault(r["s"], []).append(r["sp_era"])
    for season, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[season]["rows"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = got[season][col]
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_pitchers_within_three_percent(spark, small_dir):
    pi = spark.read.parquet(f"{small_dir}/pitching.parquet")
    exact = {(r[0], r[1]): r[2] for r in pi.groupBy(C.circuit_of_file("source_file"), C.season_of_file("source_file"))
             .agg(F.countDistinct("id")).collect()}
    for r in jobs.approx_distinct_pitchers(spark, small_dir).collect():
        e = exact[(r["circuit_code"], r["season"])]
        assert abs(r["pitchers"] - e) <= 0.03 * e + 1


def test_popular_pairs_bounds(spark, small_dir):
    req = spark.read.parquet(f"{small_dir}/requests.parquet")
    n = req.count()
    true = {(r[0], r[1]): r[2] for r in req.groupBy("home_team", "vis_team").count().collect()}
    got = jobs.approx_popular_pairs(spark, small_dir).collect()
    assert len(got) <= 50 and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["requests"] - true[(r["home_team"], r["vis_team"])]) <= 0.001 * n
        assert true[(r["home_team"], r["vis_team"])] >= 0.004 * n
    returned = {(r["home_team"], r["vis_team"]) for r in got}
    if len(got) < 50:
        assert all(k in returned for k, c in true.items() if c > 0.01 * n)
