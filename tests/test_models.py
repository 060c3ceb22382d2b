import math
import time

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from diamondcast import jobs
from diamondcast.operators import snapshots as SN
from diamondcast.operators import standings as ST
from diamondcast.operators.features import FULL_FEATURES, TEAM_FEATURES
from diamondcast.plans import training as TR

SMALL = TR.ModelSettings(gbt_trees=15, rf_trees=10, rf_depth=4, mlp_iterations=30)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up feature rows: the label leans on the first feature.
    n = 1200
    df = spark.range(n).select(
        F.col("id").cast("string").alias("row_key"), F.col("id").cast("string").alias("gid"),
        *[(F.sin(F.col("id") * (i + 1)) * (i + 1)).alias(f) for i, f in enumerate(FULL_FEATURES)],
    )
    return df.withColumn("label", (F.col(FULL_FEATURES[0]) + F.sin(F.col("row_key") * 7) * 0.3 > 0).cast("int"))


def test_holdout_takes_exact_quota_per_label(rows):
    h = TR.stratified_holdout(rows, "row_key", fraction=0.02, seed=42)
    counts = {(r["label"], r["is_test"]): r["count"] for r in h.groupBy("label", "is_test").count().collect()}
    for label in (0, 1):
        c = counts.get((label, True), 0) + counts.get((label, False), 0)
        assert counts[(label, True)] == math.ceil(0.02 * c)
    assert h.count() == rows.count()


def test_holdout_ignores_partitioning(rows):
    a = TR.stratified_holdout(rows.repartition(3), "row_key").where("is_test").select("row_key").collect()
    b = TR.stratified_holdout(rows.repartition(11), "row_key").where("is_test").select("row_key").collect()
    assert sorted(a) == sorted(b)


def test_standardization_uses_population_deviation(spark, rows):
    stats = TR.fit_standardization(rows, FULL_FEATURES[:2])
    m, s = rows.agg(F.avg(FULL_FEATURES[0]), F.stddev_pop(FULL_FEATURES[0])).first()
    assert stats[0][1:] == (FULL_FEATURES[0], pytest.approx(m), pytest.approx(s))
    const = spark.range(5).select(F.lit(3.0).alias("c"))
    assert TR.fit_standardization(const, ["c"])[0][3] == 1.0


@pytest.mark.parametrize("kind", TR.MODEL_KINDS)
def test_fit_scores_reload_and_refit_identically(spark, rows, kind, tmp_path):
    h = TR.stratified_holdout(rows, "row_key", fraction=0.1)
    train, test = h.where(~F.col("is_test")), h.where("is_test")
    model = TR.fit_model(kind, train, FULL_FEATURES, SMALL)
    scored = TR.holdout_scores(model, test).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)
    majority = max(sum(r["label"] for r in scored), sum(1 - r["label"] for r in scored)) / len(scored)
    acc = sum(r["prediction"] == r["label"] for r in scored) / len(scored)
    assert acc > majority
    store = TR.ModelStore(spark, str(tmp_path))
    store.save(kind, model)
    again = TR.holdout_scores(store.load(kind), test).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, scored))
    refit = TR.holdout_scores(TR.fit_model(kind, train, FULL_FEATURES, SMALL), test).collect()
    assert sorted(map(tuple, refit)) == sorted(map(tuple, scored))


def test_fits_have_at_most_one_partition_a_core(spark, rows, monkeypatch):
    seen = []
    monkeypatch.setattr(TR, "PARTITION_ROWS", 10)
    monkeypatch.setattr(TR.boosting, "fit", lambda data, *_, **__: seen.append((data.rdd.getNumPartitions(), data.count())))
    monkeypatch.setattr(TR, "PipelineModel", lambda stages: stages)
    TR.fit_model("boosted", rows, FULL_FEATURES)
    assert seen == [(spark.sparkContext.defaultParallelism, 1200)]


def test_missing_or_unknown_model_fails(spark, tmp_path):
    store = TR.ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load("boosted")
    with pytest.raises(ValueError):
        store.load("xgb")


def test_models_save_from_threads_and_replace_older_ones(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    def model(value):
        return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {value} AS v FROM __THIS__")])

    store = TR.ModelStore(spark, str(tmp_path))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda kind: store.save(kind, model(1)), TR.MODEL_KINDS))
    store.save("boosted", model(2))
    values = {kind: store.load(kind).transform(spark.range(1)).first()["v"] for kind in TR.MODEL_KINDS}
    assert values == {"boosted": 2, "forest": 1, "neural": 1}


def scores(spark, rows):
    return spark.createDataFrame([("g", *r, int(r[1] >= 0.5)) for r in rows], "gid string, label int, probability double, prediction int")


def test_calibration_bins_and_fit_quality_by_hand(spark):
    s = scores(spark, [(1, 1.0), (0, 0.95), (1, 0.9), (0, 0.0), (1, 0.05), (0, 0.31)])
    got = {r["bin"]: tuple(r)[2:] for r in TR.calibration(s, "m").collect()}
    assert got == {9: (3, pytest.approx(0.95), pytest.approx(2 / 3)), 0: (2, pytest.approx(0.025), 0.5), 3: (1, 0.31, 0.0)}
    given = [1.0, 0.05, 0.9, 1.0, 0.05, 0.69]
    row = TR.fit_quality(s, "m").first()
    assert tuple(row) == ("m", 6, pytest.approx(4 / 6), pytest.approx(-sum(map(math.log, given)) / 6))
    assert TR.fit_quality(scores(spark, [(1, 0.0)]), "m").first()["log_loss"] == pytest.approx(-math.log(1e-15))
    assert tuple(TR.accuracy(s, "m").first()) == ("m", 6, pytest.approx(4 / 6))


def test_models_of_a_season_know_only_earlier_ones(spark, small_dir, monkeypatch):
    seen = []

    def fit(kind, train, feats, settings):
        seen.append((kind, tuple(feats), sorted(r[0] for r in train.select("season").distinct().collect())))
        return PipelineModel(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")])

    monkeypatch.setattr(TR, "fit_model", fit)
    settings = TR.ModelSettings(seed=time.time_ns())  # a store of its own
    for _ in range(2):  # the second call finds the stored models
        jobs.models_before(spark, small_dir, 2016, ("neural",), TEAM_FEATURES, settings)
        jobs.models_before(spark, small_dir, 2015, ("forest",), settings=settings)
    assert seen == [("neural", tuple(TEAM_FEATURES), [2013, 2014, 2015]), ("forest", tuple(FULL_FEATURES), [2013, 2014])]


def test_jobs_fit_only_the_models_they_use(spark, small_dir, monkeypatch):
    fitted = []

    def fit(kind, train, feats, settings):
        fitted.append(kind)
        return PipelineModel(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")])

    monkeypatch.setattr(TR, "fit_model", fit)
    settings = TR.ModelSettings(seed=time.time_ns())  # a store of its own
    jobs.model_store(spark, small_dir, settings=settings, kinds=("neural",))
    assert fitted == ["neural"]
    jobs.model_store(spark, small_dir, settings=settings)
    assert sorted(fitted) == sorted(TR.MODEL_KINDS)


def test_projections_stand_beside_what_teams_won(spark):
    board = spark.createDataFrame([(1, 2020, t, w, r) for t, w, r in (("B", 90.0, 1), ("A", 72.0, 2), ("C", 60.0, 3))],
                                  "circuit_id long, season int, team string, proj_wins double, proj_rank int")
    table = spark.createDataFrame([(1, 2020, "A", 10, 6), (1, 2020, "B", 10, 6), (1, 2020, "C", 10, 7), (1, 2019, "A", 9, 9)],
                                  "circuit_id long, season int, team string, games long, wins long")
    got = {r["team"]: (r["proj_rank"], r["games"], r["wins"], r["actual_rank"])
           for r in ST.projected_and_actual(board, table).collect()}
    assert got == {"C": (3, 10, 7, 1), "A": (2, 10, 6, 2), "B": (1, 10, 6, 3)}


def test_closing_states_equal_each_season_s_latest(spark, small_dir):
    m = jobs.stored_matchups(spark, small_dir)
    closing = SN.closing_states(m)
    for season in (2014, 2024):
        want = sorted(map(tuple, SN.latest_team_state(m, season).collect()))
        assert sorted(map(tuple, closing.where(F.col("season") == season).drop("season").collect())) == want


def test_rest_of_season_counts_every_game_once(spark, small_dir):
    settings = TR.ModelSettings(gbt_trees=3)
    rows = jobs.rest_of_season_projection(spark, small_dir, settings=settings).collect()
    final = {r["team"]: r for r in jobs.season_standings(spark, small_dir).where(
        f"season = {jobs.SEASON}").collect()}
    assert {r["team"] for r in rows} == set(final)
    assert any(r["games"] for r in rows) and any(r["games_left"] for r in rows)
    for r in rows:
        assert r["games"] + r["games_left"] == final[r["team"]]["games"]
        assert r["wins"] <= r["expected_wins"] <= r["wins"] + r["games_left"]
