"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``{data_dir}/{table}.parquet`` for the tables it needs and returns
its result as a DataFrame. Jobs that store something (ingested logs, the
matchups table, fitted models, dimension and leaderboard tables) write it under
the session's shared work folder (see :mod:`diamondcast.session`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from diamondcast.functions import columns as C
from diamondcast.operators import approx as AP
from diamondcast.operators import drift as DR
from diamondcast.operators import features as FT
from diamondcast.operators import history as H
from diamondcast.operators import known as KN
from diamondcast.operators import matchups as M
from diamondcast.operators import pitchers as PI
from diamondcast.operators import quality as Q
from diamondcast.operators import schedule as SC
from diamondcast.operators import series as SE
from diamondcast.operators import snapshots as SN
from diamondcast.operators import staff as SF
from diamondcast.operators import standings as ST
from diamondcast.operators import strength as SR
from diamondcast.operators import upsert as UP
from diamondcast.plans import scoring as SCO
from diamondcast.plans import simulation as SIM
from diamondcast.plans import training as TR
from diamondcast.session import Versions, file_marks, names_in, new_work_dir, path_exists, work_root
from diamondcast.sources import circuits as CI
from diamondcast.sources import logs as L
from diamondcast.streaming import refresh as RF

SEASON = SN.DEFAULT_SEASON
SEED = 42


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return L.load_table(spark, data_dir, name)


def _teams(spark, data_dir) -> DataFrame:
    return CI.circuit_teams(_t(spark, data_dir, "circuits"))


# Part of every stored table's key; raised when what the table holds changes.
MATCHUP_LAYOUT = 5


def _log(spark, data_dir, name) -> DataFrame:
    """A delivered log with all its known columns; empty if it wasn't delivered."""
    schema = L.SCHEMAS[name]
    if not path_exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet"):
        return spark.createDataFrame([], schema)
    log = _t(spark, data_dir, name)
    return log if {f.name for f in schema} <= set(log.columns) else L.conform(log, schema)


def _build_matchups(spark, data_dir) -> DataFrame:
    return M.build_matchups(_log(spark, data_dir, "teamstats"), _log(spark, data_dir, "pitching"), passthrough=True)


def _matchup_versions(spark, data_dir) -> Versions:
    key = _key(_fingerprint(spark, data_dir), MATCHUP_LAYOUT)
    return Versions(spark, f"{work_root(spark)}/matchups-{key}")


def _replace_matchups(versions: Versions, built: DataFrame) -> None:
    """Store a matchups table in place of the older one; the older one stays if no game pairs up."""
    path = versions.new()
    L.write_by_season(built, path, "home_season")
    if any(name.startswith("home_season=") for name in names_in(versions.spark, path)):
        versions.publish(path, built.schema.json())


def _read_matchups(versions: Versions) -> DataFrame | None:
    path = versions.latest()
    if path is None:
        return None
    schema = StructType.fromJson(json.loads(versions.note(path)))
    return versions.spark.read.schema(schema).parquet(path)


def stored_matchups(spark, data_dir, rebuild: bool = False) -> DataFrame:
    """The matchups table of ``data_dir``, built and stored on first use.

    Like any feature store, the table is written once, partitioned by home
    season, under the shared work folder, keyed by the input files; every later
    job on the same tables reads it instead of rebuilding the pre-game windows.
    ``rebuild`` replaces the stored table. It is empty when no game pairs up.
    """
    versions = _matchup_versions(spark, data_dir)
    if rebuild or versions.latest() is None:
        _replace_matchups(versions, _build_matchups(spark, data_dir))
    stored = _read_matchups(versions)
    return _build_matchups(spark, data_dir).limit(0) if stored is None else stored


def _matchups(spark, data_dir) -> DataFrame:
    return stored_matchups(spark, data_dir).select(*M.MATCHUP_COLUMNS)


def _pairs(spark, data_dir) -> DataFrame:
    return M.matchup_pairs(_t(spark, data_dir, "teamstats"))


# ------------------------------------------------------------ history and features


def starter_form(spark, data_dir):
    return H.starter_form(_t(spark, data_dir, "pitching"))


def team_game_features(spark, data_dir):
    return H.team_game_features(_t(spark, data_dir, "teamstats"), _t(spark, data_dir, "pitching"))


def matchup_pairs(spark, data_dir):
    return _pairs(spark, data_dir)


def matchup_differentials(spark, data_dir):
    return FT.matchup_differentials(_matchups(spark, data_dir))


def model_feature_table(spark, data_dir):
    return FT.model_feature_table(_matchups(spark, data_dir))


def point_in_time_training_table(spark, data_dir):
    return KN.point_in_time_training_table(_log(spark, data_dir, "teamstats"), _log(spark, data_dir, "pitching"))


def team_only_feature_table(spark, data_dir):
    return FT.team_only_feature_table(_matchups(spark, data_dir))


def team_game_log(spark, data_dir):
    return M.team_game_log(_matchups(spark, data_dir))


def matchup_feature_build(spark, data_dir):
    """Build the matchups table, replace the stored one and read it back."""
    return stored_matchups(spark, data_dir, rebuild=True).select(*M.MATCHUP_COLUMNS)


def matchups_from_yearly_files(spark, log_dir):
    """Build the matchups table from delivered CSV files and replace the one stored for their folder.

    ``log_dir`` holds one folder per circuit with its yearly files. No team file
    raises; without pitching files every game takes the default starter values.
    """
    built = M.build_matchups(L.read_yearly_csv(spark, log_dir, "teamstats"),
                             L.read_yearly_csv(spark, log_dir, "pitching"), passthrough=True)
    versions = Versions(spark, f"{work_root(spark)}/matchups-{_key(log_dir, MATCHUP_LAYOUT)}")
    _replace_matchups(versions, built)
    stored = _read_matchups(versions)
    return (built.limit(0) if stored is None else stored).select(*M.MATCHUP_COLUMNS)


def incremental_matchup_refresh(spark, data_dir):
    """Keep a stored matchups table current as monthly deliveries arrive.

    After each delivery the store equals a full build over the rows delivered so
    far. A run that was stopped goes on with the deliveries that it still lacks.
    """
    team, pitch = _log(spark, data_dir, "teamstats"), _log(spark, data_dir, "pitching")
    store = RF.MatchupStore(spark, f"{work_root(spark)}/refresh-{_key(_fingerprint(spark, data_dir), MATCHUP_LAYOUT)}")
    store.apply(team, pitch)
    stored = store.read()
    return M.build_matchups(team, pitch).limit(0) if stored is None else stored


def pitcher_season_totals(spark, data_dir):
    return PI.pitcher_season_totals(_t(spark, data_dir, "pitching"))


def top_starters(spark, data_dir):
    return PI.top_starters(_t(spark, data_dir, "pitching"))


def bullpen_form(spark, data_dir):
    return SF.bullpen_form(_t(spark, data_dir, "pitching"))


def feature_drift(spark, data_dir):
    matchups = _matchups(spark, data_dir)
    return DR.feature_drift(FT.model_feature_table(matchups), _seasons(matchups))


# ------------------------------------------------------------ ingest and upsert


def teamstats_ingest(spark, data_dir):
    typed = L.ingest_teamstats(_t(spark, data_dir, "teamstats"))
    path = new_work_dir(spark, "teamstats")
    L.write_by_season(typed, path)
    return spark.read.parquet(path).select(*typed.columns)


def pitching_ingest(spark, data_dir):
    typed = L.ingest_pitching(_t(spark, data_dir, "pitching"))
    path = new_work_dir(spark, "pitching")
    L.write_by_season(typed, path)
    return spark.read.parquet(path).select(*typed.columns)


def latest_team_rows(spark, data_dir):
    """Upsert the delivered team rows into a stored table."""
    ts = _t(spark, data_dir, "teamstats")
    store = UP.LatestRowStore(new_work_dir(spark, "latest_team_rows"))
    store.apply(ts)
    return store.read().select(*UP.LATEST_COLUMNS)


# ------------------------------------------------------------ snapshots


def latest_team_state(spark, data_dir):
    return SN.latest_team_state(_matchups(spark, data_dir), SEASON)


def last_five_games(spark, data_dir):
    return SN.last_five_games(_matchups(spark, data_dir), SEASON)


def recent_starter_form(spark, data_dir):
    return SN.recent_starter_form(_matchups(spark, data_dir), SEASON)


def team_snapshot(spark, data_dir):
    return SN.team_snapshot(_matchups(spark, data_dir), SEASON)


# ------------------------------------------------------------ pairs and schedule


def team_dimension_build(spark, data_dir):
    dim = CI.team_dimension(_t(spark, data_dir, "circuits"), _t(spark, data_dir, "team_names"))
    path = new_work_dir(spark, "teams")
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def season_schedule(spark, data_dir):
    return SC.season_schedule(_teams(spark, data_dir))


def request_relations(spark, data_dir):
    return SC.request_relations(_t(spark, data_dir, "requests"), _teams(spark, data_dir))


def request_features(spark, data_dir):
    snap = SN.team_snapshot(_matchups(spark, data_dir), SEASON)
    return FT.request_features(_t(spark, data_dir, "requests"), snap)


def round_robin_features(spark, data_dir):
    state = SN.latest_team_state(_matchups(spark, data_dir), SEASON)
    return SCO.round_robin_features(state, _teams(spark, data_dir))


def team_picker_list(spark, data_dir):
    return ST.team_picker_list(_pairs(spark, data_dir), _teams(spark, data_dir))


# ------------------------------------------------------------ season tables


def team_season_summary(spark, data_dir):
    return ST.team_season_summary(_t(spark, data_dir, "teamstats"))


def pythagorean_vs_actual(spark, data_dir):
    return ST.pythagorean_vs_actual(ST.team_season_summary(_t(spark, data_dir, "teamstats")))


def home_win_rate(spark, data_dir):
    return ST.home_win_rate(_pairs(spark, data_dir), _teams(spark, data_dir))


def season_standings(spark, data_dir):
    return ST.season_standings(_pairs(spark, data_dir), _teams(spark, data_dir))


def schedule_adjusted_strength(spark, data_dir):
    return SR.schedule_strength(_pairs(spark, data_dir), _teams(spark, data_dir))


def division_ranks(spark, data_dir):
    teams = _teams(spark, data_dir)
    return ST.division_ranks(ST.season_standings(_pairs(spark, data_dir), teams), teams)


def playoff_seeds(spark, data_dir):
    teams = _teams(spark, data_dir)
    return ST.playoff_seeds(ST.division_ranks(ST.season_standings(_pairs(spark, data_dir), teams), teams))


def top_teams(spark, data_dir):
    return ST.top_teams(ST.season_standings(_pairs(spark, data_dir), _teams(spark, data_dir)))


def first_to_n_series(spark, data_dir):
    return SE.first_to_n_series(_pairs(spark, data_dir), 4)


# ------------------------------------------------------------ audits


def ingest_quality_report(spark, data_dir):
    """Report on the delivered files, kept under a key of these files."""
    kept = Versions(spark, f"{work_root(spark)}/quality-{_fingerprint(spark, data_dir)}")
    path = kept.new()
    Q.ingest_quality_report(_t(spark, data_dir, "teamstats"), _t(spark, data_dir, "pitching")).write.parquet(path)
    kept.publish(path)
    return spark.read.parquet(path)


def duplicate_team_keys(spark, data_dir):
    return Q.duplicate_team_keys(_t(spark, data_dir, "teamstats"))


def one_sided_games(spark, data_dir):
    return M.one_sided_games(_t(spark, data_dir, "teamstats"))


def starter_coverage(spark, data_dir):
    return Q.starter_coverage(_t(spark, data_dir, "teamstats"), _t(spark, data_dir, "pitching"))


def unknown_team_rows(spark, data_dir):
    return Q.unknown_team_rows(_t(spark, data_dir, "teamstats"), _teams(spark, data_dir))


def late_arrivals(spark, data_dir):
    return Q.late_arrivals(_t(spark, data_dir, "teamstats"), _t(spark, data_dir, "pitching"), 30)


def request_validation(spark, data_dir):
    """Problems of the requests; those that have any are stored apart from the valid ones."""
    requests = _t(spark, data_dir, "requests")
    path = new_work_dir(spark, "requests")
    Q.request_validation(requests, _teams(spark, data_dir)).write.parquet(f"{path}/problems")
    problems = spark.read.parquet(f"{path}/problems")
    Q.store_requests(requests, problems, path)
    return problems


def box_score_reconciliation(spark, data_dir):
    """Team figures against their pitchers' sums, per file; the sides that differ are stored apart."""
    path = new_work_dir(spark, "box-scores")
    SF.compared_figures(_t(spark, data_dir, "teamstats"), _t(spark, data_dir, "pitching")).write.parquet(
        f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")
    SF.differing_sides(compared).write.parquet(f"{path}/differing")
    return SF.reconciliation(compared)


def win_token_audit(spark, data_dir):
    return Q.win_token_audit(_t(spark, data_dir, "teamstats"))


def side_flag_audit(spark, data_dir):
    return Q.side_flag_audit(_t(spark, data_dir, "teamstats"))


def date_format_audit(spark, data_dir):
    """Date layouts per delivered file; a date in no known layout stops the load."""
    return Q.check_dates(Q.date_format_audit(_t(spark, data_dir, "teamstats"), _t(spark, data_dir, "pitching")))


# ------------------------------------------------------------ approximate summaries


def approx_era_quantiles(spark, data_dir):
    form = H.starter_form(_t(spark, data_dir, "pitching"), keep=("source_file",))
    return AP.era_quantiles(form.withColumn("season", C.season_of_file("source_file")))


def approx_distinct_pitchers(spark, data_dir):
    return AP.distinct_pitchers(_t(spark, data_dir, "pitching"))


def approx_popular_pairs(spark, data_dir):
    return AP.popular_pairs(_t(spark, data_dir, "requests"))


# ------------------------------------------------------------ models

# Settings of the model jobs: the specified defaults of ModelSettings.
QUERY_SETTINGS = TR.ModelSettings()


def _key(*parts) -> str:
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def model_rows(matchups: DataFrame, team_only: bool = False) -> DataFrame:
    """Feature rows with a unique row key for the seeded holdout."""
    key = F.concat_ws("|", "home_gid", "home_team", "home_season", "home_cum_games", "vis_team", "vis_season",
                      "vis_cum_games")
    m = matchups.withColumn("row_key", key)
    return (FT.team_only_feature_table if team_only else FT.model_feature_table)(m, keep=("row_key",))


def holdout_rows(spark, data_dir, team_only: bool = False) -> DataFrame:
    rows = model_rows(_matchups(spark, data_dir), team_only)
    work_root(spark)
    return TR.stratified_holdout(rows, "row_key", fraction=0.02, seed=SEED).checkpoint(eager=True)


# Part of the model store key, raised when features or training change.
MODEL_LAYOUT = 4


def _fingerprint(spark, data_dir: str) -> str:
    """Names, sizes and change times of the log files."""
    logs = [file_marks(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("teamstats", "pitching")]
    return _key(data_dir, *logs)


def model_store(spark, data_dir, team_only: bool = False, settings: TR.ModelSettings = QUERY_SETTINGS,
                kinds: Sequence[str] = TR.MODEL_KINDS):
    """The store of models fitted on ``data_dir``'s training rows, fitting those of ``kinds`` that it lacks.

    Stores are keyed by the input files, the feature set, the settings and the
    pipeline layout, so every job on the same tables loads the same models.
    Missing kinds are fitted concurrently: each fit is a series of small
    Spark jobs, and running the kinds side by side keeps the cluster busy.
    """
    key = _key(_fingerprint(spark, data_dir), team_only, settings, MODEL_LAYOUT, MATCHUP_LAYOUT)
    feats = FT.TEAM_FEATURES if team_only else FT.FULL_FEATURES
    return _fitted(TR.ModelStore(spark, f"{work_root(spark)}/models-{key}"), kinds, feats, settings,
                   lambda: holdout_rows(spark, data_dir, team_only).where(~F.col("is_test")))


def _fitted(store: TR.ModelStore, kinds: Sequence[str], feats: list[str], settings: TR.ModelSettings,
            train: Callable[[], DataFrame]) -> TR.ModelStore:
    """The store once it has all the kinds of models."""
    missing = [k for k in kinds if not store.exists(k)]
    if missing:
        rows = train()

        def fit(kind):
            store.save(kind, TR.fit_model(kind, rows, feats, settings))

        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            list(pool.map(fit, missing))
    return store


def models_before(spark, data_dir, season: int, kinds: Sequence[str] = TR.MODEL_KINDS,
                  feats: list[str] = FT.FULL_FEATURES, settings: TR.ModelSettings = QUERY_SETTINGS) -> TR.ModelStore:
    """The store of models fitted on all games before a season, fitting any missing ones.

    Stores are keyed by the input files, the features and the season, so every
    job that tests models on an unseen season shares them, and one that
    was stopped goes on where it was.
    """
    team_only = not set(feats) <= set(FT.FULL_FEATURES)
    key = _key(_fingerprint(spark, data_dir), season, feats, settings, MODEL_LAYOUT, MATCHUP_LAYOUT)
    work_root(spark)
    return _fitted(TR.ModelStore(spark, f"{work_root(spark)}/season-models-{key}"), kinds, feats, settings,
                   lambda: model_rows(_matchups(spark, data_dir), team_only).where(
                       F.col("season") < season).checkpoint(eager=True))


def stratified_holdout(spark, data_dir):
    return holdout_rows(spark, data_dir).select("gid", "label", "is_test")


def feature_standardization(spark, data_dir):
    store = model_store(spark, data_dir, kinds=("neural",))
    return TR.scaling_table(spark, TR.scaling_of(store.load("neural")))


def _fit_scores(spark, data_dir, kind):
    store = model_store(spark, data_dir, kinds=(kind,))
    test = holdout_rows(spark, data_dir).where("is_test")
    return TR.holdout_scores(store.load(kind), test)


def boosted_trees_fit(spark, data_dir):
    return _fit_scores(spark, data_dir, "boosted")


def random_forest_fit(spark, data_dir):
    return _fit_scores(spark, data_dir, "forest")


def neural_net_fit(spark, data_dir):
    return _fit_scores(spark, data_dir, "neural")


def _training_report(spark, data_dir, team_only):
    store = model_store(spark, data_dir, team_only)
    test = holdout_rows(spark, data_dir, team_only).where("is_test")
    out = None
    for kind in TR.MODEL_KINDS:
        acc = TR.accuracy(TR.holdout_scores(store.load(kind), test), kind)
        out = acc if out is None else out.unionByName(acc)
    return out


def win_model_training(spark, data_dir):
    return _training_report(spark, data_dir, False)


def team_only_model_training(spark, data_dir):
    return _training_report(spark, data_dir, True)


def model_reload_check(spark, data_dir):
    """Save each model, reload it, score the holdout in a new session and compare.

    The new session's scores come back through storage, so the comparison
    sees exactly what a separate scoring job would produce.
    """
    store = model_store(spark, data_dir)
    test = holdout_rows(spark, data_dir).where("is_test")
    other = spark.newSession()
    test_path = new_work_dir(spark, "reload-test-rows")
    test.write.mode("overwrite").parquet(test_path)
    out = None
    for kind in TR.MODEL_KINDS:
        model = store.load(kind)
        copy_dir = new_work_dir(spark, f"reload-{kind}")
        TR.ModelStore(spark, copy_dir).save(kind, model)
        reloaded = TR.ModelStore(other, copy_dir).load(kind)
        a = TR.score(model, test, "p_a").select("row_key", "p_a")
        b_path = new_work_dir(spark, f"reload-scores-{kind}")
        TR.score(reloaded, other.read.parquet(test_path), "p_b").select("row_key", "p_b").write.parquet(b_path)
        b = spark.read.parquet(b_path)
        cmp = a.join(b, "row_key", "full_outer").agg(
            F.lit(kind).alias("model"), F.count(F.lit(1)).alias("rows"),
            F.sum((~F.col("p_a").eqNullSafe(F.col("p_b"))).cast("long")).alias("mismatches"),
        )
        out = cmp if out is None else out.unionByName(cmp)
    return out


def _united(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def probability_calibration(spark, data_dir, season: int = SEASON):
    """Predicted against actual home wins of a season by models that know only earlier ones."""
    store = models_before(spark, data_dir, season)
    test = model_rows(_matchups(spark, data_dir)).where(F.col("season") == season)
    return _united(TR.calibration(TR.holdout_scores(store.load(kind), test), kind) for kind in TR.MODEL_KINDS)


def starter_feature_gain(spark, data_dir, season: int = SEASON):
    """How well each model predicts an unseen season with and without the starting-pitcher features."""
    rows = model_rows(_matchups(spark, data_dir))
    test = rows.where(F.col("season") == season)
    sets = {"all": FT.FULL_FEATURES, "team": [f for f in FT.FULL_FEATURES if "sp_era" not in f and "sp_whip" not in f]}
    with ThreadPoolExecutor(len(sets)) as pool:
        stores = dict(zip(sets, pool.map(lambda feats: models_before(spark, data_dir, season, feats=feats), sets.values()),
                          strict=True))
    return _united(
        TR.fit_quality(TR.holdout_scores(store.load(kind), test), kind).select(
            "model", F.lit(name).alias("feature_set"), "n", "accuracy", "log_loss")
        for name, store in stores.items() for kind in TR.MODEL_KINDS)


# Seasons that train at the same time, each with its own copy of the rows in memory.
BACKTEST_FITS = 6


def _seasons(matchups: DataFrame) -> list[int]:
    return sorted(r[0] for r in matchups.select("home_season").distinct().collect() if r[0] is not None)


def season_backtest(spark, data_dir):
    """Train the boosted model on earlier seasons and test on each later one.

    The per-season fits are independent and run concurrently. Their models are
    stored, so a run that was stopped goes on with the seasons it had not reached.
    """
    matchups = _matchups(spark, data_dir)
    seasons = _seasons(matchups)[1:]
    # Each fit is a long series of small jobs, so some seasons train side by side.
    with ThreadPoolExecutor(max_workers=BACKTEST_FITS) as pool:
        stores = list(pool.map(lambda y: models_before(spark, data_dir, y, kinds=("boosted",)), seasons))
    rows = model_rows(matchups)
    sizes = {r["season"]: r["count"] for r in rows.groupBy("season").count().collect() if r["season"] is not None}
    return _united(
        TR.holdout_scores(store.load("boosted"), rows.where(F.col("season") == y)).agg(
            F.lit(y).cast("int").alias("season"),
            F.lit(sum(n for x, n in sizes.items() if x < y)).cast("long").alias("n_train"),
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg(F.col("label").cast("double")).alias("home_share"),
        ) for y, store in zip(seasons, stores, strict=True))


def projection_backtest(spark, data_dir):
    """Every season's wins as projected from the season before, beside the wins that teams then had.

    Each projection comes from the teams' last states of the season before and a
    network that was trained on earlier seasons only.
    """
    matchups, teams = _matchups(spark, data_dir), _teams(spark, data_dir)
    seasons = _seasons(matchups)
    seasons = [y for y in seasons if y - 1 in seasons]
    with ThreadPoolExecutor(max_workers=BACKTEST_FITS) as pool:
        stores = list(pool.map(lambda y: models_before(spark, data_dir, y, ("neural",), FT.TEAM_FEATURES), seasons))
    path = new_work_dir(spark, "closing-states")
    SN.closing_states(matchups).write.parquet(path)
    states = spark.read.parquet(path)
    boards = [
        SCO.season_leaderboard(states.where(F.col("season") == y - 1).drop("season"), teams, store.load("neural")).select(
            "circuit_id", F.lit(y).cast("int").alias("season"), "team", "proj_wins", F.col("rank").alias("proj_rank"))
        for y, store in zip(seasons, stores, strict=True)]
    return ST.projected_and_actual(_united(boards), season_standings(spark, data_dir))


# ------------------------------------------------------------ scoring


def _snapshot(spark, data_dir):
    return SN.team_snapshot(_matchups(spark, data_dir), SEASON)


def schedule_win_probabilities(spark, data_dir):
    boosted = model_store(spark, data_dir, kinds=("boosted",)).load("boosted")
    return SCO.schedule_win_probabilities(season_schedule(spark, data_dir), _snapshot(spark, data_dir), boosted)


def match_prediction_batch(spark, data_dir):
    store = model_store(spark, data_dir)
    models = {k: store.load(k) for k in TR.MODEL_KINDS}
    return SCO.match_prediction_batch(_t(spark, data_dir, "requests"), _snapshot(spark, data_dir), models,
                                      _teams(spark, data_dir))


def season_leaderboard(spark, data_dir):
    model = model_store(spark, data_dir, team_only=True, kinds=("boosted",)).load("boosted")
    state = SN.latest_team_state(_matchups(spark, data_dir), SEASON)
    board = SCO.season_leaderboard(state, _teams(spark, data_dir), model)
    path = new_work_dir(spark, "leaderboard")
    board.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rest_of_season_projection(spark, data_dir, as_of: dt.date = dt.date(SEASON, 7, 1),
                              settings: TR.ModelSettings = QUERY_SETTINGS):
    """Final wins of every team as projected on a day in mid-season.

    Only games before that day form the teams' states and train the model; of
    later ones, nothing but who meets whom is used.
    """
    teams, played = _teams(spark, data_dir), C.game_date("date") < F.lit(as_of)
    games, pitching = _log(spark, data_dir, "teamstats"), _log(spark, data_dir, "pitching")
    path = new_work_dir(spark, "matchups-so-far")
    M.build_matchups(games.where(played), pitching.where(played)).write.parquet(path)
    history = spark.read.parquet(path)
    key = _key(_fingerprint(spark, data_dir), as_of, settings, MODEL_LAYOUT, MATCHUP_LAYOUT)
    store = _fitted(TR.ModelStore(spark, f"{work_root(spark)}/dated-models-{key}"), ("boosted",), FT.FULL_FEATURES,
                    settings, lambda: model_rows(history))

    def pairs(rows):
        return M.matchup_pairs(rows).where(F.col("home_season") == as_of.year)

    to_come = pairs(games.where(~played)).groupBy("home_team", "vis_team").agg(F.count(F.lit(1)).alias("meetings"))
    chances = SCO.pair_chances(store.load("boosted"), SCO.pair_features(
        to_come, SN.team_snapshot(history, as_of.year), keep=("meetings",)))
    results = ST.side_results(pairs(games.where(played)), [], ("home_target", "vis_target"))
    return ST.final_wins(ST.standings(results, teams, [], teams.select("circuit_id").distinct()), chances, teams)


# ------------------------------------------------------------ simulation


def _stand_in(spark, data_dir, pairs):
    """Pairs with home-win chances by a fixed logistic formula of both teams' latest pre-game win rates."""
    state = SN.latest_team_state(_matchups(spark, data_dir), SEASON).select("team", "pre_win_rate")
    h = state.select(F.col("team").alias("home_team"), F.col("pre_win_rate").alias("_h"))
    v = state.select(F.col("team").alias("vis_team"), F.col("pre_win_rate").alias("_v"))
    return pairs.join(h, "home_team", "left").join(v, "vis_team", "left").withColumn(
        "p_home", SE.stand_in_chance(F.coalesce("_h", F.lit(0.5)), F.coalesce("_v", F.lit(0.5)))
    ).drop("_h", "_v")


def sampled_results(spark, data_dir, scenarios: int = 100, seed: int = SEED):
    """Sampled outcomes of next season's schedule.

    The chances are those of a fixed stand-in scorer, so the outcomes can be
    checked against their known probabilities.
    """
    return SE.sample_results(_stand_in(spark, data_dir, SC.season_schedule(_teams(spark, data_dir))), scenarios, seed)


def _stand_in_chances(spark, data_dir):
    work_root(spark)
    return _stand_in(spark, data_dir, SC.ordered_pairs(_teams(spark, data_dir))).checkpoint(eager=True)


def _chances(spark, data_dir):
    """Boosted-model home-win chances of every ordered pair of a circuit's teams."""
    boosted = model_store(spark, data_dir, kinds=("boosted",)).load("boosted")
    pairs = SC.ordered_pairs(_teams(spark, data_dir))
    feats = SCO.pair_features(pairs, _snapshot(spark, data_dir), keep=("circuit_id",))
    return SCO.pair_chances(boosted, feats).select("circuit_id", "home_team", "vis_team", "p_home").checkpoint(
        eager=True)


def _season_rows(spark, data_dir, chances, scenarios: int, seed: int):
    """Every simulated season's outcome for each team, games and series drawn with the given chances."""
    teams = _teams(spark, data_dir)
    sched = SC.season_schedule(teams).join(chances.drop("circuit_id"), ["home_team", "vis_team"], "inner")
    games = SE.sample_results(sched, scenarios, seed)
    return SIM.outlook(games, teams, _t(spark, data_dir, "bracket_slots"), chances, seed)


def _played_bracket(spark, data_dir, chances, seed: int):
    """The bracket of the latest real season's seeds, as one scenario, number 0."""
    teams = _teams(spark, data_dir)
    table = ST.season_standings(_pairs(spark, data_dir), teams).where(F.col("season") == SEASON)
    seeds = ST.playoff_seeds(ST.division_ranks(table, teams)).withColumn("scenario", F.lit(0))
    return SIM.play_bracket(seeds, _t(spark, data_dir, "bracket_slots"), chances, teams, seed)


def playoff_bracket(spark, data_dir, seed: int = SEED):
    """The bracket of the latest real season's seeds, series drawn from the boosted model."""
    played = _played_bracket(spark, data_dir, _chances(spark, data_dir), seed)
    return played.select(F.lit(SEASON).alias("season"), *[c for c in played.columns if c != "scenario"])


def playoff_bracket_fixed_scorer(spark, data_dir, seed: int = SEED):
    """The same bracket with the stand-in scorer's chances, so every series can be checked by hand."""
    return _played_bracket(spark, data_dir, _stand_in_chances(spark, data_dir), seed).select(
        "circuit_id", "league", "round", "slot", "team_a", "team_b", "winner",
        F.greatest("a_wins", "b_wins").cast("int").alias("winner_wins"),
        F.least("a_wins", "b_wins").cast("int").alias("loser_wins"))


def season_outlook_draw(spark, data_dir, scenarios: int = 10, seed: int = SEED):
    return _season_rows(spark, data_dir, _chances(spark, data_dir), scenarios, seed)


def season_outlook_summary(spark, data_dir, scenarios: int = 100, seed: int = SEED):
    """Champion, top five and seeds of every simulated coming season, by the stand-in scorer's chances."""
    rows = _season_rows(spark, data_dir, _stand_in_chances(spark, data_dir), scenarios, seed)
    return SIM.season_summary(rows, _teams(spark, data_dir))


def title_odds(spark, data_dir, scenarios: int = 100, seed: int = SEED):
    return SIM.title_odds(_season_rows(spark, data_dir, _chances(spark, data_dir), scenarios, seed))


def title_odds_fixed_scorer(spark, data_dir, scenarios: int = 1000, seed: int = SEED):
    """Chances of a playoff spot and of the title by the stand-in scorer, from many simulated seasons."""
    rows = _season_rows(spark, data_dir, _stand_in_chances(spark, data_dir), scenarios, seed)
    return SIM.title_odds(rows).select("circuit_id", "team", "playoff_odds", "title_odds")


def _sql():
    from diamondcast.operators.matchups import MATCHUP_FEATURE_BUILD_SQL
    from diamondcast.operators.schedule import SEASON_SCHEDULE_SQL
    from diamondcast.operators.snapshots import LATEST_TEAM_STATE_SQL

    rows = (
        "SELECT home_gid AS gid, home_target AS label, concat_ws('|', home_gid, home_team, home_season, "
        f"home_cum_games, vis_team, vis_season, vis_cum_games) AS row_key FROM ({MATCHUP_FEATURE_BUILD_SQL})"
    )
    holdout = f"SELECT gid, label, is_test FROM ({TR.holdout_sql(rows, 'row_key', 0.02, SEED)})"
    sampled = f"""
WITH st AS ({LATEST_TEAM_STATE_SQL}), sc AS ({SEASON_SCHEDULE_SQL}),
p AS (
  SELECT sc.*, 1e0 / (1e0 + exp(-(0.15e0 + 2e0 * (coalesce(h.pre_win_rate, 0.5e0) - coalesce(v.pre_win_rate, 0.5e0)))))
         AS p_home
  FROM sc LEFT JOIN st h ON sc.home_team = h.team LEFT JOIN st v ON sc.vis_team = v.team
),
g AS (SELECT p.*, CAST(unnest(range(1, games + 1)) AS INTEGER) AS game_no FROM p),
s AS (SELECT g.*, CAST(r.range AS INTEGER) AS scenario FROM g, range(1, 101) r)
SELECT scenario, circuit_id, home_team, vis_team, game_no,
       CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '{SEED}', scenario, 'season', home_team, vis_team, game_no)),
                 1, 8) AS BIGINT) / 4294967296e0 < p_home THEN home_team ELSE vis_team END AS winner
FROM s
"""
    return holdout, sampled


# Plain SQL restating the seeded 2% holdout; sampled outcomes of next season.
STRATIFIED_HOLDOUT_SQL, SAMPLED_RESULTS_SQL = _sql()
