"""Home-win classifiers: holdout split, scaling, fitting, scoring and storage.

Models are ``pyspark.ml`` pipelines that select their inputs by column name,
so a model trained on the 17 full features or the 15 team-only ones scores any
table that carries those columns. Only fitted parameters ever reach the
driver: the 34 scaling numbers and the models themselves.

The specified settings (500 boosted trees of depth 4 at rate 0.01; 100 forest
trees of depth 10; a 64-32-16 network trained 20 epochs in batches of 32 with
dropout) map onto Spark ML as follows:

- boosted: :mod:`diamondcast.plans.boosting` with the same trees, depth, rate,
  row sampling and a 0.8 feature fraction per tree.
- forest: ``RandomForestClassifier`` with the same trees and depth and
  square-root feature sampling per split.
- neural: ``MultilayerPerceptronClassifier`` with layers 17/15-64-32-16-2.
  Spark's network has sigmoid hidden units and a softmax output;
  it has no dropout, ReLU or mini-batch epochs, so the closest setting is 100
  L-BFGS iterations over standardized inputs (:mod:`diamondcast.plans.network`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondcast.plans import boosting, network
from diamondcast.session import Versions

MODEL_KINDS = ("boosted", "forest", "neural")


@dataclass(frozen=True)
class ModelSettings:
    """Training settings; the defaults are the specified ones."""

    gbt_trees: int = 500
    gbt_depth: int = 4
    gbt_rate: float = 0.01
    gbt_subsample: float = 0.8
    gbt_feature_fraction: str = "0.8"
    rf_trees: int = 100
    rf_depth: int = 10
    mlp_hidden: tuple[int, ...] = (64, 32, 16)
    mlp_iterations: int = 100
    seed: int = 42
    extra: dict = field(default_factory=dict)


# ---------------------------------------------------------------- holdout


def _hash32(key):
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def stratified_holdout(df: DataFrame, key: str, label: str = "label", fraction: float = 0.02, seed: int = 42,
                       bucket_bits: int = 12) -> DataFrame:
    """Mark exactly ceil(fraction · c) rows of each label value as test rows.

    Rows are shuffled by an md5 of (seed, ``key``), so the choice depends only
    on the seed and the rows, never on partitioning or time. Instead of
    ranking all rows of a label in one window (a label holds half the table),
    rows are counted per hash bucket, and the buckets' running counts decide
    for all buckets but the one that holds the cut. Only its rows are ranked.
    """
    shift = 32 - bucket_bits
    x = df.withColumn("_key", F.concat_ws("|", F.lit(str(seed)), F.col(key))).withColumn(
        "_h", _hash32(F.col("_key"))
    ).withColumn("_b", F.shiftright(F.col("_h"), shift))
    buckets = x.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    per_label = Window.partitionBy(label)
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cuts = buckets.select(
        label, "_b", "_bn",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        F.ceil(F.lit(fraction) * F.sum("_bn").over(per_label)).alias("_quota"),
    )
    within = Window.partitionBy(label, "_b").orderBy("_h", "_key")
    # One row per label and bucket: at most 2 × 2^bucket_bits rows.
    placed = x.join(F.broadcast(cuts), [label, "_b"], "inner")
    cut = (F.col("_off") < F.col("_quota")) & (F.col("_off") + F.col("_bn") > F.col("_quota"))
    decided = placed.where(~cut).withColumn("is_test", F.col("_off") < F.col("_quota"))
    ranked = placed.where(cut).withColumn("is_test", F.col("_off") + F.row_number().over(within) <= F.col("_quota"))
    return decided.union(ranked).drop("_key", "_h", "_b", "_bn", "_off", "_quota")


# ---------------------------------------------------------------- scaling


def fit_standardization(train: DataFrame, features: list[str]) -> list[tuple[int, str, float, float]]:
    """Training mean and population deviation (0 replaced by 1) per feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = []
    for i, f in enumerate(features, start=1):
        m = row[f"m_{f}"] or 0.0
        s = row[f"s_{f}"]
        s = 1.0 if s is None or s == 0 or math.isnan(s) else s
        out.append((i, f, float(m), float(s)))
    return out


def _double(v: float) -> str:
    return f"CAST('{v!r}' AS DOUBLE)"


def scaling_stage(stats: list[tuple[int, str, float, float]]) -> SQLTransformer:
    """A persistable stage that adds ``z_<feature>`` = (x − mean) / std."""
    cols = ", ".join(f"({f} - {_double(m)}) / {_double(s)} AS z_{f}" for _, f, m, s in stats)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def scaling_table(spark: SparkSession, stats) -> DataFrame:
    return spark.createDataFrame(stats, "position int, feature string, mean double, std double")


# ---------------------------------------------------------------- fitting


# Training rows for which a partition of their own pays, as long as there are cores for more.
PARTITION_ROWS = 100_000


def _partitions(train: DataFrame) -> int:
    """Partitions to train on: at most one a core.

    Fits run thousands of short jobs, in which starting a task takes longer than its sums, and a
    forest shuffles the figures of all its nodes once for every partition. The same rows on as
    many cores give the same number, so a refit sees them in the same order.
    """
    return min(1 + train.count() // PARTITION_ROWS, train.sparkSession.sparkContext.defaultParallelism)


def fit_model(kind: str, train: DataFrame, features: list[str], settings: ModelSettings = ModelSettings(),
              label: str = "label", key: str = "row_key") -> PipelineModel:
    """Fit one classifier kind on ``train`` and return it as a pipeline.

    Row sampling in Spark's tree learners is seeded per partition, so the rows
    are first hash-partitioned on their unique ``key`` and sorted within each
    partition: the same seed and rows then give the same model on any run with as many cores.
    """
    if key in train.columns:
        train = train.repartition(_partitions(train), key).sortWithinPartitions(key)
    data = train.select(*features, F.col(label).cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kind == "boosted":
            return PipelineModel(stages=[boosting.fit(
                data, features, "label", trees=settings.gbt_trees, depth=settings.gbt_depth, rate=settings.gbt_rate,
                row_share=settings.gbt_subsample, feature_share=float(settings.gbt_feature_fraction),
                seed=settings.seed)])
        if kind == "forest":
            est = RandomForestClassifier(
                numTrees=settings.rf_trees, maxDepth=settings.rf_depth, featureSubsetStrategy="sqrt",
                seed=settings.seed,
            )
            return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), est]).fit(data)
        if kind == "neural":
            stats = fit_standardization(data, features)
            scale = scaling_stage(stats)
            assemble = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features")
            layers = [len(features), *settings.mlp_hidden, 2]
            weights = network.fit_weights(data, features, "label", [(m, s) for _, _, m, s in stats], layers,
                                          settings.mlp_iterations, settings.seed)
            # Without an iteration, the classifier keeps the weights it is given.
            mlp = MultilayerPerceptronClassifier(
                layers=layers, maxIter=0, initialWeights=Vectors.dense(weights),
            ).fit(assemble.transform(scale.transform(data.limit(1))))
            return PipelineModel(stages=[scale, assemble, mlp])
    finally:
        data.unpersist()
    raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")


def scaling_of(model: PipelineModel) -> list[tuple[int, str, float, float]] | None:
    """The (position, feature, mean, std) rows baked into a neural pipeline."""
    first = model.stages[0]
    if not isinstance(first, SQLTransformer):
        return None
    import re

    stmt = first.getStatement()
    found = re.findall(r"\((\w+) - CAST\('([^']+)' AS DOUBLE\)\) / CAST\('([^']+)' AS DOUBLE\) AS z_", stmt)
    return [(i, f, float(m), float(s)) for i, (f, m, s) in enumerate(found, start=1)]


def score(model: PipelineModel, df: DataFrame, out: str = "probability_home") -> DataFrame:
    """Append the model's home-win probability to ``df``, keeping its columns."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).select(*df.columns, out)


def holdout_scores(model: PipelineModel, test: DataFrame, label: str = "label") -> DataFrame:
    s = score(model, test, "probability")
    return s.select(
        "gid", F.col(label).cast("int").alias("label"), "probability",
        (F.col("probability") >= 0.5).cast("int").alias("prediction"),
    )


def accuracy(scored: DataFrame, name: str) -> DataFrame:
    return scored.agg(
        F.lit(name).alias("model"), F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def fit_quality(scored: DataFrame, name: str) -> DataFrame:
    """Rows, accuracy and log loss of one model's scores; a probability counts as at least 1e-15."""
    given = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.agg(
        F.lit(name).alias("model"), F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(given, F.lit(1e-15)))).alias("log_loss"),
    )


def calibration(scored: DataFrame, name: str, bins: int = 10) -> DataFrame:
    """Mean predicted chance and share of actual home wins per range of predicted chances."""
    of = F.least(F.floor(F.lit(bins) * F.col("probability")), F.lit(bins - 1)).cast("int")
    return scored.groupBy(F.lit(name).alias("model"), of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("home_share"))


# ---------------------------------------------------------------- storage


class ModelStore:
    """Fitted models saved under one folder; a model saved again replaces the older one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self, kind: str) -> Versions:
        if kind not in MODEL_KINDS:
            raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")
        return Versions(self.spark, f"{self.root}/{kind}")

    def save(self, kind: str, model: PipelineModel) -> None:
        versions = self._versions(kind)
        path = versions.new()
        model.write().session(self.spark).save(path)
        versions.publish(path)

    def exists(self, kind: str) -> bool:
        return self._versions(kind).latest() is not None

    def load(self, kind: str) -> PipelineModel:
        path = self._versions(kind).latest()
        if path is None:
            raise FileNotFoundError(f"no saved '{kind}' model under {self.root}")
        return PipelineModel.read().session(self.spark).load(path)


def holdout_sql(rows_sql: str, key: str, fraction: float = 0.02, seed: int = 42) -> str:
    """Plain SQL restating :func:`stratified_holdout` over the rows of ``rows_sql``."""
    return f"""
SELECT * EXCLUDE (_k, _h, _r, _c), _r <= ceil({fraction!r}e0 * _c) AS is_test FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY _h, _k) AS _r, count(*) OVER (PARTITION BY label) AS _c
  FROM (SELECT *, CAST('0x' || substr(md5(_k), 1, 8) AS BIGINT) AS _h FROM (
    SELECT *, '{seed}' || '|' || {key} AS _k FROM ({rows_sql})))
)
"""
