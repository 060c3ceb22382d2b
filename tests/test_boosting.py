import numpy as np
import pytest
from pyspark.sql import functions as F

from diamondcast.plans import boosting, network


def test_one_tree_splits_all_rows_where_the_label_changes(spark):
    rows = spark.range(0, 4000, 1, 5).select((F.col("id") % 50).cast("double").alias("x"), F.lit(1.0).alias("same"))
    rows = rows.withColumn("label", (F.col("x") > 19).cast("double"))
    model = boosting.fit(rows, ["x", "same"], "label", 1, 2, 1.0, 1.0, 1.0, 7)
    assert model.getOrDefault("splitFeatures")[0] == 0
    assert model.getOrDefault("splitValues")[0] == 19.0
    # 1,600 rows have label 0 and 2,400 label 1: a Newton step from the log odds of 0.6.
    start = np.log(0.6 / 0.4)
    want = {0: 1600 * -0.6 / (1600 * 0.24 + 1), 1: 2400 * 0.4 / (2400 * 0.24 + 1)}
    for r in model.transform(rows).select("label", "probability").distinct().collect():
        assert r["probability"][1] == pytest.approx(1 / (1 + np.exp(-start - want[int(r["label"])])), abs=1e-5)


def test_lighter_children_give_the_sums_of_all_nodes(spark):
    # Label and features follow no order, so that all levels split.
    rows = spark.range(0, 3000, 1, 3).select(*[F.sin(F.col("id") * i).alias(f"f{i}") for i in (1, 2, 3)])
    rows = rows.withColumn("label", (F.col("f1") * F.col("f2") + F.col("f3") > 0).cast("double"))
    model = boosting.fit(rows, ["f1", "f2", "f3"], "label", 1, 3, 1.0, 1.0, 1.0, 7)
    feature, threshold, value = (np.array(model.getOrDefault(p)) for p in ("splitFeatures", "splitValues", "leafValues"))
    data = np.array([tuple(r) for r in rows.collect()]).T
    leaf, p = boosting.nodes(data[:3], feature, threshold, 3), data[3].mean()
    for n in range(8):
        own = data[3][leaf == n]
        assert value[n] == pytest.approx((own - p).sum() / (len(own) * p * (1 - p) + 1), abs=1e-4)


@pytest.mark.parametrize("side", [None, [1, 0]])
def test_sums_take_one_pass_for_two_features(monkeypatch, side):
    draw, passes, count = np.random.default_rng(1), [], np.bincount
    bins, slopes = draw.integers(0, boosting.BINS, (5, 3000)).astype(np.uint8), draw.random((2, 3000))
    feature, cut, used = np.array([3, 1, 4]), np.array([20, 30, 40]), np.array([0, 2, 4])
    monkeypatch.setattr(np, "bincount", lambda *a: passes.append(1) or count(*a))
    found = boosting._sums((0, bins), slopes, used, feature, cut, None if side is None else np.array(side))
    assert len(passes) == 4  # two derivatives of two pairs, the last feature paired with itself
    # Of the last level's two nodes, the right child of the first and the left child of the second.
    left = bins[3] <= 20
    nodes = [np.ones(3000, bool)] if side is None else [left & (bins[1] > 30), ~left & (bins[4] <= 40)]
    for k, s in enumerate(slopes):
        for n, rows in enumerate(nodes):
            for i, f in enumerate(used):
                want = [s[rows & (bins[f] == b)].sum() for b in range(boosting.BINS)]
                assert found[k, n, i] == pytest.approx(want)


def test_network_gradient_agrees_with_differences():
    draw, sizes = np.random.default_rng(1), [3, 4, 2]
    x, label, w = draw.normal(size=(20, 3)), draw.integers(0, 2, 20), draw.normal(size=26)
    slope = network.loss_and_slope(x, label, w, sizes)[1:]
    for i in range(len(w)):
        d = np.eye(len(w))[i] * 1e-6
        up, down = (network.loss_and_slope(x, label, v, sizes)[0] for v in (w + d, w - d))
        assert slope[i] == pytest.approx((up - down) / 2e-6, abs=1e-4)


def test_trees_are_the_same_however_often_margins_are_kept(spark, monkeypatch):
    rows = spark.range(0, 3000, 1, 20).select(*[F.sin(F.col("id") * i).alias(f"f{i}") for i in (1, 2, 3)])
    rows = rows.withColumn("label", (F.col("f1") * F.col("f2") + F.col("f3") > 0).cast("double"))
    fits = []
    for kept in (1, 3):
        monkeypatch.setattr(boosting, "KEPT_TREES", kept)
        monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 3)
        model = boosting.fit(rows, ["f1", "f2", "f3"], "label", 7, 3, 0.3, 0.8, 0.8, 7)
        fits.append([model.getOrDefault(p) for p in ("splitFeatures", "splitValues", "leafValues")])
    assert fits[0] == fits[1]
