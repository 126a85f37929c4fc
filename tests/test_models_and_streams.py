"""Models, stacking, run-log stores and streams: properties checked against brute force."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.ml import boosting as B
from tabforge.ml.cv import cross_validate, ensemble_predict
from tabforge.ml.evaluate import auc, binary_metrics
from tabforge.ml.trees import BoostedTrees
from tabforge.operators.folds import kfold
from tabforge.plans import runlogs
from tabforge.session import checkpoint_root


def planted(spark, n=600, seed=5):
    """Linear signal in p0 and p1 plus noise; p2 is pure noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        p0, p1, p2 = rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)
        rows.append((f"r{i}", p0, p1, p2, 0.5 * p0 + 0.3 * p1 + 0.2 * rng.gauss(0, 1)))
    return spark.createDataFrame(rows, "key string, p0 double, p1 double, p2 double, y double")


def test_presets_reject_what_the_engine_cannot_do():
    with pytest.raises(B.UnsupportedSetting, match="boosting='goss'"):
        B.leaves_preset("x", 31, 0.05, 100, boosting="goss").check()
    with pytest.raises(B.UnsupportedSetting, match="l1=3"):
        B.BoosterPreset("cat", 0.05, 100, max_depth=6, l1=3).check()
    assert B.leaves_preset("a", 31, 0.05, 10).leaves == 31 and B.BoosterPreset("b", max_depth=6).leaves == 64


def test_cross_validation_is_out_of_fold_and_beats_the_mean(spark):
    df = kfold(planted(spark), "key")
    preset = B.BoosterPreset("t", 0.1, 40, max_depth=3)
    cv = cross_validate(df, ["p0", "p1", "p2"], "y", "key", preset)
    oof = cv.oof.toPandas()
    assert len(oof) == 600 and oof.key.is_unique
    folds = {r["key"]: r["fold"] for r in df.select("key", "fold").collect()}
    assert all(folds[k] == f for k, f in zip(oof.key, oof.fold))
    mean_rmse = float(np.sqrt(((oof.label - oof.label.mean()) ** 2).mean()))
    assert cv.mean < 0.8 * mean_rmse
    assert len(cv.models) == 5 and cv.std >= 0


def test_fold_models_never_saw_their_rows(spark):
    df = kfold(planted(spark, 200), "key")
    preset = B.BoosterPreset("t", 0.3, 5, max_depth=2)
    cv = cross_validate(df, ["p0", "p1"], "y", "key", preset)
    # Changing the labels of fold 0 must not change fold 0's out-of-fold predictions.
    moved = df.withColumn("y", F.when(F.col("fold") == 0, F.col("y") + 100.0).otherwise(F.col("y")))
    cv2 = cross_validate(moved, ["p0", "p1"], "y", "key", preset)
    a = {r["key"]: r["prediction"] for r in cv.oof.where("fold = 0").collect()}
    b = {r["key"]: r["prediction"] for r in cv2.oof.where("fold = 0").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_saved_model_predicts_the_same(spark):
    df = kfold(planted(spark, 200), "key")
    cv = cross_validate(df, ["p0", "p1", "p2"], "y", "key", B.BoosterPreset("t", 0.2, 10, max_depth=3))
    path = f"{checkpoint_root(spark)}/test-model-roundtrip"
    cv.models[0].save(spark, path)
    loaded = BoostedTrees.load(spark, path)
    a = ensemble_predict([cv.models[0]], df, ["p0", "p1", "p2"], "key").orderBy("key").collect()
    b = ensemble_predict([loaded], df, ["p0", "p1", "p2"], "key").orderBy("key").collect()
    assert [r["prediction"] for r in a] == [r["prediction"] for r in b]


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 6)) / 6) for _ in range(120)]
    df = spark.createDataFrame(rows, "y int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert abs(auc(df, "y", "score") - want) < 1e-12
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.6)], "y int, score double")
    assert auc(one_class, "y", "score") is None
    m = binary_metrics(df, "y", "score").first()
    pred = [1 if s >= 0.5 else 0 for _, s in rows]
    tp = sum(1 for (y, _), p in zip(rows, pred) if y == 1 and p == 1)
    fp = sum(1 for (y, _), p in zip(rows, pred) if y == 0 and p == 1)
    fn = sum(1 for (y, _), p in zip(rows, pred) if y == 1 and p == 0)
    assert abs(m["f1"] - 2 * tp / (2 * tp + fp + fn)) < 1e-12


def test_leaderboard_update_is_stable(spark, tables_dir):
    store = f"{checkpoint_root(spark)}/test-board-{os.getpid()}"
    a = runlogs.leaderboard_update(spark, tables_dir, store)
    b = runlogs.leaderboard_update(spark, tables_dir, store)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_metric_columns_group_in_one_pass(spark):
    df = spark.createDataFrame([("a", 1.0, 1.5), ("a", 2.0, 2.5), ("b", 3.0, 2.0)], "g string, y double, p double")
    out = {r["g"]: r for r in M.evaluate(df, "y", "p", ["rmse", "mae"], by=["g"]).collect()}
    assert out["a"]["rmse"] == 0.5 and out["b"]["mae"] == 1.0

