"""Boosted trees against plain versions, on rows made up for these tests."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.ml import boosting as B
from tabforge.ml import one_stage, trees
from tabforge.ml.cv import fold_fits, prepare
from tabforge.operators.encode import target_encode_ordered


@pytest.fixture(scope="module")
def rows() -> np.ndarray:
    draw = np.random.default_rng(8)
    x = draw.integers(0, 20, size=(400, 3)).astype(float)
    return np.c_[x, np.round(3 * x[:, 0] + 40 * (x[:, 1] > 12) * (x[:, 2] > 5) + draw.normal(size=400) * 4, 3)]


@pytest.fixture(scope="module")
def data(spark, rows):
    df = spark.createDataFrame([(i, i % 5, *map(float, r)) for i, r in enumerate(rows)], "id long, fold int, a double, b double, c double, y double")
    return prepare(df.repartition(4), ["a", "b", "c"], "y", "id", "fold")


def best_first(x: np.ndarray, y: np.ndarray, leaves: int, least: int, l2: float) -> np.ndarray:
    """Every row's leaf value, by trying each split of each leaf."""
    def value(rows):
        return y[rows].sum() ** 2 / (len(rows) + l2)

    parts = [np.arange(len(y))]
    while len(parts) < leaves:
        found = []
        for k, part in enumerate(parts):
            for f in range(x.shape[1]):
                for cut in np.unique(x[part, f])[:-1]:
                    low, high = part[x[part, f] <= cut], part[x[part, f] > cut]
                    if min(len(low), len(high)) >= least:
                        found.append((value(low) + value(high) - value(part), k, low, high))
        if not found or max(f[0] for f in found) <= 0:
            break
        _, k, low, high = max(found, key=lambda f: f[0])
        parts[k : k + 1] = [low, high]
    out = np.zeros(len(y))
    for part in parts:
        out[part] = y[part].sum() / (len(part) + l2)
    return out


@pytest.mark.parametrize(("leaves", "l2"), [(7, 0.0), (8, 3.0)])
def test_a_tree_splits_the_leaf_that_gains_most(data, rows, leaves, l2):
    model = B.fit(B.BoosterPreset("one", 1.0, 1, num_leaves=leaves, min_rows_per_leaf=10, l2=l2), data)
    assert (model.feature < 0).sum() == leaves
    x, y = rows[:, :3], rows[:, 3]
    got = {r.id: r.prediction for r in model.transform(data).select("id", "prediction").collect()}
    want = y.mean() + best_first(x, y - y.mean(), leaves, 10, l2)
    assert np.allclose([got[i] for i in range(len(y))], want, atol=1e-3)


@pytest.mark.parametrize("preset", [
    B.BoosterPreset("sampled", 0.3, 12, num_leaves=6, subsample=0.7, feature_fraction=0.7),
    B.BoosterPreset("patient", 0.5, 12, 2, max_depth=3),
    B.BoosterPreset("cut", 0.5, 12, 2, max_depth=3, refit=False),
    B.BoosterPreset("dropout", 0.3, 6, max_depth=2, boosting="dart", skip_drop=0.0, drop_rate=0.5),
])
@pytest.mark.parametrize("meet", [True, False])
def test_many_tasks_give_the_same_model_as_one(data, preset, meet, monkeypatch):
    if not meet:
        monkeypatch.setattr(one_stage, "meeting_tasks", lambda spark: 0)
    fits = fold_fits(preset)[:2]
    for one, many in zip(B.fit_all(data, fits), B.fit_all(data, fits, task_rows=50)):
        assert np.array_equal(one.feature, many.feature) and np.array_equal(one.threshold, many.threshold)
        assert np.allclose(one.value, many.value) and np.allclose(one.train_loss, many.train_loss) and np.allclose(one.watched_loss, many.watched_loss)


def test_rounds_take_no_jobs_where_tasks_can_meet(spark, data):
    jobs = []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"meet-{rounds}", "")
        B.fit_all(data, fold_fits(B.BoosterPreset("levels", 0.3, rounds, max_depth=2)), task_rows=50)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"meet-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] < 10  # of ten more rounds; the rest is preparation


def test_each_level_of_large_models_takes_one_job(spark, data, monkeypatch):
    monkeypatch.setattr(one_stage, "meeting_tasks", lambda spark: 0)
    monkeypatch.setattr(trees, "MOST_SUMS", 2)
    jobs = []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"grow-{rounds}", "")
        B.fit_all(data, fold_fits(B.BoosterPreset("levels", 0.3, rounds, max_depth=2)), task_rows=50)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"grow-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 10 <= jobs[1] - jobs[0] <= 10 * 3


def test_each_level_is_counted_once(rows, monkeypatch):
    calls, count = [], trees.count_rows
    monkeypatch.setattr(trees, "count_rows", lambda *args: calls.append(1) or count(*args))
    n, codes = len(rows), rows[:, :3].astype(np.uint8)
    model = trees.train_here(B.BoosterPreset("levels", 0.3, 5, max_depth=4), codes, rows[:, 3], np.arange(n), np.zeros(n, bool))
    assert all((t.feature < 0).sum() > 8 for t in model.trees)  # so the trees do have four levels of splits
    assert len(calls) == 5 * 4


@pytest.mark.parametrize("features", [4, 5])
def test_counting_features_in_pairs(features, monkeypatch):
    draw = np.random.default_rng(3)
    codes, slot, residual = draw.integers(0, trees.BINS, (3000, features)), draw.integers(0, 3, 3000), draw.integers(-900, 900, 3000).astype(float)
    want = np.zeros((3, 2, features, trees.BINS))
    for f in range(features):
        np.add.at(want[:, 0, f], (slot, codes[:, f]), 1)
        np.add.at(want[:, 1, f], (slot, codes[:, f]), residual)
    for few in (0, 3000):
        monkeypatch.setattr(trees, "FEW_ROWS", few)
        assert np.array_equal(trees.count_rows(trees.pair_up(codes), np.arange(3000), slot, residual, 3, features), want)


def test_features_of_few_bins_are_counted_together(monkeypatch):
    monkeypatch.setattr(trees, "FEW_ROWS", 0)
    draw = np.random.default_rng(4)
    bins = [2, 32, 3, 2, 1, 31, 5, 2]
    codes, slot, residual = np.stack([draw.integers(0, b, 3000) for b in bins], axis=1), draw.integers(0, 3, 3000), draw.integers(-900, 900, 3000).astype(float)
    want = np.zeros((3, 2, len(bins), trees.BINS))
    for f in range(len(bins)):
        np.add.at(want[:, 0, f], (slot, codes[:, f]), 1)
        np.add.at(want[:, 1, f], (slot, codes[:, f]), residual)
    packed = trees.pair_up(codes)
    assert len(packed.joined) == 2
    assert np.array_equal(trees.count_rows(packed, np.arange(3000), slot, residual, 3, len(bins)), want)


def test_frames_fitted_at_the_same_time(data):
    both, fits = threading.Barrier(2, timeout=60), [B.Fit(B.BoosterPreset("side", 0.3, 3, max_depth=2))]

    def fit(frame):
        both.wait()  # fails unless the other fit has begun too
        return B.fit_all(frame, fits)

    frames = [data, data.withColumn("_train_label", -F.col("_train_label"))]
    for (got,), frame in zip(B.side_by_side(fit, frames), frames):
        assert np.array_equal(got.value, B.fit_all(frame, fits)[0].value)


def test_probabilities(spark):
    df = spark.range(500).select("id", F.lit(0).alias("fold"), (F.col("id") % 10).cast("double").alias("x"), ((F.col("id") % 10 > 6) & (F.col("id") % 4 > 0)).cast("double").alias("y"))
    data = prepare(df, ["x"], "y", "id", "fold")
    model = B.fit(B.BoosterPreset("p", 0.3, 60, max_depth=2, logistic=True), data)
    found = model.transform(data).groupBy("features").agg(F.avg("_label").alias("share"), F.avg(1 / (1 + F.exp(-F.col("prediction")))).alias("p")).collect()
    assert all(abs(r.share - r.p) < 0.05 for r in found)


def test_categories_learn_from_earlier_rows_only(spark):
    rows = [(i, "ab"[i % 2] if i % 7 else None, float(i % 2 * 10)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, c string, y double")
    new = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    train, (other,) = target_encode_ordered(df, [new], ["c"], "y", "id")
    changed = df.withColumn("y", F.when(F.col("id") == 50, 1e6).otherwise(F.col("y")))
    again, _ = target_encode_ordered(changed.withColumn("c", F.translate("c", "ab", "yx")), [], ["c"], "y", "id")
    mean, other_mean = sum(r[2] for r in rows) / 200, (sum(r[2] for r in rows) - 0.0 + 1e6) / 200
    a, b = ({r.id: r.c_target_enc for r in d.collect()} for d in (train, again))
    assert len(a) == 200
    # A row's own target changes nothing but the mean of all rows that stands for none.
    n = {r.id: r for r in train.collect()}
    assert n[50].c == "a" and b[50] - a[50] <= (other_mean - mean) + 1e-9
    found = {r.c: r.c_target_enc for r in other.collect()}
    assert found["a"] < found["z"] < found["b"] and abs(found["z"] - mean) < 1e-9
