"""Laws of the model jobs on the smallest tables and on the copy with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from job_checks import data_root
from tabforge.functions import metrics as M
from tabforge.ml import boosting as B
from tabforge.ml.cv import prepare
from tabforge.plans import modeling, research
from tabforge.session import work_dir

#: The jobs' laws don't depend on how long they train.
SHORT = B.LEAFWISE.with_rounds(5)
FOLDERS = ["sf0.001"] + (["odd"] if os.path.isdir(os.path.join(data_root(), "odd")) else [])


def _train_median_rmsle(spark, data_dir):
    tr = spark.read.parquet(f"{data_dir}/cost_train.parquet").where(
        F.col("construction_cost_per_m2_usd").isNotNull() & ~F.isnan("construction_cost_per_m2_usd"))
    med = tr.agg(F.median("construction_cost_per_m2_usd")).first()[0]
    return tr.agg(M.rmsle("construction_cost_per_m2_usd", F.lit(med))).first()[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_oof_rows_once_and_generic_cv_beats_median(spark, folder):
    d = os.path.join(data_root(), folder)
    oof = modeling.oof_cross_validation(spark, d, preset=SHORT)
    n_kept = spark.read.parquet(f"{d}/cost_train.parquet").where(
        F.col("construction_cost_per_m2_usd").isNotNull() & ~F.isnan("construction_cost_per_m2_usd")).count()
    assert oof.count() == n_kept
    labels = oof.select("label").where(F.col("label").isNull()).count()
    assert labels == 0
    g = modeling.generic_experiment_cv(spark, d).first()
    assert g["n_rows"] == n_kept and g["pooled_rmsle"] < _train_median_rmsle(spark, d)


def test_every_strategy_trains_and_unknown_names_fail(spark, tables_dir):
    n_test = spark.read.parquet(f"{tables_dir}/cost_test.parquet").count()
    assert all(modeling.get_strategy(name) for name in modeling.STRATEGIES)
    out = work_dir(spark, "test-strategy")
    assert modeling.feedback_strategy_run(spark, tables_dir, strategy="dart", out_dir=out, rounds=8).count() == n_test
    record = spark.read.json(f"{out}/run_log").first()
    mean = spark.read.parquet(f"{tables_dir}/cost_train.parquet").agg(F.avg(F.nanvl("construction_cost_per_m2_usd", F.lit(None)))).first()[0]
    assert record["strategy"] == "dart" and 0 < record["cv_score"] < mean
    with pytest.raises(ValueError, match="unknown strategy"):
        modeling.feedback_strategy_run(spark, tables_dir, strategy="fastest")


def test_research_goes_on_after_a_failure(spark, tables_dir):
    def broken(setting):
        raise RuntimeError("made up for this test")

    out = work_dir(spark, "test-research")
    preset = B.BoosterPreset("short", 0.1, 30, max_depth=4)
    board = research.autonomous_research_run(spark, tables_dir, out, preset, {"broken": broken}).orderBy("rank").collect()
    log = {r["strategy"]: r for r in spark.read.json(f"{out}/run_log").collect()}
    assert not log["broken"]["success"] and "made up" in log["broken"]["error_message"]
    assert set(log) == {r["experiment"] for r in board} | {"broken"} and {"generic", "log_target", "group_models"} <= set(log)
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1))
    scores = {r["experiment"]: r["cv_score"] for r in board}
    assert list(scores.values()) == sorted(scores.values())
    assert all(abs(r["gain"] - (scores["generic"] - r["cv_score"])) < 1e-12 for r in board)
    assert scores["log_target"] < _train_median_rmsle(spark, tables_dir)


def test_folds_stop_by_patience(spark, tables_dir):
    out = work_dir(spark, "test-stopped")
    rows = modeling.early_stopped_cross_validation(spark, tables_dir, out).collect()
    losses = spark.read.parquet(f"{out}/losses").toPandas().sort_values("round")
    for r in rows:
        watched = losses[losses.fold == r["fold"]].watched_loss.tolist()
        assert r["rounds_run"] == min(r["best_round"] + 50, 1000) == len(watched)
        assert watched.index(min(watched)) + 1 == r["best_round"]
    kept = spark.read.parquet(f"{tables_dir}/cost_train.parquet").select(F.nanvl("construction_cost_per_m2_usd", F.lit(None)).alias("y")).where("y is not null")
    n, spread = kept.agg(F.count("y"), F.stddev_pop("y")).first()
    assert sum(r["n_valid"] for r in rows) == n
    assert (sum(r["n_valid"] * r["rmse"] ** 2 for r in rows) / n) ** 0.5 < spread


def test_stacked_forecast_and_refit_write_submissions(spark, tables_dir):
    out = work_dir(spark, "test-stack")
    pred = modeling.stacked_cost_forecast(spark, tables_dir, out, [p.with_rounds(5) for p in modeling.STACK_PRESETS])
    n_test = spark.read.parquet(f"{tables_dir}/cost_test.parquet").count()
    assert pred.count() == n_test and pred.where(F.col("construction_cost_per_m2_usd").isNull()).count() == 0
    sub = spark.read.option("header", True).csv(f"{out}/submission")
    assert sub.columns == ["data_id", "construction_cost_per_m2_usd"] and sub.count() == n_test
    assert spark.read.json(f"{out}/run_log").count() == 1
    refit = modeling.refit_and_predict(spark, tables_dir, work_dir(spark, "test-refit"), preset=SHORT)
    assert refit.count() == n_test


def test_fold_ensemble_between_single_models(spark, tables_dir):
    cv, te, feats = modeling._log_cv(spark, tables_dir)
    from tabforge.ml.cv import ensemble_predict

    p = ensemble_predict(cv.models, te, feats, "data_id", "_p", log_target=True)
    names = [f"_p{i}" for i in range(len(cv.models))]
    inv = [F.expm1(F.least(F.greatest(F.col(n), F.lit(0.0)), F.lit(15.0))) for n in names]
    bad = p.where((F.col("_p") < F.least(*inv) - 1e-9) | (F.col("_p") > F.greatest(*inv) + 1e-9)).count()
    assert bad == 0


def test_early_stopping_curve_laws(spark, tables_dir):
    curve = modeling.early_stopping_curve(spark, tables_dir, work_dir(spark, "test-curve")).orderBy("round").collect()
    best = curve[0]["best_round"]
    assert all(r["best_round"] == best for r in curve)
    assert len(curve) == min(best + 50, 1000)
    best_loss = curve[best - 1]["valid_loss"]
    assert all(r["valid_loss"] >= best_loss for r in curve[best:])
    assert all(r["valid_loss"] > best_loss for r in curve[: best - 1]) or best == 1


def test_recipe_sweep_laws(spark, tables_dir):
    rows = modeling.recipe_sweep(spark, tables_dir, work_dir(spark, "test-sweep"), candidates=[(r, p.with_rounds(3 + i)) for i, (r, p) in enumerate(modeling.SWEEP)]).orderBy("candidate").collect()
    assert 3 <= len(rows) <= 7 and [r["candidate"] for r in rows] == list(range(1, len(rows) + 1))
    if len(rows) < 7:
        assert not any(r["improved"] for r in rows[-3:])
    ranks = sorted(rows, key=lambda r: (r["cv_rmse"], r["candidate"]))
    assert [r["best_rank"] for r in ranks] == list(range(1, len(rows) + 1))


def test_adversarial_and_importances(spark, tables_dir):
    a = modeling.adversarial_validation(spark, tables_dir).first()
    assert 0.0 <= a["auc"] <= 1.0 and a["status"] in ("ok", "shift") and "AUC" in a["message"]
    imp = modeling.feature_importance_ranking(spark, tables_dir, preset=SHORT).collect()
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    assert sum(r["importance"] for r in imp) <= 1.0 + 1e-9


def test_fits_train_every_round_on_every_row(spark, tables_dir):
    tr, _, feats = modeling.cost_frames(spark, tables_dir)
    data = prepare(tr, feats, "construction_cost_per_m2_usd", "data_id", "fold")
    for preset in (B.LEAFWISE, B.CATEGORICAL):
        assert B.fit(preset.with_rounds(12), data).rounds == 12
    fitted = B.fit(B.BoosterPreset("whole", 1.0, 1, max_depth=1), data).transform(data)  # leaves hold the means of all their rows
    assert fitted.agg(F.abs(F.avg("prediction") - F.avg("_label"))).first()[0] < 0.1


def test_data_decides_the_rounds_under_patience(spark):
    x = F.col("id").cast("double")
    rows = spark.range(400).select(F.col("id").alias("key"), F.lit(0).alias("fold"), x.alias("x"), (x % 100).alias("y"),
                                   F.pmod(F.xxhash64("id"), F.lit(100)).cast("double").alias("noise"))
    preset = B.BoosterPreset("short", 0.3, 24, 3, max_depth=2)
    kept = {label: B.fit(preset, prepare(rows, ["x"], label, "key", "fold")).rounds for label in ("y", "noise")}
    assert kept["noise"] < kept["y"] <= 24


def test_jobs_without_a_set_length_stop_by_patience():
    for preset in (*modeling.REGRESSOR_PRESETS, modeling.PANEL_PRESET):
        assert (preset.rounds, preset.patience) == (1000, 50)
    assert (modeling.LOG_PRESET.rounds, modeling.LOG_PRESET.patience) == (3000, 50)
