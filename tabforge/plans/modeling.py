"""Model jobs: boosted-tree fits and cross-validation on the cost and panel tables,
fold and per-group ensembles, the ridge stacker, strategy runs and sweeps.

Every model is a boosted-tree ensemble (see ``tabforge.ml.boosting``); a job trains all its
folds and presets together.
Folds come from the seeded key hash, so they never depend on row order.
Side outputs (submissions, saved models, reports, run records) go to a fresh
folder under the session's shared checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.functions.columns import floor_at, nan_to_null, seed_hash
from tabforge.ml import boosting as B
from tabforge.ml.blend import select_blend
from tabforge.ml.cv import CVResult, cross_validate, ensemble_predict, fold_fits, mean_importance, prepare
from tabforge.ml.evaluate import auc as exact_auc
from tabforge.ml.stacking import fit_ridge
from tabforge.ml.trees import Binned, BoostedTrees, chosen_predictor, predictor
from tabforge.operators import encode, profile
from tabforge.operators.folds import kfold
from tabforge.plans import cost_recipes as R
from tabforge.plans import panel as P
from tabforge.session import work_dir
from tabforge.sources import history as H
from tabforge.sources.files import write_predictions
from tabforge.sources.tables import COST_ID, COST_TARGET, SEQ_FEATURES, load

N_FOLDS = 5
SEED = 42


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1).write.mode(
        "overwrite").text(path)


def _record(spark: SparkSession, out: str, strategy: str, cv: CVResult | None, features: list[str], params: dict,
            notes: str = "", cv_score: float | None = None, cv_std: float | None = None) -> dict:
    """Append one experiment record (public score still unknown) to the job's run log."""
    ts = datetime.now()
    rec = {
        "run_id": int(uuid.uuid4().int % (1 << 62)), "project_id": None, "started_at": ts, "logged_at": ts,
        "strategy": strategy, "model_family": "gbt",
        "cv_score": cv_score if cv_score is not None else (cv.mean if cv else None),
        "cv_std": cv_std if cv_std is not None else (cv.std if cv else None),
        "public_score": None, "features": list(features), "params": {k: str(v) for k, v in params.items()},
        "success": True, "error_message": None, "duration_seconds": 0.0, "submission_path": None,
        "insights_count": None, "notes": notes,
    }
    H.append_run_record(spark, f"{out}/run_log", rec)
    return rec


def record_public_score(spark: SparkSession, log_path: str, run_id: int, public_score: float) -> DataFrame:
    """Fill in a run's public score later, as a new version of the same run in the log."""
    log = H.read_run_log(spark, log_path)
    latest = log.where(F.col("run_id") == run_id).orderBy(F.col("logged_at").desc()).limit(1).collect()
    if not latest:
        raise ValueError(f"run {run_id} not found in {log_path}")
    rec = latest[0].asDict(recursive=True)
    rec["public_score"] = float(public_score)
    rec["logged_at"] = datetime.now()
    return H.append_run_record(spark, log_path, rec)


# ---------------------------------------------------------------------------
# Cost training frames
# ---------------------------------------------------------------------------

def cost_frames(spark: SparkSession, data_dir: str, recipe: R.Recipe = R.ENCODED, non_negative: bool = False):
    """Train rows with a target (optionally >= 0) and folds, test rows, and the feature names."""
    train = load(spark, data_dir, "cost_train")
    test = load(spark, data_dir, "cost_test")
    y = nan_to_null(F.col(COST_TARGET))
    train = train.where(y.isNotNull() & ((y >= 0) if non_negative else F.lit(True)))
    train = kfold(train, COST_ID, N_FOLDS, SEED)
    tr, (te,), feats = recipe.fit_transform(train, [test])
    return tr, te, feats


def _fold_stats(oof: DataFrame, metric: str = "rmse") -> DataFrame:
    fn = M.get_metric(metric)
    return oof.groupBy("fold").agg(F.count(F.lit(1)).alias("n_valid"), fn("label", "prediction").alias(metric))


# ---------------------------------------------------------------------------
# Single fits and curves
# ---------------------------------------------------------------------------

REGRESSOR_PRESETS = [B.LEAFWISE, B.DEPTHWISE, B.CATEGORICAL]
TEXT_COLUMNS = ["country", "geolocation_name", "seismic_hazard_zone", "region_economic_classification",
                "tropical_cyclone_wind_risk", "tornadoes_wind_risk", "koppen_climate_zone"]


def _with_categories(frame: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """The cost table's text columns as target statistics: for the training folds from earlier rows
    only, for fold 0 from all training rows. The spelling or numbering of a category plays no part."""
    train, held = frame.where("fold <> 0"), frame.where("fold = 0")
    train, (held,) = encode.target_encode_ordered(train, [held], columns, COST_TARGET, COST_ID, suffix="_category")
    return train.unionByName(held), [f"{c}_category" for c in columns]


def boosted_regressor_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          presets: list[B.BoosterPreset] | None = None) -> DataFrame:
    """Fit each preset on folds 1-4, score fold 0, save the model."""
    out = _out(spark, "boosted_regressor_fit", out_dir)
    presets = [p.check() for p in presets or REGRESSOR_PRESETS]
    tr, _, feats = cost_frames(spark, data_dir)
    rows = []
    for kind in (False, True):
        chosen = [p for p in presets if p.categorical == kind]
        if not chosen:
            continue
        frame, extra = _with_categories(tr, TEXT_COLUMNS) if kind else (tr, [])
        data = prepare(frame, feats + extra, COST_TARGET, COST_ID, "fold")
        models = B.fit_all(data, [B.Fit(p, F.col("fold") != 0) for p in chosen])
        scored = data.withColumn("_all", predictor(models)("features"))
        errors = scored.agg(*[M.rmse(F.when((F.col("fold") == 0) == held, F.col("_label")), F.col("_all")[i]).alias(f"e{i}_{held}")
                              for i in range(len(chosen)) for held in (False, True)]).first()
        for i, (p, model) in enumerate(zip(chosen, models)):
            model.save(spark, f"{out}/models/{p.name}")
            rows.append((p.name, model.rounds, float(errors[f"e{i}_False"]), float(errors[f"e{i}_True"])))
    return spark.createDataFrame(rows, "preset string, rounds int, train_rmse double, valid_rmse double")


def early_stopping_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         patience: int = 50, max_rounds: int = 1000, learning_rate: float = 0.05) -> DataFrame:
    """Train and validation RMSE per round, stopping ``patience`` rounds after the best.

    The model kept is the one at the best round; it scores the held-out fold.
    """
    out = _out(spark, "early_stopping_curve", out_dir)
    tr, _, feats = cost_frames(spark, data_dir)
    inner = F.pmod(seed_hash(COST_ID, SEED), F.lit(10)) == 1
    data = prepare(tr, feats, COST_TARGET, COST_ID, "fold").withColumn("_part", F.when(inner, 0).otherwise(1))
    preset = replace(B.LEAFWISE, learning_rate=learning_rate, name="curve", rounds=max_rounds, patience=patience, refit=False)
    model = B.fit_all(data, [B.Fit(preset, F.col("fold") != 0)])[0]
    model.save(spark, f"{out}/model")
    held = model.transform(data.where("fold = 0")).agg(M.rmse("_label", "prediction").alias("r")).first()["r"]
    _write_report(spark, f"{out}/report", {"best_round": model.rounds, "rounds_trained": len(model.train_loss), "heldout_rmse": held})
    rows = [(i + 1, float(t), float(v), model.rounds) for i, (t, v) in enumerate(zip(model.train_loss, model.watched_loss))]
    return spark.createDataFrame(rows, "round int, train_loss double, valid_loss double, best_round int")


# ---------------------------------------------------------------------------
# Cross-validation on the cost table
# ---------------------------------------------------------------------------

OOF_PRESET = B.LEAFWISE.with_rounds(500)


def oof_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         preset: B.BoosterPreset = OOF_PRESET) -> DataFrame:
    """Out-of-fold predictions for every kept training row, with fold RMSEs and saved fold models."""
    out = _out(spark, "oof_cross_validation", out_dir)
    tr, _, feats = cost_frames(spark, data_dir)
    cv = cross_validate(tr, feats, COST_TARGET, COST_ID, preset)
    for i, m in enumerate(cv.models):
        m.save(spark, f"{out}/models/fold_{i}")
    _write_report(spark, f"{out}/report", {"fold_rmse": cv.fold_scores, "mean": cv.mean, "std": cv.std})
    return cv.oof.select(COST_ID, "fold", "label", "prediction")


def feature_importance_ranking(spark: SparkSession, data_dir: str, top_n: int = 20,
                               preset: B.BoosterPreset = OOF_PRESET) -> DataFrame:
    """Mean normalised importance of each feature over the five fold models; the top N."""
    tr, _, feats = cost_frames(spark, data_dir)
    cv = cross_validate(tr, feats, COST_TARGET, COST_ID, preset)
    imp = mean_importance(cv.models, feats)
    ranked = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))[:top_n]
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def early_stopped_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   preset: B.BoosterPreset = B.LEAFWISE) -> DataFrame:
    """Per fold: how many rounds the data asked for, how many were trained to find out, and the fold's RMSE.

    A tenth of the other folds' rows is watched, never the fold itself. Writes the losses of
    every round, and the mean and population standard deviation of the fold errors.
    """
    out = _out(spark, "early_stopped_cross_validation", out_dir)
    tr, _, feats = cost_frames(spark, data_dir)
    cv = cross_validate(tr, feats, COST_TARGET, COST_ID, preset)
    losses = [(f, i + 1, float(t), float(w)) for f, m in enumerate(cv.models) for i, (t, w) in enumerate(zip(m.train_loss, m.watched_loss))]
    spark.createDataFrame(losses, "fold int, round int, train_loss double, watched_loss double").write.parquet(f"{out}/losses")
    _write_report(spark, f"{out}/report", {"fold_rmse": cv.fold_scores, "mean": cv.mean, "std": cv.std})
    found = spark.createDataFrame([(f, m.rounds, len(m.train_loss)) for f, m in enumerate(cv.models)], "fold int, best_round int, rounds_run int")
    return _fold_stats(cv.oof).join(F.broadcast(found), "fold").select("fold", F.col("n_valid").cast("long"), "best_round", "rounds_run", "rmse")


GENERIC_PRESET = B.BoosterPreset("generic", 0.05, 100, max_depth=6)


def generic_experiment_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-round depth-6 CV on the numeric columns, scored by one RMSLE pooled over all OOF rows."""
    train = load(spark, data_dir, "cost_train")
    train = kfold(train.where(nan_to_null(F.col(COST_TARGET)).isNotNull()), COST_ID, N_FOLDS, SEED)
    feats = R.numeric_feature_names(train)
    cv = cross_validate(train, feats, COST_TARGET, COST_ID, GENERIC_PRESET, metric="rmsle", floor_predictions=True)
    pooled = cv.oof.agg(F.count(F.lit(1)).alias("n_rows"), M.rmsle("label", "prediction").alias("pooled_rmsle"))
    return pooled.withColumn("mean_fold_rmsle", F.lit(cv.mean))


LOG_PRESET = B.BoosterPreset("log_target", 0.03, 3000, 50, max_depth=6)


def _log_cv(spark: SparkSession, data_dir: str):
    tr, te, feats = cost_frames(spark, data_dir, non_negative=True)
    cv = cross_validate(tr, feats, COST_TARGET, COST_ID, LOG_PRESET, log_target=True, metric="rmsle")
    return cv, te, feats


def log_target_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV of a depth-6 model on ln(1 + target), scored by RMSLE on the original scale."""
    cv, _, _ = _log_cv(spark, data_dir)
    return _fold_stats(cv.oof, "rmsle").select(F.col("fold").cast("int"), F.col("n_valid").cast("long"), "rmsle")


def fold_ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions as the inverted mean of the five log-target fold models."""
    cv, te, feats = _log_cv(spark, data_dir)
    pred = ensemble_predict(cv.models, te, feats, COST_ID, "_p", log_target=True)
    return pred.select(COST_ID, floor_at("_p").alias(COST_TARGET))


def ridge_stacker_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """The stacking ridge fitted exactly on three log-scale inputs built from cost columns."""
    train = load(spark, data_dir, "cost_train")
    cols = {
        "z1": F.col("deflated_gdp_usd") / 1e9, "z2": F.col("us_cpi"), "z3": F.col("straight_distance_to_capital_km"),
        "y": F.col(COST_TARGET),
    }
    raw = train.select(*[nan_to_null(c).alias(n) for n, c in cols.items()])
    ok = None
    for n in cols:
        cond = F.col(n).isNotNull() & (F.col(n) >= 0)
        ok = cond if ok is None else ok & cond
    df = raw.where(ok).select(*[F.log1p(n).alias(n) for n in cols])
    fit = fit_ridge(df, ["z1", "z2", "z3"], "y", alpha)
    err = df.agg(M.rmse("y", fit.predict()).alias("r")).first()["r"]
    return spark.createDataFrame([(fit.n, *fit.weights, fit.intercept, float(err))],
                                 "n bigint, w1 double, w2 double, w3 double, intercept double, rmse_log double")


REFIT_PRESET = B.LEAFWISE.with_rounds(500)


def refit_and_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      recipe: R.Recipe = R.STACKED, preset: B.BoosterPreset = REFIT_PRESET,
                      log_target: bool = True) -> DataFrame:
    """Refit the chosen recipe on all training rows, save the model, reload it and predict test rows."""
    out = _out(spark, "refit_and_predict", out_dir)
    tr, te, feats = cost_frames(spark, data_dir, recipe, non_negative=log_target)
    data = prepare(tr, feats, COST_TARGET, COST_ID, "fold", log_target)
    path = f"{out}/model"
    B.fit(preset, data).save(spark, path)
    loaded = BoostedTrees.load(spark, path)
    pred = ensemble_predict([loaded], te, feats, COST_ID, "_p", log_target=log_target)
    result = pred.select(COST_ID, floor_at("_p").alias(COST_TARGET))
    write_predictions(result, COST_ID, COST_TARGET, f"{out}/submission")
    return result


def adversarial_validation(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """How well out-of-fold boosted trees tell test rows from training rows (AUC)."""
    train = load(spark, data_dir, "cost_train").drop(COST_TARGET).withColumn("is_test", F.lit(0.0))
    test = load(spark, data_dir, "cost_test").withColumn("is_test", F.lit(1.0))
    both = kfold(train.unionByName(test), COST_ID, N_FOLDS, SEED)
    both = R.base_encoded(both)
    feats = [c for c in R.numeric_feature_names(both) if c != "is_test"]
    data = prepare(both, feats, "is_test", COST_ID, "fold")
    models = B.fit_all(data, fold_fits(B.BoosterPreset("adversarial", 0.1, 100, max_depth=4, logistic=True)))
    oof = data.withColumn("score", 1 / (1 + F.exp(-chosen_predictor(models)("features", "fold")))).persist(StorageLevel.MEMORY_AND_DISK)
    a = exact_auc(oof.select(F.col("_label").alias("y"), "score"), "y", "score")
    status = "ok" if a is not None and a <= threshold else "shift"
    msg = f"adversarial AUC {a:.4f}: " + ("train and test look alike" if status == "ok" else
                                          "train and test differ; validation may not reflect the test set")
    return spark.createDataFrame([(a, status, msg)], "auc double, status string, message string")


def oof_error_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold RMSLE of a cross-validated cost model, per country."""
    tr, _, feats = cost_frames(spark, data_dir)
    cv = cross_validate(tr, feats, COST_TARGET, COST_ID, B.LEAFWISE, floor_predictions=True, carry=("country",))
    return cv.oof.groupBy("country").agg(F.count(F.lit(1)).alias("n"), M.rmsle("label", "prediction").alias("rmsle"))


# ---------------------------------------------------------------------------
# Stacking, strategies, sweeps and per-country ensembles
# ---------------------------------------------------------------------------

STACK_PRESETS = [
    B.leaves_preset("stack_a", 31, 0.02, 1000),
    B.leaves_preset("stack_b", 16, 0.03, 800),
    B.leaves_preset("stack_c", 50, 0.01, 1500),
]


def stacked_cost_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          presets: list[B.BoosterPreset] = STACK_PRESETS) -> DataFrame:
    """Three boosted-tree presets' OOF predictions stacked by a log-scale ridge; test predictions."""
    out = _out(spark, "stacked_cost_forecast", out_dir)
    tr, te, feats = cost_frames(spark, data_dir, R.STACKED, non_negative=True)
    data = prepare(tr, feats, COST_TARGET, COST_ID, "fold")

    models = B.fit_all(data, [fit for p in presets for fit in fold_fits(p)])
    k, one = len(presets), chosen_predictor(models)
    z = {f"z{i}": F.log1p(F.greatest(F.col(f"p{i}"), F.lit(0.0))) for i in range(k)}
    oof = data.select("fold", "_label", *[one("features", F.col("fold") + i * N_FOLDS).alias(f"p{i}") for i in range(k)])
    oof = oof.withColumns(z).withColumn("y", F.log1p("_label"))
    oof = oof.persist(StorageLevel.MEMORY_AND_DISK)
    zs = list(z)
    ridge = fit_ridge(oof, zs, "y", 1.0)
    in_sample = oof.agg(M.rmsle("_label", floor_at(F.expm1(ridge.predict()))).alias("r")).first()["r"]
    # Cross-validated stacker: ridge refitted without each fold, scored on that fold.
    cv_parts = []
    for f in range(N_FOLDS):
        rf = fit_ridge(oof.where(F.col("fold") != f), zs, "y", 1.0)
        cv_parts.append(oof.where(F.col("fold") == f).select("_label", floor_at(F.expm1(rf.predict())).alias("s")))
    cv_all = cv_parts[0]
    for p in cv_parts[1:]:
        cv_all = cv_all.unionByName(p)
    cv_rmsle = cv_all.agg(M.rmsle("_label", "s").alias("r")).first()["r"]
    scored = B.assemble(te, feats).select(COST_ID, predictor(models)("features").alias("_all"))
    cur = scored.select(COST_ID, *[(sum(F.col("_all")[i * N_FOLDS + j] for j in range(N_FOLDS)) / N_FOLDS).alias(f"p{i}") for i in range(k)])
    cur = cur.withColumns(z)
    result = cur.select(COST_ID, floor_at(F.expm1(ridge.predict())).alias(COST_TARGET))
    write_predictions(result, COST_ID, COST_TARGET, f"{out}/submission")
    report = {"weights": ridge.weights, "intercept": ridge.intercept, "in_sample_rmsle": in_sample,
              "cv_rmsle": cv_rmsle, "presets": [p.name for p in presets]}
    _write_report(spark, f"{out}/report", report)
    _record(spark, out, "stacked", None, feats, {"presets": ",".join(p.name for p in presets)},
            notes=json.dumps(report), cv_score=cv_rmsle, cv_std=None)
    return result


# Named training strategies: leaves / learning rate / rounds.
STRATEGIES = {
    "default": B.leaves_preset("default", 50, 0.01, 2000),
    "deeper": B.leaves_preset("deeper", 63, 0.02, 2000),
    "regularized": B.leaves_preset("regularized", 31, 0.03, 1500),
    "dart": B.leaves_preset("dart", 31, 0.05, 1000, boosting="dart"),
    "wide": B.leaves_preset("wide", 64, 0.03, 1500),
}


def get_strategy(name: str) -> B.BoosterPreset:
    if name not in STRATEGIES:
        raise ValueError(f"unknown strategy {name!r}; choose from {sorted(STRATEGIES)}")
    return STRATEGIES[name].check()


def feedback_strategy_run(spark: SparkSession, data_dir: str, strategy: str = "default",
                          out_dir: str | None = None, rounds: int | None = None) -> DataFrame:
    """Cross-validate one named strategy, refit on all rows, write the submission and append
    a run record whose public score is filled in later."""
    preset = get_strategy(strategy)
    preset = preset.with_rounds(rounds or preset.rounds)
    out = _out(spark, "feedback_strategy_run", out_dir)
    tr, te, feats = cost_frames(spark, data_dir, R.STACKED)
    data = prepare(tr, feats, COST_TARGET, COST_ID, "fold")

    models = B.fit_all(data, [*fold_fits(preset), B.Fit(preset)])
    oof = data.select("fold", "_label", floor_at(chosen_predictor(models)("features", "fold")).alias("p"))
    per_fold = {r["fold"]: r["s"] for r in oof.groupBy("fold").agg(M.rmsle("_label", "p").alias("s")).collect()}
    scores = [float(per_fold.get(f, 0.0)) for f in range(N_FOLDS)]
    mean = sum(scores) / len(scores)
    std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
    pred = ensemble_predict([models[-1]], te, feats, COST_ID, "_p")
    result = pred.select(COST_ID, floor_at("_p").alias(COST_TARGET))
    write_predictions(result, COST_ID, COST_TARGET, f"{out}/submission")
    _record(spark, out, strategy, None, feats, preset.params(), notes=f"fold rmsle {scores}", cv_score=mean, cv_std=std)
    return result


SWEEP = [
    ("v1", B.leaves_preset("c1", 31, 0.05, 500)),
    ("v2", B.leaves_preset("c2", 31, 0.05, 500)),
    ("v3", B.leaves_preset("c3", 31, 0.05, 500)),
    ("v3", B.leaves_preset("c4", 63, 0.03, 1000)),
    ("v3", B.leaves_preset("c5", 31, 0.02, 1500)),
    ("v3", B.leaves_preset("c6", 50, 0.01, 2000)),
    ("v3", B.leaves_preset("c7", 40, 0.015, 3000)),
]


def recipe_folds(train: DataFrame, recipe: R.Recipe) -> Binned:
    """Binned features of every fold's training and held-out rows, for all candidates of a recipe.

    Steps that use the target are fitted on a fold's training rows only, target-free steps once on
    all rows. ``served`` is the fold that a row was prepared for; it is held out where that's its own.
    """
    coded, _, _ = recipe.fit_transform(train, [], supervised=False)
    coded = coded.persist(StorageLevel.MEMORY_AND_DISK)
    frames = []
    for f in range(N_FOLDS):
        a, (b,), feats = recipe.fit_transform(coded.where(F.col("fold") != f), [coded.where(F.col("fold") == f)], unsupervised=False)
        frames.append(prepare(a.unionByName(b), feats, COST_TARGET, COST_ID, "fold").withColumn("served", F.lit(f)))
    return B.binned(reduce(DataFrame.unionByName, frames), ["fold", "served", "_label"])


def recipe_cv(data: Binned, preset: B.BoosterPreset) -> tuple[float, list[float]]:
    """Mean fold RMSE of one booster preset over prepared recipe folds."""
    fits = [B.Fit(preset, (F.col("served") == f) & (F.col("fold") != f)) for f in range(N_FOLDS)]
    models = B.fit_all(data, fits)
    held = data.rows.where("served = fold").withColumn("p", chosen_predictor(models, data.edges)("codes", "fold"))
    found = {r["fold"]: r["e"] for r in held.groupBy("fold").agg(M.rmse("_label", "p").alias("e")).collect()}
    scores = [float(found[f]) for f in sorted(found)]
    return sum(scores) / len(scores), scores


def recipe_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None, patience: int = 3,
                 candidates: list[tuple[str, B.BoosterPreset]] = SWEEP) -> DataFrame:
    """Seven recipe/booster candidates on shared folds; stop after ``patience`` non-improving
    candidates (the first three always run); refit the winner and write its test predictions."""
    out = _out(spark, "recipe_sweep", out_dir)
    train = load(spark, data_dir, "cost_train")
    test = load(spark, data_dir, "cost_test")
    train = kfold(train.where(nan_to_null(F.col(COST_TARGET)).isNotNull()), COST_ID, N_FOLDS, SEED)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    best = None
    misses = 0
    prepared: dict[str, list] = {}  # candidates sharing a recipe reuse its fitted folds
    for i, (recipe_name, preset) in enumerate(candidates):
        if i >= 3 and misses >= patience:
            break
        if recipe_name not in prepared:
            prepared[recipe_name] = recipe_folds(train, R.get_recipe(recipe_name))
        score, _ = recipe_cv(prepared[recipe_name], preset)
        improved = best is None or score < best
        if improved:
            best = score
            misses = 0
        else:
            misses += 1
        results.append((i + 1, recipe_name, preset.num_leaves, preset.learning_rate, preset.rounds, score, improved))
    order = sorted(results, key=lambda r: (r[5], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order)}
    rows = [(*r, rank[r[0]]) for r in results]
    win = order[0]
    recipe = R.get_recipe(win[1])
    preset = candidates[win[0] - 1][1]
    a, (b,), feats = recipe.fit_transform(train, [test])
    model = B.fit(preset, prepare(a, feats, COST_TARGET, COST_ID, "fold"))
    pred = ensemble_predict([model], b, feats, COST_ID, "_p")
    write_predictions(pred.select(COST_ID, floor_at("_p").alias(COST_TARGET)), COST_ID, COST_TARGET,
                      f"{out}/submission")
    schema = ("candidate int, recipe string, num_leaves int, learning_rate double, rounds int, cv_rmse double, "
              "improved boolean, best_rank int")
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Panel models
# ---------------------------------------------------------------------------

PANEL_PRESET = B.BoosterPreset("panel", 0.05, 1000, 50, num_leaves=31, min_rows_per_leaf=20, subsample=0.8,
                               feature_fraction=0.8)


def _panel_key() -> F.Column:
    return F.concat_ws("-", F.col("seq_ix").cast("string"), F.col("step_in_seq").cast("string"))


def _panel_rows(spark: SparkSession, data_dir: str, mode: str = "full"):
    """Feature table rows with every feature present, folds by hash of 'seq_ix-step_in_seq'."""
    feats = P.sequence_features(load(spark, data_dir, "seq_steps"))
    names = P.feature_columns()
    feats = feats.withColumn("_key", _panel_key())
    feats = feats.withColumn("fold", F.pmod(seed_hash("_key", SEED), F.lit(N_FOLDS)).cast("int"))
    return feats, names


RUN_MODES = {"debug": (1000, 2), "test": (10000, 3), "full": (None, 5)}


def competition_cv_run(spark: SparkSession, data_dir: str, mode: str = "full", out_dir: str | None = None,
                       preset: B.BoosterPreset = PANEL_PRESET) -> DataFrame:
    """Profile the panel, add lag/rolling features, drop incomplete rows, cross-validate t0
    with boosted trees and append the experiment record."""
    if mode not in RUN_MODES:
        raise ValueError(f"unknown run mode {mode!r}; choose from {sorted(RUN_MODES)}")
    out = _out(spark, "competition_cv_run", out_dir)
    raw = load(spark, data_dir, "seq_steps")
    profile.dataset_profile(raw).write.mode("overwrite").parquet(f"{out}/profile")
    feats, names = _panel_rows(spark, data_dir)
    ok = None
    for c in names + ["t0"]:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    kept = feats.where(ok)
    limit, n_folds = RUN_MODES[mode]
    if limit is not None:
        kept = kept.withColumn("_h", seed_hash("_key", SEED)).orderBy("_h", "_key").limit(limit).drop("_h")
        kept = kept.withColumn("fold", F.pmod(seed_hash("_key", SEED), F.lit(n_folds)).cast("int"))
    cv = cross_validate(kept, names, "t0", "_key", preset, "fold", n_folds)
    counts = {r["fold"]: r["n"] for r in cv.oof.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    rows = [(f, total - counts.get(f, 0), counts.get(f, 0), cv.fold_scores[f]) for f in range(n_folds)]
    _record(spark, out, f"competition_cv_{mode}", cv, names, preset.params())
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_valid bigint, rmse double")


def sequence_cv_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        preset: B.BoosterPreset = PANEL_PRESET) -> DataFrame:
    """Per-fold Pearson r of out-of-fold predictions for both targets on scorable steps; the
    final per-target models are fitted on all scorable rows and saved."""
    out = _out(spark, "sequence_cv_scoring", out_dir)
    feats, names = _panel_rows(spark, data_dir)
    ok = F.coalesce(F.col("need_prediction"), F.lit(False))
    for c in names + ["t0", "t1"]:
        ok = ok & F.col(c).isNotNull()
    rows = feats.where(ok)
    data = {t: prepare(rows, names, t, "_key", "fold") for t in ("t0", "t1")}
    fitted = B.side_by_side(lambda frame: B.fit_all(frame, [*fold_fits(preset), B.Fit(preset)]), data.values())
    per = {}
    for (t, frame), (*folds, last) in zip(data.items(), fitted):
        last.save(spark, f"{out}/models/{t}")
        per[t] = frame.withColumn("p", chosen_predictor(folds)("features", "fold"))
    r0 = per["t0"].groupBy("fold").agg(F.count(F.lit(1)).alias("n_valid"), M.pearson("_label", "p").alias("r_t0"))
    r1 = per["t1"].groupBy("fold").agg(M.pearson("_label", "p").alias("r_t1"))
    res = r0.join(r1, "fold").withColumn(
        "weighted_pearson", (F.coalesce(F.col("r_t0"), F.lit(0.0)) + F.coalesce(F.col("r_t1"), F.lit(0.0))) / 2.0
    )
    return res.select(F.col("fold").cast("int"), F.col("n_valid").cast("long"), "r_t0", "r_t1", "weighted_pearson")


def fit_panel_scorers(spark: SparkSession, data_dir: str, out_dir: str,
                      preset: B.BoosterPreset = PANEL_PRESET) -> dict[str, str]:
    """Fit one model per target on p0..p11 (NULL and NaN as 0) and save them; returns their paths."""
    rows = load(spark, data_dir, "seq_steps").withColumn("_key", _panel_key())
    return _fit_scorers(rows, SEQ_FEATURES, out_dir, preset)


def _fit_scorers(rows: DataFrame, features: list[str], out_dir: str, preset: B.BoosterPreset) -> dict[str, str]:
    """Fit and save one model per target on the rows where it is known; returns their paths."""
    paths = {t: f"{out_dir}/{t}" for t in ("t0", "t1")}
    frames = [prepare(rows.where(nan_to_null(F.col(t)).isNotNull()), features, t, "_key", "seq_ix") for t in paths]
    for path, (model,) in zip(paths.values(), B.side_by_side(lambda frame: B.fit_all(frame, [B.Fit(preset)]), frames)):
        model.save(rows.sparkSession, path)
    return paths


def group_kfold_cross_validation(spark: SparkSession, data_dir: str, group: str = "geolocation_name") -> DataFrame:
    """Five-fold CV of the cost model with whole places per fold (the scheme task detection picks
    when a group column exists): per fold, the held-out rows and their RMSE, so the score can be
    compared with the shuffled folds of ``oof_cross_validation``."""
    from tabforge.operators.folds import group_kfold

    tr, _, feats = cost_frames(spark, data_dir)
    tr = group_kfold(tr.drop("fold"), group, N_FOLDS, SEED)
    cv = cross_validate(tr, feats, COST_TARGET, COST_ID, B.LEAFWISE, together=group)
    groups = tr.groupBy("fold").agg(F.count_distinct(group).alias("n_groups"))
    stats = _fold_stats(cv.oof, "rmse").join(groups, "fold", "left")
    return stats.select(F.col("fold").cast("int"), F.col("n_valid").cast("long"),
                        F.coalesce(F.col("n_groups"), F.lit(0)).cast("long").alias("n_groups"), "rmse")


def oof_blend_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which saved cost-model runs to average, by their out-of-fold predictions."""
    return select_blend(load(spark, data_dir, "oof_predictions"))


def fit_lag_scorers(steps: DataFrame, out_dir: str, preset: B.BoosterPreset = PANEL_PRESET) -> None:
    """Fit and save one model per target on the panel's features and its lag and rolling features."""
    _fit_scorers(P.sequence_features(steps).withColumn("_key", _panel_key()), P.feature_columns(), out_dir, preset)
