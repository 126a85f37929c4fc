"""A research loop over a cost table: detect the task, test hypotheses against a plain baseline, rank them."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.functions.columns import floor_at, nan_to_null
from tabforge.ml import boosting as B
from tabforge.ml.cv import cross_validate, fold_fits, prepare
from tabforge.ml.grouped import fit_groups, score_groups
from tabforge.ml.trees import chosen_predictor
from tabforge.operators import detect
from tabforge.operators.encode import target_encode_apply, target_encode_oof
from tabforge.operators.folds import kfold
from tabforge.plans.cost_recipes import numeric_feature_names
from tabforge.plans.modeling import N_FOLDS, SEED
from tabforge.session import work_dir
from tabforge.sources import history as H
from tabforge.sources.tables import load

PRESET = B.BoosterPreset("research", 0.05, 100, max_depth=6)
COUNTRY = "country"
MIN_GROUP_ROWS = 5


@dataclass(frozen=True)
class Setting:
    """What all experiments share: kept rows with folds, the names of target, id and numeric features."""

    rows: DataFrame
    target: str
    key: str
    features: list[str]
    preset: B.BoosterPreset


def generic(s: Setting) -> DataFrame:
    """Plain trees on the numeric columns."""
    return cross_validate(s.rows, s.features, s.target, s.key, s.preset).oof


def log_target(s: Setting) -> DataFrame:
    """The same on the target's log scale."""
    return cross_validate(s.rows, s.features, s.target, s.key, s.preset, log_target=True).oof


def target_encoding(s: Setting, column: str) -> DataFrame:
    """Adds the column's smoothed target mean, learned without the held-out fold, and for a training row without its own."""
    name, frames = f"{column}_target_enc", []
    for f in range(N_FOLDS):
        train, table, g = target_encode_oof(s.rows.where(F.col("fold") != f), column, s.target, out=name)
        held = target_encode_apply(s.rows.where(F.col("fold") == f), column, table, g, name)
        frames.append(train.unionByName(held).withColumn("served", F.lit(f)))
    together = frames[0]
    for frame in frames[1:]:
        together = together.unionByName(frame)
    data = prepare(together, [*s.features, name], s.target, s.key, "fold", carry=("served",))
    models = B.fit_all(data, [B.Fit(s.preset, (F.col("served") == f) & (F.col("fold") != f)) for f in range(N_FOLDS)])
    held = data.where("served = fold")
    return held.select(F.col("_label").alias("label"), chosen_predictor(models)("features", "fold").alias("prediction"))


def group_models(s: Setting, column: str) -> DataFrame:
    """One model for each value of the column; one on all rows for null and small groups."""
    sizes = s.rows.groupBy(F.col(column).alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    rows = s.rows.join(sizes, F.col(column) == F.col("_c"), "left").withColumns(
        {"group": F.when(F.col("_n") >= MIN_GROUP_ROWS, F.col(column)), "row": F.monotonically_increasing_id()})
    data = prepare(rows, s.features, s.target, s.key, "fold", carry=("row", "group"))
    binned = B.binned(data, ["fold", "group"])
    overall = B.fit_all(binned, fold_fits(s.preset))
    own = score_groups(data, fit_groups(binned, "group", s.preset, N_FOLDS), "group", "row", N_FOLDS)
    best = F.coalesce(F.get("own", F.col("fold")), chosen_predictor(overall)("features", "fold"))
    return data.join(own, "row", "left").select(F.col("_label").alias("label"), best.alias("prediction"))


def autonomous_research_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, preset: B.BoosterPreset = PRESET,
                            more: dict[str, Callable[[Setting], DataFrame]] | None = None) -> DataFrame:
    """Test every hypothesis that the training data suggest on the same five folds, and rank them.

    Scores are RMSLE pooled over all out-of-fold predictions; ``gain`` is how much lower than the
    plain model's. Every experiment is recorded in the run log with its hypothesis, settings, score
    and duration. One that fails is recorded with its error, and the next one runs. The successful
    ones enter the stored leaderboard. ``more`` adds experiments by name.
    """
    out = out_dir or work_dir(spark, "autonomous_research_run")
    train, test = load(spark, data_dir, "cost_train"), load(spark, data_dir, "cost_test")
    target, key = detect.detect_target(train, test), detect.detect_id(train, test)
    rows = kfold(train.where(nan_to_null(F.col(target)) >= 0), key, N_FOLDS, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    setting = Setting(rows, target, key, [c for c in numeric_feature_names(rows) if c != target], preset)

    experiments: dict[str, tuple[str, Callable[[Setting], DataFrame]]] = {"generic": ("plain trees on the numeric columns", generic)}
    for name, column, priority, _ in detect.rule_hypotheses(rows.drop(key, "fold"), target, COUNTRY):
        run = {"target_encoding": lambda s, c=column: target_encoding(s, c), "log_target": log_target, "group_models": lambda s, c=column: group_models(s, c)}[name]
        experiments[name] = (f"{name} on {column} ({priority})", run)
    experiments |= {name: (name, run) for name, run in (more or {}).items()}

    found = []
    for name, (hypothesis, run) in experiments.items():
        started, began = datetime.now(), time.monotonic()
        score, n, error = None, None, None
        try:
            r = run(setting).agg(F.count(F.lit(1)).alias("n"), M.rmsle("label", floor_at("prediction")).alias("score")).first()
            score, n = float(r["score"]), r["n"]
            found.append((name, n, score))
        except Exception as e:  # whatever an experiment does, the others still run
            error = f"{type(e).__name__}: {str(e).splitlines()[0] if str(e) else ''}"
        H.append_run_record(spark, f"{out}/run_log", {
            "run_id": int(uuid.uuid4().int % (1 << 62)), "project_id": None, "started_at": started, "logged_at": datetime.now(),
            "strategy": name, "model_family": "boosted trees", "cv_score": score, "cv_std": None, "public_score": None,
            "features": setting.features, "params": preset.params(), "success": error is None, "error_message": error,
            "duration_seconds": time.monotonic() - began, "submission_path": None, "insights_count": None, "notes": hypothesis})
    base = next((score for name, _, score in found if name == "generic"), None)
    ranked = sorted(found, key=lambda r: (r[2], r[0]))
    board = [(name, n, score, None if base is None else base - score, i + 1) for i, (name, n, score) in enumerate(ranked)]
    path = f"{out}/leaderboard"
    spark.createDataFrame(board, "experiment string, n_rows bigint, cv_score double, gain double, rank int").write.parquet(path)
    return spark.read.parquet(path)
