"""Out-of-fold cross-validation and fold ensembles.

The assembled training frame is cached once and all fold models are trained in one Spark job.
Predictions carry the row key, so out-of-fold rows, fold scores and test predictions are
joined by key, never by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.functions.columns import expm1_clipped, floor_at, log1p_safe, nan_to_null
from tabforge.ml import boosting as B
from tabforge.ml.trees import BoostedTrees, chosen_predictor, predictor


@dataclass
class CVResult:
    oof: DataFrame                 # key, fold, label, prediction (original scale)
    fold_scores: list[float]       # per fold, in fold order
    models: list = field(default_factory=list)
    features: list[str] = field(default_factory=list)
    preset: B.BoosterPreset | None = None
    log_target: bool = False
    metric: str = "rmse"

    @property
    def mean(self) -> float:
        return sum(self.fold_scores) / len(self.fold_scores)

    @property
    def std(self) -> float:
        """Population standard deviation of the fold scores."""
        m = self.mean
        return (sum((s - m) ** 2 for s in self.fold_scores) / len(self.fold_scores)) ** 0.5

    def predict(self, df: DataFrame, key: str, out: str = "prediction") -> DataFrame:
        """Mean of the fold models' predictions (log-target models averaged before inverting)."""
        return ensemble_predict(self.models, df, self.features, key, out, self.log_target)


def prepare(df: DataFrame, features: list[str], label: str, key: str, fold_col: str,
            log_target: bool = False, carry: tuple[str, ...] = (), together: str | None = None) -> DataFrame:
    """Key, fold, label, training label (log1p when asked), features, part and key hash, cached.

    Rows alike in ``together`` (the key when not given) are in the same part.
    """
    y = nan_to_null(F.col(label).cast("double"))
    base = df.withColumns({"_label": y, "_train_label": log1p_safe(y) if log_target else y, "_part": B.part(together or key), "_h": F.xxhash64(key)})
    columns = [key, fold_col, *carry, "_label", "_train_label", "_part", "_h", "features"]
    return B.assemble(base, features).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)


def fold_fits(preset: B.BoosterPreset, fold_col: str = "fold", n_folds: int = 5) -> list[B.Fit]:
    """One fit for each fold, on the rows of the others."""
    return [B.Fit(preset, F.col(fold_col) != f) for f in range(n_folds)]


def cross_validate(
    df: DataFrame,
    features: list[str],
    label: str,
    key: str,
    preset: B.BoosterPreset,
    fold_col: str = "fold",
    n_folds: int = 5,
    log_target: bool = False,
    metric: str = "rmse",
    floor_predictions: bool = False,
    carry: tuple[str, ...] = (),
    together: str | None = None,
) -> CVResult:
    """Fit one model per fold on the other folds and predict the fold.

    Rows must carry ``fold_col``; rows with a NULL label must be removed by
    the caller. Returns out-of-fold predictions on the original scale and
    each fold's ``metric``. The columns ``carry`` stay with their rows. Folds that keep
    groups whole name the group in ``together``, so that the rows watched by a preset with
    patience are whole groups too.
    """
    preset.check()
    data = prepare(df, features, label, key, fold_col, log_target, carry=carry, together=together)

    models = B.fit_all(data, fold_fits(preset, fold_col, n_folds))
    p = chosen_predictor(models)("features", fold_col)
    if log_target:
        p = expm1_clipped(p)
    if floor_predictions:
        p = floor_at(p)
    oof = data.select(key, *carry, F.col(fold_col).cast("int").alias("fold"), F.col("_label").alias("label"), p.alias("prediction"))
    oof = oof.persist(StorageLevel.MEMORY_AND_DISK)
    fn = M.get_metric(metric)
    rows = oof.groupBy("fold").agg(fn("label", "prediction").alias("s")).collect()
    by_fold = {r["fold"]: float(r["s"]) for r in rows}
    scores = [by_fold.get(f, 0.0) for f in range(n_folds)]
    return CVResult(oof, scores, models, list(features), preset, log_target, metric)


def ensemble_predict(models: list[BoostedTrees], df: DataFrame, features: list[str], key: str, out: str = "prediction",
                     log_target: bool = False) -> DataFrame:
    """Row-wise mean of several models' predictions, and each of them; one pass without a shuffle."""
    names = [f"_p{i}" for i in range(len(models))]
    scored = B.assemble(df.select(key, *features), features).select(key, predictor(models)("features").alias("_all"))
    mean = F.aggregate("_all", F.lit(0.0), lambda a, x: a + x) / len(models)
    return scored.select(key, (expm1_clipped(mean) if log_target else mean).alias(out), *[F.col("_all")[i].alias(n) for i, n in enumerate(names)])


def mean_importance(models: list, features: list[str]) -> dict[str, float]:
    """Mean of per-model normalised importances; a feature absent from a model counts 0."""
    total = {f: 0.0 for f in features}
    for m in models:
        for f, v in B.importances(m, features).items():
            total[f] += v
    return {f: v / len(models) for f, v in total.items()} if models else total
