"""Evaluation metrics as aggregate Columns.

Every metric is an ordinary aggregate expression, so one ``groupBy(...).agg``
scores any number of metrics, per fold or per group, in a single pass with
map-side partial aggregation. Pairs where either side is NULL or NaN are
masked out first; with no pairs left the error metrics are 0.0 and the
correlation is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import col


def _valid(y: Column, p: Column) -> Column:
    return y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p)


def _masked(y, p):
    y = col(y).cast("double")
    p = col(p).cast("double")
    ok = _valid(y, p)
    return F.when(ok, y), F.when(ok, p)


def n_pairs(y, p) -> Column:
    ym, _ = _masked(y, p)
    return F.count(ym)


def pearson(y, p) -> Column:
    """Pearson r over masked pairs; NULL for fewer than two pairs or a constant side."""
    ym, pm = _masked(y, p)
    return F.when(
        (F.count(ym) >= 2) & (F.var_samp(ym) > 0) & (F.var_samp(pm) > 0),
        F.try_divide(F.covar_samp(ym, pm), F.stddev_samp(ym) * F.stddev_samp(pm)),
    )


def rmse(y, p) -> Column:
    ym, pm = _masked(y, p)
    return F.coalesce(F.sqrt(F.avg(F.pow(ym - pm, 2))), F.lit(0.0))


def mae(y, p) -> Column:
    ym, pm = _masked(y, p)
    return F.coalesce(F.avg(F.abs(ym - pm)), F.lit(0.0))


def rmsle(y, p) -> Column:
    """sqrt(mean((ln(1+max(p,0)) - ln(1+max(y,0)))^2)) over masked pairs."""
    ym, pm = _masked(y, p)
    # ``greatest`` skips NULLs, so the mask is applied again after flooring.
    d = F.when(ym.isNotNull(), F.log1p(F.greatest(pm, F.lit(0.0))) - F.log1p(F.greatest(ym, F.lit(0.0))))
    return F.coalesce(F.sqrt(F.avg(F.pow(d, 2))), F.lit(0.0))


def r2(y, p) -> Column:
    """1 - SSres/SStot; a constant target gives 1 when every prediction is exact, else 0."""
    ym, pm = _masked(y, p)
    ss_res = F.sum(F.pow(ym - pm, 2))
    ss_tot = F.var_pop(ym) * F.count(ym)
    return (
        F.when(F.count(ym) == 0, F.lit(0.0))
        .when(ss_tot > 0, F.lit(1.0) - ss_res / ss_tot)
        .when(ss_res == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def weighted_pearson(pairs: list[tuple[str | Column, str | Column]], weights: list[float] | None = None) -> Column:
    """Weighted mean of per-target Pearson r; weights are per target, equal by default.

    Targets whose r is NULL drop out of both sums; NULL when none is left.
    """
    weights = weights or [1.0] * len(pairs)
    rs = [pearson(y, p) for y, p in pairs]
    num = sum((F.coalesce(r * F.lit(w), F.lit(0.0)) for r, w in zip(rs, weights)), F.lit(0.0))
    den = sum((F.when(r.isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for r, w in zip(rs, weights)), F.lit(0.0))
    return F.when(den > 0, num / den)


def logloss(y, q, eps: float = 1e-15) -> Column:
    """Mean binary cross-entropy with the probability clipped to [eps, 1 - eps]."""
    yv = col(y).cast("double")
    qc = F.least(F.greatest(col(q).cast("double"), F.lit(eps)), F.lit(1 - eps))
    return F.avg(-(yv * F.log(qc) + (1 - yv) * F.log(1 - qc)))


def accuracy(y, pred_class) -> Column:
    return F.avg((col(y).cast("int") == col(pred_class).cast("int")).cast("double"))


def f1(y, pred_class) -> Column:
    yv = col(y).cast("int")
    pv = col(pred_class).cast("int")
    tp = F.sum(((yv == 1) & (pv == 1)).cast("long"))
    fp = F.sum(((yv == 0) & (pv == 1)).cast("long"))
    fn = F.sum(((yv == 1) & (pv == 0)).cast("long"))
    den = 2 * tp + fp + fn
    return F.when(den > 0, (2 * tp) / den).otherwise(F.lit(0.0))


METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "pearson": pearson,
    "rmsle": rmsle,
    "r2": r2,
    "rmse": rmse,
    "mae": mae,
}

# Whether a lower value of the metric is better.
LOWER_IS_BETTER = {"rmsle": True, "rmse": True, "mae": True, "logloss": True,
                   "pearson": False, "r2": False, "auc": False, "accuracy": False, "f1": False}


def get_metric(name: str) -> Callable[[Column, Column], Column]:
    """Metric by name; unknown names raise."""
    try:
        return METRICS[name]
    except KeyError:
        raise ValueError(f"unknown metric {name!r}; choose from {sorted(METRICS)}") from None


def evaluate(df, label: str, prediction: str, metrics: list[str], by: list[str] | None = None):
    """One aggregation with ``n`` and every named metric, optionally per group."""
    aggs = [n_pairs(label, prediction).alias("n")] + [
        get_metric(m)(F.col(label), F.col(prediction)).alias(m) for m in metrics
    ]
    return df.groupBy(*(by or [])).agg(*aggs)
