"""Classification scoring: exact AUC plus log loss, accuracy and F1 in one aggregation."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions import metrics as M


def auc(df: DataFrame, label: str, score: str) -> float | None:
    """Probability that a random positive scores above a random negative, ties counting 1/2.

    MLlib's evaluator with ``numBins=0`` (no down-sampling of the ROC curve)
    sorts the distinct scores with a distributed sort and integrates the
    exact curve. NULL (None) without both classes.
    """
    counts = df.agg(F.sum(F.col(label).cast("long")).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = counts["pos"] or 0, counts["n"] or 0
    if pos == 0 or pos == n:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(label).cast("double").alias(label), F.col(score).cast("double").alias(score))))


def binary_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """One row: n, auc, logloss (probability clipped to [1e-15, 1-1e-15]), accuracy and F1
    of the class ``score >= threshold``."""
    pred = (F.col(score) >= threshold).cast("int")
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        M.logloss(label, score).alias("logloss"),
        M.accuracy(label, pred).alias("accuracy"),
        M.f1(label, pred).alias("f1"),
    )
    a = auc(df, label, score)
    return row.select(
        F.col("n").cast("long"), F.lit(a).cast(T.DoubleType()).alias("auc"), "logloss", "accuracy", "f1"
    )
