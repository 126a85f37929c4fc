"""Binning of a numeric column at quantile or equal-width edges.

A value's bin is the number of edges strictly below it, so bins are closed
on the right and open at both ends; repeated edges simply leave bins empty.
Edges are fitted statistics: a handful of numbers computed in one Spark
job and applied as a literal expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null
from tabforge.operators.quantiles import exact_quantiles


def bin_by_edges(df: DataFrame, column: str, edges: list[float], out: str | None = None,
                 labels: list[str] | None = None) -> DataFrame:
    """``bin_k`` (or ``labels[k]``) where k counts the edges strictly below the value; NULL stays NULL."""
    out = out or f"{column}_binned"
    v = nan_to_null(F.col(column).cast("double"))
    k = F.lit(0)
    for e in edges:
        k = k + (v > F.lit(float(e))).cast("int")
    if labels is not None:
        if len(labels) != len(edges) + 1:
            raise ValueError(f"need {len(edges) + 1} labels, got {len(labels)}")
        lab = F.element_at(F.array(*[F.lit(x) for x in labels]), k + 1)
    else:
        lab = F.concat(F.lit("bin_"), k.cast("string"))
    return df.withColumn(out, F.when(v.isNotNull(), lab))


def quantile_edges(df: DataFrame, column: str, n_bins: int = 10) -> list[float]:
    """Exact edges: the sorted non-null value at index ``floor((n-1)*i/n_bins + 0.5)``, i = 1..n_bins-1."""
    spec = {f"e{i}": ("nearest", i / n_bins) for i in range(1, n_bins)}
    row = exact_quantiles(df.select(F.col(column).alias("_v")), [], "_v", spec).first()
    if row is None:
        return []
    return [row[f"e{i}"] for i in range(1, n_bins)]


def approx_quantile_edges(df: DataFrame, column: str, n_bins: int = 10, rank_error: float = 0.001) -> list[float]:
    """Edges from one ``percentile_approx`` sketch, each within ``rank_error * n`` ranks of exact."""
    accuracy = int(max(4.0 / rank_error, 100))
    v = nan_to_null(F.col(column).cast("double"))
    row = df.agg(F.percentile_approx(v, [i / n_bins for i in range(1, n_bins)], accuracy).alias("e")).first()
    return sorted(row["e"]) if row and row["e"] is not None else []


def uniform_edges(df: DataFrame, column: str, n_bins: int = 10) -> list[float]:
    """Edges ``lo + i*((hi - lo)/n_bins)`` between the non-null minimum and maximum."""
    v = nan_to_null(F.col(column).cast("double"))
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"]
    width = (hi - lo) / n_bins
    return [lo + i * width for i in range(1, n_bins)]


def quantile_bin(df: DataFrame, column: str, n_bins: int = 10, labels=None) -> DataFrame:
    return bin_by_edges(df, column, quantile_edges(df, column, n_bins), labels=labels)


def approx_quantile_bin(df: DataFrame, column: str, n_bins: int = 10, rank_error: float = 0.001) -> DataFrame:
    return bin_by_edges(df, column, approx_quantile_edges(df, column, n_bins, rank_error))


def uniform_bin(df: DataFrame, column: str, n_bins: int = 10, labels=None) -> DataFrame:
    return bin_by_edges(df, column, uniform_edges(df, column, n_bins), labels=labels)


def bin_numeric(df: DataFrame, column: str, n_bins: int = 10, strategy: str = "quantile", labels=None) -> DataFrame:
    """Quantile or uniform binning by name; other strategies raise."""
    if strategy == "quantile":
        return quantile_bin(df, column, n_bins, labels)
    if strategy == "uniform":
        return uniform_bin(df, column, n_bins, labels)
    raise ValueError(f"unknown binning strategy {strategy!r}; use 'quantile' or 'uniform'")
