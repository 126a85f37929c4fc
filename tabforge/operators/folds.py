"""Fold assignment and reproducible row samples, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import col, seed_hash
from tabforge.operators.ordering import number_rows
from tabforge.session import maybe_broadcast

# Above this many rows a sample is cut by global row numbers instead of a top-k sort.
TOP_K_LIMIT = 100_000


def kfold(df: DataFrame, key: str | Column, n_folds: int = 5, seed: int = 42, out: str = "fold",
          shuffle: bool = True) -> DataFrame:
    """``fold = hash(seed, key) mod n_folds``; rows sharing a key share a fold.

    Without shuffling, folds are contiguous ranges of the key order with
    sizes differing by at most one (row ``i`` of ``n`` goes to fold
    ``floor(i * n_folds / n)``), numbered by a distributed sort.
    """
    if shuffle:
        return df.withColumn(out, F.pmod(seed_hash(key, seed), F.lit(n_folds)).cast("int"))
    numbered = number_rows(df, [col(key)], "_row").persist()
    n = numbered.count()
    return numbered.withColumn(out, F.floor(F.col("_row") * n_folds / F.lit(max(n, 1))).cast("int")).drop("_row")


def group_kfold(df: DataFrame, group: str, n_folds: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Whole groups per fold, with group counts per fold differing by at most one.

    Groups (NULL is one group) are ranked by ``hash(seed, value)``, ties by
    value, the NULL group first; rank ``r`` goes to fold ``r mod n_folds``.
    """
    groups = df.select(group).distinct().withColumn("_h", seed_hash(F.col(group), seed))
    ranked = number_rows(groups, [F.col(group).isNotNull(), F.col("_h"), F.col(group)], "_r")
    table = ranked.select(F.col(group).alias("_g"), F.pmod(F.col("_r"), F.lit(n_folds)).cast("int").alias(out))
    tb = maybe_broadcast(table)
    return df.join(tb, df[group].eqNullSafe(tb["_g"]), "left").drop("_g")


def seeded_sample(df: DataFrame, n: int, key: str, seed: int = 42, tiebreak: list[Column] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by the seeded key hash.

    Rows are ordered by ``hash(seed, key)``, then key, then ``tiebreak``; the
    first ``n`` are kept. Small ``n`` uses a top-k sort; large ``n`` a
    distributed row numbering, so no single task ever holds ``n`` rows.
    """
    order = [seed_hash(key, seed), col(key), *tiebreak]
    if n <= TOP_K_LIMIT:
        return df.orderBy(*order).limit(n)
    numbered = number_rows(df.withColumn("_sh", order[0]), [F.col("_sh"), *order[1:]], "_row")
    return numbered.where(F.col("_row") < n).drop("_row", "_sh")
