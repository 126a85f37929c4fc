"""Categorical encoders fitted on a training table and applied to any table.

All lookups are many-to-one left joins of a small aggregate back onto rows.
The aggregate side is broadcast only after its row count is checked; beyond
that bound Spark shuffles both sides and adaptive execution splits a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import col, nan_to_null
from tabforge.operators.ordering import dense_codes
from tabforge.operators.quantiles import exact_quantiles
from tabforge.session import maybe_broadcast


# ----------------------------------------------------------------------------
# Out-of-fold target encoding
# ----------------------------------------------------------------------------

def target_encode_oof(
    train: DataFrame,
    column: str,
    target: str,
    fold_col: str = "fold",
    smoothing: float = 10.0,
    out: str | None = None,
) -> tuple[DataFrame, DataFrame, float]:
    """Smoothed out-of-fold target means for ``train``.

    For a row in fold f, ``n`` and ``m`` are the count and mean of non-null
    targets of its category in the other folds, ``g`` the mean of all
    non-null targets; the encoding is ``(n*m + s*g) / (n + s)``, which is
    ``g`` when ``n`` is 0. NULL is a category of its own.

    One aggregation by (category, fold) gives every fold's statistics at
    once: the category total minus the row's own fold.

    Returns (encoded train, full-train category table for test rows, g).
    """
    out = out or f"{column}_target_enc"
    y = nan_to_null(F.col(target).cast("double"))
    g_row = train.agg(F.avg(y).alias("g")).first()
    g = float(g_row["g"]) if g_row["g"] is not None else None
    per_fold = train.groupBy(column, fold_col).agg(F.sum(y).alias("_s"), F.count(y).alias("_n"))
    per_cat = per_fold.groupBy(column).agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
    pc = per_cat.withColumnRenamed(column, "_pc")
    stats = per_fold.join(pc, per_fold[column].eqNullSafe(pc["_pc"])).select(
        per_fold[column].alias("_cat"),
        per_fold[fold_col].alias("_fold"),
        (F.col("_tn") - F.col("_n")).alias("_on"),
        (F.coalesce(F.col("_ts"), F.lit(0.0)) - F.coalesce(F.col("_s"), F.lit(0.0))).alias("_os"),
    )
    sb = maybe_broadcast(stats)
    enc = (F.col("_os") + F.lit(smoothing) * F.lit(g)) / (F.col("_on") + F.lit(smoothing))
    encoded = train.join(
        sb, train[column].eqNullSafe(sb["_cat"]) & (train[fold_col] == sb["_fold"]), "left"
    ).withColumn(out, F.when(F.col("_on") > 0, enc).otherwise(F.lit(g)))
    encoded = encoded.drop("_cat", "_fold", "_on", "_os")
    full = per_cat.select(
        F.col(column).alias("_cat"),
        ((F.coalesce(F.col("_ts"), F.lit(0.0)) + F.lit(smoothing) * F.lit(g)) / (F.col("_tn") + F.lit(smoothing))).alias(
            "_enc"
        ),
        F.col("_tn").alias("_tn"),
    )
    return encoded, full, g


def target_encode_apply(df: DataFrame, column: str, table: DataFrame, g: float, out: str | None = None) -> DataFrame:
    """Full-train encoding for new rows; unseen categories (and categories with no targets) get ``g``."""
    out = out or f"{column}_target_enc"
    tb = maybe_broadcast(table)
    j = df.join(tb, df[column].eqNullSafe(tb["_cat"]), "left")
    return j.withColumn(out, F.when(F.col("_tn") > 0, F.col("_enc")).otherwise(F.lit(g))).drop("_cat", "_enc", "_tn")


def target_encode_ordered(train: DataFrame, others: list[DataFrame], columns: list[str], target: str, key: str,
                          smoothing: float = 1.0, steps: int = 64, suffix: str = "_target_enc") -> tuple[DataFrame, list[DataFrame]]:
    """Target means of categories that a training row learns only from rows before it.

    A hash of ``key`` deals the rows to ``steps`` steps; a row sees those of earlier steps. With
    ``n`` of them in its category that sum to ``t``, and the mean ``g`` of all targets, the
    encoding is ``(t + s*g) / (n + s)``. Rows of ``others`` see all training rows. NULL is a
    category of its own; unseen ones get ``g``. No rows are sorted: only the sums by category and
    step are, so a category may hold any share of the rows.
    """
    y, step = nan_to_null(F.col(target).cast("double")), F.pmod(F.xxhash64(F.lit("order"), key), F.lit(steps))
    g = train.agg(F.avg(y)).first()[0] or 0.0
    encoded, results = train, list(others)
    for c in columns:
        sums = train.groupBy(F.col(c).alias("_cat"), step.alias("_step")).agg(F.coalesce(F.sum(y), F.lit(0.0)).alias("_t"), F.count(y).alias("_tn"))
        earlier = Window.partitionBy("_cat").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)

        def mean(total: Column, n: Column) -> Column:
            return (F.coalesce(total, F.lit(0.0)) + smoothing * g) / (F.coalesce(n, F.lit(0)) + smoothing)

        before = maybe_broadcast(sums.select("_cat", "_step", mean(F.sum("_t").over(earlier), F.sum("_tn").over(earlier)).alias(c + suffix)))
        encoded = encoded.join(before, F.col(c).eqNullSafe(F.col("_cat")) & (step == F.col("_step")), "left").drop("_cat", "_step")
        whole = sums.groupBy("_cat").agg(mean(F.sum("_t"), F.sum("_tn")).alias("_enc"), F.sum("_tn").alias("_tn"))
        results = [target_encode_apply(df, c, whole, g, c + suffix) for df in results]
    return encoded, results


# ----------------------------------------------------------------------------
# Frequency encoding
# ----------------------------------------------------------------------------

def frequency_encode(train: DataFrame, dfs: list[DataFrame], column: str, normalize: bool = True,
                     out: str | None = None) -> list[DataFrame]:
    """``{column}_freq_enc``: the training share (or count) of each value.

    NULL stays NULL; a value absent from train gets 0.
    """
    out = out or f"{column}_freq_enc"
    n = train.count()
    counts = train.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_c"))
    cb = maybe_broadcast(counts.withColumnRenamed(column, "_v"))
    res = []
    for df in dfs:
        j = df.join(cb, df[column] == cb["_v"], "left")
        val = F.coalesce(F.col("_c"), F.lit(0)).cast("double")
        if normalize:
            val = val / F.lit(float(n)) if n else F.lit(None).cast("double")
        res.append(j.withColumn(out, F.when(F.col(column).isNotNull(), val)).drop("_v", "_c"))
    return res


# ----------------------------------------------------------------------------
# Per-group target statistics
# ----------------------------------------------------------------------------

GROUP_STATS = ("mean", "std", "median", "q25", "q75", "count")


def _group_stats(values: DataFrame, keys: list[str], target: str, stats=GROUP_STATS) -> DataFrame:
    """mean, sample std, interpolated median, nearest-rank q25/q75 and count per group."""
    v = values.select(*keys, nan_to_null(F.col(target).cast("double")).alias("_y"))
    moments = v.groupBy(*keys).agg(
        F.avg("_y").alias("mean"), F.stddev_samp("_y").alias("std"), F.count("_y").alias("count")
    )
    if not {"median", "q25", "q75"} & set(stats):
        return moments.select(*keys, *[s for s in GROUP_STATS if s in stats])
    qs = exact_quantiles(
        v, keys, "_y", {"median": ("linear", 0.5), "q25": ("nearest", 0.25), "q75": ("nearest", 0.75)}
    ).drop("n")
    cond = reduce(lambda a, b: a & b, [moments[k].eqNullSafe(qs[k]) for k in keys])
    return moments.join(qs, cond, "left").select(*[moments[k] for k in keys], *[s for s in GROUP_STATS if s in stats])


def group_target_stats(train: DataFrame, dfs: list[DataFrame], group: str, target: str,
                       prefix: str | None = None, stats=GROUP_STATS) -> list[DataFrame]:
    """Attach per-group target statistics fitted on ``train``.

    Columns ``{prefix}_target_{stat}``; a NULL or unseen group gets NULLs, and a
    known group with no targets gets count 0.
    """
    prefix = prefix or group
    table = _group_stats(train.where(F.col(group).isNotNull()), [group], target, stats)
    sb = maybe_broadcast(_rename_stats(table.withColumnRenamed(group, "_g"), prefix))
    res = []
    for df in dfs:
        j = df.join(sb, df[group] == sb["_g"], "left").drop("_g")
        res.append(j)
    return res


def _rename_stats(stats: DataFrame, prefix: str) -> DataFrame:
    return stats.select(
        *[c for c in stats.columns if c not in GROUP_STATS],
        *[F.col(s).alias(f"{prefix}_target_{s}") for s in GROUP_STATS if s in stats.columns],
    )


def group_target_stats_oof(train: DataFrame, dfs: list[DataFrame], group: str, target: str,
                           fold_col: str, n_folds: int, prefix: str | None = None) -> tuple[DataFrame, list[DataFrame]]:
    """Out-of-fold per-group statistics: a train row in fold f sees only other folds.

    Each train row is copied once to every fold it serves (the ``k - 1``
    other folds), so all folds' statistics come from one grouped pass. Rows
    of ``dfs`` (test tables) use all train rows.
    """
    prefix = prefix or group
    known = train.where(F.col(group).isNotNull())
    folds = F.array(*[F.lit(i) for i in range(n_folds)])
    served = known.select(
        group, target, F.explode(F.filter(folds, lambda f: f != F.col(fold_col))).alias("_serve")
    )
    stats = _group_stats(served, [group, "_serve"], target)
    sb = maybe_broadcast(_rename_stats(stats.withColumnRenamed(group, "_g"), prefix))
    count_col = f"{prefix}_target_count"
    tr = train.join(sb, (train[group] == sb["_g"]) & (train[fold_col] == sb["_serve"]), "left").drop("_g", "_serve")
    tr = tr.withColumn(count_col, F.when(F.col(group).isNotNull(), F.coalesce(F.col(count_col), F.lit(0))))
    return tr, group_target_stats(train, dfs, group, target, prefix)


# ----------------------------------------------------------------------------
# Label, ordinal and indicator encodings
# ----------------------------------------------------------------------------

def label_encode(train: DataFrame, dfs: list[DataFrame], columns: list[str], suffix: str = "_enc") -> list[DataFrame]:
    """0-based codes of the distinct non-null training values in ascending binary order.

    NULL and values unseen in train share the code ``number of distinct train values``.
    """
    res = list(dfs)
    for c in columns:
        codes = dense_codes(train, c, "_code").withColumnRenamed(c, "_v").cache()
        n_codes = codes.count()
        cb = maybe_broadcast(codes)
        res = [
            df.join(cb, df[c] == cb["_v"], "left")
            .withColumn(c + suffix, F.coalesce(F.col("_code"), F.lit(n_codes)).cast("int"))
            .drop("_v", "_code")
            for df in res
        ]
    return res


def ordinal(c: str | Column, mapping: dict[str, int], default: int) -> Column:
    """Exact-text lookup in a fixed scale; NULL and unmapped values take ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col(c)), F.lit(default)).cast("int")


def indicator(c: str | Column, value: str = "Yes", null_as: int | None = 0) -> Column:
    """1 when the text equals ``value`` exactly, else 0; NULL gives ``null_as``."""
    c = col(c)
    flag = (c == F.lit(value)).cast("int")
    return flag if null_as is None else F.coalesce(flag, F.lit(null_as))
