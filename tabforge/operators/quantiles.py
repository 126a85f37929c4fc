"""Exact order statistics without collecting a group into one task.

Spark's exact ``percentile``/``median`` aggregates buffer every value of a
group in memory, which fails for a group that holds a large share of the
rows. ``select_ranks`` finds the k-th smallest value of each group by
repeatedly narrowing a value bracket:

1. a ``percentile_approx`` sketch (a mergeable partial aggregate, so a hot
   group is combined map-side) proposes a bracket around the wanted rank;
2. one counting pass checks the bracket and records how many values lie
   below it;
3. when a bracket holds few enough values, those are ranked with a window
   partitioned by (group, request), whose size is now bounded.

Every round shrinks a bracket by a factor of several hundred, so even a
trillion-row group needs only a few scans. The answer is exact.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import cut_lineage, maybe_broadcast

_GRID = 1000          # percentages asked from each sketch: 0, 1/_GRID, ..., 1
_ACCURACY = 10_000    # sketch accuracy: rank error at most m / _ACCURACY
_DUMMY = "__all__"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[prefix + k]) for k in keys])


def select_ranks(
    values: DataFrame,
    keys: list[str],
    requests: DataFrame,
    value_col: str = "v",
    final_rows: int = 1_000_000,
    max_rounds: int = 8,
) -> DataFrame:
    """Exact k-th smallest value per group.

    ``values``: ``keys`` + ``value_col`` (non-null). ``requests``: ``keys`` +
    ``qid`` + ``k`` (0-based rank, ``0 <= k < n`` of its group). Returns
    ``keys`` + ``qid`` + ``value``. Null group keys are ordinary groups.
    """
    if not keys:
        values = values.withColumn(_DUMMY, F.lit(0))
        requests = requests.withColumn(_DUMMY, F.lit(0))
        keys_eff = [_DUMMY]
    else:
        keys_eff = list(keys)
    vals = values.select(*keys_eff, F.col(value_col).cast("double").alias("v"))
    counts = vals.groupBy(*keys_eff).agg(F.count("*").alias("m"))
    pre = "r__"
    req = requests.select(*[F.col(k).alias(pre + k) for k in keys_eff], "qid", F.col("k").cast("long"))
    cnt = counts.select(*[F.col(k).alias(pre + k) for k in keys_eff], "m")
    state = (
        req.join(cnt, [req[pre + k].eqNullSafe(cnt[pre + k]) for k in keys_eff])
        .select(*[req[pre + k] for k in keys_eff], "qid", F.col("k").alias("j"), "m")
        .withColumn("lo", F.lit(None).cast("double"))
        .withColumn("hi", F.lit(None).cast("double"))
    )
    state = cut_lineage(state)

    def in_bracket(v, lo, hi):
        return (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))

    for _ in range(max_rounds):
        open_bracket = (F.col("m") > final_rows) & ~F.coalesce(F.col("lo") == F.col("hi"), F.lit(False))
        big = state.filter(open_bracket)
        if big.limit(1).count() == 0:
            break
        small = state.filter(~open_bracket)
        big_b = maybe_broadcast(big)
        joined = vals.join(big_b, _null_safe_on(vals, big_b, keys_eff, pre)).filter(
            in_bracket(F.col("v"), F.col("lo"), F.col("hi"))
        )
        grid = [i / _GRID for i in range(_GRID + 1)]
        sketch = joined.groupBy(*[pre + k for k in keys_eff], "qid").agg(
            F.percentile_approx("v", grid, _ACCURACY).alias("g")
        )
        margin = 2.0 / _ACCURACY
        prop = big.join(sketch, [*[pre + k for k in keys_eff], "qid"], "left")
        prop = prop.withColumn("pa", F.col("j") / F.col("m"))
        ia = F.greatest(F.floor((F.col("pa") - margin) * _GRID), F.lit(0)).cast("int")
        ib = F.least(F.ceil((F.col("pa") + margin) * _GRID), F.lit(_GRID)).cast("int")
        prop = prop.withColumn("a", F.element_at("g", ia + 1)).withColumn("b", F.element_at("g", ib + 1)).drop("g", "pa")
        prop_b = maybe_broadcast(prop)
        joined2 = vals.join(prop_b, _null_safe_on(vals, prop_b, keys_eff, pre)).filter(
            in_bracket(F.col("v"), F.col("lo"), F.col("hi"))
        )
        checks = joined2.groupBy(*[pre + k for k in keys_eff], "qid").agg(
            F.count_if(F.col("v") < F.col("a")).alias("c_lt"),
            F.count_if(F.col("v") <= F.col("b")).alias("c_le"),
        )
        upd = prop.join(checks, [*[pre + k for k in keys_eff], "qid"], "left")
        ok = (F.col("c_lt") <= F.col("j")) & (F.col("j") < F.col("c_le"))
        upd = upd.select(
            *[pre + k for k in keys_eff],
            "qid",
            F.when(ok, F.col("j") - F.col("c_lt")).otherwise(F.col("j")).alias("j"),
            F.when(ok, F.col("c_le") - F.col("c_lt")).otherwise(F.col("m")).alias("m"),
            F.when(ok, F.col("a")).otherwise(F.col("lo")).alias("lo"),
            F.when(ok, F.col("b")).otherwise(F.col("hi")).alias("hi"),
        )
        # The per-request state is small; checkpointing it keeps every round's plan flat.
        state = cut_lineage(small.unionByName(upd))

    # A bracket whose ends are equal is the answer, however many rows hold that value.
    found = F.coalesce(F.col("lo") == F.col("hi"), F.lit(False))
    known = state.filter(found).select(*[F.col(pre + k).alias(k) for k in keys_eff], "qid", F.col("lo").alias("value"))
    st_b = maybe_broadcast(state.filter(~found))
    cand = vals.join(st_b, _null_safe_on(vals, st_b, keys_eff, pre)).filter(
        in_bracket(F.col("v"), F.col("lo"), F.col("hi"))
    )
    w = Window.partitionBy(*[pre + k for k in keys_eff], "qid").orderBy("v")
    picked = (
        cand.withColumn("rn", F.row_number().over(w) - 1)
        .filter(F.col("rn") == F.col("j"))
        .select(*[F.col(pre + k).alias(k) for k in keys_eff], "qid", F.col("v").alias("value"))
        .unionByName(known)
    )
    if not keys:
        picked = picked.drop(_DUMMY)
    return picked


def exact_quantiles(
    values: DataFrame,
    keys: list[str],
    value_col: str,
    spec: dict[str, tuple[str, float]],
    final_rows: int = 1_000_000,
) -> DataFrame:
    """Exact quantiles per group.

    ``spec`` maps an output column to ``(method, q)``: ``"nearest"`` takes the
    sorted value at zero-based index ``floor((n-1)*q + 0.5)``; ``"linear"``
    interpolates between the values at ``floor((n-1)*q)`` and ``ceil((n-1)*q)``
    (so ``("linear", 0.5)`` is the usual median). NULL and NaN values are
    ignored. Returns ``keys`` + ``n`` + one column per spec entry; groups with
    no values are absent.
    """
    keys_eff = list(keys) if keys else [_DUMMY]
    base = values if keys else values.withColumn(_DUMMY, F.lit(0))
    v = base.select(*keys_eff, F.col(value_col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    counts = v.groupBy(*keys_eff).agg(F.count("*").alias("n"))
    reqs = []
    for name, (method, q) in spec.items():
        pos = (F.col("n") - 1) * F.lit(float(q))
        if method == "nearest":
            share = Fraction(q).limit_denominator(1_000_000)  # whole numbers: no rounding of the rank
            top, bottom = F.lit(2 * share.numerator), F.lit(2 * share.denominator)
            rank = F.floor(((F.col("n") - 1) * top + share.denominator).cast("decimal(38,0)") / bottom)
            reqs.append(counts.select(*keys_eff, F.lit(name).alias("qid"), rank.cast("long").alias("k")))
        elif method == "linear":
            reqs.append(counts.select(*keys_eff, F.lit(name + "#lo").alias("qid"), F.floor(pos).alias("k")))
            reqs.append(counts.select(*keys_eff, F.lit(name + "#hi").alias("qid"), F.ceil(pos).alias("k")))
        else:
            raise ValueError(f"unknown quantile method {method!r}; use 'nearest' or 'linear'")
    requests = reduce(DataFrame.unionByName, reqs)
    picked = select_ranks(v, keys_eff, requests, "v", final_rows=final_rows)
    aggs = []
    for name, (method, q) in spec.items():
        if method == "nearest":
            aggs.append(F.max(F.when(F.col("qid") == name, F.col("value"))).alias(name))
        else:
            aggs.append(F.max(F.when(F.col("qid") == name + "#lo", F.col("value"))).alias(name + "#lo"))
            aggs.append(F.max(F.when(F.col("qid") == name + "#hi", F.col("value"))).alias(name + "#hi"))
    wide = picked.groupBy(*keys_eff).agg(*aggs)
    out = counts.join(wide, [counts[k].eqNullSafe(wide[k]) for k in keys_eff], "left").select(
        *[counts[k] for k in keys_eff], "n", *[c for c in wide.columns if c not in keys_eff]
    )
    if not keys:
        out = out.drop(_DUMMY)
    for name, (method, q) in spec.items():
        if method == "linear":
            pos = (F.col("n") - 1) * F.lit(float(q))
            frac = pos - F.floor(pos)
            out = out.withColumn(
                name, F.col(name + "#lo") + (F.col(name + "#hi") - F.col(name + "#lo")) * frac
            ).drop(name + "#lo", name + "#hi")
    return out
