"""Choosing which saved models to blend by their out-of-fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null
from tabforge.session import cut_lineage, maybe_broadcast

#: Errors are compared to this many digits, so that the order of summing never decides.
DIGITS = 12


def run_pools(links: DataFrame) -> DataFrame:
    """(run_id, pool_id): runs linked through shared rows, named by their smallest run.

    ``links`` holds distinct arrays ``ids`` of the runs that share a row. Each step hands the
    smallest known name to all neighbours, until no name changes.
    """
    member = cut_lineage(links.select("ids", F.explode("ids").alias("run_id")))
    pools = member.select("run_id", F.col("run_id").alias("pool_id")).distinct()
    while True:
        lowest = member.join(pools, "run_id").groupBy("ids").agg(F.min("pool_id").alias("low"))
        found = cut_lineage(lowest.select(F.explode("ids").alias("run_id"), "low").groupBy("run_id").agg(F.min("low").alias("low")))
        changed = found.join(pools, "run_id").where(F.col("low") < F.col("pool_id")).limit(1).count()
        pools = found.withColumnRenamed("low", "pool_id")
        if not changed:
            return pools


def select_blend(oof: DataFrame, key: str = "data_id") -> DataFrame:
    """The runs to average in each pool, in the order in which they are chosen.

    ``oof`` holds ``run_id``, ``key``, ``label`` and ``prediction``; rows without a number in either
    are dropped, and repeated keys of a run are averaged. The best run comes first, then whichever
    run lowers the RMSLE of the average most, until none does. Only keys that all runs of a pool
    have predicted count. Each step is one pass over these keys for all pools together.
    """
    label, prediction = nan_to_null("label"), nan_to_null("prediction")
    means = oof.where(label.isNotNull() & prediction.isNotNull()).groupBy("run_id", key).agg(
        F.avg("label").alias("y"), F.avg("prediction").alias("p"))
    rows = cut_lineage(means.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("run_id", "p", "y"))).alias("runs")))
    pools = run_pools(rows.select(F.col("runs.run_id").alias("ids")).distinct())
    sizes = pools.groupBy("pool_id").agg(F.count("*").alias("members"))
    named = rows.withColumn("run_id", F.col("runs")[0]["run_id"]).join(maybe_broadcast(pools.join(sizes, "pool_id")), "run_id")
    common = cut_lineage(named.where(F.size("runs") == F.col("members")).select("pool_id", "runs"))

    picks = "array<struct<step:int,run_id:bigint,n:bigint,blend_rmsle:double>>"
    state = common.select("pool_id").distinct().select("pool_id", F.array().cast(picks).alias("picks"), F.lit(True).alias("open"))
    alone = None
    while True:
        chosen = F.col("picks.run_id")
        sets = common.join(maybe_broadcast(state.where("open")), "pool_id").select(
            "pool_id", F.filter("runs", lambda r: F.array_contains(chosen, r["run_id"])).alias("taken"),
            F.explode(F.filter("runs", lambda r: ~F.array_contains(chosen, r["run_id"]))).alias("more"))

        def mean(c: str) -> F.Column:
            return (F.aggregate(F.col("taken")[c], F.lit(0.0), lambda a, v: a + v) + F.col("more")[c]) / (F.size("taken") + 1)

        gap = F.log1p(F.greatest(mean("p"), F.lit(0.0))) - F.log1p(F.greatest(mean("y"), F.lit(0.0)))
        errors = cut_lineage(sets.groupBy("pool_id", F.col("more.run_id").alias("run_id")).agg(
            F.count("*").alias("n"), F.round(F.sqrt(F.avg(gap * gap)), DIGITS).alias("error")))
        alone = errors if alone is None else alone
        best = errors.groupBy("pool_id").agg(F.min(F.struct("error", "run_id", "n")).alias("best"))
        last = F.try_element_at("picks", F.lit(-1))["blend_rmsle"]
        better = F.col("open") & F.col("best").isNotNull() & (last.isNull() | (F.col("best.error") < last))
        pick = F.struct((F.size("picks") + 1).alias("step"), "best.run_id", "best.n", F.col("best.error").alias("blend_rmsle"))
        state = cut_lineage(state.join(best, "pool_id", "left").select(
            "pool_id", F.when(better, F.concat("picks", F.array(pick))).otherwise(F.col("picks")).alias("picks"), better.alias("open")))
        if not state.where("open").limit(1).count():
            break
    return state.select("pool_id", F.inline("picks")).join(alone.select("run_id", F.col("error").alias("run_rmsle")), "run_id").select(
        "pool_id", "step", "run_id", "n", "run_rmsle", "blend_rmsle")
