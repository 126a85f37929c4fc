"""Operators against brute-force pandas/numpy answers on small built tables.

Block sizes and selection thresholds are set tiny so that the multi-block,
halo and multi-round code paths run on a few hundred rows.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabforge.operators import binning, detect, encode
from tabforge.operators.folds import group_kfold, kfold, seeded_sample
from tabforge.operators.ordering import number_rows, rank_within
from tabforge.operators.quantiles import exact_quantiles, select_ranks


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    return abs(a - b) <= tol * max(1.0, abs(b))


def skewed_rows(n=400, seed=7):
    """Group 'hot' holds about a third of the rows; values repeat; a NULL group exists."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randint(0, 5)}")
        rows.append((i, g, float(rng.randint(0, 30)) / 2))
    return rows


def test_select_ranks_matches_sorting_in_every_round(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    for final_rows in (10, 1_000_000):
        got = exact_quantiles(df, ["g"], "v", {"q1": ("nearest", 0.25), "med": ("linear", 0.5),
                                               "q9": ("nearest", 0.9)}, final_rows=final_rows).collect()
        for r in got:
            vals = np.sort(pdf[pdf.g.isna()].v.values if r["g"] is None else pdf[pdf.g == r["g"]].v.values)
            n = len(vals)
            assert r["n"] == n
            assert r["q1"] == vals[int(math.floor((n - 1) * 0.25 + 0.5))]
            assert r["q9"] == vals[int(math.floor((n - 1) * 0.9 + 0.5))]
            assert close(r["med"], float(np.median(vals)))


def test_select_ranks_global_requests(spark):
    vals = [float(x % 13) for x in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    req = spark.createDataFrame([("a", 0), ("b", 250), ("c", 499)], "qid string, k long")
    got = {r["qid"]: r["value"] for r in select_ranks(df, [], req, "v", final_rows=20).collect()}
    s = sorted(vals)
    assert got == {"a": s[0], "b": s[250], "c": s[499]}


def test_binning_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    assert binning.quantile_edges(df, "x", 2) == [3.0]
    got = [r[0] for r in binning.quantile_bin(df, "x", 2).select("x_binned").collect()]
    assert got == ["bin_0", "bin_0", "bin_0", "bin_1", None, None]
    u = spark.createDataFrame([(1.0,), (4.0,), (7.0,), (10.0,)], "x double")
    assert binning.uniform_edges(u, "x", 3) == [4.0, 7.0]
    assert [r[0] for r in binning.uniform_bin(u, "x", 3).select("x_binned").collect()] == ["bin_0", "bin_0", "bin_1", "bin_2"]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r[0] for r in binning.uniform_bin(const, "x", 10).select("x_binned").collect()] == ["bin_0", "bin_0"]
    with pytest.raises(ValueError):
        binning.bin_numeric(u, "x", 3, "kmeans")


def test_approx_edges_within_rank_error(spark):
    vals = [float(i) for i in range(10_000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    edges = binning.approx_quantile_edges(df, "x", 10, 0.001)
    for i, e in enumerate(edges, start=1):
        exact = math.floor((len(vals) - 1) * i / 10 + 0.5)
        assert abs(e - exact) <= 0.001 * len(vals)


def test_oof_target_encoding_example(spark):
    cats = ["a", "a", "b", "b", "c", None, None]
    folds = [0, 1, 0, 1, 0, 0, 1]
    df = spark.createDataFrame([(i, c, 10.0 * (i + 1), f) for i, (c, f) in enumerate(zip(cats, folds))],
                               "i long, c string, y double, fold int")
    enc, table, g = encode.target_encode_oof(df, "c", "y", "fold", 10.0)
    got = [r["c_target_enc"] for r in enc.orderBy("i").collect()]
    want = [38.181818, 37.272727, 40.0, 39.090909, 40.0, 42.727273, 41.818182]
    assert all(close(a, b, 1e-6) for a, b in zip(got, want))
    assert g == 40.0
    new = spark.createDataFrame([("a",), ("zzz",), (None,)], "c string")
    t = [r["c_target_enc"] for r in encode.target_encode_apply(new, "c", table, g).collect()]
    assert close(t[0], (30.0 + 400.0) / 12.0) and t[1] == 40.0 and close(t[2], (130.0 + 400.0) / 12.0)


def test_target_encoding_ignores_own_target(spark):
    rows = [(i, f"c{i % 4}", float(i), i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "i long, c string, y double, fold int")
    base = {r["i"]: r["c_target_enc"] for r in encode.target_encode_oof(df, "c", "y", "fold")[0].collect()}
    changed = df.withColumn("y", F.when(F.col("fold") == 2, F.col("y") + 1000.0).otherwise(F.col("y")))
    enc2 = encode.target_encode_oof(changed, "c", "y", "fold")[0]
    # Rows of fold 2 see only other folds' targets, but the global mean g moves, so compare
    # the out-of-fold sums directly: encoding * (n + s) - s * g must not change for fold 2 rows.
    g1 = df.agg(F.avg("y")).first()[0]
    g2 = changed.agg(F.avg("y")).first()[0]
    counts = {r["c"]: r["n"] for r in df.where("fold != 2").groupBy("c").agg(F.count("*").alias("n")).collect()}
    for r in enc2.where("fold = 2").collect():
        n = counts[r["c"]]
        assert close(r["c_target_enc"] * (n + 10) - 10 * g2, base[r["i"]] * (n + 10) - 10 * g1, 1e-9)


def test_frequency_encoding(spark):
    cats = ["a", "a", "b", "b", "c", None, None]
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    new = spark.createDataFrame([("a",), ("zzz",), (None,)], "c string")
    tr, te = encode.frequency_encode(df, [df, new], "c")
    assert [r["c_freq_enc"] for r in tr.collect()][:5] == [2 / 7, 2 / 7, 2 / 7, 2 / 7, 1 / 7]
    assert [r["c_freq_enc"] for r in te.collect()] == [2 / 7, 0.0, None]


def test_group_stats_and_oof_group_stats(spark):
    rows = [(i, "A" if i < 12 else ("B" if i < 15 else None), float(i), i % 3) for i in range(16)]
    df = spark.createDataFrame(rows, "i long, g string, y double, fold int")
    pdf = pd.DataFrame(rows, columns=["i", "g", "y", "fold"])
    (tr,) = encode.group_target_stats(df, [df], "g", "y")
    a = tr.where("g = 'A'").first()
    ya = np.sort(pdf[pdf.g == "A"].y.values)
    assert a["g_target_count"] == 12 and close(a["g_target_median"], float(np.median(ya)))
    assert a["g_target_q25"] == ya[int(math.floor(11 * 0.25 + 0.5))]
    assert tr.where("g IS NULL").first()["g_target_mean"] is None
    oof, (te,) = encode.group_target_stats_oof(df, [df.limit(1)], "g", "y", "fold", 3)
    for r in oof.where("g IS NOT NULL").collect():
        other = pdf[(pdf.g == r["g"]) & (pdf.fold != r["fold"])].y.values
        assert r["g_target_count"] == len(other)
        assert close(r["g_target_mean"], float(np.mean(other)))


def test_label_codes_sorted_binary_with_unseen_and_null(spark):
    tr = spark.createDataFrame([("b",), (" a",), ("B",), ("b",), (None,)], "c string")
    te = spark.createDataFrame([("b",), ("new",), (None,)], "c string")
    a, b = encode.label_encode(tr, [tr, te], ["c"])
    assert [r["c_enc"] for r in a.collect()] == [2, 0, 1, 2, 3]
    assert [r["c_enc"] for r in b.collect()] == [2, 3, 3]


def lag_roll_pandas(pdf, group, order, col, lags, windows, m):
    out = pdf.sort_values(group + order if group else order, kind="mergesort").copy()
    grouped = out.groupby(group, dropna=False)[col] if group else None
    for k in lags:
        out[f"{col}_lag_{k}"] = grouped.shift(k) if group else out[col].shift(k)
    for w in windows:
        roll = (lambda s: s.rolling(w, min_periods=m))
        if group:
            r = grouped
            out[f"{col}_roll_mean_{w}"] = r.transform(lambda s: roll(s).mean())
            out[f"{col}_roll_std_{w}"] = r.transform(lambda s: roll(s).std())
            out[f"{col}_roll_sum_{w}"] = r.transform(lambda s: roll(s).sum())
        else:
            out[f"{col}_roll_mean_{w}"] = roll(out[col]).mean()
            out[f"{col}_roll_std_{w}"] = roll(out[col]).std()
            out[f"{col}_roll_sum_{w}"] = roll(out[col]).sum()
    return out


def test_number_rows_and_rank_within_on_skewed_groups(spark):
    rows = skewed_rows(300)
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    nums = sorted(r["n"] for r in number_rows(df, ["v", "id"], "n").collect())
    assert nums == list(range(300))
    ranked = rank_within(df, ["g"], ["v", "id"], "rk").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).sort_values(["v", "id"])
    pdf["rk"] = pdf.groupby("g", dropna=False).cumcount() + 1
    merged = ranked.merge(pdf, on="id", suffixes=("", "_want"))
    assert (merged.rk == merged.rk_want).all()
    top = rank_within(df, ["g"], [F.col("v").desc(), "id"], "rk", bounded=3).toPandas()
    assert top.groupby("g", dropna=False).size().max() == 3


def test_folds_and_samples_ignore_partitioning(spark):
    rows = [(f"ID_{i:04x}", f"p{i % 23}" if i % 29 else None, float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, place string, y double")
    a = {r["k"]: r["fold"] for r in kfold(df, "k").collect()}
    b = {r["k"]: r["fold"] for r in kfold(df.repartition(5), "k").collect()}
    assert a == b and set(a.values()) <= set(range(5))
    gk = group_kfold(df.repartition(3), "place").toPandas()
    assert (gk.groupby("place", dropna=False).fold.nunique() == 1).all()
    per_fold = gk.drop_duplicates("place").groupby("fold").size()
    assert per_fold.max() - per_fold.min() <= 1 and len(per_fold) == 5
    s1 = sorted(r["k"] for r in seeded_sample(df, 50, "k").collect())
    s2 = sorted(r["k"] for r in seeded_sample(df.repartition(4), 50, "k").collect())
    assert s1 == s2 and len(s1) == 50
    assert seeded_sample(df, 1000, "k").count() == 300


def test_detection_rules(spark):
    reg = spark.createDataFrame([(i, float(i + 1)) for i in range(30)], "id long, y double")
    assert detect.problem_type(reg, "y")[1:] == ("regression", "rmsle")
    neg = reg.withColumn("y", F.col("y") - 5)
    assert detect.problem_type(neg, "y")[1:] == ("regression", "rmse")
    with_null = reg.union(spark.createDataFrame([(99, None)], "id long, y double"))
    assert detect.problem_type(with_null, "y")[2] == "rmse"
    binary = spark.createDataFrame([(i, i % 2) for i in range(10)], "id long, y int")
    assert detect.problem_type(binary, "y")[1:] == ("binary", "auc")
    multi = spark.createDataFrame([(i, str(i % 5)) for i in range(10)], "id long, y string")
    assert detect.problem_type(multi, "y")[1:] == ("multiclass", "logloss")


def test_unshuffled_folds_are_contiguous_and_even(spark):
    df = spark.createDataFrame([(i,) for i in range(23)], "k long").repartition(4)
    rows = sorted((r["k"], r["fold"]) for r in kfold(df, "k", 5, shuffle=False).collect())
    folds = [f for _, f in rows]
    assert folds == sorted(folds)
    sizes = [folds.count(f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 23
