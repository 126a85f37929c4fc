"""Column-level functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.functions import text as X
from tabforge.functions.columns import expm1_clipped, floor_at, log1p_safe, seed_hash


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_regression_metrics_mask_nan_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, -1.0), (float("nan"), 5.0)], "y double, p double")
    r = df.agg(M.pearson("y", "p").alias("pearson"), M.rmsle("y", "p").alias("rmsle"), M.r2("y", "p").alias("r2"),
               M.rmse("y", "p").alias("rmse"), M.mae("y", "p").alias("mae"), M.n_pairs("y", "p").alias("n")).first()
    assert r["n"] == 3
    assert approx(r["pearson"], -0.866025)
    assert approx(r["rmsle"], 0.833909)
    assert approx(r["r2"], -7.5)
    assert approx(r["rmse"], 2.380476)
    assert approx(r["mae"], 1.666667)


def test_metrics_on_empty_and_constant_input(spark):
    empty = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "y double, p double")
    r = empty.agg(M.rmse("y", "p"), M.mae("y", "p"), M.rmsle("y", "p"), M.r2("y", "p"), M.pearson("y", "p")).first()
    assert list(r)[:4] == [0.0, 0.0, 0.0, 0.0] and r[4] is None
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert const.agg(M.r2("y", "p")).first()[0] == 1.0
    const2 = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "y double, p double")
    assert const2.agg(M.r2("y", "p")).first()[0] == 0.0
    assert const2.agg(M.pearson("y", "p")).first()[0] is None


def test_weighted_pearson_drops_null_targets(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0, 5.0), (2.0, 2.0, 5.0, 6.0), (3.0, 3.5, 5.0, 7.0)],
                               "a double, pa double, b double, pb double")
    r = df.agg(M.pearson("a", "pa").alias("ra"),
               M.weighted_pearson([("a", "pa"), ("b", "pb")], [0.5, 0.5]).alias("w")).first()
    assert approx(r["w"], r["ra"])


def test_unknown_metric_raises():
    with pytest.raises(ValueError, match="unknown metric"):
        M.get_metric("mape")


def test_seed_hash_folds_of_small_integer_keys(spark):
    df = spark.range(6).select(F.pmod(seed_hash("id", 42), F.lit(5)).alias("fold"))
    assert [r["fold"] for r in df.orderBy(F.monotonically_increasing_id()).collect()] == [0, 3, 0, 1, 2, 3]


def test_log_and_inverse_helpers(spark):
    df = spark.createDataFrame([(-1.0,), (-2.0,), (0.0,), (100.0,), (None,)], "x double")
    r = df.select(log1p_safe("x").alias("l"), floor_at(expm1_clipped(log1p_safe("x"))).alias("b")).collect()
    assert r[0]["l"] is None and r[1]["l"] is None and r[2]["l"] == 0.0
    assert approx(r[3]["b"], 100.0) and r[4]["b"] is None


def test_error_families_follow_precedence(spark):
    # Made-up error texts for the test.
    rows = [
        ("SyntaxError: invalid syntax", None, "syntax"),
        ("Process Killed", "", "memory"),
        ("no space in the room", None, "memory"),
        (None, "Warning: column x is deprecated", "data_schema"),
        ("TypeError: bad operand", "KeyError: 'a'", "data_schema"),
        ("ValueError", None, "runtime"),
        ("Deadline Exceeded", None, "timeout"),
        (None, None, "unknown"),
    ]
    df = spark.createDataFrame([(m, s) for m, s, _ in rows], "m string, s string")
    got = [r[0] for r in df.select(X.classify_error(X.error_text("m", "s"))).collect()]
    assert got == [c for _, _, c in rows]


def test_strategy_themes_and_executability(spark):
    # Made-up strategy texts for the test.
    df = spark.createDataFrame([("Start from a BASELINE, then Feature work with CV and a blend; test a hypothesis",),
                                ("nothing here",), (None,), ("benchmark",)], "t string")
    assert [r[0] for r in df.select(X.strategy_coherence("t")).collect()] == [1.0, 0.0, 0.0, 0.2]
    s = spark.createDataFrame([("success",), ("error_fixed",), ("SUCCESS",), ("",)], "s string")
    assert [r[0] for r in s.select(X.executability("s")).collect()] == [1.0, 0.5, 0.0, 0.0]


def test_code_extraction_and_tool_calls(spark):
    # Made-up model responses for the test.
    texts = [
        "Here:\n```python\nprint(1)\n```\nand more",
        "```py\nx = 1\n```",
        "no fences at all",
        None,
        'Call: ```json\n{"action": "train", "k": 1}\n``` done',
        'text {"action": 3, "a": {"b": 1}} tail',
        "```json\n{broken\n``` but later {\"action\": \"x\"}",
        "} before {",
        "[1, 2]",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    code = df.select(X.has_fenced_block("t", "python").alias("h"), X.extract_code("t").alias("c")).collect()
    assert (code[0]["h"], code[0]["c"]) == (True, "print(1)")
    assert (code[1]["h"], code[1]["c"]) == (False, "```py\nx = 1\n```")
    assert code[3]["c"] is None and code[3]["h"] is False
    j = df.select(X.tool_call_json("t").alias("j"))
    action, n_keys = X.tool_call_fields("j")
    rows = j.select("j", action.alias("a"), n_keys.alias("n")).collect()
    assert rows[4]["a"] == "train" and rows[4]["n"] == 2
    assert rows[5]["a"] is None and rows[5]["n"] == 2
    assert rows[6]["j"] is None  # the brace span starts inside the broken block, so it is not JSON either
    assert rows[7]["j"] is None and rows[2]["j"] is None and rows[3]["j"] is None
    assert math.isclose(len(rows), len(texts))
