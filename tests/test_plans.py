"""Physical plans: no Python in the data path, pushdown to the scan, no single-task windows."""

from __future__ import annotations

import re

import pytest

from tabforge.plans import cost, panel, runlogs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (cost, "oof_target_encoding"), (cost, "label_encoding"), (cost, "group_target_stats"),
    (cost, "dataset_profile"), (cost, "economic_transforms"), (panel, "sequence_feature_table"),
    (panel, "rolling_stats"), (panel, "ungrouped_lag_rolling"), (panel, "regression_metrics"),
    (runlogs, "best_score_convergence"), (runlogs, "budget_status"), (runlogs, "tool_call_parsing"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_udfs(spark, tables_dir, module, name):
    text = plan_text(getattr(module, name)(spark, tables_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    text = plan_text(panel.scorable_rows(spark, tables_dir))
    assert "PushedFilters: [" in text and "IsNotNull(p0)" in text
    one_col = cost.log_target_transform(spark, tables_dir)
    scan = plan_text(one_col)
    assert "ReadSchema: struct<data_id:string,construction_cost_per_m2_usd:double>" in scan


@pytest.mark.parametrize("name", ["sequence_feature_table", "ungrouped_lag_rolling", "rolling_stats"])
def test_row_windows_are_partitioned(spark, tables_dir, name):
    df = getattr(panel, name)(spark, tables_dir)
    text = plan_text(df)
    # The only single-partition window allowed is the one over per-partition row counts.
    for w in re.findall(r"Window \[[^\n]*", text):
        if "partitionBy" not in w and "_size" not in w:
            assert "_block" in w or "_part" in w, w


@pytest.mark.parametrize("name", ["sample_values", "top_categories"])
def test_top_k_lists_are_limited_before_the_shuffle(spark, tables_dir, name):
    text = plan_text(getattr(cost, name)(spark, tables_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
