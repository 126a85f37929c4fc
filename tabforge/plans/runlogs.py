"""Jobs over the experiment loop's logs: run history, leaderboards, convergence,
model-call costs and budgets, execution errors and response parsing.

The logs are append-only and may repeat rows or arrive late, so every job
first reduces runs to their current version by run id. Per-project orderings
(leaderboards, running bests, running spend) use the skew-safe helpers in
``tabforge.operators``: one project may hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.functions import text as X
from tabforge.functions.columns import nan_to_null
from tabforge.operators.ordering import rank_within
from tabforge.operators.windows import running_aggregates
from tabforge.session import cut_lineage, maybe_broadcast, work_dir
from tabforge.sources import history as H
from tabforge.sources.tables import load

# Price used for models missing from the price list (USD per million tokens).
FALLBACK_INPUT_USD = 5.0
FALLBACK_OUTPUT_USD = 15.0
# Exact type for summing USD amounts.
MONEY = "decimal(38,12)"
# Share of the budget used above which a cheaper model tier is recommended.
TIER_FAST_ABOVE = 80.0
TIER_STANDARD_ABOVE = 50.0


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "runs")


def scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of successful runs with a real cv_score, in known projects, with the
    project's direction and target: ``signed`` is the score with lower meaning better."""
    cur = H.current_versions(_runs(spark, data_dir))
    proj = load(spark, data_dir, "projects").select("project_id", "direction", "target_score")
    ok = F.coalesce(F.col("success"), F.lit(False)) & F.col("cv_score").isNotNull() & ~F.isnan("cv_score")
    s = cur.where(ok).join(maybe_broadcast(proj), "project_id")
    sign = F.when(F.col("direction") == "maximize", F.lit(-1.0)).otherwise(F.lit(1.0))
    return s.withColumn("_sign", sign).withColumn("signed", F.col("cv_score") * F.col("_sign"))


_CURRENT_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC) AS rn FROM runs) WHERE rn = 1)
"""
_SCORED_SQL = _CURRENT_SQL + """,
scored AS (
  SELECT c.*, p.direction, p.target_score,
         CASE WHEN p.direction = 'maximize' THEN -1.0 ELSE 1.0 END AS sgn,
         c.cv_score * CASE WHEN p.direction = 'maximize' THEN -1.0 ELSE 1.0 END AS signed
  FROM cur c JOIN projects p USING (project_id)
  WHERE coalesce(c.success, false) AND c.cv_score IS NOT NULL AND NOT isnan(c.cv_score))
"""


def experiment_history_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the run log into a stored history table (one row per run, newest version),
    export it as JSON lines and read it back with the fixed schema."""
    root = store or work_dir(spark, "history")
    hist = H.upsert_history(spark, root + "/table", _runs(spark, data_dir))
    json_path = H.export_history_json(hist, root + "/export")
    back = H.read_history_json(spark, json_path)
    return back.select(
        "run_id", "project_id", "started_at", "logged_at", "strategy", "model_family", "cv_score", "cv_std",
        "public_score", "features", "params", "success", "n_versions",
    )


def leaderboard(scored: DataFrame) -> DataFrame:
    return rank_within(scored, ["project_id"], ["signed", "started_at", "run_id"], "rank").select(
        "project_id", "run_id", "rank", "cv_score", "strategy"
    )


def leaderboard_update(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add scored runs not yet on the stored leaderboard, re-rank each project in its
    metric's direction, and store the new board."""
    root = store or work_dir(spark, "leaderboard")
    scored = scored_runs(spark, data_dir)
    entries = scored.select("project_id", "run_id", "cv_score", "signed", "started_at", "strategy")
    snaps = H._snapshots(spark, root)
    if snaps:
        old = spark.read.parquet(f"{root}/{snaps[-1]}").select(entries.columns)
        new = entries.join(old.select("run_id"), "run_id", "left_anti").select(entries.columns)
        entries = old.unionByName(new)
    nxt = int(snaps[-1][1:]) + 1 if snaps else 0
    path = f"{root}/v{nxt:05d}"
    ranked = rank_within(entries, ["project_id"], ["signed", "started_at", "run_id"], "rank")
    ranked.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("project_id", "run_id", "rank", "cv_score", "strategy")


LEADERBOARD_UPDATE_SQL = "WITH " + _SCORED_SQL + """
SELECT project_id, run_id,
       CAST(row_number() OVER (PARTITION BY project_id ORDER BY signed, started_at, run_id) AS INTEGER) AS rank,
       cv_score, strategy
FROM scored
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-project run counts, best run, features tried, top five and latest ten runs."""
    cur = H.current_versions(_runs(spark, data_dir))
    proj = load(spark, data_dir, "projects").select("project_id")
    cur = cur.join(maybe_broadcast(proj), "project_id")
    scored = scored_runs(spark, data_dir)
    counts = cur.groupBy("project_id").agg(F.count_distinct("run_id").alias("n_runs"))
    feats = cur.select("project_id", F.explode("features").alias("f")).groupBy("project_id").agg(
        F.count_distinct("f").alias("distinct_features")
    )
    top = rank_within(scored, ["project_id"], ["signed", "started_at", "run_id"], "_r", bounded=5)
    best = scored.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.min_by(F.struct("run_id", "cv_score"), F.struct("signed", "started_at", "run_id")).alias("_b"),
    )
    top5 = top.groupBy("project_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "run_id"))), lambda s: s["run_id"]).alias("top5_run_ids")
    )
    latest = rank_within(cur, ["project_id"], [F.col("started_at").desc(), F.col("run_id").desc()], "_r", bounded=10)
    latest10 = latest.groupBy("project_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "run_id"))), lambda s: s["run_id"]).alias(
            "latest10_run_ids"
        )
    )
    out = (
        counts.join(best, "project_id", "left")
        .join(feats, "project_id", "left")
        .join(top5, "project_id", "left")
        .join(latest10, "project_id", "left")
    )
    return out.select(
        "project_id", "n_runs",
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        F.col("_b.run_id").alias("best_run_id"), F.col("_b.cv_score").alias("best_score"),
        F.coalesce(F.col("distinct_features"), F.lit(0)).cast("long").alias("distinct_features"),
        F.coalesce(F.col("top5_run_ids"), F.array().cast("array<bigint>")).alias("top5_run_ids"),
        F.coalesce(F.col("latest10_run_ids"), F.array().cast("array<bigint>")).alias("latest10_run_ids"),
    )


def _progress(scored: DataFrame) -> DataFrame:
    """Running best (in signed form), the best before each run, and the last improving row."""
    with_prev = running_aggregates(
        scored, ["project_id"], ["started_at", "run_id"],
        {"_best": ("min", "signed", False), "_prev_best": ("min", "signed", True)},
    )
    improved = F.col("_prev_best").isNull() | (F.col("signed") < F.col("_prev_best"))
    return with_prev.withColumn("_improved", improved)


def best_score_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running best score per project, the gain of each run, the no-gain streak and whether
    the project's target was reached."""
    prog = _progress(scored_runs(spark, data_dir))
    from tabforge.operators.ordering import number_rows

    numbered = number_rows(prog, ["project_id", "started_at", "run_id"], "_n")
    marks = numbered.withColumn("_mark", F.when(F.col("_improved"), F.col("_n")))
    streaks = running_aggregates(marks, ["project_id"], ["_n"], {"_last": ("max", "_mark", False)})
    best = F.col("_best") * F.col("_sign")
    prev = F.col("_prev_best") * F.col("_sign")
    reached = F.when(F.col("target_score").isNull() | F.isnan("target_score"), F.lit(False)).when(
        F.col("direction") == "maximize", best >= F.col("target_score")
    ).otherwise(best <= F.col("target_score"))
    return streaks.select(
        "project_id", "run_id", "cv_score",
        best.alias("best_so_far"),
        F.when(F.col("_prev_best").isNotNull() & F.col("_improved"), F.abs(best - prev)).otherwise(F.lit(0.0)).alias("gain"),
        (F.col("_n") - F.col("_last")).cast("int").alias("streak"),
        reached.alias("target_reached"),
    )


BEST_SCORE_CONVERGENCE_SQL = "WITH " + _SCORED_SQL + """,
w AS (
  SELECT *, min(signed) OVER (PARTITION BY project_id ORDER BY started_at, run_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_s,
            min(signed) OVER (PARTITION BY project_id ORDER BY started_at, run_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_s,
            row_number() OVER (PARTITION BY project_id ORDER BY started_at, run_id) AS n
  FROM scored),
m AS (SELECT *, prev_s IS NULL OR signed < prev_s AS improved FROM w),
l AS (SELECT *, max(CASE WHEN improved THEN n END) OVER (PARTITION BY project_id ORDER BY n
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_n FROM m)
SELECT project_id, run_id, cv_score, best_s * sgn AS best_so_far,
       CASE WHEN prev_s IS NOT NULL AND improved THEN abs(best_s * sgn - prev_s * sgn) ELSE 0.0 END AS gain,
       CAST(n - last_n AS INTEGER) AS streak,
       CASE WHEN target_score IS NULL OR isnan(target_score) THEN false
            WHEN direction = 'maximize' THEN best_s * sgn >= target_score ELSE best_s * sgn <= target_score END
         AS target_reached
FROM l
"""


def insight_actionability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gain per insight for every scored run, clamped to [0, 1]."""
    prog = _progress(scored_runs(spark, data_dir))
    delta = F.when(F.col("_prev_best").isNotNull() & F.col("_improved"),
                   F.abs(F.col("_prev_best") - F.col("signed"))).otherwise(F.lit(0.0))
    act = F.when(F.coalesce(F.col("insights_count"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.least(F.greatest(F.col("score_delta") / F.col("insights_count") / 0.01, F.lit(0.0)), F.lit(1.0))
    )
    return prog.withColumn("score_delta", delta).select(
        "run_id", "project_id", "insights_count", "score_delta", act.alias("actionability")
    )


INSIGHT_ACTIONABILITY_SQL = "WITH " + _SCORED_SQL + """,
w AS (SELECT *, min(signed) OVER (PARTITION BY project_id ORDER BY started_at, run_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_s FROM scored),
d AS (SELECT *, CASE WHEN prev_s IS NOT NULL AND signed < prev_s THEN abs(prev_s - signed) ELSE 0.0 END AS score_delta
      FROM w)
SELECT run_id, project_id, insights_count, score_delta,
       CASE WHEN coalesce(insights_count, 0) = 0 THEN 0.0
            ELSE least(greatest(score_delta / insights_count / 0.01, 0.0), 1.0) END AS actionability
FROM d
"""


def cv_public_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: how far public scores stray from cross-validation scores."""
    cur = H.current_versions(_runs(spark, data_dir))
    ok = (F.col("cv_score").isNotNull() & ~F.isnan("cv_score") & F.col("public_score").isNotNull()
          & ~F.isnan("public_score"))
    g = cur.where(ok).withColumn("gap", F.col("public_score") - F.col("cv_score"))
    return g.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("gap").alias("mean_gap"),
        F.avg(F.abs("gap")).alias("mean_abs_gap"),
        F.max(F.abs("gap")).alias("max_abs_gap"),
        F.max_by("run_id", F.struct(F.abs("gap"), -F.col("run_id"))).alias("worst_run_id"),
    )


CV_PUBLIC_GAP_REPORT_SQL = "WITH " + _CURRENT_SQL + """,
g AS (SELECT project_id, run_id, public_score - cv_score AS gap FROM cur
      WHERE cv_score IS NOT NULL AND NOT isnan(cv_score) AND public_score IS NOT NULL AND NOT isnan(public_score))
SELECT project_id, count(*) AS n_runs, avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap,
       arg_max(run_id, (abs(gap), -run_id)) AS worst_run_id
FROM g GROUP BY project_id
"""


def diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a run's cost model errs: out-of-fold RMSLE per country, beside the gap between the
    run's cross-validation and public scores. Runs missing from the log keep their rows."""
    oof = load(spark, data_dir, "oof_predictions")
    pairs = oof.where(nan_to_null(F.col("label")).isNotNull() & nan_to_null(F.col("prediction")).isNotNull())
    errors = pairs.groupBy("run_id", "country").agg(
        F.count(F.lit(1)).alias("n"), M.rmsle("label", "prediction").alias("rmsle")
    )
    scores = H.current_versions(_runs(spark, data_dir)).select(
        "run_id", *(nan_to_null(F.col(c)).alias(c) for c in ("cv_score", "public_score"))
    )
    return errors.join(scores, "run_id", "left").select(
        "run_id", "country", "n", "rmsle", "cv_score", "public_score",
        (F.col("public_score") - F.col("cv_score")).alias("gap"),
    )


DIAGNOSTIC_REPORT_SQL = "WITH " + _CURRENT_SQL + """,
s AS (SELECT run_id, CASE WHEN NOT isnan(cv_score) THEN cv_score END AS cv_score,
             CASE WHEN NOT isnan(public_score) THEN public_score END AS public_score FROM cur),
p AS (SELECT *, coalesce(label::VARCHAR <> 'nan' AND prediction::VARCHAR <> 'nan', false) AS usable FROM oof_predictions),
e AS (SELECT run_id, country, count(*) FILTER (WHERE usable) AS n,
             sqrt(avg(power(ln(1 + greatest(prediction, 0)) - ln(1 + greatest(label, 0)), 2)) FILTER (WHERE usable)) AS rmsle
      FROM p GROUP BY run_id, country HAVING count(*) FILTER (WHERE usable) > 0)
SELECT e.run_id, country, n, rmsle, cv_score, public_score, public_score - cv_score AS gap
FROM e LEFT JOIN s ON e.run_id = s.run_id
"""


def public_score_update(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Fill in public scores that arrived after submission, and report the runs that had none.

    The score of the latest complete upload of a run's file makes a new version of the run.
    Versions are appended to the run log at ``log_path``, which continues the ``runs`` table;
    nothing written before changes. Runs without such an upload are ``waiting``.
    """
    log_path = log_path or f"{work_dir(spark, 'public_score_update')}/run_log"
    log = H.as_records(_runs(spark, data_dir))
    if H.has_run_log(spark, log_path):
        log = log.unionByName(H.read_run_log(spark, log_path))
    unscored = H.current_versions(log).where(
        F.col("submission_path").isNotNull() & nan_to_null(F.col("public_score")).isNull()
    )
    uploads = load(spark, data_dir, "submissions").where(
        (F.col("status") == "complete") & nan_to_null(F.col("public_score")).isNotNull()
    )
    latest = uploads.groupBy("submission_path").agg(
        F.max_by("public_score", F.struct("submitted_at", "submission_id")).alias("public_score")
    )
    # Kept apart from the log, which the next step extends.
    found = cut_lineage(unscored.drop("public_score").join(latest, "submission_path", "left"))
    later = F.greatest(F.localtimestamp(), F.col("logged_at") + F.expr("INTERVAL 1 MICROSECOND"))
    H.append_versions(found.where(F.col("public_score").isNotNull()).withColumn("logged_at", later), log_path)
    state = F.when(F.col("public_score").isNull(), "waiting").otherwise("filled")
    return found.select("run_id", "project_id", "submission_path", "public_score", state.alias("state"))


PUBLIC_SCORE_UPDATE_SQL = "WITH " + _CURRENT_SQL + """,
unscored AS (SELECT * FROM cur WHERE submission_path IS NOT NULL AND (public_score IS NULL OR isnan(public_score))),
latest AS (SELECT submission_path, arg_max(public_score, (submitted_at, submission_id)) AS score FROM submissions
           WHERE status = 'complete' AND public_score IS NOT NULL AND NOT isnan(public_score) GROUP BY 1)
SELECT run_id, project_id, u.submission_path, score AS public_score,
       CASE WHEN score IS NULL THEN 'waiting' ELSE 'filled' END AS state
FROM unscored u LEFT JOIN latest l ON u.submission_path = l.submission_path
"""


# ---------------------------------------------------------------------------
# Model calls: cost and budget
# ---------------------------------------------------------------------------

def call_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Tokens (logged, else estimated as characters / 4), price by exact model name (else the
    fallback) and cost in USD for every model call."""
    p = prices.select(F.col("model").alias("_pm"), "input_usd_per_mtok", "output_usd_per_mtok")
    pb = maybe_broadcast(p, 100_000)
    j = calls.join(pb, calls["model"] == pb["_pm"], "left")
    est_in = F.floor(F.length(F.col("prompt")) / 4)
    est_out = F.floor(F.coalesce(F.length(F.col("response")), F.lit(0)) / 4)
    tin = F.coalesce(F.col("input_tokens"), est_in.cast("long"))
    tout = F.coalesce(F.col("output_tokens"), est_out.cast("long"))
    pin = F.coalesce(F.col("input_usd_per_mtok"), F.lit(FALLBACK_INPUT_USD))
    pout = F.coalesce(F.col("output_usd_per_mtok"), F.lit(FALLBACK_OUTPUT_USD))
    return j.select(
        *calls.columns,
        tin.cast("long").alias("_tin"), tout.cast("long").alias("_tout"),
        (F.col("input_tokens").isNull() | F.col("output_tokens").isNull()).alias("tokens_estimated"),
        F.col("_pm").isNull().alias("fallback_price"),
        ((tin * pin + tout * pout) / 1e6).alias("cost_usd"),
    )


def token_cost_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every model call, flagging estimated token counts and fallback prices."""
    c = call_costs(load(spark, data_dir, "llm_calls"), load(spark, data_dir, "prices"))
    return c.select("call_id", "project_id", "model", F.col("_tin").alias("input_tokens"),
                    F.col("_tout").alias("output_tokens"), "tokens_estimated", "fallback_price", "cost_usd")


_COST_SQL = """
c AS (
  SELECT l.call_id, l.project_id, l.called_at, l.model,
    coalesce(l.input_tokens, CAST(floor(length(l.prompt) / 4) AS BIGINT)) AS input_tokens,
    coalesce(l.output_tokens, CAST(floor(coalesce(length(l.response), 0) / 4) AS BIGINT)) AS output_tokens,
    l.input_tokens IS NULL OR l.output_tokens IS NULL AS tokens_estimated,
    p.model IS NULL AS fallback_price,
    coalesce(p.input_usd_per_mtok, 5.0) AS pin, coalesce(p.output_usd_per_mtok, 15.0) AS pout
  FROM llm_calls l LEFT JOIN prices p ON l.model = p.model)
"""

TOKEN_COST_ACCOUNTING_SQL = "WITH " + _COST_SQL + """
SELECT call_id, project_id, model, input_tokens, output_tokens, tokens_estimated, fallback_price,
       (input_tokens * pin + output_tokens * pout) / 1e6 AS cost_usd
FROM c
"""


def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend of each project's calls against its budget, with the remaining budget,
    exceeded flag and recommended model tier after every call."""
    c = call_costs(load(spark, data_dir, "llm_calls"), load(spark, data_dir, "prices"))
    proj = load(spark, data_dir, "projects").select("project_id", "budget_usd")
    # Costs are summed as decimals, so the running spend is exact whatever the summation order.
    c = c.join(maybe_broadcast(proj), "project_id").withColumn("_cost", F.col("cost_usd").cast(MONEY))
    run = running_aggregates(c, ["project_id"], ["called_at", "call_id"], {"_spent": ("sum", "_cost", False)})
    run = run.withColumn("spent_usd", F.col("_spent").cast("double"))
    budget = F.when(~F.isnan("budget_usd"), F.col("budget_usd"))
    used = F.when(budget.isNotNull(), 100.0 * F.col("spent_usd") / budget)
    tier = F.when(used > TIER_FAST_ABOVE, "fast").when(used > TIER_STANDARD_ABOVE, "standard").otherwise("premium")
    return run.select(
        "call_id", "project_id", "spent_usd",
        F.when(budget.isNotNull(), F.greatest(budget - F.col("spent_usd"), F.lit(0.0))).alias("remaining_usd"),
        used.alias("used_pct"),
        F.coalesce(F.col("spent_usd") >= budget, F.lit(False)).alias("exceeded"),
        tier.alias("tier"),
    )


BUDGET_STATUS_SQL = "WITH " + _COST_SQL + """,
s AS (SELECT c.call_id, c.project_id, CASE WHEN isnan(p.budget_usd) THEN NULL ELSE p.budget_usd END AS budget,
        CAST(sum(CAST((input_tokens * pin + output_tokens * pout) / 1e6 AS DECIMAL(38, 12)))
             OVER (PARTITION BY c.project_id ORDER BY c.called_at, c.call_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS spent_usd
      FROM c JOIN projects p ON c.project_id = p.project_id)
SELECT call_id, project_id, spent_usd,
  CASE WHEN budget IS NOT NULL THEN greatest(budget - spent_usd, 0.0) END AS remaining_usd,
  CASE WHEN budget IS NOT NULL THEN 100.0 * spent_usd / budget END AS used_pct,
  coalesce(spent_usd >= budget, false) AS exceeded,
  CASE WHEN 100.0 * spent_usd / budget > 80 THEN 'fast' WHEN 100.0 * spent_usd / budget > 50 THEN 'standard'
       ELSE 'premium' END AS tier
FROM s
"""


# ---------------------------------------------------------------------------
# Executions and responses
# ---------------------------------------------------------------------------

def classify_executions(executions: DataFrame) -> DataFrame:
    """``error_class`` for every execution not exactly 'success' (NULL for successes)."""
    cls = X.classify_error(X.error_text("error_message", "stderr"))
    return executions.withColumn("error_class", F.when(F.col("status") == "success", F.lit(None)).otherwise(cls))


def error_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error family of each failed execution, by keyword precedence."""
    return classify_executions(load(spark, data_dir, "executions")).select("exec_id", "project_id", "status", "error_class")


def _families_sql() -> str:
    text = "lower(coalesce(error_message, 'none') || ' ' || coalesce(stderr, 'none'))"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({text}, '{w}')" for w in words) + f" THEN '{fam}'"
        for fam, words in X.ERROR_FAMILIES
    )
    return f"CASE {whens} ELSE 'unknown' END"


ERROR_CLASSIFICATION_SQL = (
    f"SELECT exec_id, project_id, status, CASE WHEN status = 'success' THEN NULL ELSE {_families_sql()} END AS error_class"
    " FROM executions"
)


def tool_call_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON tool call of each model response: whether one parsed, its action and key count."""
    calls = load(spark, data_dir, "llm_calls")
    j = X.tool_call_json("response")
    df = calls.select("call_id", "task_type", j.alias("_j"))
    action, n_keys = X.tool_call_fields("_j")
    return df.select("call_id", "task_type", F.col("_j").isNotNull().alias("parsed"), action.alias("action"),
                     n_keys.alias("n_keys"))


def code_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated code of every code call: the first fenced python block, else the whole response."""
    calls = load(spark, data_dir, "llm_calls").where(F.col("task_type") == "code")
    return calls.select("call_id", X.has_fenced_block("response", "python").alias("has_block"),
                        X.extract_code("response").alias("code"))


def strategy_coherence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the five planning themes each strategy response mentions."""
    calls = load(spark, data_dir, "llm_calls").where(F.col("task_type") == "strategy")
    return calls.select("call_id", "project_id", X.strategy_coherence("response").alias("score"))


STRATEGY_COHERENCE_SCORE_SQL = (
    "SELECT call_id, project_id, least("
    + " + ".join(
        "CASE WHEN " + " OR ".join(f"contains(lower(coalesce(response, '')), '{w}')" for w in words) + " THEN CAST(0.2 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END"
        for words in X.STRATEGY_THEMES
    )
    + ", CAST(1.0 AS DOUBLE)) AS score FROM llm_calls WHERE task_type = 'strategy'"
)


def code_executability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-project mean executability of generated code (success 1, fixed error 0.5, else 0)."""
    ex = load(spark, data_dir, "executions")
    return ex.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_executions"),
                                        F.avg(X.executability("status")).alias("executability"))


CODE_EXECUTABILITY_SCORE_SQL = """
SELECT project_id, count(*) AS n_executions,
       avg(CASE WHEN status = 'success' THEN 1.0 WHEN status = 'error_fixed' THEN 0.5 ELSE 0.0 END) AS executability
FROM executions GROUP BY project_id
"""


def strategy_payoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which strategies pay off: runs, how many beat their project's best score so far, what
    their model calls cost and how often their code failed.

    Calls and executions are summed by run first, so a strategy or project with most of the
    rows costs no more than others."""
    runs = H.current_versions(_runs(spark, data_dir)).select("run_id", "strategy")
    better = F.coalesce(F.col("signed") < F.col("_prev_best"), F.lit(False))
    scored = _progress(scored_runs(spark, data_dir)).select("run_id", better.cast("int").alias("improved"))
    calls = call_costs(load(spark, data_dir, "llm_calls"), load(spark, data_dir, "prices"))
    costs = calls.where("run_id IS NOT NULL").groupBy("run_id").agg(F.sum(F.col("cost_usd").cast(MONEY)).alias("cost"))
    failed = ~F.coalesce(F.col("status").isin("success", "error_fixed"), F.lit(False))
    executions = load(spark, data_dir, "executions").where("run_id IS NOT NULL").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("failed")
    )
    whole = runs.join(scored, "run_id", "left").join(costs, "run_id", "left").join(executions, "run_id", "left")
    return whole.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count("improved").alias("n_scored"),
        F.coalesce(F.sum("improved"), F.lit(0)).cast("long").alias("n_improved"),
        F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("cost_usd"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_executions"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("n_failed"),
    )


STRATEGY_PAYOFF_REPORT_SQL = "WITH " + _SCORED_SQL + "," + _COST_SQL + """,
w AS (SELECT run_id, signed < min(signed) OVER (PARTITION BY project_id ORDER BY started_at, run_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS better FROM scored),
k AS (SELECT l.run_id, sum(CAST((c.input_tokens * pin + c.output_tokens * pout) / 1e6 AS DECIMAL(38, 12))) AS cost
      FROM c JOIN llm_calls l ON c.call_id = l.call_id GROUP BY l.run_id),
e AS (SELECT run_id, count(*) AS n,
             count(*) FILTER (WHERE coalesce(status NOT IN ('success', 'error_fixed'), true)) AS failed
      FROM executions GROUP BY run_id)
SELECT strategy, count(*) AS n_runs, count(w.run_id) AS n_scored, count(*) FILTER (WHERE better) AS n_improved,
       coalesce(CAST(sum(cost) AS DOUBLE), 0.0) AS cost_usd,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_executions, CAST(coalesce(sum(failed), 0) AS BIGINT) AS n_failed
FROM cur LEFT JOIN w ON cur.run_id = w.run_id LEFT JOIN k ON cur.run_id = k.run_id LEFT JOIN e ON cur.run_id = e.run_id
GROUP BY strategy
"""


RUN_SUMMARY_SQL = "WITH " + _SCORED_SQL + """,
c AS (SELECT cur.* FROM cur JOIN projects USING (project_id)),
counts AS (SELECT project_id, count(DISTINCT run_id) AS n_runs FROM c GROUP BY 1),
feats AS (SELECT project_id, count(DISTINCT f) AS nf FROM (SELECT project_id, unnest(features) AS f FROM c) GROUP BY 1),
best AS (SELECT project_id, count(*) AS n_scored,
                arg_min(run_id, (signed, started_at, run_id)) AS best_run_id,
                arg_min(cv_score, (signed, started_at, run_id)) AS best_score,
                list(run_id ORDER BY signed, started_at, run_id)[1:5] AS top5
         FROM scored GROUP BY 1),
lat AS (SELECT project_id, list(run_id ORDER BY started_at DESC, run_id DESC)[1:10] AS latest10 FROM c GROUP BY 1)
SELECT counts.project_id, counts.n_runs, coalesce(best.n_scored, 0) AS n_scored, best.best_run_id, best.best_score,
       coalesce(feats.nf, 0) AS distinct_features, coalesce(best.top5, []) AS top5_run_ids, lat.latest10 AS latest10_run_ids
FROM counts LEFT JOIN best USING (project_id) LEFT JOIN feats USING (project_id) LEFT JOIN lat USING (project_id)
"""


CODE_EXTRACTION_SQL = r"""
SELECT call_id,
       coalesce(regexp_matches(response, '(?s)```python(.*?)```'), false) AS has_block,
       CASE WHEN regexp_matches(response, '(?s)```python(.*?)```')
            THEN regexp_replace(regexp_extract(response, '(?s)```python(.*?)```', 1), '^\s+|\s+$', '', 'g')
            ELSE response END AS code
FROM llm_calls WHERE task_type = 'code'
"""


EXPERIMENT_HISTORY_UPSERT_SQL = "WITH " + _CURRENT_SQL + """,
v AS (SELECT run_id, count(DISTINCT logged_at) AS n_versions FROM runs GROUP BY 1)
SELECT cur.run_id, cur.project_id, cur.started_at, cur.logged_at, cur.strategy, cur.model_family, cur.cv_score,
       cur.cv_std, cur.public_score, cur.features, cur.params, cur.success, CAST(v.n_versions AS INTEGER) AS n_versions
FROM cur JOIN v USING (run_id)
"""


# ---------------------------------------------------------------------------
# Repairs
# ---------------------------------------------------------------------------

def error_repairs(executions: DataFrame) -> DataFrame:
    """Episodes of failures, repairs and lost run time for each kind of error.

    An episode is an unbroken series of failures in a run; it counts under the error class of its
    first failure, and as repaired if a later execution of the run works. A failure outside any run
    is an episode of its own.
    """
    works = F.col("status").isin("success", "error_fixed")
    rows = executions.select(
        "exec_id", "run_id", "started_at", "duration_seconds", F.coalesce(works, F.lit(False)).cast("long").alias("works"),
        X.classify_error(X.error_text("error_message", "stderr")).alias("error_class"),
    )
    in_runs = running_aggregates(rows.where(F.col("run_id").isNotNull()), ["run_id"], ["started_at", "exec_id"],
                                 {"worked": ("sum", "works", False)})
    episodes = in_runs.groupBy("run_id", "worked").agg(
        F.min_by("error_class", F.when(F.col("works") == 0, F.struct("started_at", "exec_id"))).alias("error_class"),
        F.sum(1 - F.col("works")).alias("n_failures"),
        F.sum(F.when(F.col("works") == 0, F.col("duration_seconds"))).alias("lost_seconds"),
    )
    last = episodes.groupBy("run_id").agg(F.max("worked").alias("_last"))
    episodes = episodes.where(F.col("n_failures") > 0).join(last, "run_id").select(
        "error_class", (F.col("worked") < F.col("_last")).cast("long").alias("repaired"), "n_failures", "lost_seconds")
    alone = rows.where(F.col("run_id").isNull() & (F.col("works") == 0)).select(
        "error_class", F.lit(0).cast("long").alias("repaired"), F.lit(1).cast("long").alias("n_failures"),
        F.col("duration_seconds").alias("lost_seconds"))
    return episodes.unionByName(alone).groupBy("error_class").agg(
        F.count("*").alias("n_episodes"), F.sum("repaired").alias("n_repaired"), F.sum("n_failures").alias("n_failures"),
        F.sum("lost_seconds").alias("lost_seconds"))


def error_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of error are repaired by running code again, and how much run time the failures cost."""
    return error_repairs(load(spark, data_dir, "executions"))


ERROR_REPAIR_REPORT_SQL = f"""
WITH e AS (
  SELECT *, status IN ('success', 'error_fixed') AS works, {_families_sql()} AS class,
         coalesce(CAST(run_id AS VARCHAR), 'alone ' || exec_id) AS run FROM executions),
g AS (SELECT *, count(*) FILTER (works) OVER (PARTITION BY run ORDER BY started_at, exec_id) AS worked,
             count(*) FILTER (works) OVER (PARTITION BY run) AS all_worked FROM e),
p AS (SELECT run, worked, any_value(all_worked) > worked AS repaired, count(*) AS n, sum(duration_seconds) AS s,
             first(class ORDER BY started_at, exec_id) AS error_class
      FROM g WHERE NOT works GROUP BY run, worked)
SELECT error_class, count(*) AS n_episodes, CAST(count(*) FILTER (repaired) AS BIGINT) AS n_repaired,
       CAST(sum(n) AS BIGINT) AS n_failures, sum(s) AS lost_seconds
FROM p GROUP BY error_class
"""
