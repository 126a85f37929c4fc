"""Jobs on the sequence panel: per-sequence lag and rolling features, row filters,
distribution statistics, binning, calendar parts, interactions and metrics.

Stand-in predictions (for the metric jobs) are simple linear combinations of
the panel's own feature columns, so every metric job scores real rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import metrics as M
from tabforge.functions.columns import clean_numeric
from tabforge.functions.features import datetime_parts as add_date_parts
from tabforge.functions.features import interaction_features as add_interactions
from tabforge.operators import profile
from tabforge.operators.binning import approx_quantile_bin, quantile_bin
from tabforge.operators.windows import lag_rolling
from tabforge.session import work_dir
from tabforge.sources.tables import SEQ_FEATURES, load

SEQ_KEYS = ["seq_ix", "step_in_seq", "ingested_at"]
SEQ_ORDER = ["step_in_seq", "ingested_at"]
TARGETS = ["t0", "t1"]
STAT_COLUMNS = SEQ_FEATURES + TARGETS
# Lag and rolling settings of the panel's feature table.
FEATURE_LAGS = [1, 5, 10]
FEATURE_WINDOWS = [5, 10]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "seq_steps")


def _not_missing(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def sequence_features(df: DataFrame, block_rows: int | None = None) -> DataFrame:
    """The panel plus p0 lags 1, 5, 10 and trailing mean and sample std over 5 and 10 rows,
    per sequence in step order (NaN read as NULL)."""
    kw = {"block_rows": block_rows} if block_rows else {}
    clean = clean_numeric(df)
    rolled = lag_rolling(clean, "p0", SEQ_ORDER, ["seq_ix"], lags=FEATURE_LAGS, windows=FEATURE_WINDOWS,
                         stats=["mean", "std"], min_periods=1, **kw)
    order = [*df.columns, *[f"p0_lag_{k}" for k in FEATURE_LAGS]]
    for w in FEATURE_WINDOWS:
        order += [f"p0_roll_mean_{w}", f"p0_roll_std_{w}"]
    return rolled.select(*order)


def feature_columns() -> list[str]:
    cols = SEQ_FEATURES + [f"p0_lag_{k}" for k in FEATURE_LAGS]
    for w in FEATURE_WINDOWS:
        cols += [f"p0_roll_mean_{w}", f"p0_roll_std_{w}"]
    return cols


def sequence_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-sequence lag and rolling features of p0 for every delivered step, written as Parquet to
    ``out_path`` (a new folder below the shared checkpoint folder by default)."""
    out_path = out_path or f"{work_dir(spark, 'sequence_feature_table')}/features"
    sequence_features(_panel(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _lag_sql(k):
    return f"lag(p0, {k}) OVER (PARTITION BY seq_ix ORDER BY step_in_seq, ingested_at) AS p0_lag_{k}"


def _roll_sql(w):
    frame = f"OVER (PARTITION BY seq_ix ORDER BY step_in_seq, ingested_at ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    return f"avg(p0) {frame} AS p0_roll_mean_{w}, stddev_samp(p0) {frame} AS p0_roll_std_{w}"


_CLEAN_PANEL_SQL = (
    "SELECT seq_ix, step_in_seq, ts, ingested_at, need_prediction, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in STAT_COLUMNS)
    + " FROM seq_steps"
)

SEQUENCE_FEATURE_TABLE_SQL = (
    f"WITH s AS ({_CLEAN_PANEL_SQL}) SELECT *, "
    + ", ".join(_lag_sql(k) for k in FEATURE_LAGS) + ", "
    + ", ".join(_roll_sql(w) for w in FEATURE_WINDOWS)
    + " FROM s"
)


def drop_incomplete_rows(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Rows with every feature p0..p11 and the target t0 present (not NULL, not NaN);
    fails when fewer than ``min_rows`` remain."""
    df = _panel(spark, data_dir)
    cond = None
    for c in SEQ_FEATURES + ["t0"]:
        cond = _not_missing(c) if cond is None else cond & _not_missing(c)
    kept = df.where(cond)
    n = kept.limit(min_rows).count()
    if n < min_rows:
        raise ValueError(f"only {n} complete rows remain; at least {min_rows} are needed to train")
    return kept


DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM seq_steps WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in SEQ_FEATURES + ["t0"]
)


def scorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps that ask for a prediction and have every feature present."""
    df = _panel(spark, data_dir)
    cond = F.coalesce(F.col("need_prediction"), F.lit(False))
    for c in SEQ_FEATURES:
        cond = cond & _not_missing(c)
    return df.where(cond)


SCORABLE_ROWS_SQL = "SELECT * FROM seq_steps WHERE coalesce(need_prediction, false) AND " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in SEQ_FEATURES
)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, median and a skew label with a suggested transform for each panel column."""
    return profile.distribution_shape(_panel(spark, data_dir), STAT_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per panel column."""
    return profile.iqr_outliers(_panel(spark, data_dir), STAT_COLUMNS)


def target_correlation_ranking(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Numeric panel columns ranked by absolute Pearson r with t0."""
    df = _panel(spark, data_dir)
    cols = ["seq_ix", "step_in_seq", *SEQ_FEATURES, "t1"]
    return profile.correlation_ranking(df, "t0", top_n, cols)


def temporal_target_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean t0 by hour, day of week and month of the step time."""
    return profile.temporal_patterns(_panel(spark, data_dir), "ts", "t0")


TEMPORAL_TARGET_PATTERNS_SQL = """
WITH s AS (SELECT ts, t0 FROM seq_steps WHERE t0 IS NOT NULL AND NOT isnan(t0))
SELECT 'hour' AS level, CAST(hour(ts) AS INTEGER) AS period, avg(t0) AS mean_target, count(*) AS n FROM s GROUP BY 2
UNION ALL
SELECT 'day_of_week', CAST(isodow(ts) AS INTEGER), avg(t0), count(*) FROM s GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(ts) AS INTEGER), avg(t0), count(*) FROM s GROUP BY 2
"""


def quantile_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten exact quantile bins of p0."""
    return quantile_bin(_panel(spark, data_dir), "p0", 10).select(*SEQ_KEYS, "p0", "p0_binned")


QUANTILE_BINNING_SQL = """
WITH v AS (SELECT p0 FROM seq_steps WHERE p0 IS NOT NULL AND NOT isnan(p0)),
o AS (SELECT p0, row_number() OVER (ORDER BY p0) - 1 AS rk, count(*) OVER () AS n FROM v),
e AS (SELECT p0 AS edge FROM o, range(1, 10) r(i) WHERE rk = CAST(floor((n - 1) * i / 10.0 + 0.5) AS BIGINT))
SELECT seq_ix, step_in_seq, ingested_at, p0,
  CASE WHEN p0 IS NULL OR isnan(p0) THEN NULL ELSE 'bin_' || (SELECT count(*) FROM e WHERE e.edge < s.p0) END AS p0_binned
FROM seq_steps s
"""


def approx_quantile_binning(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Ten quantile bins of p0 with sketch-based edges (bounded rank error, one pass)."""
    return approx_quantile_bin(_panel(spark, data_dir), "p0", 10, rank_error).select(*SEQ_KEYS, "p0", "p0_binned")


def rolling_stats(spark: SparkSession, data_dir: str, windows=(3, 20), min_periods: int = 2) -> DataFrame:
    """Trailing mean, std, min, max and sum of p1 over 3 and 20 rows per sequence,
    NULL below ``min_periods`` values."""
    df = lag_rolling(_panel(spark, data_dir), "p1", SEQ_ORDER, ["seq_ix"], windows=list(windows),
                     stats=["mean", "std", "min", "max", "sum"], min_periods=min_periods)
    cols = [f"p1_roll_{s}_{w}" for s in ("mean", "std", "min", "max", "sum") for w in windows]
    return df.select(*SEQ_KEYS, "p1", *cols)


def _rolling_stats_sql(windows=(3, 20), m=2):
    parts = []
    for s, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"), ("sum", "sum")):
        for w in windows:
            frame = (f"OVER (PARTITION BY seq_ix ORDER BY step_in_seq, ingested_at "
                     f"ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)")
            parts.append(f"CASE WHEN count(p1) {frame} >= {m} THEN {fn}(p1) {frame} END AS p1_roll_{s}_{w}")
    return ("WITH s AS (SELECT seq_ix, step_in_seq, ingested_at, CASE WHEN isnan(p1) THEN NULL ELSE p1 END AS p1 "
            "FROM seq_steps) SELECT seq_ix, step_in_seq, ingested_at, p1, " + ", ".join(parts) + " FROM s")


ROLLING_STATS_SQL = _rolling_stats_sql()


def ungrouped_lag_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """p0 lag 1 and trailing mean over 10 rows across the whole panel in global time order."""
    df = _panel(spark, data_dir).select("seq_ix", "step_in_seq", "ts", "ingested_at", "p0")
    out = lag_rolling(df, "p0", ["ts", "seq_ix", "step_in_seq", "ingested_at"], [], lags=[1], windows=[10],
                      stats=["mean"], min_periods=1)
    return out.select("seq_ix", "step_in_seq", "ts", "ingested_at", "p0", "p0_lag_1", "p0_roll_mean_10")


UNGROUPED_LAG_ROLLING_SQL = """
WITH s AS (SELECT seq_ix, step_in_seq, ts, ingested_at, CASE WHEN isnan(p0) THEN NULL ELSE p0 END AS p0 FROM seq_steps)
SELECT *, lag(p0, 1) OVER w AS p0_lag_1,
       avg(p0) OVER (ORDER BY ts, seq_ix, step_in_seq, ingested_at ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
         AS p0_roll_mean_10
FROM s WINDOW w AS (ORDER BY ts, seq_ix, step_in_seq, ingested_at)
"""


def datetime_parts(spark: SparkSession, data_dir: str, weekend_from: int = 6) -> DataFrame:
    """Calendar parts of the step time."""
    parts = ("year", "month", "day", "hour", "day_of_week", "day_of_year", "week", "minute", "is_weekend")
    df = add_date_parts(_panel(spark, data_dir).select(*SEQ_KEYS, "ts"), "ts", parts, weekend_from)
    return df


DATETIME_PARTS_SQL = """
SELECT seq_ix, step_in_seq, ingested_at, ts,
  CAST(year(ts) AS INTEGER) AS ts_year, CAST(month(ts) AS INTEGER) AS ts_month, CAST(day(ts) AS INTEGER) AS ts_day,
  CAST(hour(ts) AS INTEGER) AS ts_hour, CAST(isodow(ts) AS INTEGER) AS ts_day_of_week,
  CAST(dayofyear(ts) AS INTEGER) AS ts_day_of_year, CAST(weekofyear(ts) AS INTEGER) AS ts_week,
  CAST(minute(ts) AS INTEGER) AS ts_minute, CAST(isodow(ts) >= 6 AS INTEGER) AS ts_is_weekend
FROM seq_steps
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise products, ratios, sums and differences of p0, p1 and p2."""
    df = add_interactions(_panel(spark, data_dir).select(*SEQ_KEYS, "p0", "p1", "p2"), ["p0", "p1", "p2"])
    return df.drop("p0", "p1", "p2")


def _interaction_sql():
    parts = []
    for a, b in (("p0", "p1"), ("p0", "p2"), ("p1", "p2")):
        parts += [f"{a} * {b} AS {a}_x_{b}", f"CASE WHEN {b} + 1e-8 <> 0 THEN {a} / ({b} + 1e-8) END AS {a}_div_{b}",
                  f"{a} + {b} AS {a}_plus_{b}", f"{a} - {b} AS {a}_minus_{b}"]
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("p0", "p1", "p2"))
    return (f"WITH s AS (SELECT seq_ix, step_in_seq, ingested_at, {clean} FROM seq_steps) "
            f"SELECT seq_ix, step_in_seq, ingested_at, {', '.join(parts)} FROM s")


INTERACTION_FEATURES_SQL = _interaction_sql()


# ---------------------------------------------------------------------------
# Metrics with stand-in predictions built from the panel's columns
# ---------------------------------------------------------------------------

def _pred0():
    return 0.5 * F.col("p0") + 0.3 * F.col("p1")


def _pred1():
    return 0.3 * F.col("p4") + 0.4 * F.col("p2") * F.col("p3")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r, RMSLE, RMSE, MAE and R-squared of a stand-in t0 prediction, per sequence."""
    df = _panel(spark, data_dir).withColumn("pred0", _pred0())
    return df.groupBy("seq_ix").agg(
        M.n_pairs("t0", "pred0").alias("n"),
        M.pearson("t0", "pred0").alias("pearson"),
        M.rmsle("t0", "pred0").alias("rmsle"),
        M.rmse("t0", "pred0").alias("rmse"),
        M.mae("t0", "pred0").alias("mae"),
        M.r2("t0", "pred0").alias("r2"),
    )


REGRESSION_METRICS_SQL = """
WITH s AS (SELECT seq_ix, CASE WHEN ok THEN t0 END AS y, CASE WHEN ok THEN p END AS p FROM (
  SELECT seq_ix, t0, 0.5 * p0 + 0.3 * p1 AS p,
         t0 IS NOT NULL AND NOT isnan(t0) AND (0.5 * p0 + 0.3 * p1) IS NOT NULL AND NOT isnan(0.5 * p0 + 0.3 * p1) AS ok
  FROM seq_steps)),
a AS (SELECT seq_ix, count(y) AS n, var_samp(y) AS vy, var_samp(p) AS vp, covar_samp(y, p) AS cov,
        stddev_samp(y) AS sy, stddev_samp(p) AS sp, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
        avg(CASE WHEN y IS NOT NULL THEN power(ln(1 + greatest(p, 0)) - ln(1 + greatest(y, 0)), 2) END) AS msle,
        sum((y - p) * (y - p)) AS ssr, var_pop(y) * count(y) AS sst
      FROM s GROUP BY seq_ix)
SELECT seq_ix, n,
  CASE WHEN n >= 2 AND vy > 0 AND vp > 0 THEN cov / (sy * sp) END AS pearson,
  coalesce(sqrt(msle), 0.0) AS rmsle, coalesce(sqrt(mse), 0.0) AS rmse, coalesce(mae, 0.0) AS mae,
  CASE WHEN n = 0 THEN 0.0 WHEN sst > 0 THEN 1 - ssr / sst WHEN ssr = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM a
"""


def multi_target_pearson(spark: SparkSession, data_dir: str, weights=(0.5, 0.5)) -> DataFrame:
    """Per-day Pearson r of stand-in predictions for t0 and t1 and their per-target weighted mean."""
    df = _panel(spark, data_dir).withColumns({"pred0": _pred0(), "pred1": _pred1(), "day": F.to_date("ts")})
    return df.groupBy("day").agg(
        M.pearson("t0", "pred0").alias("r_t0"),
        M.pearson("t1", "pred1").alias("r_t1"),
        M.weighted_pearson([("t0", "pred0"), ("t1", "pred1")], list(weights)).alias("weighted_pearson"),
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by stand-in true class (t0 > 0) and predicted class (p0 > 0)."""
    df = _panel(spark, data_dir).where(_not_missing("t0") & _not_missing("p0"))
    def lab(c: str):
        return F.when(F.col(c) > 0, "pos").otherwise("neg")

    return df.groupBy(lab("t0").alias("true_label"), lab("p0").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count")
    )


CONFUSION_COUNTS_SQL = """
SELECT CASE WHEN t0 > 0 THEN 'pos' ELSE 'neg' END AS true_label,
       CASE WHEN p0 > 0 THEN 'pos' ELSE 'neg' END AS predicted_label, count(*) AS count
FROM seq_steps WHERE t0 IS NOT NULL AND NOT isnan(t0) AND p0 IS NOT NULL AND NOT isnan(p0) GROUP BY 1, 2
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, log loss, accuracy and F1 of a stand-in binary score on the panel."""
    from tabforge.ml.evaluate import binary_metrics

    df = _panel(spark, data_dir).where(_not_missing("t0") & _not_missing("p0") & _not_missing("p1"))
    df = df.select(
        (F.col("t0") > 0).cast("int").alias("y"),
        (1.0 / (1.0 + F.exp(-(0.5 * F.col("p0") + 0.3 * F.col("p1"))))).alias("score"),
    )
    return binary_metrics(df, "y", "score")


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and moments with approximate distinct counts for every panel column."""
    return profile.approx_dataset_profile(_panel(spark, data_dir))



# ---------------------------------------------------------------------------
# The same results stated in SQL: distribution statistics and metrics
# ---------------------------------------------------------------------------

_STAT_IN = ", ".join(STAT_COLUMNS)
_CLEAN_STATS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in STAT_COLUMNS) + " FROM seq_steps"

DISTRIBUTION_SHAPE_SQL = f"""
WITH u AS (FROM ({_CLEAN_STATS_SQL}) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_STAT_IN}))),
a AS (SELECT column_name, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std, min(v) AS min, max(v) AS max
      FROM u GROUP BY 1)
SELECT *,
  CASE WHEN mean IS NULL OR median IS NULL OR mean = 0 OR median = 0 THEN NULL
       WHEN mean / median > 1.5 THEN 'right' WHEN mean / median < 0.67 THEN 'left' ELSE 'symmetric' END AS skew_label,
  CASE WHEN mean IS NULL OR median IS NULL OR mean = 0 OR median = 0 THEN NULL
       WHEN mean / median > 1.5 THEN 'log1p' WHEN mean / median < 0.67 THEN 'square' END AS suggestion
FROM a
"""

IQR_OUTLIERS_SQL = f"""
WITH u AS (FROM ({_CLEAN_STATS_SQL}) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_STAT_IN}))),
o AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS rk,
             count(*) OVER (PARTITION BY column_name) AS n FROM u WHERE v IS NOT NULL),
q AS (SELECT column_name, max(CASE WHEN rk = floor((n - 1) * 0.25 + 0.5) THEN v END) AS q1,
             max(CASE WHEN rk = floor((n - 1) * 0.75 + 0.5) THEN v END) AS q3 FROM o GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
c AS (SELECT f.column_name, count(*) FILTER (WHERE u.v < f.lower OR u.v > f.upper) AS outlier_count
      FROM f JOIN u USING (column_name) GROUP BY 1)
SELECT f.column_name, q1, q3, lower, upper, outlier_count,
       round(100.0 * outlier_count / (SELECT count(*) FROM seq_steps), 2) AS outlier_percentage
FROM f JOIN c USING (column_name)
"""

_CORR_COLS = ["seq_ix", "step_in_seq", *SEQ_FEATURES, "t1"]

TARGET_CORRELATION_RANKING_SQL = f"""
WITH s AS (SELECT CASE WHEN isnan(t0) THEN NULL ELSE t0 END AS y, """ + ", ".join(
    f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in _CORR_COLS) + f"""
  FROM seq_steps),
u AS (FROM s UNPIVOT (x FOR column_name IN ({", ".join(_CORR_COLS)}))),
r AS (SELECT column_name, round(covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)), 4) AS r
      FROM u WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1 HAVING var_samp(x) > 0 AND var_samp(y) > 0)
SELECT column_name, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, column_name) AS INTEGER) AS rank
FROM r QUALIFY rank <= 20
"""

MULTI_TARGET_PEARSON_SQL = """
WITH s AS (SELECT CAST(ts AS DATE) AS day, t0, 0.5 * p0 + 0.3 * p1 AS q0, t1, 0.3 * p4 + 0.4 * p2 * p3 AS q1 FROM seq_steps),
m AS (SELECT day,
        CASE WHEN ok0 THEN t0 END AS y0, CASE WHEN ok0 THEN q0 END AS p0_, CASE WHEN ok1 THEN t1 END AS y1,
        CASE WHEN ok1 THEN q1 END AS p1_
      FROM (SELECT *, t0 IS NOT NULL AND NOT isnan(t0) AND q0 IS NOT NULL AND NOT isnan(q0) AS ok0,
                      t1 IS NOT NULL AND NOT isnan(t1) AND q1 IS NOT NULL AND NOT isnan(q1) AS ok1 FROM s)),
a AS (SELECT day,
        CASE WHEN count(y0) >= 2 AND var_samp(y0) > 0 AND var_samp(p0_) > 0
             THEN covar_samp(y0, p0_) / (stddev_samp(y0) * stddev_samp(p0_)) END AS r_t0,
        CASE WHEN count(y1) >= 2 AND var_samp(y1) > 0 AND var_samp(p1_) > 0
             THEN covar_samp(y1, p1_) / (stddev_samp(y1) * stddev_samp(p1_)) END AS r_t1
      FROM m GROUP BY day)
SELECT day, r_t0, r_t1,
  CASE WHEN r_t0 IS NULL AND r_t1 IS NULL THEN NULL
       ELSE (coalesce(0.5 * r_t0, 0) + coalesce(0.5 * r_t1, 0))
            / ((CASE WHEN r_t0 IS NOT NULL THEN 0.5 ELSE 0 END) + (CASE WHEN r_t1 IS NOT NULL THEN 0.5 ELSE 0 END)) END
    AS weighted_pearson
FROM a
"""

CLASSIFICATION_METRICS_SQL = """
WITH s AS (SELECT CAST(t0 > 0 AS INTEGER) AS y, 1.0 / (1.0 + exp(-(0.5 * p0 + 0.3 * p1))) AS q FROM seq_steps
           WHERE t0 IS NOT NULL AND NOT isnan(t0) AND p0 IS NOT NULL AND NOT isnan(p0) AND p1 IS NOT NULL AND NOT isnan(p1)),
g AS (SELECT q, sum(y) AS pos, count(*) - sum(y) AS neg FROM s GROUP BY q),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY q ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
a AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (below + 0.5 * neg)) AS num FROM c),
k AS (SELECT count(*) AS n_rows,
        avg(-(y * ln(least(greatest(q, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(q, 1e-15), 1 - 1e-15))))
          AS logloss,
        avg(CASE WHEN (q >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
        sum(CASE WHEN y = 1 AND q >= 0.5 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN y = 0 AND q >= 0.5 THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN y = 1 AND q < 0.5 THEN 1 ELSE 0 END) AS fn
      FROM s)
SELECT k.n_rows AS n, CASE WHEN a.p > 0 AND a.n > 0 THEN a.num / (a.p * a.n) END AS auc, k.logloss, k.accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM k, a
"""
