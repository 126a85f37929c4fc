"""Task detection: problem type, metric, id and target columns, group column,
column categories and rule-based modelling hypotheses.

Every decision is taken from ``df.schema`` plus a handful of aggregations
(distinct counts and value frequencies in long form), so detection costs a
fixed number of scans whatever the column count. Only the small decision
record reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import FLOATING, is_numeric_type, nan_to_null

# Names that mark a target column, compared without case.
TARGET_NAMES = ("target", "label", "y", "class", "outcome")
# Name fragments that mark a grouping column, compared without case.
GROUP_HINTS = ("country", "region", "location", "group", "category", "cluster")
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def distinct_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Distinct non-null values per column (text compared exactly), in one grouped pass."""
    if not columns:
        return {}
    entries = []
    for c in columns:
        v = F.col(c)
        if isinstance(df.schema[c].dataType, FLOATING):
            v = nan_to_null(v)
        entries.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    lf = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where(F.col("value").isNotNull())
    rows = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("nd")
    ).collect()
    found = {r["column_name"]: int(r["nd"]) for r in rows}
    return {c: found.get(c, 0) for c in columns}


def problem_type(df: DataFrame, target: str) -> tuple[int, str, str]:
    """(n_distinct, problem_type, metric) of a target column.

    Two distinct values: binary / auc. Up to 20 with an integer or text type:
    multiclass / logloss. Otherwise regression, with rmsle when every value
    (NULLs included) is above 0, else rmse.
    """
    dt = df.schema[target].dataType
    v = F.col(target)
    if isinstance(dt, FLOATING):
        v = nan_to_null(v)
    row = df.agg(
        F.count_distinct(v).alias("nd"),
        F.coalesce(F.bool_and(F.coalesce(v.cast("double") > 0, F.lit(False))), F.lit(False)).alias("pos")
        if is_numeric_type(dt) else F.lit(False).alias("pos"),
    ).first()
    nd = int(row["nd"])
    if nd == 2:
        return nd, "binary", "auc"
    if nd <= 20 and isinstance(dt, (*INTEGER_TYPES, T.StringType)):
        return nd, "multiclass", "logloss"
    return nd, "regression", ("rmsle" if row["pos"] else "rmse")


def group_column(df: DataFrame, target: str | None, id_col: str | None,
                 lo: int = 3, hi: int = 100) -> tuple[str | None, str, int | None]:
    """(column, rule, n_groups): the column to group rows by for per-group models.

    First a column whose name holds a group hint with ``lo``..``hi`` distinct
    non-null values (rule ``name``); otherwise the text column in that range
    whose smallest value count over its largest is highest (rule
    ``balance``); ties keep schema order.
    """
    cols = [c for c in df.columns if c not in (target, id_col)]
    nd = distinct_counts(df, cols)
    for c in cols:
        if any(h in c.lower() for h in GROUP_HINTS) and lo <= nd[c] <= hi:
            return c, "name", nd[c]
    cands = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType) and lo <= nd[c] <= hi]
    if not cands:
        return None, "none", None
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cands])
    lf = df.select(F.explode(entries).alias("_e")).select("_e.*").where(F.col("value").isNotNull())
    bal = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")).groupBy("column_name").agg(
        (F.min("_c") / F.max("_c")).alias("ratio")
    ).collect()
    ratio = {r["column_name"]: r["ratio"] for r in bal}
    best = max(cands, key=lambda c: (ratio.get(c, 0.0), -cands.index(c)))
    return best, "balance", nd[best]


def categorize_columns(df: DataFrame, target: str | None, id_col: str | None, max_categories: int = 50) -> list[tuple[str, str, int]]:
    """(column, category, n_distinct): numeric (booleans included), categorical
    (at most ``max_categories`` distinct non-null values) or high_cardinality."""
    cols = [c for c in df.columns if c not in (target, id_col)]
    nd = distinct_counts(df, cols)
    out = []
    for c in cols:
        dt = df.schema[c].dataType
        if is_numeric_type(dt, include_bool=True):
            cat = "numeric"
        elif nd[c] <= max_categories:
            cat = "categorical"
        else:
            cat = "high_cardinality"
        out.append((c, cat, nd[c]))
    return out


def adjusted_skew(df: DataFrame, column: str) -> float | None:
    """Sample-adjusted skewness g1 * sqrt(n(n-1)) / (n-2) of the non-null values."""
    v = nan_to_null(F.col(column).cast("double"))
    row = df.agg(F.skewness(v).alias("g1"), F.count(v).alias("n")).first()
    n, g1 = row["n"], row["g1"]
    if g1 is None or n is None or n < 3:
        return None
    return float(g1) * ((n * (n - 1)) ** 0.5) / (n - 2)


@dataclass(frozen=True)
class TaskConfig:
    """What detection decided about a competition's train/test pair."""

    target_column: str
    id_column: str | None
    problem_type: str
    metric: str
    group_column: str | None
    n_train: int
    n_test: int
    n_features: int
    target_skew: float
    has_missing: bool
    cv_strategy: str

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("target_column", T.StringType()),
            T.StructField("id_column", T.StringType()),
            T.StructField("problem_type", T.StringType()),
            T.StructField("metric", T.StringType()),
            T.StructField("group_column", T.StringType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("n_features", T.IntegerType()),
            T.StructField("target_skew", T.DoubleType()),
            T.StructField("has_missing", T.BooleanType()),
            T.StructField("cv_strategy", T.StringType()),
        ])
        return spark.createDataFrame([tuple(self.__dict__.values())], schema)


def detect_target(train: DataFrame, test: DataFrame) -> str:
    only = [c for c in train.columns if c not in test.columns]
    for c in only:
        if c.lower() in TARGET_NAMES:
            return c
    for c in only:
        if is_numeric_type(train.schema[c].dataType):
            return c
    if only:
        return only[0]
    for c in train.columns:
        if "target" in c.lower():
            return c
    raise ValueError("no target column found: no train-only column and no column named like 'target'")


def detect_id(train: DataFrame, test: DataFrame) -> str | None:
    for c in train.columns:
        if c in test.columns and (c.lower() in ("id", "index") or c.lower().endswith("_id")):
            return c
    return None


def _any_null(df: DataFrame) -> bool:
    conds = []
    for f in df.schema.fields:
        c = F.col(f.name)
        conds.append(c.isNull() | F.isnan(c) if isinstance(f.dataType, FLOATING) else c.isNull())
    if not conds:
        return False
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return df.where(cond).limit(1).count() > 0


def auto_detect(train: DataFrame, test: DataFrame) -> TaskConfig:
    """Detect target, id, problem type, metric, group column, sizes, skew and CV scheme."""
    target = detect_target(train, test)
    id_col = detect_id(train, test)
    nd, ptype, metric = problem_type(train, target)
    gcol, _, _ = group_column(train, target, id_col)
    shared = [c for c in train.columns if c in test.columns and c not in (target, id_col)]
    text_shared = [c for c in shared if isinstance(train.schema[c].dataType, T.StringType)]
    nds = distinct_counts(train, text_shared)
    n_features = len([c for c in shared if not (c in nds and nds[c] > 50)])
    skew = adjusted_skew(train, target) if ptype == "regression" else 0.0
    return TaskConfig(
        target_column=target,
        id_column=id_col,
        problem_type=ptype,
        metric=metric,
        group_column=gcol,
        n_train=train.count(),
        n_test=test.count(),
        n_features=n_features,
        target_skew=float(skew) if skew is not None else 0.0,
        has_missing=_any_null(train) or _any_null(test),
        cv_strategy="group_kfold" if gcol else "kfold",
    )


def rule_hypotheses(df: DataFrame, target: str, group_name: str = "country") -> list[tuple]:
    """Fixed modelling rules over a training table's profile, in rule order.

    Each holding rule gives (hypothesis, column, priority, expected_gain).
    """
    out = []
    text = [c for c in df.columns if c != target and isinstance(df.schema[c].dataType, T.StringType)]
    nd = distinct_counts(df, text)
    high = [c for c in text if nd[c] > 50]
    if high:
        out.append(("target_encoding", high[0], "high", 0.015))
    skew = adjusted_skew(df, target)
    if skew is not None and abs(skew) > 1:
        out.append(("log_target", target, "critical", 0.02))
    if group_name in df.columns:
        out.append(("group_models", group_name, "critical", 0.03))
    return out


