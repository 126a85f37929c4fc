"""Jobs on the construction-cost train/test pair (no model fitting).

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame. Where a job's result can be stated in SQL, a ``*_SQL`` constant
next to it holds that statement (DuckDB dialect, tables as views under their
names); the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import clean_numeric, expm1_clipped, floor_at, log1p_safe, nan_to_null
from tabforge.functions.metrics import mae, rmse, rmsle, n_pairs
from tabforge.operators import detect, encode, profile
from tabforge.operators.binning import uniform_bin
from tabforge.operators.folds import group_kfold, kfold, seeded_sample
from tabforge.operators.quantiles import exact_quantiles
from tabforge.operators.shift import column_shift
from tabforge.operators.tidy import mark_conflicts, one_spelling
from tabforge.plans import cost_recipes as R
from tabforge.session import work_dir
from tabforge.sources.files import attach_image_paths
from tabforge.sources.tables import (
    COST_ID, COST_TARGET, COST_TEST_SCHEMA, COST_TRAIN_SCHEMA, load, load_train_test, stored_path, union_splits,
)

# DuckDB form of the seeded fold hash used by the SQL below.
SQL_HASH = "('0x' || substr(md5('42:' || CAST({k} AS VARCHAR)), 1, 8))::BIGINT"


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "cost_train"), load(spark, data_dir, "cost_test")


def _both(spark: SparkSession, data_dir: str) -> DataFrame:
    tr, te = _pair(spark, data_dir)
    return tr.withColumn("split", F.lit("train")).unionByName(
        te.withColumn("split", F.lit("test")), allowMissingColumns=True
    )


# ---------------------------------------------------------------------------
# Loading, listing, sampling
# ---------------------------------------------------------------------------

def train_test_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables, Parquet or CSV with a header, read with explicit schemas, checked, and stacked with a ``split`` column."""
    train, test = load_train_test(
        spark, stored_path(spark, data_dir, "cost_train"), stored_path(spark, data_dir, "cost_test"), COST_TARGET,
        COST_TRAIN_SCHEMA, COST_TEST_SCHEMA,
    )
    return union_splits(train, test, COST_TARGET)


TRAIN_TEST_LOAD_SQL = """
SELECT 'train' AS split, * FROM cost_train
UNION ALL
SELECT 'test' AS split, *, CAST(NULL AS DOUBLE) AS construction_cost_per_m2_usd FROM cost_test
"""


def image_path_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train and test row with the path and size of its ``images/<split>/<id>.tif`` file."""
    rows = _both(spark, data_dir).select("split", COST_ID)
    listing = load(spark, data_dir, "image_files")
    return attach_image_paths(rows, listing, COST_ID).select("split", COST_ID, "image_path", "image_bytes")


IMAGE_PATH_JOIN_SQL = """
WITH r AS (SELECT 'train' AS split, data_id FROM cost_train UNION ALL SELECT 'test', data_id FROM cost_test)
SELECT r.split, r.data_id, f.path AS image_path, f.length AS image_bytes
FROM r LEFT JOIN image_files f ON f.path = 'images/' || r.split || '/' || r.data_id || '.tif'
"""


def seeded_row_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` training rows (debug mode: 1,000; test mode: 10,000), chosen by seeded id hash."""
    train = load(spark, data_dir, "cost_train")
    return seeded_sample(train, n, COST_ID, seed, [F.col(COST_TARGET).asc_nulls_first()])


SEEDED_ROW_SAMPLE_SQL = f"""
SELECT * FROM cost_train
ORDER BY {SQL_HASH.format(k='data_id')}, data_id, construction_cost_per_m2_usd ASC NULLS FIRST
LIMIT 1000
"""


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def feature_matrix_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns present in both tables (train schema order, minus target and id) as one
    array per row, NULL and NaN as 0; the label for train rows."""
    train, test = _pair(spark, data_dir)
    tnames = set(test.columns)
    feats = [c for c in R.numeric_feature_names(train) if c in tnames]
    arr = F.array(*[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) for c in feats])
    tr = train.select(F.lit("train").alias("split"), COST_ID, arr.alias("features"), F.col(COST_TARGET).alias("label"))
    te = test.select(F.lit("test").alias("split"), COST_ID, arr.alias("features"), F.lit(None).cast("double").alias("label"))
    return tr.unionByName(te)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL/NaN numeric values in both tables with interpolated medians fitted on train."""
    train, test = _pair(spark, data_dir)
    cols = R.NUMERIC + [COST_TARGET]
    lf = profile.numeric_long(train, cols)
    med = exact_quantiles(lf, ["column_name"], "v", {"median": ("linear", 0.5)}).collect()
    medians = {r["column_name"]: r["median"] for r in med}

    def fill(df: DataFrame, names: list[str]) -> DataFrame:
        return df.withColumns({
            c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(medians.get(c)).cast("double")) for c in names
        })

    tr = fill(train, cols).select(F.lit("train").alias("split"), COST_ID, *cols)
    te = fill(test.withColumn(COST_TARGET, F.lit(None).cast("double")), R.NUMERIC).select(
        F.lit("test").alias("split"), COST_ID, *R.NUMERIC, COST_TARGET
    )
    return tr.unionByName(te)


MEDIAN_IMPUTE_SQL = """
WITH m AS (
  SELECT median(year) AS my, median(deflated_gdp_usd) AS gdp, median(us_cpi) AS cpi,
         median(straight_distance_to_capital_km) AS dist,
         median(CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END) AS y
  FROM cost_train
)
SELECT 'train' AS split, data_id, coalesce(CAST(year AS DOUBLE), m.my) AS year,
       coalesce(CASE WHEN isnan(deflated_gdp_usd) THEN NULL ELSE deflated_gdp_usd END, m.gdp) AS deflated_gdp_usd,
       coalesce(CASE WHEN isnan(us_cpi) THEN NULL ELSE us_cpi END, m.cpi) AS us_cpi,
       coalesce(CASE WHEN isnan(straight_distance_to_capital_km) THEN NULL ELSE straight_distance_to_capital_km END, m.dist)
         AS straight_distance_to_capital_km,
       coalesce(CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END, m.y)
         AS construction_cost_per_m2_usd
FROM cost_train, m
UNION ALL
SELECT 'test', data_id, coalesce(CAST(year AS DOUBLE), m.my),
       coalesce(CASE WHEN isnan(deflated_gdp_usd) THEN NULL ELSE deflated_gdp_usd END, m.gdp),
       coalesce(CASE WHEN isnan(us_cpi) THEN NULL ELSE us_cpi END, m.cpi),
       coalesce(CASE WHEN isnan(straight_distance_to_capital_km) THEN NULL ELSE straight_distance_to_capital_km END, m.dist),
       CAST(NULL AS DOUBLE)
FROM cost_test, m
"""


# ---------------------------------------------------------------------------
# Profiles and detection
# ---------------------------------------------------------------------------

def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the training table with counts, shares and moments."""
    return profile.dataset_profile(load(spark, data_dir, "cost_train"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of every text or low-cardinality training column."""
    return profile.top_categories(load(spark, data_dir, "cost_train"))


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five non-null values of each training column in data_id order."""
    return profile.sample_values(load(spark, data_dir, "cost_train"), COST_ID, 5)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, max and median of the cost target."""
    return profile.target_distribution(load(spark, data_dir, "cost_train"), COST_TARGET)


TARGET_DISTRIBUTION_SQL = """
WITH t AS (SELECT CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END AS y
           FROM cost_train)
SELECT count(y) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min, max(y) AS max, median(y) AS median FROM t
"""


def column_categorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns (minus target and id) as numeric, categorical or high-cardinality."""
    train = load(spark, data_dir, "cost_train")
    rows = detect.categorize_columns(train, COST_TARGET, COST_ID)
    schema = "column_name string, category string, n_distinct bigint"
    return spark.createDataFrame(rows, schema)


def group_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column that best splits training rows into groups."""
    train = load(spark, data_dir, "cost_train")
    col_, rule, n = detect.group_column(train, COST_TARGET, COST_ID)
    return spark.createDataFrame([(col_, rule, n)], "group_column string, rule string, n_groups bigint")


def problem_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem type and default metric of the cost target and the panel's targets."""
    cost = load(spark, data_dir, "cost_train")
    seq = load(spark, data_dir, "seq_steps")
    rows = []
    for table, df, target in (("cost_train", cost, COST_TARGET), ("seq_steps", seq, "t0"),
                              ("seq_steps", seq, "need_prediction")):
        nd, ptype, metric = detect.problem_type(df, target)
        rows.append((table, target, nd, ptype, metric))
    return spark.createDataFrame(rows, "table_name string, target string, n_distinct bigint, problem_type string, metric string")


def task_auto_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target, id, problem type, metric, group column, sizes, skew and CV scheme of the cost task."""
    train, test = _pair(spark, data_dir)
    return detect.auto_detect(train, test).to_frame(spark)


def rule_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked modelling hypotheses from the training table's profile."""
    train = load(spark, data_dir, "cost_train")
    rows = [(i + 1, *r) for i, r in enumerate(detect.rule_hypotheses(train, COST_TARGET))]
    return spark.createDataFrame(rows, "rank int, hypothesis string, column_name string, priority string, expected_gain double")


# ---------------------------------------------------------------------------
# Encoders
# ---------------------------------------------------------------------------

def oof_target_encoding(spark: SparkSession, data_dir: str, smoothing: float = 10.0) -> DataFrame:
    """Out-of-fold smoothed target means of the place column; full-train means for test rows."""
    train, test = _pair(spark, data_dir)
    train = kfold(train, COST_ID, 5, 42)
    enc_train, table, g = encode.target_encode_oof(train, "geolocation_name", COST_TARGET, "fold", smoothing)
    enc_test = encode.target_encode_apply(test, "geolocation_name", table, g)
    cols = ["split", COST_ID, "fold", "geolocation_name", "geolocation_name_target_enc"]
    return enc_train.withColumn("split", F.lit("train")).select(*cols).unionByName(
        enc_test.withColumn("split", F.lit("test")).withColumn("fold", F.lit(None).cast("int")).select(*cols)
    )


OOF_TARGET_ENCODING_SQL = f"""
WITH tr AS (
  SELECT *, CAST({SQL_HASH.format(k='data_id')} % 5 AS INTEGER) AS fold,
         CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END AS y
  FROM cost_train),
g AS (SELECT avg(y) AS g FROM tr),
cf AS (SELECT geolocation_name AS cat, fold, sum(y) AS s, count(y) AS n FROM tr GROUP BY 1, 2),
c AS (SELECT cat, sum(s) AS s, sum(n) AS n FROM cf GROUP BY 1)
SELECT 'train' AS split, tr.data_id, tr.fold, tr.geolocation_name,
       CASE WHEN c.n - cf.n > 0
            THEN (coalesce(c.s, 0) - coalesce(cf.s, 0) + 10 * g.g) / (c.n - cf.n + 10) ELSE g.g END
         AS geolocation_name_target_enc
FROM tr JOIN cf ON tr.geolocation_name IS NOT DISTINCT FROM cf.cat AND tr.fold = cf.fold
JOIN c ON tr.geolocation_name IS NOT DISTINCT FROM c.cat, g
UNION ALL
SELECT 'test', t.data_id, NULL, t.geolocation_name,
       CASE WHEN c.n > 0 THEN (coalesce(c.s, 0) + 10 * g.g) / (c.n + 10) ELSE g.g END
FROM cost_test t LEFT JOIN c ON t.geolocation_name IS NOT DISTINCT FROM c.cat, g
"""


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training rows holding each place value, for train and test rows."""
    train, test = _pair(spark, data_dir)
    tr, te = encode.frequency_encode(train, [train, test], "geolocation_name")
    cols = ["split", COST_ID, "geolocation_name", "geolocation_name_freq_enc"]
    return tr.withColumn("split", F.lit("train")).select(*cols).unionByName(
        te.withColumn("split", F.lit("test")).select(*cols)
    )


FREQUENCY_ENCODING_SQL = """
WITH n AS (SELECT count(*) AS n FROM cost_train),
c AS (SELECT geolocation_name AS v, count(*) AS c FROM cost_train WHERE geolocation_name IS NOT NULL GROUP BY 1),
r AS (SELECT 'train' AS split, data_id, geolocation_name FROM cost_train
      UNION ALL SELECT 'test', data_id, geolocation_name FROM cost_test)
SELECT r.split, r.data_id, r.geolocation_name,
       CASE WHEN r.geolocation_name IS NULL THEN NULL ELSE coalesce(c.c, 0) / n.n END AS geolocation_name_freq_enc
FROM r LEFT JOIN c ON r.geolocation_name = c.v, n
"""

_STAT_COLS = [f"country_target_{s}" for s in encode.GROUP_STATS]


def group_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country target statistics fitted on train, attached to train and test rows."""
    train, test = _pair(spark, data_dir)
    tr, te = encode.group_target_stats(train, [train, test], "country", COST_TARGET)
    cols = ["split", COST_ID, "country", *_STAT_COLS]
    return tr.withColumn("split", F.lit("train")).select(*cols).unionByName(
        te.withColumn("split", F.lit("test")).select(*cols)
    )


def oof_group_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country statistics for train rows from the other folds only; test rows use all of train."""
    train, test = _pair(spark, data_dir)
    train = kfold(train, COST_ID, 5, 42)
    tr, (te,) = encode.group_target_stats_oof(train, [test], "country", COST_TARGET, "fold", 5)
    cols = ["split", COST_ID, "country", *_STAT_COLS]
    return tr.withColumn("split", F.lit("train")).select(*cols).unionByName(
        te.withColumn("split", F.lit("test")).select(*cols)
    )


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of country, place and climate zone fitted on train, for both tables."""
    train, test = _pair(spark, data_dir)
    cols = ["country", "geolocation_name", "koppen_climate_zone"]
    tr, te = encode.label_encode(train, [train, test], cols)
    out = ["split", COST_ID, *[c + "_enc" for c in cols]]
    return tr.withColumn("split", F.lit("train")).select(*out).unionByName(te.withColumn("split", F.lit("test")).select(*out))


LABEL_ENCODING_SQL = """
WITH r AS (SELECT 'train' AS split, data_id, country, geolocation_name, koppen_climate_zone FROM cost_train
           UNION ALL SELECT 'test', data_id, country, geolocation_name, koppen_climate_zone FROM cost_test),
a AS (SELECT v, row_number() OVER (ORDER BY v COLLATE "C") - 1 AS code, count(*) OVER () AS n
      FROM (SELECT DISTINCT country AS v FROM cost_train WHERE country IS NOT NULL)),
b AS (SELECT v, row_number() OVER (ORDER BY v COLLATE "C") - 1 AS code, count(*) OVER () AS n
      FROM (SELECT DISTINCT geolocation_name AS v FROM cost_train WHERE geolocation_name IS NOT NULL)),
c AS (SELECT v, row_number() OVER (ORDER BY v COLLATE "C") - 1 AS code, count(*) OVER () AS n
      FROM (SELECT DISTINCT koppen_climate_zone AS v FROM cost_train WHERE koppen_climate_zone IS NOT NULL))
SELECT r.split, r.data_id,
  CAST(coalesce(a.code, (SELECT count(DISTINCT country) FROM cost_train)) AS INTEGER) AS country_enc,
  CAST(coalesce(b.code, (SELECT count(DISTINCT geolocation_name) FROM cost_train)) AS INTEGER) AS geolocation_name_enc,
  CAST(coalesce(c.code, (SELECT count(DISTINCT koppen_climate_zone) FROM cost_train)) AS INTEGER) AS koppen_climate_zone_enc
FROM r LEFT JOIN a ON r.country = a.v LEFT JOIN b ON r.geolocation_name = b.v LEFT JOIN c ON r.koppen_climate_zone = c.v
"""


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed integer scales for seismic hazard, income class, wind risks and climate zone."""
    df = R.ordinal_columns(_both(spark, data_dir))
    return df.select("split", COST_ID, *R.ORDINALS.keys())


def _sql_case(col_: str, scale: dict, default: int) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in scale.items())
    return f"CAST(coalesce(CASE {col_} {whens} END, {default}) AS INTEGER)"


ORDINAL_ENCODING_SQL = (
    "SELECT split, data_id, "
    + ", ".join(f"{_sql_case(src, sc, d)} AS {out}" for out, (src, sc, d) in R.ORDINALS.items())
    + " FROM (SELECT 'train' AS split, * EXCLUDE (construction_cost_per_m2_usd) FROM cost_train"
    " UNION ALL SELECT 'test', * FROM cost_test)"
)


def indicator_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the Yes/No columns and of the two main countries."""
    df = R.indicator_columns(_both(spark, data_dir))
    return df.select("split", COST_ID, *R.YES_NO.values(), "is_japan", "is_philippines")


INDICATOR_ENCODING_SQL = (
    "SELECT split, data_id, "
    + ", ".join(f"CAST(coalesce({src} = 'Yes', false) AS INTEGER) AS {out}" for src, out in R.YES_NO.items())
    + ", CAST(coalesce(country = 'Japan', false) AS INTEGER) AS is_japan"
    ", CAST(coalesce(country = 'Philippines', false) AS INTEGER) AS is_philippines"
    " FROM (SELECT 'train' AS split, * EXCLUDE (construction_cost_per_m2_usd) FROM cost_train"
    " UNION ALL SELECT 'test', * FROM cost_test)"
)


def uniform_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of GDP between its training minimum and maximum."""
    train = load(spark, data_dir, "cost_train")
    return uniform_bin(train, "deflated_gdp_usd", 10).select(COST_ID, "deflated_gdp_usd", "deflated_gdp_usd_binned")


UNIFORM_BINNING_SQL = """
WITH t AS (SELECT data_id, deflated_gdp_usd, CASE WHEN isnan(deflated_gdp_usd) THEN NULL ELSE deflated_gdp_usd END AS v
           FROM cost_train),
m AS (SELECT min(v) AS lo, max(v) AS hi FROM t),
e AS (SELECT i, lo + i * ((hi - lo) / 10) AS edge FROM m, range(1, 10) r(i))
SELECT t.data_id, t.deflated_gdp_usd,
  CASE WHEN t.v IS NULL THEN NULL ELSE 'bin_' || (SELECT count(*) FROM e WHERE e.edge < t.v) END AS deflated_gdp_usd_binned
FROM t
"""


# ---------------------------------------------------------------------------
# Scalar features
# ---------------------------------------------------------------------------

def economic_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, rescaled, ratio and threshold features of GDP, CPI, distance and year."""
    df = R.economic_columns(_both(spark, data_dir))
    return df.select(
        "split", COST_ID, "deflated_gdp_usd_log", "us_cpi_log", "distance_log", "year_offset", "year_scaled",
        "year_sq", "gdp_billions", "gdp_per_cpi", "near_capital", "very_near_capital", "far_from_capital",
    )


ECONOMIC_TRANSFORMS_SQL = """
WITH r AS (SELECT 'train' AS split, data_id, year, deflated_gdp_usd AS g, us_cpi AS c, straight_distance_to_capital_km AS d
           FROM cost_train
           UNION ALL SELECT 'test', data_id, year, deflated_gdp_usd, us_cpi, straight_distance_to_capital_km FROM cost_test),
s AS (SELECT split, data_id, year,
        CASE WHEN isnan(g) THEN NULL ELSE g END AS g, CASE WHEN isnan(c) THEN NULL ELSE c END AS c,
        CASE WHEN isnan(d) THEN NULL ELSE d END AS d FROM r)
SELECT split, data_id,
  CASE WHEN g > -1 THEN ln(1 + g) END AS deflated_gdp_usd_log,
  CASE WHEN c > -1 THEN ln(1 + c) END AS us_cpi_log,
  CASE WHEN d > -1 THEN ln(1 + d) END AS distance_log,
  year - 2019 AS year_offset, (year - 2019) / 5.0 AS year_scaled, year * year AS year_sq,
  g / 1e9 AS gdp_billions, CASE WHEN c + 1 <> 0 THEN g / (c + 1) END AS gdp_per_cpi,
  CAST(d < 100 AS INTEGER) AS near_capital, CAST(d < 50 AS INTEGER) AS very_near_capital,
  CAST(d > 200 AS INTEGER) AS far_from_capital
FROM s
"""


def row_sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total access flags and total wind-risk score per row."""
    return R.score_columns(_both(spark, data_dir)).select("split", COST_ID, "access_total", "risk_total")


ROW_SUM_SCORES_SQL = (
    "SELECT split, data_id, CAST("
    + " + ".join(f"CASE WHEN {c} = 'Yes' THEN 1 WHEN {c} IS NULL THEN NULL ELSE 0 END" for c in R.ACCESS_COLUMNS)
    + " AS INTEGER) AS access_total, CAST("
    + _sql_case("tropical_cyclone_wind_risk", R.RISK_SCORE, 3) + " + " + _sql_case("tornadoes_wind_risk", R.RISK_SCORE, 3)
    + " AS INTEGER) AS risk_total"
    " FROM (SELECT 'train' AS split, * EXCLUDE (construction_cost_per_m2_usd) FROM cost_train"
    " UNION ALL SELECT 'test', * FROM cost_test)"
)


def quarter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter digit from the quarter label, and the same with 2 filled in when missing."""
    df = _both(spark, data_dir).withColumn("quarter", R.quarter_digit("quarter_label"))
    return df.select("split", COST_ID, "quarter_label", "quarter",
                     F.coalesce(F.col("quarter"), F.lit(2)).cast("int").alias("quarter_filled"))


QUARTER_EXTRACT_SQL = """
WITH r AS (SELECT 'train' AS split, data_id, quarter_label FROM cost_train
           UNION ALL SELECT 'test', data_id, quarter_label FROM cost_test),
q AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(quarter_label, 'Q(\\d)', 1), '') AS INTEGER) AS quarter FROM r)
SELECT split, data_id, quarter_label, quarter, coalesce(quarter, 2) AS quarter_filled FROM q
"""


def jis_code_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit municipality code at the start of the place name (-1 without one)."""
    df = _both(spark, data_dir).withColumn("jis_code", R.leading_code("geolocation_name"))
    return df.select("split", COST_ID, "geolocation_name", "jis_code",
                     F.when(F.col("jis_code") == -1, 0).otherwise(F.col("jis_code")).cast("int").alias("jis_code_pos"))


JIS_CODE_EXTRACT_SQL = """
WITH r AS (SELECT 'train' AS split, data_id, geolocation_name FROM cost_train
           UNION ALL SELECT 'test', data_id, geolocation_name FROM cost_test),
j AS (SELECT *, coalesce(TRY_CAST(NULLIF(regexp_extract(geolocation_name, '^\\s*([0-9]{5})(\\s|$)', 1), '') AS INTEGER), -1)
        AS jis_code FROM r)
SELECT split, data_id, geolocation_name, jis_code, CASE WHEN jis_code = -1 THEN 0 ELSE jis_code END AS jis_code_pos FROM j
"""


def log_target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target on log scale, and mapped back with clipping and a floor at zero."""
    train = load(spark, data_dir, "cost_train")
    y = nan_to_null(F.col(COST_TARGET))
    df = train.select(COST_ID, COST_TARGET, log1p_safe(y).alias("target_log"))
    return df.withColumn("target_back", floor_at(expm1_clipped("target_log")))


LOG_TARGET_TRANSFORM_SQL = """
WITH t AS (SELECT data_id, construction_cost_per_m2_usd,
    CASE WHEN NOT isnan(construction_cost_per_m2_usd) AND construction_cost_per_m2_usd > -1
         THEN ln(1 + construction_cost_per_m2_usd) END AS target_log FROM cost_train)
SELECT *, CASE WHEN target_log IS NOT NULL THEN greatest(exp(least(greatest(target_log, 0), 15)) - 1, 0) END AS target_back
FROM t
"""


# ---------------------------------------------------------------------------
# Folds and the encoding baseline
# ---------------------------------------------------------------------------

def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds by seeded data_id hash."""
    return kfold(load(spark, data_dir, "cost_train"), COST_ID, 5, 42).select(COST_ID, "fold")


KFOLD_ASSIGNMENT_SQL = f"SELECT data_id, CAST({SQL_HASH.format(k='data_id')} % 5 AS INTEGER) AS fold FROM cost_train"


def group_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole places per fold, place counts per fold as even as possible."""
    df = group_kfold(load(spark, data_dir, "cost_train"), "geolocation_name", 5, 42)
    return df.select(COST_ID, "geolocation_name", "fold")


GROUP_KFOLD_ASSIGNMENT_SQL = f"""
WITH g AS (SELECT DISTINCT geolocation_name AS v FROM cost_train),
r AS (SELECT v, row_number() OVER (ORDER BY v IS NOT NULL, {SQL_HASH.format(k='v')}, v COLLATE "C") - 1 AS rk FROM g)
SELECT t.data_id, t.geolocation_name, CAST(r.rk % 5 AS INTEGER) AS fold
FROM cost_train t JOIN r ON t.geolocation_name IS NOT DISTINCT FROM r.v
"""


def oof_encoding_baseline_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a place's out-of-fold mean cost predicts a site's cost, by country."""
    train = kfold(load(spark, data_dir, "cost_train"), COST_ID, 5, 42)
    enc, _, _ = encode.target_encode_oof(train, "geolocation_name", COST_TARGET, "fold", 10.0, out="prediction")
    scored = enc.where(nan_to_null(F.col(COST_TARGET)).isNotNull())
    return scored.groupBy("country").agg(
        n_pairs(COST_TARGET, "prediction").alias("n"),
        rmse(COST_TARGET, "prediction").alias("rmse"),
        mae(COST_TARGET, "prediction").alias("mae"),
        rmsle(COST_TARGET, "prediction").alias("rmsle"),
    )


OOF_ENCODING_BASELINE_BY_COUNTRY_SQL = f"""
WITH tr AS (
  SELECT country, geolocation_name, CAST({SQL_HASH.format(k='data_id')} % 5 AS INTEGER) AS fold,
         CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END AS y
  FROM cost_train),
g AS (SELECT avg(y) AS g FROM tr),
cf AS (SELECT geolocation_name AS cat, fold, sum(y) AS s, count(y) AS n FROM tr GROUP BY 1, 2),
c AS (SELECT cat, sum(s) AS s, sum(n) AS n FROM cf GROUP BY 1),
p AS (
  SELECT tr.country, tr.y,
         CASE WHEN c.n - cf.n > 0
              THEN (coalesce(c.s, 0) - coalesce(cf.s, 0) + 10 * g.g) / (c.n - cf.n + 10) ELSE g.g END AS p
  FROM tr JOIN cf ON tr.geolocation_name IS NOT DISTINCT FROM cf.cat AND tr.fold = cf.fold
  JOIN c ON tr.geolocation_name IS NOT DISTINCT FROM c.cat, g)
SELECT country, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       sqrt(avg(power(ln(1 + greatest(p, 0)) - ln(1 + greatest(y, 0)), 2))) AS rmsle
FROM p WHERE y IS NOT NULL GROUP BY country
"""


# ---------------------------------------------------------------------------
# The same results stated in SQL: profiling, detection and group statistics
# ---------------------------------------------------------------------------

_COST_NUMERIC_SQL = "('year', 'deflated_gdp_usd', 'us_cpi', 'straight_distance_to_capital_km', 'construction_cost_per_m2_usd')"

TOP_CATEGORIES_SQL = f"""
WITH t AS (SELECT COLUMNS(*)::VARCHAR FROM cost_train),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, value, count(*) AS count FROM u GROUP BY 1, 2),
d AS (SELECT column_name, count(*) AS nd FROM c GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value IS NOT NULL,
        CASE WHEN column_name IN {_COST_NUMERIC_SQL} THEN TRY_CAST(value AS DOUBLE) END NULLS FIRST, value) AS rank
      FROM c)
SELECT r.column_name, CAST(r.rank AS INTEGER) AS rank, r.value, r.count
FROM r JOIN d USING (column_name)
WHERE r.rank <= 10 AND (r.column_name NOT IN {_COST_NUMERIC_SQL} OR d.nd < 20)
"""

COLUMN_CATEGORIZATION_SQL = f"""
WITH t AS (SELECT COLUMNS(* EXCLUDE (data_id, construction_cost_per_m2_usd))::VARCHAR FROM cost_train),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
d AS (SELECT column_name, count(DISTINCT value) AS n FROM u GROUP BY 1)
SELECT column_name,
       CASE WHEN column_name IN {_COST_NUMERIC_SQL} THEN 'numeric' WHEN n <= 50 THEN 'categorical'
            ELSE 'high_cardinality' END AS category,
       n AS n_distinct
FROM d
"""


PROBLEM_TYPE_DETECTION_SQL = """
SELECT 'cost_train' AS table_name, 'construction_cost_per_m2_usd' AS target, count(DISTINCT y) AS n_distinct,
       CASE WHEN count(DISTINCT y) = 2 THEN 'binary' ELSE 'regression' END AS problem_type,
       CASE WHEN count(DISTINCT y) = 2 THEN 'auc' WHEN bool_and(coalesce(y > 0, false)) THEN 'rmsle' ELSE 'rmse' END
         AS metric
FROM (SELECT CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END AS y
      FROM cost_train)
UNION ALL
SELECT 'seq_steps', 't0', count(DISTINCT y),
       CASE WHEN count(DISTINCT y) = 2 THEN 'binary' ELSE 'regression' END,
       CASE WHEN count(DISTINCT y) = 2 THEN 'auc' WHEN bool_and(coalesce(y > 0, false)) THEN 'rmsle' ELSE 'rmse' END
FROM (SELECT CASE WHEN isnan(t0) THEN NULL ELSE t0 END AS y FROM seq_steps)
UNION ALL
SELECT 'seq_steps', 'need_prediction', count(DISTINCT need_prediction),
       CASE WHEN count(DISTINCT need_prediction) = 2 THEN 'binary' ELSE 'regression' END,
       CASE WHEN count(DISTINCT need_prediction) = 2 THEN 'auc' ELSE 'rmse' END
FROM seq_steps
"""

GROUP_TARGET_STATS_SQL = """
WITH t AS (SELECT country, CASE WHEN isnan(construction_cost_per_m2_usd) THEN NULL ELSE construction_cost_per_m2_usd END
             AS y FROM cost_train WHERE country IS NOT NULL),
o AS (SELECT country, y, row_number() OVER (PARTITION BY country ORDER BY y) - 1 AS rk,
             count(*) OVER (PARTITION BY country) AS n FROM t WHERE y IS NOT NULL),
q AS (SELECT country, max(CASE WHEN rk = floor((n - 1) * 0.25 + 0.5) THEN y END) AS q25,
             max(CASE WHEN rk = floor((n - 1) * 0.75 + 0.5) THEN y END) AS q75 FROM o GROUP BY 1),
s AS (SELECT country, avg(y) AS mean, stddev_samp(y) AS std, median(y) AS median, count(y) AS cnt FROM t GROUP BY 1),
r AS (SELECT 'train' AS split, data_id, country FROM cost_train UNION ALL SELECT 'test', data_id, country FROM cost_test)
SELECT r.split, r.data_id, r.country, s.mean AS country_target_mean, s.std AS country_target_std,
       s.median AS country_target_median, q.q25 AS country_target_q25, q.q75 AS country_target_q75,
       s.cnt AS country_target_count
FROM r LEFT JOIN s ON r.country = s.country LEFT JOIN q ON r.country = q.country
"""

_FEATURE_LIST_SQL = (
    "[" + ", ".join(
        f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0.0)"
        for c in ("year", "deflated_gdp_usd", "us_cpi", "straight_distance_to_capital_km")
    ) + "]"
)

FEATURE_MATRIX_BUILD_SQL = f"""
SELECT 'train' AS split, data_id, {_FEATURE_LIST_SQL} AS features, construction_cost_per_m2_usd AS label FROM cost_train
UNION ALL
SELECT 'test', data_id, {_FEATURE_LIST_SQL}, CAST(NULL AS DOUBLE) FROM cost_test
"""


# ---------------------------------------------------------------------------
# Train and test side by side
# ---------------------------------------------------------------------------

FILE_NAMES = ["sentinel2_tiff_file_name", "viirs_tiff_file_name"]
CATEGORIES = [f.name for f in COST_TEST_SCHEMA if f.dataType.simpleString() == "string" and f.name not in (COST_ID, *FILE_NAMES)]


def train_test_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns differ between training and test data, and how many test rows hold unseen text values."""
    return column_shift(*_pair(spark, data_dir), skip=(COST_ID,))


def _shift_sql() -> str:
    parts = []
    for f in COST_TEST_SCHEMA:
        c, text = f.name, f.dataType.simpleString() == "string"
        if c == COST_ID:
            continue
        value = c if text else f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
        gap = "abs(a / nullif(sum(a) OVER (), 0) - b / nullif(sum(b) OVER (), 0))" if text else (
            "abs(sum(a) OVER (ORDER BY v) / nullif(sum(a) OVER (), 0) - sum(b) OVER (ORDER BY v) / nullif(sum(b) OVER (), 0))")
        parts.append(f"""
SELECT '{c}' AS column_name, (SELECT avg(CAST({value} IS NULL AS INT)) FROM cost_train) AS null_share_train,
       (SELECT avg(CAST({value} IS NULL AS INT)) FROM cost_test) AS null_share_test,
       {"coalesce(sum(b) FILTER (a = 0), 0) / nullif(sum(b), 0)" if text else "CAST(NULL AS DOUBLE)"} AS unseen_share,
       {"sum(gap) / 2" if text else "max(gap)"} AS distance
FROM (SELECT *, {gap} AS gap FROM (
  SELECT v, CAST(sum(a) AS DOUBLE) AS a, CAST(sum(1 - a) AS DOUBLE) AS b FROM (
    SELECT {value} AS v, 1 AS a FROM cost_train UNION ALL SELECT {value}, 0 FROM cost_test) WHERE v IS NOT NULL GROUP BY v))""")
    return " UNION ALL ".join(parts)


TRAIN_TEST_SHIFT_REPORT_SQL = _shift_sql()


def cost_table_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both tables with one spelling per category and repeated training rows once.

    Training rows that share an id but still differ are left out; as they were stored, they are
    written to ``quarantine`` below ``out_dir`` (a new folder below the shared checkpoint folder by default).
    """
    out = out_dir or work_dir(spark, "cost_table_cleanup")
    columns = ["split", *COST_TRAIN_SCHEMA.names]
    rows = one_spelling(clean_numeric(_both(spark, data_dir)), CATEGORIES).select(*columns)
    train = mark_conflicts(rows.where("split = 'train'"), COST_ID)
    marked = train.unionByName(rows.where("split = 'test'").withColumn("conflict", F.lit(False)))
    marked.write.parquet(f"{out}/marked")
    marked = spark.read.parquet(f"{out}/marked")
    aside = marked.where("conflict").select(COST_ID).distinct()
    load(spark, data_dir, "cost_train").join(aside, COST_ID, "left_semi").write.parquet(f"{out}/quarantine")
    return marked.where(~F.col("conflict")).select(*columns)


def _cleanup_sql() -> str:
    trimmed = ", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in CATEGORIES)
    trimmed += "".join(f", CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in (f.name for f in COST_TRAIN_SCHEMA if f.dataType.simpleString() == "double"))
    best = ", ".join(
        f"m_{c} AS (SELECT lower(v) AS k, first(v ORDER BY n DESC, v) AS v FROM"
        f" (SELECT {c} AS v, count(*) AS n FROM t WHERE {c} IS NOT NULL GROUP BY 1) GROUP BY 1)" for c in CATEGORIES)
    joins = " ".join(f"LEFT JOIN m_{c} ON lower(t.{c}) = m_{c}.k" for c in CATEGORIES)
    chosen = ", ".join(f"m_{c}.v AS {c}" if c in CATEGORIES else f"t.{c}" for c in ["split", *COST_TRAIN_SCHEMA.names])
    return f"""
WITH s AS (SELECT 'train' AS split, * FROM cost_train UNION ALL BY NAME SELECT 'test' AS split, * FROM cost_test),
t AS (SELECT split, data_id, year, {', '.join(FILE_NAMES)}, {trimmed} FROM s), {best},
u AS (SELECT DISTINCT {chosen} FROM t {joins})
SELECT * FROM u QUALIFY count(*) OVER (PARTITION BY split, data_id) = 1
"""


COST_TABLE_CLEANUP_SQL = _cleanup_sql()
