"""Table readers: Parquet or CSV by suffix, and a checked train/test pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

# Columns of the construction-cost competition's test table, in file order.
COST_FEATURES = [
    ("data_id", _S), ("country", _S), ("geolocation_name", _S), ("year", _L), ("quarter_label", _S),
    ("deflated_gdp_usd", _D), ("us_cpi", _D), ("straight_distance_to_capital_km", _D),
    ("access_to_airport", _S), ("access_to_port", _S), ("access_to_highway", _S), ("access_to_railway", _S),
    ("developed_country", _S), ("landlocked", _S), ("flood_risk_class", _S), ("seismic_hazard_zone", _S),
    ("region_economic_classification", _S), ("tropical_cyclone_wind_risk", _S), ("tornadoes_wind_risk", _S),
    ("koppen_climate_zone", _S), ("sentinel2_tiff_file_name", _S), ("viirs_tiff_file_name", _S),
]
COST_TARGET = "construction_cost_per_m2_usd"
COST_ID = "data_id"
COST_TEST_SCHEMA = T.StructType([T.StructField(n, t) for n, t in COST_FEATURES])
COST_TRAIN_SCHEMA = T.StructType(list(COST_TEST_SCHEMA.fields) + [T.StructField(COST_TARGET, _D)])

SEQ_FEATURES = [f"p{i}" for i in range(12)]
SEQ_SCHEMA = T.StructType(
    [
        T.StructField("seq_ix", _L), T.StructField("step_in_seq", _L),
        T.StructField("ts", T.TimestampNTZType()), T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("need_prediction", T.BooleanType()),
    ]
    + [T.StructField(c, _D) for c in SEQ_FEATURES]
    + [T.StructField("t0", _D), T.StructField("t1", _D)]
)

LLM_CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", _L), T.StructField("project_id", _L), T.StructField("run_id", _L),
    T.StructField("called_at", T.TimestampNTZType()), T.StructField("model", _S), T.StructField("task_type", _S),
    T.StructField("input_tokens", _L), T.StructField("output_tokens", _L),
    T.StructField("prompt", _S), T.StructField("response", _S),
])

EXECUTIONS_SCHEMA = T.StructType([
    T.StructField("exec_id", _L), T.StructField("run_id", _L), T.StructField("project_id", _L),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("status", _S), T.StructField("exit_code", T.IntegerType()),
    T.StructField("error_message", _S), T.StructField("stderr", _S), T.StructField("error_type", _S),
    T.StructField("duration_seconds", _D),
])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet when the path ends in ``.parquet``, otherwise CSV with a header.

    With ``schema`` the file is read with it (no inference pass); CSV without
    a schema infers types.
    """
    if path.lower().endswith(".parquet"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The table ``name`` from a folder holding ``<name>.parquet`` files."""
    return read_table(spark, table_path(data_dir, name), schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<name>.parquet`` in the folder, or ``<name>.csv`` where only that exists."""
    path = table_path(data_dir, name)
    csv = path.removesuffix(".parquet") + ".csv"
    return csv if not _exists(spark, path) and _exists(spark, csv) else path


def check_pair(train: DataFrame, test: DataFrame, target: str) -> None:
    """Fail, naming the problem, unless the pair is a consistent train/test split."""
    if target not in train.columns:
        raise ValueError(f"target column {target!r} missing from train")
    if target in test.columns:
        raise ValueError(f"target column {target!r} must not be in test")
    tt = {f.name: f.dataType for f in test.schema.fields}
    for f in train.schema.fields:
        if f.name == target:
            continue
        if f.name not in tt:
            raise ValueError(f"train column {f.name!r} missing from test")
        if tt[f.name] != f.dataType:
            raise ValueError(
                f"column {f.name!r} has type {f.dataType.simpleString()} in train "
                f"but {tt[f.name].simpleString()} in test"
            )


def load_train_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    target: str,
    train_schema: T.StructType | None = None,
    test_schema: T.StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a train/test pair (Parquet or CSV by suffix) and check it; fail on a missing
    table or a schema mismatch."""
    for p in (train_path, test_path):
        if not _exists(spark, p):
            raise FileNotFoundError(f"table not found: {p}")
    for path, schema, split in ((train_path, train_schema, "train"), (test_path, test_schema, "test")):
        if schema is not None:  # reading with a schema fills missing columns with nulls, so look at the file's own first
            own = read_table(spark, path).columns
            missing = [c for c in schema.names if c not in own]
            if missing:
                raise ValueError(f"{split} has no column {', '.join(map(repr, missing))}")
            if split == "test" and target in own:
                raise ValueError(f"target column {target!r} must not be in test")
    train = read_table(spark, train_path, train_schema)
    test = read_table(spark, test_path, test_schema)
    check_pair(train, test, target)
    return train, test


def load_competition_data(spark: SparkSession, data_dir: str, competition: str | None = None,
                          fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """``train.*`` and ``test.*`` from ``data_dir/competition`` when it exists, else from ``data_dir``."""
    root = data_dir.rstrip("/")
    if competition and _exists(spark, f"{root}/{competition}"):
        root = f"{root}/{competition}"
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    paths = [f"{root}/train.{fmt}", f"{root}/test.{fmt}"]
    for p in paths:
        if not _exists(spark, p):
            raise FileNotFoundError(f"table not found: {p}")
    return read_table(spark, paths[0]), read_table(spark, paths[1])


def union_splits(train: DataFrame, test: DataFrame, target: str) -> DataFrame:
    """One table marked by ``split``; test rows carry a NULL target."""
    tr = train.withColumn("split", F.lit("train"))
    te = test.withColumn("split", F.lit("test"))
    if target not in test.columns:
        te = te.withColumn(target, F.lit(None).cast(train.schema[target].dataType))
    cols = ["split"] + [c for c in train.columns]
    return tr.select(*cols).unionByName(te.select(*cols))
