"""Where the test tables are, and how a job is compared with SQL over DuckDB."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.001") -> str:
    return os.path.join(data_root(), sf)


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canon(rows, digits: int = 6) -> list[tuple]:
    """Order-free, float-rounded form of a result for equality checks."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, tables: list[str], digits: int = 6):
    got = canon([tuple(r) for r in spark_df.collect()], digits)
    want = canon(duckdb_rows(sql, data_dir, tables), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
