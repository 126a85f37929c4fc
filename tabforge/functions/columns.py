"""Column helpers shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that counts, sums and orderings treat it as missing."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def clean_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns of ``df`` (all of them by default)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    repl = {
        n: nan_to_null(n).cast(fields[n])
        for n in names
        if isinstance(fields[n], FLOATING)
    }
    return df.withColumns(repl) if repl else df


def is_numeric_type(dt: T.DataType, include_bool: bool = False) -> bool:
    if isinstance(dt, T.NumericType):
        return True
    return include_bool and isinstance(dt, T.BooleanType)


def numeric_columns(df: DataFrame, include_bool: bool = False) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType, include_bool)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def seed_hash(key: str | Column, seed: int = 42) -> Column:
    """Portable seeded hash of a key: the first 8 hex digits of md5("<seed>:<key>") as a long.

    It depends only on the key's text, never on row position or partitioning,
    and the same value is easy to compute in any SQL engine.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def log1p_safe(c: str | Column) -> Column:
    """ln(1 + x), NULL at or below -1 (and for NULL)."""
    c = col(c)
    return F.when(c > -1, F.log1p(c))


def expm1_clipped(c: str | Column, lo: float = 0.0, hi: float = 15.0) -> Column:
    """exp(min(max(x, lo), hi)) - 1: the inverse of a log1p target, clipped for safety."""
    c = col(c)
    return F.when(c.isNotNull(), F.expm1(F.least(F.greatest(c, F.lit(lo)), F.lit(hi))))


def floor_at(c: str | Column, lo: float = 0.0) -> Column:
    """max(x, lo), keeping NULL as NULL (``greatest`` alone would skip the NULL)."""
    c = col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(lo)))


def safe_ratio(a: str | Column, b: str | Column, offset: float = 0.0) -> Column:
    """a / (b + offset), NULL when the divisor is 0 or any input is NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double") + F.lit(offset))


def label_rows(df: DataFrame, split: str) -> DataFrame:
    return df.withColumn("split", F.lit(split))
