"""Bounded samples of rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows: those whose keys hash lowest, whatever the partitioning.

    Rows without a key are left out.
    """
    return df.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
