"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabforge.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write the rows as Parquet below the shared checkpoint folder and read them from there.

    What follows neither computes them again nor depends on executors that made them.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
