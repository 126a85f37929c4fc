"""One spelling for each category, and rows that contradict each other set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import DEFAULT_BROADCAST_ROWS, cut_lineage


def one_spelling(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim the text columns, read empty text as null, and give values that differ only in case their
    commonest spelling (the first in code point order among equally common ones).

    Only spellings that change are joined to the rows, broadcast where their number allows it.
    """
    trimmed = df.withColumns({c: F.when(F.trim(c) != "", F.trim(c)) for c in columns})
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])
    counts = trimmed.select(F.inline(entries)).where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count("*").alias("n"))
    counts = counts.withColumn("folded", F.lower("v"))
    best = counts.groupBy("column_name", "folded").agg(F.min(F.struct(-F.col("n"), F.col("v")))["v"].alias("best"))
    changes = cut_lineage(counts.join(best, ["column_name", "folded"]).where(F.col("v") != F.col("best")).select("column_name", "v", "best"))
    for row in changes.groupBy("column_name").count().collect():
        own = changes.where(F.col("column_name") == row.column_name).select(F.col("v").alias("_from"), F.col("best").alias("_to"))
        own = F.broadcast(own) if row["count"] <= DEFAULT_BROADCAST_ROWS else own
        trimmed = trimmed.join(own, F.col(row.column_name) == F.col("_from"), "left").withColumn(
            row.column_name, F.coalesce("_to", row.column_name)).drop("_from", "_to")
    return trimmed


def mark_conflicts(df: DataFrame, key: str, out: str = "conflict") -> DataFrame:
    """The distinct rows, with a flag on those whose key has other rows too."""
    return df.distinct().withColumn(out, F.count("*").over(Window.partitionBy(key)) > 1)
