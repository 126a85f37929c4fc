"""Global row numbering without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one
task. ``number_rows`` instead range-partitions by the order key (a
distributed sort, which also splits a hot key across partitions), numbers
rows inside each sorted partition with ``monotonically_increasing_id`` and
adds per-partition offsets from a table with one row per partition.

The sorted, id-stamped frame is persisted before the partition sizes are
counted, so the sizes and the ids come from the same physical partitions
(adaptive execution may otherwise coalesce two plans of the same sort
differently). A lost cached block is recomputed from the same sorted
shuffle output, which yields the same ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import maybe_broadcast

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[str | Column], out: str = "row_no") -> DataFrame:
    """Add ``out``: the 0-based position of each row in the global ``order``.

    Rows that tie on every order column receive consecutive numbers in an
    arbitrary order; callers pass a key that makes ties exact copies.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per partition: its size and the number of rows before it.
    sizes = sorted_df.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.col("_offset") + F.col("_idx")).drop("_mid", "_part", "_idx", "_offset")


def dense_codes(values: DataFrame, value_col: str, out: str = "code") -> DataFrame:
    """Distinct non-null values of ``value_col`` with 0-based codes in ascending order."""
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return number_rows(distinct, [value_col], out)


def rank_within(df: DataFrame, group: list[str], order: list[str | Column], out: str = "rank",
                bounded: int | None = None) -> DataFrame:
    """1-based position of each row inside its group in ``order``.

    With ``bounded`` (a top-k cut such as 5 or 10) the rank comes from a
    ``row_number()`` window, which Spark pre-limits to k rows per group in
    every partition before the shuffle. Without it, rows are numbered in one
    global range-partitioned sort and each row's rank is its number minus
    the group's first number, so a group holding a third of all rows is
    still spread over many tasks.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if bounded is not None:
        w = Window.partitionBy(*group).orderBy(*order_cols)
        return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= bounded)
    numbered = number_rows(df, [*[F.col(g) for g in group], *order_cols], "_gn")
    if group:
        firsts = numbered.groupBy(*group).agg(F.min("_gn").alias("_first"))
        firsts = maybe_broadcast(firsts.select(*[F.col(g).alias("_fk" + g) for g in group], "_first"))
        cond = [numbered[g].eqNullSafe(firsts["_fk" + g]) for g in group]
        joined = numbered.join(firsts, cond).drop(*["_fk" + g for g in group])
    else:
        joined = numbered.withColumn("_first", F.lit(0))
    return joined.withColumn(out, (F.col("_gn") - F.col("_first") + 1).cast("int")).drop("_gn", "_first")
