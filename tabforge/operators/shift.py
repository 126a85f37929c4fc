"""How the columns of two tables differ: missing values, unseen values and distance of distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import nan_to_null, numeric_columns, string_columns
from tabforge.operators.windows import running_aggregates


def _value_counts(tables: list[DataFrame], values: dict[str, F.Column]) -> DataFrame:
    """(column_name, v, n0, n1): how often each non-null value occurs in the first and the second table."""
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), v.alias("v")) for name, v in values.items()])
    first, second = (
        table.select(F.inline(entries), *[F.lit(int(k == i)).cast("long").alias(f"n{i}") for i in (0, 1)]) for k, table in enumerate(tables)
    )
    both = first.unionByName(second).where(F.col("v").isNotNull())
    return both.groupBy("column_name", "v").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def column_shift(train: DataFrame, test: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """One row per shared numeric or text column: shares of nulls, share of test rows whose value train
    lacks (text only), and the distance of the two distributions.

    The distance is the largest gap between cumulative shares for a numeric column, and half the sum
    of the gaps between the values' shares for a text column. NaN counts as null. Values are counted
    before they are compared, so a value that fills a table is one row.
    """
    shared = [c for c in train.columns if c in test.columns and c not in skip]
    numbers = {c: nan_to_null(F.col(c).cast("double")) for c in numeric_columns(train) if c in shared}
    texts = {c: F.col(c) for c in string_columns(train) if c in shared}
    filled = [F.count(v).alias(f"n_{c}") for c, v in (numbers | texts).items()]
    n0, n1 = (t.agg(F.count("*").alias("rows"), *filled).first() for t in (train, test))
    sizes = train.sparkSession.createDataFrame(
        [(c, *((n.rows - n[f"n_{c}"]) / n.rows if n.rows else None for n in (n0, n1)), n0[f"n_{c}"], n1[f"n_{c}"]) for c in numbers | texts],
        "column_name string, null_share_train double, null_share_test double, size0 long, size1 long",
    )
    gap = F.abs(F.try_divide("n0", "size0") - F.try_divide("n1", "size1"))
    unseen = F.try_divide(F.sum(F.when(F.col("n0") == 0, F.col("n1")).otherwise(0)), F.first("size1"))
    found = []
    if texts:
        values = _value_counts([train, test], texts).join(F.broadcast(sizes), "column_name")
        found.append(values.groupBy("column_name").agg(unseen.alias("unseen_share"), F.when(F.sum(gap) > 2, 1.0).otherwise(F.sum(gap) / 2).alias("distance")))
    if numbers:
        up_to = running_aggregates(_value_counts([train, test], numbers), ["column_name"], ["v"],
                                   {"m0": ("sum", "n0", False), "m1": ("sum", "n1", False)})
        up_to = up_to.select("column_name", F.col("m0").alias("n0"), F.col("m1").alias("n1")).join(F.broadcast(sizes), "column_name")
        found.append(up_to.groupBy("column_name").agg(F.lit(None).cast("double").alias("unseen_share"), F.max(gap).alias("distance")))
    result = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return sizes.join(result, "column_name", "left").select(
        "column_name", "null_share_train", "null_share_test", "unseen_share", "distance")
