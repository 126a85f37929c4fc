"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): the smallest node that it reaches.

    Each round gives a node the smallest root among its neighbours and then that root's own
    root, so that paths shorten by half at least. Rounds end when no root changes.
    """
    both = stored(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnsRenamed({"node": "b"}), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("mid"), F.col("root").alias("old"))
        above = roots.select(F.col("node").alias("mid"), F.col("root").alias("top"))
        now = stored(lower.join(above, "mid").select("node", F.least("mid", "top").alias("root"), "old"), "roots")
        changed = now.where("root <> old").limit(1).count()
        roots = now.select("node", "root")
        if not changed:
            return roots
