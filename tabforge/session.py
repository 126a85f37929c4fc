"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have before we stop broadcasting it
# (a few columns of a million rows stay well under a hundred megabytes).
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs write their side outputs (submissions, models, history tables,
    stream checkpoints) below it, so they live on storage every executor and
    a restarted driver can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running tabforge jobs"
        )
    root = str(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tabforge/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the reloaded frame.

    Used where a plan is reused many times (CV folds, iterative selection) so
    that a lost executor recomputes from the checkpoint, not from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the join falls back to a
    shuffle join (with adaptive skew handling). The frame is persisted before
    it is counted, so the join reuses the counted partitions instead of
    computing the lookup side a second time.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.limit(max_rows + 1).count()
    return F.broadcast(cached) if n <= max_rows else cached
