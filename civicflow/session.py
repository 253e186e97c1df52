"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count for which a side of a join is broadcast after an explicit check.
BROADCAST_ROW_LIMIT = 200_000


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged table rewrites, round-trip outputs and stream checkpoints go below it, so every
    executor can reach them. A checkpoint folder set with ``SparkContext.setCheckpointDir``
    is used when the setting is absent. The library never sets either; the cluster (or a
    test session) does.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/civicflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder."""
    path = f"{work_root(spark)}/civicflow/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


@contextmanager
def files_open_at_once(spark: SparkSession, files: int = 40) -> Iterator[None]:
    """Let each task of a partitioned write keep several files open.

    Otherwise Spark sorts all rows by their partition first, on disk when a delivery is larger than
    the memory. For text formats or very few files: an open Parquet file holds a row group in memory.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged, so the planner falls back to a
    shuffled join. Use it for manifests and registers that are small by nature (file
    lists, province lists, period lists), never for data that grows with the deliveries.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
