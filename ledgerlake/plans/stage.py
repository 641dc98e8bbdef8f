"""Keeping an intermediate result for reuse inside one job.

When the cluster names a shared checkpoint folder (``spark.checkpoint.dir``)
the result is written there as Parquet and read back: later jobs read only the
columns and partitions they need, and a lost executor does not force a re-parse
of the whole archive.  Without one, the result is persisted in memory and on
local executor disk and recomputed from lineage if lost.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    return None


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for what one job writes, such as a stream's state and checkpoint."""
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/jobs/{name}-{uuid.uuid4().hex[:12]}"
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix=f"{name}-")


def keep(df: DataFrame, durable: bool = True, by: str | None = None) -> DataFrame:
    """Materialise ``df`` once for several consumers, in folders by column ``by`` if given.

    ``durable=False`` only persists, for short-lived stages such as those of
    one streaming micro-batch whose durable output is written elsewhere.
    """
    folder = checkpoint_dir(df.sparkSession) if durable else None
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder.rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.partitionBy(*[by] if by else []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
