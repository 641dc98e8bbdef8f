"""Readers for the warehouse's raw input tables (one Parquet dataset each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "payloads", "load_events", "detail_requests", "probe_log", "load_requests",
    "export_files", "replay_requests", "legacy_vouchers",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<base_dir>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan because every job
    selects and filters declaratively on top of this.
    """
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
