"""Looking into folders of any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _open(spark, path)
    return fs.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, at = _open(spark, path)
    return fs.exists(at) and fs.getFileStatus(at).isDirectory()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of everything directly in a folder, which change with its tables."""
    fs, at = _open(spark, path)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(at)))


def finished_runs(spark: SparkSession, table: str) -> list[str]:
    """Paths of the ``run=<id>`` folders of a table whose write finished, oldest first."""
    fs, at = _open(spark, table)
    if not fs.exists(at):
        return []
    done = [s.getPath().getName() for s in fs.listStatus(at) if s.getPath().getName().startswith("run=")
            and exists(spark, f"{table}/{s.getPath().getName()}/_SUCCESS")]
    return [f"{table}/{name}" for name in sorted(done)]
