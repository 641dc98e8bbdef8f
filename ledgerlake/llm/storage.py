"""Intermediate tables in the folder that all executors share.

A stage that several jobs read, or that one iteration hands to the next, is
written as Parquet and read again: that cuts its lineage, survives lost
executors, and leaves both sides of a later join free to be split when a key
is hot.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder for its own
    lifetime; a cluster without it is an error, since a machine-local folder
    would lose rows there.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *beside: Column, columns: list[str] | None = None) -> DataFrame:
    """(document, doc_id, text, *beside), where the struct ``document`` holds the row's own columns, by default all.

    Columns added later then clash with none of the row's own.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *beside)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
