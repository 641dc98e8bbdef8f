"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A batch
of documents is reduced to one candidate per digest, the candidates that the
index already holds are removed by a sort-merge anti-join, and the rest is
appended. Everything runs on built-in column functions.

Texts are equal when identical after lower-casing A-Z; a null text counts as
empty. Within a batch the largest ``doc_id`` of equal texts stays; a text
already in the index keeps the document that brought it there. Rows that
repeat both text and ``doc_id`` are one document, all marked alike by
``add_to_index`` and reduced to one row by ``distinct_documents``. A group
whose ids are all null keeps the null id.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, new_path, packed, stored
from ledgerlake.sources.folders import exists


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the UTF-8 text with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(folded.cast("binary"), 256)


class DigestIndex:
    """A bucketed table (text_sha256, keep_id, batch) at ``path``; ``batch`` names the call that added the text.

    The number of buckets is fixed when the index is made and stored beside
    it: digests written by another number could not be found again.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int | None = None):
        """Open the index at ``path``, or start an empty one with ``buckets``, by default the shuffle partitions."""
        path = path or new_path(spark, "digest-index")
        layout = f"{path}/_layout"
        if exists(spark, layout):
            made_with = spark.read.parquet(layout).first()["buckets"]
            if buckets not in (None, made_with):
                raise ValueError(f"the index at {path} has {made_with} buckets, not {buckets}")
            buckets = made_with
        elif exists(spark, path):
            raise ValueError(f"{path} holds no digest index")
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(layout)
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> str:
        """Add the digests of ``groups``, a stored table, that the index lacks; returns the name of this batch."""
        batch = uuid.uuid4().hex
        fresh = groups.join(self.rows().hint("merge"), "text_sha256", "left_anti")
        (fresh.select("text_sha256", "keep_id", F.lit(batch).alias("batch")).repartition(self.buckets, "text_sha256")
         .write.insertInto(self.table))
        return batch


def add_to_index(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add what is new of a batch to ``index``, then read from it which document stands for each text.

    One row per document: doc_id, keep_id (the document that stands for this
    text), group_size (rows of the batch with this text), kept, text_sha256.
    """
    digests = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 text_digest(F.col("text")).alias("text_sha256")), "digests")
    groups = stored(digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "digest-groups")
    batch = index.append(groups)
    keepers = stored(groups.drop("keep_id").join(index.rows().hint("merge"), "text_sha256"), "digest-keepers")
    kept = (F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (digests.join(keepers.hint("merge"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def one_per_text(docs: DataFrame) -> DataFrame:
    """(text_sha256, document, keep_id) of each text; copies are folded in each task before they move."""
    return (packed(docs).withColumn("text_sha256", text_digest(F.col("text"))).groupBy("text_sha256")
            .agg(F.max_by("document", F.coalesce("doc_id", F.lit(-2**63))).alias("document"),
                 F.max("doc_id").alias("keep_id")))


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, whole and with their own columns; their digests join ``index``.

    The folded texts are stored before they meet the index: Spark would
    otherwise move that join below the folding and send every copy whole.
    """
    candidates = stored(one_per_text(docs), "candidates")
    batch = index.append(candidates.select("text_sha256", "keep_id"))
    added = index.rows().where(F.col("batch") == batch).select("text_sha256")
    return candidates.join(added.hint("merge"), "text_sha256", "left_semi").select("document.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text, from a new index."""
    return add_to_index(documents(spark, folder), DigestIndex(spark))
