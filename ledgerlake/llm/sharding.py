"""Contiguous shards of nearly equal size in bytes.

Documents keep the order of ``doc_id``; global prefix sums of their sizes,
built from per-partition totals, are cut at equal targets. Text never moves:
each row is reduced to its id, size and checksum before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.prefix import with_running_totals
from ledgerlake.llm.storage import documents, stored


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Give each document a shard (0 to ``shards`` - 1) and a gapless slot in it.

    A document belongs to the shard in which its middle byte falls, so two
    shards differ by at most the size of the documents at their borders. A
    document larger than a shard's share may leave a neighbour empty. A null
    text has size 1 and checksum 0; null ids come first; repeated rows each
    get their own slot. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_running_totals(sized, ["doc_id", "text_crc32", "size"],
                                 {"bytes_before": F.col("size"), "rows_before": F.lit(1)})
    placed = stored(placed, "placed")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = (F.col("bytes_before") + F.col("size") / 2) / F.lit(float(total))
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (cut.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("rows_before") - F.col("first_row")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    return assign_shards(documents(spark, folder), 16)
