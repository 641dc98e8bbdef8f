"""Removal of lines that many documents share, against an index that can be updated both ways.

A line's key is the line without white space at its ends and with A-Z
lower-cased; keys shorter than ``SHORTEST`` characters are never removed. A
line found in enough documents stays only in the document with the largest
``doc_id`` that holds it, there as often as it occurs.

The index has an exact table with one row per line and document, so a line's
reference count is the number of its rows, and one cuckoo filter per shard of
the line digests. New documents ask the filters first: only lines that may be
known are looked up in the exact table, and lines that are new join the filter
of their shard. Deleted documents give their references back, and lines
without any reference leave the filters, so later results are as if those
documents had never been there. A shard whose filter is full gets a larger one
from the exact table.

An update becomes valid with its last write, an entry in the log; an update
that was cut off leaves no trace and can be run again.

A null text counts as one empty line. Rows that repeat a ``doc_id`` count as
one document each, but decide alike which lines they lose; a null id is the
smallest. Long texts are read whole. A table without rows gives none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.cuckoo import CuckooFilter
from ledgerlake.llm.storage import documents, new_path, packed, stored
from ledgerlake.sources.folders import exists

SHORTEST = 20
_WHITE = " \t\n\v\f\r"
_LOG = "number long, change string, folder string, shards int"
# Lines per shard of a new index; a shard is updated by one task.
_SHARD_LINES = 250_000


def line_digest(line: str) -> bytes | None:
    """128-bit digest of the line's key, or nothing for a short one."""
    key = line.strip(_WHITE)
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= SHORTEST else None


def line_references(docs: DataFrame) -> DataFrame:
    """(line, doc_id) once per document and line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, sizes = [], []
            for text in batch.column(1):
                found = {line_digest(line) for line in text.as_py().split("\n")} - {None}
                lines += found
                sizes.append(len(found))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), ids], ["line", "doc_id"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
            .mapInArrow(read, "line binary, doc_id long"))


def totals(references: DataFrame) -> DataFrame:
    """(line, documents, keeper); references of one line are added up in each task before they move."""
    return references.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))


class LineIndex:
    """References and filters of all lines seen so far, in one folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the index at ``path``, or start an empty one there."""
        self.spark = spark
        self.path = path or new_path(spark, "line-index")

    def _log(self) -> list:
        """One entry per update, oldest first."""
        log = f"{self.path}/log"
        return sorted(self.spark.read.schema(_LOG).parquet(log).collect()) if exists(self.spark, log) else []

    def _commit(self, change: str, folder: str, shards: int) -> None:
        entry = [(len(self._log()), change, folder, shards)]
        self.spark.createDataFrame(entry, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def references(self) -> DataFrame:
        """(line, doc_id) of all documents that were added and not deleted since."""
        added, deleted = None, None
        for entry in self._log():
            rows = (self.spark.read.parquet(f"{entry['folder']}/rows").withColumn("at", F.lit(entry["number"])))
            if entry["change"] == "add":
                added = rows if added is None else added.union(rows)
            else:
                deleted = rows if deleted is None else deleted.union(rows)
        if added is None:
            return self.spark.createDataFrame([], "line binary, doc_id long")
        if deleted is not None:
            gone = deleted.groupBy(F.col("doc_id").alias("gone_id")).agg(F.max("at").alias("gone_at"))
            added = added.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("at") < F.col("gone_at")),
                               "left_anti")
        return added.select("line", "doc_id")

    def lines(self) -> DataFrame:
        """Every line with its reference count (documents) and the document that keeps it (keeper)."""
        return totals(self.references())

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents; returns their lines with the counts and keepers that hold from now on."""
        folder, log = f"{self.path}/{uuid.uuid4().hex}", self._log()
        line_references(docs).write.parquet(f"{folder}/rows")
        new = stored(totals(self.spark.read.parquet(f"{folder}/rows")), "lines")
        shards = log[-1]["shards"] if log else new.count() // _SHARD_LINES + 1
        if log:
            known = totals(self.references().join(self._maybe_known(new, log[-1]), "line", "left_semi"))
            both = stored(new.join(known.select("line", F.col("documents").alias("held"), F.col("keeper").alias("held_by")),
                                   "line", "left"), "lines")
            new = both.where("held is null").select("line")
            result = both.select("line", (F.col("documents") + F.coalesce("held", F.lit(0))).alias("documents"),
                                 F.greatest("keeper", "held_by").alias("keeper"))
        else:
            result = new
        self._write_filters(new.select("line", F.lit(True).alias("comes")), folder, log, shards)
        self._commit("add", folder, shards)
        return result

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents out by ``doc_id``; unknown ids change nothing."""
        folder, log = f"{self.path}/{uuid.uuid4().hex}", self._log()
        if not log:
            return
        doc_ids.select(F.col("doc_id").cast("long")).distinct().write.parquet(f"{folder}/rows")
        ids = self.spark.read.parquet(f"{folder}/rows").withColumnRenamed("doc_id", "gone_id")
        marked = self.references().join(ids, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left")
        left = marked.groupBy("line").agg(F.bool_and(F.col("gone_id").isNotNull()).alias("goes"))
        self._write_filters(left.where("goes").select("line", F.lit(False).alias("comes")), folder, log, log[-1]["shards"])
        self._commit("delete", folder, log[-1]["shards"])

    # ------------------------------------------------------------ filters

    def _maybe_known(self, lines: DataFrame, last) -> DataFrame:
        """Those of ``lines`` that their shard's filter holds."""
        def ask(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(held):
                return asked[["line"]].head(0)
            return asked.loc[CuckooFilter.load(held["filter"][0]).holds(_keys(asked["line"])), ["line"]]

        return (_by_shard(lines, last["shards"]).groupBy("shard")
                .cogroup(self.spark.read.parquet(f"{last['folder']}/filters").groupBy("shard"))
                .applyInPandas(ask, "line binary"))

    def _write_filters(self, changes: DataFrame, folder: str, log: list, shards: int) -> None:
        """The last update's filters with lines added (``comes``) or removed."""
        def change(lines: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            shard = int((lines if len(lines) else held)["shard"].iloc[0])
            keys, comes = _keys(lines["line"]), lines["comes"].to_numpy(bool)
            if not len(held):
                return pd.DataFrame({"shard": [shard], "filter": [CuckooFilter.of(keys[comes]).dump()]})
            changed = CuckooFilter.load(held["filter"][0])
            changed.remove(keys[~comes])
            return pd.DataFrame({"shard": [shard], "filter": [changed.dump() if changed.add(keys[comes]) else None]})

        schema = "shard int, filter binary"
        held = (self.spark.read.parquet(f"{log[-1]['folder']}/filters") if log
                else self.spark.createDataFrame([], schema))
        changed = stored(_by_shard(changes, shards).groupBy("shard").cogroup(held.groupBy("shard"))
                         .applyInPandas(change, schema), "filters")
        full = changed.where("filter is null").select("shard")
        if not full.isEmpty():
            live = self.references().select("line").union(changes.where("comes").select("line")).distinct()
            again = (_by_shard(live.withColumn("comes", F.lit(True)), shards).join(full, "shard", "left_semi")
                     .groupBy("shard").applyInPandas(lambda lines: change(lines, lines.head(0)), schema))
            changed = changed.where("filter is not null").union(again)
        changed.write.parquet(f"{folder}/filters")


def _by_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))


def _keys(lines: pd.Series) -> np.ndarray:
    """64 bits of each digest."""
    return np.frombuffer(b"".join(lines), np.uint64)[::2]


# ---------------------------------------------------------------- documents

@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_dropped", T.LongType()))
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Texts without the lines of these digests; null where no line goes."""
    def one(text, digests):
        if text is None:
            return None, 0
        lines, gone = text.split("\n"), set(digests)
        kept = [line for line in lines if line_digest(line) not in gone]
        return "\n".join(kept), len(lines) - len(kept)
    return pd.DataFrame([one(t, d) for t, d in zip(texts, dropped)], columns=["text", "n_dropped"])


def without_shared_lines(docs: DataFrame, lines: DataFrame, least_documents: int,
                         columns: list[str] | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``least_documents`` documents hold, the keeper's aside.

    ``lines``: counts and keepers as ``LineIndex.add`` or ``LineIndex.lines``
    give them. Returns the row's own columns in the struct ``document`` (or
    only ``columns`` of them), the remaining ``text``, n_lines before and n_dropped.
    """
    shared = lines.where(F.col("documents") >= least_documents).select("line", "keeper")
    going = (line_references(docs).join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("from_id")).agg(F.collect_set("line").alias("going")))
    own = packed(docs, columns=columns).withColumn("text", F.coalesce("text", F.lit("")))
    cut = (own.join(going, F.col("doc_id").eqNullSafe(F.col("from_id")), "left")
           .withColumn("cut", _without(F.when(F.col("going").isNotNull(), F.col("text")), "going")))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return cut.select("document", F.coalesce("cut.text", "text").alias("text"), n_lines.cast("long").alias("n_lines"),
                      F.col("cut.n_dropped").alias("n_dropped"))


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that three or more of them share, from a new index."""
    docs = documents(spark, folder)
    lines = LineIndex(spark).add(docs)
    return (without_shared_lines(docs, lines, least_documents=3, columns=["doc_id"])
            .select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
