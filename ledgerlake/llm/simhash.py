"""Near-duplicates by SimHash fingerprints, searched with vantage-point trees.

A text becomes a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in at most ``radius`` bits are linked, and linked texts
form components.

All links are found without comparing all pairs. The fingerprint is cut into
halves; two fingerprints within ``radius`` bits agree to within
``radius // 2`` bits in one half at least. Each half has a vantage-point tree:
an inner node holds a vantage point and a distance, and sends a fingerprint to
the near or the far side by its Hamming distance to the vantage point. By the
triangle inequality, a search ball of radius r reaches the other side only
when that distance lies within r of the node's distance; such fingerprints
visit the leaves across the boundary too. Each leaf is a shard that one task
compares exactly, over all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected
from ledgerlake.llm.storage import documents, packed, stored


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:len(words) - size + 1].tolist(),
                                                                  ends[size - 1:].tolist())),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in a new column ``name``."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, of_texts(F.coalesce(F.col("text"), F.lit(""))))


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree over one half of the fingerprints, its nodes numbered like a heap.

    ``points[i]`` and ``cuts[i]`` are the vantage point and the distance of
    inner node i; its children are 2i + 1 (distance up to the cut) and 2i + 2.
    """

    mask: int
    radius: int
    depth: int
    points: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def build(sample: np.ndarray, mask: int, radius: int, depth: int, seed: int) -> "VantageTree":
        """Random vantage points; each cut is the one that halves the sample at its node best."""
        points = np.random.default_rng(seed).integers(0, 2 ** 64, 2 ** depth, np.uint64) & np.uint64(mask)
        cuts = np.full(2 ** depth, 16)
        held = {0: sample}
        for node in range(2 ** depth - 1):
            own = held.pop(node)
            distance = np.bitwise_count((own ^ points[node]) & np.uint64(mask))
            if len(own):
                cuts[node] = np.argmin(np.abs(np.cumsum(np.bincount(distance)) / len(own) - 0.5))
            held[2 * node + 1], held[2 * node + 2] = own[distance <= cuts[node]], own[distance > cuts[node]]
        return VantageTree(mask, radius, depth, points, cuts)

    def route(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, leaf and home flag of every visit; each value has one home leaf.

        Of a pair on both sides of a node, the value on the near side visits
        the far side, so each pair meets in the home leaf of one of them.
        """
        row, node = np.arange(len(values)), np.zeros(len(values), np.int64)
        home = np.ones(len(values), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count((values[row] ^ self.points[node]) & np.uint64(self.mask)).astype(np.int64)
            cut = self.cuts[node]
            near = np.where(home, distance <= cut, distance - self.radius <= cut)
            far = distance + self.radius > cut
            stays, crosses = near, np.where(home, ~near | far, far)
            row = np.concatenate([row[stays], row[crosses]])
            node, home = (np.concatenate([2 * node[stays] + 1, 2 * node[crosses] + 2]),
                          np.concatenate([home[stays], home[crosses] & ~near[crosses]]))
        return row, node - (2 ** self.depth - 1), home


def leaf_links(values: np.ndarray, home: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect each home value of a leaf with all values within ``radius`` bits of it.

    Groups are merged while rows of distances are read, so that a group of n
    values gives n - 1 links, not one for each pair.
    """
    label = np.arange(len(values))
    step = max(1, 2 ** 22 // len(values))
    for at in range(0, len(home), step):
        close = np.bitwise_count(values[home[at:at + step], None] ^ values[None, :]) <= radius
        for i in np.flatnonzero(close.sum(axis=1) > 1):
            joined = label[close[i]]
            low = joined.min()
            if joined.max() != low:
                label[np.isin(label, joined)] = low
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def near_links(nodes: DataFrame, radius: int, leaf_size: int = 2048, task_size: int = 16384,
               sample_size: int = 65536) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fp) that connect all those within ``radius`` bits.

    Trees are as deep as leaves of about ``leaf_size`` fingerprints need. Their
    cuts come from a sample of about ``sample_size`` fingerprints; every
    fingerprint is routed. A leaf of more than ``task_size`` is dealt to
    several tasks in blocks, each pair of blocks meeting in one of them.
    """
    total = max(nodes.count(), 1)
    depth = max(0, math.ceil(math.log2(total / leaf_size)))
    sample = nodes.select("fp").sample(min(1.0, sample_size / total), 11).toPandas()["fp"].to_numpy("int64").view("uint64")
    trees = [VantageTree.build(sample, mask, radius // 2, depth, seed)
             for seed, mask in enumerate((0xFFFFFFFF, 0xFFFFFFFF00000000))]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, tree in enumerate(trees):
                row, leaf, home = tree.route(values)
                yield pa.RecordBatch.from_arrays([pa.array(2 * leaf + i), pa.array(values[row].view(np.int64)),
                                                  pa.array(home)], ["leaf", "fp", "home"])

    routed = stored(nodes.select("fp").mapInArrow(visits, "leaf long, fp long, home boolean"), "visits")
    blocks = routed.groupBy("leaf").agg(F.ceil(F.count("*") / task_size).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("own"))
    pairs = F.transform(others, lambda k: F.struct(F.least("own", k).alias("low"), F.greatest("own", k).alias("high")))
    dealt = (routed.join(blocks, "leaf", "left").withColumn("own", own)
             .withColumn("pair", F.explode(F.coalesce(pairs, F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high"))))))
             .select("leaf", "pair", "fp", "home"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fp"].to_numpy("int64").view("uint64")
        a, b = leaf_links(values, np.flatnonzero(group["home"].to_numpy()), radius)
        return pd.DataFrame({"a": a.view("int64"), "b": b.view("int64")})

    return dealt.groupBy("leaf", "pair").applyInPandas(compare, "a long, b long")


def label_components(prints: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id) for each fingerprint of ``prints`` (doc_id, fp).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` bits; null ids are passed over, and a component without any
    other id keeps a null.
    """
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = stored(connected(near_links(nodes, radius)), "components")
    rooted = stored(nodes.join(roots, F.col("fp") == F.col("node"), "left")
                    .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "rooted")
    lowest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "lowest")
    return stored(rooted.join(lowest, "root").select("fp", "component_id"), "labels")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Texts without words, null ones included, have fingerprint zero and are
    linked like any other. Repeated rows get equal rows.
    """
    thin = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(with_fingerprint(thin, shingle, "fp").select("doc_id", "fp"), "prints")
    return (prints.join(label_components(prints, radius), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The document with the smallest doc_id of each component, with all its columns.

    Rows that share id and fingerprint are one document and stay together.
    Among documents without an id, those of one fingerprint stay, when their
    component has no id at all.
    """
    marked = stored(with_fingerprint(packed(docs), shingle, "fp").select("document", "doc_id", "fp"), "marked")
    prints = marked.select("doc_id", "fp")
    labels = label_components(prints, radius)
    first = (prints.join(labels, "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component_id").agg(F.min("fp").alias("kept_fp")))
    same = (F.col("fp") == F.col("kept_fp")) & F.col("doc_id").eqNullSafe(F.col("component_id"))
    return marked.join(first, same, "left_semi").select("document.*")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(documents(spark, folder), shingle=3, radius=3)
