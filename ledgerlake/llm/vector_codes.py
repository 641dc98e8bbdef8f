"""Compression of vectors into short codes, with Orchard's search for the nearest entry.

A vector is scaled to integers and cut into equal parts. Each part position
has a codebook of a few dozen entries; a part is replaced by the number of its
nearest entry. Entries start as the parts of the first vectors and move to the
mean of the parts assigned to them. All arithmetic is on integers, so every
run and every partitioning gives the same codes.

Orchard's search keeps, for each entry, the list of all entries sorted by
their distance to it. A search walks down the list of the best entry so far
and jumps to another entry's list as soon as that one is nearer. An entry more
than twice as far from the best one as the searched part is cannot be nearer,
by the triangle inequality, so there the walk ends. Visited entries are marked
and not measured again.

Rows without a vector, with a null or non-finite component, or with a
component of ``LARGEST`` or more in size (whose squared distances could
overflow) are left out, as are vectors that cannot be cut into equal parts and
those of another length than the first one's. Repeated rows are coded alike;
of rows with equal ids the smaller vector comes first, and null ids come last.
With fewer vectors than entries, each is an entry. An empty table gives no row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

LARGEST = 2 ** 17


@dataclass(frozen=True)
class Codebook:
    """The entries of one part position, with the sorted neighbour list of each.

    ``near[i]`` are all entries by their distance to entry i, ``gaps[i]`` those
    squared distances.
    """

    entries: np.ndarray
    near: np.ndarray
    gaps: np.ndarray

    @staticmethod
    def of(entries: np.ndarray) -> "Codebook":
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        near = np.argsort(between, axis=1, kind="stable")
        return Codebook(entries, near, np.take_along_axis(between, near, axis=1))

    def search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part, the lowest of equally near ones, and its squared distance."""
        size = len(self.entries)
        # Start from an entry whose first component is close; any start gives the same result.
        by_first = np.argsort(self.entries[:, 0], kind="stable")
        best = by_first[np.searchsorted(self.entries[by_first, 0], parts[:, 0]).clip(max=size - 1)]
        distance = ((parts - self.entries[best]) ** 2).sum(axis=1)
        place = np.zeros(len(parts), np.int64)
        visited = np.zeros((len(parts), size), bool)
        visited[np.arange(len(parts)), best] = True
        walking = np.arange(len(parts))
        while len(walking):
            at, step = best[walking], place[walking]
            within = step < size
            within[within] = self.gaps[at[within], step[within]] <= 4 * distance[walking[within]]
            walking, at, step = walking[within], at[within], step[within]
            found = self.near[at, step]
            place[walking] += 1
            new = ~visited[walking, found]
            rows, found = walking[new], found[new]
            visited[rows, found] = True
            measured = ((parts[rows] - self.entries[found]) ** 2).sum(axis=1)
            nearer = (measured < distance[rows]) | ((measured == distance[rows]) & (found < best[rows]))
            jumps = rows[nearer]
            best[jumps], distance[jumps], place[jumps] = found[nearer], measured[nearer], 0
        return best, distance


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """(vec_id, embedding, label) of the rows that can be coded, whatever their length."""
    # NaN compares as greater than any number, so one comparison rules out all non-finite components.
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"), "label")
            .where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & sound))


def _scaled(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """Vectors of one length as rows of integers, each component multiplied by ``scale`` and rounded down."""
    return np.floor(column.flatten().to_numpy() * scale).astype(np.int64).reshape(-1, length)


def _moved(vectors: DataFrame, books: list[Codebook], scale: int) -> list[Codebook]:
    """Each entry moved to the rounded-down mean of the parts nearest to it; unused ones stay.

    Every task adds up its own parts, so its result has a row per component of
    the codebooks, however many vectors it reads.
    """
    length = sum(book.entries.shape[1] for book in books)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(book.entries) for book in books]
        used = [np.zeros(len(book.entries), np.int64) for book in books]
        for batch in batches:
            parts = np.split(_scaled(batch.column(0), length, scale), len(books), axis=1)
            for i, (book, part) in enumerate(zip(books, parts)):
                entry, _ = book.search(part)
                np.add.at(sums[i], entry, part)
                used[i] += np.bincount(entry, minlength=len(used[i]))
        for i, (total, count) in enumerate(zip(sums, used)):
            entry, position = np.divmod(np.arange(total.size), total.shape[1])
            yield pa.RecordBatch.from_pydict({
                "part": np.full(total.size, i), "entry": entry, "position": position,
                "total": total.ravel(), "used": count[entry]})

    summed = (vectors.select("embedding")
              .mapInArrow(totals, "part long, entry long, position long, total long, used long")
              .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("used").alias("used")))
    entries = [book.entries.copy() for book in books]
    for row in summed.where("used > 0").collect():
        entries[row["part"]][row["entry"], row["position"]] = row["total"] // row["used"]
    return [Codebook.of(e) for e in entries]


def train(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> list[Codebook]:
    """One codebook per part position, from ``usable_vectors`` of one length."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    start = _scaled(first.column(0).combine_chunks(), len(first.column(0)[0]), scale)
    books = [Codebook.of(part) for part in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        books = _moved(vectors, books, scale)
    return books


def encode(vectors: DataFrame, books: list[Codebook], scale: int) -> DataFrame:
    """(vec_id, label, code, error): the entry numbers in hex and the squared distance to the coded vector."""
    length = sum(book.entries.shape[1] for book in books)
    digits = max(2, len(f"{len(books[0].entries) - 1:x}"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.split(_scaled(batch.column("embedding"), length, scale), len(books), axis=1)
            found = [book.search(part) for book, part in zip(books, parts)]
            numbers = np.stack([entry for entry, _ in found], axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array(["".join(f"{n:0{digits}x}" for n in row) for row in numbers], pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(codes, f"vec_id long, label {label}, code string, error long")


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of all vectors: vec_id, code, error, label_error (summed over the label), codebooks_sha256."""
    usable = usable_vectors(vectors, parts)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if first is None:
        return usable.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                             F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    alike = usable.where(F.size("embedding") == first[0])
    books = train(alike, parts, entries, rounds, scale)
    coded = stored(encode(alike, books, scale), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of 16 parts with 64 entries each."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
