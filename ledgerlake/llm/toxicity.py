"""Toxicity scores from subword embeddings and a linear softmax.

A text is a bag of subwords: the byte 3- to 5-grams of its lower-case words,
hashed to a fixed number of buckets, so a misspelt insult shares most of its
vectors with the known one. A passage is the mean of its subwords' embeddings,
and a softmax on it gives the probability that it is toxic. Embeddings and
softmax are trained together in numpy on a bounded sample of labelled
documents. A document is as toxic as its most toxic passage, in training as in
scoring, so that an insult in a long text is not averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, packed, stored

#: ASCII characters other than letters and digits end a word.
GAPS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SIZES = (3, 4, 5)
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393], np.uint32)


def subwords(text: str | None, bits: int) -> np.ndarray:
    """Buckets of the subwords that start at each byte, a row per length; the last bucket stands for none.

    A word's first and last subwords hold the gap beside it; none reaches
    over a gap.
    """
    raw = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace").translate(GAPS) + b"     ", np.uint8)
    gap, code, count = raw == 32, raw.astype(np.uint32), len(raw) - max(SIZES) + 1
    found = np.empty((len(SIZES), count), np.uint32)
    mixed = code[:count] * MULTIPLIERS[0] + code[1:count + 1] * MULTIPLIERS[1]
    broken = gap[:count] & gap[1:count + 1]
    for row, size in enumerate(SIZES):
        mixed = mixed + code[size - 1:count + size - 1] * MULTIPLIERS[size - 1]
        broken = broken | gap[size - 2:count + size - 2]
        found[row] = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(32 - bits)
        found[row][broken] = 2 ** bits
    return found


def passage_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sums over each ``width`` neighbouring values; one sum for a shorter text."""
    total = np.cumsum(np.concatenate([[0.0], values]))
    return total[width:] - total[:-width] if len(values) > width else total[-1:]


@dataclass
class ToxicityModel:
    """The embeddings' weights in the softmax, which is all that scoring needs."""

    weights: np.ndarray
    bias: float
    width: int
    bits: int

    def passages(self, found: np.ndarray) -> np.ndarray:
        return passage_sums(self.weights[found].sum(axis=0), self.width) / (self.width * len(SIZES)) + self.bias

    def score(self, text: str | None) -> float:
        """The probability that the most toxic passage is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.passages(subwords(text, self.bits)).max(), -30, 30))))


def train(texts: list[str], toxic: np.ndarray, width: int = 16, bits: int = 18, size: int = 8, rounds: int = 80,
          rate: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax by Adam on the loss of each text's most toxic passage.

    Embeddings start along the log-odds of their subwords' document counts,
    which points the first rounds to the passages that matter. Without texts
    of both classes the model is the class share alone.
    """
    count, none = np.array([(toxic == 0).sum(), (toxic == 1).sum()]), 2 ** bits
    prior = float(np.log((count[1] + 0.5) / (count[0] + 1.5)))
    if not count.all():
        return ToxicityModel(np.zeros(none + 1, np.float32), prior, width, bits)
    docs = [subwords(t, bits) for t in texts]
    seen = np.zeros((2, none + 1))
    for found, kind in zip(docs, toxic):
        seen[int(kind), np.unique(found)] += 1
    odds = np.log((seen[1] + 1) / (count[1] + 2)) - np.log((seen[0] + 1) / (count[0] + 2))
    rng = np.random.default_rng(seed)
    softmax = rng.normal(0, 1, (size, 2))
    along = softmax[:, 1] - softmax[:, 0]
    embed = rng.normal(0, 0.01, (none + 1, size)) + odds[:, None] * along / (along @ along)
    embed[none] = 0
    bias = np.array([0.0, prior])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (embed, softmax, bias)]
    target = np.eye(2)[toxic.astype(int)]
    for turn in range(1, rounds + 1):
        if turn % 4 == 1:
            now = ToxicityModel((embed @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), 0.0, width, bits)
            tops = [int(now.passages(found).argmax()) for found in docs]
            chosen = [found[:, at:at + width].ravel() for found, at in zip(docs, tops)]
            flat, owner = np.concatenate(chosen), np.repeat(np.arange(len(docs)), [len(c) for c in chosen])
            used, place = np.unique(flat, return_inverse=True)
            cell, times = np.unique(owner * len(used) + place, return_counts=True)
            owner, place, share = cell // len(used), cell % len(used), times / (width * len(SIZES))
        mean = np.stack([np.bincount(owner, share * embed[used[place], k], len(docs)) for k in range(size)], axis=1)
        logits = mean @ softmax + bias
        odds_now = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds_now / odds_now.sum(axis=1, keepdims=True) - target) / len(docs)
        pull = error @ softmax.T
        to_embed = np.zeros_like(embed)
        for k in range(size):
            to_embed[used, k] = np.bincount(place, share * pull[owner, k], len(used))
        to_embed[none] = 0
        for value, slope, (first, second) in zip((embed, softmax, bias), (to_embed, mean.T @ error, error.sum(axis=0)),
                                                 moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            value -= rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.999 ** turn)) + 1e-8)
    return ToxicityModel((embed @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]), width, bits)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 16384) -> ToxicityModel:
    """Train on at most ``most_rows`` labelled documents of at most ``most_chars`` characters each.

    A third of them are toxic where there are enough; those with the smallest
    hashes of their ids are taken. Labels that are null, or whose document is
    missing or held out, are not used; of several labels of a document the
    toxic one counts.
    """
    usable = (labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic")))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .where(F.length("text") <= most_chars))
    sizes = stored(texts.select("doc_id").distinct().join(usable, "doc_id"), "labelled")
    order = F.xxhash64("doc_id")
    picked = [sizes.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(share)
              for kind, share in ((1, most_rows // 3), (0, most_rows - most_rows // 3))]
    chosen = picked[0].union(picked[1]).toPandas()
    toxic = dict(zip(chosen["doc_id"].tolist(), chosen["toxic"].tolist()))
    if not toxic:
        return train([], np.zeros(0))
    ids = docs.sparkSession.createDataFrame([(i,) for i in toxic], "doc_id long")
    sample = (texts.join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
              .toPandas().sort_values("doc_id"))
    return train(sample["text"].tolist(), np.array([toxic[i] for i in sample["doc_id"].tolist()]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` with the toxicity of ``text`` (0 to 1) in a new column ``name``; texts without words get the base rate."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shipped.value
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.coalesce(F.col("text"), F.lit(""))))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    thin = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = with_toxicity(thin, fit(docs, labels), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def harmless_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    scored = with_toxicity(packed(docs), fit(docs, labels), "toxicity")
    return scored.where("toxicity < 0.5").select("document.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
