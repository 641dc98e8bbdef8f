"""From a raw corpus to token ids: score, deduplicate, mix, encode.

``run`` applies the stages to the ``documents`` table in order. Each stage
takes (spark, docs, folder) and works on everything that its predecessor kept,
read back from Parquet in the shared folder. All but the last return the
columns of their input; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import bpe, exact_dedup, mixing, simhash, storage, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, trained on the labelled ones, does not call toxic."""
    return toxicity.harmless_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.distinct_documents(docs, exact_dedup.DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of the mixture, those of small sources up to twice."""
    return mixing.mixed_documents(docs, most_repeats=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row of the mixture."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the cleaned and mixed corpus."""
    docs = storage.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = storage.stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
