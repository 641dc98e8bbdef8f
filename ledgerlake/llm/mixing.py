"""Mixing sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised. The exponent is found by bisection:
the flattest mixture whose smallest source is not repeated more often than
allowed, or the one with a given entropy. The budget is the smallest that uses
every document at least once, so nothing is dropped; small sources repeat.

The mixture is dealt into blocks of equal token budget that each hold every
source in its weight. Per repetition, documents are permuted by a hash; a
histogram of tokens over hash ranges (a bounded table per source) says where
each block begins, so no source is ever sorted or gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, packed, stored

#: Hash ranges per source and repetition: budgets are met to this fraction of a source.
RANGES = 1024
#: Most sources whose weights are sent to all tasks, about 10 MB; more are joined by a shuffle.
SENT_SOURCES = 100_000


def weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised powers of the sources' token shares."""
    total = sum(tokens.values())
    powers = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def entropy(shares: dict[str, float]) -> float:
    return -sum(p * math.log(p) for p in shares.values() if p)


def repetitions(tokens: dict[str, int], shares: dict[str, float]) -> dict[str, float]:
    """How often each source is read when the one read least is read once."""
    rates = {s: shares[s] / n for s, n in tokens.items()}
    return {s: rate / min(rates.values()) for s, rate in rates.items()}


def bisect_exponent(good: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that is good, where all larger ones are good too; 1 if none is."""
    low, high = 0.0, 1.0
    if good(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if good(middle) else (middle, high)
    return high


def find_exponent(tokens: dict[str, int], most_repeats: float, target_entropy: float | None = None) -> float:
    """The exponent for a repetition limit or, if given, for a target entropy (in nats) of the weights."""
    if target_entropy is not None:
        return bisect_exponent(lambda a: entropy(weights(tokens, a)) <= target_entropy)
    return bisect_exponent(lambda a: max(repetitions(tokens, weights(tokens, a)).values()) <= most_repeats)


def mix(docs: DataFrame, most_repeats: float = 2.0, target_entropy: float | None = None, blocks: int = 64,
        columns: list[str] | None = None) -> DataFrame:
    """A row per use of each document.

    Columns: document (a struct of its ``columns``, by default all), source,
    weight, repeat, block, order_in_block. Reading by block, then order_in_block, gives the mixture. A null source is
    a source of its own, shared with the empty name. Documents without words
    count as one token. Rows that repeat a doc_id keep together. An empty
    table gives no rows. The sources' totals, one row each, go to the driver.
    """
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    whole = packed(docs, source, columns=columns)
    thin = stored(whole.select("doc_id", "source", words.cast("long").alias("tokens")), "tokens")
    tokens = {r["source"]: r["n"] for r in thin.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    shares = weights(tokens, find_exponent(tokens, most_repeats, target_entropy)) if tokens else {}
    uses = repetitions(tokens, shares) if tokens else {}
    plan = docs.sparkSession.createDataFrame([(s, shares[s], uses[s], uses[s] * tokens[s]) for s in tokens],
                                             "source string, weight double, uses double, budget double")
    if len(tokens) <= SENT_SOURCES:
        plan = F.broadcast(plan)

    def copies(df: DataFrame) -> DataFrame:
        """A row per use that the source may come to, with its place in the permutation of that use."""
        last = F.ceil(F.col("uses") - 1e-9).cast("int") - 1
        return (df.join(plan, "source").withColumn("repeat", F.explode(F.sequence(F.lit(0), last)))
                .withColumn("order_in_block", F.xxhash64("doc_id", "repeat"))
                .withColumn("range", F.pmod(F.shiftright("order_in_block", 20), F.lit(RANGES)).cast("int")))

    ahead = Window.partitionBy("source").orderBy("repeat", "range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(ahead), F.lit(0))
    dealt = (copies(thin).groupBy("source", "budget", "uses", "repeat", "range").agg(F.sum("tokens").alias("n"))
             .withColumn("before", before)
             .where((F.col("repeat") + 1 <= F.col("uses") + 1e-9) | (F.col("before") + F.col("n") / 2 <= F.col("budget")))
             .select("source", "repeat", "range",
                     F.least(F.floor(F.col("before") / F.col("budget") * blocks), F.lit(blocks - 1)).cast("int").alias("block")))
    dealt = stored(dealt, "blocks")
    return (copies(whole.drop("text")).join(dealt, ["source", "repeat", "range"])
            .select("document", "source", "weight", "repeat", "block", "order_in_block"))


def mixed_documents(docs: DataFrame, most_repeats: float = 2.0) -> DataFrame:
    """The mixture itself: ``docs`` with repeated rows, in block order over the output's partitions."""
    place = ["block", "order_in_block"]
    return mix(docs, most_repeats).repartitionByRange(*place).sortWithinPartitions(*place).select("document.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each use of each document in the mixture of all sources: weight, repetition, block and order."""
    mixed = mix(documents(spark, folder), columns=["doc_id"])
    return mixed.select("document.*", "source", "weight", "repeat", "block", "order_in_block")
