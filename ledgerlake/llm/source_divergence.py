"""How the vocabulary of each source differs from the other sources of its language.

Texts that occur many times are counted once: identical texts of a language
are folded to one text with the number of its copies in each source, that text
is split into terms once, and its term counts are added as often as it occurs.

Terms are runs of letters, where every character beyond ASCII counts as one,
with A-Z lower-cased. A language keeps the terms found in enough of its
documents. The frequency p of a term in a group is smoothed and scaled to an
integer, and the divergence of two frequencies is floor((p - q)^2 / (p + q)).
Two sources share few of their terms, so their summed divergence is put
together from the terms both have and, by closed form, from those that one or
both lack; no table of all terms by all sources is built.

Null text, language and source count as ''. Every occurring pair of language
and source is a group, even without any term. Repeated rows count as documents
of their own. An empty table gives no row.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, stored

# Bytes of UTF-8 text as bytes of terms: letters lower-cased, other ASCII characters as spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
# Terms that a task holds before it passes their counts on.
_HELD_TERMS = 500_000


def distinct_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each text of a language once, with its copies per source, and the groups (lang, source) that occur.

    Copies are counted by digest before the texts move, so a text that fills a
    third of the table is shuffled once per task.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    keyed = filled.withColumn("digest", F.unhex(F.sha2("text", 256)))
    counted = stored(keyed.groupBy("lang", "source", "digest").agg(F.count("*").alias("copies")), "copies")
    copies = counted.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "sources"), \
        counted.select("lang", "source").distinct()


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of each task's texts over all their copies; each text is split once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found_in = defaultdict(Counter), defaultdict(Counter)

        def flushed() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in counts.items():
                within = found_in[lang, source]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms), pa.string()),
                    "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array([t.decode("utf-8", "replace") for t in terms], pa.string()),
                    "count": pa.array(list(terms.values()), pa.int64()),
                    "documents": pa.array([within[t] for t in terms], pa.int64())})
            counts.clear(), found_in.clear()

        for batch in batches:
            for lang, text, sources in zip(*(batch.column(c) for c in range(3))):
                words = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
                lang, once = lang.as_py(), None
                for group in sources.as_py():
                    key, copies = (lang, group["source"]), group["copies"]
                    if copies == 1:
                        counts[key].update(words)
                        found_in[key].update(set(words))
                    else:
                        once = once or Counter(words)
                        for term, n in once.items():
                            counts[key][term] += n * copies
                            found_in[key][term] += copies
            if sum(map(len, counts.values())) > _HELD_TERMS:
                yield from flushed()
        yield from flushed()

    return texts.mapInArrow(count, "lang string, source string, term string, count long, documents long")


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, source, term, count, lang_count) of the terms found in enough documents of their language.

    The counts move once, by language and term; a term then has at most one row per source.
    """
    summed = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    of_term = Window.partitionBy("lang", "term")
    return (summed.withColumns({"lang_count": F.sum("count").over(of_term), "found_in": F.sum("documents").over(of_term)})
            .where(F.col("found_in") >= least_documents).select("lang", "source", "term", "count", "lang_count"))


def frequency(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)) without rounding; null if there is no term."""
    exact = [(F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)") for c in (count, total, terms)]
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (exact[0] + F.lit(2))
    below = exact[1] + F.lit(2) * exact[2]
    return F.lit(1).cast("long") + F.call_function("div", above, F.nullif(below, F.lit(0)))


def divergence(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(p) + F.col(q))


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Each source against every other source of its language, and its most telling terms.

    Columns: lang, source, part, item, value, rank. Part 'pair' has one row per
    other source (item) with the summed divergence; part 'term' the terms that
    are more frequent in the source than in its language, up to ``top_terms``.
    """
    texts, occurring = distinct_texts(docs)
    kept = stored(kept_terms(term_counts(texts), least_documents), "kept-terms")
    languages = (kept.groupBy("lang", "term").agg(F.first("lang_count").alias("count"))
                 .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total")))
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("held"))
    # p_none: the frequency of a term that the source lacks.
    groups = stored(occurring.join(languages, "lang", "left").join(sizes, ["lang", "source"], "left")
                    .fillna(0, ["terms", "lang_total", "total", "held"])
                    .withColumn("p_none", frequency(F.lit(0), "total", "terms")), "groups")
    scored = kept.join(groups, ["lang", "source"]).withColumn("p", frequency("count", "total", "terms"))
    return _pairs(scored, groups).unionByName(_telling_terms(scored, top_terms))


def _pairs(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of each two sources of a language.

    It is the sum over the terms of one as if the other lacked them, the same
    the other way round, what the shared terms change in that, and the terms
    that both lack, all alike.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("p_none").alias("q_none"),
                          F.col("held").alias("other_held"))
    both = (groups.join(other, "lang").where("source != other")
            .select("lang", "source", "other", F.coalesce(
                (F.col("terms") - F.col("held") - F.col("other_held")) * divergence("p_none", "q_none"),
                F.lit(0)).alias("value")))
    # Terms of equal frequency diverge alike from a source that lacks them.
    alone = (scored.groupBy("lang", "source", "p").agg(F.count("*").alias("alike")).join(other, "lang")
             .where("source != other").withColumn("value", F.col("alike") * divergence("p", "q_none"))
             .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    mine = scored.select("lang", "term", "source", "p", "p_none")
    theirs = scored.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"),
                           F.col("p_none").alias("q_none"))
    shared = (mine.join(theirs, ["lang", "term"]).where("source < other")
              .withColumn("value", divergence("p", "q") - divergence("p", "q_none") - divergence("p_none", "q")
                          + divergence("p_none", "q_none"))
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    swapped = [F.col("lang"), F.col("other").alias("source"), F.col("source").alias("other"), F.col("value")]
    summed = (both.union(alone).union(alone.select(*swapped)).union(shared).union(shared.select(*swapped))
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    return summed.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                         F.row_number().over(order).alias("rank"))


def _telling_terms(scored: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (scored.withColumn("q", frequency("lang_count", "lang_total", "terms")).where("p > q")
            .withColumn("value", divergence("p", "q")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the terms found in at least 10 documents of their language."""
    return source_divergence(documents(spark, folder))
