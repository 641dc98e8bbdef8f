"""Line-first quality rules on built-in column functions.

Every line of a document is judged by itself: by its punctuation, as
navigation, as boilerplate. Lines that fail are removed, and a document that
loses too much of its text that way is rejected. Whole-text counts (words,
symbols, repeated lines, words in repeated three-word windows) come with it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents

#: ASCII white space separates words.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: A finished line ends with one of these, white space, closing quotes and brackets aside.
END_MARKS = ".!?:;…。！？"
CLOSING = " \t\r\x0b\x0c\"'”’»)]"
#: Characters that set menu entries apart.
SEPARATOR = r"[|»›•·>]"
#: Phrases, in lower case, of lines that belong to a site and not to a text.
BOILERPLATE = (
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy", "cookie settings",
    "uses cookies", "enable javascript", "subscribe to our newsletter", "sign in to continue", "log in to comment",
    "click here to", "share this page", "share this article", "skip to content", "skip to main content",
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def good_line(line: Column, least_words: int = 8, most_marks: float = 0.12, most_separators: int = 2,
              entry: int = 60, notice: int = 200) -> Column:
    """Whether a line reads as prose: finished or long enough, few marks, no menu, no notice.

    A menu has more than ``most_separators`` separators and one for every
    ``entry`` characters; a notice has a boilerplate phrase for every
    ``notice`` characters. Long prose may hold some of both.
    """
    last = F.substring(F.rtrim(line, F.lit(CLOSING)), -1, 1)
    finished = last.isin(*END_MARKS) | line.rlike(rf"^(?:{SPACE})?(?:{WORD}++{SPACE}){{{least_words}}}")
    few_marks = _let(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""), lambda marks: (
        (F.length(marks) <= F.greatest(F.lit(2), F.length(line) * most_marks))
        & (F.regexp_count(marks, F.lit(SEPARATOR)) <= F.greatest(F.lit(most_separators), F.length(line) / entry))))
    boilerplate = _let(F.lower(line), lambda low: (
        reduce(or_, [low.contains(phrase) for phrase in BOILERPLATE])
        & ((F.length(low) <= notice) | (F.regexp_count(low, F.lit("|".join(BOILERPLATE))) * notice >= F.length(low)))))
    return finished & few_marks & ~boilerplate


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    # The last two entries are shorter than three words; they equal no other entry.
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda s, k: s["h"].eqNullSafe(F.get(ordered, k + 1)["h"])
                        | s["h"].eqNullSafe(F.get(ordered, k - 1)["h"]))
        return _let(F.array_sort(F.transform(same, lambda s: s["i"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _let(F.array_sort(placed), repeats))

    return _let(windows, count)


def judge_documents(docs: DataFrame, most_lost: float = 0.3, fewest_words: int = 50,
                    most_repeated: float = 0.5) -> DataFrame:
    """Counts and a verdict for each document, with its cleaned text.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, lost_share, cleaned_text. ``base_failed``
    marks short and repetitive texts; the line rules reject documents that
    lose more than ``most_lost`` of their characters. A null or empty text has
    zero counts and fails. Repeated rows are judged alike. An empty table gives
    no rows; texts of any length are read whole.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    counted = split.select(
        "doc_id", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: good_line(line)), "\n").alias("cleaned_text"))
    total = F.length(F.array_join("lines", "\n"))
    failed = ((F.col("n_words") < fewest_words)
              | (F.col("n_repeat_words") > F.col("n_words") * most_repeated))
    lost = F.when(total > 0, 1 - F.length("cleaned_text") / total).otherwise(F.lit(0.0))
    judged = counted.withColumn("base_failed", failed).withColumn("lost_share", lost)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("lost_share") <= most_lost)).alias("kept"),
                         "lost_share", "cleaned_text")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the line rules for every document."""
    return judge_documents(documents(spark, folder)).drop("cleaned_text")
