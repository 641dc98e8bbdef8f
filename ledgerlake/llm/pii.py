"""Personal data: fixed patterns, and identifiers learned from their context.

Emails, IP addresses, card numbers and phone numbers are found by fixed
patterns. These seeds also teach where identifiers stand: the two words before
one are a lexical pattern. Patterns and all possible identifiers that they
precede form a graph that Spark scores in rounds: a pattern is worth the share
of its occurrences that precede a known identifier, an identifier the worth of
the patterns that precede it. So identifiers found by one pattern teach others.
Patterns that end above a threshold mark identifiers that no fixed pattern
describes (local phone numbers, account numbers).

Spans are code points, end exclusive. Null and empty texts have none, an empty
table gives no rows; repeated rows get equal rows. Texts of any length are read
whole, in time that grows with their length.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spans import Taken
from ledgerlake.llm.storage import documents, stored

KINDS = ("email", "ip", "card", "phone")
#: What may stand before an @, and what must follow it.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word that may be an identifier: five digits or more, or an @ inside.
CANDIDATE = re.compile(r"(?=(?:[^0-9]*[0-9]){5}|.+@.)[^,;:!?\"'<>]+")
#: Every identifier has one of these.
MARK = re.compile(r"[0-9@]")
#: The size of the filter that is sent to the tasks: 1 MB.
FILTER_BITS = 1 << 23
#: Opening punctuation before a word; a bracket around digits belongs to the number.
OPENING = r"(?:[<\[{\"'“‘«„]|\((?![0-9]+\)))*+"
GROUP = r"\(?[0-9](?:[0-9().-]*[0-9)])?"
#: A word after its opening punctuation; digit groups with single spaces between them are one.
TOKEN = re.compile(rf"(?=\S){OPENING}({GROUP}(?: {GROUP}(?![^\W_]))+\S*|\S*)")
#: Digits of the shortest and longest number that stands in a list.
SHORTEST, LONGEST = 5, 19

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, each @ looked at once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def numbers(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """A run of digit groups as single numbers.

    Up to ``LONGEST`` digits are one number. A longer run is a list: of numbers
    with equally many digits if its groups allow that, the longest such, else of
    as many whole groups each as fit.
    """
    groups, total = [], 0
    for m in re.compile(r"\S+").finditer(text, start, end):
        total += sum(map(str.isdigit, m[0]))
        groups.append((*m.span(), total))
    size = total
    if total > LONGEST:
        ends = {n for _, _, n in groups}
        size = next((n for n in range(LONGEST, SHORTEST - 1, -1) if total % n == 0 and ends.issuperset(range(n, total, n))), LONGEST)
    found, first, before = [], start, 0
    for k, (_, last, n) in enumerate(groups):
        if k + 1 == len(groups) or groups[k + 1][2] - before > size:
            if n - before >= SHORTEST:
                found.append((first, last))
            first, before = groups[min(k + 1, len(groups) - 1)][0], n
    return found


def candidates(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The possible identifiers in a word: one, or each number of a list."""
    word = CANDIDATE.match(text, start, end)
    if not word:
        return []
    found = numbers(text, start, word.end()) if " " in word[0] else [word.span()]
    trimmed = []
    for a, b in found:
        b = a + len(text[a:b].rstrip(".- ]}"))
        trimmed.append((a, b - (text[b - 1] == ")" and "(" not in text[a:b])))
    return trimmed


def _rows(docs: DataFrame, work, schema: str) -> DataFrame:
    """The rows that ``work(texts)`` yields for the texts of each batch."""
    names = [f.split()[0] for f in schema.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64()}[f.split()[1]] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(work(t.as_py() or "" for t in batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def following(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(first, second, start, end) of each word that has two words before it, without opening punctuation."""
    first = second = ""
    for m in TOKEN.finditer(text):
        if first:
            yield first, second, *m.span(1)
        word = m[1] or m[0]
        first, second = word.split()[-2:] if " " in word else (second, word)


@dataclass(frozen=True)
class PatternFilter:
    """A bitmap of hashed patterns, of one size for any number of them.

    It spares the tasks most contexts that are no pattern; the join with the
    table of patterns decides.
    """

    bits: bytes

    def __contains__(self, pattern: str) -> bool:
        at = zlib.crc32(pattern.encode()) % FILTER_BITS
        return bool(self.bits[at >> 3] >> (at & 7) & 1)

    @classmethod
    def of(cls, patterns: DataFrame) -> PatternFilter | None:
        """The filter of a table of patterns; None if it is empty."""
        # The bitmap functions count from 1.
        place = F.crc32(F.encode("pattern", "utf-8")) % FILTER_BITS + 1
        rows = (patterns.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
        bits = bytearray(FILTER_BITS // 8)
        for r in rows:
            at = (r["bucket"] - 1) * len(r["bits"])
            bits[at:at + len(r["bits"])] = r["bits"]
        return cls(bytes(bits)) if rows else None


@dataclass(frozen=True)
class Patterns:
    """Lexical patterns (two words) and the kind of identifier that each precedes, as a table (pattern, kind)."""

    table: DataFrame

    @property
    def kinds(self) -> dict[str, str]:
        """The table as a dictionary, for looking at a small one."""
        return {r["pattern"]: r["kind"] for r in self.table.collect()}


def induce_patterns(docs: DataFrame, least_seeds: int = 3, rounds: int = 3, least_score: float = 0.5) -> Patterns:
    """Learn the patterns that announce identifiers; each needs ``least_seeds`` different seeds, whatever the corpus size."""
    def possible(texts: Iterator[str]) -> Iterator[tuple]:
        """What may be an identifier, with the pattern before it, and its kind if a fixed pattern tells."""
        for text in texts:
            if not MARK.search(text):
                continue
            fixed = fixed_spans(text)
            known, taken = {start: (kind, end) for kind, start, end in fixed}, Taken(s[1:] for s in fixed)
            for first, second, start, end in following(text):
                if start in known:
                    kind, end = known[start]
                    yield f"{first} {second}".lower(), text[start:end], kind
                elif MARK.search(text, start, end):
                    for a, b in candidates(text, start, end):
                        if not taken.overlaps(a, b):
                            yield f"{first} {second}".lower(), text[a:b], None

    graph = stored(_rows(docs, possible, "pattern string, entity string, kind string")
                   .groupBy("pattern", "entity").agg(F.max("kind").alias("kind")), "graph")
    contexts = stored(graph.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= least_seeds).select("pattern"), "contexts")
    maybe = PatternFilter.of(contexts)
    if maybe is None:
        return Patterns(contexts.withColumn("kind", F.lit("")))
    shipped = docs.sparkSession.sparkContext.broadcast(maybe)

    def ordinary_words(texts: Iterator[str]) -> Iterator[tuple]:
        """How often each pattern precedes a word that is no identifier."""
        met: Counter = Counter()
        for text in texts:
            taken = Taken(s[1:] for s in fixed_spans(text))
            for first, second, start, end in following(text):
                pattern = f"{first} {second}".lower()
                if pattern in shipped.value and not taken.overlaps(start, end) and not candidates(text, start, end):
                    met[pattern] += 1
        return iter(met.items())

    # Repeats of one identifier count once: a copied text is no further evidence.
    named = stored(graph.join(contexts, "pattern", "left_semi"), "named")
    ordinary = stored(_rows(docs, ordinary_words, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
                      .join(contexts, "pattern", "left_semi"), "ordinary")
    seeds = graph.where("kind is not null").groupBy("entity").agg(F.max("kind").alias("kind")).withColumn("worth", F.lit(1.0))
    scores = seeds
    for _ in range(rounds):
        told = named.drop("kind").join(scores, "entity", "left").groupBy("pattern").agg(
            F.sum("worth").alias("worth"), F.count("*").alias("named"), F.count("worth").alias("support"), F.mode("kind", True).alias("kind"))
        score = F.col("worth") / (F.col("named") + F.coalesce("n", F.lit(0)))
        rated = stored(told.where(F.col("support") >= least_seeds).join(ordinary, "pattern", "left")
                       .select("pattern", "kind", score.alias("score")), "patterns")
        learned = (named.drop("kind").join(rated, "pattern").groupBy("entity")
                   .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("worth"))
                   .join(seeds, "entity", "left_anti"))
        scores = stored(seeds.unionByName(learned), "entities")
    return Patterns(stored(rated.where(F.col("score") >= least_score).select("pattern", "kind"), "learned"))


def possible_spans(text: str, fixed: list[Span], maybe: PatternFilter) -> list[dict]:
    """Possible identifiers beside the fixed spans, each with the two words before it."""
    taken, found = Taken(s[1:] for s in fixed), []
    for first, second, start, end in following(text) if MARK.search(text) else ():
        if MARK.search(text, start, end) and (pattern := f"{first} {second}".lower()) in maybe:
            found += [{"pattern": pattern, "start": a, "end": b} for a, b in candidates(text, start, end) if not taken.overlaps(a, b)]
    return found


def with_learned_spans(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """``rows`` with those of their possible spans whose context is a pattern, among the fixed ones by kind and start."""
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "spans")
    order = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    learned = (rows.select("row", F.inline("possible")).join(patterns, "pattern")
               .groupBy("row").agg(F.collect_list(F.struct(order["kind"].alias("at"), "start", "end", "kind")).alias("learned")))
    fixed = F.transform(F.filter(F.split("spans", ","), lambda s: s != ""), lambda s: F.struct(
        order[F.split(s, ":")[0]].alias("at"), F.split(s, ":")[1].cast("long").alias("start"),
        F.split(s, ":")[2].cast("long").alias("end"), F.split(s, ":")[0].alias("kind")))
    joined = F.array_join(F.transform(F.array_sort(F.concat(fixed, "learned")),
                                      lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (rows.join(learned, "row", "left")
            .withColumn("spans", F.when(F.col("learned").isNull(), F.col("spans")).otherwise(joined))
            .drop("row", "possible", "learned"))


def find_personal_data(docs: DataFrame, patterns: Patterns) -> DataFrame:
    """One row per document: counts by kind and digest of the fixed spans, and all spans as kind:start:end."""
    maybe = PatternFilter.of(patterns.table)
    shipped = docs.sparkSession.sparkContext.broadcast(maybe)
    names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans", "possible"]
    possible = pa.list_(pa.struct([("pattern", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for value in batch.column("text"):
                text = value.as_py() or ""
                fixed = fixed_spans(text)
                counts = Counter(kind for kind, _, _ in fixed)
                base = ",".join("%s:%d:%d" % s for s in fixed)
                row = [*[counts[kind] for kind in KINDS], hashlib.sha256(base.encode()).hexdigest(),
                       base, possible_spans(text, fixed, shipped.value) if shipped.value else []]
                for column, cell in zip(columns, row):
                    column.append(cell)
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2 + [possible]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names)

    thin = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = thin.mapInArrow(run, ", ".join(["doc_id long", *[f"n_{k} long" for k in KINDS], "base_sha256 string", "spans string",
                                           "possible array<struct<pattern: string, start: long, end: long>>"]))
    return with_learned_spans(rows, patterns.table) if maybe else rows.drop("possible")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with patterns learned from all of them."""
    docs = documents(spark, folder)
    return find_personal_data(docs, induce_patterns(docs))
