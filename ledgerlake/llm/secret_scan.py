"""Secrets: fixed patterns, and random strings told apart by character Markov models.

Assignments to secret names, access keys and long hexadecimal runs are found
by fixed patterns. Two Markov models of neighbouring characters, one of random
strings and one of ordinary identifiers, then judge every other word of eight
characters or more: it is a secret when the log-likelihood ratio favours
random. Both models are trained from labelled samples: the values that the
fixed patterns found are random; other words, numbers, and identifiers that
recur in different surroundings are ordinary. Case is ignored, so names in
capitals or camel case are judged like other names.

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

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spans import Taken
from ledgerlake.llm.storage import documents, stored

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A word with a letter that may be a secret.
WORD = re.compile(r"(?<![\w+/=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{8,}(?![\w+/=@-])")
#: A long word with a letter and a digit: too likely a secret to be a sample of ordinary words.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=@-])")
ORDINARY = re.compile(r"[A-Za-z][A-Za-z0-9_./-]{5,}")
NUMBER = re.compile(r"(?<![\w.-])[0-9][0-9.:/-]{2,30}[0-9](?![\w.-])")
#: A word with a digit, a joint or a capital inside, with what stands around it.
IDENTIFIER = re.compile(r"(?<![\w+/=-])(?=[A-Za-z]+[0-9_A-Z-]|[0-9_-]+[A-Za-z])[A-Za-z0-9_-]{8,100}(?![\w+/=@-])")
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-."

Span = tuple[str, int, int]


def fixed_matches(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of the fixed patterns, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0][4:]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def codes(word: str) -> np.ndarray:
    """Characters as numbers, whatever their case; those outside the alphabet share one."""
    return np.array([ALPHABET.find(c) % (len(ALPHABET) + 1) for c in word.lower()])


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring characters."""

    ratio: np.ndarray | None
    least: float

    def score(self, word: str) -> float:
        code = codes(word)
        return float(self.ratio[code[:-1], code[1:]].sum())

    def is_random(self, word: str) -> bool:
        return self.ratio is not None and self.score(word) >= self.least


def train(random: list[str], ordinary: list[str], least: float = 10.0) -> RandomnessModel:
    """Fit both models; without samples of both kinds nothing is called random.

    Pairs are smoothed towards how common their second character is, so that
    digits count as evidence also after characters that the ordinary words do
    not have.

    Every fifth ordinary word is held out. The threshold is ``least``, or more
    if one in a thousand of the held-out words would reach that.
    """
    if not random or not ordinary:
        return RandomnessModel(None, least)
    held_out, ordinary = ordinary[4::5], [w for k, w in enumerate(ordinary) if k % 5 != 4]
    logs = []
    for words in (random, ordinary):
        pairs = np.zeros((len(ALPHABET) + 1,) * 2)
        for word in words:
            code = codes(word)
            np.add.at(pairs, (code[:-1], code[1:]), 1)
        common = pairs.sum(axis=0) + 0.5
        pairs += common / common.sum() * len(common) / 2
        logs.append(np.log(pairs / pairs.sum(axis=1, keepdims=True)))
    model = RandomnessModel(logs[0] - logs[1], least)
    scores = [model.score(word) for word in held_out]
    return RandomnessModel(model.ratio, max(least, float(np.quantile(scores, 0.999)) + 1e-9)) if scores else model


def labelled_words(docs: DataFrame, most: int = 5000, surroundings: int = 3) -> tuple[list[str], list[str]]:
    """Samples of random and of ordinary words from all documents: at most ``most`` of each kind, by smallest hash.

    The kinds are values of secrets (random), and words, numbers and
    identifiers (ordinary). An identifier is a sample once it occurs in
    ``surroundings`` different places; copies of a text count as one place, so
    a key in a copied text is none.
    """
    names, types = ["word", "kind", "place"], [pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for value in batch.column("text"):
                text = value.as_py() or ""
                fixed = fixed_matches(text)
                rows.update((m[3], "secret", 0) for m in fixed)
                # One ordinary word and one number per text, at a place that the text itself decides.
                at = len(text) * 7 % 11 * len(text) // 11
                word, number = ORDINARY.search(text, at), NUMBER.search(text, at)
                if word and not MIXED.fullmatch(word[0]) and len(word[0]) <= 100:
                    rows.add((word[0], "word", 0))
                if number:
                    rows.add((number[0], "number", 0))
                taken = Taken((start, end) for start, _, end, _ in fixed)
                for m in IDENTIFIER.finditer(text):
                    if not taken.overlaps(*m.span()):
                        around = text[max(0, m.start() - 12):m.start()] + "\0" + text[m.end():m.end() + 12]
                        rows.add((m[0], "identifier", zlib.crc32(around.encode("utf-8", "replace"))))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, kind string, place long")
    words = stored(found.distinct().groupBy("word", "kind").agg(F.count("*").alias("places"))
                   .where((F.col("kind") != "identifier") | (F.col("places") >= surroundings)), "words")
    pick = {kind: [r["word"] for r in words.where(F.col("kind") == kind).orderBy(F.xxhash64("word"), "word").limit(most).collect()]
            for kind in ("secret", "word", "number", "identifier")}
    return pick["secret"], pick["word"] + pick["number"] + pick["identifier"]


def all_spans(text: str, fixed: list[tuple[int, int, int, str]], model: RandomnessModel) -> list[Span]:
    """The fixed spans and, as kind ``random``, the random words beside them, by start."""
    spans = [(start, kind, end) for start, kind, end, _ in fixed]
    taken = Taken((start, end) for start, _, end, _ in fixed)
    for m in WORD.finditer(text):
        if not taken.overlaps(*m.span()) and model.is_random(m[0]):
            spans.append((m.start(), len(KINDS), m.end()))
    return [((*KINDS, "random")[kind], start, end) for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """One row per document: counts by kind and digest of the fixed spans, and all spans as kind:start:end."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for value in batch.column("text"):
                text = value.as_py() or ""
                fixed = fixed_matches(text)
                counts = Counter(kind for _, kind, _, _ in fixed)
                base = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in fixed)
                row = [*[counts[k] for k in range(len(KINDS))], hashlib.sha256(base.encode()).hexdigest(),
                       ",".join("%s:%d:%d" % s for s in all_spans(text, fixed, shipped.value))]
                for column, cell in zip(columns, row):
                    column.append(cell)
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names)

    thin = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return thin.mapInArrow(run, ", ".join(["doc_id long", *[f"n_{k} long" for k in KINDS], "base_sha256 string", "spans string"]))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with models trained on samples of all of them."""
    docs = documents(spark, folder)
    return find_secrets(docs, train(*labelled_words(docs)))
