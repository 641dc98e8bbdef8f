"""Byte-level BPE: texts to token ids and back.

The vocabulary is a ``tokenizers`` JSON file; results equal that library's.
Ordinary text is split by the vocabulary's pattern into short pieces that are
encoded one by one. A long run that the pattern does not split (a key, a
sequence, one repeated letter) is encoded as a tree: halves are encoded
independently, and at each join a window over both sides is encoded again and
grows until its outer tokens are those that both sides already had. Two
neighbouring tokens are then always a pair that BPE itself produces, so the
joined tokens are exactly those of the whole run.

Null texts count as empty and have no tokens. Repeated rows get equal rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.storage import documents

#: How the vocabulary splits a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable bytes for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str, leaf: int = 2048):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        self.source, self.leaf = vocabulary, leaf
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.specials}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.specials)
        self.pieces = [b""] * (1 + max([*ranks.values(), *self.specials.values()]))
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in self.specials.items())]:
            self.pieces[i] = piece
        self.decimals = [str(i) for i in range(len(self.pieces))]

    @cached_property
    def split(self) -> Callable[[str], list]:
        return Tokenizer.from_str(self.source).pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf or max(map(len, text.split()), default=0) <= self.leaf:
            return self.encoding.encode(text, allowed_special="all")
        ids: list[int] = []
        special = "|".join(map(re.escape, self.specials))
        for part in re.split(f"({special})", text) if special else [text]:
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                for _, (start, end) in self.split(part):
                    ids += self.encode_run(part[start:end])
        return ids

    def encode_run(self, run: str) -> list[int]:
        """Tokens of one piece that the pattern does not split: leaves first, then joins, level by level."""
        leaves = [run[i:i + self.leaf] for i in range(0, len(run), self.leaf)]
        level = self.encoding.encode_ordinary_batch(leaves, num_threads=1) if len(leaves) > 1 else [
            self.encoding.encode_ordinary(run)]
        while len(level) > 1:
            level = [self.join(level[i], level[i + 1]) if i + 1 < len(level) else level[i]
                     for i in range(0, len(level), 2)]
        return level[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the run that ``left`` and ``right`` cover together."""
        width = 4
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a > 0 and self._inside_character(left[a]):
                a -= 1
            while b < len(right) and self._inside_character(right[b]):
                b += 1
            window = self.encoding.encode_ordinary(self.decode(left[a:] + right[:b]))
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            width *= 2

    def _inside_character(self, token: int) -> bool:
        return self.pieces[token][0] & 0xC0 == 0x80

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _per_row(df: DataFrame, column: str, vocabulary: str, work: Callable, schema: str) -> DataFrame:
    """(doc_id, *work(codec, value)) for each row; ``schema`` names all columns."""
    shipped = df.sparkSession.sparkContext.broadcast(vocabulary)
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [(i.as_py(), *work(own, value.as_py())) for i, value in zip(*part.columns)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), column).mapInArrow(run, schema)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every text."""
    def work(own: Codec, text: str | None) -> tuple:
        ids = own.encode(text or "")
        return len(ids), ids

    return _per_row(docs, "text", vocabulary, work, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) for every row of token ids."""
    return _per_row(tokens, "ids", vocabulary, lambda own, ids: (own.decode(ids or []),), "doc_id long, text string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them, for comparing two runs."""
    def work(own: Codec, text: str | None) -> tuple:
        ids = own.encode(text or "")
        joined = ",".join(map(own.decimals.__getitem__, ids))
        return (len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                hashlib.sha256(own.decode(ids).encode()).hexdigest())

    return _per_row(docs, "text", vocabulary, work,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return token_digests(documents(spark, folder), read_vocabulary())
