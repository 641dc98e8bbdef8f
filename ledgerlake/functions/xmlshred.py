"""Spec-driven XML shredding, run inside Spark tasks.

Spark's XML support matches tags case-insensitively, keeps the last of a
repeated tag and cannot tell "first direct child" from "any descendant", so
the one step that walks the element tree runs in Python, one payload at a
time, through ``mapInArrow``.  It only *navigates*: it returns the raw text of
the requested attributes, first direct children and child lists.  Every rule
applied to those texts (trimming, defaults, numbers, flags, dates, fallbacks)
is a native Spark expression downstream, so the Python part stays a small,
rule-free helper and the work is spread over the cluster by payload.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Node:
    """What to take from one element.

    attrs:  attribute names, emitted as ``a_<name>`` (null when absent).
    fields: child tags; the text of the first direct child with that tag,
            emitted as ``f_<tag>`` (null when absent, '' when empty).
    lists:  (tag, Node) pairs; every direct child with that tag, in order,
            emitted as ``l_<tag>``, an array of structs.
    texts:  when true, ``texts`` holds the text of every direct child element.
    deep_texts: tags looked up at any depth below the element; for each match
            the texts of its direct children, emitted as ``d_<tag>``.
    known:  when set, direct children whose tag is not in it and that end in
            '.LIST' or have children are serialised into ``unknown``.
    """

    attrs: tuple = ()
    fields: tuple = ()
    lists: tuple = ()
    texts: bool = False
    deep_texts: tuple = ()
    known: frozenset | None = None


@dataclass(frozen=True)
class Doc:
    """Which records to take from a document.

    tags:   record tags, matched at any depth in document order.
    under:  when set, only records that are direct children of this tag.
    node:   what to take from each record.
    doc_attr: (tag, attr) whose values over all elements of that tag, in
            document order, become ``doc_attr`` (null when absent).
    doc_path: a path below the root whose first element's text becomes
            ``doc_path``.
    with_parent: when true, each record carries its parent's tag as
            ``parent_tag``.
    """

    tags: tuple = ()
    under: str | None = None
    node: Node = field(default_factory=Node)
    doc_attr: tuple | None = None
    doc_path: str | None = None
    with_parent: bool = False


def _col(prefix: str, tag: str) -> str:
    return prefix + tag.replace(".", "_").replace(":", "_")


def node_schema(node: Node) -> T.StructType:
    fs = [T.StructField("tag", T.StringType()), T.StructField("has_children", T.BooleanType())]
    fs += [T.StructField(_col("a_", a), T.StringType()) for a in node.attrs]
    fs += [T.StructField(_col("f_", f), T.StringType()) for f in node.fields]
    fs += [T.StructField(_col("l_", t), T.ArrayType(node_schema(sub))) for t, sub in node.lists]
    if node.texts:
        fs.append(T.StructField("texts", T.ArrayType(T.StringType())))
    fs += [T.StructField(_col("d_", t), T.ArrayType(T.ArrayType(T.StringType()))) for t in node.deep_texts]
    if node.known is not None:
        fs.append(T.StructField("unknown", T.ArrayType(T.StructType([
            T.StructField("tag", T.StringType()), T.StructField("xml", T.StringType())]))))
    return T.StructType(fs)


def doc_schema(doc: Doc) -> T.StructType:
    rec = node_schema(doc.node)
    if doc.with_parent:
        rec = rec.add(T.StructField("parent_tag", T.StringType()))
    fs = [T.StructField("wellformed", T.BooleanType()),
          T.StructField("records", T.ArrayType(rec))]
    if doc.doc_attr:
        fs.append(T.StructField("doc_attr", T.ArrayType(T.StringType())))
    if doc.doc_path:
        fs.append(T.StructField("doc_path", T.StringType()))
    return T.StructType(fs)


def _serialise(elem) -> str:
    tail, elem.tail = elem.tail, None
    try:
        return ET.tostring(elem, encoding="unicode")
    finally:
        elem.tail = tail


def _take(elem, node: Node) -> dict:
    out = {"tag": elem.tag, "has_children": len(elem) > 0}
    for a in node.attrs:
        out[_col("a_", a)] = elem.get(a)
    first = {}
    for child in elem:
        first.setdefault(child.tag, child)
    for f in node.fields:
        c = first.get(f)
        out[_col("f_", f)] = None if c is None else (c.text or "")
    for t, sub in node.lists:
        out[_col("l_", t)] = [_take(c, sub) for c in elem if c.tag == t]
    if node.texts:
        out["texts"] = [c.text or "" for c in elem]
    for t in node.deep_texts:
        out[_col("d_", t)] = [[c.text or "" for c in e] for e in elem.iter(t)]
    if node.known is not None:
        out["unknown"] = [
            {"tag": c.tag, "xml": _serialise(c)}
            for c in elem
            if c.tag not in node.known and (c.tag.endswith(".LIST") or len(c) > 0)
        ]
    return out


def shred_text(text: str | None, doc: Doc) -> dict:
    """Parse one document and take the records a Doc asks for."""
    out = {"wellformed": False, "records": []}
    if doc.doc_attr:
        out["doc_attr"] = []
    if doc.doc_path:
        out["doc_path"] = None
    if text is None:
        return out
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return out
    out["wellformed"] = True
    if doc.tags:
        wanted = set(doc.tags)
        if doc.under is None:
            recs = [e for e in root.iter() if e.tag in wanted]
        else:
            recs = [c for p in root.iter(doc.under) for c in p if c.tag in wanted]
        out["records"] = [_take(e, doc.node) for e in recs]
        if doc.with_parent:
            parents = {c: p.tag for p in root.iter() for c in p}
            for e, rec in zip(recs, out["records"]):
                rec["parent_tag"] = parents.get(e)
    if doc.doc_attr:
        tag, attr = doc.doc_attr
        out["doc_attr"] = [e.get(attr) for e in root.iter(tag)]
    if doc.doc_path:
        hit = root.find(doc.doc_path)
        out["doc_path"] = None if hit is None else (hit.text or "")
    return out


def spread(df: DataFrame) -> DataFrame:
    """Give parsing at least one task per core.

    A large archive is read in many splits and is left as it is; a small one
    (few files or row groups) is spread round-robin so that parsing, the
    costly step, is not serialised on a single task. A stream's files are read
    as they arrive.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Bytes of text parsed at a time: as Python objects, its records take many times as much memory.
PARSED_AT_ONCE = 1 << 20


def _portions(batch: pa.RecordBatch, xml_col: str) -> Iterator[pa.RecordBatch]:
    """A batch in slices that end with the document that reaches ``PARSED_AT_ONCE``."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(xml_col)).to_pylist(), 1):
        size += n or 0
        if size >= PARSED_AT_ONCE or i == batch.num_rows:
            yield batch.slice(start, i - start)
            start, size = i, 0


def shred(df: DataFrame, xml_col: str, doc: Doc, keep: list[str]) -> DataFrame:
    """Add ``wellformed`` and ``records`` (plus document values) to each row.

    Runs per partition with Arrow batches; no shuffle, no driver round trip.
    A task holds the records of a small portion of its batch at a time.
    ``keep`` lists the input columns carried through unchanged.
    """
    src = spread(df.select(*keep, xml_col))
    keep_fields = [f for f in src.schema.fields if f.name in keep]
    out_schema = T.StructType(keep_fields + doc_schema(doc).fields)
    arrow_schema = to_arrow_schema(out_schema)
    extra = [f.name for f in doc_schema(doc).fields]

    def run(batches):
        for batch in (part for whole in batches for part in _portions(whole, xml_col)):
            cols = {k: batch.column(k) for k in keep}
            texts = batch.column(xml_col).to_pylist()
            rows = [shred_text(t, doc) for t in texts]
            arrays = [cols[k].cast(arrow_schema.field(k).type) for k in keep]
            for name in extra:
                arrays.append(pa.array([r[name] for r in rows], type=arrow_schema.field(name).type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)
