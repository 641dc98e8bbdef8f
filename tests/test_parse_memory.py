"""Parsing holds the records of few documents at a time."""

from __future__ import annotations

import pyarrow as pa

from ledgerlake.functions import xmlshred
from ledgerlake.functions.xmlshred import Doc, Node, shred


def test_documents_are_parsed_in_small_portions(spark):
    texts = [None, "", *[f"<A><B>{i}{'x' * 200_000}</B></A>" for i in range(30)], None]
    batch = pa.RecordBatch.from_pydict({"x": pa.array(texts, pa.string())})
    parts = list(xmlshred._portions(batch, "x"))
    assert [t for p in parts for t in p.column("x").to_pylist()] == texts
    assert max(p.num_rows for p in parts) <= 8
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, x string").coalesce(1)
    doc = Doc(tags=("A",), node=Node(fields=("B",)))
    got = shred(rows, "x", doc, ["i"]).collect()
    assert [len(r["records"]) for r in sorted(got, key=lambda r: r["i"])] == [0, 0, *[1] * 30, 0]
