"""Operators on small invented tables: families, windows, type walks, merges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlake.operators import merge as M
from ledgerlake.operators.hierarchy import ancestors, resolve_base_type, scope_voucher_types
from ledgerlake.plans.loads import same_loads
from ledgerlake.plans.warehouse import latest


def test_base_type_walk(spark):
    types = spark.createDataFrame(
        [("c", "Sales", "Sales", ""), ("c", "Retail Invoice", "Sales", ""), ("c", "Counter Bill", "Retail Invoice", ""),
         ("c", "Sales Return", "Credit Note", ""), ("c", "Loop A", "Loop B", ""), ("c", "Loop B", "Loop A", ""),
         ("c", "Old Sales Order", "", ""), ("c", "Material Out", "Material Out", ""),
         ("", "Bank Out", "Payment", ""), ("c", "Bank Out", "Sales", "")],
        "company_name string, name string, parent string, numbering_method string")
    comps = spark.createDataFrame([("c",), ("d",)], "company_name string")
    scoped = scope_voucher_types(types, comps)
    src = {(r["company_name"], r["name"]): r["source"] for r in scoped.collect()}
    assert src[("c", "Bank Out")] == "own" and src[("d", "Bank Out")] == "global"
    starts = spark.createDataFrame(
        [("c", n) for n in ["Counter Bill", "Sales Return", "Loop A", "Old Sales Order", "misc purchase",
                            "Material Out", "Bank Out", ""]] + [("d", "Bank Out")],
        "company_name string, voucher_type_name string")
    got = {(r["company_name"], r["voucher_type_name"]): (r["base_voucher_type"], r["method"])
           for r in resolve_base_type(starts, scoped).collect()}
    assert got[("c", "Counter Bill")] == ("Sales", "walk")
    assert got[("c", "Sales Return")] == ("Credit Note", "walk")
    assert got[("c", "Loop A")] == ("Loop A", "name")
    assert got[("c", "Old Sales Order")] == ("Sales Order", "substring")
    assert got[("c", "misc purchase")] == ("Purchase", "substring")
    assert got[("c", "Material Out")] == ("Material Out", "name")
    assert got[("c", "Bank Out")] == ("Sales", "walk")
    assert got[("d", "Bank Out")] == ("Payment", "walk")
    anc = {(r["voucher_type_name"], r["ancestor"]) for r in ancestors(scoped).where("company_name = 'c'").collect()}
    assert ("Counter Bill", "Sales") in anc and ("Loop A", "Loop B") in anc and ("Loop A", "Loop A") in anc


def test_deep_and_looping_types_match_a_plain_walk(spark):
    rng = random.Random(5)
    parents = {f"t{i}": f"t{i - 1}" for i in range(1, 300)} | {"t0": "Sales"}
    parents |= {f"r{i}": rng.choice(["", "Receipt", f"r{rng.randrange(60)}", f"r{rng.randrange(60)}", "unknown"]) for i in range(60)}
    types = spark.createDataFrame([("c", name, parent, "") for name, parent in parents.items()],
                                  "company_name string, name string, parent string, numbering_method string")

    def walk(name):
        line = [name]
        while parents.get(line[-1]) and parents[line[-1]] not in line:
            line.append(parents[line[-1]])
        return line

    want = {(name, above, step) for name in parents for step, above in enumerate(walk(name), 1)}
    assert {(r["voucher_type_name"], r["ancestor"], r["step"]) for r in ancestors(types).collect()} == want
    found = resolve_base_type(types.select("company_name", F.col("name").alias("voucher_type_name")), types).collect()
    assert {r["voucher_type_name"]: r["base_voucher_type"] for r in found} == {
        name: next((above for above in walk(name) if above in ("Sales", "Receipt")), name) for name in parents}


def test_global_types_reach_every_company(spark):
    types = spark.createDataFrame([("", f"g{i}", "Sales", "") for i in range(5)] + [("c7", "g1", "Receipt", "")],
                                  "company_name string, name string, parent string, numbering_method string")
    companies = spark.range(300).select(F.concat(F.lit("c"), "id").alias("company_name"))
    got = {(r["company_name"], r["name"]): r["source"] for r in scope_voucher_types(types, companies).collect()}
    assert got == {(f"c{c}", f"g{i}"): "own" if (c, i) == (7, 1) else "global" for c in range(300) for i in range(5)}


def test_requests_for_the_same_load_share_it(spark):
    members = spark.createDataFrame(
        [(1, "A", 31, False), (1, "B", 31, False), (2, "B", 31, None), (2, "A", 31, None), (3, "A", 31, True), (3, "B", 31, True),
         (4, "A", 7, False), (4, "B", 7, False), (5, "A", 31, False), (6, None, 31, False), (7, None, 31, False)],
        "request_id bigint, company_name string, chunk int, newest_first boolean")
    assert {r["request_id"]: r["load_id"] for r in same_loads(members).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}


def test_latest_is_idempotent(spark):
    rows = [("g1", "a", 1, 1), ("g1", "b", 2, 1), ("g2", "c", 1, 2), ("g1", "d", 2, 3)]
    df = spark.createDataFrame(rows, "guid string, v string, t int, pos int")
    once = sorted(latest(df, ["guid"], ["t", "pos"]).collect())
    twice = sorted(latest(df.unionByName(df), ["guid"], ["t", "pos"]).collect())
    assert once == twice
    assert {r["guid"]: r["v"] for r in once} == {"g1": "d", "g2": "c"}


def test_checkpoint_marker_rules(spark):
    ts = lambda d: dt.datetime(2025, 5, d)
    ev = spark.createDataFrame([
        (1, 1, "vouchers:Sales:range", "co", dt.date(2025, 4, 1), dt.date(2025, 4, 30), "success", 3,
         dt.date(2025, 4, 30), None, ts(1)),
        (2, 2, "vouchers:Sales:range", "co", dt.date(2025, 4, 10), dt.date(2025, 4, 20), "failed", 0, None, "boom",
         ts(2)),
        (2, 2, "vouchers:Sales:range", "co", dt.date(2025, 4, 10), dt.date(2025, 4, 20), "failed", 0, None, "boom",
         ts(2)),
        (3, 3, "vouchers:Sales:range", "co", None, None, "running", None, None, None, ts(3)),
        (4, 4, "masters", None, None, None, "success", 8, None, None, ts(4)),
    ], "event_id bigint, run_id bigint, sync_type string, company_name string, from_date date, to_date date, "
       "status string, row_count bigint, marker date, error_message string, ts timestamp_ntz")
    cp = {(r["entity_type"], r["company_name"]): r for r in M.merge_checkpoints(ev).collect()}
    s = cp[("vouchers:Sales:range", "co")]
    assert (s["last_sync_status"], s["last_error_message"], s["last_success_at"]) == ("failed", "boom", ts(1))
    assert s["last_marker"] == dt.date(2025, 4, 9)
    assert cp[("masters", None)]["last_row_count"] == 8
    runs = {r["run_id"]: r for r in M.merge_run_log(ev).collect()}
    assert runs[3]["status"] == "running" and runs[3]["finished_at"] is None
    assert runs[2]["status"] == "failed"


def test_stock_balance_merge(spark):
    items = spark.createDataFrame(
        [("co", "Bolt", "G1", "Nos", 1.0, 2.0, 3.0, "7300", "App", "g-1", dt.datetime(2025, 1, 1), 1, 1)],
        "company_name string, name string, parent string, base_units string, opening_balance double, "
        "opening_quantity double, opening_rate double, hsn_code string, gst_applicable string, guid string, "
        "created_at timestamp_ntz, payload_id bigint, record_pos int")
    bal = spark.createDataFrame(
        [("co", "Bolt", "G2", 5.0, "Nos", 1.5, 7.5, dt.datetime(2025, 2, 1), 2, 1),
         ("co", "Nut", "G3", 1.0, "Kg", 2.0, 2.0, dt.datetime(2025, 2, 1), 2, 2)],
        "company_name string, name string, parent string, closing_quantity double, closing_uom string, "
        "closing_rate double, closing_value double, created_at timestamp_ntz, payload_id bigint, record_pos int")
    got = {r["name"]: r for r in M.merge_stock_balances(items, bal).collect()}
    assert (got["Bolt"]["parent"], got["Bolt"]["base_units"], got["Bolt"]["closing_value"]) == ("G2", "Nos", 7.5)
    assert (got["Nut"]["opening_balance"], got["Nut"]["guid"], got["Nut"]["closing_uom"]) == (0.0, None, "Kg")
