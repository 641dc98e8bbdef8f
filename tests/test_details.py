"""Detail fetches on a small payload table built here: batches, master ids, GUIDs.

All XML below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlake.plans import loads as L
from ledgerlake.plans import reports as Rp


def voucher(guid, master_id, lines=True):
    body = "<ALLLEDGERENTRIES.LIST><LEDGERNAME>Cash</LEDGERNAME><AMOUNT>1</AMOUNT></ALLLEDGERENTRIES.LIST>" \
        if lines else ""
    return (f'<VOUCHER VCHTYPE="Sales"><DATE>20250405</DATE><GUID>{guid}</GUID><VOUCHERNUMBER>{master_id}'
            f'</VOUCHERNUMBER><MASTERID>{master_id}</MASTERID>{body}</VOUCHER>')


def envelope(*vs):
    return "<ENVELOPE><BODY><DATA><COLLECTION>" + "".join(vs) + "</COLLECTION></DATA></BODY></ENVELOPE>"


def guid_request(g):
    return f'<ENVELOPE><SYSTEM NAME="GuidFilter">$GUID = "{g}"</SYSTEM></ENVELOPE>'


def id_request(i):
    return f'<ENVELOPE><SYSTEM NAME="IdFilter">$MasterID = {i}</SYSTEM></ENVELOPE>'


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="ledgerlake-details-")
    co = "Co - 2025-26"
    ts = lambda h: dt.datetime(2025, 5, 1, h)
    rows = [
        # Header-only range payload: headers with master ids and no lines.
        (1, 1, "voucher_profile_collection_range", co, None, dt.date(2025, 4, 1), dt.date(2025, 4, 30),
         "<R/>", envelope(voucher("g1", "1", False), voucher("g2", "2", False), voucher("g3", "3", False),
                          voucher("g4", "42", False)), ts(1)),
        # Batch asking for 1, 2, 3 that returns 1, 1, 4 and a blank id.
        (2, 2, "voucher_detail_batch_by_master_id", co, None, None, None, "<R/>",
         envelope(voucher("g1", "1"), voucher("g1", "1"), voucher("g9", "4"), voucher("g8", "")), ts(2)),
        # Batch asking for 3 that returns it: accepted.
        (3, 3, "voucher_detail_batch_by_master_id", co, None, None, None, "<R/>", envelope(voucher("g3", "3")), ts(3)),
        (4, 4, "voucher_detail_by_guid", co, None, None, None, guid_request("g2"), envelope(voucher("g2", "2")), ts(4)),
        (5, 5, "voucher_detail_by_guid", co, None, None, None, guid_request("gx"), envelope(voucher("g2", "2")), ts(5)),
        (6, 6, "voucher_detail_by_guid", co, None, None, None, guid_request("g2"),
         envelope(voucher("g2", "2"), voucher("g2", "2")), ts(6)),
        (7, 7, "voucher_detail_by_guid", co, None, None, None, guid_request("g2"),
         "<R><LINEERROR>busy</LINEERROR></R>", ts(7)),
        (8, 8, "voucher_detail_by_master_id", co, None, None, None, id_request("042"),
         envelope(voucher("g4", "42")), ts(8)),
        (9, 9, "voucher_detail_by_master_id", co, None, None, None, id_request("4a"), envelope(), ts(9)),
        (10, 10, "voucher_detail_by_master_id", co, None, None, None, id_request("42"),
         envelope(voucher("g4", "42")), ts(10)),
    ]
    schema = ("payload_id bigint, run_id bigint, request_type string, company_name string, voucher_type string, "
              "from_date date, to_date date, request_xml string, response_xml string, created_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(d, "payloads.parquet"))
    spark.createDataFrame([(2, co, "1"), (2, co, " 2"), (2, co, "3"), (2, co, "3"), (3, co, "3"),
                           (9, co, "x1"), (9, co, "042")],
                          "payload_id bigint, company_name string, master_id string") \
        .write.parquet(os.path.join(d, "detail_requests.parquet"))
    legacy = ("id bigint, guid string, company_name string, voucher_type_name string, base_voucher_type string, "
              "voucher_date string, voucher_number string, party_name string, narration string, party_gstin string, "
              "place_of_supply string, is_cancelled boolean, is_optional boolean, last_synced_at timestamp_ntz")
    spark.createDataFrame([], legacy).write.parquet(os.path.join(d, "legacy_vouchers.parquet"))
    for name, sch in [("replay_requests", "request_id bigint, kind string, path string, company_name string, "
                                          "requested_at timestamp_ntz"),
                      ("export_files", "path string, modification_time timestamp_ntz, length bigint, content binary")]:
        spark.createDataFrame([], sch).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def test_reconcile_batches(spark, folder):
    got = {r["payload_id"]: r for r in L.reconcile_detail_batches(spark, folder).collect()}
    b = got[2]
    assert (b["requested"], b["returned"]) == (3, 3)
    assert (b["duplicates"], b["unexpected"], b["missing"], b["accepted"]) == (["1"], ["4"], ["2", "3"], False)
    assert got[3]["accepted"] is True
    q = {(r["company_name"], r["request_type"], r["reason"]): r["payloads"]
         for r in Rp.quarantine_report(spark, folder).collect()}
    assert q[("Co - 2025-26", "voucher_detail_batch_by_master_id", "batch_mismatch")] == 1
    assert q[("Co - 2025-26", "voucher_detail_by_guid", "line_error")] == 1


def test_fetch_by_guid(spark, folder):
    got = {r["payload_id"]: (r["status"], r["n_ledger"]) for r in L.fetch_voucher_by_guid(spark, folder).collect()}
    assert got == {4: ("ok", 1), 5: ("not_found", None), 6: ("ambiguous", None), 7: ("source_error", None)}


def test_fetch_by_master_id(spark, folder):
    got = {r["payload_id"]: (r["master_id"], r["status"], r["guid"])
           for r in L.fetch_voucher_by_master_id(spark, folder).collect()}
    assert got == {8: ("042", "not_found", None), 9: ("4a", "invalid_id", None), 10: ("42", "ok", "g4")}


def test_worklist_lookup_and_backfill(spark, folder):
    wl = L.find_missing_detail(spark, folder).collect()
    # g1 and g3 got lines from later detail payloads; g2 from a GUID fetch; g4 from a master-id fetch.
    assert [r["guid"] for r in wl] == []
    look = {(r["payload_id"], r["master_id"]): r["status"] for r in L.lookup_by_master_id(spark, folder).collect()}
    assert look[(9, "x1")] == "invalid_id"
    assert look[(9, "042")] == "not_found"
    assert look[(2, "2")] == "ok"
