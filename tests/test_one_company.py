"""Extraction, merges and selections of one small company, worked out by hand. All of it is made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile

import pytest

from ledgerlake.plans import extraction as E
from ledgerlake.plans import loads as L
from ledgerlake.plans import publish as P
from ledgerlake.plans import reports as Rp

CO = "Co - 2025-26"
APRIL = (dt.date(2025, 4, 1), dt.date(2025, 4, 30))


def voucher(number, kind, lines=""):
    return (f'<VOUCHER VCHTYPE="{kind}"><DATE>2025040{number}</DATE><GUID>g{number}</GUID><VOUCHERNUMBER>{number}</VOUCHERNUMBER>'
            f'<MASTERID>{number}</MASTERID>{lines}</VOUCHER>')


LINES = ("<ALLLEDGERENTRIES.LIST><LEDGERNAME>Cash</LEDGERNAME><AMOUNT>5</AMOUNT></ALLLEDGERENTRIES.LIST>"
         "<ALLLEDGERENTRIES.LIST><LEDGERNAME>Sales</LEDGERNAME><AMOUNT>-5</AMOUNT><BILLALLOCATIONS.LIST><NAME>B1</NAME></BILLALLOCATIONS.LIST>"
         "</ALLLEDGERENTRIES.LIST><ALLINVENTORYENTRIES.LIST><STOCKITEMNAME>Bolt</STOCKITEMNAME></ALLINVENTORYENTRIES.LIST>")
RESPONSES = [
    ("companies", None, None, (None, None), f'<COMPANY NAME="{CO}"/>'),
    ("groups", CO, None, (None, None), '<GROUP NAME="Income"><PARENT/><ISREVENUE> YES </ISREVENUE></GROUP><GROUP>0</GROUP>'
                                       "<GROUP><NAME>Assets</NAME><PARENT>Top</PARENT><GUID>a-1</GUID></GROUP>"),
    ("ledgers", CO, None, (None, None), '<LEDGER NAME="Cash"><PARENT>Assets</PARENT></LEDGER>'),
    ("stock_groups", CO, None, (None, None), '<STOCKGROUP NAME="Bolts"><PARENT>Metal</PARENT><GUID>s-1</GUID></STOCKGROUP>'),
    ("units", CO, None, (None, None), '<UNIT NAME="Nos"><ORIGINALNAME>Numbers</ORIGINALNAME><ISSIMPLEUNIT>Yes</ISSIMPLEUNIT></UNIT>'),
    ("godowns", CO, None, (None, None), '<GODOWN NAME="Main"><PARENT>Site</PARENT></GODOWN>'),
    ("cost_centres", CO, None, (None, None), '<COSTCENTRE NAME="Staff"><PARENT/><FORPAYROLL>1</FORPAYROLL></COSTCENTRE>'),
    ("voucher_types", CO, None, (None, None), '<VOUCHERTYPE NAME="GST Sales"><PARENT>Sales</PARENT><NUMBERINGMETHOD>Automatic</NUMBERINGMETHOD></VOUCHERTYPE>'),
    ("voucher_profile_collection_range", CO, None, APRIL, voucher(1, "GST Sales") + voucher(2, "Sales") + voucher(3, "Receipt")),
    ("vouchers_collection_range", CO, "Sales", APRIL, voucher(1, "GST Sales", LINES)),
    ("voucher_detail_by_guid", CO, None, (None, None), "<LINEERROR>Busy</LINEERROR>"),
    ("voucher_detail_by_guid", CO, None, (None, None), "<LINEERROR>Busy</LINEERROR>"),
]
REQUESTS = {11: '<F>$GUID = "g1"</F>', 12: '<F>$GUID = "g9"</F>'}
PAYLOADS = ("payload_id bigint, run_id bigint, request_type string, company_name string, voucher_type string, from_date date, "
            "to_date date, request_xml string, response_xml string, created_at timestamp_ntz")


def response(xml):
    return f"<ENVELOPE><BODY><DATA>{xml}</DATA></BODY></ENVELOPE>"


@pytest.fixture(scope="module")
def folder(spark):
    to = tempfile.mkdtemp(prefix="ledgerlake-company-")
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(to, f"{name}.parquet"))
    write("payloads", [(i, 1, kind, company, family, *window, REQUESTS.get(i, "<R/>"), response(xml), dt.datetime(2025, 5, i))
                       for i, (kind, company, family, window, xml) in enumerate(RESPONSES, 1)], PAYLOADS)
    write("load_events", [(1, 1, "masters", CO, None, None, "running", None, None, None, dt.datetime(2025, 5, 1)),
                          (2, 1, "masters", CO, None, None, "success", 8, None, None, dt.datetime(2025, 5, 2)),
                          (3, 2, "companies", None, None, None, "running", None, None, None, dt.datetime(2025, 5, 3))],
          "event_id bigint, run_id bigint, sync_type string, company_name string, from_date date, to_date date, status string, "
          "row_count bigint, marker date, error_message string, ts timestamp_ntz")
    write("legacy_vouchers", [(1, "g1", CO, "Old", "Old", "", "", "", "", "", "", False, False, dt.datetime(2024, 1, 1)),
                              (2, "old", CO, "Sales", "Sales", "2024-05-01", "9", "", "", "", "", False, False, dt.datetime(2024, 1, 1))],
          "id bigint, guid string, company_name string, voucher_type_name string, base_voucher_type string, voucher_date string, "
          "voucher_number string, party_name string, narration string, party_gstin string, place_of_supply string, "
          "is_cancelled boolean, is_optional boolean, last_synced_at timestamp_ntz")
    write("load_requests", [(1, f" {CO} ", "Sales", None, None, None, False), (2, CO, "GST Sales", None, None, None, False),
                            (3, CO, "Sales", *APRIL, None, False), (4, CO, "Receipt", *APRIL, None, False), (5, "Nobody", "Sales", None, None, None, False)],
          "request_id bigint, selector string, voucher_type string, from_date date, to_date date, chunk_days int, newest_first boolean")
    write("replay_requests", [], "request_id bigint, kind string, path string, company_name string, requested_at timestamp_ntz")
    write("export_files", [], "path string, modification_time timestamp_ntz, length bigint, content binary")
    return to


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_masters_are_read_field_by_field(spark, folder):
    assert rows(E.extract_groups(spark, folder), "record_pos", "name", "parent", "guid", "is_revenue", "is_deemed_positive") == [
        (1, "Income", "", "", True, False), (2, "Assets", "Top", "a-1", False, False)]
    assert rows(E.extract_stock_groups(spark, folder), "name", "parent", "guid") == [("Bolts", "Metal", "s-1")]
    assert rows(E.extract_units(spark, folder), "name", "original_name", "is_simple_unit") == [("Nos", "Numbers", True)]
    assert rows(E.extract_godowns(spark, folder), "name", "parent") == [("Main", "Site")]
    assert rows(E.extract_cost_centres(spark, folder), "name", "for_payroll", "is_employee_group") == [("Staff", True, False)]
    assert rows(E.extract_voucher_types(spark, folder), "name", "parent", "numbering_method") == [("GST Sales", "Sales", "Automatic")]


def test_merges_start_from_the_old_table(spark, folder):
    assert rows(L.merge_voucher_headers(spark, folder), "guid", "voucher_type_name", "base_voucher_type", "origin") == [
        ("g1", "GST Sales", "Sales", "batch"), ("g2", "Sales", "Sales", "batch"), ("g3", "Receipt", "Receipt", "batch"),
        ("old", "Sales", "Sales", "target")]
    assert rows(L.replace_voucher_details(spark, folder), "guid", "n_inventory", "n_ledger", "origin") == [
        ("g1", 1, 2, "batch"), ("old", 0, 0, "target")]
    assert rows(L.merge_companies(spark, folder), "name", "last_synced_at") == [(CO, dt.datetime(2025, 5, 7))]
    assert rows(L.merge_masters(spark, folder), "company_name", "name", "parent") == [(CO, "Cash", "Assets")]
    assert {r["master_table"]: (r["removed"], r["kept"]) for r in Rp.prune_unscoped_masters(spark, folder).collect()} == {
        "groups": (0, 2), "ledgers": (0, 1), "stock_groups": (0, 1), "stock_items": (0, 0), "units": (0, 1), "godowns": (0, 1),
        "cost_centres": (0, 1), "voucher_types": (0, 1)}


def test_families_and_worklists(spark, folder):
    assert rows(Rp.filter_voucher_family(spark, folder), "request_id", "guid") == [(1, "g1"), (2, "g1"), (3, "g1")]
    assert rows(L.recommend_families(spark, folder), "rank", "family") == [(1, "Sales"), (2, "Receipt")]
    assert rows(L.batch_detail_worklist(spark, folder, 1), "batch_no", "guids") == [(1, ["g2"]), (2, ["g3"])]
    assert rows(L.batch_detail_worklist(spark, folder, 5), "batch_no", "master_ids") == [(1, ["2", "3"])]


def test_counts_of_headers_and_lines(spark, folder):
    assert rows(Rp.count_headers_by_type(spark, folder), "payload_id", "rank", "voucher_type_name", "headers") == [
        (9, 1, "GST Sales", 1), (9, 2, "Receipt", 1), (9, 3, "Sales", 1)]
    assert rows(Rp.count_voucher_details(spark, folder), "guid", "n_ledger", "n_inventory", "n_unknown", "n_bills", "n_bank") == [
        ("g1", 2, 1, 0, 1, 0)]


def test_vouchers_are_found_by_guid(spark, folder):
    assert rows(Rp.lookup_by_guid(spark, folder), "guid", "status", "matched_company", "voucher_date", "voucher_number") == [
        ("g1", "ok", CO, dt.date(2025, 4, 1), "1"), ("g9", "not_found", None, None, None)]


def test_details_as_json(spark, folder):
    got = {(r["line_kind"], r["line_no"]): [None if text is None else json.loads(text) for text in r[3:]]
           for r in E.encode_nested_json(spark, folder).collect()}
    assert got[("inventory", 1)] == [{}, None, None]
    assert got[("ledger", 1)] == [None, [], []]
    [bill] = got[("ledger", 2)][1]
    assert sorted(bill) == ["amount", "bill_type", "name"] and bill["name"] == "B1"
    assert len(got) == 3


def test_audit_extract_holds_the_newest_payloads(spark, folder):
    got = {r["id"]: r for r in E.export_audit_extract(spark, folder, payload_limit=3).collect()}
    assert sorted(got) == [10, 11, 12]
    text = response(RESPONSES[9][4])
    assert (got[10]["response_length"], got[10]["request_length"]) == (len(text), len("<R/>"))
    assert got[10]["response_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert "Cash" not in got[10]["response_xml"]


CENSUS = {"companies": 1, "groups": 2, "ledgers": 1, "stock_groups": 1, "stock_items": 0, "units": 1, "godowns": 1, "cost_centres": 1,
          "voucher_types": 1, "vouchers": 4, "voucher_inventory_entries": 1, "voucher_ledger_entries": 2,
          "voucher_unknown_sections": 0, "raw_payloads": 12, "sync_runs": 2}


def test_every_table_is_counted_and_published(spark, folder):
    census = {r["table_name"]: r for r in Rp.table_census(spark, folder).collect()}
    assert {name: r["rows"] for name, r in census.items()} == CENSUS
    assert (census["raw_payloads"]["oldest_at"], census["raw_payloads"]["newest_at"]) == (dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 12))
    assert census["sync_runs"]["running"] == 1 and census["groups"]["unscoped"] == 0 and census["vouchers"]["unscoped"] is None
    published = {r["table_name"]: r for r in P.write_tables(spark, folder).collect()}
    assert {name: published[name]["row_count"] for name in CENSUS} == CENSUS
    assert rows(spark.read.parquet(published["groups"]["path"]), "company_name", "name", "parent") == [
        (CO, "Assets", "Top"), (CO, "Income", "")]


def test_companies_are_grouped_into_families(spark):
    to = tempfile.mkdtemp(prefix="ledgerlake-families-")
    names = ["Zed", "Acme", "Acme - 2024-25", "ACME - 2023-24"]
    xml = response("".join(f'<COMPANY NAME="{name}"/>' for name in names))
    spark.createDataFrame([(1, 1, "companies", None, None, None, None, "<R/>", xml, dt.datetime(2025, 5, 1))], PAYLOADS).write.parquet(
        os.path.join(to, "payloads.parquet"))
    assert rows(Rp.summarize_company_families(spark, to), "rank", "normalized_stem", "stem", "members", "fiscal_years", "size") == [
        (1, "acme", "ACME", ["ACME - 2023-24", "Acme - 2024-25", "Acme"], ["2023-24", "2024-25"], 3),
        (2, "zed", "Zed", ["Zed"], [], 1)]
