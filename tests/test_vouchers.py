"""Voucher extraction, validation and merging on a small payload table built here.

All XML below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlake.plans import extraction as E
from ledgerlake.plans import loads as L

V1 = """<ENVELOPE><BODY><DESC><CMPINFO><VOUCHER>0</VOUCHER></CMPINFO></DESC><DATA><COLLECTION>
<VOUCHER VCHTYPE=" Sales " REMOTEID="r-1"><DATE>20250405</DATE><GUID> g-1 </GUID><VOUCHERNUMBER>1</VOUCHERNUMBER>
<PARTYNAME>Party A</PARTYNAME><MASTERID> 7 </MASTERID><ALTERID>9</ALTERID>
<UDF:ROUTE.LIST><UDF:ROUTE>West</UDF:ROUTE></UDF:ROUTE.LIST><EXTRA.LIST/>
<ALLINVENTORYENTRIES.LIST><STOCKITEMNAME>Item</STOCKITEMNAME><ACTUALQTY></ACTUALQTY><BILLEDQTY> 3 Nos</BILLEDQTY>
<RATE>10/Nos</RATE><AMOUNT>30</AMOUNT>
<ACCOUNTINGALLOCATIONS.LIST><LEDGERNAME>Sales A/c</LEDGERNAME><AMOUNT>30</AMOUNT></ACCOUNTINGALLOCATIONS.LIST>
<ACCOUNTINGALLOCATIONS.LIST><LEDGERNAME>Other</LEDGERNAME><AMOUNT>1</AMOUNT></ACCOUNTINGALLOCATIONS.LIST>
<RATEDETAILS.LIST><GSTRATEDUTYHEAD>IGST</GSTRATEDUTYHEAD><GSTRATE>12</GSTRATE></RATEDETAILS.LIST>
<RATEDETAILS.LIST><GSTRATEDUTYHEAD>IGST</GSTRATEDUTYHEAD><GSTRATE>18</GSTRATE></RATEDETAILS.LIST>
<RATEDETAILS.LIST><GSTRATEDUTYHEAD>IGST</GSTRATEDUTYHEAD><GSTRATE>0</GSTRATE></RATEDETAILS.LIST>
<RATEDETAILS.LIST><GSTRATEDUTYHEAD> </GSTRATEDUTYHEAD><GSTRATE>5</GSTRATE></RATEDETAILS.LIST>
</ALLINVENTORYENTRIES.LIST>
<ALLINVENTORYENTRIES.LIST><STOCKITEMNAME> </STOCKITEMNAME></ALLINVENTORYENTRIES.LIST>
<ALLLEDGERENTRIES.LIST></ALLLEDGERENTRIES.LIST>
<LEDGERENTRIES.LIST><LEDGERNAME>Ignored</LEDGERNAME><AMOUNT>1</AMOUNT></LEDGERENTRIES.LIST>
</VOUCHER>
<VOUCHER><VOUCHERTYPENAME>Receipt</VOUCHERTYPENAME><DATE>20250406</DATE><GUID>g-2</GUID>
<PARTYLEDGERNAME>Party B</PARTYLEDGERNAME><PARTYNAME>Not this</PARTYNAME>
<LEDGERENTRIES.LIST><LEDGERNAME>Bank</LEDGERNAME><AMOUNT>1,000</AMOUNT>
<RATEOFINVOICETAX.LIST><RATEOFINVOICETAX>9</RATEOFINVOICETAX><RATEOFINVOICETAX>18</RATEOFINVOICETAX>
<RATEOFINVOICETAX>x</RATEOFINVOICETAX></RATEOFINVOICETAX.LIST>
<BILLALLOCATIONS.LIST><NAME>B1</NAME><BILLTYPE>New Ref</BILLTYPE><AMOUNT>5</AMOUNT></BILLALLOCATIONS.LIST>
<BILLALLOCATIONS.LIST><NAME></NAME></BILLALLOCATIONS.LIST>
<BANKALLOCATIONS.LIST><PAYMENTFAVOURING>Payee</PAYMENTFAVOURING><INSTRUMENTNUMBER>007</INSTRUMENTNUMBER>
</BANKALLOCATIONS.LIST></LEDGERENTRIES.LIST>
<LEDGERENTRIES.LIST><LEDGERNAME> </LEDGERNAME></LEDGERENTRIES.LIST>
</VOUCHER>
<VOUCHER><DATE>20250231</DATE><GUID>g-3</GUID></VOUCHER>
</COLLECTION></DATA></BODY></ENVELOPE>"""

LATER = """<ENVELOPE><BODY><DATA><COLLECTION>
<VOUCHER VCHTYPE="Sales"><DATE>20250407</DATE><GUID>g-1</GUID><VOUCHERNUMBER>1A</VOUCHERNUMBER></VOUCHER>
</COLLECTION></DATA></BODY></ENVELOPE>"""

OUT_OF_WINDOW = """<ENVELOPE><BODY><DATA><COLLECTION>
<VOUCHER VCHTYPE="Sales"><DATE>20250601</DATE><GUID>g-9</GUID></VOUCHER>
</COLLECTION></DATA></BODY></ENVELOPE>"""

TRUNCATED = "<ENVELOPE><BODY><DATA><COLLECTION><VOUCHER><GUID>g-8</GUID></VOUCHER>"
ERROR = "<RESPONSE><LINEERROR>Could not find &apos;Sales&apos;</LINEERROR></RESPONSE>"


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="ledgerlake-vouchers-")
    ts = lambda day: dt.datetime(2025, 5, day)
    rows = [
        (1, 1, "vouchers_collection_range", "Co - 2025-26", "Sales", dt.date(2025, 4, 1), dt.date(2025, 4, 30),
         "<R/>", V1, ts(1)),
        (2, 2, "vouchers_collection_range", "Co - 2025-26", "Sales", dt.date(2025, 4, 1), dt.date(2025, 4, 30),
         "<R/>", LATER, ts(2)),
        (3, 3, "vouchers_collection_range", "Co - 2025-26", "Sales", dt.date(2025, 4, 1), dt.date(2025, 4, 30),
         "<R/>", OUT_OF_WINDOW, ts(3)),
        (4, 4, "vouchers_daybook", "Co - 2025-26", None, None, None, "<R/>", TRUNCATED, ts(4)),
        (5, 5, "vouchers_daybook", "Co - 2025-26", None, None, None, "<R/>", ERROR, ts(5)),
    ]
    schema = ("payload_id bigint, run_id bigint, request_type string, company_name string, voucher_type string, "
              "from_date date, to_date date, request_xml string, response_xml string, created_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(d, "payloads.parquet"))
    legacy = ("id bigint, guid string, company_name string, voucher_type_name string, base_voucher_type string, "
              "voucher_date string, voucher_number string, party_name string, narration string, party_gstin string, "
              "place_of_supply string, is_cancelled boolean, is_optional boolean, last_synced_at timestamp_ntz")
    spark.createDataFrame([], legacy).write.parquet(os.path.join(d, "legacy_vouchers.parquet"))
    for name, sch in [("replay_requests", "request_id bigint, kind string, path string, company_name string, "
                                          "requested_at timestamp_ntz"),
                      ("export_files", "path string, modification_time timestamp_ntz, length bigint, content binary")]:
        spark.createDataFrame([], sch).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def test_source_errors(spark, folder):
    st = {r["payload_id"]: (r["status"], r["line_error"]) for r in E.detect_source_errors(spark, folder).collect()}
    assert st[4] == ("malformed", None)
    assert st[5] == ("line_error", "Could not find 'Sales'")
    assert st[1][0] == "ok"


def test_headers_fallbacks_and_counters(spark, folder):
    h = {(r["payload_id"], r["voucher_pos"]): r for r in E.extract_voucher_headers(spark, folder).collect()}
    assert sorted(h) == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]
    a, b, c = h[(1, 1)], h[(1, 2)], h[(1, 3)]
    assert (a["guid"], a["voucher_type_name"], a["party_name"], a["master_id"], a["remote_id"]) == (
        "g-1", "Sales", "Party A", "7", "r-1")
    assert (b["voucher_type_name"], b["party_name"], b["remote_id"]) == ("Receipt", "Party B", None)
    assert c["voucher_date"] is None


def test_lines(spark, folder):
    inv = E.extract_inventory_entries(spark, folder).collect()
    assert len(inv) == 1
    i = inv[0]
    assert (i["quantity"], i["uom"], i["rate"], i["ledger_name"], i["ledger_amount"]) == (3.0, "Nos", 10.0,
                                                                                         "Sales A/c", 30.0)
    gst = [(r["duty_head"], r["rate"]) for r in E.extract_gst_rates(spark, folder).collect()]
    assert gst == [("IGST", 18.0)]
    led = E.extract_ledger_entries(spark, folder).collect()
    assert [(r["payload_id"], r["voucher_pos"], r["ledger_name"], r["amount"], r["tax_rate"]) for r in led] == [
        (1, 2, "Bank", 0.0, 18.0)]
    bills = E.extract_bill_allocations(spark, folder).collect()
    assert [(r["name"], r["bill_type"], r["amount"]) for r in bills] == [("B1", "New Ref", 5.0)]
    banks = E.extract_bank_allocations(spark, folder).collect()
    assert [(r["party"], r["instrument_number"]) for r in banks] == [("Payee", "007")]


def test_unknown_sections(spark, folder):
    u = E.extract_unknown_sections(spark, folder).orderBy("section_no").collect()
    assert [r["section_tag"] for r in u] == ["UDF__ROUTE.LIST", "EXTRA.LIST"]
    assert u[0]["section_xml"] == "<UDF__ROUTE.LIST><UDF__ROUTE>West</UDF__ROUTE></UDF__ROUTE.LIST>"


def test_date_window_and_load(spark, folder):
    dw = {r["payload_id"]: r for r in L.validate_date_window(spark, folder).collect()}
    assert dw[1]["missing"] == 1 and dw[1]["passed"] is False
    assert dw[3]["bad_dates"] == ["2025-06-01"] and dw[3]["passed"] is False
    assert dw[2]["passed"] is True
    v = {r["guid"]: r for r in L.load_vouchers(spark, folder).collect()}
    # Payload 1 holds a missing date and is rejected whole; payload 3 is out of window.
    assert sorted(v) == ["g-1"]
    assert v["g-1"]["voucher_number"] == "1A" and v["g-1"]["n_inventory"] == 0
