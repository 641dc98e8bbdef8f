"""Export files built here: decoding, currencies, chart of accounts, replay statuses.

All files below are made up for the test, including the invalid byte.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlake.plans import extraction as E
from ledgerlake.plans import loads as L

ACCOUNTS = ("\ufeff<ENVELOPE><BODY><DESC><STATICVARIABLES><SVCURRENTCOMPANY> Env Co </SVCURRENTCOMPANY>"
            "</STATICVARIABLES></DESC><DATA><TALLYMESSAGE><COMPANY NAME=\"First Co\"/></TALLYMESSAGE>"
            "<TALLYMESSAGE><GROUP NAME=\"Assets\"><PARENT> </PARENT></GROUP>"
            "<LEDGER NAME=\" Cash \"><PARENT>Assets</PARENT></LEDGER><LEDGER><NAME>No attribute</NAME></LEDGER>"
            "<CURRENCY NAME=\"₹\"><DECIMALPLACES>2.0</DECIMALPLACES><ISOCURRENCYCODE>INR</ISOCURRENCYCODE>"
            "</CURRENCY><CURRENCY NAME=\"$\"><DECIMALPLACES> </DECIMALPLACES></CURRENCY>"
            "<CURRENCY NAME=\"E\"><DECIMALPLACES>-1.7</DECIMALPLACES></CURRENCY>"
            "<CURRENCY NAME=\"X\"><DECIMALPLACES>two</DECIMALPLACES></CURRENCY></TALLYMESSAGE>"
            "<TALLYMESSAGE><COMPANY NAME=\"Last Co\"/><COMPANY NAME=\" \"/></TALLYMESSAGE></DATA></BODY></ENVELOPE>")
UNITS = b"<ENVELOPE><BODY><DATA><COLLECTION><UNIT NAME=\"Nos\"/><UNIT><NAME>K\xffg</NAME></UNIT><UNIT>0</UNIT>" \
        b"</COLLECTION></DATA></BODY></ENVELOPE>"


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="ledgerlake-exports-")
    now = dt.datetime(2025, 5, 1)
    files = [("/x/b/list-of-accounts.xml", now, 0, ACCOUNTS.encode("utf-8")),
             ("/x/b/units.xml", now, 0, UNITS),
             ("/x/b/godowns.xml", now, 0, b"<ENVELOPE><BODY>")]
    spark.createDataFrame(files, "path string, modification_time timestamp_ntz, length bigint, content binary") \
        .write.parquet(os.path.join(d, "export_files.parquet"))
    reqs = [(1, "units", "/x/b/units.xml", None, now), (2, "godowns", "/x/b/godowns.xml", "Co", now),
            (3, "Units", "/x/b/units.xml", None, now), (4, "vouchers", "/x/b/day-book.xml", None, now),
            (5, "masters", "/x/b/list-of-accounts.xml", None, now), (6, "bundle", "/x/b", "Co", now)]
    spark.createDataFrame(reqs, "request_id bigint, kind string, path string, company_name string, "
                                "requested_at timestamp_ntz").write.parquet(os.path.join(d, "replay_requests.parquet"))
    return d


def test_currencies(spark, folder):
    got = {r["name"]: (r["decimal_places"], r["iso_code"]) for r in E.extract_currencies(spark, folder).collect()}
    assert got == {"₹": (2, "INR"), "$": (2, ""), "E": (-1, ""), "X": (2, "")}


def test_chart_of_accounts(spark, folder):
    rows = sorted((r["record_pos"], r["master_type"], r["name"], r["parent"], r["company_name"])
                  for r in E.extract_chart_of_accounts(spark, folder).collect())
    assert rows == [(1, "GROUP", "Assets", "", "Last Co"), (2, "LEDGER", "Cash", "Assets", "Last Co")]


def test_replay_statuses(spark, folder):
    got = {r["request_id"]: (r["status"], r["rows"]) for r in L.replay_export_file(spark, folder).collect()}
    assert got == {1: ("ok", 2), 2: ("source_error", 0), 3: ("unknown_kind", 0), 4: ("missing_file", 0),
                   5: ("ok", 2)}
    bundle = {r["step"]: (r["kind"], r["status"]) for r in L.load_export_bundle(spark, folder).collect()}
    assert bundle[1] == ("masters", "ok") and bundle[4] == ("units", "ok") and bundle[5] == ("godowns", "source_error")
    assert bundle[8] == ("vouchers", "missing_file") and len(bundle) == 8
    scanned = {r["request_id"]: r for r in E.scan_xml_exports(spark, folder).collect()}
    assert "K\ufffdg" in scanned[1]["response_xml"] and scanned[5]["response_xml"].startswith("<ENVELOPE>")
    assert scanned[1]["request_type"] == "replay:units" and scanned[1]["request_xml"] == "FILE:///x/b/units.xml"
