"""Value rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from ledgerlake.functions import rules as R
from ledgerlake.functions.cleaning import clean_xml, line_error, redact


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_number_rule(spark):
    cases = {"-12.5": -12.5, " 42 ": 42.0, "1,000.5": 0.0, "10 Nos": 0.0, "1d": 0.0, "": 0.0,
             None: 0.0, "1e3": 1000.0, "+.5": 0.5, "1_000": 0.0, "nan": 0.0}
    for raw, want in cases.items():
        assert one(spark, R.number("v"), raw) == want, raw


def test_flag_rule(spark):
    for raw, want in {"Yes": True, " TRUE ": True, "1": True, "Y": False, "": False, None: False, "no": False}.items():
        assert one(spark, R.flag("v"), raw) is want, raw


def test_quantity_and_rate_rules(spark):
    q = lambda s: tuple(one(spark, R.quantity("v"), s))
    r = lambda s: tuple(one(spark, R.rate("v"), s))
    assert q("-2.5 Sq  Ft") == (-2.5, "Sq Ft")
    assert q("7") == (7.0, "")
    assert q("1,200 Kg") == (0.0, "1,200 Kg")
    assert q(" 120 Nos") == (120.0, "Nos")
    assert q("") == (0.0, "")
    assert r("5/Box/10") == (5.0, "Box/10")
    assert r("x/Nos") == (0.0, "")
    assert r("45.00/Nos") == (45.0, "Nos")
    assert r("12") == (12.0, "")


def test_date_rules(spark):
    want = dt.date(2025, 4, 1)
    for raw in ["2025-04-01", "20250401", "1-Apr-2025", "01-April-2025", "1-apr-2025", "2025-4-1"]:
        assert one(spark, R.general_date("v"), raw) == want, raw
    assert one(spark, R.general_date("v"), "2025-02-30") is None
    assert one(spark, R.voucher_date("v"), "20250231") is None
    assert one(spark, R.voucher_date("v"), "2025-04-01") is None
    assert one(spark, R.voucher_date("v"), " 20250401 ") == want


def test_cleaning_is_idempotent_and_keeps_text(spark):
    # Made-up dirty response for the test: control references, a raw control
    # character, an undeclared prefix and CR LF line ends.
    raw = ('<ENVELOPE>\r\n<UDF:ROUTE.LIST UDF:KIND="x" xmlns:UDF="u">A&#4;&#x1F;&#12;&#9;B\x07</UDF:ROUTE.LIST>'
           '<N>&amp;&#10;</N></ENVELOPE>')
    once = one(spark, clean_xml("v"), raw)
    assert once == ('<ENVELOPE>\n<UDF__ROUTE.LIST UDF__KIND="x" xmlns:UDF="u">A&#9;B</UDF__ROUTE.LIST>'
                    '<N>&amp;</N></ENVELOPE>')
    assert one(spark, clean_xml("v"), once) == once


def test_line_error(spark):
    assert one(spark, line_error("v"), "<R><LINEERROR> No &apos;X&apos;\n</LINEERROR></R>") == "No 'X'"
    assert one(spark, line_error("v"), "<R><LINEERROR>  </LINEERROR></R>") is None
    assert one(spark, line_error("v"), "<R/>") is None


def test_redaction(spark):
    # Made-up identifiers for the test.
    raw = ('<V><PARTYGSTIN>27AAA</PARTYGSTIN><email type="w">a@b.c</EMAIL><PAN/>'
           '<PANNUMBER>\nX1\n</pannumber><LEDGER NAME="Keep">k</LEDGER><NARRATION>keep</NARRATION></V>')
    out = one(spark, redact("v"), raw)
    assert out == ('<V><PARTYGSTIN>[REDACTED]</PARTYGSTIN><email type="w">[REDACTED]</EMAIL><PAN/>'
                   '<PANNUMBER>[REDACTED]</pannumber><LEDGER NAME="Keep">k</LEDGER><NARRATION>keep</NARRATION></V>')
    assert one(spark, redact("v"), out) == out
