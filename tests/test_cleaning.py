"""Cleaning rewrites names inside tags only. All texts are made up for the tests."""

from __future__ import annotations

from ledgerlake.functions.cleaning import clean_xml

CASES = [
    ('<A NAME="Acme ref:no=7">x</A>', '<A NAME="Acme ref:no=7">x</A>'),
    ("<A>due date: ref:no=7 > limit</A>", "<A>due date: ref:no=7 > limit</A>"),
    ("<A><![CDATA[<p:b c:d='1'>]]></A>", "<A><![CDATA[<p:b c:d='1'>]]></A>"),
    ("<a:b:c/>", "<a__b__c/>"),
    ("<UDF:X TYPE='a:b' q:r = \"1\">&amp;\r\n</UDF:X>", "<UDF__X TYPE='a:b' q__r = \"1\">&amp;\n</UDF__X>"),
    ("<é:ñandú é:à='1'/>", "<é__ñandú é__à='1'/>"),
    ('<E xmlns:u="urn:x:y"><u:v/></E>', '<E xmlns:u="urn:x:y"><u__v/></E>'),
    ("<A>&#4;&#x1F;&#9;\x0b</A><B", "<A>&#9;</A><B"),
    ("<A>at 9:30</A>\r\n" * 100000 + "<p:B/>", "<A>at 9:30</A>\n" * 100000 + "<p__B/>"),
    ("<A>x</A>" * 100000 + "<?p a:b?><!--c:d--><p:B/>", "<A>x</A>" * 100000 + "<?p a:b?><!--c:d--><p__B/>"),
    ("<A b='" + "x" * 100000 + "' c:d='1'>", "<A b='" + "x" * 100000 + "' c__d='1'>"),
]


def test_names_change_only_in_tags(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(CASES)], "i int, x string")
    got = df.select("i", clean_xml("x").alias("once")).select("i", "once", clean_xml("once").alias("twice")).collect()
    for r in got:
        assert r["once"] == CASES[r["i"]][1]
        assert r["twice"] == r["once"]


def test_cleaning_twice_equals_once(spark):
    texts = ["<A>&#&#1;1;</A>", "<A>&#\x011;x&#x&#2;1F;</A>", "<A>&#\r1;&#1\r3;</A>", "<A\r:B C:D='&#&#&#1;1;1;'>&amp;&#9;</A\r:B>", "<P:A/>\r\n"]
    once = spark.createDataFrame([(t,) for t in texts], "x string").select(clean_xml("x").alias("x"))
    rows = once.select("x", clean_xml("x").alias("again")).collect()
    assert [r["x"] for r in rows] == [r["again"] for r in rows] == [
        "<A></A>", "<A>x</A>", "<A>&#13;</A>", "<A__B C__D=''>&amp;&#9;</A__B>", "<P__A/>\n"]
