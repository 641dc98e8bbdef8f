"""Payload text rewrites as chains of native ``regexp_replace``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.rules import col, trim_ws

# Character references to code points 0-31 other than 9 (tab) and 13 (CR):
# decimal with optional leading zeros, or hexadecimal.
_BAD_DEC_REF = r"&#0*(?:[0-8]|1[0-24-9]|2[0-9]|3[01]);"
_BAD_HEX_REF = r"&#[xX]0*(?:[0-8]|[aAbBcCeEfF]|1[0-9a-fA-F]);"
_BAD_REF = _BAD_DEC_REF + "|" + _BAD_HEX_REF
# Raw control characters other than tab and line feed.
_RAW_CONTROL = "[\\x00-\\x08\\x0B-\\x1F]+"
# The pieces of a document: long stretches without a colon, sections that are copied as they are, whole tags, text.
_PIECE = (r"""(?s)(?:[^<:]++|<(?![!?])[^<>:"']*+>)++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<[?!][^>]*+>"""
          r"""|<(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>|[^<]++|<""")
# The pieces of a tag: quoted values, and the names between them.
_TAG_PART = r""""[^"]*+"|'[^']*+'|[^"']++"""
# A colon between two parts of a name, namespace declarations aside.
_NAME_COLON = r"(?<=[\p{L}\p{N}\p{M}_.\-])(?<!\sxmlns):(?=[\p{L}_])"

# Tags whose bodies are masked before payloads leave the archive.
REDACTED_TAGS = [
    "PARTYGSTIN", "GSTREGISTRATIONNUMBER", "GSTN", "INCOMETAXNUMBER", "PAN", "PANNUMBER",
    "EMAIL", "PHONE", "LEDGERPHONE", "LEDGERMOBILE", "VOUCHERNUMBER", "PARTYLEDGERNAME",
    "PARTYNAME", "LEDGERNAME", "STOCKITEMNAME",
]


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _plain_names(tag: Column) -> Column:
    """A tag with 'p:name' turned into 'p__name' in its own and its attributes' names, quoted values untouched."""
    parts = F.regexp_extract_all(tag, F.lit(_TAG_PART), F.lit(0))
    quoted = F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^[\"']"), p).otherwise(
        F.regexp_replace(p, _NAME_COLON, "__"))), "")
    return F.when(tag.contains('"') | tag.contains("'"), quoted).otherwise(F.regexp_replace(tag, _NAME_COLON, "__"))


def _without_controls(text: Column) -> Column:
    """Text without control characters and references to them, also those that appear when others go.

    Each pass removes at least one reference, so there are at most as many
    passes as references.
    """
    def without_references(t: Column) -> Column:
        return _with(F.regexp_replace(t, _BAD_REF, ""), lambda once: F.when(once.rlike(_BAD_REF), F.aggregate(
            F.sequence(F.lit(1), F.regexp_count(once, F.lit("&#"))), once,
            lambda left, _: F.when(left.rlike(_BAD_REF), F.regexp_replace(left, _BAD_REF, "")).otherwise(left))).otherwise(once))

    # Nearly all control characters are the carriage returns of line ends.
    return _with(F.regexp_replace(F.replace(text, F.lit("\r"), F.lit("")), _RAW_CONTROL, ""),
                 lambda t: F.when(t.contains("&#"), without_references(t)).otherwise(t))


def clean_xml(c) -> Column:
    """Make a response parseable; applying it twice equals applying it once."""
    def renamed(x: Column) -> Column:
        pieces = F.regexp_extract_all(x, F.lit(_PIECE), F.lit(0))
        return F.array_join(F.transform(pieces, lambda p: F.when(
            p.contains(":") & p.rlike("^<[^!?]"), _plain_names(p)).otherwise(p)), "")

    return _with(_without_controls(col(c)), lambda x: F.when(x.rlike("<[^<>]*:"), renamed(x)).otherwise(x))


def line_error(c) -> Column:
    """Body of the first LINEERROR, '&apos;' unescaped and trimmed; null if none or blank."""
    body = F.regexp_extract(col(c), r"(?s)<LINEERROR>(.*?)</LINEERROR>", 1)
    found = col(c).rlike(r"(?s)<LINEERROR>.*?</LINEERROR>")
    t = trim_ws(F.replace(body, F.lit("&apos;"), F.lit("'")))
    return F.when(found & (t != ""), t)


def redact(c) -> Column:
    """Mask the bodies of identifying tags, any case, with or without attributes."""
    attributes = r"""(?:\s(?:[^"'>]|"[^"]*+"|'[^']*+')*+)?+"""
    opening = "<(" + "|".join(REDACTED_TAGS) + ")(" + attributes + ")(?<!/)>"
    return F.regexp_replace(col(c), "(?is)" + opening + r".*?(?=</\1\s*>)", "<$1$2>[REDACTED]")
