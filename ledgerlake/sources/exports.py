"""Saved export files: decoding, replay requests and per-kind record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.functions.cleaning import clean_xml, line_error
from ledgerlake.functions.xmlshred import Doc, Node, shred

# The replayable file kinds, spelled exactly as requests must spell them.
REPLAY_KINDS = [
    "masters", "stock-groups", "stock-items", "units", "godowns", "cost-centres",
    "voucher-types", "vouchers", "stock-item-balances",
]

# Files of a bundle folder, in load order: masters first, vouchers last.
BUNDLE_FILES = [
    ("list-of-accounts.xml", "masters"),
    ("stock-groups.xml", "stock-groups"),
    ("stock-items.xml", "stock-items"),
    ("units.xml", "units"),
    ("godowns.xml", "godowns"),
    ("cost-centres.xml", "cost-centres"),
    ("voucher-types.xml", "voucher-types"),
    ("day-book.xml", "vouchers"),
]

# Record tag counted for each kind other than masters and vouchers.
KIND_TAGS = {
    "stock-groups": "STOCKGROUP",
    "stock-items": "STOCKITEM",
    "units": "UNIT",
    "godowns": "GODOWN",
    "cost-centres": "COSTCENTRE",
    "voucher-types": "VOUCHERTYPE",
    "stock-item-balances": "STOCKITEM",
}


def decode_export(content) -> F.Column:
    """File bytes as UTF-8 text, invalid sequences replaced, leading BOM dropped."""
    text = F.make_valid_utf8(R.col(content).cast("string"))
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def with_contents(requests: DataFrame, files: DataFrame) -> DataFrame:
    """``requests`` with the content of the file at their path, null where there is none.

    The files meet the requests in an inner join, where Spark can send the
    requests, the smaller side by far, to the files: contents stay where they
    are read, and unrequested files end there.  An outer join would have to
    shuffle every content.
    """
    found = files.select("path", "content").join(requests, "path")
    missing = requests.join(files.select("path"), "path", "left_anti").withColumn("content", F.lit(None).cast("binary"))
    return found.unionByName(missing)


def scan_xml_exports(replay_requests: DataFrame, export_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay requests as payload rows, plus a side output of rejected requests.

    The file table is joined on the exact path; the bytes are decoded on the
    executors after the join, so only requested files are decoded.
    """
    joined = with_contents(replay_requests.where(F.col("kind") != "bundle"), export_files)
    reason = (F.when(~F.col("kind").isin(REPLAY_KINDS), F.lit("unknown_kind"))
              .when(F.col("content").isNull(), F.lit("missing_file"))
              .when((F.col("kind") == "vouchers") & F.col("company_name").isNull(), F.lit("needs_company")))
    joined = joined.withColumn("reason", reason)
    ok = joined.where(F.col("reason").isNull()).select(
        "request_id",
        F.concat(F.lit("replay:"), F.col("kind")).alias("request_type"),
        F.concat(F.lit("FILE://"), F.col("path")).alias("request_xml"),
        "company_name",
        decode_export("content").alias("response_xml"),
        F.col("requested_at").cast("timestamp_ntz").alias("created_at"),
    )
    errors = joined.where(F.col("reason").isNotNull()).select("request_id", "kind", "path", "company_name", "reason")
    return ok, errors


# One parse per file: every record tag any kind counts, with its parent tag,
# the company names and the envelope's current company.
REPLAY_DOC = Doc(
    tags=("GROUP", "LEDGER", "STOCKGROUP", "STOCKITEM", "UNIT", "GODOWN", "COSTCENTRE",
          "VOUCHERTYPE", "VOUCHER"),
    node=Node(attrs=("NAME", "VCHTYPE"), fields=(
        "NAME", "PARENT", "GUID", "NUMBERINGMETHOD", "DATE", "VOUCHERTYPENAME", "VOUCHERNUMBER",
        "PARTYLEDGERNAME", "PARTYNAME")),
    doc_attr=("COMPANY", "NAME"),
    doc_path="BODY/DESC/STATICVARIABLES/SVCURRENTCOMPANY",
    with_parent=True,
)


def file_company(doc_attr="doc_attr", doc_path="doc_path") -> F.Column:
    """Last non-blank COMPANY NAME attribute, else the envelope's current company, else ''."""
    return F.coalesce(
        R.at(F.filter(F.transform(doc_attr, lambda a: R.trim_ws(a)), lambda a: a != ""), -1),
        R.nonblank(F.col(doc_path)), F.lit(""))


def _kept(kind, r):
    """Whether record ``r`` counts for files of ``kind``."""
    name = R.first_nonblank(r["a_NAME"], r["f_NAME"])
    voucher_kept = ((R.first_nonblank(r["a_VCHTYPE"], r["f_VOUCHERTYPENAME"]) != "")
                    | (R.text(r["f_DATE"]) != "") | (R.text(r["f_VOUCHERNUMBER"]) != "")
                    | (R.first_nonblank(r["f_PARTYLEDGERNAME"], r["f_PARTYNAME"]) != "")
                    | (R.text(r["f_GUID"]) != ""))
    out = F.lit(False)
    for k, tag in KIND_TAGS.items():
        out = F.when(kind == k, (r["tag"] == tag) & (name != "")).otherwise(out)
    out = F.when(kind == "masters", r["tag"].isin("GROUP", "LEDGER")
                 & (r["parent_tag"] == "TALLYMESSAGE") & (R.text(r["a_NAME"]) != "")).otherwise(out)
    return F.when(kind == "vouchers", (r["tag"] == "VOUCHER") & voucher_kept).otherwise(out)


def replay_files(files: DataFrame) -> DataFrame:
    """Status, record count and named records of each file to replay.

    ``files``: request key columns plus kind, path, company_name, created_at
    and content (null when the file is missing).  Each file is parsed once.
    ``named`` holds (tag, name, parent, numbering_method) of counted records.
    """
    base = files.withColumn(
        "pre_status",
        F.when(~F.col("kind").isin(REPLAY_KINDS), F.lit("unknown_kind"))
        .when(F.col("content").isNull(), F.lit("missing_file"))
        .when((F.col("kind") == "vouchers") & F.col("company_name").isNull(), F.lit("needs_company")))
    todo = (base.where(F.col("pre_status").isNull())
            .withColumn("text", decode_export("content"))
            .withColumn("line_error", line_error("text"))
            .withColumn("xml", clean_xml("text"))
            .drop("content", "text", "pre_status"))
    keep = [c for c in todo.columns if c != "xml"]
    sh = shred(todo, "xml", REPLAY_DOC, keep)
    kind = F.col("kind")
    named = F.transform(
        F.filter("records", lambda r: _kept(kind, r)),
        lambda r: F.struct(
            r["tag"].alias("tag"),
            F.when(kind == "masters", R.text(r["a_NAME"]))
            .when(kind == "vouchers", R.text(r["f_GUID"]))
            .otherwise(R.first_nonblank(r["a_NAME"], r["f_NAME"])).alias("name"),
            R.text(r["f_PARENT"]).alias("parent"),
            R.text(r["f_NUMBERINGMETHOD"]).alias("numbering_method")))
    status = (F.when(F.col("line_error").isNotNull() | ~F.col("wellformed"), F.lit("source_error"))
              .otherwise(F.lit("ok")))
    cols = [c for c in keep if c != "line_error"]
    parsed = (sh.withColumn("status", status)
              .withColumn("named", F.when(F.col("status") == "ok", named))
              .withColumn("rows", F.coalesce(F.size("named"), F.lit(0)).cast("bigint"))
              .withColumn("file_company", F.when(F.col("wellformed"), file_company())))
    out = cols + ["status", "rows", "named", "file_company"]
    missing = (base.where(F.col("pre_status").isNotNull())
               .select(*cols, F.col("pre_status").alias("status"), F.lit(0).cast("bigint").alias("rows"),
                       F.lit(None).cast(parsed.schema["named"].dataType).alias("named"),
                       F.lit(None).cast("string").alias("file_company")))
    return parsed.select(*out).unionByName(missing.select(*out))
