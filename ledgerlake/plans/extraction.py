"""Jobs over the payload archive and export files: cleaning, verdicts,
record extraction, value normalisation, hashing and masking.

Every job takes ``(spark, base_dir)`` and returns a DataFrame over the whole
archive in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.functions.cleaning import clean_xml, redact
from ledgerlake.functions.xmlshred import Doc, Node, shred
from ledgerlake.operators import extract as X
from ledgerlake.operators.merge import upgrade_table_schema as _upgrade
from ledgerlake.plans.warehouse import warehouse
from ledgerlake.sources import payloads as P
from ledgerlake.sources.exports import decode_export, file_company, scan_xml_exports as _scan

f = F.col


def _wh(spark, base_dir):
    return warehouse(spark, base_dir)


# ---------------------------------------------------------------- archive

def clean_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses rewritten so they parse: bad references and controls gone, prefixes renamed."""
    return P.clean_payloads(_wh(spark, base_dir).payloads)


def detect_source_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payload: 'line_error', 'malformed' or 'ok', with the source's message."""
    return _wh(spark, base_dir).source_status


def source_error_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads that no merge may read, with their reason."""
    return P.quarantine(_wh(spark, base_dir).source_status)


def archive_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw archive rows with the SHA-256 of each response as stored."""
    return P.archive_payloads(_wh(spark, base_dir).payloads)


def redact_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request and response texts with identifying tag bodies masked."""
    return _wh(spark, base_dir).payloads.select(
        "payload_id", redact("request_xml").alias("request_xml"), redact("response_xml").alias("response_xml"))


def export_audit_extract(spark: SparkSession, base_dir: str, payload_limit: int = 5,
                         include_payload_bodies: bool = True, redact_payload_bodies: bool = True) -> DataFrame:
    """The newest archived payloads with hashes, lengths and (masked) bodies.

    The newest ids are found first, from the id column alone; only their
    bodies are then kept and hashed.
    """
    payloads = _wh(spark, base_dir).payloads
    newest = payloads.select("payload_id").orderBy(f("payload_id").desc()).limit(payload_limit)
    top = P.archive_payloads(payloads.join(newest, "payload_id", "left_semi").orderBy(f("payload_id").desc()).limit(payload_limit))

    def body(c):
        if not include_payload_bodies:
            return F.lit(None).cast("string")
        return redact(c) if redact_payload_bodies else f(c)

    return top.select(
        "id", "sync_run_id", "request_type", "company_name", "response_sha256", "created_at",
        F.char_length("request_xml").cast("bigint").alias("request_length"),
        F.char_length("response_xml").cast("bigint").alias("response_length"),
        body("request_xml").alias("request_xml"), body("response_xml").alias("response_xml"),
    )


def write_audit_extract(extract: DataFrame, path: str) -> None:
    """Write an audit extract as JSON files into a new folder (an existing one is an error)."""
    extract.write.mode("errorifexists").json(path)


def upgrade_table_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old-layout vouchers in the current layout, with the three id columns added."""
    return _upgrade(_wh(spark, base_dir).table("legacy_vouchers"))


# ---------------------------------------------------------------- export files

def scan_xml_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested export files as payload rows tagged with kind, path and company."""
    wh = _wh(spark, base_dir)
    ok, _ = _scan(wh.table("replay_requests"), wh.table("export_files"))
    return ok


def scan_xml_export_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay requests that cannot be scanned, with the reason."""
    wh = _wh(spark, base_dir)
    _, errors = _scan(wh.table("replay_requests"), wh.table("export_files"))
    return errors


CHART_DOC = Doc(tags=("GROUP", "LEDGER"), under="TALLYMESSAGE",
                node=Node(attrs=("NAME",), fields=("PARENT", "GUID")),
                doc_attr=("COMPANY", "NAME"), doc_path="BODY/DESC/STATICVARIABLES/SVCURRENTCOMPANY")
CURRENCY_DOC = Doc(tags=("CURRENCY",), node=X.CURRENCY_NODE)


def _account_files(spark, base_dir, doc):
    files = (_wh(spark, base_dir).table("export_files")
             .where(f("path").endswith("/list-of-accounts.xml"))
             .select("path", clean_xml(decode_export("content")).alias("xml")))
    return shred(files, "xml", doc, ["path"]).where("wellformed")


def _chart(spark, base_dir):
    sh = _account_files(spark, base_dir, CHART_DOC)
    recs = (sh.select("path", file_company().alias("company_name"),
                      F.posexplode(F.filter("records", lambda r: R.text(r["a_NAME"]) != "")).alias("_i", "r"))
            .withColumn("record_pos", (f("_i") + 1).cast("int"))
            .withColumn("name", R.text("r.a_NAME")))
    return sh, recs


def extract_chart_of_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups and ledgers of list-of-accounts files, with the company each file names."""
    _, recs = _chart(spark, base_dir)
    return recs.select("path", "company_name", "record_pos", f("r.tag").alias("master_type"),
                       "name", R.text("r.f_PARENT").alias("parent"), R.text("r.f_GUID").alias("guid"))


def chart_of_accounts_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-of-accounts files that hold no group and no ledger."""
    sh, recs = _chart(spark, base_dir)
    return (sh.select("path").join(recs.select("path").distinct(), "path", "left_anti")
            .withColumn("error", F.lit("no groups and no ledgers")))


def extract_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency records of list-of-accounts files; decimal places beyond an int count as missing."""
    sh = _account_files(spark, base_dir, CURRENCY_DOC)
    recs = sh.select("path", F.explode("records").alias("r")).withColumn("name", R.text("r.a_NAME"))
    dp = R.trim_ws(f("r.f_DECIMALPLACES"))
    return recs.where(f("name") != "").select(
        "path", "name",
        R.text("r.f_MAILINGNAME").alias("mailing_name"),
        R.text("r.f_EXPANDEDSYMBOL").alias("expanded_symbol"),
        F.when(R.is_number(dp), F.coalesce(dp.try_cast("double").try_cast("int"), F.lit(2))).otherwise(F.lit(2)).alias("decimal_places"),
        R.text("r.f_ISOCURRENCYCODE").alias("iso_code"),
    )


# ---------------------------------------------------------------- records

def extract_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per company record of company-list responses."""
    return _wh(spark, base_dir).company_records.drop("created_at")


def _master(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_wh(spark, base_dir).master_shred).drop("created_at", "has_children")
    job.__name__ = fn.__name__
    job.__doc__ = f"Records of usable payloads, as {fn.__name__} types them."
    return job


extract_groups = _master(X.extract_groups)
extract_ledgers = _master(X.extract_ledgers)
extract_stock_groups = _master(X.extract_stock_groups)
extract_stock_items = _master(X.extract_stock_items)
extract_stock_balances = _master(X.extract_stock_balances)
extract_units = _master(X.extract_units)
extract_godowns = _master(X.extract_godowns)
extract_cost_centres = _master(X.extract_cost_centres)
extract_voucher_types = _master(X.extract_voucher_types)


def extract_voucher_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One header row per voucher record of usable voucher payloads."""
    return _wh(spark, base_dir).voucher_records.select(*X.HEADER_COLUMNS)


def _inventory_lines(spark, base_dir):
    return (_wh(spark, base_dir).voucher_records
            .select("payload_id", "voucher_pos", "guid", F.posexplode("inventory").alias("i", "l"))
            .withColumn("line_no", (f("i") + 1).cast("int")))


def _ledger_lines(spark, base_dir):
    return (_wh(spark, base_dir).voucher_records
            .select("payload_id", "voucher_pos", "guid", F.posexplode("ledger").alias("i", "l"))
            .withColumn("line_no", (f("i") + 1).cast("int")))


def extract_inventory_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock lines of each voucher with quantity, rate and first accounting allocation."""
    return _inventory_lines(spark, base_dir).select(
        "payload_id", "voucher_pos", "line_no", "guid", f("l.item_name").alias("item_name"),
        f("l.quantity").alias("quantity"), f("l.uom").alias("uom"), f("l.rate").alias("rate"),
        f("l.amount").alias("amount"), f("l.hsn").alias("hsn"), f("l.ledger_name").alias("ledger_name"),
        f("l.ledger_amount").alias("ledger_amount"), f("l.is_deemed_positive").alias("is_deemed_positive"))


def last_per_head(rates):
    """GST entries with a later entry of the same head dropped (last wins)."""
    indexed = F.transform(rates, lambda x, i: F.struct(x.alias("x"), i.alias("i")))
    kept = F.filter(indexed, lambda e: ~F.exists(
        indexed, lambda o: (o["i"] > e["i"]) & (o["x"]["duty_head"] == e["x"]["duty_head"])))
    return F.transform(kept, lambda e: e["x"])


def extract_gst_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax rate per duty head of each inventory line, blank heads and zero rates dropped."""
    return (_inventory_lines(spark, base_dir)
            .select("payload_id", "voucher_pos", "line_no", F.explode(last_per_head(f("l.gst_rates"))).alias("g"))
            .select("payload_id", "voucher_pos", "line_no", f("g.duty_head").alias("duty_head"),
                    f("g.rate").alias("rate")))


def extract_ledger_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounting lines of each voucher, from one list kind only."""
    return _ledger_lines(spark, base_dir).select(
        "payload_id", "voucher_pos", "line_no", "guid", f("l.ledger_name").alias("ledger_name"),
        f("l.amount").alias("amount"), f("l.is_deemed_positive").alias("is_deemed_positive"),
        f("l.is_party_ledger").alias("is_party_ledger"), f("l.tax_rate").alias("tax_rate"))


def extract_bill_allocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill references allocated on each ledger line."""
    return (_ledger_lines(spark, base_dir)
            .select("payload_id", "voucher_pos", "line_no", F.posexplode("l.bills").alias("b", "x"))
            .select("payload_id", "voucher_pos", "line_no", (f("b") + 1).cast("int").alias("bill_no"),
                    f("x.name").alias("name"), f("x.bill_type").alias("bill_type"), f("x.amount").alias("amount")))


def extract_bank_allocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank instrument details allocated on each ledger line."""
    return (_ledger_lines(spark, base_dir)
            .select("payload_id", "voucher_pos", "line_no", F.posexplode("l.banks").alias("b", "x"))
            .select("payload_id", "voucher_pos", "line_no", (f("b") + 1).cast("int").alias("bank_no"),
                    f("x.party").alias("party"), f("x.transaction_type").alias("transaction_type"),
                    f("x.instrument_number").alias("instrument_number"), f("x.amount").alias("amount")))


def extract_unknown_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrecognised list sections of each voucher, kept as XML text."""
    return (_wh(spark, base_dir).voucher_records
            .select("payload_id", "voucher_pos", "guid", F.posexplode("unknown").alias("i", "u"))
            .select("payload_id", "voucher_pos", (f("i") + 1).cast("int").alias("section_no"), "guid",
                    f("u.tag").alias("section_tag"), f("u.xml").alias("section_xml")))


# ---------------------------------------------------------------- normalisation

def normalize_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text, number and flag rules shown on ledger opening balances and bill-wise flags."""
    r = X.master_records(_wh(spark, base_dir).master_shred, "ledgers")
    return r.select("payload_id", "record_pos",
                    R.text("r.f_OPENINGBALANCE").alias("raw_opening_balance"),
                    R.number("r.f_OPENINGBALANCE").alias("opening_balance"),
                    R.text("r.f_ISBILLWISEON").alias("raw_is_bill_wise"),
                    R.flag("r.f_ISBILLWISEON").alias("is_bill_wise"))


def normalize_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity and rate texts of inventory lines split into number and unit."""
    return _inventory_lines(spark, base_dir).select(
        "payload_id", "voucher_pos", "line_no", f("l.raw_quantity").alias("raw_quantity"),
        f("l.quantity").alias("quantity"), f("l.uom").alias("uom"), f("l.raw_rate").alias("raw_rate"),
        f("l.rate").alias("rate"), f("l.rate_uom").alias("rate_uom"))


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voucher dates by the eight-digit rule and legacy dates by the general rule."""
    wh = _wh(spark, base_dir)
    v = wh.voucher_records.select(
        F.lit("voucher").alias("source"),
        F.concat_ws(":", f("payload_id").cast("string"), f("voucher_pos").cast("string")).alias("ref"),
        f("raw_date"), R.voucher_date("raw_date").alias("parsed_date"))
    legacy = wh.table("legacy_vouchers").select(
        F.lit("legacy").alias("source"), f("id").cast("string").alias("ref"),
        R.text("voucher_date").alias("raw_date"), R.general_date("voucher_date").alias("parsed_date"))
    return v.unionByName(legacy)


def encode_nested_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line details of stored vouchers as JSON text with sorted keys."""
    v = _wh(spark, base_dir).vouchers
    inv = (v.select("guid", F.posexplode("inventory").alias("i", "l"))
           .select("guid", F.lit("inventory").alias("line_kind"), (f("i") + 1).cast("int").alias("line_no"),
                   F.to_json(F.map_from_entries(F.array_sort(F.transform(
                       last_per_head(f("l.gst_rates")),
                       lambda g: F.struct(g["duty_head"].alias("k"), g["rate"].alias("v")))))).alias("gst_rates_json"),
                   F.lit(None).cast("string").alias("bill_allocations_json"),
                   F.lit(None).cast("string").alias("bank_allocations_json")))
    led = (v.select("guid", F.posexplode("ledger").alias("i", "l"))
           .select("guid", F.lit("ledger").alias("line_kind"), (f("i") + 1).cast("int").alias("line_no"),
                   F.lit(None).cast("string").alias("gst_rates_json"),
                   F.to_json(F.transform("l.bills", lambda b: F.struct(
                       b["amount"].alias("amount"), b["bill_type"].alias("bill_type"),
                       b["name"].alias("name")))).alias("bill_allocations_json"),
                   F.to_json(F.transform("l.banks", lambda b: F.struct(
                       b["amount"].alias("amount"), b["instrument_number"].alias("instrument_number"),
                       b["party"].alias("party"), b["transaction_type"].alias("transaction_type")))
                   ).alias("bank_allocations_json")))
    return inv.unionByName(led)
