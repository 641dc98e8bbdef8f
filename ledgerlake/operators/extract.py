"""XML-to-table jobs: one typed row per record found in archived responses.

Each job shreds the responses it needs (parallel per payload, no shuffle),
then applies the field rules with native expressions.  ``record_pos`` numbers
the records kept in a payload from 1 in document order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import rules as R
from ledgerlake.functions.xmlshred import Doc, Node
from ledgerlake.sources.payloads import shred_payloads

# ---------------------------------------------------------------- specs

COMPANY_NODE = Node(attrs=("NAME",), fields=(
    "NAME", "FORMALNAME", "BASICCURRENCYCODE", "COUNTRY", "STATENAME", "PINCODE", "PHONE",
    "EMAIL", "GSTN", "INCOMETAXNUMBER"))

GROUP_NODE = Node(attrs=("NAME",), fields=(
    "NAME", "PARENT", "GUID", "ISREVENUE", "ISDEEMEDPOSITIVE", "AFFECTSGROSSPROFIT", "ISADDABLE"))

LEDGER_NODE = Node(
    attrs=("NAME",),
    fields=("NAME", "PARENT", "GUID", "OPENINGBALANCE", "CLOSINGBALANCE", "MAILINGNAME",
            "LEDSTATENAME", "PRIORSTATENAME", "OLDPINCODE", "PINCODE", "LEDGERPHONE",
            "LEDGERMOBILE", "GSTREGISTRATIONNUMBER", "PARTYGSTIN", "INCOMETAXNUMBER",
            "GSTREGISTRATIONTYPE", "COUNTRYOFRESIDENCE", "CURRENCYNAME", "EMAIL", "ISBILLWISEON",
            "AFFECTSSTOCK", "CREATEDBY"),
    lists=(("OLDMAILINGNAME.LIST", Node(texts=True)),),
    deep_texts=("ADDRESS.LIST",),
)

STOCK_GROUP_NODE = Node(attrs=("NAME",), fields=("NAME", "PARENT", "GUID"))

STOCK_ITEM_NODE = Node(attrs=("NAME",), fields=(
    "NAME", "PARENT", "BASEUNITS", "OPENINGBALANCE", "OPENINGQUANTITY", "OPENINGRATE", "HSNCODE",
    "GSTHSN", "GSTAPPLICABLE", "GUID"))

STOCK_BALANCE_NODE = Node(attrs=("NAME",), fields=(
    "NAME", "PARENT", "CLOSINGBALANCE", "CLOSINGRATE", "CLOSINGVALUE"))

UNIT_NODE = Node(attrs=("NAME",), fields=("NAME", "ORIGINALNAME", "ISSIMPLEUNIT"))
GODOWN_NODE = Node(attrs=("NAME",), fields=("NAME", "PARENT"))
COST_CENTRE_NODE = Node(attrs=("NAME",), fields=("NAME", "PARENT", "FORPAYROLL", "ISEMPLOYEEGROUP"))
VOUCHER_TYPE_NODE = Node(attrs=("NAME",), fields=("NAME", "PARENT", "NUMBERINGMETHOD"))
CURRENCY_NODE = Node(attrs=("NAME",), fields=(
    "MAILINGNAME", "EXPANDEDSYMBOL", "DECIMALPLACES", "ISOCURRENCYCODE"))

LEDGER_LINE_NODE = Node(
    fields=("LEDGERNAME", "AMOUNT", "ISDEEMEDPOSITIVE", "ISPARTYLEDGER"),
    lists=(
        ("BILLALLOCATIONS.LIST", Node(fields=("NAME", "BILLTYPE", "AMOUNT"))),
        ("BANKALLOCATIONS.LIST", Node(fields=(
            "BANKPARTYNAME", "PAYMENTFAVOURING", "TRANSACTIONTYPE", "INSTRUMENTNUMBER", "AMOUNT"))),
        ("RATEOFINVOICETAX.LIST", Node(texts=True)),
    ),
)

INVENTORY_LINE_NODE = Node(
    fields=("STOCKITEMNAME", "ACTUALQTY", "BILLEDQTY", "RATE", "AMOUNT", "GSTHSNNAME",
            "ISDEEMEDPOSITIVE"),
    lists=(
        ("ACCOUNTINGALLOCATIONS.LIST", Node(fields=("LEDGERNAME", "AMOUNT"))),
        ("RATEDETAILS.LIST", Node(fields=("GSTRATEDUTYHEAD", "GSTRATE"))),
    ),
)

# Direct children of a voucher that are read as fields or lines; anything
# else that is a list or has children is kept as an unknown section.
KNOWN_VOUCHER_TAGS = frozenset({
    "DATE", "GUID", "VOUCHERTYPENAME", "VOUCHERNUMBER", "PARTYLEDGERNAME", "PARTYNAME",
    "NARRATION", "PARTYGSTIN", "PLACEOFSUPPLY", "ISCANCELLED", "ISOPTIONAL", "MASTERID",
    "VOUCHERKEY", "ALLINVENTORYENTRIES.LIST", "ALLLEDGERENTRIES.LIST", "LEDGERENTRIES.LIST",
})

VOUCHER_NODE = Node(
    attrs=("VCHTYPE", "VCHKEY", "REMOTEID"),
    fields=("DATE", "GUID", "VOUCHERTYPENAME", "VOUCHERNUMBER", "PARTYLEDGERNAME", "PARTYNAME",
            "NARRATION", "PARTYGSTIN", "PLACEOFSUPPLY", "ISCANCELLED", "ISOPTIONAL", "MASTERID",
            "VOUCHERKEY"),
    lists=(
        ("ALLINVENTORYENTRIES.LIST", INVENTORY_LINE_NODE),
        ("ALLLEDGERENTRIES.LIST", LEDGER_LINE_NODE),
        ("LEDGERENTRIES.LIST", LEDGER_LINE_NODE),
    ),
    known=KNOWN_VOUCHER_TAGS,
)

# master kind -> (request type, record tag, node)
MASTER_KINDS = {
    "groups": ("groups", "GROUP", GROUP_NODE),
    "ledgers": ("ledgers", "LEDGER", LEDGER_NODE),
    "stock_groups": ("stock_groups", "STOCKGROUP", STOCK_GROUP_NODE),
    "stock_items": ("stock_items", "STOCKITEM", STOCK_ITEM_NODE),
    "stock_balances": ("stock_item_balances", "STOCKITEM", STOCK_BALANCE_NODE),
    "units": ("units", "UNIT", UNIT_NODE),
    "godowns": ("godowns", "GODOWN", GODOWN_NODE),
    "cost_centres": ("cost_centres", "COSTCENTRE", COST_CENTRE_NODE),
    "voucher_types": ("voucher_types", "VOUCHERTYPE", VOUCHER_TYPE_NODE),
}

# Every non-voucher record kind read from one parse of each payload: the
# union of the fields the kinds need, so each payload is parsed once.
MASTER_TAGS = ("COMPANY", "GROUP", "LEDGER", "STOCKGROUP", "STOCKITEM", "UNIT", "GODOWN", "COSTCENTRE",
               "VOUCHERTYPE")


def _union_node(nodes) -> Node:
    attrs, fields, lists, deep = [], [], [], []
    for n in nodes:
        attrs += [a for a in n.attrs if a not in attrs]
        fields += [x for x in n.fields if x not in fields]
        lists += [x for x in n.lists if x not in lists]
        deep += [x for x in n.deep_texts if x not in deep]
    return Node(attrs=tuple(attrs), fields=tuple(fields), lists=tuple(lists), deep_texts=tuple(deep))


MASTER_DOC = Doc(tags=MASTER_TAGS, node=_union_node(
    [COMPANY_NODE] + [n for _, _, n in MASTER_KINDS.values()]))
MASTER_PAYLOAD_TYPES = ["companies"] + list(dict.fromkeys(rt for rt, _, _ in MASTER_KINDS.values()))

# ---------------------------------------------------------------- helpers

f = F.col


def kept_records(shredded: DataFrame, keep: list[str], predicate, pos_name: str) -> DataFrame:
    """One row per record of usable payloads that passes ``predicate``.

    The records of a payload arrive as one array in one row, so they are
    filtered inside the array and numbered by their place in the filtered
    array: numbering needs no shuffle and no sort.
    """
    return (shredded.where("usable")
            .select(*keep, F.posexplode(F.filter("records", predicate)).alias("_i", "r"))
            .withColumn(pos_name, (f("_i") + 1).cast("int")).drop("_i"))


def _name_of(r):
    return R.first_nonblank(r["a_NAME"], r["f_NAME"])


def record_name(r: str = "r"):
    return R.first_nonblank(f(f"{r}.a_NAME"), f(f"{r}.f_NAME"))


def shred_masters(payloads: DataFrame) -> DataFrame:
    """Company-list, master and voucher-type payloads, each parsed once."""
    return shred_payloads(payloads, MASTER_DOC, MASTER_PAYLOAD_TYPES)


def master_records(shredded: DataFrame, kind: str) -> DataFrame:
    """Named records of one master kind from usable payloads, numbered per payload."""
    request_type, tag, _ = MASTER_KINDS[kind]
    sh = shredded.where(f("request_type") == request_type)
    recs = kept_records(sh, ["payload_id", "company_name", "created_at", "run_id"],
                        lambda r: (r["tag"] == tag) & (_name_of(r) != ""), "record_pos")
    return recs.withColumn("name", record_name())


# ---------------------------------------------------------------- companies

def extract_companies(shredded: DataFrame) -> DataFrame:
    sh = shredded.where(f("request_type") == "companies")
    recs = kept_records(sh, ["payload_id", "created_at"],
                        lambda r: (r["tag"] == "COMPANY") & (r["a_NAME"].isNotNull() | r["has_children"])
                        & (_name_of(r) != ""), "record_pos").withColumn("name", record_name())
    return recs.select(
        "payload_id", "record_pos", "name",
        R.text("r.f_FORMALNAME").alias("formal_name"),
        R.text("r.f_BASICCURRENCYCODE").alias("currency_code"),
        R.text("r.f_COUNTRY").alias("country"),
        R.text("r.f_STATENAME").alias("state_name"),
        R.text("r.f_PINCODE").alias("pincode"),
        R.text("r.f_PHONE").alias("phone"),
        R.text("r.f_EMAIL").alias("email"),
        R.text("r.f_GSTN").alias("gstn"),
        R.text("r.f_INCOMETAXNUMBER").alias("income_tax_number"),
        "created_at",
    )


# ---------------------------------------------------------------- masters

# Leading columns of every master record table.
MASTER_KEY_COLUMNS = ["payload_id", "record_pos", "company_name", "name"]


def extract_groups(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "groups")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"), R.text("r.f_GUID").alias("guid"),
                    R.flag("r.f_ISREVENUE").alias("is_revenue"),
                    R.flag("r.f_ISDEEMEDPOSITIVE").alias("is_deemed_positive"),
                    R.flag("r.f_AFFECTSGROSSPROFIT").alias("affects_gross_profit"),
                    R.flag("r.f_ISADDABLE").alias("is_subledger"), "created_at")


def ledger_columns(r: str = "r") -> list:
    """Typed ledger fields with their fallbacks, from a shredded LEDGER record."""
    old_names = F.filter(
        F.transform(f(f"{r}.l_OLDMAILINGNAME_LIST"),
                    lambda l: R.at(F.filter(F.transform(l["texts"], lambda t: R.trim_ws(t)),
                                                    lambda t: t != ""), 1)),
        lambda v: v.isNotNull())
    addresses = F.array_join(
        F.filter(F.transform(F.flatten(f(f"{r}.d_ADDRESS_LIST")), lambda t: R.trim_ws(t)),
                 lambda t: t != ""), "\n")
    return [
        R.text(f"{r}.f_PARENT").alias("parent"),
        R.text(f"{r}.f_GUID").alias("guid"),
        R.number(f"{r}.f_OPENINGBALANCE").alias("opening_balance"),
        R.number(f"{r}.f_CLOSINGBALANCE").alias("closing_balance"),
        F.coalesce(R.nonblank(f(f"{r}.f_MAILINGNAME")), R.at(old_names, -1), f("name")).alias("mailing_name"),
        F.coalesce(addresses, F.lit("")).alias("address"),
        R.first_nonblank(f(f"{r}.f_LEDSTATENAME"), f(f"{r}.f_PRIORSTATENAME")).alias("state"),
        R.first_nonblank(f(f"{r}.f_COUNTRYOFRESIDENCE"), default="India").alias("country"),
        R.first_nonblank(f(f"{r}.f_OLDPINCODE"), f(f"{r}.f_PINCODE")).alias("pincode"),
        R.text(f"{r}.f_EMAIL").alias("email"),
        R.first_nonblank(f(f"{r}.f_LEDGERPHONE"), f(f"{r}.f_LEDGERMOBILE")).alias("phone"),
        R.text(f"{r}.f_INCOMETAXNUMBER").alias("pan"),
        R.first_nonblank(f(f"{r}.f_GSTREGISTRATIONNUMBER"), f(f"{r}.f_PARTYGSTIN")).alias("gstin"),
        R.text(f"{r}.f_GSTREGISTRATIONTYPE").alias("gst_type"),
        R.first_nonblank(f(f"{r}.f_CURRENCYNAME"), default="RS").alias("currency"),
        R.flag(f"{r}.f_ISBILLWISEON").alias("is_bill_wise"),
        R.flag(f"{r}.f_AFFECTSSTOCK").alias("affects_stock"),
        R.text(f"{r}.f_CREATEDBY").alias("created_by"),
    ]


def extract_ledgers(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "ledgers")
    return r.select(*MASTER_KEY_COLUMNS, *ledger_columns(), "created_at")


def extract_stock_groups(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "stock_groups")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"), R.text("r.f_GUID").alias("guid"),
                    "created_at")


def extract_stock_items(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "stock_items")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"),
                    R.text("r.f_BASEUNITS").alias("base_units"),
                    R.number("r.f_OPENINGBALANCE").alias("opening_balance"),
                    R.number("r.f_OPENINGQUANTITY").alias("opening_quantity"),
                    R.number("r.f_OPENINGRATE").alias("opening_rate"),
                    R.first_nonblank(f("r.f_HSNCODE"), f("r.f_GSTHSN")).alias("hsn_code"),
                    R.text("r.f_GSTAPPLICABLE").alias("gst_applicable"),
                    R.text("r.f_GUID").alias("guid"), "created_at")


def extract_stock_balances(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "stock_balances")
    q = R.quantity("r.f_CLOSINGBALANCE")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"),
                    q["value"].alias("closing_quantity"), q["unit"].alias("closing_uom"),
                    R.rate("r.f_CLOSINGRATE")["value"].alias("closing_rate"),
                    F.abs(R.number("r.f_CLOSINGVALUE")).alias("closing_value"), "created_at")


def extract_units(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "units")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_ORIGINALNAME").alias("original_name"),
                    R.flag("r.f_ISSIMPLEUNIT").alias("is_simple_unit"), "created_at")


def extract_godowns(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "godowns")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"), "created_at")


def extract_cost_centres(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "cost_centres")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"),
                    R.flag("r.f_FORPAYROLL").alias("for_payroll"),
                    R.flag("r.f_ISEMPLOYEEGROUP").alias("is_employee_group"), "created_at")


def extract_voucher_types(shredded: DataFrame) -> DataFrame:
    r = master_records(shredded, "voucher_types")
    return r.select(*MASTER_KEY_COLUMNS, R.text("r.f_PARENT").alias("parent"),
                    R.text("r.f_NUMBERINGMETHOD").alias("numbering_method"), "created_at",
                    f("r.has_children").alias("has_children"))


# ---------------------------------------------------------------- vouchers

def _ledger_lines(lines):
    """Typed ledger lines: blank names skipped, allocations typed and filtered."""
    typed = F.transform(lines, lambda l: F.struct(
        R.text(l["f_LEDGERNAME"]).alias("ledger_name"),
        R.number(l["f_AMOUNT"]).alias("amount"),
        R.flag(l["f_ISDEEMEDPOSITIVE"]).alias("is_deemed_positive"),
        R.flag(l["f_ISPARTYLEDGER"]).alias("is_party_ledger"),
        F.coalesce(R.at(F.filter(
            F.transform(F.coalesce(R.at(l["l_RATEOFINVOICETAX_LIST"], 1)["texts"],
                                   F.array().cast("array<string>")), lambda t: R.trim_ws(t)),
            lambda t: R.is_number(t)), -1).try_cast("double"), F.lit(0.0)).alias("tax_rate"),
        F.filter(F.transform(l["l_BILLALLOCATIONS_LIST"], lambda b: F.struct(
            R.text(b["f_NAME"]).alias("name"),
            R.text(b["f_BILLTYPE"]).alias("bill_type"),
            R.number(b["f_AMOUNT"]).alias("amount"))), lambda b: b["name"] != "").alias("bills"),
        F.filter(F.transform(l["l_BANKALLOCATIONS_LIST"], lambda b: F.struct(
            R.first_nonblank(b["f_BANKPARTYNAME"], b["f_PAYMENTFAVOURING"]).alias("party"),
            R.text(b["f_TRANSACTIONTYPE"]).alias("transaction_type"),
            R.text(b["f_INSTRUMENTNUMBER"]).alias("instrument_number"),
            R.number(b["f_AMOUNT"]).alias("amount"))), lambda b: b["party"] != "").alias("banks"),
    ))
    return F.filter(typed, lambda l: l["ledger_name"] != "")


def _inventory_lines(lines):
    def one(l):
        qty = R.quantity(F.coalesce(R.nonblank(l["f_ACTUALQTY"]), R.text(l["f_BILLEDQTY"])))
        rt = R.rate(l["f_RATE"])
        first_alloc = R.at(l["l_ACCOUNTINGALLOCATIONS_LIST"], 1)
        has_alloc = F.size(l["l_ACCOUNTINGALLOCATIONS_LIST"]) > 0
        gst = F.filter(F.transform(l["l_RATEDETAILS_LIST"], lambda g: F.struct(
            R.text(g["f_GSTRATEDUTYHEAD"]).alias("duty_head"),
            R.number(g["f_GSTRATE"]).alias("rate"))),
            lambda g: (g["duty_head"] != "") & (g["rate"] != 0))
        return F.struct(
            R.text(l["f_STOCKITEMNAME"]).alias("item_name"),
            qty["value"].alias("quantity"), qty["unit"].alias("uom"),
            R.text(F.coalesce(R.nonblank(l["f_ACTUALQTY"]), R.text(l["f_BILLEDQTY"]))).alias("raw_quantity"),
            rt["value"].alias("rate"), rt["unit"].alias("rate_uom"),
            R.text(l["f_RATE"]).alias("raw_rate"),
            R.number(l["f_AMOUNT"]).alias("amount"),
            R.text(l["f_GSTHSNNAME"]).alias("hsn"),
            F.when(has_alloc, R.text(first_alloc["f_LEDGERNAME"])).otherwise(F.lit("")).alias("ledger_name"),
            F.when(has_alloc, R.number(first_alloc["f_AMOUNT"])).otherwise(F.lit(0.0)).alias("ledger_amount"),
            R.flag(l["f_ISDEEMEDPOSITIVE"]).alias("is_deemed_positive"),
            gst.alias("gst_rates"),
        )
    return F.filter(F.transform(lines, one), lambda l: l["item_name"] != "")


def voucher_payloads(payloads: DataFrame, request_types: list[str] | None = None) -> DataFrame:
    """Voucher payloads shredded once: status per payload plus raw records."""
    return shred_payloads(payloads, Doc(tags=("VOUCHER",), node=VOUCHER_NODE),
                          request_types or R.VOUCHER_REQUEST_TYPES)


PAYLOAD_KEYS = ["payload_id", "run_id", "request_type", "company_name", "voucher_type",
                "from_date", "to_date", "created_at"]


def _not_counter(r):
    """A voucher record is kept unless type, date, number, party and GUID are all blank."""
    return ((R.first_nonblank(r["a_VCHTYPE"], r["f_VOUCHERTYPENAME"]) != "") | (R.text(r["f_DATE"]) != "")
            | (R.text(r["f_VOUCHERNUMBER"]) != "")
            | (R.first_nonblank(r["f_PARTYLEDGERNAME"], r["f_PARTYNAME"]) != "") | (R.text(r["f_GUID"]) != ""))


def _typed_voucher(r, pos):
    all_ledger = r["l_ALLLEDGERENTRIES_LIST"]
    ledger_src = F.when(F.size(all_ledger) > 0, all_ledger).otherwise(r["l_LEDGERENTRIES_LIST"])
    return F.struct(
        (pos + 1).cast("int").alias("voucher_pos"),
        R.text(r["f_GUID"]).alias("guid"),
        R.first_nonblank(r["a_VCHTYPE"], r["f_VOUCHERTYPENAME"]).alias("voucher_type_name"),
        R.voucher_date(r["f_DATE"]).alias("voucher_date"),
        R.text(r["f_DATE"]).alias("raw_date"),
        R.text(r["f_VOUCHERNUMBER"]).alias("voucher_number"),
        R.first_nonblank(r["f_PARTYLEDGERNAME"], r["f_PARTYNAME"]).alias("party_name"),
        R.text(r["f_NARRATION"]).alias("narration"),
        R.text(r["f_PARTYGSTIN"]).alias("party_gstin"),
        R.text(r["f_PLACEOFSUPPLY"]).alias("place_of_supply"),
        R.nonblank(r["a_REMOTEID"]).alias("remote_id"),
        F.coalesce(R.nonblank(r["a_VCHKEY"]), R.nonblank(r["f_VOUCHERKEY"])).alias("voucher_key"),
        R.nonblank(r["f_MASTERID"]).alias("master_id"),
        R.flag(r["f_ISCANCELLED"]).alias("is_cancelled"),
        R.flag(r["f_ISOPTIONAL"]).alias("is_optional"),
        _inventory_lines(r["l_ALLINVENTORYENTRIES_LIST"]).alias("inventory"),
        _ledger_lines(ledger_src).alias("ledger"),
        r["unknown"].alias("unknown"),
    )


def voucher_rows(shredded: DataFrame) -> DataFrame:
    """One row per voucher payload: verdict, typed records and date-window check.

    A payload's records stay in their payload's row, so the window check is
    an expression over that array: no shuffle and no join back to payloads.
    Records of a payload with neither window bound are not checked.
    """
    typed = F.transform(F.filter("records", _not_counter), _typed_voucher)
    rows = shredded.select(*PAYLOAD_KEYS, "line_error", "wellformed", "status", "usable",
                           F.when(f("usable"), typed).otherwise(F.array().cast(
                               T.ArrayType(_typed_schema(shredded)))).alias("recs"))
    has_bounds = f("from_date").isNotNull() | f("to_date").isNotNull()

    def out_of_range(x):
        d = x["voucher_date"]
        return d.isNotNull() & ((f("from_date").isNotNull() & (d < f("from_date")))
                                | (f("to_date").isNotNull() & (d > f("to_date"))))

    bad_all = F.array_sort(F.array_distinct(F.transform(F.filter("recs", out_of_range),
                                                        lambda x: F.date_format(x["voucher_date"], "yyyy-MM-dd"))))
    missing = F.size(F.filter("recs", lambda x: x["voucher_date"].isNull()))
    rows = (rows.withColumn("records", F.size("recs").cast("bigint"))
            .withColumn("missing", F.when(has_bounds, missing).otherwise(0).cast("bigint"))
            .withColumn("bad_all", F.when(has_bounds, bad_all).otherwise(F.array().cast("array<string>"))))
    bad = F.when(F.size("bad_all") > 5, F.concat(F.slice("bad_all", 1, 5), F.array(F.lit("...")))) \
        .otherwise(f("bad_all"))
    passed = (f("missing") == 0) & (F.size("bad_all") == 0)
    return (rows.withColumn("bad_dates", F.when(f("usable"), bad))
            .withColumn("passed", F.when(f("usable"), passed))
            .withColumn("accepted", f("usable") & F.coalesce(passed, F.lit(False)))
            .drop("bad_all"))


def _typed_schema(shredded: DataFrame):
    probe = shredded.select(F.transform(F.filter("records", _not_counter), _typed_voucher).alias("t"))
    return probe.schema["t"].dataType.elementType


def voucher_records(rows: DataFrame) -> DataFrame:
    """One typed row per kept voucher record of usable payloads.

    Carries the payload's keys, its acceptance, and the record's header plus
    its inventory lines, ledger lines (with bill and bank allocations) and
    unknown sections as nested arrays, so a voucher and its lines move
    together through merges.
    """
    return (rows.where("usable")
            .select(*PAYLOAD_KEYS, "accepted", F.explode("recs").alias("v"))
            .select(*PAYLOAD_KEYS, "accepted", "v.*"))


HEADER_COLUMNS = [
    "payload_id", "voucher_pos", "company_name", "guid", "voucher_type_name", "voucher_date",
    "voucher_number", "party_name", "narration", "party_gstin", "place_of_supply", "remote_id",
    "voucher_key", "master_id", "is_cancelled", "is_optional",
]
