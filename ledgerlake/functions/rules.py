"""Value rules as native Spark column expressions.

All of these stay inside whole-stage codegen: no Python runs per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the text rule trims: spaces, tabs and line breaks.
_EDGE_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"
# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The eighteen base voucher types, in the source application's own order.
BASE_TYPES = [
    "Sales", "Purchase", "Receipt", "Payment", "Journal", "Contra", "Credit Note", "Debit Note",
    "Sales Order", "Purchase Order", "Delivery Note", "Receipt Note", "Stock Journal",
    "Physical Stock", "Memorandum", "Rejections In", "Rejections Out", "Payroll",
]
# The eight standard voucher families: the first eight base types.
STANDARD_FAMILIES = BASE_TYPES[:8]

# Request types whose responses carry voucher records.
VOUCHER_REQUEST_TYPES = [
    "vouchers_collection_range", "voucher_profile_collection_range", "vouchers_daybook",
    "voucher_detail_batch_by_master_id", "voucher_detail_by_master_id", "voucher_detail_by_guid",
]
# Request types of a masters load run, in load order (balances last).
MASTER_REQUEST_TYPES = [
    "groups", "ledgers", "stock_groups", "stock_items", "units", "godowns", "cost_centres",
    "stock_item_balances",
]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at(arr, i: int) -> Column:
    """Element ``i`` (1-based, negative from the end) or null when out of range."""
    return F.try_element_at(col(arr), F.lit(i))


def trim_ws(c) -> Column:
    """Trim spaces, tabs and line breaks at both ends (null stays null)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def text(c, default: str = "") -> Column:
    """Text rule: trimmed; absent or blank gives the default."""
    t = trim_ws(c)
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)


def nonblank(c) -> Column:
    """Trimmed text, or null when absent or blank."""
    t = trim_ws(c)
    return F.when(t != "", t)


def first_nonblank(*cs, default: str = "") -> Column:
    """``a ?? b ?? ...``: the first value that is not blank, trimmed."""
    return F.coalesce(*[nonblank(c) for c in cs], F.lit(default))


def is_number(c) -> Column:
    return F.coalesce(trim_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def number(c, default: float = 0.0) -> Column:
    """Number rule: a plain decimal, else the default."""
    t = trim_ws(c)
    return F.when(is_number(t), t.try_cast("double")).otherwise(F.lit(default))


def flag(c) -> Column:
    """Boolean rule: true exactly for yes / true / 1 in any case."""
    return F.coalesce(F.lower(trim_ws(c)).isin("yes", "true", "1"), F.lit(False))


def quantity(c) -> Column:
    """Quantity rule: struct(value, unit) from '<number> <unit words>'."""
    t = text(c)
    tokens = F.split(t, r"[ \t\n\r]+")
    head = at(tokens, 1)
    rest = F.array_join(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), " ")
    ok = is_number(head) & (t != "")
    return F.struct(
        F.when(ok, head.try_cast("double")).otherwise(F.lit(0.0)).alias("value"),
        F.when(ok, rest).otherwise(t).alias("unit"),
    )


def rate(c) -> Column:
    """Rate rule: struct(value, unit) split at the first '/'."""
    t = text(c)
    before = F.substring_index(t, "/", 1)
    has_slash = F.instr(t, "/") > 0
    ok = is_number(before)
    rest =F.when(has_slash, trim_ws(F.regexp_extract(t, r"^[^/]*/(.*)$", 1))).otherwise(F.lit(""))
    return F.struct(
        F.when(ok, trim_ws(before).try_cast("double")).otherwise(F.lit(0.0)).alias("value"),
        F.when(ok, rest).otherwise(F.lit("")).alias("unit"),
    )


def voucher_date(c) -> Column:
    """Voucher rule: exactly eight digits forming a real yyyymmdd date, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def general_date(c) -> Column:
    """General rule: yyyy-mm-dd, yyyymmdd, d-Mon-yyyy, d-Month-yyyy, first that parses."""
    t = trim_ws(c)
    month_name = F.initcap(F.lower(t))
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd")),
        F.when(t.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"), F.try_to_date(month_name, "d-MMM-yyyy")),
        F.when(t.rlike(r"^[0-9]{1,2}-[A-Za-z]+-[0-9]{4}$"), F.try_to_date(month_name, "d-MMMM-yyyy")),
    )


def iso_date(c) -> Column:
    """ISO 'yyyy-mm-dd' text to a date; '' or an impossible date gives null."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


# Full case folds that a per-character lower/upper does not perform:
# sharp s to 'ss' and final sigma to sigma.
_FOLDS = [("\u00df", "ss"), ("\u03c2", "\u03c3")]


def casefold(c) -> Column:
    """Unicode case folding close to Python's casefold (sharp s folds to 'ss')."""
    out = F.lower(F.upper(col(c)))
    for src, dst in _FOLDS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def collapse_ws(c) -> Column:
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def seq(*cols) -> Column:
    """Ordering key for 'latest wins' merges."""
    return F.struct(*[col(c) for c in cols])
