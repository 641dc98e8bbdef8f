"""Stock accounts from the inventory lines of loaded vouchers: registers and closing values.

An item is a stock item of one company. Lines marked as received add to its
stock, all others take from it; the exported signs of quantity and amount say
nothing more. Orders, memoranda and stock counts move no goods, nor do
cancelled and optional vouchers. An item with a third of all lines is spread
over many tasks: running totals come from ``rank_within``, running costs from
blocks of lines that are folded on their own and then chained.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import rules as R
from ledgerlake.operators import extract as X
from ledgerlake.operators import merge as M
from ledgerlake.operators.ranking import rank_within
from ledgerlake.plans.stage import keep
from ledgerlake.plans.warehouse import latest, warehouse

f = F.col
ITEM = ["company_name", "item_name"]
# Base types of vouchers whose lines move no goods.
NO_MOVEMENT = ["Sales Order", "Purchase Order", "Memorandum", "Physical Stock"]
# Lines of one item that are folded in one piece.
BLOCK = 10_000


def same_item(a: str, b: str):
    """Whether two aliased tables mean the same item; vouchers without a company share one."""
    return f(f"{a}.company_name").eqNullSafe(f(f"{b}.company_name")) & (f(f"{a}.item_name") == f(f"{b}.item_name"))


def stock_lines(vouchers: DataFrame) -> DataFrame:
    """(guid, line_no, company_name, item_name, voucher_date, receives, quantity, amount) of every movement, both positive."""
    moving = (vouchers.where(~f("is_cancelled") & ~f("is_optional") & ~f("base_voucher_type").isin(NO_MOVEMENT))
              .select("guid", "company_name", "voucher_date", F.posexplode("inventory").alias("i", "l")))
    return moving.where(f("l.quantity") != 0).select(
        "guid", (f("i") + 1).cast("int").alias("line_no"), "company_name", f("l.item_name").alias("item_name"),
        "voucher_date", f("l.is_deemed_positive").alias("receives"), F.abs("l.quantity").alias("quantity"),
        F.abs("l.amount").alias("amount"))


def opening_stock(wh) -> DataFrame:
    """(company_name, item_name, quantity, rate) from each item's newest record; both texts may carry units."""
    applying = wh.master_shred.join(wh.master_run_ok.where("applies").select("run_id"), "run_id", "left_semi")
    records = X.master_records(applying, "stock_items").select(
        "company_name", f("name").alias("item_name"), "created_at", "payload_id",
        "record_pos", R.quantity("r.f_OPENINGQUANTITY")["value"].alias("quantity"), R.rate("r.f_OPENINGRATE")["value"].alias("rate"))
    return latest(records, ITEM, ["created_at", "payload_id", "record_pos"], ["quantity", "rate"])


# ---------------------------------------------------------------- first in, first out

def value_closing_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's closing stock valued first-in, first-out, beside the closing stock that the source exported."""
    wh = warehouse(spark, base_dir)
    items = M.merge_stock_balances(wh.master_rows("stock_items"), wh.master_rows("stock_balances")).select(
        F.nullif("company_name", F.lit("")).alias("company_name"), f("name").alias("item_name"), f("closing_quantity").alias("exported_quantity"),
        f("closing_value").alias("exported_value"))
    return closing_stock(stock_lines(wh.vouchers), opening_stock(wh), items)


def closing_stock(lines: DataFrame, opening: DataFrame, items: DataFrame) -> DataFrame:
    """``items``: company_name, item_name, exported_quantity, exported_value; every one of them gets a row.

    Issues use up the earliest receipts. So of the receipts in order, the units
    that lie beyond the total issued are left: each receipt is compared with
    that total by its running total, and no issue is matched to a receipt.
    """
    first = opening.where("quantity != 0").select(
        F.lit("").alias("guid"), F.lit(0).alias("line_no"), *ITEM, F.lit(None).cast("date").alias("voucher_date"),
        (f("quantity") > 0).alias("receives"), F.abs("quantity").alias("quantity"), (F.abs("quantity") * f("rate")).alias("amount"))
    moved = keep(first.unionByName(lines))
    totals = moved.groupBy(*ITEM).agg(
        F.sum(F.when(f("receives"), f("quantity")).otherwise(0.0)).alias("received"),
        F.sum(F.when(f("receives"), 0.0).otherwise(f("quantity"))).alias("issued"))
    # The opening stock has line number 0 and comes before all lines.
    order = [f("line_no") > 0, f("voucher_date").asc_nulls_first(), f("guid"), f("line_no")]
    receipts = rank_within(moved.where("receives"), ITEM, order, totals={"so_far": f("quantity")})
    left = F.least(f("quantity"), F.greatest(f("so_far") - f("issued"), F.lit(0.0)))
    value = (receipts.alias("r").join(totals.alias("t"), same_item("r", "t"))
             .select("r.*", "issued").groupBy(*ITEM).agg(F.sum(left * f("amount") / f("quantity")).alias("value")))
    parts = totals.unionByName(value, True).unionByName(items, True)
    columns = ["received", "issued", "value", "exported_quantity", "exported_value"]
    known = parts.groupBy(*ITEM).agg(*[F.max(c).alias(c) for c in columns]).fillna(0.0, columns[:3])
    closing = F.round(f("received") - f("issued"), 6)
    return known.select(*ITEM, F.round("received", 6).alias("received"), F.round("issued", 6).alias("issued"),
                        closing.alias("closing_quantity"), F.when(closing > 0, f("value")).otherwise(0.0).alias("closing_value"),
                        "exported_quantity", "exported_value")


# ---------------------------------------------------------------- moving average

@F.pandas_udf(T.ArrayType(T.DoubleType()))
def running_cost(steps: pd.Series, start: pd.Series) -> pd.Series:
    """The cost after each step, where a step keeps a share of the cost before it and adds to that."""
    def one(steps, cost):
        out = np.empty(len(steps))
        for i, step in enumerate(steps):
            cost = out[i] = step["share"] * cost + step["add"]
        return out
    return pd.Series([one(s, c) for s, c in zip(steps, start)], dtype=object)


def stock_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movement of each item with the running quantity, the moving average cost and the cost of issues."""
    wh = warehouse(spark, base_dir)
    return item_register(stock_lines(wh.vouchers), opening_stock(wh))


def item_register(lines: DataFrame, opening: DataFrame, block: int = BLOCK) -> DataFrame:
    """A receipt changes the average cost to a share of the old one plus a fixed part; an issue leaves it.

    Such steps can be joined: a block of lines is one step as well. So blocks
    are folded side by side, the few steps of an item's blocks are chained, and
    each block then runs from the cost that the one before it left.
    """
    signed = F.when(f("receives"), f("quantity")).otherwise(-f("quantity"))
    ranked = rank_within(lines, ITEM, [f("voucher_date").asc_nulls_first(), f("guid"), f("line_no")], "movement_no",
                         totals={"moved": signed})
    held = (ranked.alias("r").join(opening.alias("o"), same_item("r", "o"), "left")
            .select("r.*", F.coalesce("o.quantity", F.lit(0.0)).alias("opened"), F.coalesce("o.rate", F.lit(0.0)).alias("opening_rate")))
    before = f("opened") + f("moved") - f("quantity")
    receipt = F.when(before > 0, F.struct((before / (before + f("quantity"))).alias("share"),
                                          (f("amount") / (before + f("quantity"))).alias("add"))) \
        .otherwise(F.struct(F.lit(0.0).alias("share"), (f("amount") / f("quantity")).alias("add")))
    step = F.when(f("receives"), receipt).otherwise(F.struct(F.lit(1.0).alias("share"), F.lit(0.0).alias("add")))
    line = F.struct("movement_no", "guid", "line_no", "voucher_date", signed.alias("quantity"),
                    F.round(f("opened") + f("moved"), 6).alias("balance"), step.alias("step"))
    blocks = keep(held.groupBy(*ITEM, "opening_rate", F.floor((f("movement_no") - 1) / block).alias("block"))
                  .agg(F.array_sort(F.collect_list(line)).alias("lines")))
    # One step for each block: what it makes of a cost of 0, and the share of that cost it keeps.
    whole = F.struct(F.aggregate("lines", F.lit(1.0), lambda m, x: m * x["step"]["share"]).alias("share"),
                     F.element_at(running_cost(f("lines.step"), F.lit(0.0)), -1).alias("add"))
    chained = (blocks.select(*ITEM, "opening_rate", "block", whole.alias("step"))
               .groupBy(*ITEM, "opening_rate").agg(F.array_sort(F.collect_list(F.struct("block", "step"))).alias("all"))
               .select(*ITEM, F.posexplode(F.concat(F.array("opening_rate"), running_cost(f("all.step"), "opening_rate")))
                       .alias("block", "start")))
    costed = (blocks.alias("b").join(chained.alias("c"), same_item("b", "c") & (f("b.block") == f("c.block")))
              .select("b.*", running_cost(f("lines.step"), "start").alias("cost"))
              .select(*ITEM, F.explode(F.arrays_zip("lines", "cost")).alias("z")).select(*ITEM, "z.lines.*", "z.cost"))
    return costed.select("guid", "line_no", *ITEM, "movement_no", "voucher_date", "quantity", "balance",
                         f("cost").alias("average_cost"),
                         F.when(f("quantity") < 0, -f("quantity") * f("cost")).otherwise(0.0).alias("issue_cost"))
