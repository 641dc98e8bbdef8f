"""Voucher-type hierarchy: scoping and base-type resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import BASE_TYPES
from ledgerlake.plans.stage import keep

# Companies meet the global types in this many blocks, so that no task holds all of them.
SCOPE_BLOCKS = 64


def scope_voucher_types(types: DataFrame, companies: DataFrame) -> DataFrame:
    """Each company's own types plus the global ('' company) ones it lacks.

    ``types``: company_name, name, parent, numbering_method (one row per key).
    ``companies``: one column company_name.  Each company's own types win on
    the same name.  The companies are divided into blocks, and every block gets
    the global types, a small dimension (types replayed without a company).
    """
    own = types.where(F.col("company_name") != "").withColumn("source", F.lit("own"))
    glob = types.where(F.col("company_name") == "").drop("company_name")
    names = (companies.select("company_name")
             .union(own.select("company_name"))
             .where(F.col("company_name").isNotNull() & (F.col("company_name") != ""))
             .distinct()
             .withColumn("block", F.pmod(F.hash("company_name"), F.lit(SCOPE_BLOCKS))))
    glob = glob.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(SCOPE_BLOCKS - 1))))
    inherited = (names.join(glob, "block").join(own.select("company_name", "name"), ["company_name", "name"], "left_anti")
                 .withColumn("source", F.lit("global")))
    cols = ["company_name", "name", "parent", "numbering_method", "source"]
    return own.select(*cols).unionByName(inherited.select(*cols))


def _lines(types: DataFrame) -> DataFrame:
    """(company_name, name, line): each type followed by its parent, the parent's parent and so on.

    A line ends at a blank parent, at a name that no row of the company
    defines, or before a name it already holds.  Each round extends every line
    by the line of its last name, so lengths double and a hierarchy of depth d
    takes about log2(d) joins of the type table with itself.
    """
    parent = F.when(F.col("company_name").isNotNull() & (F.col("parent") != ""), F.col("parent"))
    lines = types.select("company_name", "name", F.array_distinct(F.array_compact(F.array("name", parent))).alias("line"))
    before = None
    while True:
        lines = keep(lines)
        names = lines.agg(F.sum(F.size("line"))).first()[0]
        if names == before:
            return lines
        before = names
        more = lines.select("company_name", F.col("name").alias("last"), F.col("line").alias("more"))
        lines = (lines.withColumn("last", F.try_element_at("line", F.lit(-1))).join(more, ["company_name", "last"], "left")
                 .select("company_name", "name",
                         F.array_distinct(F.concat("line", F.coalesce("more", F.array().cast("array<string>")))).alias("line")))


def _fallback(name_col):
    """Longest base type contained in the name ignoring case, ties alphabetical."""
    bases = F.array(*[F.lit(b) for b in BASE_TYPES])
    hits = F.filter(bases, lambda b: F.instr(F.lower(name_col), F.lower(b)) > 0)
    ranked = F.sort_array(F.transform(hits, lambda b: F.struct((-F.length(b)).alias("k"), b.alias("b"))))
    return F.try_element_at(ranked, F.lit(1))["b"]


def resolve_base_type(starts: DataFrame, scoped: DataFrame) -> DataFrame:
    """Base type of each (company_name, voucher_type_name): the first one on its line of parents.

    Names that lead to no base type take the longest base type they contain,
    else stay as they are.  Vouchers join the result on (company_name,
    voucher_type_name) afterwards.
    """
    lines = _lines(scoped).withColumnRenamed("name", "voucher_type_name")
    line = F.coalesce("line", F.array("voucher_type_name"))
    walked = F.get(F.filter(line, lambda name: name.isin(*BASE_TYPES)), 0)
    found = (starts.select("company_name", "voucher_type_name").distinct()
             .join(lines, ["company_name", "voucher_type_name"], "left").withColumn("walked", walked))
    fb = _fallback(F.col("voucher_type_name"))
    return found.select(
        "company_name", "voucher_type_name",
        F.coalesce("walked", fb, "voucher_type_name").alias("base_voucher_type"),
        F.when(F.col("walked").isNotNull(), "walk").when(fb.isNotNull(), "substring")
        .otherwise("name").alias("method"),
    )


def ancestors(scoped: DataFrame) -> DataFrame:
    """Every (company_name, voucher_type_name, ancestor, step) through parent links, numbered from 1.

    A type is its own first ancestor; the walk stops at a blank parent or a name
    already on the path.
    """
    return (_lines(scoped).select("company_name", F.col("name").alias("voucher_type_name"),
                                  F.posexplode("line").alias("step", "ancestor"))
            .select("company_name", "voucher_type_name", "ancestor", (F.col("step") + 1).alias("step")))


def attach_base_type(df: DataFrame, resolved: DataFrame, type_col: str = "voucher_type_name") -> DataFrame:
    """Add base_voucher_type to rows keyed by (company_name, ``type_col``).

    Companies compare null-safely; a pair missing from ``resolved`` (a name
    no type table knows) takes the substring fallback, else the name itself.
    """
    bt = resolved.select(F.col("company_name").alias("_bt_company"), F.col("voucher_type_name").alias("_bt_type"),
                         F.col("base_voucher_type").alias("_bt_base"))
    cond = df["company_name"].eqNullSafe(bt["_bt_company"]) & (df[type_col] == bt["_bt_type"])
    out = df.join(bt, cond, "left")
    base = F.coalesce(F.col("_bt_base"), _fallback(F.col(type_col)), F.col(type_col))
    return out.withColumn("base_voucher_type", base).drop("_bt_company", "_bt_type", "_bt_base")
