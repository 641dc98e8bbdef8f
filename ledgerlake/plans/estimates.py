"""Answers for any date range from small daily summaries that add up, instead of from the vouchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.plans import loads as L
from ledgerlake.plans.stage import new_state_dir
from ledgerlake.plans.warehouse import warehouse

f = F.col
# Sketch sizes: 1.6% standard error for distinct parties, under 1% rank error for quantiles.
PARTY_BITS, AMOUNT_K = 12, 400


def daily_summaries(vouchers: DataFrame) -> DataFrame:
    """Per company, base type and day: number of vouchers, a sketch of their parties and one of their amounts."""
    party_lines = F.filter("ledger", lambda l: l["is_party_ledger"])
    amount = F.round(F.abs(F.aggregate(party_lines, F.lit(0.0), lambda total, l: total + l["amount"])), 2)
    return vouchers.groupBy("company_name", "base_voucher_type", "voucher_date").agg(
        F.count(F.lit(1)).alias("vouchers"), F.hll_sketch_agg(R.nonblank("party_name"), PARTY_BITS).alias("parties"),
        F.kll_sketch_agg_double(amount, AMOUNT_K).alias("amounts"))


def range_statistics(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests``: request_id, company_name, voucher_type (null: all), first and last day."""
    days = L.each_day(requests, "first", "last").join(summaries.withColumnRenamed("vouchers", "n"), ["company_name", "voucher_date"])
    met = days.where(f("voucher_type").isNull() | (f("voucher_type") == f("base_voucher_type")))
    merged = met.groupBy("request_id").agg(
        F.sum("n").alias("vouchers"), F.hll_sketch_estimate(F.hll_union_agg("parties")).alias("parties"),
        F.kll_merge_agg_double("amounts").alias("amounts"))
    quantile = [F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))]
    return requests.select("request_id").join(merged, "request_id", "left").select(
        "request_id", F.coalesce("vouchers", F.lit(0)).alias("vouchers"), F.coalesce("parties", F.lit(0)).alias("parties"), *quantile)


def estimate_range_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voucher count, distinct parties and typical amounts of each requested company range, from stored summaries."""
    wh = warehouse(spark, base_dir)
    folder = new_state_dir(spark, "daily-summaries")
    daily_summaries(wh.vouchers).write.parquet(f"{folder}/summaries")
    summaries = spark.read.parquet(f"{folder}/summaries")
    requests = wh.table("load_requests").where("from_date is not null or to_date is not null").select(
        "request_id", R.trim_ws("selector").alias("company_name"), "voucher_type",
        F.coalesce("from_date", "to_date").alias("first"), F.coalesce("to_date", "from_date").alias("last"))
    return range_statistics(summaries, requests.join(summaries.select("company_name"), "company_name", "left_semi"))
