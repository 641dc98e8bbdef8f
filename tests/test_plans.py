"""Physical-plan checks: pushdown and pruning reach the scan; no global windows over records."""

from __future__ import annotations

from ledgerlake.operators import extract as X
from ledgerlake.plans.loads import each_day
from ledgerlake.sources.exports import scan_xml_exports
from ledgerlake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_voucher_parse_reads_only_what_it_needs(spark, small_dir):
    p = read_table(spark, small_dir, "payloads")
    plan = plan_of(X.voucher_rows(X.voucher_payloads(p)))
    assert "PushedFilters: [In(request_type" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "request_xml" not in scan
    assert "MapInArrow" in plan
    # Records are numbered and checked inside each payload row: no shuffle after parsing.
    after_parse = plan.split("MapInArrow")[0]
    assert "Exchange hashpartitioning" not in after_parse
    assert "Window" not in plan


def test_master_parse_is_pruned(spark, small_dir):
    p = read_table(spark, small_dir, "payloads")
    plan = plan_of(X.extract_ledgers(X.shred_masters(p)))
    assert "PushedFilters: [In(request_type" in plan
    assert "Window" not in plan


def test_contents_of_export_files_are_not_shuffled(spark, small_dir):
    found, _ = scan_xml_exports(read_table(spark, small_dir, "replay_requests"), read_table(spark, small_dir, "export_files"))
    plan = plan_of(found)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_days_of_ranges_are_not_broadcast(spark):
    ranges = spark.range(3).selectExpr("cast(id as string) company", "date'1900-01-01' first", "date'2026-01-01' last")
    dated = spark.range(3).selectExpr("cast(id as string) company", "date_add(date'2025-01-01', cast(id as int)) voucher_date")
    joined = each_day(ranges, "first", "last").join(dated, ["company", "voucher_date"])
    assert "Broadcast" not in plan_of(joined) and joined.count() == 3
    unhinted = ranges.selectExpr("company", "explode(sequence(first, last)) voucher_date").join(dated, ["company", "voucher_date"])
    assert "Broadcast" in plan_of(unhinted)
