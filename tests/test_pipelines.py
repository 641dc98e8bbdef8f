"""Load runs write archive, quarantine, tables and control tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlake.plans import loads as L
from ledgerlake.plans import pipelines as PL
from ledgerlake.plans import publish as P


def old_guids(spark, folder):
    return spark.read.parquet(os.path.join(folder, "legacy_vouchers.parquet")).select("guid").where("guid != ''")


def test_voucher_run_writes_everything(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    res = PL.run_voucher_load(spark, small_dir, out)
    for name in ("raw_payloads", "quarantine", "vouchers", "voucher_inventory_entries", "voucher_ledger_entries",
                 "voucher_unknown_sections", "sync_runs", "sync_checkpoints"):
        assert os.path.isdir(os.path.join(out, name)), name
    v = PL.read_latest(spark, out, "vouchers")
    assert v.count() == res["vouchers"] == \
        L.load_vouchers(spark, small_dir).select("guid").union(old_guids(spark, small_dir)).distinct().count()
    inv = PL.read_latest(spark, out, "voucher_inventory_entries").count()
    assert inv == L.load_vouchers(spark, small_dir).agg({"n_inventory": "sum"}).first()[0]
    cps = PL.read_latest(spark, out, "sync_checkpoints")
    assert cps.count() > 0
    # A repeated run archives no payload again.
    PL.run_voucher_load(spark, small_dir, out)
    arch = spark.read.parquet(os.path.join(out, "raw_payloads")).count()
    assert arch == spark.read.parquet(os.path.join(small_dir, "payloads.parquet")) \
        .where("request_type in ('vouchers_collection_range', 'vouchers_daybook')").count()


def test_master_run_and_retention(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_master_load(spark, small_dir, out)
    for name in ("companies", "groups", "ledgers", "stock_items", "voucher_types", "sync_checkpoints"):
        assert os.path.isdir(os.path.join(out, name)), name
    res = PL.run_retention(spark, small_dir, out, keep_latest=10)
    assert res["kept"] == 10
    assert PL.read_latest(spark, out, "raw_payloads_retained").count() == 10
    dry = PL.run_retention(spark, small_dir, tempfile.mkdtemp(prefix="ledgerlake-run-"), keep_latest=10, dry_run=True)
    assert dry["kept"] == 10
    assert PL.run_audit_extract(spark, small_dir, out) == 5
    # A second run writes new table versions next to the first ones.
    PL.run_master_load(spark, small_dir, out)
    assert len([n for n in os.listdir(os.path.join(out, "groups")) if n.startswith("run=")]) == 2


def test_fetch_replay_and_incremental_runs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    fetched = PL.run_single_fetches(spark, small_dir, out)
    assert sum(fetched.values()) == spark.read.parquet(os.path.join(small_dir, "payloads.parquet")).where(
        "request_type in ('voucher_detail_by_guid', 'voucher_detail_by_master_id')").count()
    replays = PL.run_replays(spark, small_dir, out)
    assert sum(replays.values()) == L.replay_export_file(spark, small_dir).count() + \
        L.load_export_bundle(spark, small_dir).count()
    PL.run_incremental(spark, small_dir, out)
    for name in ("vouchers", "incremental_windows", "sync_runs", "sync_checkpoints"):
        assert os.path.isdir(os.path.join(out, name)), name


def test_loads_share_one_complete_vouchers_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_voucher_load(spark, small_dir, out)
    before = PL.read_latest(spark, out, "vouchers")
    lines = PL.read_latest(spark, out, "voucher_ledger_entries").count()
    PL.run_header_load(spark, small_dir, out)
    after = PL.read_latest(spark, out, "vouchers")
    assert after.columns == before.columns and "narration" in after.columns
    assert before.join(after, "guid", "left_anti").count() == 0
    assert PL.read_latest(spark, out, "voucher_ledger_entries").count() == lines
    events = spark.read.parquet(os.path.join(out, "load_events"))
    assert events.count() == events.select("event_id").distinct().count()


def test_incremental_runs_merge_and_resume(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_incremental(spark, small_dir, out)
    saved = PL.read_latest(spark, out, "incremental_windows").agg({"saved": "max"}).first()[0]
    assert PL.read_latest(spark, out, "vouchers").count() >= saved
    first = {r["request_id"]: r for r in PL.read_latest(spark, out, "incremental_requests").collect()}
    PL.run_incremental(spark, small_dir, out)
    for r in PL.read_latest(spark, out, "incremental_requests").collect():
        if r["start_source"] == "marker" and first[r["request_id"]]["start_source"] == "marker":
            assert r["start_date"] >= first[r["request_id"]]["start_date"]


def test_written_masters_keep_their_columns(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_master_load(spark, small_dir, out)
    assert {"email", "phone", "pincode", "country", "income_tax_number"} <= set(PL.read_latest(spark, out, "companies").columns)
    assert {"address", "gstin", "opening_balance", "created_by"} <= set(PL.read_latest(spark, out, "ledgers").columns)
    report = PL.run_prune_unscoped(spark, small_dir, out)
    for table, (_, kept) in report.items():
        pruned = PL.read_latest(spark, out, f"pruned_{table}")
        assert pruned.count() == kept and pruned.where("company_name = ''").count() == 0
        assert set(PL.read_latest(spark, out, table).columns) <= set(pruned.columns)


def test_backfills_store_what_they_load(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_latest_headers(spark, small_dir, out)
    headers = PL.read_latest(spark, out, "vouchers")
    received = L.headers_from_latest_payload(spark, small_dir).select("guid")
    assert headers.count() == received.union(old_guids(spark, small_dir)).distinct().count()
    PL.run_detail_backfill(spark, small_dir, out)
    vouchers = PL.read_latest(spark, out, "vouchers")
    filled = L.backfill_details(spark, small_dir).where("filled").select("guid")
    assert filled.join(vouchers.where("n_ledger + n_inventory + n_unknown > 0"), "guid", "left_anti").count() == 0
    PL.run_window_backfill(spark, small_dir, out)
    assert headers.join(PL.read_latest(spark, out, "vouchers"), "guid", "left_anti").count() == 0
    assert PL.read_latest(spark, out, "backfill_windows").count() == L.backfill_by_window(spark, small_dir).count()


def test_replayed_vouchers_reach_the_vouchers_table(spark, small_dir):
    wanted = {r["guid"]: r for r in L.replay_day_book_vouchers(spark, small_dir).where("request_id is not null").collect()}
    assert wanted
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_replays(spark, small_dir, out)
    stored = {r["guid"]: r for r in PL.read_latest(spark, out, "vouchers").collect()}
    assert stored.keys() == wanted.keys() | {r["guid"] for r in old_guids(spark, small_dir).collect()}
    assert all(stored[g][c] == r[c] for g, r in wanted.items() for c in ("company_name", "base_voucher_type", "n_ledger"))
    assert {"address", "gstin"} <= set(PL.read_latest(spark, out, "ledgers").columns)


def test_rebuilt_vouchers_and_published_counts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    sources = PL.run_rebuild(spark, small_dir, out)
    rebuilt = L.rebuild_vouchers(spark, small_dir)
    assert sum(sources.values()) == rebuilt.count() == rebuilt.select("guid").distinct().count()
    lines = PL.read_latest(spark, out, "voucher_ledger_entries").count()
    assert lines == rebuilt.agg({"n_ledger": "sum"}).first()[0]
    counts = P.published_table_counts(spark, small_dir).collect()
    assert len(counts) == 16 and [r["table_name"] for r in counts if r["matches"] is not True] == ["sync_checkpoints"]


def test_company_families_and_master_histories_are_stored(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_company_families(spark, small_dir, out)
    saved = PL.read_latest(spark, out, "company_family_windows").agg({"saved": "max"}).first()[0]
    assert PL.read_latest(spark, out, "vouchers").count() >= saved
    PL.run_master_history(spark, small_dir, out)
    assert {"gstin", "valid_to", "changed"} <= set(PL.read_latest(spark, out, "ledgers_history").columns)


def halves(spark, folder):
    """Two folders with all tables, each with every second masters run and voucher payload."""
    out = []
    for half in (0, 1):
        to = tempfile.mkdtemp(prefix="ledgerlake-half-")
        for name in os.listdir(folder):
            if name != "payloads.parquet":
                os.symlink(os.path.join(folder, name), os.path.join(to, name))
        spark.read.parquet(os.path.join(folder, "payloads.parquet")).where(f"pmod(run_id, 2) = {half}") \
            .coalesce(1).write.parquet(os.path.join(to, "payloads.parquet"))
        out.append(to)
    return out


def test_masters_and_backfills_leave_one_checkpoint_per_company(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledgerlake-run-")
    PL.run_master_load(spark, small_dir, out)
    PL.run_detail_backfill(spark, small_dir, out)
    events = spark.read.parquet(os.path.join(out, "load_events"))
    ended = events.where("sync_type = 'masters' and status != 'running'")
    assert ended.count() == ended.select("run_id", "company_name").distinct().count()
    masters = {r["company_name"]: r["n"] for r in L.load_masters(spark, small_dir).groupBy("company_name")
               .agg(F.count("*").alias("n")).collect()}
    counted = {r["company_name"]: r["last_row_count"] for r in PL.read_latest(spark, out, "sync_checkpoints")
               .where("entity_type = 'masters' and last_sync_status = 'success'").collect()}
    assert counted and all(0 < n <= masters[c] * 2 for c, n in counted.items()) and max(counted.values()) > 20
    details = PL.read_latest(spark, out, "sync_checkpoints").where("entity_type = 'voucher_details_batched'").collect()
    companies = L.reconcile_detail_batches(spark, small_dir).select("company_name").distinct().count()
    assert len(details) == companies and {r["last_sync_status"] for r in details} <= {"success", "partial"}
