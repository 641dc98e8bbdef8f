"""Load runs that write their results: archive, quarantine, tables, control tables.

Each run reads the raw tables of ``base_dir`` and writes under ``out_dir``:

* ``raw_payloads`` is appended to (the archive never loses or rewrites rows);
* ``quarantine`` is appended to with the reason of every rejected payload;
* vouchers with their three child tables, companies and masters are added to:
  a run appends its own records and everything stored before stays (see
  ``plans.stored``); results of one run, such as its windows, are written
  whole into ``<out_dir>/<table>/run=<run id>``; ``read_latest`` reads both;
* ``sync_runs`` and ``sync_checkpoints`` are the run log and checkpoints,
  folded from one start and one finish event per payload with the same
  merges the batch and streaming jobs use, so a marker never moves back and
  never passes a failed window.

Runs never write into ``base_dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.operators import merge as M
from ledgerlake.operators.extract import MASTER_PAYLOAD_TYPES
from ledgerlake.plans import extraction as E
from ledgerlake.plans import history as H
from ledgerlake.plans import loads as L
from ledgerlake.plans import reports as Rp
from ledgerlake.plans import stored as S
from ledgerlake.plans.stage import keep
from ledgerlake.plans.warehouse import EXTRACT, FULL_LOAD_TYPES, PROFILE_TYPE, REPLAYED_VOUCHERS, warehouse
from ledgerlake.sources.folders import exists, finished_runs
from ledgerlake.sources.payloads import archive_payloads

f = F.col


class Run:
    """One load run: the folder it writes to and the id that names its table versions."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.id = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _append(df: DataFrame, run: Run, name: str) -> None:
    df.write.mode("append").parquet(run.path(name))


def _append_new(df: DataFrame, run: Run, name: str, key: str = "id") -> None:
    """Append the rows whose key the table lacks, so that a repeated run adds nothing."""
    if exists(df.sparkSession, run.path(name)):
        held = df.sparkSession.read.parquet(run.path(name)).select(f(key).alias("_held"))
        df = df.join(held, f(key) == f("_held"), "left_anti")
    _append(df, run, name)


def _add_vouchers(wh, events: DataFrame, run: Run, old_table: bool = False) -> None:
    """Add voucher records, base types included, to the vouchers table and its child tables.

    The table begins with the old vouchers table of the first load's folder;
    ``old_table`` adds that of a later folder too.
    """
    if old_table or not finished_runs(wh.spark, run.path("vouchers")):
        columns = ["guid", *M.HEADER_FIELDS, *M.LINE_FIELDS, "request_type", "created_at", "payload_id", "voucher_pos"]
        events = events.select(*columns).unionByName(S.old_vouchers(wh.legacy_upgraded, events))
    S.add_vouchers(run.folder, run.id, events)


def _replace(df: DataFrame, run: Run, name: str) -> None:
    """Write a table version into a new run directory; earlier runs stay."""
    df.write.mode("errorifexists").parquet(f"{run.path(name)}/run={run.id}")


def read_latest(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table as the runs so far left it: merged from all of them, or written whole by the newest."""
    if name in S.MERGED_TABLES:
        return S.current(spark, out_dir, name)
    return spark.read.parquet(finished_runs(spark, f"{out_dir.rstrip('/')}/{name}")[-1])


def load_events_of(verdicts: DataFrame, load: str, sync_type, rows, marker, status=None) -> DataFrame:
    """A start and a finish event for every payload of a load.

    ``verdicts`` carries payload_id, run_id, company_name, from_date,
    to_date, created_at, accepted and reason; the other arguments are column
    expressions over it; ``status`` is 'success' or 'failed' unless given.  Event ids are hashed from ``load`` and payload
    ids: writing the same run twice yields the same events, and different
    loads never share one.
    """
    base = verdicts.select(
        "payload_id", "run_id", sync_type.alias("sync_type"), "company_name", "from_date", "to_date",
        "created_at", "accepted", "reason", rows.alias("rows"), marker.alias("m"),
        (F.when(f("accepted"), "success").otherwise("failed") if status is None else status).alias("status"))
    start = base.select(F.xxhash64(F.lit(load), "payload_id", F.lit("start")).alias("event_id"), "run_id", "sync_type", "company_name",
                        "from_date", "to_date", F.lit("running").alias("status"),
                        F.lit(None).cast("bigint").alias("row_count"), F.lit(None).cast("date").alias("marker"),
                        F.lit(None).cast("string").alias("error_message"), f("created_at").alias("ts"))
    finish = base.select(F.xxhash64(F.lit(load), "payload_id", F.lit("finish")).alias("event_id"), "run_id", "sync_type", "company_name",
                         "from_date", "to_date", f("status"),
                         F.when(f("status") == "failed", 0).otherwise(f("rows")).cast("bigint").alias("row_count"),
                         F.when(f("status") == "success", f("m")).alias("marker"),
                         F.when(~f("accepted"), f("reason")).alias("error_message"), f("created_at").alias("ts"))
    return start.unionByName(finish)


def _control_tables(events: DataFrame, run: Run) -> None:
    _append(events, run, "load_events")
    all_events = M.dedupe_events(events.sparkSession.read.parquet(run.path("load_events")))
    _replace(M.merge_run_log(all_events), run, "sync_runs")
    _replace(M.merge_checkpoints(all_events), run, "sync_checkpoints")


def run_voucher_load(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Full voucher load: archive first, quarantine, vouchers with child tables, control tables."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    loaded = wh.payloads.where(f("request_type").isin(FULL_LOAD_TYPES))
    _append_new(archive_payloads(loaded), run, "raw_payloads")
    verdict = (wh.payload_verdict.where(f("request_type").isin(FULL_LOAD_TYPES))
               .withColumn("reason", F.when(~f("usable"), f("status"))
                           .when(~f("accepted"), F.lit("date_window"))))
    _append(verdict.where(~f("accepted")).select("payload_id", "request_type", "company_name", "reason",
                                                 "line_error", "bad_dates", "created_at"), run, "quarantine")
    _add_vouchers(wh, wh.with_base_type(wh.accepted_records(FULL_LOAD_TYPES)), run)
    summary = Rp.summarize_load(spark, base_dir).select("payload_id", "saved", "latest_date")
    ev = load_events_of(
        verdict.join(summary, "payload_id", "left"), "vouchers",
        F.when(f("request_type") == "vouchers_daybook", F.lit("vouchers:daybook"))
        .otherwise(F.concat(F.lit("vouchers:"), F.coalesce("voucher_type", F.lit("")), F.lit(":range"))),
        F.coalesce("saved", F.lit(0)), f("latest_date"))
    _control_tables(ev, run)
    return {"vouchers": read_latest(spark, out_dir, "vouchers").count(), "quarantined": verdict.where(~f("accepted")).count()}


def run_header_load(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Header-only load: archive, quarantine, headers merged with lines kept, counts per type."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    _append_new(archive_payloads(wh.payloads.where(f("request_type") == PROFILE_TYPE)), run, "raw_payloads")
    verdict = (wh.payload_verdict.where(f("request_type") == PROFILE_TYPE)
               .withColumn("reason", F.when(~f("usable"), f("status")).when(~f("accepted"), F.lit("date_window"))))
    _append(verdict.where(~f("accepted")).select("payload_id", "request_type", "company_name", "reason",
                                                 "line_error", "bad_dates", "created_at"), run, "quarantine")
    _add_vouchers(wh, wh.with_base_type(wh.accepted_records([PROFILE_TYPE])), run, old_table=True)
    counts = Rp.count_headers_by_type(spark, base_dir)
    _replace(counts, run, "headers_by_type")
    saved = counts.groupBy("payload_id").agg(F.sum("headers").alias("saved"))
    ev = load_events_of(verdict.join(saved, "payload_id", "left"), "headers", F.lit("voucher_headers"),
                        F.coalesce("saved", F.lit(0)), F.lit(None).cast("date"))
    _control_tables(ev, run)
    return {"headers": counts.agg(F.sum("headers")).first()[0] or 0}


def _add_masters(wh, run: Run, rows_of) -> None:
    """Add the records of every master kind, as ``rows_of`` gives them, and the companies they belong to."""
    S.add_masters(run.folder, run.id, {
        "companies": wh.company_records, "company_loads": L.company_loads(wh),
        **{kind: rows_of(kind) for kind in EXTRACT}})


def run_master_load(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Companies, the seven master tables and voucher types, with their control tables."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    _append_new(archive_payloads(wh.payloads.where(f("request_type").isin(MASTER_PAYLOAD_TYPES))), run, "raw_payloads")
    _add_masters(wh, run, wh.loaded_master_rows)
    applying = wh.master_run_ok
    of_run = f("request_type").isin(R.MASTER_REQUEST_TYPES)
    named = F.size(F.filter("records", lambda r: R.first_nonblank(r["a_NAME"], r["f_NAME"]) != ""))
    # Balances repeat the stock items, so they add no masters. A masters run ends once per company, with all it brought.
    loads = (wh.master_shred.select(
        "payload_id", "run_id", "company_name", "created_at", "status",
        F.when(of_run, "masters").otherwise(f("request_type")).alias("sync_type"),
        F.when(f("request_type") == "stock_item_balances", 0).otherwise(named).alias("n"))
        .groupBy("run_id", "company_name", "sync_type", F.when(f("sync_type") != "masters", f("payload_id")).alias("single"))
        .agg(F.min("payload_id").alias("payload_id"), F.max("created_at").alias("created_at"), F.sum("n").alias("n"),
             F.min(F.when(f("status") != "ok", f("status"))).alias("fault")))
    masters = f("sync_type") == "masters"
    verdict = (loads.join(applying, "run_id", "left")
               .withColumn("accepted", F.when(masters, f("applies")).otherwise(f("fault").isNull()))
               .withColumn("reason", F.when(~f("accepted"), F.coalesce("fault", F.lit("rejected with its run"))))
               .withColumn("from_date", F.lit(None).cast("date")).withColumn("to_date", F.lit(None).cast("date")))
    _control_tables(load_events_of(verdict, "masters", f("sync_type"), f("n"), F.lit(None).cast("date")), run)
    return {"runs": applying.count()}


def run_detail_backfill(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Second phase of headers-first loading: fill lines from reconciled batches.

    Every detail payload is archived. Each run leaves one checkpoint per
    company with the number of vouchers it filled; a rejected batch makes it 'partial'.
    """
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    kinds = ["voucher_detail_batch_by_master_id", "voucher_detail_by_master_id"]
    _append_new(archive_payloads(wh.payloads.where(f("request_type").isin(kinds))), run, "raw_payloads")
    records = keep(L.backfill_records(wh, L.find_missing_detail(spark, base_dir)))
    _add_vouchers(wh, wh.with_base_type(records), run)
    filled = keep(L.backfill_details(spark, base_dir))
    batches = keep(L.reconcile(wh))
    _replace(filled, run, "backfilled_vouchers")
    _replace(batches, run, "detail_batch_reconciliation")
    _replace(L.backfill_run_status(spark, base_dir), run, "detail_runs")
    saved = records.groupBy("payload_id").agg(F.count_distinct("guid").alias("saved"))
    per_run = (batches.join(saved, "payload_id", "left").groupBy("run_id", "company_name")
               .agg(F.min("payload_id").alias("payload_id"), F.max("created_at").alias("created_at"),
                    F.sum(F.coalesce("saved", F.lit(0))).alias("saved"), F.count_if(~f("accepted")).alias("rejected"))
               .withColumn("accepted", f("rejected") == 0)
               .withColumn("reason", F.when(~f("accepted"), F.concat("rejected", F.lit(" detail batches rejected"))))
               .withColumn("from_date", F.lit(None).cast("date")).withColumn("to_date", F.lit(None).cast("date")))
    status = F.when(f("accepted"), "success").otherwise("partial")
    _control_tables(load_events_of(per_run, "details", F.lit("voucher_details_batched"), f("saved"),
                                   F.lit(None).cast("date"), status), run)
    return {"filled": filled.where("filled").count()}


def run_retention(spark: SparkSession, base_dir: str, out_dir: str, keep_latest: int = 100,
                  request_type: str | None = None, dry_run: bool = False) -> dict:
    """Rewrite the archive without removed payloads (nothing written on a dry run)."""
    run = Run(out_dir)
    decision = Rp.retain_latest_payloads(spark, base_dir, keep_latest, request_type)
    counts = Rp.retention_counts(decision).first()
    if not dry_run:
        arch = archive_payloads(warehouse(spark, base_dir).payloads)
        _replace(Rp.apply_retention(arch, decision), run, "raw_payloads_retained")
    return {"kept": counts["kept"], "removed": counts["removed"], "dry_run": dry_run}


def run_prune_unscoped(spark: SparkSession, base_dir: str, out_dir: str, dry_run: bool = False) -> dict:
    """Rewrite the eight master tables without rows in the global scope."""
    run = Run(out_dir)
    report = Rp.prune_unscoped_masters(spark, base_dir)
    if not dry_run:
        for table, rows in Rp.stored_masters(warehouse(spark, base_dir)).items():
            _replace(Rp.prune_master_table(rows), run, f"pruned_{table}")
    return {r["master_table"]: (r["removed"], r["kept"]) for r in report.collect()}


def run_audit_extract(spark: SparkSession, base_dir: str, out_dir: str, payload_limit: int = 5) -> int:
    """Write the support audit extract as JSON files."""
    run = Run(out_dir)
    extract = E.export_audit_extract(spark, base_dir, payload_limit)
    E.write_audit_extract(extract, f"{run.path('audit_extract')}/run={run.id}")
    return extract.count()


def run_single_fetches(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Single-voucher fetches by GUID and by master id: archive, merge accepted, log failures."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    kinds = ["voucher_detail_by_guid", "voucher_detail_by_master_id"]
    _append_new(archive_payloads(wh.payloads.where(f("request_type").isin(kinds))), run, "raw_payloads")
    by_guid = L.fetch_voucher_by_guid(spark, base_dir).select("payload_id", "status", "guid")
    by_id = L.fetch_voucher_by_master_id(spark, base_dir).select("payload_id", "status", "guid")
    results = by_guid.unionByName(by_id)
    ok = results.where(f("status") == "ok")
    _add_vouchers(wh, wh.with_base_type(wh.voucher_records.join(ok, ["payload_id", "guid"], "left_semi")), run)
    verdict = (wh.payload_verdict.where(f("request_type").isin(kinds)).drop("status", "accepted")
               .join(results, "payload_id")
               .withColumn("accepted", f("status") == "ok")
               .withColumn("reason", F.when(f("status") != "ok", f("status"))))
    ev = load_events_of(verdict, "single", f("request_type"), F.when(f("accepted"), F.lit(1)).otherwise(0),
                        F.lit(None).cast("date"))
    _control_tables(ev, run)
    return {r["status"]: r["count"] for r in results.groupBy("status").count().collect()}


def run_replays(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Replay requests: archive each file read, merge its masters and vouchers, log 'replay:<kind>' runs.

    Masters, voucher types among them, are merged before the vouchers that use them.
    """
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    files = L.replayed_payloads(spark, base_dir)
    _append_new(files.select(
        (F.lit(-1) * (f("request_id") * 100 + f("step"))).alias("id"), F.lit(None).cast("bigint").alias("sync_run_id"),
        "request_type", "company_name", "request_xml", "response_xml",
        F.sha2("response_xml", 256).alias("response_sha256"), "created_at"), run, "raw_payloads")
    _add_masters(wh, run, wh.stored_master_rows)
    _add_vouchers(wh, wh.replayed_vouchers, run)
    newest = (wh.replayed_vouchers.groupBy(f("payload_id").alias("request_id"))
              .agg(F.max("voucher_date").alias("latest_date")).withColumn("sync_type", F.lit(REPLAYED_VOUCHERS)))
    results = wh.replays.select(
        (f("request_id") * 100 + f("step")).alias("payload_id"), "request_id",
        F.concat(F.lit("replay:"), f("kind")).alias("sync_type"), "company_name", "created_at", "status", "rows")
    verdict = (results.join(newest, ["request_id", "sync_type"], "left")
               .withColumn("run_id", F.xxhash64(F.lit("replay"), "payload_id"))
               .withColumn("accepted", f("status") == "ok")
               .withColumn("reason", F.when(f("status") != "ok", f("status")))
               .withColumn("from_date", F.lit(None).cast("date")).withColumn("to_date", F.lit(None).cast("date")))
    _control_tables(load_events_of(verdict, "replay", f("sync_type"), f("rows"), f("latest_date")), run)
    return {r["status"]: r["count"] for r in results.groupBy("status").count().collect()}


def run_incremental(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Incremental loads: the vouchers of loaded windows merged, then the markers advanced.

    Markers written by earlier runs into ``out_dir`` count beside those of
    ``base_dir``, so the next run goes on where this one ended.
    """
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    events = wh.table("load_events")
    if exists(spark, run.path("load_events")):
        events = events.unionByName(spark.read.parquet(run.path("load_events")), allowMissingColumns=True)
    plan = keep(L.load_incremental(spark, base_dir, events=events))
    _replace(plan, run, "incremental_requests")
    req = (plan.where(f("status") == "loaded")
           .join(wh.table("load_requests").select(
               "request_id", F.coalesce("chunk_days", F.lit(L.DEFAULT_CHUNK_DAYS)).alias("chunk"), "newest_first"),
               "request_id")
           .select("request_id", "company_name", "voucher_type", "start_date", "end_date", "chunk", "newest_first"))
    return {"windows": _load_windows(wh, L.window_loads(wh, req), "incremental", run)}


def run_window_backfill(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Every load request loaded window by window: vouchers merged, then the markers advanced."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    return {"windows": _load_windows(wh, L.requested_windows(wh), "backfill", run)}


def run_profiled_load(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Each requested range profiled, then the windows of the families that occur merged and logged."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    return {"windows": _load_windows(wh, L.profiled_windows(wh, L.ranges_to_profile(wh)), "profiled", run)}


def run_company_families(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Every fiscal-year company of each selected family loaded over its own year and logged."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    years = L.member_years(L.family_members(wh))
    return {"windows": _load_windows(wh, L.profiled_windows(wh, years), "company_family", run)}


def run_standard_books(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Companies, masters and voucher types, then the vouchers; one result per company and standard family."""
    done = run_master_load(spark, base_dir, out_dir) | run_voucher_load(spark, base_dir, out_dir)
    _replace(L.load_standard_books(spark, base_dir), Run(out_dir), "standard_books")
    return done


def run_rebuild(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """The vouchers table and its child tables rebuilt from everything ever received; rejects quarantined."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    _add_vouchers(wh, L.received_vouchers(wh), run, old_table=True)
    rejected = wh.payload_verdict.where(~f("accepted"))
    batches = L.reconcile(wh).where(f("usable") & ~f("accepted"))
    _replace(rejected.select("payload_id", F.when(~f("usable"), f("status")).otherwise("date_window").alias("reason"))
             .unionByName(batches.join(rejected, "payload_id", "left_anti")
                          .select("payload_id", F.lit("detail_mismatch").alias("reason"))), run, "rebuild_quarantine")
    return {r["source"]: r["count"] for r in L.rebuilt_vouchers(wh).groupBy("source").count().collect()}


def run_master_history(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Every version of every master with all its columns, one history table per master table."""
    run = Run(out_dir)
    tables = H.master_versions(warehouse(spark, base_dir))
    for name, versions in tables.items():
        _replace(versions, run, f"{name}_history")
    return {"tables": len(tables)}


def run_latest_headers(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Headers of each company's newest header-only payload merged into vouchers, lines kept, and logged."""
    run = Run(out_dir)
    wh = warehouse(spark, base_dir)
    records = keep(L.latest_header_records(wh))
    _add_vouchers(wh, wh.with_base_type(records), run)
    saved = records.groupBy("payload_id").agg(F.count_distinct("guid").alias("saved"))
    events = load_events_of(wh.payload_verdict.join(saved, "payload_id").withColumn("accepted", F.lit(True))
                            .withColumn("reason", F.lit(None).cast("string")),
                            "latest headers", F.lit("voucher_headers"), f("saved"), F.lit(None).cast("date"))
    _control_tables(events, run)
    return {"payloads": saved.count()}


def _load_windows(wh, outcomes: DataFrame, load: str, run: Run) -> int:
    """Merge the vouchers of the successful windows, then log every window and advance the markers."""
    windows = keep(outcomes)
    _replace(windows, run, f"{load}_windows")
    days = L.window_days(windows.where(f("status") == "success")).select("company_name", "voucher_type", "voucher_date")
    _add_vouchers(wh, wh.with_base_type(wh.accepted_records(["vouchers_collection_range"])
                                        .join(days.distinct(), days.columns, "left_semi")), run)
    # One finish event per window: a failed window caps the marker at the day before it.
    ev_src = windows.where(f("window_no") > 0).select(
        F.xxhash64(F.lit(run.id), "request_id", "company_name", "voucher_type", "window_no").alias("payload_id"),
        F.xxhash64(F.lit(run.id), "request_id").alias("run_id"),
        "company_name", f("window_start").alias("from_date"), f("window_end").alias("to_date"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"), (f("status") == "success").alias("accepted"),
        "reason", "saved", "voucher_type", "window_end")
    ev = load_events_of(ev_src, load, F.concat(F.lit("vouchers:"), f("voucher_type"), F.lit(":range")), f("saved"),
                        f("window_end"))
    _control_tables(ev, run)
    return windows.count()
