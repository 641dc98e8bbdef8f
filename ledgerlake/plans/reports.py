"""Reports over the loaded tables, the archive and the control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.operators import merge as M
from ledgerlake.operators.asof import as_of_join
from ledgerlake.operators.families import date_windows, select_company_family
from ledgerlake.operators.hierarchy import ancestors
from ledgerlake.operators.ranking import rank_within
from ledgerlake.plans import loads as L
from ledgerlake.plans.stage import keep
from ledgerlake.plans.warehouse import MASTER_TABLES, PROFILE_TYPE, FULL_LOAD_TYPES, latest, warehouse
from ledgerlake.sources.payloads import archive_payloads

f = F.col
AS_OF = L.AS_OF


def _wh(spark, base_dir):
    return warehouse(spark, base_dir)


# ---------------------------------------------------------------- masters and census

def all_masters(wh) -> DataFrame:
    """The eight master tables as (master_table, company_name, name), one row per key.

    Built from load_masters, load_voucher_types and replayed files; a file
    replayed without a company lands in the global scope ''.
    """
    loaded = L.load_masters(wh.spark, wh.base_dir).select("master_table", "company_name", "name")
    types = wh.voucher_types_loaded.select(F.lit("voucher_types").alias("master_table"), "company_name", "name")
    replayed = wh.replayed_masters.select("master_table", "company_name", "name")
    return loaded.unionByName(types).unionByName(replayed).distinct()


def stored_masters(wh) -> dict[str, DataFrame]:
    """The eight master tables with all their columns, records of replayed files merged in by time."""
    types = M.merge_masters(wh.stored_master_rows("voucher_types"), ["parent", "numbering_method"])
    return L.merged_masters(wh, wh.stored_master_rows) | {"voucher_types": types}


def prune_unscoped_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each master table would lose (company '') and keep; nothing is written here."""
    wh = _wh(spark, base_dir)
    counts = all_masters(wh).groupBy("master_table").agg(
        F.count_if(f("company_name") == "").alias("removed"), F.count_if(f("company_name") != "").alias("kept"))
    names = spark.createDataFrame([(t,) for t in MASTER_TABLES], "master_table string")
    return names.join(counts, "master_table", "left").select(
        "master_table", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))


def prune_master_table(table: DataFrame, dry_run: bool = False) -> DataFrame:
    """A master table without its unscoped rows (unchanged on a dry run)."""
    return table if dry_run else table.where(f("company_name") != "")


def table_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the stored tables, unscoped master rows, payload span and running loads."""
    wh = _wh(spark, base_dir)
    masters = all_masters(wh).groupBy("master_table").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(f("company_name") == "").alias("unscoped"))
    names = spark.createDataFrame([(t,) for t in MASTER_TABLES], "table_name string")
    master_rows = names.join(masters.withColumnRenamed("master_table", "table_name"), "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("unscoped", F.lit(0)).alias("unscoped"))
    empty_ts = F.lit(None).cast("timestamp_ntz")

    def row(name, df, extra=None):
        cols = [F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                F.lit(None).cast("bigint").alias("unscoped")]
        return df.agg(*cols, *(extra or [empty_ts.alias("oldest_at"), empty_ts.alias("newest_at"),
                                          F.lit(None).cast("bigint").alias("running")]))

    store = wh.voucher_store
    runs = M.merge_run_log(wh.table("load_events"))
    parts = [
        row("companies", wh.companies),
        row("vouchers", store),
        store.agg(F.lit("voucher_inventory_entries").alias("table_name"),
                  F.coalesce(F.sum("n_inventory"), F.lit(0)).alias("rows")),
        store.agg(F.lit("voucher_ledger_entries").alias("table_name"),
                  F.coalesce(F.sum("n_ledger"), F.lit(0)).alias("rows")),
        store.agg(F.lit("voucher_unknown_sections").alias("table_name"),
                  F.coalesce(F.sum("n_unknown"), F.lit(0)).alias("rows")),
        wh.payloads.agg(F.lit("raw_payloads").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                        F.min("created_at").cast("timestamp_ntz").alias("oldest_at"),
                        F.max("created_at").cast("timestamp_ntz").alias("newest_at")),
        runs.agg(F.lit("sync_runs").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                 F.count_if(f("status") == "running").alias("running")),
        master_rows,
    ]
    cols = {"table_name": "string", "rows": "bigint", "unscoped": "bigint", "oldest_at": "timestamp_ntz",
            "newest_at": "timestamp_ntz", "running": "bigint"}
    out = None
    for p in parts:
        p = p.select(*[(f(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])
        out = p if out is None else out.unionByName(p)
    return out


# ---------------------------------------------------------------- feeds and runs

_ERROR_STATUS = {"connection_error": "unreachable", "timeout": "reachable_but_stalled",
                 "line_error": "reachable_but_rejected"}


def _map_error(kind):
    out = F.lit("unhealthy")
    for k, v in _ERROR_STATUS.items():
        out = F.when(kind == k, F.lit(v)).otherwise(out)
    return F.when(kind.isNotNull(), out)


_PROBES = ["companies", "voucher_types_probe", "groups_probe", "ledgers_probe"]


def round_partials(probes: DataFrame) -> DataFrame:
    """Per (feed_id, round_id): the latest probe of each type and the masters row sum.

    Partials combine associatively, so probes of one round may arrive in
    different micro-batches.
    """
    masters = f("request_type").isin("groups_probe", "ledgers_probe")
    latest_of = lambda rt: F.max(F.when(f("request_type") == rt, F.struct(
        "ts", "probe_id", "error_kind", "row_count"))).alias(rt)
    return probes.groupBy("feed_id", "round_id").agg(
        *[latest_of(rt) for rt in _PROBES],
        F.sum(F.when(masters, F.coalesce("row_count", F.lit(0)))).alias("masters_rows"),
        F.max("ts").alias("checked_at"))


def combine_rounds(partials: DataFrame) -> DataFrame:
    return partials.groupBy("feed_id", "round_id").agg(
        *[F.max(rt).alias(rt) for rt in _PROBES], F.sum("masters_rows").alias("masters_rows"),
        F.max("checked_at").alias("checked_at"))


def classify_partials(p: DataFrame) -> DataFrame:
    """Health status from round partials, the first matching rule winning."""
    comp, vt = f("companies"), f("voucher_types_probe")
    comp_ok = comp.isNotNull() & comp["row_count"].isNotNull() & (comp["row_count"] != 0)
    m_err = F.coalesce(f("groups_probe.error_kind"), f("ledgers_probe.error_kind"))
    masters_present = f("groups_probe").isNotNull() | f("ledgers_probe").isNotNull()
    status = (F.when(comp["error_kind"].isNotNull(), _map_error(comp["error_kind"]))
              .when(~F.coalesce(comp_ok, F.lit(False)), "reachable_but_no_companies")
              .when(vt.isNotNull() & vt["error_kind"].isNotNull(), _map_error(vt["error_kind"]))
              .when(m_err.isNotNull(), _map_error(m_err))
              .when(masters_present & (F.coalesce("masters_rows", F.lit(0)) == 0), "reachable_but_no_master_data")
              .when(vt.isNotNull() & (vt["row_count"] == 0), "reachable_but_no_voucher_types")
              .otherwise("healthy"))
    return p.select("feed_id", "round_id", status.alias("status"),
                    f("checked_at").cast("timestamp_ntz").alias("checked_at"))


def classify_rounds(probes: DataFrame) -> DataFrame:
    """Health status of each (feed_id, round_id)."""
    return classify_partials(round_partials(probes))


def mark_latest(rounds: DataFrame) -> DataFrame:
    w = Window.partitionBy("feed_id").orderBy(f("checked_at").desc(), f("round_id").desc())
    return rounds.withColumn("latest", F.row_number().over(w) == 1)


def classify_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health status of every recorded probe round, with each feed's latest round marked."""
    return mark_latest(classify_rounds(_wh(spark, base_dir).table("probe_log")))


def feed_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outage of each source feed: consecutive unhealthy rounds, with start, end and extent."""
    return outages(_wh(spark, base_dir).table("probe_log"))


def outages(probes: DataFrame) -> DataFrame:
    """The unhealthy rounds between two healthy ones have the same number of healthy rounds before them.

    That number is a running total, so a feed with very many rounds is spread over tasks.
    """
    counted = probes.groupBy("feed_id", "round_id").agg(F.count(F.lit(1)).alias("probes"))
    rounds = classify_rounds(probes).join(counted, ["feed_id", "round_id"])
    healthy = (f("status") == "healthy").cast("long")
    placed = keep(rank_within(rounds, "feed_id", [f("checked_at"), f("round_id")], totals={"healthy_before": healthy}))
    ends = placed.where("status = 'healthy'").select("feed_id", (f("healthy_before") - 1).alias("healthy_before"),
                                                     f("checked_at").alias("ended_at"))
    first = F.min(F.struct("checked_at", "round_id"))
    down = placed.where("status != 'healthy'").groupBy("feed_id", "healthy_before").agg(
        first.alias("first"), F.count(F.lit(1)).alias("rounds"), F.sum("probes").alias("probes"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    return down.join(ends, ["feed_id", "healthy_before"], "left").select(
        "feed_id", f("first.round_id").alias("first_round_id"), f("first.checked_at").alias("started_at"), "ended_at",
        "rounds", "probes", "statuses")


def recent_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten newest runs, each voucher-load label marking its newest run."""
    runs = M.merge_run_log(_wh(spark, base_dir).table("load_events"))
    top = runs.orderBy(f("run_id").desc()).limit(10)
    label = F.when(f("sync_type").startswith("vouchers:"), F.regexp_extract("sync_type", r"^[^:]*:(.*)$", 1))
    top = top.withColumn("label", label)
    w = Window.partitionBy("label")
    return top.select("run_id", "sync_type", "company_name", "status", "started_at", "finished_at", "label",
                      F.when(f("label").isNotNull(), f("run_id") == F.max("run_id").over(w)).alias("label_latest"))


def checkpoint_lag(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30 00:00:00",
                   stale_days: int = 7) -> DataFrame:
    """Days since each checkpoint's last success and marker, stale ones flagged."""
    cp = M.merge_checkpoints(_wh(spark, base_dir).table("load_events"))
    today = F.to_date(F.lit(as_of))
    since = F.datediff(today, F.to_date("last_success_at")).cast("bigint")
    stale = (f("last_success_at").isNull() | (since > stale_days)
             | (F.coalesce(f("last_sync_status"), F.lit("")) != "success"))
    return cp.select("entity_type", "company_name", "last_sync_status", since.alias("days_since_success"),
                     F.datediff(today, "last_marker").cast("bigint").alias("days_behind_marker"),
                     stale.alias("stale"))


def run_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and worst run durations per load type (rank error under 1%)."""
    runs = (M.merge_run_log(_wh(spark, base_dir).table("load_events"))
            .where(f("started_at").isNotNull() & f("finished_at").isNotNull()))
    kind = F.when(f("sync_type").rlike(r"^vouchers:.*:range$"), "vouchers").otherwise(f("sync_type"))
    # Both are wall-clock times without a zone: their difference must not pass through the session's.
    took = f("finished_at") - f("started_at")
    dur = sum((F.extract(F.lit(unit), took).cast("double") * seconds
               for unit, seconds in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))), F.lit(0.0))
    q = F.percentile_approx(dur, [0.5, 0.95], 10000)
    return (runs.groupBy(kind.alias("sync_type")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(f("status").isin("failed", "partial")).alias("failed"),
        q.alias("q"), F.max(dur).alias("max_s"))
        .select("sync_type", "runs", "failed", f("q")[0].alias("p50"), f("q")[1].alias("p95"), "max_s"))


def probe_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile probe latency per feed and probe type."""
    p = _wh(spark, base_dir).table("probe_log").where(f("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], 10000)
    return (p.groupBy("feed_id", "request_type").agg(
        F.count(F.lit(1)).alias("probes"), q.alias("q"),
        (F.count_if(f("error_kind").isNotNull()) / F.count(F.lit(1))).alias("error_rate"))
        .select("feed_id", "request_type", "probes", f("q")[0].cast("bigint").alias("p50"),
                f("q")[1].cast("bigint").alias("p90"), f("q")[2].cast("bigint").alias("p99"), "error_rate"))


def summarize_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voucher load outcomes per company and family, per company, and overall."""
    runs = (M.merge_run_log(_wh(spark, base_dir).table("load_events"))
            .where(f("sync_type").rlike(r"^vouchers:.*:.*$") & f("sync_type").endswith(":range"))
            .withColumn("family", F.regexp_extract("sync_type", r"^[^:]*:(.*):[^:]*$", 1)))
    ok = f("status") == "success"
    agg = runs.rollup("company_name", "family").agg(
        F.grouping("company_name").alias("gc"), F.grouping("family").alias("gf"),
        F.count(F.lit(1)).alias("attempted"), F.count_if(ok).alias("succeeded"),
        F.count_if(f("status").isin("failed", "partial")).alias("failed"),
        F.count_if(ok & (f("row_count") == 0)).alias("zero_row"),
        F.coalesce(F.sum(F.when(ok, f("row_count"))), F.lit(0)).alias("rows_saved"))
    level = F.when(f("gc") == 1, "total").when(f("gf") == 1, "company").otherwise("family")
    return agg.select(level.alias("level"), "company_name", "family", *[
        f(c).cast("bigint").alias(c) for c in ["attempted", "succeeded", "failed", "zero_row", "rows_saved"]])


# ---------------------------------------------------------------- archive audits

def find_repeated_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses archived more than once with identical text."""
    a = archive_payloads(_wh(spark, base_dir).payloads)
    return (a.groupBy("response_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("request_type")).alias("request_types"),
        F.count_distinct("company_name").alias("companies"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"), F.min("id").alias("first_payload_id"))
        .where(f("copies") >= 2))


def payload_reasons(wh) -> DataFrame:
    """At most one rejection reason per payload, the first that applies."""
    voucher = wh.payload_verdict.select(
        "payload_id", "company_name", "request_type", "created_at",
        F.when(~f("usable"), f("status")).when(~f("accepted"), F.lit("date_window")).alias("reason"))
    other = wh.master_shred.select("payload_id", "company_name", "request_type", "created_at",
                                   F.when(f("status") != "ok", f("status")).alias("reason"))
    batch = L.reconcile(wh).where(f("usable") & ~f("accepted")).select(
        "payload_id", F.lit("batch_mismatch").alias("batch_reason"))
    out = voucher.unionByName(other).join(batch, "payload_id", "left")
    return out.withColumn("reason", F.coalesce("reason", "batch_reason")).drop("batch_reason")


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected payloads per company, request type and reason."""
    r = payload_reasons(_wh(spark, base_dir)).where(f("reason").isNotNull())
    return r.groupBy("company_name", "request_type", "reason").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("created_at").cast("timestamp_ntz").alias("first_at"),
        F.max("created_at").cast("timestamp_ntz").alias("last_at"))


def guid_company_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """GUIDs received under several companies, with the first and final owner.

    Only GUIDs seen under two or more companies (found by an aggregate with
    map-side combining) reach the ordered window that counts the moves.
    """
    recs = (_wh(spark, base_dir).accepted_records().where(f("guid") != "")
            .select("guid", "company_name", "created_at", "payload_id", "voucher_pos"))
    multi = (recs.groupBy("guid").agg(F.count_distinct("company_name").alias("n"))
             .where(f("n") >= 2).select("guid"))
    r = recs.join(multi, "guid", "left_semi")
    w = Window.partitionBy("guid").orderBy("created_at", "payload_id", "voucher_pos")
    r = r.withColumn("changed", (F.lag("company_name").over(w) != f("company_name")).cast("int"))
    seq = F.struct("created_at", "payload_id", "voucher_pos")
    return r.groupBy("guid").agg(
        F.array_sort(F.collect_set("company_name")).alias("companies"),
        F.min_by("company_name", seq).alias("first_company"), F.max_by("company_name", seq).alias("final_company"),
        F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("moves"))


def missed_backdated_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vouchers first received after the incremental marker had passed their date."""
    wh = _wh(spark, base_dir)
    recs = (wh.accepted_records(["vouchers_collection_range"])
            .where((f("guid") != "") & f("voucher_date").isNotNull()))
    first = latest(recs.withColumn("neg", F.struct((-F.unix_micros(f("created_at").cast("timestamp"))).alias("t"),
                                                   (-f("payload_id")).alias("p"), (-f("voucher_pos")).alias("v"))),
                   ["guid"], ["neg"], ["company_name", "voucher_type", "voucher_date", "created_at"])
    ev = (M.dedupe_events(wh.table("load_events")).where((f("status") == "success") & f("marker").isNotNull())
          .select("company_name", "sync_type", "ts", "marker"))
    # The furthest marker at each moment; a voucher meets the one in force when it was first received.
    key = ["company_name", "sync_type"]
    so_far = Window.partitionBy(*key).orderBy("ts")
    reached = (ev.groupBy(*key, f("ts").cast("timestamp_ntz").alias("ts")).agg(F.max("marker").alias("marker"))
               .withColumn("marker", F.max("marker").over(so_far)))
    received = (first.withColumn("sync_type", F.concat(F.lit("vouchers:"), f("voucher_type"), F.lit(":range")))
                .withColumn("ts", f("created_at").cast("timestamp_ntz")))
    return as_of_join(received, reached, key, ["ts"], ["marker"]).where(f("voucher_date") <= f("marker")).select(
        "guid", "company_name", "voucher_type", "voucher_date", f("ts").alias("first_seen"), "marker")


def estimate_distinct_vouchers(spark: SparkSession, base_dir: str, exact_below: int = 1000) -> DataFrame:
    """Distinct GUIDs per company and base type: HyperLogLog++, exact for small groups.

    The sketch (1% relative standard error) merges map-side, so no GUID list is
    shuffled.  Groups whose estimate is under a margin above ``exact_below``
    are recounted exactly; those groups are small by construction.
    """
    wh = _wh(spark, base_dir)
    recs = wh.with_base_type(wh.voucher_records.where(f("guid") != ""))
    keys = ["company_name", "base_voucher_type"]
    est = recs.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"),
                                  F.approx_count_distinct("guid", 0.01).alias("approx"))
    def same(a: DataFrame, b: DataFrame):
        return a[keys[0]].eqNullSafe(b[keys[0]]) & a[keys[1]].eqNullSafe(b[keys[1]])

    small = est.where(f("approx") < exact_below * 1.2).select(*keys).alias("small")
    exact = recs.join(small, same(recs, small), "left_semi").groupBy(*keys).agg(F.count_distinct("guid").alias("exact"))
    out = est.join(exact, same(est, exact), "left")
    return out.select(*[est[k] for k in keys], f("records").cast("bigint"),
                      F.least(F.coalesce("exact", "approx"), f("records")).cast("bigint").alias("distinct_guids"))


def dangling_master_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger and stock item names on voucher lines missing from the company's masters."""
    wh = _wh(spark, base_dir)
    v = wh.vouchers
    led = v.select("guid", "company_name", F.explode("ledger").alias("l")).select(
        "guid", "company_name", F.lit("ledger").alias("kind"), f("l.ledger_name").alias("name"))
    inv = v.select("guid", "company_name", F.explode("inventory").alias("l"))
    inv_items = inv.select("guid", "company_name", F.lit("stock_item").alias("kind"), f("l.item_name").alias("name"))
    inv_ledgers = inv.where(f("l.ledger_name") != "").select(
        "guid", "company_name", F.lit("ledger").alias("kind"), f("l.ledger_name").alias("name"))
    refs = led.unionByName(inv_items).unionByName(inv_ledgers)
    masters = (L.load_masters(spark, base_dir).where(f("master_table").isin("ledgers", "stock_items"))
               .select(F.when(f("master_table") == "ledgers", "ledger").otherwise("stock_item").alias("kind"),
                       "company_name", "name"))
    own = refs.join(masters, ["company_name", "kind", "name"], "left_anti")
    glob = masters.where(f("company_name") == "").select("kind", "name").distinct()
    dangling = own.join(glob, ["kind", "name"], "left_anti")
    return dangling.groupBy("company_name", "kind", "name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("guid").alias("vouchers"))


# ---------------------------------------------------------------- loads reported

def summarize_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted full voucher load: rows saved, latest date, voucher types seen."""
    wh = _wh(spark, base_dir)
    acc = wh.payload_verdict.where(f("accepted") & f("request_type").isin(FULL_LOAD_TYPES)).select(
        "payload_id", "company_name", "voucher_type")
    has = f("guid") != ""
    agg = wh.voucher_records.where(f("request_type").isin(FULL_LOAD_TYPES)).groupBy("payload_id").agg(
        F.count_if(has).alias("saved"), F.max(F.when(has, f("voucher_date"))).alias("latest_date"),
        F.array_sort(F.collect_set(F.when(f("voucher_type_name") != "", f("voucher_type_name")))).alias("types"))
    return acc.join(agg, "payload_id", "left").select(
        "payload_id", "company_name", "voucher_type", F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved"),
        "latest_date", F.coalesce("types", F.array().cast("array<string>")).alias("types"))


def count_headers_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers saved per exact voucher type by each accepted header-only load."""
    recs = _wh(spark, base_dir).accepted_records([PROFILE_TYPE]).where(f("guid") != "")
    agg = recs.groupBy("payload_id", "voucher_type_name").agg(F.count(F.lit(1)).alias("headers"))
    w = Window.partitionBy("payload_id").orderBy(f("headers").desc(), "voucher_type_name")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def count_voucher_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, allocations and unknown sections each stored voucher carries."""
    v = _wh(spark, base_dir).vouchers
    total = lambda arr, fld: F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, l: a + F.size(l[fld]))
    return v.select("guid", "company_name", F.size("ledger").cast("bigint").alias("n_ledger"),
                    F.size("inventory").cast("bigint").alias("n_inventory"),
                    F.size("unknown").cast("bigint").alias("n_unknown"),
                    total(f("ledger"), "bills").alias("n_bills"), total(f("ledger"), "banks").alias("n_bank"))


# ---------------------------------------------------------------- families and profiles

def derive_fiscal_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stem, normalised stem, fiscal year and load range of each loaded company."""
    return L.fiscal_years(_wh(spark, base_dir))


def select_company_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fiscal-year companies each load request's selector means."""
    return L.select_company_family_job(spark, base_dir)


def summarize_company_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known companies grouped into fiscal-year families, members in year order."""
    fy = L.fiscal_years(_wh(spark, base_dir))
    key = F.struct(F.coalesce("start_year", F.lit(1 << 30)).alias("y"), f("company_name").alias("n"))
    agg = fy.groupBy("normalized_stem").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), "company_name", "stem", "start_year",
                                             "end_year"))).alias("m"))
    label = lambda m: F.concat(m["start_year"].cast("string"), F.lit("-"),
                               F.lpad((m["end_year"] % 100).cast("string"), 2, "0"))
    out = agg.select(
        "normalized_stem", f("m")[0]["stem"].alias("stem"),
        F.transform("m", lambda m: m["company_name"]).alias("members"),
        F.transform(F.filter("m", lambda m: m["start_year"].isNotNull()), label).alias("fiscal_years"),
        F.size("m").cast("bigint").alias("size"))
    return rank_within(out, [], [f("size").desc(), "normalized_stem"]).withColumn("rank", f("rank").cast("int"))


def profile_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled vouchers and distinct types per date window of each requested range."""
    wh = _wh(spark, base_dir)
    req = L._company_requests(wh).select(
        "request_id", "company_name", f("from_date").alias("start_date"), f("to_date").alias("end_date"),
        F.coalesce("chunk_days", F.lit(L.DEFAULT_CHUNK_DAYS)).alias("chunk"), "newest_first")
    w = date_windows(req).where(f("status") == "ok")
    counts = (L.window_days(w).join(L.profile_days(wh), ["company_name", "voucher_date"])
              .groupBy("request_id", "window_no").agg(F.sum("vouchers").alias("vouchers"),
                                                      F.count_distinct("type_name").alias("types")))
    return w.join(counts, ["request_id", "window_no"], "left").select(
        "request_id", "window_no", "window_start", "window_end",
        F.coalesce("vouchers", F.lit(0)).cast("bigint").alias("vouchers"),
        F.coalesce("types", F.lit(0)).cast("bigint").alias("types"))


def _member_profiles(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The profile of each company that a selector means, and per request whether a company without a year spoils it."""
    wh = _wh(spark, base_dir)
    sel = select_company_family(spark, base_dir).where(f("company_name").isNotNull())
    fy = L.fiscal_years(wh).select("company_name", "has_suffix", "start_year")
    mem = sel.join(fy, "company_name", "left")
    bad = mem.groupBy("request_id").agg(F.bool_or(~F.coalesce("has_suffix", F.lit(False))).alias("bad"))
    prof = L.profile_vouchers(spark, base_dir)
    return mem.join(bad.where(~f("bad")), "request_id", "left_semi").join(prof, "company_name"), bad


def profile_family_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The family profile broken down by company: the same counts, one row per request, company and exact type."""
    return _member_profiles(spark, base_dir)[0].select(
        "request_id", "company_name", "start_year", "voucher_type_name", "base_voucher_type", "vouchers", "first_date",
        "last_date")


def profile_company_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voucher profiles of all fiscal-year companies a selector means, merged."""
    j, bad = _member_profiles(spark, base_dir)
    order = F.struct(f("start_year"), f("company_name"))
    ok = j.groupBy("request_id", "voucher_type_name").agg(
        F.min_by("base_voucher_type", order).alias("base_voucher_type"),
        F.sum("vouchers").cast("bigint").alias("vouchers"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.count(F.lit(1)).cast("bigint").alias("members"),
    ).withColumn("status", F.lit("ok"))
    err = bad.where("bad").select(
        "request_id", F.lit(None).cast("string").alias("voucher_type_name"),
        F.lit(None).cast("string").alias("base_voucher_type"), F.lit(None).cast("bigint").alias("vouchers"),
        F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date"),
        F.lit(None).cast("bigint").alias("members"), F.lit("no_fiscal_year").alias("status"))
    return ok.unionByName(err)


# ---------------------------------------------------------------- selections

def filter_voucher_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored vouchers each family request covers: by base class undated, by subtree dated."""
    wh = _wh(spark, base_dir)
    req = (L._company_requests(wh).where(f("voucher_type").isNotNull())
           .select("request_id", "company_name", f("voucher_type").alias("family"),
                   (f("from_date").isNotNull() & f("to_date").isNotNull()).alias("dated")))
    v = wh.vouchers.select("guid", "company_name", "voucher_type_name", "base_voucher_type")
    anc = ancestors(wh.scoped_types)
    typed = (v.join(anc, ["company_name", "voucher_type_name"], "left")
             .withColumn("ancestor", F.coalesce("ancestor", "voucher_type_name")))

    def covered(asked, vouchers: DataFrame, name: str) -> DataFrame:
        """Vouchers whose column ``name`` holds the family asked for."""
        return (req.where(asked).join(vouchers.withColumn("family", f(name)), ["company_name", "family"])
                .select("request_id", "guid", "company_name", "voucher_type_name"))

    standard = f("family").isin(R.STANDARD_FAMILIES)
    return (covered(~f("dated") & standard, v, "base_voucher_type")
            .unionByName(covered(~f("dated") & ~standard, v, "voucher_type_name"))
            .unionByName(covered(f("dated"), typed, "ancestor")).distinct())


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """One company's stored vouchers inside an inclusive date range (one bound: one day)."""
    wh = _wh(spark, base_dir)
    req = (L._company_requests(wh).where(f("from_date").isNotNull() | f("to_date").isNotNull())
           .select("request_id", "company_name", F.coalesce("from_date", "to_date").alias("lo"),
                   F.coalesce("to_date", "from_date").alias("hi")))
    v = wh.vouchers.select("guid", "company_name", "voucher_date", "voucher_number", "party_name",
                           "voucher_type_name")
    return (L.each_day(req, "lo", "hi").join(v, ["company_name", "voucher_date"])
            .select("request_id", "guid", "voucher_date", "voucher_number", "party_name", "voucher_type_name"))


def lookup_by_guid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested GUIDs resolved against stored vouchers, exactly one match required."""
    wh = _wh(spark, base_dir)
    keys = (wh.payloads.where(f("request_type") == "voucher_detail_by_guid")
            .select("company_name", R.trim_ws(F.regexp_extract(
                "request_xml", r"\$GUID\s*=\s*[\"']([^\"']*)[\"']", 1)).alias("guid")).distinct())
    v = wh.vouchers.select(f("guid").alias("key"), f("company_name").alias("matched_company"),
                           "voucher_date", "voucher_number")
    m = (keys.join(v, keys["guid"] == v["key"], "left")
         .groupBy("company_name", "guid").agg(
             F.count("key").alias("n"), F.first(F.struct("matched_company", "voucher_date", "voucher_number"),
                                                ignorenulls=True).alias("m")))
    status = F.when(f("n") == 0, "not_found").when(f("n") > 1, "ambiguous").otherwise("ok")
    ok = f("n") == 1
    return m.select("company_name", "guid", status.alias("status"),
                    F.when(ok, f("m.matched_company")).alias("matched_company"),
                    F.when(ok, f("m.voucher_date")).alias("voucher_date"),
                    F.when(ok, f("m.voucher_number")).alias("voucher_number"))


def retain_latest_payloads(spark: SparkSession, base_dir: str, keep_latest: int = 100,
                           request_type: str | None = None) -> DataFrame:
    """Which archived payloads a retention run keeps: the newest ids in scope.

    The cut-off is found by a bounded top-k (``keep_latest`` ids), not a
    global sort; every payload is then compared with it.
    """
    if keep_latest < 0:
        raise ValueError("keep_latest must not be negative")
    p = _wh(spark, base_dir).payloads.select("payload_id", "request_type")
    in_scope = F.lit(True) if request_type is None else (f("request_type") == request_type)
    if keep_latest == 0:
        return p.select("payload_id", "request_type", (~in_scope).alias("kept"))
    cut = (p.where(in_scope).orderBy(f("payload_id").desc()).limit(keep_latest)
           .agg(F.min("payload_id")).scalar())
    return p.select("payload_id", "request_type",
                    (~in_scope | F.coalesce(f("payload_id") >= cut, F.lit(False))).alias("kept"))


def apply_retention(archive: DataFrame, decision: DataFrame, dry_run: bool = False) -> DataFrame:
    """The archive without removed payloads (unchanged on a dry run)."""
    if dry_run:
        return archive
    keep = decision.where("kept").select(f("payload_id").alias("id"))
    return archive.join(keep, "id", "left_semi")


def retention_counts(decision: DataFrame) -> DataFrame:
    return decision.agg(F.count_if("kept").alias("kept"), F.count_if(~f("kept")).alias("removed"))
