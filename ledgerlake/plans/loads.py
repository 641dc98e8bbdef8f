"""Load jobs: companies, masters, voucher types, vouchers, headers, single
voucher fetches, detail backfills, windowed and incremental loads, and the
merges and control tables around them.

Company, family, request and window are columns: a load over thousands of
companies is one Spark job, not a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.operators import extract as X
from ledgerlake.operators import merge as M
from ledgerlake.operators.hierarchy import attach_base_type
from ledgerlake.operators.ranking import rank_within
from ledgerlake.operators.families import date_windows, derive_fiscal_years, fiscal_columns, select_company_family
from ledgerlake.plans.stage import keep
from ledgerlake.plans.warehouse import PROFILE_TYPE, latest, warehouse

f = F.col
AS_OF = "2026-06-30"
DEFAULT_CHUNK_DAYS = 31


def _wh(spark, base_dir):
    return warehouse(spark, base_dir)


# ---------------------------------------------------------------- companies and masters

def load_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies from company-list responses, newest record per name."""
    return _wh(spark, base_dir).companies.select(
        "name", "formal_name", "currency_code", "country", "state_name", "pincode", "phone", "email",
        "gstn", "income_tax_number", "last_synced_at")


def company_loads(wh) -> DataFrame:
    """The companies that masters loads name, with the time of each load."""
    return (wh.master_shred.where(f("request_type").isin(R.MASTER_REQUEST_TYPES) & f("usable"))
            .select(R.trim_ws("company_name").alias("name"), "created_at", "payload_id", F.lit(0).alias("record_pos"))
            .where(f("name").isNotNull() & (f("name") != "")))


def merge_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company lists upserted by name; masters loads add name-only rows or refresh the time."""
    wh = _wh(spark, base_dir)
    return M.merge_companies(wh.company_records, company_loads(wh), ["formal_name", "currency_code", "state_name", "gstn"])


def merged_masters(wh, rows_of=None) -> dict:
    """The seven master tables of load_masters with all their columns, merged per (company, name).

    ``rows_of`` gives the records of one kind; by default those of ``Warehouse.master_rows``.
    """
    rows_of = rows_of or wh.master_rows
    out = {}
    for table in ("groups", "ledgers", "stock_groups", "units", "godowns", "cost_centres"):
        rows = rows_of(table)
        out[table] = M.merge_masters(rows, [c for c in rows.columns if c not in {*X.MASTER_KEY_COLUMNS, "created_at"}])
    out["stock_items"] = M.merge_stock_balances(rows_of("stock_items"), rows_of("stock_balances"))
    return out


def load_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven master tables of every company, from masters runs that apply."""
    return _wh(spark, base_dir).loaded_masters


def master_keys(wh) -> DataFrame:
    """(master_table, company_name, name, parent, guid) of the seven merged master tables."""
    parts = []
    for table, df in merged_masters(wh).items():
        parent = f("parent") if "parent" in df.columns else F.lit("")
        guid = f("guid") if "guid" in df.columns else F.lit("")
        parts.append(df.select(F.lit(table).alias("master_table"), "company_name", "name",
                               parent.alias("parent"), guid.alias("guid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledgers upserted by (company, name), the latest row winning whole."""
    rows = _wh(spark, base_dir).master_rows("ledgers")
    return M.merge_masters(rows, ["parent", "guid", "opening_balance", "closing_balance", "mailing_name", "gstin"])


def merge_stock_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock items and balances as partial-column upserts."""
    wh = _wh(spark, base_dir)
    items = X.extract_stock_items(wh.master_shred).withColumn("company_name", F.coalesce("company_name", F.lit("")))
    bal = X.extract_stock_balances(wh.master_shred).withColumn("company_name", F.coalesce("company_name", F.lit("")))
    return M.merge_stock_balances(items, bal).drop("gst_applicable")


def load_voucher_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voucher types per company, newest record per name."""
    return _wh(spark, base_dir).voucher_types_loaded.select(
        "company_name", "name", "parent", "numbering_method", "last_synced_at")


def scope_voucher_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's own voucher types plus the global ones it does not redefine."""
    return _wh(spark, base_dir).scoped_types


def resolve_base_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base type of every voucher type used or defined per company."""
    return _wh(spark, base_dir).base_types


# ---------------------------------------------------------------- vouchers

def voucher_summary(vouchers: DataFrame, *more: str) -> DataFrame:
    """Headers of nested vouchers with the number of their lines, and the columns ``more``."""
    return vouchers.select(
        "guid", "company_name", "voucher_type_name", "base_voucher_type", "voucher_date", "voucher_number",
        "party_name", "narration", "party_gstin", "place_of_supply", "remote_id", "voucher_key", "master_id",
        "is_cancelled", "is_optional",
        F.size("inventory").cast("bigint").alias("n_inventory"),
        F.size("ledger").cast("bigint").alias("n_ledger"),
        F.size("unknown").cast("bigint").alias("n_unknown"), *more)


def load_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full vouchers from accepted range and day-book responses, newest record per GUID."""
    return voucher_summary(_wh(spark, base_dir).vouchers)


def replay_day_book_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded vouchers with those of replayed day-book files merged in, whole and with their lines."""
    wh = _wh(spark, base_dir)
    fields = [*M.HEADER_FIELDS, *M.LINE_FIELDS]
    replayed = latest(wh.replayed_vouchers, ["guid"], ["created_at", "payload_id", "voucher_pos"],
                      [*fields, "payload_id"]).withColumnRenamed("payload_id", "request_id")
    loaded = (wh.vouchers.select("guid", *fields).join(replayed.select("guid"), "guid", "left_anti")
              .withColumn("request_id", F.lit(None).cast("bigint")))
    return voucher_summary(loaded.unionByName(replayed), "request_id")


def received_vouchers(wh) -> DataFrame:
    """Every record that may change the vouchers table: accepted payloads and replayed files.

    Detail batches count only when they reconcile, single fetches only with
    the one record they asked for.
    """
    recs = wh.accepted_records().where(f("guid") != "")
    batch, single = "voucher_detail_batch_by_master_id", ["voucher_detail_by_guid", "voucher_detail_by_master_id"]
    whole = recs.where(~f("request_type").isin(batch, *single))
    batches = (recs.where(f("request_type") == batch)
               .join(reconcile(wh).where("accepted").select("payload_id"), "payload_id", "left_semi"))
    found = (_fetched_by_guid(wh).select("payload_id", "matched_pos")
             .unionByName(_fetched_by_master_id(wh).select("payload_id", "matched_pos"))
             .select("payload_id", f("matched_pos").alias("voucher_pos")))
    singles = recs.where(f("request_type").isin(single)).join(found, ["payload_id", "voucher_pos"], "left_semi")
    return wh.with_base_type(whole.unionByName(batches).unionByName(singles)).unionByName(wh.replayed_vouchers)


def rebuilt_vouchers(wh) -> DataFrame:
    """One row per GUID, lines included, from the old table and everything received since, in time order."""
    source = (F.when(f("request_type") == PROFILE_TYPE, "headers")
              .when(f("request_type").startswith("replay:"), "replay").otherwise("full"))
    return M.apply_voucher_events(wh.legacy_upgraded.withColumn("source", F.lit("legacy")),
                                  received_vouchers(wh).withColumn("source", source),
                                  header=[*M.HEADER_FIELDS, "source"])


def rebuild_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vouchers table rebuilt from everything ever received, with the kind of load that set each header."""
    return voucher_summary(rebuilt_vouchers(_wh(spark, base_dir)), "source")


def validate_date_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per usable voucher payload: records, missing dates, out-of-window dates, verdict."""
    return _wh(spark, base_dir).date_check


def _events(wh, request_types=None):
    return wh.with_base_type(wh.accepted_records(request_types).where(f("guid") != ""))


def merge_voucher_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy vouchers with every accepted header upserted by GUID; lines untouched."""
    wh = _wh(spark, base_dir)
    out = M.apply_voucher_events(wh.legacy_upgraded, _events(wh), header_only=R.VOUCHER_REQUEST_TYPES)
    return out.select("guid", "company_name", "voucher_type_name", "base_voucher_type", "voucher_date",
                      "voucher_number", "party_name", "master_id", "origin")


def replace_voucher_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy vouchers with every accepted full record replacing header and lines."""
    wh = _wh(spark, base_dir)
    full = [t for t in R.VOUCHER_REQUEST_TYPES if t != PROFILE_TYPE]
    out = M.apply_voucher_events(wh.legacy_upgraded, _events(wh, full), header_only=[])
    return out.select("guid", "company_name", "voucher_date", "n_inventory", "n_ledger", "n_unknown", "origin")


def load_voucher_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-only range responses merged into the legacy vouchers by GUID."""
    wh = _wh(spark, base_dir)
    out = M.apply_voucher_events(wh.legacy_upgraded, _events(wh, [PROFILE_TYPE]),
                                 header_only=R.VOUCHER_REQUEST_TYPES)
    return out.select("guid", "company_name", "voucher_type_name", "base_voucher_type", "voucher_date",
                      "voucher_number", "party_name", "master_id")


def _latest_profile_payload(wh) -> DataFrame:
    st = wh.voucher_status.where(f("request_type") == PROFILE_TYPE)
    return latest(st, ["company_name"], ["created_at", "payload_id"], ["payload_id", "usable", "status"])


def latest_header_records(wh) -> DataFrame:
    """Named header records of each company's newest header-only payload, where that is usable."""
    chosen = _latest_profile_payload(wh).where("usable").select("company_name", "payload_id")
    return wh.voucher_records.join(chosen, ["company_name", "payload_id"], "left_semi").where(f("guid") != "")


def headers_from_latest_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's headers re-read from its newest header-only range payload."""
    won = latest(latest_header_records(_wh(spark, base_dir)), ["company_name", "guid"], ["voucher_pos"],
                 ["payload_id", "voucher_type_name", "voucher_date", "voucher_number", "party_name", "master_id"])
    return won.select("company_name", "payload_id", "guid", "voucher_type_name", "voucher_date",
                      "voucher_number", "party_name", "master_id")


def headers_from_latest_payload_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose newest header-only payload is unusable."""
    return (_latest_profile_payload(_wh(spark, base_dir)).where(~f("usable"))
            .select("company_name", "payload_id", f("status").alias("error")))


def _requested(rt: str, pattern: str):
    def job(wh):
        st = wh.voucher_status.where(f("request_type") == rt)
        raw = wh.payloads.where(f("request_type") == rt).select(
            "payload_id", R.trim_ws(F.regexp_extract("request_xml", pattern, 1)).alias("requested"))
        return st.join(raw, "payload_id")
    return job


_by_guid = _requested("voucher_detail_by_guid", r"\$GUID\s*=\s*[\"']([^\"']*)[\"']")
_by_master_id = _requested("voucher_detail_by_master_id",
                           r"\$MasterID\s*=\s*[\"']?([^\"'<)]*?)[\"']?\s*(?:<|\)|$)")


def _single_fetch(wh, st, match_col: str, extra_status=None):
    """Status and line counts of single-voucher fetches; 'ok' needs exactly one match."""
    recs = wh.voucher_records.select("payload_id", "voucher_pos", "guid", "master_id", "inventory", "ledger", "unknown")
    matched = (st.select("payload_id", "requested").join(recs, "payload_id")
               .where(F.coalesce(R.trim_ws(match_col), F.lit("")) == f("requested"))
               .groupBy("payload_id").agg(
                   F.count(F.lit(1)).alias("n"),
                   F.first(F.struct("guid", "voucher_pos", F.size("inventory").alias("n_inventory"),
                                    F.size("ledger").alias("n_ledger"),
                                    F.size("unknown").alias("n_unknown"))).alias("m")))
    out = st.join(matched, "payload_id", "left")
    status = F.when(~f("usable"), "source_error")
    if extra_status is not None:
        status = status.when(extra_status, "invalid_id")
    status = (status.when(F.coalesce("n", F.lit(0)) == 0, "not_found")
              .when(f("n") > 1, "ambiguous").otherwise("ok"))
    out = out.withColumn("status", status)
    ok = f("status") == "ok"
    return out.select("*", *[F.when(ok, f(f"m.{c}")).cast("bigint").alias(c)
                             for c in ["n_inventory", "n_ledger", "n_unknown"]],
                      F.when(ok, f("m.guid")).alias("matched_guid"),
                      F.when(ok, f("m.voucher_pos")).alias("matched_pos"))


def _fetched_by_guid(wh) -> DataFrame:
    return _single_fetch(wh, _by_guid(wh), "guid")


def _fetched_by_master_id(wh) -> DataFrame:
    return _single_fetch(wh, _by_master_id(wh), "master_id", ~f("requested").rlike("^[0-9]+$"))


def fetch_voucher_by_guid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-voucher responses fetched by GUID, accepted only on exactly one match."""
    out = _fetched_by_guid(_wh(spark, base_dir))
    return out.select("payload_id", "company_name", f("requested").alias("guid"), "status",
                      "n_inventory", "n_ledger", "n_unknown")


def fetch_voucher_by_master_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-voucher responses fetched by master id, accepted only on exactly one match."""
    out = _fetched_by_master_id(_wh(spark, base_dir))
    return out.select("payload_id", "company_name", f("requested").alias("master_id"),
                      f("matched_guid").alias("guid"), "status", "n_inventory", "n_ledger", "n_unknown")


# ---------------------------------------------------------------- detail backfill

def find_missing_detail(spark: SparkSession, base_dir: str, voucher_type: str | None = None) -> DataFrame:
    """Stored headers with a master id and no lines, ranked per company."""
    store = _wh(spark, base_dir).voucher_store
    c = store.where(f("master_id").isNotNull() & (f("n_inventory") + f("n_ledger") + f("n_unknown") == 0))
    if voucher_type is not None:
        c = c.where(f("voucher_type_name") == voucher_type)
    ranked = rank_within(c.select("company_name", "guid", "master_id", "voucher_date", "voucher_number",
                                  "voucher_type_name"),
                         "company_name", [f("voucher_date").asc_nulls_first(), f("voucher_number"), f("guid")])
    return ranked.select("company_name", "rank", "guid", "master_id", "voucher_date", "voucher_number",
                         "voucher_type_name")


def batch_detail_worklist(spark: SparkSession, base_dir: str, batch_size: int = 1) -> DataFrame:
    """Each company's missing-detail worklist cut into consecutive id batches."""
    wl = find_missing_detail(spark, base_dir)
    if batch_size < 1:
        return spark.createDataFrame(
            [], "company_name string, batch_no bigint, master_ids array<string>, guids array<string>")
    b = wl.withColumn("batch_no", (F.floor((f("rank") - 1) / batch_size) + 1).cast("bigint"))
    agg = b.groupBy("company_name", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("rank", "master_id", "guid"))).alias("e"))
    return agg.select("company_name", "batch_no", F.transform("e", lambda x: x["master_id"]).alias("master_ids"),
                      F.transform("e", lambda x: x["guid"]).alias("guids"))


def reconcile(wh) -> DataFrame:
    """Detail batch responses checked against the ids they asked for."""
    st = wh.voucher_status.where(f("request_type") == "voucher_detail_batch_by_master_id")
    req = (wh.table("detail_requests").select("payload_id", R.trim_ws("master_id").alias("id"))
           .groupBy("payload_id").agg(F.collect_set("id").alias("req")))
    ret = (wh.voucher_records.where(f("request_type") == "voucher_detail_batch_by_master_id")
           .select("payload_id", R.trim_ws("master_id").alias("id")).where(f("id").isNotNull() & (f("id") != ""))
           .groupBy("payload_id", "id").count()
           .groupBy("payload_id").agg(F.collect_list(F.struct("id", "count")).alias("ret")))
    j = st.join(req, "payload_id", "left").join(ret, "payload_id", "left")
    req_a = F.coalesce("req", F.array().cast("array<string>"))
    ret_a = F.coalesce("ret", F.array().cast("array<struct<id:string,count:bigint>>"))
    ret_ids = F.transform(ret_a, lambda r: r["id"])
    unexpected = F.array_sort(F.array_except(ret_ids, req_a))
    dups = F.array_sort(F.transform(F.filter(ret_a, lambda r: r["count"] > 1), lambda r: r["id"]))
    missing = F.array_sort(F.array_except(req_a, ret_ids))
    return j.select(
        "payload_id", "company_name", "run_id", "usable", "created_at",
        F.size(req_a).cast("bigint").alias("requested"),
        F.aggregate(ret_a, F.lit(0).cast("bigint"), lambda acc, r: acc + r["count"]).alias("returned"),
        unexpected.alias("unexpected"), dups.alias("duplicates"), missing.alias("missing"),
        (f("usable") & (F.size(unexpected) == 0) & (F.size(dups) == 0) & (F.size(missing) == 0)).alias("accepted"))


def reconcile_detail_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detail batch response checked against the ids it asked for."""
    return reconcile(_wh(spark, base_dir)).select(
        "payload_id", "company_name", "requested", "returned", "unexpected", "duplicates", "missing", "accepted")


def lookup_by_master_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested master ids resolved within their company against the voucher store."""
    wh = _wh(spark, base_dir)
    keys = (wh.table("detail_requests")
            .select("payload_id", "company_name", R.trim_ws("master_id").alias("master_id")).distinct())
    cand = wh.voucher_store.select("company_name", R.trim_ws("master_id").alias("master_id"), "guid") \
        .where(f("master_id").isNotNull())
    valid = f("master_id").rlike("^[0-9]+$")
    m = (keys.where(valid).join(cand, ["company_name", "master_id"], "left")
         .groupBy("payload_id", "company_name", "master_id")
         .agg(F.count("guid").alias("n"), F.first("guid", ignorenulls=True).alias("g")))
    status = F.when(f("n") == 0, "not_found").when(f("n") > 1, "ambiguous").otherwise("ok")
    ok = m.select("payload_id", "company_name", "master_id", status.alias("status"),
                  F.when(f("n") == 1, f("g")).alias("guid"))
    bad = keys.where(~valid).select("payload_id", "company_name", "master_id", F.lit("invalid_id").alias("status"),
                                    F.lit(None).cast("string").alias("guid"))
    return ok.unionByName(bad)


def backfill_records(wh, worklist: DataFrame) -> DataFrame:
    """Full records of the worklist's vouchers, from reconciled batches and single-id fetches."""
    acc_batches = reconcile(wh).where("accepted").select("payload_id")
    acc_single = (_fetched_by_master_id(wh).where(f("status") == "ok").select("payload_id", "requested"))
    recs = wh.voucher_records.where(f("guid") != "")
    from_batches = recs.join(acc_batches, "payload_id", "left_semi")
    from_single = (recs.join(acc_single, "payload_id")
                   .where(R.trim_ws("master_id") == f("requested")).drop("requested"))
    return from_batches.unionByName(from_single).join(worklist.select("guid"), "guid", "left_semi")


def backfill_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines filled into header-only vouchers from reconciled batches and single-id fetches."""
    wl = find_missing_detail(spark, base_dir).select("guid", "company_name", "master_id")
    won = latest(backfill_records(_wh(spark, base_dir), wl), ["guid"], ["created_at", "payload_id", "voucher_pos"], ["inventory", "ledger", "unknown"])
    out = wl.join(won, "guid", "left")
    n_led = F.coalesce(F.size("ledger"), F.lit(0)).cast("bigint")
    n_inv = F.coalesce(F.size("inventory"), F.lit(0)).cast("bigint")
    n_unk = F.coalesce(F.size("unknown"), F.lit(0)).cast("bigint")
    return out.select("guid", "company_name", "master_id", ((n_led + n_inv + n_unk) > 0).alias("filled"),
                      n_led.alias("n_ledger"), n_inv.alias("n_inventory"))


def backfill_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail runs marked 'partial' when any of their batches is rejected."""
    r = reconcile(_wh(spark, base_dir))
    return r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(~f("accepted")).alias("rejected")
    ).withColumn("status", F.when(f("rejected") > 0, "partial").otherwise("success"))


# ---------------------------------------------------------------- windows

def known_companies(wh) -> DataFrame:
    return (wh.payloads.select("company_name").where(f("company_name").isNotNull())
            .unionByName(wh.company_names).distinct())


def _company_requests(wh) -> DataFrame:
    """load_requests whose trimmed selector names a known company exactly."""
    req = wh.table("load_requests").withColumn("company_name", R.trim_ws("selector"))
    return req.join(known_companies(wh), "company_name", "left_semi")


def each_day(ranges: DataFrame, first: str, last: str, name: str = "voucher_date") -> DataFrame:
    """A row per day of each range, so that dated records join by equality and none meets a foreign range.

    A range without both ends, or that ends before it starts, has no day. Few
    ranges may have very many days, which Spark does not foresee when it
    chooses a join: days are merged, never broadcast.
    """
    return ranges.where(f(first) <= f(last)).withColumn(name, F.explode(F.sequence(first, last))).hint("merge")


def window_days(windows: DataFrame) -> DataFrame:
    return each_day(windows, "window_start", "window_end")


def assign_date_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested range cut into fixed-size windows, with stored vouchers counted."""
    wh = _wh(spark, base_dir)
    req = wh.table("load_requests").select(
        "request_id", R.trim_ws("selector").alias("company_name"), f("from_date").alias("start_date"),
        f("to_date").alias("end_date"), F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS)).alias("chunk"),
        "newest_first")
    w = date_windows(req)
    v = wh.vouchers.select("company_name", "voucher_date").where(f("voucher_date").isNotNull())
    counts = (window_days(w.where(f("status") == "ok")).join(v, ["company_name", "voucher_date"])
              .groupBy("request_id", "window_no").agg(F.count(F.lit(1)).alias("vouchers")))
    return (w.join(counts, ["request_id", "window_no"], "left")
            .select("request_id", "window_no", "window_start", "window_end",
                    F.coalesce("vouchers", F.lit(0)).cast("bigint").alias("vouchers"), "status"))


def window_loads(wh, req: DataFrame) -> DataFrame:
    """Windowed loads of (company_name, voucher_type) over (start_date, end_date).

    ``req``: request_id (any key columns), company_name, voucher_type,
    start_date, end_date, chunk, newest_first.  Per window: 'failed' when an
    overlapping source payload was rejected (saved 0, first reason), else
    'success' with the distinct GUIDs of accepted records dated inside.
    """
    w = date_windows(req)
    verdict = wh.payload_verdict.where(f("request_type") == "vouchers_collection_range")
    reason = F.when(~f("usable"), f("status")).when(~f("accepted"), F.lit("date_window"))
    rejected = verdict.where(~f("accepted")).select(
        "company_name", "voucher_type", f("from_date").alias("p_from"), f("to_date").alias("p_to"),
        "created_at", "payload_id", reason.alias("reason"))
    keys = [c for c in req.columns if c not in ("start_date", "end_date", "chunk", "newest_first",
                                                 "company_name", "voucher_type")]
    wk = keys + ["window_no"]
    ok_w = w.where(f("status") == "ok")
    # A payload overlaps a window when it starts on one of the window's days or is under way on the first.
    days = ["company_name", "voucher_type", "voucher_date"]
    starting = window_days(ok_w).join(rejected.withColumn("voucher_date", f("p_from")), days).where(f("p_to") >= f("window_start"))
    under_way = (ok_w.withColumn("voucher_date", f("window_start")).join(each_day(rejected, "p_from", "p_to"), days)
                 .where(f("p_from") < f("window_start")))
    fails = (starting.unionByName(under_way).groupBy(*wk).agg(F.min_by("reason", F.struct("created_at", "payload_id")).alias("reason")))
    recs = (wh.accepted_records(["vouchers_collection_range"]).where(f("guid") != "")
            .select("company_name", "voucher_type", "voucher_date", "guid"))
    saved = (window_days(ok_w).join(recs, days)
             .groupBy(*wk).agg(F.count_distinct("guid").alias("n")))
    out = w.join(fails, wk, "left").join(saved, wk, "left")
    status = F.when(f("status") == "invalid", "invalid").when(f("reason").isNotNull(), "failed").otherwise("success")
    return out.select(*[c for c in w.columns if c != "status"], status.alias("status"),
                      F.when(status == "success", F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("saved"),
                      "reason")


def requested_windows(wh) -> DataFrame:
    """The windows of all load requests that name a company and a voucher type, with their outcomes."""
    req = (_company_requests(wh).where(f("voucher_type").isNotNull())
           .select("request_id", "company_name", "voucher_type", f("from_date").alias("start_date"),
                   f("to_date").alias("end_date"),
                   F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS)).alias("chunk"), "newest_first"))
    return window_loads(wh, req)


def backfill_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load request loaded window by window; failed windows save nothing."""
    return requested_windows(_wh(spark, base_dir)).select("request_id", "window_no", "window_start", "window_end",
                                                          "status", "saved", "reason")


def fiscal_years(wh) -> DataFrame:
    return derive_fiscal_years(wh.company_names, AS_OF)


def load_incremental(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                     events: DataFrame | None = None) -> DataFrame:
    """Incremental loads whose start comes from the request, the marker or the fiscal year.

    Markers are those of ``events``, by default the load events of ``base_dir``.
    """
    wh = _wh(spark, base_dir)
    req = wh.table("load_requests").withColumn("company_name", R.trim_ws("selector"))
    known = known_companies(wh).withColumn("is_company", F.lit(True))
    cp = (M.merge_checkpoints(wh.table("load_events") if events is None else events)
          .where(f("entity_type").startswith("vouchers:") & f("entity_type").endswith(":range"))
          .select("company_name", F.regexp_extract("entity_type", r"^vouchers:(.*):range$", 1).alias("voucher_type"),
                  "last_marker"))
    r = (req.join(known, "company_name", "left").join(cp, ["company_name", "voucher_type"], "left")
         .withColumn("fy_start", fiscal_columns(f("company_name"), as_of)[5]))
    start = F.coalesce("from_date", F.date_add("last_marker", 1), "fy_start")
    source = (F.when(f("from_date").isNotNull(), "since").when(f("last_marker").isNotNull(), "marker")
              .when(f("fy_start").isNotNull(), "fiscal_year"))
    end = F.coalesce("to_date", F.to_date(F.lit(as_of)))
    r = r.select("request_id", "company_name", "voucher_type", start.alias("start_date"), end.alias("end_date"),
                 source.alias("start_source"), F.coalesce("is_company", F.lit(False)).alias("is_company"),
                 F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS)).alias("chunk"), "newest_first")
    status = (F.when(~f("is_company") | f("voucher_type").isNull(), "invalid")
              .when(f("start_date").isNull(), "no_start")
              .when(f("start_date") > f("end_date"), "up_to_date").otherwise("loaded"))
    r = r.withColumn("status", status)
    loads = (window_loads(wh, r.where(f("status") == "loaded").select(
        "request_id", "company_name", "voucher_type", "start_date", "end_date", "chunk", "newest_first"))
        .where(f("window_no") > 0)
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("windows"), F.sum("saved").alias("saved")))
    out = r.join(loads, "request_id", "left")
    loaded = f("status") == "loaded"
    return out.select(
        "request_id", F.when(f("is_company"), f("company_name")).alias("company_name"), "voucher_type",
        "start_date", "end_date", "start_source", "status",
        F.when(loaded, F.coalesce("windows", F.lit(0))).otherwise(0).cast("bigint").alias("windows"),
        F.when(loaded, F.coalesce("saved", F.lit(0))).otherwise(0).cast("bigint").alias("saved"))


def load_standard_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight standard families of every company: accepted, rejected, saved, status."""
    wh = _wh(spark, base_dir)
    comps = wh.payloads.select("company_name").where(f("company_name").isNotNull()).distinct()
    grid = comps.select("company_name", F.explode(F.array(*[F.lit(x) for x in R.STANDARD_FAMILIES])).alias("family"))
    v = (wh.payload_verdict.where((f("request_type") == "vouchers_collection_range")
                                  & f("voucher_type").isin(R.STANDARD_FAMILIES))
         .select("payload_id", "company_name", f("voucher_type").alias("family"), "accepted"))
    saved = (wh.voucher_records.where(f("guid") != "").groupBy("payload_id").agg(F.count(F.lit(1)).alias("n")))
    per = (v.join(saved, "payload_id", "left").groupBy("company_name", "family").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~f("accepted")).alias("rejected"),
        F.sum(F.when(f("accepted"), F.coalesce("n", F.lit(0)))).alias("saved")))
    out = grid.join(per, ["company_name", "family"], "left")
    acc = F.coalesce("accepted", F.lit(0)).cast("bigint")
    rej = F.coalesce("rejected", F.lit(0)).cast("bigint")
    status = F.when(acc + rej == 0, "empty").when(rej > 0, "failed").otherwise("success")
    return out.select("company_name", "family", acc.alias("accepted"), rej.alias("rejected"),
                      F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved"), status.alias("status"))


# ---------------------------------------------------------------- profiles

def profile_sources(wh) -> DataFrame:
    """Accepted header-only range payloads, the latest per (company, from, to)."""
    v = wh.payload_verdict.where((f("request_type") == PROFILE_TYPE) & f("accepted"))
    return latest(v, ["company_name", "from_date", "to_date"], ["created_at", "payload_id"], ["payload_id"])


def profile_records(wh) -> DataFrame:
    src = profile_sources(wh).select("payload_id")
    return (wh.voucher_records.join(src, "payload_id", "left_semi")
            .withColumn("type_name", F.when(f("voucher_type_name") == "", "unknown").otherwise(f("voucher_type_name"))))


def profile_days(wh) -> DataFrame:
    """Profiled vouchers counted per company, exact type and day: all that a range or window needs to know."""
    return (profile_records(wh).groupBy("company_name", "type_name", "voucher_date")
            .agg(F.count(F.lit(1)).alias("vouchers")))


def profile_table(wh, days: DataFrame, keys: list[str]) -> DataFrame:
    """Per keys + type: vouchers, first and last date, base type and rank."""
    agg = days.groupBy(*keys, "company_name", "type_name").agg(
        F.sum("vouchers").cast("bigint").alias("vouchers"),
        F.min("voucher_date").alias("first_date"), F.max("voucher_date").alias("last_date"))
    agg = attach_base_type(agg, wh.base_types, "type_name")
    w = Window.partitionBy(*keys, "company_name").orderBy(f("vouchers").desc(), "type_name")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def profile_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's vouchers by exact type: base type, count, first and last date."""
    wh = _wh(spark, base_dir)
    p = profile_table(wh, profile_days(wh), [])
    return p.select("company_name", f("type_name").alias("voucher_type_name"), "base_voucher_type", "vouchers",
                    "first_date", "last_date", "rank")


def range_profile(wh, req: DataFrame) -> DataFrame:
    """The profile of each (request_id, company_name) between its start_date and end_date."""
    asked = each_day(req.select("request_id", "company_name", "start_date", "end_date"), "start_date", "end_date")
    return profile_table(wh, asked.join(profile_days(wh), ["company_name", "voucher_date"]), ["request_id"])


def profile_requested_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested range of a company by exact voucher type, all its windows merged."""
    wh = _wh(spark, base_dir)
    req = _company_requests(wh).select("request_id", "company_name", f("from_date").alias("start_date"),
                                       f("to_date").alias("end_date"))
    return range_profile(wh, req).select("request_id", "company_name", f("type_name").alias("voucher_type_name"),
                                         "base_voucher_type", "vouchers", "first_date", "last_date", "rank")


def recommend(profile: DataFrame, keys: list[str], include_standard=True, include_custom=True,
              min_count=1) -> DataFrame:
    """Families of qualifying profile rows, ranked by their first qualifying row."""
    std = f("type_name").isin(R.BASE_TYPES)
    q = profile.where((f("vouchers") >= min_count)
                      & ((std & F.lit(include_standard)) | (~std & F.lit(include_custom))))
    fam = q.groupBy(*keys, "company_name", f("base_voucher_type").alias("family")).agg(F.min("rank").alias("first"))
    w = Window.partitionBy(*keys, "company_name").orderBy("first")
    return fam.withColumn("rank", F.row_number().over(w).cast("int")).drop("first")


def recommend_families(spark: SparkSession, base_dir: str, include_standard: bool = True,
                       include_custom: bool = True, min_count: int = 1) -> DataFrame:
    """Families each company's profile says to load, in profile order."""
    wh = _wh(spark, base_dir)
    return recommend(profile_table(wh, profile_days(wh), []), [], include_standard, include_custom,
                     min_count).select("company_name", "family", "rank")


def profiled_windows(wh, req: DataFrame) -> DataFrame:
    """Profile each (request, company, range), pick families, load their windows.

    ``req``: request_id, company_name, start_date, end_date, chunk,
    newest_first.  One row per (request_id, company_name, family, window).
    """
    fams = recommend(range_profile(wh, req), ["request_id"])
    todo = fams.join(req, ["request_id", "company_name"]).withColumnRenamed("family", "voucher_type")
    # Windows are read many times; kept, the profile before them is planned and computed once.
    return window_loads(wh, keep(todo.select("request_id", "rank", "company_name", "voucher_type", "start_date",
                                             "end_date", "chunk", "newest_first")))


def family_totals(windows: DataFrame) -> DataFrame:
    """Per (request_id, company_name, family): windows, successes, failures, saved."""
    return (windows.groupBy("request_id", "company_name", f("voucher_type").alias("family"), "rank").agg(
        F.count_if(f("window_no") > 0).cast("bigint").alias("windows"),
        F.count_if(f("status") == "success").cast("bigint").alias("succeeded"),
        F.count_if(f("status") == "failed").cast("bigint").alias("failed"),
        F.sum("saved").cast("bigint").alias("saved")))


def ranges_to_profile(wh) -> DataFrame:
    """Load requests for all families of one company over a range with both dates."""
    return (_company_requests(wh).where(f("voucher_type").isNull() & f("from_date").isNotNull()
                                       & f("to_date").isNotNull())
           .select("request_id", "company_name", f("from_date").alias("start_date"), f("to_date").alias("end_date"),
                   F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS)).alias("chunk"), "newest_first"))


def load_profiled_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile each requested range, then load only the families that occur."""
    wh = _wh(spark, base_dir)
    return family_totals(profiled_windows(wh, ranges_to_profile(wh))).select(
        "request_id", "family", "rank", "windows", "succeeded", "saved")


def select_company_family_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fiscal-year companies each load request's selector means."""
    wh = _wh(spark, base_dir)
    return select_company_family(wh.table("load_requests"), fiscal_years(wh), AS_OF)


def family_members(wh) -> DataFrame:
    """The companies each request's selector means, numbered in year order, with their fiscal range."""
    lr = wh.table("load_requests")
    sel = select_company_family(lr, fiscal_years(wh), AS_OF)
    fy = fiscal_years(wh).select("company_name", "has_suffix", "start_year", "fy_start", "load_end")
    mem = (sel.join(fy, "company_name", "left")
           .join(lr.select("request_id", F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS)).alias("chunk"),
                           "newest_first"), "request_id"))
    w = Window.partitionBy("request_id").orderBy(f("start_year").asc_nulls_last(), "company_name")
    mem = mem.withColumn("member_no", F.when(f("company_name").isNotNull(), F.row_number().over(w)).cast("int"))
    return mem


def member_years(members: DataFrame) -> DataFrame:
    """One load range per fiscal-year company."""
    return members.where(f("has_suffix")).select("request_id", "company_name", f("fy_start").alias("start_date"),
                                                 f("load_end").alias("end_date"), "chunk", "newest_first")


def same_loads(members: DataFrame) -> DataFrame:
    """(request_id, load_id): requests for the same companies in the same windows share the first one's id.

    A request means one company per fiscal year, so its list of members stays short.
    """
    asked = members.groupBy("request_id").agg(F.struct(
        F.first("chunk"), F.coalesce(F.first("newest_first"), F.lit(False)), F.array_sort(F.collect_set("company_name"))).alias("load"))
    first = asked.groupBy("load").agg(F.min("request_id").alias("load_id"))
    return asked.join(first, "load").select("request_id", "load_id")


def load_company_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fiscal-year member of each selected family, loaded over its own year.

    Requests that mean the same load are answered by one.
    """
    wh = _wh(spark, base_dir)
    wanted = keep(family_members(wh))
    wanted = keep(wanted.join(same_loads(wanted), "request_id"))
    mem = wanted.where("request_id = load_id")
    windows = keep(profiled_windows(wh, member_years(mem)))
    loads = family_totals(windows)
    per = loads.groupBy("request_id", "company_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("families"), F.sum("saved").cast("bigint").alias("saved"),
        F.sum("failed").alias("failed_windows"))
    # Ownership: a GUID saved by several members ends with the latest start
    # year, then the latest record.
    recs = (wh.accepted_records(["vouchers_collection_range"]).where(f("guid") != "")
            .select("company_name", "voucher_type", "voucher_date", "guid", "created_at", "payload_id"))
    saved = (windows.where(f("status") == "success")
             .transform(window_days).join(recs, ["company_name", "voucher_type", "voucher_date"])
             .join(fiscal_years(wh).select("company_name", "start_year"), "company_name"))
    owner = (saved.groupBy("request_id", "guid")
             .agg(F.max_by("company_name", F.struct("start_year", "created_at", "payload_id")).alias("company_name"))
             .groupBy("request_id", "company_name").agg(F.count(F.lit(1)).cast("bigint").alias("owned")))
    key = ["load_id", "company_name"]
    out = (wanted.join(per.withColumnRenamed("request_id", "load_id"), key, "left")
           .join(owner.withColumnRenamed("request_id", "load_id"), key, "left"))
    status = (F.when(f("company_name").isNull(), "no_match").when(~f("has_suffix"), "no_fiscal_year")
              .when(F.coalesce("failed_windows", F.lit(0)) > 0, "failed").otherwise("success"))
    return out.select(
        "request_id", "company_name", "member_no", F.when(f("has_suffix"), f("fy_start")).alias("start_date"),
        F.when(f("has_suffix"), f("load_end")).alias("end_date"),
        F.coalesce("families", F.lit(0)).cast("bigint").alias("families"),
        F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved"),
        F.coalesce("owned", F.lit(0)).cast("bigint").alias("owned"), status.alias("status"))


# ---------------------------------------------------------------- control tables

def merge_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """One checkpoint per entity and company from the load events."""
    return M.merge_checkpoints(_wh(spark, base_dir).table("load_events"))


def merge_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run-log row per run from its start and finish events."""
    return M.merge_run_log(_wh(spark, base_dir).table("load_events"))


# ---------------------------------------------------------------- replays and child tables

def replay_export_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single saved export files replayed by kind: one status and record count per request."""
    r = _wh(spark, base_dir).replays.where(f("step") == 0)
    return r.select("request_id", "kind", "path", "company_name", "status", "rows")


def load_export_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole export folders replayed file by file in load order, masters first."""
    r = _wh(spark, base_dir).replays.where(f("step") > 0)
    return r.select("request_id", f("step").cast("int").alias("step"), "kind", "path", "status", "rows")


def replayed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every replayed file archived as a payload: 'replay:<kind>' and 'FILE://<path>'."""
    from ledgerlake.sources.exports import decode_export
    wh = _wh(spark, base_dir)
    r = wh.replays.where(f("status") != "missing_file").where(f("status") != "unknown_kind")
    files = wh.table("export_files").select("path", "content")
    return r.join(files, "path").select(
        "request_id", "step", F.concat(F.lit("replay:"), f("kind")).alias("request_type"),
        F.concat(F.lit("FILE://"), f("path")).alias("request_xml"), "company_name",
        decode_export("content").alias("response_xml"), "created_at")


def child_tables(nested: DataFrame, *more: str) -> dict:
    """The three child tables of nested vouchers, keyed by (guid, line number), with the columns ``more``."""
    from ledgerlake.plans.extraction import last_per_head
    gst_json = F.to_json(F.map_from_entries(F.array_sort(F.transform(
        last_per_head(f("l.gst_rates")), lambda g: F.struct(g["duty_head"], g["rate"])))))
    return {
        "voucher_inventory_entries": nested.select("guid", *more, F.posexplode("inventory").alias("i", "l")).select(
            "guid", *more, (f("i") + 1).alias("line_no"), "l.item_name", "l.quantity", "l.uom", "l.rate", "l.amount",
            "l.hsn", "l.ledger_name", "l.ledger_amount", "l.is_deemed_positive", gst_json.alias("gst_rates_json")),
        "voucher_ledger_entries": nested.select("guid", *more, F.posexplode("ledger").alias("i", "l")).select(
            "guid", *more, (f("i") + 1).alias("line_no"), "l.ledger_name", "l.amount", "l.is_deemed_positive",
            "l.is_party_ledger", "l.tax_rate", F.to_json("l.bills").alias("bill_allocations_json"),
            F.to_json("l.banks").alias("bank_allocations_json")),
        "voucher_unknown_sections": nested.select("guid", *more, F.posexplode("unknown").alias("i", "u")).select(
            "guid", *more, (f("i") + 1).alias("section_no"), f("u.tag").alias("section_tag"),
            f("u.xml").alias("section_xml")),
    }
