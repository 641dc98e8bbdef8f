"""Merges as pure functions: (target, batch) -> new target.

Nothing is updated in place.  Each merge is one aggregation on its key (with
map-side combining) and at most one outer join to the target, so the result
can be written to a new directory and swapped in atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import rules as R

f = F.col
PROFILE_TYPE = "voucher_profile_collection_range"
# The request type that rows of the old vouchers table get beside received records.
OLD_TABLE = "old table"

HEADER_FIELDS = ["company_name", "voucher_type_name", "base_voucher_type", "voucher_date",
                 "voucher_number", "party_name", "narration", "party_gstin", "place_of_supply",
                 "remote_id", "voucher_key", "master_id", "is_cancelled", "is_optional"]
LINE_FIELDS = ["inventory", "ledger", "unknown"]


def upgrade_table_schema(legacy: DataFrame) -> DataFrame:
    """Old-layout voucher rows in the current layout; nothing dropped or trimmed."""
    return legacy.select(
        "id", "guid", "company_name", "voucher_type_name", "base_voucher_type",
        R.iso_date(f("voucher_date")).alias("voucher_date"),
        "voucher_number", "party_name", "narration", "party_gstin", "place_of_supply",
        F.lit(None).cast("string").alias("remote_id"),
        F.lit(None).cast("string").alias("voucher_key"),
        F.lit(None).cast("string").alias("master_id"),
        "is_cancelled", "is_optional",
        f("last_synced_at").cast("timestamp_ntz").alias("last_synced_at"),
    )


def voucher_order():
    """When a voucher record counts: after the old table, by time, replayed files last, then by payload and place."""
    return F.struct((f("request_type") != OLD_TABLE).alias("received"), "created_at",
                    f("request_type").startswith("replay:").alias("replayed"),
                    f("payload_id").cast("bigint").alias("payload_id"), f("voucher_pos").cast("int").alias("voucher_pos"))


def _empty(dtype: T.DataType):
    return F.array().cast(dtype)


def apply_voucher_events(target: DataFrame, events: DataFrame, header_only: list[str] | None = None,
                         header: list[str] = HEADER_FIELDS) -> DataFrame:
    """Apply voucher records to the upgraded target, latest first per GUID.

    Every event overwrites the header (company included).  Events whose
    request_type is in ``header_only`` keep the lines; the others replace all
    three child lists, even with empty ones.  Target rows without events stay
    as they are, with no lines.  ``events`` must carry base_voucher_type.
    Of records received at the same time, those of replayed files come last.
    ``header`` names the fields that move with the header.
    """
    header_only = [PROFILE_TYPE] if header_only is None else header_only
    seq = voucher_order()
    full = ~f("request_type").isin(header_only) if header_only else F.lit(True)
    batch = events.groupBy("guid").agg(
        F.max_by(F.struct(*header), seq).alias("h"),
        F.max_by(F.struct(*LINE_FIELDS), F.when(full, seq)).alias("l"),
    )
    line_types = {c: events.schema[c].dataType for c in LINE_FIELDS}
    tgt = (target.groupBy("guid")
           .agg(F.max_by(F.struct(*header), F.struct("last_synced_at", "id")).alias("t")))
    joined = tgt.join(batch, "guid", "full_outer")
    in_batch = f("h").isNotNull()
    cols = [F.when(in_batch, f(f"h.{c}")).otherwise(f(f"t.{c}")).alias(c) for c in header]
    cols += [F.coalesce(f(f"l.{c}"), _empty(t)).alias(c) for c, t in line_types.items()]
    out = joined.select("guid", *cols, F.when(in_batch, "batch").otherwise("target").alias("origin"))
    return out.select("*", F.size("inventory").cast("bigint").alias("n_inventory"),
                      F.size("ledger").cast("bigint").alias("n_ledger"),
                      F.size("unknown").cast("bigint").alias("n_unknown"))


COMPANY_FIELDS = ["formal_name", "currency_code", "country", "state_name", "pincode", "phone", "email", "gstn",
                  "income_tax_number"]


def merge_companies(records: DataFrame, touches: DataFrame | None, fields: list[str]) -> DataFrame:
    """Company list records upserted by name; masters loads, if any, only touch.

    ``records``: name, fields..., created_at, payload_id, record_pos.
    ``touches``: name, created_at, payload_id.
    """
    ev = records.select("name", *fields, "created_at", "payload_id", "record_pos", F.lit(True).alias("is_record"))
    if touches is not None:
        ev = ev.unionByName(touches.select("name", *[F.lit(None).cast("string").alias(c) for c in fields],
                                           "created_at", "payload_id", F.lit(0).cast("int").alias("record_pos"),
                                           F.lit(False).alias("is_record")))
    seq = F.struct("created_at", "payload_id", "record_pos")
    agg = ev.groupBy("name").agg(
        F.max_by(F.struct(*fields), F.when(f("is_record"), seq)).alias("r"),
        F.max("created_at").alias("last_synced_at"))
    return agg.select("name", *[F.coalesce(f(f"r.{c}"), F.lit("")).alias(c) for c in fields], "last_synced_at")


def merge_masters(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Latest row per (company_name, name) wins whole; last_synced_at is its time."""
    seq = F.struct("created_at", "payload_id", "record_pos")
    agg = rows.groupBy("company_name", "name").agg(F.max_by(F.struct(*cols, "created_at"), seq).alias("w"))
    return agg.select("company_name", "name", *[f(f"w.{c}") for c in cols],
                      f("w.created_at").alias("last_synced_at"))


ITEM_FIELDS = ["base_units", "opening_balance", "opening_quantity", "opening_rate", "hsn_code",
               "gst_applicable", "guid"]
BALANCE_FIELDS = ["closing_quantity", "closing_uom", "closing_rate", "closing_value"]


def merge_stock_balances(items: DataFrame, balances: DataFrame) -> DataFrame:
    """Partial-column upsert: items set item fields, balances set closing fields."""
    def pad(df, present, kind):
        cols = [f(c) if c in present else F.lit(None).alias(c) for c in ITEM_FIELDS + BALANCE_FIELDS]
        return df.select("company_name", "name", "parent", "created_at", "payload_id", "record_pos",
                         *cols, F.lit(kind).alias("kind"))
    schema_src = {c: t for c, t in [(x.name, x.dataType) for x in items.schema] + [(x.name, x.dataType) for x in balances.schema]}
    ev = pad(items, ITEM_FIELDS, "item").unionByName(pad(balances, BALANCE_FIELDS, "balance"))
    ev = ev.select(*[f(c).cast(schema_src[c]) if c in schema_src else f(c) for c in ev.columns])
    seq = F.struct("created_at", "payload_id", "record_pos")
    agg = ev.groupBy("company_name", "name").agg(
        F.max_by("parent", seq).alias("parent"),
        F.max_by(F.struct(*ITEM_FIELDS), F.when(f("kind") == "item", seq)).alias("i"),
        F.max_by(F.struct(*BALANCE_FIELDS), F.when(f("kind") == "balance", seq)).alias("b"),
    )
    item_cols = []
    for c in ITEM_FIELDS:
        v = f(f"i.{c}")
        if c.startswith("opening_"):
            v = F.coalesce(v, F.lit(0.0))
        item_cols.append(v.alias(c))
    return agg.select("company_name", "name", "parent", *item_cols,
                      *[f(f"b.{c}").alias(c) for c in BALANCE_FIELDS])


def dedupe_events(events: DataFrame) -> DataFrame:
    """Load events delivered twice are identical rows with the same event_id."""
    return events.dropDuplicates(["event_id"])


# Run-log and checkpoint folds are written as partial aggregates that combine
# associatively (min/max over orderable structs), so a stream can fold each
# micro-batch into its state and end with exactly the batch answer; repeated
# identical events never change a min or a max.

def run_log_partials(events: DataFrame) -> DataFrame:
    finishing = f("status") != "running"
    return events.groupBy("run_id").agg(
        F.min(F.struct("ts", "event_id", "sync_type", "company_name")).alias("first"),
        F.min(F.when(f("status") == "running", f("ts"))).alias("started_running"),
        F.min("ts").alias("started_any"),
        F.max(F.when(finishing, F.struct("ts", "event_id", "status", "error_message", "row_count"))).alias("fin"),
    )


def combine_run_log(partials: DataFrame) -> DataFrame:
    return partials.groupBy("run_id").agg(
        F.min("first").alias("first"), F.min("started_running").alias("started_running"),
        F.min("started_any").alias("started_any"), F.max("fin").alias("fin"))


def finish_run_log(partials: DataFrame) -> DataFrame:
    return partials.select(
        "run_id", f("first.sync_type").alias("sync_type"), f("first.company_name").alias("company_name"),
        F.coalesce(f("fin.status"), F.lit("running")).alias("status"),
        F.coalesce("started_running", "started_any").cast("timestamp_ntz").alias("started_at"),
        f("fin.ts").cast("timestamp_ntz").alias("finished_at"),
        f("fin.error_message").alias("error_message"),
        f("fin.row_count").cast("bigint").alias("row_count"),
    )


def merge_run_log(events: DataFrame) -> DataFrame:
    """One row per run: first event's type and company, latest finish, or running."""
    return finish_run_log(run_log_partials(events))


def checkpoint_partials(events: DataFrame) -> DataFrame:
    ev = events.where(f("status") != "running")
    ok = f("status") == "success"
    return ev.groupBy(f("sync_type").alias("entity_type"), "company_name").agg(
        F.max(F.struct("ts", "event_id", "status", "error_message", "row_count")).alias("last"),
        F.max(F.when(ok, f("ts"))).alias("last_success_at"),
        F.max(F.when(ok, f("marker"))).alias("best_marker"),
        F.min(F.when(f("status") == "failed", f("from_date"))).alias("first_failed_from"),
    )


def combine_checkpoints(partials: DataFrame) -> DataFrame:
    return partials.groupBy("entity_type", "company_name").agg(
        F.max("last").alias("last"), F.max("last_success_at").alias("last_success_at"),
        F.max("best_marker").alias("best_marker"), F.min("first_failed_from").alias("first_failed_from"))


def finish_checkpoints(partials: DataFrame) -> DataFrame:
    marker = F.when(f("best_marker").isNull() | f("first_failed_from").isNull(), f("best_marker")).otherwise(
        F.least(f("best_marker"), F.date_sub("first_failed_from", 1)))
    return partials.select(
        "entity_type", "company_name",
        f("last_success_at").cast("timestamp_ntz").alias("last_success_at"),
        f("last.status").alias("last_sync_status"),
        f("last.error_message").alias("last_error_message"),
        f("last.row_count").cast("bigint").alias("last_row_count"),
        marker.alias("last_marker"),
        f("last.ts").cast("timestamp_ntz").alias("updated_at"),
    )


def merge_checkpoints(events: DataFrame) -> DataFrame:
    """One checkpoint per (entity, company) from finishing events.

    The marker never moves back and never passes the day before the earliest
    failed window of the key.
    """
    return finish_checkpoints(checkpoint_partials(events))
