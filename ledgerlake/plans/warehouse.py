"""The warehouse: stages shared by the load jobs and the reports.

A ``Warehouse`` reads the raw tables of one folder and derives, lazily and
once per Spark application, the expensive shared stages: the shredded voucher
archive, payload verdicts, the loaded masters and types, the resolved base
types and the voucher tables.  Every stage is a DataFrame built from the raw
tables, so its cost grows with them; only the shredded archives are kept
(checkpointed or persisted) because several jobs read them.

Ordering rule used by every merge: a later (created_at, payload_id, record
position) wins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import rules as R
from ledgerlake.operators import extract as X
from ledgerlake.operators.hierarchy import attach_base_type, resolve_base_type, scope_voucher_types
from ledgerlake.plans.stage import keep
from ledgerlake.sources.exports import BUNDLE_FILES, decode_export, replay_files, with_contents
from ledgerlake.sources.folders import fingerprint
from ledgerlake.sources.payloads import shred_payloads
from ledgerlake.sources.tables import read_table

f = F.col
_CACHE: dict = {}

FULL_LOAD_TYPES = ["vouchers_collection_range", "vouchers_daybook"]
PROFILE_TYPE = "voucher_profile_collection_range"

# Master tables and the replay kind / record tag that feeds each.
MASTER_TABLES = ["groups", "ledgers", "stock_groups", "stock_items", "units", "godowns",
                 "cost_centres", "voucher_types"]
REPLAY_TABLE = {
    ("masters", "GROUP"): "groups", ("masters", "LEDGER"): "ledgers",
    ("stock-groups", "STOCKGROUP"): "stock_groups", ("stock-items", "STOCKITEM"): "stock_items",
    ("stock-item-balances", "STOCKITEM"): "stock_items", ("units", "UNIT"): "units",
    ("godowns", "GODOWN"): "godowns", ("cost-centres", "COSTCENTRE"): "cost_centres",
    ("voucher-types", "VOUCHERTYPE"): "voucher_types",
}
REPLAYED_VOUCHERS = "replay:vouchers"
# The request types whose responses hold the same records as a replayed file of each kind.
REPLAYED_AS = {
    "masters": ["groups", "ledgers"], "stock-groups": ["stock_groups"], "stock-items": ["stock_items"],
    "stock-item-balances": ["stock_item_balances"], "units": ["units"], "godowns": ["godowns"],
    "cost-centres": ["cost_centres"], "voucher-types": ["voucher_types"],
}


EXTRACT = {
    "groups": X.extract_groups, "ledgers": X.extract_ledgers, "stock_groups": X.extract_stock_groups,
    "stock_items": X.extract_stock_items, "stock_balances": X.extract_stock_balances, "units": X.extract_units,
    "godowns": X.extract_godowns, "cost_centres": X.extract_cost_centres, "voucher_types": X.extract_voucher_types,
}


def warehouse(spark: SparkSession, base_dir: str) -> "Warehouse":
    """The memoised warehouse of ``base_dir`` as it now is, for this Spark application."""
    key = (spark.sparkContext.applicationId, base_dir, fingerprint(spark, base_dir))
    if key not in _CACHE:
        _CACHE[key] = Warehouse(spark, base_dir)
    return _CACHE[key]


def latest(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` (a 'latest wins' upsert).

    ``max_by`` is a declarative aggregate, so Spark combines map-side before
    the shuffle: a key repeated many times (a hot GUID or company) is reduced
    inside each task instead of being shipped whole to one reducer.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_w"))
            .select(*keys, "_w.*"))


class Warehouse:
    # Whether kept stages are checkpointed (when a checkpoint folder is set).
    durable = True

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame, small: bool = False, by: str | None = None) -> DataFrame:
        """Keep a stage; small derived stages are only persisted, since they
        recompute cheaply from the stored parse stages."""
        out = keep(df, self.durable and not small, by)
        self._kept.append(out)
        return out

    def release(self) -> None:
        """Drop every stage this warehouse kept in memory or on executor disk."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # ------------------------------------------------------------ payloads

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("payloads")

    @cached_property
    def voucher_shred(self) -> DataFrame:
        """Every voucher payload parsed once: verdict, typed records, window check."""
        return self._keep(X.voucher_rows(X.voucher_payloads(self.payloads)), by="request_type")

    @cached_property
    def voucher_status(self) -> DataFrame:
        return self.voucher_shred.drop("recs")

    @cached_property
    def voucher_records(self) -> DataFrame:
        """Typed voucher records of usable payloads (all six request types)."""
        return X.voucher_records(self.voucher_shred)

    @cached_property
    def date_check(self) -> DataFrame:
        """Date-window verdict per usable voucher payload."""
        return self.voucher_status.where("usable").select("payload_id", "records", "missing", "bad_dates", "passed")

    @cached_property
    def payload_verdict(self) -> DataFrame:
        """Every voucher payload with status, date verdict and acceptance."""
        return self.voucher_status

    def accepted_records(self, request_types: list[str] | None = None) -> DataFrame:
        """Records of accepted payloads (usable and inside their window)."""
        recs = self.voucher_records.where("accepted")
        if request_types is not None:
            recs = recs.where(f("request_type").isin(request_types))
        return recs

    # ------------------------------------------------------------ companies and masters

    @cached_property
    def master_shred(self) -> DataFrame:
        """Company-list, master and voucher-type payloads parsed once: verdict plus records."""
        return self._keep(X.shred_masters(self.payloads), by="request_type")

    @cached_property
    def source_status(self) -> DataFrame:
        """Source-error verdict of every payload, from the two parsed stages."""
        from ledgerlake.sources.payloads import detect_source_errors
        cols = ["payload_id", "request_type", "company_name", "status", "line_error"]
        known = R.VOUCHER_REQUEST_TYPES + X.MASTER_PAYLOAD_TYPES
        other = detect_source_errors(self.payloads.where(~f("request_type").isin(known)))
        return (self.voucher_status.select(*cols).unionByName(self.master_shred.select(*cols))
                .unionByName(other.select(*cols)))

    @cached_property
    def company_records(self) -> DataFrame:
        return self._keep(X.extract_companies(self.master_shred), small=True)

    @cached_property
    def companies(self) -> DataFrame:
        """load_companies: newest record per trimmed name."""
        recs = self.company_records
        cols = ["formal_name", "currency_code", "country", "state_name", "pincode", "phone",
                "email", "gstn", "income_tax_number", "created_at"]
        out = latest(recs, ["name"], ["created_at", "payload_id", "record_pos"], cols)
        return out.withColumnRenamed("created_at", "last_synced_at")

    @cached_property
    def company_names(self) -> DataFrame:
        return self._keep(self.companies.select(f("name").alias("company_name")), small=True)

    # ------------------------------------------------------------ replays

    @cached_property
    def replays(self) -> DataFrame:
        """Each single-file and bundle replay request, file by file, parsed once.

        Columns: request_id, step (0 for single files), kind, path,
        company_name, created_at, status, rows, named, file_company.
        """
        req = self.table("replay_requests")
        single = (req.where(f("kind") != "bundle")
                  .select("request_id", F.lit(0).alias("step"), "kind", "path", "company_name",
                          f("requested_at").cast("timestamp_ntz").alias("created_at")))
        steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("file"), F.lit(k).alias("kind"))
                          for i, (n, k) in enumerate(BUNDLE_FILES)])
        bundles = (req.where(f("kind") == "bundle")
                   .select("request_id", "path", "company_name", "requested_at",
                           F.explode(steps).alias("s"))
                   .select("request_id", f("s.step").alias("step"), f("s.kind").alias("kind"),
                           F.concat(f("path"), F.lit("/"), f("s.file")).alias("path"), "company_name",
                           f("requested_at").cast("timestamp_ntz").alias("created_at")))
        return self._keep(replay_files(with_contents(single.unionByName(bundles), self.table("export_files"))))

    @cached_property
    def replayed_masters(self) -> DataFrame:
        """Master rows from ok replays: one per (table, company, name) record, in order."""
        r = self.replays.where(f("status") == "ok")
        recs = r.select("request_id", "step", "kind", "created_at",
                        F.coalesce("company_name", F.lit("")).alias("company_name"),
                        F.posexplode("named").alias("record_pos", "n"))
        table = F.lit(None).cast("string")
        for (kind, tag), name in REPLAY_TABLE.items():
            table = F.when((f("kind") == kind) & (f("n.tag") == tag), F.lit(name)).otherwise(table)
        return recs.select("request_id", "step", "created_at", "company_name", table.alias("master_table"),
                           f("n.name").alias("name"), f("n.parent").alias("parent"),
                           f("n.numbering_method").alias("numbering_method"), "record_pos"
                           ).where(f("master_table").isNotNull())

    def _replayed_files(self, chosen: DataFrame, request_type) -> DataFrame:
        """The chosen replays as payload rows, numbered by their own ids, with the decoded file as response."""
        none = F.lit(None)
        return chosen.join(self.table("export_files").select("path", "content"), "path").select(
            f("id").alias("payload_id"), none.cast("bigint").alias("run_id"), request_type.alias("request_type"),
            "company_name", none.cast("string").alias("voucher_type"), none.cast("date").alias("from_date"),
            none.cast("date").alias("to_date"), "created_at", decode_export("content").alias("response_xml"))

    @cached_property
    def replayed_vouchers(self) -> DataFrame:
        """Named voucher records, with lines and base type, of day-book files replayed without error.

        They have the columns of ``voucher_records``; payload_id is the replay's request_id.
        """
        ok = self.replays.where((f("kind") == "vouchers") & (f("status") == "ok")).withColumn("id", f("request_id"))
        files = self._replayed_files(ok, F.lit(REPLAYED_VOUCHERS))
        recs = X.voucher_records(self._keep(X.voucher_rows(X.voucher_payloads(files, [REPLAYED_VOUCHERS]))))
        recs = recs.where(f("guid") != "")
        companies = recs.select("company_name").distinct()
        scoped = scope_voucher_types(self.type_table, companies).join(companies, "company_name", "left_semi")
        return attach_base_type(recs, resolve_base_type(recs.select("company_name", "voucher_type_name"), scoped))

    @cached_property
    def replayed_master_shred(self) -> DataFrame:
        """Master files replayed without error, parsed with all their fields; a list of accounts gives two rows."""
        types = F.create_map(*[x for kind, names in REPLAYED_AS.items()
                               for x in (F.lit(kind), F.array(*[F.lit(n) for n in names]))])
        ok = (self.replays.where((f("kind") != "vouchers") & (f("status") == "ok"))
              .withColumn("id", f("request_id") * 100 + f("step")).withColumn("as_type", F.explode(types[f("kind")])))
        return self._keep(shred_payloads(self._replayed_files(ok, f("as_type")), X.MASTER_DOC))

    # ------------------------------------------------------------ voucher types

    @cached_property
    def voucher_type_records(self) -> DataFrame:
        """Voucher-type records that load: named and with child elements."""
        return X.extract_voucher_types(self.master_shred).where("has_children").drop("has_children")

    @cached_property
    def voucher_types_loaded(self) -> DataFrame:
        """load_voucher_types: newest record per (company, name) from payloads."""
        recs = self.voucher_type_records.withColumn("company_name", F.coalesce("company_name", F.lit("")))
        out = latest(recs, ["company_name", "name"], ["created_at", "payload_id", "record_pos"],
                     ["parent", "numbering_method", "created_at"])
        return out.withColumnRenamed("created_at", "last_synced_at")

    @cached_property
    def type_table(self) -> DataFrame:
        """Voucher types from payloads and replayed files, merged per (company, name)."""
        a = self.voucher_type_records.select(
            F.coalesce("company_name", F.lit("")).alias("company_name"), "name", "parent",
            "numbering_method", "created_at", F.lit(0).alias("src"), f("payload_id").alias("src_id"),
            f("record_pos").cast("int").alias("record_pos"))
        b = self.replayed_masters.where(f("master_table") == "voucher_types").select(
            "company_name", "name", "parent", "numbering_method", "created_at", F.lit(1).alias("src"),
            (f("request_id") * 100 + f("step")).alias("src_id"), f("record_pos").cast("int"))
        return latest(a.unionByName(b), ["company_name", "name"],
                      ["created_at", "src", "src_id", "record_pos"], ["parent", "numbering_method"])

    @cached_property
    def scoped_types(self) -> DataFrame:
        return self._keep(scope_voucher_types(self.type_table, self.company_names), small=True)

    @cached_property
    def base_types(self) -> DataFrame:
        """Base type of every (company, type name) used by a voucher or defined."""
        starts = (self.voucher_records.select("company_name", "voucher_type_name")
                  .unionByName(self.scoped_types.select("company_name", f("name").alias("voucher_type_name")))
                  .distinct())
        return self._keep(resolve_base_type(starts, self.scoped_types), small=True)

    def with_base_type(self, df: DataFrame) -> DataFrame:
        return attach_base_type(df.drop("base_voucher_type") if "base_voucher_type" in df.columns else df,
                                self.base_types)

    # ------------------------------------------------------------ vouchers

    VOUCHER_COLS = ["company_name", "voucher_type_name", "voucher_date", "voucher_number", "party_name",
                    "narration", "party_gstin", "place_of_supply", "remote_id", "voucher_key", "master_id",
                    "is_cancelled", "is_optional", "inventory", "ledger", "unknown",
                    "created_at", "payload_id", "voucher_pos", "request_type"]

    @cached_property
    def vouchers(self) -> DataFrame:
        """load_vouchers: newest accepted full record per GUID, lines included."""
        recs = self.accepted_records(FULL_LOAD_TYPES).where(f("guid") != "")
        won = latest(recs, ["guid"], ["created_at", "payload_id", "voucher_pos"], self.VOUCHER_COLS)
        return self._keep(self.with_base_type(won))

    @cached_property
    def legacy_upgraded(self) -> DataFrame:
        from ledgerlake.operators.merge import upgrade_table_schema
        return upgrade_table_schema(self.table("legacy_vouchers"))

    @cached_property
    def voucher_store(self) -> DataFrame:
        """Legacy vouchers with every accepted voucher payload applied in order.

        Header-only (profile) records overwrite the header and keep lines;
        other records replace header and lines.  One row per GUID.
        """
        from ledgerlake.operators.merge import apply_voucher_events
        recs = self.accepted_records().where(f("guid") != "")
        return self._keep(apply_voucher_events(self.legacy_upgraded, self.with_base_type(recs)))

    # ------------------------------------------------------------ masters

    @cached_property
    def master_run_ok(self) -> DataFrame:
        """Masters runs that apply: all payloads usable, groups and ledgers named."""
        st = self.master_shred.where(f("request_type").isin(R.MASTER_REQUEST_TYPES)).select("run_id", "status")
        named = (X.master_records(self.master_shred, "groups").select("run_id")
                 .unionByName(X.master_records(self.master_shred, "ledgers").select("run_id")).distinct()
                 .withColumn("has_named", F.lit(True)))
        runs = st.groupBy("run_id").agg(F.bool_and(f("status") == "ok").alias("all_usable"))
        return (runs.join(named, "run_id", "left")
                .select("run_id", (f("all_usable") & F.coalesce("has_named", F.lit(False))).alias("applies")))

    @cached_property
    def loaded_masters(self) -> DataFrame:
        """The seven merged master tables as (master_table, company_name, name, parent, guid)."""
        from ledgerlake.plans.loads import master_keys
        return self._keep(master_keys(self), small=True)

    def master_rows(self, kind: str) -> DataFrame:
        """Typed records of one master kind from masters runs that apply."""
        sh = self.master_shred.join(self.master_run_ok.where("applies").select("run_id"), "run_id", "left_semi")
        return EXTRACT[kind](sh).withColumn("company_name", F.coalesce("company_name", F.lit("")))

    def loaded_master_rows(self, kind: str) -> DataFrame:
        """``master_rows``; for voucher types, which no masters run holds, all that load."""
        rows = self.voucher_type_records if kind == "voucher_types" else self.master_rows(kind)
        return rows.withColumn("company_name", F.coalesce("company_name", F.lit("")))

    def stored_master_rows(self, kind: str) -> DataFrame:
        """``loaded_master_rows`` and the records of replayed files."""
        loaded = self.loaded_master_rows(kind)
        table = "stock_items" if kind == "stock_balances" else kind
        counted = (self.replayed_masters.where(f("master_table") == table)
                   .select((f("request_id") * 100 + f("step")).alias("payload_id"), "name"))
        replayed = EXTRACT[kind](self.replayed_master_shred).join(counted, ["payload_id", "name"], "left_semi")
        return (loaded.unionByName(replayed.select(*loaded.columns))
                .withColumn("company_name", F.coalesce("company_name", F.lit(""))))
