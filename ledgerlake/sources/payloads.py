"""The payload archive: cleaning, source-error detection and shredding.

A payload is *usable* when it carries no source error message and its cleaned
text is well-formed XML.  Both are decided in the same pass that shreds its
records, so each response is parsed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import clean_xml, line_error
from ledgerlake.functions.xmlshred import Doc, shred

PAYLOAD_KEYS = [
    "payload_id", "run_id", "request_type", "company_name", "voucher_type",
    "from_date", "to_date", "created_at",
]


def clean_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload with the response rewritten to parse."""
    return payloads.select("payload_id", clean_xml("response_xml").alias("response_xml"))


def shred_payloads(payloads: DataFrame, doc: Doc, request_types: list[str] | None = None) -> DataFrame:
    """Shred cleaned responses; adds line_error, wellformed, usable, status, records.

    The request-type filter is applied before the scan reads the text, so it
    is pushed to Parquet.
    """
    src = payloads
    if request_types is not None:
        src = src.where(F.col("request_type").isin(request_types))
    keys = [c for c in PAYLOAD_KEYS if c in src.columns]
    prepared = src.select(*keys, line_error("response_xml").alias("line_error"),
                          clean_xml("response_xml").alias("xml"))
    out = shred(prepared, "xml", doc, keys + ["line_error"])
    status = (F.when(F.col("line_error").isNotNull(), F.lit("line_error"))
              .when(~F.col("wellformed"), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status).withColumn("usable", F.col("status") == "ok")


def detect_source_errors(payloads: DataFrame) -> DataFrame:
    """Status per payload: 'line_error', 'malformed' or 'ok'."""
    return shred_payloads(payloads, Doc()).select(
        "payload_id", "request_type", "company_name", "status", "line_error")


def quarantine(statuses: DataFrame) -> DataFrame:
    """Payloads that must not reach any merge, with their reason."""
    return (statuses.where(F.col("status") != "ok")
            .select("payload_id", "request_type", "company_name",
                    F.col("status").alias("reason"), "line_error"))


def archive_payloads(payloads: DataFrame) -> DataFrame:
    """Raw archive rows: every payload, hashed exactly as stored."""
    return payloads.select(
        F.col("payload_id").alias("id"),
        F.col("run_id").alias("sync_run_id"),
        "request_type", "company_name", "request_xml", "response_xml",
        F.sha2(F.col("response_xml"), 256).alias("response_sha256"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )
