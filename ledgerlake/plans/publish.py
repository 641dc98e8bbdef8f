"""Publishing the warehouse: every table in the relational layout, to files or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import loads as L
from ledgerlake.plans import reports as Rp
from ledgerlake.plans.stage import new_state_dir
from ledgerlake.plans.warehouse import warehouse
from ledgerlake.sources.payloads import archive_payloads

f = F.col


def published_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The relational layout: name -> DataFrame, child tables flattened from vouchers."""
    wh = warehouse(spark, base_dir)
    store = wh.voucher_store
    return {
        "companies": L.load_companies(spark, base_dir), **Rp.stored_masters(wh),
        "vouchers": store.drop("inventory", "ledger", "unknown"), **L.child_tables(store),
        "raw_payloads": archive_payloads(wh.payloads),
        "sync_runs": L.merge_run_log(spark, base_dir), "sync_checkpoints": L.merge_checkpoints(spark, base_dir),
    }


def publish_tables(spark: SparkSession, base_dir: str, out_dir: str, jdbc_url: str | None = None) -> list[str]:
    """Write every published table as Parquet under ``out_dir``, or to a JDBC database; returns their names.

    Each table goes to its own new directory (or new database table); an
    existing one is an error, so nothing published earlier is overwritten.
    Vouchers and their child tables come from the same voucher store and are
    written in the same run.
    """
    tables = published_tables(spark, base_dir)
    for name, df in tables.items():
        if jdbc_url:
            df.write.mode("errorifexists").jdbc(jdbc_url, name)
        else:
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
    return list(tables)


def write_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every table into a new folder of the shared storage; one row per table with its path and row count."""
    out_dir = new_state_dir(spark, "published")
    rows = []
    for name in publish_tables(spark, base_dir, out_dir):
        table = spark.read.parquet(f"{out_dir}/{name}")
        rows.append((name, f"{out_dir}/{name}", table.count(), ",".join(table.columns)))
    return spark.createDataFrame(rows, "table_name string, path string, row_count bigint, columns string")


def published_table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every table, then compare the rows of each published copy with the census."""
    published = write_tables(spark, base_dir).select("table_name", f("row_count").alias("rows"))
    census = Rp.table_census(spark, base_dir).select("table_name", f("rows").alias("census_rows"))
    return published.join(census, "table_name", "left").withColumn("matches", f("rows") == f("census_rows"))
