"""Running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def with_running_totals(df: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``sums``: its total over all earlier rows.

    Rows are range-partitioned by ``order`` and each partition is totalled
    once; a row's running total is the sum of the earlier partitions' totals
    plus the rows before it in its own partition. Only the table of partition
    totals (one row per partition) is broadcast. Rows that tie in the whole
    order are spread by a seeded random number, so repeated rows may fill any
    number of partitions. Nulls come first.
    """
    keyed = df.select("*", *[v.cast("long").alias(f"_add_{k}") for k, v in sums.items()], F.rand(7).alias("_tie"))
    by = [*order, "_tie"]
    ranged = stored(keyed.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()), "ranged")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(*[F.sum(f"_add_{k}").alias(f"_sum_{k}") for k in sums])
               .select("_part", *[F.coalesce(F.sum(f"_sum_{k}").over(earlier), F.lit(0)).alias(f"_base_{k}")
                                  for k in sums]))
    within = Window.partitionBy("_part").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    running = [(F.col(f"_base_{k}") + F.coalesce(F.sum(f"_add_{k}").over(within), F.lit(0))).alias(k) for k in sums]
    return ranged.join(F.broadcast(offsets), "_part").select(*df.columns, *running)
