"""As-of joins: each row with the version that was in force at its moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.stage import keep


def as_of_join(rows: DataFrame, versions: DataFrame, by: list[str], order: list[str], take: list[str],
               parts: int | None = None, later: bool = False) -> DataFrame:
    """``rows`` with the columns ``take`` of the last of ``versions`` that comes before each, null if none does.

    With ``later``, it is the first version that comes after the row.

    Both sides hold the columns ``by`` (null equals null) and ``order``; a
    version counts when its order is less (``later``: greater) than the row's. Both sides are sorted
    together once, by range, so a key with a third of the rows is spread over
    many tasks. A small table of the last version per key in each range passes
    it on to the later ranges.
    """
    parts = parts or max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    side = lambda df, row, version, at: df.select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], *[F.col(c).alias(f"_at{i}") for i, c in enumerate(order)],
        F.lit(at).alias("_side"), row.alias("_row"), version.alias("_version"))
    row_type = rows.select(F.struct(*rows.columns).alias("r")).schema["r"].dataType
    version_type = versions.select(F.struct(*take).alias("v")).schema["v"].dataType
    # Rows come before versions of the same moment, which do not count for them yet.
    both = side(rows, F.struct(*rows.columns), F.lit(None).cast(version_type), 0).unionByName(
        side(versions, F.lit(None).cast(row_type), F.struct(*take), 1))
    keys, times = [f"_by{i}" for i in range(len(by))], [F.col(f"_at{i}") for i in range(len(order))]
    moment = [*[t.desc() if later else t.asc() for t in times], F.col("_side").asc()]
    ranged = keep(both.repartitionByRange(parts, *keys, *moment).withColumn("_part", F.spark_partition_id()))
    so_far = Window.partitionBy("_part", *keys).orderBy(*moment).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = ranged.withColumn("_found", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_side") == 0)
    last = F.min_by if later else F.max_by
    ends = ranged.groupBy("_part", *keys).agg(last("_version", F.when(F.col("_side") == 1, F.struct(*times))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("_part").alias("_to"), *[F.col(k).alias(f"{k}_to") for k in keys],
                          F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null")
    same = F.col("_part") == F.col("_to")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_to"))
    found = F.coalesce("_found", "_carried")
    return here.join(carried, same, "left").select("_row.*", *[found[c].alias(c) for c in take])
