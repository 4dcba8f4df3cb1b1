"""Exact ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def rank_in_groups(df: DataFrame, groups: list[str], order: list[str],
                   rank: str, seed: int = 0) -> DataFrame:
    """Add each row's rank from 0 in its group, in a seeded pseudo-random order.

    Rows are spread over hash buckets, ranked inside their bucket and moved up
    by the number of rows in earlier buckets, so one huge group is sorted by
    many tasks.  ``groups`` must not hold nulls.  Rows equal in ``order`` take
    neighbouring ranks.
    """
    spread = df.withColumn("_hash", F.xxhash64(F.lit(seed), *order)).withColumn(
        "_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = spread.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows")).select(
        *groups, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy("_hash", *order)
    return (spread.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(offsets, [*groups, "_bucket"])
            .withColumn(rank, (F.col("_before") + F.col("_inside")).cast("long"))
            .drop("_hash", "_bucket", "_before", "_inside"))
