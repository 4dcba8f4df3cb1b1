"""The merged request log kept by the streams: each logged request once.

A request is a log row with ``dump_seq`` ignored; rows equal in every other
column are one request, however many dumps deliver it.  The store holds each
request once, as Parquet partitioned by ``batch_id``, rows sorted by
``timestamp_day`` within each batch so that day filters skip row groups by
their statistics.  A batch with rows months late still writes one set of
files, not one small file per old day.

A micro-batch's new requests are its distinct rows absent from the rows of
the same days stored by *earlier* batches.  The batch then overwrites only
its own ``batch_id`` partition (dynamic partition overwrite, set on the
write itself).  A replayed batch therefore finds the same new rows and
rewrites the same partition, so a retry after a failure never stores a
request twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from campuslens.sources import fs


def request_fields(schema: StructType) -> StructType:
    """The columns that identify a request: all but ``dump_seq``."""
    return StructType([f for f in schema.fields if f.name not in ("dump_seq", "batch_id")])


def store_schema(schema: StructType) -> StructType:
    return StructType(request_fields(schema).fields
                      + [StructField("batch_id", IntegerType(), True)])


def write_partitions(df: DataFrame, path: str, partition_by: list[str],
                     sort_by: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df``; every other partition stays.

    A ``rebalance`` on the partition columns lets adaptive execution gather
    each partition's rows into few files, and split a heavy partition over
    several tasks instead of funnelling it through one.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def touched_days(df: DataFrame) -> list[str | None]:
    """Days present in a batch, a null day last; a short list bounded by the calendar."""
    days = [r[0] for r in df.select("timestamp_day").distinct().collect()]
    return sorted(days, key=lambda day: (day is None, day or ""))


def read_store(spark: SparkSession, store_dir: str, schema: StructType,
               days: list[str | None] | None = None) -> DataFrame:
    """Stored requests (with ``batch_id``), optionally only ``days``, which may hold null."""
    df = spark.read.schema(store_schema(schema)).parquet(store_dir)
    if days is None:
        return df
    chosen = F.col("timestamp_day").isin([day for day in days if day is not None])
    return df.where(chosen | F.col("timestamp_day").isNull() if None in days else chosen)


def store_new_requests(spark: SparkSession, batch: DataFrame, batch_id: int,
                       store_dir: str) -> tuple[DataFrame, list[str | None]]:
    """Add a batch's unseen requests to the store; return them and the days touched.

    Equality is null-safe over every column but ``dump_seq``.
    """
    cols = request_fields(batch.schema).fieldNames()
    days = touched_days(batch)
    if not days:
        return batch.select(*cols), days
    new = batch.select(*cols).dropDuplicates()
    if fs.exists(spark, store_dir):
        earlier = (read_store(spark, store_dir, batch.schema, days)
                   .where(F.col("batch_id") < batch_id).select(*cols))
        cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(earlier[c]) for c in cols])
        new = new.join(earlier, cond, "left_anti")
    write_partitions(new.withColumn("batch_id", F.lit(batch_id)), store_dir, ["batch_id"],
                     sort_by=["timestamp_day"])
    stored = (read_store(spark, store_dir, batch.schema, days)
              .where(F.col("batch_id") == batch_id).select(*cols))
    return stored, days
