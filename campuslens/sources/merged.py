"""Merged forms of the request log, materialized once per version of its files.

Counting each logged request once takes a shuffle of whole rows.  Rather
than repeat that shuffle in every report, the log is merged once into a
table under the shared work folder, and reports read that table (skipping
row groups or partitions where they filter on them).  The same shuffle that
brings equal rows together also lays the table out by day or dump.  Two forms exist:

* :func:`merged_requests`: rows equal in every column but ``dump_seq`` are
  one request (re-deliveries count once), sorted by ``timestamp_day`` in each
  file; as a partition value an empty day would turn into a missing one;
* :func:`deduped_dumps`: rows equal in every column, ``dump_seq`` included,
  are one row (a re-delivery in a later dump stays), partitioned by
  ``dump_seq``.

The first grows by the new requests of added files; the second is keyed by a
fingerprint of the source files and built afresh when they change.  Both are
written as versioned tables, so a failed build never leaves a half-written
table in use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from campuslens.session import work_dir
from campuslens.sources import fs, state
from campuslens.sources.tables import table_path

# Compressed source bytes merged by one task; in memory its rows take about ten times as much.
RANGE_BYTES = 16 << 20


def distinct_in_ranges(rows: DataFrame, column: str, source_bytes: int) -> DataFrame:
    """Rows equal in every column merged into one (nulls equal), in ranges of ``column``.

    Whole rows move once.  A hash of the row splits a frequent value's range, and
    ranges grow in number with the size of the source files, so each one is merged
    in memory.  Few log rows repeat, so merging before the shuffle would only fill
    memory and spill.
    """
    hashed = rows.withColumn("row_hash", F.xxhash64(*(f"`{name}`" for name in rows.columns)))
    ranges = source_bytes // RANGE_BYTES
    count = [ranges] if ranges > int(rows.sparkSession.conf.get(
        "spark.sql.shuffle.partitions")) else []
    return hashed.repartitionByRange(*count, column, "row_hash").dropDuplicates().drop("row_hash")


def materialized(spark: SparkSession, source: str, name: str,
                 build: Callable[[DataFrame], DataFrame], schema: StructType | None = None,
                 partition_by: str | None = None) -> DataFrame:
    """``build`` applied to the table at ``source``, written once per version of its files.

    Later calls with unchanged source files read the written table.
    ``schema`` declares the stored columns, so partition values keep their
    types on the way back; ``build`` keeps rows of one partition value together.
    """
    path = work_dir(spark, name, source=fs.fingerprint(spark, source))
    version = state.latest_version(spark, path)
    if version is None:
        table = build(spark.read.parquet(source))
        version = state.write_state(spark, path, table, applied=[],
                                    partition_by=[partition_by] if partition_by else None)
    return state.read_version(spark, path, version, schema)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values, equal just for rows equal in every column (nulls equal)."""
    def part(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        text = (F.unix_micros(value) if field.dataType == TimestampType() else value).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*(part(field) for field in df.schema.fields)), 256))


def merged_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request of ``<root>/requests.parquet`` once.

    The first use merges the whole log.  When files have been added since, only
    their unseen requests are, as a further part beside the earlier ones; they are
    told by the stored digests, so no earlier row is read whole or written again.
    A file that was changed or removed has the log merged anew.
    """
    source = table_path(root, "requests")
    raw = spark.read.parquet(source)
    path = work_dir(spark, "request_log", source=source)
    files = fs.files_under(spark, source)
    known = dict(state.recorded(spark, path, "files"))
    version = state.latest_version(spark, path)
    parts = state.recorded(spark, path, "earlier") + [version]
    schema = raw.drop("dump_seq").schema
    if version is None or known != files:
        grown = version is not None and known.items() <= files.items()
        added = files
        if grown:
            added = {name: files[name] for name in files.keys() - known.keys()}
            raw = spark.read.schema(raw.schema).option("basePath", source).parquet(*sorted(added))
        new = distinct_in_ranges(raw.drop("dump_seq"), "timestamp_day", fs.total_size(added))
        new = new.withColumn("row_digest", row_digest(new))
        if grown:
            stored = spark.read.parquet(*(state.data_dir(spark, path, part) for part in parts))
            new = new.join(stored.select("row_digest"), "row_digest", "left_anti").hint(
                "rebalance", "timestamp_day")
        earlier = parts if grown else []
        new = new.sortWithinPartitions("timestamp_day")
        parts = earlier + [state.write_state(spark, path, new, applied=[], extra={
            "files": sorted(files.items()), "earlier": earlier})]
    return spark.read.schema(schema).parquet(
        *(state.data_dir(spark, path, part) for part in parts))


def deduped_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Each dump's rows with exact repeats merged, built on first use."""
    source = table_path(root, "requests")
    return materialized(spark, source, "deduped_dumps", lambda r: distinct_in_ranges(
        r, "dump_seq", fs.total_size(fs.files_under(spark, source))),
                        spark.read.parquet(source).schema, "dump_seq")
