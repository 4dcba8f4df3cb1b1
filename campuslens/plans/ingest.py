"""Getting exports in: the nightly dimension refresh, dump text, and Feather.

The nightly refresh reads each dimension dump with a declared schema, keeps
its allow-listed columns in order, and replaces the table's snapshot unless
the dump came in empty, in which case yesterday's snapshot stays.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType)

from campuslens.session import work_dir
from campuslens.sinks.snapshots import write_snapshot
from campuslens.sources.catalog import SNAPSHOT_FIELDS, snapshot_schema
from campuslens.sources.dumps import scan_dump
from campuslens.sources.feather import register_feather
from campuslens.sources.tables import table_path

DIMENSIONS = ["user_dim", "pseudonym_dim", "enrollment_term_dim", "course_dim",
              "enrollment_dim", "course_section_dim"]

REFRESH_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("row_count", LongType()),
    StructField("column_count", IntegerType()), StructField("written", BooleanType())])

ROUNDTRIP_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows_written", LongType()),
    StructField("rows_read", LongType()), StructField("identical", BooleanType())])


def read_dimension_dump(spark: SparkSession, dump_root: str, table: str,
                        fmt: str = "parquet", catalog: list[dict[str, str]] | None = None,
                        lenient: bool = False) -> DataFrame:
    """One dimension dump, read with a declared schema and cut to its allow-list.

    ``fmt='parquet'`` reads ``<dump_root>/<table>.parquet`` by column name;
    ``fmt='tsv'`` reads ``<dump_root>/<table>/`` as dump text bound by the
    ``catalog`` entries' positions.
    """
    fields = SNAPSHOT_FIELDS[table]
    if fmt == "parquet":
        df = spark.read.schema(snapshot_schema(table)).parquet(table_path(dump_root, table))
    elif fmt == "tsv":
        if catalog is None:
            raise ValueError("reading dump text needs the table's catalog entries")
        df = scan_dump(spark, os.path.join(dump_root, table), catalog, lenient)
    else:
        raise ValueError(f"unknown dump format {fmt!r}")
    return df.select(*fields)


def refresh_dimensions(spark: SparkSession, dump_root: str, snapshot_root: str | None = None,
                       tables: list[str] | None = None, fmt: str = "parquet",
                       catalogs: dict[str, list[dict[str, str]]] | None = None) -> DataFrame:
    """Refresh every dimension snapshot from its dump.

    Tables are independent, so their jobs run concurrently from a small
    thread pool; Spark schedules the tasks of all of them on the cluster.
    Returns one row per table: rows read, columns kept, and whether the
    snapshot was replaced.
    """
    out_root = snapshot_root or work_dir(spark, "snapshots", source=dump_root)
    names = tables or DIMENSIONS

    def refresh(table: str) -> tuple:
        dump = read_dimension_dump(spark, dump_root, table, fmt,
                                   (catalogs or {}).get(table))
        rows, written = write_snapshot(spark, dump, out_root, table)
        return table, rows, len(dump.columns), written

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        results = list(pool.map(refresh, names))
    return spark.createDataFrame(results, REFRESH_SCHEMA)


def same_multiset(left: DataFrame, right: DataFrame) -> tuple[int, int, bool]:
    """Row counts of both sides, and whether they hold the same rows as multisets.

    One pass: rows are tagged +1 (left) and -1 (right) and summed per distinct
    row (grouping treats nulls as equal); the sides agree when every sum is 0.
    Partial aggregation keeps even a much-repeated row to one record per task.
    """
    tagged = (left.withColumn("_side", F.lit(1))
              .unionByName(right.withColumn("_side", F.lit(-1))))
    cols = [c for c in tagged.columns if c != "_side"]
    per_row = tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_l"),
        F.sum(F.when(F.col("_side") == -1, 1).otherwise(0)).alias("_r"))
    totals = per_row.agg(F.coalesce(F.sum("_l"), F.lit(0)).alias("l"),
                         F.coalesce(F.sum("_r"), F.lit(0)).alias("r"),
                         F.count(F.when(F.col("_l") != F.col("_r"), True)).alias("diff")).first()
    return int(totals["l"]), int(totals["r"]), totals["diff"] == 0


def feather_snapshot_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                               tables: list[str] | None = None) -> DataFrame:
    """Export the snapshot columns of each dimension as Feather and read them back.

    One row per table: rows written, rows read, and whether the read-back rows
    equal the written ones as a multiset, values, nulls and microsecond
    timestamps included.  Tables run one after another: Python data sources
    are looked up from the registering thread only.
    """
    register_feather(spark)
    base = out_dir or work_dir(spark, "feather", fresh=True)
    names = tables or DIMENSIONS

    def roundtrip(table: str) -> tuple:
        written = read_dimension_dump(spark, root, table)
        target = os.path.join(base, table)
        written.write.format("feather").mode("append").save(target)
        back = spark.read.format("feather").schema(snapshot_schema(table)).load(target)
        n_written, n_read, same = same_multiset(written, back)
        return table, n_written, n_read, same

    return spark.createDataFrame([roundtrip(t) for t in names], ROUNDTRIP_SCHEMA)


def read_request_dumps(spark: SparkSession, path: str, catalog: list[dict[str, str]],
                       lenient: bool = False) -> DataFrame:
    """Request dumps landed as dump text, typed by the catalog.

    ``path`` may hold many dump files or folders; each line is one row.
    """
    return scan_dump(spark, path, catalog, lenient)


REFRESH_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST({len(SNAPSHOT_FIELDS[t])} AS INTEGER) AS column_count, count(*) > 0 AS written "
    f"FROM {t}" for t in DIMENSIONS)

FEATHER_SNAPSHOT_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"true AS identical FROM {t}" for t in DIMENSIONS)
