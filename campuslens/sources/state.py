"""Versioned tables: each write is a new folder, committed by a marker written last.

Layout::

    <path>/v=00000001/<write id>/ Parquet rows of the table
    <path>/v=00000001/_COMMITTED  JSON: the data folder, and the ids (dumps or
                                  batches) applied so far

Readers take the highest version that has its marker, so a crash mid-write
leaves the previous version in force, and a job never overwrites the folder
it is reading from.  Every write gets a folder of its own, so two writers
racing for the same version number each leave a complete table and the
marker written last decides.  Old versions stay until a retention job
removes them.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campuslens.sources import fs

MARKER = "_COMMITTED"


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = []
    for name in fs.list_dirs(spark, path):
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark, os.path.join(path, name, MARKER)):
                found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest committed version number, or None before the first write."""
    versions = _versions(spark, path)
    return versions[-1] if versions else None


def version_dir(path: str, version: int) -> str:
    return os.path.join(path, f"v={version:08d}")


def _meta(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(fs.read_text(spark, os.path.join(version_dir(path, version), MARKER)))


def applied_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids recorded with the latest committed version; empty before the first write."""
    v = latest_version(spark, path)
    if v is None:
        return []
    return list(_meta(spark, path, v).get("applied", []))


def recorded(spark: SparkSession, path: str, key: str) -> list:
    """A list recorded under ``key`` with the latest committed version; empty before it."""
    v = latest_version(spark, path)
    if v is None:
        return []
    return list(_meta(spark, path, v).get(key, []))


def data_dir(spark: SparkSession, path: str, version: int) -> str:
    """The folder holding the rows of a committed version."""
    return os.path.join(version_dir(path, version), _meta(spark, path, version)["data"])


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The latest committed table, or an empty one of ``schema`` on the first run."""
    v = latest_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(data_dir(spark, path, v))


def write_state(spark: SparkSession, path: str, df: DataFrame, applied: list[int],
                partition_by: list[str] | None = None,
                extra: dict[str, list] | None = None) -> int:
    """Write ``df`` as the next version, recording ``applied`` ids; return its number.

    ``extra`` lists are recorded in the marker too (see :func:`recorded`).

    The data is written first; the marker that makes it visible is written
    only after the write job succeeded.
    """
    current = latest_version(spark, path)
    version = 1 if current is None else current + 1
    target = version_dir(path, version)
    folder = f"data-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(target, folder))
    meta = {"data": folder, "applied": sorted(set(int(i) for i in applied))}
    meta.update(extra or {})
    fs.write_text(spark, os.path.join(target, MARKER), json.dumps(meta))
    return version


def read_version(spark: SparkSession, path: str, version: int,
                 schema: StructType | None = None) -> DataFrame:
    """The rows of one committed version, with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(data_dir(spark, path, version))
