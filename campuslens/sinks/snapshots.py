"""Dimension snapshots: one versioned Parquet table per dimension, and what changed between them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.sources import fs, state
from campuslens.sources.merged import row_digest

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, table: str) -> tuple[int, bool]:
    """Replace ``table``'s snapshot with ``df`` unless ``df`` is empty.

    The new rows become a new version that readers switch to only once it
    is complete; an empty dump leaves the previous snapshot in force.  What the new
    version changes is written beside it (see :func:`changes_since`).  The
    row count is taken from the written snapshot, which Parquet answers from
    its file footers without reading the data again.  Returns (rows, written).
    """
    if df.isEmpty():
        return 0, False
    path = os.path.join(root, table)
    version = state.write_state(spark, path, df, applied=[])
    after = state.read_version(spark, path, version)
    if version > 1:
        changed_rows(state.read_version(spark, path, version - 1), after).write.mode(
            "overwrite").parquet(_changes_dir(path, version))
    return after.count(), True


def read_snapshot(spark: SparkSession, root: str, table: str,
                  version: int | None = None) -> DataFrame:
    """The current snapshot of ``table``, or an earlier ``version``."""
    path = os.path.join(root, table)
    version = version or state.latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no snapshot of {table} under {root}")
    return state.read_version(spark, path, version)


def snapshot_version(spark: SparkSession, root: str, table: str) -> int | None:
    """The number of the current snapshot of ``table``, None before the first."""
    return state.latest_version(spark, os.path.join(root, table))


def _changes_dir(path: str, version: int) -> str:
    return os.path.join(state.version_dir(path, version), "changes")


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Rows that differ between two tables with unique keys: ``change`` and the columns.

    Added and changed rows carry their new values; removed ones only the key.  Rows
    compare by a digest of all values (nulls equal, text exact), so only keys and digests
    of the earlier table are shuffled.
    """
    old = before.select(F.col(key).alias("old_key"), row_digest(before).alias("old_digest"))
    new = after.withColumn("new_digest", row_digest(after))
    change = F.when(F.col("old_digest").isNull(), ADDED).when(
        F.col("new_digest").isNull(), REMOVED).otherwise(CHANGED)
    return (new.join(old, F.col(key) == F.col("old_key"), "full")
            .where(~F.col("new_digest").eqNullSafe(F.col("old_digest")))
            .select(change.alias("change"), F.coalesce(key, "old_key").alias(key),
                    *(name for name in after.columns if name != key)))


def changes_since(spark: SparkSession, root: str, table: str, version: int | None) -> DataFrame:
    """What changed in ``table`` from snapshot ``version`` to the current one.

    The earlier snapshot with these changes applied (see :func:`apply_changes`) equals the
    current one.  Without an earlier snapshot every row is added.  A refresh leaves its
    changes beside the snapshot; over several refreshes the two snapshots are compared.
    """
    path = os.path.join(root, table)
    current = read_snapshot(spark, root, table)
    if version is None:
        return current.select(F.lit(ADDED).alias("change"), "*")
    latest = state.latest_version(spark, path)
    if latest == version:
        return current.limit(0).select(F.lit(ADDED).alias("change"), "*")
    stored = _changes_dir(path, latest)
    if latest == version + 1 and fs.exists(spark, os.path.join(stored, "_SUCCESS")):
        return spark.read.parquet(stored)
    return changed_rows(read_snapshot(spark, root, table, version), current)


def apply_changes(before: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The later table, from the earlier one and the changes between them."""
    kept = before.join(changes.select(key), key, "left_anti").select(before.columns)
    return kept.unionByName(changes.where(F.col("change") != REMOVED).drop("change"))
