"""Erase people who have left from every stored table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators.requests import ROLLUP_KEYS
from campuslens.plans.rollup import request_rollup_additive
from campuslens.session import checkpointed, work_dir
from campuslens.sources.ranges import ranges_in, write_ranges
from campuslens.sources.tables import Tables, read_table, table_path

DELETED = "deleted"
SUMMARY = "daily_requests"


def _sis_key(text: Column | str) -> Column:
    """An SIS id as it compares: without blanks around it, in lower case; null if blank."""
    key = F.lower(F.trim(text))
    return F.when(key != "", key)


def _without(rows: DataFrame, key: Column, erased: DataFrame) -> DataFrame:
    """The rows whose key is not among the erased ones; a null key stays."""
    return rows.join(erased.toDF("_erased"), key == F.col("_erased"), "left_anti")


def own_sis_ids(logins: DataFrame, people: DataFrame) -> DataFrame:
    """SIS ids that logins of the given people carry and nobody else's: one column."""
    held = logins.select(_sis_key("sis_user_id").alias("sis"), "user_id").where(
        "sis IS NOT NULL").join(people.select(F.col("user_id").alias("gone")),
                                F.col("user_id") == F.col("gone"), "left")
    return held.groupBy("sis").agg(F.every(F.col("gone").isNotNull()).alias("own")).where(
        "own").select("sis")


def erase_deleted_people(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every table without the people whose account is deleted, and count what went.

    The tables are written to ``out`` under their own names, with the daily request summary
    beside them as ``daily_requests``.  Roster lines and photos go when their SIS id belongs
    to erased people only.  Returns table_name, rows_before, rows_erased and rows_left.
    """
    out = out or work_dir(spark, "erased_people", fresh=True)
    t = Tables(spark, root)
    people = checkpointed(t.user_dim.where(F.col("workflow_state") == DELETED).select(
        F.col("id").alias("user_id"), "lms_id"))
    ids = people.select("user_id")
    sis_ids = checkpointed(own_sis_ids(t.pseudonym_dim, people))
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    kept = {
        "user_dim": _without(t.user_dim, F.col("id"), ids),
        "pseudonym_dim": _without(t.pseudonym_dim, F.col("user_id"), ids),
        "enrollment_dim": _without(t.enrollment_dim, F.col("user_id"), ids),
        "requests": _without(_without(t.requests, F.col("user_id"), ids),
                             F.col("real_user_id"), ids),
        "user_profiles": _without(t.user_profiles, F.col("id"), people.select("lms_id")),
        "photo_roster": _without(t.photo_roster, _sis_key("sis_id"), sis_ids),
        "photo_files": _without(t.photo_files, _sis_key(stem), sis_ids)}
    counts = []
    for table, rows in kept.items():
        rows.write.parquet(table_path(out, table))
        # Parquet answers both counts from its file footers.
        before = read_table(spark, root, table).count()
        left = spark.read.schema(rows.schema).parquet(table_path(out, table)).count()
        counts.append((table, before, before - left, left))
    summary = _without(request_rollup_additive(spark, root), F.col("user_id"), ids).select(
        *ROLLUP_KEYS, "requests")
    write_ranges(spark, os.path.join(out, SUMMARY), summary, "timestamp_day",
                 ranges_in(summary, "timestamp_day"), [])
    return spark.createDataFrame(
        counts, "table_name string, rows_before long, rows_erased long, rows_left long")


ERASE_DELETED_PEOPLE_SQL = r"""
WITH gone AS (SELECT id, lms_id FROM user_dim WHERE workflow_state = 'deleted'),
sis AS (SELECT lower(trim(sis_user_id)) AS sis FROM pseudonym_dim
        WHERE trim(sis_user_id) <> '' GROUP BY 1 HAVING bool_and(user_id IN (SELECT id FROM gone))),
r AS (
  SELECT 'user_dim' AS table_name, workflow_state IS NOT DISTINCT FROM 'deleted' AS e FROM user_dim
  UNION ALL SELECT 'pseudonym_dim', coalesce(user_id IN (SELECT id FROM gone), false)
  FROM pseudonym_dim
  UNION ALL SELECT 'enrollment_dim', coalesce(user_id IN (SELECT id FROM gone), false)
  FROM enrollment_dim
  UNION ALL SELECT 'requests', coalesce(user_id IN (SELECT id FROM gone), false)
                               OR coalesce(real_user_id IN (SELECT id FROM gone), false)
  FROM requests
  UNION ALL SELECT 'user_profiles', coalesce(id IN (SELECT lms_id FROM gone), false)
  FROM user_profiles
  UNION ALL SELECT 'photo_roster', coalesce(lower(trim(sis_id)) IN (SELECT sis FROM sis), false)
  FROM photo_roster
  UNION ALL SELECT 'photo_files', coalesce(lower(trim(regexp_replace(
      file_name, '\.[^.]*$', ''))) IN (SELECT sis FROM sis), false) FROM photo_files)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE e) AS rows_erased,
       count(*) FILTER (WHERE NOT e) AS rows_left FROM r GROUP BY table_name
"""
