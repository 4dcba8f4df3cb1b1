"""The nightly chain: refresh the snapshots from new dumps, then report from the snapshots.

The report by person can also be kept from night to night: only people whom the night's
changes touch are reported anew, and only lines that differ are passed on.
"""

from __future__ import annotations

import datetime as dt

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from campuslens.functions.columns import date_stamp
from campuslens.plans.activity import DEFAULT_TERM, last_activity_report
from campuslens.plans.ingest import refresh_dimensions
from campuslens.session import checkpointed
from campuslens.sinks.files import write_csv, write_dated_report
from campuslens.sinks.snapshots import (
    ADDED, CHANGED, REMOVED, changes_since, read_snapshot, snapshot_version)
from campuslens.sources import state

REPORT_TABLES = ["enrollment_dim", "course_section_dim", "enrollment_term_dim", "user_dim",
                 "pseudonym_dim"]


def nightly_last_activity(spark: SparkSession, dump_root: str, snapshot_root: str,
                          report_dir: str, run_date: dt.date,
                          term: str = DEFAULT_TERM) -> DataFrame:
    """Replace the report's snapshots from ``dump_root`` and report last activity from them.

    A table whose dump is empty keeps its snapshot of the night before.  The
    report is written as ``last_activity_<yyyyMMdd>.csv`` and returned.
    """
    refresh_dimensions(spark, dump_root, snapshot_root, tables=REPORT_TABLES)
    snapshots = [read_snapshot(spark, snapshot_root, table) for table in REPORT_TABLES]
    report = checkpointed(last_activity_report(*snapshots, term))
    write_dated_report(report, report_dir, "last_activity", run_date, key="sortable_name")
    return report


REPORT_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("sortable_name", StringType()),
    StructField("sis_user_id", StringType()),
    *(StructField(name, TimestampNTZType()) for name in (
        "last_activity_at", "last_request_at", "login_at"))])


def touched_people(spark: SparkSession, snapshot_root: str,
                   since: dict[str, int | None]) -> DataFrame:
    """Users whose report line may differ since the given snapshot versions: user_id.

    A changed enrollment or login touches the user it names now and the one it named
    before; a changed section or term touches everyone enrolled in it.
    """
    def changed_ids(table: str, name: str) -> DataFrame:
        return changes_since(spark, snapshot_root, table, since[table]).select(
            F.col("id").alias(name))

    def both(table: str, *columns: str) -> DataFrame:
        now = read_snapshot(spark, snapshot_root, table).select(*columns)
        if since[table] in (None, snapshot_version(spark, snapshot_root, table)):
            return now
        return now.unionAll(read_snapshot(spark, snapshot_root, table, since[table]).select(
            *columns))

    sections = both("course_section_dim", "id", "enrollment_term_id").join(
        changed_ids("enrollment_term_dim", "enrollment_term_id"), "enrollment_term_id",
        "left_semi").select(F.col("id").alias("course_section_id")).unionAll(
            changed_ids("course_section_dim", "course_section_id"))
    enrollments = both("enrollment_dim", "id", "user_id", "course_section_id")
    return changed_ids("user_dim", "user_id").unionAll(
        both("pseudonym_dim", "id", "user_id").join(
            changed_ids("pseudonym_dim", "id"), "id", "left_semi").select("user_id")).unionAll(
        enrollments.join(changed_ids("enrollment_dim", "id"), "id", "left_semi").select(
            "user_id")).unionAll(
        enrollments.join(sections, "course_section_id", "left_semi").select(
            "user_id")).where("user_id IS NOT NULL").distinct()


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report lines that differ: change, then the new line, or the old one if it is gone."""
    names = REPORT_SCHEMA.fieldNames()
    old = before.select(F.col("user_id").alias("old_id"), F.struct(*names).alias("old"))
    new = after.select("user_id", F.struct(*names).alias("new"))
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).otherwise(
        CHANGED)
    return new.join(old, F.col("user_id") == F.col("old_id"), "full").where(
        ~F.col("new").eqNullSafe(F.col("old"))).select(
            F.coalesce("new", "old").alias("line"), change.alias("change")).select(
                "line.user_id", "change", *(f"line.{name}" for name in names[1:]))


def update_activity_report(spark: SparkSession, snapshot_root: str, report_state: str,
                           report_dir: str, run_date: dt.date,
                           term: str = DEFAULT_TERM) -> DataFrame:
    """Bring the stored report by person up to date and return the lines that differ.

    The stored report remembers the snapshots it was made from, so nights without a run
    are caught up with.  The changed lines are also written as one CSV file,
    ``activity_changes_<yyyyMMdd>.csv``.
    """
    current = {table: snapshot_version(spark, snapshot_root, table) for table in REPORT_TABLES}
    since = dict(state.recorded(spark, report_state, "snapshots"))
    tables = {table: read_snapshot(spark, snapshot_root, table) for table in REPORT_TABLES}
    stored = state.read_state(spark, report_state, REPORT_SCHEMA)
    before, rest = stored, stored.limit(0)
    if since:
        people = checkpointed(touched_people(spark, snapshot_root, since))
        before = stored.join(people, "user_id", "left_semi")
        rest = stored.join(people, "user_id", "left_anti")
        for table in ("enrollment_dim", "pseudonym_dim"):
            tables[table] = tables[table].join(people, "user_id", "left_semi")
    after = checkpointed(last_activity_report(*tables.values(), term, key="user_id"))
    lines = checkpointed(changed_lines(before, after))
    if not since or since != current:
        state.write_state(spark, report_state, rest.select(after.columns).unionByName(after), [],
                          extra={"snapshots": sorted(current.items())})
    write_csv(lines, os.path.join(report_dir, f"activity_changes_{date_stamp(run_date)}.csv"),
              sort_by=["user_id"], single_file=True)
    return lines


def read_activity_report(spark: SparkSession, report_state: str) -> DataFrame:
    """The stored report by person."""
    return state.read_state(spark, report_state, REPORT_SCHEMA)
