"""The report kept from night to night equals a full run, and snapshot changes rebuild snapshots."""

import datetime as dt
import os

from campuslens.plans import nightly
from campuslens.plans.activity import last_activity_report
from campuslens.plans.ingest import refresh_dimensions
from campuslens.sinks.snapshots import apply_changes, changed_rows, changes_since, read_snapshot
from campuslens.sources.catalog import snapshot_schema
from campuslens.sources.tables import table_path

SEEN = dt.datetime(2022, 9, 1, 12)
TERMS = [(1, 1, "Fall", None, None, "2022.Fall"), (2, 2, "Spring", None, None, "2023.Spring")]


# Invented people and courses.
def night(enrollments, users=("Ann", "Bob", "Cy", "Di"), section_terms=(1, 1, 2), seen=()):
    return {
        "enrollment_term_dim": TERMS,
        "course_section_dim": [(k, k, 5, term, f"S{k}", None)
                               for k, term in enumerate(section_terms, 1)],
        "user_dim": [(k, k, k, name, name) for k, name in enumerate(users, 1)],
        "pseudonym_dim": [(10 + k, k, k, f"P{k}", name, dict(seen).get(k), None, None)
                          for k, name in enumerate(users, 1)],
        "enrollment_dim": [(100 + k, k, section, 1, "StudentEnrollment", "active", 5, user, SEEN)
                           for k, (user, section) in enumerate(enrollments)]}


NIGHTS = [
    night([(1, 1), (2, 2), (3, 3)]),
    night([(1, 1), (2, 2), (3, 3)], seen=[(2, SEEN)]),
    night([(1, 1), (4, 2), (3, 3)], seen=[(2, SEEN)]),
    night([(1, 1), (4, 2), (3, 3)], users=("Anna", "Bob", "Cy", "Di"), section_terms=(1, 2, 1)),
    night([(1, 1), (4, 2), (3, 3)], users=("Anna", "Bob", "Cy", "Di"), section_terms=(1, 2, 1))]
CHANGES = [{1: "added", 2: "added"}, {2: "changed"}, {2: "removed", 4: "added"},
           {1: "changed", 3: "added", 4: "removed"}, {}]


def _refresh(spark, scratch, number, tables):
    dumps = os.path.join(scratch, f"dumps{number}")
    for table, rows in tables.items():
        spark.createDataFrame(rows, snapshot_schema(table)).write.parquet(table_path(dumps, table))
    refresh_dimensions(spark, dumps, os.path.join(scratch, "snapshots"),
                       tables=nightly.REPORT_TABLES)


def test_report_kept_current_equals_a_full_run(spark, scratch):
    snapshots, stored = os.path.join(scratch, "snapshots"), os.path.join(scratch, "report")
    for number, (tables, changes) in enumerate(zip(NIGHTS, CHANGES, strict=True)):
        _refresh(spark, scratch, number, tables)
        lines = nightly.update_activity_report(spark, snapshots, stored, scratch,
                                               dt.date(2022, 9, 1 + number))
        assert {row["user_id"]: row["change"] for row in lines.collect()} == changes
        full = last_activity_report(*(read_snapshot(spark, snapshots, table)
                                      for table in nightly.REPORT_TABLES), key="user_id")
        assert sorted(nightly.read_activity_report(spark, stored).collect()) == sorted(
            full.collect())
        with open(os.path.join(scratch, f"activity_changes_2022090{1 + number}.csv")) as file:
            assert len(file.readlines()) == 1 + len(changes)


def test_report_catches_up_after_missed_nights(spark, scratch):
    snapshots, stored = os.path.join(scratch, "snapshots"), os.path.join(scratch, "report")
    for number in range(4):
        _refresh(spark, scratch, number, NIGHTS[number])
        if number in (0, 3):
            lines = nightly.update_activity_report(spark, snapshots, stored, scratch,
                                                   dt.date(2022, 9, 1 + number))
    assert {row["user_id"]: row["change"] for row in lines.collect()} == {
        1: "changed", 2: "removed", 3: "added"}
    whole = changes_since(spark, snapshots, "enrollment_dim", 1)
    rebuilt = apply_changes(read_snapshot(spark, snapshots, "enrollment_dim", 1), whole)
    assert sorted(rebuilt.collect()) == sorted(
        read_snapshot(spark, snapshots, "enrollment_dim").collect())


def test_changes_tell_text_and_nulls_apart(spark):
    columns = "id long, name string, note string"
    before = spark.createDataFrame([(1, "a", None), (2, "é", "x"), (3, "b ", ""), (4, "c", None)],
                                   columns)
    after = spark.createDataFrame([(1, "a", None), (2, "e", "x"), (3, "b", ""), (4, "c", ""),
                                   (5, None, None)], columns)
    got = {row["id"]: row["change"] for row in changed_rows(before, after).collect()}
    assert got == {2: "changed", 3: "changed", 4: "changed", 5: "added"}
    assert {row["change"] for row in changed_rows(after, after.limit(0)).collect()} == {"removed"}
