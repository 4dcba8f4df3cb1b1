"""Course, sign-in, standards and term reports against SQL, and the log without identities."""

import os

import pytest

from campuslens.plans import avatars, courses, people, privacy, rollup, standards
from campuslens.sources.merged import merged_requests
from campuslens.sources.ranges import read_ranges
from tests.oracle import assert_same

REPORTS = [
    (courses.course_item_reach, courses.COURSE_ITEM_REACH_SQL),
    (courses.exam_clashes, courses.EXAM_CLASHES_SQL),
    (courses.course_time_on_task, courses.COURSE_TIME_ON_TASK_SQL),
    (courses.term_persistence, courses.TERM_PERSISTENCE_SQL),
    (standards.course_grading_history, standards.COURSE_GRADING_HISTORY_SQL),
    (privacy.erase_deleted_people, privacy.ERASE_DELETED_PEOPLE_SQL),
    (people.login_provider_mix, people.LOGIN_PROVIDER_MIX_SQL),
    (standards.standard_scheme_changes, standards.STANDARD_SCHEME_CHANGES_SQL),
    (avatars.avatar_assignment_outbox, avatars.AVATAR_ASSIGNMENT_OUTBOX_SQL),
    (rollup.term_request_export, rollup.TERM_REQUEST_EXPORT_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(spark, sf_mid, odd_dir, report, sql):
    assert assert_same(report(spark, sf_mid), sf_mid, sql) > 0
    assert_same(report(spark, odd_dir), odd_dir, sql)


def test_term_export_is_named_by_its_term(spark, sf_small, scratch):
    rollup.term_request_export(spark, sf_small, export_dir=scratch)
    assert os.listdir(scratch) == ["Fall2022_requests.csv"]


def test_pseudonyms_are_stable_under_one_secret(spark, sf_small):
    # The secrets are made up for this test.
    one, again, other = (people.pseudonymous_request_log(spark, sf_small, secret)
                         for secret in ("made-up one", "made-up one", "made-up two"))
    assert one.exceptAll(again).isEmpty() and again.exceptAll(one).isEmpty()
    assert one.select("person").dropna().intersect(other.select("person")).isEmpty()
    log = merged_requests(spark, sf_small)
    assert one.count() == log.count()
    for name, source in (("person", "user_id"), ("session", "session_id")):
        assert (one.select(name).dropna().distinct().count()
                == log.select(source).dropna().distinct().count())
    assert "made-up" not in one._jdf.queryExecution().toString()


def test_nothing_is_left_to_erase(spark, odd_dir, scratch):
    once, twice = os.path.join(scratch, "once"), os.path.join(scratch, "twice")
    first = privacy.erase_deleted_people(spark, odd_dir, once)
    gone = [row[0] for row in spark.read.parquet(os.path.join(odd_dir, "user_dim.parquet")).where(
        "workflow_state = 'deleted'").select("id").collect()]
    summary = read_ranges(spark, os.path.join(once, privacy.SUMMARY), rollup.SUMMARY_SCHEMA)
    assert gone and summary.where(summary["user_id"].isin(gone)).isEmpty() and summary.count()
    assert sum(row["rows_erased"] for row in first.collect()) > len(gone)
    assert all(row["rows_erased"] == 0 for row in privacy.erase_deleted_people(
        spark, once, twice).collect())


def test_empty_sis_ids_are_never_known(spark, scratch):
    """A profile without an SIS id does not make a roster line without one known."""
    spark.createDataFrame([("", "a", 1), ("P1", "a", 2), (None, "a", 3)],
                          "sis_id string, roster_file string, line_number int").write.parquet(
                              os.path.join(scratch, "photo_roster.parquet"))
    spark.createDataFrame([("",), ("P1",)], "sis_user_id string").write.parquet(
        os.path.join(scratch, "user_profiles.parquet"))
    got = {row["sis_id"]: row["occurrences"]
           for row in avatars.unknown_roster_ids(spark, scratch).collect()}
    assert got == {"": 1, None: 1}


def test_missing_scheme_counts_as_empty(spark, scratch):
    columns = ("id long, landing_seq int, landed_at timestamp_ntz, title string, "
               "context_type string, context_id long, "
               "grading_scheme array<struct<name:string,value:double>>")
    rows = [(1, seq, None, "t", "Course", 7, scheme)
            for seq, scheme in ((1, None), (2, [("A", 0.9)]), (3, None), (4, []))]
    spark.createDataFrame(rows, columns).write.parquet(
        os.path.join(scratch, "grading_standard_landings.parquet"))
    assert sorted((row["landing_seq"], row["entries_added"], row["entries_removed"]) for row in
                  standards.standard_scheme_changes(spark, scratch).collect()) == [
                      (2, 1, 0), (3, 0, 1)]
