"""Activity reports against SQL over the same tables."""

import pytest

from campuslens.plans import activity as a
from tests.oracle import assert_same

CASES = [
    (a.student_last_activity, a.STUDENT_LAST_ACTIVITY_SQL),
    (a.student_last_activity_by_user, a.STUDENT_LAST_ACTIVITY_BY_USER_SQL),
    (a.enrollment_activity_detail, a.ENROLLMENT_ACTIVITY_DETAIL_SQL),
    (a.user_logins, a.USER_LOGINS_SQL),
    (a.section_terms, a.SECTION_TERMS_SQL),
    (a.enrollment_sections, a.ENROLLMENT_SECTIONS_SQL),
    (a.active_term_students, a.ACTIVE_TERM_STUDENTS_SQL),
    (a.inactive_students, a.INACTIVE_STUDENTS_SQL),
    (a.never_active_students, a.NEVER_ACTIVE_STUDENTS_SQL),
    (a.student_request_activity, a.STUDENT_REQUEST_ACTIVITY_SQL),
    (a.term_enrollment_counts, a.TERM_ENROLLMENT_COUNTS_SQL),
    (a.section_sizes, a.SECTION_SIZES_SQL),
    (a.enrollment_orphans, a.ENROLLMENT_ORPHANS_SQL),
    (a.shared_sortable_names, a.SHARED_SORTABLE_NAMES_SQL),
    (a.sis_id_conflicts, a.SIS_ID_CONFLICTS_SQL),
    (a.user_last_login, a.USER_LAST_LOGIN_SQL),
    (a.activity_request_gap, a.ACTIVITY_REQUEST_GAP_SQL),
    (a.course_term_mismatch, a.COURSE_TERM_MISMATCH_SQL),
    (a.section_activity_summary, a.SECTION_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_detail_order(spark, sf_small):
    rows = a.enrollment_activity_detail(spark, sf_small).select(
        "sortable_name", "section_sis_id").collect()
    keys = [(r[0] is None, r[0] or "", r[1] is None, r[1] or "") for r in rows]
    assert keys == sorted(keys)


def test_last_activity_plan_has_no_python(spark, sf_small):
    plan = a.student_last_activity_by_user(spark, sf_small)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job,sql", [
    (a.student_last_activity, a.STUDENT_LAST_ACTIVITY_SQL),
    (a.inactive_students, a.INACTIVE_STUDENTS_SQL),
    (a.section_activity_summary, a.SECTION_ACTIVITY_SUMMARY_SQL),
], ids=["last_activity", "inactive", "section_summary"])
def test_results_ignore_session_time_zone(spark, sf_mid, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, sf_mid), sf_mid, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
