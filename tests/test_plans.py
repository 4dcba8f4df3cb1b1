"""Physical-plan properties: everything stays in the JVM and no join pairs rows blindly."""

import pytest

from campuslens.plans import activity, avatars, calendar, grading, rollup, traffic

JOBS = [
    activity.student_last_activity_by_user, activity.enrollment_activity_detail,
    activity.user_logins, activity.section_terms, activity.enrollment_sections,
    activity.active_term_students, activity.inactive_students, activity.never_active_students,
    activity.student_request_activity, activity.term_enrollment_counts, activity.section_sizes,
    activity.enrollment_orphans, activity.shared_sortable_names, activity.sis_id_conflicts,
    activity.user_last_login, activity.activity_request_gap, activity.course_term_mismatch,
    activity.section_activity_summary,
    traffic.daily_active_users, traffic.approx_daily_active_users, traffic.approx_course_reach,
    traffic.course_daily_engagement, traffic.top_courses_by_requests, traffic.heavy_users,
    traffic.hourly_load, traffic.http_error_rates, traffic.request_orphans,
    traffic.masquerade_requests, traffic.user_sessions, traffic.interaction_time_percentiles,
    traffic.term_daily_requests, traffic.account_weekly_requests,
    traffic.course_weekly_active_students,
    rollup.dedupe_requests_job, rollup.latest_requests_dump, rollup.dump_request_counts,
    rollup.request_stage_counts, rollup.late_request_rows, rollup.redelivered_requests,
    calendar.current_term,
    grading.account_lookup, grading.child_accounts_job, grading.account_courses,
    grading.term_courses, grading.attach_grading_standards, grading.grading_audit,
    grading.courses_without_standard, grading.grading_scheme_entries, grading.account_subtree,
    grading.inherited_grading_standards, grading.catalog_listing,
    avatars.resolve_roster, avatars.unknown_roster_ids, avatars.placeholder_avatar_users,
    avatars.match_available_images, avatars.photo_media_types, avatars.build_image_refs,
    avatars.explode_avatar_options, avatars.match_avatar_tokens, avatars.roster_issues,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_jvm_without_blind_joins(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan]


def test_flagship_filters_reach_the_scan(spark, sf_small):
    plan = _plan(activity.student_last_activity_by_user(spark, sf_small))
    assert "EqualTo(workflow_state,active)" in plan
    assert "EqualTo(type,Student" in plan
    assert "EqualTo(sis_source_id,2022.Fall)" in plan
