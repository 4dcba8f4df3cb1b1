"""Request-log reports against SQL, and the sketches against exact counts."""

import pytest

from campuslens.plans import calendar, rollup, traffic
from tests.oracle import assert_same, duck

CASES = [
    (traffic.daily_active_users, traffic.DAILY_ACTIVE_USERS_SQL),
    (traffic.course_daily_engagement, traffic.COURSE_DAILY_ENGAGEMENT_SQL),
    (traffic.top_courses_by_requests, traffic.TOP_COURSES_BY_REQUESTS_SQL),
    (traffic.heavy_users, traffic.HEAVY_USERS_SQL),
    (traffic.hourly_load, traffic.HOURLY_LOAD_SQL),
    (traffic.http_error_rates, traffic.HTTP_ERROR_RATES_SQL),
    (traffic.request_orphans, traffic.REQUEST_ORPHANS_SQL),
    (traffic.masquerade_requests, traffic.MASQUERADE_REQUESTS_SQL),
    (traffic.user_sessions, traffic.USER_SESSIONS_SQL),
    (traffic.term_daily_requests, traffic.TERM_DAILY_REQUESTS_SQL),
    (rollup.dedupe_requests_job, rollup.DEDUPE_REQUESTS_SQL),
    (rollup.latest_requests_dump, rollup.LATEST_REQUESTS_DUMP_SQL),
    (rollup.dump_request_counts, rollup.DUMP_REQUEST_COUNTS_SQL),
    (rollup.request_stage_counts, rollup.REQUEST_STAGE_COUNTS_SQL),
    (rollup.late_request_rows, rollup.LATE_REQUEST_ROWS_SQL),
    (rollup.redelivered_requests, rollup.REDELIVERED_REQUESTS_SQL),
    (calendar.current_term, calendar.CURRENT_TERM_SQL),
    (traffic.course_weekly_active_students, traffic.COURSE_WEEKLY_ACTIVE_STUDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_daily_active_users(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in traffic.approx_daily_active_users(spark, root).collect()}
    _, exact = duck(root, "SELECT timestamp_day, count(DISTINCT user_id) FROM requests GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n == 1:
            assert got[day] == 1
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_course_reach(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in traffic.approx_course_reach(spark, root).collect()}
    _, exact = duck(root, "SELECT course_id, count(DISTINCT user_id) FROM requests "
                          "WHERE course_id IS NOT NULL GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    for course, n in exact.items():
        assert abs(got[course] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_interaction_percentiles(spark, request, which):
    root = request.getfixturevalue(which)
    got = traffic.interaction_time_percentiles(spark, root).collect()
    _, groups = duck(root, """
        SELECT web_application_controller, web_application_action,
               list(interaction_micros ORDER BY interaction_micros)
        FROM (SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests) r
        WHERE interaction_micros IS NOT NULL GROUP BY 1, 2""")
    values = {(g[0], g[1]): g[2] for g in groups}
    assert len(got) == len(values)
    for row in got:
        vals = values[(row[0], row[1])]
        n = len(vals)
        assert row["requests"] == n
        assert row["p50"] <= row["p95"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            assert v in vals
            ranks = [i for i, x in enumerate(vals) if x == v]
            target = q * n
            assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_empty_days_and_courses_without_users(spark, sf_small, scratch):
    """An empty day is no missing day, and a course that only guests open has no users."""
    one = spark.read.parquet(f"{sf_small}/requests.parquet").orderBy("id").limit(1)
    rows = spark.createDataFrame([("a", "", 1, 7), ("b", None, 1, 7), ("c", None, None, 8)],
                                 "id string, timestamp_day string, user_id long, course_id long")
    rest = one.drop(*rows.columns)
    rows.crossJoin(rest).select(one.columns).write.parquet(f"{scratch}/requests.parquet")
    days = traffic.daily_active_users(spark, scratch).collect()
    assert {(r.timestamp_day, r.active_users, r.requests) for r in days} == {("", 1, 1),
                                                                             (None, 1, 2)}
    reach = traffic.approx_course_reach(spark, scratch).collect()
    assert {(r.course_id, r.users_estimate) for r in reach} == {(7, 1.0), (8, 0.0)}
