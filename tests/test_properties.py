"""Properties of the rollup folds and hand-sized cases of the last-activity report."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from campuslens.operators.requests import fold_additive, fold_keep_equal
from campuslens.plans.activity import last_activity_report

COUNTS = "dump_seq int, user_id bigint, course_id bigint, timestamp_day string, requests bigint"

dumps = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 2), st.integers(0, 4)),
                 min_size=1, max_size=12, unique_by=lambda t: (t[0], t[1]))


def _brute_keep_equal(rows):
    out = {}
    for seq, key, n in sorted(rows):
        if key not in out:
            out[key] = n
        elif n != out[key]:
            out[key] += n
    return out


def _frame(spark, rows):
    return spark.createDataFrame(
        [Row(dump_seq=s, user_id=k, course_id=1, timestamp_day="d", requests=n)
         for s, k, n in rows], COUNTS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=dumps)
def test_keep_equal_fold_matches_brute_force(spark, rows):
    got = {r.user_id: r.requests for r in fold_keep_equal(_frame(spark, rows)).collect()}
    assert got == _brute_keep_equal(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=dumps)
def test_additive_fold_ignores_order(spark, rows):
    forward = {r.user_id: r.requests for r in fold_additive(_frame(spark, rows)).collect()}
    backward = {r.user_id: r.requests
                for r in fold_additive(_frame(spark, list(reversed(rows)))).collect()}
    expected = {}
    for _, k, n in rows:
        expected[k] = expected.get(k, 0) + n
    assert forward == backward == expected


EPOCH = dt.datetime(1970, 1, 1)


def _dims(spark, users, logins, enrollments):
    terms = spark.createDataFrame([Row(id=1, sis_source_id="2022.Fall")])
    sections = spark.createDataFrame([Row(id=10, enrollment_term_id=1)])
    e = spark.createDataFrame(
        [Row(user_id=u, course_section_id=10, workflow_state="active", type="StudentEnrollment",
             last_activity_at=a) for u, a in enrollments],
        "user_id bigint, course_section_id bigint, workflow_state string, type string, "
        "last_activity_at timestamp_ntz")
    u = spark.createDataFrame([Row(id=i, sortable_name=n) for i, n in users],
                              "id bigint, sortable_name string")
    p = spark.createDataFrame(
        [Row(user_id=i, sis_user_id=s, last_request_at=r, last_login_at=None,
             current_login_at=c) for i, s, r, c in logins],
        "user_id bigint, sis_user_id string, last_request_at timestamp_ntz, "
        "last_login_at timestamp_ntz, current_login_at timestamp_ntz")
    return e, sections, terms, u, p


def test_namesakes_merge_and_never_is_epoch(spark):
    day = dt.datetime(2022, 9, 1)
    # made-up people: two students share a name; a third has no login at all
    e, s, t, u, p = _dims(
        spark, users=[(1, "Lee, A"), (2, "Lee, A"), (3, "Solo, B")],
        logins=[(1, "9", None, None), (2, "10", day, day)],
        enrollments=[(1, None), (2, None), (3, day)])
    rows = last_activity_report(e, s, t, u, p).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sortable_name, r.sis_user_id) == ("Lee, A", "9")
    assert r.last_activity_at == EPOCH and r.last_request_at == day and r.login_at == day
    by_user = {x.user_id: x for x in last_activity_report(e, s, t, u, p, key="user_id").collect()}
    assert set(by_user) == {1, 2}
    assert by_user[1].login_at == EPOCH and by_user[1].sis_user_id == "9"
