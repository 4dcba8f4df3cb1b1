"""When were students last seen, and what does the report lose on the way.

The central job, :func:`student_last_activity`, reports for each active
student of a term the latest SIS id, course activity, request and sign-in,
keyed by sortable name, the report's long-standing layout.  The other jobs here are
its building blocks as tables, its by-user correction, and audits of the rows
it silently drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.columns import (
    epoch_if_null, latest_login, ntz_literal, whole_seconds_between)
from campuslens.operators.enrollments import (
    STUDENT, TEACHING, join_enrollment_sections, join_section_terms, join_user_logins,
    term_student_enrollments)
from campuslens.session import checkpointed, work_dir
from campuslens.sinks.files import write_dated_report
from campuslens.sources.merged import merged_requests
from campuslens.sources.tables import Tables

DEFAULT_TERM = "2022.Fall"

# The selection shared by the term reports, as SQL.
_SELECTED_ENROLLMENTS_SQL = """
    SELECT e.* FROM enrollment_dim e
    JOIN course_section_dim s ON s.id = e.course_section_id
    JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
    WHERE e.workflow_state = 'active' AND e.type = 'StudentEnrollment'
      AND t.sis_source_id = '2022.Fall'
"""


def _login_summary(logins: DataFrame) -> DataFrame:
    """Per user: greatest SIS id, request and sign-in over all logins, nulls as the epoch."""
    return logins.groupBy("user_id").agg(
        F.max("sis_user_id").alias("sis_user_id"),
        F.max(epoch_if_null("last_request_at")).alias("last_request_at"),
        F.max(F.greatest(epoch_if_null("current_login_at"),
                         epoch_if_null("last_login_at"))).alias("login_at"))


def last_activity_report(enrollments: DataFrame, sections: DataFrame, terms: DataFrame,
                         users: DataFrame, logins: DataFrame, term: str = DEFAULT_TERM,
                         key: str = "sortable_name") -> DataFrame:
    """The last-activity report over five dimension tables.

    Every output value is a maximum, and a maximum over the enrollment x login
    fan-out equals the maximum of per-user maxima.  So enrollments and logins
    are each folded to one row per user *before* the joins (partial
    aggregation on the map side), and the joins are one-to-one on user id:
    no fan-out, and a prolific user cannot skew a join.

    ``key='sortable_name'`` merges namesakes, as the name-keyed layout does;
    ``key='user_id'`` keeps them apart.
    """
    selected = term_student_enrollments(enrollments, sections, terms, term)
    per_user_activity = selected.groupBy("user_id").agg(
        F.max(epoch_if_null("last_activity_at")).alias("last_activity_at"))
    person = users.select(F.col("id").alias("user_id"), "sortable_name")
    joined = (per_user_activity.join(person, "user_id")
              .join(_login_summary(logins), "user_id"))
    if key == "user_id":
        return joined.select("user_id", "sortable_name", "sis_user_id", "last_activity_at",
                             "last_request_at", "login_at")
    return (joined.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max("sis_user_id").alias("sis_user_id"),
                              F.max("last_activity_at").alias("last_activity_at"),
                              F.max("last_request_at").alias("last_request_at"),
                              F.max("login_at").alias("login_at")))


def student_last_activity(spark: SparkSession, root: str, term: str = DEFAULT_TERM,
                          report_dir: str | None = None,
                          run_date: dt.date | None = None) -> DataFrame:
    """Latest activity per active student of ``term``, by sortable name.

    Reads the stored snapshots, computes the report once (checkpointed to the
    shared folder), writes ``last_activity_<yyyyMMdd>.csv`` with the name
    first, and returns the report.
    """
    t = Tables(spark, root)
    report = last_activity_report(t.enrollment_dim, t.course_section_dim,
                                  t.enrollment_term_dim, t.user_dim, t.pseudonym_dim, term)
    report = checkpointed(report)
    directory = report_dir or work_dir(spark, "reports", fresh=True)
    write_dated_report(report, directory, "last_activity", run_date or dt.date.today(),
                       key="sortable_name")
    return report


STUDENT_LAST_ACTIVITY_SQL = f"""
SELECT u.sortable_name, max(p.sis_user_id) AS sis_user_id,
       max(coalesce(e.last_activity_at, TIMESTAMP '1970-01-01 00:00:00')) AS last_activity_at,
       max(coalesce(p.last_request_at, TIMESTAMP '1970-01-01 00:00:00')) AS last_request_at,
       max(greatest(coalesce(p.current_login_at, TIMESTAMP '1970-01-01 00:00:00'),
                    coalesce(p.last_login_at, TIMESTAMP '1970-01-01 00:00:00'))) AS login_at
FROM ({_SELECTED_ENROLLMENTS_SQL}) e
JOIN user_dim u ON u.id = e.user_id
JOIN pseudonym_dim p ON p.user_id = u.id
WHERE u.sortable_name IS NOT NULL
GROUP BY u.sortable_name
"""


def student_last_activity_by_user(spark: SparkSession, root: str,
                                  term: str = DEFAULT_TERM) -> DataFrame:
    """The last-activity report keyed by user id, so namesakes stay apart."""
    t = Tables(spark, root)
    return last_activity_report(t.enrollment_dim, t.course_section_dim, t.enrollment_term_dim,
                                t.user_dim, t.pseudonym_dim, term, key="user_id")


STUDENT_LAST_ACTIVITY_BY_USER_SQL = f"""
SELECT u.id AS user_id, any_value(u.sortable_name) AS sortable_name,
       max(p.sis_user_id) AS sis_user_id,
       max(coalesce(e.last_activity_at, TIMESTAMP '1970-01-01 00:00:00')) AS last_activity_at,
       max(coalesce(p.last_request_at, TIMESTAMP '1970-01-01 00:00:00')) AS last_request_at,
       max(greatest(coalesce(p.current_login_at, TIMESTAMP '1970-01-01 00:00:00'),
                    coalesce(p.last_login_at, TIMESTAMP '1970-01-01 00:00:00'))) AS login_at
FROM ({_SELECTED_ENROLLMENTS_SQL}) e
JOIN user_dim u ON u.id = e.user_id
JOIN pseudonym_dim p ON p.user_id = u.id
GROUP BY u.id
"""


def enrollment_activity_detail(spark: SparkSession, root: str,
                               term: str = DEFAULT_TERM) -> DataFrame:
    """The detail rows behind the report: one row per selected enrollment and login.

    Ordered by sortable name, then section SIS id, nulls last.  Enrollment and
    login ids break ties, so every sort key is unique and the range
    partitioning of the sort can split even a very common name across tasks.
    """
    t = Tables(spark, root)
    selected = term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                        t.enrollment_term_dim, term)
    detail = join_enrollment_sections(selected, join_section_terms(t.course_section_dim,
                                                                   t.enrollment_term_dim))
    people = join_user_logins(t.user_dim, t.pseudonym_dim)
    rows = detail.join(people, "user_id")
    return (rows.select("enrollment_id", "user_id", "course_id", "course_section_id",
                        "section_name", "section_sis_id", "term_name", "sortable_name",
                        "sis_user_id", "unique_name", "last_request_at", "last_login_at",
                        "current_login_at", "last_activity_at", "login_id")
            .orderBy(F.asc_nulls_last("sortable_name"), F.asc_nulls_last("section_sis_id"),
                     "enrollment_id", "login_id"))


ENROLLMENT_ACTIVITY_DETAIL_SQL = f"""
SELECT e.id AS enrollment_id, e.user_id, e.course_id, e.course_section_id,
       s.name AS section_name, s.sis_source_id AS section_sis_id, t.name AS term_name,
       u.sortable_name, p.sis_user_id, p.unique_name, p.last_request_at, p.last_login_at,
       p.current_login_at, e.last_activity_at, p.id AS login_id
FROM ({_SELECTED_ENROLLMENTS_SQL}) e
JOIN course_section_dim s ON s.id = e.course_section_id
JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
JOIN user_dim u ON u.id = e.user_id
JOIN pseudonym_dim p ON p.user_id = u.id
"""


def user_logins(spark: SparkSession, root: str) -> DataFrame:
    """Each user's logins, one row per login; users without one are left out."""
    t = Tables(spark, root)
    return join_user_logins(t.user_dim, t.pseudonym_dim).select(
        "login_id", "user_id", "name", "sortable_name", "sis_user_id", "unique_name",
        "last_request_at", "last_login_at", "current_login_at")


USER_LOGINS_SQL = """
SELECT p.id AS login_id, u.id AS user_id, u.name, u.sortable_name, p.sis_user_id,
       p.unique_name, p.last_request_at, p.last_login_at, p.current_login_at
FROM user_dim u JOIN pseudonym_dim p ON p.user_id = u.id
"""


def section_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every section with its own term's name, dates and SIS id."""
    t = Tables(spark, root)
    return join_section_terms(t.course_section_dim, t.enrollment_term_dim).select(
        "section_id", "section_name", "section_sis_id", "term_name", "date_start", "date_end",
        "term_sis_id")


SECTION_TERMS_SQL = """
SELECT s.id AS section_id, s.name AS section_name, s.sis_source_id AS section_sis_id,
       t.name AS term_name, t.date_start, t.date_end, t.sis_source_id AS term_sis_id
FROM course_section_dim s LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
"""


def enrollment_sections(spark: SparkSession, root: str) -> DataFrame:
    """Every enrollment with its section and the section's term."""
    t = Tables(spark, root)
    joined = join_enrollment_sections(
        t.enrollment_dim, join_section_terms(t.course_section_dim, t.enrollment_term_dim))
    return joined.select("enrollment_id", "user_id", "type", "workflow_state", "course_id",
                         "course_section_id", "last_activity_at", "section_name",
                         "section_sis_id", "term_name", "term_sis_id")


ENROLLMENT_SECTIONS_SQL = """
SELECT e.id AS enrollment_id, e.user_id, e.type, e.workflow_state, e.course_id,
       e.course_section_id, e.last_activity_at, s.name AS section_name,
       s.sis_source_id AS section_sis_id, t.name AS term_name, t.sis_source_id AS term_sis_id
FROM enrollment_dim e
LEFT JOIN course_section_dim s ON s.id = e.course_section_id
LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
"""


def active_term_students(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """People with an active student enrollment in ``term``, with enrollment and course counts."""
    t = Tables(spark, root)
    selected = term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                        t.enrollment_term_dim, term)
    return selected.groupBy("user_id").agg(F.count("*").alias("enrollments"),
                                           F.countDistinct("course_id").alias("courses"))


ACTIVE_TERM_STUDENTS_SQL = f"""
SELECT user_id, count(*) AS enrollments, count(DISTINCT course_id) AS courses
FROM ({_SELECTED_ENROLLMENTS_SQL}) e GROUP BY user_id
"""


def _last_seen(spark: SparkSession, root: str, term: str) -> DataFrame:
    """Per selected student: latest enrollment activity and latest login request, raw."""
    t = Tables(spark, root)
    selected = term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                        t.enrollment_term_dim, term)
    activity = selected.groupBy("user_id").agg(
        F.count("*").alias("enrollments"), F.max("last_activity_at").alias("last_activity_at"))
    logins = t.pseudonym_dim.groupBy("user_id").agg(
        F.count("*").alias("logins"), F.max("last_request_at").alias("last_request_at"))
    return activity.join(logins, "user_id", "left")


def inactive_students(spark: SparkSession, root: str, term: str = DEFAULT_TERM,
                      cutoff: dt.datetime = dt.datetime(2022, 12, 2)) -> DataFrame:
    """Active students of ``term`` not seen since ``cutoff``, or never seen at all."""
    seen = _last_seen(spark, root, term).select(
        "user_id", F.greatest("last_activity_at", "last_request_at").alias("last_seen"))
    cut = ntz_literal(cutoff)
    return (seen.where(F.col("last_seen").isNull() | (F.col("last_seen") < cut))
            .select("user_id", "last_seen", F.col("last_seen").isNull().alias("never_seen")))


INACTIVE_STUDENTS_SQL = f"""
WITH a AS (SELECT user_id, max(last_activity_at) AS act FROM ({_SELECTED_ENROLLMENTS_SQL}) e
           GROUP BY user_id),
     l AS (SELECT user_id, max(last_request_at) AS req FROM pseudonym_dim GROUP BY user_id),
     s AS (SELECT a.user_id,
                  CASE WHEN act IS NULL THEN req WHEN req IS NULL THEN act
                       ELSE greatest(act, req) END AS last_seen
           FROM a LEFT JOIN l ON l.user_id = a.user_id)
SELECT user_id, last_seen, last_seen IS NULL AS never_seen FROM s
WHERE last_seen IS NULL OR last_seen < TIMESTAMP '2022-12-02 00:00:00'
"""


def never_active_students(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Active students of ``term`` with no course activity and no request on record."""
    seen = _last_seen(spark, root, term)
    return (seen.where(F.col("last_activity_at").isNull() & F.col("last_request_at").isNull())
            .select("user_id", "enrollments",
                    F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins")))


NEVER_ACTIVE_STUDENTS_SQL = f"""
WITH a AS (SELECT user_id, count(*) AS enrollments, max(last_activity_at) AS act
           FROM ({_SELECTED_ENROLLMENTS_SQL}) e GROUP BY user_id),
     l AS (SELECT user_id, count(*) AS logins, max(last_request_at) AS req
           FROM pseudonym_dim GROUP BY user_id)
SELECT a.user_id, a.enrollments, coalesce(l.logins, 0) AS logins
FROM a LEFT JOIN l ON l.user_id = a.user_id
WHERE a.act IS NULL AND l.req IS NULL
"""


def student_request_activity(spark: SparkSession, root: str,
                             term: str = DEFAULT_TERM) -> DataFrame:
    """Requests of each active student in each course of their active enrollments in ``term``.

    The log is folded to one row per (user, course) before it meets the
    enrollment pairs, so the join moves aggregates, not raw requests.
    """
    t = Tables(spark, root)
    pairs = (term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                      t.enrollment_term_dim, term)
             .select("user_id", "course_id").distinct())
    usage = (merged_requests(spark, root)
             .where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
             .groupBy("user_id", "course_id")
             .agg(F.count("*").alias("requests"),
                  F.countDistinct("timestamp_day").alias("active_days"),
                  F.max("timestamp").alias("last_request_at")))
    return (pairs.join(usage, ["user_id", "course_id"], "left")
            .select("user_id", "course_id",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
                    "last_request_at"))


STUDENT_REQUEST_ACTIVITY_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, course_id FROM ({_SELECTED_ENROLLMENTS_SQL}) e),
     r AS (SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests),
     u AS (SELECT user_id, course_id, count(*) AS requests,
                  count(DISTINCT timestamp_day) AS active_days, max("timestamp") AS last_request_at
           FROM r GROUP BY user_id, course_id)
SELECT p.user_id, p.course_id, coalesce(u.requests, 0) AS requests,
       coalesce(u.active_days, 0) AS active_days, u.last_request_at
FROM p LEFT JOIN u ON u.user_id = p.user_id AND u.course_id = p.course_id
"""


def term_enrollment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments and distinct people per term, course, enrollment type and state."""
    t = Tables(spark, root)
    courses = t.course_dim.select(F.col("id").alias("course_id"),
                                  F.col("enrollment_term_id").alias("term_id"))
    terms = t.enrollment_term_dim.select(F.col("id").alias("term_id"),
                                         F.col("sis_source_id").alias("term_sis_id"))
    return (t.enrollment_dim.select("course_id", "type", "workflow_state", "user_id")
            .join(courses, "course_id")
            .join(terms, "term_id", "left")
            .groupBy("term_sis_id", "course_id", "type", "workflow_state")
            .agg(F.count("*").alias("enrollments"), F.countDistinct("user_id").alias("people")))


TERM_ENROLLMENT_COUNTS_SQL = """
SELECT t.sis_source_id AS term_sis_id, e.course_id, e.type, e.workflow_state,
       count(*) AS enrollments, count(DISTINCT e.user_id) AS people
FROM enrollment_dim e JOIN course_dim c ON c.id = e.course_id
LEFT JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
GROUP BY ALL
"""


def section_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Active students and teachers per section, zero for empty sections."""
    t = Tables(spark, root)
    active = t.enrollment_dim.where(F.col("workflow_state") == "active")
    sizes = active.groupBy("course_section_id").agg(
        F.countDistinct(F.when(F.col("type") == STUDENT, F.col("user_id"))).alias("students"),
        F.countDistinct(F.when(F.col("type").isin(*TEACHING), F.col("user_id")))
        .alias("teachers"))
    sections = t.course_section_dim.select(F.col("id").alias("section_id"), "course_id")
    return (sections.join(sizes, sections["section_id"] == sizes["course_section_id"], "left")
            .select("section_id", "course_id",
                    F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
                    F.coalesce("teachers", F.lit(0)).cast("bigint").alias("teachers")))


SECTION_SIZES_SQL = """
SELECT s.id AS section_id, s.course_id,
       count(DISTINCT CASE WHEN e.type = 'StudentEnrollment' THEN e.user_id END) AS students,
       count(DISTINCT CASE WHEN e.type IN ('TeacherEnrollment', 'TaEnrollment')
                           THEN e.user_id END) AS teachers
FROM course_section_dim s
LEFT JOIN enrollment_dim e ON e.course_section_id = s.id AND e.workflow_state = 'active'
GROUP BY s.id, s.course_id
"""


def enrollment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments the report loses, labelled by the first missing link.

    Each lookup side is a set of distinct ids, so the left joins never
    multiply enrollments.
    """
    t = Tables(spark, root)
    sections = t.course_section_dim.select(F.col("id").alias("course_section_id"),
                                           F.col("enrollment_term_id").alias("term_id"),
                                           F.lit(True).alias("has_section"))
    terms = t.enrollment_term_dim.select(F.col("id").alias("term_id"),
                                         F.lit(True).alias("has_term"))
    users = t.user_dim.select(F.col("id").alias("user_id"), F.lit(True).alias("has_user"))
    logins = (t.pseudonym_dim.select("user_id").distinct()
              .withColumn("has_login", F.lit(True)))
    e = (t.enrollment_dim.select(F.col("id").alias("enrollment_id"), "type", "workflow_state",
                                 "course_section_id", "user_id")
         .join(sections, "course_section_id", "left")
         .join(terms, "term_id", "left")
         .join(users, "user_id", "left")
         .join(logins, "user_id", "left"))
    problem = (F.when(F.col("has_section").isNull(), "no_section")
               .when(F.col("term_id").isNull(), "no_term")
               .when(F.col("has_term").isNull(), "unknown_term")
               .when(F.col("has_user").isNull(), "no_user")
               .when(F.col("has_login").isNull(), "no_login"))
    return (e.select("enrollment_id", "type", "workflow_state", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


ENROLLMENT_ORPHANS_SQL = """
SELECT * FROM (
  SELECT e.id AS enrollment_id, e.type, e.workflow_state,
         CASE WHEN s.id IS NULL THEN 'no_section'
              WHEN s.enrollment_term_id IS NULL THEN 'no_term'
              WHEN t.id IS NULL THEN 'unknown_term'
              WHEN u.id IS NULL THEN 'no_user'
              WHEN NOT EXISTS (SELECT 1 FROM pseudonym_dim p WHERE p.user_id = e.user_id)
                   THEN 'no_login' END AS problem
  FROM enrollment_dim e
  LEFT JOIN course_section_dim s ON s.id = e.course_section_id
  LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
  LEFT JOIN user_dim u ON u.id = e.user_id) x
WHERE problem IS NOT NULL
"""


def shared_sortable_names(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Sortable names held by two or more active students of ``term``."""
    t = Tables(spark, root)
    students = (term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                         t.enrollment_term_dim, term)
                .select("user_id").distinct())
    named = (t.user_dim.select(F.col("id").alias("user_id"), "sortable_name")
             .where(F.col("sortable_name").isNotNull())
             .join(students, "user_id", "left_semi"))
    return (named.groupBy("sortable_name")
            .agg(F.count("*").alias("users"), F.min("user_id").alias("min_user_id"),
                 F.max("user_id").alias("max_user_id"))
            .where(F.col("users") >= 2))


SHARED_SORTABLE_NAMES_SQL = f"""
SELECT u.sortable_name, count(DISTINCT u.id) AS users, min(u.id) AS min_user_id,
       max(u.id) AS max_user_id
FROM user_dim u
WHERE u.sortable_name IS NOT NULL
  AND u.id IN (SELECT user_id FROM ({_SELECTED_ENROLLMENTS_SQL}) e)
GROUP BY u.sortable_name HAVING count(DISTINCT u.id) >= 2
"""


def sis_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """SIS user ids carried by the logins of more than one person."""
    t = Tables(spark, root)
    return (t.pseudonym_dim.where(F.col("sis_user_id").isNotNull())
            .groupBy("sis_user_id")
            .agg(F.countDistinct("user_id").alias("users"), F.count("*").alias("logins"),
                 F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"))
            .where(F.col("users") >= 2))


SIS_ID_CONFLICTS_SQL = """
SELECT sis_user_id, count(DISTINCT user_id) AS users, count(*) AS logins,
       min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM pseudonym_dim WHERE sis_user_id IS NOT NULL
GROUP BY sis_user_id HAVING count(DISTINCT user_id) >= 2
"""


def user_last_login(spark: SparkSession, root: str) -> DataFrame:
    """Per user with a login: login count, latest sign-in and latest request, no defaults."""
    t = Tables(spark, root)
    return t.pseudonym_dim.groupBy("user_id").agg(
        F.count("*").alias("logins"),
        F.max(latest_login()).alias("login_at"),
        F.max("last_request_at").alias("last_request_at"))


USER_LAST_LOGIN_SQL = """
SELECT user_id, count(*) AS logins,
       greatest(max(current_login_at), max(last_login_at)) AS login_at,
       max(last_request_at) AS last_request_at
FROM pseudonym_dim GROUP BY user_id
"""


def activity_request_gap(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Recorded last activity of each selected enrollment against its last logged request."""
    t = Tables(spark, root)
    selected = term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                        t.enrollment_term_dim, term)
    last = (t.requests.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
            .groupBy("user_id", "course_id").agg(F.max("timestamp").alias("last_request_at")))
    return (selected.select(F.col("id").alias("enrollment_id"), "user_id", "course_id",
                            "last_activity_at")
            .join(last, ["user_id", "course_id"], "left")
            .select("enrollment_id", "user_id", "course_id", "last_activity_at",
                    "last_request_at",
                    whole_seconds_between("last_activity_at", "last_request_at")
                    .alias("gap_seconds")))


ACTIVITY_REQUEST_GAP_SQL = f"""
WITH r AS (SELECT user_id, course_id, max("timestamp") AS last_request_at
           FROM requests GROUP BY user_id, course_id)
SELECT e.id AS enrollment_id, e.user_id, e.course_id, e.last_activity_at, r.last_request_at,
       CAST(trunc((epoch_us(r.last_request_at) - epoch_us(e.last_activity_at)) / 1000000.0)
            AS BIGINT) AS gap_seconds
FROM ({_SELECTED_ENROLLMENTS_SQL}) e
LEFT JOIN r ON r.user_id = e.user_id AND r.course_id = e.course_id
"""


def course_term_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Sections whose own term is missing or differs from their course's term."""
    t = Tables(spark, root)
    courses = t.course_dim.select(F.col("id").alias("course_id"),
                                  F.col("enrollment_term_id").alias("course_term_id"))
    section_codes = t.enrollment_term_dim.select(
        F.col("id").alias("section_term_id"), F.col("sis_source_id").alias("section_term_sis_id"))
    course_codes = t.enrollment_term_dim.select(F.col("id").alias("course_term_id"),
                                                F.col("sis_source_id").alias("course_term_sis_id"))
    s = (t.course_section_dim.select(F.col("id").alias("section_id"), "course_id",
                                     F.col("enrollment_term_id").alias("section_term_id"))
         .join(courses, "course_id")
         .where(F.col("section_term_id").isNull()
                | ~F.col("section_term_id").eqNullSafe(F.col("course_term_id"))))
    return (s.join(section_codes, "section_term_id", "left")
            .join(course_codes, "course_term_id", "left")
            .select("section_id", "course_id", "section_term_sis_id", "course_term_sis_id",
                    F.when(F.col("section_term_id").isNull(), "no_section_term")
                    .otherwise("different_term").alias("kind")))


COURSE_TERM_MISMATCH_SQL = """
SELECT s.id AS section_id, s.course_id, ts.sis_source_id AS section_term_sis_id,
       tc.sis_source_id AS course_term_sis_id,
       CASE WHEN s.enrollment_term_id IS NULL THEN 'no_section_term' ELSE 'different_term' END
         AS kind
FROM course_section_dim s JOIN course_dim c ON c.id = s.course_id
LEFT JOIN enrollment_term_dim ts ON ts.id = s.enrollment_term_id
LEFT JOIN enrollment_term_dim tc ON tc.id = c.enrollment_term_id
WHERE s.enrollment_term_id IS NULL
   OR s.enrollment_term_id IS DISTINCT FROM c.enrollment_term_id
"""


def section_activity_summary(spark: SparkSession, root: str, term: str = DEFAULT_TERM,
                             cutoff: dt.datetime = dt.datetime(2022, 12, 2),
                             recent_days: int = 7) -> DataFrame:
    """Per section of ``term``: active students, how many were active recently or never.

    A student counts once per section (distinct user); their latest course
    activity is the greatest ``last_activity_at`` over their active student
    enrollments in the section.  ``recent`` means on or after ``cutoff`` minus
    ``recent_days`` and before ``cutoff``.
    """
    t = Tables(spark, root)
    selected = term_student_enrollments(t.enrollment_dim, t.course_section_dim,
                                        t.enrollment_term_dim, term)
    per_student = selected.groupBy("course_section_id", "user_id").agg(
        F.max("last_activity_at").alias("latest"))
    cut = ntz_literal(cutoff)
    start = ntz_literal(cutoff - dt.timedelta(days=recent_days))
    recent = (F.col("latest") >= start) & (F.col("latest") < cut)
    sections = t.course_section_dim.select(F.col("id").alias("course_section_id"),
                                           F.col("course_id"), F.col("name").alias("section_name"))
    return (per_student.groupBy("course_section_id").agg(
        F.count("*").alias("students"),
        F.count(F.when(recent, True)).alias("recently_active"),
        F.count(F.when(F.col("latest").isNull(), True)).alias("never_active"),
        F.max("latest").alias("latest_activity_at"))
        .join(sections, "course_section_id")
        .select(F.col("course_section_id").alias("section_id"), "course_id", "section_name",
                "students", "recently_active", "never_active", "latest_activity_at"))


SECTION_ACTIVITY_SUMMARY_SQL = f"""
WITH s AS (SELECT course_section_id, user_id, max(last_activity_at) AS latest
           FROM ({_SELECTED_ENROLLMENTS_SQL}) e GROUP BY course_section_id, user_id)
SELECT s.course_section_id AS section_id, c.course_id, c.name AS section_name,
       count(*) AS students,
       count(*) FILTER (WHERE latest >= TIMESTAMP '2022-11-25 00:00:00'
                          AND latest < TIMESTAMP '2022-12-02 00:00:00') AS recently_active,
       count(*) FILTER (WHERE latest IS NULL) AS never_active,
       max(latest) AS latest_activity_at
FROM s JOIN course_section_dim c ON c.id = s.course_section_id
GROUP BY s.course_section_id, c.course_id, c.name
"""
