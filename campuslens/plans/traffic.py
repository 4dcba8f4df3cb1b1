"""Reports over the request log: usage, load, errors, sessions and audits.

Unless a report says otherwise, a request is a log row with ``dump_seq``
ignored, and rows equal in every other column are one request, so repeats
within a dump and re-deliveries in later dumps do not inflate any count.
Reports read that merged log (see :mod:`campuslens.sources.merged`), built
once per version of the log's files.  Reports that only need distinct
counts or maxima read the raw log, because duplicates cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.functions.columns import http_status_code, week_start, whole_seconds_between
from campuslens.operators.accounts import stored_account_closure, with_lms_ids
from campuslens.sources.merged import merged_requests
from campuslens.sources.tables import Tables, table_path

# Base-2 logarithm of a distinct-count sketch's size.  Its relative standard
# error is below 0.9%, five times which stays below the 5% these estimates promise.
SKETCH_LOG_SIZE = 14
# Accuracy of the percentile sketch: rank error at most 1/accuracy of the group.
PERCENTILE_ACCURACY = 10_000

_DISTINCT = "(SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests)"


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct signed-in users and requests per calendar day of the log."""
    r = merged_requests(spark, root)
    return r.groupBy("timestamp_day").agg(F.countDistinct("user_id").alias("active_users"),
                                          F.count("*").alias("requests"))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT timestamp_day, count(DISTINCT user_id) AS active_users, count(*) AS requests
FROM {_DISTINCT} r GROUP BY timestamp_day
"""


def _distinct_estimate(column: str, log_size: int) -> Column:
    """About how many distinct non-null values; a group of few values has a small sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, log_size)).cast("double")


def approx_daily_active_users(spark: SparkSession, root: str,
                              log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Distinct users per day from a HyperLogLog sketch.

    Sketches merge map-side, so each day ships one small sketch per task
    instead of its user ids; repeats need no merge since they cannot change a
    distinct count.
    """
    r = Tables(spark, root).requests
    return r.groupBy("timestamp_day").agg(
        _distinct_estimate("user_id", log_size).alias("active_users_estimate"))


def approx_course_reach(spark: SparkSession, root: str,
                        log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Distinct users per course over the whole log, from a HyperLogLog sketch."""
    r = Tables(spark, root).requests.where(F.col("course_id").isNotNull())
    return r.groupBy("course_id").agg(
        _distinct_estimate("user_id", log_size).alias("users_estimate"))


def course_daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct users and sessions, and error responses per course and day."""
    r = merged_requests(spark, root).where(F.col("course_id").isNotNull())
    return course_day_counts(r)


def course_day_counts(r: DataFrame) -> DataFrame:
    """Engagement aggregates of already-merged requests per (course_id, timestamp_day)."""
    return r.groupBy("course_id", "timestamp_day").agg(
        F.count("*").alias("requests"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.when(http_status_code() >= 400, True)).alias("errors"))


COURSE_DAILY_ENGAGEMENT_SQL = f"""
SELECT course_id, timestamp_day, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE TRY_CAST(trim(http_status) AS BIGINT) >= 400) AS errors
FROM {_DISTINCT} r WHERE course_id IS NOT NULL GROUP BY course_id, timestamp_day
"""


def top_courses_by_requests(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested courses of each day, ties to the smaller course id.

    Ranking runs over per-(day, course) counts, so a window partition holds one
    day's courses, never its requests.
    """
    r = merged_requests(spark, root).select("timestamp_day", "course_id")
    counts = (r.where(F.col("course_id").isNotNull())
              .groupBy("timestamp_day", "course_id").agg(F.count("*").alias("requests")))
    w = Window.partitionBy("timestamp_day").orderBy(F.desc("requests"), F.asc("course_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("timestamp_day", "rank", "course_id", "requests"))


TOP_COURSES_BY_REQUESTS_SQL = f"""
SELECT timestamp_day, rank, course_id, requests FROM (
  SELECT timestamp_day, course_id, count(*) AS requests,
         CAST(row_number() OVER (PARTITION BY timestamp_day
                                 ORDER BY count(*) DESC, course_id) AS INTEGER) AS rank
  FROM {_DISTINCT} r WHERE course_id IS NOT NULL GROUP BY timestamp_day, course_id) x
WHERE rank <= 10
"""


def heavy_users(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` users with the most requests, with their share of all requests.

    The top ``n`` come from a distributed top-k (each task keeps its best
    ``n``); the grand total is a scalar subquery, evaluated once.
    """
    r = merged_requests(spark, root).select("user_id", "timestamp_day")
    total = r.agg(F.count("*")).scalar()
    per_user = (r.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count("*").alias("requests"),
                     F.countDistinct("timestamp_day").alias("active_days")))
    top = per_user.orderBy(F.desc("requests"), F.asc("user_id")).limit(n)
    w = Window.orderBy(F.desc("requests"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "requests",
                      (F.col("requests") / total).alias("share"), "active_days")


HEAVY_USERS_SQL = f"""
WITH r AS {_DISTINCT}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS requests, count(*) / (SELECT count(*) FROM r) AS share,
       count(DISTINCT timestamp_day) AS active_days
FROM r WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY requests DESC, user_id LIMIT 20
"""


def hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct users by weekday (1 = Monday) and hour, as stored."""
    r = merged_requests(spark, root).select("timestamp", "user_id")
    return (r.select((F.weekday("timestamp") + 1).alias("weekday"),
                     F.hour("timestamp").alias("hour"), "user_id")
            .groupBy("weekday", "hour")
            .agg(F.count("*").alias("requests"), F.countDistinct("user_id").alias("users")))


HOURLY_LOAD_SQL = f"""
SELECT CAST(isodow("timestamp") AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS requests, count(DISTINCT user_id) AS users
FROM {_DISTINCT} r GROUP BY ALL
"""


def http_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Client (4xx) and server (5xx) errors per day and controller."""
    r = merged_requests(spark, root)
    code = http_status_code()
    return r.groupBy("timestamp_day", "web_application_controller").agg(
        F.count("*").alias("requests"),
        F.count(F.when(code.between(400, 499), True)).alias("client_errors"),
        F.count(F.when(code.between(500, 599), True)).alias("server_errors"))


HTTP_ERROR_RATES_SQL = f"""
SELECT timestamp_day, web_application_controller, count(*) AS requests,
       count(*) FILTER (WHERE TRY_CAST(trim(http_status) AS BIGINT) BETWEEN 400 AND 499)
         AS client_errors,
       count(*) FILTER (WHERE TRY_CAST(trim(http_status) AS BIGINT) BETWEEN 500 AND 599)
         AS server_errors
FROM {_DISTINCT} r GROUP BY ALL
"""


def request_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per day, log rows naming a user or course absent from the snapshots.

    Rows are first folded to (day, user, course) counts; the much smaller
    result meets the dimension ids, and each dimension side is a set of unique
    ids, so the lookups never multiply rows.
    """
    t = Tables(spark, root)
    folded = (t.requests.groupBy("timestamp_day", "user_id", "course_id")
              .agg(F.count("*").alias("n")))
    users = t.user_dim.select(F.col("id").alias("user_id"), F.lit(True).alias("user_known"))
    courses = t.course_dim.select(F.col("id").alias("course_id"),
                                  F.lit(True).alias("course_known"))
    flagged = (folded.join(users, "user_id", "left").join(courses, "course_id", "left")
               .withColumn("bad_user", F.col("user_id").isNotNull()
                           & F.col("user_known").isNull())
               .withColumn("bad_course", F.col("course_id").isNotNull()
                           & F.col("course_known").isNull())
               .where(F.col("bad_user") | F.col("bad_course")))
    return flagged.groupBy("timestamp_day").agg(
        F.sum(F.when(F.col("bad_user"), F.col("n")).otherwise(0)).alias("unknown_user_rows"),
        F.sum(F.when(F.col("bad_course"), F.col("n")).otherwise(0)).alias("unknown_course_rows"),
        F.countDistinct(F.when(F.col("bad_user"), F.col("user_id")))
        .alias("distinct_unknown_users"),
        F.countDistinct(F.when(F.col("bad_course"), F.col("course_id")))
        .alias("distinct_unknown_courses"))


REQUEST_ORPHANS_SQL = """
WITH f AS (
  SELECT r.timestamp_day, r.user_id, r.course_id,
         r.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.id = r.user_id)
           AS bad_user,
         r.course_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM course_dim c WHERE c.id = r.course_id)
           AS bad_course
  FROM requests r)
SELECT timestamp_day, count(*) FILTER (WHERE bad_user) AS unknown_user_rows,
       count(*) FILTER (WHERE bad_course) AS unknown_course_rows,
       count(DISTINCT CASE WHEN bad_user THEN user_id END) AS distinct_unknown_users,
       count(DISTINCT CASE WHEN bad_course THEN course_id END) AS distinct_unknown_courses
FROM f WHERE bad_user OR bad_course GROUP BY timestamp_day
"""


def masquerade_requests(spark: SparkSession, root: str) -> DataFrame:
    """Who acted as whom: requests where real_user_id differs from user_id."""
    r = merged_requests(spark, root)
    acting = r.where(F.col("real_user_id").isNotNull()
                     & ~F.col("real_user_id").eqNullSafe(F.col("user_id")))
    return acting.groupBy("real_user_id", "user_id").agg(
        F.count("*").alias("requests"), F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"), F.countDistinct("course_id").alias("courses"))


MASQUERADE_REQUESTS_SQL = f"""
SELECT real_user_id, user_id, count(*) AS requests, min("timestamp") AS first_at,
       max("timestamp") AS last_at, count(DISTINCT course_id) AS courses
FROM {_DISTINCT} r
WHERE real_user_id IS NOT NULL AND real_user_id IS DISTINCT FROM user_id
GROUP BY real_user_id, user_id
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged session: user, start, end, length, requests, courses."""
    r = merged_requests(spark, root).where(F.col("session_id").isNotNull())
    s = r.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"), F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"), F.count("*").alias("requests"),
        F.countDistinct("course_id").alias("courses"))
    return s.select("session_id", "user_id", "started_at", "ended_at",
                    whole_seconds_between("started_at", "ended_at").alias("seconds"),
                    "requests", "courses")


USER_SESSIONS_SQL = f"""
SELECT session_id, max(user_id) AS user_id, min("timestamp") AS started_at,
       max("timestamp") AS ended_at,
       CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0)
            AS BIGINT) AS seconds,
       count(*) AS requests, count(DISTINCT course_id) AS courses
FROM {_DISTINCT} r WHERE session_id IS NOT NULL GROUP BY session_id
"""


def interaction_time_percentiles(spark: SparkSession, root: str,
                                 accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 of interaction time per controller and action.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the shuffle carries summaries, and its answers are values of the group.
    """
    r = (merged_requests(spark, root)
         .where(F.col("interaction_micros").isNotNull()))
    q = F.percentile_approx("interaction_micros", [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("web_application_controller", "web_application_action").agg(
        F.count("*").alias("requests"), q.alias("q"))
    return agg.select("web_application_controller", "web_application_action", "requests",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def term_daily_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests, users and courses per term and day, through each request's course.

    Requests are folded to (course, day, user) first; only that meets the
    course and term tables.
    """
    t = Tables(spark, root)
    folded = (merged_requests(spark, root).where(F.col("course_id").isNotNull())
              .groupBy("course_id", "timestamp_day", "user_id").agg(F.count("*").alias("n")))
    courses = t.course_dim.select(F.col("id").alias("course_id"),
                                  F.col("enrollment_term_id").alias("term_id"))
    terms = t.enrollment_term_dim.select(F.col("id").alias("term_id"),
                                         F.col("sis_source_id").alias("term_sis_id"))
    return (folded.join(courses, "course_id").join(terms, "term_id", "left")
            .groupBy("term_sis_id", "timestamp_day")
            .agg(F.sum("n").alias("requests"), F.countDistinct("user_id").alias("users"),
                 F.countDistinct("course_id").alias("courses")))


TERM_DAILY_REQUESTS_SQL = f"""
SELECT t.sis_source_id AS term_sis_id, r.timestamp_day, count(*) AS requests,
       count(DISTINCT r.user_id) AS users, count(DISTINCT r.course_id) AS courses
FROM {_DISTINCT} r JOIN course_dim c ON c.id = r.course_id
LEFT JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
GROUP BY ALL
"""


def account_weekly_requests(spark: SparkSession, root: str) -> DataFrame:
    """Weekly requests and users per account, counting every account below it too.

    Requests are folded to (course, week, user) counts, mapped to the course's
    account, then fanned out along the account closure (one row per ancestor,
    bounded by the tree's depth) before the final aggregate.
    """
    t = Tables(spark, root)
    folded = (merged_requests(spark, root).where(F.col("course_id").isNotNull())
              .groupBy("course_id", week_start("timestamp").alias("week_start"), "user_id")
              .agg(F.count("*").alias("n")))
    courses = t.course_dim.select(F.col("id").alias("course_id"),
                                  F.col("account_id").alias("descendant_id"))
    closure = with_lms_ids(stored_account_closure(spark, table_path(root, "account_dim")),
                           t.account_dim)
    return (folded.join(courses, "course_id").join(closure, "descendant_id")
            .groupBy(F.col("ancestor_lms_id").alias("account_lms_id"), "week_start")
            .agg(F.sum("n").alias("requests"), F.countDistinct("user_id").alias("users")))


ACCOUNT_WEEKLY_REQUESTS_SQL = """
WITH RECURSIVE walk(descendant_id, ancestor_id, distance) AS (
  SELECT id, id, 0 FROM account_dim
  UNION
  SELECT w.descendant_id, p.id, w.distance + 1
  FROM walk w JOIN account_dim c ON c.id = w.ancestor_id
  JOIN account_dim p ON p.id = c.parent_account_id
  WHERE w.distance < (SELECT count(*) FROM account_dim)),
closure AS (SELECT DISTINCT descendant_id, ancestor_id FROM walk)
SELECT a.lms_id AS account_lms_id, CAST(date_trunc('week', r."timestamp") AS DATE) AS week_start,
       count(*) AS requests, count(DISTINCT r.user_id) AS users
FROM (SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests WHERE course_id IS NOT NULL) r
JOIN course_dim c ON c.id = r.course_id
JOIN closure w ON w.descendant_id = c.account_id
JOIN account_dim a ON a.id = w.ancestor_id
GROUP BY ALL
"""


def course_weekly_active_students(spark: SparkSession, root: str) -> DataFrame:
    """Per course and week: requests, and how many of its enrolled students made them.

    A course's students are the distinct users with an active student
    enrollment in it.  Requests (merged log, non-null course) are folded to
    (course, week, user) counts before they meet the student list, so the
    join moves aggregates.
    """
    t = Tables(spark, root)
    folded = (merged_requests(spark, root).where(F.col("course_id").isNotNull())
              .groupBy("course_id", week_start("timestamp").alias("week_start"), "user_id")
              .agg(F.count("*").alias("n")))
    students = (t.enrollment_dim.where((F.col("workflow_state") == "active")
                                       & (F.col("type") == "StudentEnrollment"))
                .select("course_id", "user_id").distinct())
    enrolled = students.groupBy("course_id").agg(F.count("*").alias("enrolled_students"))
    marked = folded.join(students.withColumn("is_student", F.lit(True)),
                         ["course_id", "user_id"], "left")
    weekly = marked.groupBy("course_id", "week_start").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("is_student"), F.col("n")).otherwise(0)).alias("student_requests"),
        F.count(F.when(F.col("is_student"), True)).alias("active_students"))
    return (weekly.join(enrolled, "course_id", "left")
            .select("course_id", "week_start", "requests", "student_requests", "active_students",
                    F.coalesce("enrolled_students", F.lit(0)).alias("enrolled_students")))


COURSE_WEEKLY_ACTIVE_STUDENTS_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests WHERE course_id IS NOT NULL),
st AS (SELECT DISTINCT course_id, user_id FROM enrollment_dim
       WHERE workflow_state = 'active' AND type = 'StudentEnrollment'),
en AS (SELECT course_id, count(*) AS enrolled_students FROM st GROUP BY course_id)
SELECT r.course_id, CAST(date_trunc('week', r."timestamp") AS DATE) AS week_start,
       count(*) AS requests, count(st.user_id) AS student_requests,
       count(DISTINCT st.user_id) AS active_students,
       coalesce(any_value(en.enrolled_students), 0) AS enrolled_students
FROM r LEFT JOIN st ON st.course_id = r.course_id AND st.user_id = r.user_id
LEFT JOIN en ON en.course_id = r.course_id
GROUP BY r.course_id, week_start
"""
