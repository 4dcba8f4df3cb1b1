"""Reports on courses and terms: what students opened, how long they worked, who came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.operators.enrollments import ACTIVE, STUDENT, term_student_enrollments
from campuslens.session import checkpointed
from campuslens.sources.merged import merged_requests
from campuslens.sources.tables import Tables

ITEM_KEYS = ["course_id", "item_type", "item_id"]


def course_item_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many of a course's active students opened each assignment, quiz and discussion.

    Requests are folded to one row per item and person before they meet the
    enrollments, so a much-used item joins as many rows as it has visitors.
    Requests that staff made as a student count as requests but not as views.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("item_type"), F.col(f"{kind}_id").alias("item_id"))
                      for kind in ("assignment", "quiz", "discussion")])
    named = (merged_requests(spark, root).where(F.col("course_id").isNotNull())
             .select("course_id", "user_id", "real_user_id", "timestamp",
                     F.explode(F.filter(kinds, lambda item: item["item_id"].isNotNull()))
                     .alias("item"))
             .select("course_id", "item.*", "user_id", "real_user_id", "timestamp"))
    own = F.col("real_user_id").isNull()
    visits = named.groupBy(*ITEM_KEYS, "user_id").agg(
        F.count("*").alias("requests"), F.count(F.when(own, True)).alias("own_requests"),
        F.min(F.when(own, F.col("timestamp"))).alias("first_at"))

    students = (Tables(spark, root).enrollment_dim
                .where((F.col("workflow_state") == ACTIVE) & (F.col("type") == STUDENT)
                       & F.col("user_id").isNotNull())
                .select("course_id", "user_id").distinct())
    class_sizes = students.groupBy("course_id").agg(F.count("*").alias("students"))
    viewed = F.col("is_student") & (F.col("own_requests") > 0)
    items = (visits.join(students.withColumn("is_student", F.lit(True)),
                         ["course_id", "user_id"], "left")
             .groupBy(*ITEM_KEYS).agg(
                 F.sum("requests").alias("requests"),
                 F.count(F.when(viewed, True)).alias("viewers"),
                 F.min(F.when(viewed, F.col("first_at"))).alias("first_viewed_at")))
    return items.join(class_sizes, "course_id", "left").select(
        *ITEM_KEYS, "requests", F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        "viewers", "first_viewed_at")


COURSE_ITEM_REACH_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests WHERE course_id IS NOT NULL),
i AS (SELECT *, 'assignment' AS item_type, assignment_id AS item_id FROM r
      UNION ALL SELECT *, 'quiz', quiz_id FROM r
      UNION ALL SELECT *, 'discussion', discussion_id FROM r),
s AS (SELECT DISTINCT course_id, user_id FROM enrollment_dim
      WHERE workflow_state = 'active' AND type = 'StudentEnrollment' AND user_id IS NOT NULL)
SELECT i.course_id, i.item_type, i.item_id, count(*) AS requests,
       (SELECT count(*) FROM s c WHERE c.course_id = i.course_id) AS students,
       count(DISTINCT s.user_id) FILTER (WHERE i.real_user_id IS NULL) AS viewers,
       min(i."timestamp") FILTER (WHERE i.real_user_id IS NULL AND s.user_id IS NOT NULL)
           AS first_viewed_at
FROM i LEFT JOIN s ON s.course_id = i.course_id AND s.user_id = i.user_id
WHERE i.item_id IS NOT NULL
GROUP BY i.course_id, i.item_type, i.item_id
"""


def exam_clashes(spark: SparkSession, root: str, term: str = "2022.Fall") -> DataFrame:
    """Pairs of a term's courses that share students, with how many they share.

    Each student brings the pairs of their own courses, a handful in a term,
    which are counted on the map side before the shuffle.
    """
    t = Tables(spark, root)
    taken = term_student_enrollments(
        t.enrollment_dim, t.course_section_dim, t.enrollment_term_dim, term).select(
            "user_id", "course_id").distinct()
    one = taken.select("user_id", F.col("course_id").alias("course_a"))
    two = taken.select("user_id", F.col("course_id").alias("course_b"))
    return (one.join(two, "user_id").where(F.col("course_a") < F.col("course_b"))
            .groupBy("course_a", "course_b").agg(F.count("*").alias("shared_students")))


EXAM_CLASHES_SQL = """
WITH e AS (SELECT e.user_id, e.course_id FROM enrollment_dim e
           JOIN course_section_dim s ON s.id = e.course_section_id
           JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
           WHERE e.workflow_state = 'active' AND e.type = 'StudentEnrollment'
             AND t.sis_source_id = '2022.Fall')
SELECT a.course_id AS course_a, b.course_id AS course_b,
       count(DISTINCT a.user_id) AS shared_students
FROM e a JOIN e b ON b.user_id = a.user_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id
"""


def course_time_on_task(spark: SparkSession, root: str, idle_minutes: int = 30) -> DataFrame:
    """Requests and seconds of work of each person in each course.

    The time between two of a person's requests counts for the course of the first, unless
    it is longer than ``idle_minutes``.  Days are measured apart and then joined at
    midnight, so the busiest account is not one task's work.  Requests that someone
    else made as the person are left out.
    """
    log = merged_requests(spark, root).where("user_id IS NOT NULL AND real_user_id IS NULL").select(
        "user_id", "course_id", "timestamp")
    moments = log.groupBy("user_id", "timestamp").agg(
        F.max("course_id").alias("course_id"), F.count("course_id").alias("requests")).withColumn(
            "day", F.to_date("timestamp"))
    within = Window.partitionBy("user_id", "day").orderBy("timestamp")
    steps = moments.select("user_id", "course_id", "timestamp",
                           F.lead("timestamp").over(within).alias("next"))
    days = moments.groupBy("user_id", "day").agg(
        F.min("timestamp").alias("first"), F.max(F.struct("timestamp", "course_id")).alias("last"))
    overnight = days.select(
        "user_id", "last.course_id", "last.timestamp",
        F.lead("first").over(Window.partitionBy("user_id").orderBy("day")).alias("next"))
    gap = F.timestamp_diff("MICROSECOND", "timestamp", "next")
    worked = steps.unionByName(overnight).where("course_id IS NOT NULL").select(
        "user_id", "course_id", gap.alias("micros")).where(
            F.col("micros") <= idle_minutes * 60_000_000)
    counted = log.where("course_id IS NOT NULL").select("user_id", "course_id", F.lit(1).alias("n"))
    return counted.select("*", F.lit(0).cast("long").alias("micros")).unionByName(
        worked.select("user_id", "course_id", F.lit(0).alias("n"), "micros")).groupBy(
            "user_id", "course_id").agg(
                F.sum("n").alias("requests"),
                F.floor(F.sum("micros") / 1_000_000).cast("long").alias("seconds"))


COURSE_TIME_ON_TASK_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests
           WHERE user_id IS NOT NULL AND real_user_id IS NULL),
m AS (SELECT user_id, "timestamp" AS ts, max(course_id) AS course_id FROM r GROUP BY ALL),
g AS (SELECT *, date_diff('microsecond', ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS us
      FROM m),
s AS (SELECT user_id, course_id, sum(us) AS us FROM g WHERE us <= 1800000000 GROUP BY ALL)
SELECT c.user_id, c.course_id, c.requests, CAST(coalesce(s.us, 0) // 1000000 AS BIGINT) AS seconds
FROM (SELECT user_id, course_id, count(*) AS requests FROM r WHERE course_id IS NOT NULL
      GROUP BY ALL) c
LEFT JOIN s ON s.user_id = c.user_id AND s.course_id = c.course_id
"""


def term_persistence(spark: SparkSession, root: str) -> DataFrame:
    """For each term and later term, how many of the first term's students came back.

    A person takes part in a few terms, so pairing each person's terms stays small.
    """
    t = Tables(spark, root)
    enrolled = t.enrollment_dim.where(F.col("type") == STUDENT).where(
        F.col("workflow_state").isin("active", "completed"))
    sections = t.course_section_dim.select(F.col("id").alias("course_section_id"),
                                           F.col("enrollment_term_id").alias("term_id"))
    students = checkpointed(enrolled.join(sections, "course_section_id").select(
        "user_id", "term_id").distinct())
    # Each term beside those that start no earlier; there are only as many as the school has terms.
    since = Window.orderBy(F.desc("date_start")).rowsBetween(Window.unboundedPreceding, 0)
    pairs = (t.enrollment_term_dim.where("date_start IS NOT NULL").select(
        F.col("id").alias("term_id"), "date_start", "date_end")
        .withColumn("others", F.collect_list(F.struct("term_id", "date_start")).over(since))
        .withColumn("later", F.explode("others"))
        .where("later.date_start > date_end")
        .select("term_id", F.col("later.term_id").alias("later_term_id")))
    again = students.select("user_id", F.col("term_id").alias("later_term_id"))
    returned = students.join(again, "user_id").groupBy("term_id", "later_term_id").agg(
        F.count("*").alias("returned"))
    return (pairs.join(students.groupBy("term_id").agg(F.count("*").alias("students")), "term_id")
            .join(returned, ["term_id", "later_term_id"], "left")
            .select("term_id", "later_term_id", "students",
                    F.coalesce("returned", F.lit(0).cast("long")).alias("returned")))


TERM_PERSISTENCE_SQL = """
WITH s AS (SELECT DISTINCT e.user_id, s.enrollment_term_id AS term_id
           FROM enrollment_dim e JOIN course_section_dim s ON s.id = e.course_section_id
           WHERE e.type = 'StudentEnrollment' AND e.workflow_state IN ('active', 'completed'))
SELECT a.id AS term_id, b.id AS later_term_id, count(DISTINCT s.user_id) AS students,
       count(DISTINCT r.user_id) AS returned
FROM enrollment_term_dim a JOIN enrollment_term_dim b ON b.date_start > a.date_end
JOIN s ON s.term_id = a.id LEFT JOIN s r ON r.term_id = b.id AND r.user_id = s.user_id
GROUP BY a.id, b.id
"""
