"""Grading standards across the account tree, and listings of accounts and courses.

These jobs answer the questions an administrator asks of the web API one
call at a time (which standards does each account and course carry, which
courses of a term lack one, which standard governs a course) as joins over
the landed account, course, term and standard tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators.accounts import (
    child_accounts, lookup_by_lms_id, stored_account_closure, with_lms_ids)
from campuslens.operators.grading import attach_standards, owners, standard_owner_ids
from campuslens.sources.tables import Tables, table_path

AUDIT_TERM = "2021.Fall"
ROOT_LMS_ID = 1
ACADEMIC_LMS_ID = 126


def account_lookup(spark: SparkSession, root: str,
                   ids: tuple[int, ...] = (ROOT_LMS_ID, ACADEMIC_LMS_ID)) -> DataFrame:
    """Accounts with the given public ids, with their parent's public id."""
    a = Tables(spark, root).account_dim
    parents = a.select(F.col("id").alias("pid"), F.col("lms_id").alias("parent_lms_id"))
    chosen = lookup_by_lms_id(a, list(ids))
    return (chosen.join(parents, chosen["parent_account_id"] == parents["pid"], "left")
            .select(F.col("lms_id").alias("account_id"), "name", "depth", "workflow_state",
                    "parent_lms_id"))


ACCOUNT_LOOKUP_SQL = """
SELECT a.lms_id AS account_id, a.name, a.depth, a.workflow_state, p.lms_id AS parent_lms_id
FROM account_dim a LEFT JOIN account_dim p ON p.id = a.parent_account_id
WHERE a.lms_id IN (1, 126)
"""


def child_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Direct sub-accounts of every account."""
    return child_accounts(Tables(spark, root).account_dim)


CHILD_ACCOUNTS_SQL = """
SELECT p.lms_id AS parent_lms_id, c.lms_id AS child_lms_id, c.name AS child_name,
       c.workflow_state AS child_state
FROM account_dim c JOIN account_dim p ON p.id = c.parent_account_id
"""


def _closure(spark: SparkSession, root: str) -> DataFrame:
    """(descendant_id, ancestor_id, distance) of the account tree, walked once per version."""
    return stored_account_closure(spark, table_path(root, "account_dim"))


def _course_terms(t: Tables) -> DataFrame:
    terms = t.enrollment_term_dim.select(F.col("id").alias("term_id"),
                                         F.col("sis_source_id").alias("term_sis_id"))
    return t.course_dim.join(terms, t.course_dim["enrollment_term_id"] == terms["term_id"], "left")


def account_courses(spark: SparkSession, root: str) -> DataFrame:
    """Each account's own courses with the term's SIS id."""
    t = Tables(spark, root)
    accts = t.account_dim.select(F.col("id").alias("aid"), F.col("lms_id").alias("account_lms_id"))
    c = _course_terms(t)
    return (c.join(accts, c["account_id"] == accts["aid"])
            .select("account_lms_id", F.col("lms_id").alias("course_lms_id"),
                    F.col("name").alias("course_name"), F.col("code").alias("course_code"),
                    F.col("workflow_state").alias("course_state"), "term_sis_id"))


ACCOUNT_COURSES_SQL = """
SELECT a.lms_id AS account_lms_id, c.lms_id AS course_lms_id, c.name AS course_name,
       c.code AS course_code, c.workflow_state AS course_state, t.sis_source_id AS term_sis_id
FROM course_dim c JOIN account_dim a ON a.id = c.account_id
LEFT JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
"""


def courses_of_term(courses: DataFrame, terms: DataFrame, term: str) -> DataFrame:
    """Courses whose term's SIS id equals ``term`` exactly."""
    ids = terms.where(F.col("sis_source_id") == term).select(F.col("id").alias("tid"))
    return courses.join(ids, courses["enrollment_term_id"] == ids["tid"], "left_semi")


def term_courses(spark: SparkSession, root: str, term: str = AUDIT_TERM) -> DataFrame:
    """The courses of one term by SIS id."""
    t = Tables(spark, root)
    return courses_of_term(t.course_dim, t.enrollment_term_dim, term).select(
        F.col("lms_id").alias("course_lms_id"), "name", "code", "workflow_state", "account_id")


TERM_COURSES_SQL = """
SELECT c.lms_id AS course_lms_id, c.name, c.code, c.workflow_state, c.account_id
FROM course_dim c JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
WHERE t.sis_source_id = '2021.Fall'
"""


def attach_grading_standards(spark: SparkSession, root: str) -> DataFrame:
    """Standards of every account and course, keeping owners without any."""
    t = Tables(spark, root)
    return attach_standards(owners(t.account_dim, t.course_dim), t.grading_standards).select(
        "owner_type", "owner_id", "standard_id", "title")


ATTACH_GRADING_STANDARDS_SQL = """
WITH o AS (SELECT 'Account' AS owner_type, lms_id AS owner_id FROM account_dim
           UNION ALL SELECT 'Course', lms_id FROM course_dim)
SELECT o.owner_type, o.owner_id, g.id AS standard_id, g.title
FROM o LEFT JOIN grading_standards g ON g.context_type = o.owner_type AND g.context_id = o.owner_id
"""


def _departments(t: Tables, parent_lms_id: int) -> DataFrame:
    parent = t.account_dim.where(F.col("lms_id") == parent_lms_id).select(F.col("id").alias("pid"))
    return t.account_dim.join(parent, t.account_dim["parent_account_id"] == parent["pid"],
                              "left_semi")


def grading_audit(spark: SparkSession, root: str, term: str = AUDIT_TERM,
                  account_ids: tuple[int, ...] = (ROOT_LMS_ID, ACADEMIC_LMS_ID),
                  parent_lms_id: int = ACADEMIC_LMS_ID) -> DataFrame:
    """Standards of the named accounts, then of each term course in each department.

    Departments are the direct sub-accounts of ``parent_lms_id``; a department
    without courses in the term still gives one row.
    """
    t = Tables(spark, root)
    accts = lookup_by_lms_id(t.account_dim, list(account_ids)).select(
        F.col("lms_id").alias("account_id"))
    part_one = attach_standards(accts, t.grading_standards, "Account", id_col="account_id") \
        .select(F.lit("account").alias("scope"), "account_id",
                F.lit(None).cast("bigint").alias("course_id"), "standard_id")
    depts = _departments(t, parent_lms_id).select(F.col("id").alias("dept_id"),
                                                  F.col("lms_id").alias("account_id"))
    courses = courses_of_term(t.course_dim, t.enrollment_term_dim, term).select(
        F.col("account_id").alias("dept_id"), F.col("lms_id").alias("course_id"))
    dept_courses = depts.join(courses, "dept_id", "left")
    part_two = (attach_standards(dept_courses, t.grading_standards, "Course", id_col="course_id")
                .select(F.lit("department").alias("scope"), "account_id", "course_id",
                        "standard_id"))
    return part_one.unionByName(part_two)


GRADING_AUDIT_SQL = """
SELECT 'account' AS scope, a.lms_id AS account_id, CAST(NULL AS BIGINT) AS course_id,
       g.id AS standard_id
FROM account_dim a
LEFT JOIN grading_standards g ON g.context_type = 'Account' AND g.context_id = a.lms_id
WHERE a.lms_id IN (1, 126)
UNION ALL
SELECT 'department', d.lms_id, c.lms_id, g.id
FROM account_dim d
LEFT JOIN (SELECT c.lms_id, c.account_id FROM course_dim c
           JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
           WHERE t.sis_source_id = '2021.Fall') c ON c.account_id = d.id
LEFT JOIN grading_standards g ON g.context_type = 'Course' AND g.context_id = c.lms_id
WHERE d.parent_account_id IN (SELECT id FROM account_dim WHERE lms_id = 126)
"""


def courses_without_standard(spark: SparkSession, root: str, term: str = AUDIT_TERM,
                             parent_lms_id: int = ACADEMIC_LMS_ID) -> DataFrame:
    """Per department: its term courses, and how many lack a standard of their own."""
    t = Tables(spark, root)
    depts = _departments(t, parent_lms_id).select(
        F.col("id").alias("dept_id"), F.col("lms_id").alias("department_lms_id"),
        F.col("name").alias("department_name"))
    has_own = standard_owner_ids(t.grading_standards, "Course").withColumn("own", F.lit(True))
    courses = (courses_of_term(t.course_dim, t.enrollment_term_dim, term)
               .select(F.col("account_id").alias("dept_id"), F.col("lms_id").alias("owner_id"))
               .join(has_own, "owner_id", "left"))
    per_dept = courses.groupBy("dept_id").agg(
        F.count("*").alias("courses"), F.count(F.when(F.col("own").isNull(), True))
        .alias("without_standard"))
    return (depts.join(per_dept, "dept_id", "left")
            .select("department_lms_id", "department_name",
                    F.coalesce("courses", F.lit(0)).cast("bigint").alias("courses"),
                    F.coalesce("without_standard", F.lit(0)).cast("bigint")
                    .alias("without_standard")))


COURSES_WITHOUT_STANDARD_SQL = """
WITH c AS (SELECT c.account_id, c.lms_id,
                  EXISTS (SELECT 1 FROM grading_standards g
                          WHERE g.context_type = 'Course' AND g.context_id = c.lms_id) AS own
           FROM course_dim c JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
           WHERE t.sis_source_id = '2021.Fall')
SELECT d.lms_id AS department_lms_id, d.name AS department_name, count(c.lms_id) AS courses,
       count(c.lms_id) FILTER (WHERE NOT c.own) AS without_standard
FROM account_dim d LEFT JOIN c ON c.account_id = d.id
WHERE d.parent_account_id IN (SELECT id FROM account_dim WHERE lms_id = 126)
GROUP BY d.lms_id, d.name
"""


def grading_scheme_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per grade of each scheme, with its lower bound and the next higher grade's."""
    g = Tables(spark, root).grading_standards
    exploded = g.select(F.col("id").alias("standard_id"), "grading_scheme",
                        F.posexplode("grading_scheme").alias("pos", "entry"))
    return exploded.select(
        "standard_id", (F.col("pos") + 1).alias("position"),
        F.col("entry.name").alias("grade"), F.col("entry.value").alias("lower_bound"),
        F.when(F.col("pos") > 0, F.element_at("grading_scheme", F.col("pos"))["value"])
        .alias("upper_bound"))


GRADING_SCHEME_ENTRIES_SQL = """
SELECT id AS standard_id, CAST(i AS INTEGER) AS position, grading_scheme[i].name AS grade,
       grading_scheme[i].value AS lower_bound,
       CASE WHEN i > 1 THEN grading_scheme[i - 1].value END AS upper_bound
FROM (SELECT id, grading_scheme, unnest(range(1, len(grading_scheme) + 1)) AS i
      FROM grading_standards) g
"""

_WALK_SQL = """
WITH RECURSIVE walk(descendant_id, ancestor_id, distance) AS (
  SELECT id, id, 0 FROM account_dim
  UNION
  SELECT w.descendant_id, p.id, w.distance + 1
  FROM walk w JOIN account_dim c ON c.id = w.ancestor_id
  JOIN account_dim p ON p.id = c.parent_account_id
  WHERE w.distance < (SELECT count(*) FROM account_dim)),
closure AS (SELECT descendant_id, ancestor_id, min(distance) AS distance FROM walk
            GROUP BY descendant_id, ancestor_id)
"""


def account_subtree(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor and descendant pair of the account tree with its distance."""
    a = Tables(spark, root).account_dim
    return with_lms_ids(_closure(spark, root), a).select(
        "ancestor_lms_id", "descendant_lms_id", F.col("distance").cast("int"))


ACCOUNT_SUBTREE_SQL = _WALK_SQL + """
SELECT a.lms_id AS ancestor_lms_id, d.lms_id AS descendant_lms_id,
       CAST(c.distance AS INTEGER) AS distance
FROM closure c JOIN account_dim a ON a.id = c.ancestor_id
JOIN account_dim d ON d.id = c.descendant_id
"""


def inherited_grading_standards(spark: SparkSession, root: str) -> DataFrame:
    """The standards governing each course: its own, else the nearest account's above it.

    Candidates are the course itself (distance 0) and every account on its
    parent chain that owns a standard (distance 1 for the course's account);
    the nearest wins, and its standards are listed.  The nearest owner is found
    once for each account, so a course meets one candidate and not a whole chain.
    """
    t = Tables(spark, root)
    a = t.account_dim
    closure = with_lms_ids(_closure(spark, root), a)
    acct_owners = standard_owner_ids(t.grading_standards, "Account")
    courses = t.course_dim.select(F.col("lms_id").alias("course_lms_id"), "account_id")
    governing = (closure.join(acct_owners, F.col("ancestor_lms_id") == acct_owners["owner_id"],
                              "left_semi")
                 .groupBy(F.col("descendant_id").alias("account_id"))
                 .agg(F.min(F.struct("distance", "ancestor_lms_id")).alias("owner")))
    from_accounts = courses.join(governing, "account_id").select(
        "course_lms_id", F.lit("Account").alias("source_type"),
        F.col("owner.ancestor_lms_id").alias("source_lms_id"),
        (F.col("owner.distance") + 1).alias("distance"))
    own = (courses.join(standard_owner_ids(t.grading_standards, "Course"),
                        courses["course_lms_id"] == F.col("owner_id"), "left_semi")
           .select("course_lms_id", F.lit("Course").alias("source_type"),
                   F.col("course_lms_id").alias("source_lms_id"), F.lit(0).alias("distance")))
    nearest = (own.unionByName(from_accounts).groupBy("course_lms_id")
               .agg(F.min(F.struct("distance", "source_type", "source_lms_id")).alias("s"))
               .select("course_lms_id", "s.*"))
    governed = courses.select("course_lms_id").join(nearest, "course_lms_id", "left")
    std = t.grading_standards.select(F.col("context_type").alias("source_type"),
                                     F.col("context_id").alias("source_lms_id"),
                                     F.col("id").alias("standard_id"))
    return (governed.join(std, ["source_type", "source_lms_id"], "left")
            .select("course_lms_id", "source_type", "source_lms_id",
                    F.col("distance").cast("int"), "standard_id"))


INHERITED_GRADING_STANDARDS_SQL = _WALK_SQL + """,
cand AS (
  SELECT c.lms_id AS course_lms_id, 'Course' AS source_type, c.lms_id AS source_lms_id,
         0 AS distance
  FROM course_dim c
  WHERE EXISTS (SELECT 1 FROM grading_standards g WHERE g.context_type = 'Course'
                AND g.context_id = c.lms_id)
  UNION ALL
  SELECT c.lms_id, 'Account', a.lms_id, w.distance + 1
  FROM course_dim c JOIN closure w ON w.descendant_id = c.account_id
  JOIN account_dim a ON a.id = w.ancestor_id
  WHERE EXISTS (SELECT 1 FROM grading_standards g WHERE g.context_type = 'Account'
                AND g.context_id = a.lms_id)),
best AS (SELECT course_lms_id, arg_min(source_type, distance) AS source_type,
                arg_min(source_lms_id, distance) AS source_lms_id, min(distance) AS distance
         FROM cand GROUP BY course_lms_id)
SELECT c.lms_id AS course_lms_id, b.source_type, b.source_lms_id,
       CAST(b.distance AS INTEGER) AS distance, g.id AS standard_id
FROM course_dim c LEFT JOIN best b ON b.course_lms_id = c.lms_id
LEFT JOIN grading_standards g ON g.context_type = b.source_type AND g.context_id = b.source_lms_id
"""


def catalog_listing(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Every account with its standards, then the first account's first ``n`` courses.

    The first account has the smallest public id; its courses are those of
    it and of every account below it, the ``n`` with the smallest public ids,
    each with its term and standards.
    """
    t = Tables(spark, root)
    a = t.account_dim
    part_one = (attach_standards(a.select(F.col("lms_id").alias("account_id")),
                                 t.grading_standards, "Account", id_col="account_id")
                .select(F.lit("account").alias("section"), "account_id",
                        F.lit(None).cast("bigint").alias("course_id"),
                        F.lit(None).cast("string").alias("course_name"),
                        F.lit(None).cast("string").alias("term_sis_id"), "standard_id"))
    first = a.orderBy("lms_id").limit(1).select(F.col("id").alias("first_id"),
                                                F.col("lms_id").alias("account_id"))
    below = (_closure(spark, root).join(first, F.col("ancestor_id") == first["first_id"])
             .select(F.col("descendant_id").alias("acct"), "account_id"))
    c = _course_terms(t)
    courses = (c.join(below, c["account_id"] == below["acct"])
               .select(below["account_id"], F.col("lms_id").alias("course_id"),
                       F.col("name").alias("course_name"), "term_sis_id")
               .orderBy("course_id").limit(n))
    part_two = (attach_standards(courses, t.grading_standards, "Course", id_col="course_id")
                .select(F.lit("course").alias("section"), "account_id", "course_id",
                        "course_name", "term_sis_id", "standard_id"))
    return part_one.unionByName(part_two)


CATALOG_LISTING_SQL = _WALK_SQL + """,
first AS (SELECT id, lms_id FROM account_dim ORDER BY lms_id LIMIT 1),
picked AS (
  SELECT f.lms_id AS account_id, c.lms_id AS course_id, c.name AS course_name,
         t.sis_source_id AS term_sis_id
  FROM course_dim c JOIN closure w ON w.descendant_id = c.account_id
  JOIN first f ON f.id = w.ancestor_id
  LEFT JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
  ORDER BY c.lms_id LIMIT 10)
SELECT 'account' AS section, a.lms_id AS account_id, CAST(NULL AS BIGINT) AS course_id,
       CAST(NULL AS VARCHAR) AS course_name, CAST(NULL AS VARCHAR) AS term_sis_id,
       g.id AS standard_id
FROM account_dim a
LEFT JOIN grading_standards g ON g.context_type = 'Account' AND g.context_id = a.lms_id
UNION ALL
SELECT 'course', p.account_id, p.course_id, p.course_name, p.term_sis_id, g.id
FROM picked p
LEFT JOIN grading_standards g ON g.context_type = 'Course' AND g.context_id = p.course_id
"""
