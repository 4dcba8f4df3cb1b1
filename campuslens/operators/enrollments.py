"""Enrollment selection and the joins of the last-activity report.

Keys: ``enrollment_dim.course_section_id -> course_section_dim.id``,
``course_section_dim.enrollment_term_id -> enrollment_term_dim.id``,
``enrollment_dim.user_id -> user_dim.id`` and ``pseudonym_dim.user_id ->
user_dim.id`` (a user's logins).  Nothing enforces them, so every join says
what happens to rows without a partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = "active"
STUDENT = "StudentEnrollment"
TEACHING = ("TeacherEnrollment", "TaEnrollment")


def filter_active(enrollments: DataFrame) -> DataFrame:
    """Keep enrollments whose workflow_state is 'active'."""
    return enrollments.where(F.col("workflow_state") == ACTIVE)


def filter_enrollment_type(enrollments: DataFrame, kind: str = STUDENT) -> DataFrame:
    """Keep one enrollment type, students by default."""
    return enrollments.where(F.col("type") == kind)


def terms_with_code(terms: DataFrame, term: str) -> DataFrame:
    """Term ids whose SIS id equals ``term`` exactly; null SIS ids never match."""
    return terms.where(F.col("sis_source_id") == term).select(F.col("id").alias("term_id"))


def sections_in_term(sections: DataFrame, terms: DataFrame, term: str) -> DataFrame:
    """Sections whose own term has SIS id ``term``; a section never borrows its course's term."""
    return (sections.join(terms_with_code(terms, term),
                          sections["enrollment_term_id"] == F.col("term_id"), "left_semi"))


def term_student_enrollments(enrollments: DataFrame, sections: DataFrame,
                             terms: DataFrame, term: str = "2022.Fall",
                             state: str | None = ACTIVE,
                             kinds: tuple[str, ...] = (STUDENT,)) -> DataFrame:
    """Enrollments of the given state and types whose section's term is ``term``.

    A missing section or term drops the enrollment.  The term filter reaches the
    enrollments through two semi-joins, so nothing fans out and the sections
    and terms (dimension tables) stay on the small side of each join.
    """
    selected = enrollments
    if state is not None:
        selected = selected.where(F.col("workflow_state") == state)
    selected = selected.where(F.col("type").isin(list(kinds)))
    in_term = sections_in_term(sections, terms, term).select(F.col("id").alias("section_id"))
    return selected.join(in_term, selected["course_section_id"] == F.col("section_id"),
                         "left_semi")


def join_user_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Users with each of their logins, one row per login; users without one drop out."""
    u = users.select(F.col("id").alias("user_id"), "name", "sortable_name")
    p = logins.select(F.col("id").alias("login_id"), F.col("user_id").alias("login_user_id"),
                      "sis_user_id", "unique_name", "last_request_at", "last_login_at",
                      "current_login_at")
    return (u.join(p, u["user_id"] == p["login_user_id"], "inner").drop("login_user_id"))


def join_section_terms(sections: DataFrame, terms: DataFrame) -> DataFrame:
    """Every section with its term's name, dates and SIS id, null when it has none."""
    s = sections.select(F.col("id").alias("section_id"), F.col("name").alias("section_name"),
                        F.col("sis_source_id").alias("section_sis_id"),
                        F.col("enrollment_term_id").alias("section_term_id"))
    t = terms.select(F.col("id").alias("term_id"), F.col("name").alias("term_name"),
                     "date_start", "date_end", F.col("sis_source_id").alias("term_sis_id"))
    return s.join(t, s["section_term_id"] == t["term_id"], "left").drop("term_id")


def join_enrollment_sections(enrollments: DataFrame, section_terms: DataFrame) -> DataFrame:
    """Every enrollment with its section and the section's term, nulls when missing."""
    e = enrollments.select(F.col("id").alias("enrollment_id"), "user_id", "type",
                           "workflow_state", "course_id", "course_section_id",
                           "last_activity_at")
    return (e.join(section_terms, e["course_section_id"] == section_terms["section_id"], "left")
            .drop("section_id"))
