"""Landed web API pages of accounts, courses and grading standards, turned into tables.

Pages overlap: a record can end one page and start the next, so equal records
count once.  The tables written here have the layout that the grading jobs read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.session import work_dir
from campuslens.sources.records import scan_api_pages
from campuslens.sources.tables import Tables, table_path

ACCOUNT_RECORD = "id BIGINT, name STRING, parent_account_id BIGINT"
COURSE_RECORD = "id BIGINT, name STRING, account_id BIGINT, term STRUCT<sis_term_id: STRING>"
STANDARD_RECORD = (
    "id BIGINT, title STRING, context_type STRING, context_id BIGINT, points_based BOOLEAN, "
    "scaling_factor DOUBLE, grading_scheme ARRAY<STRUCT<name: STRING, value: DOUBLE>>")


def write_api_tables(spark: SparkSession, pages: str, out: str) -> None:
    """Write the records under ``pages`` as tables under ``out``.

    Records know public ids only, which serve as both ids of a row.  A term has
    no id of its own in a course record, so its SIS id's hash stands for it.
    """
    accounts = scan_api_pages(spark, os.path.join(pages, "accounts"), ACCOUNT_RECORD)
    courses = scan_api_pages(spark, os.path.join(pages, "courses"), COURSE_RECORD)
    standards = scan_api_pages(spark, os.path.join(pages, "grading_standards"), STANDARD_RECORD)
    term = F.col("term.sis_term_id")
    term_id = F.when(term.isNotNull(), F.xxhash64(term))
    tables = {
        "account_dim": accounts.distinct().select(
            "id", F.col("id").alias("lms_id"), "name", "parent_account_id"),
        "course_dim": courses.distinct().select(
            "id", F.col("id").alias("lms_id"), "name", "account_id",
            term_id.alias("enrollment_term_id")),
        "enrollment_term_dim": courses.where(term.isNotNull()).select(
            term_id.alias("id"), term.alias("sis_source_id")).distinct(),
        "grading_standards": standards.distinct()}
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(table_path(out, name))


def api_catalog(spark: SparkSession, pages: str, out: str | None = None) -> DataFrame:
    """Every account, course and standard of the landed pages, read back from its table."""
    out = out or work_dir(spark, "api_tables", fresh=True)
    write_api_tables(spark, pages, out)
    t = Tables(spark, out)
    terms = t.enrollment_term_dim.select(F.col("id").alias("enrollment_term_id"),
                                         F.col("sis_source_id").alias("term_sis_id"))
    no_term, no_grades = F.lit(None).cast("string"), F.lit(None).cast("int")
    accounts = t.account_dim.select(
        F.lit("account").alias("record_type"), "id", "name", F.lit("Account").alias("owner_type"),
        F.col("parent_account_id").alias("owner_id"), no_term.alias("term_sis_id"),
        no_grades.alias("grades"))
    courses = t.course_dim.join(terms, "enrollment_term_id", "left").select(
        F.lit("course").alias("record_type"), "id", "name", F.lit("Account").alias("owner_type"),
        F.col("account_id").alias("owner_id"), "term_sis_id", no_grades.alias("grades"))
    standards = t.grading_standards.select(
        F.lit("standard").alias("record_type"), "id", F.col("title").alias("name"),
        F.col("context_type").alias("owner_type"), F.col("context_id").alias("owner_id"),
        no_term.alias("term_sis_id"), F.size("grading_scheme").alias("grades"))
    return accounts.unionByName(courses).unionByName(standards)


API_CATALOG_SQL = """
SELECT 'account' AS record_type, a.lms_id AS id, a.name, 'Account' AS owner_type,
       p.lms_id AS owner_id, CAST(NULL AS VARCHAR) AS term_sis_id, CAST(NULL AS INTEGER) AS grades
FROM account_dim a LEFT JOIN account_dim p ON p.id = a.parent_account_id
UNION ALL
SELECT 'course', c.lms_id, c.name, 'Account', a.lms_id, t.sis_source_id, NULL
FROM course_dim c LEFT JOIN account_dim a ON a.id = c.account_id
LEFT JOIN enrollment_term_dim t ON t.id = c.enrollment_term_id
UNION ALL
SELECT 'standard', id, title, context_type, context_id, NULL, CAST(len(grading_scheme) AS INTEGER)
FROM grading_standards
"""
