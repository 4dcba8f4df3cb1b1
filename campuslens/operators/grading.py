"""Owners of grading standards and the standards they own.

A standard belongs to an owner when its ``context_type`` ('Account' or
'Course') equals the owner's type and its ``context_id`` equals the owner's
public id (``lms_id``).  An account and a course with the same number are
different owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def owners(accounts: DataFrame | None = None, courses: DataFrame | None = None) -> DataFrame:
    """(owner_type, owner_id) rows for the given accounts and courses."""
    parts = []
    if accounts is not None:
        parts.append(accounts.select(F.lit("Account").alias("owner_type"),
                                     F.col("lms_id").alias("owner_id")))
    if courses is not None:
        parts.append(courses.select(F.lit("Course").alias("owner_type"),
                                    F.col("lms_id").alias("owner_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_standards(owner_rows: DataFrame, standards: DataFrame,
                     owner_type: str | None = None, id_col: str = "owner_id",
                     type_col: str = "owner_type") -> DataFrame:
    """One row per owner and owned standard, or one null row for an owner with none.

    ``owner_type`` fixes the type for every row; otherwise ``type_col`` says it.
    """
    s = standards.select(F.col("context_type").alias("_ctype"),
                         F.col("context_id").alias("_cid"),
                         F.col("id").alias("standard_id"), F.col("title").alias("title"))
    otype = F.lit(owner_type) if owner_type else F.col(type_col)
    cond = (otype == s["_ctype"]) & (owner_rows[id_col] == s["_cid"])
    return owner_rows.join(s, cond, "left").drop("_ctype", "_cid")


def standard_owner_ids(standards: DataFrame, owner_type: str) -> DataFrame:
    """Distinct public ids owning at least one standard of ``owner_type``."""
    return (standards.where(F.col("context_type") == owner_type)
            .select(F.col("context_id").alias("owner_id")).distinct())
