"""Which term is current: names the term export of the request rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.columns import ntz_literal, split_term_code
from campuslens.sources.tables import Tables

DEFAULT_RUN_DATE = dt.datetime(2022, 10, 15)


def current_term_of(terms: DataFrame, run_date: dt.date | dt.datetime,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """The term whose dates contain ``run_date``: earliest start, then smaller lms_id.

    At most one row; the year and term are the parts of the SIS id around its
    first '.'.  ``extra`` names further columns of the term to return.
    """
    when = ntz_literal(run_date)
    candidates = terms.where(F.col("date_start").isNotNull() & F.col("date_end").isNotNull()
                             & (F.col("date_start") <= when) & (when <= F.col("date_end")))
    year, term = split_term_code("sis_source_id")
    return (candidates.orderBy("date_start", "lms_id").limit(1)
            .select(F.col("lms_id").alias("term_lms_id"),
                    F.col("sis_source_id").alias("term_sis_id"),
                    term.alias("term"), year.alias("year"), *extra))


def current_term(spark: SparkSession, root: str,
                 run_date: dt.date | dt.datetime = DEFAULT_RUN_DATE) -> DataFrame:
    """The current term for ``run_date``, used to name the term export file."""
    return current_term_of(Tables(spark, root).enrollment_term_dim, run_date)


CURRENT_TERM_SQL = """
SELECT lms_id AS term_lms_id, sis_source_id AS term_sis_id,
       CASE WHEN strpos(sis_source_id, '.') > 0
            THEN substr(sis_source_id, strpos(sis_source_id, '.') + 1) END AS term,
       CASE WHEN strpos(sis_source_id, '.') > 0
            THEN split_part(sis_source_id, '.', 1) END AS year
FROM enrollment_term_dim
WHERE date_start IS NOT NULL AND date_end IS NOT NULL
  AND date_start <= TIMESTAMP '2022-10-15 00:00:00' AND TIMESTAMP '2022-10-15 00:00:00' <= date_end
ORDER BY date_start, lms_id LIMIT 1
"""


def current_term_row(terms: DataFrame, run_date: dt.date | dt.datetime) -> tuple[str, str] | None:
    """(term, year) of the current term, fetched as one small row, or None."""
    row = current_term_of(terms, run_date).first()
    if row is None or row["term"] is None:
        return None
    return row["term"], row["year"]
