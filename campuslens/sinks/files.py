"""File sinks for reports and exports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame

from campuslens.functions.columns import date_stamp
from campuslens.sources import fs

# CSV options that keep text exactly as stored: doubled quotes inside quoted
# fields, blanks at either end preserved, timestamps written with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None,
              single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header, optionally ordered by ``sort_by``.

    A global sort range-partitions the rows, so part files hold consecutive
    key ranges.  With ``single_file`` the result is one plain file at ``path``; all
    rows pass through one task, so it is meant only for small reports.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    if not single_file:
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return path
    parts = f"{path}.{uuid.uuid4().hex}"
    out.coalesce(1).write.options(**CSV_OPTIONS).csv(parts)
    fs.move(df.sparkSession, *fs.list_files(df.sparkSession, parts, ".csv"), path)
    return path


def write_dated_report(df: DataFrame, directory: str, prefix: str,
                       run_date: dt.date | dt.datetime, key: str,
                       single_file: bool = False) -> str:
    """Write ``<prefix>_<yyyyMMdd>.csv`` ordered by its group key, key column first."""
    ordered = df.select(key, *[c for c in df.columns if c != key])
    path = os.path.join(directory, f"{prefix}_{date_stamp(run_date)}.csv")
    return write_csv(ordered, path, sort_by=[key], single_file=single_file)


def write_term_csv(df: DataFrame, directory: str, term: str, year: str,
                   keys: list[str], single_file: bool = False) -> str:
    """Write the full summary as ``<term><year>_requests.csv`` with a header."""
    path = os.path.join(directory, f"{term}{year}_requests.csv")
    return write_csv(df, path, sort_by=keys, single_file=single_file)


def write_action_outbox(df: DataFrame, path: str, action_col: str = "action") -> str:
    """Write planned actions as JSON lines partitioned by action.

    The outbox carries only what each call needs; no credentials are part of
    any row.
    """
    df.write.mode("overwrite").partitionBy(action_col).json(path)
    return path
