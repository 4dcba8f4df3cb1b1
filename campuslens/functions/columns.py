"""Scalar column expressions: dates, statuses, and null handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report shows "never" as this instant.
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a wall-clock time.

    Built from text, so no session or machine time zone can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_if_null(c: Column | str) -> Column:
    """Replace a null timestamp with the epoch.

    ``fillna`` skips timestamp columns, so this is a ``coalesce`` with a
    ``TIMESTAMP_NTZ`` literal.
    """
    return F.coalesce(col_or_name(c), ntz_literal(EPOCH))


def latest_login(current: Column | str = "current_login_at",
                 previous: Column | str = "last_login_at") -> Column:
    """The later of the current and previous sign-in; ``greatest`` skips nulls."""
    return F.greatest(col_or_name(current), col_or_name(previous))


def date_stamp(run_date: dt.date | dt.datetime) -> str:
    """``yyyyMMdd`` text of a run date, used to name dated reports."""
    return run_date.strftime("%Y%m%d")


def http_status_code(status: Column | str = "http_status") -> Column:
    """The HTTP status as a whole number after trimming blanks, null when it is not one."""
    return F.trim(col_or_name(status)).try_cast("bigint")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before a timestamp's date."""
    return F.date_trunc("week", col_or_name(ts)).cast("date")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_or_name(start), col_or_name(end))


def split_term_code(code: Column | str) -> tuple[Column, Column]:
    """Split a term SIS id such as ``2022.Fall`` into (year, term).

    Both are null when the code has no '.'.
    """
    c = col_or_name(code)
    dot = F.instr(c, ".")
    year = F.when(dot > 0, F.substring_index(c, ".", 1))
    term = F.when(dot > 0, c.substr(dot + 1, F.length(c)))
    return year, term
