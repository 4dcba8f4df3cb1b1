"""Stored tables split by ranges of days, so that an update rewrites only the ranges it touches.

Each update is a version of :mod:`campuslens.sources.state` that holds the ranges it
changed, partitioned by range.  Its marker lists the versions that still hold the other
ranges, so a reader finds every range once, and a failed update leaves all of them as
they were.  A range is a calendar month.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campuslens.functions.columns import col_or_name
from campuslens.sources import state

RANGE = "day_range"


def range_of(day: Column | str) -> Column:
    """The range of a ``yyyy-MM-dd`` day; the prefix keeps an odd or empty day's range a name."""
    return F.concat(F.lit("m"), F.left(col_or_name(day), F.lit(7)))


def ranges_in(df: DataFrame, day: str) -> list[str]:
    """The ranges of a table's days; the list is bounded by the calendar."""
    return sorted(row[0] for row in df.where(F.col(day).isNotNull()).select(
        range_of(day)).distinct().collect())


def current_ranges(spark: SparkSession, path: str) -> dict[str, int]:
    """Each stored range with the version that holds its rows."""
    return dict(state.recorded(spark, path, "earlier_ranges")) | dict.fromkeys(
        state.recorded(spark, path, "ranges"), state.latest_version(spark, path))


def read_ranges(spark: SparkSession, path: str, schema: StructType,
                only: list[str] | None = None) -> DataFrame:
    """The stored rows, of all ranges or ``only`` some; other ranges' files are not read."""
    held = defaultdict(list)
    for name, version in current_ranges(spark, path).items():
        if only is None or name in only:
            held[version].append(name)
    rows = spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField(RANGE, StringType())])
    for version, names in sorted(held.items()):
        part = state.read_version(spark, path, version, stored)
        rows = rows.unionByName(part.where(F.col(RANGE).isin(names)).drop(RANGE))
    return rows


def write_ranges(spark: SparkSession, path: str, df: DataFrame, day: str, touched: list[str],
                 applied: list[int], extra: dict[str, list] | None = None,
                 restart: bool = False) -> int:
    """Replace the ``touched`` ranges by ``df``'s rows; return the new version's number.

    ``df`` must hold rows of these ranges only.  With ``restart`` no other range stays.
    """
    stay = {} if restart else current_ranges(spark, path)
    return state.write_state(
        spark, path, df.withColumn(RANGE, range_of(day)).hint("rebalance", RANGE), applied,
        partition_by=[RANGE], extra=(extra or {}) | {"ranges": touched, "earlier_ranges": [
            [name, version] for name, version in stay.items() if name not in touched]})
