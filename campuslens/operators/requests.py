"""Operators over the request log.

The log arrives in daily dumps (``dump_seq``).  A dump can repeat a row, and a
later dump can deliver a row again; two notions of "a request" follow:

* within the rollup, rows equal in every column *including* ``dump_seq`` are
  one row, so a re-delivery in a later dump counts again;
* in the analytic reports, rows equal in every column *except* ``dump_seq``
  are one request, so re-deliveries count once.

Both are a ``dropDuplicates`` over whole rows: it hashes every column, so no
key can concentrate the shuffle on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_KEYS = ["user_id", "course_id", "timestamp_day"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Drop rows equal in all columns, ``dump_seq`` included; nulls compare equal."""
    return requests.dropDuplicates()


def distinct_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per logged request: rows equal in every column but ``dump_seq`` merge.

    ``columns`` narrows the result after the merge; equality always uses every
    input column.
    """
    merged = requests.drop("dump_seq").dropDuplicates()
    return merged.select(*columns) if columns else merged


def drop_null_keys(df: DataFrame, keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """Drop rows with a null group key; pandas grouping drops them."""
    return df.dropna(subset=keys)


def count_daily_requests(requests: DataFrame, by_dump: bool = True) -> DataFrame:
    """Requests per (dump_seq,) user, course and day, after the merge and the key check.

    ``requests`` counts non-null ids, so a group whose ids are all null has 0.
    """
    keys = (["dump_seq"] if by_dump else []) + ROLLUP_KEYS
    return (drop_null_keys(dedupe_requests(requests))
            .groupBy(*keys).agg(F.count("id").alias("requests")))


# Sentinel dump number for the stored summary: it folds before any dump.
STORED = -1


def fold_keep_equal(counts: DataFrame, order_col: str = "dump_seq",
                   keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """Fold per-dump counts in dump order with the keep-equal merge rule.

    Per key the value starts at its first count; each later count leaves it
    unchanged when equal to it and is added otherwise.  The counts of one key
    (at most one per dump) are collected, sorted by dump and folded with
    ``aggregate``, all inside the JVM.  ``collect_list`` merges partially on
    the map side, and a key's list is bounded by the number of dumps.
    """
    folded = (counts.groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct(order_col, "requests"))).alias("seq")))
    first = F.col("seq")[0]["requests"]
    rest = F.slice("seq", 2, F.size("seq") - 1)
    value = F.aggregate(
        rest, first,
        lambda acc, x: F.when(x["requests"] == acc, acc).otherwise(acc + x["requests"]))
    return folded.select(*keys, value.cast("bigint").alias("requests"))


def fold_additive(counts: DataFrame, keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """Add every dump's counts: the result ignores dump order (additive mode)."""
    return counts.groupBy(*keys).agg(F.sum("requests").cast("bigint").alias("requests"))


def merge_counts(stored: DataFrame, new_counts: DataFrame, mode: str = "keep_equal",
                 keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """Fold one or more dumps' counts into a stored summary.

    ``new_counts`` has ``dump_seq`` plus the keys and ``requests``; the stored
    summary folds first.  In ``keep_equal`` mode a dump whose count equals the
    stored one changes nothing, so replaying a dump can undercount or
    overcount; ``additive`` mode always adds.
    """
    base = stored.select(F.lit(STORED).alias("dump_seq"), *keys, "requests")
    merged = base.unionByName(new_counts.select("dump_seq", *keys, "requests"))
    if mode == "keep_equal":
        return fold_keep_equal(merged, keys=keys)
    if mode == "additive":
        return fold_additive(merged, keys=keys)
    raise ValueError(f"unknown merge mode {mode!r}")
