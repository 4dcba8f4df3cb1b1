"""Stream jobs over landed request dumps, each a ``foreachBatch`` over plain DataFrames.

Every job survives a stop and a restart from its checkpoint: the file
source remembers which files it has consumed, and each batch's writes are
idempotent (see :mod:`campuslens.streaming.store` and
:mod:`campuslens.sources.state`), so a replayed batch changes nothing.
Nothing is dropped for lateness: a late row updates its own day.

Each job returns the folder of its output table.  By default it processes
every dump present and returns; with ``every`` (such as ``"10 minutes"``) it
keeps running in the background (see ``spark.streams.active``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType)

from campuslens.operators.requests import count_daily_requests, fold_additive
from campuslens.plans.rollup import SUMMARY_SCHEMA
from campuslens.plans.traffic import course_day_counts
from campuslens.sources import fs, state
from campuslens.streaming.register import join_register, note_batch
from campuslens.streaming.source import REQUEST_SCHEMA, request_stream
from campuslens.streaming.store import read_store, store_new_requests, write_partitions

DUMP_COUNTS_SCHEMA = StructType([
    *SUMMARY_SCHEMA.fields, StructField("batch_id", LongType()),
    StructField("dump_seq", IntegerType())])

DAILY_USERS_SCHEMA = StructType([
    StructField("active_users", LongType()), StructField("requests", LongType()),
    StructField("timestamp_day", StringType())])

ENGAGEMENT_SCHEMA = StructType([
    StructField("course_id", LongType()), StructField("requests", LongType()),
    StructField("users", LongType()), StructField("sessions", LongType()),
    StructField("errors", LongType()), StructField("timestamp_day", StringType())])

LAST_REQUEST_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("last_request_at", TimestampNTZType()),
    StructField("last_course_id", LongType()), StructField("requests", LongType()),
    StructField("first_dump_seq", IntegerType()), StructField("last_dump_seq", IntegerType())])

LEDGER_SCHEMA = StructType([
    StructField("rows", LongType()), StructField("distinct_rows", LongType()),
    StructField("first_day", StringType()), StructField("last_day", StringType()),
    StructField("batch_id", LongType()), StructField("dump_seq", IntegerType())])


def _run(spark: SparkSession, landing: str, checkpoint: str,
         handler: Callable[[DataFrame, int], None], archive_dir: str | None = None,
         every: str | None = None):
    """Process the dumps in ``landing``.

    By default every dump present is processed and the call returns when done
    (``availableNow``), which suits a nightly schedule.  With ``every`` (such
    as ``"10 minutes"``) the job keeps running and the started query is
    returned.  A micro-batch is not cached, since the first one holds all of
    history; the handler's few actions each read the new files.
    """
    writer = (request_stream(spark, landing, archive_dir).writeStream
              .foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _whole_dumps(spark: SparkSession, batch: DataFrame, again: list[int], landing: str,
                 archive_dir: str | None) -> DataFrame:
    """The batch with dumps that an earlier batch saw read whole from the landing folder.

    With ``archive_dir`` their earlier files are gone by then, and the batch is
    refused rather than counted wrongly.
    """
    if not again:
        return batch
    if archive_dir:
        raise ValueError(f"dumps {again} arrived after they were archived; land dumps whole")
    landed = spark.read.schema(REQUEST_SCHEMA).parquet(landing)
    return batch.where(~F.col("dump_seq").isin(again)).unionByName(
        landed.where(F.col("dump_seq").isin(again)))


def _dumps_in(df: DataFrame) -> list[int]:
    return sorted(r[0] for r in df.select("dump_seq").distinct().collect())


def _complete_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: str,
                    archive_dir: str | None, known: DataFrame) -> DataFrame:
    """The batch, with every dump that ``known`` holds already read whole.

    ``known`` has the dump_seq and batch_id of what earlier batches stored.
    """
    if archive_dir:  # a replayed batch may find its own entries
        known = known.where(F.col("batch_id") < batch_id)
    again = sorted(set(_dumps_in(batch)) & set(_dumps_in(known)))
    return _whole_dumps(spark, batch, again, landing, archive_dir)


def stream_request_rollup(spark: SparkSession, landing: str, work: str,
                          archive_dir: str | None = None, every: str | None = None) -> str:
    """Keep the daily request counts current, additively, as dumps stream in.

    Each dump's counts are a partition of their own, so a batch writes its own dumps
    only and a replayed batch writes the same again.  Repeats merge within a dump, so a
    dump of which more files land later, be they copies, is counted again from all
    its files; with ``archive_dir`` dumps must land whole.  Returns the summary folder
    (read it with :func:`read_rollup`).
    """
    summary_dir = os.path.join(work, "summary")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _complete_batch(spark, batch, batch_id, landing, archive_dir,
                                read_day_table(spark, summary_dir, DUMP_COUNTS_SCHEMA))
        write_partitions(count_daily_requests(batch).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")), summary_dir, ["dump_seq"])

    _run(spark, landing, os.path.join(work, "checkpoint"), handle, archive_dir, every)
    return summary_dir


def read_rollup(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The summary: every dump's counts added up."""
    return fold_additive(read_day_table(spark, summary_dir, DUMP_COUNTS_SCHEMA))


def _recompute_days(spark: SparkSession, landing: str, work: str,
                    compute: Callable[[DataFrame], DataFrame], result_name: str,
                    archive_dir: str | None, every: str | None) -> str:
    """Shared shape of day-keyed streams: store new requests, recompute touched days."""
    store_dir = os.path.join(work, "requests")
    result_dir = os.path.join(work, result_name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, days = store_new_requests(spark, batch, batch_id, store_dir)
        if days:
            merged = read_store(spark, store_dir, batch.schema, days).drop("batch_id")
            # As a folder name, an empty day would read back as a missing one.
            key = F.coalesce(F.concat(F.lit("day "), "timestamp_day"), F.lit("none"))
            write_partitions(compute(merged).withColumn("day_key", key), result_dir, ["day_key"])

    _run(spark, landing, os.path.join(work, "checkpoint"), handle, archive_dir, every)
    return result_dir


def stream_daily_active_users(spark: SparkSession, landing: str, work: str,
                              archive_dir: str | None = None, every: str | None = None) -> str:
    """Distinct users and requests per day, kept current with late rows updating old days."""
    def compute(merged: DataFrame) -> DataFrame:
        return merged.groupBy("timestamp_day").agg(
            F.countDistinct("user_id").alias("active_users"), F.count("*").alias("requests"))
    return _recompute_days(spark, landing, work, compute, "daily_active_users", archive_dir,
                           every)


def stream_course_daily_engagement(spark: SparkSession, landing: str, work: str,
                                   archive_dir: str | None = None, every: str | None = None) -> str:
    """Per-course daily requests, users, sessions and errors, upserted by day."""
    def compute(merged: DataFrame) -> DataFrame:
        return course_day_counts(merged.where(F.col("course_id").isNotNull()))
    return _recompute_days(spark, landing, work, compute, "course_daily_engagement",
                           archive_dir, every)


def read_day_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def _user_batch_summary(new_requests: DataFrame, batch: DataFrame) -> DataFrame:
    """Per user: new requests, latest (time, course), and the dumps delivering rows."""
    latest = (new_requests.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count("*").alias("requests"),
                   F.max(F.struct("timestamp", "course_id")).alias("last")))
    dumps = (batch.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("dump_seq").alias("first_dump_seq"),
                  F.max("dump_seq").alias("last_dump_seq")))
    return dumps.join(latest, "user_id", "left")


def merge_last_requests(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert per-user batch summaries into the stored table by ``user_id``.

    The later request time wins, with its course; on equal times the greater
    non-null course wins.  Counts add; dump bounds widen.
    """
    s = stored.select("user_id",
                      F.struct(F.col("last_request_at").alias("timestamp"),
                               F.col("last_course_id").alias("course_id")).alias("s_last"),
                      F.col("requests").alias("s_requests"),
                      F.col("first_dump_seq").alias("s_first"),
                      F.col("last_dump_seq").alias("s_last_dump"))
    j = s.join(update, "user_id", "full")
    last = F.greatest("s_last", F.col("last"))
    return j.select(
        "user_id", last["timestamp"].alias("last_request_at"),
        last["course_id"].alias("last_course_id"),
        (F.coalesce("s_requests", F.lit(0)) + F.coalesce("requests", F.lit(0)))
        .cast("bigint").alias("requests"),
        F.least("s_first", "first_dump_seq").alias("first_dump_seq"),
        F.greatest("s_last_dump", "last_dump_seq").alias("last_dump_seq"))


def stream_last_request_per_user(spark: SparkSession, landing: str, work: str,
                                 archive_dir: str | None = None, every: str | None = None) -> str:
    """Upsert each user's latest request, its course, request count and dump range."""
    store_dir = os.path.join(work, "requests")
    table_dir = os.path.join(work, "last_request_per_user")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in state.applied_ids(spark, table_dir):
            return
        new, _ = store_new_requests(spark, batch, batch_id, store_dir)
        stored = state.read_state(spark, table_dir, LAST_REQUEST_SCHEMA)
        merged = merge_last_requests(stored, _user_batch_summary(new, batch))
        state.write_state(spark, table_dir, merged,
                          state.applied_ids(spark, table_dir) + [batch_id])

    _run(spark, landing, os.path.join(work, "checkpoint"), handle, archive_dir, every)
    return table_dir


def read_last_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return state.read_state(spark, table_dir, LAST_REQUEST_SCHEMA)


def stream_dump_ledger(spark: SparkSession, landing: str, work: str,
                       archive_dir: str | None = None, every: str | None = None,
                       register: str | None = None, name: str = "ledger") -> str:
    """Record each consumed dump with its row counts and day range.

    A dump is recorded in the same batch that consumed it, by overwriting its
    own ``dump_seq`` partition.  A dump of which more files land later is
    recorded again from all its files.  With ``archive_dir`` the stream moves
    consumed files there after their batch commits, so dumps must land whole.
    Streams that share the landing folder instead join a ``register`` under a
    ``name`` each; :func:`campuslens.streaming.register.retire_dumps` then moves what all
    of them have read.
    """
    ledger_dir, checkpoint = os.path.join(work, "ledger"), os.path.join(work, "checkpoint")
    if archive_dir and register:
        raise ValueError("a stream that shares its landing folder must not archive files itself")
    if register:
        join_register(spark, register, name, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dumps = _dumps_in(batch)
        batch = _complete_batch(spark, batch, batch_id, landing, archive_dir or register,
                                read_day_table(spark, ledger_dir, LEDGER_SCHEMA))
        entries = (batch.groupBy(*batch.columns).agg(F.count("*").alias("copies"))
                   .groupBy("dump_seq").agg(
                       F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"),
                       F.min("timestamp_day").alias("first_day"),
                       F.max("timestamp_day").alias("last_day"))
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        write_partitions(entries.select("rows", "distinct_rows", "first_day", "last_day",
                                        "batch_id", "dump_seq"), ledger_dir, ["dump_seq"])
        if register:
            note_batch(spark, register, name, batch_id, dumps)

    _run(spark, landing, checkpoint, handle, archive_dir, every)
    return ledger_dir


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_day_table(spark, ledger_dir, LEDGER_SCHEMA).select(
        "dump_seq", "rows", "distinct_rows", "first_day", "last_day")

