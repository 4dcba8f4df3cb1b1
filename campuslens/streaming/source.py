"""The request log as a file stream.

Dumps land under one folder as ``<landing>/dump_seq=<n>/part-*.parquet``.  A
dump must appear whole: write it elsewhere and move its folder in, so a
trigger never sees half of it.  ``maxFilesPerTrigger`` stays unset, so a
micro-batch takes every file present and a dump is never split across
batches.  No watermark is set: late rows of any age are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType)

REQUEST_COLUMNS = [
    ("id", StringType()), ("timestamp", TimestampNTZType()), ("timestamp_year", StringType()),
    ("timestamp_month", StringType()), ("timestamp_day", StringType()),
    ("user_id", LongType()), ("course_id", LongType()), ("root_account_id", LongType()),
    ("course_account_id", LongType()), ("assignment_id", LongType()), ("quiz_id", LongType()),
    ("discussion_id", LongType()), ("url", StringType()), ("user_agent", StringType()),
    ("http_method", StringType()), ("remote_ip", StringType()),
    ("interaction_micros", LongType()), ("web_application_controller", StringType()),
    ("web_application_action", StringType()), ("web_application_context_type", StringType()),
    ("web_application_context_id", LongType()), ("real_user_id", LongType()),
    ("session_id", StringType()), ("http_status", StringType()), ("http_version", StringType()),
    ("dump_seq", IntegerType()),
]

REQUEST_SCHEMA = StructType([StructField(n, t, True) for n, t in REQUEST_COLUMNS])


def request_stream(spark: SparkSession, landing: str, archive_dir: str | None = None) -> DataFrame:
    """Stream new request dump files from ``landing`` with the declared schema.

    With ``archive_dir`` set, each consumed file is moved there once its
    micro-batch has committed; otherwise input stays where it is.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(landing)
