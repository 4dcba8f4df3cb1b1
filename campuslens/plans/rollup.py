"""The daily request rollup and the dump-level views behind it.

The rollup keeps, per user, course and day, how many requests the log holds.
It is maintained incrementally: each run reads the files that landed since the
last one, folds their dumps' counts into the months they touch, and writes those
months as a new version together with the dump numbers applied so far.  Two merge modes
exist (see :func:`campuslens.operators.requests.merge_counts`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from campuslens.operators.requests import (
    ROLLUP_KEYS, count_daily_requests, drop_null_keys, fold_keep_equal, merge_counts)
from campuslens.plans.calendar import DEFAULT_RUN_DATE, current_term_of, current_term_row
from campuslens.session import checkpointed, work_dir
from campuslens.sinks.files import write_term_csv
from campuslens.sources import fs, ranges, state
from campuslens.sources.merged import deduped_dumps
from campuslens.sources.tables import Tables, table_path

SUMMARY_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("course_id", LongType()),
    StructField("timestamp_day", StringType()), StructField("requests", LongType())])


def dedupe_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Request rows with exact repeats (all columns, dump_seq included) merged."""
    return deduped_dumps(spark, root).select(
        "id", "timestamp", "timestamp_day", "user_id", "course_id", "url", "session_id",
        "dump_seq")


DEDUPE_REQUESTS_SQL = """
SELECT id, "timestamp", timestamp_day, user_id, course_id, url, session_id, dump_seq
FROM (SELECT DISTINCT * FROM requests) r
"""


def latest_dump(requests: DataFrame) -> DataFrame:
    """Rows of the newest dump only.

    The greatest ``dump_seq`` is looked up first and applied as a literal, so
    the scan skips every file or row group of older dumps.
    """
    newest = requests.agg(F.max("dump_seq")).first()[0]
    return requests.where(F.col("dump_seq") == F.lit(newest))


def latest_requests_dump(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the greatest dump_seq, repeats kept."""
    return latest_dump(Tables(spark, root).requests).select(
        "id", "timestamp", "timestamp_day", "user_id", "course_id", "url", "dump_seq")


LATEST_REQUESTS_DUMP_SQL = """
SELECT id, "timestamp", timestamp_day, user_id, course_id, url, dump_seq FROM requests
WHERE dump_seq = (SELECT max(dump_seq) FROM requests)
"""


def dump_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per dump, user, course and day: the rollup's per-dump input."""
    return (drop_null_keys(deduped_dumps(spark, root))
            .groupBy("dump_seq", *ROLLUP_KEYS).agg(F.count("id").alias("requests")))


_DUMP_COUNTS_SQL = """
SELECT dump_seq, user_id, course_id, timestamp_day, count(id) AS requests
FROM (SELECT DISTINCT * FROM requests) r
WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND timestamp_day IS NOT NULL
GROUP BY dump_seq, user_id, course_id, timestamp_day
"""

DUMP_REQUEST_COUNTS_SQL = _DUMP_COUNTS_SQL

REQUEST_ROLLUP_SQL = f"""
SELECT user_id, course_id, timestamp_day,
       CAST(list_reduce(list(requests ORDER BY dump_seq),
                        lambda acc, x: CASE WHEN x = acc THEN acc ELSE acc + x END)
            AS BIGINT) AS requests
FROM ({_DUMP_COUNTS_SQL}) c GROUP BY user_id, course_id, timestamp_day
"""

REQUEST_ROLLUP_ADDITIVE_SQL = f"""
SELECT user_id, course_id, timestamp_day, CAST(sum(requests) AS BIGINT) AS requests
FROM ({_DUMP_COUNTS_SQL}) c GROUP BY user_id, course_id, timestamp_day
"""


def apply_dumps(spark: SparkSession, requests: DataFrame, state_dir: str,
                mode: str = "keep_equal", restart: bool = False,
                files: dict[str, str] | None = None) -> list[int]:
    """Fold every dump of ``requests`` not yet applied into the stored summary.

    Only the ranges of days that the new dumps touch are read and written again.
    Dumps are applied in ascending ``dump_seq``; dumps already recorded with the
    stored version are skipped, which makes reruns and replays harmless.  With
    ``restart`` the stored summary is left aside and every dump is folded anew.
    ``files`` are recorded as the source read so far.  Returns the dumps applied.
    """
    done = [] if restart else state.applied_ids(spark, state_dir)
    pending = requests.where(~F.col("dump_seq").isin(done)) if done else requests
    new_ids = sorted(r[0] for r in pending.select("dump_seq").distinct().collect())
    if not new_ids and not restart and files is None:
        return []
    touched = ranges.ranges_in(pending, "timestamp_day")
    stored = ranges.read_ranges(spark, state_dir, SUMMARY_SCHEMA, [] if restart else touched)
    merged = merge_counts(stored, count_daily_requests(pending), mode)
    ranges.write_ranges(spark, state_dir, merged, "timestamp_day", touched, done + new_ids,
                        {"files": sorted((files or {}).items())}, restart)
    return new_ids


def _apply_new_files(spark: SparkSession, root: str, mode: str, state_dir: str) -> None:
    """Bring the summary up to date, reading only files added since the last run.

    A changed or removed file, or more rows of a dump applied before, has every
    dump folded anew.
    """
    source = table_path(root, "requests")
    files, known = fs.files_under(spark, source), dict(state.recorded(spark, state_dir, "files"))
    if known == files and state.latest_version(spark, state_dir) is not None:
        return
    requests, restart = spark.read.parquet(source), True
    if known and known.items() <= files.items():
        added = spark.read.schema(requests.schema).option("basePath", source).parquet(
            *sorted(files.keys() - known.keys()))
        done = state.applied_ids(spark, state_dir)
        restart = not added.where(F.col("dump_seq").isin(done)).isEmpty()
        requests = requests if restart else added
    apply_dumps(spark, requests, state_dir, mode, restart, files)


def _run_rollup(spark: SparkSession, root: str, mode: str, state_dir: str | None,
                export_dir: str | None, run_date: dt.date | None) -> DataFrame:
    state_dir = state_dir or work_dir(spark, f"request_rollup_{mode}", source=root)
    _apply_new_files(spark, root, mode, state_dir)
    result = ranges.read_ranges(spark, state_dir, SUMMARY_SCHEMA)
    if export_dir is not None or mode == "keep_equal":
        terms = Tables(spark, root).enrollment_term_dim
        name_term, name_year = current_term_row(terms, run_date or DEFAULT_RUN_DATE) or ("", "all")
        write_term_csv(result, export_dir or work_dir(spark, "exports", fresh=True),
                       name_term, name_year, keys=ROLLUP_KEYS)
    return result.select(*ROLLUP_KEYS, "requests")


def request_rollup(spark: SparkSession, root: str, state_dir: str | None = None,
                   export_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Daily request counts folded dump by dump with the keep-equal merge rule.

    Applies the new dumps in ``dump_seq`` order to the months they touch and
    exports the full summary as ``<term><year>_requests.csv``.
    """
    return _run_rollup(spark, root, "keep_equal", state_dir, export_dir, run_date)


def request_rollup_additive(spark: SparkSession, root: str, state_dir: str | None = None,
                            export_dir: str | None = None,
                            run_date: dt.date | None = None) -> DataFrame:
    """Daily request counts where every dump's counts add; replays change nothing."""
    return _run_rollup(spark, root, "additive", state_dir, export_dir, run_date)


def term_request_export(spark: SparkSession, root: str,
                        run_date: dt.date | dt.datetime = DEFAULT_RUN_DATE,
                        export_dir: str | None = None) -> DataFrame:
    """The rollup's rows for the days of the current term, exported under its name.

    The days are filtered in the scan, so a term's export reads that term's
    requests only.  Written as ``<term><year>_requests.csv``; without a current
    term there are no rows and no file.
    """
    t = Tables(spark, root)
    term = current_term_of(t.enrollment_term_dim, run_date, ("date_start", "date_end")).first()
    if term is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    first, last = (term[name].strftime("%Y-%m-%d") for name in ("date_start", "date_end"))
    in_term = t.requests.where(F.col("timestamp_day").between(first, last))
    rows = checkpointed(fold_keep_equal(count_daily_requests(in_term)))
    name = (term["term"], term["year"]) if term["term"] else ("term", str(term["term_lms_id"]))
    write_term_csv(rows, export_dir or work_dir(spark, "exports", fresh=True), *name,
                   keys=ROLLUP_KEYS)
    return rows


TERM_REQUEST_EXPORT_SQL = f"""
SELECT r.* FROM ({REQUEST_ROLLUP_SQL}) r
JOIN (SELECT * FROM enrollment_term_dim
      WHERE date_start <= TIMESTAMP '2022-10-15' AND date_end >= TIMESTAMP '2022-10-15'
      ORDER BY date_start, lms_id LIMIT 1) t
ON r.timestamp_day BETWEEN strftime(t.date_start, '%Y-%m-%d') AND strftime(t.date_end, '%Y-%m-%d')
"""


def request_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per dump, rows read and what remains after each step of the rollup."""
    r = Tables(spark, root).requests
    read = r.groupBy("dump_seq").agg(F.count("*").alias("rows_read"))
    keyed = (F.col("user_id").isNotNull() & F.col("course_id").isNotNull()
             & F.col("timestamp_day").isNotNull())
    d = deduped_dumps(spark, root).groupBy("dump_seq").agg(
        F.count("*").alias("distinct_rows"),
        F.count(F.when(keyed, True)).alias("keyed_rows"),
        F.count(F.when(keyed & F.col("id").isNotNull(), True)).alias("counted_requests"),
        F.count(F.when(F.col("id").isNull(), True)).alias("null_id_rows"),
        F.countDistinct(F.when(keyed, F.struct(*ROLLUP_KEYS))).alias("groups"))
    return read.join(d, "dump_seq").select(
        "dump_seq", "rows_read", "distinct_rows", "keyed_rows", "counted_requests",
        "null_id_rows", "groups")


REQUEST_STAGE_COUNTS_SQL = """
WITH raw AS (SELECT dump_seq, count(*) AS rows_read FROM requests GROUP BY dump_seq),
     d AS (SELECT *, user_id IS NOT NULL AND course_id IS NOT NULL
                     AND timestamp_day IS NOT NULL AS keyed
           FROM (SELECT DISTINCT * FROM requests) x)
SELECT raw.dump_seq, raw.rows_read, count(*) AS distinct_rows,
       count(*) FILTER (WHERE keyed) AS keyed_rows,
       count(*) FILTER (WHERE keyed AND id IS NOT NULL) AS counted_requests,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
       count(DISTINCT CASE WHEN keyed THEN (user_id, course_id, timestamp_day) END) AS groups
FROM raw JOIN d ON d.dump_seq = raw.dump_seq GROUP BY raw.dump_seq, raw.rows_read
"""


def late_request_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many days each dump's rows lag behind the newest day in that dump.

    Rows are folded to (dump, day) counts first; the per-dump window then
    spans at most one row per calendar day.
    """
    r = (deduped_dumps(spark, root)
         .where(F.col("timestamp_day").isNotNull())
         .groupBy("dump_seq", "timestamp_day").agg(F.count("*").alias("rows")))
    day = F.to_date("timestamp_day")
    w = Window.partitionBy("dump_seq")
    lagged = (r.withColumn("day", day)
              .withColumn("newest_day", F.max("day").over(w))
              .withColumn("lag_days", F.datediff("newest_day", "day")))
    return (lagged.groupBy("dump_seq", "newest_day", "lag_days")
            .agg(F.sum("rows").cast("bigint").alias("rows"))
            .select("dump_seq", "newest_day", "lag_days", "rows"))


LATE_REQUEST_ROWS_SQL = """
WITH d AS (SELECT dump_seq, CAST(timestamp_day AS DATE) AS day
           FROM (SELECT DISTINCT * FROM requests) r WHERE timestamp_day IS NOT NULL),
     n AS (SELECT dump_seq, max(day) AS newest_day FROM d GROUP BY dump_seq)
SELECT d.dump_seq, n.newest_day, CAST(n.newest_day - d.day AS INTEGER) AS lag_days,
       count(*) AS rows
FROM d JOIN n ON n.dump_seq = d.dump_seq GROUP BY ALL
"""


def redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request ids delivered in more than one dump."""
    r = Tables(spark, root).requests.where(F.col("id").isNotNull())
    return (r.groupBy("id").agg(F.countDistinct("dump_seq").cast("int").alias("dumps"),
                                F.min("dump_seq").alias("first_dump_seq"),
                                F.max("dump_seq").alias("last_dump_seq"),
                                F.count("*").alias("rows"))
            .where(F.col("dumps") >= 2))


REDELIVERED_REQUESTS_SQL = """
SELECT id, CAST(count(DISTINCT dump_seq) AS INTEGER) AS dumps, min(dump_seq) AS first_dump_seq,
       max(dump_seq) AS last_dump_seq, count(*) AS rows
FROM requests WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT dump_seq) >= 2
"""
