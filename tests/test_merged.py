"""The merged request log follows its source files."""

from pyspark.sql import functions as F

from campuslens.plans import traffic
from campuslens.session import work_dir
from campuslens.sources import fs
from campuslens.sources.merged import (
    RANGE_BYTES, deduped_dumps, distinct_in_ranges, merged_requests)


def _same(one, two):
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_log_grows_by_added_files_and_follows_replaced_ones(spark, sf_small, scratch):
    requests = spark.read.parquet(f"{sf_small}/requests.parquet")
    source = f"{scratch}/requests.parquet"
    first = F.col("dump_seq") <= requests.agg(F.min("dump_seq")).first()[0]

    def stored():
        return fs.files_under(spark, work_dir(spark, "request_log", source=source))

    def check():
        landed = spark.read.parquet(source).drop("dump_seq").distinct()
        assert _same(merged_requests(spark, scratch), landed.select(
            merged_requests(spark, scratch).columns))

    requests.where(first).write.partitionBy("dump_seq").parquet(source)
    check()
    before = stored()
    requests.where(~first).write.mode("append").partitionBy("dump_seq").parquet(source)
    requests.where(first).withColumn("dump_seq", F.lit(999)).write.mode("append").partitionBy(
        "dump_seq").parquet(source)
    check()
    assert before.items() < stored().items()
    requests.where(first).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("dump_seq").parquet(source)
    check()
    assert traffic.daily_active_users(spark, scratch).agg(F.sum("requests")).first()[0] == (
        requests.where(first).drop("dump_seq").distinct().count())


def test_equal_rows_merge_in_one_shuffle_and_not_before_it(spark):
    rows = spark.createDataFrame(
        [(1, "2022-08-15", "a"), (1, "2022-08-15", "a"), (1, "2022-08-15", None),
         (None, None, None), (None, None, None), (2, "", "a")],
        "user_id long, timestamp_day string, url string")
    merged = distinct_in_ranges(rows, "timestamp_day", 0)
    assert sorted(merged.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("Initial Plan")[-1].split("Exchange ")
    assert len(plan) == 2
    assert "HashAggregate" in plan[0] and "HashAggregate" not in plan[1]


def test_ranges_grow_in_number_with_the_source_files(spark):
    rows = spark.range(1000).selectExpr("concat('2022-08-1', id % 2) AS timestamp_day", "id")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = distinct_in_ranges(rows, "timestamp_day", 3 * usual * RANGE_BYTES)
    assert merged.rdd.getNumPartitions() == 3 * usual
    assert merged.count() == 1000


def test_dumps_merge_by_ranges_of_dumps(spark, sf_small, scratch):
    requests = spark.read.parquet(f"{sf_small}/requests.parquet")
    requests.union(requests).write.parquet(f"{scratch}/requests.parquet")
    assert _same(deduped_dumps(spark, scratch).select(requests.columns), requests.distinct())
    files = fs.files_under(spark, work_dir(spark, "deduped_dumps", source=fs.fingerprint(
        spark, f"{scratch}/requests.parquet")))
    dumps = requests.select("dump_seq").distinct().count()
    assert len([name for name in files if name.endswith(".parquet")]) <= dumps + 8
