"""The daily request rollup: oracle match, the merge rule, replays and exports."""

import glob
import os
import shutil

import pytest
from pyspark.sql import Row

from campuslens.operators.requests import count_daily_requests, merge_counts
from campuslens.plans import rollup
from campuslens.sources import ranges, state
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_keep_equal_mode_matches_sql(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    df = rollup.request_rollup(spark, root, state_dir=os.path.join(scratch, "s"),
                               export_dir=os.path.join(scratch, "x"))
    assert_same(df, root, rollup.REQUEST_ROLLUP_SQL)
    assert glob.glob(os.path.join(scratch, "x", "Fall2022_requests.csv", "part-*"))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_additive_mode_matches_sql(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    df = rollup.request_rollup_additive(spark, root, state_dir=scratch)
    assert_same(df, root, rollup.REQUEST_ROLLUP_ADDITIVE_SQL)


def test_rerun_skips_applied_dumps(spark, sf_small, scratch):
    first = sorted(rollup.request_rollup(spark, sf_small, state_dir=scratch).collect())
    version = state.latest_version(spark, scratch)
    again = sorted(rollup.request_rollup(spark, sf_small, state_dir=scratch).collect())
    assert first == again
    assert state.latest_version(spark, scratch) == version


def test_incremental_equals_one_shot(spark, sf_small, scratch):
    requests = spark.read.parquet(os.path.join(sf_small, "requests.parquet"))
    seqs = sorted(r[0] for r in requests.select("dump_seq").distinct().collect())
    half = seqs[len(seqs) // 2]
    for mode in ("keep_equal", "additive"):
        path, whole = os.path.join(scratch, mode), os.path.join(scratch, mode + "-1")
        rollup.apply_dumps(spark, requests.where(f"dump_seq <= {half}"), path, mode)
        rollup.apply_dumps(spark, requests, path, mode)
        assert rollup.apply_dumps(spark, requests, whole, mode) == seqs
        stepwise, at_once = (sorted(ranges.read_ranges(spark, stored, rollup.SUMMARY_SCHEMA)
                                    .collect()) for stored in (path, whole))
        assert stepwise == at_once and stepwise


@pytest.mark.parametrize("mode", ["keep_equal", "additive"])
def test_new_dump_rewrites_only_its_months(spark, scratch, mode):
    """Each version holds files of the months that its dump touches, and no others."""
    columns = "id string, user_id long, course_id long, timestamp_day string, dump_seq int"
    dumps = [["2022-08-30", "2022-09-01", "2022-10-05"], ["2022-10-05", "2022-10-06"], [""]]
    for seq, days in enumerate(dumps, 1):
        rows = [(f"{seq}{day}", 1, 2, day, seq) for day in days]
        rollup.apply_dumps(spark, spark.createDataFrame(rows, columns), scratch, mode)
        written = glob.glob(os.path.join(state.version_dir(scratch, seq), "*", "*", "*.parquet"))
        assert {os.path.basename(os.path.dirname(path)) for path in written} == {
            f"day_range=m{day[:7]}" for day in days}
        assert len(written) == len({day[:7] for day in days})
    counts = {row["timestamp_day"]: row["requests"] for row in ranges.read_ranges(
        spark, scratch, rollup.SUMMARY_SCHEMA).collect()}
    assert counts == {"2022-08-30": 1, "2022-09-01": 1, "2022-10-06": 1, "": 1,
                      "2022-10-05": 1 if mode == "keep_equal" else 2}


def test_next_run_reads_only_added_files(spark, sf_small, scratch, monkeypatch):
    tables, state_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    landed = os.path.join(tables, "requests.parquet")
    requests = spark.read.parquet(os.path.join(sf_small, "requests.parquet"))
    newest = requests.agg({"dump_seq": "max"}).first()[0]
    requests.where(f"dump_seq < {newest}").write.parquet(landed)
    rollup.request_rollup_additive(spark, tables, state_dir=state_dir)
    before = set(glob.glob(os.path.join(landed, "*.parquet")))
    requests.where(f"dump_seq = {newest}").coalesce(1).write.mode("append").parquet(landed)
    read, apply_dumps = [], rollup.apply_dumps
    monkeypatch.setattr(rollup, "apply_dumps", lambda spark, rows, *rest: (
        read.extend(rows.inputFiles()), apply_dumps(spark, rows, *rest)))
    grown = rollup.request_rollup_additive(spark, tables, state_dir=state_dir)
    assert len(read) == 1 and os.path.basename(read[0]) not in map(os.path.basename, before)
    whole = rollup.request_rollup_additive(spark, sf_small, state_dir=os.path.join(scratch, "all"))
    assert sorted(grown.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("job", [rollup.request_rollup, rollup.request_rollup_additive])
def test_dump_completed_later_is_counted_again(spark, sf_small, scratch, job):
    shutil.copytree(sf_small, os.path.join(scratch, "tables"), ignore=shutil.ignore_patterns(
        "requests.parquet"))
    tables, state_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    os.chmod(tables, 0o755)
    requests = spark.read.parquet(os.path.join(sf_small, "requests.parquet"))
    landed = os.path.join(tables, "requests.parquet")
    requests.where("pmod(xxhash64(id), 2) = 0").write.parquet(landed)
    job(spark, tables, state_dir=state_dir).count()
    requests.where("pmod(xxhash64(id), 2) = 1 or id is null").write.mode("append").parquet(landed)
    whole = job(spark, sf_small, state_dir=os.path.join(scratch, "whole"))
    assert sorted(job(spark, tables, state_dir=state_dir).collect()) == sorted(whole.collect())


def _summary(spark, rows):
    return spark.createDataFrame([Row(user_id=1, course_id=2, timestamp_day="2022-09-01",
                                      requests=n) for n in rows], rollup.SUMMARY_SCHEMA)


def _dump(spark, seq, n, prefix):
    rows = [Row(id=f"{prefix}{i}", user_id=1, course_id=2, timestamp_day="2022-09-01",
                dump_seq=seq) for i in range(n)]
    return count_daily_requests(spark.createDataFrame(rows))


@pytest.mark.parametrize("stored,new,keep_equal,additive", [
    (3, 3, 3, 6),   # equal counts: the keep-equal rule keeps the stored value
    (3, 2, 5, 5),   # unequal counts add in both modes
])
def test_merge_rule(spark, stored, new, keep_equal, additive):
    s = _summary(spark, [stored])
    d = _dump(spark, 7, new, "b")
    assert merge_counts(s, d, "keep_equal").first()["requests"] == keep_equal
    assert merge_counts(s, d, "additive").first()["requests"] == additive


def test_keep_equal_replay_overcounts(spark):
    s = merge_counts(_summary(spark, [3]), _dump(spark, 7, 2, "b"), "keep_equal")
    assert merge_counts(s, _dump(spark, 7, 2, "b"), "keep_equal").first()["requests"] == 7


def test_null_ids_and_keys(spark):
    rows = [Row(id=None, user_id=1, course_id=2, timestamp_day="d", dump_seq=1),
            Row(id="x", user_id=1, course_id=None, timestamp_day="d", dump_seq=1),
            Row(id="y", user_id=1, course_id=3, timestamp_day="d", dump_seq=1),
            Row(id="y", user_id=1, course_id=3, timestamp_day="d", dump_seq=1)]
    got = {(r.course_id, r.requests) for r in count_daily_requests(spark.createDataFrame(
        rows, "id string, user_id bigint, course_id bigint, timestamp_day string, "
              "dump_seq int")).collect()}
    assert got == {(2, 0), (3, 1)}
