"""Stream building blocks: replays are harmless, restarts resume, late rows land."""

import os

import pytest

from campuslens.streaming import jobs
from campuslens.streaming.register import note_batch, retire_dumps
from campuslens.streaming.source import REQUEST_SCHEMA
from campuslens.streaming.store import read_store, store_new_requests


def _rows(spark, specs):
    """Made-up request rows: (id, day, user, course, dump)."""
    data = []
    for rid, day, user, course, dump in specs:
        row = {f.name: None for f in REQUEST_SCHEMA.fields}
        row.update(id=rid, timestamp_day=day, user_id=user, course_id=course, dump_seq=dump,
                   url="/x")
        data.append(tuple(row[f.name] for f in REQUEST_SCHEMA.fields))
    return spark.createDataFrame(data, REQUEST_SCHEMA)


def test_store_dedupes_across_batches_and_replays(spark, scratch):
    store = os.path.join(scratch, "store")
    first = _rows(spark, [("a", "2022-09-01", 1, 7, 1), ("a", "2022-09-01", 1, 7, 1),
                          ("b", "2022-09-01", 2, 7, 1)])
    second = _rows(spark, [("a", "2022-09-01", 1, 7, 2), ("c", "2022-08-20", 1, None, 2)])
    new0, _ = store_new_requests(spark, first, 0, store)
    assert new0.count() == 2
    new1, days = store_new_requests(spark, second, 1, store)
    assert [r.id for r in new1.collect()] == ["c"] and days == ["2022-08-20", "2022-09-01"]
    replay, _ = store_new_requests(spark, second, 1, store)
    assert [r.id for r in replay.collect()] == ["c"]
    assert read_store(spark, store, REQUEST_SCHEMA).count() == 3


def _land(spark, df, landing):
    df.write.mode("append").partitionBy("dump_seq").parquet(landing)


def test_rollup_stream_restart_and_late_rows(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1), ("a", "2022-09-01", 1, 7, 1),
                               ("b", "2022-09-02", 1, 7, 1)]), landing)
    path = jobs.stream_request_rollup(spark, landing, work)
    jobs.stream_request_rollup(spark, landing, work)
    assert sorted((r.timestamp_day, r.requests) for r in jobs.read_rollup(spark, path).collect()) \
        == [("2022-09-01", 1), ("2022-09-02", 1)]
    # a later dump re-delivers "a" and brings a row months late
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 2), ("z", "2022-06-01", 1, 7, 2)]),
          landing)
    jobs.stream_request_rollup(spark, landing, work)
    assert sorted((r.timestamp_day, r.requests) for r in jobs.read_rollup(spark, path).collect()) \
        == [("2022-06-01", 1), ("2022-09-01", 2), ("2022-09-02", 1)]


def test_daily_users_stream_counts_redeliveries_once(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1), ("b", "2022-09-01", 2, 7, 1)]),
          landing)
    path = jobs.stream_daily_active_users(spark, landing, work)
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 2), ("c", "2022-09-01", None, 7, 2)]),
          landing)
    jobs.stream_daily_active_users(spark, landing, work)
    row = jobs.read_day_table(spark, path, jobs.DAILY_USERS_SCHEMA).first()
    assert (row.active_users, row.requests) == (2, 3)


def test_ledger_records_each_dump_once(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1), ("a", "2022-09-01", 1, 7, 1)]),
          landing)
    path = jobs.stream_dump_ledger(spark, landing, work)
    _land(spark, _rows(spark, [("b", "2022-09-02", 1, 7, 2)]), landing)
    jobs.stream_dump_ledger(spark, landing, work)
    got = sorted(tuple(r) for r in jobs.read_ledger(spark, path).collect())
    assert got == [(1, 2, 1, "2022-09-01", "2022-09-01"), (2, 1, 1, "2022-09-02", "2022-09-02")]


def test_ledger_counts_files_that_complete_a_dump(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for name, day in ("a", "2022-09-02"), ("b", "2022-09-01"), ("b", "2022-09-01"):
        _land(spark, _rows(spark, [(name, day, 1, 7, 1)]), landing)
        path = jobs.stream_dump_ledger(spark, landing, work)
    assert [tuple(r) for r in jobs.read_ledger(spark, path).collect()] == [
        (1, 3, 2, "2022-09-01", "2022-09-02")]


def test_archive_retires_consumed_files(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    archive = os.path.join(scratch, "archive")
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1)]), landing)
    jobs.stream_dump_ledger(spark, landing, work, archive_dir=archive)
    _land(spark, _rows(spark, [("b", "2022-09-02", 1, 7, 2)]), landing)
    jobs.stream_dump_ledger(spark, landing, work, archive_dir=archive)
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".parquet")]
    assert archived


def test_shared_dumps_leave_after_every_stream_has_read_them(spark, scratch):
    landing, archive, register = (os.path.join(scratch, name) for name in (
        "landing", "archive", "register"))

    def run(name):
        return jobs.stream_dump_ledger(spark, landing, os.path.join(scratch, name),
                                       register=register, name=name)

    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1)]), landing)
    run("one"), run("two")
    _land(spark, _rows(spark, [("b", "2022-09-02", 1, 7, 2)]), landing)
    run("one")
    assert retire_dumps(spark, landing, archive, register) == [1]
    # A batch that was noted but never committed keeps its dump in place.
    note_batch(spark, register, "two", 1, [2])
    assert retire_dumps(spark, landing, archive, register) == []
    ledger = run("two")
    assert retire_dumps(spark, landing, archive, register) == [2]
    assert sorted(os.listdir(archive)) == ["dump_seq=1", "dump_seq=2"]
    assert [row[:2] for row in sorted(jobs.read_ledger(spark, ledger).collect())] == [
        (1, 1), (2, 1)]
    with pytest.raises(ValueError, match="must not archive"):
        jobs.stream_dump_ledger(spark, landing, scratch, archive, register=register)


def test_continuous_mode_picks_up_new_dumps(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1)]), landing)
    path = jobs.stream_request_rollup(spark, landing, work, every="1 second")
    query = [q for q in spark.streams.active][0]
    try:
        query.processAllAvailable()
        _land(spark, _rows(spark, [("b", "2022-09-01", 1, 7, 2)]), landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r.requests for r in jobs.read_rollup(spark, path).collect()] == [2]


def test_rollup_stream_counts_a_dump_landed_again_once(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    row, more = ("a", "2022-09-01", 1, 7, 1), ("b", "2022-09-01", 1, 7, 1)
    for rows, requests in ([row], 1), ([row], 1), ([more], 2):
        _land(spark, _rows(spark, rows), landing)
        path = jobs.stream_request_rollup(spark, landing, work)
        assert [r.requests for r in jobs.read_rollup(spark, path).collect()] == [requests]


def test_rollup_stream_refuses_more_of_an_archived_dump(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    archive = os.path.join(scratch, "archive")
    _land(spark, _rows(spark, [("a", "2022-09-01", 1, 7, 1)]), landing)
    jobs.stream_request_rollup(spark, landing, work, archive_dir=archive)
    _land(spark, _rows(spark, [("b", "2022-09-01", 1, 7, 1)]), landing)
    with pytest.raises(Exception, match="land dumps whole"):
        jobs.stream_request_rollup(spark, landing, work, archive_dir=archive)


def test_empty_and_missing_days_stay_apart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, _rows(spark, [("a", None, 1, 7, 1), ("b", "", 1, 7, 1), ("c", "", 2, 7, 1)]),
          landing)
    path = jobs.stream_daily_active_users(spark, landing, os.path.join(scratch, "work"))
    assert {(row["timestamp_day"], row["requests"]) for row in jobs.read_day_table(
        spark, path, jobs.DAILY_USERS_SCHEMA).collect()} == {(None, 1), ("", 2)}


def test_requests_without_a_day_are_kept(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for dump in 1, 2:
        _land(spark, _rows(spark, [("a", None, 1, 7, dump), (f"b{dump}", None, 2, 7, dump)]),
              landing)
        days = jobs.stream_daily_active_users(spark, landing, os.path.join(work, "days"))
        users = jobs.stream_last_request_per_user(spark, landing, os.path.join(work, "users"))
    row = jobs.read_day_table(spark, days, jobs.DAILY_USERS_SCHEMA).collect()
    assert [(r.timestamp_day, r.active_users, r.requests) for r in row] == [(None, 2, 3)]
    assert sorted((r.user_id, r.requests) for r in jobs.read_last_requests(spark, users).collect()
                  ) == [(1, 1), (2, 2)]
