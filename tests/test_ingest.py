"""Dimension refresh, dump text reading and the Feather round trip."""

import os

import pytest

from campuslens.plans import ingest
from campuslens.sinks.snapshots import read_snapshot
from campuslens.sources.catalog import SNAPSHOT_FIELDS, schema_from_catalog
from campuslens.sources.dumps import scan_dump
from campuslens.sources.feather import arrow_uri, register_feather


def test_refresh_writes_allow_listed_snapshots(spark, sf_small, scratch):
    out = ingest.refresh_dimensions(spark, sf_small, snapshot_root=scratch)
    rows = {r.table_name: r for r in out.collect()}
    assert set(rows) == set(ingest.DIMENSIONS)
    for table, r in rows.items():
        source = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
        assert r.row_count == source.count() and r.written
        assert r.column_count == len(SNAPSHOT_FIELDS[table])
        snap = read_snapshot(spark, scratch, table)
        assert snap.columns == SNAPSHOT_FIELDS[table]
        expected = source.select(*SNAPSHOT_FIELDS[table])
        assert snap.exceptAll(expected).isEmpty() and expected.exceptAll(snap).isEmpty()


def test_empty_dump_keeps_previous_snapshot(spark, sf_small, scratch):
    snaps = os.path.join(scratch, "snap")
    ingest.refresh_dimensions(spark, sf_small, snapshot_root=snaps, tables=["course_dim"])
    before = sorted(read_snapshot(spark, snaps, "course_dim").collect())
    empty_root = os.path.join(scratch, "dumps")
    (spark.read.parquet(os.path.join(sf_small, "course_dim.parquet")).limit(0)
     .write.parquet(os.path.join(empty_root, "course_dim.parquet")))
    out = ingest.refresh_dimensions(spark, empty_root, snapshot_root=snaps,
                                    tables=["course_dim"]).first()
    assert (out.row_count, out.written) == (0, False)
    assert sorted(read_snapshot(spark, snaps, "course_dim").collect()) == before


def test_feather_roundtrip_is_exact(spark, odd_dir, scratch):
    rows = ingest.feather_snapshot_roundtrip(spark, odd_dir, out_dir=scratch).collect()
    assert len(rows) == 6
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)


CATALOG = [{"name": "id", "type": "guid"}, {"name": "n", "type": "bigint"},
           {"name": "k", "type": "int"}, {"name": "ts", "type": "timestamp"},
           {"name": "note", "type": "text"}, {"name": "flag", "type": "boolean"}]


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_dump_nulls_and_types(spark, scratch):
    path = os.path.join(scratch, "d.tsv")
    _write(path, ["a\t1\t2\t2022-09-01 10:00:00.123456\thello\ttrue",
                  "\\N\t\\N\t\\N\t\\N\t\\N\t\\N",
                  "b\t\t3\t2022-09-01 10:00:00\t\tfalse",
                  "c\t4\t5\t2022-09-02 00:00:00\tNA\tfalse"])
    rows = scan_dump(spark, path, CATALOG).orderBy("k").collect()
    assert rows[0].id is None and rows[0].n is None and rows[0].note is None
    assert rows[1].n == 1 and rows[1].ts.microsecond == 123456 and rows[1].flag is True
    assert rows[2].n is None and rows[2].note is None
    assert rows[3].note == "NA"
    assert scan_dump(spark, path, CATALOG, extra_nulls=("NA",)).where("k = 5").first().note \
        is None
    assert scan_dump(spark, path, CATALOG).schema == schema_from_catalog(CATALOG)


def test_bad_value_fails_unless_lenient(spark, scratch):
    path = os.path.join(scratch, "bad.tsv")
    _write(path, ["a\tnot-a-number\t2\t2022-09-01 10:00:00\tx\ttrue"])
    with pytest.raises(Exception):
        scan_dump(spark, path, CATALOG).collect()
    row = scan_dump(spark, path, CATALOG, lenient=True).first()
    assert row.n is None and row.k == 2


def test_bad_value_fails_in_a_column_not_selected(spark, scratch):
    path = os.path.join(scratch, "bad.tsv")
    _write(path, ["a\tnot-a-number\t2\t2022-09-01 10:00:00\tx\ttrue"])
    with pytest.raises(Exception):
        scan_dump(spark, path, CATALOG).select("id").collect()
    assert scan_dump(spark, path, CATALOG, lenient=True).select("id").first().id == "a"


@pytest.mark.parametrize("path, uri", [
    ("/x/y", "file:///x/y"), ("file:/x/y", "file:///x/y"), ("file:///x/y", "file:///x/y"),
    ("s3a://bucket/x", "s3://bucket/x"), ("hdfs://host/x", "hdfs://host/x")])
def test_spark_paths_as_arrow_takes_them(path, uri):
    assert arrow_uri(path) == uri


def test_feather_reads_only_committed_files(spark, scratch):
    from campuslens.sources.feather import register_feather

    register_feather(spark)
    df = spark.range(10).selectExpr("id", "cast(id as string) AS s")
    target = os.path.join(scratch, "f")
    df.repartition(2).write.format("feather").mode("append").save(target)
    # a stray file, as a failed task attempt could leave behind
    stray = [f for f in os.listdir(target) if f.endswith(".feather")][0]
    with open(os.path.join(target, stray), "rb") as src, \
            open(os.path.join(target, "part-stray.feather"), "wb") as dst:
        dst.write(src.read())
    back = spark.read.format("feather").schema(df.schema).load(target)
    assert sorted(back.collect()) == sorted(df.collect())
    df.write.format("feather").mode("append").save(target)
    assert spark.read.format("feather").schema(df.schema).load(target).count() == 20


def test_feather_overwrite_replaces_rows(spark, scratch):
    register_feather(spark)
    for _ in range(2):
        spark.range(5).write.format("feather").mode("overwrite").save(scratch)
    assert spark.read.format("feather").schema("id long").load(scratch).count() == 5
