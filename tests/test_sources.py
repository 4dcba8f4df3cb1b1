"""Readers: newest dump by folder, API records, JSON bodies."""

import json
import os

from pyspark.sql import Row

from campuslens.functions.records import PROFILE, UPLOAD_CONFIRMATION, has_field, json_fields
from campuslens.operators.avatars import read_upload_responses
from campuslens.sources.dumps import scan_latest_dump
from campuslens.sources.records import scan_api_records

CATALOG = [{"name": "id", "type": "guid"}, {"name": "n", "type": "int"}]


def test_latest_dump_reads_only_the_newest_folder(spark, scratch):
    for seq, rows in ((1, ["a\t1"]), (2, ["b\t2", "c\t3"]), (10, ["d\t4"])):
        folder = os.path.join(scratch, "requests", f"dump_seq={seq}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.tsv"), "w") as f:
            f.write("\n".join(rows) + "\n")
    got = [tuple(r) for r in scan_latest_dump(spark, scratch, "requests", CATALOG).collect()]
    assert got == [("d", 4, 10)]


def test_api_records_pages_and_arrays(spark, scratch):
    # made-up API pages: one object, and an array of two
    with open(os.path.join(scratch, "p1.json"), "w") as f:
        json.dump({"id": 1, "name": "Ada", "sis_user_id": "P1", "avatar_url": None}, f)
    with open(os.path.join(scratch, "p2.json"), "w") as f:
        json.dump([{"id": 2, "name": "Bo", "sis_user_id": "P2", "extra": 1},
                   {"id": 3, "name": "Cy", "sortable_name": "Cy, C"}], f)
    rows = sorted(scan_api_records(spark, scratch, PROFILE).collect())
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[2].sortable_name == "Cy, C" and rows[0].avatar_url is None


def test_confirmation_without_id(spark):
    df = spark.createDataFrame([Row(b='{"id": 9, "size": 5}'), Row(b='{"errors": []}'),
                                Row(b="not json"), Row(b=None)])
    parsed = df.select(json_fields("b", UPLOAD_CONFIRMATION).alias("p"))
    got = [r[0] for r in parsed.select(has_field(parsed["p"], "id")).collect()]
    assert got == [True, False, False, False]


def test_upload_responses_parse(spark):
    df = spark.createDataFrame([Row(
        ticket_json='{"upload_url": "https://u", "upload_params": {"k": "v"}}',
        confirmation_json='{"id": 7}')])
    row = read_upload_responses(df).first()
    assert (row.upload_url, row.upload_params, row.file_id) == ("https://u", {"k": "v"}, 7)
