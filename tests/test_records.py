"""Landed API records keep every value, whatever its type."""

import json
import os

from campuslens.sources.records import field_types, load_records

# Invented records whose fields come late, vanish or change type.
LANDINGS = {1: [{"id": 1, "tag": None}, {"id": 2, "tag": "x"}],
            2: [{"id": "3", "tag": {"a": 1}, "late": 1.5}, {"id": 4, "tag": [1], "late": True}, {}]}


def test_types_are_reported_and_values_kept(spark, scratch):
    for seq, records in LANDINGS.items():
        folder = os.path.join(scratch, "landed", f"landing_seq={seq}")
        os.makedirs(folder)
        with open(os.path.join(folder, "records.json"), "w") as file:
            file.write("\n".join(map(json.dumps, records)))
    table = load_records(spark, os.path.join(scratch, "landed"), os.path.join(scratch, "table"))
    kept = [(row[0], json.loads(row[1])) for row in table.selectExpr(
        "landing_seq", "to_json(record)").collect()]
    landed = [(seq, record) for seq, records in LANDINGS.items() for record in records]
    assert sorted(kept, key=str) == sorted(landed, key=str)
    assert {tuple(row) for row in field_types(table, "landing_seq").collect()} == {
        ("id", "number", 3, 1, 2), ("id", "string", 1, 2, 2), ("tag", "null", 1, 1, 1),
        ("tag", "string", 1, 1, 1), ("tag", "object", 1, 2, 2), ("tag", "array", 1, 2, 2),
        ("late", "number", 1, 2, 2), ("late", "boolean", 1, 2, 2)}
