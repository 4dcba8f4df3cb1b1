"""Damaged dump lines are set aside; every other line becomes a row."""

import os

from campuslens.sources.quarantine import TOO_LONG, load_dumps

COLUMNS = [{"name": name, "type": kind} for name, kind in (
    ("id", "bigint"), ("name", "varchar"), ("seen", "timestamp"), ("line", "boolean"))]

# Deliberately broken dump text, each line with the column at fault.
LINES = {
    "1\tAnn\t2022-09-01 10:00:00.000001\ttrue": None,
    '2\t"a ""quoted""\ttab"\t\\N\tfalse': None,
    "NULL\tN/A\t\tnan": None,
    "x4\tBob\t2022-09-01 10:00:00\ttrue": "id",
    "5\tBob\tyesterday\tmaybe": "seen",
    "6\tBob": "seen",
    "7": "name",
    "8\tBob\t\\N\ttrue\tmore": TOO_LONG,
    '9\t"never closed\t\\N\ttrue': "name",
}


def test_lines_are_loaded_or_set_aside(spark, scratch):
    landed = os.path.join(scratch, "landed")
    os.mkdir(landed)
    for name, lines in (("a", list(LINES)[:5]), ("b", [*list(LINES)[5:], ""])):
        with open(os.path.join(landed, name), "w") as file:
            file.write("\n".join(lines) + "\n")
    good, damaged = load_dumps(spark, landed, COLUMNS, os.path.join(scratch, "loaded"))
    rows = {row["id"]: row for row in good.collect()}
    assert set(rows) == {1, 2, None}
    assert rows[1]["seen"].microsecond == 1 and rows[1]["line"] is True
    assert rows[2]["name"] == 'a "quoted"\ttab' and rows[2]["seen"] is None
    assert tuple(rows[None])[:4] == (None,) * 4
    assert {row["line"]: row["bad_column"] for row in damaged.collect()} == {
        line: column for line, column in LINES.items() if column}
    assert {os.path.basename(row["file"]) for row in damaged.collect()} == {"a", "b"}
