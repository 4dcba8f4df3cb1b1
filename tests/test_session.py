"""State outlasts the session that wrote it."""

import os
import subprocess
import sys

JOB = """
import sys
from campuslens.plans.rollup import request_rollup_additive
from campuslens.session import build_session, work_dir
from campuslens.sources import state

shared, tables = sys.argv[1:]
spark = build_session("local[2]", conf={"spark.checkpoint.dir": shared,
                                        "spark.sql.shuffle.partitions": "2"})
rows = request_rollup_additive(spark, tables).count()
folder = work_dir(spark, "request_rollup_additive", source=tables)
print("rows", rows, "version", state.latest_version(spark, folder))
"""


def test_a_new_session_skips_applied_dumps(sf_small, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    first, second = (subprocess.run(
        [sys.executable, "-c", JOB, scratch, sf_small], cwd=repo, capture_output=True, text=True,
        check=True, timeout=120).stdout.splitlines()[-1] for _ in range(2))
    assert first == second and first.endswith("version 1")
