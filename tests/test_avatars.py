"""Photo-run jobs against SQL, plus roster reading and hand-made edge cases."""

import os

import pytest
from pyspark.sql import Row

from campuslens.operators import avatars as ops
from campuslens.plans import avatars
from campuslens.sources.records import scan_roster
from tests.oracle import assert_same

CASES = [
    (avatars.resolve_roster, avatars.RESOLVE_ROSTER_SQL),
    (avatars.unknown_roster_ids, avatars.UNKNOWN_ROSTER_IDS_SQL),
    (avatars.placeholder_avatar_users, avatars.PLACEHOLDER_AVATAR_USERS_SQL),
    (avatars.match_available_images, avatars.MATCH_AVAILABLE_IMAGES_SQL),
    (avatars.photo_media_types, avatars.PHOTO_MEDIA_TYPES_SQL),
    (avatars.build_image_refs, avatars.BUILD_IMAGE_REFS_SQL),
    (avatars.explode_avatar_options, avatars.EXPLODE_AVATAR_OPTIONS_SQL),
    (avatars.match_avatar_tokens, avatars.MATCH_AVATAR_TOKENS_SQL),
    (avatars.avatar_plan, avatars.AVATAR_PLAN_SQL),
    (avatars.avatar_upload_outbox, avatars.AVATAR_UPLOAD_OUTBOX_SQL),
    (avatars.roster_issues, avatars.ROSTER_ISSUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_outbox_is_partitioned_by_action(spark, sf_small, scratch):
    avatars.avatar_plan(spark, sf_small, outbox_dir=scratch)
    parts = sorted(d for d in os.listdir(scratch) if d.startswith("action="))
    assert "action=upload" in parts
    text = "".join(open(os.path.join(scratch, d, f)).read()
                   for d in parts for f in os.listdir(os.path.join(scratch, d))
                   if f.endswith(".json"))
    assert "Bearer" not in text and "token" not in text.lower()


def test_scan_roster_numbers_lines(spark, scratch):
    # a made-up roster: padded, lower-case and quoted-empty ids
    path = os.path.join(scratch, "batch_a.csv")
    with open(path, "w") as f:
        f.write('sis_id\nP000000001\n  P000000002 \np000000003\n""\nP000000001\n')
    got = sorted((r.roster_file, r.line_number, r.sis_id)
                 for r in scan_roster(spark, path).collect())
    assert got == [("batch_a.csv", 2, "P000000001"), ("batch_a.csv", 3, "  P000000002 "),
                   ("batch_a.csv", 4, "p000000003"), ("batch_a.csv", 5, ""),
                   ("batch_a.csv", 6, "P000000001")]


def test_scan_roster_numbers_lines_across_splits(spark, scratch):
    path = os.path.join(scratch, "big.csv")
    ids = [f"P{i:09d}" for i in range(20000)]
    with open(path, "w") as f:
        f.write("sis_id\n" + "\n".join(ids) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = scan_roster(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_number, r.sis_id) for r in rows) == \
        [(i + 2, s) for i, s in enumerate(ids)]


def test_last_matching_option_wins(spark):
    rows = [Row(user_id=1, sis_user_id="P1", position=0, display_name="P1.jpg", token="a"),
            Row(user_id=1, sis_user_id="P1", position=1, display_name="other", token="b"),
            Row(user_id=1, sis_user_id="P1", position=2, display_name="P1.jpg", token="c")]
    got = ops.match_avatar_tokens(spark.createDataFrame(rows)).collect()
    assert [(r.position, r.token, r.matches) for r in got] == [(2, "c", 2)]


def test_classify_first_failure_wins(spark):
    rows = [Row(inform_status=500, upload_status=400, file_id=None, assign_status=401),
            Row(inform_status=200, upload_status=400, file_id=None, assign_status=200),
            Row(inform_status=200, upload_status=302, file_id=None, assign_status=200),
            Row(inform_status=200, upload_status=302, file_id=9, assign_status=401),
            Row(inform_status=200, upload_status=302, file_id=9, assign_status=200)]
    df = spark.createDataFrame(rows, "inform_status int, upload_status int, file_id bigint, "
                                     "assign_status int")
    assert [r.outcome for r in ops.classify_upload_results(df).collect()] == [
        "request_failed", "upload_failed", "no_file_id", "assign_failed", "success"]


def test_scan_roster_counts_blank_lines(spark, scratch):
    path = os.path.join(scratch, "batch_b.csv")
    with open(path, "w") as f:
        f.write('sis_id\nP000000001\n\nP000000002\n"P,3"\n')
    got = sorted((r.line_number, r.sis_id) for r in scan_roster(spark, path).collect())
    assert got == [(2, "P000000001"), (4, "P000000002"), (5, "P,3")]
