"""The profile-photo run as tables: who gets a photo, why not, and what to send.

Rather than one web API call per person, the lookups are joins over the
landed roster, the profiles fetched from the API and the listing of the photo
folder; the decisions are one labelled table, and the calls to make are
written as an outbox that a separate sender works through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.avatars import (
    DEFAULT_BASE_URL, UPLOAD_FOLDER, as_user_ref, file_extension, has_real_avatar, image_name,
    image_url, is_allowed_media, media_type, placeholder_marker)
from campuslens.operators import avatars as ops
from campuslens.session import checkpointed, work_dir
from campuslens.sinks.files import write_action_outbox
from campuslens.sources.records import scan_roster
from campuslens.sources.tables import Tables

_LATEST_BY_ID = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM user_profiles) x WHERE rn = 1)"""

_LATEST_BY_SIS = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sis_user_id ORDER BY fetched_at DESC, id DESC) AS rn
    FROM user_profiles WHERE sis_user_id IS NOT NULL AND sis_user_id <> '') x WHERE rn = 1)"""


def resolve_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each roster row resolved to the latest profile with exactly its SIS id."""
    t = Tables(spark, root)
    return ops.resolve_roster(t.photo_roster, t.user_profiles).select(
        "roster_file", "line_number", "sis_id", "found", "user_id", "name", "avatar_url")


RESOLVE_ROSTER_SQL = f"""
SELECT r.roster_file, r.line_number, r.sis_id, p.id IS NOT NULL AS found, p.id AS user_id,
       p.name, p.avatar_url
FROM photo_roster r LEFT JOIN {_LATEST_BY_SIS} p ON p.sis_user_id = r.sis_id
"""


def unknown_roster_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct roster SIS ids matching no profile, with count and first place seen."""
    t = Tables(spark, root)
    known = t.user_profiles.where("sis_user_id <> ''").select(
        F.col("sis_user_id").alias("sis_id")).distinct()
    unknown = t.photo_roster.join(known, "sis_id", "left_anti")
    return (unknown.groupBy("sis_id")
            .agg(F.count("*").alias("occurrences"),
                 F.min(F.struct("roster_file", "line_number")).alias("first"))
            .select("sis_id", "occurrences", F.col("first.roster_file").alias("first_file"),
                    F.col("first.line_number").alias("first_line")))


UNKNOWN_ROSTER_IDS_SQL = """
SELECT sis_id, count(*) AS occurrences, arg_min(roster_file, (roster_file, line_number))
       AS first_file, arg_min(line_number, (roster_file, line_number)) AS first_line
FROM photo_roster r
WHERE NOT EXISTS (SELECT 1 FROM user_profiles p
                  WHERE p.sis_user_id = r.sis_id AND p.sis_user_id <> '')
GROUP BY sis_id
"""


def placeholder_avatar_users(spark: SparkSession, root: str) -> DataFrame:
    """Latest profiles still showing a placeholder picture, with the marker found."""
    p = ops.latest_profiles(Tables(spark, root).user_profiles)
    return (p.select(F.col("id").alias("user_id"), "sis_user_id", "avatar_url",
                     placeholder_marker("avatar_url").alias("marker"))
            .where(F.col("marker").isNotNull()))


PLACEHOLDER_AVATAR_USERS_SQL = f"""
SELECT * FROM (
  SELECT id AS user_id, sis_user_id, avatar_url,
         CASE WHEN avatar_url IS NULL THEN 'none'
              WHEN contains(avatar_url, 'dotted_pic.png') THEN 'dotted_pic.png'
              WHEN contains(avatar_url, 'avatar-50.png') THEN 'avatar-50.png'
              WHEN contains(avatar_url, '.beta.') THEN '.beta.' END AS marker
  FROM {_LATEST_BY_ID} p) x
WHERE marker IS NOT NULL
"""


def match_available_images(spark: SparkSession, root: str) -> DataFrame:
    """Whether each roster row's photo exists under the expected name."""
    t = Tables(spark, root)
    return ops.match_available_images(t.photo_roster, t.photo_files).select(
        "roster_file", "line_number", "sis_id", "expected_name", "found", "size_bytes")


MATCH_AVAILABLE_IMAGES_SQL = """
SELECT r.roster_file, r.line_number, r.sis_id, r.sis_id || '.jpg' AS expected_name,
       f.file_name IS NOT NULL AS found, f.size_bytes
FROM photo_roster r LEFT JOIN photo_files f ON f.file_name = r.sis_id || '.jpg'
"""


def photo_media_types(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the photo folder with its media type and whether it may be uploaded."""
    f = Tables(spark, root).photo_files
    return f.select("file_name", file_extension("file_name").alias("extension"),
                    media_type("file_name").alias("media_type")) \
        .withColumn("allowed", is_allowed_media(F.col("media_type")))


PHOTO_MEDIA_TYPES_SQL = """
WITH e AS (SELECT file_name,
                  CASE WHEN strpos(file_name, '.') > 0
                        AND lower(split_part(file_name, '.', -1)) <> ''
                       THEN lower(split_part(file_name, '.', -1)) END AS extension
           FROM photo_files),
m AS (SELECT file_name, extension,
             CASE WHEN extension IN ('jpg', 'jpeg', 'jpe') THEN 'image/jpeg'
                  WHEN extension = 'png' THEN 'image/png'
                  WHEN extension = 'gif' THEN 'image/gif'
                  WHEN extension IN ('tif', 'tiff') THEN 'image/tiff'
                  WHEN extension = 'heic' THEN 'image/heic'
                  WHEN extension = 'txt' THEN 'text/plain' END AS media_type
      FROM e)
SELECT file_name, extension, media_type,
       coalesce(media_type IN ('image/jpeg', 'image/png', 'image/gif'), false) AS allowed
FROM m
"""


def build_image_refs(spark: SparkSession, root: str,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Photo file name, its URL and the acting-user reference for each roster row."""
    r = Tables(spark, root).photo_roster
    name = image_name("sis_id")
    return r.select("roster_file", "line_number", "sis_id", name.alias("image_name"),
                    image_url(name, base_url).alias("image_url"),
                    as_user_ref("sis_id").alias("as_user_id"))


BUILD_IMAGE_REFS_SQL = """
SELECT roster_file, line_number, sis_id, sis_id || '.jpg' AS image_name,
       'https://photos.example.edu/idphotos/' || sis_id || '.jpg' AS image_url,
       'sis_user_id:' || sis_id AS as_user_id
FROM photo_roster
"""


def explode_avatar_options(spark: SparkSession, root: str) -> DataFrame:
    """One row per avatar choice of each user's latest profile."""
    p = ops.latest_profiles(Tables(spark, root).user_profiles)
    return ops.explode_avatar_options(p).select(
        "user_id", F.col("position").cast("int"), "type", "display_name", "token", "url")


EXPLODE_AVATAR_OPTIONS_SQL = f"""
SELECT id AS user_id, CAST(i - 1 AS INTEGER) AS position, avatar_options[i].type AS type,
       avatar_options[i].display_name AS display_name, avatar_options[i].token AS token,
       avatar_options[i].url AS url
FROM (SELECT id, avatar_options, unnest(range(1, len(avatar_options) + 1)) AS i
      FROM {_LATEST_BY_ID} p) x
"""


def match_avatar_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token of the last avatar choice named like each user's uploaded photo."""
    p = ops.latest_profiles(Tables(spark, root).user_profiles)
    return ops.match_avatar_tokens(ops.explode_avatar_options(p)).select(
        "user_id", "sis_user_id", F.col("position").cast("int"), "token", "matches")


MATCH_AVATAR_TOKENS_SQL = f"""
WITH o AS (SELECT id AS user_id, sis_user_id, i - 1 AS position,
                  avatar_options[i].display_name AS display_name,
                  avatar_options[i].token AS token
           FROM (SELECT id, sis_user_id, avatar_options,
                        unnest(range(1, len(avatar_options) + 1)) AS i
                 FROM {_LATEST_BY_ID} p) x)
SELECT user_id, sis_user_id, CAST(max(position) AS INTEGER) AS position,
       arg_max(token, position) AS token, CAST(count(*) AS INTEGER) AS matches
FROM o WHERE display_name = sis_user_id || '.jpg'
GROUP BY user_id, sis_user_id
"""


def photo_run_plan(roster: DataFrame, profiles: DataFrame, files: DataFrame,
                   base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every roster row with its action and, for uploads, the upload request fields."""
    planned = ops.plan_actions(roster, profiles, files)
    upload = F.col("action") == "upload"
    return planned.select(
        "roster_file", "line_number", "sis_id", "user_id", "action",
        F.when(upload, image_url(F.col("expected_name"), base_url)).alias("url"),
        F.when(upload, F.col("expected_name")).alias("name"),
        F.when(upload, F.col("content_type")).alias("content_type"),
        F.when(upload, F.lit(UPLOAD_FOLDER)).alias("parent_folder_path"),
        F.when(upload, as_user_ref("sis_id")).alias("as_user_id"))


def avatar_plan(spark: SparkSession, root: str, roster_path: str | None = None,
                outbox_dir: str | None = None, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Decide for each roster row whether to upload a photo, or why not.

    The roster comes from CSV files under ``roster_path`` when given (read as
    text), else from the landed ``photo_roster`` table.  The plan is computed
    once, written as an outbox partitioned by action, and returned.
    """
    t = Tables(spark, root)
    roster = scan_roster(spark, roster_path) if roster_path else t.photo_roster
    plan = checkpointed(photo_run_plan(roster, t.user_profiles, t.photo_files, base_url))
    write_action_outbox(plan, outbox_dir or work_dir(spark, "photo_outbox", fresh=True))
    return plan.select("roster_file", "line_number", "sis_id", "user_id", "action")


AVATAR_PLAN_SQL = f"""
SELECT r.roster_file, r.line_number, r.sis_id, p.id AS user_id,
       CASE WHEN p.id IS NULL THEN 'user_not_found'
            WHEN p.avatar_url IS NOT NULL AND NOT contains(p.avatar_url, 'dotted_pic.png')
                 AND NOT contains(p.avatar_url, 'avatar-50.png')
                 AND NOT contains(p.avatar_url, '.beta.') THEN 'avatar_exists'
            WHEN f.file_name IS NULL THEN 'image_not_found'
            ELSE 'upload' END AS action
FROM photo_roster r
LEFT JOIN {_LATEST_BY_SIS} p ON p.sis_user_id = r.sis_id
LEFT JOIN photo_files f ON f.file_name = r.sis_id || '.jpg'
"""


def avatar_upload_outbox(spark: SparkSession, root: str, outbox_dir: str | None = None,
                         base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One upload request per roster row planned for upload, written as the outbox."""
    t = Tables(spark, root)
    plan = photo_run_plan(t.photo_roster, t.user_profiles, t.photo_files, base_url)
    uploads = checkpointed(plan.where(F.col("action") == "upload"))
    write_action_outbox(uploads, outbox_dir or work_dir(spark, "photo_outbox", fresh=True))
    return uploads.select("roster_file", "line_number", "sis_id", "user_id", "url", "name",
                          "content_type", "parent_folder_path", "as_user_id")


AVATAR_UPLOAD_OUTBOX_SQL = f"""
SELECT roster_file, line_number, sis_id, user_id,
       'https://photos.example.edu/idphotos/' || sis_id || '.jpg' AS url,
       sis_id || '.jpg' AS name, 'image/jpeg' AS content_type,
       'profile pictures' AS parent_folder_path, 'sis_user_id:' || sis_id AS as_user_id
FROM ({AVATAR_PLAN_SQL}) plan WHERE action = 'upload'
"""


def avatar_assignment_outbox(spark: SparkSession, root: str,
                             outbox_dir: str | None = None) -> DataFrame:
    """Which avatar token to assign to which person once the photo is uploaded.

    One row per SIS id of the roster whose profile shows a placeholder, whose
    photo exists and whose avatar choices hold that photo; the last one counts.
    The rows are written as the outbox, without credentials, and returned.
    """
    t = Tables(spark, root)
    photo = image_name("sis_user_id")
    choices = F.filter("avatar_options", lambda option: (option["display_name"] == photo)
                       & option["token"].isNotNull())
    profiles = t.user_profiles.where(F.col("sis_user_id") != "").select(
        "sis_user_id", "fetched_at", "id", (-F.col("id")).alias("smaller_id"), "avatar_url",
        F.try_element_at(choices, F.lit(-1))["token"].alias("token"))
    wanted = ops.latest_by(profiles, "sis_user_id", ["fetched_at", "smaller_id"]).where(
        ~has_real_avatar("avatar_url") & F.col("token").isNotNull()).select(
            F.col("sis_user_id").alias("sis_id"), F.col("id").alias("user_id"),
            as_user_ref("sis_user_id").alias("as_user_id"), "token",
            photo.alias("file_name"), F.lit("assign").alias("action"))
    requests = checkpointed(wanted.join(t.photo_roster, "sis_id", "left_semi")
                            .join(t.photo_files, "file_name", "left_semi").drop("file_name"))
    write_action_outbox(requests, outbox_dir or work_dir(spark, "photo_outbox", fresh=True))
    return requests.select("sis_id", "user_id", "as_user_id", "token")


AVATAR_ASSIGNMENT_OUTBOX_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY sis_user_id ORDER BY fetched_at DESC, id)
                  AS place FROM user_profiles WHERE sis_user_id <> ''),
o AS (SELECT sis_user_id AS sis_id, id AS user_id, avatar_url, i AS position,
             avatar_options[i].display_name AS display_name, avatar_options[i].token AS token
      FROM (SELECT *, unnest(range(1, len(avatar_options) + 1)) AS i FROM p WHERE place = 1) x)
SELECT sis_id, user_id, 'sis_user_id:' || sis_id AS as_user_id, arg_max(token, position) AS token
FROM o
WHERE display_name = sis_id || '.jpg' AND token IS NOT NULL
  AND sis_id IN (SELECT sis_id FROM photo_roster WHERE sis_id IS NOT NULL)
  AND sis_id || '.jpg' IN (SELECT file_name FROM photo_files)
  AND (avatar_url IS NULL OR contains(avatar_url, 'dotted_pic.png')
       OR contains(avatar_url, 'avatar-50.png') OR contains(avatar_url, '.beta.'))
GROUP BY sis_id, user_id
"""


def roster_issues(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows unusable as typed: empty, padded, lower-case prefix, or a repeat.

    A repeat is found by comparing each row with the first place its exact
    SIS id occurs (a partial ``min`` per id, joined back), so a much-repeated
    id never lands whole in one task.
    """
    r = Tables(spark, root).photo_roster
    first = (r.where(F.col("sis_id").isNotNull()).groupBy("sis_id")
             .agg(F.min(F.struct("roster_file", "line_number")).alias("_first")))
    sis = F.col("sis_id")
    head = F.substring(sis, 1, 1)
    problem = (F.when(sis.isNull() | (F.trim(sis) == ""), "empty")
               .when(sis != F.trim(sis), "blanks")
               .when((F.lower(head) == head) & (F.upper(head) != head), "lower_case")
               .when(F.struct("roster_file", "line_number") > F.col("_first"), "repeat"))
    return (r.join(first, "sis_id", "left")
            .select("roster_file", "line_number", "sis_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


ROSTER_ISSUES_SQL = """
SELECT * FROM (
  SELECT roster_file, line_number, sis_id,
         CASE WHEN sis_id IS NULL OR trim(sis_id) = '' THEN 'empty'
              WHEN sis_id <> trim(sis_id) THEN 'blanks'
              WHEN lower(left(sis_id, 1)) = left(sis_id, 1)
                   AND upper(left(sis_id, 1)) <> left(sis_id, 1) THEN 'lower_case'
              WHEN row_number() OVER (PARTITION BY sis_id ORDER BY roster_file, line_number) > 1
                   THEN 'repeat' END AS problem
  FROM photo_roster) x
WHERE problem IS NOT NULL
"""
