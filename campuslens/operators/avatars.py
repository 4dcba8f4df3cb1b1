"""Joins and folds of the profile-photo run.

A run takes a roster of SIS ids, looks each person up, skips people who
already have a real picture or whose photo is missing, uploads the rest and
sets the uploaded picture as their avatar.  Here every lookup is a join over
landed tables, and every skip a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.avatars import (
    PHOTO_EXTENSION, has_real_avatar, image_name, is_allowed_media, media_type)
from campuslens.functions.records import (
    UPLOAD_CONFIRMATION, UPLOAD_TICKET, has_field, json_fields)


def latest_by(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    A ``max_by`` aggregate merges partially on the map side, so a key with
    many rows never gathers them in one task.
    """
    cols = df.columns
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select("_row.*")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Each user id's most recently fetched profile."""
    return latest_by(profiles, "id", ["fetched_at"])


def latest_profiles_by_sis(profiles: DataFrame) -> DataFrame:
    """Per SIS id, the most recently fetched profile carrying it; empty ids never match."""
    usable = profiles.where(F.col("sis_user_id").isNotNull() & (F.col("sis_user_id") != ""))
    return latest_by(usable, "sis_user_id", ["fetched_at", "id"])


def resolve_roster(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roster rows with the matching profile's id, name and avatar, and a found flag.

    The profile side holds one row per SIS id, so the left join keeps exactly
    one row per roster row.
    """
    needed = profiles.select("sis_user_id", "fetched_at", "id", "name", "avatar_url")
    p = latest_profiles_by_sis(needed).select(
        F.col("sis_user_id").alias("_sis"), F.col("id").alias("user_id"), "name", "avatar_url")
    return (roster.join(p, roster["sis_id"] == p["_sis"], "left")
            .withColumn("found", F.col("_sis").isNotNull()).drop("_sis"))


def match_available_images(roster: DataFrame, files: DataFrame,
                           extension: str = PHOTO_EXTENSION) -> DataFrame:
    """Roster rows with the expected photo name, whether the folder has it, and its size.

    File names are unique in a folder listing, so the left join cannot
    multiply rows.
    """
    f = files.select(F.col("file_name").alias("_file"), "size_bytes")
    named = roster.withColumn("expected_name", image_name("sis_id", extension))
    return (named.join(f, named["expected_name"] == f["_file"], "left")
            .withColumn("found", F.col("_file").isNotNull()).drop("_file"))


def plan_actions(roster: DataFrame, profiles: DataFrame, files: DataFrame,
                 extension: str = PHOTO_EXTENSION) -> DataFrame:
    """Label each roster row with the first applicable action.

    ``user_not_found``, ``avatar_exists``, ``image_not_found``,
    ``invalid_mime``, else ``upload``.  Every guard is a column of the same
    row, so the whole decision is one ``when`` chain after two left joins.
    """
    resolved = resolve_roster(roster, profiles)
    with_files = match_available_images(resolved.withColumnRenamed("found", "user_found"),
                                        files, extension)
    mtype = media_type("expected_name")
    action = (F.when(~F.col("user_found"), "user_not_found")
              .when(has_real_avatar("avatar_url"), "avatar_exists")
              .when(~F.col("found"), "image_not_found")
              .when(~is_allowed_media(mtype), "invalid_mime")
              .otherwise("upload"))
    return with_files.withColumn("content_type", mtype).withColumn("action", action)


def explode_avatar_options(profiles: DataFrame) -> DataFrame:
    """One row per avatar option of each profile, with its 0-based position."""
    return profiles.select(F.col("id").alias("user_id"), "sis_user_id",
                           F.posexplode("avatar_options").alias("position", "o")) \
        .select("user_id", "sis_user_id", "position", "o.*")


def match_avatar_tokens(options: DataFrame, extension: str = PHOTO_EXTENSION) -> DataFrame:
    """Per user, the token of the last option named like the uploaded photo."""
    wanted = options.where(F.col("display_name") == image_name("sis_user_id", extension))
    return wanted.groupBy("user_id", "sis_user_id").agg(
        F.max("position").alias("position"),
        F.max_by("token", "position").alias("token"),
        F.count("*").cast("int").alias("matches"))


def classify_upload_results(results: DataFrame) -> DataFrame:
    """Label each upload attempt by its first failed step, or as a success.

    ``results`` has one row per attempt with the HTTP status of the upload
    request, of the file transfer, the confirmed file id, and the status of
    the avatar assignment.  A step fails on status 400 or more; the
    assignment succeeds only on 200.
    """
    outcome = (F.when(F.col("inform_status") >= 400, "request_failed")
               .when(F.col("upload_status") >= 400, "upload_failed")
               .when(F.col("file_id").isNull(), "no_file_id")
               .when(F.coalesce(F.col("assign_status"), F.lit(0)) != 200, "assign_failed")
               .otherwise("success"))
    return results.withColumn("outcome", outcome)


def attach_file_info(results: DataFrame, files: DataFrame) -> DataFrame:
    """Confirmed uploads with the stored file record of their file id.

    ``files`` is keyed by ``id``; attempts without a file id keep null fields.
    """
    f = files.select(F.col("id").alias("file_id"), *[F.col(c).alias(f"file_{c}")
                                                     for c in files.columns if c != "id"])
    return results.join(f, "file_id", "left")


def read_upload_responses(responses: DataFrame) -> DataFrame:
    """Upload attempts with the ticket and confirmation bodies parsed.

    ``responses`` holds the HTTP statuses of each step and the raw JSON
    bodies ``ticket_json`` and ``confirmation_json``; the result adds the
    upload URL and parameters, and ``file_id`` when the confirmation carries
    an id, ready for :func:`classify_upload_results`.
    """
    ticket = json_fields("ticket_json", UPLOAD_TICKET)
    confirmation = json_fields("confirmation_json", UPLOAD_CONFIRMATION)
    return (responses
            .withColumn("upload_url", ticket["upload_url"])
            .withColumn("upload_params", ticket["upload_params"])
            .withColumn("file_id", F.when(has_field(confirmation, "id"), confirmation["id"])))
