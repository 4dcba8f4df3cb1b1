"""Edits to grading standards and what they governed when, from their weekly landings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.operators.accounts import stored_account_closure, with_lms_ids
from campuslens.sources.tables import Tables, table_path


def scheme_entries(scheme: str) -> Column:
    """A scheme as a set: its distinct non-null entries in order; a null scheme has none."""
    # Adding zero makes a negative zero equal to zero.
    entries = F.transform(
        F.filter(scheme, lambda entry: entry.isNotNull()),
        lambda entry: F.struct(entry["name"].alias("name"),
                               (entry["value"] + F.lit(0.0)).alias("value")))
    return F.coalesce(F.array_sort(F.array_distinct(entries)), F.array().cast(
        "array<struct<name:string,value:double>>"))


def standard_scheme_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every landing of a standard whose scheme differs from its landing before.

    Schemes compare as sets of (name, value) entries.  The window of a standard
    holds one row per landing, so it stays small however many standards exist.
    """
    landings = Tables(spark, root).grading_standard_landings.dropDuplicates(["id", "landing_seq"])
    before = Window.partitionBy("id").orderBy("landing_seq")
    compared = (landings.withColumn("entries", scheme_entries("grading_scheme"))
                .withColumn("previous_seq", F.lag("landing_seq").over(before))
                .withColumn("previous", F.lag("entries").over(before))
                .where(F.col("previous_seq").isNotNull()))
    return compared.select(
        F.col("id").alias("standard_id"), "landing_seq", "previous_seq", "landed_at", "title",
        "context_type", "context_id",
        F.size(F.array_except("entries", "previous")).alias("entries_added"),
        F.size(F.array_except("previous", "entries")).alias("entries_removed")).where(
            (F.col("entries_added") > 0) | (F.col("entries_removed") > 0))


STANDARD_SCHEME_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT ON (id, landing_seq) * FROM grading_standard_landings),
p AS (SELECT *, lag(landing_seq) OVER (PARTITION BY id ORDER BY landing_seq) AS previous_seq
      FROM l),
e AS (SELECT DISTINCT id, landing_seq, entry.name AS name, entry.value AS value
      FROM (SELECT id, landing_seq, unnest(grading_scheme) AS entry FROM l) x
      WHERE entry IS NOT NULL),
added AS (SELECT p.id, p.landing_seq, count(*) AS n FROM p
          JOIN e ON e.id = p.id AND e.landing_seq = p.landing_seq
          LEFT JOIN e o ON o.id = p.id AND o.landing_seq = p.previous_seq
            AND o.name IS NOT DISTINCT FROM e.name AND o.value IS NOT DISTINCT FROM e.value
          WHERE o.id IS NULL GROUP BY p.id, p.landing_seq),
removed AS (SELECT p.id, p.landing_seq, count(*) AS n FROM p
            JOIN e o ON o.id = p.id AND o.landing_seq = p.previous_seq
            LEFT JOIN e ON e.id = p.id AND e.landing_seq = p.landing_seq
              AND o.name IS NOT DISTINCT FROM e.name AND o.value IS NOT DISTINCT FROM e.value
            WHERE e.id IS NULL GROUP BY p.id, p.landing_seq)
SELECT p.id AS standard_id, p.landing_seq, p.previous_seq, p.landed_at, p.title, p.context_type,
       p.context_id, CAST(coalesce(added.n, 0) AS INTEGER) AS entries_added,
       CAST(coalesce(removed.n, 0) AS INTEGER) AS entries_removed
FROM p LEFT JOIN added ON added.id = p.id AND added.landing_seq = p.landing_seq
LEFT JOIN removed ON removed.id = p.id AND removed.landing_seq = p.landing_seq
WHERE p.previous_seq IS NOT NULL AND (added.n > 0 OR removed.n > 0)
"""


ACCOUNT, COURSE = "Account", "Course"


def _periods(governed: DataFrame, standards: DataFrame, unit: str) -> DataFrame:
    """Longest runs of landings in which a standard governs a unit alike.

    ``governed`` has the unit, landing_seq, owner_type and owner_lms_id.  A window holds one
    standard of one unit, at most one row a landing.
    """
    same = [unit, "standard_id", "owner_type", "owner_lms_id", "entries"]
    placed = governed.join(standards, ["owner_type", "owner_lms_id", "landing_seq"])
    steady = Window.partitionBy(*same).orderBy("place")
    return placed.withColumn("run", F.col("place") - F.row_number().over(steady)).groupBy(
        *same, "run").agg(F.min("landing_seq").alias("first_seq"),
                          F.max("landing_seq").alias("last_seq")).drop("run", "entries")


def course_grading_history(spark: SparkSession, root: str) -> DataFrame:
    """Which standards governed each course in which landings, with owner and scheme unchanged.

    A course is governed by its own standards, else by those of the nearest account above
    it.  Periods are found once for each account and handed to its courses; only courses
    that ever own a standard are followed one by one.
    """
    t = Tables(spark, root)
    landings = t.grading_standard_landings.dropDuplicates(["id", "landing_seq"])
    places = landings.select("landing_seq").distinct().withColumn(
        "place", F.row_number().over(Window.orderBy("landing_seq")))  # one row a week
    standards = landings.join(places, "landing_seq").select(
        "landing_seq", "place", F.col("id").alias("standard_id"),
        F.col("context_type").alias("owner_type"), F.col("context_id").alias("owner_lms_id"),
        scheme_entries("grading_scheme").alias("entries"))
    owners = standards.select("owner_type", "owner_lms_id", "landing_seq").distinct()

    closure = with_lms_ids(stored_account_closure(spark, table_path(root, "account_dim")),
                           t.account_dim)
    by_account = (closure.join(owners.where(F.col("owner_type") == ACCOUNT),
                               F.col("ancestor_lms_id") == F.col("owner_lms_id"))
                  .groupBy(F.col("descendant_id").alias("account_id"), "landing_seq")
                  .agg(F.min(F.struct("distance", "owner_lms_id")).alias("nearest"))
                  .select("account_id", "landing_seq", F.lit(ACCOUNT).alias("owner_type"),
                          F.col("nearest.owner_lms_id").alias("owner_lms_id")))

    courses = t.course_dim.select(F.col("id").alias("course_id"), "lms_id", "account_id")
    own = courses.join(owners.where(F.col("owner_type") == COURSE),
                       F.col("lms_id") == F.col("owner_lms_id")).select(
                           "course_id", "landing_seq", "owner_type", "owner_lms_id")
    followed = own.select("course_id").distinct()
    inherited = courses.join(followed, "course_id").join(by_account, "account_id").join(
        own.select("course_id", "landing_seq"), ["course_id", "landing_seq"], "left_anti").select(
            own.columns)
    names = ["course_id", "standard_id", "first_seq", "last_seq", "owner_type", "owner_lms_id"]
    return _periods(own.unionByName(inherited), standards, "course_id").select(names).unionByName(
        _periods(by_account, standards, "account_id").join(
            courses.join(followed, "course_id", "left_anti"), "account_id").select(names))


COURSE_GRADING_HISTORY_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT ON (id, landing_seq) * FROM grading_standard_landings),
seqs AS (SELECT landing_seq, row_number() OVER (ORDER BY landing_seq) AS place
         FROM (SELECT DISTINCT landing_seq FROM l) x),
up AS (SELECT c.id AS course_id, 'Course' AS owner_type, c.lms_id AS owner_lms_id, 0 AS distance,
              c.account_id AS above FROM course_dim c
       UNION ALL
       SELECT up.course_id, 'Account', a.lms_id, up.distance + 1, a.parent_account_id
       FROM up JOIN account_dim a ON a.id = up.above WHERE up.distance < 50),
g AS (SELECT up.*, l.landing_seq, l.id AS standard_id, list_sort(list_distinct(list_transform(
             list_filter(coalesce(l.grading_scheme, []), lambda e: e IS NOT NULL), lambda e: {'n': e.name,
             'v': e.value + 0.0}))) AS entries,
             min(distance) OVER (PARTITION BY course_id, l.landing_seq) AS nearest
      FROM up JOIN l ON l.context_type = up.owner_type AND l.context_id = up.owner_lms_id),
p AS (SELECT g.*, place - row_number() OVER (
          PARTITION BY course_id, standard_id, owner_type, owner_lms_id, entries ORDER BY place) AS run
      FROM g JOIN seqs ON seqs.landing_seq = g.landing_seq WHERE distance = nearest)
SELECT course_id, standard_id, min(landing_seq) AS first_seq, max(landing_seq) AS last_seq,
       owner_type, owner_lms_id
FROM p GROUP BY course_id, standard_id, owner_type, owner_lms_id, entries, run
"""
