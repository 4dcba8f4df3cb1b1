"""Which fall students are at risk of ending inactive or deleted.

Scores every student enrollment of the fall terms with a probability,
learned from request activity, sign-ins and enrollment history.  Labels are
known for enrollments that have already ended up active or completed (0)
or inactive or deleted (1).  To score a labelled enrollment honestly the
model must not have seen its label, so the enrollments are split into
``folds`` groups by a seeded hash of their id; each group is scored by a
logistic regression fitted on the labelled enrollments of the other groups
(cross-fitting).  Every step is a Spark job: the features are joins and
aggregates, and the fits are Spark ML's distributed L-BFGS.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators.enrollments import STUDENT
from campuslens.session import checkpointed
from campuslens.sources.merged import merged_requests
from campuslens.sources.tables import Tables

FALL_TERMS = ("2022.Fall", "2022.FallLS")
POSITIVE = ("inactive", "deleted")
NEGATIVE = ("active", "completed")


def _days_between(later, earlier):
    return F.datediff(later, earlier).cast("double")


def enrollment_features(t: Tables, requests: DataFrame,
                        terms: tuple[str, ...] = FALL_TERMS) -> DataFrame:
    """One row per fall student enrollment: label and numeric features.

    Features never read ``workflow_state``, ``completed_at`` or ``updated_at``
    of the enrollment.  ``requests`` is the merged request log; it is folded
    to one row per (user, course) and logins to one row per user before they
    meet the enrollments.
    """
    term_rows = (t.enrollment_term_dim.where(F.col("sis_source_id").isin(*terms))
                 .select(F.col("id").alias("term_id"), "date_start", "date_end"))
    sections = (t.course_section_dim.select(F.col("id").alias("course_section_id"),
                                            F.col("enrollment_term_id").alias("term_id"))
                .join(term_rows, "term_id"))
    e = (t.enrollment_dim.where(F.col("type") == STUDENT)
         .join(sections, "course_section_id")
         .select(F.col("id").alias("enrollment_id"), "user_id", "course_id", "course_section_id",
                 "created_at", "self_enrolled", "last_activity_at", "sis_source_id", "role_id",
                 "date_start", "date_end", "workflow_state"))
    usage = (requests.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
             .groupBy("user_id", "course_id")
             .agg(F.count("*").alias("req"), F.countDistinct("timestamp_day").alias("req_days"),
                  F.countDistinct("session_id").alias("req_sessions"),
                  F.max("timestamp").alias("req_last"), F.min("timestamp").alias("req_first"),
                  F.count(F.when(F.col("web_application_action") == "create", True))
                  .alias("req_create")))
    overall = (requests.where(F.col("user_id").isNotNull()).groupBy("user_id")
               .agg(F.count("*").alias("user_req"),
                    F.countDistinct("course_id").alias("user_courses")))
    logins = t.pseudonym_dim.groupBy("user_id").agg(
        F.count("*").alias("logins"), F.max("last_request_at").alias("login_req_last"),
        F.max(F.greatest("current_login_at", "last_login_at")).alias("login_last"))
    load = (e.groupBy("user_id").agg(F.count("*").alias("term_enrollments")))
    size = (t.enrollment_dim.where(F.col("type") == STUDENT).groupBy("course_id")
            .agg(F.count("*").alias("course_size")))
    j = (e.join(usage, ["user_id", "course_id"], "left").join(overall, "user_id", "left")
         .join(logins, "user_id", "left").join(load, "user_id", "left")
         .join(size, "course_id", "left"))
    label = (F.when(F.col("workflow_state").isin(*POSITIVE), 1)
             .when(F.col("workflow_state").isin(*NEGATIVE), 0))
    feats = {
        "log_req": F.log1p(F.coalesce("req", F.lit(0))),
        "log_req_days": F.log1p(F.coalesce("req_days", F.lit(0))),
        "log_req_sessions": F.log1p(F.coalesce("req_sessions", F.lit(0))),
        "log_req_create": F.log1p(F.coalesce("req_create", F.lit(0))),
        "no_requests": F.col("req").isNull().cast("double"),
        "req_last_to_end": F.coalesce(_days_between("date_end", "req_last"), F.lit(200.0)),
        "req_first_from_start": F.coalesce(_days_between("req_first", "date_start"),
                                           F.lit(200.0)),
        "log_user_req": F.log1p(F.coalesce("user_req", F.lit(0))),
        "user_courses": F.coalesce("user_courses", F.lit(0)).cast("double"),
        "logins": F.coalesce("logins", F.lit(0)).cast("double"),
        "login_last_to_end": F.coalesce(_days_between("date_end", "login_last"), F.lit(400.0)),
        "login_req_to_end": F.coalesce(_days_between("date_end", "login_req_last"),
                                       F.lit(400.0)),
        "activity_to_end": F.coalesce(_days_between("date_end", "last_activity_at"),
                                      F.lit(400.0)),
        "no_activity": F.col("last_activity_at").isNull().cast("double"),
        "created_from_start": F.coalesce(_days_between("created_at", "date_start"), F.lit(0.0)),
        "self_enrolled": F.coalesce(F.col("self_enrolled").cast("double"), F.lit(0.0)),
        "no_sis_id": F.col("sis_source_id").isNull().cast("double"),
        "term_enrollments": F.coalesce("term_enrollments", F.lit(0)).cast("double"),
        "log_course_size": F.log1p(F.coalesce("course_size", F.lit(0))),
    }
    return j.select("enrollment_id", label.alias("label"),
                    *[v.alias(k) for k, v in feats.items()])


FEATURES = ["log_req", "log_req_days", "log_req_sessions", "log_req_create", "no_requests",
            "req_last_to_end", "req_first_from_start", "log_user_req", "user_courses", "logins",
            "login_last_to_end", "login_req_to_end", "activity_to_end", "no_activity",
            "created_from_start", "self_enrolled", "no_sis_id", "term_enrollments",
            "log_course_size"]


def _model() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, tol=1e-5,
                           regParam=0.01, elasticNetParam=0.0)])


# Decimals of the reported risk.  Spark combines partial gradient sums in
# task-completion order, which moves the last bits of a fit between runs;
# six decimals keep reruns with the same seed identical.
RISK_DECIMALS = 6


def cross_fitted_risk(features: DataFrame, folds: int = 3, seed: int = 17) -> DataFrame:
    """Out-of-fold probabilities: each fold is scored by a model fitted without it."""
    data = checkpointed(features.withColumn(
        "fold", F.pmod(F.xxhash64("enrollment_id", F.lit(seed)), F.lit(folds))))
    scored = None
    for k in range(folds):
        train = data.where((F.col("fold") != k) & F.col("label").isNotNull()) \
            .withColumn("label", F.col("label").cast("double"))
        model = _model().fit(train)
        part = model.transform(data.where(F.col("fold") == k)).select(
            "enrollment_id", "label",
            F.round(vector_to_array("probability")[1], RISK_DECIMALS).alias("risk"))
        scored = part if scored is None else scored.unionByName(part)
    return scored.select("enrollment_id", F.col("label").cast("int"), "risk")


def dropout_risk_scores(spark: SparkSession, root: str, folds: int = 3,
                        seed: int = 17) -> DataFrame:
    """Risk of ending inactive or deleted for each fall student enrollment, in [0, 1]."""
    features = enrollment_features(Tables(spark, root), merged_requests(spark, root))
    return cross_fitted_risk(features, folds, seed)


# The scored rows and their labels (the risk itself has no fixed value).
DROPOUT_RISK_ROWS_SQL = """
SELECT e.id AS enrollment_id,
       CAST(CASE WHEN e.workflow_state IN ('inactive', 'deleted') THEN 1
                 WHEN e.workflow_state IN ('active', 'completed') THEN 0 END AS INTEGER) AS label
FROM enrollment_dim e
JOIN course_section_dim s ON s.id = e.course_section_id
JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
WHERE e.type = 'StudentEnrollment' AND t.sis_source_id IN ('2022.Fall', '2022.FallLS')
"""
