"""Who signs in how, and the request log without identities."""

from __future__ import annotations

import functools
import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.columns import latest_login
from campuslens.sources.merged import merged_requests
from campuslens.sources.tables import Tables

PSEUDONYM_SECRET = "spark.campuslens.pseudonym.secret"


def login_provider_mix(spark: SparkSession, root: str) -> DataFrame:
    """Logins, active logins, people and latest sign-in per account and sign-in provider."""
    return Tables(spark, root).pseudonym_dim.groupBy(
        "account_id", "authentication_provider_id").agg(
            F.count("*").alias("logins"),
            F.count(F.when(F.col("workflow_state") == "active", True)).alias("active_logins"),
            F.countDistinct("user_id").alias("users"), F.max(latest_login()).alias("login_at"))


LOGIN_PROVIDER_MIX_SQL = """
SELECT account_id, authentication_provider_id, count(*) AS logins,
       count(*) FILTER (WHERE workflow_state = 'active') AS active_logins,
       count(DISTINCT user_id) AS users,
       greatest(max(current_login_at), max(last_login_at)) AS login_at
FROM pseudonym_dim GROUP BY account_id, authentication_provider_id
"""


@functools.cache
def _process_secret() -> str:
    return secrets.token_hex(32)


def pseudonym(column: str, kind: str, secret: str) -> Column:
    """A keyed digest of each value as text; null stays null.

    An HMAC cannot be undone by trying all ids without its key.  It is a Python
    function because the key of an SQL expression would show in query plans and
    event logs.  Each distinct value of a batch is digested once.
    """
    key = hmac.new(secret.encode(), kind.encode(), hashlib.sha256).digest()

    @F.arrow_udf("string")
    def digest(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        names = pa.array([hmac.new(key, value.encode(), hashlib.sha256).hexdigest()
                          for value in coded.dictionary.to_pylist()], pa.string())
        return names.take(coded.indices)

    return digest(F.col(column).cast("string"))


def pseudonymous_request_log(spark: SparkSession, root: str,
                             secret: str | None = None) -> DataFrame:
    """The request log for research: people and sessions under stable pseudonyms.

    The secret comes from the argument, or the setting
    ``spark.campuslens.pseudonym.secret``.  Without either, a random one is kept
    for the life of this process, so later runs give other pseudonyms.  URLs,
    addresses, agents and context ids are left out, since they can name a person.
    """
    secret = secret or spark.conf.get(PSEUDONYM_SECRET, None) or _process_secret()
    return merged_requests(spark, root).select(
        pseudonym("user_id", "person", secret).alias("person"),
        pseudonym("session_id", "session", secret).alias("session"), "timestamp", "course_id",
        "web_application_controller", "web_application_action", "interaction_micros")
