"""Fields of JSON bodies returned by the web API, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from campuslens.functions.columns import col_or_name

# Body of the answer to an upload request: where to send the file, with what.
UPLOAD_TICKET = StructType([
    StructField("upload_url", StringType()),
    StructField("upload_params", MapType(StringType(), StringType()))])

# Body of an upload confirmation: the stored file's id, absent on failure.
UPLOAD_CONFIRMATION = StructType([
    StructField("id", LongType()), StructField("display_name", StringType()),
    StructField("content_type", StringType()), StructField("size", LongType())])

# A user profile as the API returns it.
PROFILE = StructType([
    StructField("id", LongType()), StructField("name", StringType()),
    StructField("sortable_name", StringType()), StructField("sis_user_id", StringType()),
    StructField("avatar_url", StringType())])


def json_fields(body: Column | str, schema: StructType) -> Column:
    """Parse a JSON body into a struct of ``schema``; unparseable text gives null fields."""
    return F.from_json(col_or_name(body), schema, {"mode": "PERMISSIVE"})


def has_field(parsed: Column, name: str) -> Column:
    """True when the parsed body carries a non-null ``name``."""
    return F.coalesce(parsed.getField(name).isNotNull(), F.lit(False))
