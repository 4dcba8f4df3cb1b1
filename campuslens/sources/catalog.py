"""Table catalogs: column names and types in dump order, and the snapshot allow-lists.

The export service describes each table as an ordered list of columns with
a type name.  Dumps carry no header, so columns are bound to these names by
position, and their types come from this mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType)

# Spark type of each catalog type name.  Names not listed read as text rather
# than being guessed from the data.
CATALOG_TYPES: dict[str, DataType] = {
    "varchar": StringType(),
    "guid": StringType(),
    "text": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "boolean": BooleanType(),
    "timestamp": TimestampNTZType(),
    "datetime": TimestampNTZType(),
    "date": DateType(),
    "double precision": DoubleType(),
    "double": DoubleType(),
}

# Columns kept in each dimension snapshot, in order.
SNAPSHOT_FIELDS: dict[str, list[str]] = {
    "user_dim": ["id", "lms_id", "global_lms_id", "name", "sortable_name"],
    "pseudonym_dim": ["id", "lms_id", "user_id", "sis_user_id", "unique_name",
                      "last_request_at", "last_login_at", "current_login_at"],
    "role_dim": ["id", "lms_id", "name"],
    "enrollment_term_dim": ["id", "lms_id", "name", "date_start", "date_end", "sis_source_id"],
    "course_dim": ["id", "lms_id", "account_id", "enrollment_term_id", "name", "code",
                   "sis_source_id"],
    "enrollment_dim": ["id", "lms_id", "course_section_id", "role_id", "type",
                       "workflow_state", "course_id", "user_id", "last_activity_at"],
    "course_section_dim": ["id", "lms_id", "course_id", "enrollment_term_id", "name",
                           "sis_source_id"],
}

# Catalog types of the snapshot columns, for reading dumps with a declared schema.
SNAPSHOT_TYPES: dict[str, dict[str, str]] = {
    "user_dim": {"id": "bigint", "lms_id": "bigint", "global_lms_id": "bigint",
                 "name": "varchar", "sortable_name": "varchar"},
    "pseudonym_dim": {"id": "bigint", "lms_id": "bigint", "user_id": "bigint",
                      "sis_user_id": "varchar", "unique_name": "varchar",
                      "last_request_at": "timestamp", "last_login_at": "timestamp",
                      "current_login_at": "timestamp"},
    "role_dim": {"id": "bigint", "lms_id": "bigint", "name": "varchar"},
    "enrollment_term_dim": {"id": "bigint", "lms_id": "bigint", "name": "varchar",
                            "date_start": "timestamp", "date_end": "timestamp",
                            "sis_source_id": "varchar"},
    "course_dim": {"id": "bigint", "lms_id": "bigint", "account_id": "bigint",
                   "enrollment_term_id": "bigint", "name": "varchar", "code": "varchar",
                   "sis_source_id": "varchar"},
    "enrollment_dim": {"id": "bigint", "lms_id": "bigint", "course_section_id": "bigint",
                       "role_id": "bigint", "type": "varchar", "workflow_state": "varchar",
                       "course_id": "bigint", "user_id": "bigint",
                       "last_activity_at": "timestamp"},
    "course_section_dim": {"id": "bigint", "lms_id": "bigint", "course_id": "bigint",
                           "enrollment_term_id": "bigint", "name": "varchar",
                           "sis_source_id": "varchar"},
}


def spark_type(type_name: str) -> DataType:
    return CATALOG_TYPES.get(type_name.strip().lower(), StringType())


def schema_from_catalog(columns: list[dict[str, str]]) -> StructType:
    """A schema from ordered catalog entries ``{"name": ..., "type": ...}``."""
    return StructType([StructField(c["name"], spark_type(c["type"]), True) for c in columns])


def snapshot_schema(table: str) -> StructType:
    """Declared schema of a table's snapshot columns, in allow-list order."""
    types = SNAPSHOT_TYPES[table]
    return schema_from_catalog([{"name": n, "type": types[n]} for n in SNAPSHOT_FIELDS[table]])


_TYPE_NAMES = {
    "string": "varchar", "bigint": "bigint", "int": "int", "boolean": "boolean",
    "timestamp_ntz": "timestamp", "timestamp": "timestamp", "date": "date",
    "double": "double precision",
}


def catalog_of(schema: StructType) -> list[dict[str, str]]:
    """Catalog entries describing ``schema``; the inverse of :func:`schema_from_catalog`."""
    return [{"name": f.name, "type": _TYPE_NAMES.get(f.dataType.simpleString(), "varchar")}
            for f in schema.fields]


def load_catalog(spark: SparkSession, path: str, table: str) -> list[dict[str, str]]:
    """Ordered column entries of ``table`` from a catalog JSON document.

    The document maps table names to ``{"columns": [{"name", "type"}, ...]}``.
    It is a few kilobytes of metadata, read with Spark's JSON reader so it can
    live on any shared storage.
    """
    doc = spark.read.option("multiLine", "true").json(path)
    entry = doc.select(F.col(f"`{table}`.columns").alias("columns")).first()
    return [{"name": c["name"], "type": c["type"]} for c in entry["columns"]]
