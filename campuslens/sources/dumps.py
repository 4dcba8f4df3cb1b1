"""Readers for table dumps: headerless tab-separated text bound by catalog position.

Dumps write ``\\N`` for null.  Empty fields are null too, and so are any
``extra_nulls`` tokens asked for.  Quoting stays on by default; ``quote=''``
turns it off for dumps whose text holds stray quote characters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campuslens.sources import fs
from campuslens.sources.catalog import schema_from_catalog

DUMP_NULL = "\\N"
# Every way in which dumps and the tools that touch them write a missing value.
NULL_TOKENS = ("", DUMP_NULL, "NA", "N/A", "n/a", "<NA>", "#N/A", "#NA", "#N/A N/A", "NULL", "null",
               "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

DUMP_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": DUMP_NULL,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def scan_dump(spark: SparkSession, path: str, columns: list[dict[str, str]],
              lenient: bool = False, extra_nulls: tuple[str, ...] = (),
              quote: str = '"') -> DataFrame:
    """Read a dump with the schema built from its catalog entries.

    Columns are bound by position.  A value that does not parse as its type
    fails the job (``FAILFAST``), or becomes null when ``lenient``.
    """
    schema = schema_from_catalog(columns)
    df = (spark.read.schema(schema).options(**DUMP_OPTIONS)
          .option("quote", quote)
          .option("mode", "PERMISSIVE" if lenient else "FAILFAST")
          .csv(path))
    if not lenient:
        # Always true, but it needs every column, so values that no one selects are parsed too.
        df = df.where(F.xxhash64(*df.columns) >= F.lit(-(1 << 63)))
    nulls = ("",) + tuple(extra_nulls)
    return df.select(*[
        F.when(~F.col(f.name).isin(*nulls), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def scan_latest_dump(spark: SparkSession, root: str, table: str,
                     columns: list[dict[str, str]], lenient: bool = False) -> DataFrame:
    """Only the newest dump of ``table``, landed as ``<root>/<table>/dump_seq=N/``.

    The greatest sequence number comes from the folder names, so only that
    folder is read.
    """
    base = os.path.join(root, table)
    seqs = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, base)
            if d.startswith("dump_seq=") and d.split("=", 1)[1].isdigit()]
    if not seqs:
        raise FileNotFoundError(f"no dumps of {table} under {root}")
    newest = max(seqs)
    df = scan_dump(spark, os.path.join(base, f"dump_seq={newest}"), columns, lenient)
    return df.withColumn("dump_seq", F.lit(newest))
