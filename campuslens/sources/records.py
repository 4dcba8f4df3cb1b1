"""Readers for photo-run rosters and for records landed from the web API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campuslens.session import checkpointed

# Read text exactly as typed: no trimming, every column a string, a quoted
# empty cell as empty text and only an unquoted empty cell as null.
ROSTER_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def scan_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read roster CSV files with a header, every column as text.

    Adds ``roster_file`` (the file's name) and ``line_number`` (the physical
    line of each row, the header being line 1), unless the files carry such
    columns themselves, as exported rosters do.  Blank lines are skipped, as
    CSV readers do, but still counted, so line numbers match an editor's.
    A quoted field must not span lines.

    Numbering stays distributed: lines are read as text, each split of a
    file counts its lines, a running sum over the (few) splits of each file
    gives every split its first line, and a line's number is that plus its
    place in the split.  Each line is then parsed with ``from_csv``.
    """
    columns = spark.read.options(**ROSTER_OPTIONS).csv(path).columns
    lines = (spark.read.text(path)
             .withColumn("_file", F.col("_metadata.file_name"))
             .withColumn("_block", F.col("_metadata.file_block_start"))
             .withColumn("_seq", F.monotonically_increasing_id()))
    lines = checkpointed(lines)
    blocks = lines.groupBy("_file", "_block").agg(F.count("*").alias("_n"),
                                                  F.min("_seq").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = (lines.join(blocks, ["_file", "_block"])
                .withColumn("_line", (F.lit(1) + F.col("_before") + F.col("_seq")
                                      - F.col("_first")).cast("int"))
                .where((F.col("_line") > 1) & (F.col("value") != "")))
    ddl = ", ".join(f"`{c}` STRING" for c in columns)
    csv_options = {k: v for k, v in ROSTER_OPTIONS.items() if k not in ("header", "inferSchema")}
    parsed = numbered.select("_file", "_line",
                             F.from_csv("value", ddl, csv_options).alias("_row"))
    out = parsed.select(*[F.col("_row").getField(c).alias(c) for c in columns], "_file", "_line")
    out = (out.withColumnRenamed("_file", "roster_file") if "roster_file" not in columns
           else out.drop("_file"))
    if "line_number" in columns:
        return out.drop("_line").withColumn("line_number", F.col("line_number").cast("int"))
    return out.withColumnRenamed("_line", "line_number")


def scan_api_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed API pages (JSON objects or arrays of them) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def scan_api_pages(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read API pages landed one to a line, each a JSON array of records; lines can be split."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# The JSON type of a value, by the start of its type name in Spark.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array",
              "OBJECT": "object"}


def load_records(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write landed API records, one JSON object a line, as a table that keeps every value.

    Each record is one ``VARIANT`` value, so a field may appear late or change its type
    from one landing to the next.  Columns from folder names, such as ``landing_seq=3``,
    stay beside it.  A line that is no JSON fails the read.
    """
    (spark.read.option("singleVariantColumn", "record").option("mode", "FAILFAST").json(path)
     .write.parquet(out))
    return spark.read.parquet(out)


def field_types(records: DataFrame, landing: str) -> DataFrame:
    """Each top-level field and JSON type in ``record``, with how many records hold it and when.

    Returns field, json_type, records, first_seq and last_seq (least and greatest
    ``landing``).  A field that is missing from a record counts nowhere for it.
    """
    values = records.select(landing, F.explode(F.col("record").cast("map<string,variant>")).alias(
        "field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.coalesce(*(F.when(kind == name, json) for name, json in JSON_TYPES.items()),
                       F.lit("number"))
    return values.groupBy("field", named.alias("json_type")).agg(
        F.count("*").alias("records"), F.min(landing).alias("first_seq"),
        F.max(landing).alias("last_seq"))
