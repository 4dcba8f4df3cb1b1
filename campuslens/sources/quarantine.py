"""Load dumps that hold damaged lines: good rows become a typed table, the rest is set aside.

A line is damaged when a field is missing or does not parse as its column's type.  Each
damaged line is kept as landed, with its file and the first column at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.sources.catalog import spark_type
from campuslens.sources.dumps import DUMP_OPTIONS, NULL_TOKENS

# Stands after the last field of a line, so that its place tells how many fields there are.
END = "\u0001end"
TOO_LONG = "(beyond the last column)"


def scan_dump_lines(spark: SparkSession, path: str, columns: list[dict[str, str]],
                    nulls: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Every line of a dump: the typed columns, then _bad_column, _line and _file.

    Good lines have null _bad_column and _line; damaged ones have null in all columns of the
    table.  ``nulls`` mean null in any column.  Blank lines are skipped.
    """
    fields = [f"_{place}" for place in range(len(columns) + 1)]
    options = {name: value for name, value in DUMP_OPTIONS.items() if "Format" not in name}
    lines = spark.read.text(path).where("value <> ''").select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    raw = lines.select("line", "file", F.from_csv(
        F.concat("line", F.lit(f"\t{END}")), ", ".join(f"{name} STRING" for name in fields),
        options | {"quote": '"'}).alias("fields")).select("line", "file", "fields.*")
    end = F.coalesce(*(F.when(F.endswith(F.col(name), F.lit(END)), place)
                       for place, name in enumerate(fields)), F.lit(len(fields)))
    text = [F.when(~F.col(name).isin(*nulls), F.col(name)) for name in fields[:-1]]
    typed = [value.try_cast(spark_type(column["type"]))
             for value, column in zip(text, columns, strict=True)]
    judged = raw.withColumn("end", end).withColumn("bad_column", F.coalesce(*(
        F.when((F.col("end") <= place) | (value.isNotNull() & parsed.isNull()), column["name"])
        for place, (value, parsed, column) in enumerate(zip(text, typed, columns, strict=True))),
        F.when(F.col("end") > len(columns), TOO_LONG)))
    good = F.col("bad_column").isNull()
    return judged.select(
        *(F.when(good, parsed).alias(column["name"])
          for parsed, column in zip(typed, columns, strict=True)),
        F.col("bad_column").alias("_bad_column"), F.when(~good, F.col("line")).alias("_line"),
        F.col("file").alias("_file"))


def load_dumps(spark: SparkSession, path: str, columns: list[dict[str, str]], out: str,
               nulls: tuple[str, ...] = NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Write a dump's good rows and its damaged lines, and return both as tables.

    One pass over the text writes both: ``<out>/is_damaged=false`` holds the typed rows and
    ``<out>/is_damaged=true`` the quarantine, returned with file, line and bad_column.
    """
    lines = scan_dump_lines(spark, path, columns, nulls).withColumn(
        "is_damaged", F.col("_bad_column").isNotNull())
    lines.write.partitionBy("is_damaged").parquet(out)
    loaded = spark.read.schema(lines.schema).parquet(out)
    good = loaded.where(~F.col("is_damaged")).select(*(column["name"] for column in columns))
    return good, loaded.where("is_damaged").select(
        *(F.col(f"_{name}").alias(name) for name in ("file", "line", "bad_column")))
