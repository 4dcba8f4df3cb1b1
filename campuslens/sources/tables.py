"""Access to stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load a stored snapshot or landed table.

    The scan is lazy: Catalyst prunes it to the columns a job uses and pushes
    the job's filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The tables of one data folder, loaded on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._loaded:
            self._loaded[name] = read_table(self.spark, self.root, name)
        return self._loaded[name]
