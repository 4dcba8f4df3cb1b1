"""Small file-system calls through Hadoop's FileSystem API.

Going through Hadoop rather than ``os`` lets the same code list and mark
folders on local disk, HDFS or an object store, wherever the session's
checkpoint folder lives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the data files directly under ``path`` ending in ``suffix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(s.getPath().toString())
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a commit marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def files_under(spark: SparkSession, path: str) -> dict[str, str]:
    """Each data file at or under ``path`` with its size and modification time.

    Spark lists the folders and reads no file's content.
    """
    if not exists(spark, path):
        return {}
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return {row[0]: row[1] for row in found.selectExpr(
        "path", "concat(length, ' ', unix_micros(modificationTime))").collect()}


def total_size(files: dict[str, str]) -> int:
    """The bytes of files as :func:`files_under` lists them."""
    return sum(int(entry.split()[0]) for entry in files.values())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``; any added, removed or rewritten file changes it."""
    entries = sorted(files_under(spark, path).items())
    return hashlib.sha1(repr((path, entries)).encode()).hexdigest()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, in the place of any file there, or a folder to a free place."""
    jvm = spark.sparkContext._jvm
    fs, path = _fs(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(
        jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(jvm.org.apache.hadoop.fs.Path(source), path, options)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where missing."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
