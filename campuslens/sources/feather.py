"""Feather (Arrow IPC file) tables as a Spark data source.

Registered under the format name ``feather``::

    register_feather(spark)
    df.write.format("feather").save(path)           # one file per task
    spark.read.format("feather").schema(s).load(path)

Each write task streams its rows as Arrow record batches into one file of
its own; when the job commits, the files of the successful task attempts are
listed in a ``_manifest`` file, so a failed or retried attempt that left a
file behind never adds rows.  Each read task opens one file and streams its
batches back, cast to the declared schema (nanosecond timestamps, as pandas
writes them, become microseconds).  A folder without a manifest, such as one
written by other tools, is read whole.  Files are never gathered on the
driver.  Parquet remains the
native storage format; Feather serves tools that still consume it.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage)

SUFFIX = ".feather"
MANIFEST = "_manifest"


def arrow_uri(path: str) -> str:
    """A path as Spark takes it, such as ``file:/x`` or ``s3a://b/x``, as Arrow takes it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return "file://" + os.path.abspath(path)
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def _filesystem(path: str):
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(arrow_uri(path))


@dataclass
class FeatherFile(InputPartition):
    path: str


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str
    rows: int


class FeatherReader(DataSourceReader):
    def __init__(self, path: str, schema):
        self.path = path
        self.schema = schema

    def partitions(self):
        import pyarrow.fs as pafs
        filesystem, base = _filesystem(self.path)
        manifest = f"{base}/{MANIFEST}"
        if filesystem.get_file_info(manifest).type == pafs.FileType.File:
            with filesystem.open_input_stream(manifest) as f:
                names = [n for n in f.read().decode("utf-8").splitlines() if n]
            return [FeatherFile(f"{base}/{n}") for n in sorted(names)]
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=False))
        files = sorted(i.path for i in infos
                       if i.type == pafs.FileType.File and i.base_name.endswith(SUFFIX))
        return [FeatherFile(p) for p in files]

    def read(self, partition: FeatherFile):
        import pyarrow as pa
        import pyarrow.ipc as ipc
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(self.schema, timestamp_utc=False)
        filesystem, _ = _filesystem(self.path)
        with filesystem.open_input_file(partition.path) as source:
            reader = ipc.open_file(source)
            for i in range(reader.num_record_batches):
                batch = reader.get_batch(i)
                columns = [batch.column(batch.schema.get_field_index(f.name))
                           .cast(f.type, safe=False) for f in target]
                yield pa.RecordBatch.from_arrays(columns, schema=target)


class FeatherWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite

    def write(self, iterator):
        import pyarrow.ipc as ipc

        filesystem, base = _filesystem(self.path)
        filesystem.create_dir(base, recursive=True)
        target = f"{base}/part-{uuid.uuid4().hex}{SUFFIX}"
        rows = 0
        sink = filesystem.open_output_stream(target)
        writer = None
        try:
            for batch in iterator:
                if writer is None:
                    writer = ipc.new_file(sink, batch.schema)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is not None:
                writer.close()
        finally:
            sink.close()
        if writer is None:
            filesystem.delete_file(target)
            return WrittenFile("", 0)
        return WrittenFile(target, rows)

    def commit(self, messages):
        """List the files of the successful attempts; the folder is readable from now on.

        Overwriting starts a new list, so earlier files are no longer read.
        """
        import pyarrow.fs as pafs

        filesystem, base = _filesystem(self.path)
        filesystem.create_dir(base, recursive=True)
        names = [m.path.rsplit("/", 1)[-1] for m in messages if m is not None and m.path]
        manifest = f"{base}/{MANIFEST}"
        previous = []
        exists = filesystem.get_file_info(manifest).type == pafs.FileType.File
        if exists and not self.overwrite:
            with filesystem.open_input_stream(manifest) as f:
                previous = [n for n in f.read().decode("utf-8").splitlines() if n]
        with filesystem.open_output_stream(manifest) as out:
            out.write("\n".join(previous + names).encode("utf-8"))

    def abort(self, messages):
        """Remove the files this failed job wrote; nothing else is touched."""
        filesystem, _ = _filesystem(self.path)
        for m in messages:
            if m is not None and m.path:
                filesystem.delete_file(m.path)


class FeatherDataSource(DataSource):
    """Arrow IPC files in one folder; reading needs a declared schema."""

    @classmethod
    def name(cls):
        return "feather"

    def schema(self):
        raise ValueError("declare the schema when reading Feather files")

    def reader(self, schema):
        return FeatherReader(self.options["path"], schema)

    def writer(self, schema, overwrite):
        return FeatherWriter(self.options["path"], overwrite)


def register_feather(spark: SparkSession) -> None:
    """Register the ``feather`` format with the session.

    The module is shipped to the Python workers by value, so executors need
    no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeatherDataSource)
