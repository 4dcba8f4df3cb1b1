"""Let several streams share one landing folder, and archive dumps that all of them have read.

Each stream joins the register under a name of its own and notes the dumps of every
micro-batch.  A dump counts as read by a stream once the checkpoint has committed its
batch, so a stream that fails half-way finds its input again when it restarts.

Layout::

    <register>/<stream>/checkpoint      path of the stream's checkpoint
    <register>/<stream>/batches/<id>    JSON list of the dumps in a micro-batch
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

from campuslens.sources import fs

DUMP_FOLDER = "dump_seq="


def join_register(spark: SparkSession, register: str, stream: str, checkpoint: str) -> None:
    """Add a stream; from now on no dump is archived before this stream has read it."""
    fs.write_text(spark, os.path.join(register, stream, "checkpoint"), checkpoint)


def note_batch(spark: SparkSession, register: str, stream: str, batch_id: int,
               dumps: list[int]) -> None:
    """Note the dumps of a batch before it commits; a replayed batch notes the same again."""
    fs.write_text(spark, os.path.join(register, stream, "batches", str(batch_id)),
                  json.dumps(dumps))


def committed_dumps(spark: SparkSession, register: str, stream: str) -> set[int]:
    """The dumps that a stream has read for good."""
    folder = os.path.join(register, stream)
    checkpoint = fs.read_text(spark, os.path.join(folder, "checkpoint"))
    commits = [int(os.path.basename(path)) for path in fs.list_files(
        spark, os.path.join(checkpoint, "commits")) if os.path.basename(path).isdigit()]
    # Spark drops old commit files, but batches commit in order.
    return {dump for path in fs.list_files(spark, os.path.join(folder, "batches"))
            if int(os.path.basename(path)) <= max(commits, default=-1)
            for dump in json.loads(fs.read_text(spark, path))}


def retire_dumps(spark: SparkSession, landing: str, archive: str, register: str) -> list[int]:
    """Move every dump that all registered streams have read from ``landing`` to ``archive``.

    Returns the dumps moved.  Without a registered stream nothing moves.
    """
    streams = fs.list_dirs(spark, register)
    if not streams:
        return []
    read = set.intersection(*(committed_dumps(spark, register, stream) for stream in streams))
    landed = {int(name.removeprefix(DUMP_FOLDER)): name for name in fs.list_dirs(spark, landing)
              if name.removeprefix(DUMP_FOLDER).isdigit()}
    done = sorted(read & landed.keys())
    fs.make_dir(spark, archive)
    for dump in done:
        fs.move(spark, os.path.join(landing, landed[dump]), os.path.join(archive, landed[dump]))
    return done
