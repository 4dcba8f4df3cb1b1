"""Spark session defaults and the shared work folder.

Jobs that persist state (snapshots, summaries, stream checkpoints, exports)
keep it under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is on shared storage, so a lost executor or a restarted driver finds
the same files again.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed partitions.  A join
# side is broadcast only when adaptive execution has measured it below the
# adaptive threshold; planning-time estimates from compressed file sizes
# never trigger a broadcast, and any larger side is sort-merge joined.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "campuslens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the running context or from ``spark.checkpoint.dir``.  Only a
    local-mode session without one gets a fresh private folder, since a
    machine-local folder is invisible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; jobs keep "
            "state and cut lineage there")
    local = tempfile.mkdtemp(prefix="campuslens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, job: str, source: str | None = None,
             fresh: bool = False) -> str:
    """A folder for one job's files under the checkpoint root.

    With ``source`` the folder is stable for that input, so reruns find the
    state they left behind; with ``fresh`` every call gets its own folder.
    Spark gives each session a folder of its own inside ``spark.checkpoint.dir``;
    state that must outlast the session lies beside those.
    """
    root = checkpoint_root(spark)
    if source is not None:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or root
    root = _strip_scheme(root)
    parts = [root, "campuslens", job]
    if source is not None:
        parts.append(hashlib.sha1(source.encode()).hexdigest()[:16])
    if fresh:
        parts.append(uuid.uuid4().hex)
    return os.path.join(*parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Cuts the plan's lineage, so later actions and lost executors read the
    written rows instead of recomputing them.  Resolves the folder first
    (see :func:`checkpoint_root`).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the job as Parquet and read from there.

    For loops with joins.  A checkpoint keeps the estimated size of its plan, and a
    join multiplies those of its sides: over some twenty passes the estimate alone
    becomes a number that fills the driver's memory.  Files have a measured size.
    """
    path = work_dir(df.sparkSession, job, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
