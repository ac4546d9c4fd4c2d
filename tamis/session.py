"""Where jobs put the tables they write.

Jobs that persist stage tables or a streaming checkpoint need a folder every executor can
reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the jobs
read it from the session and never fall back to a machine-local folder there. Only a
``local[...]`` session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stage tables and checkpoints, the same in every session.

    The folder is the configured ``spark.checkpoint.dir`` itself. ``getCheckpointDir`` ends in
    a random folder of the running session, so where only ``setCheckpointDir`` was called its
    parent is taken. When neither is set and the session runs in local mode, a new temporary
    folder is made and registered; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; jobs that write tables need a shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tamis-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def source_key(root: str) -> str:
    """A folder name that tells input roots apart: readable tail plus a short digest."""
    tail = re.sub(r"[^A-Za-z0-9]+", "_", root.rstrip("/").rsplit("/", 1)[-1]).strip("_")
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{tail or 'root'}-{digest}"


def output_path(spark: SparkSession, job: str, root: str, *parts: str) -> str:
    """Default output folder of ``job`` run over the tables in ``root``.

    Keyed by the input root, so runs over different inputs never share tables or streaming
    checkpoints, while a rerun over the same input replaces (or, for a stream, resumes) its
    own output.
    """
    return "/".join([shared_dir(spark), "tamis", job, source_key(root), *parts])


def run_path(spark: SparkSession, job: str) -> str:
    """A new output folder for one call of ``job``.

    A later call never touches the files an earlier call's lazy result still reads.
    """
    return "/".join([shared_dir(spark), "tamis", job, f"run-{uuid.uuid4().hex}"])


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of ``job`` in the shared storage and read it back.

    Cuts the lineage at a table every executor can reach, so a lost executor costs only the
    tasks that read it.
    """
    spark = df.sparkSession
    path = run_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
