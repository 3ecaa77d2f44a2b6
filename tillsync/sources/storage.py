"""Where jobs keep their outputs and progress.

Parquet has no row-level UPDATE or DELETE, so every job that changes a table
writes a new version of it into its own folder and never overwrites a path it
is reading. Progress and lineage cuts live under the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a local session without one gets a fresh folder
    of its own; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tillsync-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def write_version(df: DataFrame, folder: str, partition_by=None) -> str:
    """Write ``df`` as a new table version and return its path."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder)
    return folder


def write_table(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` as table ``name`` of the folder ``out_dir`` (``<name>.parquet``),
    so a job's output folder can be read back as a folder of tables."""
    return write_version(df, os.path.join(out_dir, f"{name}.parquet"))


def written(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of ``out_dir`` and return it as read back."""
    return df.sparkSession.read.parquet(write_version(df, os.path.join(out_dir, f"{name}.parquet")))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder, cutting its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
