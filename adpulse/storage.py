"""Where jobs keep lineage cuts, stream state and scratch tables.

Everything goes under the session's ``spark.checkpoint.dir`` (a folder every
executor can reach).  Only a local-mode session without one gets a private
folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/adpulse/{purpose}/{uuid.uuid4().hex}"


# Session setting naming the folder where jobs write their tables and exports.
OUTPUT_DIR_CONF = "adpulse.output.dir"


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: under ``adpulse.output.dir`` when the
    session sets it, else under the checkpoint root.  Never an existing path."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
    return scratch_dir(spark, f"out/{job}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the re-read plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
