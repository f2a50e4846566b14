"""Where jobs keep tables, checkpoints and exports they write themselves.

Output and checkpoint folders live under the shared folder the cluster names
in ``spark.checkpoint.dir``. Only in local mode, when the setting is absent,
a fresh local folder is made and registered, since there the machine is the
whole cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="postpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table, which cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
