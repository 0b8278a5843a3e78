"""The shared folder that jobs write to when the caller names no folder.

On a cluster this is the folder configured as ``spark.checkpoint.dir``, which
every executor can reach and which survives the loss of any one machine. A
local session without that setting gets a fresh temporary folder; a cluster
session without it is an error, because executor-local folders would lose
data.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="grantline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage so later reads neither recompute ``df`` nor lose it when
    an executor goes away.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<shared folder>/grantline``."""
    return "/".join([shared_dir(spark), "grantline", *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whichever store it lies."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
