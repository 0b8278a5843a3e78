"""A SparkSession with the settings these jobs are tuned for.

Cluster deployments usually pass these through ``spark-submit``; this helper
is for local runs and tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def job_session(cores: int = 8) -> SparkSession:
    """The session of a command: as submitted, or a local one when started by plain Python.

    ``spark-submit`` starts Python with a gateway to its own JVM. Its master
    and settings then hold and are not touched here.
    """
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("grantline").getOrCreate()
    return local_session(cores)


def local_session(cores: int = 8, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A local session with ``cores`` threads and adaptive execution on."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("grantline")
    settings = dict(DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_settings(total_cores: int, input_terabytes: float) -> dict[str, str]:
    """Settings for a large cluster run, to pass to ``spark-submit --conf``.

    Shuffle partitions start at about 2 per core or 1 per 256 MB of input,
    whichever is larger; adaptive execution then merges small partitions
    toward the advisory size and splits skewed join partitions. Input splits
    stay at 256 MB so a task's data fits executor memory with room to spill.
    """
    by_size = int(input_terabytes * 1024 * 1024 / 256)
    partitions = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
