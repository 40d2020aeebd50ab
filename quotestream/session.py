"""Where jobs keep their files: a shared folder named by the cluster.

Tables a job writes, streaming checkpoints and staged copies all live under the
folder the cluster names in ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor can reach. When a session has no such setting (a local run)
a folder under the session's warehouse directory is used and registered as the
checkpoint directory, so later jobs in the session agree on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``), set up if missing."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_quotestream_work"
        spark.conf.set(CHECKPOINT_SETTING, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog identifier that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging copies)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
