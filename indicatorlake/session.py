"""Where jobs keep their own files: the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Tables written by jobs and streaming checkpoints live below it, never on
    a machine-local temporary folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    path = conf or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")
