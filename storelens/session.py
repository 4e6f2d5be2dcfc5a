"""Session-level settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Jobs that write tables or cut lineage
    place their files under it, so that every executor sees them and they
    survive the loss of any one machine.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (e.g. on HDFS or object storage) "
            "in spark.checkpoint.dir before running jobs that write outputs"
        )
    return found.rstrip("/")


def output_root(spark: SparkSession, name: str) -> str:
    """Folder for the outputs of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/storelens/{name}"
