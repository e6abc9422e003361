"""Session settings and the shared folder used to cut lineage.

Jobs that reuse an intermediate result, or that must survive the loss of an
executor, write it under the folder named by ``spark.checkpoint.dir``. The
folder is read from the session. Only a ``local`` session without one gets a
temporary folder, since there all tasks share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is judged on compressed shuffle bytes, and a hot prefix (the same
    # few products repeated) compresses far better than other partitions, so
    # a lower factor is needed for serving joins to be split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the folder must be named by ``spark.checkpoint.dir``. A
    single-machine session (master ``local``) without one gets a fresh
    temporary folder, since there every task runs on the same machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder every "
                    "executor can reach before running this job"
                )
            root = tempfile.mkdtemp(prefix="nextproduct-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables one run of ``job`` writes."""
    return f"{checkpoint_root(spark)}/nextproduct/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
