"""Where jobs keep intermediate and output data.

Jobs cut lineage with reliable checkpoints and write their working tables under
the shared folder the cluster names in ``spark.checkpoint.dir``; the setting is
read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cobasket/{name}-{uuid.uuid4().hex}"
