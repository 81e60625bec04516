"""Where jobs put the tables they write.

Jobs that are not handed an explicit warehouse folder write under the
shared folder the cluster names as its checkpoint directory, so every
executor and a restarted driver see the same files.  A job never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/storeledger/{purpose}-{uuid.uuid4().hex[:12]}"
