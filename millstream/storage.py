"""Where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder is `spark.checkpoint.dir`; every executor and
the driver can see it, and it survives the loss of any one machine. A job
never picks a machine-local temporary folder on its own. Only a local
session that names no such folder (a laptop or a test) gets a private one; on
a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created privately only when the session has none."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="millstream-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/millstream/{label}-{uuid.uuid4().hex[:12]}"
