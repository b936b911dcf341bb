"""Session helpers: time zone and the shared working folder.

Every job in this package reads and writes times as UTC.  Jobs that write
intermediate or result tables put them under the shared folder the cluster
names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so rendered and parsed times agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the session names none, a single-machine session (``local[...]``
    master) gets a fresh scratch folder, registered as its checkpoint
    folder; on a cluster this raises instead, since a folder only one
    machine can see would break the job.
    """
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:  # the key is a core setting and may be absent here
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shoplens/{job}/{uuid.uuid4().hex}"
