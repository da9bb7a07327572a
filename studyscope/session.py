"""Session helpers: the shared working folder and recommended settings.

Jobs that write intermediate tables, models, reports or stream checkpoints put them under the shared
folder that the cluster names in ``spark.checkpoint.dir``, never in a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a cluster the setting is required. A local-mode session (one machine, as in tests) that names no
    folder gets a fresh one of its own, which is then also its checkpoint folder.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    folder = named or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        folder = tempfile.mkdtemp(prefix="studyscope-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared folder (not yet created)."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Enable adaptive execution (runtime re-planning, partition coalescing, skew-join splitting)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
