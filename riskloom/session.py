"""Session settings and the shared work folder.

Jobs that must write tables (scored claims, models, dashboard files) or cut
lineage write under a folder that every executor can reach. That folder is
taken from the session: ``spark.riskloom.workDir`` when set, otherwise the
cluster's ``spark.checkpoint.dir``, otherwise a folder inside the session's
table warehouse (``spark.sql.warehouse.dir``), which a cluster keeps on shared
storage. Nothing here invents a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.riskloom.workDir"

# Session settings the jobs are designed for: adaptive execution re-plans
# joins (broadcast only when the measured side is small) and splits skewed
# shuffle partitions, such as one dominant provider.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (adaptive plans, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, from the context or the conf."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and models (see the module docstring)."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/") + "/riskloom"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/riskloom-work"
    raise RuntimeError(
        "No shared work folder: set spark.checkpoint.dir (or "
        f"{WORK_DIR_CONF}) on the session."
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
