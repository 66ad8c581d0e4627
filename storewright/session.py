"""Session settings the jobs rely on, and the shared folder they may write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and let JSON objects repeat a key.

    Parsing and date keys are computed zone-independently, but timestamps are
    rendered and compared in the session zone, so every entry point fixes it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only when that setting is absent
    and the session runs in local mode is a fresh local folder created and
    registered, so that single-machine runs and tests still work. On a cluster
    without the setting this raises, because a machine-local folder would not
    be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="storewright-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable on this session."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/storewright-runs/{purpose}-{uuid.uuid4().hex}"
