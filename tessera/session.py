"""Session helpers: building a session and locating the folder that holds job state.

Jobs that cut lineage, resume after a stop or keep streaming state write into the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared (HDFS, S3, ...); it is read from
the session and never invented there. Only a local session without the setting gets a fresh
temporary folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "tessera") -> SparkSession:
    """A session with the settings the jobs are written for: AQE with skew handling, UTC, no UI.

    The master and the number of shuffle partitions are those submitted unless given here.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``, or the context's checkpoint dir.

    A local session with neither gets a new temporary folder (and it becomes the context's
    checkpoint dir); any other session without the setting is refused, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` (outputs that must not overwrite older runs)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/tessera/runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, job: str, *identity: object) -> str:
    """A stable folder for a resumable job; the same job over the same inputs maps to the same folder."""
    digest = hashlib.sha1("\x1f".join(str(p) for p in identity).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tessera/state/{job}/{digest}"
