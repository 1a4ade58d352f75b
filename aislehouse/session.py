"""Session settings and the shared storage location for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: business timestamps are zone-less wall-clock
# values, so the session zone is pinned to UTC; adaptive execution re-plans
# joins at runtime (broadcasting a side only once its measured size is under
# the threshold) and splits skewed shuffle partitions.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names in ``spark.checkpoint.dir``, else the context's one."""
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    return configured or spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own; a cluster session must name a shared
    folder, since a machine-local one would not survive a lost executor.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    path = tempfile.mkdtemp(prefix="aislehouse-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """The stable location of a table built from one source folder; a refresh replaces it."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/aislehouse/{name}/{tag}"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the storage root for one written table."""
    return f"{storage_root(spark)}/aislehouse/{name}/{uuid.uuid4().hex}"


def local_fs_path(path: str) -> str:
    """Plain file-system form of a ``file:`` URI (for size checks in tests and tools)."""
    return path[len("file:"):] if path.startswith("file:") else path

