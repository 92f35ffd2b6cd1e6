"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses are tuned for. Adaptive execution sizes shuffles at run
# time and splits skewed join partitions; the UI is off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "meterflow", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Result tables and stream checkpoints go below it, so that every executor
    sees them and they outlive a lost executor. Only a local session (one
    machine, as in tests) without the setting gets a fresh local folder; a
    cluster session without it is an error, since a machine-local folder would
    not be shared.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it wants it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a single file rather than a folder; an error if missing."""
    files, place = _file_system(spark, path)
    return files.getFileStatus(place).isFile()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below a path; none if it does not exist."""
    files, place = _file_system(spark, path)
    if not files.exists(place):
        return []
    return [f.getPath().getName() for f in files.listStatus(place) if f.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the marker that Spark leaves after a full write."""
    files, place = _file_system(spark, f"{path}/_SUCCESS")
    return files.exists(place)
