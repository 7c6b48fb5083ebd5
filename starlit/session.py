"""Spark session and shared-folder helpers.

Jobs that must survive a lost executor cut their lineage by writing to the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read
from the session; only a local session (tests, a laptop) gets a fresh
folder of its own when none is configured.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = "local[*]",
    app_name: str = "starlit",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` leaves the master to ``spark-submit`` or the cluster.

    AQE is on so that joins against small tables become broadcasts only when
    their measured size is under the broadcast threshold, skewed join
    partitions are split at run time and shuffle partitions are coalesced.
    """
    builder = SparkSession.builder
    if master is not None:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context).  A local-mode session without one gets a new folder of
    its own; a cluster session without one is an error, because a
    machine-local folder would be lost with its machine.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starlit-")
        spark.conf.set(CHECKPOINT_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"set {CHECKPOINT_KEY} to a folder that every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/starlit/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder under the shared folder that is the same for every run with
    the same ``key``, so that a restarted job finds what it already wrote."""
    return f"{shared_dir(spark)}/starlit/{job}/{key}"


def stable_key(*parts: object) -> str:
    """A short hex digest of ``parts`` that is the same in every process."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def mark_done(spark: SparkSession, path: str) -> None:
    """Write an empty marker file at ``path`` (used after a finished step)."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.create(hadoop_path, True).close()
