"""Session construction and shared-storage helpers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "redeemkit", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that joins against runtime-small feature tables become
    broadcasts only after their real size is known, skewed join partitions
    (the popular merchant, heavy customers) are split, and small shuffle
    partitions are coalesced.  The web UI stays off.  The master and the
    number of shuffle partitions are the cluster's own unless given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  If the SparkContext was started
    without a checkpoint directory but the SQL conf names one, the context is
    pointed at it so that ``DataFrame.checkpoint`` works.  With neither set,
    a session on a ``local`` master (all tasks in this one process) gets a
    fresh folder on this machine; any other master must name a folder that
    every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="redeemkit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_path(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A folder for a job's durable output inside the shared checkpoint folder.

    It is the same in every session with the same ``spark.checkpoint.dir``.

    Outputs of the same job over different inputs are kept apart by a short
    digest of the input folder.
    """
    current = checkpoint_root(spark)  # a new folder for each session, inside the configured one
    root = (spark.conf.get("spark.checkpoint.dir", None) or current.rstrip("/").rpartition("/")[0]).rstrip("/")
    path = f"{root}/redeemkit/{job}"
    if data_dir is not None:
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        path = f"{path}/{digest}"
    return path


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and cut its lineage.

    Used where a non-deterministic column (a partition id, a random draw)
    must read the same in every consumer and after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
