"""Spark session settings the library relies on, and the shared scratch folder.

All time arithmetic in the library is done on epoch seconds, so results do not
depend on the session time zone; UTC is still pinned so that timestamps print
as UTC.  Adaptive query execution is switched on so that join strategies,
shuffle partition counts and skewed join partitions are decided from measured
shuffle sizes at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session used with the library should carry.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Additional settings for large clusters: many initial shuffle partitions that adaptive
#: execution coalesces to about 256 MB each (sized by bytes, not by the default parallelism),
#: larger scan splits, and skew splitting of any join partition five times the median and
#: over 256 MB.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    app_name: str = "ledgerscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create (or get) a session with the library's settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given; ``cluster`` adds ``CLUSTER_SETTINGS`` for runs over very large
    tables.  ``checkpoint_dir`` must name a folder every executor can reach
    (HDFS, S3A, a shared mount); it is only set when the cluster does not
    already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS, **(CLUSTER_SETTINGS if cluster else {}))
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master every task runs in this one machine, so when no folder
    is configured a fresh local folder is taken.  On a cluster a missing
    setting is an error: a machine-local folder would not be seen by the
    other executors.
    """
    folder = checkpoint_folder(spark)
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerscope-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder all executors share"
    )


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the session's shared checkpoint folder.

    Used for lineage cuts, streaming checkpoints and intermediate tables of
    iterative jobs.  The folder name carries a random suffix so that two runs
    never share state.
    """
    folder = shared_folder(spark)
    return f"{folder.rstrip('/')}/ledgerscope/{purpose}-{uuid.uuid4().hex[:12]}"

