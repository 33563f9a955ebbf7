"""Session settings, the shared work folder and lineage cuts.

Every job in this package stores intermediate tables, streaming checkpoints
and streaming outputs below the folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage (HDFS, S3, ABFS ...); the
package refuses to invent one there.  Only a ``local[...]`` session with the
setting unset gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects.  AQE re-plans joins from measured
# shuffle sizes (runtime broadcast of small sides, skew splitting, partition
# coalescing); timestamps are read and truncated in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete the checkpoint files of its own RDDs once they are
    # no longer referenced, so iterative jobs do not fill the work folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "shelfwise", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder of this session, set up on first use.

    Reads ``spark.checkpoint.dir`` (or the folder already given to
    ``SparkContext.setCheckpointDir``).  When neither is set, a local session
    gets a new temporary folder; any other master raises, because a folder on
    one machine's disk is lost with that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared "
                "storage that every executor and the driver can reach")
        configured = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path below the shared work folder.

    The path is only named here; Spark writers create it.  Each call gives a
    different path, so reruns never collide with earlier outputs.
    """
    root = checkpoint_root(spark).rstrip("/")
    name = "-".join(p for p in parts if p) or "work"
    return f"{root}/shelfwise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and cut its lineage.

    Iterative jobs (one level of itemset mining after another) call this so a
    lost executor recomputes at most one level, and the plans stay short.
    The frame is persisted while it is written: a reliable checkpoint runs
    one job to compute the rows and another to write them, and without the
    cache the second would compute them again.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
