"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also used for job outputs).

    On a cluster this must be set to storage every executor can reach.  Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parley-"))
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and return it with its lineage cut.

    Used on the small per-thread and per-conversation tables that many later joins
    reuse, so each is computed once and later plans stay small.  A lost executor
    re-reads the written files instead of recomputing the whole lineage.  The frame is
    persisted while it is written so that it is computed once, not twice.
    """
    work_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` and remove the shuffle files of that write at once.

    Otherwise they stay on the executors' disks until the driver's garbage collection finds them, so
    a job of many steps would hold the shuffles of all of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting holds for frames that are made under it.
        df.select("*").write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the work folder and read it back, which cuts its lineage.

    For large tables that several later steps read: columns can be pruned, and a lost executor
    reads the files again.
    """
    path = f"{work_dir(df.sparkSession).rstrip('/')}/parley-store-{uuid.uuid4().hex}"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
