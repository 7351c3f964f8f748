"""Session helpers: the shared work folder and reliable checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach.  Only a local
    session without the setting gets a fresh private folder, which is then
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job state"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="rowkeeper-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder under the shared work folder."""
    root = checkpoint_root(spark)
    path = f"{root}/rowkeeper/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def pin(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint so later stages see fixed rows.

    Used where a plan is read more than once and must not change between
    reads (ranges sampled for ids, batch decisions), and so that a lost
    executor does not force recomputing the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached first, so writing the checkpoint does not compute the plan a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write df to a new folder of the shared work folder and read it back; options are those of the Parquet writer.

    Later steps then start from fixed rows of known size, which any executor can read again.
    """
    checkpoint_root(df.sparkSession)
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow, CPU-heavy stage over every core when the scan gives fewer splits.

    A table stored as one large row group is read by one task; per-row work
    such as JSON parsing would then run on one core.  A cluster-sized table
    already has many more splits than cores and is returned unchanged, so
    no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
