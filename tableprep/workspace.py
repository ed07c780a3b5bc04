"""Where jobs keep intermediate tables, checkpoints and run folders.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh temporary folder, so a cluster never writes to one machine's
disk by accident.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableprep-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run has used, under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared root and return it read back.

    This cuts the lineage like a checkpoint, survives lost executors, and
    computes the plan only once (an uncached checkpoint computes it twice:
    once to count, once to write).
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Compute ``df`` once for all that is written from it inside the ``with`` block.

    Its rows lie on the executors' disks until the block ends. Rows that get
    lost with an executor are computed again.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()
