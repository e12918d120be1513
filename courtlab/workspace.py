"""Shared cluster storage for checkpoints and intermediate data that must survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from courtlab.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``, ready for checkpoints.

    A local session without the setting gets a temporary folder. On a cluster that would be visible
    to one machine only, so the missing setting is an error there.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="courtlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    path = new_shared_path(spark, prefix)
    return FileSystem(spark, path).temporary_folder(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so downstream steps do not rescan its inputs."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # If the result has a single partition, coalesce(1) exposes that to the planner, so downstream
    # aggregations and windows avoid a shuffle. Multi-partition results are left unchanged.
    is_single_partition = (
        checkpointed_df._jdf.queryExecution().toRdd().getNumPartitions() == 1
    )
    return checkpointed_df.coalesce(1) if is_single_partition else checkpointed_df
