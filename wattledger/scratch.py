"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage. Unlike a cache, it also gives
the planner accurate size statistics, so it is broadcast in joins only when it is actually small.
"""

import atexit
import functools
import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wattledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    on_cluster = spark.sparkContext.master.partition("[")[0] != "local"
    if on_cluster and not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    if on_cluster and checkpoint_dir.startswith("file:"):
        warnings.warn(
            f"{checkpoint_dir} is a local path; it must be mounted on every executor",
            stacklevel=1,
        )
    return checkpoint_dir or _get_local_scratch_root()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder under the run directory, so retention can expire a run as a unit."""
    run_dir = (
        Folder(spark, get_scratch_root(spark))
        / f"run-{spark.sparkContext.applicationId}"
    )
    return run_dir / f"{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a scratch Parquet table with the given writer `options` and read it back."""
    path = create_scratch_folder(rows.sparkSession, prefix).path
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held_in_memory(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
