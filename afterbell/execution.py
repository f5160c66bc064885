"""Helpers for materialization, size-checked broadcasts, repartitioning and concurrent actions."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# A narrow lookup table with this many rows uses tens of megabytes per executor.
MAX_BROADCAST_ROWS = 500_000
_BYTES_PER_COMPUTE_TASK = 2**21
_MAX_CONCURRENT_ACTIONS = 16


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave it unset. It then uses the folder in the environment variable
    ``AFTERBELL_CHECKPOINT_DIR``, or else one in Spark's own warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        checkpoint_dir = os.environ.get("AFTERBELL_CHECKPOINT_DIR", default_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_in_place(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``frame`` to executor disk, and unpersist it when the context exits.

    Unlike a checkpoint, this preserves the partitioning, so later operations on the same key need
    no extra shuffle. Partitions lost with an executor are recomputed.
    """
    try:
        frame.persist(StorageLevel.DISK_ONLY).count()
        yield frame
    finally:
        frame.unpersist()


def stage(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back.

    Prefer this to a checkpoint for large results: it is smaller and supports column pruning.
    """
    path = new_scratch_path(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark cannot tell that an aggregate of a huge table is small, and would shuffle the other side
    of the join on a potentially skewed key. A large lookup table falls back to a shuffle join,
    where adaptive query execution (AQE) splits skewed partitions.
    """
    lookup_df = materialize(lookup_df)
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def repartition_for_compute(
    frame: DataFrame, *keys: str, task_bytes: int = _BYTES_PER_COMPUTE_TASK
) -> DataFrame:
    """Repartition by ``keys`` before a CPU-intensive step, such as many window functions.

    AQE coalesces partitions by byte size, which would leave cores idle here, so the partition
    count is set explicitly. It is a multiple of the core count, with at most ``task_bytes`` of
    estimated input per partition, capped at the configured number of shuffle partitions.
    """
    spark = frame.sparkSession
    estimated_bytes = int(
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    cores = spark.sparkContext.defaultParallelism
    target_partitions = cores * (1 + estimated_bytes // (cores * task_bytes))
    return frame.repartition(
        min(target_partitions, get_shuffle_partitions(spark)), *keys
    )


def repartition_full_width(frame: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_for_compute` using all configured shuffle partitions.

    This matches the partitioning of a persisted window result over ``keys``. Spark skips the
    shuffle if the data is already partitioned that way.
    """
    return repartition_for_compute(frame, *keys, task_bytes=1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
