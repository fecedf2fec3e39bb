"""Spark session configuration and the shared folder for checkpoints and intermediate data."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.tagflow.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
_FOLDER_LOCK = threading.Lock()

# Each default applies only if the session has not already set that key.
_DEFAULTS = {
    # Split a skewed join key across several tasks, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "tagflow") -> SparkSession:
    """Get or create a Spark session configured for this library."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's configuration to an existing session. Idempotent.

    Plant timestamps are timezone-naive. The session is pinned to UTC so that they are not shifted,
    skipped or duplicated around a daylight-saving transition.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(_DEFAULTS)
    if _is_local_master(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: float) -> int | None:
    """Estimate the number of tasks needed for about ``spark.tagflow.rowsPerTask`` rows per task.

    Returns None if Spark would already use enough tasks. Spark never exceeds the session's shuffle
    partition count, and coalesces partitions down to one per core based on their compressed size,
    which is a fraction of their in-memory size. The result is never below the session's partition
    count, which may have been tuned for wide rows.
    """
    num_tasks = ceil(
        rows / int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
    )
    num_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(num_tasks, num_partitions)


def scaled_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Size every shuffle in a ``with`` block for ``rows`` rows, using :func:`estimate_task_count`.

    Unlike a repartition, this allows partial aggregation of a skewed key before the shuffle.
    """
    num_tasks = estimate_task_count(spark, rows)
    overrides = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides if num_tasks else {})


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required on a cluster. A local session falls back to its warehouse directory.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            root_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if root_dir is None and not _is_local_master(spark):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                root_dir or f"{spark.conf.get(_WAREHOUSE_DIR_KEY)}/checkpoints"
            )
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Return a :func:`checkpoint` of ``rows`` and aggregate metrics observed while writing it."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(rows.observe(observation, *metrics)), Row(**observation.get)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving the planner accurate size statistics.

    Use this instead of :func:`checkpoint` in loops. A checkpoint inherits the size estimate of its
    upstream joins, and after a dozen iterations just multiplying those estimates takes longer than
    the job itself.
    """
    path = new_work_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
