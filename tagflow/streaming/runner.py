"""Helpers for starting streaming jobs and keeping writes idempotent on micro-batch replay."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagflow.session import configure, settings
from tagflow.sinks.snapshots import SnapshotTable


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, regardless of their modification time."""
    # By default the file source ignores files over a week older than the newest one it has seen.
    return (
        configure(spark)
        .readStream.option("maxFileAge", "36500d")
        .schema(schema)
        .parquet(path)
    )


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``process_batch``.

    With ``trigger_interval`` the query keeps running at that interval. Without it the call
    processes all available data and returns, which suits scheduled runs. ``state_partitions`` sets
    the shuffle partition count for a stateful query, which incurs per-partition overhead in every
    micro-batch and so should use fewer partitions than a batch job.
    """
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint_location)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    # A query copies the session config at startup, so the overrides are only needed for start().
    conf_overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with settings(stream.sparkSession, conf_overrides):
        query = writer.start()
    if trigger_interval is None:
        query.awaitTermination()
    return query


def is_batch_pending(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be applied. Spark may replay the last one on restart."""
    if table.has_reached(batch_id + 1):
        raise RuntimeError(
            "The table is ahead of the stream, so it belongs to another checkpoint"
        )
    return not table.has_reached(batch_id)
