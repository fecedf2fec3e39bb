"""Stream-stream join of laboratory results to their samples."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from tagflow.functions.times import DAY, TimeLike, time_literal
from tagflow.session import checkpoint
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.storage import Folder
from tagflow.streaming.runner import (
    is_batch_pending,
    run_foreach_batch,
    read_parquet_stream,
)

_log = logging.getLogger(__name__)

_MAX_TIMESTAMP = datetime(9999, 1, 1)

# The watermark starts at the Unix epoch and would drop rows from a clock that was reset to 1970 or
# earlier, so event times are shifted forward by this offset during the join.
_EPOCH_OFFSET = datetime(1970, 1, 2) - datetime.min

# No data row has this salt, so heartbeat rows only match each other.
_HEARTBEAT_SALT = -1


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count rows dropped by the watermark in recent batches. A sample counts once per salt."""
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    return sum(operator.numRowsDroppedByWatermark for operator in operators)


class ResultMatcher:
    """Appends to ``table`` each result entered at most ``within`` after its sample was created.

    An unmatched sample is appended once, with null result columns, after both streams have passed
    its deadline. Both streams must be ordered by ``created``, with a tolerance of ``lateness``.
    Rows that arrive later than that are dropped; see :func:`count_dropped_late_rows`.

    The join key is salted: results are distributed across ``salts`` replicas of their sample, so a
    frequently measured reference sample does not skew one state partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = DAY,
        lateness: timedelta = timedelta(minutes=1),
        salts: int = 8,
    ) -> None:
        self._spark = spark
        self._within = within
        self._salts = salts
        self._delay = f"{lateness.total_seconds()} seconds"
        self._checkpoint = f"{path}/checkpoint"
        self._clock = f"{path}/clock"
        schema = (
            "sample_id string, sample_created timestamp, item_id bigint, "
            "item_created timestamp, param string, num_value double"
        )
        self.table = SnapshotTable(spark, f"{path}/table", schema)

    def advance_clock(self, event_time: TimeLike = _MAX_TIMESTAMP) -> None:
        """Emit a heartbeat marking both streams as read up to ``event_time`` (default: their end).

        An idle stream would otherwise stall the watermark, and the last unmatched samples would
        never be emitted. The heartbeat takes effect in the next micro-batch; older rows in
        subsequent batches are dropped.
        """
        heartbeat = self._spark.range(1).select(
            time_literal(event_time).alias("created")
        )
        heartbeat.write.mode("append").parquet(self._clock)

    def run(
        self,
        samples: DataFrame,
        items: DataFrame,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        Folder.at(self._spark, self._clock).make()
        all_salts = explode(sequence(lit(0), lit(self._salts - 1)))
        item_salt = pmod(F.hash("item_id"), lit(self._salts))
        sample_stream = samples.select("sample_id", "created", all_salts.alias("salt"))
        item_stream = items.select(
            "sample_id", "created", "item_id", "param", "num_value"
        )
        sample_stream = self._timed(sample_stream, "sample_created")
        item_stream = self._timed(
            item_stream.withColumn("salt", item_salt), "item_created"
        )
        item_stream = item_stream.withColumnsRenamed(
            {"sample_id": "item_sample_id", "salt": "item_salt"}
        )
        join_conditions = [
            col("sample_id") == col("item_sample_id"),
            col("salt") == col("item_salt"),
            col("item_created") >= col("sample_created"),
            col("item_created") <= col("sample_created") + lit(self._within),
        ]
        joined = sample_stream.join(item_stream, join_conditions, "left")
        num_partitions = self._spark.sparkContext.defaultParallelism
        query = run_foreach_batch(
            joined,
            self._handle,
            self._checkpoint,
            trigger_interval,
            state_partitions=num_partitions,
        )
        if dropped_count := count_dropped_late_rows(query):
            _log.warning("Rows that came too late to be matched: %d", dropped_count)
        return query

    def _timed(self, stream: DataFrame, event_time_col: str) -> DataFrame:
        """Union in heartbeats and replace ``created`` with the watermarked ``event_time_col``."""
        heartbeats = read_parquet_stream(self._spark, self._clock, "created timestamp")
        return (
            stream.where(col("created").isNotNull())
            .unionByName(
                heartbeats.withColumns(
                    {"sample_id": lit(""), "salt": lit(_HEARTBEAT_SALT)}
                ),
                allowMissingColumns=True,
            )
            .withColumn(event_time_col, col("created") + lit(_EPOCH_OFFSET))
            .drop("created")
            .withWatermark(event_time_col, self._delay)
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # The join commits its state as the batch is evaluated, so every batch, even a replayed one,
        # must be evaluated exactly once.
        joined = checkpoint(batch).where(col("salt") != _HEARTBEAT_SALT)
        if not is_batch_pending(self.table, batch_id):
            return
        is_matched = col("item_created").isNotNull()
        # A sample's replicas all expire in the same batch. It is unmatched only if all of them are.
        replica_counts = (
            joined.where(~is_matched).groupBy("sample_id", "sample_created").count()
        )
        unmatched = replica_counts.where(col("count") == self._salts)
        rows = joined.where(is_matched).unionByName(unmatched, allowMissingColumns=True)
        original_timestamps = {
            name: col(name) - lit(_EPOCH_OFFSET)
            for name in ("sample_created", "item_created")
        }
        self.table.append(rows.withColumns(original_timestamps), batch_id)
