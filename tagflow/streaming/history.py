"""Streaming jobs over history rows that arrive in ``stored_at`` order.

Readings can arrive days late and must not be dropped, which rules out an event-time watermark.
State that grows over time is therefore stored in tables partitioned by day, where old partitions
add no processing cost, and each micro-batch runs through the batch operators, which split skewed
tags. Every job stores its tables and checkpoint under a single ``path``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagflow import schemas
from tagflow.functions.file_names import (
    STAMPED_PREFIX,
    build_range_stamped_name,
    stamp_from_file_name,
)
from tagflow.functions.numbers import try_float
from tagflow.functions.text import csv_record
from tagflow.functions.times import (
    DAY,
    HOUR,
    TEN_MINUTES,
    floor_time,
    period_index,
    period_start,
    seconds_between,
)
from tagflow.jobs.history_export import NUMERIC_RECORD_SCHEMA
from tagflow.operators.filters import Tags, filter_tags
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.numbering import HISTORY_ORDER, repeat_rows
from tagflow.operators.series import Series, max_before
from tagflow.operators.spans import merge_spans, aggregate_to_spans
from tagflow.session import checkpoint, materialize
from tagflow.sinks.named_files import write_named_files
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.sources.archive import list_csv_files
from tagflow.sources.csv_files import read_csv
from tagflow.streaming.runner import is_batch_pending, run_foreach_batch

# A tag's latest row is the one that sorts last by these columns.
_LATEST_ORDER_COLUMNS = ("ts", "stored_at", "raw_value")


class HistoryExport:
    """Incrementally exports the history to one range-stamped file per tumbling window.

    Rows that arrive after their window's file was written go to an additional file whose name
    includes the batch ID. Written files are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tags: Tags,
        folder: str,
        step: timedelta = HOUR,
    ) -> None:
        self._spark = spark
        self._tags = tags
        self._folder = folder
        self._step = step
        self._checkpoint = f"{path}/checkpoint"
        self._names = SnapshotTable(
            spark, f"{path}/names", "window_no bigint, file_name string"
        )

    def run(
        self, history: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        return run_foreach_batch(
            history, self._handle, self._checkpoint, trigger_interval
        )

    def records(self, multi_line: bool = True) -> DataFrame:
        """Read all exported records, with ``window_start`` derived from the file name."""
        window_start = stamp_from_file_name(col("file_name")) - lit(self._step)
        records = read_csv(
            self._spark, self._folder, NUMERIC_RECORD_SCHEMA, multi_line=multi_line
        )
        return records.select(
            "file_name", window_start.alias("window_start"), "ts", "num_value", "tag"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = filter_tags(batch, self._tags).withColumns(
            {
                "window_no": period_index(col("ts"), self._step),
                "num_value": try_float(col("raw_value")),
            }
        )
        existing_files = list_csv_files(self._spark, self._folder)
        # Commit the file names before writing any file. Otherwise a replayed batch would mistake
        # its own partial output for an earlier batch's files and write duplicate rows.
        if is_batch_pending(self._names, batch_id):
            self._names.replace(
                self._choose_names(rows, existing_files, batch_id), batch_id
            )
        pending_files = self._names.read().join(
            existing_files, "file_name", "left_anti"
        )
        write_named_files(
            rows.join(broadcast_if_small(pending_files), "window_no"),
            self._folder,
            key="file_name",
            file_name=col("file_name"),
            line=csv_record(rows, ["ts", "num_value", "tag"]),
            order_by=HISTORY_ORDER,
        )

    def _choose_names(
        self, rows: DataFrame, existing_files: DataFrame, batch_id: int
    ) -> DataFrame:
        start, end = (
            period_start(col("window_no") + offset, self._step) for offset in (0, 1)
        )
        primary_name = build_range_stamped_name(start, end)
        late_name = build_range_stamped_name(
            start, end, f"{STAMPED_PREFIX}late{batch_id}_"
        )
        windows = rows.select("window_no").distinct()
        return windows.join(
            existing_files, primary_name == col("file_name"), "left"
        ).withColumn(
            "file_name",
            when(col("file_name").isNull(), primary_name).otherwise(late_name),
        )


class ChangeFilter:
    """Appends each tag's value changes to ``table``, dropping consecutive duplicate values.

    A row is ``late`` if a later timestamp has already arrived for its tag. Late rows are always
    emitted and do not update the tag's last value.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._current = SnapshotTable(spark, f"{path}/current", schemas.TAG_HISTORY)
        self.table = SnapshotTable(
            spark, f"{path}/table", f"{schemas.TAG_HISTORY}, late boolean"
        )

    def run(
        self, history: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        return run_foreach_batch(
            history, self._handle, self._checkpoint, trigger_interval
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # The output depends on the pre-batch state, so update the state last.
        if is_batch_pending(self.table, batch_id):
            batch = self._judged(batch)
            repeat_count = when(col("late"), col("copies")).otherwise(
                col("changed").cast("int")
            )
            self.table.append(repeat_rows(batch, repeat_count), batch_id)
        if is_batch_pending(self._current, batch_id):
            self._current.merge(
                batch.select("tag", *_LATEST_ORDER_COLUMNS), _get_latest_rows, batch_id
            )

    def _judged(self, batch: DataFrame) -> DataFrame:
        """Add the ``copies``, ``late`` and ``changed`` columns and materialize the batch."""
        # Timestamps never decrease across on-time rows, so the previous on-time row is the maximum
        # row so far. A single running maximum detects both late rows and value changes.
        row = struct(*_LATEST_ORDER_COLUMNS)
        arrival_order = ["stored_at", "ts", "raw_value"]
        series = Series.of(batch, ["tag"], arrival_order, copies_may_merge=True)
        state = broadcast_if_small(
            self._current.read().select("tag", row.alias("stored"))
        )
        previous = greatest("in_batch", "stored")
        is_changed = previous.isNull() | ~previous["raw_value"].eqNullSafe(
            col("raw_value")
        )
        is_late = coalesce(previous["ts"] > col("ts"), lit(False))
        joined = series.scan(in_batch=max_before(row)).rows.join(state, "tag", "left")
        return materialize(
            joined.select(
                *batch.columns,
                "copies",
                is_late.alias("late"),
                is_changed.alias("changed"),
            )
        )


class LatestValues:
    """Upserts each tag's latest row into ``table``. Corrections overwrite it; older rows do not."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self.table = SnapshotTable(
            spark, f"{path}/table", f"{schemas.TAG_HISTORY}, rows_seen bigint"
        )

    def run(
        self, history: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        num_partitions = history.sparkSession.sparkContext.defaultParallelism
        updates = _get_latest_rows(history)
        return run_foreach_batch(
            updates,
            self._handle,
            self._checkpoint,
            trigger_interval,
            "update",
            num_partitions,
        )

    def _handle(self, updates: DataFrame, batch_id: int) -> None:
        # The state store holds the running totals, so this merge is idempotent.
        def keep_latest_per_tag(rows: DataFrame) -> DataFrame:
            latest_row = F.max(struct("rows_seen", *_LATEST_ORDER_COLUMNS))
            return (
                rows.groupBy("tag").agg(latest_row.alias("row")).select("tag", "row.*")
            )

        self.table.merge(updates, keep_latest_per_tag, batch_id)


class WindowStats:
    """Maintains row counts and min/max values per tag and tumbling window in ``table``.

    A window closes ``grace_period`` after its end. Rows stored after that only increment its
    ``late_rows`` and are appended to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step: timedelta = TEN_MINUTES,
        grace_period: timedelta = TEN_MINUTES,
    ) -> None:
        self._step, self._grace = step, grace_period
        self._checkpoint = f"{path}/checkpoint"
        schema = (
            "tag string, window_start timestamp, on_time_rows bigint, late_rows bigint, "
            "min_value double, max_value double"
        )
        day = period_index(col("window_start"), DAY)
        self.table = SnapshotTable(spark, f"{path}/table", schema, partition=day)
        self.late = SnapshotTable(spark, f"{path}/late", schemas.TAG_HISTORY)

    def run(
        self, history: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        return run_foreach_batch(
            history, self._handle, self._checkpoint, trigger_interval
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        window_start = floor_time(col("ts"), self._step)
        is_late = col("stored_at") > window_start + lit(self._step + self._grace)
        if is_batch_pending(self.late, batch_id):
            self.late.append(batch.where(is_late), batch_id)
        if is_batch_pending(self.table, batch_id):
            on_time_value = when(~is_late, try_float(col("raw_value")))
            row_stats = batch.select(
                "tag",
                window_start.alias("window_start"),
                (~is_late).cast("int").alias("on_time_rows"),
                is_late.cast("int").alias("late_rows"),
                on_time_value.alias("min_value"),
                on_time_value.alias("max_value"),
            )
            self.table.merge(row_stats, self._combine, batch_id)

    @staticmethod
    def _combine(stats: DataFrame) -> DataFrame:
        return stats.groupBy("tag", "window_start").agg(
            F.sum("on_time_rows").alias("on_time_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )


class TagSessions:
    """Sessionizes each tag's readings. A session ends after inactivity longer than ``gap``.

    A late row can extend a stored session or merge two; the affected sessions are then replaced.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = HOUR) -> None:
        self._gap = gap
        self._checkpoint = f"{path}/checkpoint"
        schema = "tag string, first_ts timestamp, last_ts timestamp, row_count bigint"
        last_day = period_index(col("last_ts"), DAY)
        self.table = SnapshotTable(spark, f"{path}/table", schema, partition=last_day)

    def run(
        self, history: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        return run_foreach_batch(
            history, self._handle, self._checkpoint, trigger_interval
        )

    def with_pauses(self) -> DataFrame:
        """Return the sessions with ``pause_seconds``, the time since the tag's previous session.

        A tag has at most one session per ``gap`` interval, which limits the window partition size.
        """
        previous_end = lag("last_ts").over(
            Window.partitionBy("tag").orderBy("first_ts")
        )
        pause_seconds = seconds_between(previous_end, col("first_ts"))
        return self.table.read().withColumn("pause_seconds", pause_seconds)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.table, batch_id):
            return
        spans = checkpoint(aggregate_to_spans(batch, ["tag"], self._gap))
        gap = lit(self._gap)
        day_bounds = (
            period_index(col("first_ts") - gap, DAY),
            period_index(col("last_ts") + gap, DAY),
        )
        affected_days = [
            day
            for (day,) in spans.select(explode(sequence(*day_bounds)))
            .distinct()
            .collect()
        ]
        first_day, last_day = (
            period_index(col(name), DAY) for name in ("first_ts", "last_ts")
        )
        overlaps_affected_days = exists(
            lit(affected_days).cast("array<bigint>"),
            lambda day: (day >= first_day) & (day <= last_day),
        )
        is_recent = col("last_ts") >= period_start(
            lit(min(affected_days, default=0)), DAY
        )
        self.table.merge(
            spans,
            lambda rows: merge_spans(rows, ["tag"], self._gap),
            batch_id,
            involving=lambda existing: existing.where(
                is_recent & overlaps_affected_days
            ),
        )


def _get_latest_rows(history: DataFrame) -> DataFrame:
    latest_row = F.max(struct(*_LATEST_ORDER_COLUMNS))
    per_tag = history.groupBy("tag").agg(
        latest_row.alias("current"), count("*").alias("rows_seen")
    )
    return per_tag.select("tag", "current.*", "rows_seen")
