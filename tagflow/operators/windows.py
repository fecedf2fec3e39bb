"""Tumbling time windows, the unit in which history is fetched, written and logged."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tagflow.functions.numbers import ceil_div, floor_div
from tagflow.functions.times import (
    HOUR,
    TimeLike,
    as_datetime,
    period_index,
    time_literal,
    time_or_now,
    to_micros,
)
from tagflow.operators.filters import Closed, filter_time
from tagflow.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class WindowGrid:
    """Tumbling windows of length ``step``, beginning at ``start`` and numbered from 0.

    The grid includes every window that starts before ``end``. With ``clamp`` the last window is
    truncated at ``end``; otherwise it keeps its full length. Both bounds accept ISO strings.
    """

    start: datetime
    end: datetime
    step: timedelta
    clamp: bool = True

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError(f"The window length must be positive, not {self.step}")
        object.__setattr__(self, "start", as_datetime(self.start))
        object.__setattr__(self, "end", as_datetime(self.end))

    @property
    def count(self) -> int:
        return max(0, -((self.start - self.end) // self.step))

    @property
    def last_end(self) -> datetime:
        """The end time of the last window."""
        unclamped_end = self.start + self.count * self.step
        return min(unclamped_end, self.end) if self.clamp else unclamped_end

    def part(self, offset: int, count: int) -> WindowGrid:
        """Return a sub-grid of up to ``count`` windows starting at ``offset``, renumbered from 0."""
        start = self.start + offset * self.step
        return WindowGrid(
            start, min(start + count * self.step, self.last_end), self.step
        )

    def parts(
        self, batch_size: int, window_nos: Iterable[int] | None = None
    ) -> list[WindowGrid]:
        """Split the grid into batches of at most ``batch_size`` consecutive windows.

        If given, ``window_nos`` selects the windows to include and must be in ascending order.
        """
        indexed_nos = enumerate(range(self.count) if window_nos is None else window_nos)
        return [
            self.part(batch[0], len(batch))
            for _, consecutive in groupby(indexed_nos, lambda pair: pair[1] - pair[0])
            for batch in batched(
                (window_no for _, window_no in consecutive), batch_size
            )
        ]

    def start_of(self, window_no: Column) -> Column:
        offset = window_no.cast("long") * to_micros(self.step)
        return timestamp_micros(offset + to_micros(self.start))

    def end_of(self, window_no: Column) -> Column:
        return least(self.start_of(window_no + 1), time_literal(self.last_end))

    def number_at(self, ts: Column) -> Column:
        """Return the number of the last window starting at or before ``ts``, ignoring grid bounds."""
        return floor_div(unix_micros(ts) - to_micros(self.start), to_micros(self.step))

    def number_from(self, ts: Column) -> Column:
        """Return the number of the first window starting at or after ``ts``, ignoring grid bounds."""
        return ceil_div(unix_micros(ts) - to_micros(self.start), to_micros(self.step))

    def with_bounds(self, rows: DataFrame) -> DataFrame:
        """Add ``window_start`` and ``window_end`` to rows that have a ``window_no``."""
        window_no = col("window_no")
        return rows.withColumns(
            {
                "window_start": self.start_of(window_no),
                "window_end": self.end_of(window_no),
            }
        )

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return one row per window, with ``window_no``, ``window_start`` and ``window_end``."""
        return self.with_bounds(spark.range(self.count).toDF("window_no"))


def assign_windows(
    rows: DataFrame, grid: WindowGrid, closed: Closed = "left"
) -> DataFrame:
    """Filter to the rows whose ``ts`` falls in a window of the grid, and add its ``window_no``.

    With ``closed="left"`` a row on a boundary belongs to the window that starts there. With
    ``closed="neither"`` it is dropped. The number is computed arithmetically, without a join.
    """
    if closed not in ("left", "neither"):
        raise ValueError(f"Windows are closed 'left' or 'neither', not {closed!r}")
    in_range_df = filter_time(rows, grid.start, grid.last_end, closed)
    windowed_df = in_range_df.withColumn("window_no", grid.number_at(col("ts")))
    if closed == "left":
        return windowed_df
    return windowed_df.where(col("ts") != grid.start_of(col("window_no")))


def join_windows(
    rows: DataFrame, windows: DataFrame, bucket_size: timedelta = HOUR
) -> DataFrame:
    """Join each row to every window where ``start_time <= ts < end_time``.

    The windows may overlap and have any length. Each is exploded into the time buckets it overlaps
    within the time range of ``rows``, which turns the range join into an equi-join.
    """
    bucketed_df = rows.withColumn("_bucket", period_index(col("ts"), bucket_size))
    min_bucket, max_bucket = bucketed_df.agg(
        F.min("_bucket"), F.max("_bucket")
    ).collect()[0]
    inclusive_end = col("end_time") - lit(timedelta(microseconds=1))
    first_bucket = greatest(
        period_index(col("start_time"), bucket_size), lit(min_bucket or 0)
    )
    last_bucket = least(period_index(inclusive_end, bucket_size), lit(max_bucket or 0))
    valid_windows_df = windows.where(
        (col("start_time") < col("end_time")) & (first_bucket <= last_bucket)
    )
    exploded_df = valid_windows_df.withColumn(
        "_bucket", explode(sequence(first_bucket, last_bucket))
    )
    return (
        bucketed_df.join(broadcast_if_small(exploded_df), "_bucket")
        .where((col("ts") >= col("start_time")) & (col("ts") < col("end_time")))
        .drop("_bucket")
    )


def logged_windows(export_log: DataFrame, export_type: str) -> DataFrame:
    """Return the distinct ``start_time`` and ``end_time`` of a type's non-empty logged windows."""
    is_non_empty = col("start_time") < col("end_time")
    filtered_df = export_log.where((col("export_type") == export_type) & is_non_empty)
    return filtered_df.select("start_time", "end_time").distinct()


def earliest_export(export_log: DataFrame, export_type: str) -> DataFrame:
    """Return one row with the earliest ``start_time`` logged for a type; null if there is none."""
    filtered_df = export_log.where(col("export_type") == export_type)
    return filtered_df.agg(F.min("start_time").alias("start_time"))


def next_backfill_window(
    export_log: DataFrame,
    export_type: str,
    step: timedelta = HOUR,
    now: TimeLike | None = None,
) -> DataFrame:
    """Return the window ending at the earliest logged start, or at ``now`` if nothing is logged."""
    end = time_or_now(col("start_time"), now)
    return earliest_export(export_log, export_type).select(
        (end - lit(step)).alias("window_start"), end.alias("window_end")
    )


def pending_windows(
    grid: WindowGrid, export_log: DataFrame, export_type: str | None = None
) -> DataFrame:
    """Find the windows not fully covered by any single log row, for one or all logged export types.

    Returns ``export_type``, ``window_no``, ``window_start`` and ``window_end``.

    Each log row covers a range of window numbers, and the pending windows are the gaps between
    those ranges, which avoids a cross join of windows and log rows. Each export type is aggregated
    to at most one row per window before its ranges are sorted.
    """
    if export_type is None:
        export_log = export_log.where(col("export_type").isNotNull())
        types_df = export_log.select("export_type")
    else:
        export_log = export_log.where(col("export_type") == export_type)
        types_df = export_log.sparkSession.range(1).select(
            lit(export_type).alias("export_type")
        )

    start = col("start_time")
    end = col("end_time")
    stop = when(end >= time_literal(grid.last_end), grid.count).otherwise(
        grid.number_at(end)
    )
    covered_df = (
        export_log.where(start < end)
        .select(
            "export_type",
            greatest(grid.number_from(start), lit(0)).alias("first"),
            stop.alias("stop"),
        )
        .where(col("first") < col("stop"))
    )
    # Add an empty sentinel range at the end of the grid to detect each type's trailing gap.
    sentinel_df = types_df.withColumns(
        {"first": lit(grid.count), "stop": lit(grid.count)}
    )
    ranges_df = (
        covered_df.unionByName(sentinel_df)
        .groupBy("export_type", "first")
        .agg(F.max("stop").alias("stop"))
    )

    window_spec = Window.partitionBy("export_type").orderBy("first")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_window_nos = sequence(col("reached"), col("first") - 1)
    return grid.with_bounds(
        ranges_df.withColumn("reached", coalesce(prev_max_stop, lit(0)))
        .where(col("reached") < col("first"))
        .select("export_type", explode(gap_window_nos).alias("window_no"))
    )
