"""Resampling of irregular readings onto a regular time grid.

The grid points are the window start times, plus the grid's end if it is aligned to a step.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tagflow.functions.times import HOUR, micros_between, time_literal, to_micros
from tagflow.operators.filters import filter_finite, filter_time
from tagflow.operators.series import lead_row, build_reading_series
from tagflow.operators.windows import WindowGrid


def resample_hold(history: DataFrame, grid: WindowGrid) -> DataFrame:
    """Forward-fill each tag's raw value onto the grid from its first reading, with no age limit.

    Timestamp ties are broken by the latest ``stored_at``, then the greatest ``raw_value``. Each tag
    is pre-aggregated to at most one row per grid point before sorting, so skew is not a concern.
    """
    last_point = _last_grid_index(grid)
    first_point = greatest(grid.number_from(col("ts")), lit(0))
    latest = (
        history.where(col("ts") <= time_literal(grid.end))
        .groupBy("tag", first_point.alias("point"))
        .agg(F.max(struct("ts", "stored_at", "raw_value")).alias("reading"))
        .where(col("point") <= last_point)
        .select("tag", "point", "reading.*")
    )
    tag_window = Window.partitionBy("tag").orderBy("point")
    return (
        latest.withColumn(
            "next_point", lead("point", 1, last_point + 1).over(tag_window)
        )
        .withColumn("point", explode(sequence("point", col("next_point") - 1)))
        .select(
            "tag",
            grid.start_of(col("point")).alias("grid_ts"),
            col("ts").alias("source_ts"),
            "raw_value",
        )
    )


def resample_linear(
    readings: DataFrame, grid: WindowGrid, max_gap: timedelta = HOUR
) -> DataFrame:
    """Linearly interpolate each tag's value at the grid points.

    A point with no exact reading is omitted if the surrounding readings are more than ``max_gap``
    apart. Only the first and last reading between two points are needed, so each tag is
    pre-aggregated to at most one row per point before sorting.
    """
    in_range_df = filter_time(
        filter_finite(readings), grid.start - max_gap, grid.end + max_gap, "both"
    )
    reading = struct("ts", "num_value")
    buckets = in_range_df.groupBy("tag", grid.number_at(col("ts")).alias("cell")).agg(
        min_by(reading, struct("ts", -col("num_value"))).alias("after"),
        F.max(reading).alias("last"),
    )
    before = col("before")
    after = col("after")
    grid_ts = col("grid_ts")
    gap = micros_between(before["ts"], after["ts"])
    within_max_gap = gap <= to_micros(max_gap)
    first_point = when(within_max_gap, grid.number_at(before["ts"]) + 1).otherwise(
        col("cell")
    )
    is_exact_match = after["ts"] == grid_ts
    fraction = micros_between(before["ts"], grid_ts) / gap
    interpolated_value = (
        before["num_value"] + (after["num_value"] - before["num_value"]) * fraction
    )
    return (
        buckets.withColumn(
            "before", lag("last").over(Window.partitionBy("tag").orderBy("cell"))
        )
        .withColumn("point", explode(sequence(first_point, "cell")))
        .withColumn("grid_ts", grid.start_of(col("point")))
        .where(
            col("point").between(0, _last_grid_index(grid))
            & (is_exact_match | within_max_gap)
        )
        .select(
            "tag",
            "grid_ts",
            when(is_exact_match, after["num_value"])
            .otherwise(interpolated_value)
            .alias("num_value"),
            (~is_exact_match).alias("interpolated"),
        )
    )


def time_weighted_mean(readings: DataFrame, grid: WindowGrid) -> DataFrame:
    """Compute each tag's mean per window, weighting each value by its duration in that window.

    A value is held until the tag's next reading, regardless of the gap; the last reading has zero
    duration. Returns ``tag``, ``window_start``, ``held_seconds`` and ``weighted_mean``.
    """
    intervals = (
        build_reading_series(readings)
        .scan(next=lead_row("ts"))
        .rows.where(col("next").isNotNull())
        .select(
            "tag",
            "num_value",
            greatest("ts", time_literal(grid.start)).alias("since"),
            least("next.ts", time_literal(grid.last_end)).alias("until"),
        )
        .where(col("since") < col("until"))
    )
    overlapping_windows = sequence(
        grid.number_at(col("since")), grid.number_from(col("until")) - 1
    )
    overlap_micros = micros_between(
        greatest("since", "window_start"), least("until", "window_end")
    )
    return (
        grid.with_bounds(
            intervals.withColumn("window_no", explode(overlapping_windows))
        )
        .groupBy("tag", "window_start")
        .agg(
            (F.sum(overlap_micros) / 1e6).alias("held_seconds"),
            (F.sum(overlap_micros * col("num_value")) / F.sum(overlap_micros)).alias(
                "weighted_mean"
            ),
        )
    )


def _last_grid_index(grid: WindowGrid) -> int:
    return (grid.end - grid.start) // grid.step
