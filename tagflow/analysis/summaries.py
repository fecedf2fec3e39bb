"""Summaries for browsing long time ranges, choosing normalisation bounds and sizing exports."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    percentile_approx,
    stddev_pop,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from tagflow.functions.numbers import min_max_scale
from tagflow.functions.times import (
    DAY,
    HOUR,
    TEN_MINUTES,
    TimeLike,
    floor_time,
    to_micros,
)
from tagflow.operators.filters import filter_finite, filter_time
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.numbering import bucketize
from tagflow.session import checkpoint, materialize

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_HLL_PRECISION = 14


def compute_window_rollups(
    readings: DataFrame, durations: Sequence[timedelta] = (TEN_MINUTES, HOUR, DAY)
) -> DataFrame:
    """Compute count, min, max, mean, earliest and latest value per tag and tumbling window.

    Produces one rollup level per duration. Each duration must evenly divide the next, because each
    level is aggregated from the previous one.
    """
    if any(longer % shorter for shorter, longer in pairwise(durations)):
        raise ValueError("Each window length must divide the next")
    value = col("num_value")
    reading = struct("ts", "num_value")
    rollup = (
        filter_finite(readings)
        .select("tag", "ts", lit(1), value, value, value, reading, reading)
        .toDF(
            "tag",
            "window_start",
            "row_count",
            "min_value",
            "max_value",
            "total",
            "first",
            "last",
        )
    )
    rollups = []
    for duration in durations:
        start = floor_time(col("window_start"), duration).alias("window_start")
        rollup = rollup.groupBy("tag", start).agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("total").alias("total"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        if duration != durations[-1]:
            rollup = checkpoint(rollup)
        rollups.append(
            rollup.withColumn("window_minutes", lit(duration // timedelta(minutes=1)))
        )
    return reduce(lambda left, right: left.union(right), rollups).select(
        "window_minutes",
        "tag",
        "window_start",
        "row_count",
        "min_value",
        "max_value",
        (col("total") / col("row_count")).alias("mean_value"),
        col("first.num_value").alias("earliest_value"),
        col("last.num_value").alias("latest_value"),
    )


def downsample_m4(readings: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Downsample to the first, last, minimum and maximum reading per tag and time bucket.

    At one pixel per bucket, a line chart of these points looks like the full series (M4; Jugel et
    al., 2014). ``normalized`` holds the value min-max scaled per tag.
    """
    value = col("num_value")
    reading = struct("ts", "num_value")
    buckets = (
        filter_finite(readings)
        .groupBy("tag", "ts")
        .agg(F.max(value).alias("num_value"))
        .groupBy("tag", floor_time(col("ts"), duration))
        .agg(
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
            min_by(reading, struct(value, "ts")).alias("lowest"),
            min_by(reading, struct(-value, "ts")).alias("highest"),
        )
    )
    # Each window partition has only one row per bucket, regardless of the tag's reading count.
    tag_window = Window.partitionBy("tag")
    with_bounds = buckets.withColumns(
        {
            "low": F.min("lowest.num_value").over(tag_window),
            "high": F.max("highest.num_value").over(tag_window),
        }
    )
    m4_points = array_distinct(array("first", "last", "lowest", "highest"))
    return with_bounds.select("tag", "low", "high", inline(m4_points)).select(
        "tag",
        "ts",
        value,
        min_max_scale(value, col("low"), col("high")).alias("normalized"),
    )


def estimate_tag_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 50, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute each tag's count, min, max and approximate percentiles (e.g. ``p01``).

    Percentiles are estimated with a mergeable quantile sketch.
    """
    probabilities = [pct / 100 for pct in percentiles]
    tag_stats = (
        filter_finite(readings)
        .groupBy("tag")
        .agg(
            F.count("*").alias("value_count"),
            F.min("num_value").alias("min_value"),
            F.max("num_value").alias("max_value"),
            percentile_approx(
                "num_value", probabilities, round(1 / relative_error)
            ).alias("estimates"),
        )
    )
    percentile_cols = {
        f"p{pct:02d}": col("estimates")[i] for i, pct in enumerate(percentiles)
    }
    return tag_stats.withColumns(percentile_cols).drop("estimates")


def compute_sigma_clipped_ranges(
    readings: DataFrame,
    num_stddevs: float = 3.0,
    tolerance: float = 1e-6,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each tag's normal range by iteratively removing outliers (sigma clipping).

    A tag's remaining values always form an interval, so the state is one row per tag and each pass
    is a filtered aggregation that shuffles no readings. ``rounds`` counts the passes that removed
    at least one value.
    """
    value = col("num_value")
    low = col("low_value")
    high = col("high_value")
    values = filter_finite(readings).select("tag", value)
    agg_exprs = [
        F.count("*").alias("kept_count"),
        F.min(value).alias("low_value"),
        F.max(value).alias("high_value"),
        avg(value).alias("mean"),
        (num_stddevs * stddev_pop(value) + tolerance).alias("reach"),
    ]

    def is_outlier(column: Column) -> Column:
        return F.abs(column - col("mean")) > col("reach")

    def count_values(df: DataFrame) -> int:
        return df.agg(F.sum("kept_count")).head()[0] or 0

    has_outliers = (low < high) & (is_outlier(low) | is_outlier(high))
    tag_stats = checkpoint(
        values.groupBy("tag").agg(F.count("*").alias("value_count"), *agg_exprs)
    )
    converged = []
    scan_count = count_values(tag_stats)
    while len(converged) < max_passes and (
        active_count := count_values(tag_stats.where(has_outliers))
    ):
        converged.append(tag_stats.where(~has_outliers))
        inliers = values.join(
            broadcast_if_small(tag_stats.where(has_outliers)), "tag"
        ).where((value >= low) & (value <= high) & ~is_outlier(value))
        # Once most tags have converged, materialize the rest so later passes scan less data.
        if 4 * active_count <= scan_count:
            inliers = materialize(inliers.select("tag", value, "value_count"))
            values = inliers.drop("value_count")
            scan_count = active_count
        tag_stats = checkpoint(inliers.groupBy("tag", "value_count").agg(*agg_exprs))
    stats_by_round = (
        df.withColumn("rounds", lit(n)) for n, df in enumerate([*converged, tag_stats])
    )
    return reduce(lambda left, right: left.union(right), stats_by_round).select(
        "tag", "value_count", "kept_count", "rounds", low, high
    )


def summarize_activity(history: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tags and (tag, value) pairs per clock hour and day.

    The history is scanned once. Daily estimates come from merging the hourly HyperLogLog sketches.
    """
    tag_value_hash = xxhash64("tag", col("raw_value").isNull(), "raw_value")
    hourly_sketches = history.groupBy(floor_time(col("ts"), HOUR).alias("hour")).agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("tag"), _HLL_PRECISION).alias("tags"),
        hll_sketch_agg(tag_value_hash, _HLL_PRECISION).alias("pairs"),
    )
    windows = create_map(lit(1), col("hour"), lit(24), floor_time(col("hour"), DAY))
    return (
        hourly_sketches.select(
            "*", explode(windows).alias("window_hours", "window_start")
        )
        .groupBy("window_hours", "window_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("tag_estimate"),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("value_estimate"),
        )
    )


def compute_balanced_windows(
    df: DataFrame,
    start: TimeLike,
    end: TimeLike,
    count: int,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Split a time range into ``count`` windows with approximately equal row counts.

    The boundaries are approximate quantiles; each window's ``row_count`` is exact.
    """
    timestamps = filter_time(df, start, end).select(unix_micros("ts").alias("micros"))
    probabilities = [i / count for i in range(1, count)]
    splits = (
        list(
            map(int, timestamps.approxQuantile("micros", probabilities, relative_error))
        )
        if probabilities
        else []
    )
    splits = splits or [to_micros(start)] * len(probabilities)
    bounds = lit([to_micros(start), *splits, to_micros(end)])

    bucketed = bucketize(timestamps, "reached", col("micros"), bounds, count)
    window_counts = bucketed.groupBy((col("reached") - 1).alias("window_no")).count()
    window_no = col("window_no")
    return (
        df.sparkSession.range(count)
        .select(col("id").cast("int").alias("window_no"))
        .join(window_counts, "window_no", "left")
        .select(
            window_no,
            timestamp_micros(bounds[window_no]).alias("window_start"),
            timestamp_micros(bounds[window_no + 1]).alias("window_end"),
            zeroifnull("count").alias("row_count"),
        )
    )
