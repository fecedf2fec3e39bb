"""As-of lookups and trailing aggregates over tag readings, without a range join.

Both operators take ``events``, a DataFrame of ``tag`` and ``ts``, and return one row per distinct
pair. Events are unioned with the readings and sorted, so the cost for a hot tag grows with the sum
of the two row counts rather than their product. Finite readings with the same timestamp are
deduplicated to the maximum value.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagflow.functions.times import period_index
from tagflow.operators.filters import filter_finite
from tagflow.operators.series import Series, max_before, sum_after, sum_before


def join_latest_reading(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``reading_ts`` and ``reading_value`` of the latest reading at or before each event."""
    lookup_keys = _select_non_null_keys(events).withColumn("asked", lit(True))
    series = Series.of(
        _union_with_readings(lookup_keys, readings),
        ["tag"],
        ["ts"],
        num_value=F.max("num_value"),
        asked=bool_or("asked"),
    )
    reading = when(col("num_value").isNotNull(), struct("ts", "num_value"))
    latest = coalesce(reading, col("earlier"))
    return (
        series.scan(earlier=max_before(reading))
        .rows.where("asked")
        .select(
            "tag",
            "ts",
            latest["ts"].alias("reading_ts"),
            latest["num_value"].alias("reading_value"),
        )
    )


def compute_trailing_mean(
    events: DataFrame, readings: DataFrame, duration: timedelta
) -> DataFrame:
    """Compute ``reading_count`` and ``mean_value`` over ``(ts - duration, ts]`` for each event.

    Time is bucketed into periods of length ``duration``, so a trailing window is the suffix
    (``tail``) of one period plus the prefix (``head``) of the next, each a running sum. Sums are
    never subtracted, so an outlier outside the window cannot cause precision loss in its mean.
    """
    ends = _select_non_null_keys(events).withColumn("head", lit(True))
    starts = ends.select(
        "tag", (col("ts") - lit(duration)).alias("ts"), lit(True).alias("tail")
    )
    markers = ends.unionByName(starts, allowMissingColumns=True)
    value = col("num_value")
    has_value = value.isNotNull().cast("long")
    running_sums = Series.of(
        _union_with_readings(markers, readings).withColumn(
            "period", period_index(col("ts"), duration)
        ),
        ["tag", "period"],
        ["ts"],
        num_value=F.max(value),
        head=bool_or("head"),
        tail=bool_or("tail"),
    ).scan(
        count_before=sum_before(has_value),
        total_before=sum_before(value),
        count_after=sum_after(has_value),
        total_after=sum_after(value),
    )
    prefix = struct(
        "ts",
        (col("count_before") + has_value).alias("n"),
        (col("total_before") + zeroifnull(value)).alias("total"),
    )
    suffix = struct(
        (col("ts") + lit(duration)).alias("ts"),
        col("count_after").alias("n"),
        col("total_after").alias("total"),
    )
    partial_sums = array(when(col("head"), prefix), when(col("tail"), suffix))
    return (
        running_sums.rows.where(col("head") | col("tail"))
        .select("tag", inline(partial_sums))
        .where(col("ts").isNotNull())
        .groupBy("tag", "ts")
        .agg(
            F.sum("n").alias("reading_count"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_value"),
        )
    )


def _select_non_null_keys(events: DataFrame) -> DataFrame:
    return events.select("tag", "ts").dropna()


def _union_with_readings(markers: DataFrame, readings: DataFrame) -> DataFrame:
    finite_readings = filter_finite(readings).select("tag", "ts", "num_value")
    return finite_readings.unionByName(markers, allowMissingColumns=True)
