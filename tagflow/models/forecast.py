"""Hourly day-ahead forecasts per tag, used as a baseline to chart against actual values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, median, pmod, sequence

from tagflow.functions.times import DAY, HOUR, TimeLike, as_datetime, time_literal
from tagflow.models.profiles import HOURS_PER_DAY
from tagflow.operators.medians import exact_median
from tagflow.operators.windows import WindowGrid
from tagflow.session import checkpoint

# Each historical hour has weight 2 for its own hour of day and weight 1 for each adjacent hour.
_SMOOTHING_OFFSETS = [-1, 0, 0, 1]


def forecast_day(
    readings_df: DataFrame, day: TimeLike, min_readings: int = 100
) -> DataFrame:
    """Return the ``forecast`` and the ``actual`` median, if any, for each tag and hour of ``day``.

    The model is a smoothed seasonal median: the median of earlier days' hourly medians around the
    same time of day, falling back to the median over all hours if there are none. Using medians
    throughout makes it robust to spikes and failure codes. Only readings before ``day`` are used
    for training, and a tag needs at least ``min_readings`` of them.
    """
    grid = WindowGrid(day, as_datetime(day) + DAY, HOUR)
    observed_df = readings_df.where(col("ts") < time_literal(grid.end))
    # Downsample to one row per tag and hour, regardless of how many readings a tag has.
    hourly_df = checkpoint(
        exact_median(
            observed_df.withColumn("hour", grid.number_at(col("ts"))), ["tag", "hour"]
        )
    )
    history_df = hourly_df.where(col("hour") < 0)
    seasonal_df = (
        history_df.withColumn("shift", explode(lit(_SMOOTHING_OFFSETS)))
        .groupBy(
            "tag", pmod(col("hour") + col("shift"), lit(HOURS_PER_DAY)).alias("hour")
        )
        .agg(median("median").alias("seasonal"))
    )
    actual_df = hourly_df.where(col("hour") >= 0).select(
        "tag", "hour", col("median").alias("actual")
    )
    return (
        history_df.groupBy("tag")
        .agg(F.sum("value_count").alias("trained_on"), median("median").alias("level"))
        .where(col("trained_on") >= min_readings)
        .withColumn(
            "hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1).cast("long")))
        )
        .join(seasonal_df, ["tag", "hour"], "left")
        .join(actual_df, ["tag", "hour"], "left")
        .select(
            "tag",
            grid.start_of(col("hour")).alias("hour_start"),
            "actual",
            coalesce("seasonal", "level").alias("forecast"),
        )
    )
