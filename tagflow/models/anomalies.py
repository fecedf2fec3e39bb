"""Detect hours in which a plant unit's tags deviate from their usual correlation.

Each unit is modelled with one common factor per hour and one loading per tag, which may be
negative. Factors and loadings are fitted by alternating least squares. Each step is a single
aggregation, so the cost is linear in the number of tags and no pairwise comparison is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tagflow.functions.times import HOUR, TimeLike, floor_time, time_literal
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.medians import exact_median
from tagflow.session import checkpoint

_UNIT_HOUR_KEYS = ["plant_unit", "hour_start"]

# Levels are scaled by each tag's interdecile range. Fitting clips them to +/-_MAX_LEVEL so that one
# failed sensor cannot skew its whole unit. _MIN_NOISE is the floor on a tag's residual scale.
_MAX_LEVEL = 1.0
_MIN_NOISE = 0.02


def score_unit_anomalies(
    readings_df: DataFrame,
    units_df: DataFrame,
    train_before: TimeLike,
    min_hours: int = 24,
    min_tags: int = 3,
    iterations: int = 4,
) -> DataFrame:
    """Score every hour in which at least ``min_tags`` modelled tags of a unit reported.

    A tag is modelled if it varies over at least ``min_hours`` hours before ``train_before``.
    ``score`` is the root mean square of the tags' residuals from the common factor, each normalized
    by the tag's typical residual, so a normal hour scores about 1. ``worst_tag`` has the largest
    normalized residual, and ``held_out`` flags hours that were not used for training.
    """
    is_training = col("hour_start") + lit(HOUR) <= time_literal(train_before)
    levels_df = checkpoint(
        _compute_hourly_levels(readings_df, units_df, is_training, min_hours)
    )
    training_df = levels_df.where(is_training)

    # Start from unequal loadings so that negatively correlated tags do not cancel out.
    fitted_df = training_df.withColumn("loading", 2 + xxhash64("tag") / 2.0**63)
    for _ in range(iterations):
        slopes_df = (
            _with_factor(fitted_df)
            .groupBy("tag")
            .agg(_least_squares_slope("factor").alias("loading"))
        )
        loadings_df = broadcast_if_small(slopes_df)
        fitted_df = training_df.join(loadings_df, "tag")

    residual = F.abs(col("level") - col("loading") * col("factor"))
    residual_scale = percentile(when(is_training, residual), 0.68).over(
        Window.partitionBy("tag")
    )
    return (
        _with_factor(levels_df.join(loadings_df, "tag"))
        .withColumn("surprise", residual / greatest(residual_scale, lit(_MIN_NOISE)))
        .groupBy(*_UNIT_HOUR_KEYS)
        .agg(
            count("*").alias("tag_count"),
            sqrt(avg(col("surprise") ** 2)).alias("score"),
            F.max(struct("surprise", "tag"))["tag"].alias("worst_tag"),
        )
        .where(col("tag_count") >= min_tags)
        .withColumn("held_out", ~is_training)
    )


def _compute_hourly_levels(
    readings_df: DataFrame, units_df: DataFrame, is_training: Column, min_hours: int
) -> DataFrame:
    """Centre and scale hourly medians per tag, giving one row per tag and hour at any data volume."""
    hourly_df = exact_median(
        readings_df.withColumn("hour_start", floor_time(col("ts"), HOUR)),
        ["tag", "hour_start"],
    )
    training_median = when(is_training, col("median"))
    tag_window = Window.partitionBy("tag")
    stats_df = hourly_df.withColumns(
        {
            "hours": count(training_median).over(tag_window),
            "usual": percentile(training_median, [0.1, 0.5, 0.9]).over(tag_window),
        }
    )
    p10, p50, p90 = (col("usual")[index] for index in range(3))
    scaled_df = stats_df.where((col("hours") >= min_hours) & (p90 > p10)).withColumn(
        "level", (col("median") - p50) / (p90 - p10)
    )
    clipped = greatest(lit(-_MAX_LEVEL), least("level", lit(_MAX_LEVEL)))
    mean = avg(when(is_training, clipped)).over(tag_window)
    return scaled_df.select(
        "tag",
        "hour_start",
        (col("level") - mean).alias("level"),
        (clipped - mean).alias("bounded"),
    ).join(units_df, "tag")


def _with_factor(df: DataFrame) -> DataFrame:
    return df.join(
        df.groupBy(*_UNIT_HOUR_KEYS).agg(
            _least_squares_slope("loading").alias("factor")
        ),
        _UNIT_HOUR_KEYS,
    )


def _least_squares_slope(predictor_col: str) -> Column:
    """Return the least-squares slope of ``bounded`` on ``predictor_col``, with no intercept."""
    predictor = col(predictor_col)
    return zeroifnull(
        try_divide(F.sum(col("bounded") * predictor), F.sum(predictor * predictor))
    )
